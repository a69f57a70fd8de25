"""Jobs over a folder of corpus tables, ``<root>/documents.parquet`` and its companions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendix.llm import (collocations, decontamination, filter_audit, fingerprints, mixing, private_data, quality, secrets, sharding, similarity_join,
                         token_counts, token_files, toxicity)
from agendix.llm.text import WORD, range_ends, range_number, shared_folder
from agendix.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.into_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """The sources in code point order, NULL last, with the weights 3, 1, 2, 3, ..."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus, at most two copies each."""
    docs = table(spark, root, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    mix = mixing.mixed(docs.select("doc_id", "source", size.alias("size")), F.col("size"), cyclic_weights(docs), total_share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, root: str, rows_per_range: int = 2000) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last third comes from the next document by falling id.

    Documents are grouped by ranges of ids. The top document of a range, being next to the last one of the range
    above, visits that range too (the topmost document visits the lowest range), so each text moves once.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ends = range_ends(docs, "doc_id", rows_per_range)
    own = range_number(F.col("doc_id"), ends)
    above = F.when(F.col("doc_id") == F.try_element_at(F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>"), F.col("range") + 1),
                   F.pmod(F.col("range") + 1, F.lit(max(1, len(ends)))))
    placed = docs.withColumn("range", own).withColumn("visit", F.explode(F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(False).alias("guest")), F.when(above.isNotNull(), F.struct(above.alias("range"), F.lit(True).alias("guest")))))))
    rows = placed.select("doc_id", "text", "visit.range", "visit.guest").repartition("range")
    sketched = rows.withColumn("sketch", fingerprints.sketch(F.col("text")))
    falling = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    near = sketched.withColumns({"next_text": F.lead("text").over(falling), "next_sketch": F.lead("sketch").over(falling)}).filter(~F.col("guest"))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = near.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)))
    both = edited.withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
    written = lambda name: F.array_join(F.col(name).cast("array<string>"), " ")
    return both.select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written("sketch").alias("fingerprint"), written("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy vocabulary pieces of every text."""
    return token_counts.with_token_counts(table(spark, root, "documents"), tokenizer_file())


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every text written to token files and read back: its first token's place, number of tokens and checksum."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer_file(), path, end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def scored_documents(spark: SparkSession, root: str, folds: int, held: int, model, scores) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of one fold: the ids whose checksum leaves ``held``."""
    docs = table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held
    learned = model(docs, table(spark, root, "labels").filter(~fold))
    return scores(docs, learned).select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality."""
    return scored_documents(spark, root, 5, 0, quality.quality_model, quality.quality_scores)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic."""
    return scored_documents(spark, root, 4, 2, toxicity.toxicity_model, toxicity.toxicity_scores)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return similarity_join.connected_documents(table(spark, root, "documents"))


def listed_spans(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def span_report(found: DataFrame, base: tuple[str, ...], kinds: tuple[str, ...]) -> DataFrame:
    """Per document the numbers of ``spans`` of the base kinds, a digest of them, and all spans by start, then kind."""
    kind_order = lambda span: F.array_position(F.array(*map(F.lit, kinds)), span["kind"])
    by_start = F.array_sort(F.transform(F.concat("spans", "found"), lambda x: F.struct(
        x["start"].alias("start"), kind_order(x).alias("order"), x["kind"].alias("kind"), x["stop"].alias("stop"))))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, base), F.sha2(listed_spans(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        listed_spans(by_start).alias("spans"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    return span_report(private_data.personal_data(table(spark, root, "documents")), private_data.KINDS, private_data.KINDS)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every text."""
    return span_report(secrets.secrets(table(spark, root, "documents")), secrets.KINDS[:3], secrets.KINDS)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return collocations.collocations(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in all orders: short texts, repeated words, capitals, symbols, repeated texts.

    Where a document has several label rows, the higher marks count.
    """
    labels = table(spark, root, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    texts = table(spark, root, "documents").select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words)
    rows = texts.select(
        "doc_id", "source", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"))
    rows = filter_audit.with_repeats(rows, "digest", "doc_id", "E").join(labels, "doc_id", "left")
    return filter_audit.filter_audit(rows, F.col("source"), {x: F.col(x) for x in "ABCDE"}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
