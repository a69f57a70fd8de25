"""Token ids in compact files that training jobs read back by table lookup.

The files are Parquet; each row is a block of consecutive documents in ascending order of their ids. A block lists
its token ids by falling frequency, and each token is written as its place in that list, in one to four bytes.
The byte counts stand apart, four tokens to a control byte, so that a reader finds all lengths by one table lookup.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agendix.llm.text import Remembered, range_ends, range_number

BLOCK_TOKENS = 1 << 20
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
DOCS_AT_ONCE = 500
BLOCKS = "part int, block int, unnamed int, doc_ids binary, lengths binary, n_tokens long, ranking binary, control binary, data binary"


def packed(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpacked(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``packed`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def written_block(part: int, block: int, unnamed: int, doc_ids: list[int], ids: list[bytes]) -> dict:
    """A row of BLOCKS; the first ``unnamed`` documents have no id."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(tokens)
    ranking = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    place = np.zeros(len(counts), np.uint32)
    place[ranking] = np.arange(len(ranking), dtype=np.uint32)
    control, data = packed(place[tokens])
    return {"part": part, "block": block, "unnamed": unnamed, "doc_ids": np.array(doc_ids, "<i8").tobytes(), "lengths": np.array([len(x) // 4 for x in ids], "<i8").tobytes(),
            "n_tokens": len(tokens), "ranking": ranking.tobytes(), "control": control, "data": data}


@lru_cache(maxsize=1)
def word_ids(tokenizer: str, kind: str) -> Remembered:
    """The ids of words as bytes of the array type ``kind``, remembered over the tasks of a worker process, up to a number of words that takes little memory.

    The vocabulary ignores case and splits off signs. So a word of plain letters with signs around it is put together from its parts,
    and its letters go to the vocabulary's merges at once, without the general preparation of texts.
    """
    whole = Tokenizer.from_str(tokenizer)
    as_bytes = lambda ids: array(kind, ids).tobytes()
    merge = whole.model.tokenize
    other = Remembered(lambda part: as_bytes(whole.encode(part, add_special_tokens=False).ids), limit=50_000)
    spelled = {ord(x): "".join(piece for piece, _ in whole.pre_tokenizer.pre_tokenize_str(x)) for x in LETTERS}

    def put_together(word: str) -> bytes:
        core = word.strip(punctuation)
        letters = core.lower()
        if not (letters.isascii() and letters.isalpha()):
            if not letters or not LETTERS.issuperset(letters):
                return other[word]
            letters = letters.translate(spelled)
        if "'" in word:
            return other[word]
        ids = as_bytes([token.id for token in merge(letters)])
        if core == word:
            return ids
        before, _, after = word.partition(core)
        return (other[before] if before else b"") + ids + (other[after] if after else b"")

    return Remembered(put_together, limit=400_000)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, key: str = "doc_id", rows_per_part: int = 8000) -> None:
    """Encodes every text (NULL: empty) without special tokens, appends ``end_id`` and writes the ids to ``path``.

    ``key`` is an integer column; rows without a key come first, rows with equal keys stand in the order of their ids' bytes.
    The vocabulary splits texts at white space, so words are encoded once and remembered.
    """
    spark, ends = docs.sparkSession, range_ends(docs, key, rows_per_part)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(model.value, kind)
        last = array(kind, [end_id]).tobytes()
        for batch in (some.iloc[at:at + DOCS_AT_ONCE] for some in batches for at in range(0, len(some), DOCS_AT_ONCE)):
            ids = [b"".join(map(words.__getitem__, text.replace("\n", " ").split(" "))) + last for text in batch["text"]]
            yield batch.drop(columns="text").assign(ids=ids)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, unnamed, doc_ids, ids, size = None, 0, 0, [], [], 0
        for batch in batches:
            for now, named, doc_id, own in zip(batch["part"], batch["named"], batch[key], batch["ids"], strict=True):
                if doc_ids and (now != part or size >= BLOCK_TOKENS):
                    yield pd.DataFrame([written_block(part, block, unnamed, doc_ids, ids)])
                    block, unnamed, doc_ids, ids, size = block + 1 if now == part else 0, 0, [], [], 0
                part = now
                unnamed += not named
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(own, kind).astype("<u4").tobytes())
                size += len(ids[-1]) // 4
        if doc_ids:
            yield pd.DataFrame([written_block(part, block, unnamed, doc_ids, ids)])

    kind = "H" if max(end_id, Tokenizer.from_str(model.value).get_vocab_size()) <= 0xFFFF else "I"  # two or four bytes an id between the tasks
    texts = docs.select(range_number(F.col(key), ends).alias("part"), F.col(key).isNotNull().alias("named"), F.coalesce(F.col(key).cast("bigint"), F.lit(0)).alias(key),
                        F.coalesce("text", F.lit("")).alias("text"))
    ids = texts.mapInPandas(encoded, f"part int, named boolean, `{key}` long, ids binary")
    ids.repartition("part").sortWithinPartitions("part", "named", key, "ids").mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Rows (key, start, tokens) of the documents in the files at ``path``; ``start`` counts the tokens of all documents before."""
    files = spark.read.schema(BLOCKS).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("all")).select(
        "part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = files.select("part", "block", "n_tokens").withColumn("inside", inside).join(parts, "part") \
        .select("part", "block", (F.col("before") + F.col("inside")).alias("first"))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens = np.frombuffer(row.ranking, "<u4")[unpacked(row.control, row.data, row.n_tokens)]
                ends = np.cumsum(np.frombuffer(row.lengths, "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = pd.array(np.frombuffer(row.doc_ids, "<i8"), "Int64")
                doc_ids[:row.unnamed] = pd.NA
                for some in np.array_split(np.arange(len(ends)), 1 + len(ends) // 1000):
                    yield pd.DataFrame({key: doc_ids[some], "start": row.first + starts[some],
                                        "tokens": [tokens[starts[i]:ends[i]].astype("<u4").tobytes() for i in some]})

    return files.join(F.broadcast(starts) if starts.count() <= 100_000 else starts, ["part", "block"]) \
        .mapInPandas(decoded, f"`{key}` long, start long, tokens binary")
