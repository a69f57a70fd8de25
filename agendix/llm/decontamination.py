"""Finding benchmark items inside corpus documents.

An item is contained in a document when the document has at least ``threshold`` of the item's distinct
shingles. Items are small and documents may be long, so whole-document signatures would drown an item. Instead
the items are partitioned by size: each keeps as many of its smallest shingle hashes (its MinHash sketch)
as its size demands. Of s shingles a document may lack s - ceil(threshold * s), so one hash more than that must
occur in every document that contains the item. Documents that have a sketch hash are candidates, and
exact shingle containment decides. An item of fewer than five words is one shingle of its own length, and documents are
searched for shingles of these lengths too.

Here words are runs of letters and digits, so that changed punctuation and line breaks do not hide an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import SHINGLE_WORDS, materialised, shingle_hashes, small_side

THRESHOLD = 0.75


def plain_shingles(text: Column, widths: list[int]) -> Column:
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    return F.array_distinct(F.concat(*[shingle_hashes(plain, width) for width in widths]))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", item: str = "item_id",
                    broadcast_bytes: int = 32_000_000) -> DataFrame:
    """Pairs (key, item, containment) of documents and the items they contain, each pair once.

    Texts without words, NULL included, contain nothing and are contained in nothing. Documents with equal keys count as one. Items of up
    to ``broadcast_bytes`` go to all tasks; more of them are matched by hash, and only candidate pairs meet with all their shingles.
    """
    words = F.size(F.filter(F.split(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " "), " "), lambda word: word != ""))
    sized = materialised(items.select(F.col(item).alias("__item"), F.least(words, F.lit(SHINGLE_WORDS)).alias("width"),
                                      F.array_sort(plain_shingles(F.col("text"), [SHINGLE_WORDS])).alias("shingles")).filter(F.size("shingles") > 0))
    widths = sorted({SHINGLE_WORDS, *(row.width for row in sized.select("width").distinct().collect())})  # at most five
    size = F.size("shingles")
    sketches = sized.select("__item", F.explode(F.slice("shingles", F.lit(1), size - F.ceil(size * F.lit(threshold)).cast("int") + 1)).alias("hash"))
    shingles = sized.select("__item", "shingles")
    found = docs.select(F.col(key), plain_shingles(F.col("text"), widths).alias("__found"))
    if (sized.agg(F.sum(size)).first()[0] or 0) * 16 <= broadcast_bytes:
        # The outer form adds no filter that would compute the shingles a second time.
        hashes = found.select(key, "__found", F.explode_outer("__found").alias("hash"))
        candidates = hashes.join(F.broadcast(sketches), "hash").join(F.broadcast(shingles), "__item")
    else:
        rows = materialised(found.withColumn("__row", F.monotonically_increasing_id()))
        pairs = rows.select("__row", F.explode("__found").alias("hash")).join(sketches, "hash").select("__row", "__item").distinct()
        candidates = pairs.join(shingles, "__item").join(rows, "__row")
    part = F.size(F.array_intersect("shingles", "__found")) / size
    return candidates.select(key, F.col("__item").alias(item), part.alias("containment")) \
        .filter(F.col("containment") >= threshold).distinct()


def without_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no item. Texts decide, so it does not matter whether documents have keys of their own."""
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    marked = docs.withColumn("__digest", digest)
    found = small_side(materialised(contained_items(marked, items, threshold, "__digest").select("__digest").distinct()))
    return marked.join(found, "__digest", "left_anti").select(*docs.columns)
