"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the ascending array of the k smallest distinct hashes of a text's shingles. The sketch of two
parts together is the k smallest of both sketches, so documents can be sketched in parts and sketches merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import shingle_hashes

SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of a text; NULL and texts without words have an empty one."""
    return smallest(shingle_hashes(text), k)


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of the union of two shingle sets."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of the union of two shingle sets, 0 to 1; 1 if both are empty."""
    union = merged(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below k, else from how far the k smallest hashes reach."""
    reach = F.element_at(a, -1) / F.lit(2.0 ** 64) + F.lit(0.5)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated part of a's shingles that b has too, 0 to 1; 1 if a is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def fingerprinted(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """One row per document: its key, ``sketch``, and the estimated number of ``distinct_shingles``."""
    sketches = docs.select(key, sketch(F.col(text), k).alias("sketch"))
    return sketches.withColumn("distinct_shingles", distinct_shingles(F.col("sketch"), k))
