"""Words, shingles and identifier ranges shared by the corpus operators.

A word is a run of characters other than ASCII white space, in lower case. A shingle is five
consecutive words; a text with one to four words has one shingle, its whole word sequence, and a text
without words has none. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
ASCII_SPACE = " \t\n\x0b\f\r"
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The hashes of a text's shingles of ``width`` words in text order, repeats included, as an expression; NULL counts as empty."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(ASCII_SPACE))

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + at) for at in range(width)]))

    # As an item of an array the words are hashed once, not once for each shingle.
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    hashes = F.element_at(F.transform(F.array(words), hashed), 1)
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(hashes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (multiply and shift)."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit shingle hashes of one text, for use inside tasks."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        hashes = sum(hashes[i:i + n] * _ODD[i] for i in range(SHINGLE_WORDS))
    elif len(words):
        hashes = np.sum(hashes * _ODD[:len(words)], keepdims=True) + np.uint64(len(words))
    return np.unique(mixed(hashes))


def materialised(df: DataFrame) -> DataFrame:
    """The rows written once to the session's checkpoint folder, which every executor can read."""
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A materialised frame marked for broadcast if it has at most ``max_rows`` narrow rows; else it is joined by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def range_ends(df: DataFrame, key: str, rows_per_range: int, max_ranges: int = 50_000) -> list[int]:
    """Ascending key values that cut the table into ranges of about ``rows_per_range`` rows.

    Each value is the largest key of its range and occurs in the table. Reads only the key column.
    """
    n = df.select(key).count()
    ranges = max(1, min(max_ranges, -(-n // rows_per_range)))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = [F.percentile_approx(key, shares, 10 * ranges).alias("cuts")] if shares else []
    row = df.agg(F.max(key).alias("top"), *cuts).first()
    return sorted({*(row["cuts"] if shares else []), row["top"]} - {None})


def range_number(key: Column, ends: list[int]) -> Column:
    """The 0-based range that ``key`` falls in, by binary search; NULL falls in the first range."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))])
    bounds = F.array(*map(F.lit, ends)) if len(ends) < 200 else F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(ends)) & (F.try_element_at(bounds, at + step) < key), at + step).otherwise(at))


class Remembered(dict):
    """Looks up computed values; computes those it lacks, and starts anew when it holds ``limit`` of them."""

    def __init__(self, compute, limit: int = 500_000):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder, which the driver and all executors share."""
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
