"""Reproducible shuffle of a corpus into shards of equal row counts.

Every row has a global row number, and a keyed permutation of the numbers gives its place in the shuffled
corpus; shard and slot follow from the place by arithmetic. The permutation is a Feistel network over the
pairs (number div b, number mod b) of an a x b rectangle that just covers the n numbers. A number that lands
beyond n is permuted again until it lands inside (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 4


def permuted(number: Column, n: Column, seed: int = 0) -> Column:
    """A bijection of 0..n-1 onto itself.

    A walk visits each number outside at most once, so the a*b-n numbers outside bound its steps. Fewer than
    a of n numbers start a walk, which keeps the mean cost per row constant.
    """
    a = F.ceil(F.sqrt(n))
    b = F.floor((n + a - 1) / a)

    def once(x: Column) -> Column:
        keys = F.array(*[F.lit(seed * ROUNDS + i).cast("bigint") for i in range(ROUNDS)])

        def turn(pair: Column, key: Column) -> Column:
            left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], key), a), a)
            return F.struct(left.alias("left"), F.pmod(pair["right"] + F.pmod(F.xxhash64(left, key), b), b).alias("right"))

        start = F.struct(F.floor(x / b).alias("left"), F.pmod(x, b).alias("right"))
        return F.aggregate(keys, start, turn, lambda pair: pair["left"] * b + pair["right"])

    first = once(number)
    walk = F.aggregate(F.sequence(F.lit(1).cast("bigint"), a * b - n), first, lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(first < n, first).otherwise(walk)


def into_shards(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", buckets: int = 4096) -> DataFrame:
    """Adds ``shard`` (0 to ``shards``-1) and ``slot`` (0, 1, ... without gaps in each shard), in place of columns so named.

    Shards differ by one row at most. Rows are numbered by hash bucket of ``key``, then by ``key``, then by the
    other columns; the same rows, seed and shard count give the same places. Fully equal rows, such as repeated
    copies, get places of their own, and rows with a NULL key count like others. An empty table gives an empty result.
    """
    places = ["__bucket", "__before", "__total", "__row"]
    rows = docs.drop("shard", "slot").withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    in_order = Window.orderBy("__bucket")
    sizes = rows.groupBy("__bucket").count().select(
        "__bucket", (F.sum("count").over(in_order) - F.col("count")).alias("__before"),
        F.sum("count").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__total"))
    ties = [f.name for f in docs.schema if f.name not in (key, "shard", "slot") and isinstance(f.dataType, T.AtomicType)]
    numbered = rows.withColumn("__row", F.row_number().over(Window.partitionBy("__bucket").orderBy(key, *ties))) \
        .join(F.broadcast(sizes), "__bucket")  # at most one row for each bucket
    place = permuted(F.col("__before") + F.col("__row") - 1, F.col("__total"), seed)
    return numbered.withColumn("__place", place).withColumns({
        "shard": F.pmod("__place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("__place") / shards)}).drop("__place", *places)
