"""Operators whose results must not depend on how rows fall into partitions or on how long chains are."""

from pyspark.sql import functions as F
from agendix.operators.graph import connected
from agendix.operators.ordering import global_position


def test_positions_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(0, 60_000, 1, 16).select(F.xxhash64("id").alias("k"))
        got = [(r.k, r.n) for r in global_position(rows, [F.col("k")], "n").collect()]
        assert got == [(k, i + 1) for i, k in enumerate(sorted(r.k for r in rows.collect()))]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(1001, 1000), (1000, 1002)], "a long, b long")
    got = {r.node: r.root for r in connected(chain.union(other)).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in (1000, 1001, 1002)}
