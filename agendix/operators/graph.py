"""Connected components of large graphs.

``connected`` alternates two steps over the edges until nothing changes. The large-star step links
every neighbour above a node to the node's smallest neighbour, the small-star step does so for the neighbours below
and the node itself. Paths shrink to stars in a number of rounds that grows with the logarithm of their length.
Smallest neighbours are found by aggregates with map-side partial minimums, and each round cuts its lineage with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept(df: DataFrame) -> DataFrame:
    """The rows computed once: in the session's checkpoint folder, or cached where it has none."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df.cache()


def _pairs(df: DataFrame, *pairs: tuple[str, str], names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """For each row, one output row for each of the column pairs."""
    both = F.array(*[F.struct(F.col(x).alias(names[0]), F.col(y).alias(names[1])) for x, y in pairs])
    return df.select(F.inline(both))


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the undirected edges (a, b); root is the smallest node reachable."""
    pairs = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        both = _pairs(pairs, ("a", "b"), ("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = _pairs(both.filter("b > a").join(lowest, "a"), ("b", "low")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = kept(_pairs(large.join(lowest, "a"), ("a", "low"), ("b", "low")).filter("a != b").distinct())
        now = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return _pairs(pairs, ("a", "b"), ("b", "b"), names=("node", "root")).distinct()
        state = now


def components(edges: DataFrame, entity: str, key: str, label: str) -> DataFrame:
    """Per entity, the smallest ``label`` of its component (``lab``), where entities that share a key value are linked.

    ``edges`` has one row per (entity, key) link plus every entity's own ``label`` (rows with a
    NULL key keep the entity as a singleton).
    """
    links = edges.filter(F.col(key).isNotNull()).select(F.col(entity).alias("a"), key)
    firsts = links.groupBy(key).agg(F.min("a").alias("b"))
    roots = connected(links.join(firsts, key).select("a", "b"))
    labels = edges.groupBy(entity).agg(F.min(label).alias("lab"))
    placed = labels.join(roots.withColumnRenamed("node", entity), entity, "left").withColumn("root", F.coalesce("root", entity))
    return placed.select(entity, "root").join(placed.groupBy("root").agg(F.min("lab").alias("lab")), "root").select(entity, "lab")
