"""Row-level change feeds: de-duplication, change keys and merging into a snapshot.

A feed row is (seq, op, ts, actor, before, after). Redelivered rows repeat a seq with the same
content, so a feed is first reduced to one row per seq. Changes apply per key in seq order;
since INSERT and UPDATE replace the whole row with the after image and DELETE removes it, the
state after a feed is decided by each key's last change, found with an aggregate (``max_by``
on seq, computed partially on the map side, so a frequently changed key is cheap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per seq (rows sharing a seq are copies)."""
    return feed.dropDuplicates(["seq"])


def change_key(field: str = "id") -> Column:
    """The key a change applies to: the after image's, or the before image's for a DELETE."""
    return F.when(F.col("op") == "DELETE", F.col(f"before.{field}")).otherwise(F.col(f"after.{field}"))


def last_changes(feed: DataFrame, field: str = "id") -> DataFrame:
    """Per key: the op and after image of its highest-seq change, and that seq."""
    keyed = feed.withColumn("__key", change_key(field)).filter(F.col("__key").isNotNull())
    return keyed.groupBy("__key").agg(
        F.max_by(F.struct("op", "after"), F.col("seq")).alias("__last"), F.max("seq").alias("__seq"))


def merge_feed(snapshot: DataFrame, feed: DataFrame, field: str = "id") -> DataFrame:
    """Apply a (de-duplicated) change feed to a snapshot: one row per key present at the end."""
    last = last_changes(feed, field)
    kept = snapshot.join(last.select(F.col("__key").alias(field)), field, "left_anti")
    changed = last.filter(F.col("__last.op") != "DELETE").select("__last.after.*").select(*snapshot.columns)
    return kept.unionByName(changed)
