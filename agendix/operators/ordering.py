"""Global positions without a single-partition window.

Rows are range-partitioned by the sort key and written once with the number of their partition, so that the
partition row counts and the rows agree. The counts (one row per partition) give each partition's offset by a
running sum. The work stays spread over all partitions whatever the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendix.operators.graph import kept


def global_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """Adds a 1-based position by ``order`` (which must be unique) across range partitions."""
    keyed = df.withColumn("__sk", F.struct(*order))
    parts = kept(keyed.repartitionByRange("__sk").withColumn("__p", F.spark_partition_id()))
    counts = parts.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.sum("__n").over(Window.orderBy("__p")) - F.col("__n"))
    local = parts.withColumn("__r", F.row_number().over(Window.partitionBy("__p").orderBy("__sk")))
    out = local.join(F.broadcast(offsets.select("__p", "__off")), "__p")  # one row for each partition
    return out.withColumn(name, F.col("__off") + F.col("__r")).drop("__sk", "__p", "__r", "__off").orderBy(name)


def sum_before(df: DataFrame, key: str, order: str, value: str, name: str, width: int) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same ``key`` with a smaller ``order``, a whole number.

    The order is cut into stretches of ``width``. Sums of whole stretches come from partial sums, so the rows of a frequent key are
    shared between as many tasks as it has stretches.
    """
    cut = df.withColumn("__stretch", F.floor(F.col(order) / width))
    whole = cut.groupBy(key, "__stretch").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(key).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(key, "__stretch", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__earlier"))
    inside = Window.partitionBy(key, "__stretch").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    out = cut.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(whole, [key, "__stretch"])
    return out.withColumn(name, F.col(name) + F.col("__earlier")).drop("__stretch", "__earlier")
