"""Mixing sources to target weights with repeated and sampled documents.

Each source gets a number of words to contribute. Documents whose expected number of copies is one or more
get their whole copies for certain; the rest of the target comes from a Pareto order sample: documents are
ranked by the odds of a random number divided by the odds of their inclusion, and the first ones are
taken until the source's words reach its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendix.llm.text import materialised, small_side

RANK_BUCKETS = 1 << 16


def source_targets(sizes: DataFrame, total_share: float = 1.0, max_copies: int = 2) -> DataFrame:
    """Adds ``target`` to rows (__source, source_size, weight).

    The sources share ``total_share`` times all sizes by weight. No target exceeds ``max_copies`` times its
    source's size; what is cut off goes to the others by weight, until none is above. That is one level L with
    target = min(L * weight, cap), found by sorting the sources by cap / weight.
    """
    cap = F.col("source_size") * max_copies
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up_to = Window.orderBy(cap / F.col("weight"), "__source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(cap).over(up_to), F.lit(0))
    level = (F.sum("source_size").over(whole) * F.lit(total_share) - full) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(up_to), F.lit(0)))
    # Leaving out a source whose cap is below its share lifts the level for the others, leaving out any other lowers it.
    shared = F.max("__level").over(whole) * F.col("weight")
    return sizes.withColumn("__level", level).withColumn("target", F.least(shared, cap).cast("double")).drop("__level")


def mixed(docs: DataFrame, size: Column, weights: DataFrame, total_share: float = 1.0, max_copies: int = 2, seed: int = 0,
          preference: Column | None = None, key: str = "doc_id") -> DataFrame:
    """Adds ``copies`` (0 to ``max_copies``), ``source_size`` and ``target`` to each document, in place of columns so named.

    ``size`` counts a document's words, ``weights`` has (source, weight) with a positive weight for each source; NULL is a
    source of its own. ``preference`` makes some documents of a source likelier than others (default: all alike). Each
    source's words end within half a document of its target where its documents allow it. Rows with equal keys are
    taken or left together. An empty table gives an empty result.
    """
    docs = docs.drop("copies", "source_size", "target")
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("__source")  # NULL joins too
    liking = (F.lit(1.0) if preference is None else preference.cast("double")).alias("__liking")
    sized = materialised(docs.select(key, name, size.cast("bigint").alias("size"), liking))
    sizes = sized.groupBy("__source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("__liking")).alias("__liked"))
    targets = small_side(materialised(source_targets(sizes.join(weights.select(name, "weight"), "__source"), total_share, max_copies)))

    def ranked(rows: DataFrame) -> DataFrame:
        """Certain copies, Pareto rank and the rank's bucket; the rank is NULL where no further copy is possible."""
        expected = F.coalesce(F.try_divide(F.col("target") * F.col("__liking"), F.col("__liked")), F.lit(0.0))
        chance = F.col("__expected") - F.col("__certain")
        u = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return rows.withColumn("__expected", F.least(expected, F.lit(float(max_copies)))) \
            .withColumn("__certain", F.floor("__expected")) \
            .withColumn("__rank", F.when(chance > 0, (u / (1 - u)) * (1 - chance) / chance)) \
            .withColumn("__bucket", F.floor(F.col("__rank") / (1 + F.col("__rank")) * RANK_BUCKETS))

    ranks = ranked(sized.join(targets, "__source"))
    # Running sums over the buckets of a source show in which one its words reach the target ...
    source = Window.partitionBy("__source")
    words = ranks.groupBy("__source", "__bucket").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("__certain")).alias("certain"), F.first("target").alias("target"))
    sums = words.withColumn("open", F.col("target") - F.sum("certain").over(source)).filter("__bucket is not null") \
        .withColumn("reached", F.sum("words").over(source.orderBy("__bucket")))
    enough = F.col("reached") >= F.col("open")
    cuts = sums.groupBy("__source").agg(
        F.coalesce(F.min(F.when(enough, F.col("__bucket"))), F.lit(RANK_BUCKETS + 1)).alias("__cut"),
        F.max(F.when(enough, F.col("open") - F.col("reached") + F.col("words"))).alias("__open"))
    cuts = small_side(materialised(cuts))
    # ... and sums over the documents of that bucket alone find the last one that brings the source nearer to it.
    edge = ranks.join(cuts, "__source").filter("__bucket = __cut")
    by_rank = edge.groupBy("__source", "__rank", "__open").agg(F.sum("size").alias("size")) \
        .withColumn("reached", F.sum("size").over(source.orderBy("__rank")))
    last = by_rank.filter("reached - size / 2 <= __open").groupBy("__source").agg(F.max("__rank").alias("__last"))
    settled = small_side(materialised(targets.join(cuts, "__source", "left").join(last, "__source", "left")))
    taken = (F.col("__bucket") < F.col("__cut")) | ((F.col("__bucket") == F.col("__cut")) & (F.col("__rank") <= F.col("__last")))
    copies = F.col("__certain") + F.coalesce(taken, F.lit(False)).cast("int")
    return ranked(docs.withColumns({"__source": name, "__liking": liking}).join(settled, "__source")) \
        .select(*docs.columns, copies.cast("int").alias("copies"), "source_size", "target")
