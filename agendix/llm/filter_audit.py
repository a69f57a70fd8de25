"""How quality filters interact when they are applied one after another in any order.

The sets of filters applied so far form a lattice: 2^n states, joined by one edge for each filter that may come next. What a
filter removes depends only on the edge it is applied on, so every order of the filters is a path whose steps are read from
the edges. Counting the paths that reach an edge's start and leave its end gives the weight of the edge in the sum over all
orders, which is the filter's Shapley value times the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import materialised

COLUMNS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, {} shapley long"


def path_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every state of the lattice of ``n`` filters: the paths from the empty state to it, and from it to the full one."""
    reaching, leaving = np.zeros(1 << n, np.int64), np.zeros(1 << n, np.int64)
    reaching[0] = leaving[-1] = 1
    for state in range(1 << n):
        for one in (1 << i for i in range(n) if not state >> i & 1):
            reaching[state | one] += reaching[state]
    for state in reversed(range(1 << n)):
        for one in (1 << i for i in range(n) if not state >> i & 1):
            leaving[state] += leaving[state | one]
    return reaching, leaving


def audited_part(failing: np.ndarray, counts: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """The figures of all orders and steps, order by order.

    ``failing`` has the filters that a class of documents fails, as bits, ``counts`` a row for each class: its documents, and
    those of them whose loss is to be told apart.
    """
    states, one = np.arange(1 << n), 1 << np.arange(n)
    untouched = (states[:, None] & failing == 0).astype(np.int64)  # by state and class
    fails = (failing & one[:, None] != 0).astype(np.int64)  # by filter and class
    removed = np.einsum("sc,fc,cx->sfx", untouched, fails, counts)
    reaching, leaving = path_counts(n)
    weights = np.where(states[:, None] & one == 0, reaching[:, None] * leaving[states[:, None] | one], 0)
    orders = np.array(list(permutations(range(n))))
    steps = np.cumsum(1 << orders, axis=1)
    edges = removed[steps - (1 << orders), orders].reshape(len(orders) * n, -1)
    chosen = orders.ravel()
    return {"step": np.tile(np.arange(1, n + 1), len(orders)), "kept": (untouched @ counts[:, 0])[steps].ravel(), "removed": edges[:, 0],
            "redundant": (fails @ counts[:, 0])[chosen] - edges[:, 0], "unique_fails": ((failing == one[:, None]) @ counts[:, 0])[chosen],
            "lost": edges[:, 1:], "shapley": (weights * removed[:, :, 0]).sum(axis=0)[chosen]}


def filter_audit(rows: DataFrame, part: Column, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, with the documents the step keeps and removes.

    ``filters`` maps one-letter names to conditions under which a document fails; ``losses`` names further counts of removed
    documents, those that meet a condition. NULL conditions count as not met, NULL parts as the empty string. Each part has rows for
    all orders, zeros included; an empty table has none. The rows of a part come from the counts of at most 2^n classes.
    """
    names, lost_names, n = "".join(filters), list(losses), len(filters)
    failing = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    classes = rows.select(F.coalesce(part, F.lit("")).alias("part"), failing.alias("failing"), *[F.when(c, 1).otherwise(0).alias(x) for x, c in losses.items()]) \
        .groupBy("part", "failing").agg(F.count("*").alias("documents"), *[F.sum(x).alias(x) for x in losses])
    parts = classes.groupBy("part").agg(F.collect_list("failing").alias("failing"), F.collect_list(F.array("documents", *losses)).alias("counts"))
    schema = COLUMNS.format("".join(f"{x} long, " for x in losses))

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = np.repeat(["".join(x) for x in permutations(names)], n)
        for batch in batches:
            for row in batch.itertuples():
                figures = audited_part(np.array(row.failing), np.stack(row.counts), n)
                lost = dict(zip(lost_names, figures.pop("lost").T, strict=True))
                yield pd.DataFrame({"part": row.part, "filter_order": orders, **figures, **lost})[[x.split()[0] for x in schema.split(", ")]]

    return parts.mapInPandas(audited, schema)


def with_repeats(rows: DataFrame, digest: str, key: str, name: str) -> DataFrame:
    """Adds whether a row with a smaller key has the same digest.

    Rows with a NULL key have no place in the order: they repeat nothing and nothing repeats them. The first key of each digest
    is found by partial minimums and joined by digest and key, so that many equal texts never meet in one task.
    """
    rows = materialised(rows)
    firsts = rows.groupBy(digest).agg(F.min(key).alias(key)).filter(F.col(key).isNotNull()).withColumn("__first", F.lit(True))
    return rows.join(firsts, [digest, key], "left").withColumn(name, F.col(key).isNotNull() & F.col("__first").isNull()).drop("__first")
