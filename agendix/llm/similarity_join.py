"""Exact similarity join of documents on their shingle sets, by a prefix tree.

Two documents are linked when they share at least 75 % of the union of their sets. The join has three steps:

1. All shingles are counted over the corpus, those that very many documents have from counts within batches. A document whose shingles mostly occur nowhere else cannot be linked
   and drops out; most do.
2. Of the others, two linked documents share one of their rarest shingles: of n shingles a partner may lack a quarter.
   Documents that share such a shingle, directly or through others, form a group.
3. In each group the sets are stored in one global order as a prefix tree: a path is compared once for all the sets
   below it, and left as soon as it lacks more of the query's shingles than a link allows.

Documents with equal sets are one set throughout, and sets that are already connected are not compared, so groups of many
copies cost little. Sets and shingles are identified by 64-bit hashes. Groups beyond ``BLOCK`` sets are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import materialised, mixed, shared_folder, shingle_set, small_side
from agendix.operators.graph import connected

BLOCK = 4000
SHINGLES_PER_BIN = 4_000_000
DOCS_AT_ONCE = 2000
COMMON_SHARE = 200  # a shingle is common in a batch where one of so many sets has it
COMMON_SHINGLES = 500_000
COMMON_HOLDERS = 10_000
PACKED = "bin int, sets binary, sizes binary, counts binary, shingles binary, commonness binary"
LOW_BITS = 48


def set_id(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mixed(np.sum(mixed(shingles + np.uint64(1)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def packed(bins: np.ndarray, sets: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, commonness: np.ndarray) -> Iterator[dict]:
    """Rows of PACKED, one for each bin, from parallel arrays with one entry for each shingle of a set; six bytes a shingle."""
    order = np.lexsort((sets, bins))
    bins, sets, sizes, shingles, commonness = (x[order] for x in (bins, sets, sizes, shingles, commonness))
    edges = np.flatnonzero(np.diff(bins, prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        starts = np.flatnonzero(np.append(True, sets[lo + 1:hi] != sets[lo:hi - 1]))
        yield {"bin": int(bins[lo]), "sets": sets[lo:hi][starts].tobytes(), "sizes": sizes[lo:hi][starts].astype("<u4").tobytes(),
               "counts": np.diff(starts, append=hi - lo).astype("<u4").tobytes(),
               "shingles": shingles[lo:hi].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW_BITS // 8].tobytes(),
               "commonness": commonness[lo:hi].astype(np.uint8).tobytes() if commonness.any() else b""}


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets, sizes, shingles (low bits) and commonness, one entry for each shingle; a set that several rows hold whole counts once."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    sets, counts = joined("sets", "<i8"), joined("counts", "<u4")
    low = np.zeros((int(counts.sum()), 8), np.uint8)
    low[:, :LOW_BITS // 8] = joined("shingles", np.uint8).reshape(-1, LOW_BITS // 8)
    common = joined("commonness", np.uint8)
    return np.repeat(sets, counts), np.repeat(joined("sizes", "<u4"), counts), low.view("<u8").reshape(-1), common


def documents_as_sets(docs: DataFrame, key: str) -> DataFrame:
    """Rows (key, set_id, n_shingles, common); set_id is NULL for texts without words.

    ``common`` names the shingles that many sets of a batch have, and how many do; it stands on one row of the batch.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch[at:at + DOCS_AT_ONCE]
                own, found = {}, []
                for text in part["text"]:
                    shingles = shingle_set(text)
                    found.append((set_id(shingles) if len(shingles) else None, len(shingles)))
                    own[found[-1][0]] = shingles
                names, holders = np.unique(np.concatenate(list(own.values())), return_counts=True)
                many = holders >= max(2, len(own) // COMMON_SHARE)
                common = [{"shingle": int(x), "holders": int(n)} for x, n in zip(names[many].view(np.int64), holders[many], strict=True)]
                yield pd.DataFrame({key: part[key], "set_id": pd.array([x[0] for x in found], "Int64"), "n_shingles": [x[1] for x in found],
                                    "common": [common] + [None] * (len(part) - 1)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(
        measured, f"`{key}` {kind}, set_id long, n_shingles long, common array<struct<shingle: long, holders: long>>")


def common_shingles(known: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that very many sets have, ascending, and the logarithm of how many do.

    Each stands for at least ``total / COMMON_SHINGLES`` of all ``total`` shingles, so there are at most COMMON_SHINGLES of them. A shingle that
    is in more than one of COMMON_SHARE sets is common in some batch and thus counted here.
    """
    counts = known.select(F.inline("common")).groupBy("shingle").agg(F.sum("holders").alias("holders"))
    rows = counts.filter(F.col("holders") >= max(COMMON_HOLDERS, -(-total // COMMON_SHINGLES))).toPandas()
    names = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], np.ceil(np.log2(rows["holders"].to_numpy(np.float64)[order]) * 3).astype(np.uint8)


def shared_shingles(docs: DataFrame, bins: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows of PACKED by set: the shingles of each set that other sets have too, with the logarithm of how many do.

    The sets of a shingle meet in its bin to be counted. Those of the ``common`` shingles are known to be many, so they go to
    bins of their own, below zero, over which both the set and the shingle spread them.
    """
    shared_common = docs.sparkSession.sparkContext.broadcast(common)

    def by_shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, commonness = shared_common.value
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                own = {set_id(x): x for text in batch["text"][at:at + DOCS_AT_ONCE] if len(x := shingle_set(text))}
                if own:
                    lengths = np.array([len(x) for x in own.values()])
                    shingles = np.concatenate(list(own.values()))
                    sets, sizes = np.repeat(np.array(list(own), np.int64), lengths), np.repeat(lengths, lengths)
                    place = bin_of(shingles, bins)
                    many = np.zeros(len(sets), np.uint8)
                    if len(names):
                        at_name = np.minimum(np.searchsorted(names, shingles), len(names) - 1)
                        many = np.where(names[at_name] == shingles, commonness[at_name], 0).astype(np.uint8)
                    spread = -1 - bin_of(mixed(shingles ^ sets.view(np.uint64)), bins)
                    yield pd.DataFrame(list(packed(np.where(many > 0, spread, place), sets, sizes,
                                                   np.where(many > 0, named_in(shingles, place), shingles), many)))

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        place = int(rows["bin"].iloc[0])
        sets, sizes, low, common = unpacked(rows)
        order = np.lexsort((sets, low))
        sets, sizes, low = sets[order], sizes[order], low[order]
        new = np.append(True, (low[1:] != low[:-1]) | (sets[1:] != sets[:-1]))  # copies in several rows count once
        if place < 0:
            out = packed(sets[new] % bins, sets[new], sizes[new], low[new], common[order][new])
        else:
            sets, sizes, low = sets[new], sizes[new], low[new]
            starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            holders = np.repeat(counts := np.diff(starts, append=len(low)), counts)
            kept = holders > 1
            out = packed(sets[kept] % bins, sets[kept], sizes[kept], named_in(low[kept], place), np.ceil(np.log2(holders[kept]) * 3)) \
                if kept.any() else ()
        return pd.DataFrame(list(out), columns=[x.split()[0] for x in PACKED.split(", ")])

    return docs.select("text").mapInPandas(by_shingle, PACKED).groupBy("bin").applyInPandas(counted, PACKED)


def bin_of(shingles: np.ndarray, bins: int) -> np.ndarray:
    """An even choice of a bin by the upper half of each shingle."""
    return ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)


def named_in(shingles: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """The low bits of shingles, told apart by their bins: equal low bits of two bins differ again."""
    low = shingles & np.uint64((1 << LOW_BITS) - 1)
    return low ^ (np.atleast_1d(place).astype(np.uint64) * np.uint64(0x9E3779B97F4A) & np.uint64((1 << LOW_BITS) - 1))


def possible_partners(shared: DataFrame) -> DataFrame:
    """Rows (set_id, n, shingles, rarest) of the sets that share enough to be linked at all.

    ``shingles`` are the shared ones, commonest first; ``rarest`` are those of which every partner has at least one.
    """
    def selected(rows: pd.DataFrame) -> pd.DataFrame:
        sets, sizes, low, common = unpacked(rows)
        order = np.lexsort((low, -common.astype(np.int64), sets))
        sets, sizes, low = sets[order], sizes[order], low[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
        out = []
        for lo, hi in zip(starts, np.append(starts[1:], len(sets)), strict=True):
            spare = (hi - lo) - -(-3 * int(sizes[lo]) // 4)
            if spare >= 0:
                out.append((sets[lo], sizes[lo], common[order[lo:hi]].tobytes(), low[lo:hi].tobytes(), low[hi - spare - 1:hi]))
        return pd.DataFrame(out, columns=["set_id", "n", "commonness", "shingles", "rarest"])

    return shared.groupBy("bin").applyInPandas(selected, "set_id long, n long, commonness binary, shingles binary, rarest array<long>")


class PrefixTree:
    """Distinct sets as ascending paths in a tree, cut into levels of some depths each; a node holds what its sets share of a level.

    ``paths`` are in lexicographic order, so the sets below a node stand together. ``sizes`` count whole sets, of which a path has
    the part that other sets have too.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, vocabulary: int):
        self.paths, self.sizes = paths, sizes.astype(np.int64)
        self.has = np.zeros(vocabulary + 1, np.int32)  # the last place stands for the end of a path
        lengths = np.array([len(x) for x in paths])
        flat, begins = np.concatenate([*paths, [vocabulary]]), np.cumsum(lengths) - lengths
        common = np.zeros(len(paths), np.int64)
        for i in range(1, len(paths)):
            n = min(lengths[i - 1], lengths[i])
            differ = paths[i - 1][:n] != paths[i][:n]
            common[i] = differ.argmax() if differ.any() else n
        self.levels, node, top = [], np.zeros(len(paths), np.int64), 0
        while top < lengths.max():
            bottom = max(top + 32, top * 5 // 4)
            reach = np.minimum(lengths, bottom)
            sets = np.flatnonzero(lengths > top)
            new = common[sets] < np.maximum(reach[sets], reach[sets - 1])
            new[0] = True
            starts = np.flatnonzero(new)
            first, parent = sets[starts], node[sets[starts]]
            node[sets] = np.cumsum(new) - 1
            places = np.arange(top, bottom)
            inside = places < reach[first, None]
            ended = sets[lengths[sets] <= bottom]
            self.levels.append({
                "parent": parent, "shingles": flat[np.where(inside, begins[first, None] + places, -1)].astype(np.int32),
                "depth": reach[first], "last": flat[begins[first] + reach[first] - 1], "ended": ended, "ended_at": node[ended],
                "smallest": np.minimum.reduceat(self.sizes[sets], starts), "best": np.maximum.reduceat((7 * lengths - 3 * self.sizes)[sets], starts)})
            top = bottom

    def partners(self, query: int) -> np.ndarray:
        """All sets linked with the query, and perhaps itself: at least 3/7 of both sizes together in common, which is 75 % of the union.

        The overlap with the query is counted once for all sets below a node. They are left when neither the rest of the query nor
        the rest of their own paths can bring enough.
        """
        mine, size = self.paths[query], self.sizes[query]
        self.has[mine] = 1
        found, before, stays = [], np.zeros(1, np.int64), np.ones(1, bool)
        for level in self.levels:
            nodes = np.flatnonzero(stays[level["parent"]])
            if not len(nodes):
                break
            shared = self.has[level["shingles"][nodes]].sum(axis=1) + before[level["parent"][nodes]]
            before, stays = np.zeros(len(level["parent"]), np.int64), np.zeros(len(level["parent"]), bool)
            before[nodes] = shared
            ended = level["ended"]
            found.append(ended[7 * before[level["ended_at"]] >= 3 * (size + self.sizes[ended])])
            most = shared + len(mine) - np.searchsorted(mine, level["last"][nodes], "right")
            stays[nodes] = (4 * most >= 3 * size) & (7 * most >= 3 * (size + level["smallest"][nodes])) \
                & (7 * (shared - level["depth"][nodes]) + level["best"][nodes] >= 3 * size)
        self.has[mine] = 0
        return np.concatenate(found)


def links_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect exactly the sets of a group that are connected."""
    shingles = [np.frombuffer(x, "<i8") for x in rows["shingles"]]
    common = np.concatenate([np.frombuffer(x, np.uint8) for x in rows["commonness"]])
    names, first, places = np.unique(np.concatenate(shingles), return_index=True, return_inverse=True)
    rank = np.empty(len(names), np.int64)
    rank[np.lexsort((names, -common[first].astype(np.int64)))] = np.arange(len(names))
    # Sets have their shingles by falling commonness, equal ones by name, and so by ascending rank.
    paths = np.split(rank[places], np.cumsum([len(x) for x in shingles])[:-1])
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    sets = rows["set_id"].to_numpy()[order]
    tree = PrefixTree([paths[i] for i in order], rows["n"].to_numpy()[order], len(names))
    group, links = np.arange(len(sets)), []
    waiting = np.ones(len(sets), bool)
    while True:
        # Of two unconnected sets one lies outside the largest connected part, so the sets inside need no search of their own.
        outside = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(outside):
            return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        query = outside[0]
        waiting[query] = False
        partners = tree.partners(query)
        parts, one_of_each = np.unique(group[partners], return_index=True)
        links += [(sets[query], sets[other]) for other in partners[one_of_each] if group[other] != group[query]]
        group[np.isin(group, parts)] = group[query]


def connected_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows (key, n_shingles, component_id): the size of each document's shingle set and the smallest key reachable by links.

    Texts without words, NULL included, have an empty set and are linked with nothing. Shorter texts than a shingle are linked with
    those of the same words. Copies count as linked. Every row of ``docs`` gives one row; keys must not be NULL.
    """
    known = materialised(documents_as_sets(docs, key))  # holds the common shingles of every batch as well
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    sets = materialised(possible_partners(shared_shingles(docs, 1 + total // SHINGLES_PER_BIN, common_shingles(known, total))))
    rarest = sets.select("set_id", F.explode("rarest").alias("shingle"))
    firsts = rarest.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = materialised(connected(rarest.join(firsts, "shingle").select(F.col("set_id").alias("a"), "b")))
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = sets.select("set_id", "n", "commonness", "shingles").join(groups.withColumnRenamed("node", "set_id"), "set_id").join(blocks, "root")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    in_pairs = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    links = in_pairs.groupBy("root", "low", "high").applyInPandas(links_in_group, "a long, b long")
    roots = connected(links).withColumnRenamed("node", "set_id")
    # Sets without links and texts without words stand alone; the latter are kept apart by their own keys.
    named = known.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.filter("root is not null").groupBy("root").agg(F.min(key).alias("component_id"))
    return named.join(least, "root", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def without_near_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each class of linked ones: that with the smallest key, NULL last.

    Rows are told apart by numbers of their own, so repeated rows, and rows with one key or none, count as documents like all others.
    """
    spark, number = docs.sparkSession, "__row"
    folder = shared_folder(spark, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = connected_documents(rows, number)
    several = classes.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1")
    members = classes.join(several, "component_id").join(rows.select(number, key), number)
    members = materialised(members.select("component_id", number, F.struct(F.col(key).isNull(), key, number).alias("place")))
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    copies = members.join(first, "component_id").filter(F.col("place") != F.col("first")).select(number)
    return rows.join(small_side(materialised(copies)), number, "left_anti").select(*docs.columns)
