"""Phrase collocations: words that stand together more often than their single frequencies explain.

Every place in a text starts a suffix, of which the first few words matter. Suffixes are counted where they lie and sent by their
leading words to bins, one entry for each number of leading words, so that a frequent word or word pair never gathers in one bin.
A bin sorts its suffixes by a three-way quicksort that goes word by word: the suffixes equal to the pivot are sorted on by
the next word, down to the full depth, where their number is the phrase's count. Partitions with too few suffixes are left at once,
and so are single suffixes that a rough count shows to be too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from agendix.llm.text import materialised, mixed

ENDS = b".,;:!?\n\v\f\r"
#: Lower-case letters, one sign for every end of a piece, blanks for tabs.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(ENDS))
BYTES_AT_ONCE = 1 << 22
BYTES_PER_BIN = 1 << 23
#: Code of an end of a piece, and of the place after a phrase's last word.
END = 0


def local_phrases(text: bytes, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text, its distinct phrases as rows of word codes filled up with ``END``, and how often each occurs."""
    codes, words = pd.factorize(np.array([b".", *text.translate(FOLDED).replace(b".", b" . ").split()], object))
    rank, table, phrases, counts = np.zeros(len(codes), np.int64), np.zeros((1, 0), np.int64), [], []
    starts = np.arange(len(codes))
    for length in range(1, longest + 1):
        # A phrase is the rank of its first words and one word more.
        starts = starts[starts + length <= len(codes)]
        starts = starts[codes[starts + length - 1] != END]
        found, place, n = np.unique(rank[starts] * len(words) + codes[starts + length - 1], return_inverse=True, return_counts=True)
        rank[starts] = place
        table = np.column_stack([table[found // len(words)], found % len(words)])
        phrases.append(np.pad(table, ((0, 0), (0, longest - length))))
        counts.append(n)
    return words, np.concatenate(phrases).astype(np.int32), np.concatenate(counts)


def routed(text: bytes, longest: int, bins: int) -> Iterator[dict]:
    """One row for each bin with the phrases that belong there and the words they use."""
    words, phrases, counts = local_phrases(text, longest)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[END] = 0
    mix = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        mix = mixed(mix + hashes[column])
    place = ((mix >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(bins + 1))
    for number in np.flatnonzero(np.diff(edges)):
        own = order[edges[number]:edges[number + 1]]
        used, codes = np.unique(np.append(phrases[own].T, END), return_inverse=True)
        width = "<u2" if len(used) <= 1 << 16 else "<u4"
        yield {"bin": number, "words": b" ".join(words[used]), "phrases": codes[:-1].astype(width).tobytes(), "counts": counts[own].astype("<i4").tobytes()}


def possibly_frequent(phrases: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """Whether each row's phrase may occur ``least`` times: sums over hashes of phrases are never below the phrase's own sum."""
    mix = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        mix = mixed(mix + column.astype(np.uint64) + np.uint64(1))
    place = (mix >> np.uint64(64 - 22)).astype(np.int64)
    return np.bincount(place, counts)[place] >= least


def frequent_phrases(phrases: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Phrases that occur at least ``least`` times, with their counts, by three-way quicksort of pointers to the rows."""
    waiting = [(np.arange(len(phrases)), 0)] if counts.sum() >= least else []
    while waiting:
        pointers, depth = waiting.pop()
        if depth == phrases.shape[1]:
            yield phrases[pointers[0]], counts[pointers].sum()
            continue
        word = phrases[pointers, depth]
        pivot = word[len(word) // 2]
        for part, deeper in ((pointers[word < pivot], depth), (pointers[word == pivot], depth + 1), (pointers[word > pivot], depth)):
            if counts[part].sum() >= least:
                waiting.append((part, deeper))


def phrase_counts(docs: DataFrame, longest: int, least: int, lang: str, text: str) -> DataFrame:
    """Rows (lang, phrase, words, n) of all phrases that occur at least ``least`` times; rows without a phrase carry numbers of words."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    bins = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_BIN

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby("lang")["text"]:
                size = own.map(len).cumsum() // BYTES_AT_ONCE
                for _, some in own.groupby(size):
                    if rows := list(routed(b".".join(some), longest, bins)):
                        yield pd.DataFrame(rows).assign(lang=name)[["lang", "bin", "words", "phrases", "counts"]]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        own = [x.split(b" ") for x in rows["words"]]
        stored = [np.frombuffer(x, "<u2" if len(used) <= 1 << 16 else "<u4").reshape(longest, -1).T for x, used in zip(rows["phrases"], own, strict=True)]
        codes, words = pd.factorize(np.array([b".", *(word for some in own for word in some)], object))
        first = np.cumsum([1, *map(len, own)])
        phrases = np.concatenate([codes[x.astype(np.int64) + at] for x, at in zip(stored, first, strict=False)])
        counts = np.frombuffer(b"".join(rows["counts"]), "<i4").astype(np.int64)
        single = counts[phrases[:, 1:].sum(axis=1) == END].sum()
        likely = possibly_frequent(phrases, counts, least)
        found = [(b" ".join(words[x[x != END]]), np.count_nonzero(x), n) for x, n in frequent_phrases(phrases[likely], counts[likely], least)]
        return pd.DataFrame([(None, 0, single), *found], columns=["phrase", "words", "n"]).assign(lang=rows["lang"].iloc[0])[["lang", "phrase", "words", "n"]]

    sent = texts.mapInPandas(send, "lang string, bin int, words binary, phrases binary, counts binary")
    counted = sent.groupBy("lang", "bin").applyInPandas(count, "lang string, phrase binary, words int, n long")
    return counted.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words by score.

    Letters A-Z count as lower case; phrases do not reach over ``.,;:!?`` or line ends. ``a`` is how often the phrase occurs, ``l``
    and ``r`` how often the parts of its weakest cut do, ``n`` how many words the language has, and the score is the whole part of
    10^6 * a^2 / (l * r). A phrase is left out when a longer one that contains it has ``absorbed`` percent of its occurrences.
    A NULL language counts as ``und``; NULL and empty texts have no words.
    """
    known = materialised(phrase_counts(docs, longest, least, lang, text))
    totals = known.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = known.filter("phrase is not null")
    candidates = phrases.filter("words > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").cast("decimal(13,0)").alias(count))
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(13,0)) * cast(a as decimal(13,0)))) div (l * r)")
    weakest = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' '))))")
    longer = candidates.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    best_first = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of each of many shares come first, so that no task sorts all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best_first))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first))).filter(F.col("rank") <= top)
    number = lambda name: F.col(f"cut.{name}").cast("bigint").alias(name)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", number("l"), number("r"), "n", number("score"))
