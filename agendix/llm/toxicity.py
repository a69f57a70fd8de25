"""Toxicity by weak supervision.

Many simple voters look at a text: each word of a lexicon votes when it occurs, and patterns of lexicon words vote
for or against. A generative label model estimates from the votes of the whole corpus how accurate each
voter is and which voters repeat each other, and turns votes into posterior labels. A linear classifier
trained on posterior labels scores texts by all their words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendix.llm.linear import fitted, labelled_sample, scored, sigmoid
from agendix.llm.text import Remembered, materialised

STEM = 5
#: Enough codes that chance words of a text hardly ever share one with an insult.
CODE_BITS = 21
LETTERS = re.compile(r"[^\W\d_]+")
#: Runs in scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Han.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Shares of lexicon entries among all words and stems from which a text counts as dense.
DENSE = (0.002, 0.004)
#: The first voters are patterns, the others the words of the lexicon.
PATTERNS = 6


def code(word: str) -> int:
    """An even number that stands for the word; the next odd one stands for the word as a stem."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) >> (33 - CODE_BITS) << 1


#: Word: its code, and that of its stem, which it shares with words of other endings.
WORD_CODES = Remembered(lambda word: (code(word), code(word[:STEM]) + 1), limit=200_000)


def word_codes(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the codes of all its words and their stems: runs of letters, or pairs of neighbouring letters where a script has no spaces."""
    for text in texts:
        text, pairs = text.lower(), []
        if not text.isascii() and (runs := UNSPACED.findall(text)):
            pairs = [run[i:i + 2] for run in runs for i in range(max(1, len(run) - 1))]
            text = UNSPACED.sub(" ", text)
        words = LETTERS.findall(text) + pairs
        yield np.fromiter(chain.from_iterable(map(WORD_CODES.__getitem__, words)), np.int64, 2 * len(words))


def lexicon(rows: list[np.ndarray], labels: np.ndarray, least: int = 5) -> np.ndarray:
    """All word codes that mark toxic texts: frequent among them, rare elsewhere.

    A word that mostly occurs together with a chosen one adds nothing and is passed over, such as the other words
    of a text that was copied many times.
    """
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    in_toxic, in_clean = (texts_with_code(rows[i] for i in own) for own in (toxic, clean))
    frequent = np.flatnonzero(in_toxic >= least)
    share, other = in_toxic[frequent] / max(1, len(toxic)), in_clean[frequent] / max(1, len(clean))
    gain = np.where(share > 4 * other, share - other, 0)
    telling = (gain > 0) & (gain >= 0.05 * gain.max(initial=0))
    candidates, gain = frequent[telling], gain[telling]
    has = np.zeros((len(candidates), len(toxic)), bool)
    for text, i in enumerate(toxic):
        has[:, text] = np.isin(candidates, rows[i])
    chosen = []
    for word in np.lexsort((candidates % 2, -gain)):  # a stem only where it tells more than a word
        if all((has[word] & has[before]).sum() < 0.7 * min(has[word].sum(), has[before].sum()) for before in chosen):
            chosen.append(word)
    return candidates[chosen].astype(np.int64)


def texts_with_code(texts: Iterator[np.ndarray]) -> np.ndarray:
    """For every word code the number of texts that have it."""
    counts = np.zeros(1 << CODE_BITS, np.int32)
    for codes in texts:
        counts[np.unique(codes)] += 1
    return counts


class Places:
    """For every word code its place in the lexicon, or -1. Only the words are sent to tasks; each makes the table anew."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.table = np.full(1 << CODE_BITS, -1, np.int32)
        self.table[words] = np.arange(len(words))

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        return self.table[codes]

    def __reduce__(self):
        return Places, (self.words,)


def places(words: np.ndarray) -> Places:
    return Places(words)


def votes(codes: np.ndarray, place: Places) -> np.ndarray:
    """The voters that vote on one text, ascending: patterns of its lexicon words (none, one, several, sparse, dense, very dense), then the words."""
    used = place[codes]
    used = used[used >= 0]
    share = len(used) / max(1, len(codes))
    patterns = (not len(used), len(used) == 1, len(used) > 1, 0 < share < DENSE[0], share >= DENSE[0], share >= DENSE[1])
    return np.concatenate([np.flatnonzero(patterns), PATTERNS + np.unique(used)])


def vote_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Rows (votes, count): how many documents of the whole corpus got each combination of votes."""
    place = places(words)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(codes, place).astype("<i4").tobytes() for codes in word_codes(batch["text"])]})

    counts = materialised(docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(vote, "votes binary").groupBy("votes").count())
    # They are read in every round, so few of them should not lie in many partitions.
    return counts.coalesce(1 + counts.count() // 10_000)


def add_votes(sums: np.ndarray, cast: list[np.ndarray], clean: np.ndarray, toxic: np.ndarray) -> None:
    """Adds texts, weighted as clean and as toxic ones, to the sums of each pair of voters; the last voter votes on every text."""
    for own, *weights in zip(cast, clean, toxic, strict=True):
        own = np.append(own, sums.shape[1] - 1)
        sums[:, own[:, None], own] += np.array(weights)[:, None, None]


class LabelModel:
    """Chance of a toxic text given its votes.

    A voter that does not vote abstains and says nothing. Each one's accuracy, the share of its votes that are
    right, starts from labelled rows; expectation and maximisation then refine it over the corpus's votes, summed by pairs of voters where they lie,
    in which the labelled rows keep their labels and weigh as much as the rest, so that errors do not confirm themselves.
    Voters that agree beyond what the classes explain are correlated, and each one's weight is divided by the number
    of voters it repeats.
    """

    def __init__(self, counts: DataFrame, labelled_votes: list[np.ndarray], labels: np.ndarray, voters: int, rounds: int = 10):
        self.prior = (labels.sum() + 1) / (len(labels) + 10)
        known = np.zeros((2, voters + 1, voters + 1))
        add_votes(known, labelled_votes, 1 - labels, labels)
        self.learn(known)
        for _ in range(rounds):
            corpus = self.corpus_sums(counts)
            self.learn(known * (corpus[:, -1, -1].sum() / max(1, len(labels))) + corpus)

    def corpus_sums(self, counts: DataFrame) -> np.ndarray:
        """The sums of ``add_votes`` over the corpus, each text being toxic by its present chance."""
        evidence, prior, voters = self.evidence, self.prior, len(self.evidence)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((2, voters + 1, voters + 1))
            for batch in batches:
                cast, n = [np.frombuffer(x, "<i4") for x in batch["votes"]], batch["count"].to_numpy(float)
                # In steps of a power of two the sums are exact, and so the same in any order.
                toxic = np.round(posterior(cast, evidence, prior) * 2**20) / 2**20
                add_votes(sums, cast, n * (1 - toxic), n * toxic)
            filled = np.flatnonzero(sums)
            yield pd.DataFrame({"place": filled, "part": sums.ravel()[filled]})

        rows = counts.mapInPandas(add, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
        sums = np.zeros((2, voters + 1, voters + 1))
        sums.ravel()[rows["place"].to_numpy(np.int64)] = rows["part"].to_numpy(float)
        return sums

    def learn(self, sums: np.ndarray) -> None:
        """Accuracies (as the share of toxic texts among a voter's texts, one vote smoothed), correlations, and the evidence of each vote."""
        totals, single = sums[:, -1, -1], sums[:, -1, :-1]
        toxic_share = (single[1] + self.prior) / (single.sum(axis=0) + 1)
        agreeing = np.zeros(sums[0, :-1, :-1].shape)
        for total, own, pairs in zip(totals, single, sums[:, :-1, :-1], strict=True):
            products = pairs - np.outer(own, own) / max(total, 1e-9)
            spread = np.sqrt(np.maximum(np.diag(products), 0)) + 1e-3
            agreeing += np.clip(products / np.outer(spread, spread), 0, 1) * total / max(totals.sum(), 1)
        np.fill_diagonal(agreeing, 1)
        self.evidence = (log_odds(np.clip(toxic_share, 1e-3, 1 - 1e-3)) - log_odds(self.prior)) / agreeing.sum(axis=1)

    def posterior(self, cast: list[np.ndarray]) -> np.ndarray:
        return posterior(cast, self.evidence, self.prior)


def log_odds(share):
    return np.log(share / (1 - share))


def posterior(cast: list[np.ndarray], evidence: np.ndarray, prior: float) -> np.ndarray:
    return sigmoid(log_odds(prior) + np.array([evidence[own].sum() for own in cast]))


def with_votes(codes: np.ndarray, cast: np.ndarray) -> np.ndarray:
    """Features of the classifier: a text's distinct words, and its votes as features of their own at the end."""
    return np.concatenate([np.unique(codes), (1 << CODE_BITS) + cast]).astype(np.int32)


def classifier_features(words: np.ndarray):
    place = places(words)
    return lambda texts: (with_votes(codes, votes(codes, place)) for codes in word_codes(texts))


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Lexicon and weights, from at most ``max_rows`` rows of ``labels`` (doc_id, toxic 0 or 1) and the votes on all documents."""
    rows, marks = labelled_sample(docs, labels, "toxic", word_codes, max_rows)
    words = lexicon(rows, marks)
    place, voters = places(words), PATTERNS + len(words)
    cast = [votes(codes, place) for codes in rows]
    model = LabelModel(vote_counts(docs, words), cast, marks, voters)
    # Single words weigh little against votes, so that chance words of the sample do not decide.
    scale = np.append(np.full(1 << CODE_BITS, 0.1), np.ones(voters))
    for i, own in enumerate(cast):
        rows[i] = with_votes(rows[i], own)  # in place of the codes, so that the sample is held once
    return words, fitted(rows, model.posterior(cast), scale)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    return scored(docs, model[1], classifier_features(model[0]))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, key: str = "doc_id") -> DataFrame:
    """The documents whose score stays below ``threshold``, with all their columns."""
    words, weights = toxicity_model(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    features = classifier_features(words)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        limit = np.log(threshold / (1 - threshold))
        return pd.Series([shared.value[x].sum() + shared.value[-1] >= limit for x in features(texts)], dtype=bool)

    return docs.filter(~toxic(F.coalesce("text", F.lit(""))))
