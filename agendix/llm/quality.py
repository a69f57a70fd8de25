"""Text quality by naive Bayes support vectors.

Features are n-grams of word shapes: lists, shouting, stray signs and repeated words show in any language.
Each indicator counts with its log-count ratio, the logarithm of how much commoner it is among good texts than
among bad ones, and a linear hinge-loss model is fitted on these by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from agendix.llm.linear import FEATURE_BITS, fitted, labelled_sample, scored
from agendix.llm.text import Remembered

SHAPES = bytes(65 if 65 <= b <= 90 else 97 if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b for b in range(256))
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


#: The hash of a word's shape, in which runs of capitals, small letters, digits or one sign count once.
CODES = Remembered(lambda shape: zlib.crc32(RUNS.sub(rb"\1", shape)))


def shape_ngrams(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text its distinct hashed 1-, 2- and 3-grams of word shapes; a word that repeats the one before has a shape of its own."""
    for text in texts:
        encoded = text.encode("utf-8", "surrogatepass")
        words = encoded.split()
        shapes = np.fromiter(map(CODES.__getitem__, encoded.translate(SHAPES).split()), np.uint64, len(words))
        shapes[1:][np.fromiter(map(eq, words[1:], words), bool, max(0, len(words) - 1))] = 1
        grams, all_grams = np.zeros(len(shapes), np.uint64), []
        for n in range(min(3, len(shapes))):
            grams = (grams[:len(shapes) - n] + shapes[n:] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
            all_grams.append(grams >> np.uint64(64 - FEATURE_BITS))
        yield np.unique(np.concatenate(all_grams)).astype(np.int64) if all_grams else np.zeros(0, np.int64)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per feature the log of its smoothed share among label 1 over that among label 0."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for label in (0, 1):
        if own := [rows[i] for i in np.flatnonzero(labels == label)]:
            counts[label] += np.bincount(np.concatenate(own), minlength=1 << FEATURE_BITS)
    shares = counts / (counts.sum(axis=1, keepdims=True))
    return np.log(shares[1] / shares[0])


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Weights learned from at most ``max_rows`` rows of ``labels`` (doc_id, quality 0 or 1)."""
    rows, marks = labelled_sample(docs, labels, "quality", shape_ngrams, max_rows)
    return fitted(rows, marks.astype(float), log_count_ratios(rows, marks))


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    return scored(docs, weights, shape_ngrams)
