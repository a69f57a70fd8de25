"""Linear text classifiers over hashed indicator features, fitted on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import materialised

FEATURE_BITS = 18
Features = Callable[[list[str]], Iterator[np.ndarray]]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, features: Features, max_rows: int, key: str = "doc_id") -> tuple[list[np.ndarray], np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents, chosen by a hash of their keys."""
    chosen = labels.select(key, F.col(label).cast("int").alias("__label")).dropna().orderBy(F.xxhash64(key), "__label").limit(max_rows)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["__label"], "features": [x.astype("<i4").tobytes() for x in features(batch["text"])]})

    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    found = materialised(texts.join(F.broadcast(chosen), key).select("__label", "text").mapInPandas(extract, "label int, features binary"))
    # They come in a few parts, one after another, so that Spark's driver never holds copies of the whole sample.
    parts = found.coalesce(1 + max_rows // 2_000).toLocalIterator()
    rows = sorted((row["label"], bytes(row["features"])) for row in parts)  # the same model however the rows arrive
    return [np.frombuffer(x, "<i4") for _, x in rows], np.array([mark for mark, _ in rows], np.int64)


def hinge_weights(rows: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, scale: np.ndarray, epochs: int = 12, seed: int = 0) -> np.ndarray:
    """Support vector weights by dual coordinate descent: one dual variable a row, kept in 0..cost.

    A row's features have the values ``scale``; the last weight is the bias.
    """
    weights, duals = np.zeros(len(scale) + 1), np.zeros(len(rows))
    norms = np.array([1 + np.square(scale[x]).sum() for x in rows])
    for order in map(np.random.default_rng(seed).permutation, [len(rows)] * epochs):
        for i in order:
            x, y = rows[i], signs[i]
            margin = y * (weights[x] @ scale[x] + weights[-1])
            dual = min(max(duals[i] + (1 - margin) / norms[i], 0.0), costs[i])
            if step := dual - duals[i]:
                weights[x] += step * y * scale[x]
                weights[-1] += step * y
                duals[i] = dual
    return np.append(weights[:-1] * scale, weights[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibration(margins: np.ndarray, chances: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (logistic regression by Newton steps, lightly damped)."""
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ line)
        slope = x.T @ (p - chances) + 1e-2 * (line - [1.0, 0.0])
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return max(float(line[0]), 1e-3), float(line[1])


def fitted(rows: list[np.ndarray], chances: np.ndarray, scale: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights and bias whose sigmoid is the chance of label 1, from rows with a chance of label 1 each.

    A quarter of the rows is held back to calibrate the margins. Without rows of both kinds the score is constant.
    """
    signs, held = np.where(chances >= 0.5, 1.0, -1.0), np.arange(len(rows)) % 4 == 3
    if len(np.unique(signs[~held])) < 2:
        rate = (chances.sum() + 1) / (len(rows) + 2)
        return np.append(np.zeros(len(scale)), np.log(rate / (1 - rate)))
    learn = np.flatnonzero(~held)
    weights = hinge_weights([rows[i] for i in learn], signs[learn], cost * np.abs(2 * chances[learn] - 1), scale)
    margins = np.array([weights[rows[i]].sum() + weights[-1] for i in np.flatnonzero(held)])
    slope, offset = calibration(margins, chances[held])
    return np.append(weights[:-1] * slope, weights[-1] * slope + offset)


def scored(docs: DataFrame, weights: np.ndarray, features: Features, key: str = "doc_id") -> DataFrame:
    """Rows (key, score) for every text; NULL counts as empty, and an empty text gets the score of the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = shared.value
        for batch in batches:
            margins = np.array([w[x].sum(dtype=np.float64) for x in features(batch["text"])]) + w[-1]
            yield pd.DataFrame({key: batch[key], "score": sigmoid(margins)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(score, f"`{key}` {kind}, score double")
