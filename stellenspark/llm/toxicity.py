"""Toxic texts by logistic regression trained with FTRL-proximal steps.

Features are the distinct hashed words, word pairs and skip-grams of a text. Each coordinate has
its own learning rate, and an L1 term keeps most weights at zero, so the model is a short list.
"""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from stellenspark.llm.classify import SLOT_BITS, Ngrams, fit, sample_rows, scorer, sigmoid

NGRAMS = Ngrams(gaps=(1, 2), lower=True)


def ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    rate: float = 3.0,
    smooth: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.1,
    passes: int = 6,
) -> np.ndarray:
    """Weights of a logistic regression, the last one a constant without penalty.

    Keeps, per coordinate, the sum of squared gradients `n`, which sets its learning rate, and
    the adjusted gradient sum `z`; a weight is zero while |z| stays within `l1`.
    """
    size = (1 << SLOT_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, l1)
    penalty[-1] = 0
    rows = [np.r_[r, np.uint32(size - 1)].astype(np.int64) for r in rows]

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((smooth + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = sigmoid(w.sum()) - labels[i]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def learn(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The slots with a weight, as pairs of slot and weight; the constant has the last slot."""
    w = ftrl(rows, labels)
    kept = np.flatnonzero(w)
    return np.stack([kept, w[kept]]).astype(np.float32).ravel()


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """`docs` with `toxic_score`: how likely each text is toxic, from 0 to 1.

    Learns from `labels` (doc_id, toxic 0 or 1; other values are left out) and the texts they
    name, at most `max_rows` of them. Null and empty texts get the score of a text without
    words; without labels all texts get 0.5. Other columns of `docs` stay as they are; a column
    named toxic_score is replaced.
    """
    model = fit(sample_rows(docs, labels, "toxic", max_rows), NGRAMS, learn)
    return docs.withColumn("toxic_score", scorer(docs, NGRAMS, model, probability, unpack)(F.col("text")))


def unpack(model: np.ndarray) -> np.ndarray:
    slots, weights = model.reshape(2, -1)
    dense = np.zeros((1 << SLOT_BITS) + 1, np.float32)
    dense[slots.astype(np.int64)] = weights
    return dense


def probability(model: np.ndarray, slots: np.ndarray) -> float:
    return sigmoid(model[slots].sum() + model[-1])
