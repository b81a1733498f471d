"""Text quality by a linear support vector machine over Naive Bayes features.

Every distinct word and word pair of a text is an indicator, scaled by the log of how much more
often good texts hold it than bad ones. A linear hinge-loss model over these features is fitted
by dual coordinate descent, and its margin is turned into a probability.
"""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from stellenspark.llm.classify import SLOT_BITS, Ngrams, calibrate, fit, sample_rows, scorer, sigmoid

NGRAMS = Ngrams(gaps=(1,), lower=False)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per slot, log(share among texts of label 1 / share among texts of label 0)."""
    shares = []
    for label in (1, 0):
        own = [r for r, y in zip(rows, labels) if y == label]
        counts = np.bincount(np.concatenate([*own, np.empty(0, np.int64)]).astype(np.int64), minlength=1 << SLOT_BITS)
        shares.append((counts + smoothing) / (len(own) + 2 * smoothing))
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 0.1, passes: int = 10
) -> np.ndarray:
    """Weights (the last one a constant) of a linear SVM over features scale[slot] / sqrt(n slots).

    Minimises |w|^2/2 + cost * sum of hinge losses. One dual variable per text, between 0 and
    its cost, is solved exactly in turn while w is kept up to date. Both classes get the same
    total cost.
    """
    y = np.where(labels > 0, 1.0, -1.0)
    upper = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum()))) * cost
    values = [scale[r] / np.sqrt(max(1, len(r))) for r in rows]
    squares = np.array([v @ v + 1 for v in values])
    w, alpha, order = np.zeros(len(scale) + 1), np.zeros(len(y)), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            gradient = y[i] * (w[rows[i]] @ values[i] + w[-1]) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0), upper[i])
            if new != alpha[i]:
                step, alpha[i] = (new - alpha[i]) * y[i], new
                w[rows[i]] += step * values[i]
                w[-1] += step
    return w


def learn(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weight of every slot, then constant, slope and offset; a fifth of the rows set the last two."""
    if len(set(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return np.r_[np.zeros((1 << SLOT_BITS) + 2), np.log(share / (1 - share))].astype(np.float32)
    aside = np.arange(len(labels)) % 5 == 0
    known = [r for r, a in zip(rows, aside) if not a]
    scale = log_count_ratios(known, labels[~aside])
    w = dual_coordinate_descent(known, labels[~aside], scale)
    weights = np.r_[w[:-1] * scale, w[-1]]
    slope, offset = calibrate(np.array([margin(weights, r) for r, a in zip(rows, aside) if a]), labels[aside])
    return np.r_[weights, slope, offset].astype(np.float32)


def margin(weights: np.ndarray, slots: np.ndarray) -> float:
    return float(weights[slots].sum() / np.sqrt(max(1, len(slots))) + weights[1 << SLOT_BITS])


def probability(model: np.ndarray, slots: np.ndarray) -> float:
    return sigmoid(model[-2] * margin(model, slots) + model[-1])


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """`docs` with `quality_score`: how likely each text is a good one, from 0 to 1.

    Learns from `labels` (doc_id, quality 0 or 1; other values are left out) and the texts they
    name, at most `max_rows` of them. Null and empty texts get the score of a text without
    words. Without labels, or with only one class, all texts get the same score. Other columns
    of `docs` stay as they are; a column named quality_score is replaced.
    """
    model = fit(sample_rows(docs, labels, "quality", max_rows), NGRAMS, learn)
    return docs.withColumn("quality_score", scorer(docs, NGRAMS, model, probability)(F.col("text")))
