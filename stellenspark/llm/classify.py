"""What the text classifiers share: a bounded sample to learn from, hashed n-grams, scoring.

A classifier is fitted in one task on at most `max_rows` labelled documents, which a hash of
their ids picks from all labelled ones. Its weights have a fixed number of slots, so they are
broadcast whatever the size of the corpus, and every document is scored where it is read.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stellenspark.llm.words import WORD_OR_SIGNS, Codes

SLOT_BITS = 20


class Ngrams:
    """Distinct hashed words and word pairs of a text.

    `gaps` are the distances between the two words of a pair: 1 for bigrams, 2 and more for
    skip-grams. A null text has no n-grams.
    """

    def __init__(self, gaps: tuple[int, ...], lower: bool):
        self.gaps, self.lower, self.codes = gaps, lower, Codes()

    def __call__(self, text: str | None) -> np.ndarray:
        text = (text or "").lower() if self.lower else text or ""
        codes = self.codes.of(WORD_OR_SIGNS.findall(text))
        found = [codes]
        for gap in self.gaps:
            pairs = codes[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + codes[gap:]
            found.append(pairs * np.uint64(0xD6E8FEB86659FD93))
        return np.unique((np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32))


def sample_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most `max_rows` labelled documents, picked by a hash of the id."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame, ngrams: Ngrams, learn: Callable) -> np.ndarray:
    """What `learn(list of slot arrays, labels)` returns, run in one task on the bounded sample.

    Documents are put in order of their hashed ids first, so the same sample gives the same model.
    """

    @F.arrow_udf("binary")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t).tobytes() for t in texts.to_pylist()], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        rows.sort(key=lambda r: (r[0] * 0x9E3779B1 % (1 << 32), r))
        model = learn(
            [np.frombuffer(r[2], np.uint32) for r in rows], np.array([r[1] for r in rows], np.float64)
        )
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.tobytes()], pa.binary())})

    rows = sample.select("doc_id", "label", slots("text").alias("slots"))
    found = rows.repartition(1).mapInArrow(run, "model binary").first()
    return np.frombuffer(found[0], np.float32) if found else learn([], np.empty(0))


def scorer(
    docs: DataFrame, ngrams: Ngrams, model: np.ndarray, score: Callable, unpack: Callable = np.asarray
) -> Callable[..., Column]:
    """A column function giving `score(weights, slots)` for each text.

    `model` is broadcast as it is; each task turns it into weights with `unpack`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = unpack(shared.value)
        for texts in batches:
            yield pa.array([score(weights, ngrams(t)) for t in texts.to_pylist()], pa.float64())

    return scores


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities: logistic regression by Newton steps.

    Labels are smoothed towards the class sizes, so that separable classes keep finite values.
    """
    ones, zeros = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([margins / (np.abs(margins).mean() + 1e-9), np.ones(len(margins))])
    w = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        w += np.clip(step, -2, 2)
    return w[0] / (np.abs(margins).mean() + 1e-9), w[1]
