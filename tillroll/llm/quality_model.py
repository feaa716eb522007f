"""Score document quality with supervised subword embeddings.

A document's features are its words, whether each repeats one of the two before it, and the
four-byte and six-byte pieces of its text, each hashed to a row of a learned table of vectors.
Their mean goes through a softmax over the two
labels. Vectors and softmax are fitted together by stochastic gradient descent on a bounded
sample of labelled documents. Since the softmax is linear in the mean, scoring needs one
number per table row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import map_texts, utf8, words_of

ROWS_BITS = 16
SAMPLE = 2000
PIECE_BYTES = (4, 6)


def _rows(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - ROWS_BITS)).astype(np.int32)


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all features of each kind, with each text's first (one more than texts)."""
    data, offsets = utf8(column)
    words = words_of(data, offsets)
    same = np.zeros((2, len(words.hashes)), np.uint64)
    for k in (1, 2):
        same[k - 1, k:] = words.hashes[k:] == words.hashes[:-k]
    out = [
        (_rows(words.hashes * np.uint64(0x9E3779B97F4A7C15)), words.first),
        (_rows((same[0] + 2 * same[1] + 1) * np.uint64(0x94D049BB133111EB)), words.first),
    ]
    eight = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)).data, strides=(1,))
    for n in PIECE_BYTES:
        piece = eight << np.uint64(64 - 8 * n)
        piece += np.uint64(n)
        piece *= np.uint64(0xBF58476D1CE4E5B9)
        out.append((_rows(piece), offsets))
    return out


@dataclass
class QualityModel:
    weights: np.ndarray  # what each table row adds to the log-odds of label 1, on average
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for rows, first in features(column):
            sums = np.append(0.0, np.cumsum(self.weights[rows], dtype=np.float64))[first]
            total += np.diff(sums)
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def train(sample: list[tuple[str, int]], *, size: int = 8, epochs: int = 12, batch: int = 32, rate: float = 8.0,
          seed: int = 5) -> QualityModel:
    """Fit vectors of ``size`` numbers and the softmax; labels weigh alike, however rare."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (1 << ROWS_BITS, size)).astype(np.float32)
    softmax, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    softmax[:, 1] = random.normal(0, 0.5, size)
    labels = np.array([int(y) for _, y in sample], np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << ROWS_BITS, np.float32), 20.0 if labels.any() else -20.0 if len(labels) else 0.0)
    share = np.array([len(labels) / (2 * (labels == y).sum()) for y in (0, 1)], np.float32)
    docs = []
    for text, _ in sample:
        found, times = np.unique(np.concatenate([r for r, _ in features(pa.array([text]))]), return_counts=True)
        docs.append((found, (times / max(1, times.sum())).astype(np.float32)))
    for epoch in range(epochs):
        order = random.permutation(len(docs))
        step = np.float32(rate * (1 - epoch / epochs))
        for i in range(0, len(order), batch):
            part = [k for k in order[i : i + batch] if len(docs[k][0])]
            if not part:
                continue
            rows, parts = (np.concatenate([docs[k][j] for k in part]) for j in (0, 1))
            sizes = [len(docs[k][0]) for k in part]
            at = np.cumsum([0, *sizes[:-1]])
            mean = np.add.reduceat(table[rows] * parts[:, None], at, axis=0)
            odds = mean @ softmax + bias
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            wrong = odds / odds.sum(axis=1, keepdims=True)
            wrong[np.arange(len(part)), labels[part]] -= 1
            wrong *= share[labels[part]][:, None] / len(part)
            back = np.repeat(wrong @ softmax.T, sizes, axis=0) * parts[:, None]
            softmax -= step * mean.T @ wrong
            bias -= step / 10 * wrong.sum(axis=0)
            np.subtract.at(table, rows, step * 20 * back)
    change = softmax[:, 1] - softmax[:, 0]
    return QualityModel((table @ change).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
        *, per_label: int = SAMPLE) -> QualityModel:
    """Train on at most ``per_label`` documents of each label. Without labels every score is 0.5."""
    return train(labelled_sample(docs, labels, id, text, label, per_label))


def score(docs: DataFrame, model: QualityModel, text: str = "text", *, keys: list[str] | None = None, out: str = "score") -> DataFrame:
    """One row per document: its ``keys`` (doc_id) and ``out``, the model's probability of label 1.

    A null or empty text gets the score that the model gives to no evidence. Repeated rows
    score alike; columns that aren't named are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keys or ["doc_id"], text, f"`{out}` double", lambda column: {out: shared.value.scores(column)})
