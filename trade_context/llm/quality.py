"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trade_context.llm import text
from trade_context.llm.training import ROWS_PER_LABEL, fit, labelled_sample

#: Weights of the model; each n-gram's hash picks one.
SLOTS = 1 << 20
ORDERS = (1, 2)
PASSES = 5
LEARNING_RATE, STEADINESS, L1, L2 = 3.0, 1.0, 0.05, 0.01


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, value and row of the hashed n-grams of each row; the values of a row have length 1.

    Runs of punctuation count as words too, since they tell prose from tables, shouting and junk.
    """
    words = text.units(data, offsets, text.WORDS_AND_MARKS)
    keys = []
    for n in ORDERS:
        grams, row = words.ngrams(n)
        keys.append(row * SLOTS + (text.mix(grams + np.uint64(n)) % np.uint64(SLOTS)).astype(np.int64))
    seen, times = np.unique(np.concatenate(keys), return_counts=True)
    row, slot = np.divmod(seen, SLOTS)
    value = np.sqrt(times)
    length = np.sqrt(np.bincount(row, value**2, len(offsets) - 1))
    return slot, value / length[row], row


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        slot, value, row = features(data, offsets)
        total = np.bincount(row, self.weights[slot] * value, len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(batches: Iterator[pa.RecordBatch]) -> Classifier:
    """One gradient step for each document of the sample, in order, several times over."""
    examples = []
    for batch in batches:
        labels, weights = batch.column("label").to_pylist(), batch.column("weight").to_pylist()
        for first, data, offsets in text.slices(batch.column("text")):
            slot, value, row = features(data, offsets)
            cut = np.searchsorted(row, np.arange(len(offsets)))
            for k, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                own = np.append(slot[a:b], SLOTS), np.append(value[a:b], 1.0)  # the last slot is the bias
                examples.append((own[0], own[1], float(labels[first + k] == 1), weights[first + k]))
    pull, spread = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights_at(slot: np.ndarray) -> np.ndarray:
        z = pull[slot]
        rate = (STEADINESS + np.sqrt(spread[slot])) / LEARNING_RATE + L2
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / rate)

    for _ in range(PASSES):
        for slot, value, label, weight in examples:
            w = weights_at(slot)
            guess = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
            gradient = weight * (guess - label) * value
            squares = spread[slot]
            pull[slot] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / LEARNING_RATE * w
            spread[slot] = squares + gradient**2
    final = weights_at(np.arange(SLOTS + 1))
    return Classifier(final[:-1].astype(np.float32), float(final[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, *, rows_per_label: int = ROWS_PER_LABEL) -> Broadcast:
    """Fit the classifier to a bounded sample of documents with ``labels.quality``."""
    return fit(labelled_sample(docs, labels, "quality", rows_per_label=rows_per_label), learn)


def score_quality(docs: DataFrame, model: Broadcast, *, text_col: str = "text") -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that a text is good prose, reading the whole text.

    Null and empty texts get the model's base rate, as does everything when there was no labelled row to learn from.
    An input column of this name is replaced.
    """

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [model.value.probability(data, offsets) for _, data, offsets in text.slices(batch.column(text_col))]
        return [pa.array(np.concatenate(parts or [np.zeros(0)]))]

    return text.add_columns(docs, score, "quality double")
