"""Toxicity: how much likelier the expressions of a text are in toxic documents than in ordinary ones.

The counts come from labelled documents and are smoothed as in Kneser-Ney language models, but texts are judged by single
expressions, not by their likelihood under a model of each class. Each word is judged in its pair with the word before, by
itself, or by its stem: the first of these that the labelled sample knows well enough decides. Class counts are discounted
and filled up with the counts that both classes share, so an expression too rare to tell the classes apart is about as
likely under either. Stems count the distinct words that begin with them, not their uses, as Kneser-Ney backoff does.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trade_context.llm import text
from trade_context.llm.training import ROWS_PER_LABEL, fit, labelled_sample

DISCOUNT = 0.75
SHARED_WEIGHT = 0.5
#: An expression decides when both classes together hold it this often.
LEAST_COUNT = {"pair": 10, "word": 10, "stem": 4}
#: Log-likelihood ratios nearer to 0 than this say nothing.
LEAST_RATIO = 1.0
STEM_BYTES = 6
#: New counts that a tally holds before it merges them, its parts (a power of 2), and lists of stems merged at a time.
FRESH, PARTS, MERGED = 1 << 20, 16, 16
_GROUPS = np.uint64(3)
#: Ratio per word of a text in which nothing speaks for toxicity, for its logarithm.
FLOOR = 1e-3


def expressions(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Hashes of each word's pair, word and stem, and the row of each word. Two bits of the first two are free for tallies."""
    words = text.units(data, offsets)
    before = np.zeros_like(words.hash)
    before[1:] = np.where(words.row[1:] == words.row[:-1], words.hash[:-1], 0)
    stem = np.zeros_like(words.hash)
    for k in range(STEM_BYTES):
        at = np.minimum(words.start + k, len(data) - 1)
        stem = stem * np.uint64(257) + np.where(words.start + k < words.end, text.LOWER[data[at]] + np.uint64(1), 0)
    pair = text.mix(before * np.uint64(3) + words.hash)
    return {"pair": pair & ~_GROUPS, "word": words.hash & ~_GROUPS, "stem": text.mix(stem)}, words.row


@dataclass
class Ratios:
    """Well-known expressions of each kind with their log-likelihood ratio, and the line from ratio to probability."""

    tables: dict[str, tuple[np.ndarray, np.ndarray]]
    slope: float = 1.0
    middle: float = 0.0

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean log-likelihood ratio per word of each row, counting what speaks for the toxic class."""
        hashes, row = expressions(data, offsets)
        ratio = np.zeros(len(row))
        open_ = np.arange(len(row))
        for kind, (known, value) in self.tables.items():
            if len(known) and len(open_):
                place = np.minimum(np.searchsorted(known, hashes[kind][open_]), len(known) - 1)
                found = known[place] == hashes[kind][open_]
                ratio[open_[found]] = value[place[found]]
                open_ = open_[~found]
        rows = len(offsets) - 1
        ratio = np.where(ratio > LEAST_RATIO, ratio, 0.0)
        return np.bincount(row, ratio, rows) / np.maximum(np.bincount(row, minlength=rows), 1)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.log(evidence + FLOOR) - self.middle), -30, 30)))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    whole, numbers = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(whole)
    whole, numbers = whole[order], numbers[order]
    at = _first_of_each(whole)
    return whole[at], np.add.reduceat(numbers, at) if len(at) else numbers


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


class _Tally:
    """Counts of hashed expressions in four groups: two halves of the sample by two classes.

    The group takes the two lowest bits of a hash. Counts lie in PARTS by the highest bits, and each part is merged alone, so
    little is held twice.
    """

    def __init__(self) -> None:
        self.parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))] * PARTS
        self.fresh: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, group: np.ndarray) -> None:
        keys, counts = np.unique(hashes | group.astype(np.uint64), return_counts=True)
        self.fresh.append((keys, counts.astype(np.int32)))
        if sum(len(k) for k, _ in self.fresh) > FRESH:
            self.merge()

    def merge(self) -> None:
        bounds = np.arange(1, PARTS, dtype=np.uint64) << np.uint64(64 - PARTS.bit_length() + 1)
        cuts = [np.concatenate([[0], np.searchsorted(k, bounds), [len(k)]]) for k, _ in self.fresh]
        for p, (keys, counts) in enumerate(self.parts):
            new = [(k[c[p] : c[p + 1]], n[c[p] : c[p + 1]]) for (k, n), c in zip(self.fresh, cuts, strict=True)]
            self.parts[p] = _merged([keys, *(k for k, _ in new)], [counts, *(n for _, n in new)])
        self.fresh = []

    def by_class(self, without: int | None, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expressions with ``least`` uses, their uses in ordinary and in toxic texts, and the uses of all expressions.

        ``without`` leaves out one half of the sample.
        """
        self.merge()
        known, uses, total = [], [], np.zeros(2)
        for keys, counts in self.parts:
            group, whole = (keys & _GROUPS).astype(np.int8), keys & ~_GROUPS
            at, used = _first_of_each(whole), group // 2 != (-1 if without is None else without)
            sides = [np.where(used & (group % 2 == c), counts, 0) for c in (0, 1)]
            both = np.stack([np.add.reduceat(s, at) if len(at) else s for s in sides])
            total += both.sum(1)
            enough = both.sum(0) >= least
            known.append(whole[at][enough])
            uses.append(both[:, enough])
        return np.concatenate(known), np.concatenate(uses, 1), total


def _ratios(pairs: _Tally, words: _Tally, stem_of_word: np.ndarray, without: int | None = None) -> Ratios:
    _, uses, _ = words.by_class(without, 0)
    stem, at = np.unique(stem_of_word, return_inverse=True)
    types = np.stack([np.bincount(at, u > 0, len(stem)) for u in uses])  # each class's distinct words
    enough = types.sum(0) >= LEAST_COUNT["stem"]
    found = {k: t.by_class(without, LEAST_COUNT[k]) for k, t in (("pair", pairs), ("word", words))}
    found["stem"] = stem[enough], types[:, enough], types.sum(1)
    tables = {}
    for kind, (known, counts, total) in found.items():
        shared = counts.sum(0) / max(total.sum(), 1)
        plain, bad = (
            (1 - SHARED_WEIGHT) * np.maximum(c - DISCOUNT, 0) / max(n, 1) + SHARED_WEIGHT * shared
            for c, n in zip(counts, total, strict=True)
        )
        tables[kind] = known, np.log(bad / plain)
    return Ratios(tables)


def _line(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve through the evidence, by Newton's method with a small ridge."""
    x = np.stack([np.log(evidence + FLOOR), np.ones(len(evidence))], 1)
    beta = np.array([1.0, 3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    k = max(beta[0], 1e-3)
    return float(k), float(-beta[1] / k)


def _half(keys: pa.Array) -> np.ndarray:
    """The half of the sample, 0 or 1, to which each document belongs."""
    return np.asarray([zlib.crc32(str(k).encode()) >> 4 & 1 for k in keys.to_pylist()], int)


def learn(batches: Iterator[pa.RecordBatch]) -> list[Ratios]:
    """Ratios from a labelled sample: without its first half, without its second, and from all of it."""
    pairs, words, stems = _Tally(), _Tally(), []
    for batch in batches:
        group = 2 * _half(batch.column("key")) + (np.asarray(batch.column("label").to_pylist()) == 1)
        for first, data, offsets in text.slices(batch.column("text")):
            hashes, row = expressions(data, offsets)
            pairs.add(hashes["pair"], group[first + row])
            words.add(hashes["word"], group[first + row])
            word, at = np.unique(hashes["word"], return_index=True)
            stems.append((word, hashes["stem"][at]))
            if len(stems) == MERGED:
                stems = [_distinct(stems)]
    stem_of_word = _distinct(stems)[1] if stems else np.zeros(0, np.uint64)
    return [_ratios(pairs, words, stem_of_word, without) for without in (0, 1, None)]


def _distinct(stems: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    word, at = np.unique(np.concatenate([w for w, _ in stems]), return_index=True)
    return word, np.concatenate([s for _, s in stems])[at]


def train_toxicity(docs: DataFrame, labels: DataFrame, *, rows_per_label: int = ROWS_PER_LABEL) -> Broadcast:
    """Learn expressions from a bounded sample of documents with ``labels.toxic``.

    The curve from ratio to probability is fitted on texts that the counts behind their evidence left out.
    """
    sample = labelled_sample(docs, labels, "toxic", rows_per_label=rows_per_label)
    models = fit(sample, learn)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half, found = _half(batch.column("key")), []
            for first, data, offsets in text.slices(batch.column("text")):
                both = [model.evidence(data, offsets) for model in models.value[:2]]
                found.append(np.choose(half[first : first + len(offsets) - 1], both))
            toxic = pa.array([x == 1 for x in batch.column("label").to_pylist()], pa.bool_())
            judged = [pa.array(np.concatenate(found or [np.zeros(0)])), toxic, batch.column("weight")]
            yield pa.RecordBatch.from_arrays(judged, ["evidence", "toxic", "weight"])

    # One small row for each document of the bounded sample.
    judged = sample.mapInArrow(judge, "evidence double, toxic boolean, weight double").toPandas()
    judged = judged.sort_values(["evidence", "toxic", "weight"])
    model = models.value[2]
    if len(judged):
        model.slope, model.middle = _line(judged.evidence.to_numpy(), judged.toxic.to_numpy(), judged.weight.to_numpy())
    return docs.sparkSession.sparkContext.broadcast(model)


def score_toxicity(docs: DataFrame, model: Broadcast, *, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that a text is toxic, reading the whole text.

    Null texts and texts without words get the probability of a text in which nothing speaks for toxicity. An input
    column of this name is replaced. Without any labelled row to learn from every text gets the same low value.
    """

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        ratios = model.value
        parts = [ratios.evidence(data, offsets) for _, data, offsets in text.slices(batch.column(text_col))]
        return [pa.array(ratios.probability(np.concatenate(parts or [np.zeros(0)])))]

    return text.add_columns(docs, score, "toxicity double")
