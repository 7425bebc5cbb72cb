"""Language identification of texts that may mix languages.

Each language is a distribution over byte triplets. A text is a mixture of them: expectation-maximisation finds the
share of each language, and a further language is accepted only where it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text
from trade_context.llm.training import fit, labelled_sample

SLOTS = 1 << 14
ROWS_PER_LANGUAGE = 2_000
STEPS = 30
#: Log-likelihood that each language past the first must add, in units of log(number of triplets).
PENALTY = 4.0
UNKNOWN = "und"

_SPACE = np.uint8(ord(" "))
#: Letters in lower case; everything else that is ASCII reads as a space.
_LETTERS = np.where((text.LOWER >= ord("a")) & (text.LOWER <= ord("z")) | (text.LOWER >= 0x80), text.LOWER, _SPACE)


def triplets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, count and row of the byte triplets of each row that hold no run of spaces."""
    b = _LETTERS[data].astype(np.uint32)
    if len(b) < 3:
        return (np.zeros(0, np.int64),) * 3
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
    wanted = (row[:-2] == row[2:]) & (b[1:-1] != _SPACE)
    keys = row[:-2][wanted] * SLOTS + (code[wanted] >> np.uint32(18)).astype(np.int64)
    counts = np.bincount(keys, minlength=(len(offsets) - 1) * SLOTS) if len(keys) > SLOTS * len(offsets) / 8 else None
    if counts is None:
        seen, times = np.unique(keys, return_counts=True)
    else:
        seen = np.flatnonzero(counts)
        times = counts[seen]
    row, slot = np.divmod(seen, SLOTS)
    return slot, times, row


@dataclass
class Languages:
    names: list[str]
    likelihood: np.ndarray  # of each slot (rows) in each language (columns)

    def _shares(self, chance: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages in a text and its log-likelihood, by expectation-maximisation."""
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        total = times.sum()
        for _ in range(STEPS):
            before = share
            share = share * ((times / (chance @ share)) @ chance) / total
            if np.abs(share - before).max() < 1e-3:
                break
        return share, float(times @ np.log(chance @ share))

    def mixture(self, slot: np.ndarray, times: np.ndarray) -> dict[str, float]:
        """The languages of a text with their shares, most first; all equal when it has no triplet."""
        if not len(slot):
            return dict.fromkeys(self.names[:1], 1 / max(len(self.names), 1))
        chance = self.likelihood[slot]
        alone = times @ np.log(chance)
        penalty = PENALTY * np.log(times.sum() + 1)
        share, best = self._shares(chance, times)
        order = np.argsort(-share, kind="stable")
        chosen, shares, reached = [int(alone.argmax())], np.ones(1), float(alone.max())
        for size in range(2, len(order) + 1):
            if best - reached <= penalty:  # no set of more languages can pay for itself
                break
            picked = order[:size].tolist()
            share, value = self._shares(chance[:, picked], times)
            if value - reached > penalty * (size - len(chosen)):
                chosen, shares, reached = picked, share, value
        ranked = sorted(zip(chosen, shares.tolist(), strict=True), key=lambda x: -x[1])
        return {self.names[k]: share for k, share in ranked}


def learn(batches: Iterator[pa.RecordBatch]) -> Languages:
    """Triplet distribution of each language of a labelled sample, each filled up with that of all languages."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, data, offsets in text.slices(batch.column("text")):
            slot, times, row = triplets(data, offsets)
            for name in set(labels[first : first + len(offsets) - 1]):
                own = np.asarray([x == name for x in labels[first : first + len(offsets) - 1]])[row]
                counts[name] = counts.get(name, 0) + np.bincount(slot[own], times[own], SLOTS)
    names = sorted(counts)
    if not names:
        return Languages([], np.zeros((SLOTS, 0)))
    each = np.stack([(counts[n] + 1e-9) / (counts[n] + 1e-9).sum() for n in names], 1)
    everything = each.mean(1, keepdims=True)
    return Languages(names, 0.98 * each + 0.0199 * everything + 0.0001 / SLOTS)


def train_languages(docs: DataFrame, *, lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> Broadcast:
    """Learn every language that ``lang_col`` names from a bounded sample of the documents of each."""
    return fit(labelled_sample(docs, docs, lang_col, rows_per_label=rows_per_language), learn)


def identify_languages(docs: DataFrame, model: Broadcast, *, text_col: str = "text") -> DataFrame:
    """Add ``languages``, a map from each language of a text to its share, and ``language``, the one with most.

    Whole texts are read. A text that is null or has no letter, and every text when no language was learnt, gives an
    empty map and ``und``. Input columns of these names are replaced.
    """

    def identify(batch: pa.RecordBatch) -> list[pa.Array]:
        languages = model.value
        mixtures: list[dict[str, float]] = []
        for _, data, offsets in text.slices(batch.column(text_col)):
            slot, times, row = triplets(data, offsets)
            cut = np.searchsorted(row, np.arange(len(offsets)))
            for k, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                own = data[offsets[k] : offsets[k + 1]]
                latin = ((own | 32) >= ord("a")) & ((own | 32) <= ord("z"))
                lettered = latin.any() or any(c.isalpha() for c in own.tobytes().decode())
                mixtures.append(languages.mixture(slot[a:b], times[a:b]) if lettered and languages.names else {})
        names = [next(iter(m), UNKNOWN) for m in mixtures]
        shares = pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))
        return [shares, pa.array(names, pa.string())]

    return text.add_columns(docs, identify, "languages map<string, double>, language string")


def main_share(languages: str = "languages", language: str = "language"):
    """Share of a text's main language; 0 where no language was found."""
    return F.coalesce(F.try_element_at(F.col(languages), F.col(language)), F.lit(0.0))
