"""Benchmark decontamination: find benchmark passages in training documents with an FM-index per shard.

A test phrase is a window of consecutive words of a benchmark item. Each shard of documents gets an index over its words
(suffix array, Burrows-Wheeler transform, wavelet ranks); backward search counts every phrase in it at once, sampled
suffix positions say where it stands, and overlapping finds merge into removal spans.

A phrase can only stand where all words occur in some benchmark item, so the index holds just the stretches of such
words; everything else in a document is counted but cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text

WINDOW = 10
#: Benchmark text that one pass over the documents searches for; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
#: Every so many positions of the text keep their place in the suffix order.
SAMPLE_EVERY = 8
END, GAP, FIRST_WORD = 0, 1, 2
OMITTED = "…"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by sorting prefixes of doubling length."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        following = np.full(len(rank), -1, np.int64)
        following[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 2) + following + 1
        order = np.argsort(key, kind="stable")
        changed = np.diff(key[order]) != 0
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])
        step *= 2
        if changed.all() or step >= len(rank):
            return order


class WaveletRanks:
    """How often a symbol occurs before a position, level by level over the bits of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - low


class PhraseIndex:
    """FM-index over the word ids of one shard. ``symbols`` ends with the only END."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix
        self.ranks = WaveletRanks(self.last, n_symbols)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.sampled = order % SAMPLE_EVERY == 0
        self.places = order[self.sampled]
        self.place_of = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases stand at the right end of their rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, -back]
            low[live] = self.below[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Position in the shard of each suffix, walking back to the nearest sampled one."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        while len(live := np.flatnonzero(~self.sampled[suffix])):
            symbol = self.last[suffix[live]]
            suffix[live] = self.below[symbol] + self.ranks.rank(symbol, suffix[live])
            steps[live] += 1
        return self.places[self.place_of[suffix]] + steps


@dataclass
class Phrases:
    """A block of the benchmark: its vocabulary, distinct phrases, and the items that hold each phrase."""

    vocabulary: np.ndarray  # sorted word hashes; a word's id is its place here plus FIRST_WORD
    words: np.ndarray
    lengths: np.ndarray
    items_from: np.ndarray  # items of phrase p: items[items_from[p] : items_from[p + 1]]
    items: np.ndarray
    names: list[str]  # item ids in string order


def phrases_of(item_ids: list[str], texts: list[str | None], window: int = WINDOW) -> Phrases:
    """The windows of a block of items; an item shorter than a window is one phrase, one without words none."""
    names = sorted(set(item_ids))
    number = {n: i for i, n in enumerate(names)}
    words = text.units(*text.text_bytes(pa.array(texts, pa.large_string())))
    vocabulary, ids = np.unique(words.hash, return_inverse=True)
    rows = []
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        size = min(window, b - a)
        if size:
            found = np.full((b - a - size + 1, window + 1), -1, np.int64)
            found[:, window - size : window] = np.lib.stride_tricks.sliding_window_view(ids[a:b], size) + FIRST_WORD
            found[:, window] = number[item_ids[item]]
            rows.append(found)
    table = np.unique(np.concatenate(rows), axis=0) if rows else np.zeros((0, window + 1), np.int64)
    same = np.zeros(len(table), bool)
    same[1:] = (table[1:, :window] == table[:-1, :window]).all(1)
    at = np.flatnonzero(~same)
    distinct = table[at, :window]
    return Phrases(vocabulary, distinct, (distinct >= 0).sum(1), np.append(at, len(table)), table[:, window], names)


def _ranges(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """low[0], low[0] + 1, ... for each range in turn."""
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


@dataclass
class Leaks:
    """What one shard holds: for each row words and hit words, (row, item) pairs, and the merged spans in bytes."""

    n_words: np.ndarray
    n_hit: np.ndarray
    pairs: np.ndarray
    span_row: np.ndarray
    span_start: np.ndarray
    span_end: np.ndarray


def search_shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> Leaks:
    """Index one shard of documents and find every phrase in it."""
    rows = len(offsets) - 1
    words = text.units(data, offsets)
    none = np.zeros(0, np.int64)
    clean = Leaks(np.diff(words.first), np.zeros(rows, np.int64), np.zeros((0, 2), np.int64), none, none, none)
    if not len(phrases.words) or not len(words.hash):
        return clean
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == words.hash
    joined = known[1:] & known[:-1] & (words.row[1:] == words.row[:-1])
    starts = np.flatnonzero(known & ~np.concatenate([[False], joined]))
    sizes = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1 - starts
    long_enough = sizes >= phrases.lengths.min()
    starts, sizes = starts[long_enough], sizes[long_enough]
    if not len(starts):
        return clean
    # The stretches one after another, a gap after each; word_at says which word of the shard a symbol is.
    word_at = _ranges(starts, sizes + 1)
    gaps = np.cumsum(sizes + 1) - 1
    symbols = place[np.minimum(word_at, len(place) - 1)] + FIRST_WORD
    symbols[gaps] = GAP
    index = PhraseIndex(np.append(symbols, END), len(phrases.vocabulary) + FIRST_WORD)
    low, high = index.search(phrases.words, phrases.lengths)
    times = high - low
    found = np.flatnonzero(times)
    at = word_at[index.locate(_ranges(low[found], times[found]))]
    phrase = np.repeat(found, times[found])
    depth = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + phrases.lengths[phrase], -1)
    hit = np.cumsum(depth[:-1]) > 0
    seen = np.unique(words.row[at] * len(phrases.words) + phrase)
    row, phrase = np.divmod(seen, len(phrases.words))
    many = phrases.items_from[phrase + 1] - phrases.items_from[phrase]
    items = phrases.items[_ranges(phrases.items_from[phrase], many)]
    pairs = np.unique(np.repeat(row, many) * len(phrases.names) + items)
    joined = hit[1:] & hit[:-1] & (words.row[1:] == words.row[:-1])
    first = np.flatnonzero(hit & ~np.concatenate([[False], joined]))
    final = np.flatnonzero(hit & ~np.concatenate([joined, [False]]))
    return Leaks(
        clean.n_words,
        np.bincount(words.row[hit], minlength=rows),
        np.stack(np.divmod(pairs, len(phrases.names)), 1),
        words.row[first],
        words.start[first],
        words.end[final],
    )


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, one at a time."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("words")
    )
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(n)) == k).collect()
        if rows or k == 0:
            yield phrases_of([r[0] for r in rows], [r[1] for r in rows])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    ``n_words`` counts its words and ``n_hit`` those inside a find, ``item_ids`` names the items of which a window occurs in it (sorted as strings) and
    ``leak_spans`` gives the merged spans of their words as byte ranges of the text. Null and empty texts have no words
    and no spans; every row is judged by itself, repeated rows alike. Input columns of these names are replaced.
    """
    sc = docs.sparkSession.sparkContext
    spans = "leak_spans array<struct<start: bigint, end: bigint>>"
    for k, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_bytes)):
        shared = sc.broadcast(block)

        def search(batch: pa.RecordBatch, shared=shared, earlier=k > 0) -> list[pa.Array]:
            phrases = shared.value
            n_words: list[int] = []
            n_hit: list[int] = []
            items: list[list[str]] = [[] for _ in range(batch.num_rows)]
            found: list[list[tuple[int, int]]] = [[] for _ in range(batch.num_rows)]
            for row, data, offsets in text.slices(batch.column(text_col), SHARD_BYTES):
                leaks = search_shard(data, offsets, phrases)
                n_words += leaks.n_words.tolist()
                n_hit += leaks.n_hit.tolist()
                for r, item in leaks.pairs.tolist():
                    items[row + r].append(phrases.names[item])
                starts = leaks.span_start - offsets[leaks.span_row]
                ends = leaks.span_end - offsets[leaks.span_row]
                for r, a, b in zip(leaks.span_row.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    found[row + r].append((a, b))
            if earlier:  # finds of the blocks before this one
                for r, names in enumerate(batch.column("item_ids").to_pylist()):
                    items[r] = sorted({*items[r], *names})
                data, offsets = text.text_bytes(batch.column(text_col))
                for r, old in enumerate(batch.column("leak_spans").to_pylist()):
                    if old:
                        found[r] = _merged(found[r] + [(s["start"], s["end"]) for s in old])
                        own = data[offsets[r] : offsets[r + 1]]
                        parts = [own[a:b] for a, b in found[r]]
                        n_hit[r] = sum(len(text.units(p, np.array([0, len(p)])).hash) for p in parts)
            pair = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            ranges = [[{"start": a, "end": b} for a, b in s] for s in found]
            return [
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array(ranges, pa.list_(pair)),
            ]

        docs = text.add_columns(docs, search, f"n_words bigint, n_hit bigint, item_ids array<string>, {spans}")
    return docs


def cut_leaks(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Cut the spans that ``find_leaks`` reported out of the texts; the other columns stay.

    An ellipsis stands for each cut span, so the words around it never join into a new phrase. A document of which
    nothing else is left is dropped. Texts without spans come back unchanged, null and empty ones included.
    """

    raw, spans = F.col(text_col).cast("binary"), F.col("leak_spans")
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text_col).cast("bigint")))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    left = docs.withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(kept, OMITTED)).otherwise(F.col(text_col)))
    emptied = (F.size("leak_spans") > 0) & ~F.regexp_replace(text_col, OMITTED, "").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")
    return left.where(~F.coalesce(emptied, F.lit(False)))
