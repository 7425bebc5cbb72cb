"""Language-model scores by stupid backoff, counted and looked up relationally over all documents.

The score of a word after another is how often the pair occurs among all pairs that begin with the first word. For a pair
that no other document row has, it is a fixed part of the second word's own share of the corpus. A document never vouches
for itself: its own pairs are taken off the counts before they are used.

All counts are exact, whatever the size of the corpus. Single words are counted by their full hash in a table that grows
with the vocabulary. Only words above a fixed share of the corpus, of which there can be no more than its inverse, are held
by every task; the counts of all others are joined. Pairs of two very common words, which would crowd one task, are counted
apart and held as well. All other pairs are dealt out by hash, counted there, and joined to the pairs of each document in the
same place. Pairs that end in a rare word are dealt out by that word, so it is counted there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text
from trade_context.llm.storage import landed

BACKOFF = 0.4
#: Shares of the corpus above which every task holds a word's count, and its pairs with words that are as common.
COMMON_SHARE, TOP_SHARE = 2.0**-20, 2.0**-11
#: Pairs that are counted and joined together in one task.
PAIRS_PER_PART = 2_000_000
LEAST_PARTS = 64
#: Steps of the gains that travel with the pairs: thousandths.
_FINE = 1000
#: Stands for the word before the first one of a text.
_START = np.uint64(1)


@dataclass
class CommonWords:
    """Counts of common words, in the order of their hashes, and of the pairs that the most common ones form."""

    total: int
    hash: np.ndarray
    log_count: np.ndarray
    log_starts: np.ndarray
    top: np.ndarray  # number among the most common words, or -1
    pairs: np.ndarray  # a square of counts by these numbers

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, which for rare words is the last one: neither common nor top, with logarithms of 0."""
        at = np.searchsorted(self.hash[:-1], words)
        return np.where(self.hash[at] == words, at, len(self.hash) - 1)

    def is_common(self, at: np.ndarray) -> np.ndarray:
        return at < len(self.hash) - 1


def _follows(words: text.Units) -> np.ndarray:
    """Whether each word has another before it in its text."""
    follows = np.zeros(len(words.row), bool)
    follows[1:] = words.row[1:] == words.row[:-1]
    return follows


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n, starts): how often each word occurs, by its hash, and how often another word follows it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text.slices(batch.column(0)):
                words = text.units(data, offsets)
                found, at = np.unique(words.hash, return_inverse=True)
                starts = np.bincount(at[:-1][_follows(words)[1:]], minlength=len(found))
                columns = [found.view(np.int64), np.bincount(at, minlength=len(found)), starts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "starts"])

    counted = docs.select(text_col).mapInArrow(count, "word bigint, n bigint, starts bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("starts").alias("starts"))


def common_words(docs: DataFrame, words: DataFrame, text_col: str, common_share: float, top_share: float) -> CommonWords:
    """The words above each share of the corpus, at most the inverse of the share, with the pairs of the top ones."""
    total = words.agg(F.sum("n")).first()[0] or 0
    found = words.where(F.col("n") > common_share * total).toArrow()
    n, starts = np.asarray(found["n"]), np.asarray(found["starts"])
    hashes = np.asarray(found["word"]).astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    is_top = n[order] > top_share * total
    size = int(is_top.sum())
    common = CommonWords(
        total,
        np.append(hashes[order], np.uint64(0)),
        np.append(np.log(np.maximum(n[order], 1)), 0.0),
        np.append(np.log(np.maximum(starts[order], 1)), 0.0),
        np.append(np.where(is_top, np.cumsum(is_top) - 1, -1), -1),
        np.zeros((size, size), np.int64),
    )
    if not size:
        return common

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, data, offsets in text.slices(batch.column(0)):
                units = text.units(data, offsets)
                top = common.top[common.find(units.hash)]
                both = _follows(units)[1:] & (top[:-1] >= 0) & (top[1:] >= 0)
                counts += np.bincount(top[:-1][both] * size + top[1:][both], minlength=size * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    pairs = docs.select(text_col).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    common.pairs.reshape(-1)[np.asarray(pairs["pair"]).astype(np.int64)] = np.asarray(pairs["n"])
    return common


def _totals(key: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each entry the sum of ``times`` over all entries with its key."""
    _, at = np.unique(key, return_inverse=True)
    return np.bincount(at, times, 1)[at].astype(np.int64)


def _gains(blocks: pa.Table) -> pa.Table:
    """Count the pairs and rare second words of one part, join the counts to each row's own pairs, and sum up by row.

    Rows without a ``word`` hold what a text gains and how many of its pairs are known. The others are for the rare first
    words of known pairs, whose count is still to be taken off: ``gained`` is how many times.
    """
    sizes = np.asarray(pa.compute.list_value_length(blocks["high"]))
    has_rare = np.repeat(np.asarray(pa.compute.list_value_length(blocks["one"])) > 0, sizes)
    high, low, row_key, times, gain = (
        np.asarray(pa.compute.list_flatten(blocks[c])) for c in ("high", "low", "row_key", "times", "gain")
    )
    one, two = np.zeros((2, len(high)), np.int64)
    one[has_rare] = np.asarray(pa.compute.list_flatten(blocks["one"]))
    two[has_rare] = np.asarray(pa.compute.list_flatten(blocks["two"]))

    elsewhere = _totals((high.astype(np.int64) << 16) | (low.astype(np.int64) & 0xFFFF), times) - times
    known = (elsewhere > 0) & (one != int(_START))
    gained = np.zeros(len(high))
    gained[known] = times[known] * (np.log(elsewhere[known]) + gain[known] / _FINE)
    rare = np.flatnonzero(two)
    counts = _totals(two[rare], times[rare])
    alone = ~known[rare]
    gained[rare[alone]] = times[rare[alone]] * np.log(counts[alone])

    rows, at = np.unique(row_key, return_inverse=True)
    open_ = known & (one != 0)
    return pa.table(
        {
            "word": pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(one[open_])]),
            "row_key": np.concatenate([rows, row_key[open_]]),
            "gained": np.concatenate([np.bincount(at, gained, len(rows)), -times[open_].astype(np.float64)]),
            "known": np.concatenate([np.bincount(at, times * known, len(rows)).astype(np.int64), np.zeros(open_.sum(), np.int64)]),
        }
    )


def score_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_share: float = COMMON_SHARE,
    top_share: float = TOP_SHARE,
) -> DataFrame:
    """(doc_id, n_words, n_known, log_score): how likely each text is to a model of all documents.

    ``log_score`` is the mean natural logarithm of the words' scores and ``n_known`` the number of words whose pair with
    the word before occurs in another row. The first word of a text is scored by itself. Null and empty texts have no
    words and a null score. Rows that repeat id and text vouch for each other and have equal results. The two shares say
    which counts every task holds; they change the work, not the scores.
    """
    words = landed(count_words(docs, text_col), "lm-words")
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs, words, text_col, common_share, top_share))
    total = max(shared.value.total, 1)
    parts = max(LEAST_PARTS, total // PAIRS_PER_PART + 1)
    unknown = np.log(BACKOFF / total)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )

    def held(batch: pa.RecordBatch) -> list[pa.Array]:
        """What the counts that every task holds say of each text: its score if no other pair were known."""
        common, found = shared.value, []
        for _, data, offsets in text.slices(batch.column("text")):
            units = text.units(data, offsets)
            follows, at = _follows(units), common.find(units.hash)
            score = np.where(follows, unknown, -np.log(total)) + common.log_count[at]
            top, size = common.top[at], len(common.pairs)
            second = np.flatnonzero(follows[1:] & (top[:-1] >= 0) & (top[1:] >= 0)) + 1
            pair = top[second - 1] * size + top[second]
            elsewhere = common.pairs.reshape(-1)[pair] - _totals(units.row[second] * size * size + pair, np.ones(len(pair)))
            second, elsewhere = second[elsewhere > 0], elsewhere[elsewhere > 0]
            score[second] = np.log(elsewhere) - common.log_starts[at[second - 1]]
            n = len(offsets) - 1
            found.append((np.diff(units.first), np.bincount(units.row, score, n), np.bincount(units.row[second], minlength=n)))
        columns = zip(*found) if found else [[[]]] * 3
        return [pa.array(np.concatenate(c), t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of all other pairs, and of rare first words: a known pair counted c times adds log(c) + gain to its text.

        Pairs are told apart by 48 bits of their hash within their part. Blocks of pairs with a rare word also hold the
        hashes of such words, with 0 for the other one.
        """
        common = shared.value
        for batch in batches:
            keys = np.asarray(batch.column("row_key"))
            for start, data, offsets in text.slices(batch.column("text")):
                units = text.units(data, offsets)
                follows, at = _follows(units), common.find(units.hash)
                before = np.roll(at, 1)
                held_pair = (common.top[at] >= 0) & (common.top[before] >= 0)
                taken = np.flatnonzero(np.where(follows, ~held_pair, ~common.is_common(at)))
                row, at, before = units.row[taken], at[taken], before[taken]
                two = units.hash[taken]
                one = np.where(follows[taken], units.hash[taken - 1], _START)
                pair = text.mix(one * np.uint64(0x9E3779B97F4A7C15) + two)
                gain = -unknown - common.log_starts[before] - common.log_count[at]
                one = np.where(common.is_common(before) & follows[taken], np.uint64(0), one)
                two = np.where(common.is_common(at), np.uint64(0), two)
                part = np.where(two > 0, text.mix(two), pair) % np.uint64(parts)
                block = part.astype(np.int64) * 2 + ((one | two) > 0)
                order = np.lexsort((pair, row, block))
                pair, row, block = pair[order], row[order], block[order]
                new = np.ones(len(pair), bool)
                new[1:] = (pair[1:] != pair[:-1]) | (row[1:] != row[:-1])
                kept = np.flatnonzero(new)
                times = np.diff(np.append(kept, len(pair))).astype(np.int32)
                pair, row, block, order = pair[kept], row[kept], block[kept], order[kept]
                numbers = np.arange(2 * parts, dtype=np.int32)
                cut = np.searchsorted(block, np.arange(2 * parts + 1)).astype(np.int32)
                rare = np.flatnonzero(block % 2)
                rare_cut = np.searchsorted(block[rare], np.arange(2 * parts + 1)).astype(np.int32)
                high, low = (pair >> np.uint64(32)).astype(np.uint32).view(np.int32), (pair >> np.uint64(16)).astype(np.uint16).view(np.int16)
                columns = [high, low, keys[start + row], times, np.rint(gain[order] * _FINE).astype(np.int16)]
                lists = [pa.ListArray.from_arrays(pa.array(cut), pa.array(c)) for c in columns]
                lists += [pa.ListArray.from_arrays(pa.array(rare_cut), pa.array(c[order[rare]].view(np.int64))) for c in (one, two)]
                names = ["part", "high", "low", "row_key", "times", "gain", "one", "two"]
                yield pa.RecordBatch.from_arrays([pa.array(numbers // 2), *lists], names).filter(pa.array(np.diff(cut) > 0))

    blocks = rows.select("row_key", "text").mapInArrow(
        pairs,
        "part int, high array<int>, low array<smallint>, row_key array<bigint>, times array<int>, gain array<smallint>,"
        " one array<bigint>, two array<bigint>",
    )
    found = blocks.groupBy("part").applyInArrow(_gains, "word bigint, row_key bigint, gained double, known bigint")
    found = landed(found, "lm-gains")
    first_words = found.where("word is not null").join(words, "word")
    taken_off = first_words.select("row_key", (F.col("gained") * F.log("starts")).alias("gained"), "known")
    gains = found.where("word is null").drop("word").unionByName(taken_off)
    gains = gains.groupBy("row_key").agg(F.sum("gained").alias("gained"), F.sum("known").alias("known"))
    repeats = landed(rows.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1"), "lm-repeats")
    gains = gains.join(repeats, "row_key", "left").select(
        F.col("row_key").alias("key"),
        (F.col("gained") / F.coalesce("n", F.lit(1))).alias("gained"),
        (F.col("known") / F.coalesce("n", F.lit(1))).cast("bigint").alias("known"),
    )
    scored = text.add_columns(rows, held, "n_words bigint, base double, held_known bigint", drop=("text",))
    return scored.join(gains, F.col("row_key") == F.col("key"), "left").select(
        "doc_id",
        "n_words",
        (F.col("held_known") + F.coalesce("known", F.lit(0))).cast("bigint").alias("n_known"),
        F.try_divide(F.col("base") + F.coalesce("gained", F.lit(0.0)), F.col("n_words")).alias("log_score"),
    )
