"""Fill-in-the-middle: texts cut into prefix, middle and suffix and put in the order that trains a model to fill gaps.

Where to cut is drawn in units (characters, words or lines), while texts are stored as bytes. Each text is divided into
blocks of a fixed number of bytes, and a Fenwick tree over them holds how many units and characters they have. A descent
by halving steps finds the block of a cut, and only that block is then read to find the byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, how many are rearranged, and how many of those have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
BLOCK_BYTES = 256
UNITS = ("character", "word", "line")


def unit_ends(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Marks the last byte of every unit. A word has the white space after it, a line its line break."""
    last = np.zeros(len(data), bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    if unit == "character":
        return last | np.append((data[1:] & 0xC0) != 0x80, [True] * (len(data) > 0))
    if unit == "line":
        return last | (data == ord("\n"))
    if unit == "word":
        blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        return last | np.append(blank[:-1] & ~blank[1:], [True] * (len(data) > 0))
    raise ValueError(f"unit must be one of {UNITS}")


class BlockTrees:
    """A Fenwick tree for each row of a slice: the units and characters in its blocks of ``BLOCK_BYTES`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str) -> None:
        self.data, self.offsets = data, offsets
        self.ends = unit_ends(data, offsets, unit)
        self.blocks = -(-np.diff(offsets) // BLOCK_BYTES)
        self.root = np.cumsum(self.blocks) - self.blocks  # where each row's tree begins
        number = np.arange(int(self.blocks.sum())) - np.repeat(self.root, self.blocks)
        starts = np.repeat(offsets[:-1], self.blocks) + number * BLOCK_BYTES
        characters = (data & 0xC0) != 0x80
        sums = []
        for marks in (self.ends, characters):
            sums.append(np.add.reduceat(marks, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64))
        counts = np.stack(sums, 1)
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, 0)])
        self.units = before[self.root + self.blocks, 0] - before[self.root, 0]
        # Node k (from 1) of a tree covers as many blocks up to k as the lowest set bit of k says.
        node, at = number + 1, np.arange(len(number)) + 1
        self.tree = before[at] - before[at - (node & -node)]

    def cut(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte and the character where each row's first ``units`` units end."""
        block, left, chars = np.zeros_like(units), units.copy(), np.zeros_like(units)
        step = 1 << int(self.blocks.max(initial=0)).bit_length()
        while step:
            onward = np.flatnonzero(block + step <= self.blocks)
            node = self.tree[self.root[onward] + block[onward] + step - 1]
            fits = node[:, 0] < left[onward]
            onward, node = onward[fits], node[fits]
            block[onward] += step
            left[onward] -= node[:, 0]
            chars[onward] += node[:, 1]
            step >>= 1
        byte = self.offsets[:-1] + block * BLOCK_BYTES
        for row in np.flatnonzero(left):  # the cut is in this block, after its left-th unit
            a = byte[row]
            own = slice(a, min(a + BLOCK_BYTES, self.offsets[row + 1]))
            byte[row] = a + np.flatnonzero(self.ends[own])[left[row] - 1] + 1
            chars[row] += np.count_nonzero((self.data[a : byte[row]] & 0xC0) != 0x80)
        return byte, chars


def _draws(key: object, seed: int) -> tuple[int, ...]:
    """Four even draws below 2^32 that hang on the seed and the document's key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))


def fill_in_middle(
    docs: DataFrame, *, unit: str = "character", seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange each text, and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Form ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` has the suffix first. ``plain`` texts stay as
    they are, without cuts (null): a share of all, empty and null texts, and those that hold one of the marks already. The
    draw hangs on seed and id alone, so rows that repeat an id are cut at the same draws, and reruns agree. Null texts
    become empty. Input columns with the names of added ones are replaced.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = batch.column(id_col).to_pylist()
        texts, forms, sizes, prefixes, middles = [], [], [], [], []
        for first, data, offsets in text.slices(batch.column(text_col)):
            trees, raw = BlockTrees(data, offsets, unit), data.tobytes()
            draws = np.array([_draws(k, seed) for k in keys[first : first + len(offsets) - 1]], np.int64)
            places = np.sort(draws[:, :2] % (trees.units[:, None] + 1), 1)
            (one, chars), (two, further) = trees.cut(places[:, 0]), trees.cut(places[:, 1])
            sizes.append(trees.units)
            for row, (start, a, b, end) in enumerate(zip(offsets[:-1], one, two, offsets[1:], strict=True)):
                own = raw[start:end]
                if not own or draws[row, 2] % 100 >= REARRANGED or any(m in own for m in marks):
                    forms.append("plain")
                    texts.append(own)
                    prefixes.append(None)
                    middles.append(None)
                    continue
                parts = [marks[0] + raw[start:a], marks[1] + raw[b:end], marks[2] + raw[a:b]]
                suffix_first = draws[row, 3] % 100 < SUFFIX_FIRST
                forms.append("spm" if suffix_first else "psm")
                texts.append(b"".join([parts[1], parts[0], parts[2]] if suffix_first else parts))
                prefixes.append(int(chars[row]))
                middles.append(int(further[row] - chars[row]))
        units = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        whole = pa.array(texts, pa.binary()).cast(pa.string())
        return [whole, pa.array(forms, pa.string()), pa.array(units), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())]

    added = f"`{text_col}` string, form string, n_units bigint, prefix_chars bigint, middle_chars bigint"
    return text.add_columns(docs, rearrange, added)


def restore(rearranged: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from what it made of it."""
    _, one, two, middle = (F.get(F.split(rearranged, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(k)) for k in range(4))
    prefix, suffix = F.when(form == "spm", two).otherwise(one), F.when(form == "spm", one).otherwise(two)
    return F.when(form == "plain", rearranged).otherwise(F.concat(prefix, middle, suffix))
