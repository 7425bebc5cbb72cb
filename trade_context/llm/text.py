"""Words, word hashes and byte n-grams of whole text columns, computed with numpy over Arrow batches.

Texts are read as UTF-8 bytes and never cut: a batch is worked through in slices of whole rows, so the memory of a task
depends on the slice size and on its longest text, not on the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

WORD, MARK = 1, 2


def _classes(marks: bool) -> np.ndarray:
    """Class of each byte: digits, letters and all bytes past ASCII are WORD, other visible ASCII MARK or 0."""
    kinds = np.zeros(256, np.uint8)
    if marks:
        kinds[0x21:0x7F] = MARK
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        kinds[ord(first) : ord(last) + 1] = WORD
    kinds[0x80:] = WORD
    return kinds


WORDS_ONLY, WORDS_AND_MARKS = _classes(False), _classes(True)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@dataclass
class Units:
    """The words of a slice of rows in text order: byte bounds, 64-bit hash and row of each, and where rows begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray  # words before each row; one entry more than rows

    def whole(self) -> np.ndarray:
        """One hash for all words of each row in their order; rows without words have 0."""
        place = np.arange(len(self.hash)) - np.repeat(self.first[:-1], np.diff(self.first))
        codes = np.append(mix(self.hash + place.astype(np.uint64) * _STEP), np.uint64(0))
        sums = np.add.reduceat(codes, self.first[:-1])
        return np.where(np.diff(self.first) > 0, sums, np.uint64(0))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of every run of ``n`` consecutive words within a row, in text order."""
        if n == 1:
            return self.hash, self.row
        size = len(self.hash) - n + 1
        if size <= 0:
            return self.hash[:0], self.row[:0]
        combined = self.hash[:size]
        for k in range(1, n):
            combined = mix(combined * _STEP + self.hash[k : k + size])
        whole = self.row[:size] == self.row[n - 1 :]
        return combined[whole], self.row[:size][whole]


def units(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS_ONLY) -> Units:
    """Split rows of UTF-8 bytes into runs of one class, lower-casing A-Z in their hashes."""
    kind = kinds[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    closes = np.ones(len(data), bool)
    closes[:-1] = begins[1:]
    inside = kind != 0
    start, end = np.flatnonzero(begins & inside), np.flatnonzero(closes & inside) + 1
    sizes = end - start
    codes = _BYTE_CODES[LOWER[data[inside]]]
    at = np.cumsum(sizes) - sizes
    if len(sizes):
        powers = np.full(int(sizes.max()), _STEP, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        codes *= powers[np.arange(len(codes)) - np.repeat(at, sizes)]
        hashes = mix(np.add.reduceat(codes, at))
    else:
        hashes = np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    return Units(start, end, hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def slices(
    column: pa.Array, most: int = SLICE_BYTES, most_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Work through a text column in runs of whole rows of about ``most`` bytes: first row, bytes and offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        last = min(last, row + most_rows)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that share a name, in any case, with ``names``."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], schema: str, drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add the columns of ``schema`` that ``compute`` derives from each Arrow batch.

    Input columns are kept, except those in ``drop`` and those that an added column replaces by having its name.
    """
    added = T.StructType.fromDDL(schema)
    gone = {n.lower() for n in [*added.names, *drop]}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.mapInArrow(run, T.StructType(kept + added.fields))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
