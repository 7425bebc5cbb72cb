"""Document fingerprints: quartile digests of hashed byte triplets, alike for alike texts.

A digest counts a text's byte triplets in hashed buckets and keeps for each bucket only the quartile of all buckets that
its count falls in (two bits), next to the text's length on a logarithmic scale. Editing a part of a text moves few
buckets to another quartile, so the share of moved quartiles measures how much of the text differs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text

BUCKET_BITS = 9
#: Mean distance of two quartiles drawn at random: the difference of texts that have nothing in common.
UNRELATED = 1.25
#: A length step is about a tenth of the length; each counts this much, up to ten steps.
LENGTH_STEP, LENGTH_WEIGHT = 1.1, 0.02
#: Text that one partition of the neighbour report holds.
PARTITION_BYTES = 16 << 20
_SAMPLES_PER_PARTITION = 20


def digest(data: np.ndarray) -> np.ndarray:
    """The digest of one text's bytes: a quartile (0 to 3) for each bucket, then the length code."""
    b = data.astype(np.uint32)
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    size = 1 << BUCKET_BITS
    counts = np.bincount(code.astype(np.int64), minlength=size)
    limits = np.partition(counts, (size // 4 - 1, size // 2 - 1, 3 * size // 4 - 1))
    codes = np.empty(size + 1, np.uint8)
    codes[:-1] = sum((counts > limits[size * k // 4 - 1]).view(np.uint8) for k in (1, 2, 3))
    codes[-1] = min(255, round(np.log(len(data) + 1) / np.log(LENGTH_STEP)))
    return codes


def written(codes: np.ndarray) -> str:
    """A digest as hexadecimal text: the length, then four quartiles to a byte."""
    quarters = codes[:-1].reshape(-1, 4)
    packed = quarters[:, 0] << 6 | quarters[:, 1] << 4 | quarters[:, 2] << 2 | quarters[:, 3]
    return bytes([codes[-1], *packed]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, near 0 for those of unrelated texts: the bounded difference score, turned round."""
    moved = np.abs(a[:-1].astype(np.int16) - b[:-1]).mean() / UNRELATED
    steps = min(10, abs(int(a[-1]) - int(b[-1])))
    return float(max(0.0, 1.0 - moved - LENGTH_WEIGHT * steps))


def fingerprint(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, the digest of each whole text. Null counts as empty; equal texts have equal digests.

    An input column of this name is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text.text_bytes(batch.column(text_col))
        found = [written(digest(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array(found, pa.string())]

    return text.add_columns(docs, compute, "fingerprint string")


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents (id, text) out by descending id, so that each stands before its successor in some partition.

    Partitions hold ranges of ids. The first document of each range also goes to the range before it, and the very first
    to the last range; such a guest has ``guest`` set and comes after all others of its range.
    """
    spark = docs.sparkSession
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n = int((size or 0) // PARTITION_BYTES) + 1
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sampled = docs.where(draw * rows < n * _SAMPLES_PER_PARTITION).select("id").distinct().collect() if n > 1 else []
    bounds = np.sort(np.array([r[0] for r in sampled], np.int64))[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]
    shared = spark.sparkContext.broadcast(bounds)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, ids.to_numpy(), "right"))

    ranged = docs.withColumn("range", range_of("id"))
    firsts = sorted(ranged.groupBy("range").agg(F.max("id")).collect(), reverse=True)
    hosts = [(first[1], host[0]) for first, host in zip(firsts, [firsts[-1], *firsts[:-1]], strict=True)] if firsts else []
    guests = spark.createDataFrame(hosts, "guest_id bigint, host int")
    invited = docs.join(F.broadcast(guests), docs["id"] == guests["guest_id"])  # one row for each range
    everyone = ranged.withColumn("guest", F.lit(False)).unionByName(
        invited.select("id", "text", F.col("host").alias("range"), F.lit(True).alias("guest"))
    )
    order = [F.col("range"), F.col("guest"), F.col("id").desc(), F.col("text")]
    return everyone.repartition(max(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), "range").sortWithinPartitions(*order)


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints recognise an edited text: one row for each document.

    The edited text has its last third replaced by the beginning of the next document's text, in descending order of id
    (the first follows the last). ``near_edited`` is the likeness of the document's fingerprint to that of its edited
    text, ``near_next`` to the next document's. Null texts count as empty and null ids as the smallest; documents with
    the same id follow each other in order of text.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)).cast("bigint")).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    schema = (
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def report(own: tuple, following: tuple) -> dict:
        _, doc_id, words, codes = own
        part = len(words) // 3
        edited = (words[: len(words) - part] + following[2][:part]).encode()
        changed = digest(np.frombuffer(edited, np.uint8))
        return {
            "id": doc_id,
            "n_chars": len(words),
            "edited_sha256": hashlib.sha256(edited).hexdigest(),
            "fingerprint": written(codes),
            "edited_fingerprint": written(changed),
            "near_edited": likeness(codes, changed),
            "near_next": likeness(codes, following[3]),
        }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # a document that still waits for its successor
        for batch in batches:
            found = []
            for doc_id, words, span, guest in zip(*(batch.column(c) for c in ("id", "text", "range", "guest")), strict=True):
                words, span = words.as_py(), span.as_py()
                if guest.as_py() and (before is None or before[0] != span):
                    continue
                own = (span, doc_id.as_py(), words, digest(np.frombuffer(words.encode(), np.uint8)))
                if before is not None and before[0] == span:
                    found.append(report(before, own))
                before = None if guest.as_py() else own
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))

    text_, whole, real = pa.string(), pa.int64(), pa.float64()
    kinds = [("id", whole), ("n_chars", whole), ("edited_sha256", text_), ("fingerprint", text_)]
    kinds += [("edited_fingerprint", text_), ("near_edited", real), ("near_next", real)]
    found = _with_neighbours(rows).mapInArrow(compare, schema)
    return found.withColumnRenamed("id", "doc_id").withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63)).cast("bigint")))
