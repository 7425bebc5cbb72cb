"""Near-duplicates by probability MinHash, banding and exact verification.

A text is a set of runs of five words. Every run sends arrivals of a random process whose rate is its weight to the
registers of a signature, and the first arrival at a register keeps it; a run stops as soon as it comes too late for all
of them. Two texts agree in a register about as often as their weighted runs overlap. One signature weights runs by how
often each occurs; another weights all alike, so that a passage repeated in one text only does not hide what both share.

Texts that agree in a whole band of registers are candidates; the true overlap of their runs decides, and linked texts
form a class. In each band's group its best connected text is compared with the others first, so copies of one text cost
as many comparisons as there are copies. The texts of groups that are not one class by then are grouped anew by their
rarest runs, and more and more texts at a time are compared with the rest of their group, until any two texts of a group
were compared or are in one class. Equal texts count once throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm import text
from trade_context.llm.storage import landed

RUN_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 128  # a power of two
BAND_REGISTERS = 5
BANDS = REGISTERS // BAND_REGISTERS
#: From round to round so many times more texts of a group are compared with the rest of it.
SHARES_GROWTH = 32
RUN_SLOTS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(keys: np.ndarray, weight: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The key that reached each register first, for each row (rows x REGISTERS; 0 for rows without keys)."""
    first = np.full(rows * REGISTERS, np.inf)
    owner = np.zeros(rows * REGISTERS, np.uint64)
    time, arrival = np.zeros(len(keys)), 0
    while len(keys):
        arrival += 1
        draw = text.mix(keys + np.uint64(arrival * int(_STEP) % 2**64))
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / weight
        at = row * REGISTERS + (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        owner[at[won]] = keys[won]
        last = first.reshape(rows, REGISTERS).max(1)
        early = time < last[row]
        keys, weight, row, time = keys[early], weight[early], row[early], time[early]
    return owner.reshape(rows, REGISTERS)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each row, different from band to band."""
    parts = signature[:, : BANDS * BAND_REGISTERS].reshape(len(signature), BANDS, BAND_REGISTERS)
    combined = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_REGISTERS):
        combined = text.mix(combined * _STEP + parts[:, :, k])
    return combined.view(np.int64)


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs with their counts and rows, and a hash of each row's words. Under five words make one run."""
    words = text.units(data, offsets)
    whole = words.whole()
    n = np.diff(words.first)
    runs, row = words.ngrams(RUN_WORDS)
    few = np.flatnonzero((n > 0) & (n < RUN_WORDS))
    runs, row = np.concatenate([runs, whole[few]]), np.concatenate([row, few])
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return runs[at], np.diff(np.append(at, len(runs))), row[at], whole


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_hash, content, runs, bands) of each document with a text; equal words give equal content."""

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        contents, sets, keys, sizes = [], [], [], []
        hashes = np.asarray(batch.column("text_hash"))
        for first, data, offsets in text.slices(batch.column("text")):
            rows = len(offsets) - 1
            runs, count, row, whole = word_runs(data, offsets)
            weighted = bands(signatures(runs, 1 + np.log(count), row, rows))
            # Where no run repeats, both signatures are the same.
            repeating = np.unique(row[count > 1])
            own = np.isin(row, repeating)
            at = np.searchsorted(repeating, row[own])
            plain = bands(signatures(runs[own], np.ones(len(at)), at, len(repeating)))
            owner = np.append(np.arange(rows), repeating)
            keys.append(np.concatenate([weighted, plain])[np.argsort(owner, kind="stable")])
            sizes.append(np.bincount(owner, minlength=rows) * BANDS)
            # Texts without words are alike only if they are equal.
            contents.append(np.where(whole == 0, hashes[first : first + rows], whole.view(np.int64)))
            short = (runs >> np.uint64(32)).astype(np.uint32)  # sorted within each row
            cut = np.searchsorted(row, np.arange(rows + 1))
            sets += [short[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
        flat = np.concatenate([k.ravel() for k in keys] or [np.zeros(0, np.int64)])
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *sizes])), pa.int32()), pa.array(flat))
        content = np.concatenate(contents or [np.zeros(0, np.int64)])
        return [pa.array(content), pa.array(sets, pa.binary()), listed]

    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    return text.add_columns(rows, sign, "content bigint, runs binary, bands array<bigint>", drop=("text",))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those (a, b) whose texts share enough of their runs."""
    left, right = (sets.select(F.col("content").alias(s), F.col("runs").alias(f"{s}_runs")) for s in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("a_runs"), batch.column("b_runs"), strict=True):
                one, other = (np.frombuffer(v.as_py(), np.uint32) for v in (x, y))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(shared >= similarity * (len(one) + len(other) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_runs", "b_runs").mapInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each end of the links (a, b); the component is its smallest node.

    Every round each node takes the smallest component among its neighbours', then that component's own component, so
    the rounds grow with the logarithm of the longest chain.
    """
    both = landed(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = landed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "components")
    while True:
        near = both.join(found, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = found.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        lower = landed(lower, "components")
        roots = lower.select(F.col("node").alias("root"), F.col("component").alias("top"))
        jumped = lower.join(roots, F.col("component") == F.col("root")).select("node", "before", F.least("component", "top").alias("component"))
        jumped = landed(jumped, "components")
        found = jumped.select("node", "component")
        if jumped.where("component != before").isEmpty():
            return found


def _undecided(members: DataFrame) -> DataFrame:
    """The members of groups whose texts are of several components."""
    ends = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low != high").select("band"), "band", "left_semi")


def _by_rare_runs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The same texts grouped by the rarest runs of each, so many that any two texts alike enough have one in common.

    A passage that many otherwise different texts quote puts them in one band's group, but is not among their rarest runs.
    Counts by slot suffice, as any order that holds for all texts finds every pair. ``left`` counts a text's runs from this
    one on in that order.
    """
    texts = members.select("node", "size", "met", "component").distinct()
    texts = landed(texts.join(sets.withColumnRenamed("content", "node"), "node"), "dedup-undecided")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RUN_SLOTS, np.int64)
        for batch in batches:
            for value in batch.column("runs"):
                np.add.at(total, np.frombuffer(value.as_py(), np.uint32) % RUN_SLOTS, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("runs").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(RUN_SLOTS, np.int64)
    total[np.asarray(counted["slot"])] = np.asarray(counted["n"])
    uses = members.sparkSession.sparkContext.broadcast(total)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found, left = [], []
                for value in part.column("runs"):
                    runs = np.frombuffer(value.as_py(), np.uint32)
                    # Alike texts share this part of the runs of each at least, so not all of it can come later.
                    shared = max(1, math.ceil(similarity * len(runs) - 1e-6))
                    found.append(runs[np.lexsort((runs, uses.value[runs % RUN_SLOTS]))[: len(runs) - shared + 1]])
                    left.append(len(runs) - np.arange(len(found[-1]), dtype=np.int32))
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                columns = [part.column(c).take(pa.array(row)) for c in ("node", "size", "met", "component")]
                places = [pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.concatenate(left))]
                yield pa.RecordBatch.from_arrays([*places, *columns], ["band", "left", "node", "size", "met", "component"])

    return texts.mapInArrow(rarest, "band bigint, left int, node bigint, size int, met bigint, component bigint")


def near_duplicates(
    docs: DataFrame, *, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text_hash, class_id, kept): the class of near-duplicates of each document, one row for each row.

    Two texts are linked when their runs of five words overlap by ``similarity`` or more (Jaccard), or when they have the
    same words; linked documents share a class, named for its smallest id. ``kept`` marks the document of that id, one
    for each class. Texts without words are alike only if equal. Null texts are in a class of their own. Rows that repeat
    id and text repeat their result. ``text_hash`` is ``xxhash64`` of the text.
    """
    signed = landed(_signed(docs, id_col, text_col), "dedup-signatures")
    size = (F.octet_length("runs") / 4).cast("int")
    texts = signed.where(size > 0).select("content", "bands", size.alias("size")).dropDuplicates(["content"])
    members = texts.select(F.col("content").alias("node"), "size", F.explode(F.array_distinct("bands")).alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = landed(members.join(shared, "band"), "dedup-members")
    # How many texts each one meets over all bands: originals meet more than their altered copies do.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    sets = signed.select("content", "runs").dropDuplicates(["content"])
    sets = landed(sets.join(met.select(F.col("node").alias("content")), "content", "left_semi"), "dedup-sets")
    members = members.join(met, "node").select("band", "node", "size", F.col("size").alias("left"), "met", F.col("node").alias("component"))
    members = landed(members, "dedup-members")
    links, found, shares = None, None, 1
    while not members.isEmpty():
        # The best connected text of each share of a group meets the group's texts of other components.
        best = F.max_by(F.struct("node", "size", "left", "component"), F.struct("met", "node")).alias("hub")
        hubs = members.groupBy("band", F.pmod("node", F.lit(shares)).alias("share")).agg(best)
        hubs = landed(hubs.select("band", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("node", "size", "left", "component")]), "dedup-hubs")
        # No more than the runs left on both sides can be shared, if this is the first shared one.
        wanted = similarity / (1 + similarity) * (F.col("size") + F.col("hub_size"))
        near = F.least("left", "hub_left") >= wanted - 1e-6
        pairs = members.join(hubs, "band").where((F.col("component") != F.col("hub_component")) & near)
        pairs = pairs.select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b")).distinct()
        new = landed(_verified(landed(pairs, "dedup-pairs"), sets, similarity), "dedup-links")
        # A text that has met its whole group leaves it, and a group goes when its other texts are of one component.
        members = members.join(hubs.select("band", F.col("hub_node").alias("node")), ["band", "node"], "left_anti")
        if not new.isEmpty():
            links = new if links is None else landed(links.union(new), "dedup-links")
            found = components(links)
            joined = found.withColumnRenamed("component", "joined")
            members = members.join(joined, "node", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
        members = landed(_undecided(landed(members, "dedup-members")), "dedup-members")
        if shares == 1 and not members.isEmpty():
            members = landed(_undecided(landed(_by_rare_runs(members, sets, similarity), "dedup-rare-runs")), "dedup-members")
        shares *= SHARES_GROWTH
    rows = signed.select("doc_id", "text_hash", "content")
    if found is not None:
        rows = rows.join(found.withColumnRenamed("node", "content"), "content", "left")
        rows = rows.withColumn("content", F.coalesce("component", "content"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))).alias("first")
    classes = rows.groupBy(F.col("content").alias("class")).agg(first)
    same = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.col("text_hash") == F.col("first.text_hash"))
    result = rows.join(classes, F.col("content") == F.col("class")).select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("class_id"), same.alias("kept")
    )
    alone = docs.where(F.col(text_col).isNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(id_col).alias("class_id"), F.lit(True).alias("kept")
    )
    return result.unionByName(alone)


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates; null texts all stay.

    Of rows that repeat both id and text one stays too.
    """
    judged = near_duplicates(docs, id_col=id_col, text_col=text_col)
    judged = judged.where(F.col("text_hash") != F.xxhash64(F.lit(None).cast("string")))
    rows = judged.groupBy(F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash"))
    rows = rows.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times")).where("not kept or times > 1")
    rows = landed(rows, "dedup-judged")
    same = F.col(id_col).eqNullSafe(F.col("judged_id")) & (F.xxhash64(text_col) == F.col("judged_hash"))
    once = docs.join(rows, same, "left_anti")
    repeated = docs.join(rows.where("kept"), same, "left_semi").dropDuplicates([id_col, text_col])
    return once.unionByName(repeated)
