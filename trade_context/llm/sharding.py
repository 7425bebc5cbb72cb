"""Sharding by a two-pass external shuffle, with DataFrame functions only.

The first pass scatters documents by seeded hashes into buckets that fit into memory, the second puts each bucket into a
random order (Fisher-Yates) and numbers it. A document's id and the number of shards alone decide its shard, and one more
shard takes documents from the others without moving any between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.llm.storage import landed
from trade_context.llm.text import without

SHARDS, SEED = 16, 11
BUCKET_BYTES = 16 << 20


def n_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and its line end; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose hash with the key is highest."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), key, s), s.alias("shard")))
    return F.array_max(draws).getField("shard")


def shard_documents(
    docs: DataFrame,
    shards: int = SHARDS,
    *,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deal documents into shards in random order: adds ``shard`` (from 0) and ``slot``, the place in it without gaps.

    Equal texts with different ids spread evenly; rows with the same id share a shard, null ids too. Null texts are kept.
    The same documents and seed give the same shards. Input columns of the added names are replaced.
    """
    docs = without(docs, ["shard", "slot"])
    total = docs.agg(F.sum(n_bytes(F.col(text_col)))).first()[0] or 0
    parts = int(total // (shards * bucket_bytes)) + 1
    part = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col)), F.lit(parts)).cast("int")
    bucket = (shard_of(F.col(id_col), shards, seed) * parts + part).alias("bucket")
    before = Window.partitionBy(F.floor(F.col("bucket") / parts)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("rows"))
    offsets = landed(
        sizes.select(F.col("bucket").alias("placed"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")),
        "shard-offsets",
    )
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    scattered = docs.select(bucket, record).repartitionById(shards * parts, F.col("bucket"))
    ordered = scattered.sortWithinPartitions("bucket", f"record.{id_col}", f"record.{text_col}")
    buckets = ordered.groupBy("bucket").agg(F.collect_list("record").alias("records"))
    shuffled = buckets.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    placed = shuffled.join(offsets, F.col("bucket") == F.col("placed"))
    return placed.select(
        "record.*",
        F.floor(F.col("bucket") / parts).cast("int").alias("shard"),
        (F.col("offset") + F.col("at")).cast("bigint").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, its buckets as files in random order of their documents."""
    sharded.write.partitionBy("shard").parquet(path)
