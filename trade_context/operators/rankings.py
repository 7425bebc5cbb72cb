"""Top-k reports and consecutive numbering in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback
from trade_context.operators.metrics import Valuation
from trade_context.operators.rollups import instrument_liquidity

# monotonically_increasing_id puts the partition index above bit 33 and the row's place in its partition below.
_PARTITION_SHIFT = 33


def most_liquid_instruments(history: DataFrame, *, as_of=None, k: int = 20) -> DataFrame:
    """The ``k`` instruments with the largest quantity traded over the past month (all entities), ranked from 1;
    ties by instrument_id. A distributed top-k: each task keeps its best ``k`` before the final merge."""
    liq = instrument_liquidity(history, as_of=as_of)
    top = liq.orderBy(F.col("liquidity_month").desc(), F.col("instrument_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.col("liquidity_month").desc(), F.col("instrument_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "instrument_id", "liquidity_month")


def top_entities_per_instrument(history: DataFrame, *, as_of=None, k: int = 3) -> DataFrame:
    """For each instrument, the ``k`` entities with the largest gross quantity over the past year (volume > 0),
    ranked by volume, ties by entity_id. Window partitions hold one instrument's entities, which the entity
    master bounds."""
    v = Valuation.of(as_of)
    keyed = history.where(
        F.col("entity_id").isNotNull() & F.col("instrument_id").isNotNull() & v.within(Lookback.YEAR)
    )
    vol = keyed.groupBy("instrument_id", "entity_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0).cast("bigint")).alias("volume_year")
    ).where(F.col("volume_year") > 0)
    w = Window.partitionBy("instrument_id").orderBy(F.col("volume_year").desc(), F.col("entity_id").asc())
    ranked = vol.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("instrument_id", "rank", "entity_id", "volume_year")


def number_in_order(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in a global order without moving them to one task.

    The rows are range-partitioned and sorted, each row takes its place within its partition, and the row counts
    of the (few) partitions give each partition's offset. Rows equal in every order column are interchangeable, so a
    per-row tiebreak spreads even a huge group of copies over many range partitions. The sorted rows are
    checkpointed first, so both passes read the same order; this needs the session's checkpoint folder.
    """
    tiebroken = df.withColumn("_tiebreak", F.monotonically_increasing_id())
    sorted_rows = (
        tiebroken.orderBy(*order, "_tiebreak")
        .drop("_tiebreak")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset window runs over a table the size of the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + local + F.lit(1)).alias(name), *[F.col(c) for c in df.columns]
    )
