"""Dimension caps, the counterparty-instrument grid and seeded synthetic trade reports.

Synthetic draws come from a 64-bit hash of the seed, the grid row, the trade's sequence number and the field
name, never from ``rand``, so the same seed gives the same rows however the data is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.operators.rankings import number_in_order

SECONDS_PER_YEAR_OF_365_DAYS = 365 * 86_400
#: Tasks that share the pairs of a counterparty-instrument grid.
GRID_PARTITIONS = 64


def first_counterparties(counterparties: DataFrame, n: int) -> DataFrame:
    """The first ``n`` counterparty rows by trader_id (a distributed top-n)."""
    return counterparties.orderBy(F.col("trader_id").asc()).limit(n)


def first_instruments(instruments: DataFrame, n: int) -> DataFrame:
    """The first ``n`` valid instrument rows by isin, then price with nulls last; copies count separately."""
    return instruments.orderBy(F.col("isin").asc(), F.col("price").asc_nulls_last()).limit(n)


def dimension_limit(counterparties: DataFrame, instruments: DataFrame, n: int = 10) -> DataFrame:
    """Each dimension capped at its first ``n`` rows in key order, numbered from 1 within its dimension.

    Each cap is a distributed top-n; only the ``n`` kept rows are numbered, in one small window.
    """
    cp_order = [F.col("trader_id").asc()]
    inst_order = [F.col("isin").asc(), F.col("price").asc_nulls_last()]
    cp = first_counterparties(counterparties, n).withColumn("position", F.row_number().over(Window.orderBy(*cp_order)))
    inst = first_instruments(instruments, n).withColumn("position", F.row_number().over(Window.orderBy(*inst_order)))
    null_long, null_str, null_dbl = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("double")
    return cp.select(
        F.lit("counterparty").alias("dimension"),
        F.col("position").cast("int").alias("position"),
        "trader_id",
        "legal_entity_id",
        null_str.alias("isin"),
        null_dbl.alias("price"),
    ).unionByName(
        inst.select(
            F.lit("instrument").alias("dimension"),
            F.col("position").cast("int").alias("position"),
            null_long.alias("trader_id"),
            null_long.alias("legal_entity_id"),
            "isin",
            "price",
        )
    )


def counterparty_instrument_grid(
    counterparties: DataFrame, instruments: DataFrame, *, partitions: int = GRID_PARTITIONS
) -> DataFrame:
    """Every counterparty row paired with every instrument row; nothing de-duplicated.

    The counterparties are dealt out first, so the pairs are made and written by ``partitions`` tasks.
    """
    dealt = counterparties.select("trader_id", "legal_entity_id").repartition(partitions, "trader_id")
    return dealt.crossJoin(instruments.select("isin", "price"))


def _draw(seed: int, key: list[Column], field: str, modulus: int) -> Column:
    """A deterministic integer in [0, modulus) for one field of one trade."""
    return F.pmod(F.xxhash64(F.lit(seed), *key, F.lit(field)), F.lit(modulus).cast("bigint"))


def synthetic_trades(
    counterparties: DataFrame,
    instruments: DataFrame,
    *,
    seed: int,
    end: dt.datetime,
    min_trades: int = 1,
    max_trades: int = 15,
    priced_only: bool = True,
) -> DataFrame:
    """Seeded synthetic trade capture reports for the grid of ``counterparties`` x ``instruments``.

    Every grid row with a price (every row, when ``priced_only`` is off; an unreadable price then gives no trade
    price) gets between ``min_trades`` and ``max_trades - 1`` trades. Each trade keeps its
    row's trader, entity and ISIN; quantity is 50,000 times 1..10; price is the row's price plus an offset in
    [-0.5, 0.5], truncated toward zero to 3 decimals; the time is uniform over the 365 days up to ``end`` (UTC),
    written as 'yyyyMMdd-HH:mm:ss' with its 'yyyy-MM-dd' day; side is 1 or 2 with even odds; currency is EUR.
    Report ids are unique: each grid row owns a block of ids numbered from its counterparty's and instrument's
    positions in key order.
    """
    if not 0 < min_trades < max_trades:
        raise ValueError("need 0 < min_trades < max_trades")
    cp = number_in_order(counterparties.select("trader_id", "legal_entity_id"), ["trader_id"], "cp_pos")
    inst = number_in_order(
        instruments.select("isin", "price"), [F.col("isin").asc(), F.col("price").asc_nulls_last()], "inst_pos"
    )
    n_inst = inst.count()
    grid = cp.repartition(GRID_PARTITIONS, "trader_id").crossJoin(inst)
    if priced_only:
        grid = grid.where(F.col("price").isNotNull())
    row_key = [F.col("trader_id"), F.col("isin"), F.col("inst_pos")]
    span = max_trades - min_trades
    grid = grid.withColumn("_n", F.lit(min_trades) + _draw(seed, row_key, "count", span))
    trades = grid.select("*", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_seq"))
    key = row_key + [F.col("_seq")]
    end_ts = F.to_timestamp_ntz(F.lit(end.strftime("%Y-%m-%d %H:%M:%S")))
    ts = F.timestamp_add("SECOND", -_draw(seed, key, "time", SECONDS_PER_YEAR_OF_365_DAYS + 1), end_ts)
    offset = _draw(seed, key, "price", 1_000_001).cast("double") / F.lit(1_000_000.0) - F.lit(0.5)
    px = ((F.col("price") + offset) * F.lit(1000.0)).cast("bigint").cast("double") / F.lit(1000.0)
    block = ((F.col("cp_pos") - 1) * F.lit(n_inst) + (F.col("inst_pos") - 1)) * F.lit(max_trades)
    return trades.select(
        F.col("trader_id"),
        F.col("legal_entity_id").alias("entity_id"),
        F.lit(35).alias("msg_type"),
        (block + F.col("_seq")).alias("trade_report_id"),
        F.lit("N").alias("previously_reported"),
        F.col("isin").alias("security_id"),
        F.lit(4).alias("security_id_source"),
        (F.lit(50_000) * (F.lit(1) + _draw(seed, key, "qty", 10))).cast("bigint").alias("last_qty"),
        px.alias("last_px"),
        F.date_format(ts, "yyyy-MM-dd").alias("trade_date"),
        F.date_format(ts, "yyyyMMdd-HH:mm:ss").alias("transact_time"),
        F.lit(1).alias("no_sides"),
        (F.lit(1) + _draw(seed, key, "side", 2)).cast("int").alias("side"),
        (F.lit(1) + _draw(seed, key, "order", 1 << 62)).alias("order_id"),
        F.lit("EUR").alias("currency"),
    )
