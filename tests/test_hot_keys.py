"""A pair holding a third of all trades and requests: results stay exact, and the history is pre-aggregated
before it is shuffled."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from trade_context import enrich
from trade_context.schemas import METRIC_COLUMNS

AS_OF = dt.date(2021, 11, 30)


def _skewed(spark, n_trades=60_000, n_requests=3_000):
    # Made-up trades: every third row belongs to the hot pair (entity 1, instrument 'HOT'); the rest spread over
    # 500 pairs. Days run back about two years from the valuation date; some quantities and prices are missing.
    trades = spark.range(n_trades).select(
        F.lit(7).cast("bigint").alias("trader_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(2 + F.col("id") % 50).cast("bigint").alias("entity_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("I"), (F.col("id") % 10).cast("string"))).alias("instrument_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") % 10 + 1) * 50000).cast("bigint").alias("qty"),
        F.when(F.col("id") % 89 == 0, F.lit(None)).otherwise((F.col("id") % 1000) / 10.0 - 20.0).alias("price"),
        F.date_sub(F.lit(AS_OF), (F.col("id") * 7919 % 730).cast("int") - 5).alias("trade_date"),
        F.lit("EUR").alias("currency"),
        (F.col("id") % 3 + 1).cast("int").alias("side"),
    )
    requests = spark.range(n_requests).select(
        F.concat(F.lit("r"), F.col("id").cast("string")).alias("rfq_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(2 + F.col("id") % 60).cast("bigint").alias("entity_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("I"), (F.col("id") % 12).cast("string"))).alias("instrument_id"),
    )
    return trades, requests


def _brute_force(trades: pd.DataFrame, entity, instrument) -> dict:
    d = pd.Timestamp(AS_OF)
    week, month, year, ytd = d - pd.Timedelta(days=7), pd.Timestamp(2021, 10, 30), pd.Timestamp(2020, 11, 30), pd.Timestamp(2021, 1, 1)
    days = pd.to_datetime(trades["trade_date"])
    pair = trades[(trades.entity_id == entity) & (trades.instrument_id == instrument)]
    pdays = days[pair.index]
    inst = trades[trades.instrument_id == instrument]
    idays = days[inst.index]

    def pct(lo):
        sel = pair[pdays >= lo]
        b, s = int((sel.side < 2).sum()), int((sel.side > 1).sum())
        return 0 if b + s == 0 else int((b / (b + s) * 100 + 0.5) // 1)

    wk = pair[pdays >= week]["price"].dropna()
    return {
        "trades_today": int((pdays >= d).sum()),
        "trades_week": int((pdays >= week).sum()),
        "trades_month": int((pdays >= month).sum()),
        "trades_year": int((pdays >= year).sum()),
        "volume_week": int(pair[pdays >= week].qty.fillna(0).sum()),
        "volume_month": int(pair[pdays >= month].qty.fillna(0).sum()),
        "volume_year": int(pair[pdays >= year].qty.fillna(0).sum()),
        "volume_ytd": int(pair[pdays >= ytd].qty.fillna(0).sum()),
        "liquidity_month": int(inst[idays >= month].qty.fillna(0).sum()),
        "buy_pct_week": pct(week),
        "buy_pct_month": pct(month),
        "avg_price_week": 0 if wk.empty else int((round(wk.sum(), 6) / len(wk) + 0.5) // 1),
    }


def test_hot_pair_results_are_exact(spark):
    trades, requests = _skewed(spark)
    out = enrich(requests, trades, as_of=AS_OF)
    assert out.count() == requests.count()
    local = trades.toPandas()
    rows = {r.rfq_id: r for r in out.where(F.col("rfq_id").isin("r0", "r1", "r2", "r4", "r3000")).collect()}
    for rfq_id, (entity, instrument) in {"r0": (1, "HOT"), "r1": (3, "I1"), "r2": (4, "I2"), "r4": (6, "I4")}.items():
        expected = _brute_force(local, entity, instrument)
        assert {c: rows[rfq_id][c] for c in METRIC_COLUMNS} == expected, rfq_id


def test_history_is_pre_aggregated_before_the_shuffle(spark):
    trades, requests = _skewed(spark, 1_000, 100)
    plan = enrich(requests, trades, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_count")
    exchange = plan.rindex("Exchange hashpartitioning(entity_id", 0, partial)
    assert exchange < partial
