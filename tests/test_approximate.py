"""Approximate per-instrument statistics against exact answers computed in the test."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from trade_context.plans import batch


def test_distinct_entities_within_tolerance(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = str(data_root / folder)
        est = {r.instrument_id: r.entities_est for r in batch.approx_distinct_entities_per_instrument(spark, tables).collect()}
        reports = spark.read.parquet(f"{tables}/trade_reports.parquet").where(F.col("security_id").isNotNull())
        exact = {r[0]: r[1] for r in reports.groupBy("security_id").agg(F.count_distinct("entity_id")).collect()}
        assert set(est) == set(exact)
        for key, n in exact.items():
            tolerance = 1 if n <= 100 else 0.05 * n
            assert abs(est[key] - n) <= tolerance, (key, n, est[key])


def test_price_quantiles_within_rank_tolerance(spark, data_root):
    tables = str(data_root / "sf0.01")
    got = {r.instrument_id: r for r in batch.approx_price_quantiles_per_instrument(spark, tables).collect()}
    history = batch.trade_history(spark, tables).where(
        (F.col("trade_date") >= F.lit("2020-11-30").cast("date")) & F.col("price").isNotNull() & F.col("instrument_id").isNotNull()
    )
    prices = defaultdict(list)
    for r in history.select("instrument_id", "price").collect():
        prices[r.instrument_id].append(r.price)
    assert set(got) == set(prices)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n and row.p05 <= row.p50 <= row.p95
        tolerance = max(1, math.floor(0.01 * n))
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (key, q)
