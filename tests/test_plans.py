"""Plan shape: no Python evaluation, no cross products, one history scan per profile, pushed filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trade_context import enrich
from trade_context.operators.history import trades_for_pair
from trade_context.plans import batch
from trade_context.sources.trades import history_from_reports, parse_trade_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trade_scans(plan: str) -> int:
    return plan.count("trade_reports.parquet")


def test_enrichment_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(batch.rfq_batch_enrich(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_history_scans_do_not_grow_with_requests(spark, data_root):
    tables = str(data_root / "sf0.001")
    history = batch.trade_history(spark, tables)
    one = spark.createDataFrame([("r", 1, "X")], "rfq_id string, entity_id long, instrument_id string")
    many = spark.read.parquet(f"{tables}/quote_requests.parquet").select("rfq_id", "entity_id", "instrument_id")
    as_of = dt.date(2021, 11, 30)
    assert _trade_scans(_plan(enrich(one, history, as_of=as_of))) == _trade_scans(_plan(enrich(many, history, as_of=as_of)))
    assert _trade_scans(_plan(enrich(many, history, as_of=as_of))) <= 2


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(batch.rfq_batch_enrich(spark, str(data_root / "sf0.001")))
    for unused in ("transact_time", "order_id", "msg_type", "previously_reported", "no_sides"):
        assert unused not in plan


def test_key_filters_reach_the_scan(spark, data_root):
    history = batch.trade_history(spark, str(data_root / "sf0.001"))
    plan = _plan(trades_for_pair(history, 1, "X"))
    assert "PushedFilters: [IsNotNull(entity_id), IsNotNull(security_id), EqualTo(entity_id,1), EqualTo(security_id,X)]" in plan


def test_replay_window_is_clustered_by_pair(spark, data_root):
    plan = _plan(batch.rfq_replay_as_of(spark, str(data_root / "sf0.001")))
    assert "Window" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_landed_history_enrichment_prunes_day_partitions(spark, data_root):
    plan = _plan(batch.rfq_enrich_from_landed_history(spark, str(data_root / "sf0.001")))
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert "trade_date#" in plan and ">= 2020-11-30)" in plan


def test_enrichment_skips_early_years_in_the_scan(spark, data_root):
    plan = _plan(batch.rfq_batch_enrich(spark, str(data_root / "sf0.001")))
    assert plan.count("GreaterThanOrEqual(trade_date,2020)") == _trade_scans(plan) > 0


def test_a_day_past_the_years_end_stays_in_its_year(spark):
    days = [("2019-12-31",), ("2019-12-32",), ("2020-1-1",), ("2020-02-30",), ("abc",), (None,)]
    reports = spark.createDataFrame(days, "trade_date string")
    for name in ("trade_report_id", "trader_id", "entity_id", "security_id", "last_qty", "last_px", "currency", "side"):
        reports = reports.withColumn(name, F.lit(None).cast("string"))
    kept = history_from_reports(reports, since=dt.date(2020, 6, 1)).where("trade_date is not null").collect()
    assert sorted(str(r.trade_date) for r in kept) == ["2020-01-01", "2020-03-01"]


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("{}",)], "line string")
    optimized = parse_trade_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1
