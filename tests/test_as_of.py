"""Per-request valuation dates: agreement with the one-date enrichment, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trade_context import enrich, enrich_as_of
from trade_context.plans.batch import trade_history
from tests.conftest import rows_multiset


@pytest.mark.parametrize("point_in_time", [True, False])
@pytest.mark.parametrize("as_of", [dt.date(2021, 3, 31), dt.date(2020, 2, 29), dt.date(2021, 11, 30)])
def test_one_date_replay_equals_enrich(spark, data_root, as_of, point_in_time):
    tables = str(data_root / "sf0.01")
    history = trade_history(spark, tables)
    reqs = spark.read.parquet(f"{tables}/quote_requests.parquet").select("rfq_id", "entity_id", "instrument_id")
    fixed = enrich(reqs, history, as_of=as_of, point_in_time=point_in_time)
    replay = enrich_as_of(reqs.withColumn("d", F.lit(as_of)), history, "d", point_in_time=point_in_time).drop("d")
    assert rows_multiset(fixed.collect()) == rows_multiset(replay.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = str(data_root / "sf0.01")
    history = trade_history(spark, tables)
    reqs = spark.read.parquet(f"{tables}/quote_requests.parquet").select(
        "rfq_id", "entity_id", "instrument_id", F.to_date("requested_at").alias("d")
    )
    one = enrich_as_of(reqs.coalesce(1), history.coalesce(1), "d")
    many = enrich_as_of(reqs.repartition(13), history.repartition(17), "d")
    assert rows_multiset(one.collect()) == rows_multiset(many.collect())


def test_null_request_date_gives_zeros(spark, data_root):
    tables = str(data_root / "sf0.01")
    reqs = spark.read.parquet(f"{tables}/quote_requests.parquet").select("rfq_id", "entity_id", "instrument_id").limit(5)
    out = enrich_as_of(reqs.withColumn("d", F.lit(None).cast("date")), trade_history(spark, tables), "d")
    assert all(v == 0 for r in out.collect() for v in list(r)[4:])


def test_laws_hold(spark, data_root):
    tables = str(data_root / "odd")
    reqs = spark.read.parquet(f"{tables}/quote_requests.parquet").select("rfq_id", "entity_id", "instrument_id")
    out = enrich(reqs, trade_history(spark, tables), as_of=dt.date(2021, 11, 30), point_in_time=True)
    assert out.count() == reqs.count()
    broken = out.where(
        (F.col("trades_today") > F.col("trades_week"))
        | (F.col("trades_week") > F.col("trades_month"))
        | (F.col("trades_month") > F.col("trades_year"))
        | ~F.col("buy_pct_week").between(0, 100)
        | ~F.col("buy_pct_month").between(0, 100)
    )
    assert broken.count() == 0


def test_one_date_enrichment_does_not_depend_on_partitioning(spark, data_root):
    tables = str(data_root / "odd")
    history = trade_history(spark, tables)
    reqs = spark.read.parquet(f"{tables}/quote_requests.parquet").select("rfq_id", "entity_id", "instrument_id")
    as_of = dt.date(2021, 11, 30)
    one = enrich(reqs.coalesce(1), history.coalesce(1), as_of=as_of)
    many = enrich(reqs.repartition(11), history.repartition(23), as_of=as_of)
    assert rows_multiset(one.collect()) == rows_multiset(many.collect())
