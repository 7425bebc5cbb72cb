"""Rules at their edges: number and date texts, odd prices, late year starts, estimates, and spread grids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.trade_sets import ENTITY, INSTRUMENT, request
from trade_context import enrich, enrich_as_of
from trade_context.operators.rollups import approx_distinct_entities
from trade_context.operators.synthetic import counterparty_instrument_grid

HISTORY = "entity_id long, instrument_id string, qty long, price double, trade_date date, side int"


def test_unusable_prices_leave_the_mean(spark):
    day = dt.date(2020, 10, 15)
    rows = [(ENTITY, INSTRUMENT, 1, p, day, 1) for p in (10.0, 20.0, 1e19, float("nan"), None)]
    assert enrich(request(spark), spark.createDataFrame(rows, HISTORY), as_of=day).first().avg_price_week == 15


@pytest.mark.parametrize("start", [dt.date(2020, 3, 1), dt.date(2020, 12, 1)])
def test_replay_agrees_with_one_date_for_any_year_start(spark, start):
    day = dt.date(2020, 10, 15)
    history = spark.createDataFrame([(ENTITY, INSTRUMENT, 30, 1.0, dt.date(2020, m, 2), 1) for m in (1, 4, 10, 12)], HISTORY)
    once = enrich(request(spark), history, as_of=day, point_in_time=True, ytd_start=start).first().volume_ytd
    replayed = enrich_as_of(request(spark).withColumn("asked", F.lit(day)), history, "asked", ytd_start=start).first().volume_ytd
    assert once == replayed == (60 if start < day else 0)


def test_hundred_entities_are_counted_within_one(spark):
    history = spark.range(2000 * 100).select(
        (F.col("id") % 2000).cast("string").alias("instrument_id"), F.xxhash64("id").alias("entity_id")
    )
    off = approx_distinct_entities(history).where(F.abs(F.col("entities_est") - 100) > 1)
    assert off.count() == 0


def test_grid_is_made_by_many_tasks(spark):
    traders = spark.range(200).select(F.col("id").alias("trader_id"), F.lit(1).alias("legal_entity_id")).coalesce(1)
    bonds = spark.range(50).select(F.col("id").cast("string").alias("isin"), F.lit(1.0).alias("price"))
    sizes = counterparty_instrument_grid(traders, bonds).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 10_000 and max(r["count"] for r in sizes) < 1_500
