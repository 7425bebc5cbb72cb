"""The follow-up score: it ranks requests as well as their trade counts do, and no later trade changes it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trade_context.operators.follow_up_score import FollowUpModel, followed, score_follow_up, train_follow_up
from trade_context.plans import batch

REQUESTS = "rfq_id string, entity_id long, instrument_id string, request_date date"
HISTORY = "entity_id long, instrument_id string, qty long, price double, side int, trade_date date"
DAY = dt.date(2021, 7, 5)


def outranks(rows: list, score: str) -> float:
    """How often a random followed row outscores a random other one; ties count half."""
    ordered = sorted(rows, key=lambda r: r[score])
    wins = below = at = 0
    while at < len(ordered):
        same = [r for r in ordered[at:] if r[score] == ordered[at][score]]
        good = sum(r.followed for r in same)
        wins += good * (below + (len(same) - good) / 2)
        below += len(same) - good
        at += len(same)
    return wins / (below * (len(ordered) - below))


def test_scores_of_landed_requests_are_as_good_as_promised(spark, data_root):
    tables = str(data_root / "sf0.1")
    scored = batch.rfq_follow_up_score(spark, tables)
    rows = scored.collect()
    counts = batch.rfq_replay_as_of(spark, tables).where("request_date >= '2021-07-01'")
    counted = followed(counts, batch.trade_history(spark, tables)).select("followed", "trades_year").collect()
    assert len(rows) == len(counted) and sum(r.followed for r in rows) == sum(r.followed for r in counted) >= 100
    assert outranks(rows, "score") >= outranks(counted, "trades_year") - 0.02
    share = sum(r.followed for r in rows) / len(rows)
    assert sum(r.score for r in rows) / len(rows) == pytest.approx(share, abs=0.05)
    assert scored.groupBy("entity_id", "instrument_id", "request_date").agg(F.countDistinct("score").alias("n")).where("n > 1").isEmpty()


def test_followed_means_one_to_seven_days_later(spark):
    trades = [(1, "A", DAY), (2, "A", DAY + dt.timedelta(1)), (3, "A", DAY + dt.timedelta(7)), (4, "A", DAY + dt.timedelta(8)), (None, "A", DAY + dt.timedelta(1)), (5, "A", None)]
    history = spark.createDataFrame(trades, "entity_id long, instrument_id string, trade_date date")
    asked = spark.createDataFrame([(str(k), k, "A", DAY) for k in (1, 2, 3, 3, 4, 5, None)] + [("x", 2, "A", None), ("y", 2, "a", DAY)], REQUESTS)
    assert sorted(r.rfq_id for r in followed(asked, history).where("followed").collect()) == ["2", "3", "3"]


def test_later_trades_change_no_score(spark):
    days = [DAY - dt.timedelta(k) for k in range(60)]
    past = [(k % 5, "A", 50, 1.0, 1, d) for k, d in enumerate(days) if k % 5 < 3]
    asked = spark.createDataFrame([(str(k), k % 5, "A", d) for k, d in enumerate(days)] + [("n", None, None, None)], REQUESTS)
    history = spark.createDataFrame(past, HISTORY)
    model = train_follow_up(asked, history)
    now = asked.where(F.col("request_date") == DAY)
    later = history.union(spark.createDataFrame([(0, "A", 10**6, 9.0, 2, DAY + dt.timedelta(k)) for k in range(1, 40)], HISTORY))
    before, after = (sorted(map(tuple, score_follow_up(now, h, model).collect())) for h in (history, later))
    assert before == after and all(0 <= r[-1] <= 1 for r in before)
    assert score_follow_up(asked, history, model).where("score is null").isEmpty()


def test_without_examples_of_both_outcomes(spark):
    none = spark.createDataFrame([], REQUESTS)
    history = spark.createDataFrame([], HISTORY)
    assert train_follow_up(none, history) == FollowUpModel({}, 0.0)
    asked = spark.createDataFrame([("1", 1, "A", DAY)], REQUESTS)
    assert score_follow_up(asked, history, train_follow_up(asked, history)).first().score < 0.01


def test_the_trading_days_are_not_multiplied(spark):
    history = spark.createDataFrame([(1, "A", 5, 1.0, 1, DAY)], HISTORY)
    plan = followed(spark.createDataFrame([("r", 1, "A", DAY)], REQUESTS), history)._jdf.queryExecution().executedPlan().toString()
    spread = [line for line in plan.splitlines() if "Generate explode(" in line]
    assert len(spread) == 1 and "request_date" in spread[0]
