"""What surrounds a request: usual prices, recent interest, and lookbacks put together from blocks of days."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from trade_context.operators.interest import recent_interest
from trade_context.operators.latest_trades import latest_trades
from trade_context.operators.price_bands import daily_price_sketches, price_bands
from trade_context.plans import batch

DAY = dt.date(2021, 3, 31)


def test_no_sketch_is_shuffled_once_per_lookback(spark, data_root):
    plan = batch.rfq_replay_price_bands(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*lookback", plan)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_bands_have_the_ranks_they_claim(spark, data_root, folder):
    tables = str(data_root / folder)
    prices = defaultdict(list)
    for t in batch.trade_history(spark, tables).select("instrument_id", "trade_date", "price").dropna().collect():
        prices[t.instrument_id].append((t.trade_date, t.price))
    got = batch.rfq_replay_price_bands(spark, tables)
    starts = {"week": F.date_sub("request_date", 7), "month": F.add_months("request_date", -1), "year": F.add_months("request_date", -12)}
    rows = got.withColumns({f"from_{name}": day for name, day in starts.items()}).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/quote_requests.parquet").count()
    for r in rows:
        for name in starts:
            inside = sorted(p for d, p in prices[r.instrument_id] if r[f"from_{name}"] <= d <= r.request_date)
            n = len(inside)
            assert r[f"priced_{name}"] == n
            for share, column in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
                price, slack = r[f"{column}_{name}"], max(1, n / 100)
                if not n:
                    assert price is None
                    continue
                first, last = bisect_left(inside, price) + 1, bisect_right(inside, price)
                assert first <= last and first - slack <= math.ceil(share * n) <= last + slack


def test_price_bands_of_many_prices_stay_within_one_percent(spark):
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)).cast("double")
    trades = spark.range(400_000).select(
        F.lit("A").alias("instrument_id"), F.date_sub(F.lit(DAY), (F.col("id") % 360).cast("int")).alias("trade_date"), draw.alias("price")
    )
    asked = spark.createDataFrame([("1", "A", DAY)], "rfq_id string, instrument_id string, day date")
    got = price_bands(asked, daily_price_sketches(trades), "day").first()
    assert got.priced_year == 400_000
    for share, price in ((0.05, got.p05_year), (0.5, got.p50_year), (0.95, got.p95_year)):
        assert trades.where(F.col("price") <= price).count() / 400_000 == pytest.approx(share, abs=0.01)


def test_latest_trades_of_odd_rows(spark):
    trades = [(1, "A", 10 + k, f"2021033{k % 2}-10:00:00" if k else None, k, 1.0, 1, DAY - dt.timedelta(k // 4)) for k in range(12)]
    trades += [trades[3]] * 3 + [(1, "A", 99, None, 0, 1.0, 1, None), (None, "A", 98, None, 0, 1.0, 1, DAY), (2, "A", 97, None, None, None, None, DAY)]
    names = "entity_id long, instrument_id string, trade_report_id long, transact_time string, qty long, price double, side int, trade_date date"
    history = spark.createDataFrame(trades, names)
    requests = [("x", 1, "A", DAY), ("x", 1, "A", DAY), ("y", 1, "A", DAY - dt.timedelta(2)), ("z", 1, "A", DAY - dt.timedelta(9)), ("n", None, "A", DAY), ("o", 2, "A", DAY)]
    asked = spark.createDataFrame(requests, "rfq_id string, entity_id long, instrument_id string, day date")
    got = sorted((r.rfq_id, r["rank"], r.trade_report_id) for r in latest_trades(asked, history, "day").collect())
    x = [("x", k + 1, i) for k, i in enumerate([13, 11, 12, 10, 17]) for _ in range(2)]
    assert got == [("o", 1, 97), *x, *[("y", k + 1, i) for k, i in enumerate([21, 19, 20, 18])]]
    assert latest_trades(asked, history.limit(0), "day").isEmpty()


def interest(requests: list) -> dict:
    """The three counts of each request, taken by comparing it with every other."""
    found = {}
    for r in requests:
        since = r.received_at.date() - dt.timedelta(7) if r.received_at else None
        before = [
            o for o in requests
            if r.received_at and o.received_at and r.instrument_id is not None and o.instrument_id == r.instrument_id
            and o.received_at < r.received_at and o.received_at.date() >= since
        ]
        entities = [o.entity_id for o in before if o.entity_id is not None]
        own = 0 if r.entity_id is None else entities.count(r.entity_id)
        found[r.seq_no] = (len(before), len(set(entities)), own)
    return found


def test_recent_interest_matches_comparing_all_requests(spark):
    draw = random.Random(8)
    start = dt.datetime(2021, 5, 1)
    rows = [
        (k, start + dt.timedelta(hours=draw.randrange(24 * 20)) if k % 50 else None, draw.choice([1, 2, 3, 4, None]), draw.choice(["A", "B", "a", None]))
        for k in range(600)
    ]
    requests = spark.createDataFrame(rows, "seq_no long, received_at timestamp, entity_id long, instrument_id string")
    got = {r.seq_no: (r.requests_week, r.entities_week, r.own_requests_week) for r in recent_interest(requests).collect()}
    assert got == interest(requests.collect())
