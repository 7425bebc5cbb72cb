"""Metrics over the trades reported by each request's own time, against a search of every trade."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from trade_context.functions.dates import report_time
from trade_context.schemas import METRIC_COLUMNS

HISTORY = "entity_id long, instrument_id string, qty long, price double, side int, trade_date date, reported_at timestamp"
UTC = dt.timezone.utc


def months_back(day: dt.date, n: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 - n, 12)
    last = (dt.date(year + month // 11, (month + 1) % 12 + 1, 1) - dt.timedelta(1)).day
    return dt.date(year, month + 1, min(day.day, last))


def answer(rfq: tuple, history: list[tuple], point_in_time: bool) -> tuple:
    """The metrics in publishing order, by looking at every trade."""
    _, entity, instrument, at = rfq
    if at is None:
        return (0,) * 12
    day = at.date()
    starts = {"today": day, "week": day - dt.timedelta(7), "month": months_back(day, 1), "year": months_back(day, 12), "ytd": day.replace(month=1, day=1)}
    seen = [t for t in history if t[5] and t[6] and t[6] <= at and not (point_in_time and t[5] > day)]
    seen = [t for t in seen if instrument is not None and t[1] == instrument]
    own = [t for t in seen if entity is not None and t[0] == entity]
    within = {k: [t for t in own if t[5] >= s] for k, s in starts.items()}

    def bought(k: str) -> int:
        sides = [t[4] < 2 for t in within[k] if t[4] is not None]
        return math.floor(sum(sides) / len(sides) * 100 + 0.5) if sides else 0

    prices = [t[3] for t in within["week"] if t[3] is not None]
    found = {f"trades_{k}": len(within[k]) for k in ("today", "week", "month", "year")}
    found |= {f"volume_{k}": sum(t[2] or 0 for t in within[k]) for k in ("week", "month", "year", "ytd")}
    found |= {f"buy_pct_{k}": bought(k) for k in ("week", "month")}
    found["avg_price_week"] = math.floor(sum(prices) / len(prices) + 0.5) if prices else 0
    found["liquidity_month"] = sum(t[2] or 0 for t in seen if t[5] >= starts["month"])
    return tuple(found[c] for c in METRIC_COLUMNS)


def made_up(seed: int, trades: int, requests: int) -> tuple[list[tuple], list[tuple]]:
    """Trades reported in time, late, years off or ahead of their day, and requests at the times of some reports."""
    draw = random.Random(seed)
    history = []
    for _ in range(trades):
        day = dt.date(2020, 12, 1) + dt.timedelta(draw.randrange(150))
        delay = draw.choice([0] * 8 + [1, 3, 9, -1, -20, 700, -700])
        at = dt.datetime(day.year, day.month, day.day, draw.randrange(24), draw.randrange(3), tzinfo=UTC) + dt.timedelta(delay)
        row = [draw.choice([1, 1, 2, None]), draw.choice(["A", "A", "b", None]), draw.choice([5, 50, None]), draw.choice([1.5, -2.25, None]), draw.choice([0, 1, 2, 5, None]), day, at]
        if draw.random() < 0.05:
            row[draw.choice([5, 6])] = None
        history.append(tuple(row))
    times = [t[6] for t in history if t[6]]
    rfqs = [(str(k), draw.choice([1, 1, 2, 3, None]), draw.choice(["A", "b", "c", None]), draw.choice([*times, None])) for k in range(requests)]
    return history, rfqs + rfqs[:3]


def test_report_times_are_read_strictly(spark):
    texts = {"20210228-23:59:59": "2021-02-28 23:59:59", "20210229-10:00:00": None, "20210228-24:00:00": None, " 20210228-10:00:00": None, "2021-02-28": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = df.select("t", F.unix_micros(report_time("t")).alias("at")).collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = {t: w and dt.datetime.fromisoformat(w).replace(tzinfo=UTC).timestamp() * 1e6 for t, w in texts.items()}
        assert {r.t: r["at"] for r in found} == expected
