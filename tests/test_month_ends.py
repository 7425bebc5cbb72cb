"""Month-end profiles: every total against a plain count of the trades in its lookback, and what a task has to hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trade_context.operators.rollups import month_ends, pair_profile_month_ends
from trade_context.plans import batch

FIRST, LAST = dt.date(2019, 1, 31), dt.date(2021, 12, 31)
HUGE = 6 * 10**18  # two of these do not fit into one total

# (entity, instrument, trade day, quantity, side); made up around month ends, leap days and long pauses
TRADES = [
    (1, "A", "2018-01-31", 2, 1),
    (1, "A", "2019-02-28", 3, 1),
    (1, "A", "2019-02-28", 3, 1),
    (1, "A", "2020-02-28", 5, 2),
    (1, "A", "2020-02-29", 7, 0),
    (1, "A", "2020-03-30", 11, None),
    (1, "A", "2020-03-31", None, 1),
    (1, "A", "2021-12-31", 13, 2),
    (1, "A", "2022-01-01", 17, 1),
    (2, "A", "2019-03-10", HUGE, 1),
    (2, "A", "2020-03-10", HUGE, 2),
    (2, "B", "2021-01-31", 0, 5),
    (2, "B", None, 19, 1),
    (None, "A", "2020-05-05", 23, 1),
    (2, None, "2020-05-05", 29, 1),
]


def _back(end: dt.date, months: int) -> dt.date:
    """The same day some months earlier, or the last day of a shorter month."""
    total = end.year * 12 + end.month - 1 - months
    last = month_ends(dt.date(total // 12, total % 12 + 1, 1), dt.date(total // 12, total % 12 + 1, 1))[0]
    return last.replace(day=min(end.day, last.day))


def _expected():
    for end in month_ends(FIRST, LAST):
        for pair in {(e, i) for e, i, *_ in TRADES if e is not None and i is not None}:
            past = [(dt.date.fromisoformat(d), q or 0, s) for e, i, d, q, s in TRADES if (e, i) == pair and d]
            year = [t for t in past if _back(end, 12) <= t[0] <= end]
            month = [t for t in year if _back(end, 1) <= t[0]]
            sides = [s < 2 for _, _, s in month if s is not None]
            if year:
                buys = int(100 * (sum(sides) / len(sides)) + 0.5) if sides else 0
                yield end, *pair, len(month), sum(q for _, q, _ in month), len(year), sum(q for _, q, _ in year), buys


def test_month_end_totals_count_the_trades_of_their_lookbacks(spark):
    columns = "entity_id long, instrument_id string, trade_date string, qty long, side int"
    history = spark.createDataFrame(TRADES, columns).withColumns(
        {"trade_date": F.col("trade_date").cast("date"), "price": F.lit(1.0)}
    )
    rows = [tuple(r) for r in pair_profile_month_ends(history, first=FIRST, last=LAST).collect()]
    assert sorted(rows) == sorted(_expected())


def test_only_month_ends_up_to_the_last_day_are_given(spark, data_root):
    history = batch.trade_history(spark, str(data_root / "sf0.001"))
    profiles = pair_profile_month_ends(history, first=dt.date(2021, 1, 10), last=dt.date(2021, 3, 30))
    assert {r.as_of for r in profiles.select("as_of").distinct().collect()} == {dt.date(2021, 1, 31), dt.date(2021, 2, 28)}


def test_rows_per_month_end_are_neither_moved_nor_held(spark, data_root):
    profiles = batch.pair_profile_month_ends_report(spark, str(data_root / "sf0.001"))
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate explode")]
    assert not [node for node in ("Exchange", "Sort", "Aggregate", "Window") if node in above]
