"""Lenient trade days, lookback bounds and rounding."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from trade_context.functions import Lookback, buy_percentage, lenient_trade_day, lookback_start, round_half_up
from trade_context.functions.dates import trade_day_rolls_over, utc_day
from trade_context.sources.trades import reported_history


def test_lenient_trade_day(spark):
    cases = [
        ("2021-07-30", dt.date(2021, 7, 30)),
        ("2019-07-5", dt.date(2019, 7, 5)),
        ("2021-7-5", dt.date(2021, 7, 5)),
        ("2021-02-30", dt.date(2021, 3, 2)),
        ("2021-04-31", dt.date(2021, 5, 1)),
        ("2020-02-30", dt.date(2020, 3, 1)),
        ("2021-13-01", None),
        ("2021-13-05", None),
        ("2021-00-10", None),
        ("2021-01-32", None),
        ("20210730", None),
        ("05/07/2021", None),
        ("", None),
        (" 2021-07-30", None),
        ("2021-07-30 ", None),
        ("21-07-30", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "text string, expected date")
    got = df.select("text", "expected", lenient_trade_day(F.col("text")).alias("day")).collect()
    for row in got:
        assert row.day == row.expected, row


def test_rolled_day_flag(spark):
    df = spark.createDataFrame([("2021-02-30",), ("2021-02-28",), ("2021-13-01",), (None,)], "t string")
    assert [r[0] for r in df.select(trade_day_rolls_over(F.col("t"))).collect()] == [True, False, False, False]


def test_lookback_bounds(spark):
    as_of = F.to_date(F.lit("2021-03-31"))
    row = spark.range(1).select(
        *[lookback_start(lb, as_of).alias(lb.value) for lb in Lookback]
    ).first()
    assert row.today == dt.date(2021, 3, 31)
    assert row.week == dt.date(2021, 3, 24)
    assert row.month == dt.date(2021, 2, 28)
    assert row.year == dt.date(2020, 3, 31)
    assert row.ytd == dt.date(2021, 1, 1)
    leap = spark.range(1).select(lookback_start(Lookback.YEAR, F.to_date(F.lit("2020-02-29")))).first()[0]
    assert leap == dt.date(2019, 2, 28)


def test_round_half_up_sends_ties_up(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (137.5,), (-0.5,), (0.49999,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [-2, 3, 138, 0, 0]


def test_buy_percentage_divides_before_multiplying(spark):
    df = spark.createDataFrame([(23, 17), (0, 0), (1, 2), (2, 1), (2, 3), (5, 0)], "b long, s long")
    got = [r[0] for r in df.select(buy_percentage(F.col("b"), F.col("s"))).collect()]
    assert got == [57, 0, 33, 67, 40, 100]


def test_utc_day_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2021, 11, 30, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2021, 11, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reading_dates_makes_short_code(spark, data_root, capsys):
    reports = spark.read.parquet(str(data_root / "sf0.001" / "trade_reports.parquet"))
    reported_history(reports).select("trade_date", "reported_at").dropna().explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 2000  # the JVM leaves methods above 8000 uncompiled, and a query adds its own code to this
