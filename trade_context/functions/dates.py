"""Date expressions: the lenient trade-day reader, valuation dates and lookback bounds."""

from __future__ import annotations

import datetime as dt
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trade day is written 'Y-M-D': a four-digit year, then a month and a day of one or two digits.
TRADE_DAY_PATTERN = r"^(?!0000)[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\z"

MICROS_PER_DAY = 86_400_000_000

REPORT_TIME_PATTERN = r"^[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def lenient_trade_day(text: Column | str) -> Column:
    """Read a trade day from its text the way the trade feed means it.

    Month 1..12 and day 1..31 are required; a day past the end of its month rolls into the next month, so
    2021-02-30 is 2021-03-02 and 2021-04-31 is 2021-05-01. Any other text, empty or null gives null.
    Reading the column as a DateType would drop the rolled days and misread '20210730' as a day count.

    The expression is kept short: queries repeat it in their filters, and the JVM doesn't compile overlong methods.
    """
    text = F.col(text) if isinstance(text, str) else text
    month_start = F.concat(F.substring_index(text, "-", 2), F.lit("-01")).try_cast("date")
    rolled = F.date_add(month_start, _day_number(text) - 1)
    return F.when(text.rlike(TRADE_DAY_PATTERN), F.coalesce(text.try_cast("date"), rolled))


def _day_number(text: Column) -> Column:
    return F.substring_index(text, "-", -1).try_cast("int")


def trade_day_rolls_over(text: Column | str) -> Column:
    """True when the text is a valid 'Y-M-D' whose day lies past the end of its month."""
    text = F.col(text) if isinstance(text, str) else text
    rolled = lenient_trade_day(text)
    return F.coalesce(rolled.isNotNull() & (F.dayofmonth(rolled) != _day_number(text)), F.lit(False))


def report_time(text: Column | str) -> Column:
    """The time a report came in, from its text ``yyyyMMdd-HH:mm:ss`` in UTC; null for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    year, month, day, time = (F.substring(text, *part) for part in ((1, 4), (5, 2), (7, 2), (10, 8)))
    stamp = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit("T"), time, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(REPORT_TIME_PATTERN), stamp)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_date_column(value: dt.date | str | Column | None) -> Column:
    """A valuation date as a Column: a date, an ISO date or date-time text, a Column, or None for today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)[:10]))


class Lookback(str, Enum):
    """Named lookbacks; each bound is inclusive."""

    TODAY = "today"
    WEEK = "week"
    MONTH = "month"
    YEAR = "year"
    YTD = "ytd"


def lookback_start(lookback: Lookback | str, as_of: Column, ytd_start: Column | None = None) -> Column:
    """First day of a lookback ending at ``as_of``.

    The week starts seven days back, so it spans eight dates. Months and years are calendar steps clamped to the
    month end (2021-03-31 gives 2021-02-28). Year to date starts on 1 January, or at ``ytd_start`` when given.
    """
    lookback = Lookback(lookback)
    if lookback is Lookback.TODAY:
        return as_of
    if lookback is Lookback.WEEK:
        return F.date_sub(as_of, 7)
    if lookback is Lookback.MONTH:
        return F.add_months(as_of, -1)
    if lookback is Lookback.YEAR:
        return F.add_months(as_of, -12)
    if ytd_start is not None:
        return ytd_start
    return F.trunc(as_of, "year")


def in_lookback(
    day: Column,
    lookback: Lookback | str,
    as_of: Column,
    *,
    point_in_time: bool = False,
    ytd_start: Column | None = None,
) -> Column:
    """Whether a trade day falls in a lookback. Without ``point_in_time`` there is no upper bound."""
    cond = day >= lookback_start(lookback, as_of, ytd_start)
    if point_in_time:
        cond = cond & (day <= as_of)
    return cond
