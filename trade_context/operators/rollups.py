"""Roll-ups of the trade history: per day, per month, per entity, and metric series over many valuation dates.

Nearly everything here is a grouped aggregate. Distinct counts are done in two levels (first group by the counted key
as well, then count the groups), so a hot entity or instrument is pre-aggregated before the second shuffle.
The daily series spreads each daily row to the at most 32 days whose lookback contains it; month-end profiles keep running
totals of what enters and leaves each lookback. Both are exact for calendar months of any length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, as_date_column
from trade_context.functions.numeric import buy_percentage
from trade_context.operators.enrichment import instrument_day_rollup, pair_day_rollup
from trade_context.operators.metrics import Valuation


def pair_daily_rollup(history: DataFrame) -> DataFrame:
    """One row per (entity_id, instrument_id, trade_day), all present: trades, qty_sum, buys, sells, price_sum
    (sum of non-null prices, summed exactly) and priced (their count). Summing the days of a pair over any
    lookback reproduces the pair's counts and volumes."""
    daily = pair_day_rollup(history)
    return daily.select(
        "entity_id",
        "instrument_id",
        F.col("trade_date").alias("trade_day"),
        "trades",
        "qty_sum",
        "buys",
        "sells",
        F.col("price_sum").cast("double").alias("price_sum"),
        "priced",
    )


def instrument_daily_volume(history: DataFrame) -> DataFrame:
    """One row per (instrument_id, trade_day), both present: trades (any entity), qty_sum and the number of
    distinct non-null entities."""
    keyed = history.where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
    per_entity = keyed.groupBy("instrument_id", "trade_date", "entity_id").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("qty").alias("qty_sum")
    )
    return per_entity.groupBy("instrument_id", F.col("trade_date").alias("trade_day")).agg(
        F.sum("trades").alias("trades"),
        F.coalesce(F.sum("qty_sum"), F.lit(0).cast("bigint")).alias("qty_sum"),
        F.count("entity_id").alias("entities"),
    )


def pair_monthly_volume(history: DataFrame) -> DataFrame:
    """One row per (entity_id, instrument_id, month), all present: trades, qty_sum and buy_qty (quantity of
    trades with side < 2). The month is the first day of the trade day's calendar month."""
    keyed = history.where(
        F.col("entity_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull()
    )
    zero = F.lit(0).cast("bigint")
    return keyed.groupBy("entity_id", "instrument_id", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), zero).alias("qty_sum"),
        F.coalesce(F.sum(F.when(F.col("side") < 2, F.col("qty"))), zero).alias("buy_qty"),
    )


def entity_activity_summary(history: DataFrame, *, as_of=None) -> DataFrame:
    """Per legal entity: trade counts and gross volume over the past week, month and year, and the number of
    distinct instruments traded in the year. Every instrument counts, a null one included, except in the
    distinct count. No upper bound; zeros where nothing matches."""
    v = Valuation.of(as_of)
    zero = F.lit(0).cast("bigint")
    lbs = (("week", Lookback.WEEK), ("month", Lookback.MONTH), ("year", Lookback.YEAR))
    keyed = history.where(F.col("entity_id").isNotNull())
    per_instrument = keyed.groupBy("entity_id", "instrument_id").agg(
        *[F.count_if(v.within(lb)).alias(f"trades_{n}") for n, lb in lbs],
        *[F.sum(F.when(v.within(lb), F.col("qty"))).alias(f"volume_{n}") for n, lb in lbs],
    )
    return per_instrument.groupBy("entity_id").agg(
        *[F.sum(f"trades_{n}").alias(f"trades_{n}") for n, _ in lbs],
        *[F.coalesce(F.sum(f"volume_{n}"), zero).alias(f"volume_{n}") for n, _ in lbs],
        F.count_if(F.col("instrument_id").isNotNull() & (F.col("trades_year") > 0)).alias("instruments_year"),
    )


def instrument_liquidity(history: DataFrame, *, as_of=None, point_in_time: bool = False) -> DataFrame:
    """Quantity traded per instrument over the past month across all entities, for every instrument of the
    history (0 when nothing falls in the month)."""
    v = Valuation.of(as_of, point_in_time=point_in_time)
    keyed = history.where(F.col("instrument_id").isNotNull())
    return keyed.groupBy("instrument_id").agg(
        F.coalesce(F.sum(F.when(v.within(Lookback.MONTH), F.col("qty"))), F.lit(0).cast("bigint")).alias(
            "liquidity_month"
        )
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _month_out_of_reach(day: Column, months: int) -> Column:
    """Number of the first month whose end no longer looks back to ``day`` over ``months`` calendar months."""
    end = F.last_day(F.add_months(day, months))
    return _month_number(day) + F.when(F.add_months(end, -months) <= day, months + 1).otherwise(months)


def _change(at: Column, *, month: int = 0, year: int = 0) -> Column:
    """What a day's trades add to the totals of the month and year lookbacks (1), or take from them (-1)."""
    return F.struct(
        at.alias("at"),
        (F.col("trades") * month).alias("trades_month"),
        (F.col("qty_sum") * month).alias("volume_month"),
        (F.col("buys") * month).alias("_buys"),
        (F.col("sells") * month).alias("_sells"),
        (F.col("trades") * year).alias("trades_year"),
        (F.col("qty_sum") * year).alias("volume_year"),
    )


def pair_profile_month_ends(history: DataFrame, *, first: dt.date, last: dt.date) -> DataFrame:
    """Point-in-time month and year pair metrics at every month end from ``first`` to ``last``.

    For each month end D and pair: trades and volume over [D minus one month, D] and [D minus 12 months, D], and
    the month's buy percentage. One row per (D, pair) with a trade in the year.

    A day's trades join the pair's totals at the end of their month, then leave those of the month and of the year. Totals
    hold from one such change to the next, so only the changes are sorted, and rows per month end are made last.
    """
    pair, day = ["entity_id", "instrument_id"], F.col("trade_date")
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    begin, end = _month_number(lo), _month_number(F.date_add(hi, 1))
    joins = _change(_month_number(day), month=1, year=1)
    leaves_month = _change(_month_out_of_reach(day, 1), month=-1)
    leaves_year = _change(_month_out_of_reach(day, 12), year=-1)
    changes = pair_day_rollup(history).select(*pair, F.inline(F.array(joins, leaves_month, leaves_year))).where(F.col("at") < end)
    # Within a month old trades leave before new ones join, so that no running total is larger than the totals returned.
    in_order = Window.partitionBy(*pair).orderBy("at", "trades_year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measures = ("trades_month", "volume_month", "trades_year", "volume_year", "_buys", "_sells")
    totals = changes.select(
        *pair,
        F.greatest("at", begin).alias("_from"),
        F.coalesce(F.lead("at").over(in_order), end).alias("_until"),
        *[F.sum(c).over(so_far).alias(c) for c in measures],
    ).where((F.col("_from") < F.col("_until")) & (F.col("trades_year") > 0))
    each = totals.select("*", F.explode(F.sequence(F.col("_from"), F.col("_until") - 1)).alias("_month"))
    return each.select(
        F.last_day(F.add_months(lo, F.col("_month") - begin)).alias("as_of"),
        *pair,
        "trades_month",
        "volume_month",
        "trades_year",
        "volume_year",
        buy_percentage(F.col("_buys"), F.col("_sells")).alias("buy_pct_month"),
    )


def instrument_liquidity_series(history: DataFrame, *, first: dt.date, last: dt.date) -> DataFrame:
    """Each instrument's trailing one-month traded quantity on every day from ``first`` to ``last``.

    The window of day D is [D minus one calendar month, D]; a fixed 30 or 31 days would be wrong. One row per
    (instrument_id, as_of) with liquidity > 0. Each daily row reaches the at most 32 days whose window holds it.
    """
    daily = instrument_day_rollup(history)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    spread = daily.select(
        "instrument_id", "trade_date", "qty_sum", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("_k")
    ).withColumn("as_of", F.date_add(F.col("trade_date"), F.col("_k")))
    spread = spread.where(
        (F.col("as_of") >= lo) & (F.col("as_of") <= hi) & (F.add_months(F.col("as_of"), -1) <= F.col("trade_date"))
    )
    series = spread.groupBy("instrument_id", "as_of").agg(F.sum("qty_sum").alias("liquidity"))
    return series.where(F.col("liquidity") > 0)


def approx_distinct_entities(history: DataFrame, *, lg_size: int = 14) -> DataFrame:
    """Estimated number of distinct non-null entities per instrument over the whole history (a
    HyperLogLog sketch of 2 to the power ``lg_size`` registers, near exact up to hundreds of entities); 0 when an instrument has only null entities."""
    keyed = history.where(F.col("instrument_id").isNotNull())
    return keyed.groupBy("instrument_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_size)), F.lit(0)).cast("double").alias("entities_est")
    )


def approx_price_quantiles(
    history: DataFrame,
    *,
    as_of=None,
    lookback: Lookback | str = Lookback.YEAR,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of non-null prices per instrument over a lookback (no upper
    bound), with the number of prices. Each quantile is one of the prices, with a rank error of at most
    n / ``accuracy``."""
    as_of_col = as_date_column(as_of)
    v = Valuation(as_of_col)
    rows = history.where(F.col("instrument_id").isNotNull() & F.col("price").isNotNull() & v.within(lookback))
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "instrument_id",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )
