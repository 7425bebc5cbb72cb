"""Request enrichment: append trade-history metrics to each request for quote.

``enrich`` values every request at one date. It aggregates the history once into a pair profile and an instrument
profile and left-joins both to the requests, so the number of history scans does not grow with the number of
requests. Liquidity rides on its own instrument join: a new counterparty asking about a liquid instrument still
sees the instrument's liquidity. Null or unknown keys match nothing and get zeros; repeated requests are each
answered. The requests may be a streaming DataFrame (a stream-static join).

``enrich_as_of`` values each request at its own date, for replaying past requests. A direct range join would grow
with requests times trades per key; instead the history is rolled up to one row per key and day, running sums are
taken over the days of each key, and every lookback becomes the difference of two running sums read at probe rows
(the valuation day and the day before each lower bound). Each window partition holds one key's days and probes,
which is bounded by the calendar, not by the number of trades.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, as_date_column, in_lookback, lookback_start
from trade_context.functions.numeric import buy_percentage, exact_price, rounded_mean
from trade_context.operators.day_spans import over_spans
from trade_context.operators.metrics import (
    INSTRUMENT_KEYS,
    PAIR_GROUPS,
    PAIR_KEYS,
    Metric,
    MetricGroup,
    instrument_profile,
    metric_default,
    pair_profile,
    selected_columns,
)


@dataclass
class Profiles:
    """Per-key metrics at one valuation date, ready to be joined to requests (and persisted for streams)."""

    pair: DataFrame | None
    instrument: DataFrame | None
    columns: list[str]
    custom: tuple[Metric, ...] = ()

    def persist(self) -> Profiles:
        """Cache the profiles hash-partitioned by their join keys (``spark.sql.shuffle.partitions`` ways), so a
        stream joining them every micro-batch shuffles only the batch's own rows, never the profiles again."""
        if self.pair is not None:
            n = int(self.pair.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            self.pair = self.pair.repartition(n, *PAIR_KEYS).persist()
        if self.instrument is not None:
            n = int(self.instrument.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            self.instrument = self.instrument.repartition(n, *INSTRUMENT_KEYS).persist()
        return self

    def materialize(self) -> Profiles:
        """Fill the caches now, with one aggregation of the history each, before several consumers (streaming
        queries started together) would each compute them."""
        for df in (self.pair, self.instrument):
            if df is not None:
                df.count()
        return self

    def unpersist(self) -> None:
        for df in (self.pair, self.instrument):
            if df is not None:
                df.unpersist()


def build_profiles(
    history: DataFrame,
    *,
    as_of=None,
    metrics: MetricGroup | int = MetricGroup.ALL,
    point_in_time: bool = False,
    ytd_start=None,
    custom: Sequence[Metric] = (),
) -> Profiles:
    """Aggregate the history into the profiles an enrichment with these settings needs, and no more.

    Each profile is one partial-then-final aggregate over the history, pruned to the columns its metrics read and
    filtered to its widest lookback before the shuffle. On a history table partitioned by trade day, that filter
    prunes partitions, so a profile reads about a year of history however long the history is.
    """
    groups = MetricGroup.from_mask(int(metrics))
    custom = tuple(custom)
    pair_groups = groups & PAIR_GROUPS
    pair = None
    if pair_groups or any(m.keys == "pair" for m in custom):
        pair = pair_profile(
            history, as_of=as_of, groups=pair_groups, point_in_time=point_in_time, ytd_start=ytd_start, custom=custom
        )
    instrument = None
    want_liquidity = bool(groups & MetricGroup.LIQUIDITY)
    if want_liquidity or any(m.keys == "instrument" for m in custom):
        instrument = instrument_profile(
            history, as_of=as_of, point_in_time=point_in_time, ytd_start=ytd_start, custom=custom, liquidity=want_liquidity
        )
    return Profiles(pair, instrument, selected_columns(groups), custom)


def apply_profiles(rfqs: DataFrame, profiles: Profiles) -> DataFrame:
    """Left-join the profiles to the requests and fill zeros (or each custom metric's default)."""
    out = rfqs
    if profiles.pair is not None:
        out = out.join(profiles.pair, on=list(PAIR_KEYS), how="left")
    if profiles.instrument is not None:
        out = out.join(profiles.instrument, on=list(INSTRUMENT_KEYS), how="left")
    filled = [F.coalesce(F.col(c), metric_default(c)).alias(c) for c in profiles.columns]
    filled += [F.coalesce(F.col(m.name), F.lit(m.default)).alias(m.name) for m in profiles.custom]
    return out.select(*[F.col(c) for c in rfqs.columns], *filled)


def enrich(
    rfqs: DataFrame,
    history: DataFrame,
    *,
    as_of=None,
    metrics: MetricGroup | int = MetricGroup.ALL,
    point_in_time: bool = False,
    ytd_start=None,
    custom: Sequence[Metric] = (),
) -> DataFrame:
    """Requests with the chosen metrics at one valuation date (today when ``as_of`` is None).

    ``rfqs`` needs ``entity_id`` and ``instrument_id``; its columns are kept, one output row per input row. The
    history needs the eight history columns. Without ``point_in_time`` a lookback has no upper bound, so trades
    dated after ``as_of`` count everywhere; with it they count nowhere. ``ytd_start`` moves the year-to-date start.
    Unselected metrics are absent from the result.
    """
    profiles = build_profiles(
        history, as_of=as_of, metrics=metrics, point_in_time=point_in_time, ytd_start=ytd_start, custom=custom
    )
    return apply_profiles(rfqs, profiles)


# ---------------------------------------------------------------------------------------------------------------
# A valuation date per request.

_FAR_FUTURE = "9999-12-31"


def pair_day_rollup(history: DataFrame) -> DataFrame:
    """One row per (entity_id, instrument_id, trade_date), all present, with additive measures.

    Measures: ``trades`` rows, ``qty_sum`` quantity (null adds 0), ``buys`` rows with side < 2, ``sells`` rows with
    side > 1, ``price_sum`` exact sum of non-null prices and ``priced`` their count.
    """
    keyed = history.where(
        F.col("entity_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull()
    )
    return keyed.groupBy("entity_id", "instrument_id", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0).cast("bigint")).alias("qty_sum"),
        F.count_if(F.col("side") < 2).alias("buys"),
        F.count_if(F.col("side") > 1).alias("sells"),
        F.sum(exact_price(F.col("price"))).alias("price_sum"),
        F.count(exact_price(F.col("price"))).alias("priced"),
    )


def instrument_day_rollup(history: DataFrame) -> DataFrame:
    """One row per (instrument_id, trade_date), both present: ``trades`` rows and ``qty_sum`` quantity."""
    keyed = history.where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
    return keyed.groupBy("instrument_id", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0).cast("bigint")).alias("qty_sum"),
    )


def _probe_days(as_of: Column, kinds: Sequence[str], point_in_time: bool, ytd_start: Column | None) -> Column:
    """Array of (kind, day) probes: the upper end of every lookback, and the day before each lower bound.

    A lookback that would start after its upper end is empty, so its lower probe is the upper end.
    """
    probes = []
    upper = as_of if point_in_time else F.lit(_FAR_FUTURE).cast("date")
    for kind in kinds:
        if kind == "upper":
            day = upper
        else:
            day = F.least(F.date_sub(lookback_start(Lookback(kind), as_of, ytd_start), 1), upper)
        probes.append(F.struct(F.lit(kind).alias("kind"), day.alias("trade_date")))
    return F.array(*probes)


def running_sums_at_probes(
    daily: DataFrame,
    keys: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    kinds: Sequence[str],
    *,
    point_in_time: bool,
    ytd_start: Column | None = None,
) -> DataFrame:
    """For each distinct (key, as_of) row of ``keys``, the running sum of each measure at each probe day.

    Returns one row per (key, as_of) with a column ``{kind}_{measure}`` per probe kind and measure (0 when no day
    of the key lies on or before the probe).
    """
    key_cols = list(key_cols)
    probes = keys.select(
        *key_cols, "as_of", F.explode(_probe_days(F.col("as_of"), kinds, point_in_time, ytd_start)).alias("p")
    ).select(*key_cols, "as_of", F.col("p.kind").alias("kind"), F.col("p.trade_date").alias("trade_date"))
    # Only the days of keys that are asked about matter; a small set of keys (one micro-batch) is broadcast here,
    # so the window never sorts the whole history's days.
    asked = keys.select(*key_cols).distinct()
    days = daily.select(*key_cols, "trade_date", *measures).join(asked, on=key_cols, how="left_semi")
    both = days.unionByName(probes, allowMissingColumns=True)
    # Peers on the same day are inside a RANGE frame, so a probe sees every trade of its own day.
    w = Window.partitionBy(*key_cols).orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = both.select(
        *key_cols, "as_of", "kind", *[F.sum(m).over(w).alias(m) for m in measures]
    ).where(F.col("kind").isNotNull())
    pivot = [
        F.max(F.when(F.col("kind") == k, F.col(m))).alias(f"{k}_{m}") for k in kinds for m in measures
    ]
    # The window output is already clustered by the key columns, so this grouping needs no new shuffle.
    grouped = summed.groupBy(*key_cols, "as_of").agg(*pivot)
    return grouped.select(
        *key_cols, "as_of", *[F.coalesce(F.col(f"{k}_{m}"), F.lit(0)).alias(f"{k}_{m}") for k in kinds for m in measures]
    )


def _between(kind: str, measure: str) -> Column:
    return F.col(f"upper_{measure}") - F.col(f"{kind}_{measure}")


def custom_metric_at(
    history: DataFrame, keys: DataFrame, metric: Metric, *, point_in_time: bool, ytd_start: Column | None = None
) -> DataFrame:
    """A user-defined metric at each distinct (key, ``as_of``) of ``keys`` that has trades in the lookback.

    If the metric can ``merge`` days, each lookback up to its date is put together from ready blocks of days. Otherwise, and
    for lookbacks without an end, each date meets the trades (or the days) of its own key.
    """
    cols, day = list(metric.key_columns), F.col("trade_date")
    asked = keys.select(*cols, "as_of").dropna().distinct()
    trades = history.select(*cols, "trade_date", F.col(metric.column).alias("_value")).dropna(subset=[*cols, "trade_date"])
    if metric.merge is not None:
        trades = trades.groupBy(*cols, "trade_date").agg(metric.aggregate(F.col("_value")).alias("_value"))
        if point_in_time:
            first_day = lookback_start(metric.lookback, F.col("as_of"), ytd_start)
            found = over_spans(trades, asked.withColumn("_first", first_day), cols, "_value", metric.merge, first_day="_first", last_day="as_of")
            return found.select(*cols, "as_of", F.col("_value").alias(metric.name))
    within = in_lookback(day, metric.lookback, F.col("as_of"), point_in_time=point_in_time, ytd_start=ytd_start)
    combined = (metric.merge or metric.aggregate)(F.col("_value")).alias(metric.name)
    return asked.join(trades, cols).where(within).groupBy(*cols, "as_of").agg(combined)


def enrich_as_of(
    rfqs: DataFrame,
    history: DataFrame,
    date_col: str | Column,
    *,
    metrics: MetricGroup | int = MetricGroup.ALL,
    point_in_time: bool = True,
    ytd_start=None,
    daily: tuple[DataFrame, DataFrame] | None = None,
    custom: Sequence[Metric] = (),
) -> DataFrame:
    """Requests with the chosen metrics, each valued at its own date ``date_col``.

    With ``point_in_time`` (the default) a trade counts only up to the request's date, so replays never see the
    future; without it there is no upper bound, as in ``enrich``. A request with a null date gets zeros.
    Results equal ``enrich`` at that date for every request. ``daily`` may pass precomputed (and persisted)
    ``(pair_day_rollup(history), instrument_day_rollup(history))`` in place of ``history``, as a stream does.
    ``custom`` metrics always need the ``history`` itself.
    """
    if custom and history is None:
        raise ValueError("user-defined metrics need the history")
    pair_daily, instrument_daily = daily if daily is not None else (pair_day_rollup(history), instrument_day_rollup(history))
    groups = MetricGroup.from_mask(int(metrics))
    columns = selected_columns(groups)
    ytd = None if ytd_start is None else as_date_column(ytd_start)
    date_expr = F.col(date_col) if isinstance(date_col, str) else date_col
    requests = rfqs.withColumn("_as_of", date_expr.cast("date"))
    out = requests

    pair_groups = groups & PAIR_GROUPS
    if pair_groups:
        kinds = ["upper"]
        measures: list[str] = []
        if pair_groups & MetricGroup.TOTAL_TRADES:
            kinds += ["today", "week", "month", "year"]
            measures.append("trades")
        if pair_groups & MetricGroup.VOLUME:
            kinds += ["week", "month", "year", "ytd"]
            measures.append("qty_sum")
        if pair_groups & MetricGroup.BIAS:
            kinds += ["week", "month"]
            measures += ["buys", "sells"]
        if pair_groups & MetricGroup.AVG_PRICE:
            kinds += ["week"]
            measures += ["price_sum", "priced"]
        kinds = list(dict.fromkeys(kinds))
        measures = list(dict.fromkeys(measures))
        keys = (
            requests.select("entity_id", "instrument_id", F.col("_as_of").alias("as_of"))
            .where(F.col("entity_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("as_of").isNotNull())
            .distinct()
        )
        sums = running_sums_at_probes(
            pair_daily, keys, PAIR_KEYS, measures, kinds, point_in_time=point_in_time, ytd_start=ytd
        )
        pair_metrics = {}
        if pair_groups & MetricGroup.TOTAL_TRADES:
            for name in ("today", "week", "month", "year"):
                pair_metrics[f"trades_{name}"] = _between(name, "trades")
        if pair_groups & MetricGroup.VOLUME:
            for name in ("week", "month", "year", "ytd"):
                pair_metrics[f"volume_{name}"] = _between(name, "qty_sum")
        if pair_groups & MetricGroup.BIAS:
            for name in ("week", "month"):
                pair_metrics[f"buy_pct_{name}"] = buy_percentage(_between(name, "buys"), _between(name, "sells"))
        if pair_groups & MetricGroup.AVG_PRICE:
            pair_metrics["avg_price_week"] = rounded_mean(_between("week", "price_sum"), _between("week", "priced"))
        pair_values = sums.select(
            *PAIR_KEYS, F.col("as_of").alias("_as_of"), *[e.alias(n) for n, e in pair_metrics.items()]
        )
        out = out.join(pair_values, on=[*PAIR_KEYS, "_as_of"], how="left")

    if groups & MetricGroup.LIQUIDITY:
        keys = (
            requests.select("instrument_id", F.col("_as_of").alias("as_of"))
            .where(F.col("instrument_id").isNotNull() & F.col("as_of").isNotNull())
            .distinct()
        )
        sums = running_sums_at_probes(
            instrument_daily, keys, INSTRUMENT_KEYS, ["qty_sum"], ["upper", "month"],
            point_in_time=point_in_time,
        )
        liq = sums.select("instrument_id", F.col("as_of").alias("_as_of"), _between("month", "qty_sum").alias("liquidity_month"))
        out = out.join(liq, on=["instrument_id", "_as_of"], how="left")

    dated = requests.withColumn("as_of", F.col("_as_of"))
    for metric in custom:
        values = custom_metric_at(history, dated, metric, point_in_time=point_in_time, ytd_start=ytd)
        out = out.join(values.withColumnRenamed("as_of", "_as_of"), on=[*metric.key_columns, "_as_of"], how="left")

    filled = [F.coalesce(F.col(c), metric_default(c)).alias(c) for c in columns]
    filled += [F.coalesce(F.col(m.name), F.lit(m.default)).alias(m.name) for m in custom]
    return out.select(*[F.col(c) for c in rfqs.columns], *filled)
