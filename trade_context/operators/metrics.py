"""Trade-history metrics: groups, user-defined metrics and per-key profiles at one valuation date.

A profile aggregates the history once per key (entity-instrument pair, or instrument) with one conditional
aggregate per metric, so every lookback of every metric shares a single scan and a single shuffle. Spark's partial
aggregation combines rows map-side, so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, as_date_column, in_lookback, lookback_start
from trade_context.functions.numeric import buy_percentage, exact_price, rounded_mean
from trade_context.schemas import METRIC_COLUMNS, METRIC_TYPES

PAIR_KEYS = ("entity_id", "instrument_id")
INSTRUMENT_KEYS = ("instrument_id",)


class MetricGroup(IntFlag):
    """Selectable metric groups; a mask of these chooses what an enrichment computes and publishes."""

    NONE = 0
    VOLUME = 1
    TOTAL_TRADES = 2
    LIQUIDITY = 4
    BIAS = 8
    AVG_PRICE = 16
    ALL = 31

    @classmethod
    def from_mask(cls, mask: int) -> MetricGroup:
        """Groups chosen by an integer mask; bits above the five groups are ignored."""
        return cls(int(mask) & int(cls.ALL))


GROUP_COLUMNS: dict[MetricGroup, tuple[str, ...]] = {
    MetricGroup.VOLUME: ("volume_week", "volume_month", "volume_year", "volume_ytd"),
    MetricGroup.TOTAL_TRADES: ("trades_today", "trades_week", "trades_month", "trades_year"),
    MetricGroup.LIQUIDITY: ("liquidity_month",),
    MetricGroup.BIAS: ("buy_pct_week", "buy_pct_month"),
    MetricGroup.AVG_PRICE: ("avg_price_week",),
}
PAIR_GROUPS = MetricGroup.VOLUME | MetricGroup.TOTAL_TRADES | MetricGroup.BIAS | MetricGroup.AVG_PRICE


def selected_columns(groups: MetricGroup | int) -> list[str]:
    """Metric columns of the chosen groups, in publishing order."""
    groups = MetricGroup.from_mask(int(groups))
    chosen = {c for g, cols in GROUP_COLUMNS.items() if g & groups for c in cols}
    return [c for c in METRIC_COLUMNS if c in chosen]


@dataclass(frozen=True)
class Metric:
    """A user-defined metric over the trade history.

    ``aggregate`` is a Spark aggregate function applied to ``column`` over the key's trades in the lookback, for
    example ``Metric("max_qty_month", "pair", "month", F.max, "qty")``. Rows outside the lookback reach the
    aggregate as nulls, so it must ignore nulls, as Spark's built-in aggregates do. ``default`` replaces a null
    result, including for requests whose key has no trades.

    ``merge`` combines the results of single days into that of the lookback: ``F.max`` for ``F.max``, ``F.sum`` for
    ``F.sum`` and ``F.count``. Replays at many dates then read one row per key and day instead of every trade.
    """

    name: str
    keys: str = "pair"
    lookback: Lookback | str = Lookback.MONTH
    aggregate: Callable[[Column], Column] = F.max
    column: str = "qty"
    default: object = 0
    merge: Callable[[Column], Column] | None = None

    @property
    def key_columns(self) -> tuple[str, ...]:
        if self.keys == "pair":
            return PAIR_KEYS
        if self.keys == "instrument":
            return INSTRUMENT_KEYS
        raise ValueError(f"metric keys must be 'pair' or 'instrument', not {self.keys!r}")


@dataclass(frozen=True)
class Valuation:
    """When and how lookbacks are measured: valuation date, optional upper bound and year-to-date start."""

    as_of: Column
    point_in_time: bool = False
    ytd_start: Column | None = None

    @classmethod
    def of(cls, as_of=None, *, point_in_time: bool = False, ytd_start=None) -> Valuation:
        return cls(as_of_column(as_of), point_in_time, None if ytd_start is None else as_date_column(ytd_start))

    def within(self, lookback: Lookback | str, day: Column | None = None) -> Column:
        day = F.col("trade_date") if day is None else day
        return in_lookback(day, lookback, self.as_of, point_in_time=self.point_in_time, ytd_start=self.ytd_start)

    def earliest(self, lookbacks: Sequence[Lookback | str]) -> Column:
        starts = [lookback_start(lb, self.as_of, self.ytd_start) for lb in lookbacks]
        return starts[0] if len(starts) == 1 else F.least(*starts)


def as_of_column(as_of) -> Column:
    return as_date_column(as_of)


def _pair_aggregates(v: Valuation, groups: MetricGroup) -> tuple[list[Column], dict[str, Column], list[Lookback]]:
    """Conditional aggregates, finishing expressions and lookbacks used by the pair metric groups."""
    qty, side, price = F.col("qty"), F.col("side"), F.col("price")
    aggs: list[Column] = []
    finish: dict[str, Column] = {}
    used: list[Lookback] = []
    if groups & MetricGroup.TOTAL_TRADES:
        for name, lb in (("today", Lookback.TODAY), ("week", Lookback.WEEK), ("month", Lookback.MONTH), ("year", Lookback.YEAR)):
            aggs.append(F.count_if(v.within(lb)).alias(f"trades_{name}"))
            finish[f"trades_{name}"] = F.col(f"trades_{name}")
            used.append(lb)
    if groups & MetricGroup.VOLUME:
        for name, lb in (("week", Lookback.WEEK), ("month", Lookback.MONTH), ("year", Lookback.YEAR), ("ytd", Lookback.YTD)):
            aggs.append(F.sum(F.when(v.within(lb), qty)).alias(f"_qty_{name}"))
            finish[f"volume_{name}"] = F.coalesce(F.col(f"_qty_{name}"), F.lit(0).cast("bigint"))
            used.append(lb)
    if groups & MetricGroup.BIAS:
        for name, lb in (("week", Lookback.WEEK), ("month", Lookback.MONTH)):
            aggs.append(F.count_if(v.within(lb) & (side < 2)).alias(f"_buys_{name}"))
            aggs.append(F.count_if(v.within(lb) & (side > 1)).alias(f"_sells_{name}"))
            finish[f"buy_pct_{name}"] = buy_percentage(F.col(f"_buys_{name}"), F.col(f"_sells_{name}"))
            used.append(lb)
    if groups & MetricGroup.AVG_PRICE:
        aggs.append(F.sum(F.when(v.within(Lookback.WEEK), exact_price(price))).alias("_px_week"))
        aggs.append(F.count(F.when(v.within(Lookback.WEEK), exact_price(price))).alias("_priced_week"))
        finish["avg_price_week"] = rounded_mean(F.col("_px_week"), F.col("_priced_week"))
        used.append(Lookback.WEEK)
    return aggs, finish, used


def _custom_parts(v: Valuation, metrics: Sequence[Metric]) -> tuple[list[Column], dict[str, Column], list[Lookback]]:
    aggs, finish, used = [], {}, []
    for m in metrics:
        aggs.append(m.aggregate(F.when(v.within(m.lookback), F.col(m.column))).alias(f"_custom_{m.name}"))
        finish[m.name] = F.coalesce(F.col(f"_custom_{m.name}"), F.lit(m.default))
        used.append(Lookback(m.lookback))
    return aggs, finish, used


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _grouped(
    history: DataFrame,
    keys: tuple[str, ...],
    v: Valuation,
    aggs: list[Column],
    used: list[Lookback],
    *,
    required: Sequence[str],
    all_keys: bool,
) -> DataFrame:
    rows = history.where(_all_not_null(required))
    if not all_keys:
        # Only trades inside the widest lookback can count; filtering first keeps the rest out of the shuffle.
        day = F.col("trade_date")
        cond = day >= v.earliest(used)
        if v.point_in_time:
            cond = cond & (day <= v.as_of)
        rows = rows.where(cond)
    return rows.groupBy(*keys).agg(*aggs)


def pair_profile(
    history: DataFrame,
    *,
    as_of=None,
    groups: MetricGroup | int = PAIR_GROUPS,
    point_in_time: bool = False,
    ytd_start=None,
    custom: Sequence[Metric] = (),
    all_pairs: bool = False,
) -> DataFrame:
    """The pair metrics of the chosen groups for each (entity_id, instrument_id) of the history.

    Only pairs with a trade in the widest selected lookback appear, unless ``all_pairs`` is set, in which case
    every pair with both keys present appears, with zeros where nothing matches.
    """
    v = Valuation.of(as_of, point_in_time=point_in_time, ytd_start=ytd_start)
    groups = MetricGroup.from_mask(int(groups)) & PAIR_GROUPS
    aggs, finish, used = _pair_aggregates(v, groups)
    c_aggs, c_finish, c_used = _custom_parts(v, [m for m in custom if m.keys == "pair"])
    if not aggs and not c_aggs:
        raise ValueError("no pair metric selected")
    grouped = _grouped(history, PAIR_KEYS, v, aggs + c_aggs, used + c_used, required=PAIR_KEYS, all_keys=all_pairs)
    return grouped.select(*PAIR_KEYS, *[e.alias(n) for n, e in {**finish, **c_finish}.items()])


def instrument_profile(
    history: DataFrame,
    *,
    as_of=None,
    point_in_time: bool = False,
    ytd_start=None,
    custom: Sequence[Metric] = (),
    liquidity: bool = True,
) -> DataFrame:
    """Liquidity (quantity over the past month across all entities) and instrument-keyed custom metrics,
    aggregated straight from the history by instrument."""
    v = Valuation.of(as_of, point_in_time=point_in_time, ytd_start=ytd_start)
    aggs, finish, used = [], {}, []
    if liquidity:
        aggs.append(F.sum(F.when(v.within(Lookback.MONTH), F.col("qty"))).alias("_liquidity"))
        finish["liquidity_month"] = F.coalesce(F.col("_liquidity"), F.lit(0).cast("bigint"))
        used.append(Lookback.MONTH)
    c_aggs, c_finish, c_used = _custom_parts(v, [m for m in custom if m.keys == "instrument"])
    if not aggs and not c_aggs:
        raise ValueError("no instrument metric selected")
    grouped = _grouped(
        history, INSTRUMENT_KEYS, v, aggs + c_aggs, used + c_used, required=INSTRUMENT_KEYS, all_keys=False
    )
    return grouped.select(*INSTRUMENT_KEYS, *[e.alias(n) for n, e in {**finish, **c_finish}.items()])


def metric_default(name: str) -> Column:
    """The zero of a standard metric, typed as published."""
    return F.lit(0).cast(METRIC_TYPES[name])
