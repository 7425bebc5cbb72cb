"""DataFrame operators: selections, metrics, enrichment, roll-ups, rankings, quality and synthetic data."""

from trade_context.operators.enrichment import (
    Profiles,
    apply_profiles,
    build_profiles,
    enrich,
    enrich_as_of,
    instrument_day_rollup,
    pair_day_rollup,
)
from trade_context.operators.history import (
    most_frequent_key,
    trade_side_flags,
    trades_for_instrument,
    trades_for_pair,
    trades_in_lookback,
)
from trade_context.operators.metrics import Metric, MetricGroup, instrument_profile, pair_profile, selected_columns
from trade_context.operators.quality import trade_load_validation
from trade_context.operators.rankings import most_liquid_instruments, number_in_order, top_entities_per_instrument
from trade_context.operators.rollups import (
    approx_distinct_entities,
    approx_price_quantiles,
    entity_activity_summary,
    instrument_daily_volume,
    instrument_liquidity,
    instrument_liquidity_series,
    month_ends,
    pair_daily_rollup,
    pair_monthly_volume,
    pair_profile_month_ends,
)
from trade_context.operators.synthetic import (
    counterparty_instrument_grid,
    dimension_limit,
    first_counterparties,
    first_instruments,
    synthetic_trades,
)

__all__ = [
    "Metric",
    "MetricGroup",
    "Profiles",
    "apply_profiles",
    "approx_distinct_entities",
    "approx_price_quantiles",
    "build_profiles",
    "counterparty_instrument_grid",
    "dimension_limit",
    "enrich",
    "enrich_as_of",
    "entity_activity_summary",
    "first_counterparties",
    "first_instruments",
    "instrument_daily_volume",
    "instrument_day_rollup",
    "instrument_liquidity",
    "instrument_liquidity_series",
    "instrument_profile",
    "month_ends",
    "most_frequent_key",
    "most_liquid_instruments",
    "number_in_order",
    "pair_daily_rollup",
    "pair_day_rollup",
    "pair_monthly_volume",
    "pair_profile",
    "pair_profile_month_ends",
    "selected_columns",
    "synthetic_trades",
    "top_entities_per_instrument",
    "trade_load_validation",
    "trade_side_flags",
    "trades_for_instrument",
    "trades_for_pair",
    "trades_in_lookback",
]
