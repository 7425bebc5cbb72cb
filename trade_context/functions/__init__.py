"""Column expressions used by the jobs: dates, rounding and lenient JSON text reading."""

from trade_context.functions.dates import (
    Lookback,
    as_date_column,
    in_lookback,
    lenient_trade_day,
    lookback_start,
    trade_day_rolls_over,
    utc_day,
)
from trade_context.functions.json_text import is_blank, is_integer_text, is_number_text, parse_one_object
from trade_context.functions.numeric import buy_percentage, exact_price, round_half_up, rounded_mean

__all__ = [
    "Lookback",
    "as_date_column",
    "buy_percentage",
    "exact_price",
    "in_lookback",
    "is_blank",
    "is_integer_text",
    "is_number_text",
    "lenient_trade_day",
    "lookback_start",
    "parse_one_object",
    "round_half_up",
    "rounded_mean",
    "trade_day_rolls_over",
    "utc_day",
]
