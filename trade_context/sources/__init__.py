"""Readers: trade history, quote requests and the static masters."""
from trade_context.sources.trades import (
    history_from_parsed_lines,
    history_from_reports,
    load_summary,
    load_trade_lines,
    parse_trade_lines,
    read_trade_json_lines,
    trade_line_rejects,
)

__all__ = [
    "history_from_parsed_lines",
    "history_from_reports",
    "load_summary",
    "load_trade_lines",
    "parse_trade_lines",
    "read_trade_json_lines",
    "trade_line_rejects",
]
