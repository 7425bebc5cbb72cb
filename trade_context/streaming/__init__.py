"""Structured Streaming pipelines: request feed parsing and enrichment, and trade history loading."""
from trade_context.streaming.trade_stream import LINE_SCHEMA, append_trade_history, read_line_stream

__all__ = [
    "LINE_SCHEMA",
    "append_trade_history",
    "read_line_stream",
]
