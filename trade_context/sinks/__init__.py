"""Writers: published metadata documents, trade report JSON lines and Parquet tables."""
from trade_context.sinks.trade_export import trade_report_line, trade_report_lines, write_trade_reports

__all__ = [
    "trade_report_line",
    "trade_report_lines",
    "write_trade_reports",
]
