"""Trade history sources: typed trade capture reports and raw JSON export lines.

Both produce the eight-column trade history (``schemas.HISTORY_SCHEMA``) with the trade day read leniently from
its text. Schemas are fixed; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trade_context.functions.dates import lenient_trade_day, report_time
from trade_context.functions.json_text import PARSED_COLUMN, is_blank, parse_one_object
from trade_context.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, TRADE_REPORT_FIELDS

LOADED = "loaded"
BLANK = "blank"
REJECTED = "rejected"


def history_from_reports(
    reports: DataFrame, *, keep: tuple[str, ...] = ("trade_report_id",), since: dt.date | None = None
) -> DataFrame:
    """Typed trade capture reports (15 columns) as the trade history.

    ``security_id`` becomes ``instrument_id``, ``last_qty`` ``qty`` and ``last_px`` ``price``; the trade day comes
    from the ``trade_date`` text only, never from the transaction time. Resent copies are kept. ``keep`` names
    report columns carried in front of the history columns.

    With ``since`` the trades of earlier years are left out by their date's text, which the Parquet scan can filter on; a
    day past a month's end never rolls into another year, as December has 31 days.
    """
    if since is not None:
        reports = reports.where(F.col("trade_date") >= f"{since.year:04d}")
    return reports.select(
        *[F.col(c) for c in keep],
        F.col("trader_id"),
        F.col("entity_id"),
        F.col("security_id").alias("instrument_id"),
        F.col("last_qty").alias("qty"),
        F.col("last_px").alias("price"),
        lenient_trade_day(F.col("trade_date")).alias("trade_date"),
        F.col("currency"),
        F.col("side"),
    )


def reported_history(reports: DataFrame) -> DataFrame:
    """The trade history with ``reported_at``, when each report came in; null if its transaction time can't be read."""
    history = history_from_reports(reports, keep=("trade_report_id", "transact_time"))
    return history.withColumn("reported_at", report_time("transact_time")).drop("transact_time")


def _typed(text: Column, data_type) -> Column:
    return text.try_cast(data_type) if data_type.typeName() != "string" else text


def parse_trade_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Parse JSON export lines into the 15 report fields plus a ``load_status`` column.

    ``load_status`` is ``blank`` for empty or white-space text, ``loaded`` when the text is exactly one JSON object
    (names and strings in single or double quotes), and ``rejected`` otherwise (truncated objects, comment text, junk). Fields are
    matched by exact wire key, so a line keyed ``SecurityId`` has a null security id. A value that does not fit its
    type is null. Input columns are kept.
    """
    wire_names = [w for w, _, _ in TRADE_REPORT_FIELDS]
    text = F.col(text_col)
    lines, ok, fields = parse_one_object(lines, text, wire_names)
    status = F.when(is_blank(text), F.lit(BLANK)).when(ok, F.lit(LOADED)).otherwise(F.lit(REJECTED))
    parsed = lines.withColumns({"load_status": status, "_fields": fields})
    typed = {col: _typed(F.col("_fields").getField(wire), typ) for wire, col, typ in TRADE_REPORT_FIELDS}
    return parsed.withColumns(typed).drop("_fields", PARSED_COLUMN)


def history_from_parsed_lines(parsed: DataFrame, *, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Loaded rows of ``parse_trade_lines`` as the trade history, with ``keep`` columns in front."""
    loaded = parsed.where(F.col("load_status") == LOADED)
    return history_from_reports(loaded, keep=keep)


def load_trade_lines(lines: DataFrame, text_col: str = "line", *, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Trade history from JSON export lines: one row per line that is one JSON object; blank lines give nothing."""
    return history_from_parsed_lines(parse_trade_lines(lines, text_col), keep=keep)


def trade_line_rejects(lines: DataFrame, text_col: str = "line", *, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Lines that are neither blank nor one JSON object, for quarantine."""
    parsed = parse_trade_lines(lines, text_col)
    return parsed.where(F.col("load_status") == REJECTED).select(*keep, text_col)


def load_summary(lines: DataFrame, text_col: str = "line", *, schema_keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row: records loaded, lines rejected, and the schema of the loaded history.

    Counts come from one conditional aggregate over a single scan; the schema text is that of
    ``load_trade_lines`` with the ``schema_keep`` columns.
    """
    parsed = parse_trade_lines(lines, text_col)
    schema = history_from_parsed_lines(parsed, keep=schema_keep).schema.simpleString()
    return parsed.agg(
        F.count_if(F.col("load_status") == LOADED).alias("record_count"),
        F.count_if(F.col("load_status") == REJECTED).alias("rejected_count"),
    ).withColumn("schema", F.lit(schema))


def read_trade_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files of trade capture reports as raw lines, with the file name of each line.

    The result feeds ``parse_trade_lines``; reading text keeps lenient dates and exact 19-digit ids.
    """
    return spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))


def empty_history(spark: SparkSession) -> DataFrame:
    """An empty trade history with the standard schema."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


__all__ = [
    "BLANK",
    "HISTORY_COLUMNS",
    "LOADED",
    "REJECTED",
    "empty_history",
    "history_from_parsed_lines",
    "history_from_reports",
    "load_summary",
    "load_trade_lines",
    "parse_trade_lines",
    "read_trade_json_lines",
    "trade_line_rejects",
]
