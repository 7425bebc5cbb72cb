"""Trade capture reports written out as JSON lines with the fifteen wire fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.schemas import TRADE_REPORT_FIELDS


def trade_report_line(reports: DataFrame) -> Column:
    """One JSON object per report under the wire names; integers keep all their digits, text stays verbatim
    (dirty dates included) and null fields are left out."""
    return F.to_json(F.struct(*[F.col(col).alias(wire) for wire, col, _ in TRADE_REPORT_FIELDS]))


def trade_report_lines(reports: DataFrame, *, keep: tuple[str, ...] = ("trade_report_id",)) -> DataFrame:
    """``keep`` columns and ``line``, the report's JSON text."""
    return reports.select(*keep, trade_report_line(reports).alias("line"))


def write_trade_reports(
    reports: DataFrame, path: str, *, chronological: bool = True, mode: str = "errorifexists", compression: str = "none"
) -> None:
    """Write reports as JSON-lines text files readable by the trade line loader.

    With ``compression="gzip"`` they take a fraction of the disk; Spark's text and JSON readers take them as they are.

    With ``chronological`` the lines are range-partitioned and sorted by transaction time, then report id, so the
    files read in part order are in time order; no single task holds the whole history, and a per-row tiebreak
    spreads resent copies of one report over many tasks.
    """
    lines = reports
    if chronological:
        lines = lines.withColumn("_tiebreak", F.monotonically_increasing_id()).orderBy(
            F.col("transact_time").asc(), F.col("trade_report_id").asc(), F.col("_tiebreak")
        )
    lines.select(trade_report_line(reports).alias("value")).write.mode(mode).text(path, compression=compression)
