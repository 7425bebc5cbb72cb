"""Data-quality report over a load of typed trade capture reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.functions.dates import lenient_trade_day, trade_day_rolls_over
from trade_context.operators.joins import flag_known

# The checks, in report order.
CHECKS = (
    "rows",
    "resent_copies",
    "null_date",
    "bad_date",
    "rolled_date",
    "unknown_entity",
    "unknown_trader",
    "unknown_instrument",
    "null_instrument",
    "null_qty",
    "null_price",
    "negative_price",
    "bad_side",
)


def trade_load_validation(reports: DataFrame, counterparty_master: DataFrame, instrument_master: DataFrame) -> DataFrame:
    """Count each kind of defect in a trade report load: one row per check, zeros included.

    Defects are counted on rows (copies included) in a single aggregate over the reports, but for resent copies. Unknown entities,
    traders and instruments are found by left joins to the de-duplicated master keys.
    """
    flagged = flag_known(reports, "entity_id", counterparty_master, "legal_entity_id", "_known_entity")
    flagged = flag_known(flagged, "trader_id", counterparty_master, "trader_id", "_known_trader")
    flagged = flag_known(flagged, "security_id", instrument_master, "isin", "_known_instrument")

    text = F.col("trade_date")
    empty_date = text.isNull() | (text == F.lit(""))

    def count(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        count(empty_date).alias("null_date"),
        count(~empty_date & lenient_trade_day(text).isNull()).alias("bad_date"),
        count(trade_day_rolls_over(text)).alias("rolled_date"),
        count(F.col("entity_id").isNotNull() & ~F.col("_known_entity")).alias("unknown_entity"),
        count(F.col("trader_id").isNotNull() & ~F.col("_known_trader")).alias("unknown_trader"),
        count(F.col("security_id").isNotNull() & ~F.col("_known_instrument")).alias("unknown_instrument"),
        count(F.col("security_id").isNull()).alias("null_instrument"),
        count(F.col("last_qty").isNull()).alias("null_qty"),
        count(F.col("last_px").isNull()).alias("null_price"),
        count(F.col("last_px") < 0).alias("negative_price"),
        count(~F.coalesce(F.col("side").isin(1, 2), F.lit(False))).alias("bad_side"),
    )
    # Distinct ids need a shuffle of nearly every row, so they are counted by themselves, with no other column.
    copies = reports.agg((F.count(F.lit(1)) - F.count_distinct("trade_report_id")).alias("resent_copies"))
    single = [c for c in CHECKS if c != "resent_copies"]
    return counts.unpivot([], single, "check", "row_count").union(copies.unpivot([], ["resent_copies"], "check", "row_count"))
