"""A clean trade history out of raw trade reports."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.functions.dates import lenient_trade_day


def clean_id(text: Column) -> Column:
    """An id without outer spaces, tabs and line breaks, with a-z as A-Z; other characters stay."""
    return F.translate(F.btrim(text, F.lit(" \t\n\r")), string.ascii_lowercase, string.ascii_uppercase)


def judge_reports(reports: DataFrame, instrument_master: DataFrame) -> DataFrame:
    """Each distinct trade report once, with a clean ``instrument_id``, its trade day as ``day`` and a ``verdict``.

    The verdict is ``clean``, ``no_trade_day`` or ``unknown_instrument``. An instrument is known if the master has its id,
    whatever the case and outer blanks on either side.
    """
    known = instrument_master.select(clean_id(F.col("isin")).alias("known_id")).dropna().distinct()
    once = reports.dropDuplicates(["trade_report_id"]).withColumns(
        {"instrument_id": clean_id(F.col("security_id")), "day": lenient_trade_day("trade_date")}
    )
    judged = once.join(known, F.col("instrument_id") == F.col("known_id"), "left")
    verdict = (
        F.when(F.col("day").isNull(), "no_trade_day").when(F.col("known_id").isNull(), "unknown_instrument").otherwise("clean")
    )
    return judged.withColumn("verdict", verdict).drop("known_id")
