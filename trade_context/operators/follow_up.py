"""Which quote requests were followed by business, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trade_context.operators.metrics import PAIR_KEYS


def follow_up_trades(requests: DataFrame, history: DataFrame, date_col: str = "request_date") -> DataFrame:
    """Add the first day on or after ``date_col`` on which a request's entity traded its instrument.

    ``next_trade_day`` and ``days_to_trade`` are null without such a day; ``next_trades`` and ``next_qty`` are the trades
    and quantity of that day, or 0. Trades that share a ``trade_report_id`` are resent copies and count once. Every
    request is looked up among its key's days, so the work grows with days, not with requests times trades.
    """
    keys = list(PAIR_KEYS)
    days = (
        history.select("trade_report_id", *keys, "trade_date", "qty")
        .dropna(subset=[*keys, "trade_date"])
        .dropDuplicates(["trade_report_id"])
        .groupBy(*keys, F.col("trade_date").alias("day"))
        .agg(F.count("*").alias("next_trades"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("next_qty"))
        .select(*keys, "day", F.struct(F.col("day").alias("next_trade_day"), "next_trades", "next_qty").alias("found"))
    )
    asked = requests.select(*keys, F.col(date_col).alias("day")).dropna().distinct().withColumn("asked", F.lit(True))
    # From the latest day back, the last trading day seen is the nearest one that is not before the request.
    later = Window.partitionBy(*keys).orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = days.unionByName(asked, allowMissingColumns=True).withColumn("found", F.last("found", ignorenulls=True).over(later))
    nearest = nearest.where("asked").select(*keys, F.col("day").alias(date_col), "found")
    joined = requests.join(nearest, [*keys, date_col], "left")
    return joined.select(
        *[F.col(c) for c in requests.columns],
        F.col("found.next_trade_day").alias("next_trade_day"),
        F.date_diff("found.next_trade_day", date_col).alias("days_to_trade"),
        F.coalesce("found.next_trades", F.lit(0)).cast("bigint").alias("next_trades"),
        F.coalesce("found.next_qty", F.lit(0)).cast("bigint").alias("next_qty"),
    )
