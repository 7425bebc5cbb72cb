"""The latest trades of each request's entity in its instrument, for a trader to check the figures against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trade_context.operators.metrics import PAIR_KEYS

SHOWN = ["trade_date", "transact_time", "trade_report_id", "side", "qty", "price"]


def latest_trades(requests: DataFrame, history: DataFrame, date_col: str, *, most: int = 5) -> DataFrame:
    """One row per request and trade among the ``most`` latest up to the request's date, with its ``rank`` from 1.

    ``history`` also has ``trade_report_id`` and ``transact_time``, which order the trades of a day. Resent copies count
    once. Requests without trades, or with a null key or date, give no row; repeated requests repeat theirs.

    Only the latest trades of each day are kept, so what is sorted per pair grows with its days, not with its trades.
    """
    keys = list(PAIR_KEYS)
    latest_first = Window.partitionBy(*keys, "trade_date").orderBy(F.desc("transact_time"), F.desc("trade_report_id"))
    trades = history.select(*keys, *SHOWN).dropna(subset=[*keys, "trade_date"])
    top = trades.withColumn("_place", F.dense_rank().over(latest_first)).where(F.col("_place") <= most)
    by_day = top.groupBy(*keys, "trade_date").agg(F.collect_set(F.struct(*SHOWN)).alias("trades"))

    # No more than this many trading days can hold the latest trades.
    days = Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(1 - most, Window.currentRow)
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("trades").over(days)), asc=False), 1, most)
    by_day = by_day.select(*keys, "trade_date", recent.alias("trades"), F.lit(False).alias("asked"))

    asked = requests.select(*keys, F.col(date_col).alias("trade_date")).dropna().distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy(*keys).orderBy("trade_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = by_day.unionByName(asked, allowMissingColumns=True)
    known = known.withColumn("trades", F.last("trades", ignorenulls=True).over(until)).where("asked and trades is not null")
    known = known.select(*keys, F.col("trade_date").alias(date_col), "trades")
    ranked = requests.join(known, [*keys, date_col]).select(*requests.columns, F.posexplode("trades").alias("_at", "_trade"))
    return ranked.select(*requests.columns, (F.col("_at") + 1).alias("rank"), *[F.col(f"_trade.{c}").alias(c) for c in SHOWN])
