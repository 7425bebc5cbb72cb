"""How often, and by how many entities, an instrument was asked for before each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.functions.dates import utc_day


def recent_interest(requests: DataFrame, *, time_col: str = "received_at", days: int = 7) -> DataFrame:
    """Requests with the earlier requests for the same instrument since ``days`` days before their own UTC date.

    ``requests_week`` counts them, ``entities_week`` their distinct entities and ``own_requests_week`` those of the same
    entity. Requests of the same instant are not earlier than each other. All three are 0 without an instrument or a time,
    and such requests count nowhere; a request without an entity counts as a request, not as an entity.

    Whole days are counted once and carried to the days after them; only a request's own day is sorted by time. An entity
    is new on a day if it did not ask in the days before, so distinct entities need no list of them.
    """
    counts = ["requests_week", "entities_week", "own_requests_week"]
    can_count = F.col("instrument_id").isNotNull() & F.col(time_col).isNotNull()
    timed = requests.where(can_count).withColumns({"_day": utc_day(time_col), "_at": F.unix_micros(time_col)})

    later = F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days)))
    by_day = timed.groupBy("instrument_id", "entity_id", "_day").agg(F.count("*").alias("_n"))
    own = by_day.withColumn("_day", later).groupBy("instrument_id", "entity_id", "_day").agg(F.sum("_n").alias("_own"))
    every = own.groupBy("instrument_id", "_day").agg(F.sum("_own").alias("_all"), F.count("entity_id").alias("_entities"))

    def earlier_today(value: Column, *keys: str) -> Column:
        before = Window.partitionBy(*keys, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    def carried(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    turn = F.row_number().over(Window.partitionBy("instrument_id", "entity_id", "_day").orderBy("_at"))
    known = timed.join(own, ["instrument_id", "entity_id", "_day"], "left").join(every, ["instrument_id", "_day"], "left")
    known = known.withColumns({"_turn": turn, "_own_today": earlier_today(F.lit(1), "instrument_id", "entity_id")})
    is_new = F.col("entity_id").isNotNull() & F.col("_own").isNull() & (F.col("_turn") == 1)
    counted = known.select(
        *requests.columns,
        (carried("_all") + earlier_today(F.lit(1), "instrument_id")).alias(counts[0]),
        (carried("_entities") + earlier_today(is_new.cast("int"), "instrument_id")).alias(counts[1]),
        F.when(F.col("entity_id").isNull(), 0).otherwise(carried("_own") + F.col("_own_today")).alias(counts[2]),
    )
    uncounted = requests.where(~can_count).select("*", *[F.lit(0).cast("bigint").alias(c) for c in counts])
    return counted.unionByName(uncounted)
