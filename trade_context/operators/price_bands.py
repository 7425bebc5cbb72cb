"""The usual traded price range of an instrument before each request, so that off-market prices stand out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, lookback_start
from trade_context.operators.day_spans import over_spans_in_place

SHARES = (0.05, 0.5, 0.95)
#: Size of a quantile sketch. A price found has a rank within about 0.3 % of the one asked for; up to this many are exact.
SKETCH_SIZE = 1024


def daily_price_sketches(history: DataFrame) -> DataFrame:
    """One quantile sketch of the traded prices per instrument and day: (instrument_id, trade_date, prices).

    Sketches of days can be combined for any lookback, so this roll-up can be stored and added to day by day.
    """
    priced = history.select("instrument_id", "trade_date", F.col("price").cast("double").alias("price")).dropna()
    return priced.groupBy("instrument_id", "trade_date").agg(F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))


def price_bands(
    requests: DataFrame,
    sketches: DataFrame,
    date_col: str,
    *,
    lookbacks: Sequence[Lookback] = (Lookback.WEEK, Lookback.MONTH, Lookback.YEAR),
) -> DataFrame:
    """Requests with the number of priced trades in their instrument over each lookback before their date and, of those
    prices, the low, middle and high one (``priced_week``, ``p05_week``, ``p50_week``, ``p95_week`` and so on).

    Without priced trades, or with a null instrument or date, the number is 0 and the prices are null.
    """
    day = F.col(date_col)
    lookback = F.explode(
        F.array(*[F.struct(F.lit(b.value).alias("name"), lookback_start(b, day).alias("first_day")) for b in lookbacks])
    )
    asked = requests.select("instrument_id", date_col).dropna().distinct()
    spans = asked.withColumn("_back", lookback).select(
        "instrument_id", day.alias("last_day"), F.col("_back.name").alias("lookback"), F.col("_back.first_day").alias("first_day")
    )
    found = over_spans_in_place(
        sketches, spans, ["instrument_id"], "prices", lambda s: F.kll_merge_agg_double(s, SKETCH_SIZE), F.kll_sketch_merge_double
    )
    columns = []
    for b in lookbacks:
        sketch = F.max(F.when(F.col("lookback") == b.value, F.col("band")))
        columns += [sketch["n"].alias(f"priced_{b.value}")]
        columns += [sketch["at"][k].alias(f"p{round(q * 100):02d}_{b.value}") for k, q in enumerate(SHARES)]
    prices = F.array(*[F.kll_sketch_get_quantile_double("prices", F.lit(q)) for q in SHARES])
    band = F.struct(F.kll_sketch_get_n_double("prices").alias("n"), prices.alias("at")).alias("band")
    bands = found.select("instrument_id", F.col("last_day").alias(date_col), "lookback", band)
    bands = bands.groupBy("instrument_id", date_col).agg(*columns)
    counts = {f"priced_{b.value}": 0 for b in lookbacks}
    return requests.join(bands, ["instrument_id", date_col], "left").select(
        *requests.columns,
        *[F.coalesce(c, F.lit(counts[c]).cast("bigint")).alias(c) if c in counts else c for c in bands.columns[2:]],
    )
