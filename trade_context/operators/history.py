"""Selections over the trade history: by key, by lookback, and side flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, as_date_column, in_lookback


def trades_for_pair(history: DataFrame, entity_id: int, instrument_id: str) -> DataFrame:
    """Every trade of one entity in one instrument; exact match, case and blanks included."""
    return history.where((F.col("entity_id") == F.lit(entity_id)) & (F.col("instrument_id") == F.lit(instrument_id)))


def trades_for_instrument(history: DataFrame, instrument_id: str) -> DataFrame:
    """Every trade in one instrument across all entities, null entity included."""
    return history.where(F.col("instrument_id") == F.lit(instrument_id))


def trades_in_lookback(
    history: DataFrame,
    lookback: Lookback | str,
    *,
    as_of=None,
    point_in_time: bool = False,
    ytd_start=None,
) -> DataFrame:
    """Trades whose day is on or after the start of a named lookback (and on or before ``as_of`` when
    ``point_in_time``). Trades with no day never qualify."""
    as_of_col = as_date_column(as_of)
    ytd = None if ytd_start is None else as_date_column(ytd_start)
    cond = in_lookback(F.col("trade_date"), lookback, as_of_col, point_in_time=point_in_time, ytd_start=ytd)
    return history.where(F.coalesce(cond, F.lit(False)))


def trade_side_flags(trades: DataFrame, side_col: str = "side") -> DataFrame:
    """Add ``is_buy`` (side < 2) and ``is_sell`` (side > 1); so 0 and 1 buy, 2 and 5 sell; null is neither."""
    side = F.col(side_col)
    return trades.withColumns(
        {
            "is_buy": F.coalesce(side < 2, F.lit(False)),
            "is_sell": F.coalesce(side > 1, F.lit(False)),
        }
    )


def most_frequent_key(df: DataFrame, keys: list[str]) -> dict:
    """The non-null key combination with the most rows, ties broken by the smallest key values.

    A distributed aggregate followed by a top-1; only one row returns to the driver.
    """
    counted = df.where(_all_present(keys)).groupBy(*keys).count()
    row = counted.orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys]).first()
    if row is None:
        raise ValueError("no row has all of " + ", ".join(keys))
    return {k: row[k] for k in keys}


def _all_present(keys: list[str]):
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond
