"""Rounding and ratio expressions shared by the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for summing prices: sums do not depend on the order of the rows, and differences of
# prefix sums stay exact.
PRICE_SUM_TYPE = "decimal(24,6)"


def round_half_up(x: Column) -> Column:
    """Round to an integer with ties going up (-2.5 gives -2, 2.5 gives 3), as an int."""
    return F.floor(x + F.lit(0.5)).cast("int")


def buy_percentage(buys: Column, sells: Column) -> Column:
    """Rounded percentage of buys among sided trades; 0 when there are none.

    Divides first and multiplies by 100 after, in double precision: 23 buys of 40 gives 57, not 58.
    """
    b = buys.cast("double")
    n = (buys + sells).cast("double")
    return F.coalesce(round_half_up(F.try_divide(b, n) * F.lit(100.0)), F.lit(0))


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean rounded half up to an int from an exact sum and a count; 0 when the count is 0."""
    return F.coalesce(round_half_up(F.try_divide(total.cast("double"), count.cast("double"))), F.lit(0))


def exact_price(price: Column) -> Column:
    """A price as the exact decimal used for sums; null for NaN and for prices beyond its range, which means leave out."""
    return price.try_cast(PRICE_SUM_TYPE)
