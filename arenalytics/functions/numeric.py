"""Money sums and rounded ratios with exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollar amounts are summed as decimals with nine places, so that totals do not
# depend on the order in which rows are added. One amount may reach ten trillion.
MONEY = "decimal(22,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A dollar amount as a nine-place decimal (NaN becomes NULL)."""
    c = _col(c)
    return F.when(~F.isnan(c), c.cast(MONEY))


def money_sum(c: Column | str) -> Column:
    """Exact sum of dollar amounts; NULLs are skipped, NULL when all are NULL."""
    return F.sum(money(c))


def count_decimal(c: Column | str) -> Column:
    """An integer count as a decimal, ready for exact division."""
    return _col(c).cast("decimal(20,0)")


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides must be decimals (see ``count_decimal`` and ``money_sum``): Spark
    then keeps 14 places or more of the quotient, so the final rounding sees the exact
    value. A zero or NULL part gives NULL. The result is a double.
    """
    return F.round(F.try_divide(numerator, denominator), scale).cast("double")


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
