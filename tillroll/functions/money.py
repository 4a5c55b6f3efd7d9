"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.parsing import PRICE_DECIMAL

MONEY = "decimal(18,2)"
# keeps all the decimals a double can hold of ordinary prices; larger prices have fewer
FINE_PRICE = "decimal(27,16)"


def line_total(units: Column, unit_price: Column) -> Column:
    """units x unit_price, rounded half-up to cents, as DECIMAL(18,2).

    The price double is turned back into its shortest decimal text value, so a
    price read from '14.05' multiplies as exactly 14.05.  A total too large for
    the type is NULL.
    """
    count = units.cast("decimal(10,0)")
    fine, large = (F.round(count * unit_price.try_cast(kind), 2) for kind in (FINE_PRICE, PRICE_DECIMAL))
    return F.coalesce(fine.try_cast(MONEY), large.try_cast(MONEY))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Exact total / count rounded half-up to 2 decimals, as DOUBLE; NULL on 0 rows.

    ``total`` must be a decimal of at most 28 digits (a sum of DECIMAL(18,2) is
    DECIMAL(28,2)); the quotient then keeps 12 decimals before the final
    rounding, so the half-up rounding is exact for any realistic count.
    """
    return F.round(F.try_divide(total, count), 2).cast("double")


def mean_units(units_sum: Column, count: Column) -> Column:
    """Mean of integer units, rounded half-up to 2 decimals, as DOUBLE."""
    return mean_to_cents(units_sum.cast("decimal(20,0)"), count)


def as_double(amount: Column) -> Column:
    """Exact decimal amount to DOUBLE at the output boundary."""
    return amount.cast("double")
