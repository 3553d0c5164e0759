"""Exact currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact product type of a summed amount (up to 19 digits) and a decimal(18,8)
# rate: decimal(38,8) keeps every digit, so rounding happens exactly once.
AMOUNT_TYPE = "decimal(19,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_value(amount, rate) -> Column:
    """amount times rate as an exact decimal(38,8) (amount in minor units)."""
    return _col(amount).cast(AMOUNT_TYPE) * _col(rate)


def round_half_away(value) -> Column:
    """Round a decimal to a whole number, halves away from zero, as bigint."""
    return F.round(_col(value), 0).cast("long")


def convert(amount, rate) -> Column:
    """Amount in the reporting currency: exact product, rounded once."""
    return round_half_away(exact_value(amount, rate))


def divide_rounded(amount, rate) -> Column:
    """A whole amount divided by a decimal(18,8) rate, rounded once, halves away from zero; null for a zero rate.

    Decimal division would round the quotient to its scale first, and then again to a whole number.  So both sides
    are scaled to whole numbers, and an integral division gives the rounded quotient at once.
    """
    units = (F.abs(_col(rate)) * F.lit(10**8).cast("decimal(9,0)")).cast("decimal(19,0)")
    scaled = (F.abs(_col(amount).cast(AMOUNT_TYPE)) * F.lit(2 * 10**8).cast("decimal(10,0)")).cast("decimal(31,0)")
    quotient = F.call_function("div", scaled + units, F.nullif(units * F.lit(2).cast("decimal(1,0)"), F.lit(0)))
    return F.when(F.signum(_col(amount)) * F.signum(_col(rate)) < 0, -quotient).otherwise(quotient)


def ratio(numerator, denominator) -> Column:
    """Fractional ratio; null instead of an error for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
