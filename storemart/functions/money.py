"""Exact money arithmetic. Prices are integer cents; results are decimal euros."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EURO_TYPE = "decimal(30,2)"

_CENT = Decimal("0.01")
_CARRY_CENTS = 10**9


def cents_to_euros(cents: Column, places: int = 2) -> Column:
    """Convert integer cents to decimal euros, rounded half away from zero to `places` decimals."""
    euros = cents * F.lit(_CENT)
    return euros if places >= 2 else F.round(euros, places)


def price_to_cents(price: Column) -> Column:
    """Convert a float euro price to cents, rounding half to even; 0 if null, null on overflow."""
    return F.rint(F.coalesce(price, F.lit(0.0)) * 100).try_cast("int")


def line_cents() -> Column:
    """Return the order line amount in cents, as a `bigint` to avoid overflow."""
    return F.col("quantity").cast("bigint") * F.col("unit_price_cents")


def sum_as_euros(cents: Column) -> Column:
    """Sum 64-bit cents exactly and return euros, or null if there are no non-null values.

    Summing high-precision decimals allocates an object per row, and a single 64-bit sum can
    overflow. Separate 64-bit sums of the billions and the remainder avoid both problems.
    """
    billions = F.sum(F.call_function("div", cents, F.lit(_CARRY_CENTS))).cast(
        "decimal(20,0)"
    )
    return cents_to_euros(billions * _CARRY_CENTS + F.sum(cents % _CARRY_CENTS)).cast(
        EURO_TYPE
    )


def euros_or_zero(euros: Column) -> Column:
    """Cast a euro amount to `EURO_TYPE`, replacing null with 0."""
    return F.coalesce(euros.cast(EURO_TYPE), F.lit(0).cast(EURO_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is not positive."""
    return ratio(part, total) * 100


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percent change between euro amounts to two decimals; null unless `previous` > 0.

    Decimal division rounds to six places, so rounding again could change the second decimal. To
    avoid double rounding, the quotient is truncated to three places and then rounded once.
    """
    scaled = (current - previous) * 100_000
    thousandths = (scaled - scaled % previous) / previous
    return F.when(previous > 0, (thousandths * F.lit(Decimal("0.001"))).cast(EURO_TYPE))
