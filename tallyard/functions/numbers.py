"""Monetary aggregation, unit conversion and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

# Road-work reports use this rounded conversion factor rather than the exact 1.609344.
KM_PER_MILE = 1.61


def sum_money(amount: ColumnOrName, rounded: bool = True) -> Column:
    """Sum ``amount``, to two decimal places if ``rounded``. Return 0 if there are no values.

    Whole and fractional cents are summed separately. Doubles add integers exactly, so the total
    does not accumulate floating-point error over billions of rows or depend on row order.
    """
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    total = F.sum(cents) / 100 + F.sum(amount - cents / 100)
    return F.coalesce(F.round(total, 2) if rounded else total, F.lit(0.0))


def miles_to_km(miles: ColumnOrName, factor: float = KM_PER_MILE) -> Column:
    """Convert miles to kilometres, rounding half away from zero to two decimal places."""
    return F.round(as_column(miles) * factor, 2)


def total_km(miles: ColumnOrName, factor: float = KM_PER_MILE) -> Column:
    """Sum ``miles`` as unrounded kilometres, ignoring negative (unknown) lengths; 0 if none."""
    miles = as_column(miles)
    return F.coalesce(F.sum(F.when(miles >= 0, miles)) * factor, F.lit(0.0))


def percent_text(fraction: ColumnOrName, digits: int = 2) -> Column:
    """Format a fraction as a percentage with thousands separators and no percent sign.

    Rounds half to even using decimal arithmetic, so 0.12345 is an exact tie. Values that overflow
    the decimal type have no fractional part to round and fall back to doubles.
    """
    fraction = as_column(fraction)
    percent = F.bround(fraction.try_cast("decimal(34,22)") * 100, digits)
    return F.coalesce(
        F.format_number(percent, digits), F.format_number(fraction * 100, digits)
    )


def trend_direction(
    current: ColumnOrName, previous: ColumnOrName, level: str = "flat"
) -> Column:
    """Compare ``current`` to ``previous`` and return 'rising', 'falling', or ``level`` if equal."""
    current = as_column(current)
    previous = as_column(previous)
    return (
        F.when(current > previous, "rising")
        .when(current < previous, "falling")
        .when(current == previous, level)
    )
