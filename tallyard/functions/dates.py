"""Date and time arithmetic. ``timestamp_ntz`` results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
SECONDS_PER_31_DAY_MONTH = 31 * SECONDS_PER_DAY


def age_years(ts: ColumnOrName, dob: ColumnOrName, exact: bool = False) -> Column:
    """Return the age at ``ts`` as a calendar-year difference, or completed years if ``exact``."""
    years = F.year(ts) - F.year(dob)
    if not exact:
        return years
    is_before_birthday = F.month(ts) * 100 + F.day(ts) < F.month(dob) * 100 + F.day(dob)
    return years - is_before_birthday.cast("int")


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``; negative if the end date is earlier."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def non_negative_duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``duration_days``, or null if ``end`` is before ``start``."""
    return F.when(as_column(end) >= as_column(start), duration_days(start, end))


def month_start(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the first day of its month."""
    return F.trunc(as_column(ts).cast("date"), "month")


def wall_clock_seconds(ts: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    return F.unix_date(as_column(ts).cast("date")).cast(
        "long"
    ) * SECONDS_PER_DAY + _seconds_since_midnight(ts)


def wall_clock_micros(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = as_column(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(24,6)") * 1_000_000).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(24,6)").cast("double")


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the months from ``start`` to ``end`` on a 31-day basis, to eight decimal places.

    The result is a whole number if both fall on the same day of the month or both are month ends.
    This follows ``months_between`` but avoids its conversion to the session time zone.
    """
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    days = F.day(end) - F.day(start)
    seconds = (
        days * SECONDS_PER_DAY
        + _seconds_since_midnight(end)
        - _seconds_since_midnight(start)
    )
    is_whole = (days == 0) | (_is_month_end(start) & _is_month_end(end))
    return F.round(
        months + F.when(is_whole, 0.0).otherwise(seconds / SECONDS_PER_31_DAY_MONTH), 8
    )


def _seconds_since_midnight(ts: ColumnOrName) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _is_month_end(ts: ColumnOrName) -> Column:
    return F.day(ts) == F.day(F.last_day(ts))
