"""Date arithmetic and formatting. Timestamps are timezone-naive and independent of the session time zone."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def previous_month(day: date) -> date:
    """Return the first day of the previous month, the reporting period for a report sent on ``day``."""
    return add_months(day, -1).replace(day=1)


def resolve_report_month(requested_month: date | None, today: date) -> date:
    """Return the first day of ``requested_month``, defaulting to the month before ``today``."""
    return requested_month.replace(day=1) if requested_month else previous_month(today)


def next_month(day: date) -> date:
    """Return the first day of the next month, the billing cycle for an invoice issued on ``day``."""
    return add_months(day, 1).replace(day=1)


def moment(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), moment(date(1970, 1, 1))
    )


def hours_interval(hours: int) -> Column:
    """Create a day-time interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def month_start(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(value), "month")


def format_long_date(day: Column | str) -> Column:
    """Format a date in long form, e.g. ``July 4, 2025``."""
    return F.date_format(day, "MMMM d, yyyy")


def format_long_month(day: Column | str) -> Column:
    """Format a date as month and year, e.g. ``July 2025``."""
    return F.date_format(day, "MMMM yyyy")
