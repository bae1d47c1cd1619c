"""Date and TIMESTAMP_NTZ helpers. None depend on the session time zone or the system clock."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    convert_timezone,
    date_add,
    datediff,
    hour,
    lit,
    month,
    regexp_extract,
    sequence,
    transform,
    trunc,
    when,
    year,
)

from pumpjack.functions.nulls import ColumnOrName, is_true, to_column

SECONDS_PER_DAY = 86_400

# Sentinel values that source systems use for missing and open-ended dates.
NULL_DATE_SENTINELS = (date(1899, 12, 31), date(1900, 1, 1))
OPEN_END_SENTINEL = date(2999, 1, 1)

# Spreadsheet serial dates count days from this epoch and include the nonexistent 29 February 1900 (serial 60).
SPREADSHEET_EPOCH = date(1899, 12, 31)
SPREADSHEET_LEAP_BUG_SERIAL = 60


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain date is interpreted as midnight."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def month_start_before(day: date) -> date:
    """Return the latest month start strictly before `day`."""
    return (day - timedelta(days=1)).replace(day=1)


def month_range(start_month: ColumnOrName, end_month: ColumnOrName) -> Column:
    """Return an array of months from `start_month` to a later `end_month`, inclusive. Both must be month starts."""
    month_diff = (
        (year(end_month) - year(start_month)) * 12
        + month(end_month)
        - month(start_month)
    )
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(start_month, offset)
    )


def utc_to_local(utc_timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)").cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def count_hour_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the hour boundaries crossed between start and end, e.g. 1 for 10:55 to 11:05."""
    return datediff(day_of(end), day_of(start)) * 24 + hour(end) - hour(start)


def age_in_days(timestamp: ColumnOrName, as_of: date) -> Column:
    """Return the number of calendar days from a date or timestamp to the as-of date."""
    return datediff(date_literal(as_of), day_of(timestamp))


def in_reporting_window(day: ColumnOrName, as_of: date, years: int = 3) -> Column:
    """Check whether a date is after 31 December of the year `as_of.year - years`."""
    return to_column(day) > date_literal(date(as_of.year - years, 12, 31))


def is_in_effect(start: ColumnOrName, end: ColumnOrName, as_of: date) -> Column:
    """Check whether a date range contains the as-of date. Bounds are inclusive, and a null bound is open-ended."""
    as_of_date = date_literal(as_of)
    return ~is_true((to_column(start) > as_of_date) | (to_column(end) < as_of_date))


def normalize_sentinel_date(day: ColumnOrName) -> Column:
    """Replace missing-date sentinels with null and the open-ended sentinel with `date.max`."""
    day = to_column(day)
    return (
        when(day.isin(*map(date_literal, NULL_DATE_SENTINELS)), None)
        .when(day == date_literal(OPEN_END_SENTINEL), date_literal(date.max))
        .otherwise(day)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null for anything else."""
    return regexp_extract(text, r"^ *((?!0000)\d{4}-\d\d-\d\d) *\z", 1).try_cast("date")


def parse_typed_date(text: ColumnOrName) -> Column:
    """Parse a manually entered date (yyyy-MM-dd or a spreadsheet serial) and normalize sentinel values."""
    serial = regexp_extract(text, r"^\d{1,5}\z", 0).try_cast("int")
    days = serial - (serial >= SPREADSHEET_LEAP_BUG_SERIAL).cast("int")
    return normalize_sentinel_date(
        coalesce(parse_iso_date(text), date_add(date_literal(SPREADSHEET_EPOCH), days))
    )


def combine_date_time(day: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp. A null time means midnight; an invalid one gives null."""
    time = coalesce(time_text, lit("00:00:00"))
    timestamp = concat(to_column(day).cast("string"), lit(" "), time).try_cast(
        "timestamp_ntz"
    )
    return when(time.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), timestamp)
