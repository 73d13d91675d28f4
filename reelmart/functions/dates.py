"""Calendar, age and time-of-day expressions, all independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    element_at,
    extract,
    floor,
    format_string,
    lit,
    month,
    regexp_extract,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def date_id(day: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def year_of_date_id(number: Column) -> Column:
    """Extract the year from a YYYYMMDD integer by dropping the last four digits."""
    return (number / 10_000).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    """Return the first day of the date's month."""
    return trunc(day, "month")


def iso_year_week(day: Column) -> Column:
    """Return the ISO week as YYYYWW. Near New Year, the ISO and calendar years can differ."""
    return extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return element_at(lit(_MONTH_NAMES), month(day))


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def completed_years(day: Column, born: Column) -> Column:
    """Return the age on ``day``. In non-leap years, a 29 February birthday falls on 1 March."""
    return year_of_date_id(date_id(day) - date_id(born))


def elapsed_years(day: Column, born: Column) -> Column:
    """Return the age in whole 365-day periods, as used to derive the stored age group.

    Because of leap days, it can increment up to a few weeks before :func:`completed_years`.
    """
    return floor(datediff(day, born) / 365).cast("int")


def calendar_months_between(end_date: Column, start_date: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def time_of_day(hour: Column, minute: Column) -> Column:
    """Format an hour and minute as an ``HH:mm:00`` string."""
    return when(
        hour.isNotNull() & minute.isNotNull(),
        format_string("%02d:%02d:00", hour, minute),
    )


def hour_of(time: Column) -> Column:
    """Extract the hour from a strictly valid ``HH:mm:ss`` string; return null otherwise."""
    return regexp_extract(time, _TIME_OF_DAY_PATTERN, 1).try_cast("int")
