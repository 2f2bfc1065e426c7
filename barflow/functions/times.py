"""UTC date and timestamp expressions that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    rlike,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from barflow.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400

_DATE_OR_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def month_number(ts: ColumnOrName) -> Column:
    """Return a timestamp's UTC month as a yyyyMM integer, such as 202403."""
    return year(utc_date(ts)) * 100 + month(utc_date(ts))


def utc_week(ts: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(ts), "week")


def utc_year(ts: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(ts))


def utc_midnight(day: ColumnOrName | dt.date) -> Column:
    """Return the timestamp of midnight UTC on a date. A Python date yields a constant, allowing predicate pushdown."""
    if isinstance(day, dt.date):
        day = expr(f"DATE '{day.isoformat()}'")
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def is_utc_midnight(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is exactly midnight UTC, as it is for daily bars."""
    return unix_micros(ts) % (SECONDS_PER_DAY * 1_000_000) == 0


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def format_message_date(ts: ColumnOrName) -> Column:
    """Format a bar timestamp for a message: date only at midnight UTC, otherwise date and time."""
    return when(is_utc_midnight(ts), utc_date(ts).cast("string")).otherwise(
        format_utc_timestamp(ts)
    )


def parse_message_date(text_col: str) -> Column:
    """Parse `format_message_date` output into a timestamp. Return null for other formats and invalid dates or times."""
    epoch_days = f"bigint(unix_date(try_cast(substr({text_col}, 1, 10) AS date)))"
    hours, minutes, seconds = (
        f"int(substr({text_col}, {start}, 2))" for start in (12, 15, 18)
    )
    time_of_day = (
        f"if(contains({text_col}, ' '), {hours} * 3600 + {minutes} * 60 + {seconds}, 0)"
    )
    ts = expr(f"timestamp_seconds({epoch_days} * {SECONDS_PER_DAY} + {time_of_day})")
    return when(rlike(text_col, lit(_DATE_OR_TIME)), ts)
