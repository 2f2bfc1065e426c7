"""Parsers for vendor date and number formats. Each returns null for unparseable text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    replace,
    rlike,
    substring_index,
    trim,
    when,
)

from barflow.functions.columns import ColumnOrName
from barflow.functions.numbers import parse_plain_decimal

# Volume suffixes and their multipliers, in order of precedence.
VOLUME_UNITS = {"M": 1_000_000, "K": 1_000}

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_UNIT_LETTERS = "".join(VOLUME_UNITS)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a field is null, empty or all spaces."""
    return coalesce(trim(text), lit("")) == ""


def parse_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year date such as `03/07/2023` or `3/7/2023`."""
    trimmed = trim(text)
    year = substring_index(trimmed, "/", -1)
    month_and_day = substring_index(trimmed, "/", 2)
    year_month_day = concat(year, lit("-"), replace(month_and_day, lit("/"), lit("-")))
    return when(trimmed.rlike(_MONTH_DAY_YEAR), year_month_day.try_cast("date"))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price, ignoring thousands separators: `1,873.40` becomes 1873.4."""
    return parse_plain_decimal(replace(trim(text), lit(",")))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage: `-0.37%` becomes -0.37."""
    return parse_plain_decimal(replace(trim(text), lit("%")))


def batch_volume(text: ColumnOrName) -> Column:
    """Parse a volume for batch preparation: `3.27M` and `41.9k` are scaled, and any text without a unit becomes 0."""
    return _scaled_volume(text).otherwise(0.0)


def stream_volume(text: ColumnOrName) -> Column:
    """Parse a volume for streaming. Unlike `batch_volume`, unitless text is parsed and only blanks default to 0."""
    return (
        _scaled_volume(text)
        .when(is_blank(text), 0.0)
        .otherwise(parse_plain_decimal(trim(text)))
    )


def suffixed_volume(text: ColumnOrName) -> Column:
    """Parse a message volume like `stream_volume`, but accept a unit only as the last character."""
    return when(~rlike(text, lit(f"(?i)[{_UNIT_LETTERS}] *[^ ]")), stream_volume(text))


def has_no_unit(text: ColumnOrName) -> Column:
    """Check for non-blank volume text without a unit, which `batch_volume` treats as 0."""
    return ~is_blank(text) & ~rlike(text, lit(f"(?i)[{_UNIT_LETTERS}]"))


def _scaled_volume(text: ColumnOrName) -> Column:
    """Build a CASE expression with one branch per unit and no ELSE, so callers can extend it."""
    case_expr = F
    for unit, multiplier in VOLUME_UNITS.items():
        normalized = replace(trim(text), lit(unit.lower()), lit(unit))
        case_expr = case_expr.when(
            contains(normalized, lit(unit)),
            parse_plain_decimal(replace(normalized, lit(unit))) * multiplier,
        )
    return case_expr
