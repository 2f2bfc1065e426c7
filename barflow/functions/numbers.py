"""Numeric column expressions that handle invalid and extreme values safely."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    negate,
    rint,
    try_divide,
    when,
)

from barflow.functions.columns import ColumnOrName, as_column

_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"
# Doubles of this magnitude or greater have no fractional part to round.
_MIN_INTEGRAL_DOUBLE = 2.0**52
# The natural log of the largest double, rounded up, and the number of buckets per log unit.
_MAX_LOGARITHM = 710
_BUCKETS_PER_LOG_UNIT = 256

N_LOG_BUCKETS = 2 * _MAX_LOGARITHM * _BUCKETS_PER_LOG_UNIT + 1


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return when(is_finite(number), as_column(number))


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Build a `withColumns` mapping equivalent to applying `finite_or_null` to each named column."""
    return {
        name: expr(f"if(abs(`{name}`) < double('Infinity'), `{name}`, NULL)")
        for name in names
    }


def is_valid_price(price: ColumnOrName) -> Column:
    """Check that a price is finite and positive, as required to compute returns."""
    return is_finite(price) & (as_column(price) > 0)


def parse_plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and decimal point. Exponents, padding and words like NaN yield null."""
    return when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))


def fast_round(number: ColumnOrName, decimals: int) -> Column:
    """Round off floating-point noise, avoiding the expensive decimal conversion in Spark's `round`."""
    scale = 10.0**decimals
    scaled = as_column(number) * scale
    return when(
        F.abs(scaled) < _MIN_INTEGRAL_DOUBLE, rint(scaled) / scale + 0.0
    ).otherwise(as_column(number))


def log_bucket(number: ColumnOrName) -> Column:
    """Map a number monotonically to one of `N_LOG_BUCKETS` signed log-scale buckets, each about 0.4% wide."""
    bucket = floor(
        least(log1p(F.abs(number)), lit(_MAX_LOGARITHM)) * _BUCKETS_PER_LOG_UNIT
    )
    return when(as_column(number) < 0, -bucket).otherwise(bucket)


def percent_of(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return 100 * value / base, or null if the base is zero."""
    return try_divide(as_column(value) * 100, base)


def probability(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(negate(log_odds)))


def log_odds_of(prob: ColumnOrName, epsilon: float = 0.001) -> Column:
    """Convert a probability to log-odds, clipping it to [epsilon, 1 - epsilon] to keep the result finite."""
    clipped = least(greatest(prob, lit(epsilon)), lit(1 - epsilon))
    return log(clipped / (1 - clipped))


def log_loss(log_odds: ColumnOrName, target: ColumnOrName = "target") -> Column:
    """Compute ln(1 + exp(z)) - target * z in a numerically stable form that avoids overflow for large z."""
    z = as_column(log_odds)
    return greatest(z, lit(0.0)) - as_column(target) * z + log1p(exp(negate(F.abs(z))))
