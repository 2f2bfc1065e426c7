"""Train/test split strategies for bars."""

import datetime as dt
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from barflow.functions.columns import ColumnOrName, as_column, aliased_columns
from barflow.functions.times import utc_date
from barflow.operators.ordered import OrderedRows
from barflow.operators.ranks import Ranking
from barflow.operators.slices import Extent
from barflow.schemas import BAR_ORDER, SERIES_KEY

SPLIT_DATE = dt.date(2024, 1, 1)
TEST_FRACTION = Fraction(1, 5)
SEED = 42

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

_HASH_RANGE = 1 << 40
_QUANTILE_ACCURACY = 10_000


def assign_random_split(
    row_id: ColumnOrName, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> Column:
    """Assign 'test' or 'train' by a seeded hash of the id, which is stable across runs, row order and partitioning."""
    return _split_label(
        pmod(xxhash64(lit(seed), row_id), lit(_HASH_RANGE))
        < int(_HASH_RANGE * test_fraction)
    )


def with_holdout(
    df: DataFrame,
    order: Sequence[str] = BAR_ORDER,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add `split`: 'test' for exactly the last `test_fraction` of the rows, rounded up, otherwise 'train'.

    `order` names a timestamp column and an id column. Only the first test row is looked up, and every row is compared
    with it, so the table is not shuffled.
    """
    ranking = _rank_by_time(df, order)
    n_train = ranking.n_rows - math.ceil(ranking.n_rows * test_fraction)
    return df.withColumn(
        "split", _split_label(ranking.ranks_passed([n_train + 1]) == 1)
    )


def with_time_blocks(
    df: DataFrame, n_blocks: int, order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Divide the rows into `n_blocks` consecutive blocks of equal size, and add the zero-based index as `block`."""
    ranking = _rank_by_time(df, order)
    start_ranks = [
        math.ceil(Fraction(block * ranking.n_rows, n_blocks)) + 1
        for block in range(1, n_blocks)
    ]
    return df.withColumn("block", ranking.ranks_passed(start_ranks))


def with_series_holdout(
    series: OrderedRows, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add `series_row`, the row number within a series, and `split`: 'test' for each series' last `test_fraction`."""
    numbered = series.numbered("series_row", "_n_rows").to_frame()
    return numbered.withColumn(
        "split", _assign_split_by_position("series_row", "_n_rows", test_fraction)
    ).drop("_n_rows")


def with_series_and_global_holdouts(
    bars: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Number the bars by time and hold out the latest, both within each series and over the whole table."""
    extent = Extent.of(bars)
    series = OrderedRows.of(bars, SERIES_KEY, BAR_ORDER, extent=extent)
    by_series = with_series_holdout(series, test_fraction).withColumnRenamed(
        "split", "series_split"
    )
    overall = OrderedRows.of(by_series, (), BAR_ORDER, extent=extent, spread_like=bars)
    numbered = overall.numbered("overall_row", counted_in=bars).to_frame()
    return numbered.withColumn(
        "overall_split",
        _assign_split_by_position("overall_row", f"{extent.n_rows}L", test_fraction),
    )


def estimate_split_cutoff(
    df: DataFrame, time_column: str, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Return one row with a `cut_ts` that holds out about the last `test_fraction`, and exact train and test counts.

    Rows with equal timestamps stay in the same split. The cutoff comes from a quantile sketch, which avoids a sort.
    """
    quantile = percentile_approx(
        unix_micros(time_column), float(1 - test_fraction), _QUANTILE_ACCURACY
    )
    ((cutoff_micros,),) = df.agg(quantile).collect()
    is_train = unix_micros(time_column) <= lit(cutoff_micros)
    return df.agg(
        *aliased_columns(
            n_rows="count(*)",
            cut_ts=F.max(when(is_train, as_column(time_column))),
            n_train=count_if(is_train),
            n_test=count_if(~is_train),
        )
    )


def _rank_by_time(df: DataFrame, order: Sequence[str]) -> Ranking:
    return Ranking(df, order, band=unix_date(utc_date(order[0])))


def _assign_split_by_position(
    position: str, n_rows: str, test_fraction: Fraction
) -> Column:
    """Label the last `test_fraction` of positions as 'test', using integer arithmetic to avoid rounding errors."""
    return _split_label(
        expr(
            f"({n_rows} - {position}) * {test_fraction.denominator} < {n_rows} * {test_fraction.numerator}"
        )
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
