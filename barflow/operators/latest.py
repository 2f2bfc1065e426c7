"""Select the first or last rows of each group. Map-side reduction keeps skewed groups cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, row_number, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row of each group, along with any additional group aggregates."""
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return _select_row_per_key(F.min, df, keys, order, ())


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows of each group. Spark applies the rank limit both before and after the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where(f"_age <= {n}")
        .drop("_age")
    )


def last_n_distinct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Like `last_n_per_key`, for input that may have duplicates. Deduplicates after the limit, in the same shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_age", dense_rank().over(newest_first))
        .where(f"_age <= {n}")
        .drop("_age")
        .distinct()
    )


def _select_row_per_key(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order, *value_cols)).alias("_row"), *aggregates
    )
    return aggregated_df.selectExpr("* EXCEPT (_row)", "_row.*")
