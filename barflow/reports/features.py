"""Distribution and drift reports for the model's features and labels."""

import datetime as dt
import itertools
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    first,
    inline,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import (
    N_LOG_BUCKETS,
    finite_columns,
    log_bucket,
    fast_round,
)
from barflow.functions.times import utc_midnight, utc_month, utc_year
from barflow.operators.features import (
    FEATURES,
    SERVING_CONFIG,
    TRAINING_CONFIG,
    build_moving_averages,
    build_labelled_rows,
    momentum_sql,
    with_features,
)
from barflow.operators.ordered import OrderedRows
from barflow.operators.ranks import Ranking
from barflow.operators.slices import WindowBounds
from barflow.operators.splits import SPLIT_DATE
from barflow.schemas import BAR_ORDER, SERIES_KEY
from barflow.sources.scratch import materialize

HORIZONS = (1, 5, 20)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DIFFERENCE_TOLERANCE = 0.001
FLAT_TOLERANCE = 0.0001
DRIFT_BINS = 10

_DRIFT_DECIMALS = 6
_QUANTILE_ACCURACY = 4_000


def compute_serving_skew(bars: DataFrame) -> DataFrame:
    """Measure training-serving skew per feature by computing both versions on the same bars."""

    def build_serving_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            f"served_{name}": average
            for name, average in build_moving_averages(window, SERVING_CONFIG).items()
        }

    def build_metrics(name: str) -> list[Column]:
        return aliased_columns(
            n_both=f"count({name}, served_{name})",
            n_serving_only=f"count_if({name} IS NULL AND served_{name} IS NOT NULL)",
            n_different=f"count_if(abs({name} - served_{name}) > {DIFFERENCE_TOLERANCE})",
            training_mean=f"avg({name})",
            serving_mean=f"avg(served_{name})",
        )

    features = with_features(bars, TRAINING_CONFIG, also=build_serving_averages)
    serving_momentum_sql = (
        f"{momentum_sql(SERVING_CONFIG.momentum, filled=True)} AS served_momentum_5"
    )
    return _aggregate_per_feature(
        features.selectExpr("*", serving_momentum_sql), build_metrics
    )


def compute_feature_profile(bars: DataFrame) -> DataFrame:
    """Profile each feature on the training rows: summary statistics, target correlation and number of constant series.

    A single rollup produces both the per-series ranges and the overall statistics, so features are computed once.
    """

    def build_stats_struct(name: str) -> Column:
        correlation_sql = f"try_divide(covar_pop({name}, target), stddev_pop({name}) * stddev_pop(target))"
        columns = aliased_columns(
            mean_value=f"avg({name})",
            std_dev=f"stddev_pop({name})",
            min_value=f"min({name})",
            max_value=f"max({name})",
            target_corr=f"if(min({name}) < max({name}), {correlation_sql}, NULL)",
        )
        return struct(*columns).alias(name)

    def build_overall_metrics(name: str) -> list[Column]:
        fields = ("mean_value", "std_dev", "min_value", "max_value", "target_corr")
        is_constant = (
            f"n_rows > 1 AND {name}.max_value - {name}.min_value <= {FLAT_TOLERANCE}"
        )
        return aliased_columns(
            n_rows="zeroifnull(max(n_rows))",
            **{
                field: f"max({name}.{field}) FILTER (WHERE series_id IS NULL)"
                for field in fields
            },
            n_flat_series=f"count_if(series_id IS NOT NULL AND {is_constant})",
        )

    rollup_stats = (
        build_labelled_rows(bars)
        .rollup("series_id")
        .agg(*aliased_columns(n_rows="count(*)"), *map(build_stats_struct, FEATURES))
    )
    return _aggregate_per_feature(rollup_stats, build_overall_metrics)


def compute_yearly_percentiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per feature and year, using mergeable sketches with at most 0.025% rank error."""

    def build_metrics(name: str) -> list[Column]:
        estimates = percentile_approx(
            name, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        )
        return aliased_columns(n_values=f"count({name})", estimates=estimates)

    features = with_features(bars, TRAINING_CONFIG).withColumn(
        "bar_year", utc_year("bar_ts")
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    per_percentile = _aggregate_per_feature(
        features, build_metrics, ["bar_year"]
    ).select("*", exploded_estimates)
    return per_percentile.select("feature", "bar_year", "pct", "n_values", "estimate")


def compute_drift(bars: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Compute the population stability index (PSI) of each feature for every month since the split date.

    Bins are the exact deciles of the feature before that date. A pseudocount of 0.5 is added to every bin, so the
    index stays finite when a bin is empty.
    """
    month_start = when(col("bar_ts") >= utc_midnight(split_date), utc_month("bar_ts"))
    rounded_columns = {name: fast_round(name, _DRIFT_DECIMALS) for name in FEATURES}
    features = materialize(
        with_features(bars, TRAINING_CONFIG).select(
            "bar_id", *aliased_columns(month_start=month_start, **rounded_columns)
        )
    )
    bin_edges = _compute_bin_edges(features.where("month_start IS NULL"))

    def build_histogram(name: str) -> list[Column]:
        counts_above = [
            f"count({name})",
            *(f"count_if({name} > double('{edge!r}'))" for edge in bin_edges[name]),
            "0",
        ]
        bin_counts = (
            f"{above_lower} - {above_upper}"
            for above_lower, above_upper in itertools.pairwise(counts_above)
        )
        shares_sql = ", ".join(
            f"({count} + 0.5D) / (count({name}) + {DRIFT_BINS / 2}D)"
            for count in bin_counts
        )
        return aliased_columns(n_values=f"count({name})", shares=f"array({shares_sql})")

    histograms = _aggregate_per_feature(
        features, build_histogram, ["month_start"]
    ).where(f"n_values > 0 AND size(shares) = {DRIFT_BINS}")
    baseline = first("shares").over(
        Window.partitionBy("feature").orderBy(asc_nulls_first("month_start"))
    )
    psi_terms_sql = "zip_with(shares, baseline, (share, expected) -> (share - expected) * ln(share / expected))"
    return (
        histograms.withColumn("baseline", baseline)
        .dropna(subset="month_start")
        .selectExpr(
            "feature",
            "month_start",
            "n_values",
            f"aggregate({psi_terms_sql}, 0D, (sum, term) -> sum + term) AS psi",
        )
    )


def compute_label_balance(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the class balance of price moves and the majority-class accuracy per year and horizon (in bars)."""

    def build_lead_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            f"later_{horizon}": lead("price", horizon).over(window)
            for horizon in horizons
        }

    cleaned_bars = bars.withColumns(finite_columns(["price"]))
    stack_args = ", ".join(f"{horizon}, later_{horizon}" for horizon in horizons)
    return (
        OrderedRows.rolling(
            cleaned_bars,
            SERIES_KEY,
            BAR_ORDER,
            WindowBounds(after=max(horizons)),
            build_lead_prices,
        )
        .to_frame()
        .withColumn("bar_year", utc_year("bar_ts"))
        .selectExpr(
            "bar_year",
            "price",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, later)",
        )
        .groupBy("horizon", "bar_year")
        .agg(
            *aliased_columns(
                n_up="count_if(later > price)",
                n_down="count_if(later < price)",
                n_flat="count_if(later = price)",
                n_unknown="count(*) - count(later, price)",
                up_share="count_if(later > price) / count(*)",
            )
        )
        .selectExpr("*", "greatest(up_share, 1 - up_share) AS majority_accuracy")
    )


def _aggregate_per_feature(
    df: DataFrame,
    build_metrics: Callable[[str], list[Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row of `build_metrics(name)` per feature and group, unpivoting the aggregates instead of the input."""
    per_feature = array(
        *(struct(lit(name).alias("feature"), *build_metrics(name)) for name in FEATURES)
    )
    return (
        df.groupBy(*keys)
        .agg(per_feature.alias("figures"))
        .select(*keys, inline("figures"))
    )


def _compute_bin_edges(baseline: DataFrame) -> dict[str, list[float]]:
    """Compute each feature's exact interior quantiles from a single ranking ordered by feature, then value."""
    (counts,) = baseline.selectExpr(*(f"count({name})" for name in FEATURES)).collect()
    ranks = [
        offset + math.ceil(Fraction(edge_no * count, DRIFT_BINS))
        for offset, count in zip(itertools.accumulate(counts, initial=0), counts)
        for edge_no in range(1, DRIFT_BINS)
        if count
    ]
    values = baseline.selectExpr(
        "bar_id", f"posexplode(array({', '.join(FEATURES)})) AS (index, value)"
    )
    bucket = col("index") * N_LOG_BUCKETS + log_bucket("value")
    keys = Ranking(
        values.where("value IS NOT NULL"), ("index", "value", "bar_id"), bucket
    ).keys_at(ranks)
    return {
        name: [key["value"] for key in keys if key["index"] == index]
        for index, name in enumerate(FEATURES)
    }
