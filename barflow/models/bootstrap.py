"""Cluster bootstrap confidence intervals for accuracy. Resamples whole series, as their predictions are correlated."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow.functions.columns import aliased_columns
from barflow.operators.splits import SEED

N_RESAMPLES = 2_000

_SHARDS = 16


def accuracy_interval(
    predictions: DataFrame, key: str, n_resamples: int = N_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return accuracy per `key` with a 95% percentile bootstrap interval. Deterministic for a given seed.

    A resample depends only on each series' total and correct counts, so series with equal counts are collapsed into
    a much smaller number of groups, which are hash-partitioned into shards. Each shard uses a shared seed to derive
    its share of a resample's draws, then samples that many from its own groups. This is exactly equivalent to
    sampling `n_series` series with replacement.
    """
    series_groups = (
        predictions.groupBy(key, "series_id")
        .agg(
            *aliased_columns(total="count(*)", correct="count_if(prediction = target)")
        )
        .groupBy(key, "total", "correct")
        .agg(*aliased_columns(n_series="count(*)"))
        .selectExpr("*", f"pmod(hash(total, correct), {_SHARDS}) AS shard")
    )
    shard_sizes_sql = ", ".join(
        f"sum(if(shard = {shard_id}, n_series, 0))" for shard_id in range(_SHARDS)
    )
    observed = series_groups.groupBy(key).agg(
        *aliased_columns(
            n_predictions="sum(total * n_series)",
            n_series="sum(n_series)",
            accuracy="sum(correct * n_series) / sum(total * n_series)",
            shard_sizes=f"array({shard_sizes_sql})",
        )
    )

    def resample_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["total", "correct"])
        shard_id = int(shard["shard"].iat[0])
        sizes = shard["shard_sizes"].iat[0]
        draws = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )[:, shard_id]
        rng = np.random.default_rng([seed, shard_id + 1])
        probabilities = shard["n_series"].to_numpy() / sizes[shard_id]
        counts = shard[["total", "correct"]].to_numpy()
        sums = np.array(
            [rng.multinomial(n_draws, probabilities) @ counts for n_draws in draws]
        )
        return pd.DataFrame(
            {
                key: shard[key].iat[0],
                "resample": np.arange(n_resamples),
                "total": sums[:, 0],
                "correct": sums[:, 1],
            }
        )

    resampled = (
        series_groups.join(observed.select(key, "shard_sizes"), key)
        .groupBy(key, "shard")
        .applyInPandas(
            resample_shard,
            f"`{key}` {dict(predictions.dtypes)[key]}, resample int, total bigint, correct bigint",
        )
        .groupBy(key, "resample")
        .agg(*aliased_columns(accuracy="sum(correct) / sum(total)"))
    )
    bounds = resampled.groupBy(key).agg(
        *aliased_columns(
            lower_bound="percentile_disc(0.025) WITHIN GROUP (ORDER BY accuracy)",
            upper_bound="percentile_disc(0.975) WITHIN GROUP (ORDER BY accuracy)",
        )
    )
    return (
        observed.drop("shard_sizes")
        .join(bounds, key)
        .withColumn("beats_chance", expr("lower_bound > 0.5"))
    )
