"""DuckDB reference queries for the feature plans."""

from barflow.plans.shared_sql import (
    BARS,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    finite,
    build_window_query,
)

_NAMES = "unnest(['sma_5', 'sma_20', 'momentum_5', 'volume_sma_20']) AS feature"
_VALUES = f"{_NAMES}, unnest([full_5, full_20, difference, full_volume]) AS value"

TRAINING_TABLE = f"WITH {BARS} SELECT bar_id, series_id, bar_ts, price, {TRAINING_FEATURES}, target FROM complete"

SERVING_TABLE = f"""
WITH {BARS}
SELECT bar_id, series_id, bar_ts, price, {SERVING_FEATURES}, ratio IS NULL AS momentum_filled FROM rolled"""

TICK_FEATURES = f"""
WITH ticks AS (
    SELECT 0 AS series_id, tick_id, tick_ts, {finite("price")} AS price, {finite("volume")} AS volume FROM index_ticks)
SELECT tick_id, position AS row_no, {TRAINING_FEATURES}, ratio AS momentum_ratio, target
FROM ({build_window_query("ticks", "tick_ts, tick_id")})"""

REFRESHED_FEATURES = f"""
WITH {BARS}
SELECT bar_id, series_id, CASE WHEN loaded_at >= '2024-03-01' THEN 'inserted' ELSE 'updated' END AS outcome,
    {TRAINING_FEATURES}, target
FROM rolled
QUALIFY max(loaded_at) OVER (PARTITION BY series_id ORDER BY position ROWS BETWEEN 19 PRECEDING AND 1 FOLLOWING)
    >= '2024-03-01'"""

SERVING_SKEW = f"""
WITH {BARS},
pairs AS (
    SELECT {_VALUES}, unnest([partial_5, partial_20, coalesce(ratio, 100), partial_volume]) AS served FROM rolled)
SELECT feature, count(value + served) AS n_both, count(served) FILTER (value IS NULL) AS n_serving_only,
    count(*) FILTER (abs(value - served) > 0.001) AS n_different,
    avg(value) AS training_mean, avg(served) AS serving_mean
FROM (SELECT {_NAMES}) LEFT JOIN pairs USING (feature) GROUP BY feature"""

FEATURE_PROFILE = f"""
WITH {BARS},
long AS (SELECT series_id, target, {_VALUES} FROM complete),
flat AS (SELECT feature FROM long GROUP BY feature, series_id HAVING count(*) > 1 AND max(value) - min(value) <= 0.0001)
SELECT feature, count(value) AS n_rows, avg(value) AS mean_value, stddev_pop(value) AS std_dev,
    min(value) AS min_value, max(value) AS max_value,
    CASE WHEN min(value) < max(value) AND min(target) < max(target) THEN corr(value, target) END AS target_corr,
    (SELECT count(*) FROM flat WHERE flat.feature = names.feature) AS n_flat_series
FROM (SELECT {_NAMES}) names LEFT JOIN long USING (feature) GROUP BY names.feature"""

FEATURE_DRIFT = f"""
WITH {BARS},
long AS (
    SELECT feature, round(value, 6) AS value,
        CASE WHEN year(bar_ts) >= 2024 THEN date_trunc('month', bar_ts)::DATE END AS month_start
    FROM (SELECT bar_ts, {_VALUES} FROM rolled) WHERE value IS NOT NULL),
baseline AS (SELECT feature, list(value ORDER BY value) AS sorted FROM long WHERE month_start IS NULL GROUP BY feature),
edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::BIGINT]) AS edges
    FROM baseline),
binned AS (SELECT *, len(list_filter(edges, lambda edge: edge < value)) AS bin FROM long JOIN edges USING (feature)),
shares AS (
    SELECT feature, month_start, k, count(*) AS n_values,
        (count(*) FILTER (bin = k) + 0.5::DOUBLE) / (count(*) + 5) AS share
    FROM binned, range(10) bins(k) GROUP BY ALL)
SELECT feature, later.month_start, later.n_values, sum((later.share - base.share) * ln(later.share / base.share)) AS psi
FROM shares later JOIN shares base USING (feature, k)
WHERE later.month_start IS NOT NULL AND base.month_start IS NULL GROUP BY ALL"""

LABEL_BALANCE = f"""
WITH {BARS},
asked AS (SELECT series_id, position, price, year(bar_ts)::INT AS bar_year, unnest([1, 5, 20]) AS horizon FROM rolled)
SELECT horizon, bar_year, count(*) FILTER (later.price > asked.price) AS n_up,
    count(*) FILTER (later.price < asked.price) AS n_down, count(*) FILTER (later.price = asked.price) AS n_flat,
    count(*) FILTER (later.price IS NULL OR asked.price IS NULL) AS n_unknown,
    n_up / count(*) AS up_share, greatest(up_share, 1 - up_share) AS majority_accuracy
FROM asked LEFT JOIN rolled later ON later.series_id = asked.series_id AND later.position = asked.position + horizon
GROUP BY horizon, bar_year"""

POINT_IN_TIME_TABLE = f"""
WITH {BARS},
priced AS (SELECT * FROM bars WHERE price IS NOT NULL),
final AS (
    SELECT series_id, bar_ts, min(loaded_at) AS known_at, last(price ORDER BY loaded_at, bar_id) AS final_price,
        coalesce(lead(final_price) OVER (PARTITION BY series_id ORDER BY bar_ts) > final_price, false)::INT AS target
    FROM priced GROUP BY series_id, bar_ts),
held AS (
    SELECT final.*, priced.bar_ts AS held_ts, max((loaded_at, bar_id, price, coalesce(volume, 0))) AS version
    FROM final JOIN priced
        ON priced.series_id = final.series_id AND priced.bar_ts <= final.bar_ts AND loaded_at <= known_at
    GROUP BY ALL),
aged AS (
    SELECT *, version[2] AS held_id, version[3] AS held_price, version[4] AS held_volume,
        row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY held_ts DESC) AS age
    FROM held QUALIFY age <= 20)
SELECT series_id, bar_ts, known_at, arg_min(held_id, age) AS bar_id, arg_min(held_price, age) AS price,
    CASE WHEN count(*) >= 5 THEN avg(held_price) FILTER (age <= 5) END AS sma_5,
    CASE WHEN count(*) = 20 THEN avg(held_price) END AS sma_20,
    price - max(held_price) FILTER (age = 6) AS momentum_5,
    CASE WHEN count(*) = 20 THEN avg(held_volume) END AS volume_sma_20,
    target
FROM aged GROUP BY series_id, bar_ts, known_at, target"""
