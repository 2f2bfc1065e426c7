"""DuckDB SQL reference queries that define the expected results of the archive plans."""

from barflow.plans.shared_sql import (
    BAR_TIME,
    BARS,
    IS_INCOMPLETE,
    NUMERIC_COLUMNS,
    finite,
    utc,
)

COMPACTED_BARS = f"""
WITH {BARS},
versions AS (
    SELECT series_id, bar_ts, count(*) AS n_versions, count(DISTINCT price) > 1 AS price_changed FROM bars GROUP BY ALL)
SELECT series_id, bar_ts, bar_id, {NUMERIC_COLUMNS}, n_versions, price_changed
FROM newest_bars JOIN versions USING (series_id, bar_ts)"""

BAR_VALIDATION_ERRORS = f"""
WITH {BARS},
compared AS (
    SELECT *, lag(bar_ts) OVER w AS previous_ts, lag(price) OVER w AS previous
    FROM bars WINDOW w AS (PARTITION BY series_id ORDER BY bar_ts, bar_id)),
checked AS (
    SELECT bar_id, unnest([
        CASE WHEN {IS_INCOMPLETE} THEN 'missing_value' END,
        CASE WHEN price <= 0 THEN 'price_not_positive' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN price < low_price OR open_price < low_price OR price > high_price OR open_price > high_price
            OR low_price > high_price THEN 'outside_range' END,
        CASE WHEN previous_ts = bar_ts THEN 'repeated_time' END,
        CASE WHEN previous_ts < bar_ts AND previous > 0
            AND abs(change_pct - 100 * (price / nullif(previous, 0) - 1)) > 0.006
            THEN 'change_mismatch' END]) AS fault, series_id, bar_ts
    FROM compared)
SELECT * FROM checked WHERE fault IS NOT NULL"""

GAPS = f"""
WITH {BARS},
present AS (SELECT DISTINCT series_id, bar_ts::DATE AS day FROM bars),
calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM (SELECT DISTINCT day FROM present)),
spans AS (SELECT series_id, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY ALL),
expected AS (SELECT * FROM spans JOIN calendar ON day BETWEEN first_day AND last_day),
absent AS (
    SELECT series_id, day, day_no - row_number() OVER (PARTITION BY series_id ORDER BY day) AS run
    FROM expected ANTI JOIN present USING (series_id, day))
SELECT series_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days FROM absent GROUP BY series_id, run"""

COVERAGE = f"""
WITH {BARS}
SELECT series_id, symbol, count(bar_id) AS n_bars, count(DISTINCT bar_ts) AS n_times,
    count(bar_id) FILTER ({IS_INCOMPLETE}) AS n_incomplete, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts,
    count(*) FILTER (year(bar_ts) < 2024) AS n_training, count(*) FILTER (year(bar_ts) >= 2024) AS n_simulation,
    n_training > 0 AND n_simulation > 0 AS can_split
FROM bars FULL JOIN instruments USING (series_id) GROUP BY series_id, symbol"""

LATEST_BARS = f"""
WITH {BARS},
latest AS (
    SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY bar_ts DESC, bar_id DESC) = 1)
SELECT series_id, symbol, bar_id, {BAR_TIME}, price, (max(bar_ts::DATE) OVER () - bar_ts::DATE)::INT AS days_behind,
    row_number() OVER (ORDER BY bar_ts DESC, bar_id DESC) = 1 AS newest_overall
FROM latest LEFT JOIN instruments USING (series_id)"""

DAILY_INDEX_BARS = f"""
WITH days AS (
    SELECT {utc("tick_ts")}::DATE AS bar_date, last(price ORDER BY tick_ts, tick_id) AS close,
        first(price ORDER BY tick_ts, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
        coalesce(sum({finite("volume")}), 0) AS volume, count(*) AS n_ticks
    FROM index_ticks WHERE isfinite(price) GROUP BY bar_date)
SELECT bar_date, close AS price, open_price, high_price, low_price, volume,
    100 * (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS change_pct, n_ticks
FROM days WINDOW w AS (ORDER BY bar_date)"""

CHRONOLOGICAL_SPLITS = """
SELECT bar_id, series_id, row_number() OVER (PARTITION BY series_id ORDER BY bar_ts, bar_id) AS series_row,
    CASE WHEN series_row > floor(4 * count(*) OVER (PARTITION BY series_id) / 5) THEN 'test' ELSE 'train' END
        AS series_split,
    row_number() OVER (ORDER BY bar_ts, bar_id) AS overall_row,
    CASE WHEN overall_row > floor(4 * count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS overall_split
FROM price_bars"""
