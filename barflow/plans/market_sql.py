"""DuckDB reference queries for the market signal plans."""

from barflow.plans.shared_sql import BARS, SECTOR, utc, build_window_query

_CLOSES = f"""{BARS},
last_prices AS (
    SELECT series_id, bar_ts::DATE AS bar_date, last(price ORDER BY bar_ts, bar_id) AS price, 0 AS volume
    FROM bars WHERE price > 0 GROUP BY series_id, bar_date),
closes AS ({build_window_query("last_prices", "bar_date")})"""

CROSSOVERS = f"""
WITH {BARS},
sided AS (
    SELECT *, CASE WHEN full_5 > full_20 THEN 'up' ELSE 'down' END AS direction
    FROM rolled WHERE abs(full_5 - full_20) > 0.0001),
crossings AS (SELECT * FROM sided QUALIFY direction <> lag(direction) OVER (PARTITION BY series_id ORDER BY position))
SELECT bar_id, series_id, bar_ts, direction, full_5 AS sma_5, full_20 AS sma_20,
    position - lag(position) OVER (PARTITION BY series_id ORDER BY position) AS bars_since
FROM crossings"""

MOMENTUM_LEADERS = f"""
WITH {_CLOSES}
SELECT bar_date, (row_number() OVER (PARTITION BY bar_date ORDER BY round(ratio, 6) DESC, series_id))::INT AS place,
    series_id, symbol, price, ratio AS momentum_5
FROM closes LEFT JOIN instruments USING (series_id) WHERE ratio IS NOT NULL QUALIFY place <= 10"""

SECTOR_BREADTH = f"""
WITH {_CLOSES},
moves AS (SELECT *, price - lag(price) OVER (PARTITION BY series_id ORDER BY bar_date) AS move FROM closes)
SELECT bar_date, {SECTOR} AS sector, count(*) AS n_series, count(*) FILTER (move > 0) AS n_up,
    count(*) FILTER (move < 0) AS n_down, count(*) FILTER (position >= 20) AS n_with_sma,
    count(*) FILTER (price - full_20 > 0.0001) AS n_above_sma
FROM moves LEFT JOIN instruments USING (series_id) GROUP BY 1, 2"""

MOMENTUM_AGAINST_INDEX = f"""
WITH {BARS},
levels AS (
    SELECT {utc("tick_ts")} AS tick_ts, arg_max(price, tick_id) AS index_level
    FROM index_ticks WHERE isfinite(price) AND price > 0 GROUP BY 1),
closing AS (
    SELECT *, CASE WHEN bar_ts = date_trunc('day', bar_ts) THEN bar_ts + INTERVAL 1 DAY ELSE bar_ts END AS closes_at
    FROM rolled)
SELECT bar_id, series_id, index_level, ratio AS momentum_5,
    100 * index_level / lag(index_level, 5) OVER (PARTITION BY series_id ORDER BY position) AS index_momentum_5,
    100 * ratio / nullif(index_momentum_5, 0) AS relative_momentum
FROM closing ASOF LEFT JOIN levels ON closes_at > tick_ts"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {BARS},
prices AS MATERIALIZED (SELECT bar_id, series_id, position, price FROM rolled),
smoothed AS (
    SELECT bar_id, series_id, position, price AS ema_5, price AS ema_20 FROM prices WHERE position = 1
    UNION ALL
    SELECT prices.bar_id, prices.series_id, prices.position,
        coalesce(2 / 6 * price + (1 - 2 / 6) * ema_5, ema_5, price),
        coalesce(2 / 21 * price + (1 - 2 / 21) * ema_20, ema_20, price)
    FROM smoothed JOIN prices ON prices.series_id = smoothed.series_id AND prices.position = smoothed.position + 1)
SELECT bar_id, series_id, ema_5, ema_20 FROM smoothed"""
