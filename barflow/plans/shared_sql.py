"""Shared CTEs and expressions for the DuckDB reference queries. All timestamps are converted to timezone-naive UTC."""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def finite(numeric_expr: str) -> str:
    return f"CASE WHEN isfinite({numeric_expr}) THEN {numeric_expr} END"


def decimal(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '{_DECIMAL_PATTERN}') THEN TRY_CAST({text_expr} AS DOUBLE) END"


def build_window_query(
    source: str, order_by: str, partition_by: str = "series_id"
) -> str:
    """Build a query that computes the target and rolling features of `source` over both full and partial windows."""
    return f"""
    SELECT *,
        row_number() OVER w AS position,
        avg(price) OVER w5 AS partial_5,
        avg(price) OVER w20 AS partial_20,
        avg(coalesce(volume, 0)) OVER w20 AS partial_volume,
        CASE WHEN count(price) OVER w5 = 5 THEN avg(price) OVER w5 END AS full_5,
        CASE WHEN count(price) OVER w20 = 20 THEN avg(price) OVER w20 END AS full_20,
        CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS full_volume,
        price - lag(price, 5) OVER w AS difference,
        100 * price / nullif(lag(price, 5) OVER w, 0) AS ratio,
        lead(price) OVER w AS next_price,
        CASE WHEN lead(price) OVER w > price THEN 1 ELSE 0 END AS target
    FROM {source}
    WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by}),
        w5 AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 4 PRECEDING),
        w20 AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 19 PRECEDING)"""


TRAINING_FEATURES = "full_5 AS sma_5, full_20 AS sma_20, difference AS momentum_5, full_volume AS volume_sma_20"
SERVING_FEATURES = """
    partial_5 AS sma_5, partial_20 AS sma_20, coalesce(ratio, 100) AS momentum_5, partial_volume AS volume_sma_20"""

LOG_ODDS = """
    intercept + coalesce(list_sum(list_filter(list_transform(terms, lambda term: term.weight * CASE term.feature
        WHEN 'SMA_5' THEN partial_5
        WHEN 'SMA_20' THEN partial_20
        WHEN 'Momentum_5' THEN coalesce(ratio, 100)
        WHEN 'Volume_SMA_20' THEN partial_volume
    END), lambda product: isfinite(product))), 0)"""
SCORES = "(z > 0)::INT AS prediction, 1 - 1 / (1 + exp(-z)) AS probability_0, 1 / (1 + exp(-z)) AS probability_1"
CURRENT_MODEL = "(SELECT * FROM stored_models ORDER BY model_id DESC LIMIT 1)"
BAR_TIME = "strftime(bar_ts, '%Y-%m-%d %H:%M:%S') AS bar_time"
SECTOR = "coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown')"
NUMERIC_COLUMNS = "price, open_price, high_price, low_price, volume, change_pct"
IS_INCOMPLETE = (
    "(" + " OR ".join(f"{name} IS NULL" for name in NUMERIC_COLUMNS.split(", ")) + ")"
)

BARS = f"""
bars AS (
    SELECT bar_id, series_id, {utc("bar_ts")} AS bar_ts, {utc("loaded_at")} AS loaded_at,
        {", ".join(f"{finite(name)} AS {name}" for name in NUMERIC_COLUMNS.split(", "))}
    FROM price_bars),
newest_bars AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY loaded_at DESC, bar_id DESC) = 1),
rolled AS ({build_window_query("bars", "bar_ts, bar_id")}),
complete AS (SELECT * FROM rolled WHERE NOT {IS_INCOMPLETE} AND full_20 IS NOT NULL AND full_volume IS NOT NULL)"""
