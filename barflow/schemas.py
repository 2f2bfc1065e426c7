"""Explicit schemas for the input tables. Nothing is inferred, so schema drift cannot change a job's types."""

SERIES_KEY = ("series_id",)
BAR_KEY = ("series_id", "bar_ts")
BAR_ORDER = ("bar_ts", "bar_id")
LOAD_ORDER = ("loaded_at", "bar_id")
DELIVERY_ORDER = ("delivered_at", "row_id")
ARRIVAL_ORDER = ("received_at", "message_id")
TICK_ORDER = ("tick_ts", "tick_id")

BAR_NUMERIC_COLUMNS = (
    "price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
    "change_pct",
)
BAR_NUMERIC_DDL = ", ".join(f"{name} double" for name in BAR_NUMERIC_COLUMNS)

# Maps each raw text column to its header in the vendor CSV files.
VENDOR_HEADERS = {
    "date_text": "Date",
    "price_text": "Price",
    "open_text": "Open",
    "high_text": "High",
    "low_text": "Low",
    "vol_text": "Vol.",
    "change_text": "Change %",
}

# Maps each numeric bar column to its external name in prepared CSV files and messages.
EXTERNAL_COLUMN_NAMES = {
    "price": "Price",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "volume": "Volume",
    "change_pct": "Change_Pct",
}

TABLES = {
    "price_bars": f"bar_id bigint, series_id bigint, bar_ts timestamp, {BAR_NUMERIC_DDL}, loaded_at timestamp",
    "vendor_bars": "row_id bigint, delivery_id bigint, series_id bigint, delivered_at timestamp, "
    + ", ".join(f"{name} string" for name in VENDOR_HEADERS),
    "vendor_files": "file_id bigint, series_id bigint, delivered_at timestamp, csv_text string",
    "feed_messages": "message_id bigint, series_id bigint, received_at timestamp, payload binary",
    "index_ticks": "tick_id bigint, tick_ts timestamp, price double, volume double",
    "prediction_log": "prediction_id bigint, deployment string, series_id bigint, bar_ts timestamp, price double, "
    "prediction int, probability_0 double, probability_1 double, logged_at timestamp",
    "instruments": "series_id bigint, symbol string, long_name string, kind string, sector string",
    "stored_models": "model_id bigint, saved_at timestamp, intercept double, "
    "terms array<struct<feature: string, weight: double>>, momentum string",
}
