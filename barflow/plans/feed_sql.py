"""DuckDB reference queries for the feed plans' results after the entire feed has been consumed."""

from barflow.plans.shared_sql import (
    BAR_TIME,
    BARS,
    CURRENT_MODEL,
    LOG_ODDS,
    NUMERIC_COLUMNS,
    SCORES,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    decimal,
    finite,
    utc,
    build_window_query,
)

FEED = f"""
records AS (SELECT DISTINCT message_id, series_id, {utc("received_at")} AS received_at, payload FROM feed_messages),
texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM records),
objects AS MATERIALIZED (
    SELECT * FROM texts
    WHERE json_valid(text) AND regexp_matches(text, '^\\s*[{{]') AND NOT regexp_matches(text, ',\\s*[}}]\\s*$')),
fields AS (
    SELECT message_id, series_id, received_at, field.key AS field_name,
        CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(field.value AS DOUBLE) END AS number,
        CASE WHEN field.type = 'VARCHAR' THEN field.value ->> '$' END AS quoted,
        CASE WHEN isfinite(number) THEN 'number' WHEN field.type = 'DOUBLE' THEN 'non_finite'
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type
    FROM objects, json_each(text) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY message_id, field.key)),
picked AS (
    SELECT message_id,
        max(quoted) FILTER (field_name = 'Date') AS date_text,
        upper(trim(max(quoted) FILTER (field_name = 'Vol'), ' ')) AS vol,
        map(list(field_name), list(CASE WHEN json_type = 'number' THEN number END)) AS numbers
    FROM fields GROUP BY message_id),
messages AS (
    SELECT message_id, series_id, received_at, text IS NOT NULL AS decoded,
        CASE WHEN regexp_full_match(date_text, '\\d{{4}}-\\d\\d-\\d\\d( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
            AND date_text NOT LIKE '0000%' THEN TRY_CAST(date_text AS TIMESTAMP) END AS bar_ts,
        numbers['Price'] AS price, numbers['Open'] AS open_price,
        numbers['High'] AS high_price, numbers['Low'] AS low_price,
        CASE WHEN decoded THEN coalesce(numbers['Volume'], numbers['Vol'],
            {decimal("regexp_replace(vol, '[MK]$', '')")} * CASE vol[-1] WHEN 'M' THEN 1e6 WHEN 'K' THEN 1e3 ELSE 1 END,
            0) END AS volume,
        coalesce(numbers['Change_Pct'], numbers['Change']) AS change_pct
    FROM records
    LEFT JOIN (SELECT message_id, text FROM objects) USING (message_id)
    LEFT JOIN picked USING (message_id)),
usable AS (
    SELECT *, received_at::DATE AS arrival_day, max(bar_ts) OVER (
        PARTITION BY series_id ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_ts
    FROM messages WHERE series_id IS NOT NULL AND bar_ts IS NOT NULL AND price IS NOT NULL),
first_arrivals AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY received_at, message_id) = 1),
last_arrivals AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY received_at DESC, message_id DESC) = 1),
accepted AS (SELECT * FROM usable WHERE newest_ts IS NULL OR bar_ts > newest_ts),
live AS ({build_window_query("accepted", "bar_ts")})"""

SCHEMA_AUDIT = f"""
WITH {FEED}
SELECT field_name, json_type, count(*) AS n_messages, count(DISTINCT series_id) AS n_series,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    (field_name IN ('Date', 'Vol') AND json_type = 'string')
        OR (field_name IN ('Price', 'Open', 'High', 'Low', 'Volume', 'Change_Pct', 'Change') AND json_type = 'number')
        AS expected
FROM fields GROUP BY field_name, json_type"""

RECONCILIATION = f"""
WITH {FEED}, {BARS}
SELECT series_id, bar_ts, feed.price AS feed_price, archive.price AS archive_price,
    CASE WHEN bar_id IS NULL THEN 'feed_only' WHEN message_id IS NULL THEN 'archive_only'
        WHEN abs(feed.price - archive.price) < 0.005 THEN 'same' ELSE 'different' END AS status
FROM last_arrivals feed FULL JOIN newest_bars archive USING (series_id, bar_ts)
JOIN (SELECT series_id, min(bar_ts) AS span_start FROM usable GROUP BY ALL) USING (series_id)
JOIN (SELECT series_id, max(bar_ts) AS span_end FROM bars GROUP BY ALL) USING (series_id)
WHERE bar_ts BETWEEN span_start AND span_end"""

DECODED_MESSAGES = f"WITH {FEED} SELECT message_id, series_id, decoded, bar_ts, {NUMERIC_COLUMNS} FROM messages"

REJECTED_MESSAGES = f"""
WITH {FEED}
SELECT message_id, series_id, received_at,
    CASE WHEN NOT decoded THEN 'not_json' WHEN series_id IS NULL THEN 'no_series' WHEN bar_ts IS NULL THEN 'bad_date'
        WHEN price IS NULL THEN 'bad_price' WHEN bar_ts = newest_ts THEN 'repeated' ELSE 'late' END AS reason,
    newest_ts
FROM messages LEFT JOIN (SELECT message_id, newest_ts FROM usable) USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM accepted)"""

FIRST_ARRIVALS = f"WITH {FEED} SELECT series_id, bar_ts, message_id, received_at, price FROM first_arrivals"

WEEKLY_BARS = f"""
WITH {FEED}
SELECT series_id, date_trunc('week', bar_ts)::DATE AS week_start, arg_min(price, bar_ts) AS open_price,
    max(price) AS high_price, min(price) AS low_price, arg_max(price, bar_ts) AS price, sum(volume) AS volume,
    count(*) AS n_bars
FROM first_arrivals WHERE received_at < date_trunc('week', bar_ts) + INTERVAL 9 DAY GROUP BY 1, 2"""

UPSERTED_ARCHIVE = f"""
WITH {FEED}, {BARS}
SELECT series_id, bar_ts, price, volume, 'feed' AS origin, message_id FROM last_arrivals
UNION ALL
SELECT series_id, bar_ts, price, volume, 'archive', NULL FROM newest_bars ANTI JOIN usable USING (series_id, bar_ts)"""

SESSIONS = f"""
WITH {FEED},
waits AS (
    SELECT *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY series_id ORDER BY received_at) AS wait
    FROM records WHERE series_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (wait > 80 * 3600e6) OVER (PARTITION BY series_id ORDER BY received_at) AS session_no
    FROM waits)
SELECT series_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_messages,
    CASE WHEN session_no > 0 THEN max(wait) // 1000000 END AS silence_seconds
FROM numbered GROUP BY series_id, session_no"""

TRAINING_ROWS = f"""
WITH {FEED}
SELECT message_id, series_id, bar_ts, price, {TRAINING_FEATURES}, target
FROM live WHERE position >= 20 AND next_price IS NOT NULL"""

WARM_FEATURES = f"""
WITH {FEED}, {BARS},
archived AS (
    SELECT NULL::BIGINT AS message_id, bar_id, series_id, bar_ts, price, volume FROM bars WHERE price IS NOT NULL),
continued AS (
    SELECT * FROM archived
    UNION ALL
    SELECT message_id, NULL, series_id, bar_ts, price, volume FROM accepted
    WHERE NOT EXISTS (FROM archived WHERE series_id = accepted.series_id AND bar_ts >= accepted.bar_ts))
SELECT message_id, series_id, bar_ts, price, {SERVING_FEATURES}
FROM ({build_window_query("continued", "bar_ts, bar_id")}) WHERE message_id IS NOT NULL"""

RESTATED_FEATURES = f"""
WITH {FEED}
SELECT series_id, bar_ts, message_id, price, {SERVING_FEATURES} FROM ({build_window_query("last_arrivals", "bar_ts")})"""

LIVE_SCORES = f"""
WITH {FEED}
SELECT message_id, series_id, {BAR_TIME}, price, {SCORES} FROM (SELECT *, {LOG_ODDS} AS z FROM live, {CURRENT_MODEL})"""

TICK_SCORES = f"""
WITH accepted AS (
    SELECT tick_id, date_trunc('second', {utc("tick_ts")}) AS bar_ts, price, {finite("volume")} AS volume
    FROM index_ticks WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY bar_ts ORDER BY tick_ts, tick_id) = 1),
live AS ({build_window_query("accepted", "bar_ts", "true")})
SELECT tick_id, {BAR_TIME}, price, {SCORES} FROM (SELECT *, {LOG_ODDS} AS z FROM live, {CURRENT_MODEL})"""

DAILY_SNAPSHOT_SCORES = f"""
WITH {FEED},
days AS ({build_window_query("usable", "bar_ts, message_id", "series_id, arrival_day")})
SELECT series_id, arrival_day, message_id, {BAR_TIME}, price, {SCORES}
FROM (SELECT *, {LOG_ODDS} AS z FROM days, {CURRENT_MODEL}) WHERE next_price IS NULL"""

ROLLOVER_SCORES = f"""
WITH {FEED},
versions AS (
    SELECT * REPLACE ({utc("saved_at")} AS saved_at) FROM stored_models
    QUALIFY model_id = max(model_id) OVER (PARTITION BY saved_at))
SELECT message_id, series_id, model_id, 1 / (1 + exp(-z)) AS probability_1, (z > 0)::INT AS prediction
FROM (SELECT *, {LOG_ODDS} AS z FROM live ASOF LEFT JOIN versions ON received_at >= saved_at)"""

DAILY_ACCURACY = f"""
WITH {FEED},
called AS (
    SELECT ({LOG_ODDS} > 0)::INT = target AS hit, lead(arrival_day) OVER (PARTITION BY series_id ORDER BY bar_ts) AS day
    FROM live, {CURRENT_MODEL})
SELECT day AS arrival_day, count(*) AS n_settled, count(*) FILTER (hit) AS n_correct, avg(hit::INT) AS accuracy
FROM called WHERE day IS NOT NULL GROUP BY day"""

# Exact values of the daily counts that the sketches approximate.
EXACT_DAILY_COUNTS = f"""
WITH {FEED},
dated AS (
    SELECT series_id, bar_ts, received_at::DATE AS arrival_day,
        arrival_day = min(arrival_day) OVER (PARTITION BY series_id, bar_ts) AS is_new
    FROM messages JOIN (SELECT message_id FROM feed_messages) USING (message_id)
    WHERE series_id IS NOT NULL AND bar_ts IS NOT NULL)
SELECT arrival_day, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
    count(DISTINCT (series_id, bar_ts)) AS n_bars,
    (sum(count(DISTINCT (series_id, bar_ts)) FILTER (is_new)) OVER (ORDER BY arrival_day))::BIGINT AS n_bars_to_date
FROM dated GROUP BY arrival_day"""
