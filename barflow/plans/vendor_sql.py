"""DuckDB SQL equivalents of the vendor download plans."""

from barflow.plans.shared_sql import BARS, NUMERIC_COLUMNS, decimal, utc

_CELL = '("([^"]|"")*"|[^",]*)'

CLEANED = f"""
parsed AS (
    SELECT * REPLACE ({utc("delivered_at")} AS delivered_at),
        upper(trim(vol_text, ' ')) AS vol,
        CASE WHEN regexp_full_match(date_text, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} *')
            AND date_text NOT LIKE '%/0000%'
            THEN try_strptime(trim(date_text, ' '), '%m/%d/%Y')::DATE END AS bar_date,
        {decimal("replace(trim(price_text, ' '), ',', '')")} AS price,
        {decimal("replace(trim(open_text, ' '), ',', '')")} AS open_price,
        {decimal("replace(trim(high_text, ' '), ',', '')")} AS high_price,
        {decimal("replace(trim(low_text, ' '), ',', '')")} AS low_price,
        CASE WHEN vol LIKE '%M%' THEN 1e6 * {decimal("replace(vol, 'M', '')")}
            WHEN vol LIKE '%K%' THEN 1e3 * {decimal("replace(vol, 'K', '')")}
            ELSE 0 END AS volume,
        {decimal("replace(trim(change_text, ' '), '%', '')")} AS change_pct
    FROM vendor_bars),
cells AS (
    SELECT *, coalesce(trim(raw_text, ' '), '') = '' AS missing, no_value AND NOT missing AS unreadable
    FROM (
        SELECT row_id, delivery_id, series_id, delivered_at,
            unnest(['date_text', 'price_text', 'open_text', 'high_text', 'low_text', 'vol_text', 'change_text'])
                AS column_name,
            unnest([date_text, price_text, open_text, high_text, low_text, vol_text, change_text]) AS raw_text,
            unnest([bar_date IS NULL, price IS NULL, open_price IS NULL, high_price IS NULL, low_price IS NULL,
                volume IS NULL, change_pct IS NULL]) AS no_value
        FROM parsed)),
judged AS (SELECT *, row_id IN (SELECT row_id FROM cells WHERE unreadable) AS bad FROM parsed),
clean AS (SELECT * FROM judged WHERE NOT bad AND bar_date IS NOT NULL),
delivered AS (
    SELECT *, bar_date::TIMESTAMP AS bar_ts FROM clean
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_date ORDER BY delivered_at DESC, row_id DESC) = 1)"""

DOWNLOAD_LINES = f"""
WITH files AS (
    SELECT file_id, series_id,
        regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^' || chr(65279), ''), '\\r?\\n') AS lines
    FROM vendor_files),
lines AS (SELECT file_id, series_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CELL}(,{_CELL})*') THEN list_transform(
        regexp_extract_all(line || ',', '{_CELL},', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) END AS cells
    FROM lines),
judged AS (
    SELECT line.*, header.cells AS names,
        CASE WHEN NOT coalesce(list_has_all(names, ['Date', 'Price', 'Open', 'High', 'Low', 'Vol.', 'Change %']), false)
                THEN 'bad_header'
            WHEN len(line.cells) = len(names) THEN 'ok' ELSE 'malformed' END AS status,
        CASE WHEN status = 'ok' THEN line.cells END AS kept
    FROM cells line JOIN cells header ON header.file_id = line.file_id AND header.line_no = 1)
SELECT file_id, line_no::INT AS line_no, series_id, status,
    nullif(kept[list_position(names, 'Date')], '') AS date_text,
    nullif(kept[list_position(names, 'Price')], '') AS price_text,
    nullif(kept[list_position(names, 'Open')], '') AS open_text,
    nullif(kept[list_position(names, 'High')], '') AS high_text,
    nullif(kept[list_position(names, 'Low')], '') AS low_text,
    nullif(kept[list_position(names, 'Vol.')], '') AS vol_text,
    nullif(kept[list_position(names, 'Change %')], '') AS change_text
FROM judged
WHERE CASE WHEN status = 'bad_header' THEN line_no = 1 ELSE line_no > 1 AND line <> '' END"""

PREPARED_BARS = f"""
WITH {CLEANED}
SELECT row_id, series_id, bar_date, {NUMERIC_COLUMNS},
    CASE WHEN bar_date < DATE '2024-01-01' THEN 'training' ELSE 'simulation' END AS dataset
FROM clean"""

REJECTED_CELLS = f"""
WITH {CLEANED}
SELECT row_id, column_name, delivery_id, series_id, raw_text,
    CASE WHEN missing THEN 'missing_date' WHEN column_name = 'date_text' THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM cells WHERE unreadable OR (missing AND column_name = 'date_text')"""

QUALITY_BY_MONTH = f"""
WITH {CLEANED}
SELECT date_trunc('month', delivered_at)::DATE AS delivery_month, column_name, count(*) AS n_rows,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (unreadable) AS n_unreadable,
    count(*) FILTER (column_name = 'vol_text' AND NOT missing AND NOT regexp_matches(raw_text, '[MKmk]')) AS n_zeroed,
    count(DISTINCT series_id) FILTER (unreadable) AS n_series_affected
FROM cells GROUP BY ALL"""

DELIVERY_VERDICTS = f"""
WITH {CLEANED}
SELECT delivery_id, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad,
    count(*) FILTER (NOT bad AND bar_date IS NULL) AS n_undated,
    count(*) FILTER (NOT bad AND bar_date < DATE '2024-01-01') AS n_training,
    count(*) FILTER (NOT bad AND bar_date >= DATE '2024-01-01') AS n_simulation,
    CASE WHEN n_bad > 0 THEN 'bad_text' WHEN least(n_training, n_simulation) = 0 THEN 'empty_side' ELSE 'ok' END
        AS verdict
FROM judged GROUP BY delivery_id"""

VOLUME_RULE_COMPARISON = f"""
WITH {CLEANED}
SELECT row_id, vol_text, volume AS batch_volume,
    CASE WHEN vol <> '' AND NOT regexp_matches(vol, '[MK]') THEN {decimal("vol")} ELSE volume END AS stream_volume,
    batch_volume IS NOT DISTINCT FROM stream_volume AS agree
FROM parsed"""

MERGED_ARCHIVE = f"""
WITH {CLEANED}, {BARS}
SELECT series_id, bar_ts, {NUMERIC_COLUMNS}, 'inserted' AS outcome FROM delivered ANTI JOIN bars USING (series_id, bar_ts)
UNION ALL
SELECT series_id, bar_ts, {NUMERIC_COLUMNS}, 'replaced' FROM delivered SEMI JOIN bars USING (series_id, bar_ts)
UNION ALL
SELECT series_id, bar_ts, {NUMERIC_COLUMNS}, 'kept' FROM newest_bars ANTI JOIN delivered USING (series_id, bar_ts)"""

PRICE_REVISIONS = f"""
WITH {CLEANED},
quotes AS (
    SELECT series_id, bar_date, delivered_at, arg_max(price, row_id) AS price
    FROM parsed WHERE bar_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER w AS position, count(*) OVER (PARTITION BY series_id, bar_date) AS n,
        lag(price) OVER w AS previous
    FROM quotes WINDOW w AS (PARTITION BY series_id, bar_date ORDER BY delivered_at))
SELECT series_id, bar_date, (row_number() OVER w)::INT AS version_no, price, delivered_at AS valid_from,
    lead(delivered_at) OVER w AS valid_to, coalesce(lead(position) OVER w, n + 1) - position AS n_deliveries
FROM numbered WHERE price IS DISTINCT FROM previous
WINDOW w AS (PARTITION BY series_id, bar_date ORDER BY delivered_at)"""
