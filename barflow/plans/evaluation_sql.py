"""DuckDB reference queries for the scoring and evaluation plans."""

from barflow.plans.shared_sql import (
    BAR_TIME,
    BARS,
    CURRENT_MODEL,
    LOG_ODDS,
    SCORES,
    SECTOR,
    finite,
    utc,
)

OUTCOMES = f"""{BARS},
logged AS (
    SELECT DISTINCT prediction_id, deployment, series_id, {utc("bar_ts")} AS bar_ts, {finite("price")} AS price,
        prediction, probability_1
    FROM prediction_log),
next_bars AS (
    SELECT series_id, bar_ts, min(bar_id) AS next_bar_id, arg_min(price, bar_id) AS next_price
    FROM bars WHERE price IS NOT NULL GROUP BY ALL),
outcomes AS (
    SELECT logged.*, next_bar_id, next_price, (next_price > price)::INT AS target, prediction = target AS hit
    FROM logged
    ASOF LEFT JOIN next_bars ON logged.series_id = next_bars.series_id AND logged.bar_ts < next_bars.bar_ts),
classes AS (SELECT * FROM outcomes WHERE target IS NOT NULL AND prediction IN (0, 1)),
chances AS (SELECT * FROM outcomes WHERE target IS NOT NULL AND probability_1 BETWEEN 0 AND 1)"""

ARCHIVE_SCORES = f"""
WITH {BARS}
SELECT bar_id, series_id, model_id, {BAR_TIME}, price, {SCORES}
FROM (SELECT *, {LOG_ODDS} AS z FROM rolled, {CURRENT_MODEL}) WHERE price IS NOT NULL"""

LATEST_MODEL_SCORES = f"""
WITH {BARS}
SELECT bar_id, series_id, model_id, {BAR_TIME}, price, {SCORES}
FROM (SELECT *, CASE WHEN price IS NOT NULL THEN {LOG_ODDS} END AS z FROM rolled, {CURRENT_MODEL})
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY price IS NULL, bar_ts DESC, bar_id DESC) = 1"""

COMPLETED_HISTORY = f"""
WITH {BARS},
calls AS (
    SELECT series_id, {utc("bar_ts")} AS bar_ts, 'logged' AS origin, prediction_id, NULL::BIGINT AS model_id,
        prediction, probability_1
    FROM prediction_log
    WHERE series_id IS NOT NULL AND bar_ts IS NOT NULL AND prediction IN (0, 1) AND probability_1 BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY logged_at, prediction_id) = 1),
missed AS (
    SELECT * FROM rolled ANTI JOIN calls USING (series_id, bar_ts)
    WHERE price IS NOT NULL AND bar_ts > (SELECT min(bar_ts) FROM calls WHERE calls.series_id = rolled.series_id)
    QUALIFY row_number() OVER (PARTITION BY series_id, bar_ts ORDER BY loaded_at DESC, bar_id DESC) = 1)
SELECT * FROM calls
UNION ALL
SELECT series_id, bar_ts, 'backfilled', NULL, model_id, (z > 0)::INT, 1 / (1 + exp(-z))
FROM (SELECT *, {LOG_ODDS} AS z FROM missed, {CURRENT_MODEL})"""

MODEL_COMPARISON = f"""
WITH {BARS},
scored AS (SELECT model_id, target, {LOG_ODDS} AS z FROM rolled, stored_models WHERE price IS NOT NULL)
SELECT model_id, count(z) AS n_bars, count(*) FILTER (z > 0) AS n_predicted_up,
    count(*) FILTER ((z > 0)::INT = target) AS n_correct, n_correct / nullif(n_bars, 0) AS accuracy,
    avg(CASE WHEN z > 40 THEN z ELSE ln(1 + exp(z)) END - target * z) AS log_loss
FROM stored_models LEFT JOIN scored USING (model_id) GROUP BY model_id"""

LABELLED_PREDICTIONS = f"""
WITH {OUTCOMES}
SELECT prediction_id, deployment, series_id, next_bar_id, next_price, target, hit FROM outcomes"""

CLASSIFICATION_REPORT = f"""
WITH {OUTCOMES},
per_class AS (
    SELECT deployment, label::VARCHAR AS entry,
        coalesce(avg(hit::INT) FILTER (prediction = label), 0) AS precision_score,
        coalesce(avg(hit::INT) FILTER (target = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (target = label) AS support
    FROM classes JOIN range(2) labels(label) ON label IN (prediction, target) GROUP BY deployment, label)
SELECT * FROM per_class
UNION ALL
SELECT deployment, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM per_class GROUP BY deployment
UNION ALL
SELECT deployment, 'weighted avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM per_class GROUP BY deployment
UNION ALL
SELECT deployment, 'accuracy', avg(hit::INT), avg(hit::INT), avg(hit::INT), count(*) FROM classes GROUP BY deployment"""

MONTHLY_ACCURACY = f"""
WITH {OUTCOMES}
SELECT deployment, date_trunc('month', bar_ts)::DATE AS month_start, {SECTOR} AS sector, count(*) AS n_predictions,
    count(*) FILTER (hit) AS n_correct, avg(hit::INT) AS accuracy,
    greatest(avg(target), avg(1 - target)) AS majority_accuracy, accuracy > 0.5 AS beats_chance
FROM classes LEFT JOIN instruments USING (series_id) GROUP BY 1, 2, 3"""

HIT_RATES = f"""
WITH {OUTCOMES},
rates AS (
    SELECT *, CASE WHEN row_number() OVER w >= 20 THEN avg(hit::INT) OVER (w ROWS 19 PRECEDING) END AS hit_rate_20,
        avg(hit::INT) OVER w AS hit_rate_all, sum(hit::INT) OVER w AS hits
    FROM classes WINDOW w AS (PARTITION BY deployment, series_id ORDER BY bar_ts, prediction_id))
SELECT prediction_id, deployment, series_id, hit_rate_20, hit_rate_all,
    count(*) FILTER (NOT hit) OVER (PARTITION BY deployment, series_id, hits ORDER BY bar_ts, prediction_id)
        AS miss_streak
FROM rates"""

CALIBRATION_BINS = f"""
WITH {OUTCOMES}
SELECT deployment, least(floor(10 * probability_1), 9)::INT AS bin_no, count(*) AS n_predictions,
    avg(probability_1) AS mean_probability, avg(target) AS rise_rate, avg(pow(probability_1 - target, 2)) AS brier
FROM chances GROUP BY ALL"""

ROC_AUC = f"""
WITH {OUTCOMES},
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM chances WINDOW w AS (PARTITION BY deployment ORDER BY probability_1))
SELECT deployment, count(*) FILTER (target = 1) AS n_up, count(*) FILTER (target = 0) AS n_not_up,
    (sum(mid_rank * target) - n_up * (n_up + 1) / 2) / nullif(n_up * n_not_up, 0) AS auc
FROM ranked GROUP BY deployment"""

THRESHOLD_SWEEP = f"""
WITH {OUTCOMES},
calls AS (SELECT *, probability_1 > pct / 100 AS called FROM chances, range(101) thresholds(pct)),
confusion AS (
    SELECT deployment, pct::INT AS threshold_pct,
        count(*) FILTER (called AND target = 1) AS tp, count(*) FILTER (called AND target = 0) AS fp,
        count(*) FILTER (NOT called AND target = 1) AS fn, count(*) FILTER (NOT called AND target = 0) AS tn,
        avg((called::INT = target)::INT) AS accuracy
    FROM calls GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY tp + tn DESC, threshold_pct) = 1 AS best FROM confusion"""

SIGNAL_RETURNS = f"""
WITH {OUTCOMES},
last_words AS (
    SELECT * FROM logged QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY deployment, series_id, bar_ts)),
exits AS (SELECT series_id, bar_ts, arg_min(price, bar_id) AS next_price FROM bars WHERE price > 0 GROUP BY ALL),
factors AS (
    SELECT last_words.*, next_price / nullif(price, 0) AS factor
    FROM last_words ASOF JOIN exits ON last_words.series_id = exits.series_id AND last_words.bar_ts < exits.bar_ts
    WHERE price > 0 AND prediction IN (0, 1)),
wealth AS (
    SELECT *, product(CASE WHEN prediction = 1 THEN factor ELSE 1 END)
        OVER (PARTITION BY deployment, series_id ORDER BY bar_ts) AS wealth
    FROM factors),
peaks AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY deployment, series_id ORDER BY bar_ts)) AS peak FROM wealth)
SELECT deployment, series_id, count(*) AS n_predictions, count(*) FILTER (prediction = 1) AS n_trades,
    arg_max(wealth, bar_ts) AS final_wealth, product(factor) AS hold_wealth, min(wealth / peak) AS worst_ratio
FROM peaks GROUP BY ALL"""
