"""The input checks and repair reports in plain DuckDB SQL, which the tests compare the queries with."""

from visitloom.analytics.sql import AUTOMATED_CLIENTS
from visitloom.operators.sql import (
    ACCOUNTS,
    FEATURES,
    NEXT_WEEK_FEATURES,
    REPORTED_TIME,
    REPAIRED,
    REPORTED_FEATURES,
    SIGNUP_DAY,
    VISIT_COLUMNS,
    VISITS,
    features_cte,
    repair_ctes,
)
from visitloom.schemas import COUNT_FEATURES, FEATURE_NAMES, USER_FIELDS, VISIT_FIELDS
from visitloom.sources.sql import USER_LINES, VISIT_LINES

CSV_FILE_AUDIT = f"""
SELECT feed, file_name, len(missing) = 0 AS accepted, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    count(*) FILTER (line_no <> 1 AND len(fields) > 0 AND len(fields) = len(names)) AS regular_lines,
    count(*) FILTER (line_no <> 1 AND len(fields) > 0 AND len(fields) < len(names)) AS short_lines,
    count(*) FILTER (line_no <> 1 AND len(fields) > len(names)) AS long_lines,
    count(*) FILTER (line_no <> 1 AND len(fields) = 0) AS blank_lines
FROM (SELECT 'visits' AS feed, * FROM ({VISIT_LINES}) UNION ALL SELECT 'users', * FROM ({USER_LINES}))
GROUP BY feed, file_name, missing"""

LOG_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
    count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
    count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_rows,
    count(DISTINCT {name}) AS distinct_values, count(DISTINCT lower({name})) AS distinct_lowered,
    CAST(max(length({name})) AS INTEGER) AS max_length,
    first({name} ORDER BY copies DESC, {name}) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies FROM {table})"""
    for table, names in {
        "visitor_logs": VISIT_FIELDS,
        "user_accounts": USER_FIELDS,
    }.items()
    for name in names
)

ARRIVAL_LATENESS = f"""
WITH {VISITS},
days AS (
    SELECT CAST(received_at AS DATE) AS received_day, count(*) AS row_count, count(*) - count(visit_ts) AS untimed_rows,
        count(*) FILTER (visit_ts > received_at) AS early_rows,
        count(*) FILTER (visit_ts < received_at - INTERVAL 24 HOUR) AS late_rows,
        list_sort(list(epoch_us(received_at) - epoch_us(visit_ts)) FILTER (visit_ts <= received_at)) AS delays
    FROM visits GROUP BY received_day
)
SELECT * EXCLUDE (delays), delays[CAST(ceil(50 * len(delays) / 100) AS BIGINT)] AS p50_delay_us,
    delays[CAST(ceil(99 * len(delays) / 100) AS BIGINT)] AS p99_delay_us, delays[-1] AS max_delay_us
FROM days"""

LOG_QUARANTINE = f"""
WITH {ACCOUNTS}
SELECT log_id, logs.user_id, visit_datetime, activity, concat_ws(',',
    CASE WHEN visit_datetime IS NOT NULL AND visit_ts IS NULL THEN 'unreadable_time' END,
    CASE WHEN visit_ts > received_at THEN 'future_time' END,
    CASE WHEN visit_ts < received_at - INTERVAL 21 DAY THEN 'stale_time' END,
    CASE WHEN lower(activity) NOT IN ('click', 'pageload') THEN 'unknown_activity' END,
    CASE WHEN logs.user_id IS NOT NULL AND accounts.user_id IS NULL THEN 'unknown_user' END,
    CASE WHEN visit_ts < signup_day THEN 'before_signup' END) AS reasons
FROM (SELECT *, {REPORTED_TIME} AS visit_ts FROM visitor_logs) AS logs
LEFT JOIN accounts ON logs.user_id = accounts.user_id
WHERE reasons <> ''"""

ACCOUNT_VALIDATION = f"""
SELECT user_id, count(*) AS source_rows, min(day) AS signup_day, min(segment) AS segment,
    count(DISTINCT day) > 1 OR count(DISTINCT segment) > 1 AS conflicting,
    CASE WHEN count(signup_date) = 0 THEN 'missing' WHEN count(day) = 0 THEN 'unreadable'
        WHEN min(day) > DATE '2018-05-28' THEN 'future' ELSE 'ok' END AS signup_status
FROM (SELECT *, {SIGNUP_DAY} AS day FROM user_accounts WHERE user_id IS NOT NULL) GROUP BY user_id"""

VISITS_DEDUPLICATED = f"""
WITH {VISITS}
SELECT {VISIT_COLUMNS}, CAST(1 AS BIGINT) AS copies FROM visits WHERE visit_ts IS NULL OR web_client_id IS NULL
UNION ALL
SELECT first(log_id ORDER BY received_at, log_id), web_client_id, user_id, visit_ts, product_id, activity, os, count(*)
FROM visits WHERE visit_ts IS NOT NULL AND web_client_id IS NOT NULL GROUP BY ALL"""

USER_FEATURES_CLEANED = f"""
WITH hits_once AS ({VISITS_DEDUPLICATED}), rhythms AS ({AUTOMATED_CLIENTS}), {ACCOUNTS},
visits AS (SELECT * FROM hits_once ANTI JOIN (SELECT * FROM rhythms WHERE automated) USING (web_client_id)),
{repair_ctes()}, {features_cte()}
SELECT * FROM features"""

REPAIR_AUDIT = f"""
WITH {REPAIRED},
origins AS (
    SELECT received_at, 'visit_ts' AS field, time_source AS source FROM timed
    UNION ALL SELECT received_at, 'activity', activity_source FROM repaired
    UNION ALL SELECT received_at, 'product_id', product_source FROM repaired
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY received_day, field) AS share
FROM (SELECT CAST(received_at AS DATE) AS received_day, field, source, count(*) AS row_count FROM origins GROUP BY ALL)
"""

IMPUTATION_BACKTEST = f"""
WITH {REPAIRED},
trials AS (
    SELECT 'activity' AS field, user_id, activity AS value, activity_before AS guess FROM kept
    UNION ALL SELECT 'product_id', user_id, product_id, product_before FROM kept
),
counts AS (SELECT field, user_id, value, count(*) AS copies FROM trials WHERE value IS NOT NULL GROUP BY ALL),
others AS (
    SELECT field, user_id, hidden.value, other.value AS guess,
        other.copies - CAST(other.value = hidden.value AS INTEGER) AS copies
    FROM counts AS hidden JOIN counts AS other USING (field, user_id)
),
mode_guesses AS (
    SELECT field, user_id, value, arg_min(guess, (-copies, guess)) AS guess FROM others WHERE copies > 0 GROUP BY ALL
),
guesses AS (
    SELECT field, 'previous' AS fill_rule, value, guess FROM trials WHERE value IS NOT NULL
    UNION ALL
    SELECT field, 'user_mode', value, mode_guesses.guess
    FROM trials LEFT JOIN mode_guesses USING (field, user_id, value) WHERE value IS NOT NULL
)
SELECT field, fill_rule, count(value) AS trials, count(guess) AS guessed, count(*) FILTER (guess = value) AS correct,
    correct / nullif(guessed, 0) AS accuracy
FROM (
    VALUES ('activity', 'previous'), ('activity', 'user_mode'), ('product_id', 'previous'), ('product_id', 'user_mode')
) AS expected (field, fill_rule) LEFT JOIN guesses USING (field, fill_rule)
GROUP BY field, fill_rule"""

_FEATURE_DIFFERENCES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count(*) AS users,
    count(*) FILTER (filled.{name} IS DISTINCT FROM unfilled.{name}) AS changed_users
FROM filled JOIN unfilled USING (user_id)"""
    for name in FEATURE_NAMES
    if name != "user_vintage_days"
)
REPAIR_IMPACT_ON_FEATURES = f"""
WITH filled AS (WITH {FEATURES} FROM features), unfilled AS (WITH {REPORTED_FEATURES} FROM features)
SELECT *, changed_users / nullif(users, 0) AS changed_share FROM ({_FEATURE_DIFFERENCES})"""

_DRIFT_METRICS = " UNION ALL ".join(f"""
SELECT '{name}' AS feature, (SELECT avg({name}) FROM earlier) AS mean_before,
    (SELECT avg({name}) FROM later) AS mean_after, sum((a - b) * ln(a / b)) AS stability_index
FROM (
    SELECT ((SELECT count(*) FROM later WHERE {name} BETWEEN low AND high) + 1) / (SELECT count(*) + 6 FROM later) AS a,
        ((SELECT count(*) FROM earlier WHERE {name} BETWEEN low AND high) + 1) / (SELECT count(*) + 6 FROM earlier) AS b
    FROM (VALUES (0, 0), (1, 1), (2, 3), (4, 7), (8, 15), (16, 9223372036854775807)) AS bins (low, high)
)""" for name in COUNT_FEATURES)
FEATURE_DRIFT = f"""
WITH earlier AS (WITH {FEATURES} FROM features), later AS (WITH {NEXT_WEEK_FEATURES} FROM features) {_DRIFT_METRICS}"""
