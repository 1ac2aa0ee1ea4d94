"""The results of the batch jobs in plain DuckDB SQL, which the tests compare the queries with."""

from visitloom.operators.sql import (
    ACCOUNTS,
    FEATURES,
    NEXT_WEEK_FEATURES,
    REPAIRED,
    SIGNUP_DAY,
    VISIT_COLUMNS,
    VISITS,
    accounts_cte,
    features_cte,
    repair_ctes,
    visits_cte,
)
from visitloom.sources.sql import READ_USER_FILES, READ_VISIT_FILES

_IS_VALID = "user_id IS NOT NULL AND updated_at IS NOT NULL AND update_kind IN ('upsert', 'close')"


def _latest_updates_cte(condition: str = "true") -> str:
    return f"""
last_updates AS (
    SELECT * FROM account_updates WHERE {_IS_VALID} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
)"""


def _updated_accounts_sql(condition: str = "true") -> str:
    return f"""
WITH {ACCOUNTS}, {_latest_updates_cte(condition)}
SELECT user_id, {SIGNUP_DAY} AS signup_day, segment, updated_at FROM last_updates WHERE update_kind = 'upsert'
UNION ALL
SELECT user_id, signup_day, segment, NULL FROM accounts ANTI JOIN last_updates USING (user_id)"""


def _changes_sql(before: str, after: str, key: str) -> str:
    return f"""
WITH earlier AS ({before}), later AS ({after})
SELECT *,
    CASE WHEN {key} NOT IN (SELECT {key} FROM earlier) THEN 'insert'
        WHEN {key} IN (SELECT {key} FROM (FROM later EXCEPT FROM earlier)) THEN 'update' ELSE 'same' END AS change
FROM later
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING ({key})"""


def _point_in_time_features_sql(start: str, end: str) -> str:
    arrived = f"(SELECT * FROM visitor_logs WHERE received_at < DATE '{end}')"
    return f"""(
WITH {ACCOUNTS}, {visits_cte(arrived)}, {repair_ctes(start, end)}, {features_cte(end=end, as_of=end)}
SELECT DATE '{end}' AS end_date, * FROM features)"""


REPAIRED_VISITS = (
    f"WITH {REPAIRED} SELECT {VISIT_COLUMNS}, browser, city, country FROM repaired"
)

SNAPSHOT_ROUNDTRIP = f"""
WITH {REPAIRED} SELECT {VISIT_COLUMNS}, time_source, activity_source, product_source FROM repaired"""

USER_FEATURES_NEW_RANGE = f"WITH {NEXT_WEEK_FEATURES} SELECT * FROM features"

USER_FEATURES_FROM_FILES = f"""
WITH {accounts_cte(f"({READ_USER_FILES})")}, {visits_cte(f"({READ_VISIT_FILES})")},
{repair_ctes(tie_break="activity NULLS LAST, product_id NULLS LAST, os NULLS LAST, user_id NULLS LAST")},
{features_cte()}
SELECT * FROM features"""

MERGE_RESENT_LOGS = """
SELECT * FROM (FROM visitor_logs UNION ALL BY NAME FROM log_resends)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY resend_id DESC NULLS LAST) = 1"""

ERASE_CLOSED_ACCOUNTS = f"""
WITH {_latest_updates_cte()},
marked AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM last_updates WHERE update_kind = 'close'), false) AS closed
    FROM visitor_logs
),
judged AS (
    SELECT *, user_id IS NULL AND web_client_id IS NOT NULL
        AND coalesce(bool_and(closed) FILTER (user_id IS NOT NULL) OVER (PARTITION BY web_client_id), false) AS orphan
    FROM marked
)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS rows_before, count(*) FILTER (closed) AS erased_user_rows,
    count(*) FILTER (orphan) AS erased_anonymous_rows, count(*) FILTER (NOT closed AND NOT orphan) AS rows_after
FROM judged GROUP BY received_day"""

UPSERT_ACCOUNTS = _updated_accounts_sql()

SEGMENT_HISTORY = f"""
WITH {ACCOUNTS},
steps AS (
    SELECT user_id, CAST(NULL AS TIMESTAMP) AS valid_from, true AS is_open, segment FROM accounts
    UNION ALL (
        SELECT user_id, updated_at, update_kind = 'upsert', CASE WHEN update_kind = 'upsert' THEN segment END
        FROM account_updates WHERE {_IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1
    )
),
turns AS (
    SELECT * FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_open IS DISTINCT FROM lag(is_open) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS period_no,
    segment, valid_from, valid_to
FROM periods WHERE is_open"""

_VISITS_BEFORE_MERGE = f"WITH {REPAIRED} SELECT {VISIT_COLUMNS} FROM repaired"
_VISITS_AFTER_MERGE = f"WITH {visits_cte(f'({MERGE_RESENT_LOGS})')}, {repair_ctes()} SELECT {VISIT_COLUMNS} FROM repaired"
SNAPSHOT_LATE_REFRESH = f"SELECT * FROM ({_changes_sql(_VISITS_BEFORE_MERGE, _VISITS_AFTER_MERGE, 'log_id')}) WHERE change <> 'same'"

_NEXT_DAY_FEATURES = f"""
WITH updated AS ({_updated_accounts_sql("updated_at < DATE '2018-05-29'")}), accounts AS (FROM updated),
{VISITS}, {repair_ctes("2018-05-08", "2018-05-29")}, {features_cte(end="2018-05-29")}
SELECT * FROM features"""
FEATURE_TABLE_DAILY_REFRESH = _changes_sql(
    f"WITH {FEATURES} SELECT * FROM features", _NEXT_DAY_FEATURES, "user_id"
)

FEATURE_BACKFILL = f"""
{_point_in_time_features_sql("2018-04-30", "2018-05-21")}
UNION ALL {_point_in_time_features_sql("2018-05-07", "2018-05-28")}
UNION ALL {_point_in_time_features_sql("2018-05-14", "2018-06-04")}"""
