"""Reference DuckDB SQL for the repair stages and features, used by the tests to verify query results.

The SQL is written for clarity, with whole-key windows and one subquery per feature. Other packages build on its
fragments, each of which is a list of common table expressions (CTEs).
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?)?"

REPORTED_TIME = rf"""
CASE
    WHEN regexp_full_match(visit_datetime, '[0-9]+') THEN make_timestamp(TRY_CAST(visit_datetime AS BIGINT) // 1000)
    WHEN regexp_full_match(visit_datetime, ' *{_TIMESTAMP_PATTERN} *') AND NOT regexp_matches(visit_datetime, '^ *0000')
    THEN TRY_CAST(regexp_extract(visit_datetime, '[\d-]{{10}}([ T][\d:]+(\.\d{{1,6}})?)?') AS TIMESTAMP)
        - coalesce(TRY_CAST(nullif(regexp_extract(visit_datetime, '\+(\d\d:\d\d)', 1), '') AS INTERVAL), INTERVAL 0 DAY)
        + coalesce(TRY_CAST(nullif(regexp_extract(visit_datetime, '-(\d\d:\d\d)', 1), '') AS INTERVAL), INTERVAL 0 DAY)
END"""

SIGNUP_DAY = r"""
CASE WHEN NOT regexp_matches(signup_date, '^ *0000')
    THEN TRY_CAST(regexp_extract(signup_date, '^ *(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE)
END"""

VISIT_COLUMNS = "log_id, web_client_id, user_id, visit_ts, product_id, activity, os"


def accounts_cte(users: str = "user_accounts") -> str:
    """Build the ``accounts`` CTE."""
    return f"""
accounts AS (
    SELECT user_id, min({SIGNUP_DAY}) AS signup_day, min(segment) AS segment
    FROM {users} WHERE user_id IS NOT NULL GROUP BY user_id
)"""


def visits_cte(logs: str = "visitor_logs") -> str:
    """Build the ``visits`` CTE: log rows with parsed timestamps and lower-case labels."""
    return f"""
visits AS (
    SELECT * REPLACE (lower(product_id) AS product_id, lower(activity) AS activity, lower(os) AS os),
        {REPORTED_TIME} AS visit_ts
    FROM {logs}
)"""


def repair_ctes(
    start: str = "2018-05-07",
    end: str = "2018-05-28",
    tie_break: str = "log_id",
    match_null_keys: bool = True,
) -> str:
    """Build the ``timed``, ``kept``, ``lagged``, ``modes`` and ``repaired`` CTEs from ``visits``."""
    return f"""
by_pair AS (
    SELECT *, coalesce(visit_ts, CASE WHEN {match_null_keys} OR (web_client_id IS NOT NULL AND product_id IS NOT NULL)
        THEN min(visit_ts) OVER (PARTITION BY web_client_id, product_id) END) AS pair_ts
    FROM visits
),
by_user AS (
    SELECT *, coalesce(pair_ts, CASE WHEN {match_null_keys} OR user_id IS NOT NULL
        THEN min(pair_ts) OVER (PARTITION BY user_id) END) AS user_ts
    FROM by_pair
),
timed AS (
    SELECT * EXCLUDE (visit_ts, pair_ts, user_ts), user_ts AS visit_ts,
        CASE WHEN by_user.visit_ts IS NOT NULL THEN 'own' WHEN pair_ts IS NOT NULL THEN 'client_product'
            WHEN user_ts IS NOT NULL THEN 'user' ELSE 'none' END AS time_source
    FROM by_user
),
kept AS (
    SELECT *,
        CASE WHEN {match_null_keys} OR web_client_id IS NOT NULL THEN lag(activity) OVER w END AS activity_before,
        CASE WHEN {match_null_keys} OR web_client_id IS NOT NULL THEN lag(product_id) OVER w END AS product_before
    FROM timed WHERE visit_ts >= DATE '{start}' AND visit_ts < DATE '{end}'
    WINDOW w AS (PARTITION BY web_client_id ORDER BY visit_ts, {tie_break})
),
lagged AS (
    SELECT * EXCLUDE (activity, product_id), kept.activity AS own_activity, kept.product_id AS own_product,
        coalesce(kept.activity, activity_before) AS activity, coalesce(kept.product_id, product_before) AS product_id
    FROM kept
),
modes AS (
    SELECT * FROM (
        SELECT user_id, activity AS modal_activity, count(*) AS modal_activity_rows FROM lagged
        WHERE user_id IS NOT NULL AND activity IS NOT NULL GROUP BY user_id, activity
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, activity) = 1
    ) FULL JOIN (
        SELECT user_id, product_id AS modal_product, count(*) AS modal_product_rows FROM lagged
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) = 1
    ) USING (user_id)
),
repaired AS (
    SELECT lagged.* REPLACE (
        coalesce(activity, modal_activity) AS activity, coalesce(product_id, modal_product) AS product_id),
        CASE WHEN own_activity IS NOT NULL THEN 'own' WHEN activity_before IS NOT NULL THEN 'previous'
            WHEN modal_activity IS NOT NULL THEN 'user_mode' ELSE 'none' END AS activity_source,
        CASE WHEN own_product IS NOT NULL THEN 'own' WHEN product_before IS NOT NULL THEN 'previous'
            WHEN modal_product IS NOT NULL THEN 'user_mode' ELSE 'none' END AS product_source
    FROM lagged LEFT JOIN modes USING (user_id)
)"""


def features_cte(
    visits: str = "repaired", end: str = "2018-05-28", as_of: str = "2018-05-28"
) -> str:
    """Build the ``features`` CTE from ``accounts`` and a table of the period's visits."""
    return f"""
features AS (
    SELECT user_id,
        coalesce(days, 0) AS days_visited_7d,
        coalesce(products, 0) AS products_viewed_15d,
        CAST(DATE '{as_of}' - signup_day AS INTEGER) AS user_vintage_days,
        coalesce(most_viewed, 'Product101') AS most_viewed_product_15d,
        os AS most_active_os,
        coalesce(recently_viewed, 'Product101') AS recently_viewed_product,
        coalesce(pageloads, 0) AS pageloads_7d,
        coalesce(clicks, 0) AS clicks_7d
    FROM accounts
    LEFT JOIN (
        SELECT user_id, count(DISTINCT CAST(visit_ts AS DATE)) AS days, {ACTIVITY_COUNTS}
        FROM {visits} WHERE visit_ts >= DATE '{end}' - 7 GROUP BY user_id
    ) USING (user_id)
    LEFT JOIN (
        SELECT user_id, count(DISTINCT product_id) AS products
        FROM {visits} WHERE visit_ts >= DATE '{end}' - 15 GROUP BY user_id
    ) USING (user_id)
    LEFT JOIN (
        SELECT user_id, product_id AS most_viewed FROM {visits}
        WHERE visit_ts >= DATE '{end}' - 15 AND activity = 'pageload' AND product_id IS NOT NULL
        GROUP BY user_id, product_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max(visit_ts) DESC, product_id) = 1
    ) USING (user_id)
    LEFT JOIN (
        SELECT user_id, os FROM {visits} GROUP BY user_id, os
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, os NULLS LAST) = 1
    ) USING (user_id)
    LEFT JOIN (
        SELECT user_id, product_id AS recently_viewed FROM {visits}
        WHERE activity = 'pageload' AND product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visit_ts DESC, product_id) = 1
    ) USING (user_id)
)"""


ACTIVITY_COUNTS = "count(*) FILTER (activity = 'pageload') AS pageloads, count(*) FILTER (activity = 'click') AS clicks"
ACCOUNTS = accounts_cte()
VISITS = visits_cte()
REPAIRED = f"{VISITS}, {repair_ctes()}"
FEATURES = f"{ACCOUNTS}, {REPAIRED}, {features_cte()}"
REPORTED_FEATURES = f"""{ACCOUNTS}, {VISITS},
reported AS (SELECT * FROM visits WHERE visit_ts >= DATE '2018-05-07' AND visit_ts < DATE '2018-05-28'),
{features_cte("reported")}"""
NEXT_WEEK_FEATURES = f"{ACCOUNTS}, {VISITS}, {repair_ctes('2018-05-14', '2018-06-04')}, {features_cte(end='2018-06-04')}"

USER_FEATURES = f"WITH {FEATURES} SELECT * FROM features ORDER BY user_id"

VISITS_NORMALIZED = f"""
WITH {VISITS}
SELECT {VISIT_COLUMNS},
    CASE WHEN visit_datetime IS NULL THEN 'missing' WHEN visit_ts IS NULL THEN 'unreadable'
        WHEN contains(visit_datetime, '-') THEN 'text' ELSE 'epoch' END AS time_format
FROM visits"""

VISITS_LOWERED = f"WITH {VISITS} SELECT log_id, product_id, activity, os FROM visits"

VISIT_TIME_IMPUTED = f"""
WITH {REPAIRED}
SELECT log_id, visit_ts, time_source, log_id IN (SELECT log_id FROM kept) AS in_range FROM timed"""

_TIMED = f"WITH {REPAIRED} SELECT log_id, web_client_id, product_id, user_id, visit_ts FROM timed"
FILL_TS_CLIENT_PRODUCT = f"{_TIMED} WHERE time_source = 'client_product'"
FILL_TS_USER = f"{_TIMED} WHERE time_source = 'user'"

VISITS_IN_RANGE = f"WITH {REPAIRED} SELECT {VISIT_COLUMNS} FROM kept"

FILL_FROM_PREVIOUS_VISIT = f"""
WITH {REPAIRED}
SELECT log_id, web_client_id, visit_ts, activity, product_id,
    activity IS DISTINCT FROM own_activity AS activity_filled, product_id IS DISTINCT FROM own_product AS product_filled
FROM lagged"""

_FILLED = f"WITH {REPAIRED} SELECT log_id, web_client_id, user_id, visit_ts"
FILL_ACTIVITY_LAG = (
    f"{_FILLED}, activity FROM lagged WHERE activity IS DISTINCT FROM own_activity"
)
FILL_PRODUCT_LAG = (
    f"{_FILLED}, product_id FROM lagged WHERE product_id IS DISTINCT FROM own_product"
)
FILL_ACTIVITY_MODE = f"""
{_FILLED}, activity FROM repaired WHERE activity IS DISTINCT FROM coalesce(own_activity, activity_before)"""
FILL_PRODUCT_MODE = f"""
{_FILLED}, product_id FROM repaired WHERE product_id IS DISTINCT FROM coalesce(own_product, product_before)"""

USER_MODAL_VALUES = f"""
WITH {REPAIRED}
SELECT user_id, count(*) AS visits,
    min(modal_activity) AS modal_activity, coalesce(min(modal_activity_rows), 0) AS modal_activity_rows,
    count(*) - count(activity) AS missing_activity_rows,
    min(modal_product) AS modal_product, coalesce(min(modal_product_rows), 0) AS modal_product_rows,
    count(*) - count(product_id) AS missing_product_rows
FROM lagged LEFT JOIN modes USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""

REPAIRED_VISITS_KNOWN_KEYS = f"WITH {VISITS}, {repair_ctes(match_null_keys=False)} SELECT {VISIT_COLUMNS} FROM repaired"

FILL_LAST_KNOWN = f"""
WITH {REPAIRED}
SELECT log_id, web_client_id, visit_ts,
    last_value(kept.activity IGNORE NULLS) OVER so_far AS activity,
    last_value(CASE WHEN kept.activity IS NOT NULL THEN log_id END IGNORE NULLS) OVER so_far AS activity_from,
    last_value(kept.product_id IGNORE NULLS) OVER so_far AS product_id,
    last_value(CASE WHEN kept.product_id IS NOT NULL THEN log_id END IGNORE NULLS) OVER so_far AS product_from
FROM kept
WINDOW so_far AS (
    PARTITION BY web_client_id, CASE WHEN web_client_id IS NULL THEN log_id END ORDER BY visit_ts, log_id)"""

FEATURE_DAYS_VISITED_7D = (
    f"WITH {FEATURES} SELECT user_id, days_visited_7d FROM features"
)
FEATURE_PRODUCTS_VIEWED_15D = (
    f"WITH {FEATURES} SELECT user_id, products_viewed_15d FROM features"
)
FEATURE_USER_VINTAGE = (
    f"WITH {FEATURES} SELECT user_id, user_vintage_days FROM features"
)
FEATURE_MOST_VIEWED_PRODUCT_15D = (
    f"WITH {FEATURES} SELECT user_id, most_viewed_product_15d FROM features"
)
FEATURE_MOST_ACTIVE_OS = f"WITH {FEATURES} SELECT user_id, most_active_os FROM features"
FEATURE_RECENTLY_VIEWED_PRODUCT = (
    f"WITH {FEATURES} SELECT user_id, recently_viewed_product FROM features"
)
FEATURE_PAGELOADS_7D = f"WITH {FEATURES} SELECT user_id, pageloads_7d FROM features"
FEATURE_CLICKS_7D = f"WITH {FEATURES} SELECT user_id, clicks_7d FROM features"
