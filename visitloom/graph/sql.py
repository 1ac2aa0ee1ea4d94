"""Identity clusters and their features in plain DuckDB SQL, which the tests compare the queries with."""

from visitloom.operators.sql import REPAIRED, accounts_cte, features_cte

IDENTITY_CLUSTERS = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT user_id, web_client_id FROM visitor_logs WHERE user_id IS NOT NULL AND web_client_id IS NOT NULL
),
edges AS (
    SELECT 'user' AS member_kind, user_id AS member_id, 'client' AS next_kind, web_client_id AS next_id FROM links
    UNION ALL SELECT 'client', web_client_id, 'user', user_id FROM links
),
reached (member_kind, member_id, from_user) AS (
    SELECT 'user', user_id, user_id FROM links
    UNION
    SELECT next_kind, next_id, from_user FROM reached JOIN edges USING (member_kind, member_id)
    WHERE next_kind = 'client' OR next_id > from_user
)
SELECT *, count(*) FILTER (member_kind = 'user') OVER (PARTITION BY cluster_id) AS cluster_users,
    count(*) FILTER (member_kind = 'client') OVER (PARTITION BY cluster_id) AS cluster_clients
FROM (SELECT member_kind, member_id, min(from_user) AS cluster_id FROM reached GROUP BY ALL)"""

_CLUSTER_SIGNUPS = """(
SELECT cluster_id AS user_id, signup_date, segment
FROM members LEFT JOIN user_accounts ON member_id = user_accounts.user_id WHERE member_kind = 'user')"""

HOUSEHOLD_FEATURES = f"""
WITH members AS MATERIALIZED ({IDENTITY_CLUSTERS}), {accounts_cte(_CLUSTER_SIGNUPS)}, {REPAIRED},
credited AS (
    SELECT repaired.* REPLACE (cluster_id AS user_id) FROM repaired
    JOIN members ON member_kind = 'user' AND member_id = repaired.user_id
    UNION ALL
    SELECT repaired.* REPLACE (cluster_id AS user_id) FROM repaired
    JOIN members ON member_kind = 'client' AND member_id = web_client_id WHERE repaired.user_id IS NULL
),
{features_cte("credited")}
SELECT user_id AS cluster_id, * EXCLUDE (user_id) FROM features"""
