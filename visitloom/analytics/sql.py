"""The exact reports and audiences in plain DuckDB SQL, which the tests compare the queries with."""

from visitloom.operators.sql import (
    ACCOUNTS,
    ACTIVITY_COUNTS,
    FEATURES,
    REPAIRED,
    VISITS,
)
from visitloom.plans.sql import SEGMENT_HISTORY

HITS = f"{VISITS}, hits AS (SELECT * FROM visits WHERE web_client_id IS NOT NULL AND visit_ts IS NOT NULL)"
USER_PRODUCTS = f"{REPAIRED}, viewed AS (SELECT * FROM repaired WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"
_BASKETS = f"{USER_PRODUCTS}, items AS (SELECT DISTINCT user_id, product_id FROM viewed WHERE activity = 'pageload')"
_CLIENT_WINDOW = "PARTITION BY web_client_id ORDER BY visit_ts, log_id"

USERS_VISITS = f"""
WITH {ACCOUNTS}, {REPAIRED}
SELECT user_id, signup_day, segment, log_id, web_client_id, visit_ts, product_id, activity, os
FROM accounts LEFT JOIN repaired USING (user_id)"""

USER_PRODUCT_VIEWS = f"""
WITH {USER_PRODUCTS}
SELECT *,
    CASE WHEN pageloads_15d > 0 THEN CAST(row_number() OVER (
        PARTITION BY user_id ORDER BY pageloads_15d DESC, last_pageload_ts DESC, product_id) AS INTEGER)
    END AS view_rank,
    CASE WHEN last_pageload_ts IS NOT NULL THEN CAST(row_number() OVER (
        PARTITION BY user_id ORDER BY last_pageload_ts DESC NULLS LAST, product_id) AS INTEGER)
    END AS recency_rank
FROM (
    SELECT user_id, product_id, count(*) FILTER (visit_ts >= DATE '2018-05-13') AS visits_15d,
        count(*) FILTER (visit_ts >= DATE '2018-05-13' AND activity = 'pageload') AS pageloads_15d,
        max(visit_ts) FILTER (activity = 'pageload') AS last_pageload_ts
    FROM viewed GROUP BY user_id, product_id
)"""

USER_PRODUCT_15D = f"""
WITH {USER_PRODUCTS}
SELECT user_id, product_id, count(*) AS pageloads_15d, max(visit_ts) AS last_pageload_ts
FROM viewed WHERE activity = 'pageload' AND visit_ts >= DATE '2018-05-13' GROUP BY user_id, product_id"""

USER_PRODUCT_RECENCY = f"""
WITH {USER_PRODUCTS}
SELECT user_id, product_id, max(visit_ts) AS last_pageload_ts
FROM viewed WHERE activity = 'pageload' GROUP BY user_id, product_id"""

USER_OS_COUNTS = f"""
WITH {REPAIRED}
SELECT user_id, os, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, os NULLS LAST) AS INTEGER) AS os_rank
FROM repaired WHERE user_id IS NOT NULL GROUP BY user_id, os"""

ROLLING_USER_FEATURES = f"""
WITH {REPAIRED}, days AS (SELECT DATE '2018-05-21' + CAST(range AS INTEGER) AS as_of_day FROM range(7))
SELECT user_id, as_of_day,
    count(DISTINCT CAST(visit_ts AS DATE)) FILTER (visit_ts >= as_of_day - 6) AS days_visited_7d,
    count(DISTINCT product_id) AS products_viewed_15d,
    count(*) FILTER (visit_ts >= as_of_day - 6 AND activity = 'pageload') AS pageloads_7d,
    count(*) FILTER (visit_ts >= as_of_day - 6 AND activity = 'click') AS clicks_7d
FROM repaired JOIN days ON CAST(visit_ts AS DATE) BETWEEN as_of_day - 14 AND as_of_day
WHERE user_id IS NOT NULL GROUP BY user_id, as_of_day"""

ENGAGEMENT_TIERS = f"""
WITH {ACCOUNTS}, {REPAIRED}
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_visit_ts) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER () AS INTEGER) AS breadth_score
FROM (
    SELECT user_id, max(visit_ts) AS last_visit_ts, count(*) AS visits, count(DISTINCT product_id) AS products
    FROM repaired JOIN accounts USING (user_id) GROUP BY user_id
)"""

DECAYED_PRODUCT_AFFINITY = f"""
WITH {USER_PRODUCTS}
SELECT *, affinity / sum(affinity) OVER (PARTITION BY user_id) AS share
FROM (
    SELECT user_id, product_id,
        sum(pow(0.5, (epoch_us(TIMESTAMP '2018-05-28') - epoch_us(visit_ts)) / 86400e6 / 7)) AS affinity
    FROM viewed GROUP BY user_id, product_id
)"""

FEATURES_POINT_IN_TIME = f"""
WITH {VISITS}
SELECT contact_id, contacts.user_id,
    count(DISTINCT CAST(visit_ts AS DATE)) FILTER (visit_ts >= sent_at - INTERVAL 7 DAY) AS days_visited_7d,
    count(DISTINCT product_id) FILTER (visit_ts >= sent_at - INTERVAL 15 DAY) AS products_viewed_15d,
    count(*) FILTER (visit_ts >= sent_at - INTERVAL 7 DAY AND activity = 'pageload') AS pageloads_7d,
    count(*) FILTER (visit_ts >= sent_at - INTERVAL 7 DAY AND activity = 'click') AS clicks_7d,
    coalesce(
        first(product_id ORDER BY visit_ts DESC, product_id) FILTER (activity = 'pageload' AND product_id IS NOT NULL),
        'Product101') AS recently_viewed_product
FROM campaign_contacts AS contacts LEFT JOIN visits ON contacts.user_id = visits.user_id
    AND visit_ts < sent_at AND received_at < sent_at AND visit_ts >= sent_at - INTERVAL 21 DAY
GROUP BY contact_id, contacts.user_id"""

SEGMENT_FEATURE_SUMMARY = f"""
WITH {FEATURES}
SELECT segment, most_active_os, count(*) AS users, count(*) FILTER (days_visited_7d > 0) AS active_users_7d,
    CAST(sum(pageloads_7d) AS BIGINT) AS pageloads_7d, CAST(sum(clicks_7d) AS BIGINT) AS clicks_7d,
    sum(clicks_7d) / nullif(sum(pageloads_7d), 0) AS clicks_per_pageload,
    median(products_viewed_15d) AS median_products_15d, median(user_vintage_days) AS median_vintage_days
FROM features JOIN accounts USING (user_id) GROUP BY segment, most_active_os"""

TOP_PRODUCTS_BY_SEGMENT = f"""
WITH {ACCOUNTS}, {USER_PRODUCTS}
SELECT segment,
    CAST(row_number() OVER (PARTITION BY segment ORDER BY viewers DESC, pageloads DESC, product_id) AS INTEGER)
        AS product_rank,
    product_id, viewers, pageloads
FROM (
    SELECT segment, product_id, count(DISTINCT user_id) AS viewers, count(*) AS pageloads
    FROM viewed JOIN accounts USING (user_id)
    WHERE activity = 'pageload' AND visit_ts >= DATE '2018-05-13' GROUP BY segment, product_id
) QUALIFY product_rank <= 10"""

SIGNUP_COHORT_ACTIVITY = f"""
WITH {ACCOUNTS}, {REPAIRED},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', visit_ts) AS DATE) AS week_start FROM repaired),
weeks AS (SELECT *, unnest([DATE '2018-05-07', DATE '2018-05-14', DATE '2018-05-21']) AS week_start FROM accounts)
SELECT CAST(date_trunc('month', signup_day) AS DATE) AS cohort_month, weeks.week_start, count(*) AS cohort_users,
    count(this.user_id) AS active_users, count(this.user_id) / count(*) AS active_share,
    CASE WHEN weeks.week_start > DATE '2018-05-07' THEN count(prior.user_id) END AS retained_users
FROM weeks
LEFT JOIN active AS this ON this.user_id = weeks.user_id AND this.week_start = weeks.week_start
LEFT JOIN active AS prior ON prior.user_id = this.user_id AND prior.week_start = this.week_start - 7
GROUP BY cohort_month, weeks.week_start"""

SEGMENT_TRAFFIC_AS_OF = f"""
WITH periods AS ({SEGMENT_HISTORY}), {REPAIRED}
SELECT CAST(visit_ts AS DATE) AS visit_day, segment, count(*) AS visits, {ACTIVITY_COUNTS},
    count(DISTINCT user_id) AS users
FROM repaired JOIN periods USING (user_id)
WHERE coalesce(valid_from <= visit_ts, true) AND coalesce(visit_ts < valid_to, true)
GROUP BY visit_day, segment"""

RETARGETING_AUDIENCE = f"""
WITH {ACCOUNTS}, {USER_PRODUCTS},
loads AS (
    SELECT user_id, product_id, segment, count(*) AS pageloads_7d,
        min(visit_ts) AS first_pageload_ts, max(visit_ts) AS last_pageload_ts
    FROM viewed JOIN accounts USING (user_id)
    WHERE activity = 'pageload' AND visit_ts >= DATE '2018-05-21' GROUP BY ALL
)
SELECT * FROM loads WHERE pageloads_7d >= 2 AND NOT EXISTS (
    FROM viewed WHERE viewed.user_id = loads.user_id AND viewed.product_id = loads.product_id
        AND activity = 'click' AND visit_ts >= first_pageload_ts)"""

RESPONSE_BY_FEATURE = f"""
WITH {FEATURES},
used AS (
    SELECT responded, days_visited_7d, products_viewed_15d, pageloads_7d, clicks_7d
    FROM campaign_contacts JOIN features USING (user_id) WHERE sent_at >= DATE '2018-05-28' AND responded IN (0, 1)
)
SELECT feature, list_max(list_filter([0, 1, 2, 4, 8, 16], lambda edge: edge <= amount)) AS bin_from,
    count(*) AS contacts, count(*) FILTER (responded = 1) AS responses, avg(responded) AS response_rate,
    avg(responded) / nullif((SELECT avg(responded) FROM used), 0) AS lift
FROM used UNPIVOT (amount FOR feature IN (days_visited_7d, products_viewed_15d, pageloads_7d, clicks_7d))
GROUP BY feature, bin_from"""

CLIENT_SESSIONS = f"""
WITH {HITS},
opened AS (
    SELECT *, coalesce(visit_ts > lag(visit_ts) OVER ({_CLIENT_WINDOW}) + INTERVAL 30 MINUTE, true) AS opens FROM hits
)
SELECT web_client_id, session_no, min(visit_ts) AS start_ts, max(visit_ts) AS end_ts, count(*) AS hits,
    {ACTIVITY_COUNTS}, count(DISTINCT product_id) AS products,
    first(product_id ORDER BY visit_ts, log_id) FILTER (product_id IS NOT NULL) AS entry_product,
    last(product_id ORDER BY visit_ts, log_id) FILTER (product_id IS NOT NULL) AS exit_product,
    first(user_id ORDER BY visit_ts, log_id) FILTER (user_id IS NOT NULL) AS user_id
FROM (SELECT *, CAST(count(*) FILTER (opens) OVER ({_CLIENT_WINDOW}) AS INTEGER) AS session_no FROM opened)
GROUP BY web_client_id, session_no"""

CLICK_ATTRIBUTION = f"""
WITH {VISITS},
clicks AS (SELECT * FROM visits WHERE activity = 'click' AND visit_ts IS NOT NULL),
loads AS (SELECT * FROM visits WHERE activity = 'pageload')
SELECT clicks.log_id, clicks.web_client_id, clicks.product_id, clicks.visit_ts AS click_ts,
    loads.log_id AS pageload_log_id, epoch_us(clicks.visit_ts) - epoch_us(loads.visit_ts) AS delay_us
FROM clicks LEFT JOIN loads ON clicks.web_client_id = loads.web_client_id AND clicks.product_id = loads.product_id
    AND loads.visit_ts BETWEEN clicks.visit_ts - INTERVAL 30 MINUTE AND clicks.visit_ts
QUALIFY row_number() OVER (PARTITION BY clicks.log_id ORDER BY loads.visit_ts DESC, loads.log_id DESC) = 1"""

ANONYMOUS_VISIT_STITCHING = f"""
WITH {HITS},
neighbours AS (
    SELECT *, lag(user_id IGNORE NULLS) OVER ({_CLIENT_WINDOW}) AS earlier,
        lead(user_id IGNORE NULLS) OVER ({_CLIENT_WINDOW}) AS later,
        count(DISTINCT user_id) OVER (PARTITION BY web_client_id) AS client_users
    FROM hits
)
SELECT log_id, web_client_id, visit_ts, coalesce(earlier, later) AS stitched_user_id,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS direction,
    client_users
FROM neighbours WHERE user_id IS NULL"""

PRODUCT_TRANSITIONS = f"""
WITH {HITS},
steps AS (
    SELECT web_client_id, lag(product_id) OVER ({_CLIENT_WINDOW}) AS from_product, product_id AS to_product,
        visit_ts <= lag(visit_ts) OVER ({_CLIENT_WINDOW}) + INTERVAL 30 MINUTE AS in_time
    FROM hits WHERE activity = 'pageload' AND product_id IS NOT NULL
)
SELECT from_product, to_product, count(*) AS moves, count(DISTINCT web_client_id) AS web_clients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM steps WHERE in_time AND from_product <> to_product GROUP BY from_product, to_product"""

AUTOMATED_CLIENTS = f"""
WITH {HITS},
loads AS (
    SELECT *,
        count(*) OVER (PARTITION BY web_client_id ORDER BY epoch_us(visit_ts)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS minute_hits,
        count(DISTINCT hour(visit_ts)) OVER (PARTITION BY web_client_id, CAST(visit_ts AS DATE)) AS day_hours
    FROM hits
)
SELECT web_client_id, count(*) AS hits, count(DISTINCT user_id) AS users,
    count(DISTINCT CAST(visit_ts AS DATE)) AS active_days, max(minute_hits) AS peak_minute_hits,
    CAST(max(day_hours) AS INTEGER) AS peak_day_hours, peak_minute_hits >= 30 OR peak_day_hours >= 20 AS automated
FROM loads GROUP BY web_client_id"""

PRODUCT_FUNNEL = f"""
WITH {USER_PRODUCTS},
loaded AS (SELECT user_id, product_id, min(visit_ts) AS load_ts FROM viewed WHERE activity = 'pageload' GROUP BY ALL),
clicked AS (
    SELECT user_id, product_id, min(visit_ts) AS click_ts FROM viewed JOIN loaded USING (user_id, product_id)
    WHERE activity = 'click' AND visit_ts >= load_ts GROUP BY ALL
),
returned AS (
    SELECT user_id, product_id, min(visit_ts) AS return_ts FROM viewed JOIN clicked USING (user_id, product_id)
    WHERE CAST(visit_ts AS DATE) > CAST(click_ts AS DATE) GROUP BY ALL
)
SELECT product_id, count(*) AS loaded_users, count(click_ts) AS clicked_users, count(return_ts) AS returned_users,
    count(click_ts) / count(*) AS click_rate
FROM loaded LEFT JOIN clicked USING (user_id, product_id) LEFT JOIN returned USING (user_id, product_id)
GROUP BY product_id"""

TRAFFIC_CUBE = f"""
WITH {REPAIRED}
SELECT CAST(grouping(visit_day, os, country) AS INTEGER) AS rolled_up, visit_day, os, country, count(*) AS visits,
    {ACTIVITY_COUNTS}, count(DISTINCT user_id) AS users, count(DISTINCT web_client_id) AS web_clients
FROM (SELECT *, CAST(visit_ts AS DATE) AS visit_day FROM repaired)
GROUP BY CUBE (visit_day, os, country) HAVING count(*) > 0"""

ROLLING_ACTIVE_USERS = f"""
WITH {REPAIRED},
active AS (
    SELECT DISTINCT user_id, CAST(visit_ts AS DATE) AS day,
        CAST(min(visit_ts) OVER (PARTITION BY user_id) AS DATE) AS first_day
    FROM repaired
)
SELECT visit_day, count(DISTINCT user_id) FILTER (day = visit_day) AS users_1d,
    count(DISTINCT user_id) FILTER (day > visit_day - 7) AS users_7d, count(DISTINCT user_id) AS users_15d,
    count(DISTINCT user_id) FILTER (first_day = visit_day) AS new_users, users_1d / nullif(users_7d, 0) AS stickiness
FROM (SELECT DATE '2018-05-07' + CAST(range AS INTEGER) AS visit_day FROM range(21))
LEFT JOIN active ON day BETWEEN visit_day - 14 AND visit_day GROUP BY visit_day"""

PRODUCT_COVIEWS = f"""
WITH {_BASKETS},
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS viewers FROM items),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_users,
        count(*) / (min(a.viewers) + min(b.viewers) - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
)
SELECT product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_users DESC, other_product_id) AS INTEGER)
        AS neighbour_rank,
    other_product_id, shared_users, jaccard
FROM pairs QUALIFY neighbour_rank <= 10"""

_LARGER_SETS = ",".join(f"""
sets_{size} AS (
    SELECT user_id, list_append(shorter.product_ids, added.product_ids[1]) AS product_ids
    FROM sets_{size - 1} AS shorter JOIN sets_1 AS added USING (user_id)
    WHERE added.product_ids[1] > shorter.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY shorter.product_ids, added.product_ids) >= (SELECT needed FROM totals)
)""" for size in (2, 3, 4))
FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKETS},
totals AS (SELECT count(DISTINCT user_id) AS baskets, greatest(5, ceil(baskets / 200)) AS needed FROM items),
sets_1 AS (
    SELECT user_id, [product_id] AS product_ids FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM totals)
), {_LARGER_SETS}
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS users,
    count(*) / (SELECT baskets FROM totals) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY product_ids"""
