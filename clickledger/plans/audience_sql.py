"""DuckDB reference SQL for the exact queries in :mod:`clickledger.plans.audience`."""

from clickledger.plans import inputs_sql as sql

_VISITOR_CLICKS = f"""{sql.CURRENT_CLICKS}, clicks AS (
    SELECT * FROM current_clicks WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)"""

SESSION_FUNNEL = f"""
WITH {sql.CURRENT_CLICKS}, sessions AS (
    SELECT first(utm_source ORDER BY timestamp, click_id) AS source, count(*) AS n, bool_or(is_converted) AS sold,
        (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS seconds
    FROM current_clicks WHERE session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY session_id
)
SELECT source AS utm_source, count(*) AS sessions, sum(n)::BIGINT AS clicks,
    count(*) FILTER (n > 1) AS multi_click_sessions, count(*) FILTER (sold) AS converting_sessions,
    median(seconds) AS median_seconds
FROM sessions GROUP BY ALL
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH {_VISITOR_CLICKS}, pairs AS (
    SELECT t.utm_source, coalesce(s.product_price, 0) AS worth, t.click_id = s.click_id AS is_last,
        row_number() OVER (PARTITION BY s.click_id ORDER BY t.timestamp, t.click_id) = 1 AS is_first,
        count(*) OVER (PARTITION BY s.click_id) AS n
    FROM clicks s JOIN clicks t ON t.user_id = s.user_id AND t.timestamp >= s.timestamp - INTERVAL 168 HOUR
        AND (t.timestamp, t.click_id) <= (s.timestamp, s.click_id)
    WHERE s.is_converted AND s.utm_source IS NOT NULL AND t.utm_source IS NOT NULL
)
SELECT utm_source, count(*) AS touches, sum(if(is_first, worth, 0))::DOUBLE AS first_revenue,
    sum(if(is_last, worth, 0))::DOUBLE AS last_revenue, sum(worth / n) AS linear_revenue
FROM pairs GROUP BY ALL
"""

CLICK_BURST_DETECTION = f"""
WITH {_VISITOR_CLICKS}, flagged AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW
    ) >= 10 AS suspect
    FROM clicks
)
SELECT utm_source, count(*) AS clicks, count(*) FILTER (suspect) AS suspect_clicks,
    count(DISTINCT user_id) FILTER (suspect) AS suspect_users, suspect_clicks / count(*) AS suspect_share
FROM flagged GROUP BY utm_source HAVING bool_or(suspect)
"""

VISITOR_COHORT_RETENTION = f"""
WITH {_VISITOR_CLICKS}, members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, channel) AS cohort_users FROM (
        SELECT user_id, date_trunc('week', min(timestamp))::DATE AS cohort_week,
            first(utm_medium ORDER BY timestamp, click_id) AS channel
        FROM clicks GROUP BY user_id
    )
)
SELECT *, active_users / cohort_users AS retention FROM (
    SELECT cohort_week, channel, ((timestamp::DATE - cohort_week) // 7)::INT AS week_offset, cohort_users,
        count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (is_converted) AS buyers
    FROM clicks JOIN members USING (user_id) GROUP BY ALL
)
"""

VISITOR_IDENTITY_STITCHING = """
WITH RECURSIVE sound AS (
    SELECT * FROM (SELECT DISTINCT user_id, session_id FROM click_log WHERE user_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY session_id) <= 10
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM sound a JOIN sound b USING (session_id)
), reachable AS (
    SELECT user_id, user_id AS other FROM click_log WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = other
)
SELECT user_id, min(other) AS visitor_id, count(*) AS linked_users FROM reachable GROUP BY ALL
"""

TOP_PRODUCTS_PER_SOURCE = f"""
WITH {sql.CURRENT_CLICKS}
SELECT utm_source, row_number() OVER (PARTITION BY utm_source ORDER BY revenue DESC, product_asin)::INT AS rank,
    product_asin, clicks, orders, revenue::DOUBLE AS revenue, revenue::DOUBLE / clicks AS epc
FROM (SELECT utm_source, product_asin, count(*) AS clicks, {sql.CLICK_SALES} FROM current_clicks GROUP BY ALL)
WHERE utm_source IS NOT NULL AND product_asin IS NOT NULL AND revenue > 0 QUALIFY rank <= 3
"""

APPROX_AUDIENCE_OVERLAP = """
WITH largest AS (
    SELECT utm_source, list(DISTINCT user_id) AS users FROM click_log
    WHERE utm_source IS NOT NULL AND user_id IS NOT NULL GROUP BY utm_source ORDER BY count(*) DESC, utm_source LIMIT 20
)
SELECT a.utm_source AS source_a, b.utm_source AS source_b, len(list_distinct(a.users || b.users)) AS union_users,
    len(a.users) + len(b.users) - union_users AS shared_users, shared_users / union_users AS jaccard
FROM largest a JOIN largest b ON a.utm_source < b.utm_source
"""
