"""DuckDB batch queries over the full tables that reproduce the final output of :mod:`clickledger.plans.streams`."""

from clickledger.plans import inputs_sql as sql

_ON_TIME_FILTER = (
    "received_at BETWEEN timestamp - INTERVAL 24 HOUR AND timestamp + INTERVAL 24 HOUR"
)

STREAM_CSV_INGEST = f"""
WITH {sql.CSV_LINES}
SELECT file_name, date, count(*) AS clicks, count(DISTINCT utm_source) AS sources,
    coalesce(sum(product_price), 0)::DOUBLE AS price_total
FROM csv_clicks GROUP BY ALL
"""

STREAM_DAILY_TRAFFIC = """
SELECT timestamp::DATE AS date, utm_source, utm_campaign, device_type, utm_medium AS channel, count(*) AS clicks,
    count(*) FILTER (received_at::DATE > timestamp::DATE) AS late_clicks, max(received_at) AS last_received_at
FROM click_log
WHERE timestamp IS NOT NULL AND utm_source || utm_campaign || device_type || utm_medium IS NOT NULL GROUP BY ALL
"""

STREAM_CLICK_DEDUP = """
SELECT click_id, received_at, timestamp, user_id, utm_source, utm_campaign, product_price::DOUBLE AS product_price,
    is_converted
FROM click_log
QUALIFY row_number() OVER (
    PARTITION BY click_id
    ORDER BY received_at, timestamp, user_id, utm_source, utm_campaign, product_price, is_converted
) = 1
"""

STREAM_PARTNER_KPIS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM click_log
    JOIN (SELECT partner_name, max(partner_id) AS partner_id FROM partners GROUP BY ALL) ON partner_name = utm_source
    WHERE {_ON_TIME_FILTER}
)
SELECT * {sql.MONEY_AS_DOUBLES}, {sql.divide_or_null("revenue - commission_paid", "commission_paid")} AS roi
FROM (SELECT partner_id, window_start, count(*) AS clicks, {sql.CLICK_SALES} FROM windowed GROUP BY ALL)
"""

STREAM_VISITS = f"""
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER by_time > INTERVAL 30 MINUTE, true) AS opens
    FROM click_log WHERE user_id IS NOT NULL AND {_ON_TIME_FILTER}
    WINDOW by_time AS (PARTITION BY user_id ORDER BY timestamp)
)
SELECT user_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end, count(DISTINCT click_id) AS clicks,
    count(DISTINCT click_id) FILTER (is_converted) AS orders
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM marked)
GROUP BY user_id, visit
"""

STREAM_CONVERSIONS_UPSERT = f"""
WITH {sql.MERGED_CONVERSIONS}
SELECT * {sql.MONEY_AS_DOUBLES}
FROM (SELECT campaign_id, count(*) AS conversion_rows, {sql.SALES_SUMS} FROM merged GROUP BY ALL)
"""

STREAM_QUALITY_ALERTS = """
SELECT 'traffic' AS table_name, traffic_id AS row_id, 'clicks_over_impressions' AS check_name, 'CRITICAL' AS severity,
    campaign_id, date
FROM traffic WHERE clicks > impressions
UNION ALL
SELECT 'conversions', conversion_id, 'negative_amounts', 'CRITICAL', campaign_id, date
FROM conversions WHERE revenue < 0 OR commission_paid < 0
UNION ALL
SELECT 'traffic', traffic_id, 'unknown_campaign', 'CRITICAL', campaign_id, date
FROM traffic ANTI JOIN campaigns USING (campaign_id) WHERE campaign_id IS NOT NULL
UNION ALL
SELECT 'conversions', conversion_id, 'unknown_campaign', 'CRITICAL', campaign_id, date
FROM conversions ANTI JOIN campaigns USING (campaign_id) WHERE campaign_id IS NOT NULL
UNION ALL
SELECT 'traffic', traffic_id, 'missing_values', 'WARNING', campaign_id, date FROM traffic
WHERE campaign_id IS NULL OR date IS NULL OR device_type IS NULL OR channel IS NULL OR impressions IS NULL
    OR clicks IS NULL
UNION ALL
SELECT 'conversions', conversion_id, 'missing_values', 'WARNING', campaign_id, date FROM conversions
WHERE campaign_id IS NULL OR date IS NULL OR orders IS NULL OR revenue IS NULL OR commission_paid IS NULL
"""

STREAM_FACT_JOIN = f"""
WITH {sql.FACT}
SELECT traffic_id, conversion_id, date, campaign_id, partner_name, vertical, impressions, clicks, orders,
    revenue::DOUBLE AS revenue, commission_paid::DOUBLE AS commission_paid
FROM fact
"""

STREAM_BUDGET_ALERTS = """
WITH running AS (
    SELECT campaign_id, date, budget AS allowed,
        coalesce(sum(commission_paid) OVER (PARTITION BY campaign_id ORDER BY date), 0) AS so_far
    FROM conversions JOIN campaign_plans USING (campaign_id) WHERE date IS NOT NULL AND budget > 0
)
SELECT campaign_id, percent, date, so_far::DOUBLE AS spent, allowed::DOUBLE AS budget
FROM (SELECT *, unnest([80, 100]) AS percent FROM running) WHERE so_far * 100 >= allowed::DECIMAL(30, 2) * percent
QUALIFY row_number() OVER (PARTITION BY campaign_id, percent ORDER BY date) = 1
"""
