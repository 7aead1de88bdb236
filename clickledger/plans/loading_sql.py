"""DuckDB SQL equivalents of the queries in :mod:`clickledger.plans.loading`."""

from clickledger.plans import inputs_sql as sql
from clickledger.schemas import SCHEMAS, Warehouse
from clickledger.sources.click_csv import CLICK_COLUMNS, TYPED_COLUMNS

WAREHOUSE_FULL_REFRESH = f"""
WITH {sql.CSV_LINES}, sources AS (
    SELECT utm_source, row_number() OVER (ORDER BY min(click_id), utm_source) AS partner_id
    FROM csv_clicks GROUP BY utm_source
), pairs AS (
    SELECT utm_source, utm_campaign, row_number() OVER (ORDER BY min(click_id), utm_source, utm_campaign) AS campaign_id
    FROM csv_clicks GROUP BY utm_source, utm_campaign
), visits AS (
    SELECT utm_source, utm_campaign, count(*) AS traffic_rows, sum(clicks) AS all_clicks,
        sum({sql.sample_impressions("date", "utm_source", "utm_campaign", "device_type", "utm_medium")}) AS shown
    FROM (
        SELECT date, utm_source, utm_campaign, device_type, utm_medium, count(*) AS clicks FROM csv_clicks
        WHERE date IS NOT NULL AND device_type IS NOT NULL AND utm_medium IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
), sales AS (
    SELECT utm_source, utm_campaign, count(DISTINCT date) AS conversion_rows, {sql.CLICK_SALES}
    FROM (
        SELECT *, {sql.draw("convert", *CLICK_COLUMNS)} < {sql.PRICE_BASED_CVR} AS is_converted,
            {sql.sample_commission_rate(*CLICK_COLUMNS)} AS commission_rate
        FROM csv_clicks WHERE date IS NOT NULL
    ) GROUP BY ALL
)
SELECT campaign_id, partner_id, p.utm_source AS partner_name, p.utm_campaign AS campaign_name,
    {sql.sample_vertical("p.utm_source")} AS vertical,
    {sql.sample_variant("p.utm_source", "p.utm_campaign")} AS landing_page_variant,
    coalesce(traffic_rows, 0) AS traffic_rows, coalesce(conversion_rows, 0) AS conversion_rows,
    coalesce(shown, 0)::BIGINT AS impressions, coalesce(all_clicks, 0)::BIGINT AS clicks, coalesce(orders, 0) AS orders,
    coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(commission_paid, 0)::DOUBLE AS commission_paid
FROM pairs p
LEFT JOIN visits USING (utm_source, utm_campaign)
LEFT JOIN sales USING (utm_source, utm_campaign)
JOIN sources s ON s.utm_source IS NOT DISTINCT FROM p.utm_source
"""

CLICK_CSV_READ = f"WITH {sql.CSV_LINES} SELECT * REPLACE (product_price::DOUBLE AS product_price) FROM csv_clicks"

CLICK_CSV_VALIDATION = f"""
WITH {sql.CSV_LINES} SELECT file_name, status, count(*) AS line_count FROM csv_lines GROUP BY ALL
"""

WAREHOUSE_PUBLISH = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table in Warehouse._fields for column in SCHEMAS[table].names)

CLICK_DEDUP = f"""
WITH {sql.CURRENT_CLICKS}
SELECT * REPLACE (product_price::DOUBLE AS product_price, commission_rate::DOUBLE AS commission_rate)
FROM current_clicks
JOIN (
    SELECT click_id, count(*) AS deliveries, min(received_at) AS first_received_at FROM click_log GROUP BY ALL
) USING (click_id)
"""

CONVERSIONS_APPEND = f"""
SELECT * {sql.MONEY_AS_DOUBLES} FROM (
    SELECT *, false AS appended FROM conversions
    UNION ALL
    SELECT conversion_id, campaign_id, date, orders, revenue, commission_paid, new_customer_flag, true
    FROM conversion_updates ANTI JOIN conversions USING (conversion_id)
    WHERE change_type = 'insert'
    QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY update_id) = 1
)
"""

CONVERSIONS_UPSERT = (
    f"WITH {sql.MERGED_CONVERSIONS} SELECT * {sql.MONEY_AS_DOUBLES} FROM merged"
)

TRAFFIC_INCREMENTAL_MERGE = f"""
WITH {sql.CLICK_TRAFFIC}, {sql.CAMPAIGN_KEYS}, counted AS (
    SELECT date, campaign_id, device_type, channel, n.clicks AS added, min(traffic_id) AS traffic_id
    FROM click_traffic n JOIN campaign_keys USING (utm_source, utm_campaign)
    LEFT JOIN traffic USING (date, campaign_id, device_type, channel)
    GROUP BY ALL
)
SELECT t.* REPLACE (if(added IS NULL, clicks, coalesce(clicks, 0) + added) AS clicks),
    if(added IS NULL, 'kept', 'updated') AS action
FROM traffic t LEFT JOIN counted USING (traffic_id)
UNION ALL
SELECT (SELECT coalesce(max(traffic_id), 0) FROM traffic)
        + row_number() OVER (ORDER BY date, campaign_id, device_type, channel),
    campaign_id, date, device_type, channel, NULL, added, 'inserted'
FROM counted WHERE traffic_id IS NULL
"""

DIMENSIONS_UPSERT = f"""
WITH {sql.CAMPAIGN_KEYS}, all_partners AS (
    SELECT partner_id, partner_name, false AS is_new FROM partners
    UNION ALL
    SELECT (SELECT coalesce(max(partner_id), 0) FROM partners) + row_number() OVER (ORDER BY min(click_id), utm_source),
        utm_source, true
    FROM click_log ANTI JOIN partners ON partner_name = utm_source
    WHERE utm_source IS NOT NULL GROUP BY utm_source
)
SELECT 'partners' AS table_name, partner_id AS id, partner_id, partner_name AS name, is_new FROM all_partners
UNION ALL
SELECT 'campaigns', campaign_id, partner_id, campaign_name, false FROM campaigns
UNION ALL
SELECT 'campaigns',
    (SELECT coalesce(max(campaign_id), 0) FROM campaigns)
        + row_number() OVER (ORDER BY min(click_id), utm_source, utm_campaign),
    (SELECT max(partner_id) FROM all_partners WHERE partner_name = utm_source), utm_campaign, true
FROM click_log ANTI JOIN campaign_keys USING (utm_source, utm_campaign)
WHERE utm_source IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY utm_source, utm_campaign
"""

PARTNER_DAILY_BACKFILL = f"""
WITH {sql.FACT}
SELECT * {sql.MONEY_AS_DOUBLES} FROM (
    SELECT date, partner_name, vertical, count(*) AS fact_rows, {sql.MEASURE_SUMS} FROM fact
    WHERE date IS NOT NULL AND partner_name IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL
)
"""

CLICK_CSV_CONSOLIDATION = f"""
WITH {sql.CSV_LINES}, accepted AS (
    FROM csv_lines WHERE status IN ('ok', 'incomplete')
), texts AS (
    SELECT file_name, column_name, list_contains(names, column_name) AS in_header,
        cells[list_position(names, column_name)] AS text
    FROM accepted, (SELECT DISTINCT unnest(names) AS column_name FROM accepted)
    WHERE column_name NOT IN {TYPED_COLUMNS}
)
SELECT file_name, column_name, in_header, count(*) AS row_count, count(text) AS filled_count,
    count(DISTINCT text) AS distinct_count, min(text) AS min_value, max(text) AS max_value
FROM texts GROUP BY ALL
"""

CONVERSIONS_INCREMENTAL_MERGE = f"""
WITH {sql.CAMPAIGN_KEYS}, sold AS (
    SELECT timestamp::DATE AS date, campaign_id, {sql.CLICK_SALES}
    FROM click_log JOIN campaign_keys USING (utm_source, utm_campaign) WHERE timestamp IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT s.*, min(conversion_id) AS conversion_id FROM sold s LEFT JOIN conversions USING (date, campaign_id)
    GROUP BY ALL
)
SELECT conversion_id, v.campaign_id, v.date, coalesce(v.orders + p.orders, p.orders, v.orders) AS orders,
    coalesce(v.revenue + p.revenue, p.revenue, v.revenue)::DOUBLE AS revenue,
    coalesce(v.commission_paid + p.commission_paid, p.commission_paid, v.commission_paid)::DOUBLE AS commission_paid,
    new_customer_flag, if(p.date IS NULL, 'kept', 'updated') AS action
FROM conversions v LEFT JOIN placed p USING (conversion_id)
UNION ALL
SELECT (SELECT coalesce(max(conversion_id), 0) FROM conversions) + row_number() OVER (ORDER BY date, campaign_id),
    campaign_id, date, orders, revenue::DOUBLE, commission_paid::DOUBLE, NULL, 'inserted'
FROM placed WHERE conversion_id IS NULL
"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH members AS ({DIMENSIONS_UPSERT}), named AS (
    SELECT c.id AS campaign_id, c.partner_id, p.name AS partner_name, c.name AS campaign_name, c.is_new
    FROM members c LEFT JOIN members p ON p.table_name = 'partners' AND p.id = c.partner_id
    WHERE c.table_name = 'campaigns'
), placed AS (
    SELECT l.*, timestamp::DATE AS date, utm_medium AS channel, campaign_id
    FROM click_log l
    JOIN (SELECT partner_name, campaign_name, max(campaign_id) AS campaign_id FROM named GROUP BY ALL)
        ON partner_name = utm_source AND campaign_name = utm_campaign
    WHERE timestamp IS NOT NULL
), visits AS (
    SELECT campaign_id, date, device_type, channel, count(*) AS clicks FROM placed
    WHERE device_type IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT campaign_id, date, {sql.CLICK_SALES} FROM placed GROUP BY ALL
), parts AS (
    SELECT campaign_id, 1 AS traffic_row, clicks FROM traffic
    UNION ALL BY NAME SELECT campaign_id, clicks FROM visits
    UNION ALL BY NAME
    SELECT campaign_id, 1 AS traffic_row FROM visits ANTI JOIN traffic USING (campaign_id, date, device_type, channel)
    UNION ALL BY NAME SELECT campaign_id, 1 AS conversion_row, orders, revenue, commission_paid FROM conversions
    UNION ALL BY NAME SELECT campaign_id, orders, revenue, commission_paid FROM sold
    UNION ALL BY NAME SELECT campaign_id, 1 AS conversion_row FROM sold ANTI JOIN conversions USING (campaign_id, date)
)
SELECT * {sql.MONEY_AS_DOUBLES} FROM (
    SELECT named.*, count(traffic_row) AS traffic_rows, count(conversion_row) AS conversion_rows,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, {sql.SALES_SUMS}
    FROM named LEFT JOIN parts USING (campaign_id) GROUP BY ALL
)
"""

WAREHOUSE_REPAIR = """
WITH p AS (
    SELECT partner_id AS id,
        if(partner_name IS NULL, partner_id, max(partner_id) OVER (PARTITION BY partner_name)) AS target_id
    FROM partners
), c AS (
    SELECT campaign_id AS id, CASE WHEN p.id IS NULL THEN NULL WHEN campaign_name IS NULL THEN campaign_id
        ELSE max(campaign_id) OVER (PARTITION BY p.target_id, campaign_name) END AS target_id
    FROM campaigns LEFT JOIN p ON p.id = partner_id
), t AS (
    SELECT traffic_id AS id,
        max(traffic_id) OVER (PARTITION BY campaign_id, date, device_type, channel, impressions, clicks) AS last_copy,
        if(c.target_id IS NULL, NULL, last_copy) AS target_id
    FROM traffic LEFT JOIN c ON c.id = campaign_id
), copies AS (
    SELECT conversions.*, c.target_id AS new_campaign, max(conversion_id) OVER (
        PARTITION BY campaign_id, date, orders, revenue, commission_paid, new_customer_flag
    ) AS last_copy
    FROM conversions LEFT JOIN c ON c.id = campaign_id
), v AS (
    SELECT conversion_id AS id, last_copy, orders, revenue, commission_paid,
        CASE WHEN new_campaign IS NULL THEN NULL WHEN date IS NULL THEN last_copy
            ELSE max(conversion_id) OVER (PARTITION BY new_campaign, date) END AS target_id
    FROM copies
), sums AS (
    SELECT 'conversions' AS table_name, target_id AS id, sum(orders)::BIGINT AS orders, sum(revenue)::DOUBLE AS revenue,
        sum(commission_paid)::DOUBLE AS commission_paid
    FROM v WHERE v.id = last_copy GROUP BY target_id
)
SELECT table_name, id, CASE WHEN target_id IS NULL THEN 'orphan' WHEN id < last_copy THEN 'duplicate'
    WHEN id < target_id THEN 'merged' ELSE 'kept' END AS action, target_id, orders, revenue, commission_paid
FROM (
    SELECT 'partners' AS table_name, * FROM p
    UNION ALL BY NAME SELECT 'campaigns' AS table_name, * FROM c
    UNION ALL BY NAME SELECT 'traffic' AS table_name, * FROM t
    UNION ALL BY NAME SELECT 'conversions' AS table_name, id, last_copy, target_id FROM v
) LEFT JOIN sums USING (table_name, id)
"""
