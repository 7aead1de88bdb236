"""DuckDB SQL equivalents of the queries in :mod:`clickledger.plans.reporting`."""

from clickledger.plans import inputs_sql as sql

_PERFORMANCE_CTE = f"WITH {sql.PERFORMANCE}"
_PARTNER_ROI_COLUMNS = "partner_name, vertical, roi, revenue::DOUBLE AS revenue"
_PERIOD_FILTER = "date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'"
_VERTICAL_FILTER = "vertical IN ('Tech', 'Home', 'Beauty')"

DASHBOARD_REFRESH = f"""
WITH {sql.FACT}, chosen AS (
    SELECT * FROM fact WHERE {_PERIOD_FILTER} AND {_VERTICAL_FILTER}
), panels AS (
    SELECT 'total' AS panel, '' AS name, '' AS detail, {sql.MEASURE_SUMS} FROM chosen
    UNION ALL SELECT 'day', date::VARCHAR, '', {sql.MEASURE_SUMS} FROM chosen GROUP BY ALL
    UNION ALL SELECT 'partner', partner_name, vertical, {sql.MEASURE_SUMS} FROM chosen GROUP BY ALL
    UNION ALL SELECT 'campaign', campaign_name, landing_page_variant, {sql.MEASURE_SUMS} FROM chosen GROUP BY ALL
    UNION ALL SELECT 'variant', landing_page_variant, '', {sql.MEASURE_SUMS} FROM chosen GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY panel ORDER BY revenue DESC, name, detail) AS place
    FROM panels WHERE name IS NOT NULL AND detail IS NOT NULL
)
SELECT * EXCLUDE (place) {sql.MONEY_AS_DOUBLES}, if(panel = 'total' AND commission_paid <= 0, 0, {sql.ROI}) AS roi,
    if(panel = 'partner' AND place <= 10, place, NULL)::INT AS top_rank
FROM placed
"""

EXECUTIVE_SUMMARY = f"""
{_PERFORMANCE_CTE}
SELECT format('${{:,.2f}}', revenue::DOUBLE) AS revenue,
    format('${{:,.2f}}', commission_paid::DOUBLE) AS commission_paid, printf('%.1f%%', roi * 100) AS roi,
    orders::VARCHAR AS orders, printf('$%.2f', aov) AS aov
FROM overall
"""

FORMATTED_LEADERBOARD = f"""
{_PERFORMANCE_CTE}
SELECT rank, partner_name, printf('$%.2f', revenue::DOUBLE) AS revenue, printf('%.2f', roi) AS roi,
    printf('$%.2f', epc) AS epc
FROM by_revenue WHERE rank <= 5
"""

STAKEHOLDER_REPORT = f"""
{_PERFORMANCE_CTE}
SELECT 'summary' AS section, unnest([1, 2, 3, 4]) AS position, unnest([revenue, commission_paid, roi, orders]) AS text
FROM ({EXECUTIVE_SUMMARY})
UNION ALL SELECT 'scale', rank, partner_name FROM by_revenue WHERE rank <= 2
UNION ALL SELECT 'review', 1, count(*)::VARCHAR FROM low_by_name
UNION ALL SELECT 'review', rank + 1, partner_name FROM low_by_name WHERE rank <= 3
UNION ALL SELECT 'leaderboard', rank, printf('| %s | %s | %s | %s |', partner_name, revenue, roi, epc)
FROM ({FORMATTED_LEADERBOARD})
"""

TRAFFIC_WITH_SALES = """
SELECT t.campaign_id, t.date, t.* EXCLUDE (campaign_id, date), conversion_id, coalesce(orders, 0) AS orders,
    coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(commission_paid, 0)::DOUBLE AS commission_paid
FROM traffic t LEFT JOIN conversions USING (campaign_id, date)
"""

PERFORMANCE_FACT = f"WITH {sql.FACT} SELECT {sql.FACT_COLUMNS} FROM fact"

PERFORMANCE_FACT_ONCE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, date ORDER BY device_type, channel, traffic_id) AS place
    FROM traffic
), sales AS (
    SELECT campaign_id, date, 1 AS place, {sql.SALES_SUMS} FROM conversions GROUP BY ALL
), joined AS (
    SELECT * REPLACE (
        coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, coalesce(commission_paid, 0) AS commission_paid
    )
    FROM numbered LEFT JOIN sales USING (campaign_id, date, place)
)
SELECT traffic_id, {sql.FACT_COLUMNS}
FROM joined JOIN (SELECT * EXCLUDE (vertical) FROM campaigns) USING (campaign_id) JOIN partners USING (partner_id)
"""

FACT_IN_REVIEW_PERIOD = f"{PERFORMANCE_FACT} WHERE {_PERIOD_FILTER}"

FACT_IN_REVIEW_VERTICALS = f"{PERFORMANCE_FACT} WHERE {_VERTICAL_FILTER}"

TOTALS = f"WITH {sql.FACT} SELECT * {sql.MONEY_AS_DOUBLES} FROM (SELECT {sql.MEASURE_SUMS} FROM fact)"

OVERALL_KPIS = f"{_PERFORMANCE_CTE} SELECT * {sql.MONEY_AS_DOUBLES} FROM overall"

PARTNER_PERFORMANCE = f"{_PERFORMANCE_CTE} SELECT * {sql.MONEY_AS_DOUBLES} FROM perf"

CAMPAIGN_PERFORMANCE = f"""
WITH {sql.FACT}
SELECT * {sql.MONEY_AS_DOUBLES}, {sql.divide_or_infinity("clicks", "impressions")} AS ctr,
    {sql.divide_or_infinity("orders", "clicks")} AS conversion_rate, {sql.divide_or_infinity("revenue", "clicks")} AS epc,
    {sql.ROI} AS roi
FROM (SELECT campaign_name, landing_page_variant, {sql.MEASURE_SUMS} FROM fact GROUP BY ALL)
WHERE campaign_name IS NOT NULL AND landing_page_variant IS NOT NULL
"""

VARIANT_PERFORMANCE = f"""
WITH {sql.FACT}
SELECT landing_page_variant, clicks, orders, revenue::DOUBLE AS revenue,
    if(orders = 0 AND clicks = 0, NULL, {sql.divide_or_infinity("orders", "clicks")}) AS cvr
FROM (SELECT landing_page_variant, {sql.MEASURE_SUMS} FROM fact WHERE landing_page_variant IS NOT NULL GROUP BY ALL)
"""

DAILY_TREND = f"""
WITH {sql.FACT}
SELECT date, 'revenue' AS metric, sum(revenue)::DOUBLE AS amount FROM fact WHERE date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT date, 'commission_paid', sum(commission_paid)::DOUBLE FROM fact WHERE date IS NOT NULL GROUP BY ALL
"""

FILTER_OPTIONS = f"""
WITH {sql.FACT} SELECT DISTINCT vertical, min(date) OVER () AS first_date, max(date) OVER () AS last_date FROM fact
"""

DATE_BOUNDS = (
    f"WITH {sql.FACT} SELECT min(date) AS first_date, max(date) AS last_date FROM fact"
)

DISTINCT_VERTICALS = f"WITH {sql.FACT} SELECT DISTINCT vertical FROM fact"

TOP_BY_REVENUE = f"{_PERFORMANCE_CTE} SELECT * {sql.MONEY_AS_DOUBLES} FROM by_revenue WHERE rank <= 10"

PARTNER_LEADERBOARD = (
    f"SELECT rank, partner_name, vertical, revenue, roi, epc FROM ({TOP_BY_REVENUE})"
)

TOP_BY_ROI = f"{_PERFORMANCE_CTE} SELECT rank, {_PARTNER_ROI_COLUMNS} FROM by_roi WHERE rank <= 3"

UNDERPERFORMERS = (
    f"{_PERFORMANCE_CTE} SELECT {_PARTNER_ROI_COLUMNS} FROM perf WHERE roi < 1"
)

HIGH_POTENTIAL = (
    f"{_PERFORMANCE_CTE} SELECT {_PARTNER_ROI_COLUMNS} FROM perf WHERE roi > 4"
)

REVIEW_LIST = f"{_PERFORMANCE_CTE} SELECT rank, {_PARTNER_ROI_COLUMNS} FROM low_by_name WHERE rank <= 3"

ROI_SEGMENT_COUNTS = f"""
{_PERFORMANCE_CTE}
SELECT count(*) FILTER (roi < 1) AS low_roi_partners, count(*) FILTER (roi > 4) AS high_roi_partners FROM perf
"""

PARTNER_RECOMMENDATIONS = f"""
{_PERFORMANCE_CTE}
SELECT *, count(*) OVER (PARTITION BY action) AS action_count FROM (
    SELECT 'scale' AS action, {_PARTNER_ROI_COLUMNS} FROM by_revenue WHERE rank <= 2
    UNION ALL SELECT 'review', {_PARTNER_ROI_COLUMNS} FROM low_by_name WHERE rank <= 3
    UNION ALL SELECT 'renegotiate', {_PARTNER_ROI_COLUMNS} FROM perf WHERE roi < 1
    UNION ALL SELECT 'increase_budget', {_PARTNER_ROI_COLUMNS} FROM perf WHERE roi > 4
)
"""

EFFICIENCY_MATRIX = f"""
{_PERFORMANCE_CTE} SELECT partner_name, vertical, clicks, roi, revenue::DOUBLE AS revenue FROM perf
"""

PARTNER_EFFICIENCY_GAPS = f"""
{_PERFORMANCE_CTE}
SELECT partner_name, vertical, clicks, orders, revenue::DOUBLE AS revenue, roi, conversion_rate,
    mean_clicks > 0 AND clicks > mean_clicks AND conversion_rate < pooled AS is_gap,
    if(is_gap, clicks * pooled - orders, 0) AS missed_orders
FROM (SELECT *, avg(clicks) OVER () AS mean_clicks, sum(orders) OVER () / sum(clicks) OVER () AS pooled FROM perf)
"""

PARTNER_DRILLDOWN = f"""
{_PERFORMANCE_CTE}
SELECT partner_name, vertical, impressions, clicks, orders, format('${{:,.2f}}', revenue::DOUBLE) AS revenue,
    format('${{:,.2f}}', commission_paid::DOUBLE) AS commission_paid, printf('%.2f%%', ctr * 100) AS ctr,
    printf('%.2f%%', conversion_rate * 100) AS conversion_rate, printf('$%.2f', epc) AS epc,
    printf('$%.2f', aov) AS aov, printf('%.2f', roi) AS roi
FROM perf
"""

PARTNER_PERFORMANCE_ONCE = f"""
WITH booked AS (
    SELECT campaign_id, impressions, clicks FROM traffic
    UNION ALL BY NAME
    SELECT campaign_id, orders, revenue, commission_paid,
        NOT EXISTS (FROM traffic t WHERE t.campaign_id = v.campaign_id AND t.date = v.date) AS is_unpaired
    FROM conversions v
), sums AS (
    SELECT partner_name, p.vertical, {sql.MEASURE_SUMS},
        coalesce(sum(revenue) FILTER (is_unpaired), 0)::DOUBLE AS revenue_without_traffic
    FROM booked JOIN campaigns USING (campaign_id) JOIN partners p USING (partner_id)
    WHERE partner_name IS NOT NULL AND p.vertical IS NOT NULL GROUP BY ALL
)
SELECT * {sql.MONEY_AS_DOUBLES}, {sql.divide_or_infinity("clicks", "impressions")} AS ctr,
    {sql.divide_or_infinity("orders", "clicks")} AS conversion_rate, {sql.divide_or_infinity("revenue", "clicks")} AS epc,
    {sql.divide_or_infinity("revenue", "orders")} AS aov, {sql.ROI} AS roi
FROM sums
"""
