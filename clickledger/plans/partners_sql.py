"""DuckDB SQL equivalents of the queries in :mod:`clickledger.plans.partners`."""

from clickledger.plans import inputs_sql as sql

_MONTH = "date_trunc('month', date)::DATE AS month"
_CAMPAIGN_PARTNER_JOIN = "JOIN campaigns USING (campaign_id) WHERE date IS NOT NULL AND partner_id IS NOT NULL"

PARTNER_ROLLING_KPIS = f"""
WITH days AS (
    SELECT partner_id, date, {sql.MEASURE_SUMS} FROM (FROM traffic UNION ALL BY NAME FROM conversions) {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL
), windows AS (
    SELECT w.partner_id, last_day, window_days, {sql.MEASURE_SUMS}
    FROM (SELECT partner_id, date AS last_day, unnest([7, 28]) AS window_days FROM days) w
    JOIN days d ON d.partner_id = w.partner_id AND date <= last_day AND date > last_day - window_days
    GROUP BY ALL
)
SELECT partner_id, last_day AS date, window_days, clicks, revenue::DOUBLE AS revenue,
    commission_paid::DOUBLE AS commission_paid, {sql.divide_or_null("revenue", "clicks")} AS epc,
    {sql.divide_or_null("revenue - commission_paid", "commission_paid")} AS roi
FROM windows
"""

PARTNER_DAILY_ANOMALIES = f"""
WITH days AS (SELECT partner_id, date, {sql.SALES_SUMS} FROM conversions {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL)
SELECT d.partner_id, d.date, d.revenue::DOUBLE AS revenue, count(*) AS baseline_days, avg(b.revenue) AS baseline_mean,
    (d.revenue::DOUBLE - avg(b.revenue)) / stddev_samp(b.revenue) AS z_score
FROM days d JOIN days b ON b.partner_id = d.partner_id AND b.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.partner_id, d.date, d.revenue
HAVING count(*) >= 7 AND min(b.revenue) < max(b.revenue) AND abs(z_score) > 3
"""

ROI_SEGMENT_MIGRATION = f"""
WITH months AS (
    SELECT partner_id, month, {sql.ROI} AS roi,
        CASE WHEN roi < 1 THEN 'low' WHEN roi > 4 THEN 'high' ELSE 'middle' END AS segment
    FROM (SELECT partner_id, {_MONTH}, {sql.SALES_SUMS} FROM conversions {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL)
), runs AS (
    SELECT *, month - to_months(row_number() OVER (PARTITION BY partner_id, segment ORDER BY month)::INT) AS run
    FROM months
)
SELECT r.* EXCLUDE (run), p.segment AS previous_segment,
    row_number() OVER (PARTITION BY r.partner_id, r.segment, run ORDER BY r.month)::INT AS streak
FROM runs r LEFT JOIN months p ON p.partner_id = r.partner_id AND p.month + INTERVAL 1 MONTH = r.month
"""

PARTNER_REVENUE_CONCENTRATION = """
SELECT partner_id, row_number() OVER ranking AS rank, earned::DOUBLE AS revenue, earned / sum(earned) OVER () AS share,
    sum(earned) OVER ranking / sum(earned) OVER () AS cumulative_share,
    sum(earned) OVER ranking - earned < 0.8 * sum(earned) OVER () AS is_core
FROM (SELECT partner_id, sum(revenue) AS earned FROM conversions JOIN campaigns USING (campaign_id) GROUP BY ALL)
WHERE partner_id IS NOT NULL AND earned > 0
WINDOW ranking AS (ORDER BY earned DESC, partner_id)
"""

PARTNER_COMMISSION_STATEMENTS = f"""
WITH RECURSIVE months AS (
    SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY month) AS n FROM (
        SELECT partner_id, {_MONTH}, coalesce(sum(revenue) FILTER (revenue > 0), 0) AS sales,
            coalesce(sum(revenue) FILTER (revenue < 0), 0) AS refunds,
            round(coalesce(sum(commission_paid), 0), 2) AS commission
        FROM conversions {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL
    )
), statements AS (
    SELECT *, 0::DECIMAL(38, 2) AS carried FROM months WHERE n = 1
    UNION ALL
    SELECT m.*, least(s.carried + s.commission, 0)
    FROM statements s JOIN months m ON m.partner_id = s.partner_id AND m.n = s.n + 1
)
SELECT partner_id, month, sales::DOUBLE AS sales, refunds::DOUBLE AS refunds, commission::DOUBLE AS commission,
    carried::DOUBLE AS carried_in, greatest(carried + commission, 0)::DOUBLE AS payable,
    least(carried + commission, 0)::DOUBLE AS carried_out
FROM statements
"""

PARTNER_MONTHLY_RESTATEMENT = f"""
WITH {sql.MERGED_CONVERSIONS}
SELECT partner_id, month, coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
    coalesce(b.revenue, 0)::DOUBLE AS revenue_before, coalesce(a.revenue, 0)::DOUBLE AS revenue_after,
    coalesce(b.commission_paid, 0)::DOUBLE AS commission_before,
    coalesce(a.commission_paid, 0)::DOUBLE AS commission_after
FROM (SELECT partner_id, {_MONTH}, {sql.SALES_SUMS} FROM conversions {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL) b
FULL JOIN (SELECT partner_id, {_MONTH}, {sql.SALES_SUMS} FROM merged {_CAMPAIGN_PARTNER_JOIN} GROUP BY ALL) a USING (partner_id, month)
WHERE orders_before <> orders_after OR revenue_before <> revenue_after OR commission_before <> commission_after
"""

REVENUE_RECONCILIATION = """
WITH sales AS (
    SELECT date, coalesce(revenue, 0) AS revenue,
        EXISTS (FROM campaigns c JOIN partners USING (partner_id) WHERE c.campaign_id = v.campaign_id) AS known,
        (SELECT count(*) FROM traffic t WHERE t.campaign_id = v.campaign_id AND t.date = v.date) AS k
    FROM conversions v
)
SELECT date, sum(revenue)::DOUBLE AS booked, sum(if(known, 0, revenue))::DOUBLE AS orphaned,
    sum(if(known AND k = 0, revenue, 0))::DOUBLE AS no_traffic,
    sum(if(known AND k > 1, revenue * (k - 1), 0))::DOUBLE AS repeated,
    sum(if(known, revenue * k, 0))::DOUBLE AS reported
FROM sales GROUP BY date
"""

NEW_CUSTOMER_MIX = f"""
SELECT tier, {_MONTH}, coalesce(sum(revenue) FILTER (new_customer_flag), 0)::DOUBLE AS new_revenue,
    coalesce(sum(revenue) FILTER (NOT new_customer_flag), 0)::DOUBLE AS returning_revenue,
    coalesce(sum(revenue) FILTER (new_customer_flag IS NULL), 0)::DOUBLE AS unknown_revenue,
    coalesce(sum(orders) FILTER (new_customer_flag), 0)::BIGINT AS new_orders,
    {sql.divide_or_null("new_revenue", "sum(revenue)")} AS new_share,
    {sql.divide_or_null("coalesce(sum(commission_paid) FILTER (new_customer_flag), 0)", "new_orders")} AS cost_per_new_order
FROM conversions JOIN campaigns USING (campaign_id) JOIN partners USING (partner_id)
WHERE date IS NOT NULL GROUP BY tier, month
"""

# Water-filling: evaluate each partner's cap as a breakpoint. The first to exhaust the budget determines the level.
BUDGET_REALLOCATION = f"""
WITH spenders AS (
    SELECT partner_id, vertical, commission_paid::DOUBLE AS spend, {sql.ROI} AS roi FROM (
        SELECT partner_id, p.vertical, {sql.SALES_SUMS}
        FROM conversions JOIN campaigns USING (campaign_id) JOIN partners p USING (partner_id) GROUP BY ALL
    ) WHERE vertical IS NOT NULL AND commission_paid > 0
), trials AS (
    SELECT vertical, t.roi, sum(s.spend) AS budget, sum(if(s.roi > t.roi, 2 * s.spend, 0)) AS capped,
        sum(if(s.roi BETWEEN 0 AND t.roi, s.roi * s.spend, 0)) AS uncapped
    FROM (SELECT DISTINCT vertical, roi FROM spenders WHERE roi > 0) t JOIN spenders s USING (vertical) GROUP BY ALL
), levels AS (
    SELECT vertical, arg_max((budget - capped) / uncapped, roi) AS level
    FROM trials WHERE capped + 2 / roi * uncapped >= budget GROUP BY ALL
)
SELECT s.*, if(roi > 0, least(2 * spend, level * roi * spend), 0) AS allocation
FROM spenders s LEFT JOIN levels USING (vertical)
"""
