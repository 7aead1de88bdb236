"""DuckDB reference SQL for the queries in :mod:`clickledger.plans.campaigns`."""

from clickledger.plans import inputs_sql as sql

CAMPAIGN_CALENDAR = """
SELECT campaign_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM campaigns
"""

_PROJECTION = f"""shown AS (
    SELECT *, trunc(base_impressions * if(isodow(date) > 5, 1.2, 1))::BIGINT AS impressions
    FROM campaign_plans JOIN campaigns USING (campaign_id) JOIN ({CAMPAIGN_CALENDAR}) USING (campaign_id)
    WHERE base_impressions + ctr + cvr + aov + commission_rate IS NOT NULL
), projection AS (
    SELECT *, least(impressions, trunc(impressions * ctr))::BIGINT AS clicks,
        greatest(clicks * cvr * if(landing_page_variant = 'B', 1.15, 1), 0) AS expected_orders,
        round(expected_orders * greatest(aov, 15), 2) AS revenue,
        round(expected_orders * greatest(aov, 15) * commission_rate, 2) AS commission_paid
    FROM shown WHERE clicks <> 0
)"""

_CUTOFF = "(SELECT max(date) FROM traffic)"

CAMPAIGN_PLAN_PROJECTION = f"""
WITH {_PROJECTION}
SELECT campaign_id, date, impressions, clicks, expected_orders::DOUBLE AS expected_orders, revenue::DOUBLE AS revenue,
    commission_paid::DOUBLE AS commission_paid
FROM projection
"""

PLANNED_IMPRESSIONS = f"WITH {_PROJECTION} SELECT campaign_id, date, base_impressions, impressions FROM shown"

PLANNED_CLICKS = (
    f"WITH {_PROJECTION} SELECT campaign_id, date, impressions, clicks FROM projection"
)

PLANNED_ORDERS = f"""
WITH {_PROJECTION}
SELECT campaign_id, date, landing_page_variant, clicks, expected_orders::DOUBLE AS expected_orders FROM projection
"""

PLANNED_REVENUE = (
    f"SELECT * EXCLUDE (impressions, clicks) FROM ({CAMPAIGN_PLAN_PROJECTION})"
)

PLAN_VS_ACTUAL = f"""
WITH {_PROJECTION}, planned AS (
    SELECT campaign_id AS id, start_date, least(end_date, {_CUTOFF}) AS last_date, budget,
        sum(clicks) AS clicks_due, sum(revenue) AS revenue_due, sum(commission_paid) AS commission_due
    FROM projection WHERE date <= {_CUTOFF} GROUP BY ALL
), compared AS (
    SELECT planned.*, {sql.MEASURE_SUMS} FROM planned
    LEFT JOIN (FROM traffic UNION ALL BY NAME FROM conversions)
        ON campaign_id = id AND date BETWEEN start_date AND last_date
    GROUP BY ALL
)
SELECT id AS campaign_id, clicks_due::BIGINT AS planned_clicks, clicks AS actual_clicks,
    revenue_due::DOUBLE AS planned_revenue, revenue::DOUBLE AS actual_revenue,
    commission_due::DOUBLE AS planned_commission, commission_paid::DOUBLE AS actual_commission,
    {sql.divide_or_null("revenue", "revenue_due")} AS attainment, {sql.divide_or_null("commission_paid", "budget")} AS budget_used
FROM compared
"""

CAMPAIGN_DELIVERY_GAPS = f"""
WITH calendar AS (
    SELECT campaign_id, unnest(generate_series(start_date, least(end_date, {_CUTOFF}), INTERVAL 1 DAY))::DATE AS date
    FROM campaigns WHERE {_CUTOFF} IS NOT NULL
), dark AS (
    SELECT *, date - row_number() OVER (PARTITION BY campaign_id ORDER BY date)::INT AS run
    FROM calendar ANTI JOIN (FROM traffic WHERE clicks > 0) USING (campaign_id, date)
)
SELECT campaign_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
FROM dark GROUP BY campaign_id, run
"""

ZERO_CONVERSION_CAMPAIGNS = """
SELECT campaign_id, campaign_name, partner_name, sum(clicks)::BIGINT AS clicks, count(DISTINCT date) AS active_days,
    min(date) AS first_date, max(date) AS last_date
FROM traffic JOIN campaigns USING (campaign_id) LEFT JOIN partners USING (partner_id)
ANTI JOIN (FROM conversions WHERE orders > 0) USING (campaign_id)
WHERE clicks > 0 GROUP BY ALL
"""

TOP_CAMPAIGNS_PER_VERTICAL = f"""
WITH weeks AS (
    SELECT p.vertical, date_trunc('week', date)::DATE AS week, campaign_id, campaign_name, partner_name,
        {sql.SALES_SUMS}
    FROM conversions JOIN campaigns USING (campaign_id) JOIN partners p USING (partner_id)
    WHERE date IS NOT NULL AND p.vertical IS NOT NULL GROUP BY ALL
)
SELECT vertical, week,
    row_number() OVER (PARTITION BY vertical, week ORDER BY revenue - commission_paid DESC, campaign_id)::INT AS rank,
    campaign_id, campaign_name, partner_name, revenue::DOUBLE AS revenue, commission_paid::DOUBLE AS commission_paid,
    (revenue - commission_paid)::DOUBLE AS net_revenue
FROM weeks QUALIFY rank <= 5
"""

DEVICE_CHANNEL_CUBE = f"""
WITH taken AS (
    SELECT t.*, p.vertical, clicks / sum(clicks) OVER (PARTITION BY campaign_id, date) AS share
    FROM traffic t JOIN campaigns USING (campaign_id) JOIN partners p USING (partner_id) WHERE clicks > 0
)
SELECT *, revenue / clicks AS epc FROM (
    SELECT grouping(vertical, device_type, channel)::INT AS level, vertical, device_type, channel,
        sum(clicks)::BIGINT AS clicks, coalesce(sum(share * orders), 0) AS orders,
        coalesce(sum(share * revenue), 0) AS revenue, coalesce(sum(share * commission_paid), 0) AS commission_paid
    FROM taken
    LEFT JOIN (SELECT campaign_id, date, {sql.SALES_SUMS} FROM conversions GROUP BY ALL) USING (campaign_id, date)
    GROUP BY CUBE (vertical, device_type, channel) HAVING count(*) > 0
)
"""

VARIANT_SIGNIFICANCE = f"""
WITH {sql.CAMPAIGN_RATES}, sides AS (
    SELECT vertical, if(landing_page_variant = 'A', rate, NULL) AS a, if(landing_page_variant = 'B', rate, NULL) AS b
    FROM campaign_rates WHERE landing_page_variant IN ('A', 'B')
)
SELECT vertical, count(a) AS campaigns_a, count(b) AS campaigns_b, avg(a) AS rate_a, avg(b) AS rate_b,
    if(rate_a > 0, rate_b / rate_a - 1, NULL) AS lift,
    (rate_b - rate_a) / nullif(sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)), 0) AS t_score,
    coalesce(abs(t_score) > 1.96, false) AS significant
FROM sides GROUP BY ROLLUP (vertical) HAVING count(*) > 0
"""
