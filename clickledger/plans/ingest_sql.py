"""DuckDB SQL equivalents of the queries in :mod:`clickledger.plans.ingest`."""

from clickledger.plans import inputs_sql as sql

_CLICK_CONVERSIONS = f"""click_conversions AS (
    SELECT timestamp::DATE AS date, utm_source, utm_campaign, {sql.CLICK_SALES} FROM click_log
    WHERE timestamp IS NOT NULL AND utm_source IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY ALL
)"""

_PARTNER_ID = "(SELECT max(partner_id) FROM partners WHERE partner_name IS NOT DISTINCT FROM utm_source) AS partner_id"

CLICK_LOG_TO_LEADERBOARD = f"""
WITH {sql.CLICK_TRAFFIC}, {_CLICK_CONVERSIONS}, repeated AS (
    SELECT utm_source, sum(clicks)::BIGINT AS clicks, {sql.SALES_SUMS}
    FROM click_traffic JOIN click_conversions USING (date, utm_source, utm_campaign) GROUP BY ALL
), once AS (
    SELECT utm_source, sum(revenue)::DOUBLE AS revenue_once
    FROM click_conversions SEMI JOIN click_traffic USING (date, utm_source, utm_campaign) GROUP BY ALL
)
SELECT * {sql.MONEY_AS_DOUBLES} FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC, utm_source)::INT AS rank, utm_source AS partner_name, clicks,
        orders, revenue, commission_paid, revenue::DOUBLE / clicks AS epc, {sql.ROI} AS roi, revenue_once
    FROM repeated JOIN once USING (utm_source)
) WHERE rank <= 10
"""

PARTNERS_FROM_CLICKS = f"""
SELECT row_number() OVER (ORDER BY min(click_id), utm_source) AS partner_id, utm_source AS partner_name,
    {sql.sample_vertical("utm_source")} AS vertical
FROM click_log GROUP BY utm_source
"""

CAMPAIGNS_FROM_CLICKS = f"""
SELECT row_number() OVER (ORDER BY min(click_id), partner_name, utm_campaign) AS campaign_id, partner_id, partner_name,
    utm_campaign AS campaign_name, {sql.sample_variant("partner_name", "utm_campaign")} AS landing_page_variant
FROM click_log JOIN ({PARTNERS_FROM_CLICKS}) ON partner_name IS NOT DISTINCT FROM utm_source
GROUP BY partner_id, partner_name, utm_campaign
"""

CLICK_CAMPAIGN_LOOKUP = f"""
WITH {sql.CAMPAIGN_KEYS}
SELECT click_id, timestamp::DATE AS date, utm_source, utm_campaign, {_PARTNER_ID}, campaign_id
FROM click_log LEFT JOIN campaign_keys USING (utm_source, utm_campaign)
"""

DAILY_TRAFFIC = f"""
WITH {sql.CLICK_TRAFFIC}
SELECT row_number() OVER (ORDER BY date, utm_source, utm_campaign, device_type, channel) AS traffic_id, *,
    {sql.sample_impressions("date", "utm_source", "utm_campaign", "device_type", "channel")} AS impressions
FROM click_traffic
"""

DAILY_CONVERSIONS = f"""
WITH {_CLICK_CONVERSIONS}
SELECT row_number() OVER (ORDER BY date, first_click, utm_source, utm_campaign) AS conversion_id,
    c.* {sql.MONEY_AS_DOUBLES}
FROM click_conversions c
JOIN (
    SELECT utm_source, utm_campaign, min(click_id) AS first_click FROM click_log GROUP BY ALL
) USING (utm_source, utm_campaign)
"""

MODELLED_CLICK_SALES = f"""
SELECT click_id, l.product_price::DOUBLE AS product_price, {sql.PRICE_BASED_CVR} AS cvr_prob,
    coalesce({sql.draw("convert", "click_id")} < cvr_prob, false) AS sold,
    if(sold, l.product_price, 0)::DOUBLE AS revenue,
    if(sold, l.product_price * {sql.sample_commission_rate("click_id")}, 0)::DOUBLE AS commission
FROM click_log l
"""

SOURCE_SPELLING_VARIANTS = """
SELECT utm_source, first_value(utm_source) OVER (family ORDER BY clicks DESC, utm_source) AS preferred, clicks,
    clicks / sum(clicks) OVER family AS share
FROM (SELECT utm_source, count(*) AS clicks FROM click_log WHERE utm_source IS NOT NULL GROUP BY ALL)
WINDOW family AS (PARTITION BY lower(trim(utm_source, ' ')))
QUALIFY count(*) OVER family > 1
"""

CLICK_DATES = "SELECT click_id, timestamp, timestamp::DATE AS date FROM click_log"

NUMBERED_DELIVERIES = """
SELECT row_number() OVER (ORDER BY received_at, click_id) AS delivery_id, received_at, click_id FROM click_log
"""

CONFORMED_UPDATES = """
SELECT conversion_id, campaign_id, date, orders, revenue::DOUBLE AS revenue,
    commission_paid::DOUBLE AS commission_paid, new_customer_flag
FROM conversion_updates
"""

DRAWN_VERTICALS = f"SELECT partner_id, partner_name, {sql.sample_vertical('partner_name')} AS vertical FROM partners"

DRAWN_VARIANTS = f"""
SELECT campaign_id, partner_name, campaign_name,
    {sql.sample_variant("partner_name", "campaign_name")} AS landing_page_variant
FROM campaigns JOIN partners USING (partner_id)
"""

DRAWN_IMPRESSIONS = f"SELECT traffic_id, clicks, {sql.sample_impressions('traffic_id')} AS impressions FROM traffic"

CLICK_PROPENSITIES = (
    f"SELECT click_id, product_price, cvr_prob FROM ({MODELLED_CLICK_SALES})"
)

SAMPLED_SALES = (
    f"SELECT click_id, cvr_prob, sold AS is_converted FROM ({MODELLED_CLICK_SALES})"
)

CLICK_REVENUE = """
SELECT click_id, is_converted, if(is_converted, product_price, 0)::DOUBLE AS revenue_amt FROM click_log
"""

CLICK_COMMISSION = """
SELECT click_id, if(is_converted, product_price, 0)::DOUBLE AS revenue_amt,
    l.commission_rate::DOUBLE AS commission_rate,
    if(revenue_amt = 0, 0, product_price * l.commission_rate)::DOUBLE AS commission_amt
FROM click_log l
"""

SOURCE_PARTNERS = f"SELECT utm_source, count(*) AS deliveries, {_PARTNER_ID} FROM click_log GROUP BY utm_source"

KNOWN_CAMPAIGN_TRAFFIC = f"""
WITH {sql.CLICK_TRAFFIC}, {sql.CAMPAIGN_KEYS}
SELECT * FROM click_traffic JOIN campaign_keys USING (utm_source, utm_campaign)
"""
