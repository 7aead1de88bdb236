"""DuckDB SQL equivalents of the closed-form queries in :mod:`clickledger.plans.modelling`."""

from clickledger.plans import inputs_sql as sql

PROPENSITY_CALIBRATION = f"""
WITH {sql.CURRENT_CLICKS}, scored AS (
    SELECT *, {sql.PRICE_BASED_CVR} AS chance,
        len([edge FOR edge IN [10, 25, 50, 100, 250] IF product_price >= edge])::INT AS price_band
    FROM current_clicks WHERE product_price IS NOT NULL AND is_converted IS NOT NULL
)
SELECT price_band, device_type, count(*) AS clicks, count(*) FILTER (is_converted) AS orders,
    sum(chance) AS expected_orders, orders / expected_orders AS ratio, avg((chance - is_converted::INT) ** 2) AS brier
FROM scored GROUP BY price_band, device_type
"""

CAMPAIGN_RATE_ESTIMATES = f"""
WITH {sql.CAMPAIGN_RATES}, pooled AS (
    SELECT *, sum(orders) OVER peers / sum(clicks) OVER peers AS m FROM campaign_rates
    WHERE orders BETWEEN 0 AND clicks WINDOW peers AS (PARTITION BY vertical)
), fitted AS (
    SELECT *,
        (sum(clicks * (rate - m) ** 2) OVER peers - m * (1 - m) * count(*) OVER peers) / sum(clicks) OVER peers AS v,
        greatest(m * (1 - m) / v - 1, 0) AS s
    FROM pooled WINDOW peers AS (PARTITION BY vertical)
)
SELECT campaign_id, vertical, clicks, orders, rate AS raw_rate, m AS prior_rate,
    if(v > 0, (orders + s * m) / (clicks + s), m) AS estimated_rate
FROM fitted
"""
