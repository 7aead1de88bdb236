"""DuckDB SQL equivalents of the queries in :mod:`clickledger.plans.quality`."""

from clickledger.operators.fact import FACT_COLUMNS
from clickledger.plans import inputs_sql as sql

_NULL_CELLS = " + ".join(f"count(*) - count({name})" for name in FACT_COLUMNS)

_OUTLIERS = """outliers AS (
    SELECT *, (revenue::DOUBLE - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0) AS z_score
    FROM fact WHERE revenue > 0 QUALIFY abs(z_score) > 3
)"""

QUALITY_REPORT = f"""
WITH {sql.FACT}, {_OUTLIERS}, checks AS (
    SELECT 1 AS seq, 'CRITICAL' AS severity, 'clicks_over_impressions' AS check_name, count(*) AS n,
        'Found ' || n || ' rows where Clicks > Impressions.' AS message
    FROM fact WHERE clicks > impressions
    UNION ALL
    SELECT 2, 'CRITICAL', 'negative_amounts', count(*) AS n,
        'Found ' || n || ' rows with negative Revenue or Commission.'
    FROM fact WHERE revenue < 0 OR commission_paid < 0
    UNION ALL
    SELECT 3, 'WARNING', 'missing_values', {_NULL_CELLS} AS n, 'Found ' || n || ' missing values in dataset.' FROM fact
    UNION ALL
    SELECT 4, 'INFO', 'revenue_outliers', count(*) AS n, 'Detected ' || n || ' revenue outliers (>3 Std Dev).'
    FROM outliers
)
SELECT * FROM checks WHERE n > 0
UNION ALL
SELECT 0, 'PASSED', 'all', 0, 'All data quality checks passed.' FROM checks HAVING max(n) = 0
"""

WAREHOUSE_HEALTH_SUMMARY = f"""
WITH {sql.PERFORMANCE}
SELECT 'load' AS section, 1 AS position, 'rows' AS label, count(*)::DOUBLE AS value, NULL::DOUBLE AS revenue FROM fact
UNION ALL
SELECT 'quality', row_number() OVER (ORDER BY seq)::INT, check_name, n, NULL FROM ({QUALITY_REPORT})
UNION ALL
SELECT 'kpi', unnest([1, 2, 3, 4, 5]), unnest(['ctr', 'conversion_rate', 'epc', 'aov', 'roi']),
    unnest([ctr, conversion_rate, epc, aov, roi]), NULL
FROM overall
UNION ALL
SELECT 'top_roi', rank, partner_name, roi, revenue::DOUBLE FROM by_roi WHERE rank <= 3
"""

LOAD_SUMMARY = f"WITH {sql.FACT} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("partners", "campaigns", "traffic", "conversions", "fact")
)

KEY_VIOLATIONS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'partners' AS table_name, 'duplicate_id' AS rule, partner_id::VARCHAR AS value FROM partners
    UNION ALL SELECT 'campaigns', 'duplicate_id', campaign_id FROM campaigns
    UNION ALL SELECT 'traffic', 'duplicate_id', traffic_id FROM traffic
    UNION ALL SELECT 'conversions', 'duplicate_id', conversion_id FROM conversions
    UNION ALL SELECT 'partners', 'duplicate_name', partner_name FROM partners
    UNION ALL SELECT 'conversions', 'duplicate_day', campaign_id || '|' || date FROM conversions
    UNION ALL SELECT 'campaigns', 'orphan_key', partner_id FROM campaigns ANTI JOIN partners USING (partner_id)
    UNION ALL SELECT 'traffic', 'orphan_key', campaign_id FROM traffic ANTI JOIN campaigns USING (campaign_id)
    UNION ALL SELECT 'conversions', 'orphan_key', campaign_id FROM conversions ANTI JOIN campaigns USING (campaign_id)
)
WHERE value IS NOT NULL GROUP BY table_name, rule, value HAVING count(*) > 1 OR rule = 'orphan_key'
"""

CLICKS_OVER_IMPRESSIONS = (
    f"WITH {sql.FACT} SELECT {sql.FACT_COLUMNS} FROM fact WHERE clicks > impressions"
)

NEGATIVE_AMOUNTS = f"WITH {sql.FACT} SELECT {sql.FACT_COLUMNS} FROM fact WHERE revenue < 0 OR commission_paid < 0"

MISSING_VALUES = f"WITH {sql.FACT} SELECT {_NULL_CELLS} AS missing_values FROM fact"

MISSING_VALUE_PROFILE = f"WITH {sql.FACT} " + " UNION ALL ".join(f"""
    SELECT date_trunc('month', date)::DATE AS month, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, null_count / row_count AS null_share
    FROM fact GROUP BY month
    """ for name in FACT_COLUMNS)

REVENUE_OUTLIERS = f"""
WITH {sql.FACT}, {_OUTLIERS}
SELECT traffic_id, conversion_id, date, campaign_id, partner_name, revenue::DOUBLE AS revenue, z_score FROM outliers
"""

CRITICAL_ROW_QUARANTINE = f"""
WITH {sql.FACT}
SELECT traffic_id, conversion_id, date, campaign_id, partner_name, impressions, clicks, revenue::DOUBLE AS revenue,
    commission_paid::DOUBLE AS commission_paid, coalesce(clicks > impressions, false) AS clicks_over_impressions,
    revenue < 0 OR commission_paid < 0 AS negative_amounts
FROM fact WHERE clicks_over_impressions OR negative_amounts
"""
