"""Shared DuckDB expressions and CTEs for the SQL equivalents of the built-in queries.

The SQL deliberately uses unoptimized joins and single-stage windows, as a reference for the library's optimizations.
"""

from __future__ import annotations


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({divide_or_null(numerator, denominator)}, 0)"


def divide_or_null(numerator: str, denominator: str) -> str:
    return f"CASE WHEN ({denominator}) > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def divide_or_infinity(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN ({numerator}) = 0 THEN 0
        WHEN ({denominator}) = 0 THEN sign({numerator}) * 'inf'::DOUBLE
        ELSE ({numerator})::DOUBLE / ({denominator})::DOUBLE END"""


def draw(salt: str, *keys: str) -> str:
    escape_template = r"replace(replace(replace({}::VARCHAR, '\', '\\'), '|', '\|'), '<null>', '\<null>')"
    key_exprs = ", ".join(
        f"coalesce({escape_template.format(key)}, '<null>')" for key in keys
    )
    return f"(('0x' || left(md5(concat_ws('|', '{salt}', '42', {key_exprs})), 8))::BIGINT / 4294967296e0)"


def sample_vertical(partner_column: str) -> str:
    return f"['Tech', 'Fashion', 'Home', 'Beauty', 'Finance'][1 + floor(5 * {draw('vertical', partner_column)})::INT]"


def sample_variant(partner_column: str, campaign_column: str) -> str:
    return f"if({draw('variant', partner_column, campaign_column)} < 0.5, 'A', 'B')"


def sample_impressions(*keys: str) -> str:
    return f"greatest(clicks, floor(clicks / (0.005e0 + (0.035e0 - 0.005e0) * {draw('ctr', *keys)}))::BIGINT)"


def sample_commission_rate(*keys: str) -> str:
    return f"((2000 + floor(1000 * {draw('commission', *keys)})::INT) * 0.0001)"


PRICE_BASED_CVR = """CASE WHEN product_price = -10 THEN 0.15e0 WHEN product_price IS NOT NULL
    THEN least(greatest(0.05e0 * (50e0 / (product_price::DOUBLE + 10)), 0.01e0), 0.15e0) END"""

FACT_COLUMNS = """date, campaign_id, device_type, channel, clicks, impressions, orders, revenue::DOUBLE AS revenue,
    commission_paid::DOUBLE AS commission_paid, partner_name, vertical, campaign_name, landing_page_variant"""

SALES_SUMS = """coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(commission_paid), 0) AS commission_paid"""

MEASURE_SUMS = f"""coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    {SALES_SUMS}"""

CLICK_SALES = """count(*) FILTER (is_converted) AS orders,
    coalesce(sum(product_price) FILTER (is_converted), 0) AS revenue,
    coalesce(sum(product_price * commission_rate) FILTER (is_converted), 0) AS commission_paid"""

MONEY_AS_DOUBLES = (
    "REPLACE (revenue::DOUBLE AS revenue, commission_paid::DOUBLE AS commission_paid)"
)

ROI = divide_or_infinity("revenue - commission_paid", "commission_paid")

FACT = """fact AS (
    SELECT t.*, v.conversion_id, coalesce(v.orders, 0) AS orders, coalesce(v.revenue, 0) AS revenue,
        coalesce(v.commission_paid, 0) AS commission_paid,
        p.partner_name, p.vertical, c.campaign_name, c.landing_page_variant
    FROM traffic t
    LEFT JOIN conversions v ON v.campaign_id = t.campaign_id AND v.date = t.date
    JOIN campaigns c ON c.campaign_id = t.campaign_id
    JOIN partners p ON p.partner_id = c.partner_id
)"""

PERFORMANCE = f"""{FACT}, overall AS (
    SELECT *, {divide_or_zero("clicks", "impressions")} AS ctr, {divide_or_zero("orders", "clicks")} AS conversion_rate,
        {divide_or_zero("revenue", "clicks")} AS epc, {divide_or_zero("revenue", "orders")} AS aov,
        {divide_or_zero("revenue - commission_paid", "commission_paid")} AS roi
    FROM (SELECT {MEASURE_SUMS} FROM fact)
), perf AS (
    SELECT *, {divide_or_infinity("clicks", "impressions")} AS ctr, {divide_or_infinity("orders", "clicks")} AS conversion_rate,
        {divide_or_infinity("revenue", "clicks")} AS epc, {divide_or_infinity("revenue", "orders")} AS aov, {ROI} AS roi
    FROM (
        SELECT partner_name, vertical, {MEASURE_SUMS} FROM fact
        WHERE partner_name IS NOT NULL AND vertical IS NOT NULL GROUP BY ALL
    )
), by_revenue AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, partner_name, vertical)::INT AS rank, * FROM perf
), by_roi AS (
    SELECT row_number() OVER (ORDER BY roi DESC, partner_name, vertical)::INT AS rank, * FROM perf
), low_by_name AS (
    SELECT row_number() OVER (ORDER BY partner_name, vertical)::INT AS rank, * FROM perf WHERE roi < 1
)"""

CURRENT_CLICKS = """current_clicks AS (
    SELECT * FROM click_log
    QUALIFY row_number() OVER (
        PARTITION BY click_id
        ORDER BY received_at DESC, user_id, session_id, timestamp, product_asin, product_category, product_price,
            device_type, utm_source, utm_medium, utm_campaign, referrer_url, is_converted, commission_rate
    ) = 1
)"""

CAMPAIGN_KEYS = """campaign_keys AS (
    SELECT partner_name AS utm_source, campaign_name AS utm_campaign, max(campaign_id) AS campaign_id
    FROM campaigns JOIN partners USING (partner_id) GROUP BY ALL
)"""

CLICK_TRAFFIC = """click_traffic AS (
    SELECT timestamp::DATE AS date, utm_source, utm_campaign, device_type, utm_medium AS channel, count(*) AS clicks
    FROM click_log
    WHERE timestamp IS NOT NULL AND utm_source || utm_campaign || device_type || utm_medium IS NOT NULL
    GROUP BY ALL
)"""

MERGED_CONVERSIONS = """winners AS (
    SELECT * FROM conversion_updates
    QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY reported_at DESC, update_id DESC) = 1
), merged AS (
    SELECT *, NULL::BIGINT AS last_update_id FROM conversions ANTI JOIN winners USING (conversion_id)
    UNION ALL
    SELECT conversion_id, campaign_id, date, orders, revenue, commission_paid, new_customer_flag, update_id
    FROM winners WHERE change_type <> 'delete'
)"""

CAMPAIGN_RATES = """campaign_rates AS (
    SELECT campaign_id, p.vertical, landing_page_variant, clicks, coalesce(sold, 0) AS orders, orders / clicks AS rate
    FROM (SELECT campaign_id, sum(clicks)::BIGINT AS clicks FROM traffic GROUP BY ALL)
    LEFT JOIN (SELECT campaign_id, sum(orders)::BIGINT AS sold FROM conversions GROUP BY ALL) USING (campaign_id)
    JOIN campaigns USING (campaign_id)
    JOIN partners p USING (partner_id)
    WHERE clicks > 0 AND p.vertical IS NOT NULL
)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_CSV_TEXTS = ", ".join(
    f"cells[list_position(names, '{name}')] AS {alias}"
    for name, alias in {
        "click_id": "id_text",
        "timestamp": "time_text",
        "product_price": "price_text",
        **{
            name: name
            for name in ("user_id", "session_id", "product_asin", "device_type")
        },
        **{name: name for name in ("utm_source", "utm_medium", "utm_campaign")},
    }.items()
)

CSV_LINES = rf"""split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)
    ] END AS fields
    FROM click_export
), bound_lines AS (
    SELECT l.file_name, h.fields AS names, [
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
            '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN l.fields
    ] AS cells
    FROM split_lines l LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no <> 1 AND l.line <> ''
), csv_lines AS (
    SELECT file_name, names, cells, {_CSV_TEXTS},
        if(regexp_full_match(id_text, '[+-]?\d+'), try_cast(id_text AS BIGINT), NULL) AS click_id,
        if(regexp_full_match(price_text, '[+-]?\d+(\.\d+)?'), try_cast(price_text AS DECIMAL(12, 2)), NULL)
            AS product_price,
        try_cast(regexp_extract(
            time_text, '^(\d{{4}}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?$', 1
        ) AS TIMESTAMP) AS clicked_at,
        CASE
            WHEN NOT coalesce(list_has_all(
                names, ['timestamp', 'product_price', 'device_type', 'utm_source', 'utm_medium', 'utm_campaign']
            ), false) THEN 'bad_header'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'bad_shape'
            WHEN time_text IS NOT NULL AND clicked_at IS NULL THEN 'bad_timestamp'
            WHEN price_text IS NOT NULL AND product_price IS NULL THEN 'bad_price'
            WHEN time_text || price_text || device_type || utm_source || utm_medium || utm_campaign IS NULL
                THEN 'incomplete'
            ELSE 'ok'
        END AS status
    FROM bound_lines
), csv_clicks AS (
    SELECT file_name, click_id, user_id, session_id, clicked_at AS timestamp, clicked_at::DATE AS date, product_asin,
        product_price, device_type, utm_source, utm_medium, utm_campaign
    FROM csv_lines WHERE status IN ('ok', 'incomplete')
)"""
