"""Display-formatted tables and the Markdown stakeholder report built from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import sum_columns
from clickledger.functions.formats import format_fixed, format_money, percent, text
from clickledger.operators.fact import MEASURES
from clickledger.operators.insights import (
    LOW_ROI,
    PARTNERS_TO_SCALE,
    get_partners_to_review,
    roi_segment_counts,
    top_by_revenue,
)
from clickledger.operators.kpis import (
    PARTNER_GRAIN,
    compute_overall_kpis,
    partner_performance,
)
from clickledger.workspace import materialize

LEADERBOARD_SIZE = 5

# Markdown header lines for each section, in report order.
SECTION_HEADERS = {
    "summary": ["", "## Summary", ""],
    "scale": ["", "## Partners to scale", ""],
    "review": ["", "## Partners to review", ""],
    "leaderboard": [
        "",
        "## Leaderboard",
        "",
        "| Partner | Revenue | ROI | EPC |",
        "| --- | ---: | ---: | ---: |",
    ],
}

# Captions for the metrics in the summary section.
SUMMARY_CAPTIONS = {
    "revenue": "Revenue",
    "commission_paid": "Commission paid",
    "roi": "ROI",
    "orders": "Orders",
}


def build_executive_summary(fact: DataFrame) -> DataFrame:
    """Return one row of formatted KPIs: revenue, commission, ROI as a percentage, orders and average order value."""
    return compute_overall_kpis(fact).select(
        format_money("revenue", thousands=True).alias("revenue"),
        format_money("commission_paid", thousands=True).alias("commission_paid"),
        percent("roi", places=1).alias("roi"),
        F.col("orders").cast("string"),
        format_money("aov").alias("aov"),
    )


def partner_drilldown(performance: DataFrame) -> DataFrame:
    """Format the monetary, percentage and ratio columns of partner performance as strings."""
    return performance.withColumns(
        {
            "revenue": format_money("revenue", thousands=True),
            "commission_paid": format_money("commission_paid", thousands=True),
            "ctr": percent("ctr"),
            "conversion_rate": percent("conversion_rate"),
            "epc": format_money("epc"),
            "aov": format_money("aov"),
            "roi": format_fixed("roi"),
        }
    )


def leaderboard(performance: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` partners by revenue, with formatted revenue, ROI and earnings per click."""
    return top_by_revenue(performance, k).select(
        "rank",
        "partner_name",
        format_money("revenue").alias("revenue"),
        format_fixed("roi").alias("roi"),
        format_money("epc").alias("epc"),
    )


def build_report_items(fact: DataFrame) -> DataFrame:
    """Return one row per report item with its ``section``, ``position``, plain ``text`` and ``markdown`` line."""
    # Scan the fact table once. Keep partners with null names because they count toward the totals.
    partner_totals = materialize(
        fact.groupBy(*PARTNER_GRAIN).agg(*sum_columns(*MEASURES))
    )
    performance = partner_performance(partner_totals)
    top_partners = leaderboard(performance)
    rank, name = F.col("rank"), F.col("partner_name")
    revenue = F.col("revenue")
    roi = F.col("roi")
    low_roi_count = F.col("low_roi_partners")

    def format_table_row(first_cell: Column) -> Column:
        return text("| ", F.concat_ws(" | ", first_cell, revenue, roi, "epc"), " |")

    metrics = build_executive_summary(partner_totals).select(
        F.posexplode(F.array(*SUMMARY_CAPTIONS)).alias("index", "figure")
    )
    caption = F.get(F.lit(list(SUMMARY_CAPTIONS.values())), "index")
    metric_value = F.col("figure")
    to_scale = top_partners.filter(rank <= PARTNERS_TO_SCALE)
    count_line = text(f"Partners with an ROI below {LOW_ROI:g}: ", low_roi_count)
    sections = [
        _build_section_items(
            metrics,
            "summary",
            F.col("index") + 1,
            metric_value,
            text("- ", caption, ": ", metric_value),
        ),
        _build_section_items(
            to_scale,
            "scale",
            rank,
            name,
            text(
                "- ", _escape_markdown(name), " (revenue ", revenue, ", ROI ", roi, ")"
            ),
        ),
        _build_section_items(
            roi_segment_counts(performance),
            "review",
            F.lit(1),
            text(low_roi_count),
            count_line,
        ),
        _build_section_items(
            get_partners_to_review(performance),
            "review",
            rank + 1,
            name,
            text("- ", _escape_markdown(name)),
        ),
        _build_section_items(
            top_partners,
            "leaderboard",
            rank,
            format_table_row(name),
            format_table_row(_escape_markdown(name)),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def render_report_lines(items: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """Render the report items as numbered Markdown lines. There are at most 15 items."""
    title = [
        "# Affiliate programme report",
        "",
        f"Generated on {generated_at:%Y-%m-%d %H:%M:%S}",
    ]
    parts = [_tag_with_section("title", F.lit(title))]
    for section, header_lines in SECTION_HEADERS.items():
        section_items = F.collect_list(
            F.when(F.col("section") == section, F.struct("position", "markdown"))
        )
        parts.append(
            _tag_with_section(
                section,
                F.concat(F.lit(header_lines), F.sort_array(section_items)["markdown"]),
            )
        )
    lines = items.agg(F.concat(*parts).alias("lines")).select(
        F.posexplode("lines").alias("index", "line")
    )
    return lines.select((F.col("index") + 1).alias("line_no"), "line.*")


def build_stakeholder_report(fact: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """Build the full report as ``(line_no, section, markdown)`` rows."""
    return render_report_lines(build_report_items(fact), generated_at)


def _build_section_items(
    df: DataFrame, section: str, position: Column, plain_text: Column, markdown: Column
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        position.alias("position"),
        plain_text.alias("text"),
        markdown.alias("markdown"),
    )


def _tag_with_section(section: str, lines: Column) -> Column:
    return F.transform(
        lines,
        lambda line: F.struct(F.lit(section).alias("section"), line.alias("markdown")),
    )


def _escape_markdown(name: Column) -> Column:
    """Escape a partner-supplied name so it cannot break a table or inject links or markup."""
    return F.regexp_replace(
        F.regexp_replace(name, r"\R", " "), r"[\\|*`<\[\]]", r"\\$0"
    )
