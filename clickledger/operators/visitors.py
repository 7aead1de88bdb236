"""Visitor analytics: session funnels, sessionization, click bursts and cohort retention.

A crawler or a stuck session can account for a large share of the log. To avoid skewed window partitions, each
visitor's clicks are first pre-aggregated or split into time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total, sum_columns
from clickledger.functions.wallclock import (
    MINUTE,
    SECOND,
    to_micros,
    slot,
    truncate_to_week,
)
from clickledger.operators.clicks import current_clicks
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import running_totals

BURST_CLICKS = 10
BURST_SPAN = 60 * SECOND
VISIT_GAP = 30 * MINUTE

_SPANS_PER_BUCKET = 10


def session_funnel(click_log: DataFrame) -> DataFrame:
    """Count total, multi-click and converting sessions per entry source, with the exact median session duration."""
    clicks = current_clicks(
        click_log, "session_id", "timestamp", "utm_source", "is_converted"
    )
    sessions = (
        clicks.filter(all_not_null("session_id", "timestamp"))
        .groupBy("session_id")
        .agg(
            F.min_by("utm_source", F.struct("timestamp", "click_id")).alias(
                "utm_source"
            ),
            F.count("*").alias("clicks"),
            F.bool_or("is_converted").alias("converted"),
            (to_micros(F.max("timestamp")) - to_micros(F.min("timestamp"))).alias(
                "length"
            ),
        )
    )
    count_exprs = {
        "sessions": F.count("*"),
        "clicks": F.sum("clicks"),
        "multi_click_sessions": F.count_if(F.col("clicks") > 1),
        "converting_sessions": F.count_if("converted"),
    }
    histogram = sessions.groupBy("utm_source", "length").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )

    # Derive the median from a sorted histogram, since Spark's exact median collects a source's values in one task.
    cumulative = running_totals(histogram, ["utm_source", "length"], through="sessions")
    rank_start = F.col("through") - F.col("sessions")
    rank_end = F.col("through")
    twice_midpoint = F.col("twice_middle")
    source_midpoints = cumulative.groupBy("utm_source").agg(
        (F.min(rank_start) + F.max(rank_end)).alias("twice_middle")
    )
    median_candidate = F.when(
        twice_midpoint.between(2 * rank_start, 2 * rank_end), F.col("length")
    )
    return (
        lookup_join(cumulative, source_midpoints, ["utm_source"], match_nulls=True)
        .groupBy("utm_source")
        .agg(
            *sum_columns(*count_exprs),
            (F.avg(median_candidate) / SECOND).alias("median_seconds"),
        )
    )


def flag_bursts(
    clicks: DataFrame, min_clicks: int = BURST_CLICKS, span_micros: int = BURST_SPAN
) -> DataFrame:
    """Count deduplicated ``clicks`` per visitor, timestamp and source, and flag bursts with ``is_suspect``.

    A row is suspect if the visitor has at least ``min_clicks`` clicks in the ``span_micros`` ending at its timestamp.
    """
    time = F.col("time")
    bucket_size = span_micros * _SPANS_PER_BUCKET
    click_counts = (
        clicks.filter(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", to_micros("timestamp").alias("time"), "utm_source")
        .agg(F.count("*").alias("clicks"))
    )
    # Replicate rows near the end of a bucket into the next one to catch bursts that cross the boundary. Explode to one
    # row per click, capped at min_clicks, so that a single lag finds the start of a run of min_clicks clicks.
    primary_bucket = slot(time, bucket_size)
    buckets = F.sequence(
        primary_bucket, slot(time + span_micros, bucket_size), F.lit(bucket_size)
    )
    copies = F.sequence(F.lit(1), F.least("clicks", F.lit(min_clicks)))
    exploded = click_counts.withColumn("stretch", F.explode(buckets)).withColumn(
        "copy", F.explode(copies)
    )
    bucket_window = Window.partitionBy("user_id", "stretch").orderBy(time)
    return (
        exploded.withColumn(
            "run_start", F.lag(time, min_clicks - 1).over(bucket_window)
        )
        .withColumn(
            "is_suspect",
            F.coalesce(
                F.max("run_start").over(bucket_window) >= time - span_micros,
                F.lit(False),
            ),
        )
        .filter((F.col("stretch") == primary_bucket) & (F.col("copy") == 1))
        .select("user_id", "time", "utm_source", "clicks", "is_suspect")
    )


def detect_click_bursts(
    click_log: DataFrame, min_clicks: int = BURST_CLICKS, span_micros: int = BURST_SPAN
) -> DataFrame:
    """Return sources with bot-like click bursts, along with their suspect click and visitor counts."""
    flagged = flag_bursts(
        current_clicks(click_log, "user_id", "timestamp", "utm_source"),
        min_clicks,
        span_micros,
    )
    is_suspect = F.col("is_suspect")
    source_totals = flagged.groupBy("utm_source").agg(
        F.sum("clicks").alias("clicks"),
        total(F.when(is_suspect, F.col("clicks"))).alias("suspect_clicks"),
        F.count_distinct(F.when(is_suspect, F.col("user_id"))).alias("suspect_users"),
    )
    suspect_sources = source_totals.filter(F.col("suspect_clicks") > 0)
    return suspect_sources.withColumn(
        "suspect_share", F.col("suspect_clicks") / F.col("clicks")
    )


def compute_cohort_retention(click_log: DataFrame) -> DataFrame:
    """Compute weekly active visitors, buyers and retention per cohort (first-seen week and acquisition channel)."""
    clicks = current_clicks(
        click_log, "user_id", "timestamp", "utm_medium", "is_converted"
    )
    user_weeks = (
        clicks.filter(all_not_null("user_id", "timestamp"))
        .groupBy(
            "user_id", truncate_to_week(F.col("timestamp").cast("date")).alias("week")
        )
        .agg(
            F.min_by("utm_medium", F.struct("timestamp", "click_id")).alias(
                "first_medium"
            ),
            F.bool_or("is_converted").alias("bought"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    with_cohort = user_weeks.withColumns(
        {
            "cohort_week": F.first("week").over(user_window),
            "channel": F.first("first_medium").over(user_window),
        }
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    weekly_activity = with_cohort.groupBy("cohort_week", "channel", week_offset).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    # All members are active in their cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_week", "channel")
    )
    return weekly_activity.select(
        "cohort_week",
        "channel",
        "week_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def assign_visits(clicks: DataFrame, gap_micros: int = VISIT_GAP) -> DataFrame:
    """Sessionize clicks, adding ``visit_start`` and ``visit_end``. Inactivity over ``gap_micros`` starts a new visit.

    A visitor's clicks within a time bucket of ``gap_micros`` always share a visit, so only the buckets need sorting.
    """
    bucketed = clicks.withColumn("slot", slot(to_micros("timestamp"), gap_micros))
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    visit_window = Window.partitionBy("user_id", "visit_start")
    idle_micros = to_micros("first") - to_micros(F.lag("last").over(user_window))
    visits = (
        bucket_bounds.withColumn(
            "opens_visit", F.coalesce(idle_micros > gap_micros, F.lit(True))
        )
        .withColumn(
            "visit_start",
            F.max(F.when(F.col("opens_visit"), F.col("first"))).over(user_window),
        )
        .select(
            "user_id",
            "slot",
            "visit_start",
            F.max("last").over(visit_window).alias("visit_end"),
        )
    )
    return lookup_join(bucketed, visits, ["user_id", "slot"]).drop("slot")


def summarize_visits(visit_clicks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`assign_visits` to one row per visit, counting distinct clicks and orders."""
    visit_keys = ("user_id", "visit_start", "visit_end")
    clicks = visit_clicks.groupBy(*visit_keys, "click_id").agg(
        F.bool_or("is_converted").alias("is_converted")
    )
    return clicks.groupBy(*visit_keys).agg(
        F.count("*").alias("clicks"), F.count_if("is_converted").alias("orders")
    )
