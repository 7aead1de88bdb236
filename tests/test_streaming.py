"""Tests for streaming jobs across micro-batches and failures. Final tables are also compared with SQL elsewhere."""

from __future__ import annotations

import datetime as dt
import random
from itertools import chain
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickledger.functions.columns import cast_decimals_to_double
from clickledger.jobs.merging import upsert_conversions
from clickledger.operators.fact import build_performance_fact
from clickledger.plans import streams_sql
from clickledger.plans.inputs import create_scratch_warehouse
from clickledger.sources.layouts import BY_DAY, BY_MONTH
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import write_warehouse
from clickledger.streaming import clicks
from clickledger.streaming import warehouse as warehouse_streams
from clickledger.streaming.feeds import (
    await_all,
    read_click_file_stream,
    read_table_stream,
)
from clickledger.streaming.sinks import COMPACTION_FAN_IN
from clickledger.workspace import broadcast_if_small, get_shared_dir
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    corrupt_input_files,
    collect_sorted_rows,
    run_sql,
    table,
    warehouse,
)

NOON = dt.datetime(2025, 7, 1, 12)
HEADER = "timestamp,product_price,device_type,utm_source,utm_medium,utm_campaign\n"


class LandingZone:
    """A landing directory for one table's input files, and the stream that reads from it."""

    def __init__(self, spark, parent_dir, name: str) -> None:
        self.name, self.folder = name, parent_dir / name
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name)

    def add(self, *rows) -> None:
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def make_delivery(
    click_id: int, event_minute: float, received: float | None = None, **overrides
) -> dict:
    """Build a click record with times given in minutes after noon. ``received`` defaults to the event time."""
    offsets = {
        "timestamp": event_minute,
        "received_at": event_minute if received is None else received,
    }
    timestamps = {
        name: NOON + dt.timedelta(minutes=offset) for name, offset in offsets.items()
    }
    defaults = {
        "user_id": "u",
        "utm_source": "alpha",
        "utm_campaign": "c",
        "device_type": "Mobile",
        "utm_medium": "Email",
    }
    return {"click_id": click_id, **timestamps, **defaults, **overrides}


def crash_and_restart(start_job, committed: bool) -> None:
    """Fail a batch just before or just after its tables are committed, then restart the job."""
    original_commit = TableStore.commit

    def failing_commit(store, *writes, progress):
        if committed:
            original_commit(store, *writes, progress=progress)
        raise OSError("stopped")

    with patch.object(TableStore, "commit", failing_commit), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        await_all(start_job())
    await_all(start_job())


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def log(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, "click_log")


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, log, root, committed
):
    log.add(make_delivery(1, 0), make_delivery(2, 1440))
    crash_and_restart(
        lambda: clicks.maintain_daily_traffic(log.stream, root), committed
    )
    second_day_files = (
        TableStore(spark, root).read("daily_traffic", ["2025-07-02"]).inputFiles()
    )
    log.add(make_delivery(3, 5, received=100_000))
    await_all(clicks.maintain_daily_traffic(log.stream, root))
    store = TableStore(spark, root)
    daily_counts = collect_sorted_rows(
        store.read("daily_traffic"), "date", "clicks", "late_clicks"
    )
    assert daily_counts == [(dt.date(2025, 7, 1), 2, 1), (dt.date(2025, 7, 2), 1, 0)]
    assert store.read("daily_traffic", ["2025-07-02"]).inputFiles() == second_day_files


def test_each_click_file_is_loaded_once(spark, tmp_path, root):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines_df = read_click_file_stream(spark, str(landing_dir))
    (landing_dir / "empty.csv").touch()
    await_all(clicks.ingest_click_files(lines_df, root))
    # The second data row of a.csv is intentionally malformed.
    (landing_dir / "a.csv").write_text(
        HEADER + "2025-08-04 10:00:00,1,Mobile,alpha,Email,c\nbroken\n"
    )
    await_all(clicks.ingest_click_files(lines_df, root))
    (landing_dir / "b.csv").write_text(
        "note," + HEADER + "x,2025-08-04 11:00:00,2,Mobile,beta,Email,c\n"
    )
    crash_and_restart(lambda: clicks.ingest_click_files(lines_df, root), committed=True)
    store = TableStore(spark, root)
    assert collect_sorted_rows(store.read("clicks"), "file_name", "utm_source") == [
        ("a.csv", "alpha"),
        ("b.csv", "beta"),
    ]
    assert collect_sorted_rows(store.read("rejected_lines")) == [
        ("a.csv", "broken", "bad_shape")
    ]


def test_click_files_are_parsed_before_commit_and_not_reread(spark, tmp_path, root):
    landing_dir = tmp_path / "landing"
    original_commit = TableStore.commit
    landing_dir.mkdir()
    # Synthetic file: the last line is intentionally malformed, and the whole file is corrupted when the commit starts.
    (landing_dir / "a.csv").write_text(
        HEADER + "2025-08-04 10:00:00,1,Mobile,alpha,Email,c\nbroken\n"
    )

    def corrupt_and_commit(store, *writes, progress):
        (landing_dir / "a.csv").write_text("spoilt\n")
        original_commit(store, *writes, progress=progress)

    with patch.object(TableStore, "commit", corrupt_and_commit):
        await_all(
            clicks.ingest_click_files(
                read_click_file_stream(spark, str(landing_dir)), root
            )
        )
    store = TableStore(spark, root)
    assert collect_sorted_rows(store.read("clicks"), "file_name", "utm_source") == [
        ("a.csv", "alpha")
    ]
    assert collect_sorted_rows(store.read("rejected_lines")) == [
        ("a.csv", "broken", "bad_shape")
    ]


def test_file_ingestion_keeps_duplicates_and_nulls_and_skips_only_first_header(
    spark, tmp_path, root
):
    landing_dir = tmp_path / "landing"
    null_line = ",,,,,\n"
    (landing_dir / "more").mkdir(parents=True)
    # These synthetic files are intentionally malformed.
    (landing_dir / "a.csv").write_text(HEADER + (HEADER + null_line + "\nbroken\n") * 2)
    (landing_dir / "more" / "a.csv").write_text(HEADER)
    (landing_dir / "b.csv").write_text("wrong\nwrong\n")
    (landing_dir / "c.csv").write_text("\n" + null_line)
    (landing_dir / "empty.csv").touch()
    await_all(
        clicks.ingest_click_files(read_click_file_stream(spark, str(landing_dir)), root)
    )
    store = TableStore(spark, root)
    assert (
        collect_sorted_rows(store.read("clicks"), "file_name", "date", "utm_source")
        == [("a.csv", None, None)] * 2
    )
    duplicate_rejects = [
        ("a.csv", "broken", "bad_shape"),
        ("a.csv", HEADER.strip(), "bad_timestamp"),
    ] * 2
    bad_header_rejects = [
        ("b.csv", "wrong", "bad_header"),
        ("c.csv", null_line.strip(), "bad_header"),
    ]
    assert collect_sorted_rows(store.read("rejected_lines")) == sorted(
        duplicate_rejects + bad_header_rejects
    )


def test_redelivery_is_deduplicated_regardless_of_lateness(spark, log, root):
    log.add(
        make_delivery(1, 0, is_converted=None), make_delivery(1, 0, is_converted=False)
    )
    await_all(clicks.keep_first_deliveries(log.stream, root))
    log.add(
        make_delivery(1, 0, received=10**6, is_converted=True),
        make_delivery(2, -(10**6), received=10**6),
    )
    await_all(clicks.keep_first_deliveries(log.stream, root))
    deduplicated_df = TableStore(spark, root).read("first_deliveries")
    assert collect_sorted_rows(deduplicated_df, "click_id", "is_converted") == [
        (1, False),
        (2, None),
    ]


def test_redelivery_lookup_reads_only_matching_bucket(spark, log, root):
    bucket_span = clicks.CLICK_BUCKETS.span
    log.add(*(make_delivery(bucket * bucket_span, 0) for bucket in range(4)))
    await_all(clicks.keep_first_deliveries(log.stream, root))
    corrupt_input_files(
        TableStore(spark, root).read("first_deliveries", ["1", "2", "3"])
    )
    log.add(make_delivery(0, 0, received=10), make_delivery(4 * bucket_span, 10))
    await_all(clicks.keep_first_deliveries(log.stream, root))
    assert collect_sorted_rows(
        TableStore(spark, root).read("first_deliveries", ["0", "4"]), "click_id"
    ) == [(0,), (4 * bucket_span,)]


def test_ingested_batches_are_compacted_leave_no_staging_files_and_survive_publish(
    spark, tmp_path, root
):
    landing_dir = tmp_path / "landing"
    scratch_dir = Path(get_shared_dir(spark))
    landing_dir.mkdir()
    initial_staged_paths = set(scratch_dir.glob("*/*.parquet"))
    for i in range(COMPACTION_FAN_IN):
        (landing_dir / f"[{i}] *.csv").write_text(
            f"note{i},{HEADER}x,2025-08-04 10:00:00,1,Mobile,alpha,Email,c"
        )
    await_all(
        clicks.ingest_click_files(
            read_click_file_stream(spark, str(landing_dir), files_per_batch=1), root
        )
    )
    assert set(scratch_dir.glob("*/*.parquet")) == initial_staged_paths
    clicks_df = write_warehouse(warehouse(spark), root).read("clicks")
    assert collect_sorted_rows(clicks_df, "other_columns") == [
        ([(f"note{i}", "x")],) for i in range(COMPACTION_FAN_IN)
    ]
    assert len(clicks_df.inputFiles()) == 1


def test_out_of_order_file_is_counted_in_its_event_time_windows(spark, log, root):
    for minute in (10_000, 20_000, 0):
        log.add(make_delivery(minute, minute))
        await_all(
            clicks.maintain_partner_windows(
                log.stream, table(spark, "partners", [(1, "alpha")]), root
            )
        )
    assert (
        collect_sorted_rows(TableStore(spark, root).read("partner_windows"), "clicks")
        == [(1,)] * 12
    )


def test_windows_are_idempotent_on_replay_and_accept_clicks_at_lateness_limit(
    spark, log, root
):
    partners_df = table(spark, "partners", [(1, "alpha"), (2, "alpha"), (3, None)])
    log.add(
        make_delivery(1, 0),
        make_delivery(2, 2880, received=1440),
        make_delivery(3, 0, utm_source=None),
    )
    crash_and_restart(
        lambda: clicks.maintain_partner_windows(log.stream, partners_df, root),
        committed=True,
    )
    log.add(make_delivery(4, 0, received=1440), make_delivery(5, 0, received=1441))
    await_all(clicks.maintain_partner_windows(log.stream, partners_df, root))
    windows = collect_sorted_rows(
        TableStore(spark, root).read("partner_windows"),
        "window_start",
        "partner_id",
        "clicks",
    )
    assert [row[1:] for row in windows] == [(2, 2)] * 4 + [(2, 1)] * 4
    assert windows[3][0] == NOON
    rejected_df = spark.read.parquet(f"{root}/set_aside")
    assert collect_sorted_rows(rejected_df, "click_id", "reason") == [
        (3, "unknown_partner"),
        (5, "too_late"),
    ]


def test_windows_before_1970_are_kept(spark, log, root):
    log.add(make_delivery(1, -(10**8)))
    await_all(
        clicks.maintain_partner_windows(
            log.stream, table(spark, "partners", [(1, "alpha")]), root
        )
    )
    assert TableStore(spark, root).read("partner_windows").count() == 4


def test_late_click_merges_two_open_visits_that_close_a_day_later(spark, log, root):
    def process_batch(*deliveries) -> TableStore:
        log.add(*deliveries)
        await_all(clicks.maintain_visits(log.stream, root))
        return TableStore(spark, root)

    assert (
        clicks.read_visits(
            process_batch(
                make_delivery(1, 0),
                make_delivery(2, 60),
                make_delivery(3, 60, user_id=None),
            )
        ).count()
        == 2
    )
    merged_visit = ("u", NOON, NOON + dt.timedelta(hours=1), 3, 1)
    store = process_batch(
        make_delivery(4, 30, received=1400),
        make_delivery(1, 0, received=1400, is_converted=True),
    )
    assert collect_sorted_rows(clicks.read_visits(store)) == [merged_visit]
    store = process_batch(make_delivery(5, 5000))
    assert collect_sorted_rows(store.read("closed_visits")) == [merged_visit]
    assert collect_sorted_rows(store.read("open_clicks"), "click_id") == [(5,)]
    rejected_df = process_batch(make_delivery(6, 61)).read("set_aside")
    assert collect_sorted_rows(rejected_df, "click_id", "reason") == [
        (3, "missing_user"),
        (6, "out_of_order"),
    ]


def test_shuffled_changes_give_same_totals_across_streaming_and_batch_upserts(
    spark, awkward_dir, tmp_path
):
    store = create_scratch_warehouse(spark, awkward_dir, "conversions")
    feed = LandingZone(spark, tmp_path, "conversion_updates")
    changes = generate_edge_case_tables(seed=1)["conversion_updates"]
    random.Random(3).shuffle(changes)
    for stream_changes, batch_changes in (
        (changes[:50], changes[50:70]),
        (changes[70:100], []),
        (changes[40:], []),
    ):
        feed.add(*stream_changes)
        await_all(warehouse_streams.apply_change_feed(feed.stream, store.root))
        store.refresh()
        if batch_changes:
            upsert_conversions(store, table(spark, "conversion_updates", batch_changes))
    totals_df = cast_decimals_to_double(store.read("campaign_totals"))
    assert_same_rows(
        totals_df, run_sql(awkward_dir, streams_sql.STREAM_CONVERSIONS_UPSERT)
    )


def test_fact_and_quality_alerts_are_updated_after_each_batch(spark, tmp_path, root):
    traffic = LandingZone(spark, tmp_path, "traffic")
    conversions = LandingZone(spark, tmp_path, "conversions")
    static_tables = warehouse(spark, partners=[(1, "alpha")], campaigns=[(1, 1)])
    streams = static_tables._replace(
        traffic=traffic.stream, conversions=conversions.stream
    )

    def process_batch() -> tuple[list[tuple], int]:
        await_all(warehouse_streams.maintain_fact(streams, root))
        await_all(warehouse_streams.raise_quality_alerts(streams, root))
        fact_df = warehouse_streams.read_fact(TableStore(spark, root))
        return (
            collect_sorted_rows(fact_df, "traffic_id", "conversion_id"),
            spark.read.parquet(f"{root}/quality_alerts").count(),
        )

    traffic.add((1, 1, "2025-01-01"))
    conversions.add((20, 1, "2025-06-01"))
    assert process_batch() == ([(1, None)], 2)
    traffic.add((2, 1, "2025-06-01"))
    conversions.add((10, 1, "2025-01-01"), (11, 1, "2025-01-01"))
    assert process_batch() == ([(1, 10), (1, 11), (2, 20)], 5)


def test_streaming_fact_reads_each_batch_once_per_join_side(spark, tmp_path, root):
    traffic = LandingZone(spark, tmp_path, "traffic")
    conversions = LandingZone(spark, tmp_path, "conversions")
    static_tables = warehouse(spark, partners=[(1, "alpha")], campaigns=[(1, 1)])
    streams = static_tables._replace(
        traffic=traffic.stream, conversions=conversions.stream
    )
    for first_id in (1, 3):
        traffic.add((first_id, 1, "2025-01-01"), (first_id + 1, 1, "2025-01-02"))
        conversions.add((first_id, 1, "2025-01-01"))
        (query,) = warehouse_streams.maintain_fact(streams, root)
        await_all([query])
        # Spark adds the batch's three rows to numInputRows each time they are read.
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 3


def test_streaming_fact_looks_up_earlier_matches_only_for_dates_with_stored_rows(
    spark, tmp_path, root
):
    traffic = LandingZone(spark, tmp_path, "traffic")
    conversions = LandingZone(spark, tmp_path, "conversions")
    streams = warehouse(spark)._replace(
        traffic=traffic.stream, conversions=conversions.stream
    )
    conversions.add((1, 1, "2025-01-01"))
    await_all(warehouse_streams.maintain_fact(streams, root))
    traffic.add((1, 1, "2025-01-01"), (2, 1, "2025-01-02"))
    with patch.object(
        warehouse_streams, "broadcast_if_small", side_effect=broadcast_if_small
    ) as broadcast_spy:
        await_all(warehouse_streams.maintain_fact(streams, root))
    assert [
        collect_sorted_rows(call.args[0], "date")
        for call in broadcast_spy.call_args_list
    ] == [[(dt.date(2025, 1, 1),)]]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("layout", [BY_DAY, BY_MONTH])
def test_streaming_fact_matches_batch_fact_with_null_keys_duplicate_ids_and_empty_batches(
    spark, tmp_path, root, layout
):
    traffic = LandingZone(spark, tmp_path, "traffic")
    conversions = LandingZone(spark, tmp_path, "conversions")
    dimensions = {
        "partners": [(1, "alpha"), (2, None)],
        "campaigns": [(1, 1), (2, 2), (3, None)],
    }
    streams = warehouse(spark, **dimensions)._replace(
        traffic=traffic.stream, conversions=conversions.stream
    )
    edge_cases = [
        (1, 1, "2025-01-01"),
        (1, 1, "2025-01-01"),
        (2, 1, None),
        (3, None, "2025-01-01"),
        (4, 3, "2025-01-01"),
    ]
    february = (5, 2, "2025-02-02")
    march = (6, 2, "2025-03-03")
    april = (7, 1, "2025-04-04")
    traffic_batches = [
        [],
        [*edge_cases, february, (8, 1, "2025-02-02")],
        [april],
        [*edge_cases, march],
    ]
    conversion_batches = [[], [*edge_cases, march], [], [*edge_cases, february]]
    for new_traffic, new_conversions in zip(traffic_batches, conversion_batches):
        traffic.add(*new_traffic)
        conversions.add(*new_conversions)
        await_all(warehouse_streams.maintain_fact(streams, root, layout=layout))
    full_tables = warehouse(
        spark,
        **dimensions,
        traffic=chain(*traffic_batches),
        conversions=chain(*conversion_batches),
    )
    assert_same_rows(
        warehouse_streams.read_fact(TableStore(spark, root)),
        build_performance_fact(full_tables, with_ids=True),
    )


def test_budget_alert_is_retracted_only_by_earlier_dated_refund(spark, tmp_path, root):
    conversions = LandingZone(spark, tmp_path, "conversions")
    plans_df = table(
        spark, "campaign_plans", [{"campaign_id": i, "budget": 100} for i in (1, 2, 3)]
    )
    conversions.add(*[(i, i, "2025-01-10", 1, 0, 80) for i in (1, 2, 3)])
    await_all(
        warehouse_streams.maintain_budget_alerts(conversions.stream, plans_df, root)
    )
    conversions.add((4, 1, "2025-01-09", 0, 0, -1), (5, 2, "2025-01-11", 0, 0, -50))
    await_all(
        warehouse_streams.maintain_budget_alerts(conversions.stream, plans_df, root)
    )
    assert collect_sorted_rows(
        TableStore(spark, root).read("budget_alerts"), "campaign_id", "percent"
    ) == [(2, 80), (3, 80)]


def test_conversion_batch_reads_spend_and_alerts_only_for_affected_campaign_buckets(
    spark, tmp_path, root
):
    conversions = LandingZone(spark, tmp_path, "conversions")
    other_campaign_id = warehouse_streams.CAMPAIGN_BUCKETS.span
    plans_df = table(
        spark,
        "campaign_plans",
        [{"campaign_id": i, "budget": 100} for i in (1, other_campaign_id)],
    )
    conversions.add(
        (1, 1, "2025-01-10", 1, 0, 80), (2, other_campaign_id, "2025-01-10", 1, 0, 80)
    )
    await_all(
        warehouse_streams.maintain_budget_alerts(conversions.stream, plans_df, root)
    )
    for name in ("daily_spend", "budget_alerts"):
        corrupt_input_files(TableStore(spark, root).read(name, ["1"]))
    conversions.add((3, 1, "2025-01-11", 1, 0, 20))
    await_all(
        warehouse_streams.maintain_budget_alerts(conversions.stream, plans_df, root)
    )
    assert collect_sorted_rows(
        TableStore(spark, root).read("budget_alerts", ["0"]), "percent"
    ) == [(80,), (100,)]
