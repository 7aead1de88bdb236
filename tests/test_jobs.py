"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import datetime as dt
from unittest.mock import patch

import pytest

from clickledger.cli import main
from clickledger.jobs import backfill, loading, maintenance, merging, reporting
from clickledger.operators.enrichment import VARIANTS, VERTICALS
from clickledger.operators.fact import SALES_MEASURES, build_performance_fact
from clickledger.operators.ingest import build_warehouse
from clickledger.operators.lookups import join_campaigns_to_partners
from clickledger.schemas import Warehouse
from clickledger.sources.files import HadoopFileSystem
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import (
    append_table,
    read_table,
    read_warehouse,
    write_warehouse,
)
from tests.support import (
    assert_same_rows,
    corrupt_input_files,
    collect_sorted_rows,
    table,
    warehouse,
    write_data_dir,
)

# The last line intentionally has a malformed timestamp.
CLICK_FILE = """click_id,timestamp,product_price,device_type,utm_source,utm_medium,utm_campaign
1,2025-08-04 10:00:00,9.99,Mobile,alpha,Email,spring
2,2025-08-04 11:00:00,9.99,Desktop,alpha,Email,spring
3,2025-08-05 10:00:00,9.99,Mobile,beta,Email,spring
4,pending,9.99,Mobile,gamma,Email,spring
"""

EXISTING_TABLES = {
    "partners": [(5, "alpha", "Tech")],
    "campaigns": [(7, 5, "spring", None, None, None, "A")],
    "traffic": [
        (1, 7, "2025-01-10", "Mobile", "Email", 100, 4),
        (2, 7, "2025-02-10", "Mobile", "Email", 100, None),
    ],
    "conversions": [(1, 7, "2025-01-10", 1, 30, 10), (2, 7, "2025-02-10", 1, 20, 5)],
}


def fail_before_commit():
    return patch.object(HadoopFileSystem, "write_text", side_effect=OSError("stopped"))


def snapshot(spark, root) -> dict[str, list[tuple]]:
    store = TableStore(spark, str(root))
    return {name: collect_sorted_rows(store.read(name)) for name in store.tables}


def make_change_record(update_id, change_type, conversion_id, revenue=None, day=1):
    return (
        update_id,
        change_type,
        conversion_id,
        "2025-02-11",
        7,
        revenue,
        1,
        1,
        None,
        f"2025-07-0{day} 00:00:00",
    )


def make_click(click_id, source="alpha", campaign="spring", device="Mobile"):
    tags = {
        "utm_source": source,
        "utm_campaign": campaign,
        "device_type": device,
        "utm_medium": "Email",
    }
    return {"click_id": click_id, "timestamp": "2025-02-10 12:00:00", **tags}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    write_warehouse(warehouse(spark, **EXISTING_TABLES), str(tmp_path / "warehouse"))
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def click_file(tmp_path):
    path = tmp_path / "clicks.csv"
    path.write_text(CLICK_FILE)
    return path


def test_refresh_returns_row_counts_and_is_idempotent(spark, store, click_file):
    row_counts = loading.refresh_warehouse(spark, str(click_file), store.root)
    assert row_counts == {"partners": 2, "campaigns": 2, "traffic": 3, "conversions": 2}
    first_snapshot = snapshot(spark, store.root)
    assert first_snapshot["rejected_lines"] == [
        ("clicks.csv", CLICK_FILE.splitlines()[-1], "bad_timestamp")
    ]
    main(["refresh", str(click_file), store.root])
    assert snapshot(spark, store.root) == first_snapshot


def test_rejected_input_does_not_overwrite_warehouse(spark, store, click_file):
    before = snapshot(spark, store.root)
    click_file.write_text(CLICK_FILE.replace("utm_source", "source"))
    with pytest.raises(loading.InputRejectedError, match="0 of 4"):
        loading.refresh_warehouse(spark, str(click_file), store.root)
    after = snapshot(spark, store.root)
    assert {name: after[name] for name in Warehouse._fields} == before
    assert after["line_counts"] == [("clicks.csv", "bad_header", 4)]


def test_rejected_refresh_leaves_plain_data_directory_readable(
    spark, tmp_path, click_file
):
    root = write_data_dir(tmp_path, **EXISTING_TABLES)
    before = [collect_sorted_rows(df) for df in read_warehouse(spark, root)]
    click_file.write_text(CLICK_FILE.replace("utm_source", "source"))
    with pytest.raises(loading.InputRejectedError):
        loading.refresh_warehouse(spark, str(click_file), root)
    assert [collect_sorted_rows(df) for df in read_warehouse(spark, root)] == before


def test_preserves_observed_sales_and_models_only_files_without_sales_columns(
    spark, tmp_path
):
    def write_click_file(
        source: str, extra_columns: str = "", extra_values: str = ""
    ) -> None:
        lines = (
            f"{click_id},2025-08-04 10:00:00,100,Mobile,{source},Email,spring{extra_values}"
            for click_id in range(100)
        )
        (tmp_path / "in" / f"{source}.csv").write_text(
            "\n".join([CLICK_FILE.splitlines()[0] + extra_columns, *lines])
        )

    (tmp_path / "in").mkdir()
    write_click_file("sold", ",is_converted,commission_rate", ",true,0.1")
    write_click_file("unknown", ",is_converted,commission_rate", ",,0.1")
    for i in range(5):
        write_click_file(f"plain{i}")
    loading.refresh_warehouse(spark, str(tmp_path / "in"), str(tmp_path / "warehouse"))
    metrics = loading.build_daily_conversions(
        spark, str(tmp_path / "in"), str(tmp_path / "days")
    )
    assert metrics == {"observed_clicks": 200, "modelled_clicks": 500}
    daily_sales = collect_sorted_rows(
        TableStore(spark, str(tmp_path / "days")).read("daily_conversions"),
        "utm_source",
        *SALES_MEASURES,
    )
    assert daily_sales[-2:] == [("sold", 100, 10_000, 1_000), ("unknown", 0, 0, 0)]
    assert 2 < sum(row[1] for row in daily_sales[:5]) < 30
    fact = build_performance_fact(read_warehouse(spark, str(tmp_path / "warehouse")))
    assert collect_sorted_rows(fact, "partner_name", *SALES_MEASURES) == daily_sales


def test_append_enforces_unique_key_across_failures_and_retries(spark, store):
    batch = [
        make_change_record(1, "insert", 2),
        make_change_record(2, "insert", 3, 50),
        make_change_record(2, "insert", 3, 50),
        make_change_record(3, "insert", 3, 60),
    ]
    updates = table(
        spark, "conversion_updates", [*batch, make_change_record(4, "update", 4)]
    )
    with fail_before_commit(), pytest.raises(OSError):
        merging.append_conversions(store, updates, "monday")
    for _ in range(2):
        merging.append_conversions(store, updates, "monday")
    rejected = collect_sorted_rows(
        store.read("refused_conversions"), "update_id", "refusal"
    )
    assert rejected == [(1, "already_stored"), (3, "repeated_in_batch")]
    merging.append_conversions(store, updates, "the same rows under another name")
    assert collect_sorted_rows(
        store.read("conversions"), "conversion_id", "revenue"
    ) == [(1, 30), (2, 20), (3, 50)]


def test_upsert_rewrites_only_affected_partitions_and_ignores_stale_changes(
    spark, store
):
    append_table(
        table(spark, "conversions", [(4, 7, "2025-02-12", 1, 10, 1)]),
        store.root,
        "conversions",
    )
    store.refresh()
    unaffected_files = store.read(
        "conversions", ["2025-01-10", "2025-02-12"]
    ).inputFiles()
    newer_changes = [
        make_change_record(5, "delete", 2, day=2),
        make_change_record(6, "update", 3, 70, day=2),
        make_change_record(7, "delete", 9),
    ]
    metrics = merging.upsert_conversions(
        store, table(spark, "conversion_updates", newer_changes)
    )
    assert metrics == {"inserted": 1, "updated": 0, "deleted": 1, "ignored": 1}
    stale_changes = [
        make_change_record(8, "update", 2, 1),
        make_change_record(9, "update", 3, 1),
    ]
    assert not any(
        merging.upsert_conversions(
            store, table(spark, "conversion_updates", newer_changes + stale_changes)
        ).values()
    )
    assert collect_sorted_rows(
        store.read("conversions"), "conversion_id", "revenue"
    ) == [(1, 30), (3, 70), (4, 10)]
    assert len(unaffected_files) == 2 and set(unaffected_files) < set(
        store.read("conversions").inputFiles()
    )


def test_upsert_reads_only_affected_change_log_bucket(spark, store):
    other_bucket_conversion_id = 5 * merging.CHANGE_BUCKETS.span
    deletions = [
        make_change_record(1, "delete", 2),
        make_change_record(2, "delete", other_bucket_conversion_id),
    ]
    merging.upsert_conversions(store, table(spark, "conversion_updates", deletions))
    corrupt_input_files(store.read("applied_changes", ["0"]))
    stale_changes = table(
        spark,
        "conversion_updates",
        [make_change_record(0, "update", other_bucket_conversion_id)],
    )
    assert not any(merging.upsert_conversions(store, stale_changes).values())


def test_incremental_loads_match_full_build_sales_and_are_idempotent(
    spark, awkward_dir, tmp_path
):
    def select_sales(tables: Warehouse):
        joined = tables.conversions.join(
            join_campaigns_to_partners(tables.campaigns, tables.partners), "campaign_id"
        )
        return joined.select(
            "partner_name",
            "campaign_name",
            "date",
            "orders",
            "revenue",
            "commission_paid",
        )

    log = read_table(spark, awkward_dir, "click_log")
    store = write_warehouse(warehouse(spark), str(tmp_path))
    first_load = merging.load_clicks(store, log.filter("click_id < 200"), "first")
    with patch.object(merging, "largest_id", side_effect=AssertionError):
        second_load = merging.load_clicks(
            store, log.filter("click_id >= 200"), "second"
        )
    assert merging.load_clicks(store, log, "first") == {}
    assert_same_rows(
        select_sales(read_warehouse(spark, store.root)),
        select_sales(build_warehouse(log)),
    )
    assert (
        first_load["conversions"]["updated"]
        == 0
        < second_load["conversions"]["updated"]
    )
    assert all(
        first_load[name]["inserted"] + second_load[name]["inserted"]
        == store.read(name).count()
        for name in first_load
    )


def test_failed_load_changes_no_tables_and_retry_updates_all(spark, store):
    sale = {"is_converted": True, "product_price": 40, "commission_rate": "0.25"}
    clicks = table(
        spark,
        "click_log",
        [
            make_click(1, source="beta"),
            make_click(2, source="beta", device=None) | sale,
        ],
    )
    before = snapshot(spark, store.root)
    with fail_before_commit(), pytest.raises(OSError):
        merging.load_clicks(store, clicks, "monday")
    assert snapshot(spark, store.root) == before
    assert merging.load_clicks(store, clicks, "monday") == dict.fromkeys(
        EXISTING_TABLES, {"inserted": 1, "updated": 0}
    )
    assert collect_sorted_rows(store.read("conversions"))[-1] == (
        3,
        8,
        dt.date(2025, 2, 10),
        1,
        40,
        10,
        None,
    )
    uncounted = collect_sorted_rows(
        store.read("uncounted_clicks"), "click_id", "table_name", "reason"
    )
    assert uncounted == [(2, "traffic", "missing_device_type")]


def test_repair_records_an_action_for_every_row(spark, tmp_path):
    day = "2025-01-10"
    source = write_data_dir(
        tmp_path,
        partners=[(1, "alpha"), (2, "alpha"), (3, None), (4, None)],
        campaigns=[(1, 1, "spring"), (2, 2, "spring"), (3, 9, "spring")],
        traffic=[(1, 1, day), (2, 1, day), (3, 2, day), (4, 3, day)],
        conversions=[
            (1, 1, day, 1, 10),
            (2, 1, day, 1, 10),
            (3, 2, day, None, 5),
            (4, 1, None, 7),
            (5, None, day),
        ],
    )
    repaired = maintenance.repair_warehouse(spark, source, str(tmp_path / "repaired"))
    actions_by_table = {name: [] for name in Warehouse._fields}
    for name, _, action, target_id in collect_sorted_rows(repaired.read("id_map")):
        actions_by_table[name].append((action, target_id))
    assert actions_by_table == {
        "partners": [("merged", 2), ("kept", 2), ("kept", 3), ("kept", 4)],
        "campaigns": [("merged", 2), ("kept", 2), ("orphan", None)],
        "traffic": [("duplicate", 2), ("kept", 2), ("kept", 3), ("orphan", None)],
        "conversions": [
            ("duplicate", 3),
            ("merged", 3),
            ("kept", 3),
            ("kept", 4),
            ("orphan", None),
        ],
    }
    sales = collect_sorted_rows(
        repaired.read("conversions"), "conversion_id", "campaign_id", *SALES_MEASURES
    )
    assert sales == [(3, 2, 1, 15, None), (4, 2, 7, None, None)]
    assert collect_sorted_rows(
        repaired.read("quarantined_traffic"), "campaign_id", "reason"
    ) == [(1, "duplicate"), (3, "orphan")]


def test_repair_fails_on_duplicate_primary_keys_without_writing_output(spark, tmp_path):
    source = write_data_dir(tmp_path, partners=[(1, "alpha"), (1, "beta")])
    with pytest.raises(maintenance.RepairFailedError, match="duplicate_id"):
        maintenance.repair_warehouse(spark, source, str(tmp_path / "repaired"))
    assert not (tmp_path / "repaired").exists()


def test_merge_traffic_applies_each_batch_once(spark, store):
    batch = [
        make_click(1),
        make_click(1),
        make_click(2, device="Tablet"),
        make_click(3, device=None),
        make_click(4, source="stranger"),
    ]
    for _ in range(2):
        merging.merge_traffic(
            TableStore(spark, store.root), table(spark, "click_log", batch), "monday"
        )
    store.refresh()
    traffic = collect_sorted_rows(
        store.read("traffic"), "traffic_id", "impressions", "clicks"
    )
    assert traffic == [(1, 100, 4), (2, 100, 2), (3, None, 1)]
    uncounted = collect_sorted_rows(
        store.read("uncounted_clicks"), "click_id", "reason"
    )
    assert uncounted == [(3, "missing_device_type"), (4, "unknown_campaign")]


def test_batches_can_be_reapplied_after_warehouse_overwrite(spark, store):
    for _ in range(2):
        write_warehouse(warehouse(spark, **EXISTING_TABLES), store.root)
        store.refresh()
        merging.merge_traffic(
            store, table(spark, "click_log", [make_click(1)]), "monday"
        )
        merging.upsert_conversions(
            store,
            table(spark, "conversion_updates", [make_change_record(1, "delete", 2)]),
        )
        assert collect_sorted_rows(store.read("traffic"), "clicks") == [(1,), (4,)]
        assert collect_sorted_rows(store.read("conversions"), "conversion_id") == [(1,)]


def test_register_dimensions_labels_new_rows_and_is_idempotent(spark, store):
    clicks = table(
        spark,
        "click_log",
        [make_click(1), make_click(2, source="beta"), make_click(3, campaign="autumn")],
    )
    merging.register_dimensions(store, clicks)
    first_snapshot = snapshot(spark, store.root)
    assert [row[:2] for row in first_snapshot["partners"]] == [
        (5, "alpha"),
        (6, "beta"),
    ]
    assert [row[:3] for row in first_snapshot["campaigns"]] == [
        (7, 5, "spring"),
        (8, 6, "spring"),
        (9, 5, "autumn"),
    ]
    assert (
        first_snapshot["partners"][-1][2] in VERTICALS
        and first_snapshot["campaigns"][-1][-1] in VARIANTS
    )
    merging.register_dimensions(store, clicks)
    assert snapshot(spark, store.root) == first_snapshot


def test_backfill_skips_completed_months_and_retries_uncommitted_month(
    spark, store, tmp_path
):
    output = str(tmp_path / "days")
    january = dt.date(2025, 1, 1)
    february = dt.date(2025, 2, 1)
    assert backfill.backfill_partner_days(
        spark, store.root, output, last_month=january
    ) == [january]
    with fail_before_commit(), pytest.raises(OSError):
        backfill.backfill_partner_days(spark, store.root, output)
    assert len(snapshot(spark, output)[backfill.TABLE]) == 1
    assert backfill.backfill_partner_days(spark, store.root, output) == [february]
    assert backfill.backfill_partner_days(spark, store.root, output) == []
    assert backfill.backfill_partner_days(
        spark, store.root, output, first_month=february, redo=True
    ) == [february]
    assert [row[0].month for row in snapshot(spark, output)[backfill.TABLE]] == [1, 2]


def test_dashboard_is_unfiltered_by_default_and_empty_for_empty_vertical_filter(
    spark, store, tmp_path
):
    output = str(tmp_path / "dashboard")
    reporting.refresh_dashboard(spark, store.root, output)
    datasets = snapshot(spark, output)
    assert datasets["summary"] == [("$50.00", "$15.00", "233.3%", "2", "$25.00")]
    assert [row[2] for row in datasets["quality_findings"]] == ["missing_values"]
    assert {name for name, rows in datasets.items() if not rows} == {
        "underperformers",
        "high_potential",
    }
    main(["dashboard", store.root, output, "--verticals"])
    datasets = snapshot(spark, output)
    assert datasets["summary"] == [("$0.00", "$0.00", "0.0%", "0", "$0.00")]
    assert datasets["top_partners"] == []


def test_dashboard_does_not_double_count_sales_with_once_attribution(spark, tmp_path):
    tablet_row = (3, 7, "2025-01-10", "Tablet", "Email", 100, 4)
    source = write_data_dir(
        tmp_path,
        **EXISTING_TABLES | {"traffic": [*EXISTING_TABLES["traffic"], tablet_row]},
    )
    datasets = reporting.refresh_dashboard(
        spark, source, str(tmp_path / "dashboard"), attribution="once"
    )
    assert collect_sorted_rows(datasets.read("summary"), "revenue") == [("$50.00",)]


def test_report_overwrites_existing_file_and_handles_single_partner(
    spark, store, tmp_path
):
    path = tmp_path / "report.md"
    path.write_text("last week's report")
    main(["report", store.root, str(path), "--time", "2025-07-01 08:00:00"])
    report = path.read_text()
    assert "Generated on 2025-07-01 08:00:00" in report and "last week" not in report
    assert "- alpha (revenue $50.00, ROI 2.33)" in report


def test_quarantine_splits_fact_into_clean_and_quarantined_partitions(spark, tmp_path):
    refund = (3, 7, "2025-02-10", 0, -5, 0)
    source = write_data_dir(
        tmp_path,
        **EXISTING_TABLES | {"conversions": [*EXISTING_TABLES["conversions"], refund]},
    )
    output_store = reporting.quarantine_critical_rows(
        spark, source, str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        output_store.read("checked_fact", ["clean"]), "conversion_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        output_store.read("checked_fact", ["quarantined"]),
        "conversion_id",
        "negative_amounts",
    ) == [(3, True)]
