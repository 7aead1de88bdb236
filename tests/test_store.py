"""Tests for table publishing and the shared working directory."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from clickledger import workspace
from clickledger.operators import fact
from clickledger.schemas import SCHEMAS, SchemaError, conform_to_schema
from clickledger.session import clone_session
from clickledger.sources.files import HadoopFileSystem
from clickledger.sources.layouts import BY_DAY, BY_MONTH
from clickledger.sources.store import Append, Replace, TableStore
from clickledger.sources.warehouse import append_table, read_warehouse, write_warehouse
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    table,
    warehouse,
    write_data_dir,
)

TRAFFIC = [
    (1, 1, "2025-01-31"),
    (2, 1, "2025-02-01"),
    (3, 1, "2025-02-15"),
    (4, 1, None),
]


@pytest.fixture
def published(spark, tmp_path) -> str:
    write_warehouse(
        warehouse(spark, partners=[(1, "old")], traffic=TRAFFIC), str(tmp_path)
    )
    return str(tmp_path)


def test_warehouse_round_trip_preserves_schemas_and_rows(spark, awkward_dir, tmp_path):
    tables = read_warehouse(spark, awkward_dir)
    for _ in range(2):
        write_warehouse(tables, str(tmp_path))
    for name, reloaded_df in read_warehouse(spark, str(tmp_path))._asdict().items():
        assert reloaded_df.schema == SCHEMAS[name]
        assert_same_rows(reloaded_df, getattr(tables, name))


def test_date_range_read_prunes_partitions(spark, published):
    traffic_df = read_warehouse(
        spark, published, dt.date(2025, 2, 2), dt.date(2025, 2, 28)
    ).traffic
    assert collect_sorted_rows(traffic_df, "traffic_id") == [(3,)]
    assert all("date=2025-02-15" in path for path in traffic_df.inputFiles())
    write_warehouse(warehouse(spark, traffic=TRAFFIC), published, BY_MONTH)
    traffic_df = read_warehouse(
        spark, published, dt.date(2025, 2, 2), dt.date(2025, 2, 28)
    ).traffic
    assert collect_sorted_rows(traffic_df, "traffic_id") == [(3,)]
    assert all("part=2025-02-01" in path for path in traffic_df.inputFiles())


def test_date_filter_after_read_prunes_partitions(spark, published):
    tables = read_warehouse(spark, published)
    for pruned_file in Path(published).glob("traffic/*/date=2025-01-31/*.parquet"):
        pruned_file.write_bytes(b"damaged on purpose, so that opening it would fail")
    assert collect_sorted_rows(
        fact.filter_dates(tables.traffic, dt.date(2025, 2, 1)), "traffic_id"
    ) == [(2,), (3,)]


def test_append_to_plain_parquet_directory_preserves_existing_tables(spark, tmp_path):
    root = write_data_dir(tmp_path, partners=[(1, "old")], traffic=TRAFFIC)
    append_table(table(spark, "traffic", [(5, 1, "2025-02-20")]), root, "traffic")
    assert collect_sorted_rows(
        read_warehouse(spark, root).partners, "partner_name"
    ) == [("old",)]
    assert collect_sorted_rows(
        read_warehouse(spark, root, dt.date(2025, 2, 2)).traffic, "traffic_id"
    ) == [(3,), (5,)]
    TableStore(spark, root).compact("traffic")
    assert read_warehouse(spark, root).traffic.count() == 5


def test_append_to_partitioned_table_keeps_existing_files_and_is_visible_in_date_range(
    spark, published
):
    existing_files = read_warehouse(spark, published).traffic.inputFiles()
    append_table(
        table(spark, "traffic", [(5, 1, "2025-02-15"), (6, 1, None)]),
        published,
        "traffic",
    )
    assert set(existing_files) < set(
        read_warehouse(spark, published).traffic.inputFiles()
    )
    assert collect_sorted_rows(
        read_warehouse(spark, published, dt.date(2025, 2, 2)).traffic, "traffic_id"
    ) == [(3,), (5,)]
    assert collect_sorted_rows(
        read_warehouse(spark, published).traffic.filter("date is null"), "traffic_id"
    ) == [(4,), (6,)]


def test_failed_publish_leaves_previous_warehouse_intact(spark, published):
    tables = warehouse(spark, partners=[(1, "new")], traffic=TRAFFIC)
    failing_df = tables.traffic.withColumn(
        "clicks", F.raise_error("executor lost").cast("long")
    )
    with pytest.raises(Exception, match="executor lost"):
        write_warehouse(tables._replace(traffic=failing_df), published)
    reloaded_tables = read_warehouse(spark, published)
    assert collect_sorted_rows(reloaded_tables.partners, "partner_name") == [("old",)]
    assert reloaded_tables.traffic.count() == len(TRAFFIC)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("clicks"), "clicks is missing"),
        (
            lambda df: df.withColumn("clicks", F.lit("many")),
            "clicks is string, not bigint",
        ),
        (lambda df: df.withColumn("note", F.lit("")), "note is not declared"),
    ],
)
def test_schema_mismatch_is_rejected_before_any_write(spark, tmp_path, damage, message):
    tables = warehouse(spark)
    with pytest.raises(SchemaError, match=message):
        write_warehouse(tables._replace(traffic=damage(tables.traffic)), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_append_resolves_columns_by_name(spark, published):
    df = spark.sql(
        "select 'Tech' as vertical, 'ignored' as note, 'new' as utm_source, 2 as partner_id"
    )
    append_table(df, published, "partners")
    assert collect_sorted_rows(read_warehouse(spark, published).partners) == [
        (1, "old", None, None),
        (2, "new", "Tech", None),
    ]
    with pytest.raises(SchemaError, match="partner_id"):
        conform_to_schema(df.drop("partner_id"), "partners")


def test_nan_is_stored_as_null(spark):
    df = table(spark, "traffic", TRAFFIC[:1]).withColumns(
        {"impressions": F.lit(math.nan), "clicks": F.lit(3.0)}
    )
    assert collect_sorted_rows(
        conform_to_schema(df, "traffic"), "impressions", "clicks"
    ) == [(None, 3)]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(Replace("traffic", table(spark, "traffic", TRAFFIC), BY_DAY))
    unaffected_files = store.read("traffic", ["2025-01-31", "undated"]).inputFiles()
    february_df = table(spark, "traffic", [(9, 1, "2025-02-01")])
    store.commit(Replace("traffic", february_df, parts=["2025-02-01", "2025-02-15"]))
    assert collect_sorted_rows(store.read("traffic"), "traffic_id") == [
        (1,),
        (4,),
        (9,),
    ]
    assert set(unaffected_files) < set(store.read("traffic").inputFiles())


def test_stale_writer_cannot_overwrite_commit(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    writer.commit(Append("numbers", spark.range(2)))
    with pytest.raises(Exception, match="already exists"):
        stale_writer.commit(Append("numbers", spark.range(5)))
    stale_writer.refresh()
    assert stale_writer.read("numbers").count() == 2


def test_compaction_preserves_rows_and_lists_unused_folders_without_deleting_them(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for start in (0, 2):
        store.commit(Append("numbers", spark.range(start, start + 2)))
    snapshot_df = store.read("numbers")
    store.compact("numbers")
    assert (
        collect_sorted_rows(store.read("numbers"))
        == collect_sorted_rows(snapshot_df)
        == [(0,), (1,), (2,), (3,)]
    )
    assert [Path(folder).is_dir() for folder in store.unused_folders()] == [True, True]


def test_tiered_compaction_merges_only_when_tier_reaches_fan_in(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    file_counts = []
    for i in range(5):
        store.commit(Append("numbers", spark.range(i, i + 1, numPartitions=1)))
        store.compact("numbers", fan_in=2)
        file_counts.append(len(store.read("numbers").inputFiles()))
    assert file_counts == [1, 1, 2, 1, 2] and collect_sorted_rows(
        store.read("numbers")
    ) == [(i,) for i in range(5)]


def test_refresh_does_not_list_manifests(spark, published):
    reader = TableStore(spark, published)
    TableStore(spark, published).commit(progress={"step": 1})
    with patch.object(HadoopFileSystem, "last_name", side_effect=AssertionError):
        reader.refresh()
    assert reader.progress == {"step": 1}


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_set_after_session_start_is_used(spark, tmp_path):
    cloned_session = clone_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    cloned_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    workspace.materialize(cloned_session.range(3))
    assert list(tmp_path.glob("*/rdd-*"))
    assert workspace.get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_is_rejected():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_spark)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, as_if_large, limit, is_broadcast
):
    joined_df = spark.range(1000).join(
        workspace.broadcast_if_small(spark.range(100), limit), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
