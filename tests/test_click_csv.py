"""Tests for reading click CSV files. All input lines are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import datetime as dt
import gzip
from decimal import Decimal

from clickledger.jobs.loading import consolidate_click_files, validate_click_files
from clickledger.sources.click_archive import restore_csv_files
from clickledger.sources.click_csv import (
    MISSING_VALUE_MARKERS,
    ClickFiles,
    Dialect,
    read_clicks,
)
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import read_table
from tests.support import assert_same_rows, collect_sorted_rows, spark_settings

HEADER = (
    "click_id,timestamp,product_price,device_type,utm_source,utm_medium,utm_campaign"
)


def line(
    click_id="1", timestamp="2025-08-04 10:00:00", price="9.99", source="alpha"
) -> str:
    return f"{click_id},{timestamp},{price},Mobile,{source},Email,spring"


def write(path, *lines: str, line_break: str = "\n") -> str:
    path.write_bytes(line_break.join(lines).encode())
    return str(path.parent)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write(
        tmp_path / "a.csv", "﻿" + HEADER, line(1, source="first"), "", line_break="\r\n"
    )
    reordered_lines = [
        ",".join(reversed(text.split(","))) + ",extra"
        for text in (HEADER, line(2, source="second"))
    ]
    (tmp_path / "b c.csv.gz").write_bytes(
        gzip.compress("\n".join(reordered_lines).encode())
    )
    clicks = read_clicks(spark, str(tmp_path))
    assert collect_sorted_rows(
        clicks, "file_name", "click_id", "user_id", "utm_source", "utm_campaign"
    ) == [
        ("a.csv", 1, None, "first", "spring"),
        ("b c.csv.gz", 2, None, "second", "spring"),
    ]


def test_parses_quoted_fields_null_markers_and_plain_text(spark, tmp_path):
    long_text = 'x""' * 50_000
    text_cases = {
        '"a,b"': "a,b",
        '"12"" wide"': '12" wide',
        "a\\": "a\\",
        " NA": " NA",
        f'"{long_text}"': 'x"' * 50_000,
    }
    null_cases = {
        text: None
        for marker in MISSING_VALUE_MARKERS
        for text in (marker, f'"{marker}"')
    }
    cases = text_cases | null_cases
    input_dir = write(
        tmp_path / "a.csv",
        HEADER,
        *(line(click_id, source=text) for click_id, text in enumerate(cases)),
    )
    assert collect_sorted_rows(
        read_clicks(spark, input_dir), "click_id", "utm_source"
    ) == list(enumerate(cases.values()))


def test_timestamps_ignore_utc_offsets_and_prices_round_half_up(spark, tmp_path):
    lines = [
        line(1, "2025-08-04T23:30:00.25-08:00", "1.005"),
        line("x", "2025-03-09 02:30:00Z", "-2.675"),
    ]
    clicks = read_clicks(spark, write(tmp_path / "a.csv", HEADER, *lines))
    assert collect_sorted_rows(
        clicks, "click_id", "timestamp", "date", "product_price"
    ) == [
        (None, dt.datetime(2025, 3, 9, 2, 30), dt.date(2025, 3, 9), Decimal("-2.68")),
        (
            1,
            dt.datetime(2025, 8, 4, 23, 30, 0, 250_000),
            dt.date(2025, 8, 4),
            Decimal("1.01"),
        ),
    ]


def test_supports_custom_timestamp_format(spark, tmp_path):
    input_dir = write(
        tmp_path / "a.csv",
        HEADER,
        line(1, "04/08/2025 10:15"),
        line(2, "31/02/2025 10:15"),
        line(3),
    )
    clicks = read_clicks(spark, input_dir, Dialect(timestamp_format="dd/MM/yyyy HH:mm"))
    assert collect_sorted_rows(clicks, "click_id", "timestamp") == [
        (1, dt.datetime(2025, 8, 4, 10, 15))
    ]


def test_parses_multiline_records_when_enabled(spark, tmp_path):
    sources = {
        '"two\nlines, ""quoted"""': 'two\nlines, "quoted"',
        " a\\ ": " a\\ ",
        "NA": None,
        "": None,
    }
    write(
        tmp_path / "a.csv",
        HEADER,
        *(line(click_id, source=text) for click_id, text in enumerate(sources)),
    )
    input_dir = write(
        tmp_path / "b.csv", f"note,{HEADER}", f'"x\r\ny",{line(9)}', line_break="\r\n"
    )
    clicks = read_clicks(spark, input_dir, Dialect(multi_line=True))
    assert collect_sorted_rows(clicks, "click_id", "utm_source") == [
        *enumerate(sources.values()),
        (9, "alpha"),
    ]


def test_wide_and_malformed_records_parse_identically_in_both_dialects(spark, tmp_path):
    def prepend_columns(text: str, prefix: str) -> str:
        return ",".join([*(f"{prefix}{index}" for index in range(193)), text])

    malformed_lines = [
        prepend_columns(line(source="al,pha"), "v"),
        prepend_columns(line(), "v").removesuffix(",spring"),
        "short",
    ]
    valid_lines = [
        prepend_columns(line(click_id, source='"a,""b"""'), "v")
        for click_id in range(3000)
    ]
    (tmp_path / "in").mkdir()
    input_dir = write(
        tmp_path / "in" / "a.csv",
        prepend_columns(HEADER, "extra"),
        *malformed_lines,
        *valid_lines,
        line_break="\r\n",
    )
    clicks = read_clicks(spark, input_dir, Dialect(multi_line=True))
    assert_same_rows(clicks, read_clicks(spark, input_dir))
    assert collect_sorted_rows(clicks, "click_id", "utm_source", "extra192") == [
        (n, 'a,"b"', "v192") for n in range(3000)
    ]
    counts = validate_click_files(
        spark, input_dir, str(tmp_path / "out"), Dialect(multi_line=True)
    )
    assert collect_sorted_rows(counts) == [
        ("a.csv", "bad_shape", 3),
        ("a.csv", "ok", 3000),
    ]


def test_extra_columns_pass_through_with_sanitized_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    extra_header = "product_category,a.b,Note,note,note,file_name,"
    write(
        tmp_path / "in" / "a.csv",
        f"{HEADER},{extra_header}",
        f"{line()},audio,1,2,3,4,5,NA",
    )
    write(tmp_path / "in" / "b.csv", HEADER, line(2))
    input_dir = write(tmp_path / "in" / "unusable.csv", f"{HEADER},unseen", "short")
    columns = ("product_category", "a_b", "Note", "note_2", "file_name_2", "unnamed")
    expected = [(None,) * 6, ("audio", "1", "2", "3", "5", None)]
    assert collect_sorted_rows(read_clicks(spark, input_dir), *columns) == expected
    store = consolidate_click_files(spark, input_dir, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(store.read("clicks"), *columns) == expected
        and "unseen" not in store.read("clicks").columns
    )
    assert ("a.csv", "file_name", "file_name_2") in collect_sorted_rows(
        store.read("file_columns")
    )


def test_reads_headers_without_full_file_scan(spark, tmp_path):
    compressed = gzip.compress(
        "\n".join([HEADER, *(line(click_id) for click_id in range(600_000))]).encode(),
        1,
    )
    # Truncate the file so that a full scan would fail.
    (tmp_path / "a.csv.gz").write_bytes(compressed[:-100])
    assert collect_sorted_rows(ClickFiles(spark, str(tmp_path)).headers, "header") == [
        (HEADER,)
    ]


def test_malformed_lines_are_quarantined_with_first_matching_reason(spark, tmp_path):
    rejection_reasons = {
        line(source='"open'): "bad_shape",
        line(source='in"side'): "bad_shape",
        line(timestamp="never") + ",more": "bad_shape",
        " ": "bad_shape",
        HEADER: "bad_timestamp",
        line(timestamp="2025-02-30 00:00:00", price="$5"): "bad_timestamp",
        line(timestamp="2025-08-04 23:59:60"): "bad_timestamp",
        line(price="9999999999.995"): "bad_price",
        line(price="1e3"): "bad_price",
    }
    (tmp_path / "in").mkdir()
    write(
        tmp_path / "in" / "a.csv",
        HEADER,
        line(),
        "",
        line(price="NA"),
        *rejection_reasons,
    )
    input_dir = write(tmp_path / "in" / "b.csv", HEADER.upper(), line())
    counts = validate_click_files(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(counts.filter("status not like 'bad%'")) == [
        ("a.csv", "incomplete", 1),
        ("a.csv", "ok", 1),
    ]
    expected = [("a.csv", *case) for case in rejection_reasons.items()] + [
        ("b.csv", line(), "bad_header")
    ]
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path / "out")).read("rejected_lines")
    ) == sorted(expected)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    input_dir = write(
        tmp_path / "a.csv", HEADER, *(line(click_id) for click_id in range(2000))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        clicks = read_clicks(spark, input_dir)
        assert clicks.rdd.getNumPartitions() > 4
        assert collect_sorted_rows(clicks, "click_id") == [
            (click_id,) for click_id in range(2000)
        ]


def test_chunked_archive_restore_matches_whole_file_restore(
    spark, awkward_dir, tmp_path
):
    archive = read_table(spark, awkward_dir, "click_export")
    restore_csv_files(archive, str(tmp_path / "whole"))
    restore_csv_files(archive, str(tmp_path / "pieces"), lines_per_piece=25)
    assert_same_rows(
        read_clicks(spark, str(tmp_path / "pieces")),
        read_clicks(spark, str(tmp_path / "whole")),
    )
