"""Tests for ratios, deterministic random values, number formatting and wall-clock arithmetic."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.functions import formats, ratios, wallclock
from clickledger.functions.draws import uniform
from clickledger.functions.statistics import weighted_mean_stddev
from tests.support import collect_sorted_rows, spark_settings


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("divide", "expected"),
    [
        (ratios.ratio_or_null, [2.0, None, None, None, None]),
        (ratios.ratio_or_zero, [2.0, 0.0, 0.0, 0.0, 0.0]),
        (ratios.raw_ratio, [2.0, None, math.inf, -math.inf, -2.0]),
        (ratios.ratio_or_infinity, [2.0, 0.0, math.inf, -math.inf, -2.0]),
    ],
)
def test_ratios_handle_zero_and_negative_denominators(spark, ansi, divide, expected):
    cases = [(6, 3), (0, 0), (5, 0), (-5, 0), (6, -3)]
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            list(
                spark.range(1)
                .select([divide(F.lit(a), F.lit(b)) for a, b in cases])
                .first()
            )
            == expected
        )


def test_zero_divided_by_negative_formats_without_sign(spark):
    assert (
        spark.range(1)
        .select(formats.format_fixed(ratios.ratio_or_infinity("id", F.lit(-3))))
        .first()[0]
        == "0.00"
    )


def test_formatting_matches_python_for_edge_case_and_random_doubles(spark):
    rng = random.Random(7)
    values = [
        25.99 / 2,
        0.125,
        0.375,
        0.005,
        0.0005,
        0.05,
        -0.001,
        -5.0,
        999.995,
        math.inf,
        -math.inf,
    ]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 17) for _ in range(3000)]
    formatted_df = spark.createDataFrame(pa.table({"x": values})).select(
        "x",
        formats.format_money("x", thousands=True),
        formats.format_fixed("x"),
        formats.percent("x"),
        formats.percent("x", 1),
    )
    for x, *formatted_values in collect_sorted_rows(formatted_df):
        assert formatted_values == [
            f"${x:,.2f}",
            f"{x:.2f}",
            f"{x:.2%}",
            f"{x * 100:.1f}%",
        ]


def test_uniform_is_determined_by_salt_seed_and_key(spark):
    samples_df = spark.range(1, 2).select(
        uniform("convert", ["id"]),
        uniform("convert", ["id"], 7),
        uniform("ctr", ["id"]),
    )
    first, *others = samples_df.first()
    assert first == 3836262246 / 2**32
    assert first not in others


def test_uniform_distinguishes_null_positions_in_composite_key(spark):
    keys_df = spark.createDataFrame(pa.table({"a": ["x", None], "b": [None, "x"]}))
    assert keys_df.select(uniform("salt", ["a", "b"])).distinct().count() == 2


def test_wall_clock_microseconds_ignore_daylight_saving(spark):
    timestamps = [
        dt.datetime(1, 1, 1),
        dt.datetime(1969, 12, 31, 23, 59, 59, 1),
        dt.datetime(2025, 3, 9, 2, 30),
    ]
    timestamps += [dt.datetime(2025, 11, 2, 1, 30, 0, 999_999), dt.datetime.max]
    result = spark.createDataFrame(
        pa.table({"time": timestamps}), "time timestamp_ntz"
    ).select(
        wallclock.to_micros("time"), wallclock.from_micros(wallclock.to_micros("time"))
    )
    assert collect_sorted_rows(result) == [
        ((ts - dt.datetime(1970, 1, 1)) // dt.timedelta.resolution, ts)
        for ts in timestamps
    ]


def test_weighted_stddev_is_numerically_stable_with_large_mean(spark):
    values = [1e9, 1e9 + 0.25, 1e9 + 1]
    weights = [3, 1, 7]
    df = spark.createDataFrame(pa.table({"value": values, "weight": weights}))
    stats = df.agg(weighted_mean_stddev(F.col("value"), F.col("weight"))).first()[0]
    expanded_values = [
        value for value, weight in zip(values, weights) for _ in range(weight)
    ]
    assert stats["mean"] == pytest.approx(statistics.mean(expanded_values), rel=1e-15)
    assert stats["deviation"] == pytest.approx(
        statistics.stdev(expanded_values), rel=1e-5
    )


def test_uniform_avoids_key_concatenation_collisions(spark):
    pairs = [("a|b", "c"), ("a", "b|c"), ("a\\", "b|c"), ("a|b\\", "c")]
    pairs += [(None, "c"), ("<null>", "c"), ("\\<null>", "c")]
    keys_df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["one", "other"]))
    assert keys_df.select(uniform("salt", ["one", "other"])).distinct().count() == len(
        pairs
    )
