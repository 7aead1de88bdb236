"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import importlib
import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.plans.catalog import QUERIES
from clickledger.schemas import SCHEMAS, Warehouse

Rows = Iterable[Mapping[str, object] | tuple]

# Make small inputs behave like large ones: multiple partitions per shuffle and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named schema.

    Rows are dicts or tuples of the leading columns. Dates and decimals may be given as strings.
    """
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        ).cast(field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def table(spark: SparkSession, name: str, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def warehouse(spark: SparkSession, **tables: Rows) -> Warehouse:
    return Warehouse(
        *(table(spark, name, tables.get(name, ())) for name in Warehouse._fields)
    )


def write_data_dir(data_dir: Path, **tables: Rows) -> str:
    """Write every table in SCHEMAS as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas, converting decimals to floats and dates to timestamps."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    decimal_casts = {
        field.name: float
        for field in arrow_table.schema
        if pa.types.is_decimal(field.type)
    }
    return arrow_table.to_pandas(date_as_object=False).astype(decimal_casts)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{inspect.getmodule(query).__name__}_sql"),
        query.__name__.upper(),
        None,
    )


QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if get_reference_sql(query)
}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    if columns:
        result = result.select(list(columns))
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: pa.Table, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert_same_rows(actual, expected)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"


def run_queries_in_parallel(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently, since a small query uses only one core. Each future holds its own result or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for name, query in queries.items()
        }


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def corrupt_input_files(df: DataFrame) -> None:
    """Corrupt the DataFrame's input files so that any job reading them fails. Use only on tables the test owns."""
    assert df.inputFiles()
    for uri in df.inputFiles():
        Path(unquote(urlsplit(uri).path)).write_bytes(b"not Parquet")


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest output row count of any operator in its plan."""
    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for metric in ("numOutputRows", "pythonNumRowsReceived"):
            if node.metrics().contains(metric):
                row_counts.append(node.metrics().apply(metric).value())
    return max(row_counts)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
