"""Read click CSV files that may have different headers and malformed lines.

Spark's CSV source applies one column order to every file and silently repairs invalid quoting. The files are therefore
read as splittable text, and each line is parsed against its own file's header using built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, string_array_literal
from clickledger.operators.clicks import with_click_date
from clickledger.schemas import BOOLEAN, INTEGER, PRICE, RATE, TIMESTAMP_NTZ
from clickledger.session import clone_session
from clickledger.sources.click_archive import source_file_name
from clickledger.workspace import broadcast_if_small

CLICK_COLUMNS = (
    "click_id",
    "user_id",
    "session_id",
    "timestamp",
    "product_asin",
    "product_price",
    "device_type",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)
OUTCOME_COLUMNS = ("is_converted", "commission_rate")
DECLARED_COLUMNS = (*CLICK_COLUMNS, *OUTCOME_COLUMNS)
TYPED_COLUMNS = ("click_id", "timestamp", "product_price", *OUTCOME_COLUMNS)
REQUIRED_COLUMNS = (
    "timestamp",
    "product_price",
    "device_type",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)
ACCEPTED_STATUSES = ("ok", "incomplete")

# Null markers commonly written by spreadsheets and DataFrame libraries.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_VALIDATION_COLUMNS = ("path", "line", "equals_header", "status", "accepted")
_RESERVED_COLUMNS = (
    "file_name",
    "date",
    "has_outcome",
    "has_rate",
    "other_columns",
    "part",
    "write",
    "_metadata",
)
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TIMESTAMP = r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?\z"
_INTEGER = r"\A[+-]?\d+\z"


class Dialect(NamedTuple):
    """Parsing options for a tracker's files. The defaults are ISO 8601 timestamps and one record per line.

    ``timestamp_format`` is a Spark datetime pattern. ``multi_line`` allows line breaks in quoted fields, but each file
    is then read by a single task, and an unclosed quote causes the following lines to be quarantined too.
    """

    timestamp_format: str | None = None
    multi_line: bool = False


DEFAULT_DIALECT = Dialect()


class ClickFiles:
    """Reader for click CSV files or directories. Initialization reads only each file's first line, into ``headers``."""

    def __init__(
        self,
        spark: SparkSession,
        paths: str | list[str],
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> None:
        self._records = _records(spark, paths, dialect)
        self._dialect = dialect
        self.headers = broadcast_if_small(
            _parse_headers(_read_first_records(spark, paths, dialect))
        )

    @cached_property
    def other_names(self) -> list[str]:
        """The undeclared column names found in valid headers, sorted by code point."""
        names = (
            self.headers.filter("header_is_sound").select(F.explode("names")).distinct()
        )
        return sorted(
            name for (name,) in names.collect() if name not in DECLARED_COLUMNS
        )

    def lines(self, with_others: bool = False) -> DataFrame:
        """Parse and validate every non-empty line, assigning the first ``status`` that applies.

        Lines with ``bad_header``, ``bad_shape``, ``bad_timestamp`` or ``bad_price`` are rejected and keep their raw
        text. Lines with ``incomplete`` (a required value is missing) or ``ok`` are accepted. ``has_outcome`` and
        ``has_rate`` indicate whether the file has ``is_converted`` and ``commission_rate``, to distinguish a null value
        from a missing column. ``with_others`` adds the map ``other_columns``, keyed by :attr:`other_names`.
        """
        extras = self.other_names if with_others else []
        positions = {
            "positions": _header_positions(DECLARED_COLUMNS),
            "other_positions": _header_positions(extras),
        }
        joined = self._records.filter(F.col("line") != "").join(
            self.headers.withColumns(positions), "path"
        )
        tokenized = _with_columns_no_inline(joined, fields=_fields(F.col("line")))
        extracted = _with_columns_no_inline(tokenized, texts=_values_at("positions"))
        raw = {
            name: F.col("texts")[index] for index, name in enumerate(DECLARED_COLUMNS)
        }
        typed = {
            "click_id": _if_matches(raw["click_id"], _INTEGER).try_cast(INTEGER),
            "product_price": _if_matches(raw["product_price"], _DECIMAL).try_cast(
                PRICE
            ),
            "timestamp": _parse_timestamp_ntz(
                raw["timestamp"], self._dialect.timestamp_format
            ),
            "is_converted": raw["is_converted"].try_cast(BOOLEAN),
            "commission_rate": raw["commission_rate"].try_cast(RATE),
        }
        clicks = _with_columns_no_inline(extracted, **typed).withColumns(
            {name: raw[name] for name in raw if name not in typed}
        )
        status = (
            F.when(~F.col("header_is_sound"), "bad_header")
            .when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
            .when(raw["timestamp"].isNotNull() & F.isnull("timestamp"), "bad_timestamp")
            .when(
                raw["product_price"].isNotNull() & F.isnull("product_price"),
                "bad_price",
            )
            .when(~all_not_null(*REQUIRED_COLUMNS), "incomplete")
            .otherwise("ok")
        )
        is_accepted = status.isin(*ACCEPTED_STATUSES)
        other_columns = F.map_from_arrays(
            string_array_literal(extras), _values_at("other_positions")
        ).alias("other_columns")
        return clicks.select(
            "path",
            "file_name",
            F.when(~is_accepted, F.col("line")).alias("line"),
            (F.col("line") == F.col("header")).alias("equals_header"),
            status.alias("status"),
            is_accepted.alias("accepted"),
            *DECLARED_COLUMNS,
            "has_outcome",
            "has_rate",
            *([other_columns] if with_others else []),
        )


def read_clicks(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a CSV file or directory into typed click records with a date column.

    Malformed lines are dropped and duplicates are kept. Timestamps are read as wall-clock time, ignoring any UTC
    offset. Undeclared columns pass through as strings.
    """
    files = ClickFiles(spark, path, dialect)
    return expand_other_columns(
        filter_accepted_clicks(files.lines(with_others=True)), files.other_names
    )


def filter_accepted_clicks(lines: DataFrame) -> DataFrame:
    """Return the accepted lines as clicks. Headers never pass validation, so they are dropped with malformed lines."""
    return with_click_date(lines.filter("accepted").drop(*_VALIDATION_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, raw text and status."""
    return drop_header_lines(lines.filter(~F.col("accepted"))).select(
        "file_name", "line", "status"
    )


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Count lines by file and status."""
    return (
        drop_header_lines(lines)
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("line_count"))
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Return validation results for all lines except each file's header. Repeated headers count as data lines."""
    results = lines.select("file_name", *_VALIDATION_COLUMNS)
    headers = results.filter("equals_header").groupBy(results.columns).count()
    duplicates = headers.withColumn(
        "repeat",
        F.explode(F.array_repeat(F.lit(True), (F.col("count") - 1).cast("int"))),
    )
    return results.filter(~F.col("equals_header")).union(
        duplicates.select(results.columns)
    )


def expand_other_columns(clicks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the map ``other_columns``, keyed by ``names``, into columns named by :func:`column_names`."""
    values = F.map_values("other_columns")
    extra_columns = [
        values[index].alias(column)
        for index, column in enumerate(column_names(names).values())
    ]
    return clicks.select("*", *extra_columns).drop("other_columns")


def column_names(names: Sequence[str]) -> dict[str, str]:
    """Map each undeclared header name to a sanitized, unique column name.

    Special characters become ``_``, and collisions get a numeric suffix. Spark column names are case-insensitive, so
    names that differ only in case also collide.
    """
    used_names = {*DECLARED_COLUMNS, *_RESERVED_COLUMNS}
    mapping = {}
    for name in names:
        sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name) or "unnamed"
        candidates = (
            f"{sanitized}_{suffix}" if suffix > 1 else sanitized for suffix in count(1)
        )
        mapping[name] = next(
            column for column in candidates if column.lower() not in used_names
        )
        used_names.add(mapping[name].lower())
    return mapping


def _records(
    spark: SparkSession, paths: str | list[str], dialect: Dialect
) -> DataFrame:
    """Read each record's raw text as ``line``, with the ``path`` of its file."""
    reader = spark.read.option("recursiveFileLookup", True)
    if dialect.multi_line:
        # Spark's CSV reader finds record boundaries. With a one-field schema, it returns wider records verbatim as
        # corrupt records.
        options = {
            "escape": '"',
            "multiLine": True,
            "columnNameOfCorruptRecord": "raw",
            "maxColumns": 1 << 20,
        }
        raw_df = reader.csv(paths, "only string, raw string", **options)
        line = F.coalesce(
            "raw", F.to_csv(F.struct("only"), {"escape": '"', "quoteAll": "true"})
        )
    else:
        raw_df = reader.text(paths, lineSep="\n")
        line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    in_first_block = (F.col("_metadata.file_block_start") == 0).alias("in_first_block")
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        in_first_block,
        stripped_line.alias("line"),
    )


def _read_first_records(
    spark: SparkSession, paths: str | list[str], dialect: Dialect
) -> DataFrame:
    """Read only the first record of each file, using one task per file."""
    records = _records(clone_session(spark, _ONE_TASK_PER_FILE), paths, dialect).filter(
        "in_first_block"
    )
    # limit() plans a LocalLimit under a GlobalLimit. The DataFrame API cannot request the LocalLimit alone.
    local_limit = records.limit(1)._jdf.logicalPlan().child()
    df = DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )
    return df.select("path", F.col("line").alias("header"))


def _parse_headers(headers: DataFrame) -> DataFrame:
    parsed = _with_columns_no_inline(
        headers, names=F.transform(_fields(F.col("header")), _unquote)
    )
    has_required_columns = (
        F.array_size(F.array_except(string_array_literal(REQUIRED_COLUMNS), "names"))
        == 0
    )
    return parsed.select(
        "path",
        "header",
        "names",
        source_file_name(F.col("path")).alias("file_name"),
        F.coalesce(has_required_columns, F.lit(False)).alias("header_is_sound"),
        F.array_size("names").alias("width"),
        F.array_contains("names", "is_converted").alias("has_outcome"),
        F.array_contains("names", "commission_rate").alias("has_rate"),
    )


def _header_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        string_array_literal(names),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )


def _values_at(positions_col: str) -> Column:
    """Parse the fields at the given positions. Looping keeps the generated code small enough for the JVM to compile."""
    return F.transform(
        positions_col, lambda position: _parse_field(F.get("fields", position))
    )


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator so Spark does not inline their expressions into downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(field: Column) -> Column:
    value = _unquote(field)
    return F.when(~value.isin(*MISSING_VALUE_MARKERS), value)


def _if_matches(value: Column, pattern: str) -> Column:
    return F.when(value.rlike(pattern), value)


def _parse_timestamp_ntz(value: Column, timestamp_format: str | None) -> Column:
    if timestamp_format is None:
        return F.regexp_extract(value, _TIMESTAMP, 1).try_cast(TIMESTAMP_NTZ)
    # Unlike to_timestamp_ntz, from_csv returns null for invalid values even in ANSI mode.
    options = {"timestampNTZFormat": timestamp_format, "sep": "\x01"}
    return F.from_csv(value, F.lit("time timestamp_ntz"), options)["time"]
