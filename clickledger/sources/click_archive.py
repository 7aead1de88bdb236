"""Restore click CSV files from their archive table of ``(file_name, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES_PER_CHUNK = 1_000_000


def restore_csv_files(
    archive: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write each archived file to ``output_dir/export=<encoded file name>/piece=<n>/``.

    Large files are split into chunks that each start with the header, so no single task has to write the whole file.
    A file with a missing header gets an empty first line.
    """
    headers = archive.filter(F.col("line_no") == 1).select("file_name", "line")
    chunks = archive.withColumn("piece", F.floor(F.col("line_no") / lines_per_piece))
    first_lines = (
        chunks.select("file_name", "piece")
        .distinct()
        .join(headers, "file_name", "left")
        .fillna({"line": ""})
    )
    lines = chunks.filter(F.col("line_no") != 1).unionByName(
        first_lines, allowMissingColumns=True
    )
    (
        lines.withColumn("export", _encode_partition_value(F.col("file_name")))
        .repartition("export", "piece")
        .sortWithinPartitions("export", "piece", F.asc_nulls_first("line_no"))
        .drop("file_name", "line_no")
        .write.partitionBy("export", "piece")
        .text(output_dir, lineSep="\r\n")
    )


def source_file_name(path: Column) -> Column:
    """Return the original export file name for a restored chunk, or the base name for any other path."""
    partition_value = F.regexp_extract(path, r"/export=([^/]*~)/piece=[^/]+/[^/]+\z", 1)
    export_name = F.replace(
        F.left(partition_value, F.length(partition_value) - 1), F.lit("~"), F.lit("%")
    )
    base_name = F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(F.when(partition_value != "", export_name).otherwise(base_name))


def _encode_partition_value(file_name: Column) -> Column:
    """URL-encode a file name, using ``~`` for ``%`` to avoid double escaping. A trailing ``~`` keeps it non-empty."""
    encoded = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.concat(F.replace(encoded, F.lit("%"), F.lit("~")), F.lit("~"))
