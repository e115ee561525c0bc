"""Read JSON Lines archives as a table of `file_id`, `landed_at` and `body`, with one row per line.

Spark divides a plain or bzip2 file into splits, so an archive of any size is read in parallel, and no task holds
more than one line at a time. Each line becomes its own `body`, so a malformed line does not affect the others.

A task does not know how many lines precede its split. `file_id` therefore starts as a struct of the `file`, the
split's byte offset, and a `mark` that increases by one per line. This sorts in arrival order (files by name),
regardless of split boundaries. Line numbers are computed later from the per-split line counts, only for the rows
that need them, so the archive is read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from matchflow.functions.columns import named, quoted
from matchflow.operators.joins import lookup_join
from matchflow.sources.files import configure_file_stream

# A bare carriage return is whitespace in JSON and must not be treated as a line separator.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_KEY = ["file", "split_start"]


def decode_file_path(uri: str) -> str:
    """Return SQL that URL-decodes a scanned file's path, since percent-encoding would change the sort order."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a folder. Decode them before any shuffle, which loses order."""
    return _to_landed_schema(spark.read.options(**_TEXT_OPTIONS).text(path))


def stream_json_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    return _to_landed_schema(
        configure_file_stream(
            spark.readStream.options(**_TEXT_OPTIONS), files_per_batch
        ).text(folder)
    )


def is_line_delimited(df: DataFrame) -> bool:
    """Return whether the rows come from a JSON Lines archive rather than from whole files."""
    return isinstance(df.schema["file_id"].dataType, StructType)


def add_line_markers(files_df: DataFrame) -> DataFrame:
    """Add an increasing `mark` to the `file_id` of newly scanned lines. For a stream, call this per micro-batch."""
    if not is_line_delimited(files_df):
        return files_df
    file_id_sql = "struct(file_id.file, file_id.split_start, monotonically_increasing_id() AS mark, file_id.is_blank)"
    return files_df.withColumn("file_id", expr(file_id_sql))


def number_lines(df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and replace `file_id` with a struct of `file`, `line` and `line_number`.

    `line` counts from 1 within each file, and `line_number` across the archive. `all_lines_df` must be a materialized
    table with at least one row per marked line. Rows from whole files are returned unchanged.
    """
    if not is_line_delimited(df):
        return df
    splits = all_lines_df.select("file_id.*").groupBy(*_SPLIT_KEY)
    splits = splits.agg(
        *named(last_mark="max(mark)", line_count="max(mark) - min(mark) + 1")
    )
    # One row per split is no larger than the file listing Spark plans the scan from, so a single-task window is safe.
    offsets = named(
        _to_line="sum(line_count) OVER (PARTITION BY file ORDER BY split_start) - last_mark",
        _to_line_number="sum(line_count) OVER (ORDER BY file, split_start) - last_mark",
    )
    non_blank_df = df.filter("NOT file_id.is_blank").select(
        "*", "file_id.file", "file_id.split_start"
    )
    file_id_sql = "struct(file, file_id.mark + _to_line AS line, file_id.mark + _to_line_number AS line_number)"
    numbered_df = lookup_join(
        non_blank_df, splits.select(*_SPLIT_KEY, *offsets), _SPLIT_KEY
    ).withColumn("file_id", expr(file_id_sql))
    return numbered_df.select(*map(quoted, df.columns))


def source_location_sql(numbered_df: DataFrame) -> str:
    """Return SQL for the source location of a `number_lines` row: `file:line`, or the id of a whole file."""
    return (
        "concat(file_id.file, ':', file_id.line)"
        if is_line_delimited(numbered_df)
        else "string(file_id)"
    )


def _to_landed_schema(lines_df: DataFrame) -> DataFrame:
    split_fields = f"{decode_file_path('_metadata.file_path')} AS file, _metadata.file_block_start AS split_start"
    is_blank = r"body RLIKE r'\A[ \t\r]*+\z'"
    # Spark skips a byte order mark (BOM) only at the start of a file, but concatenated files can have one mid-file.
    without_bom = r"if(startswith(value, '\uFEFF'), substring(value, 2), value)"
    return lines_df.select("_metadata", *named(body=without_bom)).select(
        *named(
            file_id=f"struct({split_fields}, {is_blank} AS is_blank)",
            landed_at="CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
        ),
        "body",
    )
