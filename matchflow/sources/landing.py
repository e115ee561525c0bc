"""Read a folder of downloaded JSON files as rows of `file_id`, `landed_at` and `body`.

`file_id` defines the arrival order and identifies rejected files. Here it is a string: the file's modification time
in milliseconds, zero-padded to a fixed width, followed by its full path as a tiebreaker.
Each file becomes one row, which suits paginated feeds. Use `matchflow.sources.lines` for archives of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.columns import named
from matchflow.sources.files import configure_file_stream

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    return _to_landed_schema(
        spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    )


def stream_json_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _to_landed_schema(
        configure_file_stream(reader, files_per_batch).load(folder)
    )


def wrap_bare_documents(files: DataFrame) -> DataFrame:
    """Wrap the bare documents of each file or archive line in an envelope. `raw_body` keeps the original text."""
    documents = r"regexp_replace(body, r'\}[ \t\r]*\n\s*\{', '},{')"
    wrapped = f"""concat('{{"data":[', {documents}, ']}}')"""
    return files.select("file_id", "landed_at", *named(body=wrapped, raw_body="body"))


def _to_landed_schema(files: DataFrame) -> DataFrame:
    return files.select(
        *named(
            file_id="concat(lpad(unix_millis(modificationTime), 15, '0'), ' ', path)",
            landed_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
            body="string(content)",
        )
    )
