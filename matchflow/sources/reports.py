"""CSV reports for spreadsheets, with a header row, text preserved exactly, and empty cells for missing values."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StructType

from matchflow.functions.columns import named, quoted
from matchflow.sources.files import Folder, temporary_folder

logger = logging.getLogger(__name__)

_REPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, folder: str) -> None:
    """Overwrite the report in `folder`, which must contain no other files. Null and NaN are written as empty cells.

    The new report is staged in a sibling folder and moved into place only once it is complete, so a failed export
    leaves the previous report intact. The previous report is backed up to a numbered folder under `<folder>.earlier`.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    for name in Folder(spark, folder).names():
        if not _REPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of a report"
            )
    column_exprs = {
        column.name: (
            f"nanvl({quoted(column.name)}, NULL)"
            if isinstance(column.dataType, DoubleType | FloatType)
            else quoted(column.name)
        )
        for column in df.schema
    }
    observation = Observation()
    report_df = df.select(*named(**column_exprs)).observe(
        observation, *named(rows="count(*)")
    )
    with temporary_folder(spark, f"{folder}.draft") as staging_path:
        report_df.write.options(**_CSV_OPTIONS).csv(staging_path)
        _publish_report(spark, staging_path, folder)
    logger.info(
        "Exported %d rows of %d columns to %s",
        observation.get["rows"],
        len(column_exprs),
        folder,
    )


def read_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report's data rows. An empty cell becomes '' in a string column and null in any other.

    Falls back to the latest backup if an export was killed between its two renames.
    """
    folder = folder.rstrip("/")
    if not Folder(spark, folder).exists() and (
        backup_number := _get_latest_backup_number(spark, folder)
    ):
        folder = _backup_path(folder, backup_number)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(folder)
        .fillna("")
    )


def _publish_report(spark: SparkSession, staging_path: str, folder: str) -> None:
    backup_path = _backup_path(folder, _get_latest_backup_number(spark, folder) + 1)
    if has_previous_report := Folder(spark, folder).exists():
        Folder(spark, folder).move_to(backup_path)
    try:
        Folder(spark, staging_path).move_to(folder)
    except BaseException:
        if has_previous_report:
            Folder(spark, backup_path).move_to(folder)
        raise


def _backup_path(folder: str, backup_number: int) -> str:
    return f"{folder}.earlier/{backup_number:08d}"


def _get_latest_backup_number(spark: SparkSession, folder: str) -> int:
    return int(next(filter(str.isdigit, Folder(spark, f"{folder}.earlier").names()), 0))
