"""Read the input datasets of the named queries from `<folder>/<name>.parquet`, a file or a directory.

If the folder is a warehouse, `bronze_matches` and `bronze_points` are read from its bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchflow import schemas
from matchflow.sources.files import Folder, configure_file_stream
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse

DATASET_SCHEMAS = {
    "match_files": schemas.LANDED_FILE,
    "score_files": schemas.LANDED_FILE,
    "player_files": schemas.LANDED_FILE,
    "match_docs": f"{schemas.DELIVERY_METADATA}, {schemas.MATCH_DOCUMENT}",
    "score_docs": f"{schemas.DELIVERY_METADATA}, {schemas.SCORE_DOCUMENT}",
    "player_docs": f"{schemas.DELIVERY_METADATA}, {schemas.PLAYER_DOCUMENT}",
    "bronze_matches": schemas.BRONZE_MATCH,
    "bronze_points": schemas.BRONZE_POINT,
}
_WAREHOUSE_TABLES = {
    "bronze_matches": "bronze/fact_match",
    "bronze_points": "bronze/fact_point",
}


def read_parquet(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read Parquet at `path` with the declared schema of `dataset`."""
    return spark.read.schema(DATASET_SCHEMAS[dataset]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, dataset: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet at `path` as a stream that processes each file once."""
    reader = configure_file_stream(
        spark.readStream.schema(DATASET_SCHEMAS[dataset]), files_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{path[:-1]}[{path[-1]}]"
    )


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a warehouse table or plain Parquet and cast it to `schema`. Values that cannot be cast become null."""
    table = Table(spark, path)
    df = table.read() if table.exists() else spark.read.parquet(path)
    return df.select(
        *(
            df[field.name].try_cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


def open_dataset(spark: SparkSession, data_dir: str, name: str) -> Table | DataFrame:
    """Return the warehouse `Table` if it exists, so callers can prune partitions, or a DataFrame otherwise."""
    if (
        name in _WAREHOUSE_TABLES
        and (
            table := Warehouse(spark, str(data_dir)).table(_WAREHOUSE_TABLES[name])
        ).exists()
    ):
        return table
    return read_parquet(spark, _dataset_path(data_dir, name), name)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source = open_dataset(spark, data_dir, name)
    return source.read() if isinstance(source, Table) else source


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def read_bronze(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the bronze matches and bronze points."""
    return read_datasets(spark, data_dir, "bronze_matches", "bronze_points")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, _dataset_path(data_dir, name), name)


def _dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
