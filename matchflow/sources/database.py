"""Read and write relational database tables over JDBC. The JDBC driver jar must be on Spark's classpath.

Each Spark task runs in its own transaction, so atomic operations go through a staging table. Tasks write to or read
from the staging table independently, and a single transaction moves the data between it and the real tables.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import AtomicType, DecimalType, IntegralType, StructField

from matchflow.functions.columns import named, quoted
from matchflow.operators.checkpoints import checkpoint
from matchflow.settings import SettingsError

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.matchflow.database."
_MAX_LOAD_ATTEMPTS = 3
_BINS_PER_QUERY = 4096
_MIN_ROWS_PER_CONNECTION = 100
_MAX_DECIMAL_PRECISION = 31
_SNAPSHOT_ROW = "snapshot_row"
# SQLSTATE codes for a missing table or schema: two for PostgreSQL, two for Derby and one for ODBC.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "3F000", "42X05", "42Y07", "42S02")


class StagingTable(NamedTuple):
    """A loaded staging table whose row count is verified but whose rows are not yet in the target table."""

    full_name: str
    columns: list[str]
    row_count: int


@dataclass(frozen=True)
class DatabaseTable:
    """The table `schema.name` at a JDBC `url`. Its staging tables are created in the same schema.

    Attributes:
        login: Connection properties, such as `user` and `password`.
        connections: Maximum number of tasks that may connect to the database concurrently.
    """

    url: str = field(repr=False)
    schema: str
    name: str
    login: Mapping[str, str] = field(default_factory=dict, repr=False, hash=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if missing := [
            setting
            for setting in ("url", "schema", "name")
            if not getattr(self, setting)
        ]:
            raise SettingsError(f"Missing database settings: {', '.join(missing)}")
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", self.full_name, re.ASCII):
            raise SettingsError(
                f"{self.full_name!r} is not a plain schema and table name"
            )
        if self.connections < 1:
            raise SettingsError("connections must be at least 1")

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        schema: str,
        name: str,
        in_memory_db: str = "matchflow",
    ) -> DatabaseTable:
        """Create a table reference from the session's `spark.matchflow.database.*` settings.

        The settings are `url`, `user` and `password`, plus `schema` and `name`, which override the arguments.
        In local mode the URL is optional and defaults to the embedded database named by `in_memory_db`.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        login = {key: settings[key] for key in ("user", "password") if key in settings}
        url = settings.get("url") or _embedded_database_url(spark, in_memory_db)
        return cls(
            url, settings.get("schema", schema), settings.get("name", name), login
        )

    @property
    def full_name(self) -> str:
        return f"{self.schema}.{self.name}"

    def exists(self, spark: SparkSession) -> bool:
        return self._has_table(spark, self.full_name)

    def write(self, df: DataFrame, *, append: bool = False) -> None:
        """Atomically replace the table or append to it."""
        write_tables_atomically({self: df}, append=append)

    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        """Read the table lazily over parallel connections. Each action sees the table's current contents.

        The read is range-partitioned on the integer column `split_by`. It defaults to the first integer column, which
        `write` indexes. Without an integer column, one connection is used. Use `query` if there are concurrent writes.
        """
        df = self._scan(spark, self.full_name)
        if not (split_by := split_by or _find_first_integer_column(df)):
            return df
        key = identifier(split_by)
        return self._scan_ranges(
            spark, self.full_name, key, self._quantiles(spark, key)
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query eagerly, exactly once, and return a snapshot of its result.

        A single statement writes the result to a staging table with row numbers. Connections read equal ranges of
        those numbers, so hot keys, task retries and concurrent writers cannot cause skew, lost rows or duplicates.
        With one connection no staging table is needed, so a read-only login is enough.
        """
        return self.query_together(spark, sql)[0]

    def query_together(self, spark: SparkSession, *queries: str) -> list[DataFrame]:
        """Run several queries like `query`, against one consistent snapshot of the database.

        This requires staging tables. With one connection none are used, so each query may see a different state.
        """
        if self.connections == 1:
            return [
                checkpoint(self._scan(spark, f"({sql}) selected")) for sql in queries
            ]
        numbered_select = f"SELECT ROW_NUMBER() OVER () AS {identifier(_SNAPSHOT_ROW)}, selected.* FROM"
        with ExitStack() as stack:
            names = [
                stack.enter_context(self._side_table_name(spark, "snapshot"))
                for _ in queries
            ]
            snapshots = [
                (name, f"{numbered_select} ({sql}) selected")
                for name, sql in zip(names, queries)
            ]
            self.transact(
                spark,
                *(
                    f"CREATE TABLE {name} AS {sql} WITH NO DATA"
                    for name, sql in snapshots
                ),
            )
            # Derby has no MVCC, so even a single statement gets a consistent read only by locking out writers.
            serializable = self._is_derby or len(queries) > 1
            self.transact(
                spark,
                *(f"INSERT INTO {name} {sql}" for name, sql in snapshots),
                serializable=serializable,
            )
            return [self._read_snapshot(spark, name) for name in names]

    @contextmanager
    def side_table(self, df: DataFrame) -> Iterator[StagingTable]:
        """Load `df` into a new staging table, indexed on its first integer column and dropped on exit.

        If an executor is lost just after a task commits, the retried task writes duplicates. The load is therefore
        accepted only if the table's row count equals the number of rows sent, and is retried otherwise.
        """
        spark, df = df.sparkSession, df.select(
            *named(**{column.name: _to_jdbc_compatible(column) for column in df.schema})
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self._side_table_name(spark, "load") as name:
                sent_count, loaded_count = self._send(df, name), self._count(
                    spark, name
                )
                if loaded_count == sent_count:
                    if key := _find_first_integer_column(df):
                        self._index(spark, name, key)
                    yield StagingTable(name, df.columns, sent_count)
                    return
            logger.warning(
                "Sent %d rows for %s, but %d arrived",
                sent_count,
                self.full_name,
                loaded_count,
            )
        raise RuntimeError(
            f"No load of {self.full_name} arrived intact in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def move_statements(
        self, spark: SparkSession, staging: StagingTable, append: bool
    ) -> list[str]:
        """Return the SQL statements that replace this table with the staging table, or append its rows."""
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        if not self.exists(spark):
            return [rename_sql.format(staging.full_name, self.name)]
        if not append:
            return [
                f"DROP TABLE {self.full_name}",
                rename_sql.format(staging.full_name, self.name),
            ]
        columns = ", ".join(map(identifier, staging.columns))
        return [
            f"INSERT INTO {self.full_name} ({columns}) SELECT {columns} FROM {staging.full_name}"
        ]

    def transact(
        self, spark: SparkSession, *statements: str, serializable: bool = False
    ) -> None:
        """Execute the statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.login))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            if serializable:
                connection.setTransactionIsolation(
                    spark._jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE
                )
            for sql in statements:
                connection.createStatement().execute(sql)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def _side_table_name(self, spark: SparkSession, prefix: str) -> Iterator[str]:
        name = f"{self.schema}.{prefix}_{uuid.uuid4().hex[:16]}"
        try:
            yield name
        finally:
            if self._has_table(spark, name):
                self.transact(spark, f"DROP TABLE {name}")

    def _read_snapshot(self, spark: SparkSession, table_name: str) -> DataFrame:
        self._index(spark, table_name, _SNAPSHOT_ROW)
        row_count = self._count(spark, table_name)
        partition_size = max(
            -(-row_count // self.connections), _MIN_ROWS_PER_CONNECTION
        )
        bounds = list(range(partition_size + 1, row_count + 1, partition_size))
        return checkpoint(
            self._scan_ranges(
                spark, table_name, identifier(_SNAPSHOT_ROW), bounds
            ).drop(_SNAPSHOT_ROW)
        )

    def _send(self, df: DataFrame, table_name: str) -> int:
        observation = Observation()
        observed_df = df.repartition(self.connections).observe(
            observation, *named(rows="count(*)")
        )
        observed_df.write.jdbc(self.url, table_name, "append", dict(self.login))
        return observation.get["rows"]

    def _index(self, spark: SparkSession, table_name: str, column: str) -> None:
        index_name = f"{table_name.partition('.')[2]}_key"
        self.transact(
            spark, f"CREATE INDEX {index_name} ON {table_name} ({identifier(column)})"
        )

    def _count(self, spark: SparkSession, source: str) -> int:
        return self._scan(
            spark, f"(SELECT count(*) AS row_count FROM {source}) counted"
        ).first()[0]

    def _scan(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        # Disable predicate pushdown for Derby, which stores strings as CLOBs and cannot compare them.
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "pushDownPredicate": str(not self._is_derby),
        }
        return spark.read.jdbc(
            self.url,
            source,
            predicates=predicates,
            properties={**options, **self.login},
        )

    def _scan_ranges(
        self, spark: SparkSession, source: str, key: str, bounds: list[int]
    ) -> DataFrame:
        if not bounds:
            return self._scan(spark, source)
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return self._scan(
            spark,
            source,
            [
                f"({key} < {bounds[0]} OR {key} IS NULL)",
                *inner_ranges,
                f"{key} >= {bounds[-1]}",
            ],
        )

    def _quantiles(self, spark: SparkSession, key: str) -> list[int]:
        """Compute bounds that split the rows into roughly equal partitions, one per connection.

        IDs are clustered, so equal-width ranges would assign nearly all rows to one connection. Instead, the
        database builds a histogram, and any bin larger than the target partition size is subdivided.
        """

        def count_bins(bin_expr: str, condition: str) -> list[tuple[int, int, int]]:
            binned_sql = f"SELECT CAST({key} AS BIGINT) AS id, {bin_expr} AS bin FROM {self.full_name} WHERE {condition}"
            counts_sql = f"SELECT MIN(id) AS low, MAX(id) AS high, COUNT(*) AS held FROM ({binned_sql}) binned GROUP BY bin"
            return [
                tuple(row)
                for row in self._scan(spark, f"({counts_sql}) bins").collect()
            ]

        pending, bins = count_bins("0", f"{key} IS NOT NULL"), []
        target_size = max(
            sum(row_count for _, _, row_count in pending) / self.connections,
            _MIN_ROWS_PER_CONNECTION,
        )
        while pending:
            low, high, row_count = pending.pop()
            if row_count <= target_size or low == high:
                bins.append((low, row_count))
            else:
                width = (high - low) // _BINS_PER_QUERY + 1
                pending += count_bins(
                    f"{key} / {width}", f"{key} BETWEEN {low} AND {high}"
                )

        bounds, current_size = [], 0
        for low, row_count in sorted(bins):
            if (
                current_size
                and current_size + row_count / 2 > target_size
                and len(bounds) + 1 < self.connections
            ):
                bounds.append(low)
                current_size = 0
            current_size += row_count
        return bounds

    def _has_table(self, spark: SparkSession, full_name: str) -> bool:
        try:
            self.transact(spark, f"SELECT 1 FROM {full_name} WHERE 1 = 0")
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_exception = is_instance_of(
                spark.sparkContext._gateway, cause, "java.sql.SQLException"
            )
            if is_sql_exception and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True


def write_tables_atomically(
    table_dfs: Mapping[DatabaseTable, DataFrame], *, append: bool = False
) -> dict[DatabaseTable, int]:
    """Replace or append to tables of one database in a single transaction. Return the rows written per table."""
    first_table, spark = next(
        (table, df.sparkSession) for table, df in table_dfs.items()
    )
    with ExitStack() as stack:
        staging_tables = {
            table: stack.enter_context(table.side_table(df))
            for table, df in table_dfs.items()
        }
        statements_per_table = [
            table.move_statements(spark, staging, append)
            for table, staging in staging_tables.items()
        ]
        first_table.transact(
            spark, *(sql for statements in statements_per_table for sql in statements)
        )
    for table, staging in staging_tables.items():
        logger.info(
            "%s %s: %d rows",
            "Appended to" if append else "Replaced",
            table.full_name,
            staging.row_count,
        )
    return {table: staging.row_count for table, staging in staging_tables.items()}


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier for the database."""
    return '"' + name.replace('"', '""') + '"'


def _find_first_integer_column(df: DataFrame) -> str | None:
    return next(
        (
            column.name
            for column in df.schema
            if isinstance(column.dataType, IntegralType)
        ),
        None,
    )


def _to_jdbc_compatible(column: StructField) -> str:
    """Return SQL that converts nested types to JSON, and decimals too wide for some databases to strings."""
    if not isinstance(column.dataType, AtomicType):
        return f"to_json({quoted(column.name)})"
    exceeds_precision = (
        isinstance(column.dataType, DecimalType)
        and column.dataType.precision > _MAX_DECIMAL_PRECISION
    )
    return (
        f"string({quoted(column.name)})" if exceeds_precision else quoted(column.name)
    )


def _embedded_database_url(spark: SparkSession, name: str) -> str:
    """Return an in-memory Derby URL, or an empty string outside local mode, where executors could not reach it."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return ""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{name};create=true"
