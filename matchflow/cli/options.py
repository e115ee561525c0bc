"""Command-line options and helpers that resolve them to settings, tables and streams."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from matchflow.plans.database import DatabaseLayers
from matchflow.settings import BEST_OF_THREE, DateWindow, RunSettings
from matchflow.sources import datasets, dumps, landing, lines
from matchflow.sources.database import DatabaseTable
from matchflow.sources.feeds import ALL_FEEDS
from matchflow.sources.warehouse import Warehouse

DATABASE_ENV_VARS = {
    "url": "MATCHFLOW_DB_URL",
    "user": "MATCHFLOW_DB_USER",
    "password": "MATCHFLOW_DB_PASSWORD",
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    **{
        f"--{name.replace('_', '-')}": {
            "required": True,
            "metavar": "PATH",
            "help": f"the {name.replace('_', ' ')}",
        }
        for name in datasets.DATASET_SCHEMAS
    },
    "--landed-as": {
        "choices": (
            "json",
            "bare-json",
            "json-lines",
            "bare-json-lines",
            "json-dump",
            "parquet",
        ),
        "default": "json",
        "help": "one body per file (default) or per line, `bare` if without an envelope; envelopes too large for one "
        "task (`json-dump`); or a Parquet table of bodies",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamped on the stored rows; default: now",
    },
    "--append": {
        "action": "store_true",
        "help": "add to the tables instead of replacing them",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty input instead of quarantining it",
    },
    "--salvage": {
        "action": "store_true",
        "help": "load the whole documents of a cut-off file or line",
    },
    "--sets-to-win": {
        "type": int,
        "default": BEST_OF_THREE,
        "help": "sets that win a match; default: 2",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first match day to load; default: yesterday",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last match day to load; default: yesterday",
    },
    "--every": {
        "help": "keep running and look for input this often, e.g. '1 minute'; default: drain and stop"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
    "--table": {
        "required": True,
        "help": "warehouse table as layer/name; the database has it as layer.name",
    },
    "--sql": {"help": "query that selects the input rows"},
    "--split-by": {
        "help": "read the live table by ranges of this integer column, instead of taking a snapshot"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections to the database at once; default: 8",
    },
    "--players-table": {
        "default": "players",
        "help": "the database's table for the players; default: players",
    },
    "--silver-points": {
        "required": True,
        "metavar": "PATH",
        "help": "the silver points: Parquet or a table's folder",
    },
    **{
        f"--{layer}-schema": {
            "default": default,
            "help": f"the database's schema for {layer} tables; default: {default}",
        }
        for layer, default in (
            ("bronze", "bronze"),
            ("silver", "silver"),
            ("summary", "gold"),
        )
    },
    "--name": {"required": True, "help": "name of the query"},
    "--data-dir": {
        "required": True,
        "help": "folder of the input tables, or a warehouse",
    },
    "--input": {"required": True, "help": "Parquet file or folder to read"},
    "--output": {
        "help": "new folder for the result as Parquet; default: show the first rows"
    },
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for one run of a command."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def settings(self) -> RunSettings:
        """Build the run settings. Without `--run-time`, each call uses the current time."""
        overrides = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(RunSettings)
        }
        return RunSettings(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    def window(self, settings: RunSettings) -> DateWindow:
        return settings.window(self.options.first_day, self.options.last_day)

    def read(self, dataset: str) -> DataFrame:
        path = getattr(self.options, dataset)
        if self._is_dump(dataset):
            (feed,) = (feed for feed in ALL_FEEDS if dataset == f"{feed.name}_files")
            return dumps.read_json_dumps(self.spark, path, feed)
        if self._is_json(dataset):
            reader = (
                lines.read_json_lines if self._is_by_line else landing.read_json_folder
            )
            return self._with_envelopes(reader(self.spark, path))
        return datasets.read_parquet(self.spark, path, dataset)

    def stream(self, dataset: str) -> DataFrame:
        path = getattr(self.options, dataset)
        files_per_batch = self.options.files_per_batch
        if self._is_dump(dataset):
            raise SettingsError(
                "A dump is read in two passes and cannot be streamed; load it with ingest"
            )
        if self._is_json(dataset):
            stream_reader = (
                lines.stream_json_lines
                if self._is_by_line
                else landing.stream_json_folder
            )
            return self._with_envelopes(
                stream_reader(self.spark, path, files_per_batch)
            )
        return datasets.stream_parquet(self.spark, path, dataset, files_per_batch)

    def database_table(self, schema: str, name: str) -> DatabaseTable:
        """Return a database table. Credentials come from environment variables to keep them out of logs."""
        credentials = {
            key: os.environ[env_var]
            for key, env_var in DATABASE_ENV_VARS.items()
            if env_var in os.environ
        }
        return DatabaseTable(
            credentials.pop("url", ""),
            schema,
            name,
            credentials,
            self.options.connections,
        )

    def database_counterpart(self) -> DatabaseTable:
        """Return the database table that corresponds to `--table`."""
        schema, _, name = self.options.table.partition("/")
        return self.database_table(schema, name)

    def database_layers(self) -> DatabaseLayers:
        schema_names = {
            name: value
            for name, value in vars(self.options).items()
            if name.endswith("_schema")
        }
        return DatabaseLayers.named(self.database_table, **schema_names)

    @property
    def _is_by_line(self) -> bool:
        return self.options.landed_as.endswith("lines")

    def _is_json(self, dataset: str) -> bool:
        return dataset.endswith("_files") and self.options.landed_as != "parquet"

    def _is_dump(self, dataset: str) -> bool:
        return self._is_json(dataset) and self.options.landed_as == "json-dump"

    def _with_envelopes(self, files_df: DataFrame) -> DataFrame:
        return (
            landing.wrap_bare_documents(files_df)
            if self.options.landed_as.startswith("bare")
            else files_df
        )


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The docstring of `run` is used as its help text."""

    name: str
    run: Callable[[Invocation], None]
    options: Sequence[str]


def build_parser(commands: Iterable[Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchflow", description="Load, refine and analyse match data."
    )
    parser.add_argument(
        "--master",
        help="Spark master; default: that of spark-submit, else this machine",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
