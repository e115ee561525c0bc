"""CLI subcommands, one per job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from matchflow import schemas
from matchflow.analytics.points import filter_points_by_date_window
from matchflow.catalog import discover_queries
from matchflow.cli.options import Command, Invocation
from matchflow.plans import (
    batches,
    database,
    history,
    ingest,
    maintenance,
    refine,
    refresh,
    star,
    summarise,
    upserts,
)
from matchflow.quality.audit import audit_silver_points
from matchflow.settings import SettingsError
from matchflow.sources.datasets import read_with_schema
from matchflow.sources.feeds import ALL_FEEDS
from matchflow.sources.warehouse import Warehouse
from matchflow.streaming import loading, matches, monitoring, scores
from matchflow.streaming.runner import BatchMerge, run_stream

COMMANDS: list[Command] = []

_LANDING_OPTIONS = (
    "--match-files",
    "--score-files",
    "--landed-as",
    "--run-time",
    "--strict",
    "--salvage",
)
_FEED_OPTIONS = ("--warehouse", *_LANDING_OPTIONS)
_PLAYER_OPTIONS = ("--player-files", "--landed-as", "--strict", "--salvage")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_DATABASE_OPTIONS = ("--connections", "--bronze-schema")
_TRIGGER_OPTIONS = ("--every", "--files-per-batch")


def command(name: str, *options: str) -> Callable:
    """Register a function as a subcommand that takes the given options."""

    def register(handler: Callable[[Invocation], None]) -> Callable[[Invocation], None]:
        COMMANDS.append(Command(name, handler, options))
        return handler

    return register


@command("full-refresh", *_FEED_OPTIONS, "--sets-to-win")
def full_refresh(job: Invocation) -> None:
    """Rebuild bronze, silver, the summary and the report from landed files."""
    refresh.refresh_all(
        job.warehouse, job.read("match_files"), job.read("score_files"), job.settings()
    )


@command("ingest", *_FEED_OPTIONS, "--append")
def ingest_all(job: Invocation) -> None:
    """Load all landed matches and scores into bronze."""
    ingest.ingest(
        job.warehouse, job.read("match_files"), job.read("score_files"), job.settings()
    )


@command("ingest-days", *_FEED_OPTIONS, *_DATE_RANGE_OPTIONS)
def ingest_days(job: Invocation) -> None:
    """Append the matches in a date range (default: yesterday) to bronze."""
    settings = replace(job.settings(), append=True)
    ingest.ingest(
        job.warehouse,
        job.read("match_files"),
        job.read("score_files"),
        settings,
        job.window(settings),
    )


@command("load-players", "--warehouse", *_PLAYER_OPTIONS)
def load_players(job: Invocation) -> None:
    """Load landed player files into a flat table."""
    ingest.load_players(job.warehouse, job.read("player_files"), job.settings())


@command(
    "validate",
    *(option for option in _FEED_OPTIONS if option != "--salvage"),
    "--player-files",
)
def validate(job: Invocation) -> None:
    """Validate the landed files of all three feeds and show counts by feed and verdict."""
    files_by_feed = {feed: job.read(f"{feed.name}_files") for feed in ALL_FEEDS}
    ingest.validate_files(job.warehouse, files_by_feed, job.settings()).groupBy(
        "feed", "verdict"
    ).count().show()


@command("refine", "--warehouse", "--run-time", "--append", "--sets-to-win")
def refine_all(job: Invocation) -> None:
    """Refine all of bronze into silver."""
    warehouse = job.warehouse
    refine.refine(
        warehouse,
        warehouse.bronze_matches.read(),
        warehouse.bronze_points.read(),
        job.settings(),
    )


@command("catch-up", "--warehouse", "--run-time", "--sets-to-win")
def catch_up(job: Invocation) -> None:
    """Incrementally refine the matches and points whose bronze rows have changed. Intended to run daily."""
    refine.catch_up(job.warehouse, job.settings())


@command("backfill", "--warehouse", "--run-time", *_DATE_RANGE_OPTIONS)
def backfill(job: Invocation) -> None:
    """Rebuild the silver matches in a date range (default: yesterday)."""
    settings = job.settings()
    refine.backfill_matches(
        job.warehouse,
        job.warehouse.bronze_matches.read(),
        job.window(settings),
        settings,
    )


@command("extract-days", "--warehouse", "--run-time", *_DATE_RANGE_OPTIONS, "--output")
def extract_days(job: Invocation) -> None:
    """Extract the bronze points of the matches in a date range (default: yesterday)."""
    warehouse = job.warehouse
    _write_or_show(
        job,
        filter_points_by_date_window(
            warehouse.bronze_matches.read(),
            warehouse.bronze_points,
            job.window(job.settings()),
        ),
    )


@command("audit", "--warehouse", "--silver-points", "--bronze-points", "--sets-to-win")
def audit(job: Invocation) -> None:
    """Compare any silver point table with its bronze source, and store the findings in the warehouse."""
    silver_df = read_with_schema(
        job.spark, job.options.silver_points, schemas.SILVER_POINT
    )
    bronze_df = read_with_schema(
        job.spark, job.options.bronze_points, schemas.BRONZE_POINT
    )
    audit_silver_points(job.warehouse, silver_df, bronze_df, job.settings())


@command("summarise", "--warehouse", "--run-time", "--sql")
def summarise_all(job: Invocation) -> None:
    """Summarise the bronze matches, or a query over {matches}, by category and day."""
    sql = job.options.sql or summarise.ALL_MATCHES_SQL
    summarise.summarise(
        job.warehouse, job.warehouse.bronze_matches.read(), job.settings(), sql
    )


@command("export", "--warehouse")
def export(job: Invocation) -> None:
    """Write the summary table as a CSV report."""
    summarise.export_summary(job.warehouse, job.warehouse.match_summary.read())


@command("refresh-summary", "--warehouse")
def refresh_summary(job: Invocation) -> None:
    """Update the deduplicated match summary with new and corrected matches."""
    summarise.refresh_current_summary(
        job.warehouse, job.warehouse.bronze_matches.read()
    )


@command("match-facts", "--warehouse")
def match_facts(job: Invocation) -> None:
    """Rebuild the dashboard fact table, with one row per match."""
    warehouse = job.warehouse
    summarise.build_match_facts(
        warehouse, warehouse.bronze_matches.read(), warehouse.bronze_points.read()
    )


@command("merge-matches", "--warehouse", "--match-docs")
def merge_matches(job: Invocation) -> None:
    """Upsert new and corrected match documents into bronze."""
    upserts.merge_matches(job.warehouse, job.read("match_docs"))


@command("merge-points", "--warehouse", "--score-docs")
def merge_points(job: Invocation) -> None:
    """Replace the bronze points of matches that have a newer score document."""
    upserts.merge_points(job.warehouse, job.read("score_docs"))


@command("load-archive", "--warehouse", "--match-docs", "--score-docs")
def load_archive(job: Invocation) -> None:
    """Append historical documents to bronze by year, resuming where an earlier run stopped."""
    batches.load_by_year(job.warehouse, job.read("match_docs"), job.read("score_docs"))


@command("player-history", "--warehouse", "--player-docs")
def player_history(job: Invocation) -> None:
    """Merge player crawls into the versioned player table."""
    history.merge_player_history(job.warehouse, job.read("player_docs"))


@command("load-star", "--warehouse", "--match-docs", "--player-docs")
def load_star(job: Invocation) -> None:
    """Merge match documents and player crawls into the reporting layer's facts and dimensions."""
    star.load_star(job.warehouse, job.read("match_docs"), job.read("player_docs"))


@command("compact", "--warehouse")
def compact(job: Invocation) -> None:
    """Deduplicate bronze points, keeping one row per point key."""
    maintenance.compact_points(job.warehouse)


@command("repack", "--warehouse", "--table")
def repack(job: Invocation) -> None:
    """Compact a table's small files into fewer, larger files."""
    maintenance.repack(job.warehouse.table(job.options.table))


@command("folders", "--warehouse", "--table")
def folders(job: Invocation) -> None:
    """List the Parquet folders that hold a table's current rows, for other tools to read."""
    for path in job.warehouse.table(job.options.table).folders():
        print(path)


@command("from-parquet", "--warehouse", "--table", "--append", "--input")
def from_parquet(job: Invocation) -> None:
    """Copy existing Parquet data into a warehouse table."""
    table = job.warehouse.table(job.options.table)
    table.load(
        table.conform(job.spark.read.parquet(job.options.input)),
        append=job.options.append,
    )


@command("to-database", "--warehouse", "--table", "--append", "--connections")
def to_database(job: Invocation) -> None:
    """Copy a warehouse table into the relational database."""
    job.database_counterpart().write(
        job.warehouse.table(job.options.table).read(), append=job.options.append
    )


@command(
    "from-database",
    "--warehouse",
    "--table",
    "--append",
    "--connections",
    "--sql",
    "--split-by",
)
def from_database(job: Invocation) -> None:
    """Copy a snapshot of a database table, or of the result of a query, into the warehouse."""
    source = job.database_counterpart()
    options = job.options
    if options.sql and options.split_by:
        raise SettingsError(
            "The result of a query is split by its row numbers; --split-by is for whole tables"
        )
    if options.split_by:
        source_df = source.read(job.spark, options.split_by)
    else:
        source_df = source.query(
            job.spark, options.sql or f"SELECT * FROM {source.full_name}"
        )
    table = job.warehouse.table(options.table)
    table.load(table.conform(source_df), append=options.append)


@command(
    "ingest-database",
    *_DATABASE_OPTIONS,
    *_LANDING_OPTIONS,
    "--append",
    *_DATE_RANGE_OPTIONS,
)
def ingest_into_database(job: Invocation) -> None:
    """Load all landed files into the database's bronze tables, or append a date range (default: yesterday)."""
    layers = job.database_layers()
    settings = job.settings()
    if not settings.append and (job.options.first_day or job.options.last_day):
        raise SettingsError("Days can only be appended; add --append")
    date_window = job.window(settings) if settings.append else None
    database.ingest_database(
        layers, job.read("match_files"), job.read("score_files"), settings, date_window
    )


@command(
    "load-players-database", *_DATABASE_OPTIONS, "--players-table", *_PLAYER_OPTIONS
)
def load_players_into_database(job: Invocation) -> None:
    """Load landed player files directly into a flat database table."""
    table = job.database_table(job.options.bronze_schema, job.options.players_table)
    database.load_players_database(table, job.read("player_files"), job.settings())


@command(
    "catch-up-database",
    *_DATABASE_OPTIONS,
    "--silver-schema",
    "--run-time",
    "--sets-to-win",
)
def catch_up_in_database(job: Invocation) -> None:
    """Incrementally refine the ids with new rows in the database's bronze tables. Intended to run daily."""
    database.catch_up_database(job.spark, job.database_layers(), job.settings())


@command(
    "refine-database",
    *(
        *_DATABASE_OPTIONS,
        "--silver-schema",
        "--summary-schema",
        "--run-time",
        "--append",
        "--sets-to-win",
        "--sql",
    ),
)
def refine_in_database(job: Invocation) -> None:
    """Refine and summarise the database's bronze tables, writing the results to the same database."""
    layers = job.database_layers()
    settings = job.settings()
    database.refine_database(job.spark, layers, settings)
    database.summarise_database(
        job.spark, layers, settings, job.options.sql or database.SUMMARY_SQL
    )


@command("stream-load", *_FEED_OPTIONS, "--sets-to-win", *_TRIGGER_OPTIONS)
def stream_load(job: Invocation) -> None:
    """Stream newly landed files into bronze and silver."""

    def merge_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        loading.merge_file_batch(warehouse, batch_df, batch_id, job.settings())

    _run_stream_job(
        job,
        loading.union_feeds(job.stream("match_files"), job.stream("score_files")),
        merge_batch,
    )


@command("stream-scoreboard", "--warehouse", "--score-docs", *_TRIGGER_OPTIONS)
def stream_scoreboard(job: Invocation) -> None:
    """Maintain the current score of every match."""
    _run_stream_job(job, job.stream("score_docs"), scores.update_scoreboard)


@command("stream-points", "--warehouse", "--score-docs", *_TRIGGER_OPTIONS)
def stream_points(job: Invocation) -> None:
    """Maintain a deduplicated log of point entries."""
    _run_stream_job(job, job.stream("score_docs"), scores.log_new_points)


@command(
    "stream-alerts", "--warehouse", "--score-docs", "--sets-to-win", *_TRIGGER_OPTIONS
)
def stream_alerts(job: Invocation) -> None:
    """Raise one alert for each match point."""
    _run_stream_job(
        job,
        job.stream("score_docs"),
        partial(scores.raise_alerts, sets_to_win=job.settings().sets_to_win),
    )


@command("stream-summary", "--warehouse", "--match-docs", *_TRIGGER_OPTIONS)
def stream_summary(job: Invocation) -> None:
    """Maintain counts of live and finished matches per category and day."""
    _run_stream_job(job, job.stream("match_docs"), matches.update_summary)


@command(
    "stream-finishes", "--warehouse", "--match-docs", "--score-docs", *_TRIGGER_OPTIONS
)
def stream_finishes(job: Invocation) -> None:
    """Track which finished matches have a score snapshot fetched at around the same time."""
    _run_stream_job(
        job,
        matches.both_fetches(job.stream("match_docs"), job.stream("score_docs")),
        matches.join_scores,
    )


@command("stream-load-rates", "--warehouse", "--bronze-points", *_TRIGGER_OPTIONS)
def stream_load_rates(job: Invocation) -> None:
    """Maintain hourly counts of loaded points and invalid scores."""
    _run_stream_job(job, job.stream("bronze_points"), monitoring.update_load_rates)


@command("stream-sessions", "--warehouse", "--score-docs", *_TRIGGER_OPTIONS)
def stream_sessions(job: Invocation) -> None:
    """Sessionize the score polls of each match."""
    _run_stream_job(job, job.stream("score_docs"), monitoring.update_poll_sessions)


@command("query", "--name", "--data-dir", "--output")
def query(job: Invocation) -> None:
    """Run a named query over a folder of input tables."""
    queries = discover_queries()
    if job.options.name not in queries:
        raise SettingsError(
            f"There is no query {job.options.name!r}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(job, queries[job.options.name](job.spark, job.options.data_dir))


def _write_or_show(job: Invocation, result_df: DataFrame) -> None:
    if job.options.output:
        result_df.write.parquet(job.options.output)
    else:
        result_df.show()


def _run_stream_job(
    job: Invocation, stream_df: DataFrame, merge_batch: BatchMerge
) -> None:
    run_stream(
        job.warehouse, job.options.command, stream_df, merge_batch, job.options.every
    )
