"""End-to-end CLI tests, from JSON files on disk to stored tables and exit codes. Payloads are synthetic."""

import json
from pathlib import Path

import pytest

from matchflow.cli import BAD_SETTINGS, FAILED, SUCCEEDED, main
from matchflow.cli.commands import COMMANDS
from matchflow.session import session_setting
from matchflow.sources.database import DatabaseTable
from tests.builders import (
    LOADED_AT,
    make_single_game_sets,
    make_point_row,
    write_tables,
)
from tests.compare import assert_rows_equal

OPTIONS_BY_COMMAND = {command.name: command.options for command in COMMANDS}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Yield a command runner that passes each command the default options it accepts."""
    match = {
        "id": 1,
        "category": "men",
        "played_at": "2024-12-31",
        "status": "finished",
        "duration": "01:10",
    }
    documents = {
        "match": match,
        "score": {"id": 1, "sets": make_single_game_sets("0:0", "15:0")},
        "player": {"id": 5},
    }
    defaults = {
        "--warehouse": warehouse.root,
        "--run-time": "2025-01-01",
        "--data-dir": str(tmp_path),
    }
    for feed, document in documents.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "001.json").write_text(
            json.dumps({"data": [document]}, indent=1)
        )
        defaults |= {
            f"--{feed}-files": f"{tmp_path}/{feed}",
            f"--{feed}-docs": f"{tmp_path}/{feed}_docs.parquet",
        }
    document_tables = {
        f"{feed}_docs": [{"doc_seq": 1, "fetched_at": LOADED_AT, **body}]
        for feed, body in documents.items()
    }
    write_tables(
        tmp_path,
        bronze_points=[make_point_row(1, 1, 1, 1, "0-0", "0:0")],
        **document_tables,
    )
    defaults["--bronze-points"] = f"{tmp_path}/bronze_points.parquet"

    def run_command(name: str, *extra_args: str) -> int:
        return main(
            [
                name,
                *(
                    f"{option}={defaults[option]}"
                    for option in OPTIONS_BY_COMMAND[name]
                    if option in defaults
                ),
                *extra_args,
            ]
        )

    # Commands set the session time zone, so restore the test session's value afterwards.
    with session_setting(spark, "spark.sql.session.timeZone", "UTC"):
        yield run_command


@pytest.mark.parametrize(
    ("commands", "row_counts"),
    [
        ("full-refresh", {"silver/fact_point": 2, "gold/match_summary": 1}),
        (
            "ingest refine summarise export match-facts",
            {"silver/fact_match": 1, "gold/match_facts": 1},
        ),
        (
            "ingest ingest-days catch-up backfill",
            {"silver/fact_point": 4, "silver/fact_match": 2},
        ),
        (
            "ingest load-archive compact refresh-summary",
            {"bronze/fact_point": 2, "gold/current_summary": 1},
        ),
        (
            "merge-matches merge-points",
            {"bronze/fact_match": 1, "bronze/fact_point": 2},
        ),
        (
            "validate load-players player-history",
            {"bronze/players": 1, "silver/player_history": 1},
        ),
        ("stream-load stream-load", {"bronze/fact_match": 1, "silver/fact_point": 2}),
        (
            "stream-scoreboard stream-points stream-alerts",
            {"live/scoreboard": 1, "live/point_log": 2},
        ),
        (
            "stream-summary stream-finishes",
            {"live/match_summary": 1, "live/finished_matches": 1},
        ),
        (
            "stream-load-rates stream-sessions",
            {"live/load_rates": 1, "live/poll_sessions": 1},
        ),
    ],
)
def test_commands_populate_their_tables(run, warehouse, commands, row_counts):
    for name in commands.split():
        assert run(name) == SUCCEEDED, name
    assert {
        name: warehouse.table(name).read().count() for name in row_counts
    } == row_counts


def test_failures_and_bad_settings_have_distinct_exit_codes(
    run, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "match" / "002.json").write_text("cut off {")
    monkeypatch.delenv("MATCHFLOW_DB_URL", raising=False)
    assert run("ingest", "--strict") == FAILED
    assert run("ingest-days", "--first-day=2030-01-01") == BAD_SETTINGS
    assert run("to-database", "--table=bronze/fact_match") == BAD_SETTINGS
    assert run("query", "--name=no_such_query") == BAD_SETTINGS
    assert not Path(warehouse.root).exists()


def test_table_round_trips_through_database(spark, run, warehouse, monkeypatch):
    monkeypatch.setenv(
        "MATCHFLOW_DB_URL",
        DatabaseTable.from_session(spark, "bronze", "fact_point").url,
    )
    assert run("ingest") == run("to-database", "--table=bronze/fact_point") == SUCCEEDED
    original_df = warehouse.bronze_points.read()
    assert (
        run("from-database", "--table=bronze/fact_point", "--split-by=match_id")
        == SUCCEEDED
    )
    sql_option = "--sql=SELECT * FROM bronze.fact_point"
    assert (
        run("from-database", "--table=bronze/fact_point", "--append", sql_option)
        == SUCCEEDED
    )
    assert_rows_equal(warehouse.bronze_points.read(), original_df.union(original_df))


@pytest.mark.parametrize("option", ["--salvage", "--landed-as=json-dump"])
def test_ingest_loads_complete_documents_from_truncated_envelope(
    run, warehouse, tmp_path, option
):
    (tmp_path / "match" / "001.json").write_text(
        '{"matches": [{"id": 1},{"id": 3},{"id": 2, "na'
    )
    scores = [
        {"id": 3, "sets": make_single_game_sets(point)} for point in ("40:0", "0:15")
    ]
    (tmp_path / "score" / "001.json").write_text(json.dumps({"data": scores}, indent=2))
    assert run("ingest", option) == SUCCEEDED
    assert_rows_equal(warehouse.bronze_matches.read().select("id"), [(1,), (3,)])
    assert_rows_equal(
        warehouse.bronze_points.read().select("match_id", "point_score_start"),
        [(3, "0:15")],
    )
    assert_rows_equal(
        warehouse.quarantine("ingest").read().select("reason", "content"),
        [("invalid_json", '{"id": 2, "na')],
    )


def test_extract_days_and_audit_commands(spark, run, warehouse, tmp_path):
    assert (
        run("full-refresh")
        == run("extract-days", f"--output={tmp_path}/yesterday")
        == SUCCEEDED
    )
    assert spark.read.parquet(f"{tmp_path}/yesterday").count() == 2
    assert run("audit", f"--silver-points={warehouse.silver_points.path}") == SUCCEEDED
    assert_rows_equal(
        warehouse.table("quality/silver_audit").read(), [(1, 1, 0, 0, 1, 0)]
    )
    assert run("audit", f"--silver-points={tmp_path}/nowhere") == FAILED


def test_repack_preserves_rows_and_load_progress(run, warehouse):
    assert (
        run("ingest")
        == run("load-archive")
        == run("repack", "--table=bronze/fact_point")
        == SUCCEEDED
    )
    assert run("load-archive") == SUCCEEDED
    assert (
        len(warehouse.bronze_points.read().inputFiles()) == 1
        and warehouse.bronze_points.read().count() == 4
    )


def test_listed_folders_contain_only_current_rows(spark, run, tmp_path, capsys):
    import_args = (
        "from-parquet",
        "--table=bronze/fact_point",
        f"--input={tmp_path}/bronze_points.parquet",
    )
    assert (
        run(*import_args)
        == run(*import_args)
        == run("folders", "--table=bronze/fact_point")
        == SUCCEEDED
    )
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 1


def test_query_reads_from_warehouse(spark, run, warehouse, tmp_path):
    query_args = (
        "query",
        "--name=load_counts",
        f"--data-dir={warehouse.root}",
        f"--output={tmp_path}/result",
    )
    assert run("ingest") == run("compact") == run(*query_args) == SUCCEEDED
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(1, 1, 1, 2)])


def test_query_writes_result_but_does_not_overwrite_existing_output(
    spark, run, tmp_path
):
    query_args = "query", "--name=set_results", f"--output={tmp_path}/result"
    assert (run(*query_args), run(*query_args)) == (SUCCEEDED, FAILED)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
