"""Tests for batch job output on bad input, on reruns and after an interruption. Payloads are synthetic."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from matchflow.plans import batches, history, refresh, star, summarise, upserts
from matchflow.settings import FIXED_RUN_SETTINGS
from matchflow.sources.datasets import read_dataset, read_datasets
from matchflow.sources.feeds import MATCH_FEED, SCORE_FEED
from matchflow.sources.warehouse import Warehouse
from tests.builders import (
    make_df,
    make_match_files_df,
    match_row,
    make_single_game_sets,
)
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_reference_rows,
    collect_rows,
)

STRICT_SETTINGS = replace(FIXED_RUN_SETTINGS, strict=True)
APPEND_SETTINGS = replace(FIXED_RUN_SETTINGS, append=True)
LATER_RUN_TIME = datetime(2024, 9, 1)


@pytest.fixture
def clean_files(spark):
    match_dates = {1: "2024-12-31", 2: "2024-12-30"}
    matches = [
        {"id": match_id, "category": "men", "played_at": day}
        for match_id, day in match_dates.items()
    ]
    scores = [
        {"id": 1, "sets": make_single_game_sets("0:0", "15:0")},
        {"id": 2, "sets": make_single_game_sets("0:0")},
    ]
    return make_match_files_df(spark, matches), make_match_files_df(spark, scores)


@pytest.fixture
def faulty_files(spark):
    matches = make_match_files_df(
        spark, [{"id": 1}, {"name": "no id"}, {"id": 2}, {"id": 3}], "<html>", []
    )
    scores = make_match_files_df(
        spark,
        {"error": "busy"},
        [{"id": 1, "sets": make_single_game_sets("0:0")}, {"id": 2}],
        first_id=11,
    )
    return matches, scores


def list_published_versions(warehouse) -> set[str]:
    return {
        str(path.relative_to(warehouse.root))
        for path in Path(warehouse.root).glob("*/*/versions/*.json")
    }


def test_summary_uses_custom_query_and_is_unchanged_by_empty_input(spark, warehouse):
    matches = make_df(
        spark, "bronze_matches", [match_row(1), match_row(2, category="women")]
    )
    summarise.summarise(
        warehouse, matches, FIXED_RUN_SETTINGS, "SELECT * FROM {matches} WHERE id = 2"
    )
    summarise.summarise(warehouse, matches.limit(0), FIXED_RUN_SETTINGS)
    assert_rows_equal(
        warehouse.match_summary.read(), [("women", "2024-02-29", 1, None, 307)]
    )


def test_full_refresh_stops_at_a_failed_stage_and_can_be_rerun(
    warehouse, clean_files, stop_before_publishing
):
    with stop_before_publishing("silver/fact_point"):
        refresh.refresh_all(warehouse, *clean_files, FIXED_RUN_SETTINGS)
    report_dir = Path(warehouse.path("reports/match_summary"))
    assert not warehouse.match_summary.exists() and not report_dir.exists()
    refresh.refresh_all(warehouse, *clean_files, APPEND_SETTINGS)
    tables = (
        "bronze/fact_match",
        "bronze/fact_point",
        "silver/fact_match",
        "silver/fact_point",
        "gold/match_summary",
    )
    assert [warehouse.table(name).read().count() for name in tables] == [2, 3, 2, 3, 2]
    assert "men,2024-12-31,1,,1\n" in "".join(
        path.read_text() for path in report_dir.glob("*.csv")
    )


def test_full_refresh_without_points_clears_stale_silver_rows(
    spark, warehouse, clean_files, caplog
):
    refresh.refresh_all(warehouse, *clean_files, FIXED_RUN_SETTINGS)
    with caplog.at_level(logging.INFO, "matchflow"):
        refresh.refresh_all(
            warehouse,
            clean_files[0],
            make_match_files_df(spark, []),
            FIXED_RUN_SETTINGS,
        )
    assert (
        warehouse.bronze_points.read().isEmpty()
        and warehouse.silver_points.read().isEmpty()
    )
    assert any(
        "2 rows" in line and "reports/match_summary" in line for line in caplog.messages
    )


def test_corrected_match_is_removed_from_previous_summary_group(
    spark, warehouse, stop_before_publishing
):
    original_rows = [
        match_row(1),
        match_row(2, category="women"),
        match_row(3, category="mixed"),
    ]
    corrected_rows = [
        match_row(1, category="women", created_at=LATER_RUN_TIME),
        match_row(3, category=None, created_at=LATER_RUN_TIME),
    ]
    summarise.refresh_current_summary(
        warehouse, make_df(spark, "bronze_matches", original_rows)
    )
    with stop_before_publishing("state/summarised_matches"):
        summarise.refresh_current_summary(
            warehouse, make_df(spark, "bronze_matches", corrected_rows)
        )
    summarise.refresh_current_summary(
        warehouse, make_df(spark, "bronze_matches", corrected_rows)
    )
    versions_before = list_published_versions(warehouse)
    summary = summarise.refresh_current_summary(
        warehouse, make_df(spark, "bronze_matches", original_rows + corrected_rows)
    )
    assert_rows_equal(summary, [("women", "2024-02-29", 2, None)])
    assert list_published_versions(warehouse) == versions_before


@pytest.mark.parametrize(
    ("merge", "table_name", "stored", "documents"),
    [
        (upserts.merge_matches, "bronze/fact_match", "bronze_matches", "match_docs"),
        (upserts.merge_points, "bronze/fact_point", "bronze_points", "score_docs"),
    ],
)
def test_merges_are_atomic_and_idempotent(
    spark,
    warehouse,
    odd_dir,
    stop_before_publishing,
    merge,
    table_name,
    stored,
    documents,
):
    stored, documents = read_datasets(spark, odd_dir, stored, documents)
    table = warehouse.table(table_name)
    table.replace(stored)
    with stop_before_publishing(table_name):
        merge(warehouse, documents)
    assert_rows_equal(table.read(), stored)
    merge(warehouse, documents)
    rows_after_first_merge = collect_rows(table.read())
    merge(warehouse, documents)
    assert_rows_equal(table.read(), rows_after_first_merge)


def test_score_document_without_sets_is_quarantined_once(spark, warehouse):
    for _ in range(2):
        upserts.merge_points(
            warehouse,
            make_df(
                spark,
                "score_docs",
                [{"doc_seq": 7, "fetched_at": LATER_RUN_TIME, "id": 1}],
            ),
        )
    assert_rows_equal(
        warehouse.quarantine("merge_points").read().select("source_id", "reason"),
        [("7", "no_sets")],
    )


def test_resumed_load_matches_uninterrupted_load(
    spark, warehouse, odd_dir, stop_before_publishing
):
    documents = read_datasets(spark, odd_dir, "match_docs", "score_docs")
    baseline_warehouse = Warehouse.scratch(spark)
    batches.load_by_year(baseline_warehouse, *documents)
    with stop_before_publishing("bronze/fact_match"):
        batches.load_by_year(warehouse, *documents)
    assert warehouse.bronze_points.exists() and not warehouse.bronze_matches.exists()
    for _ in range(2):
        batches.load_by_year(warehouse, *documents)
    assert list_published_versions(warehouse) == list_published_versions(
        baseline_warehouse
    )
    assert_rows_equal(
        warehouse.bronze_points.read(), baseline_warehouse.bronze_points.read()
    )
    assert_rows_equal(
        warehouse.bronze_matches.read(), baseline_warehouse.bronze_matches.read()
    )


def test_player_history_handles_late_records_reruns_and_interruption(
    spark, warehouse, odd_dir, stop_before_publishing
):
    documents = read_dataset(spark, odd_dir, "player_docs")
    history.merge_player_history(warehouse, documents.filter("month(fetched_at) <> 3"))
    with stop_before_publishing("silver/player_history"):
        history.merge_player_history(
            warehouse, documents.filter("month(fetched_at) = 3")
        )
    for _ in range(2):
        merged_df = history.merge_player_history(
            warehouse, documents.filter("month(fetched_at) = 3")
        )
        assert_matches_sql_definition(merged_df, odd_dir, "player_history")


def test_star_schema_keeps_keys_stable_and_checks_referential_integrity(
    spark, warehouse, odd_dir
):
    documents = read_datasets(spark, odd_dir, "match_docs", "player_docs")
    pair_dimension = star.get_dimension_table(warehouse, "pair")
    star.load_star(warehouse, *(df.filter("doc_seq % 2 = 0") for df in documents))
    initial_members = set(collect_rows(pair_dimension.read()))
    for _ in range(2):
        star.load_star(warehouse, *(df.filter("doc_seq % 2 <> 0") for df in documents))
    assert (
        (star.UNKNOWN, None, None)
        in initial_members
        < set(collect_rows(pair_dimension.read()))
    )
    columns = get_reference_rows(odd_dir, "star_schema_load")[0]
    assert_matches_sql_definition(
        star.read_star(warehouse).select(*columns), odd_dir, "star_schema_load"
    )

    pair_dimension.append(pair_dimension.read())
    with pytest.raises(
        star.ReferentialIntegrityError, match="pair dimension has 2 members"
    ):
        star.check_referential_integrity(
            warehouse, star.get_fact_table(warehouse).read()
        )


def test_crawl_rebuilds_only_facts_whose_player_version_changed(
    spark, narrow_warehouse, stop_before_publishing
):
    def make_player_docs(month: int, name: str):
        document = {
            "doc_seq": month,
            "fetched_at": datetime(2024, month, 1),
            "id": 5,
            "name": name,
        }
        return make_df(spark, "player_docs", [document])

    match_dates = {1: "2024-02-10", 11: "2024-08-10"}
    common_fields = {"fetched_at": LATER_RUN_TIME, "players": {"team_1": [{"id": 5}]}}
    matches = make_df(
        spark,
        "match_docs",
        [
            {"doc_seq": n, "id": n, "played_at": match_dates[n], **common_fields}
            for n in match_dates
        ],
    )
    fact_table = star.get_fact_table(narrow_warehouse)
    empty_matches = make_df(spark, "match_docs", [])
    star.load_star(narrow_warehouse, matches, make_player_docs(1, "Al"))
    star.load_star(narrow_warehouse, empty_matches, make_player_docs(4, "Al"))
    assert fact_table.version().number == 1

    february_partition, _ = fact_table.folders()
    with stop_before_publishing("fact_appearance"):
        star.load_star(narrow_warehouse, empty_matches, make_player_docs(7, "Alex"))
    star.load_star(narrow_warehouse, empty_matches, make_player_docs(7, "Alex"))
    assert_rows_equal(
        star.read_star(narrow_warehouse).select("match_id", "name"),
        [(1, "Al"), (11, "Alex")],
    )
    assert (
        february_partition in fact_table.folders() and fact_table.version().number == 2
    )
