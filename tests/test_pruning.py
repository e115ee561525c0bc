"""Tests for partition pruning and data skipping: date windows, backfills and change tracking. All data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from matchflow.analytics.points import filter_points_by_date_window
from matchflow.analytics.queries import filter_date_window
from matchflow.operators.joins import KeyFilter
from matchflow.settings import DateWindow
from tests.builders import make_df, match_row, make_point_row
from tests.compare import assert_rows_equal
from tests.scans import only_readable, collect_scan_metrics

FIRST_DAY = date(2024, 1, 1)
ONE_DAY_WINDOW = DateWindow(date(2024, 3, 1), date(2024, 3, 1))


@pytest.fixture
def season(spark):
    """Build one five-point match per day. Match 3 is rescheduled to match 60's date, and match 61 away from it."""
    match_rows = [
        match_row(match_id, played_at=str(FIRST_DAY + timedelta(match_id)))
        for match_id in range(100)
    ]
    match_rows.append(
        match_row(3, played_at="2024-03-01", created_at=datetime(2024, 9, 1))
    )
    match_rows.append(
        match_row(61, played_at="2024-03-01", created_at=datetime(2023, 9, 1))
    )
    point_rows = [
        make_point_row(match_id, 1, 1, point_number, "0-0", "0:0")
        for match_id in range(100)
        for point_number in range(5)
    ]
    return make_df(spark, "bronze_matches", match_rows), make_df(
        spark, "bronze_points", point_rows
    ).coalesce(1)


def assert_points_in_window(actual_df) -> None:
    assert_rows_equal(
        actual_df.select("match_id", "played_on"),
        [(3, ONE_DAY_WINDOW.first), (60, ONE_DAY_WINDOW.first)] * 5,
    )


@pytest.mark.parametrize("setting", [None, "no_broadcast"])
def test_date_window_prunes_unrelated_partitions(
    request, spark, narrow_warehouse, season, setting
):
    if setting:
        request.getfixturevalue(setting)
    narrow_warehouse.bronze_matches.replace(season[0])
    narrow_warehouse.bronze_points.replace(season[1])
    with only_readable(narrow_warehouse, *map(str, range(9))):
        assert_points_in_window(
            filter_points_by_date_window(
                season[0], narrow_warehouse.bronze_points, ONE_DAY_WINDOW
            )
        )
    actual_df = filter_date_window(spark, narrow_warehouse.root, ONE_DAY_WINDOW)
    assert_points_in_window(actual_df)
    assert "dynamicpruning" in actual_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_scan_metrics(actual_df, "fact_point").files == 2
        and len(narrow_warehouse.bronze_points.folders()) == 10
    )


def test_date_window_skips_rows_in_unpartitioned_parquet(spark, season, tmp_path):
    season[1].write.option("maxRecordsPerFile", 50).parquet(f"{tmp_path}/points")
    points_df = spark.read.parquet(f"{tmp_path}/points")
    actual_df = filter_points_by_date_window(season[0], points_df, ONE_DAY_WINDOW)
    assert_points_in_window(actual_df)
    assert collect_scan_metrics(actual_df, "points").rows == 100
    assert collect_scan_metrics(
        filter_points_by_date_window(
            season[0], points_df, DateWindow(date.min, date.min)
        ),
        "points",
    ) == (0, 0)


def test_key_filter_ranges_cover_many_sparse_keys(spark):
    keys = [-(2**63), 2**63 - 1, *(n * n for n in range(60))]
    df = make_df(spark, "id BIGINT", [(key,) for key in {*keys, *range(3600)}])
    matched_ids = {
        row.id
        for row in df.filter(
            KeyFilter(make_df(spark, "id BIGINT", zip(keys))).spans("id")
        ).collect()
    }
    assert matched_ids == {*keys, *range(30 * 30)}


def test_changed_ids_exclude_uncommitted_writes(
    spark, warehouse, stop_before_publishing
):
    table = warehouse.bronze_matches

    def make_matches_df(*match_ids):
        return make_df(spark, "bronze_matches", map(match_row, match_ids))

    assert table.changed_ids(None, table.version()).isEmpty()
    table.append(make_matches_df(1, 2))
    last_processed_write = table.last_write(table.version())
    with stop_before_publishing("fact_match"):
        table.append(make_matches_df(3))
    table.append(make_matches_df(4, 4))
    table.replace_keys(make_matches_df(2).select("id"), make_matches_df())
    assert_rows_equal(
        table.changed_ids(last_processed_write, table.version()), [(2,), (4,), (4,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{table.path}/changes").select("id"),
        [(2,), (3,), (4,), (4,)],
    )

    last_processed_write = table.last_write(table.version())
    table.replace_where("id = 1", make_matches_df())
    assert (
        table.changed_ids(last_processed_write, table.version()) is None
        and table.changed_ids(None, table.version()) is None
    )
