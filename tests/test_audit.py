"""Tests for auditing an inherited silver table, using synthetic rows with deliberate errors."""

from matchflow.quality.audit import summarise_diffs_by_match
from tests.compare import assert_rows_equal
from tests.scans import count_shuffled_rows


def test_diff_summary_shuffles_only_match_points_and_one_row_per_match(spark):
    row_counts_df = spark.range(0, 1000, 1, 2).selectExpr(
        *(
            "id DIV 500 AS match_id",
            "1 AS set_number",
            "1 AS game_number",
            "id % 500 AS point_number",
        ),
        *(
            "id % 500 = 0 AS is_match_point",
            "2L AS inherited_copies",
            "if(id = 0, 0L, 1L) AS expected_copies",
        ),
    )
    assert_rows_equal(
        summarise_diffs_by_match(row_counts_df),
        [(0, 499, 0, 499, 2, 2), (1, 500, 0, 500, 0, 0)],
    )
    assert count_shuffled_rows(summarise_diffs_by_match(row_counts_df)) <= 8
