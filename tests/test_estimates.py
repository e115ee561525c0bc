"""Tests that sketch-based estimates stay within their stated error bounds."""

import math
from collections import defaultdict

from matchflow.analytics import players, queries
from matchflow.analytics.matches import DURATION_QUANTILES, estimate_duration_quantiles
from matchflow.schemas import NAME_COLUMNS
from tests.compare import get_reference_rows, collect_rows


def assert_quantiles(estimates, minutes):
    minutes, n = sorted(minutes), len(minutes)
    for estimate, quantile in zip(estimates, DURATION_QUANTILES.values(), strict=True):
        min_rank = max(math.floor((quantile - 0.005) * n), 1)
        max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
        assert minutes[min_rank - 1] <= estimate <= minutes[max_rank - 1]


def test_active_players(spark, data_dir):
    monthly_players = defaultdict(set)
    for match in get_reference_rows(data_dir, "stored_matches"):
        names = {match[column] for column in NAME_COLUMNS} - {None}
        if names and match["played_on"] and match["category"] is not None:
            monthly_players[match["category"], match["played_at"][:7]] |= names
    actual = sorted(collect_rows(queries.approx_active_players(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(monthly_players)

    cumulative_players = defaultdict(set)
    for category, month, *estimates in actual:
        cumulative_players[category] |= monthly_players[category, month]
        for estimate, exact in zip(
            estimates,
            (len(monthly_players[category, month]), len(cumulative_players[category])),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_players_within_error_bound_at_high_cardinality(spark):
    name_exprs = (f"concat('{column}', id) AS {column}" for column in NAME_COLUMNS)
    played_at_expr = "concat('2024-0', id % 2 + 1, '-01') AS played_at"
    matches = spark.range(100_000).selectExpr(
        "'men' AS category", played_at_expr, *name_exprs
    )
    january, february = sorted(collect_rows(players.estimate_active_players(matches)))
    assert math.isclose(january[2], 200_000, rel_tol=0.03) and math.isclose(
        february[3], 400_000, rel_tol=0.03
    )


def test_duration_quantiles(spark, data_dir):
    minutes_by_group = defaultdict(list)
    for match in get_reference_rows(data_dir, "current_matches"):
        if match["duration_minutes"] is not None:
            minutes_by_group[match["category"], match["round_name"]].append(
                match["duration_minutes"]
            )
    actual = collect_rows(queries.approx_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(minutes) for group, minutes in minutes_by_group.items()
    }
    for row in actual:
        assert_quantiles(row[3:], minutes_by_group[row[:2]])


def test_duration_quantiles_within_error_bound_at_high_cardinality(spark):
    matches = spark.range(200_000).selectExpr(
        "id",
        "0 AS created_at",
        "'men' AS category",
        "'League' AS round_name",
        "concat('0:', id) AS duration",
    )
    (row,) = collect_rows(estimate_duration_quantiles(matches))
    assert_quantiles(row[3:], range(200_000))
