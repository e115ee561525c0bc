"""Tests that iterative jobs do not broadcast their state via the driver on each iteration. Players are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from matchflow.models import identities, ratings
from matchflow.operators.joins import BROADCAST_LIMIT_SETTING
from matchflow.session import session_setting
from tests.builders import make_df, match_row
from tests.compare import assert_rows_equal


@pytest.fixture
def matches(spark):
    rng = random.Random(7)
    rows = [
        match_row(n, rng.sample("ABCDEF", 4), played_at=f"2024-0{n % 4 + 1}-01")
        for n in range(24)
    ]
    return make_df(spark, "bronze_matches", rows)


@pytest.fixture
def broadcasts_of(spark, monkeypatch):
    """Count a job's broadcasts under a limit that fits any single lookup, and assert its output is unchanged."""

    def count_broadcasts(job) -> int:
        expected_df = job()
        original_broadcast = broadcast
        broadcast_dfs = []
        monkeypatch.setattr(
            F,
            "broadcast",
            lambda df: broadcast_dfs.append(df) or original_broadcast(df),
        )
        with session_setting(spark, BROADCAST_LIMIT_SETTING, "5000"):
            assert_rows_equal(job(), expected_df)
        return len(broadcast_dfs)

    return count_broadcasts


def test_pair_strengths_broadcast_only_the_pair_index(matches, broadcasts_of):
    assert broadcasts_of(lambda: ratings.fit_pair_strengths(matches)) == 2


def test_pagerank_broadcasts_only_when_building_edges(matches, broadcasts_of):
    assert broadcasts_of(lambda: ratings.compute_player_pagerank(matches)) == 3


def test_namesake_disambiguation_does_not_broadcast(spark, broadcasts_of):
    schema = "source STRING, id INT, team INT, side STRING, spelling STRING, player_id INT, kind STRING, value STRING"
    chained_rows = [
        ("stored", n, 1, "drive", "ana", None, "met", f"rival {n + offset}")
        for n in range(2)
        for offset in (0, 1)
    ]
    evidence_df = make_df(
        spark,
        schema,
        [("documented", 9, 1, None, "ana", 7, "met", "rival 0"), *chained_rows],
    )
    assert_rows_equal(
        identities._disambiguate_namesakes(evidence_df),
        [(0, 1, "drive", 7), (1, 1, "drive", 7)],
    )
    assert broadcasts_of(lambda: identities._disambiguate_namesakes(evidence_df)) == 0


def test_elo_ratings_are_not_broadcast_for_each_month(matches, broadcasts_of):
    assert broadcasts_of(lambda: ratings.compute_elo_ratings(matches)) == 1
