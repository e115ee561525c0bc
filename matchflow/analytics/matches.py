"""Reports on matches, categories and tournaments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named, sum_columns
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import player_ids, winning_team
from matchflow.functions.times import duration_minutes, match_day, format_month
from matchflow.layers.bronze import get_latest_documents, current_matches
from matchflow.layers.entries import score_entries
from matchflow.layers.results import get_match_outcomes
from matchflow.layers.scoring import POINT_FLAGS
from matchflow.schemas import GAME_KEY

DURATION_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def match_facts(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Build one wide row per match with its details and its entry, set, game and key point counts."""
    flag_aggs = {
        f"{flag.removesuffix('_point')}_points": f"count_if(is_{flag})"
        for flag in POINT_FLAGS
    }
    count_aggs = {
        "entries": "sum(entries)",
        "set_count": "count(DISTINCT set_number)",
        "game_count": "count(*)",
    }
    match_counts = (
        score_entries(points)
        .groupBy(*GAME_KEY)
        .agg(*named(entries="count(*)", **flag_aggs))
        .groupBy(*named(id="match_id"))
        .agg(*named(**count_aggs), *sum_columns(*flag_aggs))
    )
    detail_columns = ("played_at", "category", "round_name", "winner")
    return (
        current_matches(matches, *detail_columns, "duration")
        .select("id", *detail_columns, *named(duration_minutes=duration_minutes()))
        .join(match_counts, "id", "left")
        .fillna(0, match_counts.columns)
    )


def comeback_wins(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Return the matches whose reported winner lost the first set or faced a match point."""
    match_point_aggs = {
        f"held_{team}": f"count_if(is_match_point AND leader = {team})"
        for team in TEAMS
    }
    match_stats = (
        score_entries(points)
        .groupBy(*named(id="match_id"))
        .agg(
            *named(
                first_set_winner="max(if(set_number = 1, set_goes_to, 0))",
                **match_point_aggs,
            )
        )
    )
    return (
        current_matches(matches, "played_at", "winner")
        .select("*", *named(losing_team=f"3 - {winning_team()}"))
        .filter("losing_team IS NOT NULL")
        .join(match_stats, "id")
        .select(
            *("id", "played_at", "winner"),
            *named(
                lost_first_set="first_set_winner = losing_team",
                match_points_faced="if(losing_team = 1, held_1, held_2)",
            ),
        )
        .filter("lost_first_set OR match_points_faced > 0")
    )


def pace_of_play(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Compute minutes per game by category and month, for matches with both a duration and point data."""
    game_counts = (
        points.select(*GAME_KEY)
        .distinct()
        .groupBy(*named(id="match_id"))
        .agg(*named(games="count(*)"))
    )
    return (
        get_match_outcomes(matches, "category", "duration")
        .select(
            "id",
            "category",
            *named(month=format_month("played_on"), minutes=duration_minutes()),
        )
        .filter("category IS NOT NULL AND month IS NOT NULL AND minutes > 0")
        .join(game_counts, "id")
        .groupBy("category", "month")
        .agg(*named(matches="count(*)", games="sum(games)", minutes="sum(minutes)"))
        .select("*", *named(minutes_per_game="minutes / games"))
    )


def get_matches_with_duration(matches: DataFrame, *columns: str) -> DataFrame:
    """Return `id`, the given columns and `duration_minutes` for current matches with a parseable duration."""
    return (
        current_matches(matches, *columns, "duration")
        .select("id", *columns, *named(duration_minutes=duration_minutes()))
        .filter("duration_minutes IS NOT NULL")
    )


def estimate_duration_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate `DURATION_QUANTILES` per category and round, using mergeable sketches of bounded size."""
    probabilities = ", ".join(
        f"{probability}D" for probability in DURATION_QUANTILES.values()
    )
    quantiles_expr = f"percentile_approx(duration_minutes, array({probabilities}), {_QUANTILE_ACCURACY})"
    return (
        get_matches_with_duration(matches, "category", "round_name")
        .groupBy("category", "round_name")
        .agg(*named(matches="count(*)", quantiles=quantiles_expr))
        .select(
            "*",
            *named(
                **{
                    name: f"quantiles[{index}]"
                    for index, name in enumerate(DURATION_QUANTILES)
                }
            ),
        )
        .drop("quantiles")
    )


def category_calendar(matches: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of match counts, from each category's first match day to its last.

    Includes a rolling 7-day total and the days since the previous match day. Matches are pre-aggregated by
    day, so each window partition has at most one row per calendar day.
    """
    category_window = "PARTITION BY category ORDER BY match_day"
    rolling_week_window = (
        "PARTITION BY category ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    match_days = (
        get_match_outcomes(matches, "category")
        .filter("category IS NOT NULL AND played_on IS NOT NULL")
        .groupBy("category", *named(match_day="played_on"))
        .agg(*named(matches="count(*)"))
        .select(
            "*",
            *named(
                previous=f"lag(match_day) OVER ({category_window})",
                span=f"coalesce(datediff(lead(match_day) OVER ({category_window}), match_day), 1)",
            ),
        )
    )
    calendar_days = match_days.select(
        "*", *named(idle="explode(sequence(0, span - 1))")
    ).select(
        "category",
        *named(
            day="date_add(match_day, idle)",
            match_count="if(idle = 0, matches, 0)",
            days_since_previous="if(idle = 0, datediff(match_day, previous), idle)",
        ),
    )
    return calendar_days.select(
        *("category", "day", "match_count"),
        *named(matches_last_7_days=f"sum(match_count) OVER ({rolling_week_window})"),
        "days_since_previous",
    )


def tournament_summary(match_docs: DataFrame) -> DataFrame:
    """Summarise each tournament: match and player counts, first and last day, and the winners of the final."""
    team_1_ids, team_2_ids = (player_ids(f"players.team_{team}") for team in TEAMS)
    latest_docs = get_latest_documents(
        match_docs,
        "connections.tournament",
        "status",
        f"{match_day()} AS played_on",
        f"concat({team_1_ids}, {team_2_ids}) AS player_ids",
        f"if(round = 1, CASE {winning_team()} WHEN 1 THEN {team_1_ids} WHEN 2 THEN {team_2_ids} END, NULL) AS champions",
    ).filter("tournament IS NOT NULL")
    player_counts = (
        latest_docs.selectExpr("tournament", "explode_outer(player_ids) AS player_id")
        .groupBy("tournament")
        .agg(*named(players="count(DISTINCT player_id)"))
    )
    latest_champions = "max_by(champions, if(champions IS NULL, NULL, id))"
    return (
        latest_docs.groupBy("tournament")
        .agg(
            *named(
                matches="count(*)",
                finished="count_if(status = 'finished')",
                first_day="min(played_on)",
                last_day="max(played_on)",
                champion_ids=f"array_sort(array_distinct(coalesce({latest_champions}, array())))",
            )
        )
        .join(player_counts, "tournament")
        .select(
            "tournament",
            "matches",
            "finished",
            "players",
            "first_day",
            "last_day",
            "champion_ids",
        )
    )
