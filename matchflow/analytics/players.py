"""Player and pair statistics. All are aggregations, so skew from a player who is in every match adds no cost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.analytics.points import set_results
from matchflow.functions.columns import listed, named, sum_columns
from matchflow.functions.scores import TEAMS, is_tiebreak, opponent
from matchflow.functions.times import duration_minutes, match_day, format_month
from matchflow.layers.entries import rallies
from matchflow.layers.results import (
    appearances,
    get_dated_results,
    get_decided_matches,
    get_full_lineup_matches,
    select_winners_and_losers,
)
from matchflow.schemas import NAME_COLUMNS

KEY_POINT_KINDS = ("game", "set", "match")
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def player_records(matches: DataFrame) -> DataFrame:
    """Compute each player's career totals: matches, wins, titles, partners, backhand-side matches and minutes."""
    partner_stats = (
        appearances(
            get_decided_matches(matches, "round_name", "duration").select(
                "*", *named(minutes=duration_minutes())
            )
        )
        .groupBy("player", "partner")
        .agg(
            *named(
                matches="count(*)",
                wins="count_if(team = winning_team)",
                titles="count_if(team = winning_team AND round_name = 'Finals')",
                backhand_matches="count_if(side = 'backhand')",
                minutes="sum(minutes)",
            )
        )
    )
    return partner_stats.groupBy("player").agg(
        *sum_columns("matches", "wins"),
        *named(
            win_rate="sum(wins) / sum(matches)",
            titles="sum(titles)",
            partners="count(*)",
        ),
        *sum_columns("backhand_matches", "minutes"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record of any two pairs that have met; `a` is the pair that sorts first by name."""
    return (
        select_winners_and_losers(get_decided_matches(matches), "played_on")
        .groupBy(*named(a="least(winners, losers)", b="greatest(winners, losers)"))
        .agg(
            *named(
                meetings="count(*)",
                a_wins="count_if(winners < losers)",
                last_met="max(played_on)",
            )
        )
        .select(
            *named(
                a_first="a.first",
                a_second="a.second",
                b_first="b.first",
                b_second="b.second",
            ),
            *("meetings", "a_wins", *named(b_wins="meetings - a_wins"), "last_met"),
        )
    )


def monthly_leaderboard(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players in each category and month, ranked by most wins and then fewest losses.

    Each Spark task keeps only its `top_n` rows per category and month before the shuffle for the ranking.
    """
    rank_expr = "row_number() OVER (PARTITION BY category, month ORDER BY wins DESC, losses, player)"
    results = get_dated_results(matches, "category").filter("category IS NOT NULL")
    return (
        appearances(results.select("*", *named(month=format_month("played_on"))))
        .groupBy("category", "month", "player")
        .agg(
            *named(
                wins="count_if(team = winning_team)",
                losses="count_if(team <> winning_team)",
            )
        )
        .select(
            "category", "month", *named(place=rank_expr), "player", "wins", "losses"
        )
        .filter(f"place <= {top_n}")
    )


def player_set_record(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Count the sets, tie-breaks and deciding sets each player played and won, based on the point data."""
    set_conditions = {
        "sets": "true",
        "tiebreaks": is_tiebreak("games_1", "games_2"),
        "deciders": "sets_before_1 = 1 AND sets_before_2 = 1",
    }
    count_aggs = {}
    for kind, condition in set_conditions.items():
        count_aggs[f"{kind}_played"] = f"count_if({condition})"
        count_aggs[f"{kind}_won"] = f"count_if({condition} AND winner = team)"
    decided_sets = (
        set_results(points).filter("winner > 0").withColumnRenamed("match_id", "id")
    )
    return (
        appearances(get_full_lineup_matches(matches).join(decided_sets, "id"))
        .groupBy("player")
        .agg(*named(**count_aggs))
    )


def key_point_conversion(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Count the key points held, converted, faced and saved, per player and kind of key point."""
    kind_exprs = ", ".join(
        f"if(is_{kind}_point, '{kind}', NULL)" for kind in KEY_POINT_KINDS
    )
    team_aggs = {}
    for team in TEAMS:
        team_aggs[f"held_{team}"] = f"count_if(leader = {team})"
        team_aggs[f"converted_{team}"] = (
            f"count_if(leader = {team} AND winner = {team})"
        )
        team_aggs[f"faced_{team}"] = f"count_if(leader = {opponent(team)})"
        team_aggs[f"saved_{team}"] = (
            f"count_if(leader = {opponent(team)} AND winner = {team})"
        )
    match_counts = (
        rallies(points)
        .filter("is_game_point AND winner IS NOT NULL")
        .select(
            "match_id", "leader", "winner", *named(kind=f"explode(array({kind_exprs}))")
        )
        .filter("kind IS NOT NULL")
        .groupBy(*named(id="match_id"), "kind")
        .agg(*named(**team_aggs))
    )
    player_aggs = {
        metric: f"sum(if(team = 1, {metric}_1, {metric}_2))"
        for metric in ("held", "converted", "faced", "saved")
    }
    return (
        appearances(get_full_lineup_matches(matches).join(match_counts, "id"))
        .groupBy("player", "kind")
        .agg(*named(**player_aggs))
        .select("*", *named(conversion_rate="try_divide(converted, held)"))
    )


def estimate_active_players(matches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct players per category.

    Each month is aggregated into one HyperLogLog sketch, and the cumulative count merges those sketches.
    """
    cumulative_window = "PARTITION BY category ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return (
        matches.select("*", *named(month=format_month(match_day())))
        .select(
            "category",
            "month",
            *named(player=f"explode(array({listed(NAME_COLUMNS)}))"),
        )
        .dropna()
        .groupBy("category", "month")
        # Hash the names first because the sketch ignores empty strings.
        .agg(*named(sketch=f"hll_sketch_agg(xxhash64(player), {_HLL_LG_CONFIG_K})"))
        .select(
            "category",
            "month",
            *named(
                active_players="hll_sketch_estimate(sketch)",
                players_to_date=f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({cumulative_window}))",
            ),
        )
    )
