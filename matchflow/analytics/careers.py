"""Reports on each player's chronological match history: form, streaks and partnerships.

A touring pair's match history grows with the dataset, so these reports use a `Timeline` rather than a window
partitioned by player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.layers.results import appearances, get_dated_results
from matchflow.operators.joins import lookup_join
from matchflow.operators.sequences import Timeline

RECENT_FORM_MATCHES = 10
WORKLOAD_WINDOW_DAYS = 28


def build_player_timeline(matches: DataFrame, *columns: str) -> Timeline:
    """Build a timeline of decided matches, keyed by `player` and ordered by date and match id.

    Rows contain `match_id`, `played_on`, `won` and the given columns.
    """
    results = appearances(get_dated_results(matches)).selectExpr(
        "player", "id AS match_id", "played_on", "team = winning_team AS won", *columns
    )
    return Timeline.of(results, ["player"], ["played_on", "match_id"])


def player_form(matches: DataFrame) -> DataFrame:
    """Compute each player's pre-match form (win rate over the last ten matches), rest days and recent workload."""
    timeline = build_player_timeline(matches)
    workload_window = f"PARTITION BY player ORDER BY played_on RANGE BETWEEN {WORKLOAD_WINDOW_DAYS} PRECEDING AND 1 PRECEDING"
    workload = (
        timeline.rows()
        .groupBy("player", "played_on")
        .agg(*named(matches="count(*)"))
        .select(
            "player",
            "played_on",
            *named(
                matches_last_28_days=f"coalesce(sum(matches) OVER ({workload_window}), 0)"
            ),
        )
    )
    recent_form = timeline.look_back(
        RECENT_FORM_MATCHES, form="avg(int(won))", last_played="max(played_on)"
    ).rows()
    return lookup_join(recent_form, workload, ["player", "played_on"]).select(
        *("player", "match_id", "played_on", "won", "form"),
        *named(rest_days="datediff(played_on, last_played)"),
        "matches_last_28_days",
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Return each player's longest and current winning streaks. Ties for the longest go to the earliest."""
    streaks = (
        build_player_timeline(matches)
        .running(losses=("sum", "int(NOT won)"))
        .rows()
        .groupBy("player", "losses")
        .agg(
            *named(
                wins="count_if(won)",
                first_day="min(if(won, played_on, NULL))",
                last_day="max(if(won, played_on, NULL))",
            )
        )
    )
    return streaks.groupBy("player").agg(
        *named(
            longest_streak="max(wins)",
            streak_start="max_by(first_day, struct(wins, -losses))",
            streak_end="max_by(last_day, struct(wins, -losses))",
            current_streak="max_by(wins, losses)",
        )
    )


def partnership_spells(matches: DataFrame) -> DataFrame:
    """Group each player's consecutive matches with the same partner into spells.

    Returning to an earlier partner starts a new spell.
    """
    return (
        build_player_timeline(matches, "partner")
        .look_back(1, partner_before="last(partner)")
        .running(spell=("sum", "int(NOT partner <=> partner_before)"))
        .rows()
        .groupBy("player", *named(spell="int(spell)"), "partner")
        .agg(
            *named(
                first_day="min(played_on)",
                last_day="max(played_on)",
                matches="count(*)",
                wins="count_if(won)",
            )
        )
    )
