"""Elo, Bradley-Terry and PageRank ratings, and the connected components within which they are comparable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from matchflow.functions.columns import named, sum_columns
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import player_ids
from matchflow.functions.times import format_month
from matchflow.layers.bronze import get_latest_documents
from matchflow.layers.results import (
    get_dated_results,
    get_decided_matches,
    select_winners_and_losers,
)
from matchflow.operators.checkpoints import checkpoint, checkpoint_iteration
from matchflow.operators.graphs import (
    connected_components,
    add_group_stats,
    index_nodes,
)
from matchflow.operators.joins import (
    LookupJoin,
    lookup_join,
    disable_broadcast,
    estimate_size_in_bytes,
)
from matchflow.operators.solvers import maximise, propagate
from matchflow.sources.files import staging_area

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K_FACTOR = 64
DAMPING_FACTOR = 0.85

_UNPIVOT_PLAYERS_SQL = "stack(4, winners.first, 1, winners.second, 1, losers.first, -1, losers.second, -1) AS (player, sign)"
_STRENGTH_ROW_BYTES = 24


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each player's Elo rating before and after every month they played.

    All matches in a month use the ratings from the start of that month, so each month is one parallel step. A
    player's update is based on their mean residual (actual minus expected result). Each step reads only its
    own month's matches.
    """
    results = select_winners_and_losers(
        get_dated_results(matches), "id", f"{format_month('played_on')} AS month"
    )
    ratings = results.limit(0).select(
        *named(player="winners.first", matches="0L", rating_before="0D", rating="0D")
    )
    history = [ratings.select("*", *named(month="''"))]
    ratings_bytes = 0
    with staging_area(matches.sparkSession) as stage:
        by_month = stage(
            results.selectExpr("id", _UNPIVOT_PLAYERS_SQL, "month"), "month"
        )
        for month in sorted(
            row.month for row in by_month.select("month").distinct().collect()
        ):
            ratings = _update_monthly_ratings(
                by_month.filter(f"month = '{month}'"),
                ratings.select("player", "rating"),
                ratings_bytes,
            )
            ratings, metrics = checkpoint_iteration(
                ratings, size=estimate_size_in_bytes(ratings)
            )
            ratings_bytes = metrics["size"]
            history.append(
                ratings.filter("matches > 0").select("*", *named(month=f"'{month}'"))
            )
    history_df = reduce(DataFrame.union, history)
    return history_df.selectExpr(
        "player", "month", "matches", "rating_before", "rating AS rating_after"
    )


def _update_monthly_ratings(
    slots: DataFrame, ratings: DataFrame, ratings_bytes: int
) -> DataFrame:
    """Apply a month's Elo updates with one join. `slots` has four rows per match; `sign` is 1 if won and -1 if lost."""
    rated_slots = LookupJoin.for_loop(slots.select("player"), ratings_bytes)(
        slots, ratings, ["player"], "left"
    )
    rating_diff = f"sum(sign * coalesce(rating, {ELO_INITIAL_RATING}D)) OVER (PARTITION BY id) / 2"
    residuals = rated_slots.select(
        "player", *named(surprise=f"sign / (1 + pow(10, {rating_diff} / {ELO_SCALE}))")
    )
    rating_before = f"coalesce(max(rating), {ELO_INITIAL_RATING}D)"
    return (
        residuals.unionByName(ratings, allowMissingColumns=True)
        .groupBy("player")
        .agg(
            *named(
                matches="count(surprise)",
                rating_before=rating_before,
                rating=f"{rating_before} + {ELO_K_FACTOR} * coalesce(avg(surprise), 0)",
            )
        )
    )


def fit_pair_strengths(matches: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Fit each pair's Bradley-Terry strength, with a standard normal prior on its logarithm.

    The prior adds one to every pair's curvature, so no log-strength is further from the optimum than
    the largest absolute gradient component. `tolerance` therefore bounds each strength's relative error.
    """
    matchups = (
        select_winners_and_losers(get_decided_matches(matches))
        .selectExpr(
            "stack(2, winners, losers, 1L, losers, winners, 0L) AS (node, other, wins)"
        )
        .groupBy("node", "other")
        .agg(*named(matches="count(*)", wins="sum(wins)"))
    )
    pairs, matchups = index_nodes(matchups, matches="sum(matches)", wins="sum(wins)")
    matchups = checkpoint(matchups)
    join = LookupJoin.for_loop(
        matchups.select("node"), pairs.count() * _STRENGTH_ROW_BYTES
    )
    with join.pinned(matchups, "other", "node") as join_matchups:

        def evaluate_objective(state: DataFrame) -> DataFrame:
            strengths = state.select("node", "x")
            rated_matchups = join(
                join_matchups(strengths.toDF("other", "other_x")), strengths, ["node"]
            )
            return _compute_log_posterior(rated_matchups).join(
                disable_broadcast(state), "node"
            )

        solution = maximise(pairs, evaluate_objective, tolerance=tolerance)
    return pairs.join(disable_broadcast(solution), "node").selectExpr(
        "name.first AS first_player",
        "name.second AS second_player",
        "matches",
        "wins",
        "exp(x) AS strength",
    )


def _compute_log_posterior(matchups: DataFrame) -> DataFrame:
    """Compute each pair's log-posterior term, gradient and curvature from both log-strengths of each matchup."""
    log_probability = "least(x - other_x, 0) - log1p(exp(-abs(x - other_x)))"
    return (
        matchups.selectExpr("*", "1 / (1 + exp(other_x - x)) AS chance")
        .groupBy("node")
        .agg(
            *named(
                gain=f"sum(wins * ({log_probability})) - max(x * x) / 2",
                slope="sum(wins - matches * chance) - max(x)",
                bend="sum(matches * chance * (1 - chance)) + 1",
            )
        )
    )


def compute_player_pagerank(matches: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Compute PageRank on the loser-to-winner graph, within a relative `tolerance` for every player.

    Scores are proportional to the solution of visits = 1 + DAMPING_FACTOR * inflow, which needs no special
    handling of dangling nodes (unbeaten players). If an iteration changes all visits by between a and b, each is
    within that range of its limit in relative terms, so the normalised scores are within b - a of theirs.
    """
    defeats = (
        select_winners_and_losers(get_decided_matches(matches))
        .selectExpr("explode(array(winners.first, winners.second)) AS winner", "losers")
        .selectExpr("winner", "explode(array(losers.first, losers.second)) AS loser")
        .selectExpr(
            "stack(2, winner, loser, 1L, 0L, loser, loser, 0L, 1L) AS (node, other, won, lost)"
        )
        .groupBy("node", "other")
        .agg(*sum_columns("won", "lost"))
    )
    players, defeats = index_nodes(
        defeats, players_beaten="count_if(won > 0)", lost="sum(lost)"
    )
    out_degrees = players.selectExpr("node AS other", "lost AS outgoing")
    edges = lookup_join(defeats.filter("won > 0"), out_degrees, ["other"])
    delta = "visits - visits_before"
    ranks = propagate(
        edges.select(
            "node", "other", *named(weight=f"{DAMPING_FACTOR}D * won / outgoing")
        ),
        players.select("node", *named(visits=f"1 / (1 - {DAMPING_FACTOR}D)")),
        offset=1.0,
        error=f"if(max({delta}) > 0.5, 1, (max({delta}) - min({delta})) / (1 - max({delta})))",
        tolerance=tolerance,
    )
    total = ranks.selectExpr("coalesce(sum(visits), 1)").first()[0]
    ranked_players = players.join(disable_broadcast(ranks), "node")
    return ranked_players.selectExpr(
        "name AS player", f"visits / {total}D AS prestige", "players_beaten"
    )


def find_player_components(match_docs: DataFrame) -> DataFrame:
    """Return each player id with the minimum id and size of its connected component in the shared-match graph."""
    id_arrays = ", ".join(player_ids(f"players.team_{team}") for team in TEAMS)
    # Linking every player in a match to one of them yields the same components as linking all pairs.
    edges = get_latest_documents(match_docs, f"concat({id_arrays}) AS ids").selectExpr(
        "array_min(ids)", "explode(ids)"
    )
    components = add_group_stats(connected_components(edges), "node", ["label"])
    return components.selectExpr(
        "node AS player_id", "least AS circuit_id", "size AS circuit_size"
    )
