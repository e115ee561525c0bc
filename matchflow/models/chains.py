"""Team 1's win probability from each score, modelling a match as an absorbing Markov chain over score states.

States are partitioned into blocks, normally one per set score. Each block is solved within a task for its exit
probabilities. This leaves a much smaller chain over the exit states alone, which is squared by repeated self-joins,
doubling the number of steps each time, until the two match results have absorbed all the probability mass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchflow.analytics.points import get_score_states_with_winner
from matchflow.functions.columns import listed, named
from matchflow.layers.entries import PLAY_ORDER_WINDOW, SCORE_STATE_COLUMNS
from matchflow.operators.checkpoints import checkpoint, checkpoint_iteration
from matchflow.operators.joins import lookup_join, disable_broadcast

# The rules allow about a thousand scores within a set. A block's linear system needs SCORES_PER_BLOCK ** 2 doubles.
SCORES_PER_BLOCK = 2000
_RESIDUAL_WEIGHT_TOLERANCE = 1e-13


def compute_score_win_probabilities(
    matches: DataFrame, points: DataFrame, scores_per_block: int = SCORES_PER_BLOCK
) -> DataFrame:
    """Return each score with its observed outgoing transition count (`moves`) and team 1's win probability (`win_chance`)."""
    # A node is either a score encoded as a string or an absorbing match result, `1` or `2`.
    next_node_expr = (
        f"coalesce(lead(node) OVER ({PLAY_ORDER_WINDOW}), string(winning_team))"
    )
    transitions = checkpoint(
        get_score_states_with_winner(matches, points)
        .select("*", *named(node=f"concat_ws(' ', {listed(SCORE_STATE_COLUMNS)})"))
        .select(*SCORE_STATE_COLUMNS, "node", *named(other=next_node_expr))
        .groupBy(*SCORE_STATE_COLUMNS, "node", "other")
        .agg(*named(moves="count(*)"))
    )
    state_index_expr = f"row_number() OVER (PARTITION BY sets_1, sets_2 ORDER BY {listed(SCORE_STATE_COLUMNS[2:])}) - 1"
    states = transitions.groupBy(*SCORE_STATE_COLUMNS, "node").agg(
        *named(moves="sum(moves)")
    )
    states = checkpoint(
        states.select("*", *named(block=f"({state_index_expr}) DIV {scores_per_block}"))
    )

    exit_weights = checkpoint(
        _compute_block_exit_weights(
            lookup_join(transitions, states.select("node", "block"), ["node"])
        )
    )
    win_probabilities = (
        lookup_join(
            exit_weights, _solve_exit_probabilities(exit_weights), ["other"], "left"
        )
        .groupBy("node")
        .agg(
            *named(
                win_chance="least(sum(weight * coalesce(chance, int(other = '1'))), 1)"
            )
        )
    )
    return states.join(win_probabilities, "node").select(
        *SCORE_STATE_COLUMNS, "moves", "win_chance"
    )


def _compute_block_exit_weights(transitions: DataFrame) -> DataFrame:
    """For each `node`, compute the probability (`weight`) that the chain first exits its block to each `other`."""

    def solve_block(block: pa.Table) -> pa.Table:
        internal_nodes = pc.unique(block["node"])
        all_nodes = pc.unique(
            pa.chunked_array([internal_nodes, *block["other"].chunks])
        )
        src_idx, dst_idx = (
            pc.index_in(block[column], all_nodes).to_numpy()
            for column in ("node", "other")
        )
        counts = np.zeros((len(internal_nodes), len(all_nodes)))
        counts[src_idx, dst_idx] = block["moves"].to_numpy()
        internal_counts, exit_counts = np.hsplit(counts, [len(internal_nodes)])
        weights = np.linalg.solve(
            np.diag(counts.sum(axis=1)) - internal_counts, exit_counts
        )
        node_idx, exit_idx = np.nonzero(weights > 0)
        exit_nodes = all_nodes[len(internal_nodes) :]
        return pa.table(
            {
                "node": internal_nodes.take(node_idx),
                "other": exit_nodes.take(exit_idx),
                "weight": weights[node_idx, exit_idx],
            }
        )

    return transitions.groupBy("sets_1", "sets_2", "block").applyInArrow(
        solve_block, "node string, other string, weight double"
    )


def _solve_exit_probabilities(exit_weights: DataFrame) -> DataFrame:
    """Compute team 1's win probability (`chance`) from each score that a block exits to (`other`)."""
    is_absorbing = "other IN ('1', '2')"
    residual_weight_expr = f"coalesce(sum(if({is_absorbing}, 0, weight)), 0)"
    transitions = lookup_join(
        exit_weights,
        exit_weights.selectExpr("other AS node").distinct(),
        ["node"],
        "semi",
    )
    while True:
        transitions, metrics = checkpoint_iteration(
            transitions, unsettled=residual_weight_expr
        )
        if metrics["unsettled"] <= _RESIDUAL_WEIGHT_TOLERANCE:
            return transitions.filter("other = '1'").selectExpr(
                "node AS other", "weight AS chance"
            )
        transitions = (
            transitions.join(
                disable_broadcast(transitions.toDF("other", "beyond", "onward")),
                "other",
                "left",
            )
            .groupBy("node", *named(other="coalesce(beyond, other)"))
            .agg(*named(weight="sum(weight * coalesce(onward, 1))"))
        )
