"""Distributed iterative solvers. Variables stay in a DataFrame; only a few aggregates per iteration are collected."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint, checkpoint_iteration
from matchflow.operators.joins import LookupJoin, estimate_size_in_bytes

_STEPS_PER_CHECKPOINT = 5
_LBFGS_HISTORY_SIZE = 3
# Approximate relative error of a large floating-point sum, whose result depends on summation order.
_ROUNDING_TOLERANCE = 1e-12


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit, instead of returning values outside the tolerance."""


def propagate(
    edges: DataFrame,
    values: DataFrame,
    *,
    offset: float,
    error: str,
    tolerance: float,
    max_steps: int = 100_000,
) -> DataFrame:
    """Iteratively set each node's values to `offset` plus a weighted sum of its neighbours' values until convergence.

    Args:
        edges: Weighted edges; `node` receives `weight` times the values of `other`.
        values: Every `node` with its initial values, in any number of columns.
        error: SQL aggregate over the values; `<column>_before` holds the previous iteration's value.
        tolerance: Convergence threshold for `error`.
    """
    value_cols = values.drop("node").columns
    values, metrics = checkpoint_iteration(values, size=estimate_size_in_bytes(values))
    # Zero-weight self-loops keep every node in the result and give it access to its previous values.
    edges = checkpoint(
        edges.select("node", "other", "weight").union(
            values.selectExpr("node", "node", "0D")
        )
    )
    update_exprs = named(
        **{name: f"{offset}D + sum(weight * {name})" for name in value_cols},
        **{
            f"{name}_before": f"max(if(node = other, {name}, NULL))"
            for name in value_cols
        },
    )
    with LookupJoin.for_loop(edges.select("other"), metrics["size"]).pinned(
        edges, "other", "node"
    ) as join_edges:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            for _ in range(_STEPS_PER_CHECKPOINT):
                values = (
                    join_edges(values.selectExpr("node AS other", *value_cols))
                    .groupBy("node")
                    .agg(*update_exprs)
                )
            values, metrics = checkpoint_iteration(
                values, error=f"coalesce({error}, 0D)"
            )
            if metrics["error"] <= tolerance:
                return values.select("node", *value_cols)
    raise ConvergenceError(
        f"The error is still {metrics['error']} after {max_steps} steps"
    )


def maximise(
    nodes: DataFrame,
    objective_fn: Callable[[DataFrame], DataFrame],
    *,
    tolerance: float,
    max_steps: int = 2000,
) -> DataFrame:
    """Return the `x` per `node` that maximises a strictly concave objective, starting from zero.

    Uses vector-free L-BFGS (Chen, Wang and Zhou, 2014): each row stores its recent updates (`steps`) and the
    resulting gradient decreases (`drops`). The search direction is a linear combination of those columns, with
    coefficients derived from their inner products. Backtracks to a smaller step size if the objective decreases.

    Args:
        objective_fn: Takes rows of `node` and `x` and adds `gain` (the node's contribution to the objective),
            `slope` (the gradient) and `bend` (a positive estimate of the negated second derivative).
        tolerance: Convergence threshold for the maximum absolute gradient.
    """
    empty_history = "CAST(array() AS ARRAY<DOUBLE>)"
    initial = nodes.select(
        "node", *named(x="0D", steps=empty_history, drops=empty_history)
    )
    state, metrics = checkpoint_iteration(
        objective_fn(initial), **_build_lbfgs_aggregates(0)
    )
    history_size, step_size = 0, 1.0
    for _ in range(max_steps):
        if metrics["steepest"] <= tolerance:
            return state.select("node", "x")
        updated = state.select(
            "*",
            *named(
                step=f"{step_size}D * ({_search_direction_sql(metrics, history_size)})"
            ),
        ).selectExpr(
            "node", "x + step AS x", "step", "slope AS slope_before", "steps", "drops"
        )
        next_history_size = min(history_size + 1, _LBFGS_HISTORY_SIZE)
        trial = objective_fn(updated).select(
            *("node", "x", "gain", "slope", "bend"),
            *named(
                steps=f"slice(array_append(steps, step), -{next_history_size}, {next_history_size})",
                drops=f"slice(array_append(drops, slope_before - slope), -{next_history_size}, {next_history_size})",
            ),
        )
        trial, trial_metrics = checkpoint_iteration(
            trial, **_build_lbfgs_aggregates(next_history_size)
        )
        if trial_metrics["gain"] >= metrics["gain"] - _ROUNDING_TOLERANCE * abs(
            metrics["gain"]
        ):
            state = trial
            metrics = trial_metrics
            history_size = next_history_size
            step_size = 1.0
        else:
            step_size /= 3
    raise ConvergenceError(
        f"The slope is still {metrics['steepest']} after {max_steps} steps"
    )


def _build_lbfgs_aggregates(history_size: int) -> dict[str, str]:
    aggregates = {"gain": "sum(gain)", "steepest": "coalesce(max(abs(slope)), 0D)"}
    for i in range(history_size):
        aggregates[f"step_slope_{i}"] = f"sum(steps[{i}] * slope)"
        aggregates[f"drop_slope_{i}"] = f"sum(drops[{i}] * slope / bend)"
    for i, j in product(range(history_size), repeat=2):
        aggregates[f"step_drop_{i}_{j}"] = f"sum(steps[{i}] * drops[{j}])"
        aggregates[f"drop_drop_{i}_{j}"] = f"sum(drops[{i}] * drops[{j}] / bend)"
    return aggregates


def _search_direction_sql(metrics: Mapping[str, float], history_size: int) -> str:
    """Return SQL for the search direction, solving the L-BFGS two-loop recursion as two triangular systems."""
    if not history_size:
        return "slope / bend"
    indices = range(history_size)
    # Inner products in L-BFGS notation: s is `steps`, y is `drops` and g is `slope`.
    s_dot_g, y_dot_g = (
        np.array([metrics[f"{name}_slope_{i}"] for i in indices])
        for name in ("step", "drop")
    )
    s_dot_y, y_dot_y = (
        np.array([[metrics[f"{name}_drop_{i}_{j}"] for j in indices] for i in indices])
        for name in ("step", "drop")
    )
    y_coeffs = np.linalg.solve(np.triu(s_dot_y), s_dot_g)
    s_coeffs = np.linalg.solve(
        np.triu(s_dot_y).T, np.diag(s_dot_y) * y_coeffs + y_dot_y @ y_coeffs - y_dot_g
    )
    y_terms = " + ".join(f"{weight}D * drops[{i}]" for i, weight in enumerate(y_coeffs))
    s_terms = " + ".join(f"{weight}D * steps[{i}]" for i, weight in enumerate(s_coeffs))
    return f"(slope - ({y_terms})) / bend + {s_terms}"
