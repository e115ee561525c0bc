"""Validate and interpolate score sequences, which start at 0-0 and increment one team's score at a time.

Both the games of a set and the points of a game form such a sequence. Its *anchors* are the scores known to
have occurred. An anchor is a struct of the two teams' scores `a` and `b`, and the position (`place`) of the
source observation, or null. A *segment* spans two consecutive anchors, `here` and `next`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from matchflow.functions.columns import named, quoted
from matchflow.functions.scores import FORTY

# Pickle this module by value so executors do not need matchflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ERROR_TYPES = (None, "repeat", "out_of_order", "unreadable")
_NO_FLAW, _REPEAT, _OUT_OF_ORDER, _UNREADABLE = range(len(_ERROR_TYPES))


def anchor_sql(a: str, b: str, position: str = "int(NULL)") -> str:
    return f"named_struct('a', int({a}), 'b', int({b}), 'place', {position})"


START_ANCHOR = anchor_sql("0", "0")
# The last confirmed score of a validated sequence.
LAST_ANCHOR = anchor_sql(
    *(f"coalesce(try_element_at({score_col}, -1), 0)" for score_col in "ab")
)


def validate_score_sequences(
    scores_df: DataFrame,
    climb: Sequence[str],
    order_col: str,
    allows_deuce: str = "false",
    min_rank: str = "1",
) -> DataFrame:
    """Return one row per sequence, with its valid scores (anchors) in arrays `a` and `b`, sorted by `order_col`.

    Other non-key columns are also collected into arrays, with the anchors' values first, as is each row's error type
    (`flaw`). A score is `unreadable` if it is null or its rank in the sequence is below `min_rank`, a `repeat` if it
    duplicates the previous one, or `out_of_order` if it is ahead of both of the next two or behind an earlier one.
    Where `allows_deuce` is true, an apparent decrease at deuce starts a new deuce cycle, and the number of completed
    cycles is added to the anchor's scores.

    An invalid score that is not a duplicate represents a step whose position is unknown. `strays` counts these per
    sequence, and `strays_before` counts those preceding each anchor.

    Spark partitions by the first of the `climb` key columns and sorts, unless the input is already partitioned and
    sorted that way. Sequences are short and numerous, so validation is vectorized per batch and runs in linear time.
    """
    passthrough_cols = [
        name for name in scores_df.columns if name not in (*climb, "a", "b")
    ]
    dtypes = dict(scores_df.dtypes) | {
        "a": "int",
        "b": "int",
        "strays_before": "long",
        "flaw": "string",
    }
    array_fields = (
        f"{quoted(name)} array<{dtypes[name]}>"
        for name in (*passthrough_cols, "flaw", "a", "b", "strays_before")
    )
    schema = ", ".join(
        [
            *(f"{quoted(name)} {dtypes[name]}" for name in climb),
            *array_fields,
            "strays long",
        ]
    )
    return (
        scores_df.repartition(climb[0])
        .sortWithinPartitions(*climb, order_col)
        .select(
            "*", *named(_may_loop=f"({allows_deuce}) IS TRUE", _least_rank=min_rank)
        )
        .mapInArrow(partial(_validate_batches, climb, passthrough_cols), schema)
    )


def _validate_batches(
    climb: Sequence[str], carried: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Validate each batch, buffering its last sequence because it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        if last_start := int(_find_group_offsets(batch.select(climb))[-2]):
            yield _validate_sequences(
                pa.concat_batches([*pending, batch[:last_start]]), climb, carried
            )
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield _validate_sequences(pa.concat_batches(pending), climb, carried)


def _find_group_offsets(keys: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count. Comparison is null-safe."""
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys.columns:
        key_changed = pc.coalesce(
            pc.not_equal(key[1:], key[:-1]),
            pc.xor(key[1:].is_null(), key[:-1].is_null()),
        )
        is_boundary[1:-1] |= np.asarray(key_changed)
    return np.flatnonzero(is_boundary)


def _validate_sequences(
    batch: pa.RecordBatch, climb: Sequence[str], carried: Sequence[str]
) -> pa.RecordBatch:
    offsets = _find_group_offsets(batch.select(climb))
    group_starts = np.repeat(offsets[:-1], np.diff(offsets))
    a, b, min_rank = (
        np.asarray(batch[name].fill_null(0), np.int64)
        for name in ("a", "b", "_least_rank")
    )
    has_score = np.asarray(pc.and_(batch["a"].is_valid(), batch["b"].is_valid()))
    meets_min_rank = np.arange(len(batch)) - group_starts + 1 >= min_rank
    at_deuce = np.asarray(batch["_may_loop"]) & (np.minimum(a, b) >= FORTY)
    error_codes = _classify_errors(
        group_starts, a, b, at_deuce, np.flatnonzero(has_score & meets_min_rank)
    )

    is_valid = error_codes == _NO_FLAW
    cycle_counts = _exclusive_cumsum(is_valid & at_deuce & (a != b))
    invalid_counts = _exclusive_cumsum(error_codes > _REPEAT)
    cycles_before, invalid_before = (
        counts[:-1] - counts[group_starts] for counts in (cycle_counts, invalid_counts)
    )
    sort_indices = np.argsort(2 * group_starts + ~is_valid, kind="stable")
    anchor_offsets = _exclusive_cumsum(is_valid)[offsets]
    row_cols = {name: batch[name] for name in carried} | {
        "flaw": pa.array(_ERROR_TYPES).take(error_codes)
    }
    anchor_cols = {
        "a": np.int32(a + cycles_before),
        "b": np.int32(b + cycles_before),
        "strays_before": invalid_before,
    }
    return pa.record_batch(
        {name: batch[name].take(offsets[:-1]) for name in climb}
        | {
            name: pa.ListArray.from_arrays(offsets, values.take(sort_indices))
            for name, values in row_cols.items()
        }
        | {
            name: pa.ListArray.from_arrays(anchor_offsets, values[is_valid])
            for name, values in anchor_cols.items()
        }
        | {"strays": np.diff(invalid_counts[offsets])}
    )


def _classify_errors(
    group_ids: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    at_deuce: np.ndarray,
    readable: np.ndarray,
) -> np.ndarray:
    """Return each row's index into `_ERROR_TYPES`. Each check filters the rows that passed the previous checks."""

    def score_decreases(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return (
            (group_ids[before] == group_ids[after])
            & ((a[after] < a[before]) | (b[after] < b[before]))
            & ~at_deuce[after]
        )

    def drop_consecutive_duplicates(indices: np.ndarray) -> np.ndarray:
        is_duplicate = (
            (np.diff(group_ids[indices]) == 0)
            & (np.diff(a[indices]) == 0)
            & (np.diff(b[indices]) == 0)
        )
        return np.delete(indices, np.flatnonzero(is_duplicate) + 1)

    def is_below_running_max(scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
        # Put the group ID in the high bits so a single running maximum works across all sequences.
        packed = (group_ids[indices] << 32) + scores[indices]
        return packed < np.maximum.accumulate(packed)

    deduped = drop_consecutive_duplicates(readable)
    inliers = np.delete(
        deduped,
        np.flatnonzero(
            score_decreases(deduped[:-2], deduped[1:-1])
            & score_decreases(deduped[:-2], deduped[2:])
        ),
    )
    candidates = np.delete(
        inliers, np.flatnonzero(score_decreases(inliers[:-1], inliers[1:])) + 1
    )
    ordered = candidates[
        at_deuce[candidates]
        | ~(is_below_running_max(a, candidates) | is_below_running_max(b, candidates))
    ]

    error_codes = np.full(len(group_ids), _UNREADABLE, np.int8)
    for indices, code in (
        (readable, _REPEAT),
        (deduped, _OUT_OF_ORDER),
        (ordered, _REPEAT),
        (drop_consecutive_duplicates(ordered), _NO_FLAW),
    ):
        error_codes[indices] = code
    return error_codes


def _exclusive_cumsum(mask: np.ndarray) -> np.ndarray:
    """Return the number of true values before each row, followed by the total."""
    return np.concatenate([[0], np.cumsum(mask)])


def finish(last_anchor: str, winner: str, winning_score: Callable[[str], str]) -> str:
    """Build SQL for the final anchor, assuming only `winner` scores after `last_anchor`; null if there is no winner."""
    team_1_wins = anchor_sql(winning_score(f"{last_anchor}.b"), f"{last_anchor}.b")
    team_2_wins = anchor_sql(f"{last_anchor}.a", winning_score(f"{last_anchor}.a"))
    return f"CASE {winner} WHEN 1 THEN {team_1_wins} WHEN 2 THEN {team_2_wins} END"


def interpolate_segments(segments_df: DataFrame) -> DataFrame:
    """Explode each segment into one row per score `a`, `b`, at offset `step` from `here` towards `next`.

    `winner` is the team that scores next, or null if there is no next anchor. Interpolated scores stay as close
    to a tie as the anchors allow, so they never include a score that would have ended the sequence early.
    """

    def team_1_score_sql(total: str) -> str:
        return f"greatest(here.a, {total} - next.b, least(next.a, {total} - here.b, shiftright({total} + 1, 1)))"

    return (
        segments_df.select(
            "*",
            *named(
                step="explode(sequence(0, coalesce(next.a + next.b - here.a - here.b - 1, 0)))"
            ),
        )
        .select("*", *named(total="here.a + here.b + step"))
        .select(
            "*",
            *named(a=team_1_score_sql("total"), a_after=team_1_score_sql("total + 1")),
        )
        .select(
            "*",
            *named(
                b="total - a", winner="if(next IS NULL, NULL, if(a_after > a, 1, 2))"
            ),
        )
        .drop("total", "a_after")
    )
