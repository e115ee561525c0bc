"""Find overlapping intervals without an all-pairs comparison within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint_with_metrics
from matchflow.operators.joins import disable_broadcast

# No two starts are further apart than this, so longer intervals need no coarser grid.
_MAX_INTERVAL_LENGTH = 2**50


def find_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping intervals within a key: `id_a` < `id_b`, the keys, and the `overlap` length.

    `intervals` has the keys, a unique `id`, an integer `start` and a positive `length`; the end is
    exclusive. Each interval is binned into a grid whose cell width is close to its length, so it covers
    at most two cells. Each start is then joined to its cell in every grid in use. The cost scales with
    the number of overlaps, regardless of how many intervals share a key or how long they are.
    """
    capped_length = f"least(length, {_MAX_INTERVAL_LENGTH})"
    with_width = intervals.select(
        "*",
        *named(width=f"shiftleft(1L, int(ceil(log2(greatest({capped_length}, 1)))))"),
    )
    with_width, metrics = checkpoint_with_metrics(
        with_width, widths="collect_set(width)"
    )
    widths = ", ".join(f"{width}L" for width in sorted(metrics["widths"] or [1]))

    interval_cells = with_width.select(
        *(*keys, "width", "id", "start", "length"),
        *named(
            cell=f"explode(sequence(floor(start / width), floor((start + {capped_length}) / width)))"
        ),
    )
    start_cells = with_width.select(
        *keys,
        *named(
            later_id="id",
            later_start="start",
            later_length="length",
            width=f"explode(array({widths}))",
        ),
    ).select("*", *named(cell="floor(later_start / width)"))
    return (
        interval_cells.join(disable_broadcast(start_cells), [*keys, "width", "cell"])
        .filter(
            "(start < later_start OR (start = later_start AND id < later_id)) AND later_start - start < length"
        )
        .select(
            *named(id_a="least(id, later_id)", id_b="greatest(id, later_id)"),
            *keys,
            *named(overlap="least(length - (later_start - start), later_length)"),
        )
    )
