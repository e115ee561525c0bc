"""Find the minimum-cost edits that make a conversation's roles alternate, as a shortest path in a layered graph.

A node is a position between two rows plus a state, the initial of the last role emitted. A path's weight is packed
into one base-8 integer. The high digits hold the cost. A fixed number of low digits encode the audit string (the
sequence of edit letters), left-aligned and zero-padded. A single `min` therefore compares paths by cost and breaks
ties by the lexicographic order of their audit strings.

Long conversations are solved in segments. Each segment yields its best transition between every pair of states, and
those transitions form the edges of a second, much smaller graph that is solved in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple

START_STATE = "^"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# For each state, the next expected role and the inserts required to end a conversation in that state.
_NEXT_ROLE = {START_STATE: "u", "s": "u", "u": "a", "a": "u"}
_CLOSING_INSERTS = {START_STATE: "", "s": "II", "u": "I", "a": ""}
_DIGIT_BITS, _DIGITS_PER_LAYER = 3, 2
_AS_DIGITS = str.maketrans("DIKR", "1234")
_AS_LETTERS = str.maketrans("1234", "DIKR")


@dataclass(frozen=True)
class EditCosts:
    """The costs of changing a row's role, deleting a row, inserting an empty turn and keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or not all(
            isinstance(cost, int) and cost >= 0 for cost in astuple(self)
        ):
            raise ValueError(
                "Costs are whole numbers from 0 on, and an insert costs at least 1"
            )


class Edge(NamedTuple):
    source: str
    target: str
    cost: int
    digits: str


class Edit(NamedTuple):
    """One edit: the segment `row` it applies to or is inserted next to, its audit `letter` and the resulting `state`."""

    row: int
    letter: str
    state: str


def find_shortest_paths(
    source: str, layers: Sequence[Iterable[Edge]]
) -> dict[str, Edge]:
    """Return the shortest path through all layers to each reachable state, collapsed into a single edge."""
    width = _DIGITS_PER_LAYER * len(layers)
    cost_unit = 1 << _DIGIT_BITS * width
    weights = {source: 0}
    for edges in layers:
        next_weights: dict[str, int] = {}
        for edge in edges:
            if (weight := weights.get(edge.source)) is not None:
                with_sentinel = weight | cost_unit
                padding = (
                    (with_sentinel & -with_sentinel).bit_length() - 1
                ) // _DIGIT_BITS - len(edge.digits)
                weight += edge.cost * cost_unit + (
                    int(edge.digits or "0", 8) << _DIGIT_BITS * padding
                )
                next_weights[edge.target] = min(
                    weight, next_weights.get(edge.target, weight)
                )
        weights = next_weights
    return {
        target: Edge(
            source,
            target,
            weight // cost_unit,
            f"{weight % cost_unit:0{width}o}".rstrip("0"),
        )
        for target, weight in weights.items()
    }


def crossings(outline: str, costs: EditCosts) -> list[Edge]:
    """Return the best state transitions across a segment, whose `outline` holds each row's role initial and fault code.

    Every audit string of a segment ends with the edit for its last row, so none is a prefix of another. Each can
    therefore be replaced by its single-digit rank without changing the sort order.
    """
    layers = _build_row_layers(outline, costs)
    sorted_paths = (
        sorted(
            find_shortest_paths(source, layers).values(), key=lambda path: path.digits
        )
        for source in _NEXT_ROLE
    )
    return [
        path._replace(digits=str(rank))
        for paths in sorted_paths
        for rank, path in enumerate(paths, 1)
    ]


def choose_transitions(
    segments: Sequence[Sequence[Edge]], costs: EditCosts
) -> Iterator[Edge]:
    """Yield the transition from each segment's `crossings` that the conversation's optimal repair uses."""
    closing_edges = [
        Edge(state, START_STATE, costs.insert * len(inserts), "")
        for state, inserts in _CLOSING_INSERTS.items()
    ]
    state = START_STATE
    for edges, digit in zip(
        segments,
        find_shortest_paths(START_STATE, [*segments, closing_edges])[
            START_STATE
        ].digits,
    ):
        (selected,) = (
            edge for edge in edges if (edge.source, edge.digits) == (state, digit)
        )
        state = selected.target
        yield selected


def compute_transition_edits(
    outline: str, source: str, target: str, is_last_segment: bool, costs: EditCosts
) -> tuple[int, list[Edit]]:
    """Return the cost and edits of one segment transition, including the closing inserts for the last segment."""
    path = find_shortest_paths(source, _build_row_layers(outline, costs))[target]
    closing_inserts = _CLOSING_INSERTS[target] * is_last_segment
    edits, row, state = [], 0, source
    for letter in path.digits.translate(_AS_LETTERS) + closing_inserts:
        if letter != "D":
            state = outline[2 * row] if letter == "K" else _NEXT_ROLE[state]
        edits.append(Edit(min(row, len(outline) // 2 - 1), letter, state))
        row += letter != "I"
    return path.cost + costs.insert * len(closing_inserts), edits


def _build_row_layers(outline: str, costs: EditCosts) -> list[list[Edge]]:
    rows = list(batched(outline, 2))
    edges_by_row = {row: list(_iter_row_edges(*row, costs)) for row in set(rows)}
    return [edges_by_row[row] for row in rows]


def _iter_row_edges(role_initial: str, fault: str, costs: EditCosts) -> Iterator[Edge]:
    """Yield the candidate edges for one row.

    At most one insert precedes the row, since two would leave the expected role unchanged. No insert precedes a
    deletion, since inserting after it is equivalent and sorts first.
    """
    for state, expected_role in _NEXT_ROLE.items():
        yield Edge(state, state, costs.delete, "D".translate(_AS_DIGITS))
        if fault in (BLANK, DUPLICATE):
            continue
        for inserts, prev_state in (("", state), ("I", expected_role)):
            cost = costs.insert * len(inserts) + costs.truncated * (fault == TRUNCATED)
            yield Edge(
                state,
                _NEXT_ROLE[prev_state],
                cost + costs.rerole,
                f"{inserts}R".translate(_AS_DIGITS),
            )
            if role_initial == _NEXT_ROLE[prev_state] or (prev_state, role_initial) == (
                START_STATE,
                "s",
            ):
                yield Edge(
                    state, role_initial, cost, f"{inserts}K".translate(_AS_DIGITS)
                )
