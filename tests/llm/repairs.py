"""Pure-Python reference implementation of conversation repair on lists of `(turn, role, text)`."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

from matchflow.llm.edit_paths import EditCosts

SPEAKER_ROLES = ("user", "assistant")

Turns = tuple[tuple[str, str], ...]
EditScript = tuple[int, str, Turns]


def get_ordered_turns(rows: list[tuple]) -> list[tuple[str, str]]:
    sortable_rows = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(sortable_rows)]


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_best_edit_script(
    turns: list[tuple[str, str]], costs: EditCosts, exhaustive: bool
) -> EditScript:
    """Return the cost, audit string and turns of the cheapest edit script with up to two inserts per position.

    Unless `exhaustive` is set, candidates are pruned after each row to the best script for each final role.
    """

    def get_role_initials(repaired: Turns) -> str:
        return "".join(role[:1] or "?" for role, _ in repaired)

    def expand_with_inserts(scripts: list[EditScript]) -> Iterator[EditScript]:
        for cost, audit, repaired in scripts:
            for roles in ((), *zip(SPEAKER_ROLES), SPEAKER_ROLES, SPEAKER_ROLES[::-1]):
                inserted = tuple((role, "") for role in roles)
                yield cost + costs.insert * len(roles), audit + "I" * len(
                    roles
                ), repaired + inserted

    scripts: list[EditScript] = [(0, "", ())]
    for (role, text), violation in zip(turns, find_turn_violations(turns)):
        edits = [(costs.delete, "D", ())]
        if violation not in ("blank", "duplicate"):
            penalty = costs.truncated if violation else 0
            edits += [
                (penalty, "K", ((role, text),)),
                *(
                    (penalty + costs.rerole, "R", ((new_role, text),))
                    for new_role in SPEAKER_ROLES
                ),
            ]
        candidates = (
            tuple(a + b for a, b in zip(script, edit))
            for script in expand_with_inserts(scripts)
            for edit in edits
        )
        scripts = [
            script
            for script in candidates
            if re.fullmatch("s?(ua)*u?", get_role_initials(script[2]))
        ]
        if not exhaustive:
            scripts = list(
                {
                    get_role_initials(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script
        for script in expand_with_inserts(scripts)
        if re.fullmatch("(s?(ua)+)?", get_role_initials(script[2]))
    )


def build_reference_report(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Build a `Repair.report_with_digests` row without the ID. Short conversations are searched exhaustively."""
    turns = get_ordered_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = find_best_edit_script(
        turns, costs, exhaustive=len(turns) <= 3
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_violations(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        *(
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        ),
    )
