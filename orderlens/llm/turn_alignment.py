"""Minimum-cost edits that make a turn sequence match the role grammar ``(s?(ua)+)?``, using Wagner-Fischer alignment.

Between any two states, the grammar has at most one string of each length. The turns are aligned to each
candidate, closest length first. The best cost so far bounds both the remaining feasible lengths and the
diagonal band of the DP table to fill (Ukkonen, 1985). Ties go to the lexicographically smallest edit
script (``Repair.audit``).

Each turn is encoded as one symbol: the initial of its role (s, u, a, or o for any other), in upper case if
the turn is truncated, or ``-`` if it must be deleted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1
UNUSABLE_SYMBOL = "-"

# A state is the initial of the most recent role, or the start or end of a conversation.
START, END, STATES = "^", "$", "^sua"
_OPENINGS = {START: ("ua", "sua"), "s": ("ua",), "u": ("a",), "a": ("ua",)}

# Trying every length takes cubic time, so longer sequences are aligned in segments that are then chained.
WHOLE_TURNS, STRETCH_TURNS = 32, 8

# DP table costs exclude the truncation penalty, so deleting a truncated turn is discounted by that amount.
_MIN_INDEL_COST = min(INSERT_COST, DELETE_COST - TRUNCATED_COST)
_UNREACHABLE = (math.inf, "")


class Repair(NamedTuple):
    cost: int
    audit: str


# Maps each (from_state, to_state) pair to the minimum-cost repair of a segment of turns.
Routes = dict[tuple[str, str], Repair]


def find_routes(symbols: str, is_first: bool, is_last: bool) -> Routes:
    """Return the best repair of a segment of turns for each feasible pair of states.

    Only the last segment of a conversation may end with an insertion. A segment's edit scripts are
    therefore prefix-free, so concatenated scripts sort segment by segment.
    """
    if len(symbols) > WHOLE_TURNS:
        starts = range(0, len(symbols), STRETCH_TURNS)
        return chain_routes(
            find_routes(
                symbols[start : start + STRETCH_TURNS],
                is_first and start == 0,
                is_last and start == starts[-1],
            )
            for start in starts
        )
    state_pairs = product(START if is_first else STATES, END if is_last else STATES)
    return {
        (from_state, to_state): repair
        for from_state, to_state in state_pairs
        if (repair := _find_best_repair(symbols, from_state, to_state))
    }


def chain_routes(segment_routes: Iterable[Routes]) -> Routes:
    """Compose the routes of consecutive segments, keeping the best repair for each pair of states."""

    def compose(left: Routes, right: Routes) -> Routes:
        best: Routes = {}
        for ((from_state, left_end), left_repair), (
            (right_start, to_state),
            right_repair,
        ) in product(left.items(), right.items()):
            if left_end == right_start:
                repair = Repair(
                    left_repair.cost + right_repair.cost,
                    left_repair.audit + right_repair.audit,
                )
                best[from_state, to_state] = min(
                    repair, best.get((from_state, to_state), repair)
                )
        return best

    return reduce(compose, segment_routes)


def target(from_state: str, to_state: str, length: int) -> str | None:
    """Return the ``length`` role initials that lead from ``from_state`` to ``to_state``, or None if impossible."""
    if length == 0:
        return (
            ""
            if from_state == to_state or to_state == END and from_state in (START, "a")
            else None
        )
    candidates = ((prefix + "ua" * length)[:length] for prefix in _OPENINGS[from_state])
    return next(
        (
            roles
            for roles in candidates
            if roles[-1] == ("a" if to_state == END else to_state)
        ),
        None,
    )


def _find_best_repair(symbols: str, from_state: str, to_state: str) -> Repair | None:
    turns = symbols.replace(UNUSABLE_SYMBOL, "")
    best = _UNREACHABLE
    for length in sorted(
        range(2 * len(turns) + 3), key=lambda length: abs(length - len(turns))
    ):
        if _MIN_INDEL_COST * abs(length - len(turns)) > best[0]:
            break
        if (target_roles := target(from_state, to_state, length)) is not None:
            best = min(
                best, _align_turns(turns, target_roles, best[0], to_state == END)
            )
    if best == _UNREACHABLE:
        return None
    fixed_cost = DELETE_COST * symbols.count(UNUSABLE_SYMBOL) + TRUNCATED_COST * sum(
        map(str.isupper, turns)
    )
    return Repair(best[0] + fixed_cost, _with_required_deletions(symbols, best[1]))


def _align_turns(
    turns: str, target_roles: str, cost_bound: float, allow_trailing_insert: bool
) -> tuple[float, str]:
    """Return the cost and edit script for aligning ``turns`` to ``target_roles``.

    The result is exact unless the cost exceeds ``cost_bound``. The DP table stores suffix costs, so
    tracing it from the start yields the lexicographically smallest edit script.
    """
    num_rows = len(turns)
    num_columns = len(target_roles)
    band_margin = int(
        min((cost_bound / _MIN_INDEL_COST - abs(num_columns - num_rows)) / 2, num_rows)
    )
    min_diagonal = min(num_columns - num_rows, 0) - band_margin
    max_diagonal = max(num_columns - num_rows, 0) + band_margin
    table = [[_UNREACHABLE] * (num_columns + 1) for _ in range(num_rows + 1)]
    table[num_rows][num_columns] = (0, "")
    for row in reversed(range(num_rows + allow_trailing_insert)):
        for column in reversed(
            range(max(row + min_diagonal, 0), min(row + max_diagonal, num_columns) + 1)
        ):
            target_role = target_roles[column : column + 1]
            candidates = [table[row][column]]
            if target_role in ("u", "a"):
                candidates.append((table[row][column + 1][0] + INSERT_COST, INSERT))
            if row < num_rows:
                candidates.append(
                    (
                        table[row + 1][column][0]
                        + DELETE_COST
                        - TRUNCATED_COST * turns[row].isupper(),
                        DELETE,
                    )
                )
                if target_role == turns[row].lower():
                    candidates.append((table[row + 1][column + 1][0], KEEP))
                elif target_role in ("u", "a"):
                    candidates.append(
                        (table[row + 1][column + 1][0] + REROLE_COST, REROLE)
                    )
            table[row][column] = min(candidates)
    return table[0][0][0], _backtrace(table)


def _backtrace(table: Sequence[Sequence[tuple[float, str]]]) -> str:
    row, column, edit_script = 0, 0, ""
    while edit := table[row][column][1]:
        row = row + (edit != INSERT)
        column = column + (edit != DELETE)
        edit_script = edit_script + edit
    return edit_script


def _with_required_deletions(symbols: str, edit_script: str) -> str:
    """Add a deletion for each unusable turn, as early as possible because deletions sort before insertions."""
    full_script = ""
    for symbol in symbols:
        if symbol == UNUSABLE_SYMBOL:
            full_script += DELETE
        else:
            num_edits = len(edit_script) - len(edit_script.lstrip(INSERT)) + 1
            full_script = full_script + edit_script[:num_edits]
            edit_script = edit_script[num_edits:]
    return full_script + edit_script
