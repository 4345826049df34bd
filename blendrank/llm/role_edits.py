"""Minimum-cost edits that make a role sequence well-formed, using dynamic programming over runs of identical turns.

Well-formed role initials match ``(s?(ua)+)?``, which a four-state automaton accepts. Each turn has a matrix of
state-to-state transition costs, and consecutive turns compose by the min-plus product. A run of n identical turns
therefore needs one cached matrix power per set bit of n. The edits are then reconstructed front to back by recursively
halving each power, always choosing the lexicographically smallest edit that still achieves the minimum cost.

Edits are encoded as D (delete), I (insert), K (keep) or R (reassign role). Each state expects exactly one role, so
these letters fully determine the repair.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

# A turn is encoded as ``len(FAULTS) * role + fault``. The role indexes ROLE_INITIALS; one past the end means unknown.
ROLE_INITIALS = "sua"
FAULTS = ("sound", "truncated", "duplicate", "blank")

EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the expected role, the next state, and the insertions needed to end the conversation.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_CLOSING_EDITS = ("", "II", "I", "")

Matrix = Sequence[Sequence[float]]

# Cost of the remaining turns from each state. Only differences matter, so the minimum is normalised to 0, which leaves
# few distinct tuples.
CostToGo = tuple[float, ...]

TERMINAL_COSTS: CostToGo = tuple(
    EDIT_COSTS["I"] * len(edits) for edits in _CLOSING_EDITS
)


class Path(NamedTuple):
    edits: str
    cost: int
    state: int


class RunSolver:
    """Edit solver that caches matrix powers and reconstructed paths across all conversations in a task."""

    def __init__(self):
        self._power, self._outlook, self._unroll = map(
            cache, (self._power, self._outlook, self._unroll)
        )

    def cheapest(
        self,
        symbols: Sequence[int],
        state: int = _START,
        cost_to_go: CostToGo | None = None,
    ) -> Path:
        """Return the minimum-cost edit path from ``state``, breaking ties in ASCII order.

        If ``cost_to_go`` is omitted, the conversation ends after ``symbols``.
        """
        steps = []
        next_costs = cost_to_go or TERMINAL_COSTS
        for symbol, level in reversed(list(_binary_runs(symbols))):
            steps.append((symbol, level, next_costs))
            next_costs = self._outlook(symbol, level, next_costs)
        paths = [Path("", 0, state)]
        for step in reversed(steps):
            paths.append(self._unroll(*step, paths[-1].state))
        edits, costs, (*_, final_state) = zip(*paths)
        closing_edits = "" if cost_to_go else _CLOSING_EDITS[final_state]
        return Path(
            "".join(edits) + closing_edits,
            sum(costs) + EDIT_COSTS["I"] * len(closing_edits),
            final_state,
        )

    def transition(self, symbols: Sequence[int]) -> Matrix:
        """Return the matrix of minimum state-to-state costs for one or more turns."""
        return reduce(
            _min_plus_product,
            (self._power(symbol, level) for symbol, level in _binary_runs(symbols)),
        )

    def _power(self, symbol: int, level: int) -> Matrix:
        """Return the transition matrix for ``2 ** level`` identical turns."""
        if level:
            return _min_plus_product(*[self._power(symbol, level - 1)] * 2)
        costs = [[math.inf for _ in STATES] for _ in STATES]
        for state in STATES:
            for path in _candidate_edits(symbol, state):
                costs[state][path.state] = min(costs[state][path.state], path.cost)
        return costs

    def _outlook(self, symbol: int, level: int, next_costs: CostToGo) -> CostToGo:
        return propagate_cost_to_go(self._power(symbol, level), next_costs)

    def _unroll(
        self, symbol: int, level: int, next_costs: CostToGo, state: int
    ) -> Path:
        if not level:
            return min(
                _candidate_edits(symbol, state),
                key=lambda path: (path.cost + next_costs[path.state], path.edits),
            )
        head = self._unroll(
            symbol, level - 1, self._outlook(symbol, level - 1, next_costs), state
        )
        tail = self._unroll(symbol, level - 1, next_costs, head.state)
        return Path(head.edits + tail.edits, head.cost + tail.cost, tail.state)


def propagate_cost_to_go(transition: Matrix, next_costs: CostToGo) -> CostToGo:
    costs = [min(map(add, row, next_costs)) for row in transition]
    return tuple(cost - min(costs) for cost in costs)


def apply_edits(
    edits: str, symbols: Sequence[int], state: int = _START
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source index (``None`` if inserted) and assigned role (``None`` if unchanged)."""
    source_indices = iter(range(len(symbols)))
    for edit in edits:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            yield source_index, None if edit == "K" else _EXPECTED_ROLE[state]
            state = (
                _AFTER_SYSTEM
                if edit == "K" and initial_of(symbols[source_index]) == "s"
                else _NEXT_STATE[state]
            )


def initial_of(symbol: int) -> str:
    return f"{ROLE_INITIALS}?"[symbol // len(FAULTS)]


def fault_of(symbol: int) -> str:
    return FAULTS[symbol % len(FAULTS)]


def _candidate_edits(symbol: int, state: int) -> Iterator[Path]:
    """Yield the paths that consume one turn: up to two insertions, then an edit of the turn itself.

    A third insertion would not reach a new state.
    """
    fault = fault_of(symbol)
    initial = initial_of(symbol)
    for insertions in ("", "I", "II"):
        end_states = {"D": state}
        if fault in ("sound", "truncated"):
            end_states["K" if initial == _EXPECTED_ROLE[state][0] else "R"] = (
                _NEXT_STATE[state]
            )
            if (state, initial) == (_START, "s"):
                end_states["K"] = _AFTER_SYSTEM
        for edit, end_state in end_states.items():
            penalty = TRUNCATION_COST if fault == "truncated" and edit != "D" else 0
            yield Path(
                insertions + edit,
                sum(map(EDIT_COSTS.get, insertions + edit)) + penalty,
                end_state,
            )
        state = _NEXT_STATE[state]


def _binary_runs(symbols: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Split each run of identical symbols into chunks of length ``2 ** level`` and yield ``(symbol, level)``."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    return [[min(map(add, row, column)) for column in zip(*second)] for row in first]
