"""Minimum-cost edits that make roles alternate, using dynamic programming over run-length encoded rows.

Each row is encoded as a *symbol*: one character for its role and fault. A row's effect on the cost of each
grammar state is a min-plus matrix, and a run of ``n`` equal symbols uses one cached power of that matrix per
set bit of ``n``. A backward pass computes the remaining costs. A forward pass then reconstructs the edits
by recursively halving each power down to single rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

# A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")

# A symbol is the role's initial (uppercase if the text is truncated) or one of these two special values.
OTHER_ROLE = "o"
FORCED_DELETE = "-"

DELETE, INSERT, KEEP, REROLE = "DIKR"

Vector = tuple[float, ...]
Matrix = Sequence[Sequence[float]]

_IDENTITY_MATRIX = tuple(
    tuple(0 if row == col else inf for col in STATES) for row in STATES
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is added for each truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and truncation at least 0"
            )


class Edit(NamedTuple):
    """A single edit, with the resulting ``state`` and the ``role`` it assigns, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


class EditPlanner:
    """Plans edits for any number of conversations, caching one matrix per symbol and power of two."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._power, self._choices = cache(self._power), cache(self._choices)
        optional_insert = [
            _min_cost_by_state([Edit(KEEP, 0, state), self._insertion(state)])
            for state in STATES
        ]
        self._insertions = reduce(_min_plus_product, [optional_insert] * len(STATES))
        self._closing = _applied(
            self._insertions,
            tuple(0 if state in _ACCEPTING_STATES else inf for state in STATES),
        )

    def transfer(self, symbols: str) -> Matrix:
        """Return the transfer matrix of these rows: the minimum cost between each pair of states."""
        return reduce(
            _min_plus_product,
            (self._power(*block) for block in _blocks(symbols)),
            _IDENTITY_MATRIX,
        )

    def plan(
        self, symbols: str, state: int = START, suffix_transfer: Matrix | None = None
    ) -> list[Edit]:
        """Return the minimum-cost edits starting from ``state``, breaking ties lexicographically by edit letter.

        ``suffix_transfer`` is the :meth:`transfer` matrix of the following rows. If omitted, the conversation ends here.
        """
        blocks = list(_blocks(symbols))
        suffix_costs = [
            (
                self._closing
                if suffix_transfer is None
                else _applied(suffix_transfer, self._closing)
            )
        ]
        for block in reversed(blocks[1:]):
            suffix_costs.append(_applied(self._power(*block), suffix_costs[-1]))
        edits = []
        for block in blocks:
            state = self._unroll(*block, state, suffix_costs.pop(), edits)
        while suffix_transfer is None and state not in _ACCEPTING_STATES:
            edits.append(self._insertion(state))
            state = edits[-1].state
        return edits

    def _unroll(
        self,
        symbol: str,
        exponent: int,
        state: int,
        costs_after: Vector,
        edits: list[Edit],
    ) -> int:
        """Append the edits for ``2 ** exponent`` rows, given the remaining cost per state, and return the final state."""
        if exponent:
            midpoint_costs = _applied(self._power(symbol, exponent - 1), costs_after)
            state = self._unroll(symbol, exponent - 1, state, midpoint_costs, edits)
            return self._unroll(symbol, exponent - 1, state, costs_after, edits)
        # An insertion does not consume the row. Each letter leads to exactly one state, so greedily taking the
        # first letter that preserves the minimum cost gives the lexicographically smallest optimal edit sequence.
        costs_before = _applied(self._power(symbol, 0), costs_after)
        while True:
            edit = next(
                choice
                for choice in self._choices(symbol, state)
                if choice.cost
                + (costs_before if choice.letter == INSERT else costs_after)[
                    choice.state
                ]
                == costs_before[state]
            )
            edits.append(edit)
            state = edit.state
            if edit.letter != INSERT:
                return state

    def _power(self, symbol: str, exponent: int) -> Matrix:
        """Return the transfer matrix for ``2 ** exponent`` rows of ``symbol``, allowing insertions before each."""
        if exponent:
            return _min_plus_product(*[self._power(symbol, exponent - 1)] * 2)
        consuming_edits = (
            [edit for edit in self._choices(symbol, state) if edit.letter != INSERT]
            for state in STATES
        )
        return _min_plus_product(
            self._insertions, list(map(_min_cost_by_state, consuming_edits))
        )

    def _choices(self, symbol: str, state: int) -> list[Edit]:
        """Return the candidate edits for ``symbol`` in ``state``, sorted by edit letter."""
        choices = [Edit(DELETE, self._costs.delete, state), self._insertion(state)]
        if symbol == FORCED_DELETE:
            return choices
        penalty = self._costs.truncated * symbol.isupper()
        transitions = _TRANSITIONS[state]
        role = _EXPECTED_ROLE[state]
        if symbol.lower() in transitions:
            choices.append(Edit(KEEP, penalty, transitions[symbol.lower()]))
        return [
            *choices,
            Edit(REROLE, self._costs.rerole + penalty, transitions[role[0]], role),
        ]

    def _insertion(self, state: int) -> Edit:
        role = _EXPECTED_ROLE[state]
        return Edit(INSERT, self._costs.insert, _TRANSITIONS[state][role[0]], role)


def _blocks(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of equal symbols into power-of-two blocks, yielding ``(symbol, exponent)`` for each."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


def _min_cost_by_state(edits: Sequence[Edit]) -> Vector:
    return tuple(
        min((edit.cost for edit in edits if edit.state == state), default=inf)
        for state in STATES
    )


def _applied(matrix: Matrix, vector: Sequence[float]) -> Vector:
    return tuple([min(map(add, row, vector)) for row in matrix])


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    columns = list(zip(*second))
    return tuple(_applied(columns, row) for row in first)
