"""Minimum-cost conversation repair using Knuth's generalisation of Dijkstra's algorithm (1977).

A conversation is a sequence of *steps*, each with a few possible *moves* (transitions) in the state machine of a
valid dialogue. Two kinds of item are derived, each weighted by ``(cost, audit)``, where ``audit`` is the edit script:

    Piece(i, p, q)    step i leads from state p to q
    Prefix(i, e, q)   the steps before i lead from state e to q

    Piece(i, p, q)    <-  a move of step i
    Piece(i, p, r)    <-  Piece(i, q, r), with a message inserted before it that leads from p to q
    Prefix(i+1, e, q) <-  Prefix(i, e, p) and Piece(i, p, q)

Costs are summed and edit scripts are concatenated. A piece's script starts with a placeholder for the prefix, which
sorts before every letter, so a derived item never weighs less than its premises. Of two equal-cost scripts for one
item, neither is a proper prefix of the other, so the rules are also monotone in their premises. They are therefore
superior functions, and an item has its minimum weight the first time it is popped from the agenda.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Dialogue states: empty, after the system prompt, awaiting an answer, answered, and finished.
START, PROMPTED, ASKED, ANSWERED, END = range(5)
OPEN_STATES = (START, PROMPTED, ASKED, ANSWERED)
# The initial of the role expected in each state, and the state that follows each role.
EXPECTED_ROLE = {START: "u", PROMPTED: "u", ASKED: "a", ANSWERED: "u"}
STATE_AFTER_ROLE = {"s": PROMPTED, "u": ASKED, "a": ANSWERED}
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
_DELETED_ROLE = " "
_PIECE, _PREFIX = range(2)


class EditCosts(NamedTuple):
    """The cost of each edit; keeping a message is free. A truncated message adds a penalty unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Move(NamedTuple):
    """A transition between two states, with its cost and edit script."""

    entry: int
    exit: int
    cost: int
    audit: str


def find_min_cost_moves(
    steps: Sequence[Sequence[Move]],
    start_states: Sequence[int],
    insertions: Sequence[Move] = (),
) -> Iterator[Move]:
    """Yield the minimum-cost path through all ``steps`` from each start state to each state, as it is finalised."""
    agenda = [(0, "", _PREFIX, 0, state, state) for state in start_states]
    for step, moves in enumerate(steps):
        agenda += [
            (move.cost, _DELETED_ROLE + move.audit, _PIECE, step, move.entry, move.exit)
            for move in moves
        ]
    heapify(agenda)
    # Finalised items, keyed by the step and state on which prefixes and pieces are joined.
    prefixes = defaultdict(dict)
    pieces = defaultdict(dict)

    def extend_prefix(step: int, prefix: Move, piece: Move) -> None:
        edits = prefix.audit + piece.audit.removeprefix(_DELETED_ROLE)
        heappush(
            agenda,
            (
                prefix.cost + piece.cost,
                edits,
                _PREFIX,
                step + 1,
                prefix.entry,
                piece.exit,
            ),
        )

    while agenda:
        cost, edits, kind, step, source, target = heappop(agenda)
        chart, other_state = (
            (pieces[step, source], target)
            if kind == _PIECE
            else (prefixes[step, target], source)
        )
        if other_state in chart:
            continue
        chart[other_state] = item = Move(source, target, cost, edits)
        if kind == _PIECE:
            for prefix in prefixes[step, source].values():
                extend_prefix(step, prefix, item)
            for insertion in insertions:
                if insertion.exit == source:
                    extended_edits = (
                        _DELETED_ROLE
                        + insertion.audit
                        + edits.removeprefix(_DELETED_ROLE)
                    )
                    heappush(
                        agenda,
                        (
                            cost + insertion.cost,
                            extended_edits,
                            _PIECE,
                            step,
                            insertion.entry,
                            target,
                        ),
                    )
        elif step == len(steps):
            yield item
        else:
            for piece in pieces[step, target].values():
                extend_prefix(step, item, piece)


def _generate_message_moves(
    role: str, defect: str | None, costs: EditCosts
) -> Iterator[Move]:
    penalty = costs.truncated if defect == TRUNCATED else 0
    for state, expected_role in EXPECTED_ROLE.items():
        yield Move(state, state, costs.delete, DELETE)
        if defect not in (BLANK, DUPLICATE):
            yield Move(
                state, STATE_AFTER_ROLE[expected_role], costs.rerole + penalty, REROLE
            )
            if role == expected_role or (state, role) == (START, "s"):
                yield Move(state, STATE_AFTER_ROLE[role], penalty, KEEP)


def find_segment_repairs(
    role_initials: str,
    defects: Sequence[str | None],
    is_first: bool,
    is_last: bool,
    costs: EditCosts,
) -> list[Move]:
    """Return a segment's minimum-cost repair for each pair of entry and exit states, sorted by edit script.

    A complete conversation has a single repair, from ``START`` to ``END``, and the search stops once it is found.
    """
    steps = [
        list(_generate_message_moves(role, defect, costs))
        for role, defect in zip(role_initials, defects, strict=True)
    ]
    if is_last:
        steps.append([Move(START, END, 0, ""), Move(ANSWERED, END, 0, "")])
    insertions = [
        Move(state, STATE_AFTER_ROLE[role], costs.insert, INSERT)
        for state, role in EXPECTED_ROLE.items()
    ]
    repairs = find_min_cost_moves(
        steps, [START] if is_first else OPEN_STATES, insertions
    )
    return (
        [next(repairs)]
        if is_first and is_last
        else sorted(repairs, key=lambda move: move.audit)
    )


def get_repaired_role_initials(role_initials: str, repair: Move) -> str:
    """Return the role initial produced by each edit in a repair, with a space for each deletion."""
    state = repair.entry
    original_roles = iter(role_initials)
    repaired_roles = []
    for edit in repair.audit:
        original_role = None if edit == INSERT else next(original_roles)
        repaired_roles.append(
            {DELETE: " ", KEEP: original_role}.get(edit, EXPECTED_ROLE[state])
        )
        state = STATE_AFTER_ROLE.get(repaired_roles[-1], state)
    return "".join(repaired_roles)
