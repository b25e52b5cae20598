"""Find the minimum-cost edits that give a conversation a valid role sequence.

A valid conversation is either empty or an optional system turn followed by one or more user/assistant pairs.
Roles are identified by their initials. The search encodes each turn as one symbol and does not read its text.
"""

from dataclasses import dataclass
from functools import lru_cache

from strikemood.llm.trellis import Transition, Trellis

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
# A turn is encoded as its role's initial if that is in INITIALS, else as OTHER. Upper case marks a truncated turn.
INITIALS, OTHER = "sua", "o"
# Symbols for a turn that must be deleted and for the end of a conversation.
UNUSABLE, END = "x", "$"

# Maps each state to the next expected role and the resulting state.
_NEXT_ROLE_AND_STATE = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

# The operation code (the initial of Delete, Insert, Keep or Rerole) and the role it assigns, if any.
Edit = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit operation. Keeping a turn is free; ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every change must cost something: {self}")

    @property
    def slack(self) -> int:
        """Pruning margin for the search: an upper bound on the difference in remaining cost between states.

        Any state can reuse another's edit sequence with at most two insertions and the deletion of a kept system turn.
        """
        return 2 * self.insert + self.delete


def find_min_cost_edits(
    symbols: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple[int, list[Edit]]:
    """Return the cost and edits of the minimum-cost path for a state pair listed by ``find_segment_transitions``.

    Ties are broken by the lexicographic order of the operation codes.
    """
    trellis, steps = _viterbi_search(symbols, entry_state, costs)
    return trellis.costs()[exit_state], [
        edit for step in steps + trellis.unresolved(exit_state) for edit in step
    ]


def find_segment_transitions(
    symbols: str, costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return (entry state, exit state, cost) for each potentially optimal path over the turns, in tie-breaking order."""
    return [
        (entry_state, *exit_and_cost)
        for entry_state in _NEXT_ROLE_AND_STATE
        for exit_and_cost in _viterbi_search(symbols, entry_state, costs)[0]
        .costs()
        .items()
    ]


def _viterbi_search(
    symbols: str, entry_state: int, costs: EditCosts
) -> tuple[Trellis, list[tuple[Edit, ...]]]:
    trellis = Trellis(entry_state, costs.slack)
    return trellis, [
        step
        for symbol in symbols
        for step in trellis.advance(_build_transitions(symbol, costs))
    ]


@lru_cache(maxsize=64)
def _build_transitions(symbol: str, costs: EditCosts) -> dict[int, list[Transition]]:
    """Build each state's transitions for ``symbol``, ordered by operation code.

    A transition is an optional insertion followed by the turn's own edit, so no survivor's edits are a prefix of
    another's and ties can be broken immediately. An insertion before a deletion and two consecutive insertions are
    omitted, because deferring them costs the same and sorts first.
    """
    if symbol == END:
        return {
            state: [_final_transition(state, costs)] for state in _NEXT_ROLE_AND_STATE
        }
    transitions = {
        state: [Transition(state, costs.delete, (("D", None),))]
        for state in _NEXT_ROLE_AND_STATE
    }
    if symbol != UNUSABLE:
        for state, (role, next_state) in _NEXT_ROLE_AND_STATE.items():
            for target, cost, edits in _keep_turn_transitions(
                symbol, next_state, costs
            ):
                transitions[state].append(
                    Transition(target, costs.insert + cost, (("I", role), *edits))
                )
            transitions[state] += _keep_turn_transitions(symbol, state, costs)
    return transitions


def _keep_turn_transitions(
    symbol: str, state: int, costs: EditCosts
) -> list[Transition]:
    (role, next_state), penalty = (
        _NEXT_ROLE_AND_STATE[state],
        costs.truncated * symbol.isupper(),
    )
    if symbol.lower() == role[0]:
        return [Transition(next_state, penalty, (("K", None),))]
    system_transitions = (
        [Transition(AFTER_SYSTEM, penalty, (("K", None),))]
        if (state, symbol.lower()) == (START, "s")
        else []
    )
    return [
        *system_transitions,
        Transition(next_state, costs.rerole + penalty, (("R", role),)),
    ]


def _final_transition(state: int, costs: EditCosts) -> Transition:
    edits = []
    while state not in (START, AFTER_ASSISTANT):
        role, state = _NEXT_ROLE_AND_STATE[state]
        edits.append(("I", role))
    return Transition(FINISHED, costs.insert * len(edits), tuple(edits))
