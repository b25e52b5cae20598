"""Online Viterbi decoding by survivor path coalescence (Šrámek, Brejová and Vinař, 2007)."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted edge to a target state. A path is reported as the sequence of its transitions' labels."""

    target: int
    cost: int
    label: Any


class _Node:
    """A backpointer node on a survivor path. ``referrers`` lists its children and acts as its reference count."""

    __slots__ = ("parent", "label", "referrers")

    def __init__(self, parent: "_Node | None", label: Any):
        self.parent = parent
        self.label = label
        self.referrers = []
        if parent:
            parent.referrers.append(self)


class Trellis:
    """Tracks the minimum-cost path to each state in a backpointer tree that holds only the unresolved steps.

    Survivors whose cost exceeds the minimum by more than ``slack`` are pruned. Pruning is exact if the remaining
    costs from any two states differ by at most ``slack``. Without it, the path to a state that cannot be re-entered
    would never coalesce with the others.

    Ties go to the path that takes the earlier listed transition where the paths diverge. Survivors are stored in
    that order, so ties are broken by position without traversing the unresolved suffixes.
    """

    def __init__(self, start: int, slack: int):
        self._root, self._slack = _Node(None, None), slack
        self._survivors = {start: (0, self._root)}

    def costs(self) -> dict[int, int]:
        """Return the path cost of each surviving state, in tie-breaking order."""
        return {state: cost for state, (cost, _) in self._survivors.items()}

    def advance(self, transitions: Mapping[int, Sequence[Transition]]) -> list:
        """Advance one step using each state's transitions, and return the labels newly shared by all survivors."""
        candidates: dict[int, tuple[int, _Node, Any]] = {}
        for state, (cost, node) in self._survivors.items():
            for target, transition_cost, label in transitions.get(state, ()):
                if (
                    target not in candidates
                    or cost + transition_cost < candidates[target][0]
                ):
                    # Reinsert the key at the end so that insertion order matches tie-breaking order.
                    candidates.pop(target, None)
                    candidates[target] = cost + transition_cost, node, label
        max_cost = min(cost for cost, _, _ in candidates.values()) + self._slack
        previous_survivors = self._survivors
        self._survivors = {
            state: (cost, _Node(parent, label))
            for state, (cost, parent, label) in candidates.items()
            if cost <= max_cost
        }
        for _, node in previous_survivors.values():
            while not node.referrers:
                node.parent.referrers.remove(node)
                node = node.parent

        resolved_labels = []
        while len(self._root.referrers) == 1:
            self._root = self._root.referrers.pop()
            self._root.parent = None
            resolved_labels.append(self._root.label)
        return resolved_labels

    def unresolved(self, state: int) -> list:
        """Return the labels on the survivor path to ``state`` that have not been emitted yet."""
        labels, node = [], self._survivors[state][1]
        while node is not self._root:
            labels.append(node.label)
            node = node.parent
        return labels[::-1]
