"""Find the minimum-cost repair of a role sequence by dynamic programming over the state machine of valid turns."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

START_STATE = ""


class RepairStep(NamedTuple):
    """The repair for one turn: its final ``role``, the empty turns ``inserted`` before it, and whether it is ``merged``."""

    role: str
    inserted: tuple[str, ...]
    merged: bool
    relabelled: bool
    cost: int


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and repair costs. A state is the last message's role, or ``START_STATE``.

    Attributes:
        followers: the allowed next roles for each state.
        final: the states in which a conversation may end.
        aliases: alternative role names. Matching ignores case and surrounding whitespace.
        merge_cost: the cost of merging a turn into the previous message with the same role.
        insert_cost: the cost of inserting an empty turn.
        relabel_costs: the cost of relabelling a turn, by target role. Relabelling as assistant costs the most because
            the model is trained on those turns.
    """

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
            "developer": "system",
        }
    )
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_costs: Mapping[str, int] = field(
        default_factory=lambda: {"system": 6, "user": 6, "assistant": 7}
    )

    def role_of(self, name: str | None) -> str:
        """Normalize a role name and resolve aliases. Roles unknown to the state machine must be relabelled."""
        name = (name or "").strip().lower()
        return self.aliases.get(name, name)

    def steps(self, state: str, role: str | None) -> Iterator[RepairStep]:
        """Yield every candidate repair step for a turn with ``role`` in the given state."""
        for new_role in self.followers:
            relabelled = new_role != role
            if new_role == START_STATE or (
                relabelled and new_role not in self.relabel_costs
            ):
                continue
            cost = self.relabel_costs[new_role] if relabelled else 0
            if new_role == state:
                yield RepairStep(new_role, (), True, relabelled, cost + self.merge_cost)
            if path := self._route(state, [new_role]):
                yield RepairStep(
                    new_role,
                    path[:-1],
                    False,
                    relabelled,
                    cost + self.insert_cost * (len(path) - 1),
                )

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty turns needed to reach a final state."""
        if state in self.final:
            return ()
        if path := self._route(state, self.final):
            return path
        raise ValueError(f"no conversation can end after a turn of {state!r}")

    def _route(self, state: str, targets: Sequence[str]) -> tuple[str, ...]:
        """Return the shortest path of at least one turn to any target, or an empty tuple if none is reachable."""
        queue, visited = deque([(state, ())]), set()
        while queue:
            state, path = queue.popleft()
            for role in self.followers[state]:
                if role in targets:
                    return (*path, role)
                if role not in visited:
                    visited.add(role)
                    queue.append((role, (*path, role)))
        return ()


class RepairPlanner:
    """Plans repairs under the given rules. Ties are broken at the first differing turn, in ``followers`` order."""

    def __init__(self, rules: TurnRules):
        self.rules = rules
        states = list(rules.followers)
        self._steps = {
            role: {state: list(rules.steps(state, role)) for state in states}
            for role in [*states, None]
        }

    def plans(
        self, role_names: Sequence[str | None], entry_state: str = START_STATE
    ) -> dict[str, tuple[int, list[RepairStep]]]:
        """Return the cost and steps of the minimum-cost repair from ``entry_state`` to each reachable end state."""
        return find_min_cost_paths(
            entry_state,
            [
                self._steps.get(self.rules.role_of(name), self._steps[None])
                for name in role_names
            ],
        )

    def best_ending(self, plans: Mapping[str, tuple[int, list]]) -> str:
        """Return the end state with the lowest total cost, including its ``closing`` turns."""
        return min(
            plans,
            key=lambda state: plans[state][0]
            + self.rules.insert_cost * len(self.rules.closing(state)),
        )


def find_min_cost_paths(
    entry_state: str, stages: Sequence[Mapping[str, Sequence]]
) -> dict[str, tuple[int, list]]:
    """Return the cost and transitions of the minimum-cost path to each state reachable after the last stage.

    Each stage maps a state to its outgoing transitions. A transition has a ``cost`` and a target state, ``role``.
    Paths are ordered lexicographically by the list position of their transitions. This order breaks ties and is also
    the order of the result. Solving consecutive runs of stages separately and treating their best paths as transitions
    therefore selects the same overall path.
    """
    costs, backpointers = {entry_state: 0}, []
    for transitions in stages:
        next_costs, predecessors = {}, {}
        for state, cost in costs.items():
            for transition in transitions.get(state, ()):
                if (
                    transition.role not in next_costs
                    or cost + transition.cost < next_costs[transition.role]
                ):
                    # Remove and reinsert the key so that the dict's insertion order matches the path order.
                    next_costs.pop(transition.role, None)
                    next_costs[transition.role], predecessors[transition.role] = (
                        cost + transition.cost,
                        (state, transition),
                    )
        costs = next_costs
        backpointers.append(predecessors)

    def reconstruct_path(state: str) -> list:
        path = []
        for predecessors in reversed(backpointers):
            state, transition = predecessors[state]
            path.append(transition)
        return path[::-1]

    return {state: (cost, reconstruct_path(state)) for state, cost in costs.items()}
