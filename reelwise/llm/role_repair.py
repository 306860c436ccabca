"""Find the minimum-cost repair of a chat role sequence using dynamic programming.

The automaton's state is the role of the current turn. Each input turn either starts a new turn or
is merged into the current one. It may also be relabelled or have empty turns inserted before it.
"""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

START_STATE = ""

# Allowed next roles for each role. Order is used to break ties.
ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}

# Minimum repair cost of a sequence of turns, indexed by start state and then end state.
TransferMatrix = list[list[float]]


class RepairCosts(NamedTuple):
    """Cost of each repair operation. ``label`` applies to turns with a missing or unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    label: int = 1


class TurnRepair(NamedTuple):
    """Repair for one input turn: the empty turns ``inserted`` before it and its output ``role``."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    is_merged: bool


class TurnAutomaton:
    """State machine defining valid role transitions, the required final role and repair costs."""

    def __init__(
        self,
        transitions: Mapping[str, Sequence[str]] = ROLE_TRANSITIONS,
        final_role: str = "assistant",
        costs: RepairCosts = RepairCosts(),
    ):
        self.states, self.costs = list(transitions), costs
        paths = {state: _shortest_paths(transitions, state) for state in transitions}
        if any(
            state != final_role and final_role not in paths[state]
            for state in transitions
        ):
            raise ValueError(
                f"The final role {final_role!r} must be reachable from every role."
            )
        self.endings = {
            state: () if state == final_role else paths[state][final_role]
            for state in transitions
        }
        self._moves = {
            input_role: {
                state: self._best_moves(state, input_role, paths[state])
                for state in transitions
            }
            for input_role in transitions
        }

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START_STATE,
        end_state: str | None = None,
    ) -> list[TurnRepair]:
        """Return the minimum-cost repairs from ``start_state`` to ``end_state``.

        If ``end_state`` is None, choose the best one, including the cost to reach the final role.
        """
        costs, backpointers = self._advance(roles, start_state)
        state = self._best_ending(costs) if end_state is None else end_state
        moves = []
        for predecessors in reversed(backpointers):
            state, move = predecessors[state]
            moves.append(move)
        return moves[::-1]

    def transfer_costs(self, roles: Sequence[str | None]) -> TransferMatrix:
        """Return the minimum cost of repairing ``roles`` for each pair of start and end states."""
        costs_by_start = (
            self._advance(roles, start_state)[0] for start_state in self.states
        )
        return [
            [float(costs.get(end_state, math.inf)) for end_state in self.states]
            for costs in costs_by_start
        ]

    def chained_costs(self, transfers: Sequence[TransferMatrix]) -> TransferMatrix:
        """Combine the transfer matrices of consecutive segments using the min-plus product."""
        return [
            self._traverse(transfers, start_state)[0] for start_state in self.states
        ]

    def boundary_states(
        self,
        transfers: Sequence[TransferMatrix],
        start_state: str = START_STATE,
        end_state: str | None = None,
    ) -> list[str | None]:
        """Return segment boundary states on the best path from ``start_state`` to ``end_state``."""
        costs, backpointers = self._traverse(transfers, start_state)
        resolved_end = (
            self._best_ending(dict(zip(self.states, costs)))
            if end_state is None
            else end_state
        )
        path = [self.states.index(resolved_end)]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return [*(self.states[index] for index in reversed(path[1:])), end_state]

    def _traverse(
        self, transfers: Sequence[TransferMatrix], start_state: str
    ) -> tuple[list, list[list]]:
        indices = range(len(self.states))
        costs, backpointers = [
            0.0 if state == start_state else math.inf for state in self.states
        ], []
        for transfer in transfers:
            best = [
                min((costs[src] + transfer[src][dst], src) for src in indices)
                for dst in indices
            ]
            costs, predecessors = map(list, zip(*best))
            backpointers.append(predecessors)
        return costs, backpointers

    def _advance(
        self, roles: Sequence[str | None], start_state: str
    ) -> tuple[dict, list[dict]]:
        costs, backpointers = {start_state: 0}, []
        for input_role in roles:
            moves = self._moves.get(input_role, self._moves[START_STATE])
            next_costs, predecessors = {}, {}
            for state, cost in costs.items():
                for move in moves[state]:
                    if cost + move.cost < next_costs.get(move.role, math.inf):
                        next_costs[move.role], predecessors[move.role] = (
                            cost + move.cost,
                            (state, move),
                        )
            costs = next_costs
            backpointers.append(predecessors)
        return costs, backpointers

    def _best_ending(self, costs: Mapping[str, float]) -> str:
        return min(
            costs,
            key=lambda state: costs[state]
            + self.costs.insert * len(self.endings[state]),
        )

    def _best_moves(
        self, state: str, input_role: str, paths: Mapping[str, tuple]
    ) -> list[TurnRepair]:
        """Return the minimum-cost move to each role. ``input_role`` is `START_STATE` if unknown."""

        def get_label_cost(role: str) -> int:
            return (
                self.costs.label
                if input_role == START_STATE
                else self.costs.relabel * (role != input_role)
            )

        moves = {
            role: TurnRepair(
                get_label_cost(role) + self.costs.insert * (len(path) - 1),
                path[:-1],
                role,
                False,
            )
            for role, path in paths.items()
        }
        merge_move = TurnRepair(
            get_label_cost(state) + self.costs.merge, (), state, True
        )
        if (
            state != START_STATE
            and merge_move.cost <= moves.get(state, merge_move).cost
        ):
            moves[state] = merge_move
        return list(moves.values())


def _shortest_paths(
    transitions: Mapping[str, Sequence[str]], state: str
) -> dict[str, tuple]:
    """Find the shortest non-empty path from ``state`` to each reachable role using BFS."""
    paths, queue = {}, deque([(state, ())])
    while queue:
        current, path = queue.popleft()
        for role in transitions[current]:
            if role not in paths:
                paths[role] = (*path, role)
                queue.append((role, paths[role]))
    return paths
