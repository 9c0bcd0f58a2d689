"""Weighted finite-state transducers, in which weights multiply along a path and add across paths."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to ``state`` that emits ``output``."""

    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. States are numbered from 0, the start state."""

    alphabet: tuple[str, ...]
    arcs: tuple[Mapping[str, Arc], ...]
    final_weights: tuple[float, ...]

    @classmethod
    def explore(
        cls,
        alphabet: Sequence[str],
        start_state: Hashable,
        transition: Callable[[Hashable, str], Arc | None],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from all reachable states. ``transition`` returns None if there is no arc."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            outgoing = {
                symbol: arc for symbol in alphabet if (arc := transition(state, symbol))
            }
            for arc in outgoing.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing.items()
                }
            )
        return cls(
            tuple(alphabet),
            tuple(arcs),
            tuple(float(final_weight(state)) for state in states),
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state_pair: tuple[int, int], symbol: str) -> Arc | None:
            first = self.arcs[state_pair[0]].get(symbol)
            second = first and other.arcs[state_pair[1]].get(first.output)
            return second and Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        def final_weight(state_pair: tuple[int, int]) -> float:
            return (
                self.final_weights[state_pair[0]] * other.final_weights[state_pair[1]]
            )

        return Transducer.explore(self.alphabet, (0, 0), transition, final_weight)

    def total_weight(self, lattice: Iterable[Mapping[str, float]]) -> float:
        """Sum the weights of all paths through an input with weighted alternative symbols at each position."""
        state_weights = {0: 1.0}
        for alternatives in lattice:
            next_weights: dict[int, float] = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, weight in alternatives.items():
                    if arc := self.arcs[state].get(symbol):
                        next_weights[arc.state] += state_weight * weight * arc.weight
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
