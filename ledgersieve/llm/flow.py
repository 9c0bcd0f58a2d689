"""Min-cost flow that allocates tokens from membership patterns to source quotas with minimal repetition.

Arcs run from a supply node to each pattern, from a pattern to each of its sources, and from a source to
the sink, capped at its quota. A pattern's supply is a set of parallel arcs of equal capacity and increasing
cost, one per fraction of an epoch, which makes the repetition cost convex. All other arcs have zero cost, so
any augmenting path that starts with the cheapest remaining arc is shortest. Successive shortest paths thus
reduces to adding capacity level by level, and the flow is optimal for any increasing sequence of costs.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

LEVELS_PER_EPOCH = 16


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the tokens allocated from each pattern to each source in a min-cost maximum flow."""
    network = _FlowNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for level in range(1, max_epochs * LEVELS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            supplied[pattern] += network.push(
                pattern, size * level // LEVELS_PER_EPOCH - supplied[pattern]
            )
    return {
        pattern: {
            source: amount
            for source in pattern
            if (amount := network.inflow[source].get(pattern))
        }
        for pattern in sizes
    }


class _FlowNetwork:
    """Tracks the current flow and the remaining quota of each source."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._lacking = defaultdict(int, quotas)
        # Sources with no residual path to the sink. Later augmentations never restore one.
        self._cut_off: set[Source] = set()

    def push(self, pattern: Pattern, supply: int) -> int:
        """Push up to ``supply`` tokens from ``pattern`` to the sink and return the amount pushed."""
        pushed = 0
        while pushed < supply and (path := self._path(pattern)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in pairwise(path)
            ]
            last_source = path[-1][1]
            amount = min(
                supply - pushed,
                self._lacking[last_source],
                *(self.inflow[source][supplier] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self.inflow[source][supplier] += amount
            for supplier, source in reverse_arcs:
                self.inflow[source][supplier] -= amount
            self._lacking[last_source] -= amount
            pushed += amount
        return pushed

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to a source with unmet quota by breadth-first search.

        At each step, the pattern takes over the flow that the next step's pattern was sending to that source.
        """
        paths = {
            source: [(start, source)] for source in start if source not in self._cut_off
        }
        queue = list(paths)
        for source in queue:
            if self._lacking[source]:
                return paths[source]
            for supplier in (
                supplier for supplier, amount in self.inflow[source].items() if amount
            ):
                for next_source in supplier:
                    if next_source not in paths and next_source not in self._cut_off:
                        paths[next_source] = [*paths[source], (supplier, next_source)]
                        queue.append(next_source)
        self._cut_off.update(paths)
        return []
