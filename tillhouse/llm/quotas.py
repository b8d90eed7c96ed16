"""Compute each source's word quota and allocate it across the patterns that contain the source.

A pattern is the tuple of sources that a document belongs to. Both steps need only the size of each
pattern, so their cost is independent of the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# The cost of using a pattern is convex: its cost per word increases this many times per epoch.
_PRICES_PER_EPOCH = 8


def allocate_capped_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute how many words each pattern supplies to each source, using min-cost max-flow.

    Flow enters a pattern through parallel arcs of increasing cost, with a total capacity of
    ``max_epochs`` times its size, and leaves a source through an arc whose capacity is its quota.
    Only the first arc of a path has a cost, so enabling those arcs in cost order yields the
    successive shortest paths.
    """
    network = _ResidualNetwork(pattern_sizes, quotas)
    allocated = dict.fromkeys(pattern_sizes, 0)
    for cost in range(1, max_epochs * _PRICES_PER_EPOCH + 1):
        for pattern, size in pattern_sizes.items():
            residual_capacity = size * cost // _PRICES_PER_EPOCH - allocated[pattern]
            allocated[pattern] += network.push(pattern, residual_capacity)
    return network.flow


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(
        self, pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]
    ):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in pattern_sizes}
        self._lacking = dict(quotas)
        self._dead_ends: set[Source] = set()
        self._suppliers = defaultdict(list)
        for pattern in pattern_sizes:
            for source in pattern:
                self._suppliers[source].append(pattern)

    def push(self, pattern: Pattern, max_words: int) -> int:
        """Push up to ``max_words`` from a pattern to sources below quota; return the amount pushed."""
        pushed = 0
        while pushed < max_words and (path := self._path(pattern)):
            # Each subsequent pattern cancels flow to the source that the previous pattern supplies.
            reverse_arcs = [
                (next_pattern, source)
                for (_, source), (next_pattern, _) in zip(path, path[1:])
            ]
            target_source = path[-1][1]
            reverse_capacities = (
                self.flow[supplier][source] for supplier, source in reverse_arcs
            )
            bottleneck = min(
                max_words - pushed, self._lacking[target_source], *reverse_capacities
            )
            for supplier, source in path:
                self.flow[supplier][source] += bottleneck
            for supplier, source in reverse_arcs:
                self.flow[supplier][source] -= bottleneck
            self._lacking[target_source] -= bottleneck
            pushed += bottleneck
        return pushed

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the shortest augmenting path to a source below quota, or an empty list if none."""
        visited, queue = set(), deque([(start, [])])
        while queue:
            pattern, parent_path = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                visited.add(source)
                path = [*parent_path, (pattern, source)]
                if self._lacking[source]:
                    return path
                queue.extend(
                    (p, path) for p in self._suppliers[source] if self.flow[p][source]
                )
        self._dead_ends |= visited
        return []
