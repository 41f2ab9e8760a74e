"""Min-cost flow allocation of words from overlapping document sets to per-source quotas."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None

# The sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases within each pass over a pattern.
COST_STEPS = 8


def allocate_capped_targets(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` to sources by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, Fraction(0))
    exact_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * exact_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Return each source's word count per pattern, filling quotas as far as possible with minimal repetition.

    A pattern can supply its words ``max_repeats`` times, through parallel arcs of increasing cost, which makes
    the repetition cost convex. Arcs from patterns to their sources have zero cost, so successive shortest
    paths (Busacker and Gowen 1960) reduces to saturating the arcs in cost order. An augmenting path may
    reassign words from one source to another source in the same pattern.
    """
    flow = {source: Counter() for source in quotas}
    remaining_quotas = dict(quotas)
    outflow = Counter()
    active_patterns = list(sizes)
    for step in range(1, max_repeats * COST_STEPS + 1):
        capacity = {
            pattern: sizes[pattern] * step // COST_STEPS for pattern in active_patterns
        }
        for pattern in active_patterns:
            while outflow[pattern] < capacity[pattern] and (
                path := _find_augmenting_path(pattern, flow, remaining_quotas)
            ):
                outflow[pattern] += _augment(
                    path, capacity[pattern] - outflow[pattern], flow, remaining_quotas
                )
        # A pattern with no augmenting path cannot gain one later, so drop it.
        active_patterns = [
            pattern
            for pattern in active_patterns
            if outflow[pattern] == capacity[pattern]
        ]
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter[Pattern]],
    remaining_quotas: Mapping[Source, int],
) -> list[tuple[Pattern, Source]] | None:
    """Return the shortest path of (pattern, source) arcs to a source with remaining quota, or None."""
    queue = deque([(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        _, source = path[-1]
        if remaining_quotas[source]:
            return path
        for pattern in +flow[source]:
            queue.extend(
                [*path, (pattern, next_source)]
                for next_source in pattern
                if next_source not in visited
            )
            visited.update(pattern)
    return None


def _augment(
    path: list[tuple[Pattern, Source]],
    capacity: int,
    flow: Mapping[Source, Counter[Pattern]],
    remaining_quotas: dict[Source, int],
) -> int:
    _, last_source = path[-1]
    reverse_arcs = [(pattern, source) for (_, source), (pattern, _) in pairwise(path)]
    bottleneck = min(
        capacity,
        remaining_quotas[last_source],
        *(flow[source][pattern] for pattern, source in reverse_arcs),
    )
    for pattern, source in path:
        flow[source][pattern] += bottleneck
    for pattern, source in reverse_arcs:
        flow[source][pattern] -= bottleneck
    remaining_quotas[last_source] -= bottleneck
    return bottleneck
