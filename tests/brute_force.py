"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from itertools import combinations, permutations


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for left_char in left:
        row = [previous_row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_distinct_values(pairs: Iterable[tuple]) -> dict[object, set]:
    """Return the distinct values for each key, skipping pairs with a null key or value."""
    groups = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            groups[key].add(value)
    return groups


def count_itemsets(baskets: Iterable[Collection[str]], size: int) -> Counter:
    """Count the baskets that contain each sorted itemset of the given size."""
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


def page_rank(
    baskets: Iterable[Collection[str]], iterations: int
) -> dict[str, tuple[int, float]]:
    """Return each item's degree and PageRank score, computed from the full co-occurrence matrix."""
    weights = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            weights[item][neighbour] += 1
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        contributions = {
            item: score / weights[item].total() for item, score in scores.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for item, neighbours in weights.items()
        }
    return {item: (len(weights[item]), score) for item, score in scores.items()}


def area_under_curve(labels_and_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    counts = Counter(labels_and_scores)
    concordant_pairs = negatives = 0
    for score in sorted({score for _, score in counts}):
        concordant_pairs += counts[True, score] * (negatives + counts[False, score] / 2)
        negatives += counts[False, score]
    return concordant_pairs / negatives / (counts.total() - negatives)
