"""Brute-force reference implementations of operations that SQL cannot express."""

from collections import defaultdict
from collections.abc import Iterable


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def match_sequentially(requests: Iterable[tuple], candidates: Iterable[tuple]) -> dict:
    """Assign each (id, queue) request, in order, the lowest free item from (queue, item) pairs."""
    items_by_queue = group_by_key(candidates)
    assignments = {}
    assigned_items = set()
    for request_id, queue in requests:
        if available := items_by_queue[queue] - assigned_items:
            assignments[request_id] = min(available)
            assigned_items.add(min(available))
    return assignments


def enumerate_frequent_itemsets(
    basket_items: Iterable[tuple], min_support: int
) -> dict[tuple, int]:
    """Count the baskets containing each frequent itemset of size 3+, given (basket, item) pairs."""
    support_counts = {}

    def extend_itemset(prefix: tuple, candidates: list[tuple]) -> None:
        candidates = [
            (item, baskets)
            for item, baskets in candidates
            if len(baskets) >= min_support
        ]
        for i, (item, baskets) in enumerate(candidates):
            if len(prefix) >= 2:
                support_counts[*prefix, item] = len(baskets)
            extend_itemset(
                (*prefix, item),
                [
                    (other, baskets & other_baskets)
                    for other, other_baskets in candidates[i + 1 :]
                ],
            )

    extend_itemset(
        (),
        sorted(group_by_key((item, basket) for basket, item in basket_items).items()),
    )
    return support_counts
