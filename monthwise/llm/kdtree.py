"""A k-d tree over bounding boxes of count vectors, with batched range queries."""

from collections.abc import Iterator

import numpy as np

from monthwise.llm.batches import concat_ranges

ITEMS_PER_LEAF = 3
CELLS_AT_ONCE = 1 << 20


class KdTree:
    """Index of axis-aligned boxes from ``lows`` to ``highs``. A point is a zero-extent box.

    Each node splits its items at the mean of the highest-variance axis and stores their minimum
    bounding box. Individual items are stored as children of the leaves.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        centres = lows.astype(float) + highs
        node_items, first_child = [np.arange(len(lows))], []
        for items in node_items:
            first_child.append(len(node_items))
            if len(items) > 1:
                node_items += _split_node(items, centres)
        self._first_child = np.array(first_child)
        self._n_children = np.diff(first_child, append=len(node_items))
        self._item = np.array([items[0] for items in node_items])
        self._lows, self._highs = lows[self._item], highs[self._item]
        for node in np.flatnonzero(self._n_children):
            self._lows[node] = lows[node_items[node]].min(axis=0)
            self._highs[node] = highs[node_items[node]].max(axis=0)

    def within(
        self, points: np.ndarray, fewer: int, more: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(point indices, item indices)`` for all pairs within range.

        An item is in range if the point can be moved into its box by subtracting at most ``fewer``
        from its counts and adding at most ``more``. This region is a subset of the L1 ball of
        radius ``fewer + more``. Out-of-range subtrees are pruned.
        """
        batch_size = max(1, CELLS_AT_ONCE // points.shape[1])
        stack = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > batch_size:
                stack.append((query_ids[batch_size:], nodes[batch_size:]))
                query_ids = query_ids[:batch_size]
                nodes = nodes[:batch_size]
            query_points = points[query_ids]
            excess = np.maximum(query_points - self._highs[nodes], 0).sum(axis=1)
            deficit = np.maximum(self._lows[nodes] - query_points, 0).sum(axis=1)
            in_range = (excess <= fewer) & (deficit <= more)
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            n_children = self._n_children[nodes]
            if not n_children.all():
                yield query_ids[n_children == 0], self._item[nodes[n_children == 0]]
            if n_children.any():
                children = concat_ranges(self._first_child[nodes], n_children)
                stack.append((np.repeat(query_ids, n_children), children))


def _split_node(items: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Partition a node's items into two children, or one child per item if it is a leaf."""
    if len(items) > ITEMS_PER_LEAF:
        values = centres[items, centres[items].var(axis=0).argmax()]
        is_left = values <= values.mean()
        if not is_left.all():
            return [items[is_left], items[~is_left]]
    return list(items[:, None])
