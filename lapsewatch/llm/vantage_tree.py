"""A vantage-point tree over distinct 64-bit fingerprints, using Hamming distance.

Each internal node holds a vantage point and a radius: points within the radius lie in its first
subtree, the others in its second. By the triangle inequality, a query at distance ``d`` from the
vantage point has its neighbours at ``d - max_distance`` to ``d + max_distance``, so subtrees
outside that range are pruned (Yianilos, "Data structures and algorithms for nearest neighbor
search", 1993).
"""

from collections.abc import Iterator

import numpy as np

from lapsewatch.llm.arrays import expand_ranges

_LEAF = -1
_QUERIES_PER_BATCH = 1024


class VantageTree:
    """An array-backed vantage-point tree. Node ``i`` covers ``points[order[start[i]:stop[i]]]``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.order = np.random.default_rng(0).permutation(np.argsort(points))
        spans = [(0, len(points))]
        nodes = []
        while len(nodes) < len(spans):
            start, stop = spans[len(nodes)]
            if stop - start <= leaf_size:
                nodes.append((0, 0, _LEAF))
                continue
            vantage, radius, n_inside = self._split(self.order[start:stop])
            nodes.append((vantage, radius, len(spans)))
            spans += [(start, start + n_inside), (start + n_inside, stop)]
        vantages, radii, first_children = zip(*nodes)
        self.vantage = np.array(vantages, np.uint64)
        self.radius = np.array(radii, np.int16)
        self.first_child = np.array(first_children)
        self.start, self.stop = np.array(spans).T

    def _split(self, point_idx: np.ndarray) -> tuple[int, int, int]:
        """Partition in place, nearer half first; return the vantage point, radius and its size."""
        vantage = self.points[point_idx[len(point_idx) // 2]]
        distances = np.bitwise_count(self.points[point_idx] ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(point_idx)).argmin())
        point_idx[:] = point_idx[np.argsort(distances > radius, kind="stable")]
        return int(vantage), radius, int(cumulative_counts[radius])

    def leaves_within(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf) pairs that may contain a match within ``max_distance``."""
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), int)
        leaf_query_idx = [query_idx[:0]]
        leaves = [nodes[:0]]
        while len(query_idx):
            children = self.first_child[nodes]
            is_leaf = children == _LEAF
            leaf_query_idx.append(query_idx[is_leaf])
            leaves.append(nodes[is_leaf])
            margin = (
                np.bitwise_count(queries[query_idx] ^ self.vantage[nodes])
                - self.radius[nodes]
            )
            visit_inner = ~is_leaf & (margin <= max_distance)
            visit_outer = ~is_leaf & (margin > -max_distance)
            query_idx = np.concatenate([query_idx[visit_inner], query_idx[visit_outer]])
            nodes = np.concatenate([children[visit_inner], children[visit_outer] + 1])
        return np.concatenate(leaf_query_idx), np.concatenate(leaves)

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf in which each query would be stored."""
        query_idx, leaves = self.leaves_within(queries, 0)
        return leaves[np.argsort(query_idx)]

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, point) index pairs within ``max_distance``, per batch of queries."""
        for offset in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[offset : offset + _QUERIES_PER_BATCH]
            query_idx, leaves = self.leaves_within(batch, max_distance)
            sizes = self.stop[leaves] - self.start[leaves]
            query_idx = np.repeat(query_idx, sizes)
            point_idx = self.order[expand_ranges(self.start[leaves], sizes)]
            is_match = (
                np.bitwise_count(batch[query_idx] ^ self.points[point_idx])
                <= max_distance
            )
            yield query_idx[is_match] + offset, point_idx[is_match]
