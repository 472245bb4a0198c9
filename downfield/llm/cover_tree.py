"""Cover trees over a few thousand integer vectors, to assign them to their nearest entries in groups."""

from __future__ import annotations

import numpy as np

# A node's children lie within its own radius divided by this; nodes of few vectors are not divided.
SHRINK, LEAF = 1.5, 24
# Allowance for the rounding of distances.
SLACK = 1e-9


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of a to all of b."""
    most = max((int(np.abs(x).max(initial=0)) for x in (a, b)), default=0)
    # Sums of products stay whole in floating point below 2^53, where multiplying is much faster.
    kind = np.float64 if 4 * a.shape[1] * most * most < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class CoverTree:
    """Vectors in an order in which each node is a stretch that starts with the node's centre.

    `nodes` has a row per node, parents first: start, end, first child and
    number of children. `sums` are running totals of the vectors, so that the
    sum of any node is a difference of two of them.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray, nodes: np.ndarray, radius: np.ndarray):
        self.vectors, self.order, self.nodes, self.radius = vectors, order, nodes, radius
        self.sums = np.concatenate([np.zeros((1, vectors.shape[1]), np.int64), np.cumsum(vectors, axis=0)])

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        order, nodes, radius = np.arange(len(vectors)), [[0, len(vectors), 0, 0]], []
        for node in nodes:
            start, end = node[:2]
            members = order[start:end]
            distances = np.sqrt(squares(vectors[members], vectors[members[:1]])[:, 0].astype(float))
            radius.append(distances.max())
            if end - start <= LEAF or not radius[-1]:
                continue
            # Each vector not yet covered becomes a centre and covers what lies near it; the node's own centre is the first.
            group, left, near = np.empty(end - start, int), np.arange(end - start), distances <= radius[-1] / SHRINK
            node[2] = len(nodes)
            while True:
                group[left[near]] = node[3]
                node[3] += 1
                left = left[~near]
                if not len(left):
                    break
                near = np.sqrt(squares(vectors[members[left]], vectors[members[left[:1]]])[:, 0].astype(float)) <= radius[-1] / SHRINK
            order[start:end] = members[np.argsort(group, kind="stable")]
            ends = start + np.cumsum(np.bincount(group))
            nodes.extend([a, b, 0, 0] for a, b in zip([start, *ends[:-1].tolist()], ends.tolist(), strict=True))
        return cls(vectors[order], order, np.array(nodes, np.int64), np.array(radius))

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """Stretches of vectors with the same nearest entry: rows of start, end and entry; the first of equally near ones.

        If a node's centre is nearer to one entry than to any other by more
        than twice the node's radius, all its vectors are. Other nodes pass the
        question on to their children, the smallest to each vector.
        """
        found, asked = [], np.array([0])
        while len(asked):
            start, end, child, children = self.nodes[asked].T
            distances = squares(self.vectors[start], entries)
            best = distances.argmin(1)
            low = np.sqrt(distances[np.arange(len(asked)), best].astype(float))
            distances = distances.astype(float)
            distances[np.arange(len(asked)), best] = np.inf
            second = np.sqrt(distances.min(1))
            sure = (self.radius[asked] == 0) | (second - low > 2 * self.radius[asked] + SLACK * (1 + low + self.radius[asked]))
            found.append(np.column_stack([start, end, best])[sure])
            single = _stretches(start[~sure & (children == 0)], end[~sure & (children == 0)])
            found.append(np.column_stack([single, single + 1, squares(self.vectors[single], entries).argmin(1)]))
            asked = _stretches(child[~sure], (child + children)[~sure])
        return np.concatenate(found)


def _stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
