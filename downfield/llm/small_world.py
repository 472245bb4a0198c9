"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every vector is in the lowest layer and in each further one with a fixed
probability. In each layer, vectors link to near ones in different
directions. A search starts among the few vectors of the top layer and
carries the best ones down; in the lowest layer a beam of the best vectors so
far is widened by their neighbours until it has nothing new to visit.
"""

from __future__ import annotations

import numpy as np

# Links of a vector in a layer, share of vectors in the next layer, and vectors of the top layer at most.
LINKS, UPWARDS, TOP = 16, 1 / 16, 256
BUILD_BEAM = 48
TOGETHER = 2048


def _spread(vectors: np.ndarray, centres: np.ndarray, ids: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """From each row of candidates (best first, -1: none) those that are closer to the centre than to any one chosen."""
    found = vectors[ids]
    among = np.einsum("qid,qjd->qij", found, found, optimize=True)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        hidden = (chosen & (among[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = (ids[:, k] >= 0) & ~hidden & (chosen.sum(1) < links)
    # Free places go to the nearest of the rest, so that dense groups hang together.
    rank = np.argsort(np.where(chosen, 0, 1) + np.where(ids < 0, 2, 0), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(ids, rank, 1)


class Layer:
    """Links between the vectors named by `members` (indexes into all vectors)."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, links: np.ndarray | None = None):
        self.vectors, self.members = vectors[members], members
        self.links = np.full((len(members), 2 * LINKS), -1, np.int32) if links is None else links
        if links is None:
            self._build()

    def _build(self) -> None:
        done = 0
        while done < len(self.members):
            new = np.arange(done, min(len(self.members), max(TOP, min(2 * done, done + TOGETHER))))
            queries = self.vectors[new]
            near = queries @ queries.T
            near[np.triu_indices(len(new))] = -2
            width = min(BUILD_BEAM, len(new))
            ids = np.argpartition(-near, width - 1, axis=1)[:, :width]
            near = np.take_along_axis(near, ids, 1)
            ids = np.where(near > -2, ids + done, -1)
            if done:
                starts = np.linspace(0, done - 1, min(done, 32)).astype(np.int32)
                old, close = self.search(queries, np.tile(starts, (len(new), 1)), BUILD_BEAM)
                ids, near = np.hstack([ids, old]), np.hstack([near, close])
            order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            chosen = _spread(self.vectors, queries, ids, near, LINKS)
            self.links[new, : chosen.shape[1]] = chosen
            self._link_back(new, chosen)
            done = int(new[-1]) + 1

    def _link_back(self, new: np.ndarray, chosen: np.ndarray) -> None:
        source = np.repeat(new, chosen.shape[1])
        target = chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        # A vector may be chosen by very many; the latest few are considered.
        place = np.arange(len(target)) - np.repeat(first, counts)
        keep = place < 2 * LINKS
        offered = np.full((len(nodes), 2 * LINKS), -1, np.int32)
        offered[np.repeat(np.arange(len(nodes)), counts)[keep], place[keep]] = source[keep]
        ids = np.hstack([self.links[nodes], offered])
        for a in range(0, len(nodes), TOGETHER):
            some, centres = ids[a : a + TOGETHER], self.vectors[nodes[a : a + TOGETHER]]
            near = np.where(some >= 0, np.einsum("qd,qkd->qk", centres, self.vectors[some]), -2)
            order = np.argsort(-near, axis=1, kind="stable")
            some, near = np.take_along_axis(some, order, 1), np.take_along_axis(near, order, 1)
            self.links[nodes[a : a + TOGETHER]] = _spread(self.vectors, centres, some, near, 2 * LINKS)

    def search(self, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, best first (-1 where there are fewer), and their cosines."""
        beam = max(beam, starts.shape[1])
        ids = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -2, np.float32)
        width = starts.shape[1]
        ids[:, :width] = starts
        near[:, :width] = np.where(starts >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[starts]), -2)
        visited = ids < 0
        running = np.arange(len(queries))
        while len(running):
            some, close, seen = ids[running], near[running], visited[running]
            best = np.where(seen, -3, close).argmax(1)
            rows = np.arange(len(running))
            around = self.links[some[rows, best]]
            seen[rows, best] = True
            known = (around[:, :, None] == some[:, None, :]).any(2) | (around < 0)
            cosine = np.where(known, -2, np.einsum("qd,qkd->qk", queries[running], self.vectors[around]))
            some, close = np.hstack([some, np.where(known, -1, around)]), np.hstack([close, cosine])
            seen = np.hstack([seen, known])
            top = np.argpartition(-close, beam - 1, axis=1)[:, :beam]
            ids[running], near[running] = np.take_along_axis(some, top, 1), np.take_along_axis(close, top, 1)
            visited[running] = np.take_along_axis(seen, top, 1)
            running = running[~visited[running].all(1)]
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class SmallWorld:
    """The layers over one shard's vectors, lowest first."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]] | None = None):
        if layers is None:
            random, members, layers = np.random.default_rng(len(vectors)), np.arange(len(vectors)), []
            while True:
                layers.append((members, None))
                if len(members) <= TOP:
                    break
                members = np.sort(random.choice(members, max(1, int(len(members) * UPWARDS)), replace=False))
        self.layers = [Layer(vectors, members, links) for members, links in layers]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """As Layer.search, with indexes into all vectors."""
        found = []
        for a in range(0, len(queries), TOGETHER):
            some, top = queries[a : a + TOGETHER], self.layers[-1]
            near = some @ top.vectors.T
            width = min(8, near.shape[1])
            starts = top.members[np.argpartition(-near, width - 1, axis=1)[:, :width]]
            for layer in reversed(self.layers[:-1]):
                wide = beam if layer is self.layers[0] else 8
                local, close = layer.search(some, np.searchsorted(layer.members, starts).astype(np.int32), wide)
                starts = np.where(local >= 0, layer.members[local], -1)
                if layer is not self.layers[0]:
                    starts = np.where(starts < 0, starts[:, :1], starts)
            if len(self.layers) == 1:
                order = np.argsort(-near, axis=1)[:, :beam]
                starts, close = order, np.take_along_axis(near, order, 1)
            found.append((starts, close))
        return tuple(np.vstack(x) for x in zip(*found, strict=True))
