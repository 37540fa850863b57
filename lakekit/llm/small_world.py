"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import pickle

import numpy as np

#: Nodes expanded per query and step: more of them means fewer, larger array operations.
EXPAND = 4


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Each query with its own row of vectors."""
    return np.matmul(vectors, queries[:, :, None])[:, :, 0]


def _top(ids: np.ndarray, sims: np.ndarray, done: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if ids.shape[1] > k:
        at = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        return tuple(np.take_along_axis(x, at, 1) for x in (ids, sims, done))
    return ids, sims, done


class Layer:
    """One layer: its nodes and, for each, up to ``width`` neighbours (-1: none)."""

    def __init__(self, vectors: np.ndarray, width: int):
        self.vectors = vectors
        self.links = np.full((len(vectors), width), -1, np.int32)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found for each query, and their cosines; unused places have node -1."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True  # stands for "no neighbour"
        ids = entries.reshape(len(queries), -1)
        seen[rows, ids] = True
        sims = _cosines(queries, self.vectors[ids])
        done = np.zeros(ids.shape, bool)
        active = np.arange(len(queries))
        out_ids = np.full((len(queries), beam), -1, np.int64)
        out_sims = np.full((len(queries), beam), -2.0, np.float32)
        while True:
            ids, sims, done = _top(ids, sims, done, beam)
            open_sims = np.where(done, -3.0, sims)
            finished = open_sims.max(1) <= -2.0
            if finished.any():
                gone = active[finished]
                out_ids[gone, : ids.shape[1]], out_sims[gone, : ids.shape[1]] = ids[finished], sims[finished]
                active, ids, sims, done, open_sims = (x[~finished] for x in (active, ids, sims, done, open_sims))
                if not len(active):
                    return out_ids, out_sims
            k = min(EXPAND, ids.shape[1])
            pick = np.argpartition(-open_sims, k - 1, axis=1)[:, :k]
            nodes = np.where(np.take_along_axis(open_sims, pick, 1) > -2.0, np.take_along_axis(ids, pick, 1), -1)
            np.put_along_axis(done, pick, True, 1)
            near = np.where(nodes[:, :, None] >= 0, self.links[nodes], -1).reshape(len(active), -1)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            seen[active[:, None], near] = True
            new = _cosines(queries[active], self.vectors[near])
            new[near < 0] = -2.0
            ids, sims = np.concatenate([ids, near], 1), np.concatenate([sims, new], 1)
            done = np.concatenate([done, near < 0], 1)

    def choose(self, base: np.ndarray, ids: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours per row: near ones first, skipping those closer to one already chosen."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, : 3 * count]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        valid = (ids >= 0) & (ids != base[:, None])
        near = self.vectors[ids]
        between = np.matmul(near, near.transpose(0, 2, 1))
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            hidden = (taken & (between[:, k] > sims[:, k, None])).any(1)
            taken[:, k] = valid[:, k] & ~hidden & (taken.sum(1) < count)
        for k in range(ids.shape[1]):  # free places go to the nearest that were skipped
            taken[:, k] |= valid[:, k] & (taken.sum(1) < count)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :count]
        return np.where(np.take_along_axis(taken, first, 1), np.take_along_axis(ids, first, 1), -1)

    def connect(self, nodes: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link new nodes to the best of their candidates, and these back to them."""
        width = self.links.shape[1]
        chosen = self.choose(nodes, ids, sims, width // 2)
        self.links[nodes, : chosen.shape[1]] = chosen
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else np.empty(0, int)
        sizes = np.diff(np.append(heads, len(target)))
        place = np.arange(len(target)) - np.repeat(heads, sizes)
        for turn in range(0, int(sizes.max(initial=0)), width):  # a node may get many new links at once
            now = (place >= turn) & (place < turn + width)
            touched, row = np.unique(target[now], return_inverse=True)
            extra = np.full((len(touched), width), -1, np.int64)
            extra[row, place[now] - turn] = source[now]
            every = np.concatenate([self.links[touched], extra], 1)
            every.sort(1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            near = _cosines(self.vectors[touched], self.vectors[every])
            near[every < 0] = -2.0
            kept = self.choose(touched, every, near, width)
            self.links[touched, : kept.shape[1]] = kept


class SmallWorld:
    """The layers of a graph, sparse ones first; the last one holds every vector."""

    def __init__(self, vectors: np.ndarray, neighbours: int = 12, beam: int = 40, seed: int = 5):
        n = len(vectors)
        level = np.floor(-np.log(np.random.default_rng(seed).random(n)) / np.log(neighbours)).astype(int)
        self.members = [np.flatnonzero(level >= k) for k in range(min(level.max(initial=0), 3), -1, -1)]
        self.layers: list[Layer] = []
        for members in self.members:
            layer = Layer(vectors[members], 2 * neighbours)
            above = np.searchsorted(members, self.members[len(self.layers) - 1]) if self.layers else np.empty(0, int)
            rest = np.setdiff1d(np.arange(len(members)), above)
            order, at = np.concatenate([above, rest]), 0
            while at < len(order):
                new = order[at:at + min(max(at, 64), 256)]
                inner = layer.vectors[new] @ layer.vectors[new].T
                k = min(len(new), beam)
                best = np.argpartition(-inner, k - 1, axis=1)[:, :k]
                ids, sims = new[best], np.take_along_axis(inner, best, 1)
                if at:
                    start = self._enter(layer.vectors[new], order[0], above)
                    found = layer.search(layer.vectors[new], start, beam)
                    ids, sims = np.concatenate([found[0], ids], 1), np.concatenate([found[1], sims], 1)
                layer.connect(new, ids, sims)
                at += len(new)
            self.layers.append(layer)

    def _enter(self, queries: np.ndarray, first: int, above: np.ndarray) -> np.ndarray:
        """Entry nodes into the layer under the finished ones, whose nodes have places ``above`` in it."""
        at = np.full(len(queries), first)
        for k, layer in enumerate(self.layers):
            ids, sims = layer.search(queries, at if k else np.zeros(len(queries), int), 4)
            best = np.take_along_axis(ids, sims.argmax(1)[:, None], 1)[:, 0]
            last = k + 1 == len(self.layers)
            at = above[best] if last else np.searchsorted(self.members[k + 1], self.members[k][best])
        return at

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors found for each query, and their cosines."""
        at = np.zeros(len(queries), int)
        for k, layer in enumerate(self.layers[:-1]):
            ids, sims = layer.search(queries, at, 4)
            best = np.take_along_axis(ids, sims.argmax(1)[:, None], 1)[:, 0]
            at = np.searchsorted(self.members[k + 1], self.members[k][best])
        return self.layers[-1].search(queries, at, beam)

    def dumps(self) -> bytes:
        """The graph as bytes for ``loads``; the vectors of upper layers are left out."""
        return pickle.dumps((self.members, [x.links for x in self.layers]), protocol=5)

    @classmethod
    def loads(cls, data: bytes, vectors: np.ndarray) -> SmallWorld:
        graph = cls.__new__(cls)
        graph.members, links = pickle.loads(data)
        graph.layers = []
        for members, table in zip(graph.members, links, strict=True):
            layer = Layer.__new__(Layer)
            layer.vectors, layer.links = vectors[members], table
            graph.layers.append(layer)
        return graph
