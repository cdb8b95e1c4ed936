"""A hierarchical navigable small-world graph over unit vectors, built and searched in blocks.

Each vector is linked to a few near ones that lie in different directions.  A sixteenth
of the vectors of a layer also stand in the next one, so a search starts with long steps
and ends with short ones.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
_CANDIDATES = 32
_EXPAND = 4


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        self.level = np.minimum(rng.geometric(15 / 16, n) - 1, 4) if n else np.zeros(0, int)
        self.layers = [np.full((n, LINKS), -1, np.int32) for _ in range(int(self.level.max(initial=0)) + 1)]
        self.entry = [np.flatnonzero(self.level >= k)[:1] for k in range(len(self.layers))]
        done = 0
        while done < n:
            size = min(n, done + max(512, min(done, 2048)))
            self._insert(np.arange(done, size), done)
            done = size

    def _insert(self, new: np.ndarray, known: int) -> None:
        start = None
        for k in range(len(self.layers) - 1, -1, -1):
            member = self.level[new] >= k
            ids = None
            if known and self.entry[k][0] < known:
                if start is None:
                    start = np.repeat(self.entry[k][None, :], len(new), 0)
                ids, _ = self._beam(self.vectors[new], k, start, _CANDIDATES if member.any() else 8)
                start = ids[:, :8]
            own = new[member]
            if not len(own):
                continue
            near = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(near, -2)
            take = min(_CANDIDATES, len(own) - 1)
            inside = own[np.argpartition(-near, take - 1, 1)[:, :take]] if take > 0 else np.zeros((len(own), 0), int)
            around = inside if ids is None else np.concatenate([ids[member], inside], 1)
            self.layers[k][own] = self._choose(own, around)
            self._link_back(k, own)

    def _choose(self, own: np.ndarray, around: np.ndarray) -> np.ndarray:
        """From the candidates of each vector, near ones that aren't nearer to one already chosen; then the nearest of the rest."""
        n, out = len(own), np.full((len(own), LINKS), -1, np.int32)
        if not around.shape[1]:
            return out
        near = np.einsum("nd,ncd->nc", self.vectors[own], self.vectors[around])
        near[(around < 0) | (around == own[:, None])] = -3
        order = np.argsort(-near, 1)[:, :2 * _CANDIDATES]
        around, near = np.take_along_axis(around, order, 1), np.take_along_axis(near, order, 1)
        part = self.vectors[around]
        between = part @ part.transpose(0, 2, 1)
        chosen = np.zeros(around.shape, bool)
        repeated = np.zeros(around.shape, bool)
        for c in range(around.shape[1]):
            repeated[:, c] = (around[:, :c] == around[:, c:c + 1]).any(1) | (near[:, c] <= -3)
            covered = (chosen[:, :c] & (between[:, c, :c] > near[:, c:c + 1])).any(1)
            chosen[:, c] = ~covered & ~repeated[:, c] & (chosen.sum(1) < LINKS)
        order = np.argsort(np.where(chosen, 0, np.where(repeated, 2, 1)), 1, kind="stable")[:, :LINKS]
        found = np.where(np.take_along_axis(repeated, order, 1), -1, np.take_along_axis(around, order, 1))
        out[:n, :found.shape[1]] = found
        return out

    def _link_back(self, k: int, own: np.ndarray) -> None:
        layer = self.layers[k]
        source, target = np.repeat(own, LINKS), layer[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        width = min(int(count.max()), 3 * LINKS)
        column = np.arange(len(target)) - np.repeat(first, count)
        extra = np.full((len(nodes), width), -1, np.int32)
        fits = column < width
        extra[np.repeat(np.arange(len(nodes)), count)[fits], column[fits]] = source[fits]
        for low in range(0, len(nodes), 512):
            part = nodes[low:low + 512]
            layer[part] = self._choose(part, np.concatenate([layer[part], extra[low:low + 512]], 1))

    def _beam(self, queries: np.ndarray, k: int, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a walk through layer ``k`` meets, nearest first."""
        n = len(queries)
        ids = np.full((n, width), -1, np.int64)
        near = np.full((n, width), -3, np.float32)
        seen = np.ones((n, width), bool)
        ids, near, seen = self._merge(queries, ids, near, seen, start)
        active = np.arange(n)
        while len(active):
            worth = np.where(seen[active], -3, near[active])
            step = min(_EXPAND, width)
            pick = np.argpartition(-worth, step - 1, 1)[:, :step]
            open_ = np.take_along_axis(worth, pick, 1) > -3
            go = open_.any(1)
            active, pick, open_ = active[go], pick[go], open_[go]
            if not len(active):
                break
            nodes = np.where(open_, np.take_along_axis(ids[active], pick, 1), -1)
            mark = seen[active]
            np.put_along_axis(mark, pick, True, 1)
            around = np.where(nodes[:, :, None] >= 0, self.layers[k][nodes], -1).reshape(len(active), -1)
            ids[active], near[active], seen[active] = self._merge(queries[active], ids[active], near[active], mark, around)
        return ids, near

    def _merge(self, queries, ids, near, seen, around):
        around = np.sort(around, 1)
        bad = around < 0
        bad[:, 1:] |= around[:, 1:] == around[:, :-1]
        new = np.einsum("nd,ncd->nc", queries, self.vectors[around]).astype(np.float32)
        # Only what clearly beats the worst kept one can be new to the beam; those few are held against it.
        # The margin is above rounding, so that two equally near vectors can't take turns for ever.
        bad |= new <= near[:, -1:] + 1e-6
        row, col = np.nonzero(~bad)
        bad[row, col] = (ids[row] == around[row, col][:, None]).any(1)
        new[bad] = -3
        all_ids, all_near = np.concatenate([ids, around], 1), np.concatenate([near, new], 1)
        all_seen = np.concatenate([seen, bad], 1)
        order = np.argsort(-all_near, 1, kind="stable")[:, :ids.shape[1]]
        return tuple(np.take_along_axis(x, order, 1) for x in (all_ids, all_near, all_seen))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of about the ``width`` nearest vectors of each query; -1 and -3 where there are fewer."""
        queries = queries.astype(np.float32)
        if 8 * width >= len(self.vectors):  # such a beam meets nearly all vectors anyway
            near = queries @ self.vectors.T
            ids = np.argsort(-near, 1)[:, :width]
            return ids, np.take_along_axis(near, ids, 1)
        start = np.repeat(self.entry[-1][None, :], len(queries), 0)
        for k in range(len(self.layers) - 1, 0, -1):
            start, _ = self._beam(queries, k, start, 8)
        return self._beam(queries, 0, start, width)
