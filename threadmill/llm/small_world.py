"""Hierarchical navigable small-world graphs in numpy.

Every vector is a node of the bottom layer and, with falling odds, of the layers
above it. A search walks greedily from the top layer down and then keeps a beam
of the nearest nodes, whose neighbours it visits until none comes nearer. All
searches of a batch advance together, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 8  # chosen per new node and layer
SLOTS = 24  # links a node can hold, those chosen by later nodes included
BUILD_WIDTH = 24
LAYER_ODDS = 16  # one node in so many reaches the next layer
BATCH = 512
OPENED = 4  # nodes of a beam whose neighbours are visited in one step
SEEN_CELLS = 1 << 26  # marks of visited nodes held at once


def _spread_choice(near: np.ndarray, between: np.ndarray, most: int) -> np.ndarray:
    """Which of the candidates, nearest first, to link: those nearer to the new node than to
    a chosen one, then the nearest of the others, ``most`` in all."""
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        covered = (chosen[:, :j] & (between[:, j, :j] > near[:, j, None])).any(1)
        chosen[:, j] = ~covered & (near[:, j] > -np.inf) & (chosen[:, :j].sum(1) < most)
    left = most - chosen.sum(1, keepdims=True)
    others = ~chosen & (near > -np.inf)
    return chosen | (others & (others.cumsum(1) <= left))


class SmallWorld:
    """A graph over unit vectors; nearness is the inner product.

    ``links`` restores a graph from the arrays of an earlier one over the same
    vectors.
    """

    slots = SLOTS

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links: list[np.ndarray] = links or []  # bottom layer last; a layer holds the first nodes
        if links is None and len(vectors):
            self._build()

    def _build(self) -> None:
        sizes = [len(self.vectors)]
        while sizes[0] > BATCH:
            sizes.insert(0, sizes[0] // LAYER_ODDS)
        for size in sizes:
            upper = len(self.links[-1]) if self.links else 0
            self.links.append(np.full((size, SLOTS), -1, np.int32))
            first = 0
            while first < size:
                last = min(size, first + BATCH)
                self._insert(first, last, upper)
                first = last

    def _insert(self, first: int, last: int, upper: int) -> None:
        """Link the nodes from ``first`` to ``last`` into the newest layer, which holds all before them."""
        own = self.vectors[first:last]
        peers = own @ own.T
        np.fill_diagonal(peers, -np.inf)
        ids = np.broadcast_to(np.arange(first, last), peers.shape)
        if first:
            starts = self.descend(own) if first >= upper > 0 else np.zeros(last - first, np.int64)
            found, near = self.beam(own, starts, BUILD_WIDTH, len(self.links) - 1, first)
            best = np.argpartition(-peers, min(LINKS, peers.shape[1] - 1), 1)[:, :LINKS]
            ids = np.concatenate([found, best + first], 1)
            near = np.concatenate([near, np.take_along_axis(peers, best, 1)], 1)
        else:
            near = peers
        self._link(np.arange(first, last), ids, near, LINKS)
        # The chosen nodes link back.
        nodes = np.repeat(np.arange(first, last), SLOTS)
        to = self.links[-1][first:last].ravel()
        nodes, to = nodes[to >= 0], to[to >= 0]
        self._link_back(to, nodes)

    def _link(self, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> None:
        order = np.argsort(-near, 1)[:, :BUILD_WIDTH + LINKS]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        around = self.vectors[ids]
        chosen = _spread_choice(near, around @ around.transpose(0, 2, 1), most)
        row, column = np.nonzero(chosen)
        links = np.full((len(nodes), SLOTS), -1, np.int32)
        links[row, (chosen.cumsum(1) - 1)[row, column]] = ids[row, column]
        self.links[-1][nodes] = links

    def _link_back(self, nodes: np.ndarray, new: np.ndarray) -> None:
        layer = self.links[-1]
        known = (layer[nodes] == new[:, None]).any(1)
        nodes, new = nodes[~known], new[~known]
        order = np.argsort(nodes, kind="stable")
        nodes, new = nodes[order], new[order]
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else nodes
        place = np.arange(len(nodes)) - np.repeat(starts, np.diff(np.append(starts, len(nodes))))
        place += (layer[nodes] >= 0).sum(1)
        fits = place < SLOTS
        layer[nodes[fits], place[fits]] = new[fits]
        # Full nodes choose again among their links and the new ones.
        over, spare = nodes[~fits], new[~fits]
        for k in range(0, len(over), SLOTS * BATCH):
            self._choose_again(over[k : k + SLOTS * BATCH], spare[k : k + SLOTS * BATCH])

    def _choose_again(self, over: np.ndarray, spare: np.ndarray) -> None:
        full, row = np.unique(over, return_inverse=True)
        near = np.einsum("ij,ij->i", self.vectors[over], self.vectors[spare])
        order = np.lexsort((-near, row))
        row, spare = row[order], spare[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < LINKS
        ids = np.concatenate([self.links[-1][full], np.full((len(full), LINKS), -1, np.int32)], 1)
        ids[row[kept], SLOTS + place[kept]] = spare[kept]
        near = np.einsum("ij,ikj->ik", self.vectors[full], self.vectors[ids])
        near[ids < 0] = -np.inf
        self._link(full, ids, near, SLOTS - LINKS)

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """A near node of the lowest finished layer above the newest for each query."""
        at = np.zeros(len(queries), np.int64)
        last = len(self.links) - 1
        for layer in range(last):
            at = self.beam(queries, at, OPENED, layer, len(self.links[layer]))[0][:, 0]
        return at

    def beam(
        self, queries: np.ndarray, starts: np.ndarray, width: int, layer: int, nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query, nearest first, and how near they are.

        Only the first ``nodes`` nodes are visited. Missing places are node 0 at minus infinity.
        """
        links, n = self.links[layer], len(queries)
        ids = np.zeros((n, width), np.int64)
        near = np.full((n, width), -np.inf, np.float32)
        opened = np.ones((n, width), bool)
        ids[:, 0], opened[:, 0] = starts, False
        near[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[starts])
        seen = np.zeros((n, nodes), bool)
        seen[np.arange(n), starts] = True
        active = np.arange(n)
        while len(active):
            closed = opened[active]
            turn = ~closed & ((~closed).cumsum(1) <= OPENED)
            opened[active] |= turn
            row, column = np.nonzero(turn)
            next_nodes = links[ids[active[row], column]]
            row = np.repeat(row, SLOTS)
            fresh = next_nodes.ravel().astype(np.int64)
            keep = fresh >= 0
            row, fresh = row[keep], fresh[keep]
            keep = ~seen[active[row], fresh]
            # Two opened nodes may share a neighbour.
            codes = np.unique(row[keep] * nodes + fresh[keep])
            row, fresh = codes // nodes, codes % nodes
            seen[active[row], fresh] = True
            close = np.einsum("ij,ij->i", queries[active[row]], self.vectors[fresh])
            better = close > near[active[row], -1]
            row, fresh, close = row[better], fresh[better], close[better]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            more = int(place.max(initial=-1)) + 1
            if more:
                rows = np.unique(row)
                slot = np.searchsorted(rows, row)
                whole = active[rows]
                all_near = np.full((len(rows), width + more), -np.inf, np.float32)
                all_ids = np.zeros((len(rows), width + more), np.int64)
                all_open = np.ones((len(rows), width + more), bool)
                all_near[:, :width], all_ids[:, :width], all_open[:, :width] = near[whole], ids[whole], opened[whole]
                all_near[slot, width + place], all_ids[slot, width + place] = close, fresh
                all_open[slot, width + place] = False
                order = np.argsort(-all_near, 1)[:, :width]
                near[whole] = np.take_along_axis(all_near, order, 1)
                ids[whole] = np.take_along_axis(all_ids, order, 1)
                opened[whole] = np.take_along_axis(all_open, order, 1)
            active = active[~opened[active].all(1)]
        return ids, near

    def batch_size(self) -> int:
        """Queries that can be searched together without marking too many visited nodes."""
        return max(1, min(2 * BATCH, SEEN_CELLS // max(1, len(self.vectors))))

    def nearest(self, queries: np.ndarray, width: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`beam` over the whole graph, from ``starts`` or the top layer."""
        at = self.descend(queries) if starts is None else starts
        return self.beam(queries, at, width, len(self.links) - 1, len(self.vectors))
