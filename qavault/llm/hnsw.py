"""A hierarchical navigable small-world (HNSW) graph for inner product search, in flat arrays.

See Malkov and Yashunin, IEEE TPAMI 42(4), 2020. Searches and inserts are batched so that they can
be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
# Number of searches per batch. Each search needs one byte per node for its visited mask.
BATCH = 256


@dataclass
class Graph:
    """An HNSW graph; ``layers[l][n]`` holds node ``n``'s neighbours in layer ``l``, padded with -1.

    Each layer's nodes are a prefix of the layer below, so node 0 is the entry point to every layer.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph. ``points`` must be in random order, as position determines level."""
        shapes = _layer_shapes(len(points), degree)
        graph = cls(points, [np.full(shape, NO_NODE, np.int32) for shape in shapes])
        start = 1
        while start < len(points):
            stop = min(len(points), 2 * start, start + BATCH)
            graph._insert(np.arange(start, stop), degree, beam)
            start = stop
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        """Rebuild a graph from the output of :meth:`flat_neighbours`."""
        shapes = _layer_shapes(len(points), degree)
        layers = np.split(
            neighbours, np.cumsum([size * width for size, width in shapes])[:-1]
        )
        return cls(
            points, [layer.reshape(shape) for layer, shape in zip(layers, shapes)]
        )

    def flat_neighbours(self) -> np.ndarray:
        """Flatten all layers into one array, bottom layer first."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, padded with -1."""
        results = []
        for start in range(0, len(queries), BATCH):
            batch = queries[start : start + BATCH]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, _ = self._search_layer(level, batch, nodes, 1 if level else beam)
            results.append(nodes)
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with its row of nodes; ``NO_NODE`` scores -inf."""
        products = self.points.take(nodes, axis=0) @ queries[:, :, None]
        return np.where(nodes == NO_NODE, -np.inf, products[:, :, 0])

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's best unexpanded node until none remain; return nodes and scores."""
        layer = self.layers[level]
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra column is indexed by the NO_NODE sentinel (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best_idx = np.where(unexpanded[active], scores[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, best_idx] = False
            neighbours = layer[nodes[active, best_idx]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbours = np.where(is_new, neighbours, NO_NODE)
            all_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_idx = np.argpartition(all_scores, -beam, axis=1)[:, -beam:]
            top_idx += np.arange(len(active))[:, None] * all_scores.shape[1]
            scores[active] = all_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(top_idx)
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            layer_nodes = new_nodes[new_nodes < len(self.layers[level])]
            beam_width = beam if len(layer_nodes) else 1
            nearest, _ = self._search_layer(
                level, self.points[new_nodes], nearest, beam_width
            )
            if len(layer_nodes):
                # Nodes in the same batch cannot reach each other yet, so add them as candidates.
                batch_peers = np.where(
                    layer_nodes[:, None] == layer_nodes, NO_NODE, layer_nodes
                )
                candidates = np.hstack([nearest[: len(layer_nodes)], batch_peers])
                neighbours = self._choose(layer_nodes, candidates, degree, beam)
                self.layers[level][layer_nodes, :degree] = neighbours
                self._link_back(self.layers[level], layer_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that exceed the max degree."""
        is_mutual = (layer[neighbours] == new_nodes[:, None, None]).any(axis=2)
        sources, slots = np.nonzero((neighbours != NO_NODE) & ~is_mutual)
        order = np.argsort(neighbours[sources, slots], kind="stable")
        sources, targets = new_nodes[sources[order]], neighbours[sources, slots][order]
        edge_rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        width = layer.shape[1]
        # Add each node's new edges in chunks so that hub nodes do not widen the arrays.
        step = max(1, width // 4)
        for start in range(0, edge_rank.max(initial=-1) + 1, step):
            in_chunk = (edge_rank >= start) & (edge_rank < start + step)
            nodes, rows = np.unique(targets[in_chunk], return_inverse=True)
            candidates = np.hstack(
                [layer[nodes], np.full((len(nodes), step), NO_NODE, np.int32)]
            )
            candidates[rows, width + edge_rank[in_chunk] - start] = sources[in_chunk]
            candidates = np.sort(candidates, axis=1)[:, ::-1]
            layer[nodes] = candidates[:, :width]
            prune = candidates[:, width] != NO_NODE
            layer[nodes[prune]] = self._choose(
                nodes[prune], candidates[prune], width, width + step
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int, limit: int
    ) -> np.ndarray:
        """Select ``k`` neighbours for each node from its nearest ``limit`` candidates.

        A candidate closer to an already selected neighbour than to the node is redundant and is
        only used to fill otherwise empty slots. This preserves edges between clusters.
        """
        scores = self._scores(self.points[nodes], candidates)
        order = np.argsort(-scores, axis=1)[:, :limit]
        candidates, scores = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, scores)
        )
        points = self.points.take(candidates, axis=0)
        dominates = points @ points.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected = ~is_pruned[:, i, None]
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & is_selected
        selected_idx = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, selected_idx, axis=1)


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, max degree) per layer. Each layer shrinks by a factor of ``degree``."""
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes
