"""Construction and range search of a robust-pruned proximity graph over a shard of unit vectors.

Each adjacency row lists a node's neighbours by index. Unused slots are padded with self-loops.
"""

import numpy as np

# Prune a candidate when a selected neighbour is closer to it than the node is, by this factor.
_ALPHA = 1.2
_PAIRS_PER_BATCH = 8_192


def build_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Build the graph from pruned nearest-neighbour and random long-range edges, plus back edges."""
    num_nodes = len(vectors)
    sq_distances = np.maximum(2 - 2 * (vectors @ vectors.T), 0)
    np.fill_diagonal(sq_distances, np.inf)
    nearest = np.argpartition(sq_distances, min(2 * degree, num_nodes - 1), axis=1)[
        :, : 2 * degree
    ]
    long_range = np.random.default_rng(num_nodes).integers(
        num_nodes, size=(num_nodes, max(degree // 2, 1))
    )
    back_edges = _build_back_edges(sq_distances.argmin(axis=1))
    return np.hstack(
        (
            robust_prune(sq_distances, nearest, degree),
            robust_prune(sq_distances, long_range, degree),
            back_edges,
        )
    )


def robust_prune(
    sq_distances: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select the closest candidate and prune those it covers, vectorized over nodes."""
    nodes = np.arange(len(candidates))
    distances = sq_distances[nodes[:, None], candidates]
    neighbours = []
    for _ in range(min(degree, candidates.shape[1])):
        best = distances.argmin(axis=1)
        selected = np.where(
            np.isfinite(distances[nodes, best]), candidates[nodes, best], nodes
        )
        is_covered = (
            _ALPHA**2 * sq_distances[selected[:, None], candidates] <= distances
        )
        distances[is_covered | (candidates == selected[:, None])] = np.inf
        neighbours.append(selected)
    return np.stack(neighbours, axis=1)


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to the others."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def range_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    min_similarity: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-node mask of the matches found with at least ``min_similarity``.

    A greedy beam search moves from each query's ``entry_points`` towards the query. It then
    expands every node in range, with no limit on their number (Manohar et al., 2025).
    """
    visited = np.zeros((len(queries), len(vectors)), bool)
    in_range = np.zeros_like(visited)

    def visit(query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        row, col = np.nonzero(~visited[query_idx[:, None], nodes])
        pairs = query_idx[row], nodes[row, col]
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[row, col] = dot_products(queries, vectors, *pairs)
        visited[pairs], in_range[pairs] = True, scores[row, col] >= min_similarity
        return scores

    query_idx, nodes = np.arange(len(queries)), entry_points
    scores = visit(query_idx, nodes)
    in_frontier = np.isfinite(scores)
    while (active := in_frontier.any(axis=1)).any():
        query_idx, nodes, scores, in_frontier = (
            arr[active] for arr in (query_idx, nodes, scores, in_frontier)
        )
        best = np.arange(len(query_idx)), np.where(in_frontier, scores, -np.inf).argmax(
            axis=1
        )
        in_frontier[best] = False
        neighbours = adjacency[nodes[best]]
        neighbour_scores = visit(query_idx, neighbours)
        nodes, scores = np.hstack((nodes, neighbours)), np.hstack(
            (scores, neighbour_scores)
        )
        in_frontier = np.hstack((in_frontier, np.isfinite(neighbour_scores)))
        top = (
            np.arange(len(query_idx))[:, None],
            np.argsort(-scores, axis=1)[:, :beam_width],
        )
        nodes, scores, in_frontier = nodes[top], scores[top], in_frontier[top]

    query_idx, node_idx = np.nonzero(in_range)
    while len(query_idx):
        reached = np.zeros_like(visited)
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            reached[query_idx[batch, None], adjacency[node_idx[batch]]] = True
        query_idx, node_idx = np.nonzero(reached & ~visited)
        visited |= reached
        is_match = dot_products(queries, vectors, query_idx, node_idx) >= min_similarity
        query_idx, node_idx = query_idx[is_match], node_idx[is_match]
        in_range[query_idx, node_idx] = True
    return in_range


def dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for every i."""
    products = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return products


def _build_back_edges(nearest: np.ndarray) -> np.ndarray:
    """Build two edges per node so that every node is reachable from its nearest neighbour.

    Nodes on the boundary of a dense cluster get no incoming edges. Plain reverse edges would give
    its centre unbounded degree, so nodes with the same nearest neighbour form a linked list
    starting at that neighbour (first child, next sibling).
    """
    nodes = np.arange(len(nearest))
    order = np.argsort(nearest, kind="stable")
    parents, group_starts = np.unique(nearest[order], return_index=True)
    first_child = nodes.copy()
    next_sibling = nodes.copy()
    first_child[parents] = order[group_starts]
    has_next = nearest[order[:-1]] == nearest[order[1:]]
    next_sibling[order[:-1][has_next]] = order[1:][has_next]
    return np.stack((first_child, next_sibling), axis=1)
