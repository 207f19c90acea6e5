"""A single-layer Vamana graph index over one shard of unit vectors (Subramanya et al., 2019).

All operations are vectorized. An adjacency matrix has one row of neighbour IDs per vector, padded
with a sentinel ID equal to the number of vectors, plus an extra row for the sentinel itself.
"""

import numpy as np

from deskroute.llm.arrays import smallest_k_per_row, concat_ranges, run_offsets

# Prune a candidate if a selected neighbour is closer to it than the node is, by this factor.
ALPHA = 1.2

_MEDOIDS = 8
_ROWS_PER_BATCH = 512

# Sized so that the vectors for one batch of pairs fit in the CPU cache.
_PAIRS_PER_BATCH = 2**10

_MAX_DISTANCE_ENTRY = 0x7FFFFFFF << 32

# Number of nearest results that seed range expansion, even if they are out of range.
_NEAREST_EXPANDED = 4


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cluster_centres(
    points: np.ndarray, num_clusters: int, iterations: int = 5
) -> np.ndarray:
    """Run spherical k-means, seeded with the first points. The input should be shuffled."""
    centroids = points[np.arange(num_clusters) % len(points)]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = unit_vectors(sums[non_empty])
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the nodes nearest to a few cluster centroids."""
    return np.unique((cluster_centres(points, _MEDOIDS) @ points.T).argmax(axis=1))


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph in batches of increasing size: search, prune, then add reverse edges."""
    points, size = points.astype(np.float32), len(points)
    graph = np.full((size + 1, degree), size)
    medoids = find_medoids(points)
    order = np.concatenate([medoids, np.setdiff1d(np.arange(size), medoids)])
    inserted = 0
    while inserted < size:
        batch = order[
            inserted : inserted + min(max(inserted // 2, len(medoids)), _ROWS_PER_BATCH)
        ]
        start_nodes = np.tile(medoids, (len(batch), 1))
        neighbours = greedy_search(points, graph, points[batch], start_nodes, beam)
        graph[batch] = robust_prune(points, batch, neighbours, degree)

        rows, slots = np.nonzero(graph[batch] < size)
        sources = batch[rows]
        targets = graph[batch[rows], slots]
        nearest = smallest_k_per_row(
            targets, -_cosine_similarities(points, sources, points, targets), degree
        )
        affected_nodes = np.unique(targets)
        incoming = build_adjacency(targets[nearest], sources[nearest], size)[
            affected_nodes
        ]
        candidates = np.hstack([graph[affected_nodes], incoming])
        graph[affected_nodes] = robust_prune(points, affected_nodes, candidates, degree)
        inserted += len(batch)
    return graph


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Build a padded adjacency matrix from an edge list sorted by source."""
    degrees = np.diff(run_offsets(sources))
    graph = np.full((num_nodes + 1, degrees.max(initial=1)), num_nodes)
    graph[sources, concat_ranges(0, degrees)] = targets
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and prune those it occludes."""
    neighbours = np.full((len(nodes), degree), len(points))
    for start in range(0, len(nodes), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        pool = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        vectors = points.take(pool, axis=0, mode="clip")
        dist = 1 - (vectors @ points[nodes[batch], :, None])[..., 0]
        occludes = ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) < dist[:, None]
        dist[(pool == len(points)) | (pool == nodes[batch, None])] = np.inf
        for slot in range(min(degree, pool.shape[1])):
            nearest = dist.argmin(axis=1)
            selected = pool[rows, nearest]
            neighbours[batch, slot] = np.where(
                dist[rows, nearest] < np.inf, selected, len(points)
            )
            dist[occludes[rows, nearest] | (pool == selected[:, None])] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found for each query by best-first search.

    Each beam entry is packed into one integer so that a plain sort orders the beam. From the high
    bits to the low bits, it holds the distance, the node ID and a not-yet-expanded flag.
    """
    sentinel = len(points)
    width = min(beam, len(points))
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    visited = visited.ravel()
    empty_entry = _MAX_DISTANCE_ENTRY | sentinel << 1
    beams = np.full((len(queries), width), empty_entry)
    active = np.arange(len(queries))
    entries = beams
    candidates = start_nodes
    while len(active):
        flat_indices = (active[:, None] * (sentinel + 1) + candidates).ravel()
        unvisited = np.flatnonzero(~visited[flat_indices])
        visited[flat_indices[unvisited]] = True
        nodes = candidates.ravel()[unvisited]
        dist = 2 - _cosine_similarities(
            queries, active[unvisited // candidates.shape[1]], points, nodes
        )
        new_entries = np.full(candidates.size, empty_entry)
        new_entries[unvisited] = (
            dist.view(np.int32).astype(np.int64) << 32 | nodes << 1 | 1
        )
        entries = np.sort(np.hstack([entries, new_entries.reshape(candidates.shape)]))[
            :, :width
        ]

        nearest_open = np.arange(len(active)), (entries & 1).argmax(axis=1)
        selected = entries[nearest_open]
        entries[nearest_open] &= ~1
        has_open = selected & 1 == 1
        beams[active[~has_open]] = entries[~has_open]
        active = active[has_open]
        entries = entries[has_open]
        candidates = graph[_decode_node_ids(selected[has_open])]
    return _decode_node_ids(beams)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with float64 cosine >= ``threshold``.

    A greedy search from the medoids finds seed nodes near each query. The query's own node is also
    a seed unless it is the padding sentinel. The search then expands along edges in both directions
    until it finds no new points in range, so the beam width does not limit the number of results.
    """
    size = len(points)
    points_f32 = points.astype(np.float32)
    medoids = find_medoids(points)
    adjacent = np.zeros((size + 1, size + 1), bool)
    adjacent[np.arange(size + 1)[:, None], graph] = True
    adjacent = (adjacent | adjacent.T | np.eye(size + 1, dtype=bool))[:, :size]
    adjacent[size] = False
    matches = np.zeros((len(queries), size), bool)
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        query_batch = queries[batch]
        start_nodes = np.tile(medoids, (len(query_batch), 1))
        nearest = greedy_search(
            points_f32, graph, query_batch.astype(np.float32), start_nodes, beam
        )
        seeds = np.column_stack([nearest[:, :_NEAREST_EXPANDED], query_nodes[batch]])
        rows = np.arange(len(query_batch))
        reached = adjacent[seeds].any(axis=1)
        visited = np.zeros_like(reached)
        while len(rows):
            query_idx, node_idx = np.divmod(
                np.flatnonzero(reached & ~visited[rows]), size
            )
            visited[rows] |= reached
            frontier = np.zeros_like(reached)
            frontier[query_idx, node_idx] = (
                _cosine_similarities(query_batch, rows[query_idx], points, node_idx)
                >= threshold
            )
            matches[start + rows] |= frontier
            active = frontier.any(axis=1)
            nodes = frontier.any(axis=0)
            sources = frontier[active][:, nodes].astype(np.float32)
            rows = rows[active]
            reached = sources @ adjacent[:size][nodes].astype(np.float32) > 0
    return matches


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
):
    """Compute the cosine similarity of each indexed pair of left and right unit vectors."""
    cosines = np.zeros(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return cosines
