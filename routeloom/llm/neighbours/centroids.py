"""The in-memory part of the index: balanced centroids and a nearest neighbour graph for searching them."""

import heapq
import math

import numpy as np

_BRANCHING_FACTOR = 32
_LLOYD_STEPS = 10
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 32
_CALIBRATION_QUERIES = 512
# A vector is replicated to lists whose centroids are within this multiple of its nearest centroid's distance.
_BOUNDARY_RATIO = 1.25


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    This is fast but subject to rounding error, so use it for ranking rather than for reported distances.
    """
    rows = rows - columns[0]
    columns = columns - columns[0]
    return np.maximum(
        (rows**2).sum(axis=1)[:, None]
        + (columns**2).sum(axis=1)
        - 2 * rows @ columns.T,
        0,
    )


def find_nearest_columns(
    rows: np.ndarray, columns: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of up to `k` nearest columns per row, nearest first."""
    k = min(k, len(columns))
    indices = []
    sq_distances = []
    for block in np.array_split(rows, len(rows) * len(columns) // (1 << 21) + 1):
        distances = squared_distances(block, columns)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        indices.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
        )
        sq_distances.append(np.take_along_axis(distances, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(sq_distances)


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with hierarchical balanced k-means. `sample` must contain distinct vectors in random order."""
    if num_clusters <= 1:
        return sample.mean(axis=0, keepdims=True)
    levels = math.ceil(math.log(num_clusters, _BRANCHING_FACTOR))
    centroids = sample[: max(round(num_clusters ** (1 / levels)), 2)]
    for _ in range(_LLOYD_STEPS):
        labels = _assign_under_capacity(squared_distances(sample, centroids))
        clusters = [sample[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    quotas = np.diff(
        np.round(np.cumsum([0, *map(len, clusters)]) * num_clusters / len(sample))
    ).astype(int)
    return (
        np.concatenate(
            [fit_balanced_centroids(*args) for args in zip(clusters, quotas)]
        )
        if levels > 1
        else centroids
    )


def _assign_under_capacity(distances: np.ndarray) -> np.ndarray:
    """Assign each vector to the nearest cluster with remaining capacity.

    Clusters are capped at 10% above the mean size and accept their closest candidates first.
    """
    num_rows, num_clusters = distances.shape
    labels = np.full(num_rows, -1)
    capacity = np.full(num_clusters, math.ceil(1.1 * num_rows / num_clusters))
    while len(unassigned := np.flatnonzero(labels < 0)):
        nearest = np.where(capacity > 0, distances[unassigned], np.inf).argmin(axis=1)
        for cluster in np.unique(nearest):
            candidates = unassigned[nearest == cluster]
            assigned = candidates[
                np.argsort(distances[candidates, cluster])[: capacity[cluster]]
            ]
            labels[assigned] = cluster
            capacity[cluster] -= len(assigned)
    return labels


class CentroidGraph:
    """Undirected k-NN graph of centroids, with a ring of edges between consecutive indices to keep it connected."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        adjacency = [set() for _ in centroids]
        for node, nearest in enumerate(
            find_nearest_columns(centroids, centroids, _GRAPH_DEGREE + 1)[0].tolist()
        ):
            for neighbour in (*nearest, (node + 1) % len(centroids)):
                adjacency[node].add(neighbour)
                adjacency[neighbour].add(node)
        self._links = [np.array(sorted(neighbours)) for neighbours in adjacency]

    def assign(self, vectors: np.ndarray, copies: int) -> np.ndarray:
        """Return up to `copies` list ids per vector: the nearest, then any within `_BOUNDARY_RATIO`, padded with -1."""
        list_ids, sq_distances = find_nearest_columns(vectors, self.centroids, copies)
        return np.where(
            sq_distances <= _BOUNDARY_RATIO**2 * sq_distances[:, :1], list_ids, -1
        )

    def walk(
        self, query: np.ndarray, ratio: float, beam_width: int = _BEAM_WIDTH
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search and return the visited centroids' indices and distances, nearest first.

        A centroid is expanded if it is among the `beam_width` nearest so far, or within `ratio` times the
        smallest distance.
        """
        distances = np.full(len(self.centroids), np.nan)
        frontier = []
        nearest = np.empty(0)
        to_visit = np.arange(0, len(self.centroids), math.isqrt(len(self.centroids)))
        while True:
            distances[to_visit] = np.linalg.norm(
                self.centroids[to_visit] - query, axis=1
            )
            nearest = np.sort(np.append(nearest, distances[to_visit]))[:beam_width]
            for entry in zip(distances[to_visit].tolist(), to_visit.tolist()):
                heapq.heappush(frontier, entry)
            if not frontier or frontier[0][0] > max(nearest[-1], ratio * nearest[0]):
                visited = np.flatnonzero(~np.isnan(distances))
                visited = visited[np.argsort(distances[visited], kind="stable")]
                return visited, distances[visited]
            neighbours = self._links[heapq.heappop(frontier)[1]]
            to_visit = neighbours[np.isnan(distances[neighbours])]

    def select(
        self, query: np.ndarray, ratio: float, sizes: np.ndarray, min_vectors: int
    ) -> np.ndarray:
        """Return the ids of the posting lists to probe.

        Selects lists within `ratio` times the smallest distance, then more until their total size reaches
        `min_vectors`.
        """
        beam_width = _BEAM_WIDTH
        while True:
            visited, distances = self.walk(query, ratio, beam_width)
            min_lists = np.searchsorted(np.cumsum(sizes[visited]), min_vectors) + 1
            if min_lists <= len(visited) or len(visited) == len(sizes):
                return visited[
                    : max(
                        min_lists,
                        np.searchsorted(distances, ratio * distances[0], side="right"),
                    )
                ]
            beam_width *= 4


def calibrate_ratio(
    graph: CentroidGraph,
    sample: np.ndarray,
    copies: int,
    neighbours: int,
    recall: float,
) -> float:
    """Return the smallest distance ratio at which calibration queries achieve the target `recall` on the sample."""
    queries = sample[-_CALIBRATION_QUERIES:]
    ground_truth = find_nearest_columns(queries, sample, neighbours + 1)[0][:, 1:]
    if not ground_truth.size:
        return 1.0
    list_ids = graph.assign(sample[ground_truth.ravel()], copies).reshape(
        *ground_truth.shape, -1
    )
    distances = (
        np.sqrt(squared_distances(queries, graph.centroids)) + np.finfo(np.float32).tiny
    )
    probe_radii = np.where(
        list_ids < 0,
        np.inf,
        distances[np.arange(len(queries))[:, None, None], list_ids],
    ).min(axis=2)
    return float(np.quantile(probe_radii / distances.min(axis=1)[:, None], recall))
