"""M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

Each vector is augmented with a coordinate that raises its norm to the maximum, and each query with a
zero. Then ``distance^2 = |query|^2 + max_norm^2 - 2 * score``, so the highest scores are the nearest
neighbors in a metric space and the triangle inequality applies.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import batched

import numpy as np

PAGE_ENTRIES = 32
LOWEST, HIGHEST = -(2**63), 2**63 - 1

LEAF_BATCH_SIZE = 8
"""Number of sibling leaves per matrix multiplication; a single leaf is too small to amortize NumPy call overhead."""

ROUNDING_TOLERANCE = 1e-6
"""Bounds are relaxed by this fraction of the largest distance, which is well above floating-point rounding error."""

ENTRY_DTYPE = np.dtype(
    [("point", np.int32), ("child", np.int32), ("radius", float), ("to_parent", float)]
)
"""Page entry: vector index, child page index, covering radius of the subtree, and distance to the parent vector."""

ROOT, NOTHING = 0, -1


class MTree:
    """Index over ``points``, bulk-loaded into pages of ``PAGE_ENTRIES`` entries. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        sq_norms = np.square(points, dtype=float).sum(axis=1)
        self._longest_square = sq_norms.max()
        self.pages = _bulk_load(
            np.column_stack([points, np.sqrt(self._longest_square - sq_norms)])
        )
        self.n_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, neighbor IDs and scores of each query's top ``k`` matches.

        Self-matches are excluded, and ties are broken by the smaller ID.

        Queries pending on a page are scored in one matrix multiplication, skipping those whose ``k``-th
        match is already closer than the page. Pages are visited best-first by distance lower bound, except
        that each query searches its nearest subtree first. ``n_computed`` counts the inner products computed.
        """
        sq_norms = np.square(queries, dtype=float).sum(axis=1) + self._longest_square
        # Doubles add integers exactly up to 2**53; fall back to Python integers beyond that.
        dtype = float if sq_norms.max() < 2**53 else object
        queries = queries.astype(dtype)
        points = self.points.astype(dtype)
        top_k = _TopK(sq_norms, k, len(points))
        root = np.array([(NOTHING, ROOT, np.inf, 0)], ENTRY_DTYPE)
        pending = [
            _PendingQueries(
                False, 0, root, np.arange(len(queries)), np.zeros((len(queries), 1))
            )
        ]
        while pending:
            visit = heappop(pending)
            query_idx, entries = self._within_reach(visit, top_k.reach)
            if not (query_idx.size and entries.size):
                continue
            scores = queries[query_idx] @ points[entries["point"]].T
            self.n_computed += scores.size
            if entries["child"][0] != NOTHING:
                for child in self._visits_below(
                    visit,
                    entries,
                    query_idx,
                    _distance(sq_norms[query_idx, None], scores),
                ):
                    heappush(pending, child)
            else:
                not_self = self.ids[entries["point"]] != query_ids[query_idx, None]
                top_k.offer(
                    query_idx,
                    entries["point"],
                    scores if dtype is float else scores.clip(LOWEST, HIGHEST),
                    not_self,
                )
        query_idx, rank = np.nonzero(top_k.points < len(points))
        return (
            query_ids[query_idx],
            self.ids[top_k.points[query_idx, rank]],
            top_k.scores[query_idx, rank],
        )

    def _within_reach(
        self, visit: _PendingQueries, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune a visit by search radius and return the remaining query indices and page entries."""
        gaps = visit.distances - search_radii[visit.who, None]
        pages = self.pages[visit.parents["child"]]
        # Use the stored parent distances to prune entries before computing their inner products.
        in_range = pages["to_parent"] + pages["radius"] >= gaps.min(axis=0)[:, None]
        return (
            visit.who[(gaps <= visit.parents["radius"]).any(axis=1)],
            pages[in_range & (pages["point"] != NOTHING)],
        )

    def _visits_below(
        self,
        visit: _PendingQueries,
        entries: np.ndarray,
        query_idx: np.ndarray,
        distances: np.ndarray,
    ) -> Iterator[_PendingQueries]:
        """Yield visits to the child pages of ``entries``: internal pages individually and leaves in batches."""
        is_leaf = self.pages["child"][entries["child"], 0] == NOTHING
        batches = [
            *batched(np.flatnonzero(~is_leaf), 1),
            *batched(np.flatnonzero(is_leaf), LEAF_BATCH_SIZE),
        ]
        at_root = visit.parents["child"][0] == ROOT
        min_dists = distances.min(axis=1)
        for slots in map(list, batches):
            parents = entries[slots]
            parent_dists = distances[:, slots]
            lower_bounds = (parent_dists - parents["radius"]).min(axis=1)
            deferred = (
                parent_dists.min(axis=1) > min_dists
                if at_root
                else np.full(len(query_idx), visit.is_detour)
            )
            for is_deferred, mask in ((False, ~deferred), (True, deferred)):
                if mask.any():
                    yield _PendingQueries(
                        is_deferred,
                        lower_bounds[mask].min(),
                        parents,
                        query_idx[mask],
                        parent_dists[mask],
                    )


@dataclass(order=True)
class _PendingQueries:
    """Priority queue entry for a batch of queries pending on the child pages of ``parents``.

    ``who`` holds the query indices and ``distances`` their distances to the parents. Entries are ordered by
    ``is_detour`` (outside the queries' nearest subtree), then by ``at_least`` (the distance lower bound).
    """

    is_detour: bool
    at_least: float
    parents: np.ndarray = field(compare=False)
    who: np.ndarray = field(compare=False)
    distances: np.ndarray = field(compare=False)


class _TopK:
    """Running top-k points per query, best first. Empty slots hold the lowest score and an out-of-range point index.

    ``reach`` is each query's search radius; points beyond it cannot enter the top k.
    """

    def __init__(self, squares: np.ndarray, k: int, n_points: int) -> None:
        self._squares, self._no_point = squares, n_points
        self.scores = np.full((len(squares), k), LOWEST)
        self.points = np.full((len(squares), k), n_points)
        self.reach = np.full(len(squares), np.inf)

    def offer(
        self,
        query_idx: np.ndarray,
        points: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Merge ``points`` into the top k. ``scores`` and ``allowed`` have one row per query in ``query_idx``."""
        mask = allowed & (scores >= self.scores[query_idx, -1:].astype(scores.dtype))
        n_candidates = mask.sum(axis=1)
        changed = query_idx[n_candidates > 0]
        slots = np.arange(n_candidates.max()) < n_candidates[n_candidates > 0, None]
        k = self.scores.shape[1]
        all_scores = np.hstack([self.scores[changed], np.full(slots.shape, LOWEST)])
        all_points = np.hstack(
            [self.points[changed], np.full(slots.shape, self._no_point)]
        )
        all_scores[:, k:][slots], all_points[:, k:][slots] = (
            scores[mask],
            np.broadcast_to(points, mask.shape)[mask],
        )
        order = np.lexsort((all_points, ~all_scores))[:, :k]
        self.scores[changed] = np.take_along_axis(all_scores, order, axis=1)
        self.points[changed] = np.take_along_axis(all_points, order, axis=1)
        squares = self._squares[changed]
        kth_score = self.scores[changed, -1]
        self.reach[changed] = np.where(
            kth_score == LOWEST,
            np.inf,
            _distance(squares, kth_score) + ROUNDING_TOLERANCE * np.sqrt(squares),
        )


def _distance(squares: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares - 2 * scores.astype(float), 0))


def _bulk_load(augmented: np.ndarray) -> np.ndarray:
    """Build the tree from the augmented vectors and return its pages in breadth-first order."""
    pages = []
    queue = deque([(np.arange(len(augmented)), np.zeros(len(augmented)))])
    while queue:
        members, parent_dists = queue.popleft()
        page = np.full(PAGE_ENTRIES, np.array((NOTHING, NOTHING, 0, 0), ENTRY_DTYPE))
        pages.append(page)
        if len(members) <= PAGE_ENTRIES:
            page["point"][: len(members)], page["to_parent"][: len(members)] = (
                members,
                parent_dists,
            )
            continue
        for slot, cluster in enumerate(_cluster_vectors(augmented[members])):
            vectors = augmented[members[cluster]]
            pivot = (vectors @ vectors.mean(axis=0)).argmax()
            distances = np.linalg.norm(vectors - vectors[pivot], axis=1)
            page[slot] = (
                members[cluster[pivot]],
                len(pages) + len(queue),
                distances.max(),
                parent_dists[cluster[pivot]],
            )
            queue.append((members[cluster], distances))
    return np.stack(pages)


def _cluster_vectors(vectors: np.ndarray) -> list[np.ndarray]:
    """Cluster equal-norm vectors by nearest seed and return the indices in each cluster.

    Falls back to an even split if one cluster would hold nearly all the vectors.
    """
    n_clusters = min(PAGE_ENTRIES, -(-2 * len(vectors) // PAGE_ENTRIES))
    seeds = vectors[np.linspace(0, len(vectors) - 1, n_clusters).astype(int)]
    labels = np.einsum("ij,kj->ik", vectors, seeds).argmax(axis=1)
    if np.bincount(labels).max() > 0.9 * len(vectors):
        return np.array_split(np.argsort(labels, kind="stable"), n_clusters)
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]
