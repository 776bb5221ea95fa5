"""Search one shard of a projection index: kd-tree, exact verification and early termination."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playcurve.llm.arrays import sizes_to_offsets, concat_ranges, runs

LEAF_POINTS = 64
_QUERY_BATCH_SIZE = 64
# Keeps a vector tied with the k-th best inside the search radius despite rounding error.
_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the power series of the CDF."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = np.arange(10 * degrees + 200) + degrees / 2
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(low)))
    for axis, values in enumerate(points.T[:, :, None]):
        distances += (
            np.maximum(np.maximum(low[:, axis] - values, values - high[:, axis]), 0)
            ** 2
        )
    return distances


class KdTree(NamedTuple):
    """A complete kd-tree. Node n splits ``axes[n]`` at ``cuts[n]`` into nodes 2n+1 and 2n+2."""

    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, leaf_size: float) -> tuple[KdTree, list[np.ndarray]]:
        """Split at the median of the highest-variance axis until leaves shrink to ``leaf_size``.

        Return the tree and the point indices in each leaf.
        """
        axes = []
        cuts = []
        leaves = [np.arange(len(points))]
        while len(points) / len(leaves) > max(leaf_size, 2):
            parents, leaves = leaves, []
            for indices in parents:
                axes.append(points[indices].var(axis=0).argmax())
                sorted_indices = indices[
                    np.argsort(points[indices, axes[-1]], kind="stable")
                ]
                leaves += np.split(sorted_indices, [len(indices) // 2])
                cuts.append(points[leaves[-1][0], axes[-1]])
        return KdTree(np.array(axes, int), np.array(cuts)), leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)

    def leaves_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaves that intersect the ball around ``point``, pruning other subtrees."""
        nodes = np.zeros(1, int)
        axis_distances = np.zeros((1, len(point)))
        for _ in range(len(self.axes).bit_length()):
            delta = point[self.axes[nodes]] - self.cuts[nodes]
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(nodes)), self.axes[nodes]] = delta**2
            in_radius = far_distances.sum(axis=1) <= squared_radius
            near = 2 * nodes + 1 + (delta >= 0)
            far = 2 * nodes + 1 + (delta < 0)
            nodes = np.append(near, far[in_radius])
            axis_distances = np.concatenate((axis_distances, far_distances[in_radius]))
        return nodes - len(self.axes)


class ProjectedVectors(NamedTuple):
    """Vectors with their L2 norms (``lengths``) and projected unit vectors (``points``)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    points: np.ndarray

    def take(self, rows: np.ndarray | slice) -> ProjectedVectors:
        return ProjectedVectors(*(field[rows] for field in self))


@dataclass(frozen=True)
class Projection:
    """A Gaussian (2-stable) random projection to a small number of ``dimensions``.

    The ratio of projected to original squared distance follows a chi-square distribution with
    ``dimensions`` degrees of freedom. ``quantile`` is the ratio at which a search stops.
    """

    dimensions: int
    quantile: float
    seed: int

    def read(
        self, ids: pa.Array, embeddings: pa.Array, width: int = 0
    ) -> ProjectedVectors:
        """Project embeddings, zero-padding them to a common size of at least ``width``."""
        sizes = embeddings.value_lengths().to_numpy()
        values = np.zeros((len(sizes), max(sizes.max(), width)))
        values[np.arange(values.shape[1]) < sizes[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(_dots(values, values))
        matrix = np.random.default_rng(self.seed).normal(
            size=(values.shape[1], self.dimensions)
        )
        return ProjectedVectors(
            ids.to_numpy(), values, norms, values @ matrix / norms[:, None]
        )

    def squared_radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which a higher cosine is unlikely."""
        return self.quantile * (2 - 2 * cosines + _TOLERANCE)


def search_shard(
    projection: Projection,
    queries: ProjectedVectors,
    min_scores: np.ndarray,
    shard: ProjectedVectors,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` cosine scores and the corresponding vector ids.

    Scores below the query's entry in ``min_scores`` are excluded; unfilled slots score -inf.

    Each query visits the leaves of a kd-tree over the projected points, nearest first, and verifies
    candidates against the original vectors. The search radius shrinks as the k-th best score rises,
    and the search stops once the next leaf is outside it.
    """
    _, leaves = KdTree.fit(shard.points, LEAF_POINTS)
    shard, sizes = shard.take(np.concatenate(leaves)), np.array(
        [len(leaf) for leaf in leaves]
    )
    starts = sizes_to_offsets(sizes)[:-1]
    boxes = [ufunc.reduceat(shard.points, starts) for ufunc in (np.minimum, np.maximum)]
    top_scores = np.full((len(min_scores), k), -np.inf)
    ids = np.zeros((len(min_scores), k), np.int64)

    for batch_start in range(0, len(min_scores), _QUERY_BATCH_SIZE):
        batch = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(min_scores))
        )
        distances = box_distances(queries.points[batch], *boxes)
        for next_leaf in np.argsort(distances, axis=1, kind="stable").T:
            thresholds = np.maximum(min_scores, top_scores[:, -1])
            squared_radii = projection.squared_radius(thresholds)
            is_active = (
                distances[batch - batch_start, next_leaf] <= squared_radii[batch]
            )
            if not is_active.any():
                break
            leaf = next_leaf[is_active]
            query_idx = np.repeat(batch[is_active], sizes[leaf])
            row_idx = concat_ranges(starts[leaf], sizes[leaf])
            delta = queries.points[query_idx] - shard.points[row_idx]
            is_candidate = (_dots(delta, delta) <= squared_radii[query_idx]) & (
                queries.ids[query_idx] != shard.ids[row_idx]
            )
            query_idx = query_idx[is_candidate]
            row_idx = row_idx[is_candidate]
            scores = _dots(queries.values[query_idx], shard.values[row_idx])
            scores /= queries.lengths[query_idx] * shard.lengths[row_idx]
            if (is_hit := scores >= thresholds[query_idx]).any():
                _update_top_k(
                    top_scores,
                    ids,
                    query_idx[is_hit],
                    scores[is_hit],
                    shard.ids[row_idx[is_hit]],
                )
    return top_scores, ids


def _update_top_k(
    top_scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    candidate_scores: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    k = top_scores.shape[1]
    updated = np.unique(query_idx)
    query_idx = np.append(query_idx, np.repeat(updated, k))
    candidate_scores = np.append(candidate_scores, top_scores[updated])
    candidate_ids = np.append(candidate_ids, ids[updated])
    order = np.lexsort((candidate_ids, -candidate_scores, query_idx))
    top_idx = order[runs(query_idx[order])[0][:, None] + np.arange(k)]
    top_scores[updated], ids[updated] = (
        candidate_scores[top_idx],
        candidate_ids[top_idx],
    )
