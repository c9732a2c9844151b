"""A cosine similarity index over low-dimensional vector sketches, built by two-level clustering.

A sketch is a unit vector's projection onto the data's principal directions, with the residual norm appended. Sketches
have unit norm, and their dot product is an upper bound on the true cosine similarity. Each group's sketches are
clustered into branches, and each branch into cells. The projection and centroids are fitted from distributed sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.functions.arrow import to_matrix, to_vectors
from eyescreen.runtime import MAX_MODEL_BYTES, materialize, broadcast_model

# Tolerance that widens the bounds to cover floating-point error and rounding to six decimals.
SLACK = 2e-6

_POWER_STEPS = 2
_CLUSTERING_STEPS = 4
# Groups with at most this many cells use a single branch.
_CELLS_WITHOUT_BRANCHES = 32


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _chord_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _sum_by_key(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
):
    """Map each Arrow batch to keys and vectors with ``map_batch``, and return the sorted keys and their vector sums."""
    broadcast_fn = broadcast_model(rows.sparkSession, map_batch)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, values in map(broadcast_fn.value, batches):
            yield pa.record_batch({"key": keys, "values": to_vectors(values)})

    # Each task may shuffle a partial sum for every key. Key cardinality grows with the data, so cap the task count.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    vector_sum = vector_to_array(
        Summarizer.sum(array_to_vector(F.col("values")))
    ).alias("values")
    sums = (
        rows.mapInArrow(compute_partial_sums, "key long, values array<double>")
        .groupBy("key")
        .agg(vector_sum)
    )
    sums = sums.toArrow().sort_by("key")
    return sums["key"].to_numpy(), to_matrix(sums["values"])


def fit_sketch_projection(vectors: DataFrame, length: int, width: int) -> Column:
    """Fit a projection of ``vector`` from ``length`` to at most ``width`` dimensions by power iteration.

    Returns a column that expands to ``sketch`` and ``digest``, a hash that identifies exact duplicate vectors.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(length, min(width, length)))
    )[0]
    for _ in range(_POWER_STEPS if width < length else 0):

        def compute_gram_product(
            batch: pa.RecordBatch, basis: np.ndarray = basis
        ) -> tuple[np.ndarray, np.ndarray]:
            matrix = l2_normalize(to_matrix(batch["vector"]))
            return np.arange(length), matrix.T @ (matrix @ basis)

        basis = np.linalg.qr(
            _sum_by_key(vectors.select("vector"), compute_gram_product)[1]
        )[0]
    broadcast_basis = broadcast_model(vectors.sparkSession, basis)

    @F.arrow_udf("sketch array<double>, digest binary")
    def compute_sketches(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column)
        projected = l2_normalize(matrix) @ broadcast_basis.value
        residual = np.sqrt(np.maximum(0, 1 - (projected**2).sum(axis=1, keepdims=True)))
        digests = pa.array([hashlib.sha256(row.tobytes()).digest() for row in matrix])
        return pa.StructArray.from_arrays(
            [to_vectors(np.hstack([projected, residual])), digests],
            ["sketch", "digest"],
        )

    return F.inline(F.array(compute_sketches("vector")))


@dataclass(frozen=True)
class _IndexLevel:
    """One level of clusters, sorted by ``parents``, with their centroids, member counts and radii."""

    parents: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray | None = None

    def _children(self, parent: int) -> np.ndarray:
        return np.arange(*self.parents.searchsorted([parent, parent + 1]))

    def place(self, parents: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Assign each sketch to the nearest child cluster of its parent."""
        assignments = np.empty_like(parents)
        for parent in np.unique(parents):
            mask = parents == parent
            children = self._children(parent)
            assignments[mask] = children[
                (sketches[mask] @ self.centres[children].T).argmax(axis=1)
            ]
        return assignments

    def nearest(
        self, parents: Iterable[int], sketch: np.ndarray, probes: int, wanted: int
    ) -> np.ndarray:
        """Return the ``probes`` nearest children of ``parents``, or more if needed to cover ``wanted`` members."""
        children = np.concatenate([self._children(-1), *map(self._children, parents)])
        children = children[np.argsort(-(self.centres[children] @ sketch))]
        return children[
            : max(probes, np.count_nonzero(self.sizes[children].cumsum() < wanted) + 1)
        ]

    def within_reach(
        self, parent: int, sketch: np.ndarray, max_distance: float
    ) -> np.ndarray:
        """Return the children of ``parent`` that may have a member within ``max_distance`` of the query sketch.

        Pruning uses two lower bounds on the distance: a member lies within its cluster's radius, and on its centroid's
        side of the bisecting hyperplane between that centroid and the one nearest to the query.
        """
        children = self._children(parent)
        cosines = self.centres[children] @ sketch
        centroid_distances = _chord_distance(
            self.centres[children] @ self.centres[children[cosines.argmax()]]
        )
        hyperplane_bound = (cosines.max() - cosines) / np.maximum(
            centroid_distances, 1e-3
        )
        return children[
            np.maximum(
                _chord_distance(cosines) - self.radii[children], hyperplane_bound
            )
            <= max_distance
        ]

    def with_extents(
        self, cluster_ids: np.ndarray, sizes: np.ndarray, distances: np.ndarray
    ) -> _IndexLevel:
        radii = np.full(len(self.parents), -np.inf)
        np.maximum.at(radii, cluster_ids, distances)
        return replace(
            self, sizes=np.bincount(cluster_ids, sizes, len(radii)), radii=radii
        )


@dataclass(frozen=True)
class CellIndex:
    """A hierarchical index with ``groups`` as its roots and two ``levels`` of clusters: branches and cells."""

    groups: list[str]
    levels: tuple[_IndexLevel, ...]

    def roots(self, groups: pa.Array) -> np.ndarray:
        """Return the root id of each group, or -1 if the group is not in the index."""
        return (
            pc.index_in(groups, pa.array(self.groups, pa.string()))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def paths(self, groups: pa.Array, sketches: np.ndarray) -> list[np.ndarray]:
        """Return each sketch's root id, followed by its cluster id at each level."""
        path = [self.roots(groups)]
        for level in self.levels:
            path.append(level.place(path[-1], sketches))
        return path

    def nearest_cells(
        self, root: int, sketch: np.ndarray, probes: int, wanted: int
    ) -> np.ndarray:
        branches, cells = self.levels
        return cells.nearest(
            branches.nearest([root], sketch, probes, wanted), sketch, probes, wanted
        )

    def cells_within_reach(
        self, root: int, sketch: np.ndarray, min_cosine: float
    ) -> list[int]:
        """Return the cells that may contain a vector whose similarity to the query is at least ``min_cosine``."""
        (branches, cells), max_distance = (
            self.levels,
            _chord_distance(min_cosine - SLACK) + SLACK,
        )
        candidate_branches = branches.within_reach(root, sketch, max_distance)
        return [
            cell
            for branch in candidate_branches
            for cell in cells.within_reach(branch, sketch, max_distance)
        ]


def _fit_level(
    sketch_df: DataFrame,
    index: CellIndex,
    sizes: np.ndarray,
    counts: np.ndarray,
    width: int,
) -> _IndexLevel:
    """Split each leaf cluster of ``index`` into up to ``counts`` child clusters using spherical k-means."""
    parents = np.repeat(np.arange(len(counts)), counts)
    level = _IndexLevel(
        parents, np.eye(1, width).repeat(len(parents), axis=0), sizes[parents]
    )
    for step in range(_CLUSTERING_STEPS + 1 if len(parents) > len(counts) else 0):

        def sum_by_cluster(
            batch: pa.RecordBatch,
            level: _IndexLevel = level,
            is_first_step: bool = not step,
        ):
            sketches = to_matrix(batch["sketch"])
            parent_ids = index.paths(batch["group"], sketches)[-1]
            if is_first_step:
                assignments = (
                    level.parents.searchsorted(parent_ids)
                    + batch["lot"].to_numpy() % counts[parent_ids]
                )
            else:
                assignments = level.place(parent_ids, sketches)
            cluster_ids, inverse = np.unique(assignments, return_inverse=True)
            sums = np.zeros((len(cluster_ids), width + 1))
            np.add.at(
                sums, inverse, np.pad(sketches, ((0, 0), (0, 1)), constant_values=1)
            )
            return cluster_ids, sums

        nonempty, sums = _sum_by_key(
            sketch_df.select("group", "sketch", F.xxhash64("id").alias("lot")),
            sum_by_cluster,
        )
        # A small weight on the previous centroid avoids a zero sum when vectors cancel out, and leaves the centroids
        # of empty clusters unchanged.
        totals = np.pad(1e-6 * level.centres, ((0, 0), (0, 1)))
        totals[nonempty] += sums
        level = _IndexLevel(parents, l2_normalize(totals[:, :-1]), totals[:, -1])
    return level


def build_index(
    sketch_df: DataFrame,
    width: int,
    cell_size: int,
    kept: Sequence[Column | str] = ("id", "sketch"),
) -> tuple[DataFrame, CellIndex]:
    """Cluster cached or materialized rows of ``id``, ``group`` and ``sketch`` into cells averaging ``cell_size`` rows.

    Returns each row's ``kept`` columns with its assigned ``cell``, and the index. The index takes about 500 bytes per
    cell, and its estimated size is checked against the broadcast limit.
    """
    groups, sizes = zip(
        *sorted(sketch_df.groupBy("group").count().collect()), strict=True
    )
    index = CellIndex(list(groups), ())
    sizes = np.array(sizes)
    cell_counts = np.ceil(sizes / cell_size)
    if cell_counts.sum() * 8 * (width + 4) > MAX_MODEL_BYTES:
        raise ValueError(
            f"An index of {cell_counts.sum():,.0f} cells is too large to share. Raise cell_size."
        )
    branch_counts = np.where(
        cell_counts > _CELLS_WITHOUT_BRANCHES, np.sqrt(cell_counts), 1
    ).astype(int)
    branches = _fit_level(sketch_df, index, sizes, branch_counts, width)
    cell_counts = np.maximum(np.ceil(branches.sizes / cell_size), 1).astype(int)
    cells = _fit_level(
        sketch_df,
        replace(index, levels=(branches,)),
        branches.sizes,
        cell_counts,
        width,
    )
    broadcast_index = broadcast_model(
        sketch_df.sparkSession, replace(index, levels=(branches, cells))
    )

    @F.arrow_udf("cell long, from_branch double, from_cell double")
    def assign_cells(groups: pa.Array, column: pa.Array) -> pa.Array:
        sketches = to_matrix(column)
        _, *path = broadcast_index.value.paths(groups, sketches)
        assignments = zip(broadcast_index.value.levels, path, strict=True)
        distances = (
            _chord_distance((sketches * level.centres[ids]).sum(axis=1))
            for level, ids in assignments
        )
        return pa.StructArray.from_arrays(
            [path[-1], *distances], ["cell", "from_branch", "from_cell"]
        )

    assigned_df = materialize(
        sketch_df.select(*kept, F.inline(F.array(assign_cells("group", "sketch"))))
    )
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(F.count("*"), F.max("from_branch"), F.max("from_cell"))
        .toArrow()
    )
    ids, sizes, branch_dists, cell_dists = (
        column.to_numpy() for column in cell_stats.columns
    )
    levels = branches.with_extents(
        cells.parents[ids], sizes, branch_dists
    ), cells.with_extents(ids, sizes, cell_dists)
    return assigned_df.drop("from_branch", "from_cell"), replace(index, levels=levels)
