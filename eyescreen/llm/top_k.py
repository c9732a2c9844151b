"""Exact top-k maximum inner product search over vectors bucketed by L2 norm.

Items are sorted by norm and packed into buckets ("shelves", keyed by the ``shelf`` column); queries are hashed into
blocks. Shelves are scanned in descending norm order, in a few passes of increasing size. After each pass, a query's
threshold is its k-th best score so far, and a block is then paired only with shelves whose maximum norm is large enough
to meet at least one of its thresholds.

Each shelf is searched in smaller sub-buckets, converting each threshold into the minimum cosine similarity an item
there would need. If that cosine is high, items are pruned by individual coordinates, otherwise by norm, and the
remaining candidates are scored exactly. The method follows LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.operators.ordering import with_row_number
from eyescreen.runtime import local_frame, materialize, ship_package

_BUCKET_SIZE = 1024
_FOCUS_COORDINATES = 4
# Query blocks per value of the salt column ``lane``. Shelves are replicated per lane so no task handles all queries.
_BLOCKS_PER_LANE = 32
# Each pass grows the number of scanned shelves by this factor, finding about factor * k better items per query.
_SWEEP_GROWTH = 8
# At or above this cosine, the cone around a query is narrow enough for its largest coordinates to prune most items.
_NARROW_COSINE = 0.9
# Relative tolerance that widens the floating-point bounds so rounding never prunes a true result.
_SLACK = 1e-6
_TIERS_PER_DOUBLING = 16
_NO_THRESHOLD = -(2**63)
_SCORES = "query_id long, query_key long, vec_id long, score long"


@dataclass(frozen=True)
class _VectorBatch:
    """Integer vectors stored as matrix rows, with their ids and ``keys`` that distinguish vectors sharing an id."""

    ids: np.ndarray
    keys: np.ndarray
    matrix: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.matrix.astype(np.float64), axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]

    def __getitem__(self, rows: slice | np.ndarray) -> _VectorBatch:
        return _VectorBatch(self.ids[rows], self.keys[rows], self.matrix[rows])

    def widened(self, width: int) -> _VectorBatch:
        return _VectorBatch(
            self.ids,
            self.keys,
            np.pad(self.matrix, ((0, 0), (0, width - self.matrix.shape[1]))),
        )

    @classmethod
    def of(cls, rows: pa.Table) -> _VectorBatch:
        dims = pc.list_value_length(rows["vector"]).to_numpy()
        matrix = np.zeros((len(dims), dims.max(initial=1)), np.int64)
        matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        min_dtype = np.min_scalar_type(-np.abs(matrix).max(initial=0) - 1)
        return cls(
            rows["id"].to_numpy(), rows["key"].to_numpy(), matrix.astype(min_dtype)
        )

    def pack(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.keys, self.matrix)
        return buffer.getvalue()

    @classmethod
    def unpack(cls, content: bytes) -> _VectorBatch:
        return cls(*np.load(io.BytesIO(content)).values())


def _by_length(
    queries: _VectorBatch, thresholds: np.ndarray, bucket: _VectorBatch, k: int
):
    """Prune items whose norm is too small for every query, and score the rest in one matrix multiplication."""
    min_norm = (thresholds / np.maximum(queries.lengths, 1)).min()
    candidates = bucket.matrix[
        : np.count_nonzero(bucket.lengths * (1 + _SLACK) >= min_norm)
    ]
    exact_dtype = (
        np.float64 if queries.lengths.max() * bucket.lengths[0] < 2**52 else np.int64
    )
    scores = (
        queries.matrix.astype(exact_dtype) @ candidates.T.astype(exact_dtype)
    ).astype(np.int64)
    scores[queries.ids[:, None] == bucket.ids[: len(candidates)]] = _NO_THRESHOLD
    if len(candidates) > k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    return rows, columns, scores[rows, columns]


def _by_coordinates(
    queries: _VectorBatch, min_cosines: np.ndarray, bucket: _VectorBatch
):
    """Prune items that violate the angular bound on any of a query's largest coordinates, and score the rest."""
    max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None] + _SLACK
    item_angles = np.arccos(np.clip(bucket.directions.T, -1, 1))
    is_candidate = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for coords in np.argsort(-np.abs(queries.directions), axis=1)[
        :, :_FOCUS_COORDINATES
    ].T:
        query_angles = np.arccos(
            np.clip(
                np.take_along_axis(queries.directions, coords[:, None], axis=1), -1, 1
            )
        )
        is_candidate &= np.abs(item_angles[coords] - query_angles) <= max_angles
    rows, columns = np.nonzero(is_candidate)
    scores = [
        bucket.matrix[mask] @ query
        for query, mask in zip(queries.matrix.astype(np.int64), is_candidate)
    ]
    return rows, columns, np.concatenate(scores)


def _search_bucket(
    queries: _VectorBatch, thresholds: np.ndarray, shelf: _VectorBatch, k: int
):
    """Return each query's top k items that meet its threshold, as (query row, id, score), and updated thresholds."""
    width = max(queries.matrix.shape[1], shelf.matrix.shape[1])
    queries = queries.widened(width)
    shelf = shelf.widened(width)
    thresholds = thresholds.copy()
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(shelf.ids), _BUCKET_SIZE):
        bucket = shelf[start : start + _BUCKET_SIZE]
        upper_bounds = queries.lengths * bucket.lengths[0] * (1 + _SLACK)
        is_active = upper_bounds >= thresholds
        min_cosines = thresholds / np.maximum(upper_bounds, 1)
        if not is_active.any():
            break
        candidates = []
        if len(
            narrow_cone := np.flatnonzero(is_active & (min_cosines >= _NARROW_COSINE))
        ):
            candidates.append(
                (
                    narrow_cone,
                    *_by_coordinates(
                        queries[narrow_cone], min_cosines[narrow_cone], bucket
                    ),
                )
            )
        if len(wide_cone := np.flatnonzero(is_active & (min_cosines < _NARROW_COSINE))):
            candidates.append(
                (
                    wide_cone,
                    *_by_length(queries[wide_cone], thresholds[wide_cone], bucket, k),
                )
            )
        for query_indices, rows, columns, scores in candidates:
            top_k = np.hstack(
                (top_k, [query_indices[rows], bucket.ids[columns], scores])
            )
        top_k = top_k[
            :, (top_k[1] != queries.ids[top_k[0]]) & (top_k[2] >= thresholds[top_k[0]])
        ]
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return top_k, thresholds


def _norm_bin(length: Column) -> Column:
    """Map a norm to one of about 500 log-scale bins. Norms up to 1 map to 0; only zero vectors have a norm below 1."""
    return F.floor(_TIERS_PER_DOUBLING * F.log2(F.greatest(length, F.lit(1.0)))).cast(
        "int"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors_df = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(vector).alias("key"),
        vector,
        squared_norm.alias("square"),
    )
    return vectors_df.filter(F.isnotnull("id") & (F.col("square") <= 2.0**62))


def _pack_item_bucket(rows: pa.Table) -> pa.Table:
    items = _VectorBatch.of(rows)
    items = items[np.lexsort((items.ids, -items.lengths))]
    return pa.table(
        {
            "shelf": rows["shelf"][:1],
            "length": items.lengths[:1],
            "items": [items.pack()],
        }
    )


def _build_item_buckets(items: DataFrame, size: int) -> DataFrame:
    ranked = with_row_number(
        _filter_valid_vectors(items),
        "place",
        F.desc("square"),
        "id",
        start=0,
        kind="long",
    )
    bucketed = ranked.select(
        F.expr(f"place div {size}").alias("shelf"), "id", "key", "vector"
    )
    return materialize(
        bucketed.groupBy("shelf").applyInArrow(
            _pack_item_bucket, "shelf long, length double, items binary"
        )
    )


def _with_search_bounds(
    asked: DataFrame, kth_best: DataFrame, last_shelf_by_bin: dict[int, int]
) -> DataFrame:
    """Add each query's ``threshold`` and the ``last_shelf`` with a norm large enough to meet it (null if none)."""
    thresholds = kth_best.selectExpr(
        "query_id AS id", "query_key AS key", "score AS threshold"
    )
    threshold = F.coalesce("threshold", F.lit(_NO_THRESHOLD))
    required_bin = _norm_bin(
        threshold / F.greatest(F.sqrt("square"), F.lit(1.0)) * (1 - _SLACK)
    )
    bins = range(max(last_shelf_by_bin) + 1)
    bounds = [
        max(
            shelf
            for norm_bin, shelf in last_shelf_by_bin.items()
            if norm_bin >= min_bin
        )
        for min_bin in bins
    ]
    joined = asked.join(thresholds.hint("merge"), ["id", "key"], "left")
    return joined.withColumns(
        {
            "threshold": threshold,
            "last_shelf": F.get(F.lit(bounds), required_bin).cast("long"),
        }
    )


def _pack_query_block(rows: pa.Table) -> pa.Table:
    packed = {
        "queries": [_VectorBatch.of(rows).pack()],
        "thresholds": [rows["threshold"].to_numpy().tobytes()],
    }
    return pa.table(
        {
            "block": rows["block"][:1],
            "last_shelf": [pc.max(rows["last_shelf"]).as_py()],
            **packed,
        }
    )


def _search_cogroup(k: int, blocks: pa.Table, stock: pa.Table) -> pa.Table:
    """Return the top-k candidates for a cogroup's query blocks from the single shelf in ``stock``."""
    shelf = _VectorBatch.unpack(stock["items"][0].as_py())
    results = [np.empty((4, 0), np.int64)]
    for packed, thresholds in zip(blocks["queries"], blocks["thresholds"], strict=True):
        block = _VectorBatch.unpack(packed.as_py())
        (rows, ids, scores), _ = _search_bucket(
            block, np.frombuffer(thresholds.as_py(), np.int64), shelf, k
        )
        results.append(np.stack((block.ids[rows], block.keys[rows], ids, scores)))
    return pa.table(
        list(np.hstack(results)), ["query_id", "query_key", "vec_id", "score"]
    )


def _sweep(
    asked: DataFrame,
    count: int,
    shelves: DataFrame,
    swept: range,
    k: int,
    block_size: int,
) -> DataFrame:
    """Scan the shelves in the ``swept`` range for candidates that meet each query's threshold.

    ``asked`` holds ``count`` queries with their search bounds.
    """
    block_count = count // block_size + 1
    salt_count = block_count // _BLOCKS_PER_LANE + 1
    query_df = (
        asked.withColumn("block", F.pmod(F.xxhash64("id", "key"), block_count))
        .groupBy("block")
        .applyInArrow(
            _pack_query_block,
            "block long, last_shelf long, queries binary, thresholds binary",
        )
        .withColumn("lane", (F.col("block") % salt_count).cast("int"))
        .withColumn(
            "shelf",
            F.explode(
                F.sequence(F.lit(swept[0]), F.least("last_shelf", F.lit(swept[-1])))
            ),
        )
    )
    item_df = shelves.filter(F.col("shelf").between(swept[0], swept[-1]))
    item_df = item_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
    )
    # Set the partition count explicitly: this stage is far more compute-heavy than its input size suggests to Spark.
    n_partitions = min(
        len(swept) * salt_count,
        int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    query_df, item_df = (
        df.repartition(n_partitions, "shelf", "lane").groupBy("shelf", "lane")
        for df in (query_df, item_df)
    )
    return query_df.cogroup(item_df).applyInArrow(partial(_search_cogroup, k), _SCORES)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    shelf_size: int = 8192,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    items with the query's own id are excluded. Rows are dropped if the id, the vector or any component is null, or if
    the norm exceeds 2**31, where scores could overflow. Vectors with fewer dimensions are zero-padded.

    Duplicate items are kept, duplicate queries are deduplicated, and different query vectors sharing an id are ranked
    separately. The result is empty if either input is empty. Each task searches ``shelf_size`` items for about
    ``block_size`` queries at a time.
    """
    if min(k, shelf_size, block_size) < 1:
        raise ValueError("k, shelf_size and block_size must be at least 1.")
    ship_package(items.sparkSession)
    item_buckets = _build_item_buckets(items, shelf_size)
    active_df = _filter_valid_vectors(queries).distinct()
    last_shelf_by_bin = dict(
        item_buckets.groupBy(_norm_bin(F.col("length"))).agg(F.max("shelf")).collect()
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    )
    top_k = local_frame(items.sparkSession, [], f"{_SCORES}, rank int")
    start = 0
    while start <= max(last_shelf_by_bin.values(), default=-1):
        top_k = materialize(top_k) if start else top_k
        active_df = _with_search_bounds(
            active_df.drop("threshold"),
            top_k.filter(F.col("rank") == k),
            last_shelf_by_bin,
        )
        active_df = materialize(active_df.filter(F.col("last_shelf") >= start))
        n_active, last_shelf = active_df.agg(F.count("*"), F.max("last_shelf")).first()
        if not n_active:
            break
        scan_range = range(start, min(max(start * _SWEEP_GROWTH, 1), last_shelf + 1))
        candidates = top_k.drop("rank").unionByName(
            _sweep(active_df, n_active, item_buckets, scan_range, k, block_size)
        )
        top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
        start = scan_range.stop
    return top_k.select("query_id", "rank", "vec_id", "score")
