"""Exact and approximate nearest-neighbour search by cosine similarity.

The search uses the low-dimensional sketches from :mod:`eyescreen.operators.vector_index`, which give lower and upper
bounds on each similarity. A query first probes its nearest cells. An exact search then adds every cell that could
still contain a better match. Full vectors are compared last, and only in the few cells that the bounds did not prune.
If a vector can be recomputed from a smaller source, such as a small photo file, the source is shuffled instead. When
sources are not much larger than sketches, an approximate search skips pruning and compares vectors in all probed
cells, which shuffles less data than computing the bounds.

Neighbouring cells are grouped into buckets (the ``shelf`` column), and a query is shuffled once per bucket regardless
of how many of its cells it probes. A task receives a size-limited block of a bucket's queries and candidates and
compares them in tiles, with one matrix multiplication per tile, emitting only the top results per query. Skewed
buckets are split into many blocks, and the full set of vector pairs is never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eyescreen.functions.arrow import to_matrix, to_vectors
from eyescreen.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_and_measure,
)
from eyescreen.operators.vector_index import (
    SLACK,
    CellIndex,
    build_index,
    fit_sketch_projection,
    l2_normalize,
)
from eyescreen.runtime import cached, materialize, broadcast_model, run_concurrently

DECIMALS = 6
_MATCHES = pa.schema(
    {
        "query_id": "int64",
        "group": "string",
        "candidate_id": "int64",
        "similarity": "float64",
    }
)
_BOUNDS = pa.schema(
    {
        "id": "int64",
        "cell": "int64",
        "at_most": "float64",
        "at_least": pa.list_(pa.float64()),
    }
)
_PIECE = ("shelf", "row", "column")
# Tiles per side of a task's block, for short rows such as sketches and for full vectors respectively.
_SHORT_TILES, _FULL_TILES = 16, 3
_QUERY_BYTES_PER_PIECE = 32 * 2**20
_RESTORED_AT_ONCE = 256
# Pruning saves about half a shuffled copy of each query, at the cost of storing or shuffling about eight sketches.
# It therefore pays off when a query is larger than this many sketches.
_SKETCHES_PER_HEAVY_QUERY = 16

VectorDecoder = Callable[[pa.Array | pa.ChunkedArray], np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters: candidates per cell, cells probed initially, vectors per tile side, and sketch dimensions.

    These never affect exact results. More probes or larger cells improve the recall of an approximate search.
    """

    cell_size: int = 256
    probes: int = 4
    tile_size: int = 2048
    sketch_width: int = 64


def _normalize_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rescale sketches to unit length. They are stored in single precision, which shifts bounds by about 1e-7."""
    return l2_normalize(to_matrix(sketches).astype(float))


def _sketch_matrix(rows: pa.Table) -> np.ndarray:
    return _normalize_sketches(rows["sketch"])


def _unit_vectors(
    restore: Broadcast[VectorDecoder], length: int, rows: pa.Table
) -> np.ndarray:
    """Return each row's L2-normalized vector, decoded from ``source`` if present and read from ``vector`` otherwise."""
    vectors = np.empty((rows.num_rows, length))
    for start in range(0, rows.num_rows, _RESTORED_AT_ONCE):
        chunk = rows.slice(start, _RESTORED_AT_ONCE)
        output = vectors[start : start + _RESTORED_AT_ONCE]
        has_source = np.asarray(chunk["source"].is_valid())
        if has_source.any():
            output[has_source] = l2_normalize(
                restore.value(chunk["source"].drop_null())
            )
        if not has_source.all():
            output[~has_source] = l2_normalize(to_matrix(chunk["vector"].drop_null()))
    return vectors


def _bounds_in_tile(
    k: int,
    queries: pa.Table,
    asked: np.ndarray,
    candidates: pa.Table,
    offered: np.ndarray,
):
    """Compute similarity bounds for a tile from its query (``asked``) and candidate (``offered``) sketches.

    For each query whose threshold (``bar``) is reachable, return an upper bound over all candidates and the ``k``
    highest lower bounds, each from a different candidate.
    """
    estimate = asked[:, :-1] @ offered[:, :-1].T
    max_error = np.outer(asked[:, -1], offered[:, -1])
    upper_bounds = (estimate + max_error).max(axis=1)
    is_reachable = upper_bounds >= np.asarray(queries["bar"]) - SLACK
    k = min(k, len(offered))
    lower_bounds = to_vectors(
        np.partition(estimate[is_reachable] - max_error[is_reachable], -k, axis=1)[
            :, -k:
        ]
    )
    ids = np.asarray(queries["id"])[is_reachable]
    return pa.table(
        [
            ids,
            pa.repeat(candidates["cell"][0], len(ids)),
            upper_bounds[is_reachable],
            lower_bounds,
        ],
        _BOUNDS,
    )


def _top_k_in_tile(
    k: int,
    queries: pa.Table,
    asked: np.ndarray,
    candidates: pa.Table,
    offered: np.ndarray,
):
    """Return the top ``k`` candidates in a tile for each query. Candidates must be sorted by ID."""
    scaled_scores = np.rint(asked @ offered.T * 10**DECIMALS)
    candidate_count = len(offered)
    k = min(k, candidate_count)
    # A single numeric sort key orders by descending similarity, then by ID.
    top_indices = np.argpartition(
        np.arange(candidate_count) - scaled_scores * candidate_count, k - 1, axis=1
    )[:, :k]
    return pa.table(
        {
            "query_id": np.repeat(np.asarray(queries["id"]), k),
            "group": pa.repeat(candidates["group"][0], top_indices.size),
            "candidate_id": np.asarray(candidates["id"])[top_indices].ravel(),
            "similarity": np.take_along_axis(scaled_scores, top_indices, axis=1).ravel()
            / 10**DECIMALS,
        },
        schema=_MATCHES,
    )


def _iter_tiles(
    query_cells: pa.ChunkedArray, cells: np.ndarray, tile_size: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield (query indices, candidate slice) for each tile of each probed cell. Candidate ``cells`` must be sorted."""
    probed_cells = np.asarray(pc.list_flatten(query_cells))
    query_indices = np.repeat(
        np.arange(len(query_cells)), np.asarray(pc.list_value_length(query_cells))
    )
    for cell in np.unique(probed_cells):
        start, end = cells.searchsorted([cell, cell + 1]).tolist()
        for tile_start in range(start, end, tile_size):
            yield query_indices[probed_cells == cell], slice(
                tile_start, min(tile_start + tile_size, end)
            )


def _partition_into_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    cells_per_bucket: int,
    max_queries: int,
    max_candidates: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Split each bucket into a grid of blocks, returning the queries, the candidates and the block count.

    Queries are hashed to grid rows and candidates to grid columns, and each side is replicated along the other axis.
    Each copy of a query keeps only the ``cells`` that belong to its bucket.
    """

    def count_splits(df: DataFrame, name: str, max_rows: int) -> DataFrame:
        return df.groupBy("shelf").agg(F.ceil(F.count("*") / max_rows).alias(name))

    def assign_blocks(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        df = join_lookup(df, grids, "shelf", "inner").withColumn(
            axis, F.pmod(F.xxhash64("id"), F.col(f"{axis}s"))
        )
        return df.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1))
        ).drop("rows", "columns")

    bucket_expr = f"cell div {cells_per_bucket}"
    probes = queries.withColumn(
        "shelf",
        F.explode(F.expr(f"array_distinct(transform(cells, cell -> {bucket_expr}))")),
    )
    probes = probes.withColumn(
        "cells", F.expr(f"filter(cells, cell -> {bucket_expr} = shelf)")
    )
    candidates = candidates.withColumn("shelf", F.expr(bucket_expr))
    grids = materialize_and_measure(
        count_splits(probes, "rows", max_queries).join(
            count_splits(candidates, "columns", max_candidates), "shelf"
        )
    )
    [(block_count,)] = grids.rows.select(
        F.sum(F.col("rows") * F.col("columns"))
    ).collect()
    return (
        assign_blocks(probes, "row", "column"),
        assign_blocks(candidates, "column", "row"),
        block_count or 0,
    )


def _compare_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    block_count: int,
    tile_size: int,
    build_matrix: Callable[[pa.Table], np.ndarray],
    compare_tile: Callable[..., pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    def compare_block(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        if left.num_rows and right.num_rows:
            is_probed = np.isin(right["cell"], pc.list_flatten(left["cells"]))
            right = right.filter(is_probed).sort_by(
                [("cell", "ascending"), ("id", "ascending")]
            )
            candidate_matrix = build_matrix(right)
            cells = np.asarray(right["cell"])
            for start in range(0, left.num_rows, tile_size):
                chunk = left.slice(start, tile_size)
                query_matrix = build_matrix(chunk)
                for rows, columns in _iter_tiles(chunk["cells"], cells, tile_size):
                    results.append(
                        compare_tile(
                            chunk.take(rows),
                            query_matrix[rows],
                            right[columns],
                            candidate_matrix[columns],
                        )
                    )
        return pa.concat_tables(results).combine_chunks()

    # Repartition explicitly. Otherwise Spark would coalesce blocks by byte size, a poor proxy for their compute cost.
    left, right = (
        df.repartition(2 * block_count + 2, *_PIECE).groupBy(*_PIECE)
        for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(compare_block, from_arrow_schema(schema))


def _select_cells(
    index: Broadcast[CellIndex], selector: Callable[..., list], *input_columns: str
) -> Column:
    """Build a column of the cells returned by ``selector(index, root, sketch, *input_columns)`` for each query."""

    @F.arrow_udf("array<long>")
    def select_cells_udf(
        groups: pa.Array, sketches: pa.Array, *inputs: pa.Array
    ) -> pa.Array:
        rows = zip(
            index.value.roots(groups),
            _normalize_sketches(sketches),
            *map(np.asarray, inputs),
            strict=True,
        )
        return pa.array(
            [selector(index.value, *row) for row in rows], pa.list_(pa.int64())
        )

    return select_cells_udf.asNondeterministic()("group", "sketch", *input_columns)


def _aggregate_bounds(bounds: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest lower bound as its threshold (``bar``), and the ``open_cells`` that may reach it."""
    kth_bound = F.get(
        F.sort_array(F.flatten(F.collect_list("at_least")), asc=False), k - 1
    )
    return (
        bounds.groupBy("id")
        .agg(
            F.coalesce(kth_bound, F.lit(-1.0)).alias("bar"),
            F.collect_list(F.struct("cell", "at_most")).alias("tiles"),
        )
        .selectExpr(
            "id",
            "bar",
            f"array_distinct(filter(tiles, t -> t.at_most >= bar - {SLACK}).cell) AS open_cells",
        )
    )


def _drop_excess_duplicates(sketches: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` lowest IDs among identical vectors in each group.

    Identical vectors tie for every query and ties go to the lowest ID, so further duplicates can never be in the top k.
    """
    sketches = sketches.withColumn(
        "digest", F.concat("digest", F.col("group").cast("binary"))
    )
    # Spark applies this rank limit within each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    cutoffs = materialize_and_measure(
        sketches.withColumn("nth", rank)
        .where(F.col("nth") == k)
        .selectExpr("digest", "id AS last_id")
    )
    return (
        join_lookup(sketches, cutoffs, "digest")
        .where("id <= coalesce(last_id, id)")
        .select("id", "group", "sketch")
    )


@dataclass(frozen=True)
class _SketchSpec:
    """A ``column`` expression that maps a ``length``-dimensional vector to its digest and ``width``-dimensional sketch."""

    column: Column
    length: int
    width: int


def _fit_sketch_spec(
    vectors: DataFrame, settings: SearchSettings
) -> _SketchSpec | None:
    [(length,)] = vectors.select(F.max(F.size("vector"))).collect()
    if length is None:
        return None
    component_count = min(length, settings.sketch_width)
    return _SketchSpec(
        fit_sketch_projection(vectors, length, component_count),
        length,
        component_count + 1,
    )


def _materialize_contents(df: DataFrame) -> DataFrame:
    return materialize(
        df.select("id", "source", "vector").where(
            "source IS NOT NULL OR vector IS NOT NULL"
        )
    )


def _union_sources(contents: DataFrame, table: DataFrame) -> DataFrame:
    return contents.unionByName(
        table.select("id", "source").dropna(), allowMissingColumns=True
    )


def _search_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    sketch_spec: _SketchSpec | None,
    restore: VectorDecoder | None,
    sources: tuple[DataFrame, DataFrame] | None,
    k: int,
    exact: bool,
    settings: SearchSettings,
) -> DataFrame:
    spark = queries.sparkSession
    tile_size = settings.tile_size
    if is_materialized := sketch_spec is None:
        candidates = materialize(candidates)
        if not (sketch_spec := _fit_sketch_spec(candidates, settings)):
            return spark.createDataFrame(_MATCHES.empty_table())
    null_source = F.lit(None).cast("binary")
    source = F.col("source") if restore else null_source
    vector = F.when(source.isNull(), F.col("vector")).alias("vector")
    contents = [(null_source if sources else source).alias("source"), vector]
    size_bytes = F.coalesce(
        F.octet_length(source), F.lit(8 * sketch_spec.length)
    ).alias("bytes")

    # The caches are released on exit, leaving only the data needed for the comparisons.
    with (
        cached(
            queries.select(
                "id", "group", sketch_spec.column, *contents, size_bytes
            ).drop("digest")
        ) as query_df,
        cached(
            candidates.select(
                "id",
                "group",
                sketch_spec.column,
                *([] if is_materialized else contents),
            )
        ) as candidate_df,
    ):
        query_bytes, eligible_df = run_concurrently(
            spark,
            lambda: query_df.select(F.avg("bytes")).first()[0] or 1,
            lambda: _drop_excess_duplicates(candidate_df, k),
        )
        uses_bounds = (
            exact or query_bytes > _SKETCHES_PER_HEAVY_QUERY * 4 * sketch_spec.width
        )
        search_columns = [
            "id",
            "group",
            *([F.col("sketch").cast("array<float>")] if uses_bounds else []),
        ]
        with cached(eligible_df):
            (indexed_df, index), queries, candidates = run_concurrently(
                spark,
                lambda: build_index(
                    eligible_df, sketch_spec.width, settings.cell_size, search_columns
                ),
                lambda: _materialize_contents(query_df),
                lambda: (
                    candidates.select("id", *contents)
                    if is_materialized
                    else _materialize_contents(candidate_df)
                ),
            )
        # Use smaller buckets for a small index so that every core gets work.
        max_cells_per_bucket = len(index.levels[-1].sizes) // (
            2 * spark.sparkContext.defaultParallelism
        )
        index = broadcast_model(spark, index)
        nearest_cells = _select_cells(
            index, partial(CellIndex.nearest_cells, probes=settings.probes, wanted=k)
        )
        routed_df = materialize(
            query_df.select(
                *search_columns, nearest_cells.alias("cells")
            ).dropDuplicates(["id"])
        )

    def build_blocks(
        routed_df: DataFrame, offered: DataFrame, tile_count: int, max_queries: int
    ):
        cells_per_bucket = max(
            1, min(tile_count * tile_size // settings.cell_size, max_cells_per_bucket)
        )
        return _partition_into_blocks(
            routed_df,
            offered,
            cells_per_bucket,
            max_queries,
            3 * tile_count * tile_size // 2,
        )

    def compute_bounds(routed_df: DataFrame) -> DataFrame:
        blocks = build_blocks(
            routed_df.drop("group"),
            indexed_df.drop("group"),
            _SHORT_TILES,
            _SHORT_TILES * tile_size,
        )
        return _compare_blocks(
            *blocks, tile_size, _sketch_matrix, partial(_bounds_in_tile, k), _BOUNDS
        )

    probes = routed_df.select("id", "cells")
    if uses_bounds:
        bounds = compute_bounds(routed_df.withColumn("bar", F.lit(-1.0)))
        if exact:
            bounds = materialize(bounds)
            extra_cells = F.array_except(
                _select_cells(index, CellIndex.cells_within_reach, "bar"), "cells"
            )
            thresholds = _aggregate_bounds(bounds, k).select("id", "bar")
            rerouted_df = routed_df.join(thresholds.hint("merge"), "id").withColumn(
                "cells", extra_cells
            )
            bounds = bounds.union(
                compute_bounds(materialize(rerouted_df.where(F.size("cells") > 0)))
            )
        probes = materialize(
            _aggregate_bounds(bounds, k).selectExpr("id", "open_cells AS cells")
        )
    max_queries = min(
        _SHORT_TILES * tile_size, int(_QUERY_BYTES_PER_PIECE / query_bytes) + 1
    )
    query_blocks, candidate_blocks, block_count = build_blocks(
        probes, indexed_df.drop("sketch"), _FULL_TILES, max_queries
    )
    if sources:
        queries, candidates = map(_union_sources, (queries, candidates), sources)
    # The join reuses the shuffle that deduplicates the queries.
    query_blocks = queries.dropDuplicates(["id"]).join(query_blocks.hint("merge"), "id")
    candidate_blocks = candidates.join(broadcast_if_small(candidate_blocks), "id")
    build_matrix = partial(
        _unit_vectors, broadcast_model(spark, restore), sketch_spec.length
    )
    return _compare_blocks(
        query_blocks,
        candidate_blocks,
        block_count,
        tile_size,
        build_matrix,
        partial(_top_k_in_tile, k),
        _MATCHES,
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exact: bool,
    settings: SearchSettings = SearchSettings(),
    sample: DataFrame | None = None,
    restore: VectorDecoder | None = None,
    sources: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return the ``k`` most similar candidates in each query's group, or all of them if there are fewer than ``k``.

    Both inputs need an ``id``, a ``group`` from a small fixed set (such as a class name), and a non-zero ``vector``.
    Candidate IDs must be unique; queries are deduplicated. The result has ``query_id``, ``group``, ``candidate_id``,
    ``similarity`` rounded to six decimals, and a 1-based ``match_rank`` with ties broken by the lower ID.

    Three options reduce the amount of data written to disk:

    * ``sample``: fit the sketch projection on these vectors instead of on all candidates. Every candidate is still
      indexed, and exact results do not depend on the sample.
    * ``restore``: a function that decodes a column of sources into a matrix of vectors. Both inputs must then have a
      binary ``source`` column, which is stored instead of the vector wherever it is not null.
    * ``sources``: query and candidate tables with the same ``id`` and ``source`` values as the inputs. Sources are
      read from these tables instead of being stored. Requires ``restore``.
    """
    if sources and not restore:
        raise ValueError("Pass restore along with sources, to turn them into vectors.")
    sketch_spec = None
    if sample is not None:
        with cached(sample.select("vector")) as vectors:
            sketch_spec = _fit_sketch_spec(vectors, settings)
    matches = _search_candidates(
        queries, candidates, sketch_spec, restore, sources, k, exact, settings
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("similarity"), "candidate_id")
    )
    return matches.withColumn("match_rank", rank).where(F.col("match_rank") <= k)
