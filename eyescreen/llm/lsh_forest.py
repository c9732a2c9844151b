"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005), built as one distributed sort.

Each tree reads the MinHash signature from a different offset and is stored as sorted paths, so texts with the longest
common prefix are adjacent. A text's region is its shallowest enclosing subtree with at most ``REGION_SIZE`` texts, so
regions are shallow where the data is sparse and deep where it is dense. Paths are range-partitioned rather than
partitioned by subtree to avoid skew: a subtree holding a third of all texts is spread across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.llm.arrays import run_start_mask
from eyescreen.llm.shingles import VALUES_PER_WORD

REGION_SIZE = 8

_BATCHES_PER_CHUNK = 32


def _find_candidate_pairs(paths: pa.Table) -> pa.RecordBatch:
    """Find candidate pairs in a chunk of sorted paths, each a bucket key (``top``) and the next word (``below``)."""
    buckets, next_words, nodes = (
        paths[name].to_numpy() for name in ("top", "below", "node")
    )
    # Number of leading MinHash values in ``below`` that match the previous path; -1 if the buckets differ.
    diff_bits = (next_words ^ np.roll(next_words, 1)).view(np.uint64)
    prefix_lengths = sum(
        diff_bits >> np.uint64(16 * n_skipped) == 0
        for n_skipped in range(VALUES_PER_WORD)
    )
    prefix_lengths[run_start_mask(buckets)] = -1
    regions = np.arange(len(nodes))
    for depth in range(VALUES_PER_WORD, -1, -1):
        starts = np.flatnonzero(prefix_lengths < depth)
        sizes = np.diff(starts, append=len(nodes))
        is_small = np.repeat(sizes <= REGION_SIZE, sizes)
        regions[is_small] = np.repeat(starts, sizes)[is_small]
    # The first and last buckets may continue in an adjacent chunk.
    maybe_incomplete = ~is_small | (buckets == buckets[0]) | (buckets == buckets[-1])
    min_nodes = np.repeat(np.minimum.reduceat(nodes, starts), sizes)
    pairs = [
        (nodes[maybe_incomplete], nodes[maybe_incomplete]),
        (nodes[~is_small], min_nodes[~is_small]),
    ]
    for distance in range(1, REGION_SIZE):
        is_candidate = (
            regions[distance:] == regions[:-distance]
            if distance > 1
            else prefix_lengths[1:] >= 0
        )
        pairs.append((nodes[distance:][is_candidate], nodes[:-distance][is_candidate]))
    edges = np.hstack(pairs)
    return pa.record_batch({"node": edges.max(axis=0), "partner": edges.min(axis=0)})


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield _find_candidate_pairs(pa.Table.from_batches(chunk))


def forest_candidates(signatures_df: DataFrame) -> DataFrame:
    """Return candidate pairs (``node`` >= ``partner``) and their ``votes`` from rows of ``node`` and ``signature``.

    In each tree, a text is paired with the rest of its region and its neighbour in sort order, provided they share a
    bucket (the top signature word). This yields all pairs in a small bucket. In a larger bucket, each text is also
    paired with the bucket's minimum node and with itself; the self-pair flags that its candidates may be incomplete.
    """
    tree = F.col("tree")
    signature = F.col("signature")
    paths_df = signatures_df.select(
        "node", "signature", F.posexplode(signature).alias("tree", "word")
    ).select(
        F.xxhash64(tree, "word").alias("top"),
        F.get(signature, (tree + 1) % F.size(signature)).alias("below"),
        "node",
    )
    pairs_df = paths_df.orderBy(paths_df.columns).mapInArrow(
        _scan, "node long, partner long"
    )
    return pairs_df.groupBy("node", "partner").agg(F.count("*").alias("votes"))
