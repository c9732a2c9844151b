"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.operators.joins import (
    MeasuredFrame,
    join_lookup,
    materialize_and_measure,
)
from eyescreen.runtime import ship_package


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Contract a block of edges to stars: one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["component"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[is_non_root], "component": nodes[parents[is_non_root]]}
    )


def connected_components(
    links: DataFrame, num_links: int, links_per_task: int = 500_000
) -> MeasuredFrame:
    """Label each node with the smallest node in its ``component``, given ``num_links`` ``(node, partner)`` edges.

    That root node has no output row. Star contraction within blocks alternates with pointer jumping until only stars
    remain. Edges are hash-partitioned first by both endpoints and then by the larger one, which has at most one edge
    per block after contraction. This avoids skew: the edges of a high-degree node never pile up in one task.
    """
    ship_package(links.sparkSession)
    links = links.select(
        F.greatest("node", "partner").alias("node"),
        F.least("node", "partner").alias("component"),
    )
    partition_keys = ("node", "component")
    while True:
        num_blocks = num_links // links_per_task + 1
        blocks = links.withColumn(
            "block", F.pmod(F.xxhash64(*partition_keys), num_blocks)
        ).groupBy("block")
        stars = materialize_and_measure(
            blocks.applyInArrow(_contract_to_stars, "node long, component long")
        )
        if num_blocks == 1:
            return stars
        parents = materialize_and_measure(
            stars.rows.groupBy("node").agg(F.min("component").alias("further"))
        )
        joined = materialize_and_measure(
            join_lookup(stars.rows, parents.renamed(node="component"), "component")
        ).rows
        if (
            parents.count == stars.count
            and joined.filter(F.isnotnull("further")).isEmpty()
        ):
            return stars
        links = joined.select(
            "node", F.coalesce("further", "component").alias("component")
        )
        num_links, partition_keys = stars.count, ("node",)
