"""Group near-duplicate documents using MinHash.

Identical texts collapse into one node. An LSH forest generates candidate pairs, edges are verified against the full
shingle sets, and the connected components form the groups. Pairs are verified in passes, most likely first, and pairs
that are already connected are skipped, so a group needs roughly one comparison per member.

In dense (``crowded``) regions the forest returns only the nearest neighbours. Exact prefix filtering finds the missing
edges for those nodes: two similar sets must share one of their rarest shingles, with enough shingles after it in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.llm.arrays import row_indices
from eyescreen.llm.columns import (
    Fields,
    summarize_texts,
    text_digest,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from eyescreen.llm.components import connected_components
from eyescreen.llm.lsh_forest import forest_candidates
from eyescreen.llm.shingles import SimilarityConfig
from eyescreen.llm.texts import WORD_PATTERN
from eyescreen.operators.joins import (
    MeasuredFrame,
    join_large_lookup,
    join_lookup,
    materialize_and_measure,
    prefilter_by_keys,
)
from eyescreen.runtime import local_frame

_PAIR = "node long, partner long"
_SIGNED_AT_ONCE = 2**19


class _DuplicateGraph:
    """Tracks the connected components formed by the edges verified so far among the nodes of ``texts``."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._texts = texts.select("node", "text")
        self._similarity = similarity
        self.labels = MeasuredFrame(
            local_frame(texts.sparkSession, [], "node long, component long"), 0, True
        )

    def labelled(
        self, rows: DataFrame, node: str = "node", name: str = "component"
    ) -> DataFrame:
        labels = self.labels.renamed(node=node, component=name)
        return join_lookup(rows, labels, node).withColumn(name, F.coalesce(name, node))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose nodes are in different components."""
        return (
            self.labelled(self.labelled(pairs), "partner", "other")
            .filter("component != other")
            .select(pairs.columns)
        )

    def confirm(self, candidates: DataFrame) -> None:
        """Compare each ``node`` with its ``partner`` and add an edge per match. ``partner`` may be heavily skewed."""
        similarity = self._similarity
        pairs = materialize_and_measure(candidates.select("node", "partner").distinct())
        if not pairs.count:
            return

        def filter_similar_pairs(batch: pa.RecordBatch) -> Fields:
            text_columns = (
                batch[name].cast(pa.binary()).to_pylist() for name in ("text", "other")
            )
            return batch.filter(
                pa.array(map(similarity.links, *text_columns), pa.bool_())
            )

        partner_texts = prefilter_by_keys(
            self._texts.toDF("partner", "other"), pairs.rows, "partner"
        )
        text_pairs = join_large_lookup(pairs.rows, partner_texts, "partner", "inner")
        text_pairs = text_pairs.join(
            prefilter_by_keys(self._texts, pairs.rows, "node").hint("merge"), "node"
        )
        new_edges = materialize_and_measure(
            summarize_texts(text_pairs, filter_similar_pairs, _PAIR)
        )
        if new_edges.count:
            edges = self.labels.renamed(component="partner")
            self.labels = connected_components(
                new_edges.rows.unionByName(edges.rows), new_edges.count + edges.count
            )


def _prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shared shingles that could be its rarest one in common with a near duplicate.

    ``reach`` is the size of the largest set that could match through that shingle. ``typical`` measures how frequent
    the node's shingles are.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Fields:
        hashes, offsets = similarity.hashes(batch["text"])
        rows = row_indices(offsets)
        return {
            "node": batch["node"].take(rows),
            "size": np.diff(offsets)[rows],
            "shingle": hashes.view(np.int64),
        }

    shingles = summarize_texts(
        texts, explode_shingles, "node long, size long, shingle long"
    )
    frequencies = materialize_and_measure(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    node_window = Window.partitionBy("node")
    ranked = join_lookup(shingles, frequencies, "shingle", "inner").withColumns(
        {
            "remaining": F.row_number()
            .over(node_window.orderBy(F.desc("count"), "shingle"))
            .cast("long"),
            "typical": F.sum("count").over(node_window) / F.col("size"),
        }
    )
    max_match_size = F.expr(
        f"{100 + similarity.percent} * remaining div {similarity.percent} - size"
    )
    prefixes = ranked.filter(
        100 * F.col("remaining") >= similarity.percent * F.col("size")
    )
    return materialize_and_measure(
        prefixes.select(
            "shingle", "node", "size", "typical", max_match_size.alias("reach")
        )
    ).rows


def _is_candidate_pair() -> Column:
    """Check that a prefix row and a ``lead`` sharing its shingle are not yet connected and have compatible sizes."""
    return F.expr(
        "component != lead.component AND size <= lead.reach AND lead.size <= reach"
    )


def _index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefix rows that could belong to the smaller set of a matching pair, as ``lead`` structs."""
    lead = F.struct("node", "component", "size", "reach", "typical").alias("lead")
    return prefixes.filter("size <= reach").select("shingle", lead)


def _likely_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each node with the most typical node and the smallest node for each of its prefix shingles."""
    representatives = (
        _index_prefixes(prefixes)
        .groupBy("shingle")
        .agg(
            F.max_by("lead", F.struct("lead.typical", "lead.node")).alias(
                "most_typical"
            ),
            F.min_by("lead", F.struct("lead.size", "lead.node")).alias("smallest"),
        )
    )
    pairs = join_lookup(
        prefixes, materialize_and_measure(representatives), "shingle", "inner"
    )
    pairs = pairs.withColumn("lead", F.explode(F.array("most_typical", "smallest")))
    return pairs.filter(_is_candidate_pair()).select(
        "node", F.col("lead.node").alias("partner")
    )


def _aggregate_by_component(prefixes: DataFrame) -> DataFrame:
    return prefixes.groupBy("shingle", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )


def _remaining_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all pairs that could still merge two components, pruning whole components before joining their nodes."""
    prefix_index = _index_prefixes(prefixes)
    component_index = _aggregate_by_component(prefix_index.select("shingle", "lead.*"))
    component_pairs = (
        _aggregate_by_component(prefixes)
        .join(
            component_index.select(
                "shingle", F.struct("component", "size", "reach").alias("lead")
            ),
            "shingle",
        )
        .filter(_is_candidate_pair())
        .withColumn("other", F.col("lead.component"))
        .drop("lead")
    )
    return (
        component_pairs.join(
            prefix_index.withColumn("other", F.col("lead.component")),
            ["shingle", "other"],
        )
        .filter(_is_candidate_pair())
        .select("shingle", "component", "lead")
        .join(prefixes, ["shingle", "component"])
        .filter(_is_candidate_pair() & F.expr("(lead.size, lead.node) < (size, node)"))
        .select("node", F.col("lead.node").alias("partner"))
    )


def _build_duplicate_graph(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> _DuplicateGraph:
    """Verify edges in three passes, each skipping the pairs that earlier passes connected.

    Pass 1 checks each node's top LSH candidates. Pass 2 checks the other LSH pairs, except between crowded nodes, where
    it uses the prefix filter's most likely pairs instead. Pass 3 checks all pairs the prefix filter still cannot prune.
    """
    lsh_pairs = materialize_and_measure(forest_candidates(nodes)).rows
    endpoints = lsh_pairs.selectExpr("node", "node = partner AS crowded").union(
        lsh_pairs.selectExpr("partner", "false")
    )
    candidate_nodes = (
        endpoints.groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .join(nodes.select("node", "digest"), "node")
    )
    texts = docs.select(text_digest().alias("digest"), sanitized_text().alias("text"))
    texts = materialize_and_measure(
        join_lookup(texts, materialize_and_measure(candidate_nodes), "digest", "inner")
        .drop("digest")
        .dropDuplicates(["node"])
    )
    crowded_texts = texts.rows.filter("crowded")
    graph = _DuplicateGraph(texts.rows, similarity)

    candidates = lsh_pairs.filter("node != partner")
    top_partners = F.array(
        F.min("partner"), F.max_by("partner", F.struct("votes", -F.col("partner")))
    )
    top_candidates = candidates.groupBy("node").agg(top_partners.alias("partners"))
    graph.confirm(top_candidates.withColumn("partner", F.explode("partners")))

    prefixes = _prefixes(crowded_texts, similarity)
    crowded_nodes = materialize_and_measure(crowded_texts.select("node", "crowded"))
    flagged = join_lookup(candidates, crowded_nodes, "node")
    flagged = join_lookup(
        flagged,
        crowded_nodes.renamed(node="partner", crowded="also_crowded"),
        "partner",
    )
    sparse_pairs = flagged.filter(
        F.isnull("crowded") | F.isnull("also_crowded")
    ).select("node", "partner")
    graph.confirm(
        graph.apart(sparse_pairs).unionByName(_likely_pairs(graph.labelled(prefixes)))
    )
    graph.confirm(_remaining_pairs(graph.labelled(prefixes)))
    return graph


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``digest`` of each text that has a duplicate, with its group's ``component`` and ``first_id``."""
    texts = docs.select("doc_id", "text").filter(sanitized_text().rlike(WORD_PATTERN))
    signatures = with_fields(
        texts,
        sanitized_text(),
        similarity.signatures,
        "signature array<long>",
        _SIGNED_AT_ONCE,
    )
    nodes = signatures.groupBy(text_digest().alias("digest"), "signature").agg(
        F.min("doc_id").alias("own_id"), F.count("*").alias("copies")
    )
    nodes = materialize_and_measure(
        nodes.withColumn("node", F.monotonically_increasing_id())
    ).rows
    labelled = _build_duplicate_graph(docs, nodes, similarity).labelled(
        nodes.drop("signature")
    )
    groups = labelled.groupBy("component").agg(
        F.min("own_id").alias("first_id"), F.sum("copies").alias("members")
    )
    duplicates = join_lookup(
        labelled,
        materialize_and_measure(groups.filter("members > 1")),
        "component",
        "inner",
    )
    return duplicates.select("digest", "component", "first_id")


def _with_duplicate_group(docs: DataFrame, name: str, groups: DataFrame) -> DataFrame:
    """Add each document's duplicate group as the struct column ``name``, which is null if it has no duplicate."""
    digest_col = unique_column_name(docs, "digest")
    lookup = groups.select(
        F.col("digest").alias(digest_col), F.struct("component", "first_id").alias(name)
    )
    return join_lookup(
        docs.withColumn(digest_col, text_digest()),
        materialize_and_measure(lookup),
        digest_col,
    ).drop(digest_col)


def with_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are direct or transitive near duplicates, using ``doc_id`` and the full ``text``.

    Adds ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` (true for rows with that id). A text
    that is null or has no words never matches. Null ids sort last, so such a row is kept only if its group has no other
    id. Duplicate rows fall into the same group and get the same result.
    """
    group_col = unique_column_name(docs, "group")
    docs_with_sizes = with_fields(
        docs.drop("component_id", "kept"),
        sanitized_text(),
        similarity.sizes,
        "n_shingles long",
    )
    return (
        _with_duplicate_group(
            docs_with_sizes, group_col, _find_duplicate_groups(docs, similarity)
        )
        .withColumn("component_id", F.coalesce(F.col(group_col).first_id, "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .drop(group_col)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per :func:`with_near_duplicates` group, preserving the input columns.

    Keeps the row with the minimum id, breaking ties by a hash of the whole row. Rows without words are always kept.
    """
    group_col = unique_column_name(docs, "group")
    grouped = _with_duplicate_group(
        docs, group_col, _find_duplicate_groups(docs, similarity)
    )
    group = F.col(group_col)
    is_unique = F.isnull(group_col)
    row = F.struct(
        *(F.col(f"`{column.replace('`', '``')}`") for column in docs.columns)
    )
    min_id_rows = grouped.filter(
        ~is_unique & F.col("doc_id").eqNullSafe(group.first_id)
    )
    deduplicated = min_id_rows.groupBy(group.component).agg(
        F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    )
    return grouped.filter(is_unique).drop(group_col).union(deduplicated.select("row.*"))
