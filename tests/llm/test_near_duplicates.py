import itertools
import random
import re

import pyarrow as pa
import pytest

from eyescreen.llm import jobs, lsh_forest, near_duplicates
from eyescreen.llm.components import connected_components
from eyescreen.llm.near_duplicates import drop_near_duplicates, with_near_duplicates
from eyescreen.llm.shingles import SimilarityConfig
from eyescreen.runtime import local_frame
from tests.helpers import table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    generate_text,
    split_words,
)


def get_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows):
    """Return each row's shingle count and the minimum doc_id in its connected component."""
    shingle_sets = [get_shingles(row["text"]) for row in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and components[a] is not components[b]
            and 100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        [
            rows[member]["doc_id"]
            for member in component
            if rows[member]["doc_id"] is not None
        ]
        for component in components
    ]
    return [
        (len(shingles), min(doc_ids, default=None))
        for shingles, doc_ids in zip(shingle_sets, member_ids, strict=True)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 60)
    chain = [f"c{index}" for index in range(200)]
    threshold_words = [f"t{index}" for index in range(44)]
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)),
        *(f"{boilerplate} {generate_text(seed, 1 + seed % 30)}" for seed in range(70)),
        *(" ".join(chain[start : start + 80]) for start in range(0, 120, 10)),
        # Sharing 30 of 40 shingles meets the Jaccard threshold; 29 of 40 does not.
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:34], threshold_words[11:])
        ),
        *(
            "Two Words",
            "two\twords",
            "two words more",
            "É b",
            "é b",
            long_text,
            apply_random_edits(long_text, 0, 50),
        ),
        *(generate_text(seed, 40) for seed in range(200, 230)),
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, base),
        (None, "nobody's text"),
        (None, None),
        (3, "same id"),
        (999, "twice"),
        (999, "twice"),
    ]
    return make_documents(texts) + [
        {"doc_id": doc_id, "text": text} for doc_id, text in id_edge_cases
    ]


def assert_groups_match(spark, rows):
    actual = collect_in_input_order(
        with_near_duplicates(
            create_documents_df(
                spark, rows, "kept", "group", "node", "Component_Id", "digest"
            )
        )
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in actual
    ] == brute_force_components(rows)
    assert all(
        row["kept"] == (row["doc_id"] == row["component_id"])
        and row["group"] == "extra"
        for row in actual
    )


def test_groups_match_brute_force(spark, rows, any_size):
    assert_groups_match(spark, rows)


def test_exact_fallback_groups_dense_nodes_without_lsh_candidate_pairs(
    spark, rows, monkeypatch
):
    def mark_all_nodes_dense(nodes):
        return nodes.selectExpr("node", "node AS partner", "1 AS votes")

    monkeypatch.setattr(near_duplicates, "forest_candidates", mark_all_nodes_dense)
    assert_groups_match(spark, rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    pairs = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (8, ""),
        (8, ""),
        (2, "own"),
    ]
    docs = create_documents_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        "kept",
        "group",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_in_input_order(deduplicated_df)] == [
        2,
        7,
        8,
        8,
        2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_in_input_order(with_near_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_job_matches_brute_force(spark, small_dir):
    rows, actual = table_rows(small_dir, "documents"), collect_by_doc_id(
        jobs.near_duplicate_groups(spark, small_dir)
    )
    actual = [actual[row["doc_id"]] for row in rows]
    assert [
        (row["n_shingles"], row["component_id"]) for row in actual
    ] == brute_force_components(rows)


def test_signature_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(length))
        for pair in range(500)
        for length in (44, 34)
    ]
    signatures = (
        SimilarityConfig()
        .signatures(pa.array(texts))["signature"]
        .flatten()
        .to_numpy()
        .reshape(500, 2, -1)
    )
    collisions = signatures[:, 0] == signatures[:, 1]
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.75**4, abs=0.015
    )


def test_lsh_prefix_depth_adapts_to_path_density():
    dense_paths = [(1, (node // 5) << 48 | node, node) for node in range(1000)]
    sparse_paths = [(2, node << 48, node) for node in range(1000, 1004)]
    paths = pa.table(
        list(zip(*[(0, 0, -1), *dense_paths, *sparse_paths, (3, 0, -2)], strict=True)),
        names=["top", "below", "node"],
    )
    pairs = set(
        zip(*lsh_forest._find_candidate_pairs(paths).to_pydict().values(), strict=True)
    )
    assert {
        (1003, 1000),
        (1002, 1000),
        (504, 500),
        (505, 504),
        (777, 0),
        (777, 777),
    } <= pairs
    assert not {(506, 504), (1000, 999), (1001, 1001)} & pairs and len(pairs) < 5000


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(100, 160))]
    labels = connected_components(
        local_frame(spark, edges, "node long, partner long"),
        len(edges),
        links_per_task=40,
    )
    assert dict(labels.rows.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 160), 999], 100)
