from collections import defaultdict
from fractions import Fraction

import pytest

from eyescreen.llm import jobs
from eyescreen.llm.mixing import repeated, water_fill, with_repeat_counts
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


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: Fraction(
                remaining_budget * weights[source], sum(map(weights.get, uncapped))
            )
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_mix_meets_targets(rows, actual):
    rows_by_source = defaultdict(list)
    for row, result in zip(rows, actual, strict=True):
        assert (
            result["size"] == len(split_words(row["text"]))
            and 0 <= result["repeats"] <= 3
        )
        rows_by_source[row.get("source")].append(result)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_mix_meets_targets_for_edge_case_sources_and_is_deterministic(spark, any_size):
    counts = {"": 2, "B": 300, "a": 30, "￿": 40, "😀": 60, None: 5}
    rows = [
        {"text": generate_text(seed, 5 + seed % 40), "source": name}
        for name in counts
        for seed in range(counts[name])
    ]
    rows += make_documents(
        [*EDGE_CASE_TEXTS, generate_text(0, 5000)], source="B"
    ) + make_documents([None, " "], source="wordless")
    rows += [{"doc_id": 1, "text": "twice", "source": "B"}] * 2
    docs = create_documents_df(
        spark, rows, "size", "Taken", "key", "plan", "copy", "draw"
    )
    mix_df = with_repeat_counts(docs, (5, 2, 1))
    actual = collect_in_input_order(mix_df)
    assert_mix_meets_targets(rows, actual)
    assert all(
        row["key"] == row["plan"] == "extra" and (row["size"] or not row["repeats"])
        for row in actual
    )
    rerun_rows = collect_in_input_order(
        repeated(with_repeat_counts(docs.repartition(5), (5, 2, 1)))
    )
    assert rerun_rows == [row for row in actual for _ in range(row["repeats"])]


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = local_frame(
        spark, [(10, 1.0), (130, 1.0), (860, 1.0)], "source_size long, weight double"
    )
    assert sorted(row.target for row in water_fill(sources, 1.0, 3.0).collect()) == [
        30,
        390,
        580,
    ]
    assert sorted(row.target for row in water_fill(sources, 9.0, 2.0).collect()) == [
        20,
        260,
        1720,
    ]


def test_respects_named_weights_and_seed_and_rejects_negative_weights(spark):
    docs = create_documents_df(
        spark,
        [
            row
            for name in ("a", None, "left out")
            for row in make_documents(["word"] * 40, source=name)
        ],
    )
    first, second = (
        collect_in_input_order(with_repeat_counts(docs, {"a": 1, None: 3}, seed=seed))
        for seed in (0, 1)
    )
    assert [
        sum(row["taken"] for row in first[start : start + 40]) for start in (0, 40, 80)
    ] == [30, 90, 0]
    assert first != second
    with pytest.raises(ValueError, match="not negative"):
        with_repeat_counts(docs, [-1])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_zero_target_and_sampled_size(spark, texts):
    actual = collect_in_input_order(
        with_repeat_counts(create_documents_df(spark, make_documents(texts)), [1])
    )
    assert [(row["target"], row["taken"]) for row in actual] == [(0, 0)] * len(texts)


def test_job_meets_source_targets(spark, sample_dir):
    rows = table_rows(sample_dir, "documents")
    actual = collect_by_doc_id(jobs.source_mix(spark, sample_dir))
    assert_mix_meets_targets(rows, [actual[row["doc_id"]] for row in rows])
