import zlib
from collections import Counter

import numpy as np
import pytest

from eyescreen.llm import jobs
from eyescreen.llm.kneser_ney import KneserNey, BroadcastModels, TableModels
from eyescreen.llm.language import train_language_models, with_language
from tests.helpers import table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    generate_text,
    write_documents,
)

LANGS = ("aa", "bb", "cc")


def labelled(count):
    langs = enumerate(LANGS * (count // len(LANGS)))
    return [
        {"doc_id": seed, "text": generate_text(seed, 40, lang), "lang": lang}
        for seed, lang in langs
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability recursively from the highest-order n-gram counts."""
    if not ngram:
        return 2**-16
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def hashes(ngrams):
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be"), "big") for ngram in ngrams],
        np.uint64,
    )


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(0, 100, "cc")
    counts = Counter(text[start : start + 4] for start in range(len(text) - 3))
    model = KneserNey(hashes(counts), np.array([*counts.values()]))
    queries = [*list(counts)[:9], "xxжи", "жилx", "xxxx"]
    assert model.probabilities(hashes(queries)) == pytest.approx(
        [reference_kneser_ney_probability(counts, ngram) for ngram in queries]
    )
    all_continuations = hashes([text[:3] + "\0"]) + np.arange(2**16, dtype=np.uint64)
    assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark):
    invalid_rows = [
        {"text": None, "lang": "no text"},
        {"text": "123", "lang": "no letter"},
        {"text": "no label"},
    ]
    models = train_language_models(
        create_documents_df(spark, labelled(1200) + invalid_rows, "calibrates", "gram")
    )
    assert tuple(models.models.languages) == tuple(sorted(models.limits)) == LANGS
    texts = [
        *(generate_text("new", 200, lang) for lang in LANGS),
        generate_text("long", 50_000).upper(),
        "quite foreign words 𐐀",
    ]
    actual = collect_in_input_order(
        with_language(
            create_documents_df(
                spark, make_documents([*texts, None, "", "12 !?"], lang="bb"), "Score"
            ),
            models,
        )
    )
    assert [row["lang_pred"] for row in actual[:4]] == [*LANGS, "aa"] and all(
        row["score"] > 0.99 for row in actual[:4]
    )
    assert [row["rejected"] for row in actual] == [False] * 4 + [True] * 4
    assert {
        (row["lang_pred"], row["score"], row["cross_entropy"]) for row in actual[5:]
    } == {("und", 0, None)}


@pytest.mark.parametrize(
    ("shared_grams", "any_size"), [(300, "small"), (0, "large")], indirect=["any_size"]
)
def test_table_models_match_broadcast_models(spark, shared_grams, any_size):
    rows = [*labelled(60), {"text": "한국어 문장 한국어", "lang": "dd"}]
    unseen_texts = [
        *EDGE_CASE_TEXTS,
        "한국 문장어",
        *[generate_text("new", 30) + generate_text("new", 30, "bb")] * 30,
    ]
    docs = create_documents_df(
        spark,
        rows + make_documents(unseen_texts),
        "cost",
        "digest",
        "Rare",
        "cross_entropy",
    )
    broadcast_models = train_language_models(docs)
    table_models = train_language_models(docs, shared_grams)
    assert isinstance(broadcast_models.models, BroadcastModels) and isinstance(
        table_models.models, TableModels
    )
    expected, actual = (
        collect_in_input_order(with_language(docs, models))
        for models in (broadcast_models, table_models)
    )
    assert all(row["lang_pred"] == row["lang"] for row in actual[: len(rows)])
    for column in ("score", "cross_entropy"):
        values = (
            np.array([row.pop(column) for row in rows], float)
            for rows in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=1e-9)
    assert actual == expected


@pytest.mark.parametrize(
    ("langs", "answer"), [([], ("und", 0)), (["y", "x"], ("x", 0.5))]
)
def test_handles_empty_training_set_and_tied_scores(spark, langs, answer):
    models = train_language_models(
        create_documents_df(spark, [{"text": "same", "lang": lang} for lang in langs])
    )
    [row] = collect_in_input_order(
        with_language(create_documents_df(spark, make_documents(["same"])), models)
    )
    assert (row["lang_pred"], row["score"]) == answer
    assert (
        collect_in_input_order(with_language(create_documents_df(spark, []), models))
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        row | {"lang": "leak"} if is_held_out(row["doc_id"]) else row
        for row in labelled(60)
    ]
    actual = collect_by_doc_id(
        jobs.document_languages(
            spark, write_documents(tmp_path, [*rows, {"text": "qq", "lang": "leak"}])
        )
    )
    assert {row["lang_pred"] for row in actual.values()} == set(LANGS) and actual[None][
        "held_out"
    ] is False


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = table_rows(sample_dir, "documents")
    actual = collect_by_doc_id(jobs.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == is_held_out(doc_id) and 0 <= row["score"] <= 1
        for doc_id, row in actual.items()
    )
    held_out_rows = [row for row in rows if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows]
        )
        > 0.98
    )
