from collections import Counter

import numpy as np
import pytest

from eyescreen.llm import jobs
from eyescreen.llm.quality import jensen_shannon, fit_reference_profiles, with_quality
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

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_base_metrics_match_brute_force_and_determine_filtering_without_references(
    spark,
):
    half_repeated = " ".join(f"w{index}" for index in [*range(20), *range(60)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x y",
        "z x y z",
        "l\nl\r\nl\n \n \nl <b>",
        half_repeated,
        half_repeated[:-4],
        half_repeated,
    ]
    texts += [generate_text(0, count) for count in (49, 50, 60_000)]
    actual = collect_in_input_order(
        with_quality(
            create_documents_df(spark, make_documents(texts), "KEPT", "n_words"),
            references=[],
        )
    )
    assert [[row[name] for name in BASE_COLUMNS] for row in actual] == list(
        map(base_measures, texts)
    )
    assert all(
        row["kept"] != row["base_failed"] and row["char_distance"] is None
        for row in actual
    )


def test_rejects_divergent_text_and_keeps_prose_regardless_of_language_label(spark):
    rows = [
        {"text": generate_text(seed, 200, lang), "lang": lang}
        for lang in ("aa", "cc")
        for seed in range(20)
    ]
    rows += [
        {"text": generate_text(99, 50), "lang": lang} for lang in (None, "cc", "unseen")
    ]
    words = generate_text(77, 400).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 3),
    ]
    low_quality_texts += [" ".join(map(str, range(400))), None, ""]
    actual = collect_in_input_order(
        with_quality(
            create_documents_df(
                spark,
                rows + make_documents(low_quality_texts, lang="aa"),
                "feature",
                "rank",
            )
        )
    )
    assert [row["kept"] for row in actual] == [True] * len(rows) + [False] * len(
        low_quality_texts
    )
    assert [row["reference_lang"] for row in actual[39:43]] == ["cc", "aa", "aa", "aa"]
    assert not any(row["base_failed"] for row in actual[:-2])


def test_reference_profile_aggregates_word_counts_across_documents(spark):
    texts = [generate_text(seed, 300) for seed in range(12)]
    [reference] = fit_reference_profiles(
        create_documents_df(spark, make_documents(texts)).repartition(3)
    )
    counts = Counter(word.strip(".") for text in texts for word in text.split())
    assert (
        reference.lang is None
        and reference.words
        == sorted(counts, key=lambda word: (-counts[word], word))[:24]
    )
    assert reference.word_shares[:-1] * 3600 == pytest.approx(
        [counts[word] for word in reference.words]
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[7, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_empty_input_returns_no_rows(spark):
    assert collect_in_input_order(with_quality(create_documents_df(spark, []))) == []


def test_job_agrees_with_held_out_quality_labels(spark, sample_dir):
    actual = collect_by_doc_id(jobs.document_quality(spark, sample_dir))
    for row in table_rows(sample_dir, "documents"):
        assert [actual[row["doc_id"]][name] for name in BASE_COLUMNS] == base_measures(
            row["text"]
        )
    labelled_rows = [
        (actual[row["doc_id"]], row["quality"])
        for row in table_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == is_good
                for row, is_good in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.99
    )
