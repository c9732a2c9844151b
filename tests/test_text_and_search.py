from collections import Counter, defaultdict

import numpy as np
import pytest

from eyescreen.diagnoses import LETTERS
from eyescreen.operators.exams import has_diagnosis
from eyescreen.operators.search import age_at_most, contains_phrase, sex_is
from eyescreen.plans import search, text, text_sql
from eyescreen.sources.inputs import read_table
from eyescreen.sources.tables import Table
from tests.helpers import collect_by_key, executed_plan, run_sql, write_tables


def test_word2vec_clusters_tokens_by_diagnosis_and_replaces_saved_vectors(
    spark, sample_dir, tmp_path
):
    vocabulary = collect_by_key(
        text.keyword_word2vec(spark, sample_dir, str(tmp_path)), "token"
    )
    label_counts = defaultdict(Counter)
    for token, label in run_sql(
        f"SELECT unnest(tokens), label FROM ({text_sql.EXAM_TOKENS})", sample_dir
    ).fetchall():
        label_counts[token][label] += 1
    frequent = {
        token: counts.total()
        for token, counts in label_counts.items()
        if counts.total() >= 5
    }
    assert {token: row.token_count for token, row in vocabulary.items()} == frequent

    majority_labels = {
        token: x
        for token, n in frequent.items()
        for x in LETTERS
        if label_counts[token][x] > n / 2
    }
    vectors = np.array([vocabulary[token].word_vector for token in majority_labels])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    labels = np.array(list(majority_labels.values()))
    same_label = labels[:, None] == labels
    assert vectors.shape[1] == 32
    assert (
        cosines[same_label & ~np.eye(len(majority_labels), dtype=bool)].mean()
        >= cosines[~same_label].mean() + 0.1
    )

    vectors_df = text.text_vectors(
        spark, sample_dir, Table(spark, str(tmp_path)).read()
    )
    assert vectors_df.selectExpr(
        "sum(known_count)", "max(size(text_vector))"
    ).first() == (sum(frequent.values()), 32)


@pytest.mark.parametrize(
    "job", [text.keyword_tfidf, text.text_vectors, search.keyword_boolean_search]
)
def test_final_pass_over_large_table_tokenises_once_without_shuffle(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr("eyescreen.runtime.estimated_bytes", lambda _: 100 * 2**40)
    plan = executed_plan(job(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def collect_search_matches(df):
    return sorted((row.search_name, row.exam_id) for row in df.collect())


def test_custom_cohort_searches_treat_null_as_false(spark, tmp_path):
    rows = [
        {"exam_id": 1, "patient_age": "9", "patient_sex": "Male"},
        {"exam_id": 2, "flag_h": "1"},
    ]
    searches = {
        "not_child": ~age_at_most(17),
        "either": sex_is("Male") | has_diagnosis("H"),
    }
    result = search.cohort_search(spark, write_tables(tmp_path, exams=rows), searches)
    assert collect_search_matches(result) == [
        ("either", 1),
        ("either", 2),
        ("not_child", 2),
    ]


def test_custom_keyword_searches(spark, tmp_path):
    texts = ["Open-Angle glaucoma", "angle open", "reopen angle", "", None]
    rows = [
        {"exam_id": exam_id, "eye": "left", "left_keywords": keywords}
        for exam_id, keywords in enumerate(texts)
    ]
    searches = {
        "phrase": contains_phrase("OPEN angle"),
        "without": ~contains_phrase("open"),
    }
    result = search.keyword_boolean_search(
        spark, write_tables(tmp_path, exams=rows), searches
    )
    assert collect_search_matches(result) == [
        ("phrase", 0),
        ("without", 2),
        ("without", 3),
    ]
    with pytest.raises(ValueError, match="no word"):
        contains_phrase(" - ")
