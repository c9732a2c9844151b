"""Tests for the corpus pipeline. All texts and the email address are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eyescreen.llm import jobs
from eyescreen.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_documents,
    generate_text,
    write_documents,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = [generate_text(seed, 100) for seed in range(40)]
    texts[7] += " write to made.up@example.com"
    dropped_texts = [
        texts[3],
        f"{texts[5]} and more",
        texts[9].upper(),
        "too short",
        None,
    ]
    rows = [
        row | {"source": "a" if row["doc_id"] < 8 else "b"}
        for row in make_documents(texts + dropped_texts, lang="aa")
    ]
    result = corpus_pipeline.run(
        spark, write_documents(tmp_path, [*rows, rows[0]]), str(tmp_path / "out")
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)

    filtered, deduplicated, redacted, mixed = (sorted(df.collect()) for df in stage_dfs)
    assert [row.doc_id for row in filtered] == [0, *range(42)]
    assert [row.doc_id for row in deduplicated] == list(range(40))
    texts[7] = texts[7].replace("made.up@example.com", "[EMAIL]")
    assert [(row.text, row.n_chars) for row in redacted] == [
        (text, len(text)) for text in texts
    ]
    assert Counter(row.source for row in mixed) == {"a": 24, "b": 16}
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.ENCODING_TOKENIZER))
    assert sorted((row.doc_id, row.token_ids) for row in result) == [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 2),
        ("near_duplicates", 12),
        ("personal_data", 18),
        ("source_mix", 12),
        ("bpe_encoding", 18),
    ],
)
def test_stage_handles_nulls_edge_cases_duplicates_and_column_collisions(
    spark, name, count
):
    rows = [{"text": text} for text in (*EDGE_CASE_TEXTS, generate_text(0, 20_000))] * 2
    docs = create_documents_df(
        spark, rows, "kept", "group", "size", "repeats", "spans", "token_ids"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert result.toArrow().num_rows == count
    assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS or name == "bpe_encoding"
