"""Test token encoding, decoding and counting against the ``tokenizers`` library."""

import hashlib
import json
import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from eyescreen.llm import bpe, jobs
from eyescreen.llm.token_counts import TokenCounter, entry_states, with_token_counts
from eyescreen.llm.vocabulary import read_vocabulary, tokenizer_path
from eyescreen.runtime import local_frame
from tests.helpers import executed_plan, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"  \n\t'''stmdrvelab12.!-=é漢😀  ́İΣ\x1c\x85Ᲊ²",
    "<|endoftext|>",
    "<|startoftext|>",
    "'ll",
    "tion",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    random_texts += [
        "".join(map(chr, rng.choices(code_points, k=200))) for _ in range(100)
    ]
    repeated_texts = [
        unit * count
        for unit in ("a", "-", "=-", " ", "the", "0")
        for count in (2, 3, 31, 32, 63, 64, 65, 777)
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *random_texts,
        *repeated_texts,
        "<|EndOfText|>",
        generate_text(0, 40_000, "bb"),
        generate_text(1, 9000).replace(" ", ""),
    ]


def reference_encode_decode(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [jobs.ENCODING_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, texts, name):
    vocabulary = read_vocabulary(spark, tokenizer_path(name))
    docs = create_documents_df(spark, make_documents(texts), "Token_Ids", "decoded")
    actual = collect_in_input_order(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    )
    assert (
        [row["token_ids"] for row in actual],
        [row["decoded"] for row in actual],
    ) == reference_encode_decode(name, texts)
    assert vocabulary.word_end or [row["decoded"] for row in actual] == [
        text or "" for text in texts
    ]


def test_token_counts_match_reference_tokenizer_without_shuffle(spark, texts):
    vocabulary = read_vocabulary(spark, tokenizer_path(jobs.COUNTING_TOKENIZER))
    counts_df = with_token_counts(
        create_documents_df(spark, make_documents(texts), "n_tokens"), vocabulary
    )
    assert "Exchange" not in executed_plan(counts_df)
    expected = zip(
        texts, reference_encode_decode(jobs.COUNTING_TOKENIZER, texts)[0], strict=True
    )
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in collect_in_input_order(counts_df)
    ] == [(len((text or "").encode()), len(ids)) for text, ids in expected]


@pytest.mark.parametrize("nothing", [[], [None, ""]])
def test_empty_input_has_no_tokens(spark, nothing):
    docs = create_documents_df(spark, make_documents(nothing))
    encoding_vocab = read_vocabulary(spark, tokenizer_path(jobs.ENCODING_TOKENIZER))
    counting_vocab = read_vocabulary(spark, tokenizer_path(jobs.COUNTING_TOKENIZER))
    for result in (
        bpe.decode(bpe.encode(docs, encoding_vocab), encoding_vocab),
        with_token_counts(docs, counting_vocab),
    ):
        assert [row["n_tokens"] for row in collect_in_input_order(result)] == [0] * len(
            nothing
        )


def test_decode_skips_null_and_unknown_ids(spark):
    vocabulary = read_vocabulary(spark, tokenizer_path(jobs.ENCODING_TOKENIZER))
    encoded_df = local_frame(
        spark, [(None,), ([64, None, -1, 10**6, 320],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()] == [
        "",
        "a a</w>",
    ]


def test_round_trip_with_encoding_tokenizer_has_one_python_eval_node(spark):
    vocabulary = read_vocabulary(spark, tokenizer_path(jobs.ENCODING_TOKENIZER))
    plan = executed_plan(
        bpe.decode(
            bpe.encode(create_documents_df(spark, make_documents(["a b"])), vocabulary),
            vocabulary,
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "from_json" not in plan


def test_prefix_scan_matches_sequential_evaluation():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(9), (77, 1)), axis=1
    )
    assert entry_states(transitions).tolist() == list(
        accumulate(
            transitions[:-1], lambda state, transition: transition[state], initial=0
        )
    )


def test_transition_cache_eviction_does_not_change_counts():
    counter = TokenCounter(
        [(b"b", b"c"), (b"a", b"b"), (b"a", b"a"), (b"aa", b"aa")], max_transitions=3
    )
    assert [
        counter.count(piece)
        for piece in (b"abc", b"aab", b"aabc", b"aaaaa", b"aaaab", b"")
    ] == [2, 2, 2, 2, 3, 0]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    (tmp_path / "random.json").write_text(
        json.dumps({"model": {"type": "BPE", "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        read_vocabulary(spark, str(tmp_path / "random.json"))
    with pytest.raises(ValueError, match="can be compiled"):
        with_token_counts(
            create_documents_df(spark, []),
            read_vocabulary(spark, tokenizer_path(jobs.ENCODING_TOKENIZER)),
        )
    with pytest.raises(ValueError, match="out of order"):
        TokenCounter([(b"ab", b"c"), (b"a", b"b")])


def test_jobs_match_reference_tokenizer(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in table_rows(small_dir, "documents")),
        strict=True,
    )
    round_trips = collect_by_doc_id(jobs.token_round_trip(spark, small_dir))
    counts = collect_by_doc_id(jobs.token_counts(spark, small_dir))
    for doc_id, tokens, decoded in zip(
        doc_ids, *reference_encode_decode(jobs.ENCODING_TOKENIZER, texts), strict=True
    ):
        assert [*round_trips[doc_id].values()] == [
            doc_id,
            len(tokens),
            sha256_hex(" ".join(map(str, tokens))),
            sha256_hex(decoded),
        ]
    for doc_id, tokens, text in zip(
        doc_ids, *reference_encode_decode(jobs.COUNTING_TOKENIZER, texts), strict=True
    ):
        assert [*counts[doc_id].values()] == [
            doc_id,
            len(text.encode()),
            len(tokens),
            len(tokens) > 512,
        ]
