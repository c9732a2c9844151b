import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eyescreen.llm import jobs
from eyescreen.llm.induced_sort import descending_suffixes
from eyescreen.llm.repeated_bytes import without_repeated_bytes
from eyescreen.llm.repeated_windows import level_lengths, without_repeated_windows
from eyescreen.llm.spilling import SpillingQueue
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


def compute_removal_masks(sequences, width):
    """Return a byte mask per sequence, marking elements covered by a window that occurs more than once in the corpus."""
    windows = [
        [items[start : start + width] for start in range(len(items) - width + 1)]
        for items in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [bytearray(len(items)) for items in sequences]
    for seq_windows, mask in zip(windows, masks, strict=True):
        for start in (
            start for start, window in enumerate(seq_windows) if counts[window] > 1
        ):
            mask[start : start + width] = b"\1" * width
    return masks


def drop_flagged(items, mask):
    return [
        item for item, is_removed in zip(items, mask, strict=True) if not is_removed
    ]


def expected_word_dedup(rows, window):
    texts = [tuple(split_words(row["text"])) for row in rows]
    texts_with_masks = zip(texts, compute_removal_masks(texts, window), strict=True)
    return [
        (len(words), sum(mask), drop_flagged(words, mask))
        for words, mask in texts_with_masks
    ]


def expected_byte_dedup(rows, length):
    texts = [(row["text"] or "").encode() for row in rows]
    return [
        (
            len(text),
            sum(mask),
            [run.span() for run in re.finditer(b"\1+", mask)],
            bytes(drop_flagged(text, mask)),
        )
        for text, mask in zip(texts, compute_removal_masks(texts, length), strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    passage = generate_text("passage", 80, "cc")
    line = generate_text("line", 12)
    long_text = generate_text("long", 12_000)
    by_word_count = {
        count: " ".join(f"w{count}.{word}" for word in range(count))
        for count in (34, 35, 36)
    }
    by_byte_count = {
        count: "".join(random.Random(count).choices("abcdefgh", k=count))
        for count in (199, 200, 201)
    }
    boundary_words = generate_text("halves", 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{line}\n{generate_text(seed, seed)} {passage if seed % 3 else ''} {generate_text(-seed, 9)}"
            for seed in range(60)
        ),
        *(
            f"{delimiter} {text} {delimiter}"
            for text in by_word_count.values()
            for delimiter in "XY"
        ),
        *(
            f"{delimiter}{text}{delimiter}"
            for text in by_byte_count.values()
            for delimiter in "XY"
        ),
        # Windows must not span document boundaries: the first two texts together must not match the third.
        *(
            " ".join(boundary_words[:20]),
            " ".join(boundary_words[20:40]),
            " ".join(boundary_words[:40]),
        ),
        *(
            by_word_count[35].replace(" ", "\n\t"),
            by_word_count[36].upper(),
            "go " * 35,
            "on " * 36,
            "é" * 100,
            "ü" * 101,
        ),
        f"{long_text} {long_text[5000:5400]} end",
    ]
    return make_documents(texts) + [
        {"doc_id": None, "text": passage},
        *[{"doc_id": 1, "text": generate_text("twice", 50)}] * 2,
    ]


@pytest.mark.parametrize("window", [35, 2])
def test_word_dedup_matches_brute_force_across_shards(spark, rows, window):
    actual = collect_in_input_order(
        without_repeated_windows(
            create_documents_df(spark, rows, "N_Words", "shard"),
            window,
            shard_bytes=4000,
        )
    )
    actual = [
        (row["n_words"], row["n_removed"], split_words(row["kept_text"]))
        for row in actual
    ]
    assert actual == expected_word_dedup(rows, window)


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    actual = collect_in_input_order(
        without_repeated_windows(
            create_documents_df(
                spark, make_documents([" one\n\na b  c\ttwo ", "three\na b c"])
            ),
            3,
        )
    )
    assert [row["kept_text"] for row in actual] == [" one\n\ntwo ", "three\n"]


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (35, 64, 5)] == [
        [9, 18, 35],
        [8, 16, 32, 64],
        [5],
    ]


@pytest.mark.parametrize(("length", "memory_items"), [(200, 2**20), (13, 2000)])
def test_byte_dedup_matches_brute_force_with_and_without_spilling(
    spark, rows, length, memory_items
):
    actual = collect_in_input_order(
        without_repeated_bytes(
            create_documents_df(spark, rows, "spans", "content"),
            length,
            4000,
            memory_items,
        )
    )
    assert expected_byte_dedup(rows, length) == [
        (
            row["n_bytes"],
            row["n_removed"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept_bytes"],
        )
        for row in actual
    ]


@pytest.mark.parametrize("operator", [without_repeated_windows, without_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_no_removals(spark, operator, texts):
    assert [
        row["n_removed"]
        for row in collect_in_input_order(
            operator(create_documents_df(spark, make_documents(texts)))
        )
    ] == [0] * len(texts)


def test_jobs_match_brute_force(spark, small_dir):
    rows = table_rows(small_dir, "documents")
    word_results, byte_results = (
        collect_by_doc_id(job(spark, small_dir))
        for job in (jobs.repeated_word_windows, jobs.repeated_byte_strings)
    )
    for row, (n_words, n_removed, remaining) in zip(
        rows, expected_word_dedup(rows, 35), strict=True
    ):
        digest = hashlib.sha256(" ".join(remaining).encode()).hexdigest()
        assert list(word_results[row["doc_id"]].values())[1:] == [
            n_words,
            n_removed,
            digest,
        ]
    for row, (n_bytes, n_removed, spans, remaining) in zip(
        rows, expected_byte_dedup(rows, 200), strict=True
    ):
        digest = hashlib.sha256(remaining).hexdigest()
        assert list(byte_results[row["doc_id"]].values())[1:] == [
            n_bytes,
            n_removed,
            len(spans),
            digest,
        ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=60),
    st.integers(1, 4),
    st.sampled_from([1, 5, 200]),
    st.sampled_from([3, 16, 1000]),
)
def test_induced_sort_returns_suffix_and_lcp_arrays(symbols, repeats, max_lcp, budget):
    text = bytes(symbols) * repeats
    actual = zip(
        *descending_suffixes(np.frombuffer(text, np.uint8), max_lcp, budget),
        strict=True,
    )
    positions, lcp_lengths = (np.concatenate(chunks).tolist() for chunks in actual)
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[position:] for position in positions] == suffixes
    assert lcp_lengths == [
        min(len(os.path.commonprefix(pair)), max_lcp)
        for pair in zip(suffixes, [b"", *suffixes])
    ]


def test_induced_sort_peak_memory_is_below_output_size():
    text = np.random.default_rng(0).integers(0, 4, 400_000, np.uint8)
    tracemalloc.start()
    count = sum(len(positions) for positions, _ in descending_suffixes(text, 20, 4096))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 8 * count / 3


def test_queue_preserves_order_across_spills():
    with SpillingQueue(budget=5) as queue:
        for start in range(0, 40, 4):
            queue.push(start % 8, np.arange(start, start + 4))
        assert np.concatenate(list(queue.drain(4))).tolist() == [
            item for item in range(40) if item % 8 >= 4
        ]
