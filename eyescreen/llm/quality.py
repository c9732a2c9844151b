"""Quality filters based on how far a document's character and word distributions diverge from its language's.

The first pass over the corpus counts character classes and words to build a reference profile per language. The second
pass computes each document's Jensen-Shannon distance to the nearest profile. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.llm.arrays import (
    interval_mask,
    mix64,
    row_indices,
    row_sums,
    valid_window_mask,
    window_hashes,
)
from eyescreen.llm.columns import Fields, summarize_texts, sanitized_text, with_fields
from eyescreen.llm.texts import TextBatch, WordBatch, categories
from eyescreen.runtime import broadcast_model

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CHARACTER_CLASSES = (
    "other",
    "lower",
    "upper",
    "uncased",
    "digit",
    "punctuation",
    "symbol",
    "space",
)
MAX_LANGUAGES = 2000

_CLASS_CATEGORIES = {
    "lower": "Ll",
    "upper": "Lu Lt",
    "uncased": "Lm Lo Mn Mc Me",
    "digit": "Nd Nl No",
    "punctuation": "Pc Pd Ps Pe Pi Pf Po",
}
_PROSE_CLASSES = [
    CHARACTER_CLASSES.index(name) for name in ("lower", "uncased", "space")
]
_MIN_PROSE_RATIO = 0.75
_WORD_TRIM_CHARS = ".,;:!?\"'()«»“”„¿¡"
_MAX_COMMON_WORD_LENGTH = 64
_REPEAT_WINDOW = 3
_COUNTS_SCHEMA = "lang string, is_word boolean, feature string, n long"
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 (identical distributions) to 1 (disjoint distributions)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    common_words: int = 24
    min_reference_words: int = 1000


@dataclass(frozen=True)
class ReferenceProfile:
    """Relative frequencies of character classes and common words in one language.

    The last entry of ``word_shares`` covers all out-of-vocabulary words.
    """

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (square root of the base-2 divergence) to ``reference_probs``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((observed + reference_probs) / 2)
            - (entropy(observed) + entropy(reference_probs)) / 2,
            0,
            1,
        )
    )


def _within_tolerance(
    distances: np.ndarray, threshold: float, bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Check each distance against ``threshold``, widened by the sampling noise expected at its sample size."""
    return distances**2 <= threshold**2 + (bins - 1) / (
        8 * np.log(2) * np.maximum(sample_sizes, 1)
    )


@cache
def _class_table() -> np.ndarray:
    table = np.zeros(len(categories()), np.uint8)
    for name, category_codes in _CLASS_CATEGORIES.items():
        table[np.isin(categories(), category_codes.encode().split())] = (
            CHARACTER_CLASSES.index(name)
        )
    table[list(SYMBOLS)] = CHARACTER_CLASSES.index("symbol")
    table[list(WHITE_SPACE)] = CHARACTER_CLASSES.index("space")
    return table


def _histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(offsets) - 1) * n_bins, np.diff(offsets))
    flat_indices += bins
    return np.bincount(flat_indices, minlength=(len(offsets) - 1) * n_bins).reshape(
        -1, n_bins
    )


def _class_counts(texts: TextBatch) -> np.ndarray:
    code_points, offsets = texts.characters()
    return _histograms(_class_table()[code_points], offsets, len(CHARACTER_CLASSES))


def _normalize_vocabulary(words: WordBatch) -> pa.Array:
    return pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _WORD_TRIM_CHARS
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(valid_window_mask(words.offsets, _REPEAT_WINDOW))
    ngram_hashes = window_hashes(
        mix64(row_indices(words.offsets) << 32 | words.ids), _REPEAT_WINDOW
    )[starts]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return row_sums(
        interval_mask(repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.ids)),
        words.offsets,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _fails_base_rules(
    rules: QualityRules, n_words: np.ndarray, n_repeat_words: np.ndarray
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _count_features(rules: QualityRules, batch: pa.RecordBatch) -> Fields:
    """Count character classes and words per language over the texts eligible for a reference profile."""
    texts = TextBatch.of(batch["text"])
    langs = batch["lang"].dictionary_encode(null_encoding="encode")
    words = texts.words()
    lang_ids = langs.indices.to_numpy().astype(np.int64)
    class_counts = _class_counts(texts)
    is_eligible = class_counts[:, _PROSE_CLASSES].sum(
        axis=1
    ) >= _MIN_PROSE_RATIO * class_counts.sum(axis=1)
    is_eligible &= ~_fails_base_rules(rules, words.counts, _count_repeated_words(words))
    features = pa.concat_arrays(
        [pa.array(CHARACTER_CLASSES), _normalize_vocabulary(words)]
    )
    n_classes = len(CHARACTER_CLASSES)
    class_keys = (
        lang_ids[is_eligible, None] * len(features) + np.arange(n_classes)
    ).ravel()
    word_keys = (
        np.repeat(lang_ids * len(features) + n_classes, words.counts) + words.ids
    )
    word_keys, word_counts = np.unique(
        word_keys[np.repeat(is_eligible, words.counts)], return_counts=True
    )
    lang_indices, feature_indices = np.divmod(
        np.concatenate((class_keys, word_keys)), len(features)
    )
    return {
        "lang": langs.dictionary.take(lang_indices),
        "is_word": feature_indices >= n_classes,
        "feature": features.take(feature_indices),
        "n": np.concatenate((class_counts[is_eligible].ravel(), word_counts)),
    }


def fit_reference_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[ReferenceProfile]:
    """Fit a reference profile for each ``lang``, including null, from all of its prose-like documents.

    A document is prose-like if it passes the base rules and is at least 75% lowercase letters, uncased letters and
    whitespace. Languages with fewer than ``min_reference_words`` words in such documents are skipped. Only the
    profiles are collected to the driver.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts_df = summarize_texts(
        labelled_df, partial(_count_features, rules), _COUNTS_SCHEMA
    )
    counts_df = counts_df.groupBy("lang", "is_word", "feature").agg(
        F.sum("n").alias("n")
    )
    too_long = F.length("feature") > _MAX_COMMON_WORD_LENGTH
    rank = F.row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(too_long, F.desc("n"), "feature")
    )
    top_features_df = counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= max(rules.common_words, len(CHARACTER_CLASSES))
    )
    totals_df = counts_df.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    language_rows = (
        top_features_df.filter(~too_long)
        .unionByName(totals_df, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.max(F.when(F.col("is_word"), F.col("total"))).alias("n_words"),
            F.collect_list(
                F.when(F.isnull("total"), F.struct("rank", "is_word", "feature", "n"))
            ).alias("features"),
        )
        .filter(F.col("n_words") >= rules.min_reference_words)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values; it should name languages."
        )
    references = []
    for lang, n_words, features in language_rows:
        counts_by_class = {name: n for _, is_word, name, n in features if not is_word}
        top_words = {
            word: n
            for word_rank, is_word, word, n in sorted(features)
            if is_word and word_rank <= rules.common_words
        }
        class_counts = np.array([counts_by_class[name] for name in CHARACTER_CLASSES])
        word_counts = np.array([*top_words.values(), n_words - sum(top_words.values())])
        references.append(
            ReferenceProfile(
                lang,
                class_counts / class_counts.sum(),
                list(top_words),
                word_counts / n_words,
            )
        )
    return references


def _nearest_reference(
    references: Sequence[ReferenceProfile], class_counts: np.ndarray, words: WordBatch
):
    """Return the index, character distance and word distance of each text's nearest profile by summed distance."""
    vocabulary = _normalize_vocabulary(words)
    nearest = np.zeros(len(class_counts), np.int64)
    best_distances = np.full((2, len(class_counts)), np.inf)
    for index, reference in enumerate(references):
        bins = pc.index_in(
            vocabulary, pa.array(reference.words, pa.string())
        ).fill_null(len(reference.words))
        word_counts = _histograms(
            bins.to_numpy()[words.ids], words.offsets, len(reference.word_shares)
        )
        distances = np.stack(
            (
                jensen_shannon(class_counts, reference.class_shares),
                jensen_shannon(word_counts, reference.word_shares),
            )
        )
        is_closer = distances.sum(axis=0) < best_distances.sum(axis=0)
        nearest[is_closer], best_distances[:, is_closer] = (
            index,
            distances[:, is_closer],
        )
    return nearest, *best_distances


def _evaluate_quality(
    column: pa.Array, references: Sequence[ReferenceProfile], rules: QualityRules
) -> Fields:
    texts = TextBatch.of(column)
    words = texts.words()
    class_counts = _class_counts(texts)
    n_chars = class_counts.sum(axis=1)
    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(rules, words.counts, n_repeat_words)
    nearest, char_distance, word_distance = _nearest_reference(
        references, class_counts, words
    )
    is_unscored = (words.counts == 0) | (not references)
    is_inlier = _within_tolerance(
        char_distance, rules.max_char_distance, len(CHARACTER_CLASSES), n_chars
    )
    is_inlier &= _within_tolerance(
        word_distance, rules.max_word_distance, rules.common_words + 1, words.counts
    )
    langs = pa.array([reference.lang for reference in references], pa.string())
    return {
        "n_words": words.counts,
        "word_chars": n_chars - class_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.to_arrow().to_pylist()
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (is_inlier | is_unscored),
        "reference_lang": langs.take(pa.array(nearest, mask=is_unscored)),
        "char_distance": pa.array(char_distance, mask=is_unscored),
        "word_distance": pa.array(word_distance, mask=is_unscored),
    }


def with_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Score each document against ``references``, which default to profiles fitted on ``text`` and ``lang``.

    Adds the following columns:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters that are in :data:`SYMBOLS`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated trigram.
    - ``base_failed``: whether the text has too few words or too much repetition.
    - ``reference_lang``, ``char_distance``, ``word_distance``: the nearest profile's language and distances.
    - ``kept``: whether the document passes the filter.

    Documents are scored against the nearest profile (the first on ties), so a null or incorrect ``lang`` does not
    cause rejection. A null or empty text has no words and null distances, and fails the base rules. If there are no
    profiles, only the base rules apply. Texts are never truncated, and duplicate rows get identical results.
    """
    references_bc = broadcast_model(
        docs.sparkSession,
        fit_reference_profiles(docs, rules) if references is None else references,
    )
    return with_fields(
        docs,
        sanitized_text(),
        lambda texts: _evaluate_quality(texts, references_bc.value, rules),
        _RESULT_SCHEMA,
    )
