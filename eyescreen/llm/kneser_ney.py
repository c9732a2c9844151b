"""Unpruned, interpolated Kneser-Ney character 4-gram models, one per language.

Small models are stored as sorted hash arrays and broadcast to the executors. Larger models stay in a DataFrame: the
precomputed costs of the most frequent n-grams are broadcast as sorted arrays, and the remaining n-grams are looked up
with a join. Both strategies produce the same costs (negative log2 probabilities).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyescreen.functions.arrow import to_vectors
from eyescreen.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    row_sums,
)
from eyescreen.llm.columns import (
    Fields,
    summarize_texts,
    text_digest,
    unique_column_name,
    sanitized_text,
    with_fields,
)
from eyescreen.llm.texts import TextBatch, categories
from eyescreen.operators.joins import join_lookup, materialize_and_measure
from eyescreen.runtime import materialize, broadcast_model

# An n-gram hash packs 16 bits per character, last character lowest, so a shift gives its context and a mask its suffix.
_ORDER, _BITS = 4, 16
_NGRAM_LENGTHS = range(1, _ORDER + 1)
_TEXT_START, _GAP = 0, 0x20
_DEFAULT_DISCOUNT = 0.75


@cache
def _symbol_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's 16-bit symbol and whether it is a letter.

    Letters and marks are lowercased, with those above 16 bits hashed into the surrogate range. The rest become spaces.
    """
    classes = categories().astype("S1")
    symbols = np.full(sys.maxunicode + 1, _GAP, np.uint16)
    word_chars = np.flatnonzero(np.isin(classes, (b"L", b"M")))
    lower = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()]
    )
    symbols[word_chars] = np.where(lower < 2**_BITS, lower, 0xD800 + lower % 0x800)
    return symbols, classes == b"L"


def hash_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol, per-text offsets, and a mask of texts with a letter."""
    symbol_table, is_letter = _symbol_tables()
    code_points, offsets = TextBatch.of(column).characters()
    symbols = symbol_table[code_points]
    keep_mask = (symbols != _GAP) | run_start_mask(symbols)
    keep_mask[offsets[:-1][np.diff(offsets) > 0]] = True
    ngram_offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
    padded = np.insert(
        symbols[keep_mask], np.repeat(ngram_offsets[:-1], _ORDER - 1), _TEXT_START
    )
    ngrams = padded.astype(np.uint64)
    for lag in range(1, _ORDER):
        ngrams[lag:] |= padded[:-lag].astype(np.uint64) << np.uint64(_BITS * lag)
    return (
        ngrams[padded != _TEXT_START],
        ngram_offsets,
        row_sums(is_letter[code_points], offsets) > 0,
    )


@dataclass(frozen=True)
class _SortedHashLookup:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, wanted: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(wanted), default)
        indices = np.minimum(self.hashes.searchsorted(wanted), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == wanted, self.values[indices], default)


def _suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_BITS * length) - 1)


class KneserNey:
    """A single language's model. Stores discounted n-gram probabilities and context backoff weights for each order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        ngrams, counts = ngrams[order], counts[order]
        self._orders: list[tuple[_SortedHashLookup, _SortedHashLookup]] = []
        for length in reversed(_NGRAM_LENGTHS):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, inverse, n_types = np.unique(
                ngrams >> np.uint64(_BITS), return_inverse=True, return_counts=True
            )
            totals = np.bincount(inverse, counts)
            probs = _SortedHashLookup(
                ngrams, ((counts - discount) / totals[inverse]).astype(np.float32)
            )
            self._orders.insert(
                0,
                (
                    probs,
                    _SortedHashLookup(
                        contexts, (discount * n_types / totals).astype(np.float32)
                    ),
                ),
            )
            # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
            ngrams, counts = np.unique(
                _suffixes(ngrams, length - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 2.0**-_BITS)
        for length, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            suffixes = _suffixes(ngrams, length)
            probs = (
                discounted_probs.get(suffixes, 0)
                + backoff_weights.get(suffixes >> np.uint64(_BITS), 1) * probs
            )
        return probs


def _with_costs(
    docs: DataFrame,
    output_col: str,
    cost_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> DataFrame:
    """Sum the n-gram costs from ``cost_fn`` for each text and language, without a shuffle."""
    broadcast_cost_fn = broadcast_model(docs.sparkSession, cost_fn)

    def compute_costs(texts: pa.Array) -> Fields:
        ngrams, offsets, has_letter = hash_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sums = [
            row_sums(bits[indices], offsets, np.float64)
            for bits in broadcast_cost_fn.value(hashes)
        ]
        fields = to_vectors(np.reshape(sums, (len(sums), len(texts))).T), pa.array(
            np.diff(offsets) * has_letter
        )
        return {output_col: pa.StructArray.from_arrays(fields, ["bits", "symbols"])}

    return with_fields(
        docs,
        sanitized_text(),
        compute_costs,
        f"{output_col} struct<bits: array<double>, symbols: long>",
    )


class BroadcastModels:
    """Per-language models built from n-gram counts (``lang``, ``gram``, ``n``) that fit on the driver."""

    def __init__(self, counts_df: DataFrame, languages: list[str]):
        self.languages = languages
        counts_table = counts_df.toArrow()
        by_lang = (counts_table.filter(pc.field("lang") == lang) for lang in languages)
        self._models = [
            KneserNey(rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy())
            for rows in by_lang
        ]

    def with_costs(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of each ``text``'s per-language cost in ``bits`` and its ``symbols`` count (0 if no letters)."""
        return _with_costs(
            docs,
            output_col,
            lambda ngrams: (-np.log2(lm.probabilities(ngrams)) for lm in self._models),
        )


def _suffix(length: int) -> Column:
    return (
        F.col("gram")
        if length == _ORDER
        else F.col("gram").bitwiseAND(2 ** (_BITS * length) - 1)
    )


def _entry_keys(length: int) -> tuple[Column, Column]:
    """Return the join keys for the discounted probability (part ``length``) and backoff weight (part ``-length``)."""
    parts = (length, _suffix(length)), (
        -length,
        F.shiftrightunsigned(_suffix(length), _BITS),
    )
    return tuple(
        F.struct(F.lit(part).alias("part"), hashed.alias("hash")).alias("entry")
        for part, hashed in parts
    )


def _build_model_table(counts_df: DataFrame) -> DataFrame:
    """Build the :class:`KneserNey` parameters as one row per ``entry``, with a ``values`` map keyed by language."""
    n1, n2 = (F.count_if(F.col("n") == frequency) for frequency in (1, 2))
    discount = F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(
        _DEFAULT_DISCOUNT
    )
    parts = []
    for length in reversed(_NGRAM_LENGTHS):
        prob_key, backoff_key = _entry_keys(length)
        ngrams_df = join_lookup(
            counts_df,
            materialize_and_measure(
                counts_df.groupBy("lang").agg(discount.alias("discount"))
            ),
            "lang",
        )
        # Window partitions are bounded: a context has at most one row for each of the 65,536 symbols.
        total = F.sum("n").over(
            Window.partitionBy("lang", F.shiftrightunsigned("gram", _BITS))
        )
        parts += [
            ngrams_df.select(
                "lang", prob_key, (F.col("n") - F.col("discount")) / total
            ),
            ngrams_df.groupBy("lang", backoff_key).agg(
                F.max("discount") * F.count("*") / F.sum("n")
            ),
        ]
        counts_df = materialize(
            counts_df.groupBy("lang", _suffix(length - 1).alias("gram")).agg(
                F.count("*").alias("n")
            )
        )
    values = F.map_from_entries(
        F.collect_list(F.struct("lang", F.col("value").cast("float")))
    )
    entries_df = reduce(lambda acc, df: acc.union(df), parts).toDF(
        "lang", "entry", "value"
    )
    return entries_df.groupBy("entry").agg(values.alias("values"))


def _most_frequent_ngrams(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct n-grams, taking whole log-frequency bands (about 250 in all) from the top."""
    banded_df = materialize(
        counts_df.groupBy("gram").agg(F.floor(4 * F.log2(F.sum("n"))).alias("band"))
    )
    sizes = dict(sorted(banded_df.groupBy("band").count().collect(), reverse=True))
    top_bands = [
        band
        for band, total in zip(sizes, accumulate(sizes.values()), strict=True)
        if total <= limit
    ]
    return banded_df.filter(F.col("band").isin(top_bands)).select("gram")


class TableModels:
    """Like :class:`BroadcastModels`, for count tables of any size. Collects at most ``max_broadcast_ngrams`` costs."""

    def __init__(
        self, counts_df: DataFrame, languages: list[str], max_broadcast_ngrams: int
    ):
        self.languages = languages
        self._table = materialize_and_measure(_build_model_table(counts_df))
        frequent = self._bits(
            _most_frequent_ngrams(counts_df, max_broadcast_ngrams // len(languages))
        ).toArrow()
        hashes = frequent["gram"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        bits = pc.list_flatten(frequent["bits"]).to_numpy().reshape(-1, len(languages))
        self._frequent = hashes[order]
        self._frequent_bits = bits[order].T

    def _bits(self, ngrams_df: DataFrame) -> DataFrame:
        """Given distinct n-grams, compute the per-language cost in ``bits`` of each one's last character."""
        join_keys = F.explode(
            F.array(
                *(entry for length in _NGRAM_LENGTHS for entry in _entry_keys(length))
            )
        )
        matched_df = join_lookup(
            ngrams_df.withColumn("entry", join_keys), self._table, "entry", "inner"
        )
        parts = F.map_from_entries(
            F.collect_list(F.struct("entry.part", "values"))
        ).alias("parts")

        def compute_bits(lang: Column) -> Column:
            prob = F.lit(2.0**-_BITS)
            for length in _NGRAM_LENGTHS:
                discounted_prob, backoff_weight = (
                    F.col("parts")[part][lang] for part in (length, -length)
                )
                prob = (
                    F.coalesce(discounted_prob, F.lit(0.0))
                    + F.coalesce(backoff_weight, F.lit(1.0)) * prob
                )
            return -F.log2(prob)

        return (
            matched_df.groupBy("gram")
            .agg(parts)
            .select(
                "gram", F.transform(F.lit(self.languages), compute_bits).alias("bits")
            )
        )

    def _rare_costs(self, docs: DataFrame) -> DataFrame:
        """Sum the ``bits`` of the n-grams that are not broadcast, for each distinct text ``digest``."""
        broadcast_ngrams = broadcast_model(docs.sparkSession, self._frequent)

        def count_rare(batch: pa.RecordBatch) -> Fields:
            ngrams, offsets, _ = hash_ngrams(batch["text"])
            is_rare = ~np.isin(ngrams, broadcast_ngrams.value)
            row_ngram_pairs = np.stack(
                (row_indices(offsets)[is_rare], ngrams[is_rare].view(np.int64))
            )
            (rows, ngrams), counts = np.unique(
                row_ngram_pairs, axis=1, return_counts=True
            )
            return {"digest": batch["digest"].take(rows), "gram": ngrams, "n": counts}

        texts_df = docs.select(
            text_digest().alias("digest"), sanitized_text().alias("text")
        )
        rare_df = materialize_and_measure(
            summarize_texts(
                texts_df, count_rare, "digest binary, gram long, n long"
            ).distinct()
        ).rows
        costs_df = join_lookup(
            rare_df,
            materialize_and_measure(
                self._bits(
                    materialize_and_measure(rare_df.select("gram").distinct()).rows
                )
            ),
            "gram",
        )
        sums = (
            F.sum(F.col("n") * F.col("bits")[lang_index])
            for lang_index in range(len(self.languages))
        )
        return costs_df.groupBy("digest").agg(F.array(*sums).alias("bits"))

    def with_costs(self, docs: DataFrame, output_col: str) -> DataFrame:
        cost_lookups = [
            _SortedHashLookup(self._frequent, bits) for bits in self._frequent_bits
        ]
        scored_df = _with_costs(
            docs,
            output_col,
            lambda ngrams: (lookup.get(ngrams, 0) for lookup in cost_lookups),
        )
        cost = F.col(output_col)
        digest_col = unique_column_name(scored_df, "digest")
        rare_col = unique_column_name(scored_df, "rare")
        rare_costs = materialize_and_measure(
            self._rare_costs(docs).toDF(digest_col, rare_col)
        )
        bits = F.coalesce(
            F.zip_with(cost.bits, rare_col, lambda x, y: x + y), cost.bits
        )
        joined_df = join_lookup(
            scored_df.withColumn(digest_col, text_digest()), rare_costs, digest_col
        )
        return joined_df.withColumn(output_col, cost.withField("bits", bits)).drop(
            digest_col, rare_col
        )
