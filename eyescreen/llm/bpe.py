"""Map-side BPE encoding and decoding of full texts.

Each batch of texts is deduplicated into words and then into pre-tokenized pieces, so :mod:`eyescreen.llm.merge_tree`
merges each distinct piece only once. The token ids are then gathered back per text. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.llm.arrays import lengths_to_offsets, concat_ranges
from eyescreen.llm.columns import Fields, sanitized_text, with_fields
from eyescreen.llm.merge_tree import Merges
from eyescreen.llm.pretokenize import PreTokenizer
from eyescreen.llm.texts import TextBatch, WordBatch
from eyescreen.llm.vocabulary import Vocabulary, byte_letters, token_bytes
from eyescreen.runtime import broadcast_model


def _gather_rows(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
):
    """Gather the ragged rows at ``indices`` and concatenate them into groups delimited by ``group_offsets``."""
    lengths = np.diff(offsets)[indices]
    return (
        values[concat_ranges(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._pieces_of = PreTokenizer(vocabulary.steps)
        self._merges = Merges(vocabulary)
        self._inner_ids = np.array([vocabulary.ids[char] for char in byte_letters()])
        self._last_ids = np.array(
            [vocabulary.ids[char + vocabulary.word_end] for char in byte_letters()]
        )
        self._by_word = vocabulary.word_end and all(
            token.split() == [token] for token in self._special.ids
        )

    def _units(self, texts: pa.Array) -> WordBatch:
        """Return independently encodable units: words if end-of-word markers replace spaces, otherwise full texts."""
        if self._by_word:
            return TextBatch.of(texts).words()
        dict_encoded = texts.dictionary_encode()
        return WordBatch(
            dict_encoded.indices.to_numpy(),
            np.arange(len(texts) + 1),
            dict_encoded.dictionary,
        )

    def _pieces(self, units: Iterable[str]) -> tuple[TextBatch, np.ndarray, np.ndarray]:
        """Pre-tokenize into distinct pieces, piece indices and unit offsets. Special tokens are indexed last."""
        special_to_index = {
            token: index for index, token in enumerate(self._special.ids)
        }
        pieces, special_indices, offsets = [], [], [0]
        for unit in units:
            for i, part in enumerate(self._special.split(unit)):
                if i % 2:
                    pieces.append(None)
                    special_indices.append(special_to_index[part])
                else:
                    pieces += self._pieces_of(part)
            offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.large_string()).dictionary_encode()
        indices = np.array(dict_encoded.indices.fill_null(-1))
        indices[indices < 0] = len(dict_encoded.dictionary) + np.array(
            special_indices, np.int32
        )
        return TextBatch.of(dict_encoded.dictionary), indices, np.array(offsets)

    def _symbols(self, pieces: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol ids and offsets for the unmerged pieces, followed by the special tokens."""
        symbols = self._inner_ids[pieces.data]
        lengths = np.diff(pieces.offsets)
        last_indices = pieces.offsets[1:][lengths > 0] - 1
        symbols[last_indices] = self._last_ids[pieces.data[last_indices]]
        special = np.array(list(self._special.ids.values()), np.int64)
        return np.concatenate((symbols, special)), lengths_to_offsets(
            np.concatenate((lengths, np.ones_like(special)))
        )

    def __call__(self, texts: pa.Array) -> Fields:
        units = self._units(texts)
        pieces, indices, unit_offsets = self._pieces(
            units.vocabulary.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        merged_pieces = self._merges.apply(*self._symbols(pieces))
        ids, offsets = _gather_rows(
            *_gather_rows(*merged_pieces, indices, unit_offsets),
            units.ids,
            units.offsets,
        )
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
        }


def _ids_to_token_text(id_lists: Column, vocabulary: Vocabulary) -> Column:
    """Map ids to space-separated vocabulary tokens. Native expressions avoid a second Python worker per task."""
    tokens = {
        token_id: token
        for ids in (vocabulary.ids, vocabulary.special.ids)
        for token, token_id in ids.items()
    }
    # A single JSON string is much faster to send to the JVM than a list. Spark parses it once, at planning time.
    lookup = F.from_json(
        F.lit(json.dumps([tokens.get(i) for i in range(max(tokens) + 1)])),
        "array<string>",
    )
    return F.concat_ws(
        " ", F.transform(id_lists, lambda token_id: F.get(lookup, token_id))
    )


class _ByteDecoder:
    def __init__(self, vocabulary: Vocabulary):
        tokens = {
            token_id: token_bytes(token) for token, token_id in vocabulary.ids.items()
        }
        tokens |= {
            token_id: token.encode()
            for token, token_id in vocabulary.special.ids.items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> Fields:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        return {
            "decoded": [
                text.decode(errors="replace")
                for text in pc.binary_join(token_lists, b"").to_pylist()
            ]
        }


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add the ``token_ids`` and ``n_tokens`` columns.

    There is no truncation, padding or BOS/EOS insertion, but special tokens in the text map to their ids. Null and
    empty texts yield no tokens. Equal-rank pairs merge leftmost first, and duplicate rows get the same ids.
    """
    encoder = broadcast_model(docs.sparkSession, _Encoder(vocabulary))
    return with_fields(
        docs,
        sanitized_text(),
        lambda texts: encoder.value(texts),
        "n_tokens long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    A tokenizer with a byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. One without a decoder
    yields its raw tokens joined by spaces. Null and unknown ids are skipped; a null list is treated as empty.
    """
    decoder_type = (vocabulary.steps["decoder"] or {}).get("type")
    if decoder_type is None:
        return encoded_df.drop("decoded").withColumn(
            "decoded", _ids_to_token_text(F.col("token_ids"), vocabulary)
        )
    if decoder_type != "ByteLevel":
        raise ValueError(f"The decoder {decoder_type} is not supported.")
    decoder = broadcast_model(encoded_df.sparkSession, _ByteDecoder(vocabulary))
    return with_fields(
        encoded_df, F.col("token_ids"), lambda ids: decoder.value(ids), "decoded string"
    )
