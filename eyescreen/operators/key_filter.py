"""A Bloom filter for pruning rows before the shuffle when a join has too many keys to broadcast."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.runtime import broadcast_model

# Each key sets four bits of one 64-bit word. The lowest 24 bits of its hash select the bit positions.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_KEYS_PER_WORD = 3
# Cap the filter at 128 MiB, enough for 50 million keys. Beyond that, the false positive rate increases.
_MAX_WORDS = 2**24


def _hash(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def might_contain_key(value: Column, keys_df: DataFrame, num_keys: int) -> Column:
    """Test ``value`` against a Bloom filter built from the ``num_keys`` keys in the single-column ``keys_df``.

    Null is treated like any other key. There are no false negatives, and the false positive rate is about 0.3%.
    """
    words = np.zeros(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS), np.uint64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_masks = (
        keys_df.select(_hash(keys_df[0]).alias("hash"))
        .groupBy((F.shiftrightunsigned("hash", _WORD_SHIFT) % len(words)).alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy().view(np.uint64)
    broadcast_words = broadcast_model(keys_df.sparkSession, words)

    @F.arrow_udf("boolean")
    def is_in_filter(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy().view(np.uint64)
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return pa.array(
            broadcast_words.value[(hashes >> _WORD_SHIFT) % len(broadcast_words.value)]
            & masks
            == masks
        )

    return is_in_filter(_hash(value))
