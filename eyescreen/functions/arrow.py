"""Vectorized NumPy operations on Arrow vector columns that avoid creating a Python object per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vectors(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """A matrix as an ``array<double>`` column with one row per matrix row."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    values = pa.array(np.ascontiguousarray(matrix, dtype=np.float64).reshape(-1))
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null vectors to a matrix."""
    widths = pc.unique(pc.list_value_length(vectors)).to_pylist() or [0]
    if len(widths) > 1 or widths[0] is None:
        raise ValueError(
            f"Expected vectors of one length, but found the lengths {widths}."
        )
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), widths[0])


def mean_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, embeddings: np.ndarray
) -> pa.Array:
    """Return the count and mean embedding of each list's in-vocabulary tokens. The mean is null if there are none."""
    token_ids = pc.index_in(pc.list_flatten(token_lists), value_set=vocabulary)
    row_ids = np.asarray(
        pc.list_parent_indices(token_lists).filter(token_ids.is_valid())
    )
    token_ids = np.asarray(token_ids.drop_null())
    counts = np.bincount(row_ids, minlength=len(token_lists))
    # Sum in vocabulary order so the result is bitwise identical regardless of word order.
    token_ids = token_ids[np.lexsort((token_ids, row_ids))]
    sums = np.zeros((len(token_lists), embeddings.shape[1]))
    for dim, values in enumerate(embeddings.T):
        sums[:, dim] = np.bincount(row_ids, values[token_ids], len(token_lists))
    means = to_vectors(sums / np.maximum(counts, 1)[:, None], is_null=counts == 0)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int32()), means], ["known_count", "text_vector"]
    )
