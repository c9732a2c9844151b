"""Feature and probability vectors, held as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(length: int) -> Column:
    return F.array_repeat(F.lit(0.0), length)


def one_hot(index: Column, length: int) -> Column:
    """One-hot encode a zero-based index. Null yields all zeros."""
    return F.array(*(index.eqNullSafe(i).cast("double") for i in range(length)))


def argmax(vector: Column | str) -> Column:
    """Return the zero-based index of the first maximum."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")
