"""Conversions between diagnosis label formats: letter code, one-hot vector, index and class name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS, SERVING_CLASS_OF


def encode_label(value: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``labels``, or null if not found."""
    return (F.nullif(F.array_position(F.lit(list(labels)), value), F.lit(0)) - 1).cast(
        "int"
    )


def decode_label(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index, or null if out of range."""
    return F.get(F.lit(list(labels)), index)


def diagnosis_letter(label_col: str = "diagnostic_label") -> Column:
    """Normalize a raw label to one of the eight letter codes, ignoring case and surrounding spaces; null if invalid."""
    normalized = F.translate(
        F.trim(label_col), "".join(LETTERS).lower(), "".join(LETTERS)
    )
    return F.when(normalized.isin(*LETTERS), normalized)


def indicator_position(
    vector_col: str = "label_vector", length: int = len(LETTERS)
) -> Column:
    """The position of the single 1 in a list such as ``[0, 1, 0, 0, 0, 0, 0, 0]``; null for any other text."""
    one_hot_strings = [
        "[" + ",".join(str(int(i == index)) for i in range(length)) + "]"
        for index in range(length)
    ]
    return encode_label(F.replace(vector_col, F.lit(" ")), one_hot_strings)


def serving_class(letter_col: str = "label") -> Column:
    """Map a diagnosis code to its class in the prediction service."""
    return decode_label(
        encode_label(F.col(letter_col), LETTERS),
        [SERVING_CLASS_OF[code] for code in LETTERS],
    )
