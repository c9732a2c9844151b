"""Tokenization and phrase splitting for diagnostic text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Matches an ASCII or full-width comma.
_PHRASE_SEPARATOR = " ?[,\uff0c] ?"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def has_token(text: Column | str) -> Column:
    """Return whether the text contains a letter or a number."""
    return F.regexp_like(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN))


def normalize_text(text: Column | str) -> Column:
    """Join the tokens with single spaces so that texts with the same token sequence compare equal."""
    return F.array_join(tokenize(text), " ")


def split_phrases(text: Column | str) -> Column:
    """Split comma-separated findings into distinct lowercase phrases with whitespace collapsed."""
    normalized = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.array_remove(F.array_distinct(F.split(normalized, _PHRASE_SEPARATOR)), "")


def is_missing(text: Column | str) -> Column:
    """Return whether a form field is null or empty. Whitespace-only values do not count as missing."""
    return F.coalesce(text, F.lit("")) == ""


def is_blank(text: Column | str) -> Column:
    """Return whether a form field is null, empty or only Unicode whitespace."""
    return ~F.regexp_like(F.coalesce(text, F.lit("")), F.lit(r"\P{IsWhite_Space}"))
