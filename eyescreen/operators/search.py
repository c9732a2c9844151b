"""Boolean search. A search is a ``Column`` built by combining these predicates with ``&``, ``|`` and ``~``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.functions.text import normalize_text

_SEARCHED_TEXT = "_searched_text"


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation is true rather than null."""
    return condition.eqNullSafe(True)


def sex_is(value: str) -> Column:
    return null_as_false(F.col("sex") == value)


def age_at_least(years: int) -> Column:
    return null_as_false(F.col("age") >= years)


def age_at_most(years: int) -> Column:
    return null_as_false(F.col("age") <= years)


def _padded_tokens(text: Column | str) -> Column:
    return F.concat(F.lit(" "), normalize_text(text), F.lit(" "))


def contains_phrase(phrase: str) -> Column:
    """Build a :func:`match_text_searches` predicate that matches a word or phrase as whole tokens, ignoring case."""
    if not any(character.isalnum() for character in phrase):
        raise ValueError(f"There is no word to look for in {phrase!r}.")
    return F.col(_SEARCHED_TEXT).contains(_padded_tokens(F.lit(phrase)))


def match_conditions(
    df: DataFrame, conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's key in ``output_column``, in a single scan."""
    matched_keys = F.array(
        *(F.when(condition, key) for key, condition in conditions.items())
    ).cast("array<string>")
    return df.withColumn(output_column, F.explode(matched_keys)).filter(
        F.col(output_column).isNotNull()
    )


def match_text_searches(
    df: DataFrame, text_column: str, searches: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Apply :func:`match_conditions` to searches that use :func:`contains_phrase`.

    Each text is tokenised once. Rows with null text never match.
    """
    tokenised_df = df.filter(F.col(text_column).isNotNull()).withColumn(
        _SEARCHED_TEXT, _padded_tokens(text_column)
    )
    return match_conditions(tokenised_df, searches, output_column).drop(_SEARCHED_TEXT)
