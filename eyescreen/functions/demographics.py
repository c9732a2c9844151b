"""Column expressions for age bands and sex codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups used in the published statistics. Bounds are inclusive; an open-ended group follows the last.
REPORT_BANDS = ((0, 20), (21, 30), (31, 40), (41, 50), (51, 60), (61, 70), (71, 80))
# Twenty-year bands used as classifier features.
FEATURE_BANDS = ((0, 20), (21, 40), (41, 60), (61, 80))

# Valid sex values, indexed by code.
SEXES = ("Male", "Female")
MAX_PLAUSIBLE_AGE = 120


def age_group(
    age_col: str = "age",
    bands: Sequence[tuple[int, int]] = REPORT_BANDS,
    unknown_label: str | None = None,
) -> Column:
    """Return the age band label, such as ``21-30``.

    As in the published statistics, null and negative ages fall into the last group, ``81+``. Pass ``unknown_label``
    to label them separately.
    """
    cases = " ".join(
        f"WHEN `{age_col}` >= {low} AND `{age_col}` <= {high} THEN '{low}-{high}'"
        for low, high in bands
    )
    label = F.expr(f"CASE {cases} ELSE '{bands[-1][1] + 1}+' END")
    if unknown_label is None:
        return label
    return F.when(F.col(age_col) >= bands[0][0], label).otherwise(unknown_label)


def age_band(
    age_col: str = "age", bands: Sequence[tuple[int, int]] = FEATURE_BANDS
) -> Column:
    """Return the zero-based age band index, with an extra band for older ages. Null and negative ages map to null."""
    cases = " ".join(
        f"WHEN `{age_col}` <= {high} THEN {index}"
        for index, (_, high) in enumerate(bands)
    )
    return F.when(
        F.col(age_col) >= bands[0][0], F.expr(f"CASE {cases} ELSE {len(bands)} END")
    )


def is_plausible_age(age_col: str = "age") -> Column:
    return F.col(age_col).between(0, MAX_PLAUSIBLE_AGE)


def sex_code(sex_col: str = "sex") -> Column:
    """Encode male as 0 and female as 1, ignoring case and surrounding spaces. Other values map to null."""
    exact_cases = [
        f"WHEN `{sex_col}` = '{label}' THEN {code}" for code, label in enumerate(SEXES)
    ]
    regex_cases = [
        rf"WHEN `{sex_col}` RLIKE r'(?i)\A *{label} *\z' THEN {code}"
        for code, label in enumerate(SEXES)
    ]
    return F.expr(f"CASE {' '.join(exact_cases + regex_cases)} END")
