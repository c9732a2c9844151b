"""Numeric parsing and division that behave the same with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WITH_INTEGER_PART_PATTERN = r"\A\s*+[+-]?[0-9]++\.?[0-9]*+\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?\.[0-9]++\s*+\z"


def _parse_int_sql(col: str, fast_path: str) -> str:
    return f"""CASE {fast_path}
        WHEN {col} RLIKE r'{_WITH_INTEGER_PART_PATTERN}' THEN try_cast(substring_index({col}, '.', 1) AS INT)
        WHEN {col} RLIKE r'{_FRACTION_ONLY_PATTERN}' THEN 0
    END"""


def lenient_int(name: str) -> Column:
    """Parse a string column as an integer, ignoring surrounding whitespace and truncating toward zero.

    Other values, such as ``1e2``, ``58 years`` or numbers that overflow 32 bits, become null. Two-digit values, which
    cover nearly all ages, take a fast path that skips the regex.
    """
    col, suffix = f"`{name}`", f"substr(`{name}`, 2)"
    are_digits = (
        f"{col} >= '00' AND {col} <= '99' AND {suffix} >= '0' AND {suffix} <= '9'"
    )
    return F.expr(
        _parse_int_sql(
            col,
            f"WHEN octet_length({col}) = 2 AND {are_digits} THEN try_cast({col} AS INT)",
        )
    )


def lenient_flag(name: str) -> Column:
    """Parse like :func:`lenient_int`, with a fast path for columns that are mostly 0 or 1."""
    return F.expr(
        _parse_int_sql(
            f"`{name}`", f"WHEN `{name}` = '0' THEN 0 WHEN `{name}` = '1' THEN 1"
        )
    )


def rounded_mean(values: Column, decimals: int = 0) -> Column:
    """Aggregate an integer column to its mean, rounded half away from zero, or null if there are no values.

    Uses integer division to avoid floating-point error: 201 / 200 as a double is slightly less than 1.005.
    """
    scale = 10**decimals
    total = F.sum(values).cast("decimal(30, 0)")
    count = F.nullif(F.count(values), F.lit(0))
    scaled_mean = F.call_function(
        "div", total * (2 * scale) + F.signum(total).cast("int") * count, count * 2
    )
    return scaled_mean / scale


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 where it is undefined, following the convention for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
