"""Numeric encoding of demographics, labels and categorical features for model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.diagnoses import LETTERS
from eyescreen.functions.demographics import FEATURE_BANDS, SEXES, age_band, sex_code
from eyescreen.functions.labels import (
    diagnosis_letter,
    indicator_position,
    encode_label,
)
from eyescreen.functions.vectors import one_hot
from eyescreen.operators.joins import join_lookup
from eyescreen.operators.ordering import with_row_number


def with_demographic_features(df: DataFrame) -> DataFrame:
    """Add ``sex_code``, ``age_band`` and their one-hot ``demographic_features``. Unknown codes encode as all zeros."""
    features = F.concat(
        one_hot(F.col("sex_code"), len(SEXES)),
        one_hot(F.col("age_band"), len(FEATURE_BANDS) + 1),
    )
    encoded_df = df.withColumns({"sex_code": sex_code(), "age_band": age_band()})
    return encoded_df.withColumn("demographic_features", features)


def with_label_index(exams: DataFrame) -> DataFrame:
    """Add the label indices derived from the diagnosis letter and from the indicator list.

    ``label_index`` coalesces the two in that order, and ``is_conflict`` flags rows where they disagree.
    """
    indices = {
        "letter_index": encode_label(diagnosis_letter(), LETTERS),
        "list_index": indicator_position(),
    }
    return exams.withColumns(indices).withColumns(
        {
            "label_index": F.coalesce(*indices),
            "is_conflict": F.coalesce(
                F.col("letter_index") != F.col("list_index"), F.lit(False)
            ),
        }
    )


def fit_category_order(
    df: DataFrame, column: str, weight: Column | None = None
) -> DataFrame:
    """Assign each distinct value a zero-based ``<column>_index``, ordered by descending frequency and then by value.

    The mapping is a DataFrame, so it supports any cardinality and can be saved and applied to new data.
    """
    frequency = F.sum(F.lit(1) if weight is None else weight).alias("frequency")
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(frequency)
    return with_row_number(
        counts, f"{column}_index", F.desc("frequency"), column, start=0
    ).drop("frequency")


def with_category_index(df: DataFrame, mapping_df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_index`` from a fitted mapping. Null and unseen values share the next unused index."""
    indexed_df = join_lookup(df, mapping_df, column)
    return indexed_df.fillna(mapping_df.count(), subset=[f"{column}_index"])
