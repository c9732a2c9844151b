"""Helpers that ensure a report has a row for every expected group, including groups with no data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_groups(
    summary: DataFrame, count_columns: Sequence[str], **keys: Sequence
) -> DataFrame:
    """Add a row for each combination of key values that is missing from ``summary``.

    ``keys`` maps each grouping column to a small, fixed set of values. In added rows, ``count_columns`` are 0 and
    the other non-key columns are null.
    """
    all_groups = summary.sparkSession.range(1, numPartitions=1).select()
    for name, values in keys.items():
        all_groups = all_groups.withColumn(name, F.explode(F.lit(list(values))))
    agg_exprs = [
        F.expr(f"max({name}) AS {name}") for name in summary.columns if name not in keys
    ]
    filled_df = (
        summary.unionByName(all_groups, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return filled_df.fillna(0, subset=list(count_columns))
