"""Ordered row selection and numbering that avoid sorting an entire table or key group in a single task."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyescreen.runtime import estimated_bytes, materialize, partition_count

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition ID in the upper bits.
_PARTITION_SHIFT = 33
_QUANTILE_ERROR = 1e-3


def nulls_last(*names: str) -> Column:
    """Build a sort key that orders by the named columns, each ascending with nulls last."""
    return F.struct(
        *(
            field
            for name in names
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )


def _select_row_per_key(
    agg_fn, rows: DataFrame, key: str, order: Column | str
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key)
        .agg(agg_fn(value_struct, order).alias("kept"))
        .select(key, "kept.*")
        .select(rows.columns)
    )


def keep_first(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the smallest ``order`` for each key. Null keys form their own group.

    Map-side aggregation means that a hot key shuffles only one row per task.
    """
    return _select_row_per_key(F.min_by, rows, key, order)


def keep_last(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the largest ``order`` for each key, aggregating as in :func:`keep_first`."""
    return _select_row_per_key(F.max_by, rows, key, order)


def with_row_number(
    rows: DataFrame, name: str, *order: Column | str, start: int = 1, kind: str = "int"
) -> DataFrame:
    """Sort the rows and add consecutive row numbers as column ``name``, cast to the integer type ``kind``.

    Each range partition numbers its rows locally, offset by the row count of all preceding partitions.
    """
    rows = materialize(rows)
    sorted_df = rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    if partition_count(rows) <= 1:
        return sorted_df.withColumn(name, (F.col(name) + start).cast(kind))
    sorted_df, partition_id = materialize(sorted_df), F.shiftright(
        name, _PARTITION_SHIFT
    ).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(partition_count(sorted_df))),
            initial=start,
        )
    )
    local_index = F.col(name).bitwiseAND(2**_PARTITION_SHIFT - 1)
    return sorted_df.withColumn(
        name, (F.get(F.lit(offsets), partition_id) + local_index).cast(kind)
    )


def take_lowest_by_id(
    rows: DataFrame, id_column: str, limit: int, direct_rows: int = 5_000_000
) -> DataFrame:
    """Return the ``limit`` rows of a table scan with the lowest IDs. IDs must be unique integers.

    A plain top-k sends ``limit`` rows from every partition to a single task. To avoid that, a table with more than
    ``direct_rows`` rows is first filtered at an approximate quantile guaranteed to lie above the requested IDs. Each
    filter shrinks the table by a factor of a few hundred and is pushed down to the scan. The row count is skipped
    when the table's estimated size in bytes does not exceed ``direct_rows``.
    """
    row_count = rows.count() if estimated_bytes(rows) > direct_rows else 0
    while row_count > max(direct_rows, 2 * limit):
        [quantile] = rows.approxQuantile(
            id_column, [limit / row_count + 2 * _QUANTILE_ERROR], _QUANTILE_ERROR
        )
        max_id = min(int(math.nextafter(quantile, math.inf)), 2**63 - 1)
        rows = rows.filter(F.col(id_column) <= max_id)
        row_count, previous_count = rows.count(), row_count
        if row_count == previous_count:
            break
    return rows.orderBy(id_column).limit(limit)
