"""Join strategies that handle skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from eyescreen.operators.key_filter import might_contain_key
from eyescreen.runtime import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.eyescreen.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_BYTES_PER_FIELD = 16
_HOT_KEYS_PER_PARTITION = 10
_MIN_PARTITION_BYTES = 2 * 2**20


def _variable_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression estimating a value's variable-length size in bytes, excluding its fixed-width slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce(8L * array_size({expr}), 0L)"
    if isinstance(data_type, StructType):
        return " + ".join(
            f"8 + {_variable_bytes_sql(f'{expr}.`{field.name}`', field.dataType)}"
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"coalesce(8L * octet_length(to_json({expr})), 0L)"
    return "0L"


def _total_bytes(df: DataFrame) -> Column:
    sizes = [
        f"{_BYTES_PER_FIELD} + {_variable_bytes_sql(f'`{field.name}`', field.dataType)}"
        for field in df.schema
    ]
    return F.expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    return df.select(_total_bytes(df)).first()[0] <= _broadcast_limit(df)


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    is_small: bool

    def renamed(self, **new_names: str) -> MeasuredFrame:
        columns = [
            F.col(name).alias(new_names.get(name, name)) for name in self.rows.columns
        ]
        return replace(self, rows=self.rows.select(columns))


def materialize_and_measure(df: DataFrame) -> MeasuredFrame:
    """Materialize the DataFrame and compute its row count and size in the same job, then coalesce small partitions."""
    observed_df = df.observe("measured", F.count("*"), _total_bytes(df))
    materialized_df = materialize(observed_df)
    # Read metrics from the query plan, because an Observation waits for an event that a busy cluster may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measured")
    count = metrics.getLong(0)
    size = metrics.getLong(1)
    # A single partition would make Spark plan downstream joins as one task, without a shuffle.
    return MeasuredFrame(
        materialized_df.coalesce(size // _MIN_PARTITION_BYTES + 2),
        count,
        size <= _broadcast_limit(df),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join on a unique key, with a broadcast hint if small or a sort-merge hint otherwise."""
    measured = materialize_and_measure(df)
    return (
        F.broadcast(measured.rows) if measured.is_small else measured.rows.hint("merge")
    )


def _hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys (``_hot``) that would each fill over a tenth of a shuffle partition.

    The result has at most ten keys per shuffle partition.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = materialize_and_measure(df.groupBy(F.col(key).alias("_hot")).count()).rows
    threshold = counts.select(F.sum("count") / max_hot_keys).scalar()
    return materialize(counts.filter(F.col("count") > threshold).select("_hot"))


def join_large_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup known to be large, broadcasting only its rows for the few hot keys. See :func:`join_lookup`."""
    hot_keys = F.broadcast(_hot_keys(df, key))
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_lookup = F.broadcast(
        materialize_and_measure(lookup.join(hot_keys, is_hot, "left_semi")).rows
    )
    skewed_df = df.join(hot_keys, is_hot, "left_semi").join(hot_lookup, key, how)
    non_skewed_df = df.join(hot_keys, is_hot, "left_anti").join(
        lookup.hint("merge"), key, how
    )
    return skewed_df.unionByName(non_skewed_df)


def join_lookup(
    df: DataFrame, lookup: DataFrame | MeasuredFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with unique keys to a DataFrame that may be heavily skewed on any key, including null.

    A small lookup is broadcast in full. Otherwise only its rows for the few hot keys are broadcast, so the skewed rows
    avoid the shuffle and the rest use a sort-merge join. Both sides are read more than once, so materialize any input
    that is expensive to compute. Hot keys cannot be detected in advance for a stream, so it falls back to a plain join,
    where skew is bounded by the micro-batch size.
    """
    is_small = (
        lookup.is_small if isinstance(lookup, MeasuredFrame) else fits_broadcast(lookup)
    )
    lookup = lookup.rows if isinstance(lookup, MeasuredFrame) else lookup
    if is_small:
        return df.join(F.broadcast(lookup), key, how)
    if df.isStreaming:
        return df.join(lookup, key, how)
    return join_large_lookup(df, lookup, key, how)


def _distinct_keys(df: DataFrame, key: str) -> MeasuredFrame:
    return materialize_and_measure(df.select(F.col(key).alias("_wanted")).distinct())


def _apply_bloom_filter(df: DataFrame, wanted: MeasuredFrame, key: str) -> DataFrame:
    if wanted.is_small:
        return df.join(
            F.broadcast(wanted.rows),
            F.col(key).eqNullSafe(F.col("_wanted")),
            "left_semi",
        )
    return df.filter(might_contain_key(F.col(key), wanted.rows, wanted.count))


def prefilter_by_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a null-safe key match in ``other_df``, without shuffling ``df``. May include false positives."""
    return _apply_bloom_filter(df, _distinct_keys(other_df, key), key)


def semi_join_on_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of ``df`` with a null-safe key match in ``other_df``.

    If the distinct keys can be broadcast, ``df`` is not shuffled. Otherwise only rows that pass a Bloom filter are.
    """
    distinct_keys = _distinct_keys(other_df, key)
    df = _apply_bloom_filter(df, distinct_keys, key)
    if distinct_keys.is_small:
        return df
    return df.join(
        distinct_keys.rows.hint("merge"),
        F.col(key).eqNullSafe(F.col("_wanted")),
        "left_semi",
    )
