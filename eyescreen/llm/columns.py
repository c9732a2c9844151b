"""Applying array code to a DataFrame's texts, in the tasks that read them and in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eyescreen.llm.arrays import run_start_mask
from eyescreen.runtime import ship_package

BATCH_SIZE = 2**21

Fields = Mapping[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """The column ``text``, with null as the empty text and U+FFFD in place of bytes that are no UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Sixteen bytes that stand for :func:`whole_text` in joins."""
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of the rows has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def iter_batch_slices(values: pa.Array, size: int = BATCH_SIZE) -> Iterator[slice]:
    """Cut a column of texts or lists between rows, after about ``size`` bytes or elements. No row is ever cut."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    firsts = np.flatnonzero(
        run_start_mask(
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        )
    )
    return (
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(values)])
    )


def as_batch(fields: Fields, schema: pa.Schema) -> pa.RecordBatch:
    """Named arrays as a batch with exactly the given types."""
    columns = ((fields[field.name], field.type) for field in schema)
    arrays = [
        values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
        for values, kind in columns
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_fields(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Fields],
    schema: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the columns of ``schema``, computed row for row from ``source``. Only that column is sent to Python."""
    ship_package(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in iter_batch_slices(values, size):
                yield as_batch(compute(values[part]), arrow_schema).to_struct_array()

    # Behind a generator the function runs once per row, even if a later filter uses one of its fields.
    return rows.drop(*fields.names).select("*", F.inline(F.array(computed(source))))


def summarize_texts(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], Fields],
    schema: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Turn each slice of the rows, cut by their ``text``, into any number of rows of ``schema``, such as counts."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_batch_slices(batch["text"], size):
                yield as_batch(summarize(batch[part]), arrow_schema)

    return rows.mapInArrow(summaries, schema)
