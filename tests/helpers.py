"""Building small input tables and comparing results."""

import itertools
import math
import struct
import zlib
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eyescreen.sources.filesystem import Location
from eyescreen.sources.inputs import SCHEMAS, table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "binary": "BLOB",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def _arrow_table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in fields])
    )


def write_rows(path, name, rows):
    """Write dicts as one Parquet file with the schema of an input table; fields that are left out are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, rows), path)


def write_tables(folder, **tables):
    """Write a data folder; the tables that are left out have no rows."""
    for name in SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_by_key(frame, *keys):
    """A result's rows under their key, which must be unique."""
    rows = frame.collect()
    indexed = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(indexed) == len(rows)
    return indexed


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right


def _sort_key(row):
    exact = [bytes(value) if isinstance(value, bytearray) else value for value in row]
    return [repr(value) for value in exact if not isinstance(value, (float, list))]


def assert_same_rows(actual, expected):
    """The same rows in any order, with floats equal to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert _close(left, right), f"{left} != {right}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        if table.stem in sql:
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection.execute(sql)


def assert_matches_sql(frame, sql, data_dir):
    """A result has the columns, types and rows that DuckDB computes from the same tables."""
    expected = run_sql(sql, data_dir)
    columns = [(name, str(kind)) for name, kind, *_ in expected.description]
    assert [(name, _DUCKDB_TYPES[kind]) for name, kind in frame.dtypes] == columns, (
        frame.dtypes,
        columns,
    )
    assert_same_rows(frame.collect(), expected.fetchall())


def executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name, value):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def png_chunk(kind, content):
    return (
        struct.pack(">I", len(content))
        + kind
        + content
        + struct.pack(">I", zlib.crc32(kind + content))
    )


def encode_png(samples, filters=(0,), palette=None, chunk_size=50):
    """A PNG file of grey, grey and alpha, RGB or RGBA samples whose rows use the given filters in turn."""
    samples = np.atleast_3d(np.asarray(samples, dtype=int))
    height, width, channels = samples.shape
    padded = np.pad(samples, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    corner = padded[:-1, :-1]
    neighbours = np.stack([left, up, corner])
    paeth = np.choose(
        np.abs(neighbours - (left + up - corner)).argmin(axis=0), neighbours
    )
    predictions = [np.zeros_like(samples), left, up, (left + up) // 2, paeth]
    lines = b""
    for y in range(height):
        kind = filters[y % len(filters)]
        lines += (
            bytes([kind])
            + (samples[y] - predictions[kind][y]).astype(np.uint8).tobytes()
        )
    data = zlib.compress(lines)
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            png_chunk(b"PLTE", palette) if palette else b"",
            *(
                png_chunk(b"IDAT", data[start : start + chunk_size])
                for start in range(0, len(data), chunk_size)
            ),
            png_chunk(b"IEND", b""),
        ]
    )


class Stopped(Exception):
    """Stands for a job that is killed."""


@contextmanager
def stop_before_commit(number):
    """Let a job finish ``number`` commits; any later one is stopped with its files written but not yet visible."""
    begun, rename = itertools.count(), Location.rename

    def rename_or_stop(draft, marker):
        if next(begun) >= number:
            raise Stopped
        rename(draft, marker)

    with mock.patch.object(Location, "rename", rename_or_stop), pytest.raises(
        Exception
    ) as failure:
        yield
    assert failure.type is Stopped or Stopped.__name__ in str(failure.value)


def make_input_frame(spark, name, rows):
    """Dicts as a DataFrame with the schema of an input table."""
    return spark.createDataFrame(_arrow_table(name, rows), SCHEMAS[name])


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content or b"")
    return str(folder)
