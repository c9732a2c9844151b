"""Distributed listing, reading and copying of the files under a folder, including hidden files.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot, such as a camera's
``_DSC0001.JPG``, so tasks access the folder through ``pyarrow.fs`` instead. When a Spark file source is required, such
files are first copied to a staging folder and named by their hex-encoded path.
"""

from __future__ import annotations

import textwrap
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eyescreen.runtime import scratch_path, ship_package
from eyescreen.sources.filesystem import Location

# Hadoop's default local file system fails on names that contain a colon when it looks up their checksum files.
SOURCE_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Marker and checksum files created by Hadoop and desktop operating systems.
_SYSTEM_FILE_PATTERN = r"(?s)(\A|/)(_SUCCESS|\.DS_Store|\.keep|\.[^/]*\.crc)\z"
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z)|_(common_)?metadata)|\._COPYING_(/|\z)"
_BYTES_PER_BATCH = 32 * 2**20
_MAX_NAME_LENGTH = 200


class Folder:
    """A folder that executor tasks can access. Its methods take paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self.path = path
        self._uri = Location(spark, path).arrow_uri

    @classmethod
    def create(cls, spark: SparkSession, path: str | None = None) -> Folder:
        """Return the folder at ``path``, creating it if needed. Defaults to a new scratch path in the shared folder."""
        path = path or scratch_path(spark, "copies")
        Location(spark, path).make_folder()
        return cls(spark, path)

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    def entries(self, parent: str, recursive: bool) -> Iterator[dict]:
        """Yield the files in ``parent``. A non-recursive listing also yields subfolders, with a null size."""
        filesystem, root = self._place
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{parent}", recursive=recursive)
        ):
            if info.is_file or (info.type == fs.FileType.Directory and not recursive):
                yield {
                    "path": info.path[len(root) :].lstrip("/"),
                    "size": info.size if info.is_file else None,
                }

    def open(self, path: str) -> pa.NativeFile:
        filesystem, root = self._place
        return filesystem.open_input_file(f"{root}/{path}")

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def add_copy(self, path: str, blocks: Iterable[bytes]) -> None:
        """Atomically write a file named by hex-encoded ``path``, unless it exists. See :func:`original_path`."""
        filesystem, root = self._place
        *parents, name = textwrap.wrap(path.encode().hex(), _MAX_NAME_LENGTH)
        parent = "/".join([root, *parents])
        target_path = f"{parent}/{name}.copy"
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        if not filesystem.get_file_info(target_path).is_file:
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path) as file:
                file.writelines(blocks)
            filesystem.move(temp_path, target_path)

    def blocks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as file:
            while block := file.read(_BYTES_PER_BATCH):
                yield block


def original_path(copy_path: Column) -> Column:
    """Decode the original path of a file written by :meth:`Folder.add_copy`."""
    return F.unhex(F.regexp_replace(copy_path, r"/|\.copy$", "")).cast("string")


def is_hidden_path() -> Column:
    """Return a predicate for whether Spark's file sources skip ``path`` as hidden."""
    return F.col("path").rlike(_HIDDEN_PATH_PATTERN)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of each file in a folder, distributing subfolders across tasks."""

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pc.is_valid(batch["size"]))
                for parent in (
                    batch["path"].filter(pc.is_null(batch["size"])).to_pylist()
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(folder.entries(parent, recursive)), batch.schema
                    )

        return entries.mapInArrow(list_entries, entries.schema)

    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "CAST(NULL AS BIGINT) AS size"
    )
    top_level_entries = expand_folders(root, recursive=False).repartition(
        spark.sparkContext.defaultParallelism
    )
    return expand_folders(top_level_entries, recursive=True).where(
        ~F.col("path").rlike(_SYSTEM_FILE_PATTERN)
    )


def with_file_column(
    files: DataFrame, column_ddl: str, compute_value: Callable[[str], object]
) -> DataFrame:
    """Add a column by calling ``compute_value`` on each file's path. Output is batched by file size to bound memory."""
    [field] = StructType.fromDDL(column_ddl)
    arrow_type = to_arrow_type(field.dataType)

    def add_column(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, buffered_bytes = [], 0
            for end, (path, size) in enumerate(
                zip(batch["path"], batch["size"], strict=True), start=1
            ):
                values.append(compute_value(path.as_py()))
                buffered_bytes += size.as_py()
                if end == batch.num_rows or buffered_bytes >= _BYTES_PER_BATCH:
                    yield batch[end - len(values) : end].append_column(
                        field.name, pa.array(values, arrow_type)
                    )
                    values, buffered_bytes = [], 0

    return files.mapInArrow(add_column, StructType([*files.schema, field]))


def copy_files(files: DataFrame, source: Folder, target: Folder) -> int:
    """Copy the listed files with :meth:`Folder.add_copy` and return the file count."""
    return with_file_column(
        files, "copied boolean", lambda path: target.add_copy(path, source.blocks(path))
    ).count()
