"""Photo folder readers. Each file yields one row with its relative ``path``; formats are detected from the content."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.functions.decoding import PNG_SIGNATURE
from eyescreen.operators.joins import fits_broadcast
from eyescreen.runtime import (
    estimated_bytes,
    mark_skip_repartition,
    materialize,
    repartition_if_small,
)
from eyescreen.sources import folders
from eyescreen.sources.filesystem import escape_glob, relative_file_path
from eyescreen.sources.folders import Folder

_PNG_END = b"IEND\xaeB`\x82"
_JPEG_START = b"\xff\xd8"
_JPEG_END = b"\xff\xd9"
_JPEG_SCAN = 0xDA
_BYTES_PER_TASK = 16 * 2**20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 2**12
_FIRST_LOOK, _LATER_LOOKS = 64, 2**20


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing so that tasks read roughly equal bytes. File contents are not shuffled."""
    files = materialize(files)
    total_bytes = files.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    return files.repartition(
        max(
            files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        ),
        "path",
    )


def read_png_folder(
    spark: SparkSession, folder: str, metadata: DataFrame | None = None
) -> DataFrame:
    """Read the files under a folder as ``path`` and ``file_bytes``. This is the faster reader, but supports only PNG.

    ``metadata`` provides extra columns keyed by ``path``. It is joined before any file is read.
    """
    source = Folder(spark, folder)
    files = folders.list_files(spark, source)
    files = _repartition_by_size(
        files
        if metadata is None
        else files.join(metadata.hint("merge"), "path", "left")
    )
    return mark_skip_repartition(
        folders.with_file_column(files, "file_bytes binary", source.read).drop("size"),
        "file_bytes",
    )


def _has_marker_after(file: pa.NativeFile, start: int, marker: bytes) -> bool:
    """Search backward from the end of the file to ``start``, since ``marker`` is almost always in the last bytes."""
    end, chunk_size = file.size(), _FIRST_LOOK
    while end - start >= len(marker):
        offset = max(start, end - chunk_size)
        if marker in file.read_at(end - offset, offset):
            return True
        end = offset + len(marker) - 1
        chunk_size = _LATER_LOOKS
    return False


def _is_truncated(file: pa.NativeFile) -> bool:
    """Return whether a file is empty, or a PNG or JPEG with no end marker, which the JVM would pad with grey."""
    header = file.read(len(PNG_SIGNATURE))
    if header == PNG_SIGNATURE:
        return not _has_marker_after(file, 0, _PNG_END)
    if not header.startswith(_JPEG_START):
        return not header
    # Skip the header segments, since one may embed a thumbnail with its own end marker.
    offset = len(_JPEG_START)
    while offset + 4 <= file.size():
        prefix, marker, length_high, length_low = file.read_at(4, offset)
        if (prefix, marker) == (0xFF, _JPEG_SCAN):
            return not _has_marker_after(file, offset, _JPEG_END)
        offset += 2 + (length_high << 8 | length_low) if prefix == 0xFF != marker else 1
    return True


def _decode_images(spark: SparkSession, folder: Folder) -> DataFrame:
    images = (
        spark.read.format("image")
        .options(**folders.SOURCE_OPTIONS)
        .load(escape_glob(folder.path))
    )
    # By default, Spark packs at most 32 files into a partition, however small they are.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(images) // _BYTES_PER_TASK,
    )
    pixels = F.when(F.col("image.height") > 0, F.col("image.data")).alias("pixels")
    path = relative_file_path(spark, folder.path).alias("path")
    return images.select(path, "image.height", "image.width", pixels).coalesce(
        num_partitions
    )


def _decode_copied_images(spark: SparkSession, staging: Folder) -> DataFrame:
    return _decode_images(spark, staging).withColumn(
        "path", folders.original_path(F.col("path"))
    )


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the images under a folder as ``path``, ``height``, ``width`` and ``pixels`` (null if unreadable).

    Uses Spark's image source, so JPEG, PNG, BMP and GIF may be mixed. EXIF orientation is not applied. The truncation
    check reads only each file's headers and trailing bytes, and pixels are never shuffled. Hidden files are decoded
    from staged copies in the shared folder. If the list of truncated files is too large to broadcast, all complete
    files are staged.
    """
    source = Folder(spark, folder)

    def is_file_truncated(path: str) -> bool:
        with source.open(path) as file:
            return _is_truncated(file)

    files = _repartition_by_size(folders.list_files(spark, source))
    files = materialize(
        folders.with_file_column(files, "is_cut_off boolean", is_file_truncated)
    )
    images = truncated = files.filter("is_cut_off").select("path")
    to_copy = files.filter("NOT is_cut_off")
    if fits_broadcast(truncated):
        decoded = _decode_images(spark, source).filter(~folders.is_hidden_path())
        # Left join and filter: Spark would push an anti join below the coalesce and reinitialize it every 32 files.
        flagged = decoded.join(
            F.broadcast(truncated.withColumn("is_cut_off", F.lit(True))), "path", "left"
        )
        images = (
            flagged.filter("is_cut_off IS NULL")
            .drop("is_cut_off")
            .unionByName(images, allowMissingColumns=True)
        )
        to_copy = to_copy.filter(folders.is_hidden_path())
        if to_copy.isEmpty():
            return images
    staging = Folder.create(spark)
    folders.copy_files(to_copy, source, staging)
    return _decode_copied_images(spark, staging).unionByName(
        images, allowMissingColumns=True
    )


def decode_uploads(uploads: DataFrame, id_column: str) -> DataFrame:
    """Decode ``file_bytes`` like :func:`read_image_folder`, keyed by a unique integer id instead of a path.

    The image source reads only files, so complete uploads are first staged in the shared folder. Duplicate rows are
    written and decoded once, but truncated uploads are not deduplicated.
    """
    spark = uploads.sparkSession
    staging = Folder.create(uploads.sparkSession)

    def stage_uploads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            truncated_mask = []
            for path, content in zip(
                batch["path"], batch["file_bytes"].fill_null(b""), strict=True
            ):
                truncated_mask.append(
                    _is_truncated(pa.BufferReader(content.as_buffer()))
                )
                if not truncated_mask[-1]:
                    staging.add_copy(path.as_py(), [content.as_buffer()])
            yield batch.select(["path"]).filter(truncated_mask)

    files = repartition_if_small(
        uploads.select(F.col(id_column).cast("string").alias("path"), "file_bytes")
    )
    truncated = materialize(files.mapInArrow(stage_uploads, "path string"))
    images = _decode_copied_images(spark, staging).unionByName(
        truncated, allowMissingColumns=True
    )
    return images.select(
        F.col("path").cast("bigint").alias(id_column), "height", "width", "pixels"
    )
