"""Feature extraction from photos.

A photo DataFrame contains either encoded ``file_bytes`` or decoded ``height``, ``width`` and ``pixels`` columns. Each
photo is decoded once regardless of the number of measures, and the decoded pixels stay within that task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eyescreen.functions import pixels
from eyescreen.functions.arrow import to_vectors
from eyescreen.functions.decoding import decode, from_raster
from eyescreen.models.features import FeatureExtractor, embeddings
from eyescreen.operators import joins
from eyescreen.runtime import (
    estimated_bytes,
    mark_skip_repartition,
    broadcast_model,
    ship_package,
    repartition_if_small,
)

OK = "ok"
UNREADABLE = "unreadable"

_ENCODED_COLUMNS = ("file_bytes",)
_DECODED_COLUMNS = ("height", "width", "pixels")
# Limits on the decoded photos that a task holds in memory at once, by count and by size.
_PHOTOS_PER_CHUNK = 256
_BYTES_PER_CHUNK = 64 * 2**20
_VALUES_PER_TASK = 2**23

Photos = Sequence[np.ndarray]
Variants = Mapping[str, Callable[[np.ndarray], np.ndarray]]


class Measure:
    """A photo feature, defined by its output ``columns`` (a DDL string) and a ``compute`` function.

    ``compute`` takes the readable photos and their rows, and returns one array per output column. If the output may
    be larger than the photo file, set ``width`` to the number of values per photo.
    """

    def __init__(
        self,
        columns: str,
        compute: Callable[[Photos, pa.RecordBatch], Sequence[pa.Array]],
        width: int = 0,
    ):
        self.columns, self.width = columns, width
        self._compute, self._shared = compute, None

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the compute function and any model it holds, reusing the broadcast on later calls."""
        self._shared = self._shared or broadcast_model(spark, self._compute)
        return self._shared


def vector_extractor(
    name: str, vectors_of: Callable[[Photos], np.ndarray], width: int = 0
) -> Measure:
    """One ``array<double>`` column, from a function that gives a row of values per photo and may know its ``width``."""
    width = width or getattr(vectors_of, "width", 0)
    return Measure(
        f"{name} array<double>",
        lambda photos, _: [to_vectors(vectors_of(photos))],
        width,
    )


def embedding(network: FeatureExtractor, name: str = "embedding") -> Measure:
    return vector_extractor(name, partial(embeddings, network), network.width)


def colour_histogram(name: str = "colour", bins: int = pixels.COLOUR_BINS) -> Measure:
    return vector_extractor(
        name, partial(pixels.in_stacks, partial(pixels.colour_histograms, bins=bins))
    )


def texture_histogram(name: str = "texture") -> Measure:
    return vector_extractor(name, partial(pixels.in_stacks, pixels.texture_histograms))


def size() -> Measure:
    def compute(photos: Photos, _) -> list[pa.Array]:
        return [
            pa.array([photo.shape[axis] for photo in photos], pa.int32())
            for axis in (0, 1)
        ]

    return Measure("height int, width int", compute)


def raster(convert: Callable[[np.ndarray], np.ndarray] = np.asarray) -> Measure:
    """Create a measure that outputs ``pixels`` as row-major bytes from the top left, after an optional conversion."""
    return Measure(
        "pixels binary",
        lambda photos, _: [pa.array([convert(photo).tobytes() for photo in photos])],
    )


def mean_colour() -> Measure:
    def compute(photos: Photos, _) -> list[pa.Array]:
        return [
            pa.array(channel)
            for channel in np.stack(
                [photo.mean(axis=(0, 1)) for photo in photos], axis=1
            )
        ]

    return Measure("mean_blue double, mean_green double, mean_red double", compute)


def tensor_marginal_means() -> Measure:
    """Create a measure of the input tensor's channel, row and column means, reducing 150,528 values to 451."""

    def compute_means(photo: np.ndarray) -> tuple[np.ndarray, ...]:
        tensor = pixels.to_tensor(photo)
        column_channel_means = tensor.mean(axis=0)
        return (
            column_channel_means.mean(axis=0),
            tensor.mean(axis=(1, 2)),
            column_channel_means.mean(axis=1),
        )

    def compute(photos: Photos, _) -> list[pa.Array]:
        return [
            to_vectors(np.stack(means))
            for means in zip(*map(compute_means, photos), strict=True)
        ]

    return Measure(
        "channel_means array<double>, row_means array<double>, column_means array<double>",
        compute,
    )


def _decode_chunks(
    batches: Iterable[pa.RecordBatch],
    photo_columns: Sequence[str],
    decoder: Callable[..., np.ndarray | None],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray | None]]]:
    """Decode batches in chunks, yielding each chunk's non-photo columns and its photos (None if unreadable)."""
    for batch in batches:
        metadata = batch.drop_columns(list(photo_columns))
        photos = []
        chunk_bytes = 0
        for end, values in enumerate(
            zip(*(batch[name] for name in photo_columns), strict=True), start=1
        ):
            photos.append(photo := decoder(*(value.as_py() for value in values)))
            chunk_bytes += 0 if photo is None else photo.nbytes
            if (
                end == batch.num_rows
                or len(photos) == _PHOTOS_PER_CHUNK
                or chunk_bytes >= _BYTES_PER_CHUNK
            ):
                yield metadata.slice(end - len(photos), len(photos)), photos
                photos, chunk_bytes = [], 0


def vectors_of_files(
    vectors_of: Callable[[Photos], np.ndarray], files: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Compute one vector per photo file within a task. ``files`` must be non-empty and all readable."""
    chunks = _decode_chunks(
        pa.table([files], list(_ENCODED_COLUMNS)).to_batches(), _ENCODED_COLUMNS, decode
    )
    return np.concatenate([vectors_of(photos) for _, photos in chunks])


def _decode_and_extract(
    photos: DataFrame, measures: Sequence[Measure], variants: Variants | None
) -> DataFrame:
    """Decode photos in chunks, flag unreadable ones, and extract features for each variant of the rest in one pass."""
    if _ENCODED_COLUMNS[0] in photos.columns:
        photo_columns, decoder = _ENCODED_COLUMNS, partial(
            decode, check_only=not measures
        )
    else:
        photo_columns, decoder = _DECODED_COLUMNS, from_raster
    added_schema = StructType.fromDDL(
        ", ".join(["status string, _variant string", *(m.columns for m in measures)])
    )
    photos = photos.drop(
        *(name for name in added_schema.names if name not in photo_columns)
    )
    schema = StructType([*photos.drop(*photo_columns).schema, *added_schema])
    null_column_types = to_arrow_schema(added_schema).types[1:]
    transforms = variants or {None: np.asarray}
    extractors = [m.shared(photos.sparkSession) for m in measures]

    def build_unreadable_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = [pa.nulls(batch.num_rows, dtype) for dtype in null_column_types]
        return pa.record_batch(
            [*batch.columns, pa.repeat(UNREADABLE, batch.num_rows), *null_columns],
            schema.names,
        )

    def build_feature_batch(
        batch: pa.RecordBatch, decoded: Photos, variant: str | None
    ) -> pa.RecordBatch:
        transformed = [
            transforms[variant](photo) for photo in decoded if photo is not None
        ]
        labels = [
            pa.repeat(pa.scalar(label, pa.string()), len(transformed))
            for label in (OK, variant)
        ]
        features = [
            column
            for extractor in extractors
            for column in extractor.value(transformed, batch)
        ]
        return pa.record_batch([*batch.columns, *labels, *features], schema.names)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, decoded in _decode_chunks(batches, photo_columns, decoder):
            is_readable = np.array([photo is not None for photo in decoded])
            if not is_readable.all():
                yield build_unreadable_batch(batch.filter(~is_readable))
            if is_readable.any():
                yield from (
                    build_feature_batch(batch.filter(is_readable), decoded, variant)
                    for variant in transforms
                )

    ship_package(photos.sparkSession)
    features_df = photos.mapInArrow(extract_features, schema)
    return (
        features_df.withColumnRenamed("_variant", "variant_name")
        if variants
        else features_df.drop("_variant")
    )


def _filter_readable(features_df: DataFrame) -> DataFrame:
    return features_df.where(F.col("status") == OK).drop("status")


def _repartition_if_encoded(photos: DataFrame) -> DataFrame:
    """Repartition a small input only if it is encoded. Decoded pixels can be 100x Spark's scan-based size estimate."""
    return (
        repartition_if_small(photos)
        if _ENCODED_COLUMNS[0] in photos.columns
        else photos
    )


def inspect_photos(photos: DataFrame, *measures: Measure) -> DataFrame:
    """Replace each row's photo with ``status`` and the feature columns. Features are null for unreadable photos.

    Spark cannot prune columns through this step, so select the required columns first.
    """
    return _decode_and_extract(_repartition_if_encoded(photos), measures, None)


def extract_photo_features(
    photos: DataFrame, *measures: Measure, variants: Variants | None = None
) -> DataFrame:
    """Replace each row's photo with the feature columns, dropping rows whose photo is unreadable.

    With ``variants``, each row appears once per ``variant_name``, with features computed on the transformed photo.
    """
    return _filter_readable(
        _decode_and_extract(_repartition_if_encoded(photos), measures, variants)
    )


def is_archive_smaller(archive: DataFrame, value_count: int) -> bool:
    """Return whether the archive's estimated size is less than that of ``value_count`` 8-byte feature values."""
    return estimated_bytes(archive) < 8 * value_count


def repartition_by_output_size(
    files: DataFrame, value_count: int, key: str
) -> DataFrame:
    """Repartition rows with ``file_bytes`` by ``key``, sizing the partitions for ``value_count`` total output values."""
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        value_count // _VALUES_PER_TASK + 1,
    )
    return mark_skip_repartition(files.repartition(num_partitions, key), "file_bytes")


def join_file_bytes(
    archive: DataFrame, selection: joins.MeasuredFrame, value_count: int
) -> DataFrame:
    """Join ``file_bytes`` to the selection on ``image_id``, reusing the :func:`repartition_by_output_size` shuffle."""
    files = repartition_by_output_size(
        archive.select("image_id", "file_bytes"), value_count, "image_id"
    )
    return files.join(
        (
            F.broadcast(selection.rows)
            if selection.is_small
            else selection.rows.hint("merge")
        ),
        "image_id",
    )


def inspect_selected_photos(
    archive: DataFrame,
    selected_df: DataFrame,
    *measures: Measure,
    variants: Variants | None = None,
) -> DataFrame:
    """Inspect photos as in :func:`inspect_photos`, for rows that each reference a distinct archive ``image_id``.

    The join shuffles whichever is smaller, the files or their features. Small files are joined before extraction.
    Large files are processed in place: the selection is broadcast if it is small enough; otherwise the files are
    prefiltered by the selected IDs and the extracted features are joined.
    """
    selection = joins.materialize_and_measure(selected_df)
    value_count = (
        selection.count * len(variants or [None]) * sum(m.width for m in measures)
    )
    if is_archive_smaller(archive, value_count):
        return _decode_and_extract(
            join_file_bytes(archive, selection, value_count), measures, variants
        )
    files = repartition_if_small(archive.select("image_id", "file_bytes"))
    if selection.is_small:
        return _decode_and_extract(
            files.join(F.broadcast(selection.rows), "image_id"), measures, variants
        )
    features_df = _decode_and_extract(
        joins.prefilter_by_keys(files, selection.rows, "image_id"), measures, variants
    )
    return selection.rows.hint("merge").join(features_df, "image_id")


def extract_selected_photo_features(
    archive: DataFrame,
    selected_df: DataFrame,
    *measures: Measure,
    variants: Variants | None = None,
) -> DataFrame:
    """Run :func:`inspect_selected_photos` and keep only the rows with a readable photo."""
    return _filter_readable(
        inspect_selected_photos(archive, selected_df, *measures, variants=variants)
    )
