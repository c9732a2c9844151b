"""Pixel and feature extraction jobs for photos in the archive table or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eyescreen.functions import pixels
from eyescreen.models.features import ImageFeatures, FeatureExtractor, PixelFeatures
from eyescreen.models.serving import ServingModels
from eyescreen.operators import photos
from eyescreen.operators.photos import (
    inspect_photos,
    extract_photo_features,
    vector_extractor,
)
from eyescreen.operators.scaling import fit_scaler
from eyescreen.runtime import scratch_path
from eyescreen.sources.inputs import read_table
from eyescreen.sources.photo_folder import read_image_folder, read_png_folder
from eyescreen.sources.tables import Table


def saved_models(spark: SparkSession, data_dir: str) -> ServingModels:
    """Load the deployed network, scaler and classifiers."""
    return ServingModels.load(read_table(spark, data_dir, "saved_models"))


def _read_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "fundus_images").select(
        "image_id", *columns, "file_bytes"
    )


def scan_png_folder(
    spark: SparkSession, folder: str, details: DataFrame | None = None
) -> DataFrame:
    """Return the status of every file under a PNG folder, plus dimensions and BGR pixels for readable files.

    ``details`` provides extra columns keyed by ``path``, which are joined without shuffling the pixel data.
    """
    return inspect_photos(
        read_png_folder(spark, folder, details), photos.size(), photos.raster()
    )


def scan_camera_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scan JPEG camera originals like :func:`scan_png_folder`, adding each photo's mean colour.

    The output of either function can be passed to any photo operator in place of raw files.
    """
    return inspect_photos(
        read_image_folder(spark, folder),
        photos.size(),
        photos.raster(),
        photos.mean_colour(),
    )


def grayscale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each readable photo to 8-bit grayscale."""
    return extract_photo_features(
        _read_archive(spark, data_dir), photos.size(), photos.raster(pixels.grayscale)
    )


def augment_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable photo and five flipped or rotated variants, which share its file name to keep its label."""
    archive = _read_archive(spark, data_dir, "file_name")
    augmented = extract_photo_features(
        archive, photos.size(), photos.raster(), variants=pixels.AUGMENTATIONS
    )
    return augmented.select(
        "image_id", "variant_name", "file_name", "height", "width", "pixels"
    )


def colour_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a colour histogram with eight bins per BGR channel for each readable photo."""
    return extract_photo_features(
        _read_archive(spark, data_dir), photos.colour_histogram("histogram")
    )


def texture_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a normalised ten-bin local binary pattern (LBP) histogram for each readable photo."""
    return extract_photo_features(
        _read_archive(spark, data_dir), photos.texture_histogram("histogram")
    )


def image_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal means of the standardised network input tensor for each readable photo."""
    return extract_photo_features(
        _read_archive(spark, data_dir), photos.tensor_marginal_means()
    )


def image_embeddings(
    spark: SparkSession, data_dir: str, network: FeatureExtractor | None = None
) -> DataFrame:
    """Embed each readable photo with ``network`` (e.g. an ``OnnxImageNetwork``), defaulting to the saved network."""
    return extract_photo_features(
        _read_archive(spark, data_dir),
        photos.embedding(network or saved_models(spark, data_dir).network),
    )


def pixel_vectors(
    spark: SparkSession, data_dir: str, features: PixelFeatures = PixelFeatures()
) -> DataFrame:
    """Convert each readable photo to the fixed-length raw pixel vector expected by the pixel classifier."""
    return extract_photo_features(
        _read_archive(spark, data_dir), vector_extractor("pixel_vector", features)
    )


def image_feature_vectors(
    spark: SparkSession, data_dir: str, features: ImageFeatures | None = None
) -> DataFrame:
    """Build each readable photo's feature vector: the scaled embedding, then the colour and texture histograms."""
    features = features or saved_models(spark, data_dir).features
    return extract_photo_features(
        _read_archive(spark, data_dir), vector_extractor("features", features)
    )


def fit_embedding_scaler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    network: FeatureExtractor | None = None,
) -> DataFrame:
    """Fit the embedding scaler on the whole archive and save it. The result can be passed to ``load_scaler``."""
    scaler = fit_scaler(image_embeddings(spark, data_dir, network), "embedding")
    return Table(spark, output or scratch_path(spark, "scaler")).replace(scaler)
