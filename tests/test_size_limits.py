"""Tests that results and execution behaviour are independent of data and cluster size."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eyescreen.functions.decoding import PNG_SIGNATURE, decode
from eyescreen.models import logistic
from eyescreen.operators.photos import extract_selected_photo_features, vector_extractor
from eyescreen.runtime import local_frame
from tests.helpers import encode_png, png_chunk


def test_very_large_valid_png_is_readable():
    side, compressor = 16_400, zlib.compressobj(1)
    data = (
        b"".join(compressor.compress(bytes(side + 1)) for _ in range(side))
        + compressor.flush()
    )
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0),
        b"IDAT": data,
        b"IEND": b"",
    }
    content = PNG_SIGNATURE + b"".join(png_chunk(*chunk) for chunk in chunks.items())
    assert decode(content, check_only=True) is not None


def test_feature_extraction_skips_most_unselected_photos_without_broadcast(
    spark, no_broadcast
):
    processed_count = spark.sparkContext.accumulator(0)

    def count(photos):
        processed_count.add(len(photos))
        return np.ones((len(photos), 1))

    photos_df = spark.range(20_000).select(
        F.col("id").alias("image_id"), F.lit(encode_png([[1]])).alias("file_bytes")
    )
    ids_df = spark.range(0, 20_000, 20).selectExpr("id AS image_id")
    assert (
        len(
            extract_selected_photo_features(
                photos_df, ids_df, vector_extractor("one", count)
            ).collect()
        )
        == 1000
    )
    assert processed_count.value < 1100


def test_logistic_fit_warns_when_not_converged(spark, monkeypatch):
    schema = "model string, x double, positives long, negatives long"
    counts_df = local_frame(spark, [("m", 0.0, 1, 9), ("m", 1.0, 9, 1)], schema)
    monkeypatch.setattr(logistic, "_MAX_STEPS", 1)
    with pytest.warns(UserWarning, match="Not converged after 1 steps: m"):
        logistic.fit_logistic_models(counts_df, ["m"], ["x"])
