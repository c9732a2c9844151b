"""The helpers that tasks apply to one photo. All damaged files here are made up for the tests."""

import io
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from eyescreen.functions import pixels
from eyescreen.functions.decoding import PNG_SIGNATURE, decode
from eyescreen.models.features import PixelFeatures, histograms
from tests import brute_force
from tests.helpers import encode_png, png_chunk

sides = st.integers(1, 9)
photos = arrays(np.uint8, st.tuples(sides, sides, st.just(3)))


@given(
    arrays(np.uint8, st.tuples(sides, sides, st.integers(1, 4))),
    st.lists(st.integers(0, 4), min_size=1),
)
@settings(deadline=None, max_examples=300)
def test_png_survives_a_round_trip_with_any_filters(samples, filters):
    expected = samples[..., [2, 1, 0] if samples.shape[2] > 2 else [0, 0, 0]]
    assert_array_equal(decode(encode_png(samples, filters)), expected)


def test_palette_is_looked_up():
    content = encode_png([[1, 0]], palette=bytes([1, 2, 3, 10, 20, 30]))
    assert decode(content).tolist() == [[[30, 20, 10], [3, 2, 1]]]


@pytest.mark.parametrize("check_only", [False, True])
def test_png_that_is_cut_or_changed_anywhere_is_unreadable(check_only):
    whole = encode_png(np.arange(60).reshape(4, 5, 3), filters=(4,))
    assert decode(whole, check_only=check_only) is not None
    for position in range(len(whole)):
        assert decode(whole[:position], check_only=check_only) is None
        changed = (
            whole[:position] + bytes([whole[position] ^ 1]) + whole[position + 1 :]
        )
        assert decode(changed, check_only=check_only) is None


@pytest.mark.parametrize(
    ("side", "lines"),
    [(1, b"\0"), (1, b"\0\0\0"), (1, b"\5\0"), (0, b""), (2**31 - 1, b"\0\0")],
    ids=str,
)
def test_png_with_intact_chunks_but_wrong_pixel_data_is_unreadable(side, lines):
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0))
    assert (
        decode(
            PNG_SIGNATURE
            + header
            + png_chunk(b"IDAT", zlib.compress(lines))
            + png_chunk(b"IEND", b"")
        )
        is None
    )


def test_other_formats_go_to_pillow():
    content = io.BytesIO()
    pytest.importorskip("PIL.Image").new("RGB", (3, 2), (10, 20, 30)).save(
        content, "BMP"
    )
    assert decode(content.getvalue()).tolist() == [[[30, 20, 10]] * 3] * 2


def test_worked_examples():
    assert pixels.grayscale(
        np.array([[[0, 0, 255], [0, 255, 0], [255, 0, 0]]], np.uint8)
    ).tolist() == [[76, 150, 29]]
    steps = np.array([[0, 31, 32, 255]], np.uint8)[None, ..., None].repeat(3, axis=3)
    assert_allclose(
        pixels.colour_histograms(steps)[0, :8] * 6**0.5, [2, 1, 0, 0, 0, 0, 0, 1]
    )
    flat = np.full((1, 3, 3, 3), 100, np.uint8)
    assert_allclose(
        pixels.texture_histograms(flat)[0] * 9.000001, [0, 0, 0, 4, 0, 4, 0, 0, 1, 0]
    )


@given(st.lists(photos, min_size=1, max_size=6))
@settings(deadline=None, max_examples=50)
def test_histograms_match_their_definitions(batch):
    batch = [*batch, batch[0][::-1]]
    expected = [
        [*brute_force.colour(photo), *brute_force.texture(photo)] for photo in batch
    ]
    assert_allclose(histograms(batch), expected, atol=1e-15)


@pytest.mark.parametrize(
    "shape",
    [(1, 1), (3, 5), (28, 28), (48, 48), (224, 224), (240, 320), (1000, 7), (448, 896)],
)
def test_resizing_matches_its_definition(shape):
    photo = np.random.default_rng(0).integers(0, 256, (*shape, 3), np.uint8)
    expected = brute_force.tensor(photo)
    assert_allclose(pixels.to_tensor(photo), expected, atol=1e-13)
    assert_allclose(
        pixels.to_tensor(photo, block=8),
        expected.reshape(28, 8, 28, 8, 3).mean(axis=(1, 3)),
        atol=1e-13,
    )
    assert_array_equal(
        PixelFeatures()([photo])[0], brute_force.pixel_vector(photo)[:2082]
    )


def test_short_pixel_vector_is_padded_on_the_right():
    white = np.full((5, 5, 3), 255, np.uint8)
    assert PixelFeatures(size=2, width=15)([white]).tolist() == [[1.0] * 12 + [0.0] * 3]
