"""Feature extraction and preprocessing for photos stored as ``height x width x 3`` uint8 BGR arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

# ImageNet input size and per-channel (RGB) mean and standard deviation.
TENSOR_SIZE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

COLOUR_BINS = 8
COLOUR_WIDTH = 3 * COLOUR_BINS
TEXTURE_WIDTH = 10

# BGR luma weights, scaled by 1000.
_LUMA_WEIGHTS = (114, 587, 299)
# Interpolation weights of the adjacent and corner pixels for a diagonal point on the unit circle (0.70711 per axis).
_BESIDE, _CORNER = 29_289, 70_711
# Rounds half up even when floating-point error leaves a value slightly below one half.
_ROUNDING_OFFSET = 0.500001
# Batch sizes chosen to fit in the CPU cache.
_PIXELS_PER_BATCH = 32_768
_ROWS_PER_BAND = 32

# Flips and rotations for training data augmentation. Rotations are clockwise.
AUGMENTATIONS = {
    "original": lambda pixels: pixels,
    "flip_horizontal": lambda pixels: pixels[:, ::-1],
    "flip_vertical": lambda pixels: pixels[::-1],
    "rotate_90": lambda pixels: np.rot90(pixels, -1),
    "rotate_180": lambda pixels: np.rot90(pixels, -2),
    "rotate_270": lambda pixels: np.rot90(pixels, -3),
}


def in_stacks(
    measure: Callable[[np.ndarray], np.ndarray], photos: Sequence[np.ndarray]
) -> np.ndarray:
    """Apply ``measure``, batching small photos of the same shape, and return one row per photo in input order."""
    indices_by_shape, results = defaultdict(list), {}
    for index, photo in enumerate(photos):
        indices_by_shape[photo.shape].append(index)
    for (height, width, _), indices in indices_by_shape.items():
        batch_size = max(1, _PIXELS_PER_BATCH // (height * width))
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            results.update(
                zip(
                    batch,
                    measure(np.stack([photos[index] for index in batch])),
                    strict=True,
                )
            )
    return np.stack([results[index] for index in range(len(photos))])


def _bincount_per_photo(values: np.ndarray, num_bins: int) -> np.ndarray:
    return np.array(
        [np.bincount(photo.ravel(), minlength=num_bins) for photo in values], float
    )


def grayscale(pixels: np.ndarray) -> np.ndarray:
    """Convert a photo or a stack of photos to 8-bit luma."""
    return ((pixels @ np.array(_LUMA_WEIGHTS, np.int32) + 500) // 1000).astype(np.uint8)


def colour_histograms(stack: np.ndarray, bins: int = COLOUR_BINS) -> np.ndarray:
    """Compute equal-width histograms, L2-normalized per channel and concatenated in BGR order."""
    bin_indices = (stack.astype(np.uint16) * bins >> 8) + np.arange(
        3, dtype=np.uint16
    ) * bins
    counts = _bincount_per_photo(bin_indices, 3 * bins).reshape(-1, 3, bins)
    return (counts / np.sqrt((counts * counts).sum(axis=2, keepdims=True))).reshape(
        -1, 3 * bins
    )


def _uniform_code(pattern: int) -> int:
    rotated = pattern >> 1 | (pattern & 1) << 7
    return (
        pattern.bit_count()
        if (pattern ^ rotated).bit_count() <= 2
        else TEXTURE_WIDTH - 1
    )


_UNIFORM_CODES = np.array([_uniform_code(pattern) for pattern in range(256)], np.uint8)


def texture_histograms(stack: np.ndarray) -> np.ndarray:
    """Compute normalized uniform local binary pattern (LBP) histograms with 8 points, radius 1 and zero padding.

    See Ojala et al., IEEE TPAMI 24(7), 2002. Diagonal points are interpolated with integer arithmetic, so flat regions
    compare exactly equal on every machine.
    """
    num_photos, height, width, _ = stack.shape
    padded = np.zeros((num_photos, height + 2, width + 2), np.int32)
    padded[:, 1:-1, 1:-1] = centre = grayscale(stack)
    neighbour_offsets = [(0, 1), (0, 2), (1, 2), (2, 2), (2, 1), (2, 0), (1, 0), (0, 0)]
    diffs = [
        padded[:, y : y + height, x : x + width] - centre for y, x in neighbour_offsets
    ]
    patterns = np.zeros_like(centre)
    for point, diff in enumerate(diffs):
        if point % 2:
            diff = (
                _BESIDE * (diffs[point - 1] + diffs[(point + 1) % 8]) + _CORNER * diff
            )
        patterns |= (diff >= 0).view(np.uint8) << point
    return _bincount_per_photo(_UNIFORM_CODES[patterns], TEXTURE_WIDTH) / (
        height * width + 1e-6
    )


@lru_cache(maxsize=64)
def _linear_weights(source: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices and per-target weights for bilinear resizing along one axis."""
    centres = np.clip(
        (np.arange(TENSOR_SIZE) + 0.5) * source / TENSOR_SIZE - 0.5, 0, source - 1
    )
    source_indices = np.union1d(np.floor(centres), np.ceil(centres)).astype(int)
    return source_indices, np.maximum(0, 1 - abs(source_indices - centres[:, None]))


@lru_cache(maxsize=64)
def _banded_weights(source: int) -> list[tuple[slice, np.ndarray]]:
    """Split the bilinear weights into bands of target rows, trimming leading and trailing all-zero columns."""
    bands = np.split(_linear_weights(source)[1], TENSOR_SIZE // _ROWS_PER_BAND)
    spans = [
        slice(nonzero[0], nonzero[-1] + 1)
        for nonzero in (np.flatnonzero(band.any(axis=0)) for band in bands)
    ]
    return [
        (span, band[:, span].copy()) for span, band in zip(spans, bands, strict=True)
    ]


def to_tensor(pixels: np.ndarray, block: int = 1) -> np.ndarray:
    """Build a ``224 x 224 x 3`` RGB input tensor: resize bilinearly, round to 8-bit values and standardize.

    ``block`` is the average-pooling window size and must divide 32. Each band of rows is pooled as it is resized, so
    pooling never materializes the full tensor.
    """
    height, width, _ = pixels.shape
    (rows, _), (columns, x_weights) = _linear_weights(height), _linear_weights(width)
    channel_rows = (
        pixels[rows][:, columns, ::-1].swapaxes(1, 2).reshape(-1, len(columns))
    )
    resized_x = ((channel_rows + _ROUNDING_OFFSET) @ x_weights.T).reshape(
        len(rows), 3 * TENSOR_SIZE
    )
    ones, bands = np.ones(block), []
    for span, y_weights in _banded_weights(height):
        band = y_weights @ resized_x[span]
        np.floor(band, out=band)
        bands.append(
            band
            if block == 1
            else (ones @ band.reshape(-1, block, band.shape[1])).reshape(-1, block)
            @ ones
        )
    output_size = TENSOR_SIZE // block
    full_scale = 255 * block**2
    tensor = np.concatenate(bands).reshape(output_size, 3, output_size)
    tensor -= np.multiply(CHANNEL_MEANS, full_scale)[:, None]
    tensor /= np.multiply(CHANNEL_STDS, full_scale)[:, None]
    return tensor.swapaxes(1, 2)


@lru_cache(maxsize=64)
def _cubic_weights(source: int, target: int) -> np.ndarray:
    """Return resampling weights for one axis using Keys' cubic kernel (a = -0.5), widened when downsampling."""
    ratio = source / target
    x = abs(np.arange(source) + 0.5 - (np.arange(target)[:, None] + 0.5) * ratio) / max(
        1, ratio
    )
    kernel = np.select(
        [x < 1, x < 2],
        [1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2],
    )
    return kernel / kernel.sum(axis=1, keepdims=True)


def make_thumbnail(pixels: np.ndarray, size: int) -> np.ndarray:
    """Return a ``size x size x 3`` RGB thumbnail in [0, 1], resized bicubically: horizontally, then vertically."""
    height, width, _ = pixels.shape
    x_pass = np.floor(
        _cubic_weights(width, size) @ pixels[..., ::-1].astype(float) + _ROUNDING_OFFSET
    ).clip(0, 255)
    y_pass = np.floor(
        _cubic_weights(height, size) @ x_pass.reshape(height, size * 3)
        + _ROUNDING_OFFSET
    ).clip(0, 255)
    return y_pass.reshape(size, size, 3) / 255
