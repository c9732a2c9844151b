"""Feature extractors that convert a batch of decoded photos into one feature vector per photo."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from eyescreen.functions import pixels

HISTOGRAM_WIDTH = pixels.COLOUR_WIDTH + pixels.TEXTURE_WIDTH


class FeatureExtractor(Protocol):
    """Any picklable callable that maps ``n x 224 x 224 x 3`` tensors to ``n x width`` features.

    ``block`` is 1 for full-resolution input. A network that starts with average pooling can set it to the side length
    of the pooling window instead, and then receives the smaller, already pooled tensor.
    """

    width: int
    batch_size: int
    block: int

    def __call__(self, tensors: np.ndarray) -> np.ndarray: ...


def embeddings(network: FeatureExtractor, photos: Sequence[np.ndarray]) -> np.ndarray:
    """Compute photo embeddings. Each tensor takes over a megabyte, so tensors are built one batch at a time."""
    batches = (
        photos[start : start + network.batch_size]
        for start in range(0, len(photos), network.batch_size)
    )
    tensors = (
        np.stack([pixels.to_tensor(photo, network.block) for photo in batch])
        for batch in batches
    )
    return np.concatenate([network(batch) for batch in tensors])


def histograms(photos: Sequence[np.ndarray]) -> np.ndarray:
    """Return each photo's colour histogram concatenated with its texture histogram."""
    return np.hstack(
        [
            pixels.in_stacks(func, photos)
            for func in (pixels.colour_histograms, pixels.texture_histograms)
        ]
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises embeddings by subtracting each feature's offset and dividing by its scale."""

    offsets: np.ndarray
    scales: np.ndarray

    def __post_init__(self):
        if len(self.offsets) != len(self.scales):
            raise ValueError(
                f"The scaler has {len(self.offsets)} offsets but {len(self.scales)} scales."
            )

    @property
    def width(self) -> int:
        return len(self.offsets)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.offsets) / self.scales


@dataclass(frozen=True)
class ImageFeatures:
    """Classifier input features: a photo's scaled embedding followed by its unscaled colour and texture histograms."""

    network: FeatureExtractor
    scaler: Scaler

    def __post_init__(self):
        if self.scaler.width != self.network.width:
            raise ValueError(
                f"The scaler takes {self.scaler.width} values; the network gives {self.network.width}."
            )

    @property
    def width(self) -> int:
        return self.network.width + HISTOGRAM_WIDTH

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        return np.hstack(
            [self.scaler(embeddings(self.network, photos)), histograms(photos)]
        )


@dataclass(frozen=True)
class PixelFeatures:
    """Flattened thumbnail pixels, truncated or zero-padded to ``width`` values."""

    size: int = 48
    width: int = 2082

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        values = np.stack(
            [
                pixels.make_thumbnail(photo, self.size).ravel()[: self.width]
                for photo in photos
            ]
        )
        return np.pad(values, [(0, 0), (0, self.width - values.shape[1])])
