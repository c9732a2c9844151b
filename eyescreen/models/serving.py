"""Models used by the prediction service, and their serialization to and from the model table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyescreen.models.features import ImageFeatures, FeatureExtractor, Scaler
from eyescreen.models.pretrained import OnnxClassifier
from eyescreen.runtime import MAX_MODEL_BYTES
from eyescreen.sources.filesystem import Location
from eyescreen.sources.inputs import SCHEMAS

# Values of model_name in the model table: the backbone (stored with its scaler) and the three classifiers.
BACKBONE = "backbone"
IMAGE = "image"
IMAGE_TEXT = "image_text"
PIXEL = "pixel"

# The saved network average-pools 8 x 8 pixel blocks and operates on patches of 4 x 4 blocks.
_BLOCK_SIZE = 8
_PATCH_SIZE = 4
_UNITS_PER_SLICE = 512


class VectorClassifier(Protocol):
    """A picklable classifier that maps ``n x input_width`` features to probabilities in ``class_names`` order."""

    input_width: int
    class_names: Sequence[str]

    def __call__(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class PatchNetwork:
    """The saved feature extractor: a dense ReLU layer applied to each patch, followed by global average pooling.

    ``weights`` has shape ``(inputs, units)``. Photos are processed one at a time for CPU cache locality, and so that
    identical photos get bitwise-identical embeddings regardless of the rest of the batch.
    """

    weights: np.ndarray
    biases: np.ndarray
    batch_size = 32
    block = _BLOCK_SIZE

    @property
    def width(self) -> int:
        return len(self.biases)

    @cached_property
    def _slices(self) -> list[np.ndarray]:
        """Column slices of the weight matrix, with the biases appended as the row for a constant input of 1."""
        affine = np.vstack([self.weights, self.biases])
        return [
            affine[:, start : start + _UNITS_PER_SLICE].copy()
            for start in range(0, self.width, _UNITS_PER_SLICE)
        ]

    def __call__(self, blocks: np.ndarray) -> np.ndarray:
        count = len(blocks)
        n_side = blocks.shape[1] // _PATCH_SIZE
        patches = (
            blocks.reshape(count, n_side, _PATCH_SIZE, n_side, -1)
            .swapaxes(2, 3)
            .reshape(count, n_side**2, -1)
        )
        pooling_weights = np.full(n_side**2, n_side**-2)
        means = []
        for inputs in np.pad(patches, [(0, 0), (0, 0), (0, 1)], constant_values=1):
            for weights in self._slices:
                activations = inputs @ weights
                means.append(
                    pooling_weights @ activations.clip(0, np.inf, out=activations)
                )
        return np.concatenate(means).reshape(count, self.width)


@dataclass(frozen=True)
class LinearClassifier:
    """A linear softmax classifier. ``weights`` has shape ``(inputs, classes)``."""

    weights: np.ndarray
    biases: np.ndarray
    class_names: Sequence[str]

    @property
    def input_width(self) -> int:
        return len(self.weights)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Multiply each row separately so that floating-point rounding does not depend on its position in the batch.
        logits = (features[:, None] @ self.weights)[:, 0] + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _field_to_numpy(row: pa.StructScalar, name: str) -> np.ndarray:
    if not row[name].is_valid:
        raise ValueError(
            f"The {name} of the saved model {row['model_name']} are missing or too large to load."
        )
    return np.asarray(row[name].values)


def _layer(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    biases = _field_to_numpy(row, "biases")
    return (
        np.ascontiguousarray(
            _field_to_numpy(row, "weights")
            .reshape(len(biases), row["input_width"].as_py())
            .T
        ),
        biases,
    )


@dataclass(frozen=True)
class ServingModels:
    """A feature extractor, its scaler, and classifiers by name. Override any of them with ``dataclasses.replace``."""

    network: FeatureExtractor
    scaler: Scaler
    classifiers: Mapping[str, VectorClassifier]

    @classmethod
    def load(
        cls, table: DataFrame, network: FeatureExtractor | None = None
    ) -> ServingModels:
        """Load the models from the model table. If given, ``network`` overrides the saved backbone.

        Only the four known models are collected, and weights too large to broadcast to the executors are not fetched.
        """
        models_df = table.filter(
            F.col("model_name").isin(BACKBONE, IMAGE, IMAGE_TEXT, PIXEL)
        )
        bounded_df = models_df.withColumn(
            "weights",
            F.when(F.size("weights") <= MAX_MODEL_BYTES // 8, F.col("weights")),
        )
        rows = {
            row["model_name"].as_py(): row
            for row in bounded_df.select(F.struct("*")).toArrow().column(0)
        }
        if BACKBONE not in rows:
            raise ValueError(f"The model table has no row named {BACKBONE!r}.")
        backbone = rows.pop(BACKBONE)
        network = network or PatchNetwork(*_layer(backbone))
        if not network.width:
            raise ValueError(
                "These models were trained for a network that is kept elsewhere; pass that network."
            )
        return cls(
            network,
            Scaler(
                _field_to_numpy(backbone, "scaler_offsets"),
                _field_to_numpy(backbone, "scaler_scales"),
            ),
            {
                name: LinearClassifier(*_layer(row), row["class_names"].as_py())
                for name, row in rows.items()
            },
        )

    def with_own_classifiers(
        self, spark: SparkSession, model_dir: str
    ) -> ServingModels:
        """Return a copy with the ONNX classifiers and optional scaler defined in a shared directory's ``models.json``.

        The file's ``classifiers`` maps each name to a ``file``, ordered ``class_names`` and any other
        :class:`OnnxClassifier` arguments. The optional ``scaler`` has ``offsets`` and ``scales``.
        """
        config = json.loads(Location(spark, f"{model_dir}/models.json").read())
        overrides = {}
        scaler = self.scaler
        if unknown := config["classifiers"].keys() - {IMAGE, IMAGE_TEXT, PIXEL}:
            raise ValueError(
                f"Name the classifiers {IMAGE}, {IMAGE_TEXT} or {PIXEL}, not {unknown.pop()}."
            )
        for name, options in config["classifiers"].items():
            model_path = Location(spark, f"{model_dir}/{options.pop('file')}")
            overrides[name] = OnnxClassifier(model_path.arrow_uri, **options)
        if "scaler" in config:
            scaler = Scaler(
                np.array(config["scaler"]["offsets"], float),
                np.array(config["scaler"]["scales"], float),
            )
        return replace(
            self, scaler=scaler, classifiers={**self.classifiers, **overrides}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the models to the table that :meth:`load` reads.

        Supports linear classifiers only. For an external network, only the scaler is saved.
        """
        backbone = (
            self.network
            if isinstance(self.network, PatchNetwork)
            else PatchNetwork(np.zeros((0, 0)), np.zeros(0))
        )
        layers = [backbone, *self.classifiers.values()]
        null_padding = [None] * len(self.classifiers)
        columns = {
            "model_name": [BACKBONE, *self.classifiers],
            "input_width": [len(layer.weights) for layer in layers],
            "weights": [layer.weights.T.ravel() for layer in layers],
            "biases": [layer.biases for layer in layers],
            "class_names": [
                None,
                *(
                    list(classifier.class_names)
                    for classifier in self.classifiers.values()
                ),
            ],
            "scaler_offsets": [self.scaler.offsets, *null_padding],
            "scaler_scales": [self.scaler.scales, *null_padding],
        }
        return spark.createDataFrame(
            pa.table(columns), SCHEMAS["saved_models"]
        ).coalesce(1)

    @property
    def features(self) -> ImageFeatures:
        return ImageFeatures(self.network, self.scaler)
