"""Brute-force reference implementations of the image computations and metrics, without Spark."""

import math
import re

import numpy as np


def gray(photo):
    blue, green, red = photo.astype(int).transpose(2, 0, 1)
    return (299 * red + 587 * green + 114 * blue + 500) // 1000


def colour(photo):
    histograms = [
        np.histogram(photo[..., channel], bins=8, range=(0, 256))[0]
        for channel in range(3)
    ]
    return np.concatenate(
        [histogram / math.hypot(*histogram) for histogram in histograms]
    )


def texture(photo):
    intensities = dict(np.ndenumerate(gray(photo)))
    counts = [0] * 10
    for (y, x), centre in intensities.items():
        bits = []
        for dy, dx in [
            (0, 1),
            (-1, 1),
            (-1, 0),
            (-1, -1),
            (0, -1),
            (1, -1),
            (1, 0),
            (1, 1),
        ]:
            coords = [(y + dy, x + dx), (y + dy, x), (y, x + dx)]
            neighbour, vertical, horizontal = (
                intensities.get(coord, 0) - centre for coord in coords
            )
            bits.append(
                int(
                    (
                        29289 * (vertical + horizontal) + 70711 * neighbour
                        if dy and dx
                        else neighbour
                    )
                    >= 0
                )
            )
        transitions = sum(bits[i] != bits[i - 1] for i in range(8))
        counts[sum(bits) if transitions <= 2 else 9] += 1
    return np.array(counts) / (len(intensities) + 1e-6)


def tensor(photo):
    """Resize to 224x224 and normalize. Bilinear interpolation uses integer arithmetic, in units of 1/448 pixel."""
    values = photo[..., ::-1].astype(np.int64)
    for _ in range(2):
        size = len(values)
        low, weight = np.divmod(
            np.clip((2 * np.arange(224) + 1) * size - 224, 0, (size - 1) * 448), 448
        )
        weight = weight[:, None, None]
        values = (
            values[low] * (448 - weight)
            + values[np.minimum(low + 1, size - 1)] * weight
        ).swapaxes(0, 1)
    rounded = (2 * values + 448**2) // (2 * 448**2)
    return (rounded / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]


def _cubic_kernel(x, a=-0.5):
    x = abs(x)
    return (
        ((a + 2) * x - (a + 3)) * x * x + 1
        if x <= 1
        else (((x - 5) * x + 8) * x - 4) * a if x < 2 else 0
    )


def pixel_vector(photo, size=48):
    values = photo[..., ::-1].astype(float)
    for _ in range(2):
        values = values.swapaxes(0, 1)
        scale, indices = len(values) / size, range(len(values))
        weights = [
            [
                _cubic_kernel((j + 0.5 - (i + 0.5) * scale) / max(1, scale))
                for j in indices
            ]
            for i in range(size)
        ]
        values = np.clip(
            np.floor([np.average(values, 0, row) + 0.500001 for row in weights]), 0, 255
        )
    return values.ravel() / 255


class Models:
    """NumPy reference models built from saved model rows and optional word vectors."""

    def __init__(self, saved_models, word_vectors=(), **_):
        self.rows = {row["model_name"]: row for row in saved_models}
        self.weights = {
            name: np.reshape(row["weights"], (-1, row["input_width"]))
            for name, row in self.rows.items()
        }
        self.words = {row["token"]: row["word_vector"] for row in word_vectors}

    def embedding(self, photo):
        blocks = tensor(photo).reshape(28, 8, 28, 8, 3).mean(axis=(1, 3))
        patches = [
            blocks[y : y + 4, x : x + 4].ravel()
            for y in range(0, 28, 4)
            for x in range(0, 28, 4)
        ]
        return np.maximum(
            patches @ self.weights["backbone"].T + self.rows["backbone"]["biases"], 0
        ).mean(axis=0)

    def features(self, photo):
        backbone = self.rows["backbone"]
        scaled = (self.embedding(photo) - backbone["scaler_offsets"]) / backbone[
            "scaler_scales"
        ]
        return np.concatenate([scaled, colour(photo), texture(photo)])

    def text_vector(self, text):
        vectors = [
            self.words[token]
            for token in re.findall(r"[^\W_]+", (text or "").lower())
            if token in self.words
        ]
        return np.mean(vectors, axis=0) if vectors else None

    def classify(self, model_name, features):
        """Return the predicted class index, its name and the probabilities of all classes."""
        logits = self.weights[model_name] @ features + self.rows[model_name]["biases"]
        index = int(logits.argmax())
        return (
            index,
            self.rows[model_name]["class_names"][index],
            np.exp(logits - np.logaddexp.reduce(logits)),
        )


def auc(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    pair_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


def weighted_scores(y_true, y_pred):
    """Return accuracy and support-weighted precision, recall and F1."""
    y_true = np.array(y_true)
    y_pred = np.array(y_pred)
    totals = np.zeros(3)
    for label in set(y_true):
        true_positives = np.sum((y_true == label) & (y_pred == label))
        if true_positives:
            precision = true_positives / np.sum(y_pred == label)
            recall = true_positives / np.sum(y_true == label)
            totals += np.mean(y_true == label) * np.array(
                [precision, recall, 2 / (1 / precision + 1 / recall)]
            )
    return [np.mean(y_true == y_pred), *totals]
