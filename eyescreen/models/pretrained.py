"""Adapters for user-supplied pretrained models in ONNX format, such as ResNet50, VGG or BERT.

All adapters require ``onnxruntime``; the text encoder also requires ``tokenizers``. Each lazily creates one inference
session per Python worker. Pass a model as bytes, which are serialized with the adapter, or as an absolute path or URI
that each worker reads directly, which works for any model size. ``output_name`` selects an output other than the first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyarrow import fs

from eyescreen.functions.pixels import TENSOR_SIZE

_NUMPY_TYPES = {
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
}


class _OnnxModel:
    def __init__(self, model: bytes | str, output_name: str | None):
        self._model = model
        output_names = [output.name for output in self._session.get_outputs()]
        self._output_name = output_name or output_names[0]
        if self._output_name not in output_names:
            raise ValueError(
                f"The model has no output {output_name!r}, but {', '.join(output_names)}."
            )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_session"}

    def _source(self) -> bytes | str:
        if isinstance(self._model, bytes):
            return self._model
        filesystem, path = fs.FileSystem.from_uri(self._model)
        # Load local models by path so ONNX Runtime can find external weight files next to them.
        if isinstance(filesystem, fs.LocalFileSystem):
            return path
        with filesystem.open_input_file(path) as file:
            return file.read()

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._source(), options, providers=["CPUExecutionProvider"]
        )

    @property
    def _input_shape(self) -> list:
        return self._session.get_inputs()[0].shape

    def _output(self, feed: dict[str, np.ndarray]) -> np.ndarray:
        """Run inference, ignoring inputs the model doesn't declare. Runs row by row if the batch size is fixed at 1."""
        inputs = {
            spec.name: feed[spec.name].astype(_NUMPY_TYPES[spec.type])
            for spec in self._session.get_inputs()
        }
        n_rows = len(next(iter(inputs.values())))
        batches = (
            [slice(row, row + 1) for row in range(n_rows)]
            if self._input_shape[0] == 1
            else [slice(None)]
        )
        feeds = (
            {
                name: np.ascontiguousarray(values[batch])
                for name, values in inputs.items()
            }
            for batch in batches
        )
        return np.concatenate(
            [self._session.run([self._output_name], batch)[0] for batch in feeds]
        ).astype(float)

    def _run(self, values: np.ndarray) -> np.ndarray:
        return self._output({self._session.get_inputs()[0].name: values})

    def _require_single_input(self, ndim: int) -> None:
        shapes = [spec.shape for spec in self._session.get_inputs()]
        if len(shapes) != 1 or len(shapes[0]) != ndim:
            raise ValueError(
                f"Expected a model with one input of {ndim} axes, but its inputs are {shapes}."
            )
        if isinstance(batch_dim := shapes[0][0], int) and batch_dim != 1:
            raise ValueError(
                f"Export the model with a free batch size or one of 1, not {batch_dim}."
            )


class OnnxImageNetwork(_OnnxModel):
    """A convolutional network without its classification head, used as the feature extractor in the photo jobs.

    Supports channels-first and channels-last inputs; pass ``channels_first`` if the input shape is ambiguous. Feature
    map outputs are reduced by global average pooling.
    """

    block = 1

    def __init__(
        self,
        model: bytes | str,
        batch_size: int = 16,
        *,
        channels_first: bool | None = None,
        output_name: str | None = None,
    ):
        super().__init__(model, output_name)
        self._require_single_input(4)
        batch_dim, first_dim, _, last_dim = self._input_shape
        if channels_first is None and (first_dim == 3) == (last_dim == 3):
            raise ValueError(
                f"The input {self._input_shape} does not show its channels; pass channels_first."
            )
        self.batch_size = 1 if batch_dim == 1 else batch_size
        self._channels_first = (
            first_dim == 3 if channels_first is None else channels_first
        )
        self.width = self(np.zeros((1, TENSOR_SIZE, TENSOR_SIZE, 3))).shape[1]

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        output = self._run(
            tensors.transpose(0, 3, 1, 2) if self._channels_first else tensors
        )
        if output.ndim not in (2, 4):
            raise ValueError(
                f"The output {self._output_name} is neither a vector nor a feature map per photo."
            )
        return (
            output.mean(axis=(2, 3) if self._channels_first else (1, 2))
            if output.ndim == 4
            else output
        )


class OnnxClassifier(_OnnxModel):
    """A classifier for the prediction jobs, wrapping a model that maps features to class probabilities or ``logits``."""

    def __init__(
        self,
        model: bytes | str,
        class_names: Sequence[str],
        *,
        logits: bool = False,
        output_name: str | None = None,
    ):
        super().__init__(model, output_name)
        self._require_single_input(2)
        self.class_names, self.input_width, self._logits = (
            tuple(class_names),
            self._input_shape[1],
            logits,
        )
        if not isinstance(self.input_width, int):
            raise ValueError("Export the classifier with a fixed number of features.")
        probs = self(np.zeros((1, self.input_width)))
        if probs.shape != (1, len(self.class_names)):
            raise ValueError(
                f"The classifier gives {probs.shape[1:]} values for {len(self.class_names)} class names."
            )
        if probs.min() < 0 or not np.isclose(probs.sum(), 1, atol=1e-3):
            raise ValueError(
                "The classifier does not end in a softmax; pass logits=True."
            )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        output = self._run(features)
        if not self._logits:
            return output
        exp_logits = np.exp(output - output.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class OnnxTextEncoder(_OnnxModel):
    """A transformer encoder with its ``tokenizer.json``. Embeds text by mean pooling the last hidden states.

    Texts longer than the model's context ``window`` are split into consecutive windows rather than truncated. If the
    model already pools each window, the pooled vectors are averaged, weighted by token count.
    """

    def __init__(
        self,
        model: bytes | str,
        tokenizer_json: str,
        window: int = 512,
        batch_size: int = 32,
        *,
        output_name: str | None = None,
    ):
        from tokenizers import Tokenizer

        super().__init__(model, output_name)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokens_per_window = window - self._tokenizer.num_special_tokens_to_add(
            False
        )
        self._batch_size = batch_size

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._tokens_per_window)
        with_special_tokens = self._tokenizer.post_process(encoding)
        return [
            window.ids
            for window in (with_special_tokens, *with_special_tokens.overflowing)
        ]

    def _summed_states(self, ids: np.ndarray) -> np.ndarray:
        feed = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        states = self._output(feed)
        if states.ndim == 2:
            return states * ids.shape[1]
        if states.ndim != 3 or states.shape[:2] != ids.shape:
            raise ValueError(
                f"The output {self._output_name} is neither a vector per token nor one per text."
            )
        return states.sum(axis=1)

    def __call__(self, texts: list[str]) -> np.ndarray:
        # Batch windows of equal length together to avoid wasting compute on padding.
        windows_by_length = defaultdict(list)
        for text_index, text in enumerate(texts):
            for ids in self._windows(text):
                windows_by_length[len(ids)].append((text_index, ids))
        sums = [0.0] * len(texts)
        token_counts = np.zeros((len(texts), 1))
        for length, windows in windows_by_length.items():
            for start in range(0, len(windows), self._batch_size):
                text_indices, ids = zip(
                    *windows[start : start + self._batch_size], strict=True
                )
                for text_index, states in zip(
                    text_indices,
                    self._summed_states(np.array(ids, np.int64)),
                    strict=True,
                ):
                    sums[text_index] = sums[text_index] + states
                    token_counts[text_index] += length
        return np.stack(sums) / token_counts
