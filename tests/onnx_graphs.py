"""Small ONNX models, serialized directly to the protobuf wire format because the ``onnx`` package is not a dependency."""

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

FLOAT, INT64 = 1, 7


def _encode_varint(value):
    value, encoded = value % 2**64, b""
    while value > 127:
        encoded = encoded + bytes([value & 127 | 128])
        value = value >> 7
    return encoded + bytes([value])


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_attribute(name, value):
    if isinstance(value, int):
        return _encode_message((1, name), (3, value), (20, 2))
    return _encode_message((1, name), *((8, item) for item in value), (20, 7))


def _encode_node(op_type, inputs, output, **attributes):
    attribute_fields = [
        (5, _encode_attribute(name, value)) for name, value in attributes.items()
    ]
    return _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_value_info(name, elem_type, shape):
    dims = [
        (1, _encode_message((1 if isinstance(size, int) else 2, size)))
        for size in shape
    ]
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, elem_type), (2, _encode_message(*dims))))
            ),
        ),
    )


def _model(nodes, weights, input_spec, *output_specs):
    initializers = [
        (
            5,
            _encode_message(
                *((1, size) for size in values.shape),
                (2, FLOAT),
                (8, name),
                (9, values.astype("<f4").tobytes())
            ),
        )
        for name, values in weights.items()
    ]
    io_fields = [
        (11, _encode_value_info(*input_spec)),
        *((12, _encode_value_info(*spec)) for spec in output_specs),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes), (2, "graph"), *initializers, *io_fields
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def build_convolutional_network(
    network, channels_first=True, batch_dim="n", free_axes=False
):
    """Export a ``PatchNetwork`` as an ONNX model (pooling, convolution, ReLU) that outputs its 7 x 7 feature map."""
    nodes = [
        _encode_node(
            "Transpose",
            ["photos"],
            "planes",
            perm=[0, 1, 2, 3] if channels_first else [0, 3, 1, 2],
        ),
        _encode_node(
            "AveragePool", ["planes"], "blocks", kernel_shape=[8, 8], strides=[8, 8]
        ),
        _encode_node("Conv", ["blocks", "kernels", "biases"], "scores", strides=[4, 4]),
        _encode_node("Relu", ["scores"], "responses"),
        _encode_node(
            "Transpose",
            ["responses"],
            "map",
            perm=[0, 1, 2, 3] if channels_first else [0, 2, 3, 1],
        ),
    ]
    weights = {
        "kernels": network.weights.reshape(4, 4, 3, -1).transpose(3, 2, 0, 1),
        "biases": network.biases,
    }
    in_shape, out_shape = (
        ([3, 224, 224], [network.width, 7, 7])
        if channels_first
        else ([224, 224, 3], [7, 7, network.width])
    )
    in_shape = ["a", "b", "c"] if free_axes else in_shape
    return _model(
        nodes,
        weights,
        ("photos", FLOAT, [batch_dim, *in_shape]),
        ("map", FLOAT, [batch_dim, *out_shape]),
    )


def build_softmax_classifier(classifier):
    nodes = [
        _encode_node("Gemm", ["features", "weights", "biases"], "scores"),
        _encode_node("Softmax", ["scores"], "chances"),
    ]
    weights = {"weights": classifier.weights, "biases": classifier.biases}
    input_spec = ("features", FLOAT, ["n", classifier.input_width])
    output_spec = ("chances", FLOAT, ["n", len(classifier.biases)])
    return _model(nodes, weights, input_spec, output_spec, ("scores", *output_spec[1:]))


def build_attention_encoder(words, vectors):
    """Build a single-layer self-attention model over word vectors and its BERT-style tokenizer.

    Special tokens have zero embeddings.
    """
    special_tokens = ["[UNK]", "[CLS]", "[SEP]"]
    tokenizer = Tokenizer(
        models.WordPiece(
            {word: i for i, word in enumerate([*special_tokens, *words])},
            unk_token="[UNK]",
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    nodes = [
        _encode_node("Gather", ["table", "input_ids"], "embedded"),
        _encode_node("Transpose", ["embedded"], "keys", perm=[0, 2, 1]),
        _encode_node("MatMul", ["embedded", "keys"], "scores"),
        _encode_node("Softmax", ["scores"], "attention", axis=-1),
        _encode_node("MatMul", ["attention", "embedded"], "context"),
        _encode_node("Add", ["embedded", "context"], "states"),
        _encode_node("ReduceMean", ["states"], "pooled", axes=[1], keepdims=0),
        _encode_node("ReduceMean", ["pooled"], "level", axes=[1], keepdims=0),
    ]
    embeddings = np.pad(vectors, [(len(special_tokens), 0), (0, 0)])
    input_spec = ("input_ids", INT64, ["n", "length"])
    output_spec = ("states", FLOAT, ["n", "length", embeddings.shape[1]])
    extra_output_specs = ("pooled", FLOAT, ["n", embeddings.shape[1]]), (
        "level",
        FLOAT,
        ["n"],
    )
    return (
        _model(
            nodes, {"table": embeddings}, input_spec, output_spec, *extra_output_specs
        ),
        tokenizer.to_str(),
    )
