import json
import pickle
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from eyescreen.models.pretrained import (
    OnnxClassifier,
    OnnxImageNetwork,
    OnnxTextEncoder,
)
from eyescreen.models.serving import LinearClassifier
from eyescreen.plans.photos import saved_models
from eyescreen.plans.text import exam_texts, language_model_embeddings
from eyescreen.sources.inputs import read_table
from tests import onnx_graphs
from tests.helpers import collect_by_key

WORDS = ["scar", "drusen", "glaucoma"]
VECTORS = np.random.default_rng(0).normal(size=(3, 5))


def expected_hidden_states(*words):
    embeddings = np.array(
        [np.zeros(5), *(VECTORS[WORDS.index(word)] for word in words), np.zeros(5)]
    )
    attention = np.exp(embeddings @ embeddings.T)
    return embeddings + attention / attention.sum(axis=1, keepdims=True) @ embeddings


def test_long_text_is_encoded_in_windows_without_truncation():
    encoder = OnnxTextEncoder(
        *onnx_graphs.build_attention_encoder(WORDS, VECTORS), window=5, batch_size=2
    )
    short_embedding, long_embedding = encoder(
        ["Glaucoma scar", "scar " * 10 + "drusen"]
    )
    assert_allclose(
        short_embedding,
        expected_hidden_states("glaucoma", "scar").mean(axis=0),
        atol=1e-6,
    )
    windows = [expected_hidden_states("scar", "scar", "scar")] * 3 + [
        expected_hidden_states("scar", "drusen")
    ]
    assert_allclose(long_embedding, np.concatenate(windows).mean(axis=0), atol=1e-6)


def test_encoder_accepts_pooled_output_and_rejects_invalid_outputs():
    graph = onnx_graphs.build_attention_encoder(WORDS, VECTORS)
    texts = ["scar", "drusen", "glaucoma", "scar " * 7]
    pooled_encoder = OnnxTextEncoder(*graph, window=5, output_name="pooled")
    assert_allclose(
        pooled_encoder(texts), OnnxTextEncoder(*graph, window=5)(texts), atol=1e-6
    )
    with pytest.raises(ValueError, match="neither a vector per token nor one per text"):
        OnnxTextEncoder(*graph, output_name="level")(texts)
    with pytest.raises(ValueError, match="no output 'last', but states, pooled, level"):
        OnnxTextEncoder(*graph, output_name="last")


@pytest.mark.parametrize("channels_first", [True, False])
def test_dynamic_axes_require_explicit_channel_layout(
    spark, awkward_dir, channels_first
):
    network = saved_models(spark, awkward_dir).network
    tensors = np.random.default_rng(0).normal(size=(2, 224, 224, 3))
    graph = onnx_graphs.build_convolutional_network(
        network, channels_first, free_axes=True
    )
    with pytest.raises(ValueError, match="pass channels_first"):
        OnnxImageNetwork(graph)
    expected = OnnxImageNetwork(onnx_graphs.build_convolutional_network(network))(
        tensors
    )
    assert_allclose(
        OnnxImageNetwork(graph, channels_first=channels_first)(tensors),
        expected,
        atol=1e-5,
    )


def test_classifier_from_path_pickles_without_weights_and_validates_outputs(tmp_path):
    linear = LinearClassifier(
        np.random.default_rng(0).normal(size=(900, 2)), np.ones(2), "ab"
    )
    path = tmp_path / "model.onnx"
    path.write_bytes(onnx_graphs.build_softmax_classifier(linear))
    pickled = pickle.dumps(
        OnnxClassifier(str(path), "ab", logits=True, output_name="scores")
    )
    assert len(pickled) < 1000
    assert_allclose(
        pickle.loads(pickled)(np.eye(3, 900)), linear(np.eye(3, 900)), atol=1e-6
    )
    with pytest.raises(ValueError, match="pass logits=True"):
        OnnxClassifier(str(path), "ab", output_name="scores")
    with pytest.raises(ValueError, match="for 3 class names"):
        OnnxClassifier(str(path), "abc")


def test_exam_embeddings_match_encoder_output(spark, awkward_dir, any_size):
    encoder = OnnxTextEncoder(*onnx_graphs.build_attention_encoder(WORDS, VECTORS))
    rows = collect_by_key(
        language_model_embeddings(spark, awkward_dir, encoder), "exam_id"
    )
    texts = {
        row.exam_id: row.keywords for row in exam_texts(spark, awkward_dir).collect()
    }
    assert rows.keys() == texts.keys()
    for exam_id, text in texts.items():
        has_word = any(character.isalnum() for character in text or "")
        assert rows[exam_id].embedding == (
            pytest.approx(encoder([text])[0], abs=1e-5) if has_word else None
        )
