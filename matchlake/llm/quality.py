"""Document quality scoring with attention-based multiple-instance learning.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A document is a
bag of passages, and only bags have labels. A dense layer encodes each passage, gated attention weights
the encodings, and a logistic output layer scores their weighted sum. This lets a single bad passage
determine the score of a long document, where averaging over the text would hide it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_list_array,
    unpack_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_slices,
)
from matchlake.llm.passages import NUM_FEATURES, extract_passage_features
from matchlake.llm.training import Parameters, minimise_with_adam, sigmoid
from matchlake.llm.words import to_valid_utf8

register_pickle_by_value(__name__)

MIN_QUALITY_SCORE = 0.3

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_BATCH = 128
_WEIGHT_DECAY = 1e-4
# Lower bound on the standard deviation, so standardization does not amplify near-constant features.
_MIN_FEATURE_STD = 0.1


class _Activations(NamedTuple):
    """Activations from one forward pass. The first four fields are per passage and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the passage length and the feature mean and standard deviation used in training."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    parameters: Parameters

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's quality score and per-passage attention weights."""
        features, offsets = extract_passage_features(texts, self.passage_words)
        activations = _forward(
            self.parameters, (features - self.centre) / self.spread, offsets
        )
        attention = to_list_array(activations.attention.astype(np.float32), offsets)
        return pa.StructArray.from_arrays(
            [activations.score.round(12), attention], ["score", "attention"]
        )


def fit_quality_model(
    sample: DataFrame, passage_words: int = 64, steps: int = 800, seed: int = 0
) -> QualityModel:
    """Fit a model on the output of `sample_labelled_documents`, with label 1 for good texts and 0 for bad ones.

    Passage features are extracted on the executors, so the texts are never collected to the driver. An empty
    sample produces a model that scores every text 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                passage_features, passage_offsets = extract_passage_features(
                    batch["text"][chunk], passage_words
                )
                bags = to_list_array(
                    passage_features.ravel(), passage_offsets * NUM_FEATURES
                )
                yield batch[chunk].drop_columns("text").append_column("bag", bags)

    table = (
        sample.mapInArrow(extract_features, "draw bigint, label int, bag array<float>")
        .toArrow()
        .sort_by("draw")
    )
    values, offsets = unpack_list_array(table["bag"].combine_chunks())
    features, offsets, labels = (
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        table["label"].to_numpy() > 0,
    )
    rng = np.random.default_rng(seed)
    initial_parameters = _init_parameters(rng)
    if not len(labels):
        return QualityModel(
            passage_words,
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
            initial_parameters,
        )
    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0), _MIN_FEATURE_STD)

    def compute_gradients(parameters: Parameters) -> Parameters:
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        sizes = offsets[bag_ids + 1] - offsets[bag_ids]
        inputs = (features[concat_ranges(offsets[bag_ids], sizes)] - mean) / std
        grads = _backward(parameters, inputs, sizes_to_offsets(sizes), labels[bag_ids])
        # Exclude attention from weight decay, which would flatten it into mean pooling.
        return grads | {
            name: grads[name] + _WEIGHT_DECAY * parameters[name]
            for name in ("encoder", "output")
        }

    return QualityModel(
        passage_words,
        mean,
        std,
        minimise_with_adam(initial_parameters, compute_gradients, steps, rate=0.01),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row (doc_id, score, attention) per row of `docs`, without a shuffle.

    `score` is the probability of label 1. `attention` holds one weight per passage of the full, untruncated
    text, and the weights sum to 1. A null or empty text is scored as one empty passage.
    """
    return docs.select("doc_id", _predict_quality(model).alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` whose quality score is at least `min_score`."""
    return docs.filter(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: QualityModel) -> Column:
    @arrow_udf("struct<score: double, attention: array<float>>")
    def predict_quality_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts):
                yield model.judge(texts[chunk])

    return predict_quality_udf(to_valid_utf8("text"))


def _init_parameters(rng: np.random.Generator) -> Parameters:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    return {
        "encoder": init_weights(NUM_FEATURES, _ENCODING_SIZE) / 2,
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": np.zeros(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


def _forward(
    parameters: Parameters, inputs: np.ndarray, offsets: np.ndarray
) -> _Activations:
    starts = offsets[:-1]
    bag_ids = offsets_to_segment_ids(offsets)
    encoded = np.tanh(inputs @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    logits = (content * gate) @ parameters["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return _Activations(encoded, content, gate, attention, pooled, score)


def _backward(
    parameters: Parameters, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean log loss over the bags."""
    encoded, content, gate, attention, pooled, score = _forward(
        parameters, inputs, offsets
    )
    bag_ids = offsets_to_segment_ids(offsets)
    output_weights = parameters["output"]
    error = (score - labels) / len(labels)
    grad_logits = (
        error[bag_ids]
        * attention
        * (encoded @ output_weights - (pooled @ output_weights)[bag_ids])
    )
    grad_product = np.outer(grad_logits, parameters["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_encoder = (
        np.outer(error[bag_ids] * attention, output_weights) + grad_via_attention
    ) * (1 - encoded**2)
    return {
        "encoder": inputs.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_logits @ (content * gate),
        "output": error @ pooled,
        "output_bias": error.sum(keepdims=True),
    }
