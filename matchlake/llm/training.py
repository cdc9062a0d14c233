"""Shared training utilities for the text classifiers: a held-out split, bounded sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.words import to_valid_utf8
from matchlake.sources.scratch import materialize

register_pickle_by_value(__name__)

Parameters = dict[str, np.ndarray]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation split. Documents with a null id are never held out."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_documents: int = 20_000,
    max_bytes: int = 1 << 26,
) -> DataFrame:
    """Sample training rows (draw, text, label): at most `max_documents` untruncated texts and `max_bytes` in total.

    These two limits bound the data that training holds in a single process. Sampling is hash-based, so it does
    not depend on partitioning. Null labels and labels with no matching document are ignored, and a document with
    several labels gets the highest. Rows are deduplicated on (text, label), and texts larger than a sixteenth
    of `max_bytes` are dropped.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(to_valid_utf8("text").alias("text"), "label")
        .filter(octet_length("text") <= max_bytes // 16)
        .distinct()
        .select(xxhash64("text", "label").alias("draw"), "text", "label")
    )
    sizes = (
        texts.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    )
    num_within_budget = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, side="right"
    )
    return (
        texts.filter(col("draw") <= sizes[num_within_budget - 1].draw)
        if sizes
        else texts
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    non_negative: tuple[str, ...] = (),
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping `non_negative` parameters at 0."""
    parameters = dict(parameters)
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    for step in range(1, steps + 1):
        for name, gradient in gradient_fn(parameters).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.95 * second_moments[name] + 0.05 * gradient**2
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.95**step)) + 1e-8)
            )
            updated = parameters[name] - rate * (1 - step / steps) * direction
            parameters[name] = (
                np.maximum(updated, 0) if name in non_negative else updated
            )
    return parameters
