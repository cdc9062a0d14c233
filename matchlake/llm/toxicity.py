"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

See McCullagh, "Regression Models for Ordinal Data" (1980). A text's score is the sum of the weights
of its distinct terms. All grades share those weights and differ only in their ordered thresholds:

    P(grade > k) = sigmoid(score - threshold[k])

Weights are non-negative, so padding an insult with harmless text does not lower the score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    get,
    lit,
    size,
    sqrt,
    zeroifnull,
)

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    offsets_to_segment_ids,
    iter_text_slices,
)
from matchlake.llm.training import Parameters, minimise_with_adam, sigmoid
from matchlake.llm.words import to_valid_utf8

register_pickle_by_value(__name__)

TOXICITY_THRESHOLD = 0.5

_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7f]"


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: vocabulary, term weights and one ascending threshold per grade above 0 (clean)."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) as a matrix with one row per text and one column per threshold."""
        rows, columns = _lookup_terms(texts, self.terms)
        return sigmoid(
            np.bincount(rows, self.weights[columns], len(texts))[:, None]
            - self.thresholds
        )


class _TrainingSet(NamedTuple):
    """Labels and a binary document-term matrix in COO format: text `rows[i]` contains term `columns[i]`."""

    terms: list[str]
    rows: np.ndarray
    columns: np.ndarray
    labels: np.ndarray


def fit_severity_model(
    sample: DataFrame, max_terms: int = 2048, penalty: float = 2.0
) -> SeverityModel:
    """Fit a severity model on the output of `sample_labelled_documents`, labelled with grades 0 (clean), 1, 2, etc.

    Spark selects the `max_terms` terms most associated with toxic texts, and the regularisation `penalty` then
    zeroes out those made redundant by more predictive terms. With no toxic examples, every text is scored as clean.
    """
    return _fit_ordinal_regression(_build_training_set(sample, max_terms), penalty)


def fit_severity_from_binary_labels(
    sample: DataFrame,
    grade_steps: Sequence[int] = (3, 6),
    max_terms: int = 2048,
    penalty: float = 2.0,
) -> SeverityModel:
    """Fit a severity model on binary labels (0 clean, 1 toxic) by first deriving grades for the toxic texts.

    An initial binary model identifies the abusive terms: those whose weight is at least half the
    threshold. A toxic text gets grade 1, plus one for each value in `grade_steps` that its count of distinct
    abusive terms reaches. The input labels still determine which texts are clean and which are toxic.
    """
    training_set = _build_training_set(sample, max_terms)
    binary_model = _fit_ordinal_regression(training_set, penalty)
    if not binary_model.terms:
        return binary_model
    is_abusive = np.isin(
        training_set.terms,
        np.array(binary_model.terms)[
            binary_model.weights >= binary_model.thresholds[0] / 2
        ],
    )
    abusive_counts = np.bincount(
        training_set.rows, is_abusive[training_set.columns], len(training_set.labels)
    )
    grades = np.where(
        training_set.labels > 0,
        1 + np.searchsorted(grade_steps, abusive_counts, side="right"),
        0,
    )
    is_selected = np.isin(training_set.terms, binary_model.terms)[training_set.columns]
    return _fit_ordinal_regression(
        _TrainingSet(
            training_set.terms,
            training_set.rows[is_selected],
            training_set.columns[is_selected],
            grades,
        ),
        penalty,
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return (doc_id, expected_severity, grade, toxic_probability) for each row of `docs`, without a shuffle.

    `grade` is the median predicted grade and `toxic_probability` is P(grade > 0). Texts are never
    truncated. A null or empty text matches no terms, so it gets the model's lowest severity.
    """
    exceedance_probs = col("above")
    return docs.select(
        "doc_id", _predict_exceedance_probs(model).alias("above")
    ).select(
        "doc_id",
        aggregate(exceedance_probs, lit(0.0), lambda acc, prob: acc + prob).alias(
            "expected_severity"
        ),
        size(F.filter(exceedance_probs, lambda prob: prob >= 0.5)).alias("grade"),
        zeroifnull(get(exceedance_probs, 0)).alias("toxic_probability"),
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose `toxic_probability` is below `threshold`."""
    return docs.filter(zeroifnull(get(_predict_exceedance_probs(model), 0)) < threshold)


def _predict_exceedance_probs(model: SeverityModel) -> Column:
    @arrow_udf("array<double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                probs = model.chances_above(texts[row_slice])
                yield to_list_array(
                    probs.ravel(), np.arange(len(probs) + 1) * probs.shape[1]
                )

    return predict_udf(to_valid_utf8("text"))


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric terms of `texts` and the row index of each. Terms may be empty."""
    data, offsets = unpack_binary_array(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    terms = pc.ascii_split_whitespace(
        to_binary_array(_ASCII_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    return terms.flatten(), pc.list_parent_indices(terms).to_numpy()


def _deduplicate_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _lookup_terms(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    terms, rows = _split_terms(texts)
    columns = (
        pc.index_in(terms, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )
    return _deduplicate_pairs(rows[columns >= 0], columns[columns >= 0])


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            terms, rows = _split_terms(batch["text"][row_slice])
            encoded = terms.dictionary_encode()
            rows, columns = _deduplicate_pairs(rows, encoded.indices.to_numpy())
            toxic_columns = columns[batch["label"][row_slice].to_numpy()[rows] > 0]
            doc_freq, toxic_doc_freq = (
                np.bincount(term_ids, minlength=len(encoded.dictionary))
                for term_ids in (columns, toxic_columns)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "texts": doc_freq,
                    "toxic_texts": toxic_doc_freq,
                }
            )


def _build_training_set(sample: DataFrame, max_terms: int) -> _TrainingSet:
    toxic_rate = sample.selectExpr("zeroifnull(avg(int(label > 0)))").first()[0]
    association_score = (F.sum("toxic_texts") - F.sum("texts") * toxic_rate) / sqrt(
        F.sum("texts")
    )
    term_counts = sample.mapInArrow(
        _count_terms, "term string, texts bigint, toxic_texts bigint"
    )
    candidates = (
        term_counts.groupBy("term")
        .agg(association_score.alias("leaning"))
        .filter("leaning > 0 AND term != ''")
    )
    terms = [
        row.term
        for row in candidates.orderBy(desc("leaning"), "term")
        .limit(max_terms)
        .collect()
    ]

    def featurise(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                rows, columns = _lookup_terms(batch["text"][row_slice], terms)
                offsets = np.searchsorted(rows, np.arange(len(batch[row_slice]) + 1))
                yield batch[row_slice].drop_columns("text").append_column(
                    "terms", to_list_array(columns, offsets)
                )

    table = (
        sample.mapInArrow(featurise, "draw bigint, label int, terms array<bigint>")
        .toArrow()
        .sort_by("draw")
    )
    columns, offsets = unpack_list_array(table["terms"].combine_chunks())
    return _TrainingSet(
        terms,
        offsets_to_segment_ids(offsets),
        columns,
        np.maximum(table["label"].to_numpy(), 0),
    )


def _compute_thresholds(parameters: Parameters) -> np.ndarray:
    """Build the thresholds from the lowest one and positive (softplus) gaps, which guarantees ascending order."""
    return np.cumsum(
        np.concatenate([parameters["lowest"], np.logaddexp(0, parameters["gaps"])])
    )


def _compute_log_odds_ratios(training_set: _TrainingSet) -> np.ndarray:
    """Return each term's toxic-to-clean log odds ratio, smoothed with five pseudo-documents at the base rate."""
    is_toxic = training_set.labels > 0
    vocab_size = len(training_set.terms)
    toxic_counts, clean_counts = (
        np.bincount(training_set.columns, mask[training_set.rows], vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )
    toxic_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    return np.maximum(
        np.log((toxic_counts / toxic_rate + 5) / (clean_counts / (1 - toxic_rate) + 5)),
        0.01,
    )


def _fit_ordinal_regression(
    training_set: _TrainingSet, penalty: float
) -> SeverityModel:
    """Fit by maximum likelihood with an adaptive elastic net penalty (Zou and Zhang, 2009).

    A plain lasso would keep only some of a group of correlated insults, and miss texts that contain just one.
    """
    terms, rows, columns, grades = training_set
    max_grade = grades.max(initial=0)
    if not max_grade:
        return SeverityModel([], np.zeros(0), np.zeros(0))

    term_importance = _compute_log_odds_ratios(training_set) ** 4

    def compute_gradients(parameters: Parameters) -> Parameters:
        penalty_grad = penalty * (1 + parameters["weights"]) / term_importance
        scores = np.bincount(rows, parameters["weights"][columns], len(grades))
        cutpoints = np.concatenate(
            [[-np.inf], _compute_thresholds(parameters), [np.inf]]
        )
        prob_below = sigmoid(cutpoints[grades] - scores)
        prob_above = sigmoid(scores - cutpoints[grades + 1])
        width_grad = (1 / np.expm1(np.diff(cutpoints)))[grades]
        threshold_grad = (
            np.bincount(grades, prob_below + width_grad)[1:]
            - np.bincount(grades, prob_above + width_grad)[:-1]
        )
        cumulative_grad = np.cumsum(threshold_grad[::-1])[::-1]
        return {
            "weights": np.bincount(columns, (prob_above - prob_below)[rows], len(terms))
            + penalty_grad,
            "lowest": cumulative_grad[:1],
            "gaps": cumulative_grad[1:] * sigmoid(parameters["gaps"]),
        }

    initial_params = {
        "weights": np.zeros(len(terms)),
        "lowest": np.full(1, 2.0),
        "gaps": np.ones(max_grade - 1),
    }
    fitted_params = minimise_with_adam(
        initial_params,
        compute_gradients,
        steps=500,
        rate=0.3,
        non_negative=("weights",),
    )
    nonzero_columns = np.flatnonzero(fitted_params["weights"])
    return SeverityModel(
        [terms[column] for column in nonzero_columns],
        fitted_params["weights"][nonzero_columns],
        _compute_thresholds(fitted_params),
    )
