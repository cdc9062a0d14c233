"""Tests for the quality and toxicity models, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from matchlake.llm import quality, queries
from matchlake.llm.passages import NUM_FEATURES, extract_passage_features
from matchlake.llm.toxicity import (
    drop_toxic,
    fit_severity_model,
    fit_severity_from_binary_labels,
    score_toxicity,
)
from matchlake.llm.training import sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

# Synthetic insults, keyed by the severity grade of a text that contains them.
INSULTS = {1: ["grumbo", "snerk"], 2: ["blarg", "vrox"], 3: ["zzyxx", "krömp"]}


def create_sample_df(spark, examples):
    rows = [(index, text, label) for index, (text, label) in enumerate(examples)]
    return spark.createDataFrame(rows, "draw bigint, text string, label int")


def graded(seed):
    grade = seed % 4
    insult = random.Random(seed).choice(INSULTS[grade]) if grade else ""
    return f"{generate_text(seed, 30)} {insult} {generate_text(-seed, 30)}", grade


def spoiled(seed):
    """Return an eight-passage text and its quality label. For odd seeds, one passage is synthetic spam."""
    passages = [generate_text(seed * 8 + index, 64) for index in range(8)]
    if seed % 2:
        passages[seed // 2 % 8] = " ".join(["BUY!!!"] * 64)
    return "\n".join(passages), 1 - seed % 2


def test_sample_respects_size_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, f"text {doc_id:05}") for doc_id in range(200)),
            (200, "text 00000"),
        ],
    )
    labels = [
        *((doc_id, 1) for doc_id in range(3, 201)),
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, mark int")
    full_sample = sample_labelled_documents(docs_df, labels, "mark").collect()
    assert len(full_sample) == 198 and {row.label for row in full_sample} == {1}
    assert (
        sample_labelled_documents(
            docs_df, labels, "mark", max_documents=50, max_bytes=305
        ).count()
        == 30
    )


def test_passage_features_are_independent_of_batching():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(0, 64),
            generate_text(1, 65),
            "",
            generate_text(2, 1000),
            "",
        ]
    ]
    batch_features, offsets = extract_passage_features(
        pa.array(["skipped", *texts])[1:], 64
    )
    assert np.diff(offsets)[-5:].tolist() == [1, 2, 1, 16, 1]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_passage_features(pa.array([text]), 64)[0] for text in texts]
        ),
    )


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = quality._init_parameters(rng)
    parameters = {
        name: rng.normal(size=value.shape) / 4
        for name, value in initial_parameters.items()
    }
    inputs = rng.normal(size=(9, NUM_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        score = quality._forward(parameters | overrides, inputs, offsets).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in quality._backward(
        parameters, inputs, offsets, labels
    ).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-6
        loss_delta = compute_loss(
            {name: parameters[name] + perturbation}
        ) - compute_loss({name: parameters[name] - perturbation})
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4
        )


def test_attention_identifies_low_quality_passage(spark):
    model = quality.fit_quality_model(create_sample_df(spark, map(spoiled, range(100))))
    held_out_df = documents(
        spark,
        [(seed, spoiled(seed)[0]) for seed in range(100, 132)],
        clashing=["score", "judged"],
    )
    for seed, score, attention in quality.score_quality(held_out_df, model).collect():
        assert round(score) == 1 - seed % 2
        assert seed % 2 == 0 or attention[seed // 2 % 8] > 0.5
    filtered_df = quality.drop_low_quality(held_out_df, model)
    assert (
        filtered_df.columns == held_out_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(100, 132, 2)
    )

    trailing_spam_text = f"{generate_text(0, 6400)} {' '.join(['BUY!!!'] * 64)}"
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, trailing_spam_text),
        (None, trailing_spam_text),
        (99, generate_text(0, 300_000)),
    ]
    rows = quality.score_quality(documents(spark, edge_cases), model).collect()
    assert (
        len(rows) == len(edge_cases)
        and rows[0].score == pytest.approx(rows[1].score)
        and rows[-2].score < 0.5
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in rows
    )


def test_severity_model_shares_weights_across_ordinal_thresholds(spark):
    model = fit_severity_model(create_sample_df(spark, map(graded, range(400))))
    weights = dict(zip(model.terms, model.weights, strict=True))
    thresholds = [*model.thresholds, np.inf]
    assert all(
        thresholds[grade - 1] < weights[word] < thresholds[grade]
        for grade in INSULTS
        for word in INSULTS[grade]
    )

    held_out_examples = [
        *map(graded, range(400, 480)),
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("“KRÖMP”—blah", 3),
        ("Vrox!", 2),
    ]
    held_out_examples += [(f"{generate_text(0, 300_000)} snerk", 1)] * 2
    docs_df = documents(
        spark,
        [(grade, text) for text, grade in held_out_examples],
        clashing=["above", "grade"],
    )
    for row in score_toxicity(docs_df, model).collect():
        assert row.grade == row.doc_id and row.expected_severity == pytest.approx(
            row.doc_id, abs=0.25
        )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert [row.text for row in filtered_df.collect()] == [
        text for text, grade in held_out_examples if not grade
    ]


def test_models_handle_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(None, "text")])
    sample_df = sample_labelled_documents(
        empty_df, spark.createDataFrame([], "doc_id bigint, mark int"), "mark"
    )
    quality_model = quality.fit_quality_model(sample_df)
    toxicity_model = fit_severity_from_binary_labels(sample_df)
    assert tuple(quality.score_quality(single_doc_df, quality_model).first()) == (
        None,
        0.5,
        [1.0],
    )
    assert tuple(score_toxicity(single_doc_df, toxicity_model).first()) == (
        None,
        0.0,
        0,
        0.0,
    )
    assert (
        quality.score_quality(empty_df, quality_model).collect()
        == score_toxicity(empty_df, toxicity_model).collect()
        == []
    )


def held_out(spark, data_dir, scores_df):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").toDF(
        "doc_id", "is_good", "is_toxic"
    )
    return scores_df.join(labels_df, "doc_id").where("held_out").toPandas()


def test_quality_accuracy_on_held_out_set(spark, data_root):
    results = held_out(
        spark,
        data_root / "sf0.1",
        queries.classify_quality(spark, str(data_root / "sf0.1")),
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results.doc_id)
    assert (
        results[results.is_good == 1].predicted.mean() > 0.99
        and results[results.is_good == 0].predicted.mean() < 0.03
    )


def test_toxicity_accuracy_on_held_out_set(spark, data_root):
    results = held_out(
        spark,
        data_root / "sf0.1",
        queries.grade_toxicity(spark, str(data_root / "sf0.1")),
    )
    assert (
        results[results.is_toxic == 1].toxic.mean() > 0.85
        and results[results.is_toxic == 0].toxic.mean() < 0.01
    )
    assert set(results.grade) == {0, 1, 2, 3}


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, flipped_scores = (
        sorted(queries.classify_quality(spark, str(data_dir)).collect())
        for data_dir in (source_dir, tmp_path)
    )
    assert original_scores == flipped_scores
