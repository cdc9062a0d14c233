"""Tests that cube sampling preserves totals and inclusion probabilities and that the data mix meets its targets."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm.cube import LANDING_UNITS, fly, fly_and_land, land
from matchlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.support import documents, split_words

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes, weights, budget_share, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at `max_epochs` and redistributing the remainder."""
    targets, budget = {}, budget_share * sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in targets
        )
        shares = {
            s: (budget - sum(targets.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in targets
        }
        capped_targets = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets


@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 10**6), st.integers(1, 3)),
        min_size=1,
        max_size=80,
    )
)
def test_flight_phase_preserves_both_balancing_totals(units):
    probs = np.array([unit[0] for unit in units])
    balancing_vars = np.array([unit[1:] for unit in units])
    updated_probs = fly(probs, balancing_vars, np.random.default_rng(0))
    assert updated_probs @ balancing_vars == pytest.approx(
        probs @ balancing_vars, abs=1e-3
    )
    assert ((updated_probs > 0) & (updated_probs < 1)).sum() <= LANDING_UNITS
    assert set(land(updated_probs, balancing_vars, np.random.default_rng(0))) <= {0, 1}


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = rng.random(40)
    balancing_vars = np.column_stack([rng.geometric(0.01, 40), np.ones(40, int)])
    assert np.mean(
        [fly(probs, balancing_vars, rng) for _ in range(2000)], axis=0
    ) == pytest.approx(probs, abs=0.04)


def test_sample_total_is_robust_to_outlier_unit():
    rng = np.random.default_rng(2)
    balancing_vars = np.column_stack(
        [[*rng.geometric(0.004, 50), 6000], np.ones(51, int)]
    )
    for prob in (0.2, 0.5, 0.8) * 10:
        selected = fly_and_land(np.full(51, prob), balancing_vars, rng)
        assert selected @ balancing_vars[:, 0] == pytest.approx(
            prob * balancing_vars[:, 0].sum(), abs=100
        )


def test_sources_meet_word_and_document_targets(spark):
    rng = random.Random(0)
    doc_counts = {"Z": 40, "a": 1500, "b": 600, "c": 3, "é": 400, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(
        spark, rows, SCHEMA, clashing=["size", "weight", "target", "block", "copies"]
    )
    weights_df = assign_cyclic_weights(docs_df, [5.0, 2.0, 1.0])
    assert dict(weights_df.collect()) == dict(
        zip(doc_counts, [5, 2, 1, 5, 2, 1], strict=True)
    )

    plan = sorted(plan_mix(docs_df, weights_df, 1.5, 2, block_size=120).collect())
    assert [row.size for row in plan] == [len(split_words(text)) for _, text, _ in rows]
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in doc_counts
    }
    for source, target in reference_targets(
        sizes, dict(weights_df.collect()), 1.5, 2
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.002
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            len(source_rows) * target / sizes[source], abs=LANDING_UNITS / 2
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    assert (
        sorted(
            plan_mix(
                docs_df.repartition(3), weights_df, 1.5, 2, block_size=120
            ).collect()
        )
        == plan
    )


def test_apply_mix_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "long " * 200_000, "s"),
        (2, None, "s"),
        (3, "", "blank"),
    ]
    rows += [(4, "c", None), (5, "d", "unweighted")]
    docs_df = documents(spark, rows, SCHEMA, clashing=["copies", "plan", "docs", "a.b"])
    weights_df = spark.createDataFrame(
        [("s", 1), ("blank", 1), (None, 1), ("absent", 9)], "source string, weight int"
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, weights_df, budget_share=5, max_epochs=2)
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 4,
        None: 2,
        2: 2,
        4: 2,
    }


def test_empty_table(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1.0])).count() == 0
