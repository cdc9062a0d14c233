"""Test approximate aggregates against exact results, and similarity searches against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest

from matchlake.analytics import queries as analytics
from matchlake.analytics.batting import SCORE_QUANTILES
from matchlake.catalog import load_sql_statement
from matchlake.operators import similarity
from matchlake.quality import queries as quality
from tests.support import by_hand, samples
from tests.support.datasets import assert_same_rows, grouped


def test_distinct_estimates_are_within_five_percent(data):
    exact_counts = data.sql(load_sql_statement("analytics", "exact_distinct_counts"))
    estimates = grouped(
        data.run(analytics.approx_distinct_counts), "team_name", "delivery_rows"
    )
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        (estimate,) = estimates[row["team_name"], row["delivery_rows"]]
        for name in ("matches", "batters", "matchups"):
            assert estimate[name] == pytest.approx(row[name], rel=0.05, abs=3)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(data):
    scores = data.sql(load_sql_statement("analytics", "individual_scores"))
    groups = grouped(scores, "match_type", "event_year")
    rows = data.run(analytics.approx_score_quantiles)
    assert len(rows) == len(groups)
    for row in rows:
        group_scores = [
            innings["score"] for innings in groups[row["match_type"], row["event_year"]]
        ]
        assert row["scores"] == len(group_scores)
        for name, quantile in SCORE_QUANTILES.items():
            assert row[name] in group_scores
            assert (
                sum(score < row[name] for score in group_scores)
                <= (quantile + 0.005) * len(group_scores) + 1
            )
            assert (
                sum(score <= row[name] for score in group_scores)
                >= (quantile - 0.005) * len(group_scores) - 1
            )


def test_identity_groups_are_connected_components(data):
    edges = {
        (name, person_id)
        for row in data.rows("raw_matches")
        for name, person_id in by_hand.members(
            by_hand.parse_json(row["info"]), "registry", "people"
        ).items()
        if isinstance(person_id, str) and person_id not in by_hand.NULL_TOKENS
    }
    labels = {person_id: person_id for _, person_id in edges}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        min_labels = {
            name: labels[person_id]
            for name, person_id in sorted(
                edges, key=lambda edge: labels[edge[1]], reverse=True
            )
        }
        for name, person_id in edges:
            labels[person_id] = min(labels[person_id], min_labels[name])
    name_counts = Counter(min_labels.values())
    id_counts = Counter(labels.values())
    expected = [
        {
            "person_name": name,
            "person_id": person_id,
            "group_id": labels[person_id],
            "group_names": name_counts[labels[person_id]],
            "group_ids": id_counts[labels[person_id]],
        }
        for name, person_id in edges
    ]
    assert_same_rows(data.run(analytics.group_player_identities), expected)


def assert_finds_all_similar_pairs(data):
    sizes, overlaps = Counter(), Counter()
    for rows in grouped(
        data.rows("deliveries"), *quality.BALL_FINGERPRINT_COLUMNS
    ).values():
        numbers = sorted({row["match_type_number"] for row in rows})
        sizes.update(numbers)
        overlaps.update(combinations(numbers, 2))
    expected = [
        {"first_number": first, "second_number": second, "similarity": jaccard}
        for (first, second), overlap in overlaps.items()
        if (jaccard := overlap / (sizes[first] + sizes[second] - overlap)) >= 0.8
    ]
    assert_same_rows(data.run(quality.find_republished_matches), expected)
    return expected


def test_republished_matches(data):
    assert_finds_all_similar_pairs(data)


def test_republished_matches_in_large_duplicate_cluster(make_data):
    changed_ball_counts = [0] * 300 + [1, 1, 2, 9]
    deliveries = [
        samples.delivery(
            number, ball_no=ball_no, total=None if ball_no <= changed_count else "1"
        )
        for number, changed_count in enumerate(
            random.Random(0).sample(changed_ball_counts, len(changed_ball_counts))
        )
        for ball_no in range(1, 31)
    ]
    assert (
        len(assert_finds_all_similar_pairs(make_data(deliveries=deliveries)))
        == 303 * 302 // 2
    )


def test_matches_sharing_only_common_deliveries_are_not_candidate_pairs(
    make_data, monkeypatch
):
    unique_ball_counts = {**dict.fromkeys(range(200), 6), 200: 0}
    deliveries = [
        samples.delivery(
            number, ball_no=ball_no, batter=f"own {number}" if ball_no > 24 else "A1"
        )
        for number, unique_count in unique_ball_counts.items()
        for ball_no in range(1, 25 + unique_count)
    ]
    candidate_counts = []
    original_with_similarity = similarity._with_similarity

    def spy_with_similarity(pairs_df, members_df):
        candidate_counts.append(pairs_df.count())
        return original_with_similarity(pairs_df, members_df)

    monkeypatch.setattr(similarity, "_with_similarity", spy_with_similarity)
    rows = make_data(deliveries=deliveries).run(quality.find_republished_matches)
    assert {(row["second_number"], row["similarity"]) for row in rows} == {(200, 0.8)}
    assert 190 <= len(rows) == candidate_counts[0]


def test_every_match_with_deliveries_is_ranked(data):
    rows = sorted(
        data.run(quality.flag_suspect_scorecards), key=lambda row: row["place"]
    )
    assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
    numbers = {row["match_type_number"] for row in data.rows("deliveries")}
    assert sorted(row["match_type_number"] for row in rows) == sorted(numbers)
    assert [row["suspicion"] for row in rows] == sorted(
        (row["suspicion"] for row in rows), reverse=True
    )


def test_injected_scoring_errors_rank_first(make_data):
    # These errors are synthetic; all other matches are sampled from the same distribution.
    error_injectors = {
        3: lambda over_no, ball_no: {"runs": 6},
        7: lambda over_no, ball_no: {"total": "?"} if ball_no == 1 else {},
        11: lambda over_no, ball_no: {"non_striker": "A1"} if over_no < 3 else {},
        19: lambda over_no, ball_no: {"over_no": over_no + 30 * (over_no == 20)},
    }
    five_ball_over_match = 23
    rng = random.Random(0)
    deliveries = []
    for number in range(60):
        for over_no in range(1, 21):
            for ball_no in range(1, 6 if number == five_ball_over_match else 7):
                fields = {
                    "over_no": over_no,
                    "ball_no": ball_no,
                    "runs": rng.choice([0, 0, 0, 1, 1, 2, 4]),
                }
                overrides = (
                    error_injectors[number](over_no, ball_no)
                    if number in error_injectors
                    else {}
                )
                deliveries.append(samples.delivery(number, **fields | overrides))
    data = make_data(
        deliveries=deliveries * 2,
        match_details=[samples.match_row(number) for number in range(60)],
    )
    top_ranked = [
        row
        for row in data.run(quality.flag_suspect_scorecards)
        if row["place"] <= len(error_injectors)
    ]
    assert {row["match_type_number"]: row["main_signal"] for row in top_ranked} == {
        3: "boundaries",
        7: "bad_run_counts",
        11: "batter_at_both_ends",
        19: "missing_overs",
    }


def test_duplicates_are_sorted_by_match_number(data):
    numbers = [
        row["match_type_number"] for row in data.run(quality.find_duplicate_matches)
    ]
    assert numbers == sorted(numbers)
