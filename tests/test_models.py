"""Test ratings against their defining equations and predictions against held-out matches."""

import math
import random
from collections import defaultdict
from datetime import date
from functools import cache
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr, when

from matchlake.catalog import load_sql_statement
from matchlake.models import predictions, queries
from matchlake.models.batting_styles import SHARE_CONDITIONS
from matchlake.models.remaining_runs import expected_runs
from matchlake.models.team_strength import estimate_team_strengths
from tests.support import samples
from tests.support.datasets import assert_same_rows, grouped, collect_rows, drop_columns

CUTOFF_DATE = date(2022, 1, 1)

CHASE_EXAMPLES_SQL = load_sql_statement("models", "chase_examples")
FIRST_INNINGS_TOTALS_SQL = load_sql_statement("models", "first_innings_totals")
BATTER_SHARES_SQL = load_sql_statement("models", "batter_shares")


def get_examples_from_cutoff(examples):
    return drop_columns(
        [row for row in examples if row["event_date"] >= CUTOFF_DATE],
        "event_date",
        "overs",
    )


def assert_expected_wins_match_actual_wins(data, rows):
    games = data.sql(load_sql_statement("models", "decided_games"))
    games_by_team = grouped(games, "team")
    strengths = {row["team_name"]: row["strength"] for row in rows}
    assert len(rows) == len(games_by_team)
    for row in rows:
        strength, games = row["strength"], games_by_team[row["team_name"],]
        assert (row["matches"], row["wins"]) == (
            len(games),
            sum(game["winner"] == game["team"] for game in games),
        )
        expected_wins = 2 * strength / (strength + 1) + sum(
            strength / (strength + strengths[game["opponent"]]) for game in games
        )
        assert expected_wins == pytest.approx(row["wins"] + 1, abs=1e-8)


def test_team_strengths_satisfy_defining_equations(data):
    assert_expected_wins_match_actual_wins(
        data, data.run(queries.team_strength_ratings)
    )


def test_team_strengths_converge_on_long_chain_of_one_sided_results(make_data):
    wins = [(f"T{rank}", f"T{rank + 1}") for rank in range(40) for _ in range(50)]
    details = [
        samples.match_row(n, first_team=a, second_team=b, winner=a)
        for n, (a, b) in enumerate(wins)
    ]
    data = make_data(match_details=details)
    assert_expected_wins_match_actual_wins(
        data, data.run(queries.team_strength_ratings)
    )


def test_team_strengths_with_more_teams_than_groups(make_data):
    rng = random.Random(0)
    wins = [
        [f"{league}{team}" for team in rng.sample(range(6), 2)]
        for league in "PQR"
        for _ in range(90)
    ]
    details = [
        samples.match_row(n, first_team=a, second_team=b, winner=a)
        for n, (a, b) in enumerate(wins)
    ]
    data = make_data(match_details=details)
    strengths_df = estimate_team_strengths(
        data.frame("match_details"), groups=4, max_passes=30
    )
    assert_expected_wins_match_actual_wins(data, collect_rows(strengths_df))
    with pytest.raises(ArithmeticError, match="did not settle"):
        estimate_team_strengths(data.frame("match_details"), max_passes=2)


def test_format_lengths_are_learned_from_training_matches(make_data):
    match_specs = [("Long", "90", 2020)] * 2 + [
        ("Long", "9000", 2020),
        ("Long", "9000", 2023),
        ("Long", "70", 2023),
    ]
    details = [
        samples.match_row(
            number, match_type=match_type, overs=overs, event_date=date(year, 1, 1)
        )
        for number, (match_type, overs, year) in enumerate(
            [*match_specs, ("New", "100", 2023)]
        )
    ]
    matches_df = predictions._limited_overs_matches(
        make_data(match_details=details).frame("match_details"), CUTOFF_DATE
    )
    assert [row.overs for row in sorted(matches_df.collect())] == [
        90,
        90,
        90,
        90,
        70,
        100,
    ]


def test_player_factors_match_reference_after_ten_iterations(data):
    balls = data.sql(load_sql_statement("models", "ball_runs"))
    mean_runs = fmean(ball["runs"] for ball in balls)
    balls_by_role = {role: grouped(balls, role) for role in ("batter", "bowler")}
    factors = defaultdict(lambda: 1.0)
    for role, opposing_role in [("batter", "bowler"), ("bowler", "batter")] * 10:
        for (name,), player_balls in balls_by_role[role].items():
            opponent_factor_sum = sum(
                factors[opposing_role, ball[opposing_role]] for ball in player_balls
            )
            factors[role, name] = (
                sum(ball["runs"] for ball in player_balls) / mean_runs + 60
            ) / (opponent_factor_sum + 60)
    expected = [
        {
            "player_role": role,
            "player_name": name,
            "balls": len(player_balls),
            "runs": sum(ball["runs"] for ball in player_balls),
            "factor": factors[role, name],
        }
        for role, balls_by_player in balls_by_role.items()
        for (name,), player_balls in balls_by_player.items()
    ]
    assert_same_rows(data.run(queries.player_adjusted_ratings), expected)


def test_player_factors_are_one_when_no_runs_are_scored(make_data):
    rows = make_data(deliveries=[samples.delivery(runs=0)]).run(
        queries.player_adjusted_ratings
    )
    assert [row["factor"] for row in rows] == [1.0, 1.0]


def test_expected_runs_match_recursive_definition(data):
    overs = data.sql(load_sql_statement("models", "first_innings_overs"))
    overs_by_state = grouped(overs, "match_type", "over_no", "lost")

    @cache
    def compute_state_value(match_type, over_no, wickets_lost):
        if over_no is None:
            return 0
        visits = overs_by_state[match_type, over_no, wickets_lost]
        return fmean(
            over["runs"]
            + compute_state_value(match_type, over["next_over"], over["wickets_so_far"])
            for over in visits
        )

    columns = ("match_type", "over_no", "wickets_lost", "visits", "expected_runs")
    expected = [
        dict(
            zip(
                columns, (*state, len(visits), compute_state_value(*state)), strict=True
            )
        )
        for state, visits in overs_by_state.items()
    ]
    assert_same_rows(data.run(queries.expected_remaining_runs), expected)


def test_expected_runs_are_unchanged_when_split_across_tasks(awkward):
    inputs = awkward.frame("deliveries"), awkward.frame("match_details")
    assert_same_rows(
        collect_rows(expected_runs(*inputs, moves_per_task=20)),
        collect_rows(expected_runs(*inputs)),
    )


def test_every_regular_batter_is_assigned_a_style(data):
    rows = data.run(queries.cluster_batting_styles)
    assert_same_rows(drop_columns(rows, "style"), data.sql(BATTER_SHARES_SQL))
    assert {row["style"] for row in rows} <= {0, 1, 2, 3}


def test_style_clusters_have_lower_inertia_than_quartiles(large):
    rows = sorted(
        large.run(queries.cluster_batting_styles), key=lambda row: row["dot_share"]
    )
    points = np.array([[row[share] for share in SHARE_CONDITIONS] for row in rows])
    styles = np.array([row["style"] for row in rows])
    clusters = [points[styles == style] for style in range(4)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert len(rows) >= 1000 and all(map(len, clusters))
    assert (distances.argmin(axis=0) == styles).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


def test_every_held_out_chase_over_gets_a_win_probability(data):
    rows = data.run(queries.predict_chase_win)
    assert_same_rows(
        drop_columns(rows, "win_probability"),
        get_examples_from_cutoff(data.sql(CHASE_EXAMPLES_SQL)),
    )
    assert all(0 <= row["win_probability"] <= 1 for row in rows)


def test_chase_model_is_saved_and_beats_win_rate_baseline(large, tmp_path):
    rows = large.run(queries.predict_chase_win, str(tmp_path / "model"))
    win_rate = fmean(
        row["chase_won"]
        for row in large.sql(CHASE_EXAMPLES_SQL)
        if row["event_date"] < CUTOFF_DATE
    )
    brier_score = fmean(
        (row["win_probability"] - row["chase_won"]) ** 2 for row in rows
    )
    assert brier_score <= 0.75 * fmean(
        (win_rate - row["chase_won"]) ** 2 for row in rows
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_every_held_out_first_innings_gets_a_predicted_total(data):
    rows = data.run(queries.predict_innings_total)
    assert_same_rows(
        drop_columns(rows, "predicted_total"),
        get_examples_from_cutoff(data.sql(FIRST_INNINGS_TOTALS_SQL)),
    )
    assert all(0 <= row["predicted_total"] < math.inf for row in rows)


def test_predicted_total_beats_format_mean_baseline(large):
    innings = large.sql(FIRST_INNINGS_TOTALS_SQL)
    training = [row for row in innings if row["event_date"] < CUTOFF_DATE]
    format_means = {
        overs: fmean(row["actual_total"] for row in group)
        for (overs,), group in grouped(training, "overs").items()
    }
    overall_mean = fmean(row["actual_total"] for row in training)
    baseline = {
        row["match_type_number"]: format_means.get(row["overs"], overall_mean)
        for row in innings
    }
    rows = large.run(queries.predict_innings_total)
    mae = fmean(abs(row["predicted_total"] - row["actual_total"]) for row in rows)
    assert mae <= 0.95 * fmean(
        abs(baseline[row["match_type_number"]] - row["actual_total"]) for row in rows
    )


def test_later_balls_and_match_result_do_not_leak_into_predictions(medium, tmp_path):
    deliveries_df = medium.frame("deliveries")
    details_df = medium.frame("match_details")
    held_out_matches = {
        row["match_type_number"]
        for row in get_examples_from_cutoff(
            medium.sql(CHASE_EXAMPLES_SQL) + medium.sql(FIRST_INNINGS_TOTALS_SQL)
        )
    }
    is_held_out = col("match_type_number").isin(held_out_matches)
    altered_winner = when(is_held_out & expr("winner != 'NA'"), "?").otherwise(
        col("winner")
    )
    altered_details_df = details_df.withColumn("winner", altered_winner)

    def alter_runs_after_over_5(innings_no):
        is_later = is_held_out & expr(
            f"innings_no = {innings_no} AND over_no > 5 OR innings_no > {innings_no}"
        )
        return deliveries_df.withColumn(
            "total", when(is_later, "6").otherwise(col("total"))
        )

    def predict_wins(model_name, *inputs):
        predictions_df = predictions.predict_chase_win_probability(
            *inputs, f"{tmp_path}/{model_name}"
        )
        return collect_rows(predictions_df.filter("over_no <= 5").drop("chase_won"))

    def predict_totals(model_name, *inputs):
        return collect_rows(
            predictions.predict_first_innings_totals(
                *inputs, f"{tmp_path}/{model_name}"
            ).drop("actual_total")
        )

    assert_same_rows(
        predict_wins("a", alter_runs_after_over_5(2), altered_details_df),
        predict_wins("b", deliveries_df, details_df),
        1e-6,
    )
    assert_same_rows(
        predict_totals("c", alter_runs_after_over_5(1), altered_details_df),
        predict_totals("d", deliveries_df, details_df),
        1e-6,
    )


@pytest.mark.parametrize("training_matches", [0, 1, 3])
def test_predictions_with_little_or_no_training_data(make_data, training_matches):
    event_dates = [date(2020, 1, 1)] * training_matches + [CUTOFF_DATE]
    runs = random.Random(0).choices(range(7), k=len(event_dates))
    data = make_data(
        match_details=[
            samples.match_row(number, event_date=event_date)
            for number, event_date in enumerate(event_dates)
        ],
        deliveries=[
            samples.delivery(number, innings_no, over_no, runs=runs[number])
            for number in range(len(event_dates))
            for innings_no in (1, 2)
            for over_no in (1, 6)
        ],
    )
    probabilities = {
        row["win_probability"] for row in data.run(queries.predict_chase_win)
    }
    (total,) = (
        row["predicted_total"] for row in data.run(queries.predict_innings_total)
    )
    if training_matches:
        assert (
            all(0.5 < probability <= 1 for probability in probabilities)
            and 0 < total < math.inf
        )
    else:
        assert (probabilities, total) == ({0.5}, 0)
