"""Ratings and predictions over the input tables in `data_dir`.

Prediction queries save their model to `model_dir`, which must not exist yet. It defaults to a new shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models.batting_styles import batting_styles
from matchlake.models.player_ratings import compute_adjusted_ratings
from matchlake.models.predictions import (
    predict_chase_win_probability,
    predict_first_innings_totals,
)
from matchlake.models.remaining_runs import expected_runs
from matchlake.models.team_strength import estimate_team_strengths
from matchlake.sources.inputs import read_input, read_inputs
from matchlake.sources.scratch import new_scratch_path


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team from its wins and losses, adjusted for opponent strength."""
    return estimate_team_strengths(read_input(spark, data_dir, "match_details"))


def player_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each batter's scoring and each bowler's economy, adjusted for the opponents they faced."""
    return compute_adjusted_ratings(read_input(spark, data_dir, "deliveries"))


def expected_remaining_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a resource table of expected remaining first-innings runs, by over and wickets lost."""
    return expected_runs(*read_inputs(spark, data_dir, "deliveries", "match_details"))


def cluster_batting_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their dot-ball, single and boundary rates."""
    return batting_styles(read_input(spark, data_dir, "deliveries"))


def predict_chase_win(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model of the chasing team's win probability after each over, and score later matches with it."""
    inputs = read_inputs(spark, data_dir, "deliveries", "match_details")
    return predict_chase_win_probability(
        *inputs, model_dir or new_scratch_path(spark, "chase-model")
    )


def predict_innings_total(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a first-innings total from its first five overs, and score later matches with it."""
    inputs = read_inputs(spark, data_dir, "deliveries", "match_details")
    return predict_first_innings_totals(
        *inputs, model_dir or new_scratch_path(spark, "total-model")
    )
