"""In-play predictions for limited-overs matches: chase win probability and first-innings total.

Both models are trained on matches before a cutoff date, saved, and reloaded to score the later
matches. To avoid leakage, features use only the data available at prediction time.
"""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, mode

from matchlake.analytics.innings import compute_innings_progression
from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import (
    count_balls,
    sum_weighted_by_balls,
    count_positions,
    union_wicket_bitmaps,
)
from matchlake.functions.text import parse_unsigned_integer
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize
from matchlake.tables import MATCH_NUMBER, NOT_AVAILABLE

TRAINING_CUTOFF = date(2022, 1, 1)
OPENING_OVERS = 5

# A chase is roughly a random walk: win probability depends on the difference between expected and
# required runs, scaled by the standard deviation of the remaining runs. Shorter formats have
# higher run rates, and each wicket lost reduces the expected runs.
_CHASE_FEATURES = (
    "least(needed, 36 * overs_left) / spread",
    "overs_left / spread",
    "overs_left / spread / sqrt(overs)",
    "overs_left / spread * lost",
    "overs_left / spread * lost * lost",
    "overs_left / spread * runs_so_far / (greatest(over_no, 1) + 5D)",
    "ln(1 + needed) - ln(1 + 6 * overs_left)",
    "ln(1 + needed) * lost * lost",
    "lost",
    "1 / sqrt(overs)",
    "needed = 0",
    "needed > 0 AND (overs_left = 0 OR lost = 1)",
)

# Features that predict the run rate in the remaining overs from the format length and the opening overs.
_TOTAL_FEATURES = (
    "1 / overs",
    "1 / sqrt(overs)",
    "opening_runs",
    "opening_runs / sqrt(overs)",
    "opening_wickets",
    "opening_wickets / sqrt(overs)",
    "opening_dots",
)


def predict_chase_win_probability(
    deliveries: DataFrame,
    details: DataFrame,
    model_dir: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the chasing team's win probability after each over, for matches on or after `cutoff`."""
    chasing_teams = deliveries.filter("innings_no = 2").selectExpr(
        MATCH_NUMBER, "team_name AS winner", "true AS chase_won"
    )
    matches = (
        _limited_overs_matches(details, cutoff, "winner")
        .filter(col("winner") != NOT_AVAILABLE)
        .join(chasing_teams.distinct(), [MATCH_NUMBER, "winner"], "left")
        .fillna(False, "chase_won")
    )
    chase_overs = compute_innings_progression(
        deliveries.filter("innings_no IN (1, 2)")
    ).filter("innings_no = 2")
    examples = materialize(
        skew_safe_join(chase_overs, matches, [MATCH_NUMBER], "inner")
        .withColumn("overs_left", expr("greatest(overs - greatest(over_no, 0), 0)"))
        .selectExpr(
            "*",
            "coalesce(runs_needed, 6 * overs_left + 1) AS needed",
            "least(wickets_so_far, 10) / 10 AS lost",
            "sqrt(overs_left + 0.5D) AS spread",
        )
        .select(
            MATCH_NUMBER,
            "over_no",
            "chase_won",
            "is_training",
            _feature_array(_CHASE_FEATURES),
        )
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": expr("double(chase_won)"),
        }
    )

    test_df = examples.filter("NOT is_training")
    model = _fit_and_reload(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
        examples,
        model_dir,
    )
    scored_df = model.transform(test_df) if model else test_df
    win_probability = vector_to_array(col("probability"))[1] if model else lit(0.5)
    return scored_df.select(
        MATCH_NUMBER, "over_no", "chase_won", win_probability.alias("win_probability")
    )


def predict_first_innings_totals(
    deliveries: DataFrame,
    details: DataFrame,
    model_dir: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the first-innings total from the opening overs, for matches on or after `cutoff`."""
    first_innings = deliveries.filter("innings_no = 1").withColumn(
        "is_opening", col("over_no") <= OPENING_OVERS
    )
    innings_stats = (
        union_wicket_bitmaps(
            count_balls(first_innings, "is_opening", "total"),
            first_innings,
            "is_opening",
        )
        .groupBy(MATCH_NUMBER)
        .agg(
            sum_weighted_by_balls("total").alias("actual_total"),
            sum_weighted_by_balls("NOT is_opening").alias("later_balls"),
            sum_weighted_by_balls("if(is_opening, total, 0)").alias("opening_runs"),
            sum_weighted_by_balls("is_opening AND total = 0").alias("opening_dots"),
            F.sum(count_positions(expr("if(is_opening, wicket_bits, 0L)"))).alias(
                "opening_wickets"
            ),
        )
        .filter("later_balls > 0")
    )
    examples = materialize(
        innings_stats.join(_limited_overs_matches(details, cutoff), MATCH_NUMBER)
        .withColumn("overs_left", expr(f"greatest(overs - {OPENING_OVERS}, 1)"))
        .select(
            "*",
            expr("(actual_total - opening_runs) / overs_left AS label"),
            _feature_array(_TOTAL_FEATURES),
        )
    ).withColumn("features", array_to_vector(col("features")))

    test_df = examples.filter("NOT is_training")
    model = _fit_and_reload(
        LinearRegression(solver="normal", regParam=1e-3), examples, model_dir
    )
    scored_df = model.transform(test_df) if model else test_df
    predicted_total = (
        expr("opening_runs + overs_left * greatest(prediction, 0)")
        if model
        else lit(0.0)
    )
    return scored_df.select(
        MATCH_NUMBER, "actual_total", predicted_total.alias("predicted_total")
    )


def _limited_overs_matches(
    details: DataFrame, cutoff: date, *columns: str
) -> DataFrame:
    """Return the matches that have a date and an overs limit, with their length in `overs`.

    `overs` is capped at the mode of the format's training matches, since a larger value is assumed to be a data
    entry error. Formats that first appear after the cutoff are not capped.
    """
    latest_matches = get_latest_matches(
        details, "event_date", "match_type", "overs", *columns
    )
    matches = materialize(
        latest_matches.withColumns(
            {
                "overs": parse_unsigned_integer("overs"),
                "is_training": col("event_date") < cutoff,
            }
        )
    ).dropna(subset=["event_date", "overs"])
    overs_by_format = (
        matches.filter("is_training")
        .groupBy("match_type")
        .agg((-mode(-matches.overs, True)).alias("usual"))
    )
    return skew_safe_join(matches, overs_by_format, ["match_type"]).selectExpr(
        MATCH_NUMBER,
        *columns,
        "double(greatest(least(overs, usual), 1)) AS overs",
        "is_training",
    )


def _feature_array(expressions: tuple[str, ...]) -> Column:
    return expr(
        f"array({', '.join(f'double({expression})' for expression in expressions)}) AS features"
    )


def _fit_and_reload(
    estimator: Estimator, examples: DataFrame, model_dir: str
) -> Model | None:
    """Fit and save the model, then return it reloaded from `model_dir`. Return None if there is no training data."""
    train_df = examples.filter("is_training")
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    model.save(model_dir)
    return type(model).load(model_dir)
