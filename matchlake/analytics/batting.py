"""Batting statistics: innings scorecards, career totals, bowler matchups and recent form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
)

from matchlake.clean.matches import (
    MATCH_ORDER_COLUMNS,
    get_latest_matches,
    build_match_calendar,
)
from matchlake.clean.tallies import (
    IS_BALL,
    IS_BOWLER_WICKET,
    IS_WICKET,
    SPAN_KEY,
    count_balls,
    sum_weighted_by_balls,
    count_positions,
    count_positions_excluding,
    build_position_bitmaps,
)
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_running_aggregates,
    last_n_values,
    running_sum,
)
from matchlake.tables import INNINGS_KEY, MATCH_NUMBER, NOT_AVAILABLE

RECENT_FORM_WINDOW_SIZE = 5
SCORE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Emit a separate row for the non-striker, so they are credited with an innings even without facing a ball.
_UNPIVOT_BATTERS_SQL = (
    "stack(2, batter, true, non_striker, false) AS (player_name, on_strike)"
)


def build_batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one scorecard row per batter and innings. Wides do not count as balls faced."""
    bitmaps = build_position_bitmaps(
        deliveries,
        "batter",
        "non_striker",
        "runs",
        ball_bits=IS_BALL,
        wide_bits="extra_type = 'wides'",
    )
    scorecards = (
        bitmaps.withColumns(
            {
                "balls": count_positions("ball_bits"),
                "faced": count_positions_excluding("ball_bits", "wide_bits"),
            }
        )
        .filter("balls > 0")
        .selectExpr(*INNINGS_KEY, "runs", "balls", "faced", _UNPIVOT_BATTERS_SQL)
        .groupBy(*INNINGS_KEY, "player_name")
        .agg(
            sum_weighted_by_balls("if(on_strike, runs, 0)").alias("runs"),
            expr("sum(if(on_strike, faced, 0))").alias("balls_faced"),
            sum_weighted_by_balls("on_strike AND runs = 4").alias("fours"),
            sum_weighted_by_balls("on_strike AND runs = 6").alias("sixes"),
        )
        .withColumn("strike_rate", expr("try_divide(100D * runs, balls_faced)"))
    )
    last_wickets = (
        deliveries.filter(IS_WICKET)
        .groupBy(*INNINGS_KEY, col("player_out").alias("player_name"))
        .agg(
            max_by("player_out_kind", struct("over_no", "ball_no", "row_no")).alias(
                "how_out"
            )
        )
    )
    return scorecards.join(last_wickets, [*INNINGS_KEY, "player_name"], "left").fillna(
        "not out", "how_out"
    )


def aggregate_career_stats(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate career batting statistics per player, team and format. Retiring hurt is not a dismissal."""
    scores = (
        count_balls(deliveries, "team_name", "batter", "non_striker", "runs")
        .selectExpr(*INNINGS_KEY, "team_name", "runs", "balls", _UNPIVOT_BATTERS_SQL)
        .groupBy(*INNINGS_KEY, "team_name", "player_name")
        .agg(sum_weighted_by_balls("if(on_strike, runs, 0)").alias("score"))
    )
    dismissals = deliveries.filter("player_out_kind != 'retired hurt'").selectExpr(
        *INNINGS_KEY, "player_out AS player_name", "true AS is_out"
    )
    innings = scores.join(dismissals.distinct(), [*INNINGS_KEY, "player_name"], "left")
    return (
        skew_safe_join(
            innings, get_latest_matches(details, "match_type"), [MATCH_NUMBER]
        )
        .fillna(NOT_AVAILABLE, "match_type")
        .groupBy("team_name", "player_name", "match_type")
        .agg(
            count("*").alias("innings"),
            count("is_out").alias("dismissals"),
            F.sum("score").alias("runs"),
            F.max("score").alias("best_score"),
            expr("count_if(score BETWEEN 50 AND 99)").alias("fifties"),
            expr("count_if(score >= 100)").alias("hundreds"),
        )
        .withColumn("average", try_divide("runs", "dismissals"))
    )


def matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate statistics for each batter-bowler pair, identifying players by name."""
    wickets = build_position_bitmaps(
        deliveries, "player_out", out_bits=IS_BOWLER_WICKET
    ).withColumnRenamed("player_out", "batter")
    return (
        count_balls(deliveries, "batter", "bowler", "runs")
        .join(wickets, [*SPAN_KEY, "batter"], "left")
        .groupBy("batter", "bowler")
        .agg(
            count_distinct(MATCH_NUMBER).alias("matches"),
            F.sum("balls").alias("balls"),
            sum_weighted_by_balls("runs").alias("runs"),
            sum_weighted_by_balls("runs IN (4, 6)").alias("boundaries"),
            F.sum(count_positions(expr("ball_bits & zeroifnull(out_bits)"))).alias(
                "dismissals"
            ),
        )
    )


def compute_recent_form(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Return each batter's runs per dated match, with cumulative and rolling statistics over prior matches."""
    grouped_balls = count_balls(deliveries, "team_name", "batter", "runs").groupBy(
        "team_name", "batter", MATCH_NUMBER
    )
    dated_scores = skew_safe_join(
        grouped_balls.agg(sum_weighted_by_balls("runs").alias("runs")),
        build_match_calendar(details),
        [MATCH_NUMBER],
        "inner",
    )
    history = with_running_aggregates(
        dated_scores,
        ["team_name", "batter"],
        MATCH_ORDER_COLUMNS,
        earlier_matches=running_sum(lit(1)),
        earlier_runs=running_sum(col("runs")),
        recent=last_n_values(struct("runs", "event_date"), RECENT_FORM_WINDOW_SIZE),
    )
    return history.selectExpr(
        "team_name",
        "batter",
        MATCH_NUMBER,
        "event_date",
        "runs",
        "earlier_matches",
        "earlier_runs",
        "try_divide(aggregate(recent.runs, 0D, (so_far, scored) -> so_far + scored), size(recent)) AS recent_mean",
        "datediff(event_date, get(recent.event_date, 0)) AS days_since",
    )


def estimate_score_quantiles(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Estimate quantiles of individual scores per format and year, with a rank error of at most 0.1%."""
    ball_counts = count_balls(deliveries, "batter", "runs")
    scores = ball_counts.groupBy(*INNINGS_KEY, "batter").agg(
        sum_weighted_by_balls("runs").alias("score")
    )
    matches = get_latest_matches(details, "match_type", "event_year").dropna()
    quantiles_expr = percentile_approx("score", list(SCORE_QUANTILES.values()), 1000)
    quantiles = (
        skew_safe_join(scores, matches, [MATCH_NUMBER], "inner")
        .groupBy("match_type", "event_year")
        .agg(count("*").alias("scores"), quantiles_expr.alias("quantiles"))
    )
    quantile_columns = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(SCORE_QUANTILES)
    )
    return quantiles.selectExpr("match_type", "event_year", "scores", *quantile_columns)
