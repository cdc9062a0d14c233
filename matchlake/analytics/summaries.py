"""Summaries of the full deliveries table, for dashboards and coverage checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    median,
    xxhash64,
    zeroifnull,
)

from matchlake.clean.flatten import NO_RESULT
from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import (
    IS_BALL,
    IS_ILLEGAL,
    aggregate_innings_scores,
    sum_weighted_by_balls,
    count_positions,
    count_positions_excluding,
    build_position_bitmaps,
)
from matchlake.functions.text import shorten_venue_name
from matchlake.operators.joins import skew_safe_join
from matchlake.tables import MATCH_NUMBER

# 2^14 registers give a standard error below 1%.
HLL_PRECISION = 14


def aggregate_team_scoring(deliveries: DataFrame) -> DataFrame:
    """Aggregate legal and extra balls, runs and boundaries per match and batting team, counting each ball once."""
    bitmaps = build_position_bitmaps(
        deliveries,
        "team_name",
        "runs",
        "total",
        ball_bits=IS_BALL,
        illegal_bits=IS_ILLEGAL,
    )
    return (
        bitmaps.withColumns(
            {
                "balls": count_positions("ball_bits"),
                "legal": count_positions_excluding("ball_bits", "illegal_bits"),
            }
        )
        .filter("balls > 0")
        .groupBy(MATCH_NUMBER, "team_name")
        .agg(
            F.sum("legal").alias("legal_balls"),
            expr("sum(balls - legal)").alias("extra_balls"),
            sum_weighted_by_balls("total").alias("runs"),
            sum_weighted_by_balls("runs = 4").alias("fours"),
            sum_weighted_by_balls("runs = 6").alias("sixes"),
        )
    )


def build_scoring_rollup(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Roll up scoring by format, year and batting team, with subtotals and a grand total."""
    matches = get_latest_matches(details, "match_type", "event_year").dropna()
    sum_exprs = (
        F.sum(name).alias(name) for name in ("legal_balls", "runs", "fours", "sixes")
    )
    return (
        skew_safe_join(
            aggregate_team_scoring(deliveries), matches, [MATCH_NUMBER], "inner"
        )
        .rollup("match_type", "event_year", "team_name")
        .agg(count_distinct(MATCH_NUMBER).alias("matches"), *sum_exprs)
        .withColumn("run_rate", expr("try_divide(6D * runs, legal_balls)"))
    )


def build_venue_profiles(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize first-innings scores and wins by the team batting first, per venue and format.

    Spark's exact median keeps one counter per distinct score, so memory use stays low for venues with many matches.
    """
    matches = (
        get_latest_matches(details, "venue", "match_type", "match_result", "winner")
        .filter(
            f"venue IS NOT NULL AND match_type IS NOT NULL AND match_result IS DISTINCT FROM '{NO_RESULT}'"
        )
        .withColumn("venue_name", shorten_venue_name("venue"))
    )
    return (
        skew_safe_join(
            aggregate_innings_scores(deliveries.filter("innings_no = 1")),
            matches,
            [MATCH_NUMBER],
            "inner",
        )
        .groupBy(MATCH_NUMBER, "venue_name", "match_type")
        .agg(F.sum("runs").alias("score"), expr("bool_or(team_name = winner) AS won"))
        .groupBy("venue_name", "match_type")
        .agg(
            count("*").alias("matches"),
            avg("score").alias("mean_score"),
            median("score").alias("median_score"),
            F.max("score").alias("highest_score"),
            count_if("won").alias("batting_first_wins"),
        )
    )


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct matches, batters and matchups per team. The overall row merges the teams' HLL sketches."""
    metric_columns = {
        "matches": [MATCH_NUMBER],
        "batters": ["batter"],
        "matchups": ["batter", "bowler"],
    }
    team_sketches = deliveries.groupBy("team_name").agg(
        count("*").alias("delivery_rows"),
        *(
            hll_sketch_agg(xxhash64(*columns), HLL_PRECISION).alias(name)
            for name, columns in metric_columns.items()
        ),
    )
    overall_sketches = team_sketches.agg(
        zeroifnull(F.sum("delivery_rows")).alias("delivery_rows"),
        *(hll_union_agg(name).alias(name) for name in metric_columns),
    )
    sketches = team_sketches.unionByName(overall_sketches, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in metric_columns}
    )


def find_frequent_batters(deliveries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the batters who account for at least `min_share` of all rows.

    Map-side aggregation is as cheap here as a sketch would be, so the counts are exact.
    """
    counts = deliveries.groupBy("team_name", "batter").agg(
        count("*").alias("estimated_rows")
    )
    with_total = counts.withColumn("all_rows", deliveries.agg(count("*")).scalar())
    return with_total.filter(expr("estimated_rows / all_rows") >= min_share)
