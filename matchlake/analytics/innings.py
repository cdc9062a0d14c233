"""Innings statistics: over-by-over progression and batting partnerships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from matchlake.clean.tallies import IS_BALL, distinct_rows, aggregate_over_scores
from matchlake.functions.text import parse_runs_or_zero
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_running_aggregates,
    split_large_groups,
    running_sum,
    find_consecutive_runs,
)
from matchlake.sources.scratch import materialize
from matchlake.tables import INNINGS_KEY, MATCH_NUMBER, BALL_KEY


def compute_innings_progression(deliveries: DataFrame) -> DataFrame:
    """Return runs and wickets per over, with running totals and the runs still needed in a chase."""
    overs = materialize(aggregate_over_scores(deliveries))
    running_totals = with_running_aggregates(
        split_large_groups(overs, INNINGS_KEY, ["over_no"], source=overs),
        INNINGS_KEY,
        ["over_no"],
        runs_before=running_sum(col("runs")),
        wickets_before=running_sum(col("wickets")),
    )
    targets = (
        overs.filter("innings_no = 1")
        .groupBy(MATCH_NUMBER)
        .agg(expr("sum(runs) + 1 AS target"))
    )
    return skew_safe_join(running_totals, targets, [MATCH_NUMBER]).selectExpr(
        *overs.columns,
        "runs_before + runs AS runs_so_far",
        "wickets_before + wickets AS wickets_so_far",
        "if(innings_no = 2 AND target IS NOT NULL, greatest(target - runs_before - runs, 0), NULL) AS runs_needed",
    )


def compute_partnerships(deliveries: DataFrame) -> DataFrame:
    """Group consecutive balls with the same batting pair into partnerships. A returning pair starts a new one."""
    balls = distinct_rows(deliveries.filter(IS_BALL)).select(
        *BALL_KEY,
        least("batter", "non_striker").alias("player_a"),
        greatest("batter", "non_striker").alias("player_b"),
        parse_runs_or_zero("total").alias("total"),
        when(expr("batter <= non_striker"), parse_runs_or_zero("runs"))
        .otherwise(0)
        .alias("by_a"),
        when(expr("batter >= non_striker"), parse_runs_or_zero("runs"))
        .otherwise(0)
        .alias("by_b"),
    )
    partnerships = find_consecutive_runs(
        split_large_groups(
            balls, INNINGS_KEY, ["over_no", "ball_no"], source=deliveries
        ),
        INNINGS_KEY,
        ["over_no", "ball_no"],
        ["player_a", "player_b"],
        first_over=(F.min, "over_no"),
        last_over=(F.max, "over_no"),
        balls=(F.sum, lit(1)),
        runs=(F.sum, "total"),
        runs_a=(F.sum, "by_a"),
        runs_b=(F.sum, "by_b"),
    )
    return partnerships.withColumnRenamed("run_no", "partnership_no")
