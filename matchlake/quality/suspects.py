"""Anomaly detection: rank matches by how far their ball-by-ball data deviates from normal play.

Each signal is an observed count, compared with the count expected from the match's number of balls
and the baseline rate for its format. Deviation is measured as a Poisson deviance residual, so rare
errors weigh more than common ones and short matches are not penalized for their length. Normal play
events are overdispersed, so residuals are scaled by their dispersion within the format.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, upper, when

from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import (
    IS_BALL,
    IS_ILLEGAL,
    count_positions,
    build_position_bitmaps,
)
from matchlake.functions.text import parse_unsigned_integer
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_range_blocks,
    with_running_aggregates,
    running_sum,
)
from matchlake.raw.balls import RUN_COUNT_PATHS
from matchlake.sources.scratch import materialize
from matchlake.tables import INNINGS_KEY, MATCH_NUMBER, NOT_AVAILABLE

# Normal play events. Scoring is two-sided: both unusually low and unusually high counts are anomalous.
PLAY_SIGNALS = {
    "dot_balls": "total = 0",
    "boundaries": "runs IN (4, 6)",
    "balls_with_extras": "extra_type IS NOT NULL",
    "dismissals": "player_out_kind != 'retired hurt'",
}

# Conditions that never hold for a correctly scored ball.
BALL_ERROR_SIGNALS = {
    "bad_run_counts": "(total - runs = extras AND runs <= 8) IS NOT TRUE",
    "batter_at_both_ends": "batter = non_striker",
    "absent_player_out": "player_out NOT IN (batter, non_striker)",
    "half_recorded_events": "isnull(extra_type) != isnull(extra_runs) OR isnull(player_out) != isnull(player_out_kind)",
}

# Valid numbers of balls per over. An innings uses one length throughout; only its last over may be shorter.
OVER_LENGTHS = (5, 6, 8)
_IRREGULAR_OVERS_TEMPLATE = (
    "count_if(legal_balls != {0}) - int(max_by(legal_balls, over_no) < {0})"
)

# Error counts that are always zero for a correctly scored innings.
INNINGS_ERROR_SIGNALS = {
    "irregular_overs": f"least({', '.join(map(_IRREGULAR_OVERS_TEMPLATE.format, OVER_LENGTHS))})",
    "missing_overs": "greatest(max(over_no) - count(*), 0)",
    "surplus_overs": "count_if(over_no > overs_allowed)",
    "surplus_dismissals": "greatest(sum(dismissals) - 10, 0)",
}


def rank_anomalous_matches(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Rank each match that has deliveries by its anomaly score, `suspicion`.

    `place` 1 has the highest score, and `main_signal` is the largest contributor to a match's score.
    """
    error_signals = [*BALL_ERROR_SIGNALS, *INNINGS_ERROR_SIGNALS]
    signal_counts = materialize(_count_signals(deliveries, details)).unpivot(
        [MATCH_NUMBER, "match_type", "balls"],
        [*PLAY_SIGNALS, *error_signals],
        "signal",
        "observed",
    )
    group_keys = ["match_type", "signal"]
    baseline_rates = signal_counts.groupBy(*group_keys).agg(
        expr("(sum(observed) + 0.5D) / sum(balls) AS rate")
    )
    deviance_sql = "2 * (if(observed = 0, 0, observed * ln(observed / expected)) - observed + expected)"
    residuals = (
        skew_safe_join(signal_counts, baseline_rates, group_keys)
        .withColumn("expected", expr("rate * balls"))
        .withColumn(
            "residual",
            expr(f"sign(observed - expected) * sqrt(greatest({deviance_sql}, 0))"),
        )
    )
    dispersions = residuals.groupBy(*group_keys).agg(
        expr("greatest(sqrt(pi() / 2) * avg(abs(residual)), 1) AS spread")
    )
    is_error = col("signal").isin(error_signals)
    scaled_residual = when(is_error, expr("greatest(residual, 0)")).otherwise(
        F.abs("residual")
    ) / col("spread")
    match_scores = (
        skew_safe_join(residuals, dispersions, group_keys)
        .withColumn("surprise", scaled_residual)
        .groupBy(MATCH_NUMBER, "match_type", "balls")
        .agg(
            F.sum(when(is_error, col("observed"))).alias("faults"),
            expr("round(sqrt(sum(surprise * surprise)), 6) AS suspicion"),
            expr("max_by(signal, struct(round(surprise, 6), signal)) AS main_signal"),
        )
    )
    sort_order = [desc("suspicion"), MATCH_NUMBER]
    ranked = with_running_aggregates(
        with_range_blocks(match_scores, sort_order),
        [],
        sort_order,
        ahead=running_sum(lit(1)),
    )
    return ranked.selectExpr("ahead + 1 AS place", *match_scores.columns)


def _count_signals(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    ball_signals = PLAY_SIGNALS | BALL_ERROR_SIGNALS
    typed_deliveries = deliveries.withColumns(
        {name: parse_unsigned_integer(name) for name in RUN_COUNT_PATHS}
    )
    counts_per_over = (
        build_position_bitmaps(
            typed_deliveries,
            "over_no",
            balls="true",
            first_rows=IS_BALL,
            illegal=IS_ILLEGAL,
            **ball_signals,
        )
        .withColumn("legal_balls", expr("first_rows & ~illegal"))
        .groupBy(*INNINGS_KEY, "over_no")
        .agg(
            *(
                F.sum(count_positions(name)).alias(name)
                for name in ("balls", "legal_balls", *ball_signals)
            )
        )
    )
    match_formats = get_latest_matches(details, "match_type", "overs").select(
        MATCH_NUMBER,
        upper("match_type").alias("match_type"),
        parse_unsigned_integer("overs").alias("overs_allowed"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("balls", *ball_signals)]
    return (
        skew_safe_join(counts_per_over, match_formats, [MATCH_NUMBER])
        .fillna(NOT_AVAILABLE, "match_type")
        .groupBy(*INNINGS_KEY, "match_type")
        .agg(
            *sum_exprs,
            *(
                expr(count_sql).alias(name)
                for name, count_sql in INNINGS_ERROR_SIGNALS.items()
            ),
        )
        .groupBy(MATCH_NUMBER, "match_type")
        .agg(*sum_exprs, *(F.sum(name).alias(name) for name in INNINGS_ERROR_SIGNALS))
    )
