"""Batter and bowler rating factors, adjusted for opponent strength.

The expected runs off a ball are the overall mean times the batter's factor times the bowler's factor. The two
sets of factors are fitted alternately, each shrunk towards 1 by a prior equivalent to `PRIOR_BALLS` balls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from matchlake.clean.tallies import count_balls, sum_weighted_by_balls
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize

PRIOR_BALLS = 60
ITERATIONS = 10


def compute_adjusted_ratings(
    deliveries: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return one rating per role and player. A factor above 1 indicates a fast-scoring batter or an expensive bowler.

    Deliveries are aggregated to batter-bowler pairs once, and every update joins against those pairs.
    """
    pairs = materialize(
        count_balls(deliveries, "batter", "bowler", "runs")
        .groupBy("batter", "bowler")
        .agg(F.sum("balls").alias("balls"), sum_weighted_by_balls("runs").alias("runs"))
    )
    mean_runs = pairs.selectExpr("sum(runs) / sum(balls)").first()[0]

    def fit_factors(role: str, matchups: DataFrame) -> DataFrame:
        factor_sql = f"(sum(runs) / {mean_runs!r}D + {PRIOR_BALLS}) / (sum(balls * factor) + {PRIOR_BALLS})"
        return matchups.groupBy(role).agg(
            F.sum("balls").alias("balls"),
            F.sum("runs").alias("runs"),
            expr(factor_sql if mean_runs else "1D").alias("factor"),
        )

    def join_factors(role: str, opponents: DataFrame) -> DataFrame:
        return skew_safe_join(pairs, opponents.select(role, "factor"), [role], "inner")

    batters = fit_factors("batter", pairs.withColumn("factor", lit(1.0)))
    for _ in range(iterations - 1):
        batters = fit_factors(
            "batter",
            join_factors(
                "bowler", fit_factors("bowler", join_factors("batter", batters))
            ),
        )
    batters = materialize(batters)
    bowlers = fit_factors("bowler", join_factors("batter", batters))
    return _select_role_ratings("batter", batters).union(
        _select_role_ratings("bowler", bowlers)
    )


def _select_role_ratings(role: str, players: DataFrame) -> DataFrame:
    return players.selectExpr(
        f"'{role}' AS player_role", f"{role} AS player_name", "balls", "runs", "factor"
    )
