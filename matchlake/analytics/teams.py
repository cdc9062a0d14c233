"""Team statistics computed from the latest version of each match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, when

from matchlake.clean.flatten import DRAW, NO_RESULT, TIE
from matchlake.clean.matches import (
    MATCH_ORDER_COLUMNS,
    unpivot_teams,
    get_latest_matches,
    build_match_calendar,
)
from matchlake.clean.tallies import with_team_scores
from matchlake.operators.sequences import find_consecutive_runs, with_rank
from matchlake.tables import SIDE_COLUMNS

EVENT_KEY = ("event_name", "season", "gender")
POINTS_FOR_WIN = 2
POINTS_FOR_TIE_OR_NO_RESULT = 1


def compute_head_to_head(details: DataFrame) -> DataFrame:
    """Compute the head-to-head record per team pair and format, regardless of which team was listed first."""
    matches = get_latest_matches(
        details, "match_type", "match_result", "winner", "event_date", *SIDE_COLUMNS
    )
    return (
        matches.filter("match_type IS NOT NULL AND first_team != second_team")
        .withColumns(
            {"team_a": least(*SIDE_COLUMNS), "team_b": greatest(*SIDE_COLUMNS)}
        )
        .withColumns(
            {
                "is_won": expr("winner IN (team_a, team_b)"),
                "is_tie": expr(f"match_result <=> '{TIE}'"),
            }
        )
        .groupBy("team_a", "team_b", "match_type")
        .agg(
            count("*").alias("matches"),
            expr("count_if(winner = team_a)").alias("wins_a"),
            expr("count_if(winner = team_b)").alias("wins_b"),
            expr("count_if(NOT is_won AND is_tie)").alias("ties"),
            expr("count_if(NOT is_won AND NOT is_tie)").alias("undecided"),
            F.max("event_date").alias("last_played"),
        )
    )


def compute_standings(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the points table per event, season and gender, breaking ties by run difference."""
    matches = get_latest_matches(
        details, *EVENT_KEY, "match_result", "winner", *SIDE_COLUMNS
    ).dropna(subset=list(EVENT_KEY))
    points = (
        when(expr("winner = team_name"), POINTS_FOR_WIN)
        .when(
            col("match_result").isin(TIE, NO_RESULT, DRAW), POINTS_FOR_TIE_OR_NO_RESULT
        )
        .otherwise(0)
    )
    standings = (
        unpivot_teams(
            with_team_scores(matches, deliveries).fillna(
                0, ["first_score", "second_score"]
            )
        )
        .groupBy(*EVENT_KEY, "team_name")
        .agg(
            count("*").alias("played"),
            expr("count_if(winner = team_name)").alias("won"),
            F.sum(points).alias("points"),
            expr("sum(if(team_name = first_team, first_score, second_score))").alias(
                "runs_for"
            ),
            expr("sum(if(team_name = first_team, second_score, first_score))").alias(
                "runs_against"
            ),
        )
    )
    with_difference = standings.withColumn(
        "difference", expr("runs_for - runs_against")
    )
    return with_rank(with_difference, EVENT_KEY, ["points", "difference"]).select(
        *standings.columns, "place"
    )


def toss_effect(details: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate by format and decision, with all subtotals and a z-score against 50%."""
    matches = get_latest_matches(
        details, "match_type", "toss_decision", "toss_winner", "winner", *SIDE_COLUMNS
    )
    return (
        matches.dropna(subset=["match_type", "toss_decision"])
        .filter(
            "winner IN (first_team, second_team) AND toss_winner IN (first_team, second_team)"
        )
        .cube("match_type", "toss_decision")
        .agg(
            count("*").alias("matches"),
            expr("count_if(winner = toss_winner)").alias("toss_winner_wins"),
        )
        .selectExpr(
            "*",
            "toss_winner_wins / matches AS win_share",
            "(2 * toss_winner_wins - matches) / sqrt(matches) AS z_score",
        )
    )


def compute_win_streaks(details: DataFrame) -> DataFrame:
    """Compute each team's longest and current win streak per format. Ties for longest go to the earliest streak."""
    team_matches = unpivot_teams(
        build_match_calendar(details, "match_type", "winner", *SIDE_COLUMNS).filter(
            "match_type IS NOT NULL"
        )
    )
    streaks = find_consecutive_runs(
        team_matches.withColumn("won", expr("winner = team_name")),
        ["team_name", "match_type"],
        MATCH_ORDER_COLUMNS,
        ["won"],
        length=(F.sum, lit(1)),
        streak_start=(F.min, "event_date"),
        streak_end=(F.max, "event_date"),
    )
    return (
        streaks.groupBy("team_name", "match_type")
        .agg(
            F.sum("length").alias("matches"),
            expr("max(if(won, length, 0))").alias("longest_streak"),
            expr(
                "max_by(struct(streak_start, streak_end), struct(length, -run_no)) FILTER (WHERE won) AS best"
            ),
            expr("max_by(if(won, length, 0), run_no)").alias("current_streak"),
        )
        .select(
            "team_name",
            "match_type",
            "matches",
            "longest_streak",
            "best.*",
            "current_streak",
        )
    )
