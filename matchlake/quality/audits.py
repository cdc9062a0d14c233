"""Audits of the ball-by-ball data for internal consistency and agreement with related tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit

from matchlake.clean.flatten import RESULT_DECLARED, TIE
from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import (
    IS_BALL,
    SPAN_KEY,
    count_positions,
    build_position_bitmaps,
    with_team_scores,
)
from matchlake.functions.text import parse_unsigned_integer
from matchlake.operators.joins import skew_safe_join, skew_safe_join_distinct, union_all
from matchlake.operators.versions import deduplicate_by_key
from matchlake.raw.balls import PLAYER_ROLES, RUN_COUNT_PATHS
from matchlake.sources.scratch import materialize
from matchlake.tables import MATCH_NUMBER, NOT_AVAILABLE, BALL_KEY, SIDE_COLUMNS

_RUN_PROBLEM_SQL = """CASE WHEN runs IS NULL OR extras IS NULL OR total IS NULL THEN 'unreadable'
                       WHEN total - runs != extras THEN 'total_mismatch'
                       WHEN extras != listed_extras THEN 'extras_mismatch' END"""


def find_run_count_errors(deliveries: DataFrame) -> DataFrame:
    """Return balls whose run counts are unparseable, or inconsistent with each other or with the listed extras.

    Most balls have consistent counts and no extras. They are filtered out before the shuffle, and are
    only joined back in the rare case that another row of the same ball lists extras.
    """
    typed_deliveries = deliveries.withColumns(
        {name: parse_unsigned_integer(name) for name in RUN_COUNT_PATHS}
    )
    balls = typed_deliveries.filter(IS_BALL)
    candidates = balls.filter(
        "(total = runs AND extras = 0 AND extra_runs IS NULL) IS NOT TRUE"
    )
    listed_extras = (
        typed_deliveries.filter("extra_runs IS NOT NULL")
        .select(*BALL_KEY, "extra_type", "extra_runs")
        .distinct()
        .groupBy(*BALL_KEY)
        .agg(F.sum("extra_runs").alias("listed_extras"))
    )
    flagged = materialize(
        deduplicate_by_key(
            candidates.selectExpr(*BALL_KEY, *RUN_COUNT_PATHS, "true AS is_notable"),
            BALL_KEY,
        )
        .join(listed_extras, list(BALL_KEY), "full")
        .fillna({"listed_extras": 0, "is_notable": False})
        .filter(f"{_RUN_PROBLEM_SQL} IS NOT NULL")
    )
    unmatched_extras = flagged.filter("NOT is_notable").select(*listed_extras.columns)
    rejoined_balls = skew_safe_join_distinct(
        balls.select(*BALL_KEY, *RUN_COUNT_PATHS), unmatched_extras, BALL_KEY, "inner"
    )
    findings = [
        df.selectExpr(
            *BALL_KEY,
            f"{_RUN_PROBLEM_SQL} AS problem",
            *RUN_COUNT_PATHS,
            "listed_extras",
        )
        for df in (flagged.filter("is_notable"), rejoined_balls)
    ]
    return union_all(findings).filter("problem IS NOT NULL").distinct()


def find_result_mismatches(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return decided or tied matches whose recorded winner disagrees with the teams' run totals.

    In limited-overs matches, innings 3 and 4 are tie-breakers and are excluded.
    """
    matches = get_latest_matches(
        details, "match_result", "winner", "overs", *SIDE_COLUMNS
    )
    finished_matches = matches.filter(
        col("match_result").isin(RESULT_DECLARED, TIE)
    ).filter("first_team != second_team")
    winner_by_score_sql = f"""CASE WHEN first_score > second_score THEN first_team
                        WHEN first_score < second_score THEN second_team
                        WHEN first_score = second_score THEN '{NOT_AVAILABLE}' END AS winner_by_score"""
    return (
        with_team_scores(
            finished_matches, deliveries, "overs IS NULL OR innings_no IN (1, 2)"
        )
        .selectExpr(
            MATCH_NUMBER,
            "match_result",
            "winner",
            winner_by_score_sql,
            "first_score",
            "second_score",
        )
        .filter("winner != winner_by_score")
    )


def find_unlisted_players(deliveries: DataFrame, match_players: DataFrame) -> DataFrame:
    """Return players who bat or bowl but are not in the expected squad. Matches with no squad data are skipped."""
    stack_args = ", ".join(f"'{role}', {role}" for role in PLAYER_ROLES)
    appearances = (
        build_position_bitmaps(
            deliveries, "row_no", "team_name", *PLAYER_ROLES, row_bits="true"
        )
        .selectExpr(
            MATCH_NUMBER,
            "team_name",
            "row_bits",
            f"stack(3, {stack_args}) AS (player_role, player_name)",
        )
        .groupBy(MATCH_NUMBER, "team_name", "player_role", "player_name")
        .agg(F.sum(count_positions("row_bits")).alias("delivery_rows"))
    )
    squad_members = match_players.selectExpr(
        MATCH_NUMBER, "player_name", "country AS team_name"
    ).distinct()
    squad_counts = squad_members.groupBy(MATCH_NUMBER, "player_name").agg(
        count("*").alias("squads")
    )

    joined = skew_safe_join(
        appearances,
        match_players.select(MATCH_NUMBER).distinct(),
        [MATCH_NUMBER],
        "left_semi",
    )
    joined = skew_safe_join(joined, squad_counts, [MATCH_NUMBER, "player_name"])
    joined = joined.join(
        squad_members.withColumn("batting_squads", lit(1)),
        squad_members.columns,
        "left",
    )
    return (
        joined.fillna(0, ["squads", "batting_squads"])
        .filter(
            "if(player_role = 'bowler', squads - batting_squads, batting_squads) = 0"
        )
        .selectExpr(
            MATCH_NUMBER,
            "team_name",
            "player_role",
            "player_name",
            "if(squads > 0, 'wrong_side', 'unlisted') AS problem",
            "delivery_rows",
        )
    )


def reconcile_fact_row_counts(
    deliveries: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Reconcile balls bowled with the uncorrected delivery fact's row count per match, without building the fact."""
    join_key_counts = deliveries.groupBy(MATCH_NUMBER, "team_name", *PLAYER_ROLES).agg(
        count("*").alias("copies")
    )
    id_counts_by_column = {"team_name": teams.groupBy("team_name").count()}
    id_counts_by_column |= dict.fromkeys(
        PLAYER_ROLES, players.groupBy("player_name").count()
    )
    for column, id_counts in id_counts_by_column.items():
        join_key_counts = skew_safe_join(
            join_key_counts, id_counts.toDF(column, f"{column}_ids"), [column]
        )
    fanout = expr(
        " * ".join(f"zeroifnull({column}_ids)" for column in id_counts_by_column)
    )
    row_counts = (
        join_key_counts.withColumn("factor", fanout)
        .groupBy(MATCH_NUMBER)
        .agg(
            F.sum("copies").alias("clean_rows"),
            expr("sum(if(factor = 0, copies, 0)) AS dropped_rows"),
            expr("sum(if(factor > 1, copies, 0)) AS multiplied_rows"),
            expr("sum(factor * copies) AS fact_rows"),
        )
    )
    distinct_counts = (
        build_position_bitmaps(deliveries, "row_no", row_bits="true")
        .groupBy(*SPAN_KEY)
        .agg(
            count_positions(bit_or("row_bits")).alias("balls"),
            F.sum(count_positions("row_bits")).alias("distinct_rows"),
        )
        .groupBy(MATCH_NUMBER)
        .agg(
            F.sum("balls").alias("balls"), F.sum("distinct_rows").alias("distinct_rows")
        )
    )
    return distinct_counts.join(row_counts, MATCH_NUMBER)
