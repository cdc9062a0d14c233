"""Data quality jobs over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from matchlake.operators.constraints import (
    find_key_violations,
    find_foreign_key_violations,
    count_nulls,
)
from matchlake.operators.joins import union_all
from matchlake.operators.similarity import find_similar_sets
from matchlake.quality import audits, checks, match_numbers
from matchlake.quality.suspects import rank_anomalous_matches
from matchlake.raw.balls import PLAYER_ROLES
from matchlake.sources.inputs import read_input, read_inputs
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    DELIVERIES,
    DELIVERY_ROW_KEY,
    MATCH_NUMBER,
    MATCH_PLAYERS,
    PLAYERS,
    SIDE_COLUMNS,
    TEAMS,
    VENUES,
)

CLEAN_INPUTS = ("match_details", "match_players", "deliveries")

# Columns that must be non-null for a row to be loaded into the fact tables.
REQUIRED_COLUMNS = {
    "match_details": (
        MATCH_NUMBER,
        "event_date",
        "match_type",
        *SIDE_COLUMNS,
        "match_result",
        "winner",
        "toss_winner",
        "toss_decision",
    ),
    "match_players": MATCH_PLAYERS.required,
    "deliveries": DELIVERIES.required,
}

UNIQUE_KEYS = {
    "match_details": (MATCH_NUMBER,),
    "match_players": (MATCH_NUMBER, "country", "player_name"),
    "deliveries": DELIVERY_ROW_KEY,
    "known_teams": TEAMS.member_key,
    "known_players": PLAYERS.member_key,
    "known_venues": VENUES.member_key,
}

# Each entry is (child table, foreign key columns, parent table, referenced column).
FOREIGN_KEYS = (
    ("match_players", (MATCH_NUMBER,), "match_details", MATCH_NUMBER),
    ("deliveries", (MATCH_NUMBER,), "match_details", MATCH_NUMBER),
    ("known_players", ("team_id",), "known_teams", "team_id"),
    (
        "match_details",
        (*SIDE_COLUMNS, "toss_winner", "winner"),
        "known_teams",
        "team_name",
    ),
    ("deliveries", ("team_name",), "known_teams", "team_name"),
    ("deliveries", PLAYER_ROLES, "known_players", "player_name"),
)

# Columns that must be equal for two records to count as the same ball.
BALL_FINGERPRINT_COLUMNS = (
    "innings_no",
    "over_no",
    "ball_no",
    "bowler",
    "batter",
    "total",
)
REPUBLISHED_SIMILARITY_THRESHOLD = 0.8


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the clean tables and flag not-null constraint violations."""
    null_counts = {
        name: count_nulls(read_input(spark, data_dir, name)).select(
            "column_name",
            "row_count",
            "null_rows",
            col("column_name").isin(*required_columns).alias("is_required"),
        )
        for name, required_columns in REQUIRED_COLUMNS.items()
    }
    return checks.union_with_labels(null_counts).withColumn(
        "violated", expr("is_required AND null_rows > 0")
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null keys in the clean tables, and duplicate members in the stored dimensions."""
    return checks.union_with_labels(
        {
            name: find_key_violations(read_input(spark, data_dir, name), key)
            for name, key in UNIQUE_KEYS.items()
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row in the clean tables and the stored dimensions."""
    violations = []
    for child, columns, parent, key in FOREIGN_KEYS:
        orphans = find_foreign_key_violations(
            read_input(spark, data_dir, child),
            columns,
            read_input(spark, data_dir, parent),
            key,
        )
        violations.append(checks.union_with_labels({child: orphans}, "child_table"))
    return union_all(violations)


def check_fact_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would exceed the precision or length limits of the fact tables."""
    return checks.find_fact_overflows(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def count_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct matches of each clean table, as a sanity check that flattening lost no data."""
    return checks.count_rows_and_matches(
        {name: read_input(spark, data_dir, name) for name in CLEAN_INPUTS}
    )


def count_rows_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per match number in the three clean tables, to verify that a repair left one copy of each match."""
    return checks.get_row_counts_per_match(*read_inputs(spark, data_dir, *CLEAN_INPUTS))


def find_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clean match rows with a duplicate match number, with their event and source file, sorted by number."""
    return match_numbers.find_duplicate_rows(
        read_input(spark, data_dir, "match_details")
    )


def propose_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose whether to keep, delete or renumber each document with a duplicate match number."""
    return match_numbers.build_repair_proposals(
        read_input(spark, data_dir, "match_details")
    )


def find_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of unused match numbers, which indicate missing files or numbers available for a repair."""
    return match_numbers.find_match_number_gaps(
        read_input(spark, data_dir, "match_details")
    )


def find_republished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate matches stored under different numbers, even when some balls were rescored."""
    deliveries = read_input(spark, data_dir, "deliveries")
    similar_pairs = find_similar_sets(
        deliveries,
        MATCH_NUMBER,
        BALL_FINGERPRINT_COLUMNS,
        REPUBLISHED_SIMILARITY_THRESHOLD,
    )
    return similar_pairs.toDF("first_number", "second_number", "similarity")


def audit_run_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balls whose run counts are unparseable or inconsistent."""
    return audits.find_run_count_errors(read_input(spark, data_dir, "deliveries"))


def audit_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matches whose recorded winner or tie disagrees with the ball-by-ball scores."""
    return audits.find_result_mismatches(
        *read_inputs(spark, data_dir, "match_details", "deliveries")
    )


def audit_unlisted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who bat or bowl in a match without being listed in the expected squad."""
    return audits.find_unlisted_players(
        *read_inputs(spark, data_dir, "deliveries", "match_players")
    )


def audit_fact_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery fact's row count with the number of balls bowled in each match."""
    return audits.reconcile_fact_row_counts(
        *read_inputs(spark, data_dir, "deliveries", "known_teams", "known_players")
    )


def flag_suspect_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank matches by the anomaly score of their ball-by-ball data, to prioritize manual review."""
    return rank_anomalous_matches(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )
