"""Incremental dimension loads.

Every load appends only the members missing from its dimension, with surrogate keys greater than any in
use. Initial and incremental loads are the same idempotent operation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, year

from matchlake.functions.dates import calendar_attributes
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    BLOCK_COLUMN,
    with_running_aggregates,
    running_sum,
)
from matchlake.operators.surrogate_keys import highest_id, with_surrogate_keys
from matchlake.raw.extracts import OFFICIAL_PATHS
from matchlake.sources.table import REASON_COLUMN, Table
from matchlake.sources.warehouse import Warehouse
from matchlake.star.venues import venue_members
from matchlake.tables import DATES, MATCH_TYPES, PLAYERS, REFEREES, TEAMS, VENUES

# Returns the dimension rows that a fact may reference.
MemberProvider = Callable[[Table], DataFrame]

TEAM_PLAYER_KEY = ("team_name", "player_name")

# Quarantine-only table, needed because the player dimension has no team name column.
PLAYERS_WITHOUT_TEAM = Table(
    "consumption", "player_without_team", dict.fromkeys(TEAM_PLAYER_KEY, "string")
)


def add_members(
    warehouse: Warehouse,
    dimension: Table,
    members: DataFrame,
    above: Column | None = None,
) -> DataFrame:
    """Append the new, distinct `members` with non-null keys, assigning ids greater than the stored ids and `above`."""
    (id_column,) = dimension.key
    existing = warehouse.read(dimension)
    id_offset = (
        highest_id(existing, id_column)
        if above is None
        else greatest(highest_id(existing, id_column), above)
    )
    new_members = _find_new_members(dimension, existing, members)
    return warehouse.append(
        dimension,
        with_surrogate_keys(new_members, dimension.member_key, id_column, id_offset),
    )


def add_teams(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Append new teams, without reusing team ids that orphaned player rows still reference."""
    return add_members(
        warehouse, TEAMS, teams, above=highest_id(warehouse.read(PLAYERS), "team_id")
    )


def add_players(warehouse: Warehouse, players: DataFrame) -> DataFrame:
    """Append the new (team_name, player_name) pairs of existing teams, using each team's smallest id."""
    teams = warehouse.read(TEAMS)
    existing = warehouse.read(PLAYERS)
    existing_ids = get_player_ids(
        existing.join(players, "player_name", "left_semi"), teams
    )
    new_players = (
        players.select(*TEAM_PLAYER_KEY)
        .distinct()
        .join(existing_ids, list(TEAM_PLAYER_KEY), "left_anti")
    )
    with_team_ids = skew_safe_join(
        new_players, get_team_ids(teams), ["team_name"], "inner"
    )
    with_player_ids = with_surrogate_keys(
        with_team_ids,
        PLAYERS.member_key,
        "player_id",
        above=highest_id(existing, "player_id"),
    )
    return warehouse.append(PLAYERS, with_player_ids)


def load_teams(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Load every team that played or won, including the placeholder winner so that every match has a winner id."""
    return add_teams(warehouse, team_members(details))


def load_players(warehouse: Warehouse, match_players: DataFrame) -> DataFrame:
    """Load the players of existing teams, and quarantine those whose team is unknown."""
    team_players = squad_members(match_players)
    unmatched = skew_safe_join(
        team_players, get_team_ids(warehouse.read(TEAMS)), ["team_name"], "left_anti"
    )
    players, _ = run_concurrently(
        warehouse.spark,
        lambda: add_players(warehouse, team_players),
        lambda: warehouse.replace(
            PLAYERS_WITHOUT_TEAM,
            unmatched.withColumn(REASON_COLUMN, lit("unknown_team")),
        ),
    )
    return players


def load_dates(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Load new match start dates, assigning consecutive ids in date order."""
    existing = warehouse.read(DATES)
    new_dates = _find_new_members(
        DATES, existing, details.selectExpr("event_date AS full_date")
    )
    ranked = with_running_aggregates(
        new_dates.withColumn(BLOCK_COLUMN, year("full_date")),
        [],
        ["full_date"],
        earlier=running_sum(lit(1)),
    )
    date_id = highest_id(existing, "date_id") + col("earlier") + 1
    return warehouse.append(
        DATES,
        ranked.withColumns({"date_id": date_id, **calendar_attributes("full_date")}),
    )


def load_match_types(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Load every match format."""
    return add_members(warehouse, MATCH_TYPES, details)


def load_venues(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Load venues by short name and city. Their other attributes are maintained manually and start as null."""
    return add_members(warehouse, VENUES, venue_members(details))


def load_referees(warehouse: Warehouse, officials: DataFrame) -> DataFrame:
    """Load each official once per role; both on-field umpires share the same role."""
    unpivoted = officials.unpivot(
        [], list(OFFICIAL_PATHS), "referee_type", "referee_name"
    )
    return add_members(
        warehouse,
        REFEREES,
        unpivoted.replace(["first_umpire", "second_umpire"], "umpire", "referee_type"),
    )


def team_members(details: DataFrame) -> DataFrame:
    """Return a `team_name` row for both teams and the winner of each match."""
    return details.selectExpr(
        "explode(array(first_team, second_team, winner)) AS team_name"
    )


def squad_members(match_players: DataFrame) -> DataFrame:
    """Return the distinct (team_name, player_name) pairs of the clean player table."""
    return (
        match_players.select("country", "player_name").toDF(*TEAM_PLAYER_KEY).distinct()
    )


def get_team_ids(teams: DataFrame) -> DataFrame:
    """Return one id per team name, taking the smallest if the team has duplicates."""
    return teams.groupBy("team_name").agg(F.min("team_id").alias("team_id"))


def get_player_ids(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the smallest player id per (team_name, player_name), across all ids of that team."""
    with_team_names = skew_safe_join(players, teams, ["team_id"], "inner")
    return with_team_names.groupBy(*TEAM_PLAYER_KEY).agg(
        F.min("player_id").alias("player_id")
    )


def stored_id_column(previous_dim: DataFrame, id_column: str) -> Column:
    """Build the `stored_<id>` column: the id for members already in `previous_dim`, and null for newer ones."""
    return when(
        col(id_column) <= highest_id(previous_dim, id_column), col(id_column)
    ).alias(f"stored_{id_column}")


def _find_new_members(
    dimension: Table, existing: DataFrame, members: DataFrame
) -> DataFrame:
    natural_key = list(dimension.member_key)
    return (
        members.select(*natural_key)
        .dropna()
        .distinct()
        .join(existing, natural_key, "left_anti")
    )
