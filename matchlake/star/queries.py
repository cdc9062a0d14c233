"""Dimension and fact loads over the input tables in `data_dir`.

Jobs that write take a `warehouse_dir`; without one they start in a new, empty warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from matchlake.operators.joins import skew_safe_join, with_child_row_counts
from matchlake.raw.extracts import match_officials
from matchlake.sources.inputs import read_input, read_inputs, copy_inputs_to_warehouse
from matchlake.sources.scratch import materialize
from matchlake.sources.warehouse import Warehouse
from matchlake.star import dimensions, grounds, yearly
from matchlake.star.venue_aliases import resolve_venue_aliases
from matchlake.tables import (
    DELIVERY_FACT,
    DOCUMENT_KEY,
    MATCH_FACT,
    MATCH_NUMBER,
    SIDE_MEASURES,
    SIDE_COLUMNS,
    VENUES,
)

REFRESH_CUTOFF = datetime(2023, 1, 1)


def load_team_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fill the team dimension with every team that played or won."""
    teams = dimensions.load_teams(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "match_details")
    )
    return teams.select("team_name", "team_id")


def load_player_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fill the team dimension, and then the player dimension with one member per team and name."""
    warehouse = Warehouse(spark, warehouse_dir)
    teams = dimensions.load_teams(
        warehouse, read_input(spark, data_dir, "match_details")
    )
    players = dimensions.load_players(
        warehouse, read_input(spark, data_dir, "match_players")
    )
    return skew_safe_join(players, teams, ["team_id"]).select(
        "team_name", "player_name", "player_id", "team_id"
    )


def load_date_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with calendar attributes for each match start date."""
    return dimensions.load_dates(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "match_details")
    )


def load_match_type_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the match format dimension."""
    match_types = dimensions.load_match_types(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "match_details")
    )
    return match_types.select("match_type", "match_type_id")


def load_venue_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the venue dimension with short names and cities, filling missing cities from other matches."""
    venues = dimensions.load_venues(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "match_details")
    )
    return venues.select("venue_name", "city", "venue_id")


def load_referee_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the referee dimension with one row per official and role."""
    officials = match_officials(read_input(spark, data_dir, "raw_matches"))
    referees = dimensions.load_referees(Warehouse(spark, warehouse_dir), officials)
    return referees.select("referee_name", "referee_type", "referee_id")


def extend_player_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new teams and players to the stored dimensions, preserving existing ids."""
    warehouse = Warehouse(spark, warehouse_dir)
    copy_inputs_to_warehouse(warehouse, data_dir, "known_teams", "known_players")
    squads = dimensions.squad_members(read_input(spark, data_dir, "match_players"))
    teams = dimensions.add_teams(warehouse, squads)
    players = skew_safe_join(
        dimensions.add_players(warehouse, squads), teams, ["team_id"]
    )
    stored_id = dimensions.stored_id_column(
        read_input(spark, data_dir, "known_players"), "player_id"
    )
    return players.select("player_id", stored_id, "team_id", "team_name", "player_name")


def extend_venue_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new venues to the stored dimension, preserving existing ids and manually maintained attributes."""
    warehouse = Warehouse(spark, warehouse_dir)
    copy_inputs_to_warehouse(warehouse, data_dir, "known_venues")
    venues = dimensions.load_venues(
        warehouse, read_input(spark, data_dir, "match_details")
    )
    stored_id = dimensions.stored_id_column(
        read_input(spark, data_dir, "known_venues"), "venue_id"
    )
    return venues.select("venue_id", stored_id, *venues.drop("venue_id").columns)


def merge_venue_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue to its canonical ground, resolving spelling variants, sponsor names and renamed cities."""
    return resolve_venue_aliases(
        read_input(spark, data_dir, "match_details"),
        read_input(spark, data_dir, "known_venues"),
    )


def refresh_fact_years(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Refresh the yearly deliveries from files modified since `cutoff`, rewriting only the affected partitions."""
    warehouse = Warehouse(spark, warehouse_dir)
    details, deliveries = read_inputs(spark, data_dir, "match_details", "deliveries")
    if not warehouse.has(yearly.YEARLY_DELIVERIES):
        yearly.refresh_year_partitions(warehouse, details, deliveries, before=cutoff)
    rewritten_years = yearly.refresh_year_partitions(
        warehouse, details, deliveries, since=cutoff
    )
    return (
        warehouse.read(yearly.YEARLY_DELIVERIES)
        .groupBy("event_year")
        .agg(
            count_distinct(MATCH_NUMBER).alias("matches"),
            count("*").alias("delivery_rows"),
            count_if(expr(yearly.modified_since(cutoff))).alias("added_rows"),
        )
        .withColumn("rewritten", col("event_year").isin(rewritten_years))
    )
