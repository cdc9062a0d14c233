"""Streaming jobs backfilled from the input tables in `data_dir`. Each returns its table's final state.

If `warehouse_dir` is omitted, the job runs against a new, empty warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, json_array_length

from matchlake.operators.joins import skew_safe_join
from matchlake.raw.extracts import with_match_number
from matchlake.sources.inputs import (
    read_for_parsing,
    read_input,
    copy_inputs_to_warehouse,
)
from matchlake.sources.warehouse import Warehouse
from matchlake.star.dimensions import stored_id_column
from matchlake.streaming import deliveries, matches, uploads
from matchlake.streaming.batches import replay
from matchlake.tables import DELIVERY_ROW_KEY, MATCH_NUMBER, PLAYERS, RAW_MATCHES, TEAMS


def stream_load_raw(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest uploads into the raw table as they arrive, loading each file version exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        read_for_parsing(spark, data_dir, "landed_files"),
        ["upload_id"],
        uploads.load_versions,
        warehouse,
        parts=3,
    )
    return with_match_number(warehouse.read(RAW_MATCHES)).select(
        "stg_file_name",
        "stg_file_hashkey",
        "stg_file_row_number",
        MATCH_NUMBER,
        json_array_length("innings").alias("innings_count"),
    )


def stream_upload_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute hourly landing folder metrics: uploads, distinct files, bytes and invalid JSON uploads."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        read_for_parsing(spark, data_dir, "landed_files"),
        ["upload_id"],
        uploads.monitor_hours,
        warehouse,
    )
    return warehouse.read(uploads.UPLOAD_HOURS)


def stream_repair_delays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pair each malformed upload with the next valid upload of the same file, retaining unresolved failures."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        read_for_parsing(spark, data_dir, "landed_files"),
        ["upload_id"],
        uploads.track_repairs,
        warehouse,
    )
    return warehouse.read(uploads.UPLOAD_FAILURES)


def stream_upsert_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each match as raw documents arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    headers_df = read_input(spark, data_dir, "raw_matches").drop("innings")
    replay(headers_df, ["stg_file_hashkey"], matches.upsert_current, warehouse)
    return warehouse.read(matches.CURRENT_MATCHES)


def stream_duplicate_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record an alert as soon as a second document arrives with an existing match number."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        read_input(spark, data_dir, "match_details"),
        ["stg_file_hashkey"],
        matches.alert_on_duplicates,
        warehouse,
    )
    return warehouse.read(matches.DUPLICATE_ALERTS)


def stream_live_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the live score of each innings, handling late, duplicate and out-of-order delivery rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries_df = read_input(spark, data_dir, "deliveries").select(
        *deliveries.SCOREBOARD_INPUT_COLUMNS
    )
    replay(deliveries_df, DELIVERY_ROW_KEY, deliveries.keep_scores, warehouse)
    return warehouse.read(deliveries.SCOREBOARD)


def stream_delivery_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append deliveries to the fact table, add new teams and batters to the dimensions, and count rows per batter."""
    warehouse = Warehouse(spark, warehouse_dir)
    copy_inputs_to_warehouse(warehouse, data_dir, "known_teams", "known_players")
    deliveries_df = read_input(spark, data_dir, "deliveries").select(
        *deliveries.FACT_INPUT_COLUMNS
    )
    replay(deliveries_df, DELIVERY_ROW_KEY, deliveries.append_to_fact, warehouse)

    roles = deliveries.BATTING_ROLES
    counts_df = (
        warehouse.read(deliveries.LIVE_DELIVERY_FACT)
        .unpivot([], [f"{role}_id" for role in roles], "role", "player_id")
        .groupBy("player_id")
        .agg(
            *(expr(f"count_if(role = '{role}_id') AS rows_as_{role}") for role in roles)
        )
    )
    return skew_safe_join(
        counts_df.join(warehouse.read(PLAYERS), "player_id"),
        warehouse.read(TEAMS),
        ["team_id"],
    ).select(
        "team_name",
        "player_name",
        "player_id",
        stored_id_column(read_input(spark, data_dir, "known_players"), "player_id"),
        *(f"rows_as_{role}" for role in roles),
    )
