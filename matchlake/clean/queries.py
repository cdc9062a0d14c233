"""Clean layer jobs over the input tables in `data_dir`.

Jobs that write tables accept a `warehouse_dir`, which defaults to a new, empty warehouse.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit

from matchlake.clean import flatten, repairs
from matchlake.clean.matches import get_latest_matches
from matchlake.clean.spot_check import match_sheet
from matchlake.functions.json_values import json_as, json_text, with_parsed_json
from matchlake.functions.text import parse_signed_integer
from matchlake.operators.constraints import flag_nulls
from matchlake.operators.joins import with_child_row_counts
from matchlake.operators.unnest import unnest
from matchlake.raw import extracts
from matchlake.raw.balls import PLAYER_ROLES, RUN_COUNT_PATHS, extract_typed_balls
from matchlake.sources.inputs import (
    read_for_parsing,
    read_input,
    read_inputs,
    copy_inputs_to_warehouse,
)
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    DELIVERIES,
    DOCUMENT_KEY,
    MATCH_DETAILS,
    MATCH_NUMBER,
    MATCH_PLAYERS,
    RAW_MATCHES,
)

BALL_COLUMNS = (MATCH_NUMBER, "team_name", "over_no", *PLAYER_ROLES, *RUN_COUNT_PATHS)

REPAIRED_DETAILS = replace(
    MATCH_DETAILS,
    name="match_detail_repaired_tbl",
    columns={**MATCH_DETAILS.columns, "old_number": "bigint"},
)
REPAIRED_RAW = replace(
    RAW_MATCHES,
    name="match_raw_repaired_tbl",
    columns={**RAW_MATCHES.columns, "repair": "string"},
)


def clean_match_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten each raw document's header into the clean match table, with stage, result, winner and toss."""
    details_df = flatten.match_rows(read_input(spark, data_dir, "raw_matches"))
    return Warehouse(spark, warehouse_dir).replace(MATCH_DETAILS, details_df)


def list_squads(
    spark: SparkSession, data_dir: str, match_number: int | None = None
) -> DataFrame:
    """List each document's squads with their size, and whether the team is one of the two that played."""
    squads_df = flatten.explode_squads(
        extracts.filter_by_match_number(
            read_input(spark, data_dir, "raw_matches"), match_number
        )
    )
    is_playing = array_contains(
        json_as("info", "$.teams", "array<string>"), col("country")
    )
    return squads_df.select(
        *DOCUMENT_KEY,
        MATCH_NUMBER,
        "country",
        expr("greatest(size(squad), 0)").alias("players"),
        coalesce(is_playing, lit(False)).alias("is_playing"),
    ).distinct()


def spot_check_match(
    spark: SparkSession, data_dir: str, match_number: int | None = None
) -> DataFrame:
    """Show one match directly from the raw table, defaulting to the match number with the most documents."""
    raw_df = read_input(spark, data_dir, "raw_matches")
    if match_number is None:
        keys_df = (
            extracts.with_match_number(raw_df)
            .select(MATCH_NUMBER, *DOCUMENT_KEY)
            .distinct()
        )
        counts_df = (
            keys_df.filter(f"{MATCH_NUMBER} IS NOT NULL").groupBy(MATCH_NUMBER).count()
        )
        match_number = counts_df.selectExpr(
            f"min_by({MATCH_NUMBER}, struct(-count, {MATCH_NUMBER}))"
        ).first()[0]
    return match_sheet(raw_df, match_number)


def preview_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect each manual correction would have on the clean match table, or why it is a no-op."""
    return repairs.compute_correction_effects(
        *read_inputs(spark, data_dir, "match_details", "match_corrections")
    )


def repair_raw_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the raw JSON: delete duplicates, and update the match number or replace all of `info`."""
    raw_df, corrections_df = read_inputs(
        spark, data_dir, "raw_matches", "match_corrections"
    )
    repaired_df = Warehouse(spark, warehouse_dir).replace(
        REPAIRED_RAW, repairs.repair_documents(raw_df, corrections_df)
    )
    return with_parsed_json(repaired_df, "info").select(
        *DOCUMENT_KEY,
        extracts.match_number(),
        json_text("info", "$.event.name").alias("event_name"),
        json_text("info", "$.city").alias("city"),
        "repair",
    )
