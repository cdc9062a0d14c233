"""End-to-end pipelines over the input tables in `data_dir`, each returning a summary of what it wrote.

If `warehouse_dir` is omitted, a pipeline runs in a new, empty warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from matchlake.clean.layer import get_latest_versions
from matchlake.operators.constraints import TOO_WIDE_PREFIX
from matchlake.operators.joins import with_child_row_counts
from matchlake.plans import resumable, views
from matchlake.plans.tracing import trace_document_outcomes, get_document_states
from matchlake.raw.extracts import with_match_number
from matchlake.sources.inputs import (
    land_input_files,
    read_for_parsing,
    read_input,
    read_inputs,
    copy_inputs_to_warehouse,
)
from matchlake.sources.table import REASON_COLUMN
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    CLEAN_TABLES,
    DELIVERIES,
    DELIVERY_FACT,
    DOCUMENT_KEY,
    MATCH_DETAILS,
    MATCH_FACT,
    MATCH_NUMBER,
    MATCH_PLAYERS,
    RAW_MATCHES,
    SIDE_MEASURES,
    SIDE_COLUMNS,
)

_CLEAN_INPUTS = ("match_details", "match_players", "deliveries")


def sql_wicket_fielders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean deliveries as a SQL view with fielders as a variant column, and query each wicket's fielders."""
    views.create_view(DELIVERIES, read_input(spark, data_dir, "deliveries"))
    return spark.sql(views.WICKET_FIELDERS_SQL)


def resume_stopped_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stop a flattening run halfway, resume it, and count each document's rows in the four tables."""
    landing_dir = land_input_files(spark, data_dir)
    stopped_warehouse = Warehouse(spark, warehouse_dir)
    resumable.flatten_files(
        stopped_warehouse,
        landing_dir,
        "initial-load",
        stop_after=resumable.STAGED_MATCHES,
    )

    resumed_warehouse = Warehouse(spark, stopped_warehouse.root)
    resumable.flatten_files(resumed_warehouse, landing_dir, "initial-load")
    return with_child_row_counts(
        resumed_warehouse.read(RAW_MATCHES)
        .groupBy(*resumable.SOURCE_KEY)
        .agg(count("*").alias("raw_rows")),
        resumable.SOURCE_KEY,
        match_rows=resumed_warehouse.read(resumable.STAGED_MATCHES),
        player_rows=resumed_warehouse.read(resumable.STAGED_PLAYERS),
        delivery_rows=resumed_warehouse.read(resumable.STAGED_DELIVERIES),
    )
