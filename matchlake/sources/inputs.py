"""Read the input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlake import tables
from matchlake.operators.concurrency import run_concurrently
from matchlake.sources.filesystem import Location
from matchlake.sources.scratch import new_scratch_path
from matchlake.sources.upload_log import land_uploads
from matchlake.sources.warehouse import Warehouse

INPUT_TABLES = {
    "landed_files": tables.UPLOADS,
    "raw_matches": tables.RAW_MATCHES,
    "match_corrections": tables.CORRECTIONS,
    "match_details": tables.MATCH_DETAILS,
    "match_players": tables.MATCH_PLAYERS,
    "deliveries": tables.DELIVERIES,
    "known_teams": tables.TEAMS,
    "known_players": tables.PLAYERS,
    "known_venues": tables.VENUES,
}

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name].ddl).parquet(_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table whose JSON text will be fully parsed.

    The uncompressed text is many times the size of its Parquet file, so a table too small to give every
    core a split is repartitioned first. Larger tables are parsed without a shuffle.
    """
    df = read_input(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        Location(spark, _path(data_dir, name)).size_in_bytes()
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def copy_inputs_to_warehouse(warehouse: Warehouse, data_dir: str, *names: str) -> None:
    """Copy the input tables that a job will modify into the warehouse, skipping any that already exist."""

    def copy_if_missing(name: str) -> None:
        if not warehouse.has(INPUT_TABLES[name]):
            warehouse.replace(
                INPUT_TABLES[name], read_input(warehouse.spark, data_dir, name)
            )

    run_concurrently(
        warehouse.spark, *(partial(copy_if_missing, name) for name in names)
    )


def land_input_files(spark: SparkSession, data_dir: str) -> str:
    """Write the upload log's files to a new landing folder and return its path."""
    return land_uploads(
        read_for_parsing(spark, data_dir, "landed_files"),
        new_scratch_path(spark, "landing"),
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
