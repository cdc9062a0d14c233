"""A pipeline that flattens landing files into tables and can be resumed after stopping at any point.

No separate checkpoint log is needed. Each step labels its write with the run id, so the commit marker
that makes a table visible also atomically records the step as complete.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from matchlake.clean.flatten import delivery_rows, match_rows, player_rows
from matchlake.raw.documents import to_raw_rows
from matchlake.raw.extracts import with_match_number
from matchlake.sources.landing import read_landing
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import DELIVERIES, MATCH_DETAILS, MATCH_PLAYERS, RAW_MATCHES

SOURCE_KEY = ("stg_file_name", "stg_file_row_number")

# Flattened tables before key repair and quarantine. Match numbers may not be unique, so rows keep their source key.
STAGED_MATCHES = replace(MATCH_DETAILS, layer="staged")
STAGED_PLAYERS = replace(MATCH_PLAYERS, layer="staged")
STAGED_DELIVERIES = replace(
    DELIVERIES,
    layer="staged",
    columns={
        **DELIVERIES.columns,
        **{name: RAW_MATCHES.columns[name] for name in SOURCE_KEY},
    },
)


def flatten_files(
    warehouse: Warehouse, landing_dir: str, run_id: str, stop_after: Table | None = None
) -> list[Table]:
    """Write the raw table and three staged tables, skipping those already committed by `run_id`.

    Returns the tables written by this call. If `stop_after` is given, stops once that table is committed.
    """

    def read_raw() -> DataFrame:
        return warehouse.read(RAW_MATCHES)

    steps = {
        RAW_MATCHES: lambda: to_raw_rows(read_landing(warehouse.spark, landing_dir)),
        STAGED_MATCHES: lambda: match_rows(read_raw()),
        STAGED_PLAYERS: lambda: player_rows(read_raw()),
        STAGED_DELIVERIES: lambda: delivery_rows(
            with_match_number(read_raw()), *SOURCE_KEY
        ),
    }
    written_tables = []
    for table, build_df in steps.items():
        if warehouse.label(table) != run_id:
            warehouse.replace(table, build_df(), label=run_id)
            written_tables.append(table)
        if table is stop_after:
            break
    return written_tables
