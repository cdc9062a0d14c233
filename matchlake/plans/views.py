"""Expose the warehouse tables as Spark SQL views for ad hoc queries."""

from pyspark.sql import DataFrame

from matchlake.functions.json_values import parse_plain_variant
from matchlake.functions.text import MISSING_TOKENS
from matchlake.quality.reports import INCOMPLETE_MATCHES, RULE_CHECKS
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.star.delivery_fact import CORRECTED_DELIVERY_FACT
from matchlake.star.grounds import GROUNDS, VENUE_ALIASES
from matchlake.star.match_fact import COMPLETE_MATCH_FACT, CORRECTED_MATCH_FACT
from matchlake.tables import (
    CLEAN_TABLES,
    DELIVERIES,
    RAW_MATCHES,
    ROOT_COLUMNS,
    STAR_TABLES,
)

_JSON_COLUMNS = (*ROOT_COLUMNS, "player_out_fielders")
_OPTIONAL_TABLES = (
    CORRECTED_MATCH_FACT,
    COMPLETE_MATCH_FACT,
    CORRECTED_DELIVERY_FACT,
    GROUNDS,
    VENUE_ALIASES,
)

# A wicket is repeated once per extra type on its ball, so deduplicate by keeping the first row.
WICKET_FIELDERS_SQL = f"""
    WITH mentions AS (
        SELECT *, row_number() OVER (
            PARTITION BY match_type_number, innings_no, over_no, ball_no, player_out, player_out_kind ORDER BY row_no
        ) AS mention_no
        FROM {DELIVERIES.name}
        WHERE player_out IS NOT NULL OR player_out_kind IS NOT NULL
    )
    SELECT match_type_number, innings_no, over_no, ball_no, row_no, player_out, player_out_kind,
           coalesce(place + 1, 0) AS fielder_no,
           CASE WHEN schema_of_variant(entry:name) = 'STRING' AND entry:name::string NOT IN {MISSING_TOKENS}
                THEN entry:name::string END AS fielder,
           to_json(entry:substitute) <=> 'true' AS is_substitute
    FROM mentions
    LATERAL VIEW OUTER posexplode(try_cast(player_out_fielders AS array<variant>)) AS place, entry
    WHERE mention_no = 1
"""


def create_view(table: Table, df: DataFrame) -> None:
    """Register `df` as a temporary view named after the table.

    JSON columns are parsed to variants, so paths such as `info:event.name::string` or
    `player_out_fielders:[0].name` can be queried. Invalid JSON becomes null.
    """
    variant_columns = {
        name: parse_plain_variant(name)
        for name in _JSON_COLUMNS
        if name in table.columns
    }
    df.withColumns(variant_columns).createOrReplaceTempView(table.name)


def create_views(warehouse: Warehouse) -> None:
    """Register temporary views of each table's current snapshot and of its quarantined rows (`<name>_quarantine`)."""
    for table in (
        RAW_MATCHES,
        *CLEAN_TABLES,
        *STAR_TABLES,
        *_OPTIONAL_TABLES,
        RULE_CHECKS,
        INCOMPLETE_MATCHES,
    ):
        create_view(table, warehouse.read(table))
        warehouse.read_quarantine(table).createOrReplaceTempView(
            f"{table.name}_quarantine"
        )
