"""Build an audit sheet from a match's raw documents for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchlake.clean.flatten import delivery_rows, player_rows
from matchlake.functions.json_values import json_as, json_text, with_parsed_json
from matchlake.operators.joins import union_all
from matchlake.operators.unnest import unnest
from matchlake.operators.versions import deduplicate_by_key
from matchlake.raw.balls import unnest_innings
from matchlake.raw.extracts import with_match_number
from matchlake.sources.scratch import materialize
from matchlake.sources.table import Table
from matchlake.tables import DELIVERIES, DOCUMENT_KEY, LINEAGE_COLUMNS, MATCH_NUMBER

_AUDIT_SHEET_TABLE = Table(
    "audit",
    "match_sheet",
    {
        MATCH_NUMBER: "bigint",
        **{name: LINEAGE_COLUMNS[name] for name in DOCUMENT_KEY},
        **dict.fromkeys(("section", "team_name", "player_name"), "string"),
        **{
            name: sql_type
            for name, sql_type in DELIVERIES.columns.items()
            if name != "row_no"
        },
    },
)


def match_sheet(raw_df: DataFrame, match_number: int | None) -> DataFrame:
    """Return the rows of every version of a match in four sections: team, player, innings and delivery.

    Rows that the clean layer would quarantine are included. An unknown match number returns no rows.
    """
    documents = materialize(
        deduplicate_by_key(
            with_match_number(raw_df).filter(col(MATCH_NUMBER) == lit(match_number)),
            DOCUMENT_KEY,
        )
    )
    teams_df = unnest(
        with_parsed_json(documents, "info"),
        json_as("info", "$.teams", "array<variant>"),
        "team_no",
        "team",
    )
    sections = {
        "team": teams_df.withColumn("team_name", json_text("team")),
        "player": player_rows(documents).withColumnRenamed("country", "team_name"),
        "innings": unnest_innings(documents),
        "delivery": delivery_rows(documents, *DOCUMENT_KEY),
    }
    return union_all(
        [
            _AUDIT_SHEET_TABLE.conform(df.withColumn("section", lit(name)))
            for name, df in sections.items()
        ]
    )
