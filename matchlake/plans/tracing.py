"""Document lineage: trace each landed document through the layers of a built warehouse."""

from pyspark.sql import DataFrame

from matchlake.operators.joins import skew_safe_join
from matchlake.sources.table import REASON_COLUMN
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    DOCUMENT_KEY,
    MATCH_DETAILS,
    MATCH_FACT,
    MATCH_NUMBER,
    RAW_MATCHES,
)


def trace_document_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the final match number, `fate` and `reason` of each document or invalid file in the last full build.

    `fate` is "rejected" (by the loader), "deleted" (by a correction), "quarantined" (by the clean layer),
    "incomplete" (quarantined by the match fact) or "in_fact".
    """
    loaded = warehouse.read_with_quarantine(RAW_MATCHES).selectExpr(
        *DOCUMENT_KEY, f"{REASON_COLUMN} AS load_reason"
    )
    cleaned = warehouse.read_with_quarantine(MATCH_DETAILS).selectExpr(
        *DOCUMENT_KEY,
        MATCH_NUMBER,
        f"{REASON_COLUMN} AS clean_reason",
        "true AS survived_repair",
    )
    incomplete = (
        warehouse.read_quarantine(MATCH_FACT)
        .select("match_id", REASON_COLUMN)
        .toDF(MATCH_NUMBER, "fact_reason")
    )
    return skew_safe_join(
        loaded.join(cleaned, list(DOCUMENT_KEY), "left"), incomplete, [MATCH_NUMBER]
    ).selectExpr(
        "stg_file_name",
        "stg_file_row_number",
        MATCH_NUMBER,
        """CASE WHEN load_reason IS NOT NULL THEN 'rejected'
                WHEN survived_repair IS NULL THEN 'deleted'
                WHEN clean_reason IS NOT NULL THEN 'quarantined'
                WHEN fact_reason IS NOT NULL THEN 'incomplete'
                ELSE 'in_fact' END AS fate""",
        f"coalesce(load_reason, clean_reason, fact_reason) AS {REASON_COLUMN}",
    )


def get_document_states(warehouse: Warehouse) -> DataFrame:
    """Return the match number and `state` ("in_fact" or "quarantined") of each document in the clean layer."""
    fact_matches = warehouse.read(MATCH_FACT).selectExpr(
        f"match_id AS {MATCH_NUMBER}", "true AS in_fact"
    )
    return skew_safe_join(
        warehouse.read_with_quarantine(MATCH_DETAILS), fact_matches, [MATCH_NUMBER]
    ).selectExpr(
        *DOCUMENT_KEY,
        MATCH_NUMBER,
        f"if({REASON_COLUMN} IS NULL AND in_fact, 'in_fact', 'quarantined') AS state",
    )
