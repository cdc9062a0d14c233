"""Streaming jobs over raw documents and clean match rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from matchlake.clean.flatten import match_rows
from matchlake.functions.json_values import json_integer, with_parsed_json
from matchlake.operators.constraints import flag_nulls
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.versions import latest_per_key
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.batches import for_each_batch, filter_to_batch_keys
from matchlake.tables import DOCUMENT_KEY, LINEAGE_COLUMNS, MATCH_NUMBER, RECENCY_ORDER

_NUMBERED_DOCUMENT_COLUMNS = {
    MATCH_NUMBER: "bigint",
    **{name: LINEAGE_COLUMNS[name] for name in DOCUMENT_KEY},
}

CURRENT_MATCHES = Table(
    "clean",
    "current_match",
    {
        **_NUMBERED_DOCUMENT_COLUMNS,
        "revision": "bigint",
        "event_name": "string",
        "city": "string",
        "winner": "string",
    },
    required=(MATCH_NUMBER,),
    merge_key=(MATCH_NUMBER,),
)

NUMBER_CLAIMS = Table(
    "audit",
    "number_claims",
    {**_NUMBERED_DOCUMENT_COLUMNS, "event_name": "string", "event_date": "date"},
    sort_key=MATCH_NUMBER,
)

DUPLICATE_ALERTS = Table(
    "audit",
    "duplicate_alerts",
    {
        MATCH_NUMBER: "bigint",
        "documents": "bigint",
        "without_event": "bigint",
        "first_seen": "timestamp_ntz",
        "clash_at": "timestamp_ntz",
        "dates_differ": "boolean",
    },
    merge_key=(MATCH_NUMBER,),
)


def upsert_current(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest document for each match and quarantine documents with a null match number.

    The streaming state holds the latest row per match number, so an older document can never overwrite it.
    """
    with_revision_df = with_parsed_json(raw, "meta").withColumn(
        "revision", json_integer("meta", "$.revision")
    )
    matches_df = match_rows(with_revision_df, "revision").select(
        *CURRENT_MATCHES.columns
    )
    # Group documents with a null match number by document key, so that all of them reach the quarantine table.
    fallback_key = when(isnull(MATCH_NUMBER), struct(*DOCUMENT_KEY))
    latest_df = latest_per_key(
        matches_df.withColumn("unnumbered", fallback_key),
        [MATCH_NUMBER, "unnumbered"],
        RECENCY_ORDER,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        unquarantined_df = batch_df.join(
            warehouse.read_quarantine(CURRENT_MATCHES), list(DOCUMENT_KEY), "left_anti"
        )
        warehouse.upsert(
            CURRENT_MATCHES, flag_nulls(unquarantined_df, CURRENT_MATCHES.required)
        )

    return for_each_batch(latest_df, upsert_batch)


def alert_on_duplicates(details: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert an alert for each match number shared by multiple documents, however far apart they arrive."""

    def upsert_alerts(batch_df: DataFrame) -> None:
        claims_df = warehouse.append(NUMBER_CLAIMS, batch_df.distinct())
        warehouse.upsert(
            DUPLICATE_ALERTS,
            _find_number_conflicts(
                filter_to_batch_keys(claims_df, batch_df, MATCH_NUMBER).distinct()
            ),
        )

    return for_each_batch(
        details.select(*NUMBER_CLAIMS.columns).filter(f"{MATCH_NUMBER} IS NOT NULL"),
        upsert_alerts,
    )


def _find_number_conflicts(claims_df: DataFrame) -> DataFrame:
    recency_key = struct(*RECENCY_ORDER)
    duplicates_df = (
        claims_df.groupBy(MATCH_NUMBER)
        .agg(
            count("*").alias("documents"),
            count_if(isnull("event_name")).alias("without_event"),
            F.min(recency_key).alias("first_claim"),
            expr("min(event_date) IS DISTINCT FROM max(event_date)").alias(
                "dates_differ"
            ),
        )
        .filter("documents > 1")
    )
    return (
        skew_safe_join(claims_df, duplicates_df, [MATCH_NUMBER], "inner")
        .filter(recency_key != col("first_claim"))
        .groupBy(*duplicates_df.columns)
        .agg(F.min("stg_modified_ts").alias("clash_at"))
        .withColumn("first_seen", col("first_claim.stg_modified_ts"))
    )
