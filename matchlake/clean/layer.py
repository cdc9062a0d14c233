"""Full and incremental loads of the three clean tables from raw documents and corrections.

Keys are repaired once, before flattening, so players and deliveries inherit the corrected match number. If a
document's match number is null or duplicated after repair, the entire document is quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from matchlake.clean.flatten import delivery_rows, match_rows, player_rows
from matchlake.clean.repairs import repair_documents
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.constraints import flag_nulls
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.versions import deduplicate_by_key
from matchlake.operators.wide_rows import annotate_few, fetch_few
from matchlake.raw.extracts import with_match_number
from matchlake.sources.scratch import materialize
from matchlake.sources.table import REASON_COLUMN
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    CORRECTIONS,
    DELIVERIES,
    DOCUMENT_KEY,
    LINEAGE_COLUMNS,
    MATCH_DETAILS,
    MATCH_NUMBER,
    MATCH_PLAYERS,
    PENDING_MATCHES,
)


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the lineage columns and `info` of the documents in the latest version of each file."""
    versions = raw.select(*LINEAGE_COLUMNS, "info").dropna(
        subset=["stg_file_name", "stg_modified_ts"]
    )
    timestamp_bounds = (
        F.min("stg_modified_ts").alias("first_ts"),
        F.max("stg_modified_ts").alias("last_ts"),
    )
    revised_files = (
        versions.groupBy("stg_file_name")
        .agg(*timestamp_bounds)
        .filter("first_ts < last_ts")
        .drop("first_ts")
    )
    with_last_ts = annotate_few(versions, revised_files, ["stg_file_name"])
    return with_last_ts.filter("last_ts IS NULL OR stg_modified_ts = last_ts").drop(
        "last_ts"
    )


def build_repaired_headers(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return lineage, repaired `info`, match number and quarantine `reason` per document, without reading the large `innings` column."""
    repaired = materialize(
        with_match_number(repair_documents(get_latest_versions(raw), corrections))
    )
    reason_sql = f"CASE WHEN {MATCH_NUMBER} IS NULL THEN 'null_{MATCH_NUMBER}' WHEN holders > 1 THEN 'shared_number' END"
    duplicate_keys = (
        repaired.groupBy(MATCH_NUMBER)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return annotate_few(repaired, duplicate_keys, [MATCH_NUMBER]).select(
        *repaired.columns, expr(reason_sql).alias(REASON_COLUMN)
    )


def get_accepted_innings(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the final match number and `innings` column of every accepted document.

    Nearly all documents are accepted unchanged. Duplicate, superseded, repaired and quarantined documents are
    annotated with their status map-side, and only duplicates of accepted documents are sorted for deduplication.
    """
    documents = raw.select(*DOCUMENT_KEY, "info", "innings").dropna(
        subset=list(DOCUMENT_KEY)
    )
    accepted = headers.filter(f"{REASON_COLUMN} IS NULL").selectExpr(
        *DOCUMENT_KEY, f"{MATCH_NUMBER} AS accepted_as", "repair"
    )
    statuses = (
        documents.groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("copies"))
        .join(accepted, list(DOCUMENT_KEY), "left")
    )
    exceptions = statuses.filter("copies > 1 OR repair IS DISTINCT FROM 'none'").drop(
        "repair"
    )
    valid_documents = annotate_few(documents, exceptions, DOCUMENT_KEY).filter(
        "copies IS NULL OR accepted_as IS NOT NULL"
    )
    unique_documents = with_match_number(
        valid_documents.filter("copies IS NULL OR copies = 1")
    )
    deduplicated = deduplicate_by_key(
        valid_documents.filter("copies > 1"), DOCUMENT_KEY
    ).select("accepted_as", "innings")
    return unique_documents.select(
        coalesce("accepted_as", MATCH_NUMBER).alias(MATCH_NUMBER), "innings"
    ).union(deduplicated)


def overwrite_clean_tables(
    warehouse: Warehouse, headers: DataFrame, innings: DataFrame
) -> None:
    """Overwrite the clean tables from the outputs of `build_repaired_headers` and `get_accepted_innings`."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DELIVERIES, _build_deliveries(innings)),
        lambda: warehouse.replace(MATCH_PLAYERS, _build_match_players(headers)),
        lambda: warehouse.replace(MATCH_DETAILS, match_rows(headers, REASON_COLUMN)),
    )


def update_clean_tables(
    warehouse: Warehouse, raw: DataFrame, corrections: DataFrame
) -> None:
    """Incrementally update an existing clean layer with new corrections and new or revised files in `raw`.

    New corrections are evaluated together with all existing ones, so the result does not depend on how they are
    batched. Only matches whose documents changed are flattened again and queued for the next star schema update.
    The match table and then the corrections are written last, so a partially failed update is safe to retry.
    """
    existing_corrections = warehouse.read(CORRECTIONS)
    new_corrections = materialize(
        CORRECTIONS.conform(corrections).join(
            existing_corrections, "correction_id", "left_anti"
        )
    )
    headers = materialize(
        build_repaired_headers(raw, existing_corrections.unionByName(new_corrections))
    )

    compare_columns = [*LINEAGE_COLUMNS, MATCH_NUMBER, REASON_COLUMN]
    combined = headers.select(*compare_columns).union(
        warehouse.read_with_quarantine(MATCH_DETAILS).select(*compare_columns)
    )
    diff_keys = (
        combined.groupBy(*compare_columns)
        .count()
        .filter("count = 1")
        .select(MATCH_NUMBER)
    )
    newly_repaired = headers.filter("repair != 'none'").join(
        new_corrections.select("new_number"), expr(f"{MATCH_NUMBER} = new_number")
    )
    affected_keys = materialize(
        diff_keys.union(newly_repaired.select(MATCH_NUMBER)).distinct()
    )
    upsert_keys = affected_keys.dropna()

    warehouse.append(PENDING_MATCHES, upsert_keys)
    changed_headers = skew_safe_join(headers, upsert_keys, [MATCH_NUMBER], "left_semi")
    innings = fetch_few(
        raw,
        changed_headers.filter(f"{REASON_COLUMN} IS NULL").select(
            *DOCUMENT_KEY, MATCH_NUMBER
        ),
        DOCUMENT_KEY,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            DELIVERIES, _build_deliveries(innings), clearing=upsert_keys
        ),
        lambda: warehouse.upsert(
            MATCH_PLAYERS, _build_match_players(changed_headers), clearing=upsert_keys
        ),
    )
    if affected_keys.filter(f"{MATCH_NUMBER} IS NULL").isEmpty():
        warehouse.upsert(
            MATCH_DETAILS,
            match_rows(changed_headers, REASON_COLUMN),
            clearing=upsert_keys,
        )
    else:
        # A quarantined document with a null match number has no upsert key, so overwrite the whole table.
        warehouse.replace(MATCH_DETAILS, match_rows(headers, REASON_COLUMN))
    warehouse.append(CORRECTIONS, new_corrections)


def _build_deliveries(innings: DataFrame) -> DataFrame:
    return flag_nulls(delivery_rows(innings), DELIVERIES.required)


def _build_match_players(headers: DataFrame) -> DataFrame:
    return flag_nulls(
        player_rows(headers.filter(f"{REASON_COLUMN} IS NULL")), MATCH_PLAYERS.required
    )
