"""Streaming jobs over uploads with the schema (upload_id, file_name, modified_ts, content)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, octet_length, window
from pyspark.sql.streaming import DataStreamWriter

from matchlake.functions.dates import whole_seconds_between
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_range_blocks,
    last_non_null,
    with_running_aggregates,
)
from matchlake.operators.versions import deduplicate_by_key
from matchlake.raw.documents import to_raw_rows, with_json_validity
from matchlake.raw.loading import FILE_VERSION_KEY, find_new_file_versions
from matchlake.sources.scratch import materialize
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.batches import (
    for_each_batch,
    build_key_range_filter,
    filter_to_batch_keys,
)
from matchlake.tables import RAW_MATCHES

_VOLUME_COLUMNS = {
    "uploads": "bigint",
    "total_bytes": "bigint",
    "invalid_uploads": "bigint",
}

FILE_HOURS = Table(
    "audit",
    "upload_file_hours",
    {"window_start": "timestamp_ntz", "file_name": "string", **_VOLUME_COLUMNS},
    merge_key=("window_start", "file_name"),
    sort_key="window_start",
)

UPLOAD_HOURS = Table(
    "audit",
    "upload_hours",
    {
        "window_start": "timestamp_ntz",
        "uploads": "bigint",
        "files": "bigint",
        "total_bytes": "bigint",
        "invalid_uploads": "bigint",
    },
    merge_key=("window_start",),
)

UPLOAD_VERDICTS = Table(
    "audit",
    "upload_verdicts",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "modified_ts": "timestamp_ntz",
        "is_valid": "boolean",
    },
    sort_key="file_name",
)

UPLOAD_FAILURES = Table(
    "audit",
    "upload_failures",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "repair_upload_id": "bigint",
        "delay_seconds": "bigint",
    },
    merge_key=("upload_id",),
)


def load_versions(uploads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each file version (file name and content) to the raw table or its quarantine exactly once.

    Uploads are deduplicated against the table itself, so the guarantee also holds after a bulk load.
    """

    def load_batch(batch_df: DataFrame) -> None:
        new_versions_df = find_new_file_versions(
            warehouse, batch_df, among=build_key_range_filter(batch_df, "file_name")
        )
        warehouse.append(
            RAW_MATCHES,
            to_raw_rows(deduplicate_by_key(new_versions_df, FILE_VERSION_KEY)),
        )

    return for_each_batch(uploads, load_batch)


def monitor_hours(uploads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain counts of uploads, distinct files, bytes and invalid uploads per one-hour tumbling window.

    Streaming aggregations do not support distinct counts, so the state holds one row per hour and file.
    The windows affected by each micro-batch are re-aggregated from those rows.
    """
    file_metrics_df = (
        with_json_validity(uploads)
        .groupBy(
            window("modified_ts", "1 hour").start.alias("window_start"), "file_name"
        )
        .agg(
            count("*").alias("uploads"),
            F.sum(octet_length("content")).alias("total_bytes"),
            count_if(~col("is_valid")).alias("invalid_uploads"),
        )
    )

    def upsert_hourly_metrics(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        file_hours_df = filter_to_batch_keys(
            warehouse.upsert(FILE_HOURS, batch_df), batch_df, "window_start"
        )
        sum_exprs = (F.sum(name).alias(name) for name in _VOLUME_COLUMNS)
        warehouse.upsert(
            UPLOAD_HOURS,
            file_hours_df.groupBy("window_start").agg(
                count("*").alias("files"), *sum_exprs
            ),
        )

    return for_each_batch(file_metrics_df, upsert_hourly_metrics)


def track_repairs(uploads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Record each invalid upload with its repair, the next valid upload of the same file name, once one exists.

    A repair can arrive before its failure or before an earlier repair, so every validation result is
    stored and the pairing is recomputed for the file names in each micro-batch.
    """

    def upsert_failures(batch_df: DataFrame) -> None:
        validations_df = filter_to_batch_keys(
            warehouse.append(UPLOAD_VERDICTS, with_json_validity(batch_df)),
            batch_df,
            "file_name",
        )
        failed_files_df = (
            validations_df.filter("NOT is_valid").select("file_name").distinct()
        )
        warehouse.upsert(
            UPLOAD_FAILURES,
            _pair_with_repairs(
                skew_safe_join(
                    validations_df, failed_files_df, ["file_name"], "left_semi"
                )
            ),
        )

    return for_each_batch(uploads, upsert_failures)


def _pair_with_repairs(validations_df: DataFrame) -> DataFrame:
    newest_first = [desc("upload_id")]
    next_valid_upload = last_non_null(
        expr("if(is_valid, struct(upload_id, modified_ts), NULL)")
    )
    paired_df = with_running_aggregates(
        with_range_blocks(validations_df.distinct(), newest_first),
        ["file_name"],
        newest_first,
        repair=next_valid_upload,
    )
    return paired_df.filter("NOT is_valid").select(
        "upload_id",
        "file_name",
        col("repair.upload_id").alias("repair_upload_id"),
        whole_seconds_between("modified_ts", "repair.modified_ts").alias(
            "delay_seconds"
        ),
    )
