"""Diagnose and repair malformed JSON files. Spark filters for invalid files, so only those reach the Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, make_valid_utf8, udf

from matchlake.functions.json_syntax import first_error, repair_json
from matchlake.functions.json_values import json_integer, with_parsed_json
from matchlake.raw.documents import to_raw_rows, with_json_validity
from matchlake.sources.table import REASON_COLUMN
from matchlake.tables import MATCH_NUMBER, ROOT_COLUMNS

_REPAIRED_SCHEMA = "content string, repairs string, ends_inside_document boolean"


def find_syntax_errors(uploads: DataFrame) -> DataFrame:
    """Return the line and position of each upload's first JSON syntax error. Duplicate keys are not syntax errors."""
    first_error_udf = udf(
        first_error,
        "error_line bigint, error_position bigint, ends_early boolean",
        useArrow=True,
    )
    errors = _filter_invalid_files(uploads).select(
        "upload_id", "file_name", inline(array(first_error_udf("content")))
    )
    return errors.filter("error_line IS NOT NULL")


def salvage(files: DataFrame) -> DataFrame:
    """Repair invalid files and run the loader's standard validation on the result.

    Returns one row per document found, or one row with `doc_no` 0 for an unrecoverable file. `outcome` is
    "recovered", "partial" for a truncated final document missing its last balls, or "lost". A malformed
    document does not prevent recovery of the valid ones after it. The raw table is not modified, because
    loading a partial match requires manual review.
    """
    repair_udf = udf(
        lambda text: repair_json(text, ROOT_COLUMNS), _REPAIRED_SCHEMA, useArrow=True
    )
    repaired = _filter_invalid_files(files).select(
        "file_name", "modified_ts", inline(array(repair_udf("content")))
    )
    documents = to_raw_rows(
        repaired, "repairs", "ends_inside_document", "documents_in_file"
    )
    outcome_sql = f"""CASE WHEN {REASON_COLUMN} IS NOT NULL THEN 'lost'
                       WHEN ends_inside_document AND stg_file_row_number = documents_in_file THEN 'partial'
                       ELSE 'recovered' END"""
    return with_parsed_json(documents, header="info").select(
        col("stg_file_name").alias("file_name"),
        col("stg_file_row_number").alias("doc_no"),
        expr(outcome_sql).alias("outcome"),
        "repairs",
        json_integer("header", f"$.{MATCH_NUMBER}").alias(MATCH_NUMBER),
        *ROOT_COLUMNS,
    )


def _filter_invalid_files(files: DataFrame) -> DataFrame:
    return (
        with_json_validity(files)
        .filter("NOT is_valid")
        .withColumn("content", make_valid_utf8("content"))
    )
