"""Split file contents into documents and validate them for loading.

A valid file contains one strict JSON value: a document, or an array of documents numbered from 1. An
invalid file is rejected as a whole, with document number 0. An individual document is rejected unless
it has an object `meta`, a non-null `info` and an array `innings`. All of this runs in the task that
reads the file, without a shuffle.

Arrays are limited only by the maximum file size. A well-formed file with a single document that exceeds
Spark's parser limits (128 MB or 1,000 nesting levels) is rejected as `over_parser_limit`, not as malformed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    is_valid_utf8,
    isnotnull,
    sha2,
    when,
)

from matchlake.functions.json_values import (
    evaluate_once,
    exceeds_parser_limits,
    is_array_text,
    is_strict_json,
    json_source,
    json_type,
    mark_numbers_sql,
    parse_elements,
    unmark_numbers_sql,
)
from matchlake.sources.table import REASON_COLUMN
from matchlake.tables import ROOT_COLUMNS

_REJECT_REASON_SQL = """
    CASE WHEN file_fault IS NOT NULL THEN file_fault
         WHEN document_type != 'object' THEN 'not_object'
         WHEN meta_type != 'object' THEN 'bad_meta'
         WHEN info_type IN ('missing', 'null') THEN 'bad_info'
         WHEN innings_type != 'array' THEN 'bad_innings' END
"""

# Spark round-trips JSON numbers through a double, which cannot represent this many digits or such a large exponent.
_HAS_LONG_NUMBER_SQL = r"content RLIKE r'\d(?:[\d.]{16}|[eE][+-]?\d{3,}+[\s,\]}])' AND is_valid_utf8(content)"


def content_hash() -> Column:
    """Return the SHA-256 hash of `content`, which identifies a file version."""
    return sha2("content", 256)


def with_json_validity(files: DataFrame) -> DataFrame:
    """Add an `is_valid` flag that is true when `content` is exactly one strict JSON value."""
    is_json = is_strict_json("content") | exceeds_parser_limits("content")
    return files.withColumn(
        "is_valid", evaluate_once(is_valid_utf8("content") & is_json)
    )


def split_documents(files: DataFrame) -> DataFrame:
    """Return one row per document or invalid file, with `doc_no`, `document`, root field types and a reject `reason`."""
    return _explode_documents(files, texts=array())


def to_raw_rows(files: DataFrame, *keep: str) -> DataFrame:
    """Convert (file_name, modified_ts, content) rows to raw table rows. Rejected rows have a non-null `reason`."""
    hashed_files = files.withColumns(
        {"stg_file_hashkey": content_hash(), "is_marked": expr(_HAS_LONG_NUMBER_SQL)}
    )
    marked_files = hashed_files.withColumn(
        "content", expr(f"if(is_marked, {mark_numbers_sql('content')}, content)")
    )
    json_texts = when(
        is_array_text("content"), from_json("content", "array<string>")
    ).otherwise(array("content"))
    documents = _explode_documents(
        marked_files, when(isnotnull("elements"), json_texts)
    )
    return documents.withColumn(
        "copied", from_json("text", "meta string, info string, innings string")
    ).select(
        col("file_name").alias("stg_file_name"),
        col("doc_no").alias("stg_file_row_number"),
        "stg_file_hashkey",
        col("modified_ts").alias("stg_modified_ts"),
        *map(_extract_root_json, ROOT_COLUMNS),
        REASON_COLUMN,
        *keep,
    )


def preview_documents(files: DataFrame) -> DataFrame:
    """Return the JSON types of each document's three root fields, for inspecting files before loading."""
    documents = split_documents(
        files.withColumn("file_bytes", expr("bigint(octet_length(content))"))
    )
    type_columns = [f"{root}_type" for root in ROOT_COLUMNS]
    return documents.filter("doc_no > 0").select(
        "file_name", "doc_no", "modified_ts", "file_bytes", *type_columns
    )


def _extract_root_json(root: str) -> Column:
    """Extract a root field as JSON text. Copying its tokens is several times faster than serializing its variant."""
    root_json_sql = (
        f"if(is_marked, {unmark_numbers_sql(f'copied.{root}')}, copied.{root})"
    )
    is_container = col(f"{root}_type").isin("object", "array")
    return (
        when(is_container, expr(root_json_sql))
        .otherwise(json_source("document", f"$.{root}"))
        .alias(root)
    )


def _explode_documents(files: DataFrame, texts: Column) -> DataFrame:
    """Explode each file into documents. `texts` supplies the `text` column and may reference the parsed `elements`."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    file_error = (
        when(isnotnull("elements"), None)
        .when(expr(r"content RLIKE r'^[ \t\r\n]*\z'"), "empty")
        .when(
            is_valid_utf8("content") & exceeds_parser_limits("content"),
            "over_parser_limit",
        )
        .otherwise("malformed")
    )
    parsed_files = files.withColumn(
        "elements",
        evaluate_once(when(is_valid_utf8("content"), parse_elements("content"))),
    )
    document_arrays = parsed_files.select(
        *passthrough_columns,
        file_error.alias("file_fault"),
        expr("coalesce(elements, array(NULL))").alias("document"),
        coalesce(texts, array()).alias("text"),
    )
    documents = document_arrays.selectExpr(
        *passthrough_columns,
        "file_fault",
        "size(document) AS documents_in_file",
        "posexplode(arrays_zip(document, text)) AS (index, part)",
    ).selectExpr(
        *passthrough_columns,
        "file_fault",
        "documents_in_file",
        "if(file_fault IS NULL, index + 1, 0) AS doc_no",
        "part.*",
    )
    type_columns = {
        f"{root}_type": json_type("document", f"$.{root}") for root in ROOT_COLUMNS
    }
    typed_documents = documents.withColumns(
        {"document_type": json_type("document"), **type_columns}
    )
    return typed_documents.withColumn(REASON_COLUMN, expr(_REJECT_REASON_SQL)).drop(
        "file_fault", "document_type"
    )
