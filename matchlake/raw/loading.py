"""Load files into the raw table and reconcile the load status of each file.

`files` is a DataFrame of (file_name, modified_ts, content), as read from a landing folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from matchlake.operators.wide_rows import fetch_few
from matchlake.raw.documents import content_hash, split_documents, to_raw_rows
from matchlake.sources.landing import pack_small_files, read_landing, with_superseded
from matchlake.sources.scratch import materialize
from matchlake.sources.table import REASON_COLUMN
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import RAW_MATCHES

FILE_VERSION_KEY = ("file_name", "stg_file_hashkey")


def read_landed_documents(
    spark: SparkSession, landing_dir: str, path: str = ""
) -> DataFrame:
    """Read the documents of a landed file, subfolder or whole folder as raw table rows, without loading them.

    `reason` gives the reason a document would be rejected. Nothing outside `path` is listed or read.
    """
    return to_raw_rows(read_landing(spark, landing_dir, path)).filter(
        "stg_file_row_number > 0"
    )


def load_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the raw table with the documents in `files`. Rejected files and documents are quarantined."""
    with pack_small_files(files.sparkSession):
        return warehouse.replace(RAW_MATCHES, to_raw_rows(files))


def reload_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert new and changed files into the raw table, replacing existing rows with the same file name.

    A file with no valid documents is rejected and leaves its existing rows unchanged.
    """
    return warehouse.upsert(
        RAW_MATCHES, to_raw_rows(find_new_file_versions(warehouse, files))
    )


def reload_folder(warehouse: Warehouse, landing_dir: str, path: str = "") -> DataFrame:
    """Incrementally load a landing folder, or a single file or subfolder within it.

    Changes are detected by content hash, not by modification time, which copy tools often preserve.
    """
    with pack_small_files(warehouse.spark):
        return reload_files(warehouse, read_landing(warehouse.spark, landing_dir, path))


def find_new_file_versions(
    warehouse: Warehouse, files: DataFrame, among: Column | None = None
) -> DataFrame:
    """Return the file versions that have not already been loaded or rejected; only these need parsing.

    Versions are compared by name and hash, so the content of an unchanged file is never shuffled. `among` is a
    predicate on `file_name` that prunes the stored table; every row of `files` must satisfy it.
    """
    hashed_files = files.withColumn("stg_file_hashkey", content_hash())
    if not warehouse.has(RAW_MATCHES):
        return hashed_files
    stored_keys = _select_file_versions(
        warehouse.read_with_quarantine(RAW_MATCHES)
    ).filter(lit(True) if among is None else among)
    new_keys = (
        hashed_files.select(*FILE_VERSION_KEY)
        .distinct()
        .join(stored_keys.distinct(), list(FILE_VERSION_KEY), "left_anti")
    )
    return fetch_few(hashed_files, materialize(new_keys), FILE_VERSION_KEY)


def build_reject_history(uploads: DataFrame) -> DataFrame:
    """Return every rejected upload or document, flagging those superseded by a later upload."""
    rejects = split_documents(uploads).filter(f"{REASON_COLUMN} IS NOT NULL")
    return with_superseded(
        rejects.select("upload_id", "doc_no", "file_name", REASON_COLUMN), uploads
    )


def reconcile_files(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the load status of each file name: not_landed, loaded, failed, changed or pending."""
    # An empty array would produce no rows, so treat it as a blank file, which is rejected but still reported.
    hashed_files = files.withColumn("stg_file_hashkey", content_hash()).withColumn(
        "content", expr(r"if(content RLIKE r'^\s*\[\s*\]', '', content)")
    )
    landed = (
        split_documents(hashed_files)
        .groupBy(*FILE_VERSION_KEY)
        .agg(count_if(isnull(REASON_COLUMN)).alias("loadable_docs"))
    )
    loaded = (
        _select_file_versions(raw)
        .groupBy(*FILE_VERSION_KEY)
        .agg(count("*").alias("raw_rows"))
    )
    file_stats = (
        landed.join(loaded, list(FILE_VERSION_KEY), "full")
        .groupBy("file_name")
        .agg(
            F.sum("loadable_docs").alias("loadable_docs"),
            F.sum("raw_rows").alias("raw_rows"),
            expr("bool_or(loadable_docs IS NOT NULL AND raw_rows IS NOT NULL)").alias(
                "is_loaded"
            ),
        )
    )
    return file_stats.selectExpr(
        "file_name",
        """CASE WHEN loadable_docs IS NULL THEN 'not_landed'
                WHEN is_loaded THEN 'loaded'
                WHEN loadable_docs = 0 THEN 'failed'
                WHEN raw_rows > 0 THEN 'changed'
                ELSE 'pending' END AS status""",
        "zeroifnull(loadable_docs) AS loadable_docs",
        "zeroifnull(raw_rows) AS raw_rows",
    )


def _select_file_versions(raw: DataFrame) -> DataFrame:
    return raw.select("stg_file_name", "stg_file_hashkey").toDF(*FILE_VERSION_KEY)
