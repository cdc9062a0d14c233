"""Landing and raw layer jobs over the input tables in `data_dir`.

Jobs that write take a `warehouse_dir`; if it is omitted, they use a new, empty warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, json_array_length, max_by

from matchlake.operators.joins import skew_safe_join
from matchlake.quality.checks import union_with_labels
from matchlake.raw import (
    balls,
    documents,
    extracts,
    loading,
    malformed,
    structure,
    unreadable,
)
from matchlake.sources.inputs import (
    land_input_files,
    read_for_parsing,
    read_input,
    copy_inputs_to_warehouse,
)
from matchlake.sources.landing import get_latest_uploads, list_landing, read_landing
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import (
    DOCUMENT_KEY,
    LINEAGE_COLUMNS,
    MATCH_NUMBER,
    RAW_MATCHES,
    ROOT_COLUMNS,
)


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, modification time and size of every file in the landing folder, including empty files."""
    return list_landing(spark, land_input_files(spark, data_dir))


def scan_landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the landed files before loading, checking whether each document has its three root fields."""
    return documents.preview_documents(
        get_latest_uploads(read_for_parsing(spark, data_dir, "landed_files"))
    )


def query_landed_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the root fields and lineage of landed documents in place, for the whole folder and for its latest file."""
    folder = land_input_files(spark, data_dir)
    landed_documents = documents.split_documents(
        get_latest_uploads(read_for_parsing(spark, data_dir, "landed_files"))
    )
    latest_file = (
        landed_documents.filter("doc_no > 0")
        .agg(max_by("file_name", "upload_id"))
        .first()[0]
    )
    paths = (
        {"folder": ""} if latest_file is None else {"folder": "", "file": latest_file}
    )
    results = {
        kind: loading.read_landed_documents(spark, folder, path).select(
            *LINEAGE_COLUMNS, *ROOT_COLUMNS
        )
        for kind, path in paths.items()
    }
    return union_with_labels(results, "path_kind")


def load_raw_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bulk-load the landing folder into the raw table with file lineage, skipping invalid input."""
    files = read_landing(spark, land_input_files(spark, data_dir))
    raw = loading.load_files(Warehouse(spark, warehouse_dir), files)
    return raw.withColumn("innings_count", json_array_length("innings"))


def report_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every upload or document that cannot be loaded, with its reject reason."""
    return loading.build_reject_history(
        read_for_parsing(spark, data_dir, "landed_files")
    )


def locate_json_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line and position of the first syntax error in each malformed upload."""
    return malformed.find_syntax_errors(
        read_for_parsing(spark, data_dir, "landed_files")
    )


def salvage_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover documents from truncated or slightly malformed files to reduce manual repair."""
    return malformed.salvage(
        get_latest_uploads(read_for_parsing(spark, data_dir, "landed_files"))
    )


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed files against the raw table, reporting missing, changed and failing files."""
    files = get_latest_uploads(read_for_parsing(spark, data_dir, "landed_files"))
    return loading.reconcile_files(files, read_input(spark, data_dir, "raw_matches"))


def reload_changed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new, repaired and revised files into the raw table, and label each row as kept, replaced or added."""
    warehouse = Warehouse(spark, warehouse_dir)
    copy_inputs_to_warehouse(warehouse, data_dir, "raw_matches")
    before = warehouse.read(RAW_MATCHES)
    after = loading.reload_files(
        warehouse, get_latest_uploads(read_for_parsing(spark, data_dir, "landed_files"))
    )

    version_key = ["stg_file_name", "stg_file_hashkey"]
    old_versions = before.selectExpr(*version_key, "'kept' AS by_version").distinct()
    old_names = before.selectExpr("stg_file_name", "'replaced' AS by_name").distinct()
    joined = skew_safe_join(
        skew_safe_join(
            after.select(*LINEAGE_COLUMNS).distinct(), old_versions, version_key
        ),
        old_names,
        ["stg_file_name"],
    )
    return joined.selectExpr(
        *LINEAGE_COLUMNS, "coalesce(by_version, by_name, 'added') AS origin"
    )


def extract_match_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw document's file version and main match fields as typed columns."""
    return extracts.match_overview(read_input(spark, data_dir, "raw_matches"))


def extract_match_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the referee and the four umpires of each raw document."""
    return extracts.match_officials(read_input(spark, data_dir, "raw_matches"))


def lookup_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the teams, squads and innings of the matches referenced by corrections, for manual review."""
    corrections = read_input(spark, data_dir, "match_corrections")
    correction_counts = corrections.groupBy(MATCH_NUMBER).agg(
        count("*").alias("corrections")
    )
    return extracts.extract_match_documents(
        read_input(spark, data_dir, "raw_matches"), correction_counts
    )


def list_innings(
    spark: SparkSession, data_dir: str, match_number: int | None = None
) -> DataFrame:
    """List every innings in the raw documents with its over and ball counts, including forfeited innings."""
    innings = balls.unnest_innings(
        extracts.filter_by_match_number(
            read_for_parsing(spark, data_dir, "raw_matches"), match_number
        )
    )
    return innings.selectExpr(
        *DOCUMENT_KEY,
        "innings_no",
        MATCH_NUMBER,
        "team_name",
        "greatest(size(overs), 0) AS overs",
        "zeroifnull(aggregate(overs, 0L, (so_far, bowled) -> so_far + greatest(size(bowled.deliveries), 0))) AS balls",
    ).distinct()


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the raw documents per file version, with their types and frequencies."""
    return structure.path_profile(read_for_parsing(spark, data_dir, "raw_matches"))


def report_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are present in valid JSON but would silently become null when cast."""
    return unreadable.find_unparseable_values(
        read_for_parsing(spark, data_dir, "raw_matches")
    )


def diff_document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which JSON values changed between successive versions of a loaded document."""
    return structure.diff_revisions(read_input(spark, data_dir, "raw_matches"))
