"""Read whole JSON files from the landing folder, with name and modification time, using Spark's binaryFile source.

That source silently skips empty files and names that start with `_` or `.`. A load has to
account for every file, so the skipped files are looked up separately.
"""

import posixpath
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace

from matchlake.functions.dates import utc_from_micros
from matchlake.operators.joins import skew_safe_join, with_join_hint, union_all
from matchlake.session import setting
from matchlake.sources.filesystem import (
    FileMetadata,
    Location,
    list_source_files,
    literal_pattern,
)
from matchlake.sources.scratch import materialize, new_scratch_path

# Stores the original names and timestamps of files landed from an upload log. Object stores cannot set a
# file's modification time, and an uploaded file name is not safe to use as a path.
MANIFEST_DIR = "_manifest"
MANIFEST_SCHEMA = (
    "path string, upload_id bigint, file_name string, modified_ts timestamp_ntz"
)

_FILE_METADATA_SCHEMA = pa.schema(
    {"path": pa.string(), "file_bytes": pa.int64(), "micros": pa.int64()}
)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, which is the version visible in the landing folder."""
    return uploads.join(
        _get_last_upload_ids(uploads).selectExpr("last_upload_id AS upload_id"),
        "upload_id",
        "left_semi",
    )


def with_superseded(df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add a `superseded` flag that is true when `uploads` has a later upload with the same file name."""
    joined = skew_safe_join(df, _get_last_upload_ids(uploads), ["file_name"])
    return joined.selectExpr(*df.columns, "upload_id < last_upload_id AS superseded")


def list_landing(spark: SparkSession, folder: str, path: str = "") -> DataFrame:
    """Return (file_name, modified_ts, file_bytes) for each file that `read_landing` would read, without its content."""
    return _files(spark, folder, path).drop("content")


def read_landing(spark: SparkSession, folder: str, path: str = "") -> DataFrame:
    """Recursively read `folder`, which may also be a single file, as one (file_name, modified_ts, content) row per file.

    `file_name` is the path relative to `folder`, unless the file was landed from an upload log. If `path` is given, only
    that file or subfolder is listed and read. Files are listed at call time, so a retried task reads the same files.
    """
    return _files(spark, folder, path).drop("file_bytes")


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which scans pack small files into partitions by roughly their actual size.

    Spark's default file open cost is 4 MB, so a load would run a task, and write a tiny file, for every 32 matches.
    """
    return setting(spark, "spark.sql.files.openCostInBytes", "128k")


def _get_last_upload_ids(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("file_name").agg(F.max("upload_id").alias("last_upload_id"))


def _files(spark: SparkSession, folder: str, path: str) -> DataFrame:
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"No landing folder at {folder}")
    if root.is_file():
        return _files(spark, *posixpath.split(folder))

    has_manifest = Location(spark, f"{folder}/{MANIFEST_DIR}/uploads").exists()
    uploads = spark.read.schema(MANIFEST_SCHEMA).parquet(
        *[f"{folder}/{MANIFEST_DIR}/uploads"] * has_manifest
    )
    subpaths = [path.rstrip("/")]
    if path:
        uploads = uploads.filter(
            (uploads.file_name == path)
            | uploads.file_name.startswith(f"{subpaths[0]}/")
        )
        manifest_paths = [
            row.path
            for row in get_latest_uploads(uploads).select("path").distinct().collect()
        ]
        if not manifest_paths and not Location(spark, f"{folder}/{path}").lies_in(root):
            raise FileNotFoundError(f"Nothing has landed at {path} in {folder}")
        subpaths = manifest_paths or subpaths
    files = _scan(spark, folder, subpaths)
    manifest = materialize(
        with_superseded(uploads.distinct(), uploads).drop("upload_id")
    )
    return (
        files.join(with_join_hint(manifest), "path", "left")
        .filter("superseded IS NOT TRUE")
        .select(
            coalesce("file_name", "path").alias("file_name"),
            coalesce("modified_ts", utc_from_micros("micros")).alias("modified_ts"),
            "file_bytes",
            col("content").cast("string"),
        )
    )


def _scan(spark: SparkSession, folder: str, subpaths: list[str]) -> DataFrame:
    """Return (path, file_bytes, micros, content) for every file under `subpaths`, with paths relative to `folder`."""
    root = Location(spark, folder)
    scan_paths = [f"{folder}/{subpath}" for subpath in subpaths]
    source = _read_binary_files(spark, scan_paths)
    scanned_files = source.selectExpr(
        "path",
        "length AS file_bytes",
        "unix_micros(modificationTime) AS micros",
        "content",
    )
    listed_files, listed_count = list_source_files(source)
    skipped_files = listed_files.join(
        source.selectExpr("_metadata.file_path AS uri"),
        _normalize_file_uri(listed_files),
        "left_anti",
    )
    empty_files = [
        Location.of_uri(spark, row.listed_uri).facts()
        for row in skipped_files.collect()
    ]
    dfs = [
        scanned_files,
        _create_metadata_df(spark, empty_files).withColumn("content", lit(b"")),
    ]

    manifest = Location(spark, f"{folder}/{MANIFEST_DIR}")
    locations = [Location(spark, scan_path) for scan_path in scan_paths]
    manifest_file_count = (
        manifest.file_count() if subpaths == [""] and manifest.exists() else 0
    )
    if (
        sum(location.file_count() for location in locations) - manifest_file_count
        > listed_count
    ):
        hidden_files = [
            file
            for location in locations
            for file in location.hidden_files()
            if not file.lies_in(manifest)
        ]
        dfs.append(_read_hidden_files(spark, hidden_files))
    relative_path = expr(f"substring(path, {len(root.facts().path.rstrip('/')) + 2})")
    return union_all(dfs).withColumn("path", relative_path)


def _read_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(literal_pattern, paths)))
    )


def _normalize_file_uri(listed_files: DataFrame) -> Column:
    """Build a join condition on normalized URIs, since a URI without a host may have one slash or three."""
    listed_uri, scanned_uri = (
        regexp_replace(uri, "^([^/]*):///", "$1:/")
        for uri in (listed_files.listed_uri, "uri")
    )
    return listed_uri == scanned_uri


def _create_metadata_df(spark: SparkSession, files: list[FileMetadata]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], _FILE_METADATA_SCHEMA)
    )


def _read_hidden_files(spark: SparkSession, hidden_files: list[Location]) -> DataFrame:
    """Read hidden files from numbered copies in scratch storage, since no Spark source opens them directly."""
    staging_dir = new_scratch_path(spark, "hidden")
    Location(spark, staging_dir).create_folder()
    Location(spark, staging_dir).remove_when_spark_exits()
    for index, file in enumerate(hidden_files):
        file.copy_to(Location(spark, f"{staging_dir}/{index}"))
    rows = [(str(index), *file.facts()) for index, file in enumerate(hidden_files)]
    metadata = spark.createDataFrame(
        rows, "number string, path string, file_bytes bigint, micros bigint"
    )
    contents = _read_binary_files(spark, [staging_dir]).selectExpr(
        "_metadata.file_name AS number", "content"
    )
    return metadata.join(contents, "number", "left").selectExpr(
        *_FILE_METADATA_SCHEMA.names, "coalesce(content, X'') AS content"
    )
