"""Write an upload log to a landing folder as individual files.

Spark has no sink that writes one file per row, so the tasks write through Arrow's file systems (local or
mounted folders, HDFS, S3, GCS and Azure).
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.sources.filesystem import Location
from matchlake.sources.landing import MANIFEST_DIR, MANIFEST_SCHEMA

register_pickle_by_value(__name__)

_UPLOADS_PER_SUBFOLDER = 4096


def land_uploads(uploads: DataFrame, folder: str) -> str:
    """Write each upload to `folder` as a separate file and return the folder.

    Contents are written without a shuffle. Readers of the folder see only the latest upload of each file name.
    Task retries are idempotent: each file is written to a temporary path and then moved to a deterministic one.
    """
    sanitized_suffix = "right(regexp_replace(file_name, '[^A-Za-z0-9.]', '-'), 80)"
    path_sql = f"concat(upload_id DIV {_UPLOADS_PER_SUBFOLDER}, '/', upload_id, '-', {sanitized_suffix}) AS path"
    files = uploads.selectExpr(
        path_sql, "upload_id", "file_name", "modified_ts", "content"
    )
    write_batches = partial(
        _write_files, Location(uploads.sparkSession, folder).arrow_uri()
    )
    files.mapInArrow(write_batches, MANIFEST_SCHEMA).write.mode("append").parquet(
        f"{folder}/{MANIFEST_DIR}/uploads"
    )
    return folder


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    temp_path = posixpath.join(root, MANIFEST_DIR, "unfinished", uuid.uuid4().hex)
    filesystem.create_dir(posixpath.dirname(temp_path))
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.create_dir(posixpath.join(root, posixpath.dirname(path)))
            filesystem.move(temp_path, posixpath.join(root, path))
        yield batch.drop_columns("content")
