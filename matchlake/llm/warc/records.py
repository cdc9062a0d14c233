"""Read and write WARC files as (header, block) rows, using Spark's text data source."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import Batches

register_pickle_by_value(__name__)

Fields = list[tuple[str, str]]

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_RECORD_DELIMITER = _BLANK_LINE + _VERSION_PREFIX
_CONTENT_LENGTH_RE = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_LINE_FOLDING_RE = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "header": pa.string(), "block": pa.binary()}
)


def parse_fields(header: str) -> tuple[str, Fields]:
    """Parse a WARC or HTTP header into its first line and its fields, preserving order and duplicates."""
    first_line, *lines = _LINE_FOLDING_RE.sub(" ", header).split("\n")
    parts = (line.partition(":") for line in lines)
    return first_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in parts if colon
    ]


def by_name(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_header(fields: dict[str, str | None], block: bytes) -> str:
    """Format a WARC header from the non-null fields and the block's Content-Length, escaping line breaks in values."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A") for line in field_lines
    )
    return "\r\n".join(["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}"])


def digest(data: bytes) -> str:
    """Return the digest of `data` in the conventional WARC format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return whether the `expected` Base32 or hex digest differs from that of `data`; False for unknown algorithms."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Buffer rows into Arrow record batches of roughly `_BATCH_BYTES` each."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row["header"]) + len(row["block"])
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write (header, block) rows to a new directory, as one WARC file per partition."""
    blank_line = _BLANK_LINE.decode()
    serialised = records.select(
        concat_ws(blank_line, "header", col("block").cast("string"))
    )
    serialised.write.text(output_dir, compression=compression, lineSep=blank_line)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one (file, header, block) row per record, streaming each file.

    Spark splits the input on the record delimiter, and Content-Length is used to reassemble blocks that contain
    the delimiter themselves. This is exact for gzipped files, which are not splittable. In a plain file, such a block
    can span two input splits; it is then returned as two rows, and `derive_records` reports it as truncated.
    """
    parts = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS part",
    )
    return parts.mapInArrow(_read_records, "file string, header string, block binary")


def _read_records(batches: Batches) -> Batches:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    records = (
        {"file": file, "header": header.decode(errors="replace"), "block": block}
        for (file, split_start), split_rows in groupby(rows, key=lambda row: row[:2])
        for header, block in _reassemble_records(
            (row[2] for row in split_rows), opens_file=split_start == 0
        )
    )
    return to_record_batches(records, _RECORD_SCHEMA)


def _reassemble_records(
    parts: Iterator[bytes], opens_file: bool
) -> Iterator[tuple[bytes, bytes]]:
    for index, part in enumerate(parts):
        header, _, block = (
            part if opens_file and not index else _VERSION_PREFIX + part
        ).partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_RE.search(header)
        content_length = int(length_match[1]) if length_match else len(block)
        block = bytearray(block)
        while (
            len(block) < content_length and (next_part := next(parts, None)) is not None
        ):
            # If the block itself starts with the version prefix, the delimiter consumed the blank line after the header.
            block += (
                _RECORD_DELIMITER if block or _BLANK_LINE in part else _VERSION_PREFIX
            ) + next_part
        yield header, bytes(block[:content_length])
