"""Derive metadata and plain-text records from WARC responses, each linked to its source response."""

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import Batches
from matchlake.llm.warc.pages import (
    HttpResponse,
    parse_response,
    extract_page,
    decode_chunked_payload,
)
from matchlake.llm.warc.records import (
    by_name,
    is_digest_mismatch,
    digest,
    format_header,
    to_record_batches,
    parse_fields,
)
from matchlake.llm.words import to_valid_utf8

register_pickle_by_value(__name__)

_OUTPUT_COLUMNS = "record_type record_id refers_to target_uri source_digest block_digest problem header block".split()
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame, max_inflated_bytes: int = 1 << 28) -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each (header, block) response row, without a shuffle.

    The metadata record is JSON with all the response's WARC and HTTP fields, its digests, and the page title and links.
    The conversion record is the page's full visible text. Both reference the response in WARC-Refers-To, and the
    metadata references the conversion in WARC-Concurrent-To. In addition to the `header` and `block` that `write_warc`
    expects, each row has `record_type`, `record_id`, `refers_to`, `target_uri`, its own `block_digest`, the
    `source_digest` of the response payload, and a nullable `problem` code.

    Record ids are deterministic, so retries and duplicate input rows produce identical records. Other record types and
    null headers are skipped, and a null block is treated as empty. A response that is incomplete or fails a digest
    check is still converted, and flagged as `truncated` or `digest_mismatch`. Only the metadata record is emitted for
    a response that is `not_text`, `undecodable` or `inflates_too_far` (exceeds `max_inflated_bytes` when decompressed).
    """
    normalised = records.select(
        to_valid_utf8("header").alias("header"),
        expr("coalesce(binary(block), X'') AS block"),
    )
    responses = normalised.filter(
        col("header").rlike(r"(?im)^WARC-Type:\s*response\s*$")
    )
    return responses.mapInArrow(
        partial(_derive_batches, max_inflated_bytes),
        ", ".join(f"{name} string" for name in _OUTPUT_COLUMNS),
    )


def _derive_batches(max_inflated_bytes: int, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for header, block in zip(batch["header"], batch["block"], strict=True)
        for row in _derive_from_response(
            header.as_py(), block.as_py(), max_inflated_bytes
        )
    )
    return to_record_batches(
        rows, pa.schema(dict.fromkeys(_OUTPUT_COLUMNS, pa.string()))
    )


def _derive_from_response(
    header: str, block: bytes, max_inflated_bytes: int
) -> Iterator[dict]:
    version, warc_fields = parse_fields(header)
    source_fields = by_name(warc_fields)
    response = parse_response(block)
    block_digest = digest(block)
    page, extraction_error = extract_page(response, max_inflated_bytes)
    source_uuid = uuid.uuid5(uuid.NAMESPACE_URL, header + block_digest)
    common_columns = {
        "refers_to": source_fields.get("warc-record-id", f"<{source_uuid.urn}>"),
        "target_uri": source_fields.get("warc-target-uri"),
        "source_digest": source_fields.get("warc-payload-digest")
        or digest(response.payload),
        "problem": _detect_corruption(source_fields, block, block_digest, response)
        or extraction_error,
    }

    def build_record(
        record_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> dict:
        data = content.encode()
        row = {
            "record_type": record_type,
            "record_id": f"<{uuid.uuid5(source_uuid, record_type).urn}>",
            **common_columns,
        }
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": source_fields.get("warc-date", _UNKNOWN_DATE),
            "WARC-Target-URI": row["target_uri"],
            "WARC-Refers-To": row["refers_to"],
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
        }
        header = format_header(fields, data)
        return {
            **row,
            "block_digest": fields["WARC-Block-Digest"],
            "header": header,
            "block": content,
        }

    conversion = page and build_record(
        "conversion", "text/plain; charset=utf-8", page.text
    )
    metadata = {
        "warc": {
            "version": version,
            "fields": warc_fields,
            "block_digest": block_digest,
            "block_bytes": len(block),
        },
        "http": {"status_line": response.status_line, "fields": response.fields},
        "payload": {
            "digest": common_columns["source_digest"],
            "bytes": len(response.payload),
        },
        "page": page
        and {
            "title": page.title,
            "links": page.links,
            "text_digest": conversion["block_digest"],
        },
        "problem": common_columns["problem"],
    }
    metadata_json = json.dumps(metadata, ensure_ascii=False)
    yield build_record(
        "metadata",
        "application/json",
        metadata_json,
        conversion and conversion["record_id"],
    )
    if conversion:
        yield conversion


def _detect_corruption(
    source_fields: dict[str, str],
    block: bytes,
    block_digest: str,
    response: HttpResponse,
) -> str | None:
    if (
        "warc-truncated" in source_fields
        or source_fields.get("content-length", str(len(block))).lstrip("0")
        != f"{len(block) or ''}"
    ):
        return "truncated"
    expected_block_digest = source_fields.get("warc-block-digest")
    expected_payload_digest = source_fields.get("warc-payload-digest")
    block_mismatch = expected_block_digest != block_digest and is_digest_mismatch(
        expected_block_digest, block
    )
    # Crawlers differ in whether they hash the payload before or after transfer decoding, so accept either.
    payload_mismatch = is_digest_mismatch(
        expected_payload_digest, response.payload
    ) and is_digest_mismatch(expected_payload_digest, decode_chunked_payload(response))
    return "digest_mismatch" if block_mismatch or payload_mismatch else None
