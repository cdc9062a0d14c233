"""Tests for derived WARC records. All responses, including the malformed ones, are synthetic."""

import gzip
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm.warc.derivatives import derive_records
from matchlake.llm.warc.pages import parse_html, parse_response, extract_page
from matchlake.llm.warc.records import (
    by_name,
    digest,
    format_header,
    parse_fields,
    read_warc,
    write_warc,
)
from tests.llm.support import documents, get_executed_plan

SCHEMA = "header string, block binary"
HTML_PAGE = """<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script><!-- <p>no</p> -->
<h1>Caf&eacute;</h1><p>one <b>t</b>wo < 3<br><a title="a>b" HREF='/x?a=1&amp;b=2'>link</a><img src=y.png>"""


def response(name, payload, *http_fields, **warc_fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Target-URI": f"https://example.com/{name}",
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
    }
    return format_header(fields | warc_fields, block), block


def test_extracts_visible_text_and_links():
    links = [{"tag": "a", "url": "/x?a=1&b=2"}, {"tag": "img", "url": "y.png"}]
    assert parse_html(HTML_PAGE) == ("A & B", "Café\none two < 3\nlink", links)


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", "<script>", "<a b='", "&#1", "1", "<"]
)
def test_parses_malformed_markup_in_linear_time(fragment):
    assert parse_html("start &#" + fragment * 100_000).text.startswith("start")


@given(
    st.sampled_from(["utf-8", "utf-7", "idna", "hex", "utf-16", "nonsense"]),
    st.binary(),
)
def test_extracts_page_from_arbitrary_bytes(charset, payload):
    fields = (
        f"Content-Type: text/html; charset={charset}",
        "Transfer-Encoding: chunked",
    )
    page, error = extract_page(
        parse_response(response("any", payload, *fields)[1]), 100
    )
    assert error is None and isinstance(page.text.encode(), bytes)


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    header, block = response(
        "a", HTML_PAGE.encode(), "Content-Type: text/html", "Vary: a", "Vary: b,\r\n c"
    )
    derived_df = derive_records(
        documents(
            spark, [(header, block)] * 2, SCHEMA, clashing=["problem", "record_id"]
        )
    )
    metadata, conversion, *duplicates = derived_df.collect()
    assert duplicates == [metadata, conversion] and "Exchange" not in get_executed_plan(
        derived_df
    )
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for row, record_type in ((metadata, "metadata"), (conversion, "conversion")):
        fields = by_name(parse_fields(row.header)[1])
        assert (fields["warc-type"], fields["warc-refers-to"]) == (
            record_type,
            "<urn:test:a>",
        )
        assert (fields["warc-target-uri"], fields["warc-date"]) == (
            "https://example.com/a",
            "2020-02-02T02:02:02Z",
        )
        assert fields["warc-block-digest"] == digest(row.block.encode())
        assert int(fields["content-length"]) == len(row.block.encode())
        assert row.source_digest == digest(HTML_PAGE.encode()) and row.problem is None
    assert f"WARC-Concurrent-To: {conversion.record_id}" in metadata.header
    assert conversion.block == "Café\none two < 3\nlink"
    parsed_metadata = json.loads(metadata.block)
    assert (
        list(map(tuple, parsed_metadata["warc"]["fields"])) == parse_fields(header)[1]
    )
    assert parsed_metadata["http"]["fields"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]


def test_edge_case_responses(spark):
    compressed = gzip.compress(b"<p>packed")
    gzip_header = "Content-Encoding: gzip"
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    rows = [
        response("chunked", chunked, gzip_header, "Transfer-Encoding: chunked"),
        response("latin", b"<meta charset=iso-8859-1>caf\xe9"),
        response("plain", b"a <b>", "Content-Type: text/plain"),
        response("empty", b""),
        response("long", b"<p>word" * 100_000),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("unzipped", b"not gzip", gzip_header),
        response("bomb", gzip.compress(b" " * 5000), gzip_header),
        response("altered", b"text", **{"WARC-Payload-Digest": digest(b"other")}),
        (response("null", b"text")[0], None),
        response("request", b"", **{"WARC-Type": "request"}),
        (None, b"no header"),
    ]
    derived_rows = derive_records(
        documents(spark, rows, SCHEMA), max_inflated_bytes=1000
    ).collect()
    texts = {
        row.refers_to: row.block
        for row in derived_rows
        if row.record_type == "conversion"
    }
    assert {
        row.refers_to[10:-1]: (row.problem, texts.get(row.refers_to))
        for row in derived_rows
    } == {
        "chunked": (None, "packed"),
        "latin": (None, "café"),
        "plain": (None, "a <b>"),
        "empty": (None, ""),
        "long": (None, "\n".join(["word"] * 100_000)),
        "image": ("not_text", None),
        "unzipped": ("undecodable", None),
        "bomb": ("inflates_too_far", None),
        "altered": ("digest_mismatch", "text"),
        "null": ("truncated", ""),
    }


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip(spark, tmp_path, compression):
    nested_record = b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    blocks = [
        bytes(range(256)),
        b"",
        nested_record * 2,
        b"ends in a blank line\r\n\r\n",
        b"\r\n",
        b"",
    ]
    records = [
        (format_header({"WARC-Type": "resource"}, block), block) for block in blocks
    ]
    write_warc(
        documents(spark, records, SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        compression,
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    content = (
        gzip.decompress(part_file.read_bytes())
        if compression == "gzip"
        else part_file.read_bytes()
    )
    assert content == b"".join(
        b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block) for header, block in records
    )
    assert [
        (row.header, row.block)
        for row in read_warc(spark, str(tmp_path / "out")).collect()
    ] == records


def test_reads_crawl_with_one_gzip_member_per_record(spark, tmp_path):
    records = [response(name, name.encode()) for name in ("a", "b", "cut")]
    members = [
        b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block) for header, block in records
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*members[:2], members[2][:-5]]))
    )
    conversions_df = derive_records(read_warc(spark, str(tmp_path))).filter(
        "record_type = 'conversion'"
    )
    assert [(row.block, row.problem) for row in conversions_df.collect()] == [
        ("a", None),
        ("b", None),
        ("cu", "truncated"),
    ]


def test_empty_table(spark):
    assert derive_records(documents(spark, [], SCHEMA)).count() == 0
