"""Extract the page title, text and links from a raw HTTP response. Malformed input never raises."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.warc.records import Fields, by_name, parse_fields

register_pickle_by_value(__name__)

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<unseen>script|style|template|title)(?=[\s/>]) [^>]*+>? (?P<content>.*?) (?:</(?P=unseen)\s*>|\Z)
           | /?(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LINK_RE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{64,};?")
# The HTML elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)


class HttpResponse(NamedTuple):
    """A parsed HTTP response. `payload` is the raw, undecoded body, which is what a payload digest covers."""

    status_line: str
    fields: Fields
    payload: bytes


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[dict[str, str]]


def parse_response(block: bytes) -> HttpResponse:
    """Parse an HTTP response. If there is no status line, the whole block is treated as the payload."""
    if not block.startswith(b"HTTP/"):
        return HttpResponse("", [], block)
    header, payload = [*_HEADER_END_RE.split(block, maxsplit=1), b""][:2]
    return HttpResponse(*parse_fields(header.decode("latin-1")), payload)


def decode_chunked_payload(response: HttpResponse) -> bytes:
    """Decode chunked transfer encoding, falling back to the raw payload: crawlers often decode it but keep the header."""
    payload = response.payload
    chunks = []
    position = 0
    if "chunked" not in by_name(response.fields).get("transfer-encoding", "").lower():
        return payload
    while (size_match := _CHUNK_SIZE_RE.match(payload, position)) and (
        chunk_size := int(size_match[1], 16)
    ):
        position = size_match.end() + chunk_size
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if size_match else payload


def extract_page(
    response: HttpResponse, max_inflated_bytes: int
) -> tuple[Page | None, str | None]:
    """Return (page, None) for a response, or (None, error code) if no page can be extracted."""
    fields = by_name(response.fields)
    body = decode_chunked_payload(response)
    if fields.get("content-encoding", "").lower() not in ("", "identity"):
        try:
            body = zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(
                body, max_inflated_bytes + 1
            )
        except zlib.error:
            return None, "undecodable"
        if len(body) > max_inflated_bytes:
            return None, "inflates_too_far"
    sniffed_type = "application/octet-stream" if b"\0" in body[:512] else "text/html"
    content_type = fields.get("content-type", sniffed_type).lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        return None, "not_text"
    text = _decode_body(body, content_type)
    return (parse_html(text) if "html" in content_type else Page(None, text, [])), None


def parse_html(source: str) -> Page:
    """Extract the title, links and visible text (one line per block element) in linear time, even for malformed HTML."""
    title, lines, links, position = None, [[]], [], 0
    for markup_match in _MARKUP_RE.finditer(source):
        lines[-1].append(source[position : markup_match.start()])
        position = markup_match.end()
        hidden_tag, content, tag, attributes = markup_match.groups("")
        if tag.lower() in _BLOCK_TAGS:
            lines.append([])
        if attributes and (link_match := _LINK_RE.search(attributes)):
            links.append(
                {
                    "tag": tag.lower(),
                    "url": _collapse_whitespace(link_match[link_match.lastindex]),
                }
            )
        if title is None and hidden_tag.lower() == "title":
            title = _collapse_whitespace(content)
    lines[-1].append(source[position:])
    return Page(
        title,
        "\n".join(
            filter(None, (_collapse_whitespace("".join(line)) for line in lines))
        ),
        links,
    )


def _collapse_whitespace(fragment: str) -> str:
    if "&" in fragment:
        fragment = html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", fragment))
    return " ".join(fragment.split())


def _decode_body(body: bytes, content_type: str) -> str:
    """Go by the byte order mark, the Content-Type field, the start of the page, or else UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_RE.search(content_type.encode()) or _CHARSET_RE.search(
        body, 0, 1024
    )
    charset = (
        charset_match[1].decode().lower()
        if charset_match and not body.startswith(codecs.BOM_UTF8)
        else "utf-8"
    )
    if charset == "utf-8":
        return body.decode("utf-8-sig", "replace")
    try:
        # Some codecs can produce lone surrogates, which cannot be encoded as UTF-8.
        return body.decode(charset, "replace").encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")
