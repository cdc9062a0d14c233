"""Locate and repair syntax errors in JSON that Spark's parser rejects without reporting a position."""

import json
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

from matchlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Patterns for RFC 8259 scalar tokens, matching either a complete token or the longest valid prefix of one.
_STRING_PREFIX_PATTERN = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
_COMPLETE_SCALAR_RE = re.compile(
    rf'{_STRING_PREFIX_PATTERN}"|{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null'
)
_PARTIAL_SCALAR_RE = re.compile(
    rf'{_STRING_PREFIX_PATTERN}(?:"|\\(?:u[0-9a-fA-F]{{0,3}})?)?'
    rf"|{_INTEGER_PATTERN}(?:(?:\.[0-9]+)?[eE][+-]?[0-9]*|\.[0-9]*)?|-"
    r"|true|tru|tr|t|false|fals|fal|fa|f|null|nul|nu|n|"
)
_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")


class SyntaxIssue(NamedTuple):
    """A syntax error at `offset`, repaired by replacing `text[start:end]` with `patch`."""

    kind: str
    offset: int
    start: int
    end: int
    patch: str


class RepairResult(NamedTuple):
    content: str | None
    repairs: str
    ends_inside_document: bool


def first_error(text: str) -> tuple[int, int, bool] | None:
    """Return the 1-based line and column of the first syntax error and whether it is at end of input, or None."""
    issue = next(_scan_syntax_issues(text), None)
    if issue is None:
        return None
    line_start = text.rfind("\n", 0, issue.offset) + 1
    return (
        text.count("\n", 0, issue.offset) + 1,
        issue.offset - line_start + 1,
        issue.offset == len(text),
    )


def repair_json(text: str, first_keys: Collection[str] = ()) -> RepairResult:
    """Rewrite malformed JSON as an array of documents, without fabricating any values.

    After an unrecoverable error, parsing resumes at the next object that starts with one of `first_keys`.
    Each discarded document is replaced by a null to preserve positions.
    """
    repairs = {"byte_order_mark"} if text.startswith("\ufeff") else set()
    text = text.removeprefix("\ufeff")
    document_start_re = re.compile(
        rf"\{{\s*(?:{'|'.join(map(json.dumps, first_keys)) or '(?!)'})\s*:"
    )
    resume_prefix = "[" if text.lstrip().startswith("[") else " "
    documents: list = []
    while True:
        issues = list(_scan_syntax_issues(text))
        truncation = issues[-1] if issues and issues[-1].kind == "cut_off" else None
        # An unterminated string consumes the next document's opening brace, so search from the last brace.
        next_document = truncation and document_start_re.search(
            text, max(text.rfind("{", 0, truncation.offset + 1), truncation.start, 2)
        )
        recovered = _patch_and_parse(text, issues, truncation, repairs)
        ends_inside_document = truncation is not None and "}" in truncation.patch
        if ends_inside_document and next_document:
            recovered[-1:] = [None]
        elif (
            truncation
            and not ends_inside_document
            and "{"
            in text[truncation.start : next_document.start() if next_document else None]
        ):
            recovered.append(None)
        documents += recovered
        if truncation:
            repairs.add("skipped_damage" if next_document else "cut_off")
        if not next_document:
            break
        text = resume_prefix + text[next_document.start() :]
    if all(document is None for document in documents):
        return RepairResult(None, "", ends_inside_document)
    return RepairResult(
        json.dumps(documents), ",".join(sorted(repairs)), ends_inside_document
    )


def _patch_and_parse(
    text: str,
    issues: list[SyntaxIssue],
    truncation: SyntaxIssue | None,
    repairs: set[str],
) -> list:
    """Apply the patches and return the parsed documents. Adds the kinds of recoverable issues to `repairs`."""
    recoverable_issues = [
        issue
        for issue in issues
        if truncation is None or issue.start < truncation.start
    ]
    repairs.update(issue.kind for issue in recoverable_issues)
    parts, pos = [], 0
    for issue in (
        [*recoverable_issues, truncation] if truncation else recoverable_issues
    ):
        parts += [text[pos : issue.start], issue.patch]
        pos = issue.end

    def deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        members = dict(pairs)
        if len(members) < len(pairs):
            repairs.add("repeated_key")
        return members

    try:
        values = json.loads(
            f"[{''.join(parts)}{text[pos:]}]", object_pairs_hook=deduplicate_keys
        )
    except (ValueError, RecursionError):
        return [None]
    return [
        document
        for value in values
        for document in (value if isinstance(value, list) else [value])
    ]


def _scan_syntax_issues(text: str) -> Iterator[SyntaxIssue]:
    """Yield syntax issues in order, recovering from missing or trailing commas and stopping at any other error.

    The patch for that final error truncates the text after the last complete object in an array, such
    as a ball, and closes the brackets still open at that point.
    """
    stack: tuple = ()
    expected, can_close = "value", False
    pos = comma_pos = checkpoint_pos = 0
    checkpoint_stack = stack
    while True:
        pos = _WHITESPACE_RE.match(text, pos).end()
        char = text[pos : pos + 1]
        closer = stack[0] if stack else ""
        if char == closer and not stack and can_close:
            return
        if (
            char == closer
            and stack
            and (can_close or text[comma_pos:pos].rstrip() == ",")
        ):
            if not can_close:
                yield SyntaxIssue("spare_comma", pos, comma_pos, comma_pos + 1, "")
            stack = stack[1]
            expected = "comma"
            can_close = True
            pos = pos + 1
            if not stack or (closer, stack[0]) == ("}", "]"):
                checkpoint_pos, checkpoint_stack = pos, stack
        elif expected == "comma" and (
            (char == "," and stack) or char in ('"', "{", "[")
        ):
            if char == ",":
                comma_pos, pos = pos, pos + 1
            else:
                yield SyntaxIssue(
                    "lost_comma" if stack else "joined_documents", pos, pos, pos, ","
                )
            expected = "key" if closer == "}" else "value"
            can_close = False
        elif expected == "colon" and char == ":":
            expected, pos = "value", pos + 1
        elif expected == "value" and char in ("{", "["):
            stack = ("}" if char == "{" else "]", stack)
            expected = "key" if char == "{" else "value"
            can_close = True
            pos = pos + 1
        elif expected == "value" or (expected == "key" and char == '"'):
            start = pos
            pos = _PARTIAL_SCALAR_RE.match(text, pos).end()
            if not _COMPLETE_SCALAR_RE.fullmatch(text, start, pos):
                break
            expected, can_close = (
                ("colon", False) if expected == "key" else ("comma", True)
            )
        else:
            break
    closers = []
    while checkpoint_stack:
        closer, checkpoint_stack = checkpoint_stack
        closers.append(closer)
    yield SyntaxIssue("cut_off", pos, checkpoint_pos, len(text), "".join(closers))
