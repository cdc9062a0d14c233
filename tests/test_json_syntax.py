"""Test locating and repairing JSON syntax errors. All malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.functions.json_syntax import first_error, repair_json

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=12,
)
JSON_FRAGMENTS = st.lists(
    st.sampled_from([*'{}[]:,"\\ \n-+.019eEu', '"a"', "true", "nul"]), max_size=9
).map("".join)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", (1, 1, True)),
        (" \n", (2, 1, True)),
        ("<html>", (1, 1, False)),
        ("\ufeff{}", (1, 1, False)),
        ('{"a": 1, "a": 2}', None),
        ('{"a": 1\r\n\t"b": 2}', (2, 2, False)),
        ('{"a": 1,}', (1, 9, False)),
        ('{"a":}', (1, 6, False)),
        ('{"a" 1}', (1, 6, False)),
        ("{1: 2}", (1, 2, False)),
        ("[1,]", (1, 4, False)),
        ("[,1]", (1, 2, False)),
        ("[1}", (1, 3, False)),
        ("{}\n{}", (2, 1, False)),
        ("{},", (1, 3, False)),
        ("[01]", (1, 3, False)),
        ("[1.]", (1, 4, False)),
        ("[1.e5]", (1, 4, False)),
        ("[1e+]", (1, 5, False)),
        ("[-]", (1, 3, False)),
        ("-Infinity", (1, 2, False)),
        ("[trUe]", (1, 4, False)),
        ("nul", (1, 4, True)),
        ('"😀\\x"', (1, 4, False)),
        ('"\\u12G4"', (1, 6, False)),
        ('"a\nb"', (1, 3, False)),
        pytest.param("[" * 100_000, (1, 100_001, True), id="very deep"),
    ],
)
def test_error_position(text, expected):
    assert first_error(text) == expected


@given(JSON_VALUES, st.booleans(), st.data())
def test_truncated_json_always_reports_unexpected_end(value, ensure_ascii, data):
    text = json.dumps([value], ensure_ascii=ensure_ascii)
    length = data.draw(st.integers(0, len(text) - 1))
    assert first_error(text) is None
    assert first_error(text[:length]) == (1, length + 1, True)


@given(JSON_FRAGMENTS)
def test_validation_agrees_with_stdlib_parser(text):
    try:
        json.loads(text)
    except ValueError:
        assert first_error(text) is not None
    else:
        assert first_error(text) is None


@given(JSON_FRAGMENTS)
def test_repair_returns_json_array_or_none(text):
    content = repair_json(text).content
    assert content is None or isinstance(json.loads(content), list)


@pytest.mark.parametrize(
    ("text", "documents", "repairs", "is_partial"),
    [
        (
            '\ufeff{"a": [1, 2, ], }',
            [{"a": [1, 2]}],
            "byte_order_mark,spare_comma",
            False,
        ),
        ('[{"a": 1}] [{"a": 2}]', [{"a": 1}, {"a": 2}], "joined_documents", False),
        ('{"a": 1} <!-- served in 3 ms -->', [{"a": 1}], "cut_off", False),
        (
            '{"a": [{"b": 1} {"b": 2}, {"b": 3 "c',
            [{"a": [{"b": 1}, {"b": 2}]}],
            "cut_off,lost_comma",
            True,
        ),
    ],
)
def test_repair_json(text, documents, repairs, is_partial):
    assert repair_json(text) == (json.dumps(documents), repairs, is_partial)


def test_json_truncated_before_first_complete_value_is_unrecoverable():
    assert repair_json('{"a": [12').content is None
