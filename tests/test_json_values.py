"""Test strict JSON parsing and typed value extraction. All malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import isnotnull, lit
from matchlake.functions.json_values import (
    is_strict_json,
    json_integer,
    json_text,
    set_json_member,
    with_parsed_json,
)
from matchlake.functions.text import parse_unsigned_integer
from matchlake.raw import queries
from tests.support import samples

VALID_JSON_TEXTS = ["{}", " [1, 2]\r\n", '"x"', "-0.5e3", "null", '{"a": {"a": 1}}']
INVALID_JSON_TEXTS = [
    "",
    " ",
    "{} {}",
    "{},{}",
    "{}]",
    "1],[2",
    "[1,",
    '"open',
    "{'a': 1}",
    "NaN",
    "01",
    '{"a": 1, "a": 2}',
]
INVALID_JSON_TEXTS += ["01.5", "1.", "1.5.2", "{1.5: 2}"]

# Each case is (JSON input, expected text, expected integer).
SCALAR_CASES = [
    ("2019", "2019", 2019),
    ('"007"', "007", 7),
    ('"-3"', "-3", -3),
    ('"3-"', "3-", None),
    ('"-"', "-", None),
    ('"+3"', "+3", None),
    ('" 3"', " 3", None),
    ("4.0", "4.0", None),
    ("1.10", "1.10", None),
    ("-1e2", "-1e2", None),
    ("9" * 45, "9" * 45, None),
    (r'"a \" 1.50"', 'a " 1.50', None),
    ("9223372036854775807", "9223372036854775807", 2**63 - 1),
    ("9223372036854775808", "9223372036854775808", None),
    ('""', None, None),
    ('"null"', None, None),
    (r'"\\n"', None, None),
    (r'"\n"', "\n", None),
    ("null", None, None),
    ("true", None, None),
    ('"true"', "true", None),
    ("[1]", None, None),
    ('"[1]"', "[1]", None),
    ('{"a": 1}', None, None),
]


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_strict_json_requires_single_value_without_duplicate_keys(spark):
    validity = dict(
        texts(spark, VALID_JSON_TEXTS + INVALID_JSON_TEXTS)
        .select("text", is_strict_json("text"))
        .collect()
    )
    assert validity == dict.fromkeys(VALID_JSON_TEXTS, True) | dict.fromkeys(
        INVALID_JSON_TEXTS, False
    )
    parsed_df = with_parsed_json(texts(spark, validity), value="text")
    assert dict(parsed_df.select("text", isnotnull("value")).collect()) == validity


def test_set_json_member_preserves_number_literals(spark):
    numbers = ",".join(
        ["1"] * 100_000
        + ["1.10", "1E400", "0.1234567890123456789012345678901234567890123"]
    )
    df = with_parsed_json(
        texts(spark, [f'{{"n": 1, "a": [{numbers}]}}']), "text"
    ).withColumn("new", lit(2))
    assert (
        df.select(set_json_member("text", "n", "new")).first()[0]
        == f'{{"a":[{numbers}],"n":2}}'
    )


def test_extracts_scalars_from_variant(spark):
    df = with_parsed_json(
        texts(spark, [case[0] for case in SCALAR_CASES]), value="text"
    )
    assert (
        list(
            map(
                tuple,
                df.select("text", json_text("value"), json_integer("value")).collect(),
            )
        )
        == SCALAR_CASES
    )


def test_parse_unsigned_integer_accepts_only_ascii_digits(spark):
    expected = {
        "04": 4,
        "": None,
        "-1": None,
        "1\n": None,
        "1 1": None,
        "1.0": None,
        "٤": None,
        "9" * 19: None,
    }
    assert (
        dict(
            texts(spark, expected)
            .select("text", parse_unsigned_integer("text"))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("as_bundle", [False, True])
def test_load_preserves_edge_case_strings_and_numbers(make_data, as_bundle):
    edge_cases = [
        "\x00",
        "\ud800",
        "😀",
        '"\\/',
        "\u2028",
        "null",
        "",
        10**40,
        0.1,
        1e-300,
        None,
        {"": []},
    ]
    document = {
        "meta": {"odd": edge_cases},
        "info": '{"just": "text"}',
        "innings": edge_cases,
    }
    data = make_data(
        landed_files=[
            samples.upload_row(1, "a.json", [document] if as_bundle else document)
        ]
    )
    (row,) = data.run(queries.load_raw_matches)
    assert {root: json.loads(row[root]) for root in document} == document


def test_load_preserves_numbers_not_representable_as_double(make_data):
    numbers = ["1E400", "1e-400", "123456789.123456789", "0." + "1" * 50]
    contents = [
        f'[{{"meta": {{}}, "info": 1, "innings": [{number}]}}]' for number in numbers
    ]
    uploads = [
        samples.upload_row(index, f"{index}.json", content)
        for index, content in enumerate(contents)
    ]
    rows = make_data(landed_files=uploads).run(queries.load_raw_matches)
    assert {row["innings"] for row in rows} == {f"[{number}]" for number in numbers}
