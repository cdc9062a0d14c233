"""Detect values that are present in the JSON but would become null when cast to their target type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, when

from matchlake.functions.json_values import (
    json_date,
    json_integer,
    json_text,
    with_parsed_json,
)
from matchlake.functions.text import parse_signed_integer, null_if_missing
from matchlake.raw.balls import RUN_COUNT_PATHS, unnest_balls
from matchlake.tables import DOCUMENT_KEY

_HEADER_FIELD_PARSERS = {
    "meta.revision": json_integer,
    "meta.created": json_date,
    "info.match_type_number": json_integer,
    "info.overs": json_integer,
    "info.dates[0]": json_date,
}


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return the number of unparseable values, with one example, per document and typed field.

    Duplicate documents are handled by deduplicating the findings, which avoids shuffling the documents.
    """
    invalid_header_values = {}
    for field, parser in _HEADER_FIELD_PARSERS.items():
        root, _, path = field.partition(".")
        invalid_header_values[field] = when(
            isnull(parser(root, f"$.{path}")),
            json_text(root, f"$.{path}", any_type=True),
        )
    invalid_ball_values = {
        field: when(
            isnull(parse_signed_integer(f"ball.{field}")),
            null_if_missing(f"ball.{field}"),
        )
        for field in RUN_COUNT_PATHS.values()
    }

    header_findings = _unpivot_findings(
        with_parsed_json(raw, "meta", "info"), [], invalid_header_values
    )
    ball_findings = _unpivot_findings(
        unnest_balls(raw, any_type=True),
        ["innings_no", "over_place", "ball_no"],
        invalid_ball_values,
    )
    return (
        ball_findings.unionByName(header_findings, allowMissingColumns=True)
        .distinct()
        .groupBy(*DOCUMENT_KEY, "field")
        .agg(count("*").alias("bad_values"), F.min("value").alias("example"))
    )


def _unpivot_findings(
    df: DataFrame, position_columns: list[str], values: dict[str, Column]
) -> DataFrame:
    keys = [*DOCUMENT_KEY, *position_columns]
    wide_df = df.select(*keys, *(value.alias(field) for field, value in values.items()))
    return wide_df.unpivot(keys, None, "field", "value").filter("value IS NOT NULL")
