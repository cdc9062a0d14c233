"""Flatten raw documents into innings and ball rows without a shuffle.

The `innings` root is parsed once into nested arrays with string fields. A collection of the wrong type is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_add

from matchlake.functions.json_shapes import read_shaped
from matchlake.functions.text import parse_signed_integer, null_if_missing
from matchlake.operators.unnest import unnest

PLAYER_ROLES = ("bowler", "batter", "non_striker")

# Maps each run count column to its field path within a ball.
RUN_COUNT_PATHS = {
    "runs": "runs.batter",
    "extras": "runs.extras",
    "total": "runs.total",
}

_BALL_SCHEMA = (
    "struct<bowler: string, batter: string, non_striker: string,"
    " runs: struct<batter: string, extras: string, total: string>,"
    " extras: map<string, string>,"
    " wickets: array<struct<kind: string, player_out: string, fielders: variant>>>"
)
_INNINGS_SCHEMA = f"array<struct<team: string, overs: array<struct<over: string, deliveries: array<{_BALL_SCHEMA}>>>>>"


def unnest_innings(documents: DataFrame, any_type: bool = False) -> DataFrame:
    """Return one row per innings, replacing the `innings` root with `innings_no`, `team_name` and the `overs` array.

    With `any_type`, an object, array or boolean in a string field is kept as JSON instead of becoming null.
    """
    innings = unnest(
        documents,
        read_shaped("innings", _INNINGS_SCHEMA, any_type),
        "innings_no",
        "played",
    )
    innings_columns = {
        "team_name": null_if_missing("played.team"),
        "overs": col("played.overs"),
    }
    return innings.withColumns(innings_columns).drop("innings", "played")


def unnest_balls(documents: DataFrame, any_type: bool = False) -> DataFrame:
    """Return one row per ball, with its position in the match and the `ball` struct.

    `over_place` is the over's position in its innings; `over_no` is its recorded number, converted to 1-based.
    """
    overs = unnest(unnest_innings(documents, any_type), "overs", "over_place", "bowled")
    numbered_overs = overs.withColumn(
        "over_no", try_add(parse_signed_integer("bowled.over", "int"), lit(1))
    )
    return unnest(numbered_overs, "bowled.deliveries", "ball_no", "ball").drop(
        "overs", "bowled"
    )


def player_name_columns() -> dict[str, Column]:
    """Return expressions for the three player names in the `ball` struct, keyed by role."""
    return {role: null_if_missing(f"ball.{role}") for role in PLAYER_ROLES}


def extract_typed_balls(documents: DataFrame) -> DataFrame:
    """Return one row per ball, with its players, integer run counts, and counts of extra types and wickets."""
    return unnest_balls(documents).withColumns(
        {
            **player_name_columns(),
            **{
                name: parse_signed_integer(f"ball.{path}")
                for name, path in RUN_COUNT_PATHS.items()
            },
            "extra_types": expr("greatest(size(ball.extras), 0)"),
            "wickets": expr("greatest(size(ball.wickets), 0)"),
        }
    )
