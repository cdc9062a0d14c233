"""Extract typed columns from the raw documents. Invalid values become null and never cause a row to be dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from matchlake.functions.json_values import (
    json_date,
    json_integer,
    json_source,
    json_text,
    with_parsed_json,
)
from matchlake.operators.joins import skew_safe_join
from matchlake.tables import DOCUMENT_KEY, MATCH_NUMBER

# JSON path of each of the five match officials, relative to `info.officials`.
OFFICIAL_PATHS = {
    "match_referee": "match_referees[0]",
    "reserve_umpire": "reserve_umpires[0]",
    "tv_umpire": "tv_umpires[0]",
    "first_umpire": "umpires[0]",
    "second_umpire": "umpires[1]",
}


def match_number(info: str = "info") -> Column:
    """Extract the match number from a parsed `info` column."""
    return json_integer(info, f"$.{MATCH_NUMBER}").alias(MATCH_NUMBER)


def official(role: str, info: str = "info") -> Column:
    """Extract an official's name from a parsed `info` column. `role` is a key of `OFFICIAL_PATHS`."""
    return json_text(info, f"$.officials.{OFFICIAL_PATHS[role]}").alias(role)


def with_match_number(raw: DataFrame) -> DataFrame:
    """Add each document's match number, leaving the root columns as JSON text."""
    return (
        with_parsed_json(raw, header="info")
        .withColumn(MATCH_NUMBER, match_number("header"))
        .drop("header")
    )


def filter_by_match_number(raw: DataFrame, number: int | None) -> DataFrame:
    """Add the match number column and filter to `number`, or return all documents if it is None."""
    documents = with_match_number(raw)
    return (
        documents if number is None else documents.filter(col(MATCH_NUMBER) == number)
    )


def match_overview(raw: DataFrame) -> DataFrame:
    """Return each document's file version metadata and main match fields."""
    return with_parsed_json(raw, "meta", "info").select(
        "stg_file_name",
        "stg_file_row_number",
        json_text("meta", "$.data_version").alias("data_version"),
        json_date("meta", "$.created").alias("date_created"),
        json_integer("meta", "$.revision").alias("revision"),
        match_number(),
        json_text("info", "$.match_type").alias("match_type"),
        json_text("info", "$.season").alias("season"),
        json_integer("info", "$.overs", "int").alias("overs"),
        json_text("info", "$.city").alias("city"),
        json_text("info", "$.venue").alias("venue"),
    )


def match_officials(raw: DataFrame) -> DataFrame:
    """Return each document's referee and four umpires."""
    return with_parsed_json(raw, "info").select(
        match_number(), *map(official, OFFICIAL_PATHS)
    )


def extract_match_documents(raw: DataFrame, requested_matches: DataFrame) -> DataFrame:
    """Return the teams, squads and innings, as JSON, of the documents whose match number is in `requested_matches`.

    `requested_matches` has one row per match number, and its other columns are passed through.
    """
    documents = skew_safe_join(
        with_match_number(raw), requested_matches, [MATCH_NUMBER], "inner"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return with_parsed_json(documents, "info", parsed_innings="innings").select(
        *DOCUMENT_KEY,
        *requested_matches.columns,
        json_source("info", "$.teams").alias("teams"),
        json_source("info", "$.players").alias("players"),
        expr(
            "if(parsed_innings IS NULL OR is_variant_null(parsed_innings), NULL, innings)"
        ).alias("innings"),
    )
