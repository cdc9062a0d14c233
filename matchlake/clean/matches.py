"""Views of the clean match table shared by the facts, reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchlake.operators.sequences import with_range_blocks
from matchlake.operators.versions import latest_per_key
from matchlake.tables import MATCH_NUMBER, RECENCY_ORDER

MATCH_ORDER_COLUMNS = ("event_date", MATCH_NUMBER)


def get_latest_matches(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the match number and `columns` from the latest document for each match."""
    numbered_df = documents.filter(f"{MATCH_NUMBER} IS NOT NULL").select(
        MATCH_NUMBER, *dict.fromkeys([*columns, *RECENCY_ORDER])
    )
    return latest_per_key(numbered_df, [MATCH_NUMBER], RECENCY_ORDER).select(
        MATCH_NUMBER, *columns
    )


def build_match_calendar(details: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each dated match, range-partitioned into chronological blocks.

    Player and team histories reuse these blocks, so even heavily skewed keys are spread across tasks.
    """
    dated_df = get_latest_matches(details, "event_date", *columns).filter(
        "event_date IS NOT NULL"
    )
    return with_range_blocks(dated_df, MATCH_ORDER_COLUMNS)


def unpivot_teams(matches: DataFrame) -> DataFrame:
    """Unpivot each match between two different teams into one row per team, with `team_name` and `opponent`."""
    stack_sql = "stack(2, first_team, second_team, second_team, first_team) AS (team_name, opponent)"
    return matches.filter("first_team != second_team").selectExpr("*", stack_sql)


def fielding_team() -> Column:
    """Return the opponent of the batting `team_name`, or null if it matches neither listed team."""
    return expr(
        "CASE team_name WHEN first_team THEN second_team WHEN second_team THEN first_team END"
    )
