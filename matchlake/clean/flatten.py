"""Flatten raw documents into the three clean tables without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    initcap,
    isnotnull,
    lit,
    month,
    nvl2,
    when,
    year,
)

from matchlake.functions.json_values import (
    json_as,
    json_date,
    json_source,
    json_text,
    with_parsed_json,
)
from matchlake.functions.text import parse_signed_integer, null_if_missing
from matchlake.operators.unnest import unnest
from matchlake.raw.balls import RUN_COUNT_PATHS, player_name_columns, unnest_balls
from matchlake.raw.extracts import match_number
from matchlake.tables import (
    DELIVERIES,
    LINEAGE_COLUMNS,
    MATCH_DETAILS,
    MATCH_NUMBER,
    MATCH_PLAYERS,
    NOT_AVAILABLE,
)

# Maps each match-level text column to its JSON path under `info`.
_HEADER_TEXT_PATHS = {
    "event_name": "event.name",
    "event_match_number": "event.match_number",
    "event_stage": "event.stage",
    "match_type": "match_type",
    "season": "season",
    "team_type": "team_type",
    "overs": "overs",
    "city": "city",
    "venue": "venue",
    "gender": "gender",
    "first_team": "teams[0]",
    "second_team": "teams[1]",
    "stated_winner": "outcome.winner",
    "stated_result": "outcome.result",
    "toss_winner": "toss.winner",
    "stated_decision": "toss.decision",
}

# Values of the `match_result` column.
RESULT_DECLARED = "Result declared"
TIE = "Tie"
NO_RESULT = "No result"
DRAW = "draw"


def match_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Return one row of match details per document, with the `keep` columns passed through at the end."""
    extracted = with_parsed_json(raw, "info").select(
        match_number(),
        json_date("info", "$.dates[0]").alias("event_date"),
        *(
            json_text("info", f"$.{path}").alias(name)
            for name, path in _HEADER_TEXT_PATHS.items()
        ),
        *LINEAGE_COLUMNS,
        *keep,
    )
    no_winner_result_sql = f"decode(stated_result, 'tie', '{TIE}', 'no result', '{NO_RESULT}', stated_result)"
    derived_columns = {
        "match_stage": coalesce(
            "event_match_number", "event_stage", lit(NOT_AVAILABLE)
        ),
        "event_year": year("event_date"),
        "event_month": month("event_date"),
        "event_day": dayofmonth("event_date"),
        "match_result": nvl2(
            "stated_winner", lit(RESULT_DECLARED), expr(no_winner_result_sql)
        ),
        "winner": coalesce("stated_winner", lit(NOT_AVAILABLE)),
        "toss_decision": initcap("stated_decision"),
    }
    return extracted.withColumns(derived_columns).select(*MATCH_DETAILS.columns, *keep)


def explode_squads(raw: DataFrame) -> DataFrame:
    """One row per document and team under `info.players`, with the array `squad`."""
    documents = with_parsed_json(raw, "info").withColumn(MATCH_NUMBER, match_number())
    squads = json_as("info", "$.players", "map<string, array<variant>>")
    return unnest(documents, squads, "squad_no", "country", "squad")


def player_rows(raw: DataFrame) -> DataFrame:
    """Return one row per document, team and listed player."""
    players = unnest(explode_squads(raw), "squad", "place_in_squad", "player")
    return players.withColumn("player_name", json_text("player")).select(
        *MATCH_PLAYERS.columns
    )


def delivery_rows(documents: DataFrame, *keep: str) -> DataFrame:
    """Flatten documents with a match number and an `innings` column into one row per ball, extra type and wicket.

    Each ball produces max(1, extra types) x max(1, wickets) rows, numbered by `row_no`. Run counts stay
    as strings, so that audits can detect invalid values such as "four".
    """
    run_columns = {
        name: null_if_missing(f"ball.{field}")
        for name, field in RUN_COUNT_PATHS.items()
    }
    balls = unnest_balls(documents).withColumns(
        {**player_name_columns(), **run_columns}
    )
    with_extras = unnest(
        balls, "ball.extras", "extra_no", "extra_type", "extra", keep_empty=True
    )
    with_wickets = unnest(
        with_extras, "ball.wickets", "wicket_no", "wicket", keep_empty=True
    )
    has_fielders = isnotnull(null_if_missing("string(wicket.fielders)"))
    derived_columns = {
        "row_no": expr(
            "(coalesce(extra_no, 1) - 1) * greatest(size(ball.wickets), 1) + coalesce(wicket_no, 1)"
        ),
        "extra_runs": parse_signed_integer("extra"),
        "player_out_kind": null_if_missing("wicket.kind"),
        "player_out_fielders": when(has_fielders, json_source("wicket.fielders")),
        "player_out": null_if_missing("wicket.player_out"),
    }
    return with_wickets.withColumns(derived_columns).select(*DELIVERIES.columns, *keep)
