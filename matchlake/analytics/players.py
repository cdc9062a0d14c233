"""Player team history and identity resolution for shared or changed names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, lit

from matchlake.clean.matches import MATCH_ORDER_COLUMNS, build_match_calendar
from matchlake.functions.json_values import json_as, json_string, with_parsed_json
from matchlake.operators.components import build_group_edges, with_connected_component
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import find_consecutive_runs
from matchlake.sources.scratch import materialize
from matchlake.tables import MATCH_NUMBER


def build_team_spells(match_players: DataFrame, details: DataFrame) -> DataFrame:
    """Group each player name's consecutive appearances for a team into spells, each valid until the next starts."""
    appearances = match_players.selectExpr(
        "player_name", "country AS team_name", MATCH_NUMBER
    ).distinct()
    spells = materialize(
        find_consecutive_runs(
            skew_safe_join(
                appearances, build_match_calendar(details), [MATCH_NUMBER], "inner"
            ),
            ["player_name"],
            [*MATCH_ORDER_COLUMNS, "team_name"],
            ["team_name"],
            valid_from=(F.min, "event_date"),
            appearances=(F.sum, lit(1)),
        )
    )
    end_dates = spells.selectExpr(
        "player_name", "run_no - 1 AS run_no", "valid_from AS valid_to"
    )
    return spells.join(end_dates, ["player_name", "run_no"], "left").selectExpr(
        "player_name",
        "run_no AS spell_no",
        "team_name",
        "valid_from",
        "valid_to",
        "appearances",
    )


def resolve_identity_groups(raw: DataFrame) -> DataFrame:
    """Assign each (name, person id) pair in the documents' registries to a connected component.

    Two pairs are in the same component if a chain of shared names or ids connects them. Only ids that
    share a name are added to the graph, so the iterative step runs on a small subset.
    """
    people = explode(
        json_as("info", "$.registry.people", "map<string, variant>")
    ).alias("person_name", "person_id")
    entries = with_parsed_json(raw, "info").select(people)
    name_id_pairs = materialize(
        entries.withColumn("person_id", json_string("person_id")).dropna().distinct()
    )
    components = with_connected_component(
        name_id_pairs,
        "person_id",
        build_group_edges(name_id_pairs, ["person_name"], "person_id"),
        "group_id",
    )
    component_sizes = components.groupBy("group_id").agg(
        count_distinct("person_name").alias("group_names"),
        count_distinct("person_id").alias("group_ids"),
    )
    return skew_safe_join(components, component_sizes, ["group_id"]).select(
        "person_name", "person_id", *component_sizes.columns
    )
