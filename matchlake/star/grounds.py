"""Remap the match fact's venue keys from venue aliases to their canonical grounds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from matchlake.operators.components import with_connected_component
from matchlake.operators.joins import skew_safe_join, with_child_row_counts
from matchlake.quality.reports import validate
from matchlake.sources.scratch import materialize
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.star.venue_aliases import resolve_venue_aliases
from matchlake.tables import MATCH_FACT, NOT_AVAILABLE, VENUES

VENUE_ATTRIBUTES = tuple(name for name in VENUES.columns if name not in VENUES.required)

# The venue dimension deduplicated to one row per ground, keyed by the smallest id of its members.
GROUNDS = replace(VENUES, name="ground_tbl")

VENUE_ALIASES = Table(
    "consumption",
    "venue_alias_tbl",
    {**VENUES.columns, "ground_id": "bigint", "own_matches": "bigint"},
    key=VENUES.key,
    parents={"ground_id": GROUNDS},
)

_REMAP_LABEL = "grounds"


def remap_venues_to_grounds(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Write the ground and venue alias tables, remap the match fact to grounds, and return the validation results.

    Only the fact's `venue_id` and `city` change. It is written last, with a commit label that lets a rerun
    skip the remap; a fact that has been reloaded since is remapped again.
    """
    if warehouse.label(MATCH_FACT) != _REMAP_LABEL:
        venues = warehouse.read(VENUES)
        with_counts = with_child_row_counts(
            venues, ["venue_id"], own_matches=warehouse.read(MATCH_FACT)
        )
        aliases = warehouse.replace(
            VENUE_ALIASES,
            with_counts.join(
                _assign_ground_ids(details, venues), list(VENUES.member_key)
            ),
        )
        grounds = warehouse.replace(GROUNDS, _build_grounds(aliases))
        venue_to_ground = aliases.select("venue_id", "ground_id").join(
            grounds.selectExpr("venue_id AS ground_id", "city AS ground_city"),
            "ground_id",
        )
        remapped_columns = {
            "venue_id": coalesce("ground_id", "venue_id"),
            "city": coalesce("ground_city", "city"),
        }
        fact = skew_safe_join(
            warehouse.read_with_quarantine(MATCH_FACT), venue_to_ground, ["venue_id"]
        ).withColumns(remapped_columns)
        warehouse.replace(MATCH_FACT, fact, label=_REMAP_LABEL)
    remapped_fact_table = replace(
        MATCH_FACT, parents={**MATCH_FACT.parents, "venue_id": GROUNDS}
    )
    return validate(warehouse, [GROUNDS, VENUE_ALIASES, remapped_fact_table])


def _assign_ground_ids(details: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the `ground_id` of each venue member.

    Remapping facts needs stricter matching than reporting aliases: within a ground, two members are linked only
    if they share a city or one name contains the other, ignoring case and leading or trailing spaces.
    """
    members = materialize(
        resolve_venue_aliases(details, venues).filter("venue_id IS NOT NULL")
    )
    normalized = members.selectExpr(
        "ground_name",
        "ground_city",
        "venue_id",
        "lower(trim(venue_name))",
        "lower(trim(city))",
    )
    left, right = (
        normalized.toDF(
            "ground_name", "ground_city", f"id_{side}", f"name_{side}", f"city_{side}"
        )
        for side in (1, 2)
    )
    matched_pairs = left.join(right, ["ground_name", "ground_city"]).filter(
        "city_1 = city_2 OR contains(name_1, name_2)"
    )
    with_ground_ids = with_connected_component(
        members, "venue_id", matched_pairs.select("id_1", "id_2"), "ground_id"
    )
    return with_ground_ids.select(*VENUES.member_key, "ground_id")


def _build_grounds(aliases: DataFrame) -> DataFrame:
    """Build one row per ground, named after its first member with a city, with each attribute's first non-null value."""
    canonical_name = expr(
        f"min_by(struct(venue_name, city), struct(city = '{NOT_AVAILABLE}', venue_id)) AS name"
    )
    attributes = (
        expr(f"min_by({name}, venue_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in VENUE_ATTRIBUTES
    )
    return (
        aliases.groupBy("ground_id")
        .agg(canonical_name, *attributes)
        .selectExpr("ground_id AS venue_id", "name.*", *VENUE_ATTRIBUTES)
    )
