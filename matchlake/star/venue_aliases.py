"""Entity resolution for venues: find the dimension members that refer to the same ground.

Matching on name alone is unsafe, since grounds in different cities share names. Members are therefore
compared by *site* key (normalized name and normalized city), and sites are linked when:

- a match's city differs from the one at the end of its venue string, indicating a renamed city;
- a name is another name in the same city with a sponsor prefix;
- a site has no city, and its name matches exactly one ground that has a city.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    max_by,
    struct,
    substring_index,
    zeroifnull,
)

from matchlake.functions.text import normalize_name, shorten_venue_name
from matchlake.operators.components import with_connected_component
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.versions import earliest_per_key
from matchlake.sources.scratch import materialize
from matchlake.tables import DOCUMENT_KEY, NOT_AVAILABLE

# Stop words for venue names; a name made up only of these does not identify a specific ground.
GENERIC_WORDS = (
    "arena",
    "club",
    "common",
    "cricket",
    "field",
    "green",
    "ground",
    "international",
    "meadow",
    "national",
    "oval",
    "park",
    "sports",
    "stadium",
    "the",
)


def resolve_venue_aliases(details: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one row per (venue_name, city) in `venues` or `details`, with the canonical member of its ground.

    The canonical member is chosen by preferring one with a city, then a stored one, then the one with the most matches.
    """
    match_venues = materialize(
        details.filter("venue IS NOT NULL")
        .select(*DOCUMENT_KEY, "venue", "city")
        .distinct()
        .groupBy("venue", coalesce("city", lit(NOT_AVAILABLE)).alias("city"))
        .agg(count("*").alias("matches"))
        .withColumn("venue_name", shorten_venue_name("venue"))
    )
    members = materialize(
        match_venues.unionByName(
            venues.select("venue_id", "venue_name", "city"), allowMissingColumns=True
        )
        .groupBy("venue_name", "city")
        .agg(
            F.min("venue_id").alias("venue_id"),
            zeroifnull(F.sum("matches")).alias("matches"),
        )
        .withColumns(
            {
                "site": _site_key("venue_name", "city"),
                "has_city": col("city") != NOT_AVAILABLE,
            }
        )
    )
    edges = _link_renamed_cities(match_venues).union(_link_sponsored_names(members))
    grounds = materialize(
        _resolve_members_without_city(
            with_connected_component(members, "site", edges, "ground")
        )
    )

    priority_order = [
        ~col("has_city"),
        isnull("venue_id"),
        -col("matches"),
        "venue_name",
        "city",
    ]
    canonical_members = earliest_per_key(
        grounds, ["ground"], priority_order
    ).selectExpr(
        "ground",
        "site AS ground_site",
        "venue_name AS ground_name",
        "city AS ground_city",
        "venue_id AS ground_venue_id",
    )
    difference = """CASE WHEN venue_name = ground_name AND city = ground_city THEN 'none'
                         WHEN site = ground_site THEN 'spelling'
                         WHEN site.name != ground_site.name THEN 'sponsor_name'
                         WHEN has_city THEN 'renamed_city'
                         ELSE 'missing_city' END AS difference"""
    return skew_safe_join(grounds, canonical_members, ["ground"]).selectExpr(
        "venue_name",
        "city",
        "venue_id",
        "matches",
        "ground_name",
        "ground_city",
        "ground_venue_id",
        difference,
    )


def _site_key(name: Column | str, city: Column | str) -> Column:
    return struct(
        normalize_name(name).alias("name"), normalize_name(city).alias("city")
    )


def _link_renamed_cities(match_venues: DataFrame) -> DataFrame:
    """Return edges from the site in a match's stated city to the site in the city that ends its venue string.

    A suffix that occurs with several stated cities is treated as a region and produces no edge.
    """
    sites = match_venues.filter(
        f"city != '{NOT_AVAILABLE}' AND contains(venue, ',')"
    ).select(
        _site_key("venue_name", substring_index("venue", ",", -1)).alias("written"),
        _site_key("venue_name", "city").alias("stated"),
    )
    mismatches = sites.filter("written != stated").groupBy("written")
    unambiguous = mismatches.agg(
        F.min("stated").alias("stated"), F.max("stated").alias("last")
    ).filter("stated = last")
    return unambiguous.select("stated", "written")


def _link_sponsored_names(members: DataFrame) -> DataFrame:
    """Return edges from each site to the sites in the same city whose name is a non-generic suffix of its name."""
    sites = members.filter("has_city").select("site").distinct()
    suffixes = sites.select("site", explode(_name_suffixes()).alias("name"))
    candidates = suffixes.selectExpr(
        "site AS sponsored", "struct(name, site.city) AS site"
    )
    return skew_safe_join(candidates, sites, ["site"], "left_semi").select(
        "sponsored", "site"
    )


def _name_suffixes() -> Column:
    """Return the proper suffixes of the site name that have at least two words, not all of them generic."""
    words = "split(site.name, ' ')"
    suffixes = (
        f"transform({words}, (word, index) -> slice({words}, index + 2, size({words})))"
    )
    distinctive_suffixes = f"filter({suffixes}, rest -> size(rest) > 1 AND size(array_except(rest, array{GENERIC_WORDS})) > 0)"
    return expr(f"transform({distinctive_suffixes}, rest -> array_join(rest, ' '))")


def _resolve_members_without_city(members: DataFrame) -> DataFrame:
    """Assign each member without a city to the ground matching the longest suffix of its name, if unambiguous."""
    by_name = members.filter("has_city").groupBy(col("site.name").alias("name"))
    ground_lookup = by_name.agg(
        expr("if(min(ground) = max(ground), min(ground), NULL) AS only_ground")
    )
    candidate_names = explode(array_append(_name_suffixes(), col("site.name"))).alias(
        "name"
    )
    matched_grounds = (
        skew_safe_join(
            members.filter("NOT has_city").select("site", candidate_names),
            ground_lookup,
            ["name"],
            "inner",
        )
        .groupBy("site")
        .agg(max_by("only_ground", length("name")).alias("home"))
    )
    return (
        skew_safe_join(members, matched_grounds, ["site"])
        .withColumn("ground", coalesce("home", "ground"))
        .drop("home")
    )
