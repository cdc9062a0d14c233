"""Deliveries partitioned by match year, so that a late-arriving file rewrites only the affected partitions."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import distinct_rows
from matchlake.operators.joins import skew_safe_join, with_join_hint
from matchlake.operators.wide_rows import possibly_among
from matchlake.sources.scratch import materialize
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import DELIVERIES, DELIVERY_ROW_KEY, MATCH_NUMBER

YEARLY_DELIVERIES = Table(
    "consumption",
    "delivery_by_year",
    {**DELIVERIES.columns, "stg_modified_ts": "timestamp_ntz", "event_year": "int"},
    partition_column="event_year",
)


def modified_since(cutoff: datetime) -> str:
    """Return a SQL predicate for match files modified at or after `cutoff`, compared without a time zone."""
    return f"stg_modified_ts >= TIMESTAMP_NTZ '{cutoff.isoformat()}'"


def refresh_year_partitions(
    warehouse: Warehouse,
    details: DataFrame,
    deliveries: DataFrame,
    since: datetime | None = None,
    before: datetime | None = None,
) -> list[int]:
    """Replace the stored rows of matches modified in [`since`, `before`) with their deduplicated deliveries.

    Only partitions that gain or lose rows are rewritten. Returns the rewritten years.
    """
    matches = get_latest_matches(details, "event_year", "stg_modified_ts")
    if since:
        matches = matches.filter(modified_since(since))
    if before:
        matches = matches.filter(f"NOT {modified_since(before)}")
    changed_matches = materialize(matches)
    existing = warehouse.read(YEARLY_DELIVERIES)
    dated_matches = changed_matches.filter("event_year IS NOT NULL")

    matches_to_insert = dated_matches.join(
        deliveries.select(MATCH_NUMBER).distinct(), MATCH_NUMBER, "left_semi"
    )
    matches_to_delete = (
        existing.select(MATCH_NUMBER, "event_year")
        .distinct()
        .join(changed_matches, MATCH_NUMBER, "left_semi")
    )
    affected_partitions = (
        matches_to_insert.select("event_year")
        .union(matches_to_delete.select("event_year"))
        .distinct()
    )
    years = sorted(row.event_year for row in affected_partitions.collect())

    changed_keys = changed_matches.select(MATCH_NUMBER)
    unchanged_rows = skew_safe_join(
        existing.filter(existing.event_year.isin(years)),
        with_join_hint(changed_keys),
        [MATCH_NUMBER],
        "left_anti",
    )
    new_rows = skew_safe_join(
        distinct_rows(possibly_among(deliveries, changed_keys)),
        with_join_hint(dated_matches),
        [MATCH_NUMBER],
        "inner",
    )
    warehouse.replace_partitions(
        YEARLY_DELIVERIES, unchanged_rows.unionByName(new_rows), years
    )
    return years
