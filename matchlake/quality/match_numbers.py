"""Find duplicate and unused match numbers, and propose repairs for the duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, try_add

from matchlake.operators.constraints import find_duplicate_key_rows
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import (
    with_range_blocks,
    last_non_null,
    with_running_aggregates,
)
from matchlake.operators.versions import latest_per_key
from matchlake.sources.scratch import materialize
from matchlake.tables import DOCUMENT_KEY, MATCH_NUMBER, RECENCY_ORDER, SIDE_COLUMNS

_COPIES_PER_CHUNK = 256


def find_duplicate_rows(details: DataFrame) -> DataFrame:
    """Return all rows with a duplicate match number, sorted by match number.

    A sort cannot split identical rows across tasks. To avoid skew, they are collapsed into counted
    chunks, sorted, and then exploded back into rows.
    """
    report_columns = [
        MATCH_NUMBER,
        "event_name",
        "stg_file_name",
        "stg_file_row_number",
    ]
    row_counts = details.groupBy(*report_columns).agg(count("*").alias("copies"))
    duplicate_keys = (
        details.groupBy(MATCH_NUMBER)
        .agg(count("*").alias("rows_with_number"))
        .filter("rows_with_number > 1")
    )
    return (
        skew_safe_join(row_counts, duplicate_keys, [MATCH_NUMBER], "inner")
        .withColumn(
            "first_copy", expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
        )
        .orderBy(*report_columns, "first_copy")
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(1, least(copies - first_copy, {_COPIES_PER_CHUNK})))"
            ),
        )
        .select(*report_columns, "rows_with_number")
    )


def build_repair_proposals(details: DataFrame) -> DataFrame:
    """Classify each document with a duplicate match number as "keep", "delete" or "renumber".

    Documents with the same date and teams describe one match and are deduplicated, preferring those with
    an event name and then the most recent. The earliest match keeps the number. If exactly one other match
    needs renumbering and the next number is unused, that number is its `proposed_number`.
    """
    documents = details.select(
        *DOCUMENT_KEY, MATCH_NUMBER, "event_name", "event_date", *SIDE_COLUMNS
    ).distinct()
    duplicates = materialize(
        find_duplicate_key_rows(documents, [MATCH_NUMBER], "documents")
    )
    preferred = latest_per_key(
        duplicates,
        [MATCH_NUMBER, "event_date", *SIDE_COLUMNS],
        [isnotnull("event_name"), *RECENCY_ORDER],
    )

    sort_key_sql = f"struct(event_date, {', '.join(RECENCY_ORDER)})"
    used_numbers = details.selectExpr(
        f"{MATCH_NUMBER} AS next_number", "true AS is_taken"
    ).distinct()
    number_stats = (
        preferred.groupBy(MATCH_NUMBER)
        .agg(expr(f"min({sort_key_sql}) AS earliest"), count("*").alias("matches"))
        .withColumn("next_number", try_add(MATCH_NUMBER, lit(1)))
        .join(used_numbers, "next_number", "left")
    )
    flagged = duplicates.join(
        preferred.selectExpr(*DOCUMENT_KEY, "true AS is_best"),
        list(DOCUMENT_KEY),
        "left",
    )
    proposal_sql = (
        f"if(is_best, if({sort_key_sql} = earliest, 'keep', 'renumber'), 'delete')"
    )
    return (
        skew_safe_join(flagged, number_stats, [MATCH_NUMBER])
        .withColumn("proposal", expr(proposal_sql))
        .selectExpr(
            *DOCUMENT_KEY,
            MATCH_NUMBER,
            "proposal",
            "if(proposal = 'renumber' AND matches = 2 AND is_taken IS NULL, next_number, NULL) AS proposed_number",
        )
    )


def find_match_number_gaps(details: DataFrame) -> DataFrame:
    """Return the gaps in the match number sequence. A gap after a duplicate number is likely where the duplicate belongs."""
    document_key_sql = f"struct({', '.join(DOCUMENT_KEY)})"
    used_numbers = (
        details.filter(f"{MATCH_NUMBER} IS NOT NULL")
        .groupBy(col(MATCH_NUMBER).alias("number"))
        .agg(expr(f"min({document_key_sql}) != max({document_key_sql}) AS is_shared"))
    )
    previous = last_non_null(struct("number", "is_shared"))
    lagged = with_running_aggregates(
        with_range_blocks(used_numbers, ["number"]), [], ["number"], lower=previous
    )
    return lagged.filter("lower.number + 1 < number").selectExpr(
        "lower.number + 1 AS gap_start",
        "number - 1 AS gap_end",
        "try_subtract(number - 1, lower.number) AS missing_numbers",
        "lower.is_shared AS after_shared_number",
    )
