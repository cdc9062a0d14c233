"""Apply manual corrections to matches that share a match number.

A "delete" removes the number's documents that have no event name, provided another document has one.
If the number is still shared, its last valid "renumber" assigns the new number to the latest match.
All corrections are evaluated against the original match numbers, so they never chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from matchlake.functions.json_values import (
    json_date,
    json_text,
    json_type,
    set_json_member,
    with_parsed_json,
)
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.wide_rows import copied_keys, set_apart
from matchlake.raw.extracts import match_number
from matchlake.sources.scratch import materialize
from matchlake.tables import DOCUMENT_KEY, MATCH_NUMBER, RECENCY_ORDER

_MATCH_SORT_KEY = f"struct(event_date, {', '.join(RECENCY_ORDER)})"


def repair_details(details: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deduplicated, corrected match rows with their final match number and `old_number`."""
    corrected_df = _apply_corrections(
        details.dropDuplicates(list(DOCUMENT_KEY)),
        _resolve_corrections(details, corrections),
    )
    number_cols = {
        "old_number": col(MATCH_NUMBER),
        MATCH_NUMBER: coalesce("new_number", MATCH_NUMBER),
    }
    return corrected_df.withColumns(number_cols).select(*details.columns, "old_number")


def repair_documents(raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deduplicated, corrected documents with the final match number written to `info`.

    `repair` is "replaced" if the correction's `new_info` is a JSON object and replaced `info`,
    "renumbered" if only the number changed, and "none" if the text is unchanged. Only duplicate
    documents and those with a corrected match number are shuffled.
    """
    headers_df = materialize(
        _with_header_columns(raw_df).select(
            *DOCUMENT_KEY, MATCH_NUMBER, "event_name", "event_date"
        )
    )
    actions_df = materialize(_resolve_corrections(headers_df, corrections))
    affected_keys = skew_safe_join(
        headers_df, actions_df, [MATCH_NUMBER], "left_semi"
    ).select(*DOCUMENT_KEY)
    unaffected_df, affected_df = set_apart(
        raw_df, affected_keys.union(copied_keys(headers_df, DOCUMENT_KEY))
    )
    corrected_df = with_parsed_json(
        _apply_corrections(_with_header_columns(affected_df), actions_df), "new_info"
    )
    repair_type = (
        when(isnull("new_number"), "none")
        .when(json_type("new_info") == "object", "replaced")
        .otherwise("renumbered")
    )
    renumbered_info = set_json_member("header", MATCH_NUMBER, "new_number")
    return (
        corrected_df.withColumn("repair", repair_type)
        .withColumn("header", expr("if(repair = 'replaced', new_info, header)"))
        .withColumn(
            "info",
            when(isnotnull("new_number"), renumbered_info).otherwise(col("info")),
        )
        .select(*raw_df.columns, "repair")
        .union(unaffected_df.withColumn("repair", lit("none")))
    )


def compute_correction_effects(details: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the effect each correction would have on the clean match table, as a dry run of the repair."""
    numbers_df = details.select(MATCH_NUMBER, lit(True)).distinct()
    joined_df = skew_safe_join(
        corrections, _resolve_corrections(details, corrections), [MATCH_NUMBER]
    )
    joined_df = skew_safe_join(
        joined_df, numbers_df.toDF(MATCH_NUMBER, "is_known"), [MATCH_NUMBER]
    )
    joined_df = skew_safe_join(
        joined_df, numbers_df.toDF("new_number", "is_taken"), ["new_number"]
    )
    effect = """CASE WHEN fix_kind NOT IN ('delete', 'renumber') THEN 'unknown_kind'
                     WHEN is_known IS NULL THEN 'unknown_number'
                     WHEN fix_kind = 'delete' THEN if(deletes, 'deletes', 'not_needed')
                     WHEN new_number IS NULL THEN 'no_new_number'
                     WHEN moved IS NULL THEN 'not_needed'
                     WHEN correction_id != renumbering.correction_id THEN 'overruled'
                     ELSE if(is_taken, 'renumbers_onto_taken', 'renumbers') END AS effect"""
    return joined_df.selectExpr(
        "correction_id", "fix_kind", MATCH_NUMBER, "new_number", effect
    )


def _with_header_columns(raw_df: DataFrame) -> DataFrame:
    return with_parsed_json(raw_df, header="info").withColumns(
        {
            MATCH_NUMBER: match_number("header"),
            "event_name": json_text("header", "$.event.name"),
            "event_date": json_date("header", "$.dates[0]"),
        }
    )


def _resolve_corrections(matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the delete and renumber actions, one row per match number where a correction takes effect.

    A number is shared if its min and max sort keys differ, so duplicate documents do not affect the check.
    """
    requests_df = corrections.groupBy(MATCH_NUMBER).agg(
        expr("bool_or(fix_kind = 'delete') AS delete_asked"),
        expr(
            "max_by(struct(correction_id, new_number, new_info), correction_id)"
            " FILTER (WHERE fix_kind = 'renumber' AND new_number IS NOT NULL) AS renumbering"
        ),
    )
    min_max_template = f"struct(min({_MATCH_SORT_KEY}) {{0}} AS first, max({_MATCH_SORT_KEY}) {{0}} AS last)"
    match_stats_df = matches.groupBy(MATCH_NUMBER).agg(
        expr(
            "bool_or(event_name IS NULL) AND bool_or(event_name IS NOT NULL) AS has_copies"
        ),
        expr(min_max_template.format("")).alias("of_all"),
        expr(min_max_template.format("FILTER (WHERE event_name IS NOT NULL)")).alias(
            "with_event"
        ),
    )
    return (
        match_stats_df.join(requests_df, MATCH_NUMBER)
        .withColumn("deletes", expr("delete_asked AND has_copies"))
        .withColumn("left_over", expr("if(deletes, with_event, of_all)"))
        .withColumn(
            "moves",
            expr("renumbering IS NOT NULL AND left_over.first != left_over.last"),
        )
        .filter("deletes OR moves")
        .selectExpr(
            MATCH_NUMBER,
            "deletes",
            "if(moves, left_over.last, NULL) AS moved",
            "renumbering",
        )
    )


def _apply_corrections(matches: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Drop deleted rows and add `new_number` and `new_info`, which are null unless the row is renumbered."""
    return (
        skew_safe_join(matches, actions_df, [MATCH_NUMBER])
        .filter("deletes IS NOT TRUE OR event_name IS NOT NULL")
        .withColumn(
            "renumbering", expr(f"if({_MATCH_SORT_KEY} = moved, renumbering, NULL)")
        )
        .select(*matches.columns, "renumbering.new_number", "renumbering.new_info")
    )
