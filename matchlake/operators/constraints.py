"""Not-null, primary key, foreign key and size constraints, checked by queries since Parquet enforces none."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    when,
)

from matchlake.functions.text import MAX_BIGINT
from matchlake.operators.joins import skew_safe_join, union_all
from matchlake.sources.table import REASON_COLUMN

TOO_WIDE_PREFIX = "too_wide:"


def flag_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Add a `reason` column naming each row's first required column that is null, if any."""
    when_clauses = " ".join(
        f"WHEN `{name}` IS NULL THEN 'null_{name}'" for name in required_columns
    )
    return df.withColumn(REASON_COLUMN, expr(f"CASE {when_clauses} END"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row (row_count, column_name, null_rows) per column, using a single scan."""
    counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count(*) - count(`{c}`) AS `{c}`" for c in df.columns),
    )
    return counts.unpivot("row_count", None, "column_name", "null_rows")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row (key_text, problem, row_count) per duplicate key, and one for all keys containing a null."""
    key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
    counts = (
        df.selectExpr(
            *(f"if({key_not_null}, `{name}`, NULL) AS `{name}`" for name in key)
        )
        .groupBy(*key)
        .count()
    )
    key_text_expr = f"concat_ws('|', {', '.join(f'string(`{name}`)' for name in key)})"
    return counts.filter(f"count > 1 OR NOT ({key_not_null})").selectExpr(
        f"if({key_not_null}, {key_text_expr}, NULL) AS key_text",
        f"if({key_not_null}, 'repeated', 'null') AS problem",
        "count AS row_count",
    )


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Return all rows with a duplicate non-null key, with the key's row count in `count_column`."""
    duplicate_keys = (
        df.groupBy(*key)
        .agg(count("*").alias(count_column))
        .filter(f"{count_column} > 1")
    )
    return skew_safe_join(df, duplicate_keys, key, "inner")


def find_foreign_key_violations(
    child_df: DataFrame,
    columns: Sequence[str],
    parent_df: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Return one row (child_column, missing_value, child_rows) per non-null value missing from the parent column.

    Values are aggregated before the join, so a frequent value is looked up only once.
    """
    column_counts = [
        child_df.groupBy(col(name).alias("value"))
        .count()
        .withColumn("child_column", lit(name))
        for name in columns
    ]
    counts = union_all(column_counts).filter("value IS NOT NULL")
    orphans = skew_safe_join(
        counts,
        parent_df.select(parent_column).toDF("value").distinct(),
        ["value"],
        "left_anti",
    )
    return orphans.selectExpr(
        "child_column", "string(value) AS missing_value", "count AS child_rows"
    )


def flag_width_violations(
    df: DataFrame, violation_conditions: dict[str, str]
) -> DataFrame:
    """Set `reason` to list every column whose width violation condition is true, keeping any existing reason."""
    violating_columns = concat_ws(
        ",",
        *(
            when(expr(condition), name)
            for name, condition in sorted(violation_conditions.items())
        ),
    )
    existing_reason = [REASON_COLUMN] if REASON_COLUMN in df.columns else []
    is_too_wide = expr(" OR ".join(violation_conditions.values()))
    return df.withColumn(
        REASON_COLUMN,
        coalesce(
            *existing_reason,
            when(is_too_wide, concat(lit(TOO_WIDE_PREFIX), violating_columns)),
        ),
    )


def find_values_over_limit(
    df: DataFrame, key: Sequence[str], limits: dict[str, int]
) -> DataFrame:
    """Return one row (key, measure, found, allowed) per value whose magnitude exceeds its column's limit.

    Values outside the bigint range are clamped to it.
    """
    clamp_template = (
        f"bigint(least(greatest(`{{0}}`, {-MAX_BIGINT - 1}), {MAX_BIGINT}))"
    )
    stack_args = ", ".join(
        f"'{name}', nvl2(`{name}`, {clamp_template.format(name)}, NULL), {limit}L"
        for name, limit in limits.items()
    )
    measures = df.selectExpr(
        *key, f"stack({len(limits)}, {stack_args}) AS (measure, found, allowed)"
    )
    return measures.filter("found NOT BETWEEN -allowed AND allowed")
