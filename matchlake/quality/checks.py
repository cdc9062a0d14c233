"""Checks that the clean tables cover the same matches and stay within the fact tables' column limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, length, lit

from matchlake.clean.flatten import NO_RESULT
from matchlake.functions.sums import exact_sum
from matchlake.functions.text import parse_saturating_integer
from matchlake.operators.constraints import find_values_over_limit
from matchlake.operators.joins import union_all
from matchlake.tables import (
    DELIVERY_FACT,
    MATCH_FACT,
    MATCH_NUMBER,
    NOT_AVAILABLE,
    TEAM_LIMITS,
)


def union_with_labels(
    dfs_by_table: dict[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union per-table DataFrames, prepending a column that holds the table name."""
    return union_all(
        [
            df.select(lit(name).alias(label_column), "*")
            for name, df in dfs_by_table.items()
        ]
    )


def count_rows_and_matches(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the exact row count and distinct match count of each table."""
    count_exprs = (
        count("*").alias("row_count"),
        count_distinct(MATCH_NUMBER).alias("matches"),
    )
    return union_with_labels(
        {name: df.agg(*count_exprs) for name, df in tables.items()}
    )


def get_row_counts_per_match(
    details: DataFrame, players: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return per-table row counts and a `no_result` flag for each match number in any of the three tables."""
    sources = {
        "detail_rows": details,
        "player_rows": players,
        "delivery_rows": deliveries,
    }
    no_result_exprs = {"detail_rows": f"match_result <=> '{NO_RESULT}'"}
    indicator_dfs = [
        df.selectExpr(
            MATCH_NUMBER,
            *(f"{int(name == source)} AS {name}" for name in sources),
            f"{no_result_exprs.get(source, 'false')} AS no_result",
        )
        for source, df in sources.items()
    ]
    return (
        union_all(indicator_dfs)
        .filter(f"{MATCH_NUMBER} IS NOT NULL")
        .groupBy(MATCH_NUMBER)
        .agg(
            *(F.sum(name).alias(name) for name in sources),
            bool_or("no_result").alias("no_result"),
        )
    )


def find_incomplete_matches(
    details: DataFrame, players: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the match numbers missing from at least one of the three tables."""
    return get_row_counts_per_match(details, players, deliveries).filter(
        "least(detail_rows, player_rows, delivery_rows) = 0"
    )


def find_fact_overflows(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Return the measures that exceed their column limit, per match and team."""
    typed_deliveries = deliveries.withColumn("total", parse_saturating_integer("total"))
    team_measures = typed_deliveries.groupBy(MATCH_NUMBER, "team_name").agg(
        F.max("over_no").alias("overs_played"),
        count("*").alias("bowls_played"),
        exact_sum("extra_runs").alias("extra_runs_scored"),
        exact_sum("total").alias("total_score"),
        count("player_out_kind").alias("wicket_lost"),
        *(F.max(length(name)).alias(name) for name in DELIVERY_FACT.limits),
    )
    match_measures = (
        details.filter(f"{MATCH_NUMBER} IS NOT NULL")
        .groupBy(MATCH_NUMBER)
        .agg(F.max(parse_saturating_integer("overs")).alias("total_overs"))
        .withColumn("team_name", lit(NOT_AVAILABLE))
    )
    key_columns = [MATCH_NUMBER, "team_name"]
    return find_values_over_limit(
        team_measures, key_columns, TEAM_LIMITS | DELIVERY_FACT.limits
    ).union(
        find_values_over_limit(
            match_measures,
            key_columns,
            {"total_overs": MATCH_FACT.limits["total_overs"]},
        )
    )
