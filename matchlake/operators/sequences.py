"""Window calculations that scale to groups of any size.

A plain window sorts a whole group in one task. Given a `block` column, which splits each group into
contiguous ranges and is non-decreasing in the sort order, these operators process each block independently
and pass only one summary row per block through the group-level window. `with_range_blocks` and
`split_large_groups` add that column. Keys and blocks must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    spark_partition_id,
    struct,
    zeroifnull,
)

from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize

BLOCK_COLUMN = "block"
LONGEST_UNSPLIT_GROUP = 10_000


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows: `reduce` evaluates it in a window, and `combine` merges two partial results."""

    value: Column
    reduce: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build an aggregate that sums all preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        zeroifnull(value),
        lambda values, window: zeroifnull(
            F.sum(values).over(_preceding_rows_frame(window))
        ),
        lambda earlier, later: earlier + later,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before each row."""
    return RunningAggregate(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda earlier, later: coalesce(later, earlier),
    )


def last_n_values(value: Column, count: int) -> RunningAggregate:
    """Build an aggregate that collects up to `count` preceding values into an array, most recent first."""
    return RunningAggregate(
        array(value),
        lambda values, window: flatten(
            reverse(collect_list(values).over(window.rowsBetween(-count, -1)))
        ),
        lambda earlier, later: F.slice(concat(later, earlier), 1, count),
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a `block` column by range partitioning, giving blocks of similar size for any value distribution.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], source: DataFrame
) -> DataFrame:
    """Add blocks only if a group is too large. Sizes are measured on `source`, whose groups must be at least as large."""
    if (
        source.groupBy(*keys)
        .count()
        .filter(f"count > {LONGEST_UNSPLIT_GROUP}")
        .isEmpty()
    ):
        return df
    return with_range_blocks(df, [*keys, *order_by])


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows with the same keys."""
    block_window = Window.partitionBy(*_get_partition_columns(df, keys)).orderBy(
        *order_by
    )
    partial_columns = {
        name: agg.reduce(agg.value, block_window) for name, agg in aggregates.items()
    }
    if BLOCK_COLUMN not in df.columns:
        return df.withColumns(partial_columns)

    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    partial_df = df.withColumns(
        {
            **partial_columns,
            "_ends_block": lead(lit(False), default=True).over(block_window),
        }
    )
    block_summaries = partial_df.filter("_ends_block").select(
        *keys,
        BLOCK_COLUMN,
        *(
            agg.combine(col(name), agg.value).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    prefix_aggregates = block_summaries.select(
        *keys,
        BLOCK_COLUMN,
        *(
            agg.reduce(col(name), group_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return partial_df.join(prefix_aggregates, [*keys, BLOCK_COLUMN]).select(
        *(name for name in df.columns if name != BLOCK_COLUMN),
        *(
            agg.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    **measures: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Return one row per maximal run of equal `value_columns` (gaps and islands), with a 1-based `run_no` per key.

    A measure is a pair such as `(F.min, "event_date")`. Its aggregate function must give the same result
    when reapplied to partial aggregates, as sum, min and max do.
    """
    block_window = Window.partitionBy(*_get_partition_columns(df, keys)).orderBy(
        *order_by
    )
    run_value = struct(*value_columns)
    partial_runs = (
        df.withColumn(
            "starts", ~run_value.eqNullSafe(lag(run_value).over(block_window))
        )
        .withColumn(
            "piece",
            count_if("starts")
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
        )
        .groupBy(*_get_partition_columns(df, keys), "piece", *value_columns)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in measures.items()
            )
        )
    )
    if BLOCK_COLUMN not in df.columns:
        return partial_runs.withColumnRenamed("piece", "run_no")

    partial_runs = materialize(partial_runs)
    block_summaries = partial_runs.groupBy(*keys, BLOCK_COLUMN).agg(
        F.max("piece").alias("pieces"),
        min_by(run_value, "piece").alias("opens"),
        max_by(run_value, "piece").alias("closes"),
    )
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    continues_previous_run = (
        col("opens").eqNullSafe(lag("closes").over(group_window)).cast("int")
    )
    offsets = block_summaries.withColumn(
        "new_runs", col("pieces") - continues_previous_run
    ).select(
        *keys,
        BLOCK_COLUMN,
        (F.sum("new_runs").over(group_window) - col("pieces")).alias("runs_before"),
    )
    return (
        partial_runs.join(offsets, [*keys, BLOCK_COLUMN])
        .groupBy(
            *keys, expr("int(runs_before + piece)").alias("run_no"), *value_columns
        )
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score_columns: Sequence[str]
) -> DataFrame:
    """Add `place`, each row's rank within its keys by descending integer `score_columns`. Ties share a rank, leaving gaps.

    Only the distinct scores are ranked. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so the ranking input stays small even for many rows.
    """
    df = materialize(df)
    score_counts = (
        df.groupBy(*keys, *score_columns)
        .agg(F.count("*").alias("level"))
        .withColumn(BLOCK_COLUMN, -col(score_columns[0]))
    )
    ranked_scores = with_running_aggregates(
        score_counts,
        keys,
        [desc(score) for score in score_columns],
        ahead=running_sum(col("level")),
    )
    return skew_safe_join(
        df,
        ranked_scores.selectExpr(*keys, *score_columns, "int(ahead + 1) AS place"),
        [*keys, *score_columns],
        "inner",
    )


def _get_partition_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [*keys, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else list(keys)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
