"""Deduplication to one row per key.

Rows are reduced map-side before the shuffle, so even a heavily skewed key shuffles only one
row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first."""
    return _select_one_per_key(df, key, order_by, max_by)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by` with nulls first."""
    return _select_one_per_key(df, key, order_by, min_by)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are identical. Cheaper than `distinct` for wide rows."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(non_key_struct, struct(*order_by)).alias("chosen"))
        .select(*key, "chosen.*")
    )
