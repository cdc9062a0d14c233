"""Surrogate key generation without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

NUM_ID_BUCKETS = 4096


def highest_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id, floored at 0, as a scalar subquery."""
    return df.selectExpr(f"greatest(max({id_column}), 0L)").scalar()


def with_surrogate_keys(
    members: DataFrame, natural_key: Sequence[str], id_column: str, above: Column
) -> DataFrame:
    """Assign distinct members unique ids greater than `above`. The ids are not consecutive.

    Members are hashed into buckets, each of which assigns ids in key order with a stride of `NUM_ID_BUCKETS`.
    The ids are deterministic for a given set of members, so a retried task assigns the same ones.
    """
    bucket = pmod(xxhash64(*natural_key), lit(NUM_ID_BUCKETS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return members.withColumn(
        id_column, row_index * NUM_ID_BUCKETS + bucket + 1
    ).withColumn(id_column, col(id_column) + above)
