"""Joins that handle key skew and choose broadcasts by measured table size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    map_from_entries,
    struct,
    try_element_at,
)

from matchlake.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to a `lookup_df` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream reuses their partitioning. That fails in the most common case, a table that
    was just aggregated by the join key. Adding the key's hash to the join keys forces dedicated
    shuffles for the join. Spark still broadcasts the lookup table if it turns out to be small.
    """
    key_hash = F.hash(*on)
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*on, "_route"], how
    )
    return joined_df.drop("_route")


def skew_safe_join_distinct(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join the distinct rows of `df` to a `lookup_df` with one row per key, as in `skew_safe_join`.

    Spark detects skew by compressed size, so it can miss a large number of identical rows. To keep duplicates
    out of a shuffle join, deduplicate before joining, or afterwards if the lookup table can be broadcast.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how).distinct()
    return skew_safe_join(df.distinct(), lookup_df, on, how)


def with_child_row_counts(
    df: DataFrame, key: Sequence[str], **child_dfs: DataFrame
) -> DataFrame:
    """Add one column per child table, with its row count for each row's key."""
    result_df = df
    for name, child_df in child_dfs.items():
        result_df = skew_safe_join(
            result_df, child_df.groupBy(*key).agg(count("*").alias(name)), key
        )
    return result_df.selectExpr(
        *df.columns, *(f"zeroifnull({name}) AS {name}" for name in child_dfs)
    )


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Scan DataFrames with flat schemas and return whether their combined size is within the broadcast limit."""
    size_dfs = []
    for df in dfs:
        string_lengths = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        size_dfs.append(
            df.selectExpr(
                " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_lengths])
                + " AS bytes"
            )
        )
    return (
        union_all(size_dfs).agg(F.sum("bytes")).first()[0] or 0
    ) <= BROADCAST_LIMIT_BYTES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a join's build side as broadcast if it fits, or else shuffle hash, so the other side is never sorted."""
    return broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def filter_referenced_members(
    dimension: DataFrame, name: str, df: DataFrame, role_columns: Sequence[str]
) -> DataFrame:
    """Keep dimension members whose `name` appears in any of the `role_columns` of `df`. Many are unreferenced."""
    referenced_names = df.select(explode(array(*role_columns)).alias(name)).distinct()
    return materialize(skew_safe_join(dimension, referenced_names, [name], "left_semi"))


def resolve_dimension_ids(
    df: DataFrame,
    roles: dict[str, Sequence[Column]],
    members: DataFrame,
    partition_exprs: Sequence[str],
    how: str = "left",
    context: DataFrame | None = None,
) -> DataFrame:
    """Join the dimension `members` (name, *qualifiers, id) once per role, and add each id as `<role>_id`.

    `roles` maps each name column of `df` to its qualifiers, and `how` is "left" or "inner". `partition_exprs` lists
    SQL expressions that split `df` into partitions with few distinct names each. Qualifiers may reference `context`,
    which must be unique on its first column. That column must be listed in `partition_exprs`.

    Small tables are broadcast, so `df` is not shuffled. Large ones would need a shuffle of `df` per role,
    so each partition gets a lookup map of the members it references, and `df` is shuffled once to join it.
    """
    join_key = [f"_key_{i}" for i in range(len(members.columns) - 1)]
    role_keys = {
        role: dict(zip(join_key, [col(role), *qualifiers], strict=True))
        for role, qualifiers in roles.items()
    }
    context_key = [] if context is None else context.columns[:1]
    if fits_broadcast(members) and (context is None or fits_broadcast(context)):
        df = (
            df
            if context is None
            else skew_safe_join(df, broadcast(context), context_key)
        )
        for role, key_exprs in role_keys.items():
            df = skew_safe_join(
                df.withColumns(key_exprs),
                broadcast(members.toDF(*join_key, f"{role}_id")),
                join_key,
                how,
            ).drop(*join_key)
        return df

    # Cast the partition key to a string to make the join null-safe.
    df = df.withColumn("_part", F.expr(f"string(struct({', '.join(partition_exprs)}))"))
    referenced_names = df.select(
        "_part", *context_key, explode(array(*roles)).alias(join_key[0])
    ).distinct()
    member_ids = (
        members.toDF(*join_key, "id")
        .dropna()
        .groupBy(*join_key)
        .agg(collect_list("id").alias("ids"))
    )
    ids_by_key = map_from_entries(collect_list(struct(struct(*join_key), "ids")))
    lookup_maps = (
        skew_safe_join(referenced_names, member_ids, join_key[:1])
        .groupBy("_part", *context_key)
        .agg(ids_by_key.alias("_members"))
    )
    lookup_maps = (
        lookup_maps
        if context is None
        else skew_safe_join(lookup_maps, context, context_key).drop(*context_key)
    )
    id_columns = {
        f"{role}_id": try_element_at(
            "_members", struct(*(expr.alias(name) for name, expr in key_exprs.items()))
        )
        for role, key_exprs in role_keys.items()
    }
    df = (
        skew_safe_join(df, lookup_maps.hint("shuffle_hash"), ["_part"], "inner")
        .withColumns(id_columns)
        .drop("_part", "_members")
    )
    for name in id_columns:
        df = df.withColumn(
            name, explode(name) if how == "inner" else explode_outer(name)
        )
    return df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
