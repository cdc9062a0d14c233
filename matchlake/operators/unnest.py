"""Explode arrays and maps into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, posexplode_outer


def unnest(
    df: DataFrame,
    collection: Column | str,
    position_column: str,
    *aliases: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per element, with a 1-based `position_column`. `aliases` name an array's value, or a map's key and value.

    A null or empty collection yields no rows, or one row of nulls with `keep_empty`. Unnesting two
    collections from the same parent row yields their Cartesian product.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return df.select(
        "*", explode(collection).alias(position_column, *aliases)
    ).withColumn(position_column, expr(f"{position_column} + 1"))
