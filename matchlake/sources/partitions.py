"""Write partitioned output without sorting the rows."""

from pyspark.sql import DataFrame

from matchlake.session import setting

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64


def write_partitioned(df: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write Parquet partitioned by `partition_columns`.

    By default, each task sorts its rows by partition before writing. This keeps one open writer per partition instead.
    """
    with setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        df.write.partitionBy(*partition_columns).parquet(folder)
