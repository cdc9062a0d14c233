"""Shared streaming utilities for processing micro-batches and replaying a stored table as a stream.

A job takes a streaming DataFrame and a warehouse, and returns a writer that still needs a checkpoint
location and a trigger. Rows can arrive years late, so no job sets a watermark. Batch processing is
idempotent, so reprocessing a batch after a restart is safe.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from matchlake.operators.joins import skew_safe_join, with_join_hint
from matchlake.sources.filesystem import Location
from matchlake.sources.partitions import write_partitioned
from matchlake.sources.scratch import materialize, new_scratch_path, short_lived_steps
from matchlake.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

MAX_KEY_RANGES = 64

# SQL expression templates that bucket nearby key values together, by data type.
_KEY_BUCKET_TEMPLATES = {
    "bigint": "shiftright({0}, 12)",
    "timestamp_ntz": "date({0})",
    "string": "left({0}, length({0}) - 8)",
}


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to `handler`."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with short_lived_steps():
            handler(batch)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a range predicate covering the batch's keys, which Parquet can use to skip files and pages.

    Keys are bucketed, so a late row adds a narrow range instead of widening a single range over the whole
    history. Falls back to one min/max range if the batch spans more than `MAX_KEY_RANGES` buckets.
    """
    key_type = batch.schema[key].dataType
    buckets = batch.groupBy(
        expr(_KEY_BUCKET_TEMPLATES[key_type.simpleString()].format(key))
    )
    # Collect the bounds as strings, since a TIMESTAMP_NTZ would gain a time zone on a round trip through Python.
    bounds = [
        F.min(key).cast("string").alias("low"),
        F.max(key).cast("string").alias("high"),
    ]
    ranges = buckets.agg(*bounds).limit(MAX_KEY_RANGES + 1).collect()
    if len(ranges) > MAX_KEY_RANGES:
        ranges = batch.agg(*bounds).collect()
    predicates = (
        col(key).between(lit(row.low).cast(key_type), lit(row.high).cast(key_type))
        for row in ranges
    )
    return reduce(operator.or_, predicates, lit(False))


def filter_to_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in the batch, using key ranges to prune the scan."""
    batch_keys = materialize(batch.select(key).distinct())
    return skew_safe_join(
        df.filter(build_key_range_filter(batch_keys, key)),
        with_join_hint(batch_keys),
        [key],
        "left_semi",
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    batch_by: Sequence[str],
    job: StreamingJob,
    warehouse: Warehouse,
    parts: int = 2,
) -> None:
    """Backfill a job by replaying a stored table through a file source in `parts` batches.

    Rows with the same `batch_by` values land in the same batch. The stream stops after each batch and
    resumes from its checkpoint for the next, as a scheduled job would.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    part = pmod(xxhash64(*batch_by), lit(parts))
    write_partitioned(df.withColumn("part", part), f"{replay_dir}/waiting", "part")
    Location(spark, f"{replay_dir}/feed").create_folder()
    for index, name in enumerate(
        Location(spark, f"{replay_dir}/waiting").child_names()
    ):
        if name.startswith("part="):
            Location(spark, f"{replay_dir}/waiting/{name}").move_to(
                Location(spark, f"{replay_dir}/feed/{index}")
            )
            stream = (
                spark.readStream.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(f"{replay_dir}/feed")
            )
            run_available_now(job(stream, warehouse), f"{replay_dir}/checkpoint")
