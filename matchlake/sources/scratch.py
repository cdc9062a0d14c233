"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.filesystem import Location

_scoped_checkpoints: ContextVar[list[Location] | None] = ContextVar(
    "steps_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/matchlake-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to scratch storage as Parquet and read it back.

    The checkpoint survives executor loss, truncates lineage in iterative jobs, and gives Spark a known
    size for join planning. It is deleted when the application exits, or earlier if created
    inside `short_lived_steps`.
    """
    spark = df.sparkSession
    checkpoint_path = new_scratch_path(spark, "step")
    df.write.parquet(checkpoint_path)
    if (checkpoints := _scoped_checkpoints.get()) is None:
        Location(spark, checkpoint_path).remove_when_spark_exits()
    else:
        checkpoints.append(Location(spark, checkpoint_path))
    return spark.read.schema(df.schema).parquet(checkpoint_path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the checkpoints `materialize` wrote in this context, so long-running jobs don't accumulate them."""
    checkpoints: list[Location] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint.remove()
