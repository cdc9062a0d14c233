"""Helpers for overriding Spark settings and inspecting executed query plans."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

# Make small data behave like large data: disable auto-broadcast and partition coalescing, and lower skew thresholds.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, carrying: str = "") -> int:
    """Execute the plan and count shuffled rows, optionally only in exchanges whose schema contains `carrying`."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    total, stack = 0, [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange" and carrying in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@contextmanager
def write_plans(spark, place: str):
    """Capture the plans of Parquet writes whose path contains `place`, with concurrent writers off (the default)."""
    plans = []
    original_write = DataFrameWriter.parquet
    skip_mode = getattr(
        spark._jvm, "org.apache.spark.sql.execution.CommandExecutionMode"
    ).SKIP()

    def capture_plan_and_write(writer, path):
        if place in path:
            command = writer._jwrite.format("parquet").saveCommand(
                spark._jvm.scala.Option.apply(path)
            )
            execution = writer._spark._jsparkSession.sessionState().executePlan(
                command, skip_mode
            )
            plans.append(execution.executedPlan().toString())
        original_write(writer, path)

    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            yield plans
