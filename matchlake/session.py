"""Build a Spark session with the recommended settings for these jobs.

None of the settings affects results, so the library also works with an externally created session.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on skewed keys (team, batter or match number) rely on AQE to split large partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Match data compresses about 20x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A build compiles several hundred small stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the override's reference count and the value to restore when it reaches zero.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("matchlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config, restoring the original value when the last overlapping context exits."""
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
