"""A Spark session with defaults tuned for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Ensure timezone-aware timestamps resolve to the same date on every machine.
    "spark.sql.session.timeZone": "UTC",
    # Fitting explodes its input rows, so even small inputs benefit from multiple partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger methods, so avoid whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let Spark clean up intermediate checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; `settings` extend or override the defaults."""
    config = DEFAULT_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("slopewise").config(map=config).getOrCreate()
