"""Spark settings for jobs that repeatedly run the same few query plans, such as streaming sinks.

These settings do not affect results, and Spark reads them only at application startup.
"""

from collections.abc import Mapping

SESSION_SETTINGS: Mapping[str, str] = {
    # The default codegen cache of 100 classes is too small to keep every sink's plans compiled between batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Each stream runs in a cloned session, and isolated sessions cannot share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
