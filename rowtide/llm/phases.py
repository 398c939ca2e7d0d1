"""Limit the peak disk usage of a multi-phase job to that of its largest phase."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.storage import create_scratch_folder, scratch_scope, write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_phase(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``build`` to shared scratch storage and clean up its intermediate data.

    Staged tables are deleted when the phase ends. Spark deletes each query's shuffle files as soon as
    the query finishes, which is safe because every later query reads from a materialised table.
    """
    output_path = create_scratch_folder(spark, "phase") / "rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            return write_table(build(), output_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
