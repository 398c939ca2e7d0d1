"""Streaming reads of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.storage import Location

DEFAULT_MAX_BYTES_PER_TRIGGER = 1 << 30


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a Parquet folder or a single file.

    Each trigger reads up to ``max_bytes`` of new files, and always at least one file. None disables the limit.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if Location(spark, path).is_file():
        # The file stream source only accepts a folder or a glob, so express a single file as a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)
