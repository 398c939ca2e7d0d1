"""Storage backends for an append-only log: plain files, or a catalog table in an installed table format.

All files are written by Spark's native writer. Both backends can read back the rows written by a given batch.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.sinks.batches import CHUNK_COLUMN
from rowtide.sinks.catalog import create_table, qualified_name
from rowtide.storage import Location, create_staging_folder, writer_with_success_marker
from rowtide.tables import schema_ddl

# File formats that round-trip data losslessly, with the options required to do so.
# JSON would otherwise truncate timestamps to milliseconds and write them in the session time zone.
FILE_FORMATS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "avro": {},
}
_LOSSY_FORMATS = ("csv", "text", "xml", "noop", "console")


class FileStore:
    """A folder of plain files that any reader of the format can open. Each file name identifies its batch."""

    def __init__(
        self,
        location: Location,
        columns: Mapping[str, str],
        file_format: str,
        partition_by: Sequence[str],
    ):
        self._location = location
        self._columns = columns
        self._format = file_format
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        return self._location.exists()

    def prepare(self) -> None:
        """Do nothing, as a file store needs no setup before the first write."""

    def read(self, **options: str) -> DataFrame:
        reader = self._location.spark.read.options(
            **FILE_FORMATS[self._format], **options
        )
        return reader.load(self._location.path, self._format, schema_ddl(self._columns))

    def read_batch(self, name: str) -> DataFrame:
        return self.read(pathGlobFilter=f"part-{name}-*")

    def add(self, df: DataFrame, name: str) -> None:
        # A unique attempt ID prevents this write from committing task output left by a killed write.
        attempt_id = time.time_ns() // 1_000_000 % 2**31
        options = {
            "mapreduce.output.basename": f"part-{name}",
            "mapreduce.job.application.attempt.id": attempt_id,
        }
        self._writer(df).options(**options).save(self._location.path, mode="append")

    def create(self, df: DataFrame) -> None:
        self._writer(df).save(self._location.path)

    def draft(self, df: DataFrame) -> FileStore:
        """Write all chunks of a batch in one job to a staging folder that is hidden from readers."""
        staging_store = FileStore(
            create_staging_folder(self._location),
            self._columns,
            self._format,
            [CHUNK_COLUMN, *self._partition_by],
        )
        staging_store.create(df)
        return staging_store

    def piece(self, chunk_number: int) -> FileStore:
        """Return the store for one staged chunk."""
        return FileStore(
            self._location / f"{CHUNK_COLUMN}={chunk_number}",
            self._columns,
            self._format,
            self._partition_by,
        )

    def take(self, chunk: FileStore, name: str) -> None:
        """Like :meth:`add`, but move a staged chunk's files into the store."""
        chunk._location.move_files(
            "*/" * len(self._partition_by) + "part-*", self._location, f"part-{name}-"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            writer_with_success_marker(df)
            .format(self._format)
            .options(**FILE_FORMATS[self._format])
        )
        return writer.partitionBy(self._partition_by)


class TableStore:
    """The catalog table ``<database>.<name>``, in a format such as Delta Lake or Iceberg.

    The session must be configured for the format. An extra column, ``_cdc_batch``, identifies each row's batch.
    """

    def __init__(
        self,
        location: Location,
        columns: Mapping[str, str],
        table_format: str,
        partition_by: Sequence[str],
        name: str,
    ) -> None:
        self._location = location
        self._spark = location.spark
        self._columns = columns
        self._format = table_format
        self._partition_by = partition_by
        self._database, _, self._table = name.rpartition(".")
        self._name = qualified_name(self._database, self._table)

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)

    def prepare(self) -> None:
        if not self.exists():
            columns_ddl = schema_ddl({"_cdc_batch": "string", **self._columns})
            create_table(
                self._location,
                self._database,
                self._table,
                columns_ddl,
                self._format,
                self._partition_by,
            )

    def read(self) -> DataFrame:
        return self._stored().select(*self._columns)

    def read_batch(self, name: str) -> DataFrame:
        return self._stored().where(col("_cdc_batch") == name).select(*self._columns)

    def add(self, df: DataFrame, name: str) -> None:
        df.withColumn("_cdc_batch", lit(name)).select(
            *self._stored().columns
        ).write.insertInto(self._name)

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise ValueError(f"the table {self._name} exists already")
        self.prepare()
        self.add(df, "load")

    def _stored(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)


def open_store(
    location: Location,
    columns: Mapping[str, str],
    data_format: str,
    partition_by: Sequence[str],
    name: str | None,
) -> FileStore | TableStore:
    """Return the store for a format. Reject lossy or unavailable formats, and table formats without a catalog name."""
    if data_format.lower() in _LOSSY_FORMATS:
        raise ValueError(
            f"the format {data_format!r} does not give back exactly what was written"
        )
    if not _is_format_available(location.spark, data_format):
        raise ValueError(f"the format {data_format!r} is not installed in this Spark")
    if data_format in FILE_FORMATS:
        return FileStore(location, columns, data_format, partition_by)
    if not name:
        raise ValueError(f"a log in the table format {data_format!r} needs a database")
    return TableStore(location, columns, data_format, partition_by, name)


def _is_format_available(spark: SparkSession, data_format: str) -> bool:
    data_source_class = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.DataSource"
    )
    try:
        data_source_class.lookupDataSource(
            data_format, spark._jsparkSession.sessionState().conf()
        )
    except (Py4JJavaError, PySparkException):
        return False
    return True
