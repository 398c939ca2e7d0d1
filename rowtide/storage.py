"""Utilities for any file system that Spark can write to, and scratch space shared by the cluster."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_GLOB_CHAR_PATTERN = re.compile(r"[][{}*?\\]")

_scratch_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = object.__new__(Location)
        child._place_in(self, name)
        return child

    def _place_in(self, parent: Location, name: str) -> None:
        """Initialize as a child of ``parent``, reusing its file system to avoid most JVM round trips."""
        self.spark, self._as_path, self._files = (
            parent.spark,
            parent._as_path,
            parent._files,
        )
        self.path = f"{parent.path}/{name}".rstrip("/")
        self._path = self._as_path(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether a write through :func:`writer_with_success_marker` completed in this folder."""
        return (self / SUCCESS_MARKER).exists()

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted names in this folder that match a glob pattern, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path, glob_filter)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_files(self, pattern: str, target: Location, prefix: str) -> None:
        """Move files matching a glob pattern to ``target``, preserving subfolders and prefixing the file names."""
        escaped_path = _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", self.path)
        depth = len(pattern.split("/"))
        for status in self._files.globStatus(
            self._as_path(f"{escaped_path}/{pattern}")
        ):
            source_path = status.getPath()
            *folders, name = source_path.toString().split("/")[-depth:]
            target_path = self._as_path(
                "/".join([target.path, *folders, prefix + name])
            )
            if not (
                self._files.mkdirs(target_path.getParent())
                and self._files.rename(source_path, target_path)
            ):
                raise OSError(f"could not move {source_path} to {target_path}")

    def copy_to(self, target: Location) -> None:
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        if not copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self.spark._jsc.hadoopConfiguration(),
        ):
            raise OSError(f"could not copy {self.path} to {target.path}")

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)


class ManagedFolder(Location):
    """A uniquely named folder owned by this process, and therefore the only kind that it may delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._place_in(parent, self.name)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create_folder()
        self._files.deleteOnExit(self._path)


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker, even if the cluster has disabled it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema, to represent an output before its first write."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.range(0).select(lit(None).cast(row_type).alias("row")).select("row.*")


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a scratch folder that every executor can access.

    It is removed when the enclosing :func:`scratch_scope` ends or, if there is none, when the application exits.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        root = spark.sparkContext.getCheckpointDir()
    return _register_for_cleanup(ManagedFolder(Location(spark, root), prefix))


def create_staging_folder(output: Location) -> ManagedFolder:
    """Like :func:`create_scratch_folder`, but hidden inside ``output`` so that staged files can be moved into place."""
    return _register_for_cleanup(ManagedFolder(output, "_draft"))


def _register_for_cleanup(folder: ManagedFolder) -> ManagedFolder:
    scope = _scratch_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created within the block on exit, so that long-running streams do not leak them."""
    folders: list[ManagedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_table(
    rows: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet to a folder that must not exist yet, and return a DataFrame that reads them back."""
    rows.write.partitionBy(*partition_by).parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics and enables column pruning in later reads.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, "stage") / "rows")


def materialize_by(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Like :func:`materialize`, but partition by ``column`` in one pass and return a DataFrame per given value."""
    location = create_scratch_folder(rows.sparkSession, "stage") / "rows"
    rows.write.partitionBy(column).parquet(location.path)
    spark = rows.sparkSession
    schema = rows.drop(column).schema

    def read_partition(folder: Location) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(folder.path)
            if folder.exists()
            else empty_dataframe(spark, schema)
        )

    return {value: read_partition(location / f"{column}={value}") for value in values}
