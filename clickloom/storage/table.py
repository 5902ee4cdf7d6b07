"""Versioned, partitioned Parquet tables with atomic commits.

Each commit writes a new data directory, then a small numbered manifest that maps each partition to its directory.
Nothing is overwritten, so a failed run leaves the previous version readable, and a job can read the table it is about
to update. Reads are plain Parquet scans.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.scratch import PARQUET_CODEC
from clickloom.storage.layouts import UNPARTITIONED, Layout

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE = "table_write"

MetadataFactory = Callable[[int], dict]

_written_by_this_run: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table first."""


def partition_name(value: Column) -> Column:
    """Format a partition value the way Spark does in directory names."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


def collect_partition_names(df: DataFrame, partition_col: Column) -> set[str]:
    """Collect a column's distinct partition names. The result is bounded by the date range or the slice count."""
    return {
        name
        for (name,) in df.select(partition_name(partition_col)).distinct().collect()
    }


class Table:
    """A single-writer table. Reads use the snapshot from when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._state = self._greatest_version()

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def note(self) -> dict:
        """Metadata recorded with the last commit, such as the run or micro-batch that produced it."""
        return self._state["note"]

    @property
    def layout(self) -> Layout:
        return Layout.described_by(**self._state["layout"])

    @property
    def folders(self) -> dict[str, str]:
        """Mapping of partition name to directory path."""
        return {
            name: f"{self.path}/{folder}"
            for name, folder in self._state["folders"].items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with its original columns. If ``partitions`` is given, list and read only their files."""
        return self.scan(partitions).drop(self.layout.column or WRITE)

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include the layout's partition column."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(self._state["schema"])
        folders = [
            folder
            for name, folder in self.folders.items()
            if partitions is None or name in partitions
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop(WRITE)
        )

    def replace(
        self,
        df: DataFrame,
        note: dict | MetadataFactory | None = None,
        layout: Layout = UNPARTITIONED,
        in_place: bool = False,
    ) -> Table:
        """Replace the whole table with ``df``, regardless of the previous schema and layout.

        ``note`` may be a function of the row count, which is then taken from the written files. With ``in_place``,
        each task writes its own rows, skipping the layout's shuffle.
        """
        df = (
            _with_partition_column(df, layout)
            if in_place
            else layout.distribute(_with_partition_column(df, layout))
        )
        folders = self._write(df, layout)
        if callable(note):
            paths = [f"{self.path}/{folder}" for folder in folders.values()]
            note = note(self.spark.read.schema(df.schema).parquet(*paths).count())
        return self._publish(
            note, folders, schema=df.schema.jsonValue(), layout=layout.describe()
        )

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        note: dict | None = None,
        staying: DataFrame | None = None,
    ) -> Table:
        """Replace the given partitions with ``df`` plus the ``staying`` rows, which are copied without a shuffle."""
        layout = self.layout
        table_schema = StructType.fromJson(self._state["schema"])
        df = layout.distribute(_with_partition_column(df, layout))
        if {f.name: f.dataType for f in table_schema} != {
            f.name: f.dataType for f in df.schema
        }:
            raise ValueError(
                f"The columns of {self.path} have changed; it needs a full refresh"
            )
        if staying:
            df = df.unionByName(_with_partition_column(staying, layout))
        unchanged = {
            name: folder
            for name, folder in self._state["folders"].items()
            if name not in partitions
        }
        return self._publish(
            note, unchanged | (self._write(df, layout) if partitions else {})
        )

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and failed writes, for a retention job to delete once readers finish."""
        active, unreferenced = set(self._state["folders"].values()), []
        for write_dir in self._names(f"{WRITE}=*"):
            partition_dirs = {
                f"{write_dir}/{name}" for name in self._names(f"{write_dir}/*=*")
            }
            unreferenced += (
                partition_dirs - active
                if partition_dirs & active
                else {write_dir} - active
            )
        return sorted(f"{self.path}/{folder}" for folder in unreferenced)

    def remove_own_superseded(self) -> list[str]:
        """Delete the `superseded_folders` written by the current run and return the remaining ones."""
        for folder in self.superseded_folders():
            if (
                folder.removeprefix(f"{self.path}/").split("/")[0]
                in _written_by_this_run
            ):
                self._files.delete(self._hadoop_path(folder), True)
        return self.superseded_folders()

    def _write(self, df: DataFrame, layout: Layout) -> dict[str, str]:
        """Write ``df`` to a new directory, named like a partition so Spark can read several under one base path."""
        write_dir = f"{WRITE}=v{self.version + 1:010d}-{uuid.uuid4().hex}"
        _written_by_this_run.add(write_dir)
        if not layout.column:
            df.write.parquet(f"{self.path}/{write_dir}", compression=PARQUET_CODEC)
            return {"": write_dir}
        sorted_df = df.sortWithinPartitions(layout.column, *layout.file_order())
        sorted_df.write.partitionBy(layout.column).parquet(
            f"{self.path}/{write_dir}", compression=PARQUET_CODEC
        )
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in self._names(f"{write_dir}/{layout.column}=*")
        }

    def _publish(
        self, note: dict | None, folders: dict[str, str], **table_metadata: dict
    ) -> Table:
        """Commit the next version atomically by writing its manifest to a temporary file and renaming it."""
        manifest = {
            **self._state,
            **table_metadata,
            "version": self.version + 1,
            "folders": folders,
            "note": note or {},
        }
        temp_path, final_path = (
            self._at(f"_versions/{name}")
            for name in (uuid.uuid4().hex, f"{manifest['version']:010d}.json")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"{self.path} already has a version {manifest['version']}"
            )
        self._state = manifest
        return self

    def _greatest_version(self) -> dict:
        versions = self._files.globStatus(self._at("_versions/*.json"))
        if not versions:
            return {"version": 0, "folders": {}, "note": {}}
        stream = self._files.open(versions[-1].getPath())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def _at(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")


def _with_partition_column(df: DataFrame, layout: Layout) -> DataFrame:
    return df.withColumn(layout.column, layout.partition()) if layout.column else df
