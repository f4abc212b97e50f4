"""Writing and reading the pipeline's own tables.

Tables are Parquet folders under one root (by default the database folder
inside the session's warehouse) and are registered as external tables in a
catalog database, so SQL users can query them by name while the jobs read
them by path.

A table that is replaced in full gets a new version folder each time, and
the newest one that was written to its end is the table. A load that fails
midway leaves the old rows in place, readers keep the version they opened,
and two loads at once don't disturb each other. ``remove_replaced`` drops
versions that the same run has written and replaced; older ones stay until
whoever owns the storage removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumflow.operators.local import small_frame

DEFAULT_DATABASE = "forumflow"


class TableStore:
    """Parquet tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE, root: str | None = None):
        self.spark = spark
        self.database = database
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/{database}.db"
        self.root = root.rstrip("/")
        self._written: list[str] = []

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> "TableStore":
        """A store for tables that accumulate state from one source feed.

        Merged, streamed and incrementally loaded tables keep state across
        runs; keying their folder by the source location keeps two feeds
        (say, a test extract and production) from merging into each other.
        """
        from forumflow import __version__

        base = cls(spark, database)
        feed = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        # The layout version keeps state written by an older table layout apart.
        return cls(spark, database, f"{base.root}/feeds/{feed}-v{__version__}")

    def path(self, name: str) -> str:
        """The folder of the table's current version; for tables that are never replaced in full, the table's own."""
        return self.version(name) or f"{self.root}/{name}"

    def version(self, name: str) -> str | None:
        """The folder of the newest version that was written to its end, if the table has any."""
        for version in sorted(self.names(f"{self.root}/_versions/{name}"), reverse=True):
            if self.finished(f"{self.root}/_versions/{name}/{version}"):
                return f"{self.root}/_versions/{name}/{version}"
        return None

    def _at(self, path: str):
        """The file system of ``path``, and the path as that file system takes it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def finished(self, folder: str) -> bool:
        """Whether a write into ``folder`` has come to its end."""
        fs, path = self._at(f"{folder}/_SUCCESS")
        return bool(fs.exists(path))

    def names(self, folder: str) -> list[str]:
        """Names of what lies in ``folder``; none if it does not exist."""
        fs, path = self._at(folder)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def size(self, folder: str) -> int:
        """Bytes under ``folder``; 0 if it does not exist."""
        fs, path = self._at(folder)
        return int(fs.getContentSummary(path).getLength()) if fs.exists(path) else 0

    def remove_replaced(self, name: str) -> int:
        """Removes the versions of ``name`` that this store has written and replaced since; returns how many.

        Versions of earlier runs stay: whoever owns the storage removes them. Frames read
        from a removed version can't be used any more.
        """
        current, removed = self.path(name), 0
        for version in [v for v in self._written if v.startswith(f"{self.root}/_versions/{name}/") and v != current]:
            fs, path = self._at(version)
            removed += bool(fs.delete(path, True))
            self._written.remove(version)
        return removed

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    # -- writes ---------------------------------------------------------

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` in full with ``df`` and return it read back."""
        written = self.write(df, name, partition_by)
        self.register(name, df.schema, partition_by)
        return written

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the data of table ``name`` in full, without touching the catalog; returns the version written."""
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        version = f"{self.root}/_versions/{name}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self._written.append(version)
        writer.save(version)
        written = self.spark.read.schema(df.schema).parquet(version)
        return written.select(*[f"`{c}`" for c in df.columns]) if partition_by else written

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions that ``df`` holds rows for.

        Dynamic partition overwrite leaves every other partition untouched,
        so loading a batch twice, or a backfill of old days, is idempotent.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format("parquet")
            .save(self.path(name))
        )

    # -- catalog ----------------------------------------------------------

    def declare(self, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create table ``name`` empty with a declared schema, replacing any earlier one.

        The table gets a new version without rows.
        """
        self.create_database()
        empty = small_frame(self.spark, [], schema)
        self.write(empty, name, partition_by)
        self.register(name, schema, partition_by)

    def register(self, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """(Re)register the folder of ``name`` as an external table."""
        self.create_database()
        self._drop_entry(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = ""
        if partition_by:
            partitioned = "PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet "
            f"{partitioned} LOCATION '{self.path(name)}'"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def _drop_entry(self, name: str) -> None:
        qualified = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(qualified):
            kind = self.spark.catalog.getTable(qualified).tableType
            if kind == "MANAGED":
                raise ValueError(f"{qualified} is a managed table; refusing to replace it")
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    # -- reads ----------------------------------------------------------

    def read(self, name: str, schema: StructType | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
        """Read table ``name`` by path; with ``schema``, no inference is needed."""
        reader = self.spark.read.format("parquet")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.path(name))
        if schema is not None and partition_by:
            df = df.select(*schema.fieldNames())
        return df

    def exists(self, name: str) -> bool:
        fs, path = self._at(self.path(name))
        return bool(fs.exists(path))
