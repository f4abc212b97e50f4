"""Reading the raw export.

Each raw table is a Parquet file or folder named after the table under one
source folder. Readers stay lazy: callers select the columns they need so
that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven tables of the export that are loaded into bronze, in load order.
SOURCE_TABLES = ("posts", "users", "comments", "votes", "badges", "postlinks", "posthistory")


def table_path(source_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of raw table ``name`` under ``source_dir``.

    The table is ``<source_dir>/<name>.parquet`` (a file or a folder); with a
    session, a plain ``<source_dir>/<name>`` folder is used when that is what
    exists.
    """
    base = source_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    if spark is not None and not _exists(spark, path) and _exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan one raw table.

    Post history is exported with nanosecond times, which Spark can only read
    as whole numbers; the session setting for that is made here.
    """
    if name == "posthistory":
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(table_path(source_dir, name, spark))


class Source:
    """The raw tables of one export, scanned lazily by name.

    ``Source(spark, path).posts`` is the posts table; every attribute read
    builds a fresh scan, so unused columns are pruned per query.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
