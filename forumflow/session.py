"""Session-level settings every job relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every calendar rule in the jobs (signup month, activity day, UTC hour)
    is defined in UTC, and Spark's date functions follow the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage in iterative jobs.

    The cluster names it in ``spark.checkpoint.dir``. When the session has
    none, a local session uses a folder under its warehouse; on a cluster that
    is an error, as executors may not see such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, into the shared checkpoint folder, and read from there on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
