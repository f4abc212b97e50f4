"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.session import checkpoint_dir
from forumflow.sources.raw import read_table

BROADCAST_ROWS = 500_000


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, source_dir, "documents")


def content_key(text: str | Column) -> Column:
    """Identifies a text by its content, so that exact copies share one key; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, into a Parquet table in the shared checkpoint folder, and read from there on.

    The files go when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, "saved")
    df.write.option("compression", "lz4_raw").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else as it is.

    Counting runs the plan of ``df``, so give it narrow rows that are saved
    already. Beyond the limit the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their dense ``rank`` from 0 on within ``group``, by ``order``, and the ``total`` of the group.

    A null is a group too. Rows are sorted by ranges of group and order, so a
    group of any size is spread over many tasks; only the number of its rows in each
    range is summed up.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    part = F.shiftright("place", 33).alias("part")
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.col(group).alias("of"), part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("of")
    shifts = saved(
        sizes.select("of", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    )
    return placed.join(if_small(shifts), F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("place", 33) == F.col("part"))).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "total"
    )
