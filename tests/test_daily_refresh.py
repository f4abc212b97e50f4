"""Loads by ranges of days against a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from forumflow.plans.posts import load_comment_days
from forumflow.sources import Source, TableStore


def files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_files_of_a_day_follow_its_size(spark, tmp_path):
    store = TableStore(spark, "files_test", str(tmp_path))
    day = F.when(F.col("Id") < 900, "2020-01-01").otherwise(F.concat(F.lit("2020-01-"), (F.col("Id") % 9 + 10).cast("string")))
    # Spark would join files as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    load_comment_days(store, spark.range(1000).toDF("Id").withColumn("CreationDate", day.cast("timestamp")), "t", rows_per_file=100)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = lambda d: sum(f.endswith(".parquet") for f in os.listdir(tmp_path / "t" / f"day={d}"))
    assert written("2020-01-01") > 3 and written("2020-01-12") == 1
    assert spark.read.parquet(store.path("t")).count() == 1000
