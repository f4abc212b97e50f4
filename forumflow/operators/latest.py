"""Keeping the latest version of each entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row by ``order``.

    ``order`` lists sort expressions (use ``.desc_nulls_last()`` for
    "greatest wins"). The shuffle is by key only, and each key holds just
    its few versions, so even a hot entity never gathers in one task. A
    ``row_number() == 1`` filter lets Spark apply a per-partition group
    limit before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")
