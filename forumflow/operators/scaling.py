"""Linear rescaling of a metric to a display range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scaled(v: Column, lo_v: Column, hi_v: Column, lo: float, hi: float, constant: float) -> Column:
    span = hi_v - lo_v
    return F.when(
        span > 0, F.lit(float(lo)) + F.lit(float(hi - lo)) * (v - lo_v).cast("double") / span.cast("double")
    ).otherwise(F.lit(float(constant)))


def minmax_scale(
    df: DataFrame,
    column: str,
    out: str,
    lo: float = 10.0,
    hi: float = 100.0,
    constant: float = 50.0,
    bounded_rows: bool = False,
) -> DataFrame:
    """Add ``out``: ``column`` mapped linearly from its [min, max] onto [lo, hi].

    When min equals max every row gets ``constant``. The range is taken over
    the rows of ``df``. With ``bounded_rows`` (the caller has cut ``df`` to a
    few rows, e.g. a top-k) the range comes from a whole-frame window;
    otherwise it is one aggregate whose two values are inlined as literals,
    which avoids funnelling a large table through a single partition.
    """
    v = F.col(column)
    if bounded_rows:
        whole = Window.partitionBy()
        return df.withColumn(out, _scaled(v, F.min(v).over(whole), F.max(v).over(whole), lo, hi, constant))
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if row is None or row["lo"] is None:
        return df.withColumn(out, F.lit(float(constant)))
    return df.withColumn(out, _scaled(v, F.lit(row["lo"]), F.lit(row["hi"]), lo, hi, constant))
