"""Small report frames built from driver-side values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string


def _literal(value, type_name: str) -> str:
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        return f"CAST(TIMESTAMP '{value.isoformat(sep=' ')}' AS {type_name})"
    if isinstance(value, dt.date):
        return f"CAST(DATE '{value.isoformat()}' AS {type_name})"
    if isinstance(value, (int, float)):
        return f"CAST({value!r} AS {type_name})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {type_name})"


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame of a few rows (a per-table report) from driver-side values.

    The rows become one inline ``VALUES`` relation, planned in the JVM
    without serializing anything through Python; use it only for bounded
    reports (one row per table or check), never for data.
    """
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    names = ", ".join(f"`{f.name}`" for f in st.fields)
    types = [f.dataType.simpleString() for f in st.fields]
    values = rows or [tuple([None] * len(types))]
    body = ", ".join("(" + ", ".join(_literal(v, t) for v, t in zip(r, types)) + ")" for r in values)
    df = spark.sql(f"SELECT * FROM VALUES {body} AS t({names})")
    return df if rows else df.limit(0)
