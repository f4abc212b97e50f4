"""Schema validation of raw tables at ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.functions import whole_number
from forumflow.operators.local import small_frame
from forumflow.sources.raw import SOURCE_TABLES, Source
from forumflow.sources.schemas import expected_schema


def _fails_cast(c: Column, expected: str) -> Column:
    """True when a non-null value does not read as ``expected`` after trimming."""
    if expected in ("tinyint", "smallint", "int", "bigint"):
        return c.isNotNull() & whole_number(c, expected).isNull()
    text = F.trim(c.cast("string"))
    return c.isNotNull() & text.try_cast(expected).isNull()


SCHEMA_REPORT = (
    "table_name string, column_name string, expected_type string, actual_type string, "
    "status string, failed_casts bigint"
)


def schema_rows(name: str, df: DataFrame) -> list[tuple]:
    """Per column of one table: expected and actual type, status and failed casts.

    Types come from the schemas alone; only columns whose types differ are
    scanned, in one aggregate over the table.
    """
    expected = {f.name: f.dataType.simpleString() for f in expected_schema(name).fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    order = list(expected) + [c for c in actual if c not in expected]
    mismatched = [c for c in order if c in expected and c in actual and expected[c] != actual[c]]
    failed = {}
    if mismatched:
        row = df.agg(
            *[F.count_if(_fails_cast(F.col(f"`{c}`"), expected[c])).alias(c) for c in mismatched]
        ).first()
        failed = {c: row[c] for c in mismatched}
    rows = []
    for c in order:
        e, a = expected.get(c), actual.get(c)
        status = "missing" if a is None else "unexpected" if e is None else "ok" if e == a else "type_mismatch"
        rows.append((name, c, e, a, status, int(failed.get(c, 0))))
    return rows


def dq_schema(src: Source, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Schema validation of the raw tables: one row per (table, column)."""
    rows = [r for name in tables for r in schema_rows(name, src.table(name))]
    return small_frame(src.spark, rows, SCHEMA_REPORT)
