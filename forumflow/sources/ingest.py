"""Bronze ingest: raw export -> typed bronze tables.

Conversions, in one projection per table:

* every binary column becomes text holding the same UTF-8 bytes;
* ``posthistory.CreationDate`` (epoch nanoseconds) becomes a timestamp
  truncated to the microsecond;
* ``posts`` gains ``post_type_id``, the trimmed ``PostTypeId`` as an int.

Tables other than ``posthistory`` are partitioned by the UTC year of their
event time (``event_year``), so year-bounded reads prune whole folders.
Loads replace each table in full; rerunning a stopped load gives the same
tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType, TimestampType

from forumflow.functions import nanos_to_timestamp, post_type_id, utf8_text
from forumflow.session import use_utc
from forumflow.sources.raw import SOURCE_TABLES, Source
from forumflow.sources.tables import TableStore
from forumflow.sources.validation import dq_schema
from forumflow.operators.local import small_frame

PARTITION_COLUMN = "event_year"

# Event-time column that partitions each bronze table by year; posthistory
# is left unpartitioned.
EVENT_TIME = {
    "posts": "CreationDate",
    "users": "CreationDate",
    "comments": "CreationDate",
    "votes": "CreationDate",
    "badges": "Date",
    "postlinks": "CreationDate",
}

# Tables a year-scoped load filters by year; the rest are always taken whole.
YEAR_SCOPED = ("posts", "comments", "votes", "posthistory")


def to_bronze(name: str, raw: DataFrame) -> DataFrame:
    """Typed bronze rows of raw table ``name``; same rows, same column order."""
    cols: list[Column] = []
    for f in raw.schema.fields:
        if name == "posthistory" and f.name == "CreationDate":
            cols.append(nanos_to_timestamp(f.name).alias(f.name))
        elif isinstance(f.dataType, BinaryType):
            cols.append(utf8_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    if name == "posts":
        cols.append(post_type_id("PostTypeId").alias("post_type_id"))
    return raw.select(*cols)


def bronze_schema(name: str, raw: StructType) -> StructType:
    """Declared bronze schema for a raw schema (no partition column)."""
    fields = []
    for f in raw.fields:
        if name == "posthistory" and f.name == "CreationDate":
            fields.append(StructField(f.name, TimestampType(), True))
        elif isinstance(f.dataType, BinaryType):
            fields.append(StructField(f.name, StringType(), True))
        else:
            fields.append(StructField(f.name, f.dataType, True))
    if name == "posts":
        fields.append(StructField("post_type_id", IntegerType(), True))
    return StructType(fields)


def with_partition(name: str, bronze: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    if name not in EVENT_TIME:
        return bronze, ()
    return bronze.withColumn(PARTITION_COLUMN, F.year(EVENT_TIME[name])), (PARTITION_COLUMN,)


def year_filter(name: str, raw: DataFrame, year: int) -> DataFrame:
    """Rows of ``raw`` whose event time falls in UTC calendar ``year``.

    Written as a range on the stored column so Parquet statistics can skip
    row groups; posthistory's range is in epoch nanoseconds.
    """
    if name == "posthistory":
        start = F.unix_micros(F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        end = F.unix_micros(F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        c = F.col("CreationDate")
        return raw.where((c >= start * 1000) & (c < end * 1000))
    c = F.col(EVENT_TIME[name])
    return raw.where((c >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp")) & (c < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp")))


def load_table(store: TableStore, name: str, raw: DataFrame) -> DataFrame:
    """Write bronze table ``name`` from ``raw`` in full; returns it read back."""
    bronze, partition_by = with_partition(name, to_bronze(name, raw))
    written = store.overwrite(bronze, name, partition_by)
    return written.drop(PARTITION_COLUMN) if partition_by else written


def bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    tables: Sequence[str] = SOURCE_TABLES,
    check_schema: bool = True,
    parallelism: int = 4,
) -> list[tuple[str, int, int, int]]:
    """Load each raw table into bronze; returns (table, read, written, binary columns).

    With ``check_schema`` the raw schemas are validated first and the
    results replace the ``dq_schema`` check table.
    """
    use_utc(spark)
    src = Source(spark, source_dir)
    if check_schema:
        store.overwrite(dq_schema(src, tables), "dq_schema")

    def load(name: str) -> tuple[str, int, int, int, StructType, tuple[str, ...]]:
        raw = src.table(name)
        binary = sum(isinstance(f.dataType, BinaryType) for f in raw.schema.fields)
        bronze, partition_by = with_partition(name, to_bronze(name, raw))
        written = store.write(bronze, name, partition_by).count()
        return name, raw.count(), written, binary, bronze.schema, partition_by

    # The tables are independent, so their loads run as concurrent Spark
    # jobs; catalog entries are then registered one at a time.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        loaded = list(pool.map(load, tables))
    report = []
    for name, read, written, binary, schema, partition_by in loaded:
        store.register(name, schema, partition_by)
        report.append((name, read, written, binary))
    return report


def bronze_ingest_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load all seven raw tables into bronze and report the row counts."""
    store = store or TableStore(spark)
    report = bronze_ingest(spark, source_dir, store)
    return small_frame(
        spark,
        report, "table_name string, rows_read bigint, rows_written bigint, binary_columns int"
    )


def year_scoped_ingest_job(
    spark: SparkSession, source_dir: str, year: int = 2008, store: TableStore | None = None
) -> DataFrame:
    """Load one calendar year of posts, comments, votes and history, and all users, badges and links.

    By default the tables go to their own database (``forumflow_year``), so
    a one-year extract never replaces the full bronze tables.
    """
    use_utc(spark)
    store = store or TableStore(spark, database="forumflow_year")
    src = Source(spark, source_dir)
    store.overwrite(dq_schema(src), "dq_schema")
    report = []
    for name in SOURCE_TABLES:
        raw = src.table(name)
        if name in YEAR_SCOPED:
            raw = year_filter(name, raw, year)
        report.append((name, load_table(store, name, raw).count()))
    return small_frame(spark, report, "table_name string, rows_written bigint")


def bronze_schema_setup_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create the database and the seven empty typed bronze tables; report their columns."""
    store = store or TableStore(spark)
    store.create_database()
    src = Source(spark, source_dir)
    rows = []
    for name in SOURCE_TABLES:
        schema = bronze_schema(name, src.table(name).schema)
        partition_by: tuple[str, ...] = ()
        declared = schema
        if name in EVENT_TIME:
            declared = StructType([*schema.fields, StructField(PARTITION_COLUMN, IntegerType(), True)])
            partition_by = (PARTITION_COLUMN,)
        store.declare(name, declared, partition_by)
        rows.extend((name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields))
    return small_frame(spark, rows, "table_name string, position int, column_name string, data_type string")


def history_ingest_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze table ``posthistory``, replaced in full and returned.

    The files may hold times as true nanosecond timestamps, as the export does, or as whole epoch
    nanoseconds; either way they are cut to the microsecond, never rounded.
    """
    use_utc(spark)
    return load_table(store or TableStore(spark), "posthistory", Source(spark, source_dir).posthistory)


# -- single-table operators ------------------------------------------------------


def parquet_scan_job(spark: SparkSession, source_dir: str, table: str = "posts") -> DataFrame:
    """One raw table as the export stores it (schema read from the files)."""
    return Source(spark, source_dir).table(table)


def year_scoped_scan_job(spark: SparkSession, source_dir: str, table: str = "posts", year: int = 2008) -> DataFrame:
    """A raw table cut to one UTC calendar year; users, badges and links are always whole."""
    use_utc(spark)
    raw = Source(spark, source_dir).table(table)
    return year_filter(table, raw, year) if table in YEAR_SCOPED else raw


def binary_to_string_job(spark: SparkSession, source_dir: str, table: str = "posts") -> DataFrame:
    """A raw table with every binary column decoded to UTF-8 text."""
    raw = Source(spark, source_dir).table(table)
    return raw.select(
        *[utf8_text(f.name).alias(f.name) if isinstance(f.dataType, BinaryType) else F.col(f.name) for f in raw.schema.fields]
    )


def nanos_to_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post history with CreationDate converted from epoch nanoseconds."""
    use_utc(spark)
    raw = Source(spark, source_dir).posthistory
    return raw.withColumn("CreationDate", nanos_to_timestamp("CreationDate"))


def table_overwrite_job(
    spark: SparkSession, source_dir: str, table: str = "users", store: TableStore | None = None
) -> DataFrame:
    """Replace a stored table in full with a raw table and return it read back."""
    store = store or TableStore(spark)
    return store.overwrite(Source(spark, source_dir).table(table), f"raw_{table}")


def year_partitioned_write_job(
    spark: SparkSession, source_dir: str, table: str = "votes", store: TableStore | None = None
) -> DataFrame:
    """Write one table's bronze rows partitioned by event year; returns rows per stored year.

    The copy is stored as ``<table>_by_year``, apart from the bronze table
    itself, so its result never depends on other loads.
    """
    use_utc(spark)
    store = store or TableStore(spark)
    target = f"{table}_by_year"
    bronze, partition_by = with_partition(table, to_bronze(table, Source(spark, source_dir).table(table)))
    stored = store.overwrite(bronze, target, partition_by)
    return stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def catalog_scan_job(spark: SparkSession, source_dir: str, table: str = "comments", store: TableStore | None = None) -> DataFrame:
    """Load one bronze table, then read it back by name through the catalog."""
    use_utc(spark)
    store = store or TableStore(spark)
    load_table(store, table, Source(spark, source_dir).table(table))
    return spark.read.table(f"{store.database}.{table}")
