"""Data-quality checks over the raw export.

Each check is one or a few aggregations per table; none brings rows to the
driver. Reference checks pre-aggregate the child side to distinct
references with counts before joining parents, so a hot reference (a post
with a tenth of all votes) becomes one row before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from forumflow.functions import parent_id, post_type_id, utc_day
from forumflow.plans.velocity import DEFAULT_AS_OF, engagement_velocity
from forumflow.session import saved, use_utc
from forumflow.sources import SOURCE_TABLES, Source, TableStore
from forumflow.sources.ingest import load_table
from forumflow.sources.lookups import history_type_ids
from forumflow.sources.validation import dq_schema
from forumflow.operators.local import small_frame

# -- null keys --------------------------------------------------------------

# Key columns checked for nulls: each table's Id and its foreign keys.
NULL_KEY_COLUMNS = {
    "posts": ("Id", "OwnerUserId", "AcceptedAnswerId"),
    "users": ("Id",),
    "comments": ("Id", "PostId", "UserId"),
    "votes": ("Id", "PostId", "UserId"),
    "badges": ("Id", "UserId"),
    "postlinks": ("Id", "PostId", "RelatedPostId"),
    "posthistory": ("Id", "PostId", "UserId"),
}


def dq_null_keys(src: Source) -> DataFrame:
    """Rows and null count per checked key column; one aggregate per table."""
    frames = []
    for name, cols in NULL_KEY_COLUMNS.items():
        agg = src.table(name).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                     F.col("rows").alias("rows"), F.col(c).alias("nulls"))
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- referential integrity --------------------------------------------------

# (child table, child column, parent table) relations; parents are keyed by Id.
RELATIONS = (
    ("posts", "OwnerUserId", "users"),
    ("posts", "LastEditorUserId", "users"),
    ("comments", "UserId", "users"),
    ("votes", "UserId", "users"),
    ("badges", "UserId", "users"),
    ("posthistory", "UserId", "users"),
    ("posts", "AcceptedAnswerId", "posts"),
    ("posts", "ParentId", "posts"),
    ("comments", "PostId", "posts"),
    ("votes", "PostId", "posts"),
    ("postlinks", "PostId", "posts"),
    ("postlinks", "RelatedPostId", "posts"),
    ("posthistory", "PostId", "posts"),
)


def child_references(src: Source) -> DataFrame:
    """``(relation, parent, child_id, ref)`` for every child row with a non-null reference.

    Each child table is scanned once: its reference columns fan out into
    one row per relation with ``explode``. ``ref`` is null for ParentId text
    that is not a number (always an orphan).
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in RELATIONS:
        by_child.setdefault(child, []).append((column, parent))
    parts = []
    for child, relations in by_child.items():
        entries = [
            F.when(
                F.col(column).isNotNull(),
                F.struct(
                    F.lit(f"{child}.{column}").alias("relation"),
                    F.lit(parent).alias("parent"),
                    (parent_id(column) if column == "ParentId" else F.col(column)).alias("ref"),
                ),
            )
            for column, parent in relations
        ]
        parts.append(
            src.table(child)
            .select(F.col("Id").alias("child_id"), F.explode(F.array(*entries)).alias("r"))
            .where(F.col("r").isNotNull())
            .select("r.relation", "r.parent", "child_id", "r.ref")
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def reference_counts(src: Source) -> DataFrame:
    """``(relation, parent, ref, rows, has_parent)`` per distinct non-null reference."""
    counted = child_references(src).groupBy("relation", "parent", "ref").agg(F.count(F.lit(1)).alias("rows"))
    parents = (
        src.users.select(F.lit("users").alias("parent"), F.col("Id").alias("ref"))
        .unionByName(src.posts.select(F.lit("posts").alias("parent"), F.col("Id").alias("ref")))
        .where(F.col("ref").isNotNull())
        .distinct()
        .withColumn("has_parent", F.lit(True))
    )
    return counted.join(parents, ["parent", "ref"], "left").withColumn(
        "has_parent", F.coalesce(F.col("has_parent"), F.lit(False))
    )


def dq_referential_integrity(src: Source, store: TableStore | None = None) -> DataFrame:
    """Per relation: child rows with a reference and those naming no parent.

    The distinct-reference counts are persisted once and feed both the
    13-row summary (computed eagerly) and, with a ``store``, the orphan side
    table ``dq_orphans`` of ``(relation, child_id, orphan_ref)``: the (few)
    orphan references are joined back to the child rows, so only those rows
    are kept.
    """
    counts = reference_counts(src).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = counts.groupBy("relation").agg(
            F.sum("rows").cast("bigint").alias("checked"),
            F.sum(F.when(~F.col("has_parent"), F.col("rows")).otherwise(0)).cast("bigint").alias("orphans"),
        ).collect()
        if store is not None:
            orphan_refs = counts.where(~F.col("has_parent")).select("relation", F.col("ref").alias("orphan_ref"))
            refs = child_references(src)
            rows = refs.join(
                orphan_refs,
                (refs["relation"] == orphan_refs["relation"]) & refs["ref"].eqNullSafe(orphan_refs["orphan_ref"]),
                "left_semi",
            ).select("relation", "child_id", F.col("ref").alias("orphan_ref"))
            store.overwrite(rows, "dq_orphans")
    finally:
        counts.unpersist()
    found = {r["relation"]: (r["checked"], r["orphans"]) for r in summary}
    rows = [(name, *found.get(name, (0, 0))) for name in (f"{child}.{column}" for child, column, _ in RELATIONS)]
    return small_frame(src.spark, rows, "relation string, checked bigint, orphans bigint")


# -- outliers and anomalies -------------------------------------------------


def zscore_outliers(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose ``column`` lies more than ``threshold`` sample deviations from the mean.

    ``df`` is computed once and saved. Mean and deviation are one aggregate,
    inlined as literals; no rows when the deviation is 0 or undefined.
    """
    df = saved(df)
    stats = df.agg(F.avg(F.col(column).cast("double")).alias("m"), F.stddev_samp(F.col(column).cast("double")).alias("s")).first()
    if stats is None or stats["s"] is None or stats["s"] == 0:
        return df.withColumn("z_score", F.lit(None).cast("double")).limit(0)
    z = (F.col(column).cast("double") - F.lit(stats["m"])) / F.lit(stats["s"])
    return df.withColumn("z_score", z).where(F.abs(F.col("z_score")) > threshold)


def daily_count_anomalies(df: DataFrame, time_col: str, lookback: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Daily row counts, zero-filled, flagged beyond ``sigmas`` deviations of the previous ``lookback`` days.

    The per-day aggregate has one row per calendar day of the span, so the
    rolling window runs over days, not over rows.
    """
    daily = df.groupBy(utc_day(time_col).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select("day", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    k = lookback
    full = F.count(F.lit(1)).over(w) == k
    # Window sums of counts and squared counts are exact integers, so the
    # flag compares exact quantities: |x - S/k| > c*sd  <=>
    # (k*x - S)^2 * (k - 1) > c^2 * k * (k*Q - S^2), with sd > 0 <=> k*Q > S^2.
    s1 = F.sum(F.col("rows").cast("decimal(38,0)")).over(w)
    s2 = F.sum((F.col("rows") * F.col("rows")).cast("decimal(38,0)")).over(w)
    spread = F.lit(k) * F.col("_s2") - F.col("_s1") * F.col("_s1")
    out = (
        filled.withColumn("_full", full)
        .withColumn("_s1", s1)
        .withColumn("_s2", s2)
        .select(
            "day",
            F.col("rows").cast("bigint").alias("rows"),
            F.when(F.col("_full"), F.col("_s1").cast("double") / k).alias("prev_mean"),
            F.when(F.col("_full"), F.sqrt(spread.cast("double") / (k * (k - 1)))).alias("prev_sd"),
            (
                F.col("_full")
                & (spread > 0)
                & (
                    (F.lit(k) * F.col("rows") - F.col("_s1")) * (F.lit(k) * F.col("rows") - F.col("_s1")) * (k - 1)
                    > F.lit(float(sigmas * sigmas)).cast("decimal(38,6)") * k * spread
                )
            ).alias("anomaly"),
        )
    )
    return out.withColumn("anomaly", F.coalesce(F.col("anomaly"), F.lit(False)))


# -- duplicates -------------------------------------------------------------


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row, with null markers.

    Null flags keep rows that differ only in which column is null apart;
    binary columns hash by bytes. Comparing fingerprints instead of rows
    shuffles 16 bytes per row instead of the row's text.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    flags = [c.isNull() for c in cols]
    return [F.xxhash64(*cols, *flags), F.xxhash64(*reversed(cols), *flags)]


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct ids, exact repeats and ids with conflicting versions for one table."""
    h1, h2 = row_fingerprint(df)
    versions = df.select(F.col("Id"), h1.alias("h1"), h2.alias("h2")).groupBy("Id", "h1", "h2").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = versions.groupBy("Id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("Id").isNotNull()).alias("distinct_ids"),
        F.coalesce(F.sum("rows") - F.sum("versions"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("Id").isNotNull() & (F.col("versions") >= 2)).alias("conflicting_ids"),
    )


def dq_duplicate_rows(src: Source, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    frames = [duplicate_profile(name, src.table(name)) for name in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- time order -------------------------------------------------------------


def dq_time_order(src: Source) -> DataFrame:
    """Child rows dated strictly before their parent post, per relation."""
    post_time = src.posts.groupBy(F.col("Id").alias("PostId")).agg(F.min("CreationDate").alias("parent_time"))
    comments = (
        src.comments.groupBy("PostId", "CreationDate").agg(F.count(F.lit(1)).alias("n"))
        .join(post_time, "PostId")
        .agg(
            F.lit("comments.PostId").alias("relation"),
            F.sum("n").cast("bigint").alias("checked"),
            F.sum(F.when(F.col("CreationDate") < F.col("parent_time"), F.col("n")).otherwise(0)).cast("bigint").alias("early"),
        )
    )
    votes = (
        src.votes.groupBy("PostId", utc_day("CreationDate").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        .join(post_time, "PostId")
        .agg(
            F.lit("votes.PostId").alias("relation"),
            F.sum("n").cast("bigint").alias("checked"),
            F.sum(F.when(F.col("day") < utc_day("parent_time"), F.col("n")).otherwise(0)).cast("bigint").alias("early"),
        )
    )
    answers = (
        src.posts.where(post_type_id("PostTypeId") == 2)
        .select(parent_id("ParentId").alias("PostId"), "CreationDate")
        .where(F.col("PostId").isNotNull())
        .join(post_time, "PostId")
        .agg(
            F.lit("posts.ParentId").alias("relation"),
            F.count(F.lit(1)).alias("checked"),
            F.count_if(F.col("CreationDate") < F.col("parent_time")).alias("early"),
        )
    )
    return comments.unionByName(votes).unionByName(answers).select(
        "relation", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce("early", F.lit(0)).cast("bigint").alias("early"),
    )


# -- quarantine -------------------------------------------------------------


def quarantine_reason(name: str) -> Column | None:
    """The rule a raw row of ``name`` breaks, or null; None when no rule applies."""
    if name == "posts":
        t = post_type_id("PostTypeId")
        return F.when(t.isNull() | ~t.between(1, 8), F.lit("bad_post_type"))
    if name == "users":
        return F.when(F.col("CreationDate").isNull(), F.lit("null_signup"))
    if name == "posthistory":
        return F.when(
            F.col("PostHistoryTypeId").isNull() | ~F.col("PostHistoryTypeId").isin(history_type_ids()),
            F.lit("unknown_history_type"),
        )
    return None


def _as_json_row(df: DataFrame) -> Column:
    cols = [
        (F.col(f.name).cast(StringType()) if isinstance(f.dataType, BinaryType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ]
    return F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def bronze_quarantine_job(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = ("posts", "users", "posthistory"),
    store: TableStore | None = None,
) -> DataFrame:
    """Validate raw rows: failures go to ``quarantine``, clean rows to bronze.

    The quarantine table keeps each failing row whole (as JSON text) with its
    table and reason. Returns the quarantined count per (table, reason).
    """
    use_utc(spark)
    store = store or TableStore(spark)
    src = Source(spark, source_dir)
    store.overwrite(dq_schema(src), "dq_schema")
    quarantined = []
    for name in tables:
        raw = src.table(name)
        reason = quarantine_reason(name)
        tagged = raw.withColumn("_reason", reason)
        load_table(store, name, tagged.where(F.col("_reason").isNull()).drop("_reason"))
        quarantined.append(
            tagged.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), _as_json_row(raw).alias("row")
            )
        )
    bad = quarantined[0]
    for q in quarantined[1:]:
        bad = bad.unionByName(q)
    written = store.overwrite(bad, "quarantine")
    return written.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("quarantined"))


# -- suite ------------------------------------------------------------------


def _velocity(src: Source, as_of: str) -> DataFrame:
    return engagement_velocity(src.posts, as_of)


def dq_run_report(src: Source, run_at: dt.datetime, as_of: str = DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Failure count of every check, computed as small aggregates."""

    def total(df: DataFrame, expr: Column) -> int:
        v = df.agg(expr.alias("v")).first()["v"]
        return int(v or 0)

    schema = dq_schema(src)
    velocity = _velocity(src, as_of)
    return [
        ("schema", total(schema, F.sum(F.col("failed_casts") + F.when(F.col("status") != "ok", 1).otherwise(0)))),
        ("null_keys", total(dq_null_keys(src), F.sum("nulls"))),
        ("referential_integrity", total(dq_referential_integrity(src), F.sum("orphans"))),
        ("zscore_outliers", total(zscore_outliers(velocity, "engagement_velocity_score"), F.count(F.lit(1)))),
        ("row_count_anomaly", total(daily_count_anomalies(src.votes, "CreationDate"), F.count_if("anomaly"))),
        ("duplicates", total(dq_duplicate_rows(src), F.sum(F.col("exact_repeats") + F.col("conflicting_ids")))),
        ("time_order", total(dq_time_order(src), F.sum("early"))),
    ]


# -- jobs -----------------------------------------------------------------


def dq_schema_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Schema validation of the raw tables; results written to ``dq_schema``."""
    use_utc(spark)
    store = store or TableStore(spark)
    return store.overwrite(dq_schema(Source(spark, source_dir)), "dq_schema")


def dq_null_keys_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    use_utc(spark)
    store = store or TableStore(spark)
    return store.overwrite(dq_null_keys(Source(spark, source_dir)), "dq_null_keys")


def dq_referential_integrity_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    use_utc(spark)
    store = store or TableStore(spark)
    return dq_referential_integrity(Source(spark, source_dir), store)


def dq_zscore_outliers_job(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, threshold: float = 3.0
) -> DataFrame:
    use_utc(spark)
    velocity = _velocity(Source(spark, source_dir), as_of)
    return zscore_outliers(velocity, "engagement_velocity_score", threshold).select(
        "question_id", "engagement_velocity_score", "z_score"
    )


def dq_row_count_anomaly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_count_anomalies(Source(spark, source_dir).votes, "CreationDate")


def dq_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return dq_duplicate_rows(Source(spark, source_dir))


def dq_time_order_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return dq_time_order(Source(spark, source_dir))


def dq_run_report_job(
    spark: SparkSession,
    source_dir: str,
    run_at: dt.datetime | str | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Run every check and append its results to ``dq_history``.

    History is partitioned by run time, so rerunning one ``run_at`` replaces
    exactly that run's rows. Returns this run's rows.
    """
    use_utc(spark)
    store = store or TableStore(spark)
    if run_at is None:
        run_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    elif isinstance(run_at, str):
        run_at = dt.datetime.fromisoformat(run_at)
    failures = dq_run_report(Source(spark, source_dir), run_at)
    rows = [(name, n, n == 0, run_at) for name, n in failures]
    report = small_frame(spark, rows, "check_name string, failures bigint, passed boolean, run_at timestamp")
    run_key = run_at.strftime("%Y%m%dT%H%M%S%f")
    store.replace_partitions(report.withColumn("run_key", F.lit(run_key)), "dq_history", ["run_key"])
    history = store.read("dq_history")
    return history.where(F.col("run_key") == run_key).select("check_name", "failures", "passed", "run_at")
