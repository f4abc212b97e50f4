"""Post history: revisions per post, edit activity per month, and content as it stood in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions import month_start, nanos_to_timestamp, utf8_text
from forumflow.session import use_utc
from forumflow.sources import Source
from forumflow.sources.lookups import history_type_label

EDIT_TYPES = (4, 5, 6)

# History types that set a part of a post: the first text, an edit, a rollback.
CONTENT_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def history_events(posthistory: DataFrame) -> DataFrame:
    """History rows once per Id, with the nanosecond time converted."""
    return posthistory.select(
        "Id", "PostHistoryTypeId", "PostId", "RevisionGUID", "UserId", nanos_to_timestamp("CreationDate").alias("t")
    ).dropDuplicates(["Id"])


def revision_counts_per_post(posthistory: DataFrame) -> DataFrame:
    edit = F.col("PostHistoryTypeId").isin(*EDIT_TYPES)
    return history_events(posthistory).groupBy(F.col("PostId").alias("post_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("RevisionGUID").alias("revisions"),
        F.count_if(edit).alias("edits"),
        F.count_distinct(F.when(edit, F.col("UserId"))).alias("editors"),
        F.min("t").alias("first_event"),
        F.max("t").alias("last_event"),
    )


def edit_activity_by_month(posthistory: DataFrame) -> DataFrame:
    return (
        history_events(posthistory)
        .groupBy(month_start("t").alias("month"), F.col("PostHistoryTypeId").alias("type_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("PostId").alias("posts"),
            F.count_distinct("UserId").alias("users"),
        )
        .select("month", "type_id", history_type_label(F.col("type_id")).alias("history_type"), "events", "posts", "users")
    )


def post_content_as_of(posthistory: DataFrame, as_of: str) -> DataFrame:
    """Title, body and tags of every post as they stood at ``as_of``, from the latest event that set each.

    Times are compared in nanoseconds, as stored; ties go to the greatest Id. A part whose latest event
    has no text is null.
    """
    until = F.unix_micros(F.to_timestamp(F.lit(as_of))) * 1000
    kinds = [k for types in CONTENT_TYPES.values() for k in types]
    events = posthistory.where(F.col("PostHistoryTypeId").isin(kinds) & (F.col("CreationDate") <= until)).select("PostId", "PostHistoryTypeId", "CreationDate", "Id", "Text")

    def latest(types: tuple[int, ...]) -> Column:
        return utf8_text(F.max_by("Text", F.when(F.col("PostHistoryTypeId").isin(*types), F.struct("CreationDate", "Id"))))

    return events.groupBy(F.col("PostId").alias("post_id")).agg(
        *[latest(types).alias(part) for part, types in CONTENT_TYPES.items()], nanos_to_timestamp(F.max("CreationDate")).alias("last_changed")
    )


def post_content_as_of_job(spark: SparkSession, source_dir: str, as_of: str = "2020-01-01 00:00:00") -> DataFrame:
    use_utc(spark)
    return post_content_as_of(Source(spark, source_dir).posthistory, as_of)


def revision_counts_per_post_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return revision_counts_per_post(Source(spark, source_dir).posthistory)


def edit_activity_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return edit_activity_by_month(Source(spark, source_dir).posthistory)
