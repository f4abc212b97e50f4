"""Retention and time-to-first-post by signup cohort.

All of these start from distinct ``(user_id, day)`` activity pairs (see
``entities.activity_days``), which bounds a very active user to one row per
day before the join with users, and express a user's activity as day
offsets from their signup date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions import double_half_up, month_start, post_type_id, utc_day
from forumflow.plans.entities import activity_days, current_users
from forumflow.plans.velocity import DEFAULT_AS_OF, location_segment
from forumflow.session import use_utc
from forumflow.sources import Source

OWNER_PARTS = 16


def signups(users: DataFrame) -> DataFrame:
    """Latest snapshot per user with a non-null signup: ``user_id, signup, signup_day``."""
    return (
        current_users(users, ["CreationDate"])
        .where(F.col("CreationDate").isNotNull())
        .select(F.col("Id").alias("user_id"), F.col("CreationDate").alias("signup"), utc_day("CreationDate").alias("signup_day"))
    )


def posts_since_signup(posts: DataFrame, signup: DataFrame) -> DataFrame:
    """``(user_id, signup, posted)`` for each post dated at or after its owner's signup.

    The posts of one owner are dealt to ``OWNER_PARTS`` tasks, each with a
    copy of the signup, so that a very busy owner does not hold up one task.
    Spark takes the copies for no larger than the signups themselves, so they
    are merged rather than left to a broadcast, which would gather them in one process.
    """
    owned = posts.where(F.col("OwnerUserId").isNotNull()).select(
        F.col("OwnerUserId").alias("user_id"),
        F.col("CreationDate").alias("posted"),
        F.pmod(F.xxhash64("Id"), F.lit(OWNER_PARTS)).cast("int").alias("part"),
    )
    copies = signup.select("user_id", "signup", F.explode(F.sequence(F.lit(0), F.lit(OWNER_PARTS - 1))).alias("part"))
    return owned.join(copies.hint("merge"), ["user_id", "part"]).where(F.col("posted") >= F.col("signup")).select("user_id", "signup", "posted")


def retention_status(
    users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per eligible user: cohort and whether they were active on days 31-60.

    Eligible users activated by day 30 (earlier days count) and had 60 full
    days of observation before ``as_of``.
    """
    su = signups(users)
    per_user = (
        activity_days(posts, comments, votes)
        .join(su, "user_id")
        .withColumn("offset", F.datediff("day", "signup_day"))
        .groupBy("user_id", "signup", "signup_day")
        .agg(F.min("offset").alias("first_offset"), F.max(F.col("offset").between(31, 60)).alias("retained"))
    )
    as_of_day = F.to_date(F.to_timestamp(F.lit(as_of)))
    return per_user.where((F.col("first_offset") <= 30) & (F.date_add("signup_day", 60) <= as_of_day)).select(
        "user_id", "signup", month_start("signup").alias("cohort_month"), "retained"
    )


def _rates(df: DataFrame, key: str | Column) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("eligible_users"),
        F.count_if("retained").alias("retained_users"),
    ).withColumn(
        "retention_rate_pct", double_half_up(F.lit(100) * F.col("retained_users") / F.col("eligible_users"))
    )


def retention_30d(users, posts, comments, votes, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _rates(retention_status(users, posts, comments, votes, as_of), "cohort_month")


def early_asker_retention(users, posts, comments, votes, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Retention split by whether the user asked a question within 24 hours of signup."""
    status = retention_status(users, posts, comments, votes, as_of)
    questions = posts.where(post_type_id("PostTypeId") == 1)
    early = (
        posts_since_signup(questions, signups(users))
        .where(F.col("posted") <= F.col("signup") + F.expr("INTERVAL 24 HOURS"))
        .select("user_id")
        .distinct()
        .withColumn("asked_within_24h", F.lit(True))
    )
    flagged = status.join(early, "user_id", "left").withColumn(
        "asked_within_24h", F.coalesce(F.col("asked_within_24h"), F.lit(False))
    )
    return _rates(flagged, "asked_within_24h")


def weekly_cohort_retention(users, posts, comments, votes, weeks: int = 12) -> DataFrame:
    """Share of each signup-week cohort active in each of weeks 0..``weeks`` since signup."""
    su = signups(users).withColumn("cohort_week", F.to_date(F.date_trunc("week", "signup")))
    sizes = su.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        activity_days(posts, comments, votes)
        .join(su, "user_id")
        .select("user_id", "cohort_week", F.floor(F.datediff("day", "signup_day") / 7).cast("int").alias("week_number"))
        .where(F.col("week_number").between(0, weeks))
        .distinct()
        .groupBy("cohort_week", "week_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def time_to_first_post(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per location segment: users who posted at or after signup and their mean hours to the first such post.

    Users and first posts are merged: both grow with the users, and their compressed files
    can look small enough to Spark for a broadcast that would gather them in one process.
    """
    su = current_users(users, ["CreationDate", "Location"]).where(F.col("CreationDate").isNotNull()).select(
        F.col("Id").alias("user_id"), F.col("CreationDate").alias("signup"), location_segment(F.col("Location")).alias("segment")
    )
    first = posts_since_signup(posts, su).groupBy("user_id").agg(F.min("posted").alias("first_post"))
    hours = (F.unix_micros("first_post") - F.unix_micros("signup")) / F.lit(3_600_000_000.0)
    return (
        su.join(first.hint("merge"), "user_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("posters"), F.avg(hours).alias("avg_hours_to_first_post"))
    )


# -- jobs -----------------------------------------------------------------


def _src(spark: SparkSession, source_dir: str) -> Source:
    use_utc(spark)
    return Source(spark, source_dir)


def retention_30d_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, source_dir)
    return retention_30d(s.users, s.posts, s.comments, s.votes, as_of)


def early_asker_retention_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, source_dir)
    return early_asker_retention(s.users, s.posts, s.comments, s.votes, as_of)


def weekly_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return weekly_cohort_retention(s.users, s.posts, s.comments, s.votes)


def time_to_first_post_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return time_to_first_post(s.users, s.posts)
