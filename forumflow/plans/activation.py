"""Signup-cohort activation.

A user's signup month is their cohort. A user is *activated* when their
earliest activity of any kind (post, comment or vote) falls at most
``window_days`` calendar days after the signup date. There is no lower
bound: activity dated before the signup activates too, unless
``after_signup_only`` is set. Users without activity stay in the
denominator.

Plan shape: the three activity tables are reduced to narrow
``(user_id, time)`` rows, null users dropped, and one ``min`` per user is
taken with map-side partial aggregation; the result is joined to the
latest user snapshots (AQE broadcasts whichever side its runtime size
allows) and grouped by cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions import month_start, pct, utc_day
from forumflow.plans.entities import activity_rows, current_users
from forumflow.session import use_utc
from forumflow.sources import Source, TableStore


def first_activity_by_type(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Earliest activity per ``(user_id, activity_type)``; at most three rows per user."""
    return (
        activity_rows(posts, comments, votes, with_kind=True)
        .groupBy("user_id", "activity_type")
        .agg(F.min("activity_time").alias("first_activity_date"))
    )


def user_cohorts(users: DataFrame) -> DataFrame:
    """``(user_id, cohort_month, signup_date)`` from each user's latest snapshot."""
    return current_users(users, ["CreationDate"]).select(
        F.col("Id").alias("user_id"),
        month_start("CreationDate").alias("cohort_month"),
        F.col("CreationDate").alias("signup_date"),
    )


def activation_status(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    window_days: int = 30,
    after_signup_only: bool = False,
) -> DataFrame:
    """Per user: cohort, signup, earliest activity and the activation flag.

    Activity by ids that no users row has is ignored. With
    ``after_signup_only``, activity before the signup is dropped before the
    minimum is taken.
    """
    cohorts = user_cohorts(users)
    activity = activity_rows(posts, comments, votes)
    if after_signup_only:
        activity = activity.join(cohorts.select("user_id", "signup_date"), "user_id").where(
            F.col("activity_time") >= F.col("signup_date")
        )
    first = activity.groupBy("user_id").agg(F.min("activity_time").alias("first_activity_date"))
    days = F.datediff(utc_day("first_activity_date"), utc_day("signup_date"))
    activated = F.when(F.col("first_activity_date").isNotNull() & (days <= window_days), 1).otherwise(0)
    return cohorts.join(first, "user_id", "left").select(
        "user_id",
        "cohort_month",
        "signup_date",
        "first_activity_date",
        activated.cast("int").alias(f"activated_{window_days}d" if window_days != 30 else "activated_30d"),
    )


def activation_rate(status: DataFrame, flag: str = "activated_30d") -> DataFrame:
    """Per cohort: users, activated users and the percentage (half up, 2 places)."""
    return status.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum(flag).cast("bigint").alias("activated_users"),
        pct(F.sum(flag), F.count(F.lit(1))).alias("activation_rate_pct"),
    )


def activation_trend(rate: DataFrame, year: int) -> DataFrame:
    """One calendar year of cohorts in month order; the null cohort never appears."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        rate.where((F.col("cohort_month") >= start) & (F.col("cohort_month") < end))
        .select("cohort_month", "total_users", "activation_rate_pct")
        .orderBy("cohort_month")
    )


# -- jobs -----------------------------------------------------------------


def user_first_activity_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    src = Source(spark, source_dir)
    return first_activity_by_type(src.posts, src.comments, src.votes).select(
        "user_id", "activity_type", "first_activity_date"
    )


def user_activation_status_job(
    spark: SparkSession, source_dir: str, window_days: int = 30, after_signup_only: bool = False
) -> DataFrame:
    use_utc(spark)
    src = Source(spark, source_dir)
    return activation_status(src.users, src.posts, src.comments, src.votes, window_days, after_signup_only)


def activation_rate_job(
    spark: SparkSession,
    source_dir: str,
    window_days: int = 30,
    store: TableStore | None = None,
    table_name: str = "activation_rate",
    after_signup_only: bool = False,
) -> DataFrame:
    """Gold table ``activation_rate``: written in full, then returned.

    ``after_signup_only`` ignores activity dated before the signup.
    """
    use_utc(spark)
    src = Source(spark, source_dir)
    status = activation_status(src.users, src.posts, src.comments, src.votes, window_days, after_signup_only)
    flag = status.columns[-1]
    rate = activation_rate(status, flag)
    store = store or TableStore(spark)
    return store.overwrite(rate, table_name)


def monthly_activation(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    """Monthly cohort activation computed from the raw tables, without storing it."""
    use_utc(spark)
    src = Source(spark, source_dir)
    status = activation_status(src.users, src.posts, src.comments, src.votes, window_days)
    return activation_rate(status, status.columns[-1])


def activation_rate_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 7-day variant of activation (the primary KPI in the project goals)."""
    use_utc(spark)
    src = Source(spark, source_dir)
    status = activation_status(src.users, src.posts, src.comments, src.votes, window_days=7)
    return activation_rate(status, "activated_7d")


def activation_trend_job(spark: SparkSession, source_dir: str, year: int = 2008) -> DataFrame:
    """Trend report over one year of cohorts (default 2008)."""
    use_utc(spark)
    src = Source(spark, source_dir)
    status = activation_status(src.users, src.posts, src.comments, src.votes)
    return activation_trend(activation_rate(status), year)


def _first_of_kind(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    use_utc(spark)
    src = Source(spark, source_dir)
    return (
        first_activity_by_type(src.posts, src.comments, src.votes)
        .where(F.col("activity_type") == kind)
        .select("user_id", "first_activity_date", "activity_type")
    )


def first_post_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest post of any type per non-null owner."""
    return _first_of_kind(spark, source_dir, "post")


def first_comment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest comment per non-null user."""
    return _first_of_kind(spark, source_dir, "comment")


def first_vote_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest vote of any type per non-null user."""
    return _first_of_kind(spark, source_dir, "vote")


def earliest_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest activity of any kind per user id."""
    use_utc(spark)
    src = Source(spark, source_dir)
    return activity_rows(src.posts, src.comments, src.votes).groupBy("user_id").agg(
        F.min("activity_time").alias("first_activity_date")
    )


def user_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's signup month, from their latest snapshot."""
    use_utc(spark)
    return user_cohorts(Source(spark, source_dir).users).select("cohort_month", "user_id", "signup_date")
