"""User activity: the long event table, per-user summaries, active-user
counts and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import month_start, post_type_id, utc_day
from forumflow.plans.entities import activity_rows, current_posts, typed_current_posts
from forumflow.session import use_utc
from forumflow.sources import Source

SESSION_GAP_SECONDS = 30 * 60


def user_activity_events(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per distinct (activity_type, source_id) with a known user."""
    p = current_posts(posts, ["OwnerUserId", "CreationDate"]).select(
        F.lit("post").alias("activity_type"), F.col("Id").alias("source_id"),
        F.col("OwnerUserId").alias("user_id"), F.col("CreationDate").alias("activity_time"),
    )

    def once(df: DataFrame, kind: str) -> DataFrame:
        return df.where(F.col("UserId").isNotNull()).select(
            F.lit(kind).alias("activity_type"), F.col("Id").alias("source_id"),
            F.col("UserId").alias("user_id"), F.col("CreationDate").alias("activity_time"),
        ).dropDuplicates(["source_id"])

    return p.where(F.col("user_id").isNotNull()).unionByName(once(comments, "comment")).unionByName(once(votes, "vote"))


def user_activity_summary(users, posts, comments, votes, badges) -> DataFrame:
    """Per user Id: questions, answers, comments, votes, badges, first and last activity.

    All contributions are unioned as narrow rows and aggregated once per
    user; users with no activity get zeros.
    """
    cur = current_posts(posts, ["OwnerUserId", "PostTypeId", "CreationDate"]).where(F.col("OwnerUserId").isNotNull())
    t = post_type_id("PostTypeId")
    zero, one = F.lit(0), F.lit(1)
    null_ts = F.lit(None).cast("timestamp")

    def contrib(df, user, q, a, c, v, b, ts):
        return df.select(
            F.col(user).alias("user_id"), q.alias("q"), a.alias("a"), c.alias("c"), v.alias("v"), b.alias("b"), ts.alias("t")
        )

    def once(df):
        return df.where(F.col("UserId").isNotNull()).dropDuplicates(["Id"])

    parts = (
        contrib(cur, "OwnerUserId", F.when(t == 1, 1).otherwise(0), F.when(t == 2, 1).otherwise(0), zero, zero, zero, F.col("CreationDate"))
        .unionByName(contrib(once(comments.select("Id", "UserId", "CreationDate")), "UserId", zero, zero, one, zero, zero, F.col("CreationDate")))
        .unionByName(contrib(once(votes.select("Id", "UserId", "CreationDate")), "UserId", zero, zero, zero, one, zero, F.col("CreationDate")))
        .unionByName(contrib(once(badges.select("Id", "UserId")), "UserId", zero, zero, zero, zero, one, null_ts))
    )
    per_user = parts.groupBy("user_id").agg(
        F.sum("q").alias("questions"), F.sum("a").alias("answers"), F.sum("c").alias("comments"),
        F.sum("v").alias("votes"), F.sum("b").alias("badges"),
        F.min("t").alias("first_activity"), F.max("t").alias("last_activity"),
    )
    ids = users.select(F.col("Id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    counts = ["questions", "answers", "comments", "votes", "badges"]
    return ids.join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_activity", "last_activity",
    )


def asker_record_at_posting(posts: DataFrame, comments: DataFrame, votes: DataFrame, badges: DataFrame) -> DataFrame:
    """Each question with what its asker had done strictly before asking it.

    Models trained on these features don't look ahead: nothing dated at or after the question counts. An answer counts
    as accepted from the day after its first accepted vote on, as votes carry only their day.

    Totals of earlier days are summed per user over days, and those of the same day within the day, so that
    a user with very many rows is spread over their days.
    """
    cur = typed_current_posts(posts, ["OwnerUserId", "CreationDate"]).where(F.col("OwnerUserId").isNotNull())
    accepted = votes.where(F.col("VoteTypeId") == 1).groupBy("PostId").agg(F.min("CreationDate").alias("accepted_at"))
    answers = cur.where(F.col("post_type_id") == 2)
    next_day = F.unix_micros(F.date_add(utc_day("accepted_at"), 1).cast("timestamp"))
    kinds = ["questions", "answers", "accepted", "comments", "badges"]

    def events(rows: DataFrame, kind: str, user: str, at: Column, question: Column = F.lit(None).cast("bigint")) -> DataFrame:
        return rows.select(
            F.col(user).alias("user_id"), at.alias("at"), question.alias("question_id"), *[F.lit(int(k == kind)).alias(k) for k in kinds],
            (at if kind in ("questions", "answers", "comments") else F.lit(None).cast("bigint")).alias("seen"),
        )

    once = lambda rows, user, at: rows.where(F.col(user).isNotNull()).select("Id", user, at).dropDuplicates(["Id"])
    created = F.unix_micros("CreationDate")
    record = (
        events(cur.where(F.col("post_type_id") == 1), "questions", "OwnerUserId", created, F.col("Id"))
        .unionByName(events(answers, "answers", "OwnerUserId", created))
        # Counts for questions asked after this instant, the last one of the day of the vote.
        .unionByName(events(answers.join(accepted, F.col("Id") == F.col("PostId")), "accepted", "OwnerUserId", F.greatest(created, next_day - 1)))
        .unionByName(events(once(comments, "UserId", "CreationDate"), "comments", "UserId", created))
        .unionByName(events(once(badges, "UserId", "Date"), "badges", "UserId", F.unix_micros("Date")))
        .withColumn("day", utc_day(F.timestamp_micros("at")))
    )
    same_day = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = record.groupBy("user_id", "day").agg(*[F.sum(k).alias(k) for k in kinds], F.max("seen").alias("seen"))
    before = days.select("user_id", "day", *[F.sum(k).over(earlier).alias(f"{k}_before") for k in kinds], F.max("seen").over(earlier).alias("seen_before"))
    asked = record.select("user_id", "day", "at", "question_id", *[F.sum(k).over(same_day).alias(k) for k in kinds], F.max("seen").over(same_day).alias("seen"))
    zero = F.lit(0).cast("bigint")
    return asked.where(F.col("question_id").isNotNull()).join(before, ["user_id", "day"]).select(
        "question_id", "user_id", F.timestamp_micros("at").alias("asked_at"),
        *[(F.coalesce(k, zero) + F.coalesce(f"{k}_before", zero)).alias(k) for k in kinds],
        ((F.col("at") - F.greatest("seen", "seen_before")) / F.lit(3_600_000_000.0)).alias("hours_since_last"),
    )


def daily_active_users(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per UTC day: distinct active users overall and per kind."""
    per_user_day = (
        activity_rows(posts, comments, votes, with_kind=True)
        .select(utc_day("activity_time").alias("day"), "user_id", "activity_type")
        .groupBy("day", "user_id")
        .agg(
            F.max(F.col("activity_type") == "post").alias("posted"),
            F.max(F.col("activity_type") == "comment").alias("commented"),
            F.max(F.col("activity_type") == "vote").alias("voted"),
        )
    )
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("posted").alias("posters"),
        F.count_if("commented").alias("commenters"),
        F.count_if("voted").alias("voters"),
    )


def monthly_active_users(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per month: active, first-time and returning users.

    A user's first month comes from a window over that user's distinct
    active months, which is bounded by the calendar, not by activity.
    """
    months = activity_rows(posts, comments, votes).select("user_id", month_start("activity_time").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    return (
        months.withColumn("is_new", F.col("month") == first)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("is_new").alias("new_users"))
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def session_events(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(user_id, t, is_post)`` for latest post versions and distinct comments."""
    p = current_posts(posts, ["OwnerUserId", "CreationDate"]).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("OwnerUserId").alias("user_id"), F.col("CreationDate").alias("t"), F.lit(1).alias("is_post")
    )
    c = comments.where(F.col("UserId").isNotNull()).select("Id", "UserId", "CreationDate").dropDuplicates(["Id"]).select(
        F.col("UserId").alias("user_id"), F.col("CreationDate").alias("t"), F.lit(0).alias("is_post")
    )
    return p.unionByName(c).where(F.col("t").isNotNull())


def _split_on_gaps(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number runs within ``keys`` ordered by ``start``: a new run begins when
    ``start`` is more than ``gap_seconds`` after the previous row's ``end``."""
    w = Window.partitionBy(*keys).orderBy(start)
    prev_end = F.lag(end).over(w)
    new_run = F.when(
        prev_end.isNull() | (F.unix_micros(start) - F.unix_micros(prev_end) > gap_seconds * 1_000_000), 1
    ).otherwise(0)
    return df.withColumn("_new", new_run).withColumn("run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: a gap of more than ``gap_seconds`` starts a new one.

    Two passes keep a very active user from landing in one task: events are
    first sessionized within (user, UTC hour) partitions; the hour-level
    pieces (at most a few per hour) are then stitched per user, merging a
    piece into the previous one when it starts within the gap of that
    piece's end. The stitch pass is bounded by a user's active hours, not by
    their event count.
    """
    hour_runs = _split_on_gaps(
        events.withColumn("hour", F.date_trunc("hour", "t")), ["user_id", "hour"], "t", "t", gap_seconds
    )
    pieces = hour_runs.groupBy("user_id", "hour", "run").agg(
        F.min("t").alias("start"), F.max("t").alias("end"),
        F.count(F.lit(1)).alias("events"), F.sum("is_post").alias("posts"),
    )
    stitched = _split_on_gaps(pieces, ["user_id"], "start", "end", gap_seconds)
    return stitched.groupBy("user_id", "run").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"), F.sum("posts").cast("bigint").alias("posts"),
    ).drop("run")


# -- jobs -----------------------------------------------------------------


def _src(spark: SparkSession, source_dir: str) -> Source:
    use_utc(spark)
    return Source(spark, source_dir)


def user_activity_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return user_activity_events(s.posts, s.comments, s.votes)


def user_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return user_activity_summary(s.users, s.posts, s.comments, s.votes, s.badges)


def daily_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return daily_active_users(s.posts, s.comments, s.votes)


def monthly_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return monthly_active_users(s.posts, s.comments, s.votes)


def user_sessions_job(spark: SparkSession, source_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    s = _src(spark, source_dir)
    return sessionize(session_events(s.posts, s.comments), gap_seconds).select(
        "user_id", "session_start", "session_end", "events", "posts"
    )


def asker_record_at_posting_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    s = Source(spark, source_dir)
    return asker_record_at_posting(s.posts, s.comments, s.votes, s.badges)
