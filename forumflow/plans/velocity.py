"""Engagement velocity: how fast a post gathers views, answers and score.

``velocity = (views + 10*answers + 5*score [+ 3*comments]) / hours`` where
hours is the post's age at ``as_of`` in whole epoch seconds over 3600, kept
as an exact decimal with 6 places. Null counters count as 0 and a
non-positive or null age gives 0. Questions whose unrounded velocity is
positive form the gold table; age and score are then rounded half up to
two places.

The whole computation is a scan, a per-Id latest-version pick and a
projection: one shuffle (by post Id) and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import post_type_id
from forumflow.plans.entities import current_posts, current_users
from forumflow.session import use_utc
from forumflow.sources import Source, TableStore
from forumflow.sources.lookups import POST_TYPES, post_type_label

DEFAULT_AS_OF = "2024-01-01 00:00:00"

# Points per view, answer and score point; the comment term is opt-in.
VIEW_WEIGHT, ANSWER_WEIGHT, SCORE_WEIGHT, COMMENT_WEIGHT = 1, 10, 5, 3


def as_of_column(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def hours_since(created: Column, as_of: str) -> Column:
    """Age in hours: whole epoch seconds over 3600, an exact decimal(27,6)."""
    seconds = F.unix_timestamp(as_of_column(as_of)) - F.unix_timestamp(created)
    return seconds / F.lit(Decimal("3600.0"))


def points(with_comments: bool = False) -> Column:
    """Weighted engagement points, nulls as 0, as a decimal(10,0).

    Summed in bigint so no intermediate overflows, then given the integer
    precision the velocity's decimal scale is defined by.
    """
    total = (
        F.coalesce(F.col("ViewCount").cast("bigint"), F.lit(0)) * VIEW_WEIGHT
        + F.coalesce(F.col("AnswerCount").cast("bigint"), F.lit(0)) * ANSWER_WEIGHT
        + F.coalesce(F.col("Score").cast("bigint"), F.lit(0)) * SCORE_WEIGHT
    )
    if with_comments:
        total = total + F.coalesce(F.col("CommentCount").cast("bigint"), F.lit(0)) * COMMENT_WEIGHT
    return total.cast("decimal(10,0)")


def velocity(hours: Column, pts: Column) -> Column:
    return F.when(hours > 0, pts / hours).otherwise(F.lit(0))


def engagement_velocity(
    posts: DataFrame, as_of: str = DEFAULT_AS_OF, with_comments: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Positive-velocity questions with rounded age and velocity.

    ``keep`` appends further columns of the same post version.
    """
    stored = ["Title", "Tags", "CreationDate", "ViewCount", "AnswerCount", "Score"]
    if with_comments:
        stored.append("CommentCount")
    cur = current_posts(posts, list(dict.fromkeys(["PostTypeId", *stored, *keep])))
    scored = (
        cur.where(post_type_id("PostTypeId") == 1)
        .withColumn("_hours", hours_since(F.col("CreationDate"), as_of))
        .withColumn("_velocity", velocity(F.col("_hours"), points(with_comments)))
        .where(F.col("_velocity") > 0)
    )
    out = [
        F.col("Id").alias("question_id"),
        "Title",
        "Tags",
        "CreationDate",
        F.round("_hours", 2).alias("hours_old"),
        "ViewCount",
        "AnswerCount",
        "Score",
    ]
    if with_comments:
        out.append("CommentCount")
    out.append(F.round("_velocity", 2).alias("engagement_velocity_score"))
    out.extend(keep)
    return scored.select(*out)


def post_velocity(posts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest version of every post of a listed type with its velocity.

    Columns ``Id, OwnerUserId, post_type_id, velocity``. Here hours are the
    exact quotient of whole seconds by 3600 (a double), and velocity is 0
    when the age is not positive.
    """
    cur = current_posts(posts, ["PostTypeId", "OwnerUserId", "CreationDate", "ViewCount", "AnswerCount", "Score"])
    typed = cur.withColumn("post_type_id", post_type_id("PostTypeId")).where(
        F.col("post_type_id").between(1, len(POST_TYPES))
    )
    seconds = F.unix_timestamp(as_of_column(as_of)) - F.unix_timestamp("CreationDate")
    rate = F.when(seconds > 0, points().cast("double") * 3600.0 / seconds.cast("double")).otherwise(F.lit(0.0))
    return typed.select("Id", "OwnerUserId", "post_type_id", rate.alias("velocity"))


def post_type_velocity(posts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per post type: posts, mean velocity and dense rank (1 is fastest).

    The rank runs over at most 8 aggregated rows, so its single-partition
    window is bounded by the type list, not by the data.
    """
    per_type = (
        post_velocity(posts, as_of)
        .groupBy("post_type_id")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("velocity").cast("double").alias("avg_velocity"))
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("avg_velocity").desc()))
    return per_type.select(
        "post_type_id",
        post_type_label(F.col("post_type_id")).alias("postType"),
        "posts",
        "avg_velocity",
        rank.cast("int").alias("velocity_rank"),
    )


def location_segment(c: Column) -> Column:
    """Location trimmed and lower-cased; null, empty or blank gives null."""
    trimmed = F.lower(F.trim(c))
    return F.when(trimmed != "", trimmed)


def post_type_recommendations(
    users: DataFrame, posts: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """For users within 7 days of signup, the top ``k`` post types by mean velocity.

    Types are ranked by the mean velocity of posts whose owner shares the
    user's location segment; users whose segment is null or has no posts
    get the ranking over all posts. Ties go to the lower type id.

    Segment-by-type means are one small aggregate (segments x 8 types); the
    new users are joined to its top-k rows by segment, so no per-user
    ranking or cross product is built.
    """
    cur_users = current_users(users, ["CreationDate", "Location"]).select(
        F.col("Id").alias("user_id"),
        "CreationDate",
        location_segment(F.col("Location")).alias("segment"),
    )
    owners = cur_users.select(F.col("user_id").alias("OwnerUserId"), "segment")
    pv = post_velocity(posts, as_of)
    # Sum and count per (owner, type) before joining owners to segments: an
    # owner holding a large share of all posts becomes a handful of rows.
    per_owner = pv.groupBy("OwnerUserId", "post_type_id").agg(
        F.sum("velocity").alias("v_sum"), F.count(F.lit(1)).alias("v_n")
    )
    seg_means = (
        per_owner.join(owners, "OwnerUserId")
        .where(F.col("segment").isNotNull())
        .groupBy("segment", "post_type_id")
        .agg((F.sum("v_sum") / F.sum("v_n")).alias("mean_velocity"))
    )
    seg_rank = F.row_number().over(
        Window.partitionBy("segment").orderBy(F.col("mean_velocity").desc(), F.col("post_type_id"))
    )
    seg_top = seg_means.withColumn("rank", seg_rank).where(F.col("rank") <= k).select(
        "segment", F.lit(True).alias("from_segment"), "rank", "post_type_id"
    )
    global_rank = F.row_number().over(Window.orderBy(F.col("mean_velocity").desc(), F.col("post_type_id")))
    global_top = (
        per_owner.groupBy("post_type_id")
        .agg((F.sum("v_sum") / F.sum("v_n")).alias("mean_velocity"))
        .withColumn("rank", global_rank)
        .where(F.col("rank") <= k)
        .select(F.lit(None).cast("string").alias("segment"), F.lit(False).alias("from_segment"), "rank", "post_type_id")
    )
    rankings = seg_top.unionByName(global_top)
    as_of_ts = as_of_column(as_of)
    new_users = cur_users.where(
        (F.col("CreationDate") <= as_of_ts) & (F.col("CreationDate") >= as_of_ts - F.expr("INTERVAL 7 DAYS"))
    )
    # A user reads the ranking of their segment when it has posts, else the
    # global ranking (segment null, from_segment false): one equi-join.
    segments_with_posts = seg_means.select("segment", F.lit(True).alias("from_segment")).distinct()
    lookup = new_users.join(segments_with_posts, "segment", "left").select(
        "user_id",
        F.when(F.col("from_segment"), F.col("segment")).alias("segment"),
        F.coalesce(F.col("from_segment"), F.lit(False)).alias("from_segment"),
    )
    joined = lookup.join(
        rankings,
        lookup["segment"].eqNullSafe(rankings["segment"]) & (lookup["from_segment"] == rankings["from_segment"]),
    )
    return joined.select(
        "user_id",
        rankings["rank"].cast("int").alias("rank"),
        "post_type_id",
        post_type_label(F.col("post_type_id")).alias("postType"),
        lookup["from_segment"],
    )


# -- jobs -----------------------------------------------------------------


def engagement_velocity_job(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Gold table ``engagement_velocity``, written in full and returned."""
    use_utc(spark)
    store = store or TableStore(spark)
    return store.overwrite(engagement_velocity(Source(spark, source_dir).posts, as_of), "engagement_velocity")


def velocity_with_comments_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return engagement_velocity(Source(spark, source_dir).posts, as_of, with_comments=True)


def post_type_velocity_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return post_type_velocity(Source(spark, source_dir).posts, as_of)


def post_type_recommendations_job(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    use_utc(spark)
    src = Source(spark, source_dir)
    return post_type_recommendations(src.users, src.posts, as_of, k)


def question_age(posts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest question versions with ``hours_since_posted`` (exact decimal hours)."""
    cur = current_posts(posts, ["PostTypeId", "Title", "Tags", "CreationDate", "ViewCount", "AnswerCount", "Score"])
    return cur.where(post_type_id("PostTypeId") == 1).select(
        F.col("Id").alias("question_id"), "CreationDate", "Title", "Tags", "ViewCount", "AnswerCount", "Score",
        hours_since(F.col("CreationDate"), as_of).alias("hours_since_posted"),
    )


def question_age_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return question_age(Source(spark, source_dir).posts, as_of)


def velocity_score_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every question with its unrounded velocity (0 when the age is not positive)."""
    use_utc(spark)
    aged = question_age(Source(spark, source_dir).posts, as_of)
    return aged.withColumn("engagement_velocity", velocity(F.col("hours_since_posted"), points()))
