"""Tag analytics over the pipe-delimited ``Tags`` lists of questions.

Two token conventions exist:

* the report convention (``tag_metrics``, ``tag_leaderboard``): every token
  of the raw split counts, empty ones included, once per occurrence;
* the dimension convention (everything else): non-empty tokens, distinct per
  question, compared exactly.

Tag popularity is highly skewed, so every per-tag result is an aggregate
with map-side partial aggregation; per-tag top-k uses ``row_number() <= k``
which Spark plans with a partial group limit before the shuffle, so a hot
tag sends at most k rows per map task.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import distinct_tags, double_half_up, month_start, split_tags, utc_day
from forumflow.operators.scaling import minmax_scale
from forumflow.plans.entities import current_questions, current_users, typed_current_posts
from forumflow.plans.velocity import DEFAULT_AS_OF, engagement_velocity
from forumflow.session import saved, use_utc
from forumflow.sources import Source, TableStore


def explode_tags(df: DataFrame, column: str = "Tags", drop_empty: bool = False) -> DataFrame:
    """One row per tag token of ``column`` (as ``tag``).

    By default every token counts, empty and repeated ones included; with
    ``drop_empty`` tokens are non-empty and distinct per row. A null list
    emits nothing.
    """
    tokens = distinct_tags(column) if drop_empty else split_tags(column)
    return df.withColumn("tag", F.explode(tokens))


def tag_metrics(velocity: DataFrame) -> DataFrame:
    """Per raw token over velocity rows: occurrences and mean answers, score, velocity."""
    return (
        explode_tags(velocity.select("Tags", "AnswerCount", "Score", "engagement_velocity_score"))
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.avg("AnswerCount").alias("avg_answercount"),
            F.avg("Score").alias("avg_score"),
            F.round(F.avg("engagement_velocity_score"), 2).alias("avg_engagement_velocity_score"),
        )
    )


def tag_leaderboard(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tags with the highest mean answer count, with a bubble size.

    Ties go to the smaller tag and null means sort last. The bubble size
    rescales the mean velocity of the kept rows to 10..100.
    """
    top = metrics.orderBy(F.col("avg_answercount").desc_nulls_last(), F.col("tag")).limit(k)
    scaled = minmax_scale(top, "avg_engagement_velocity_score", "bubble_size", bounded_rows=True)
    return scaled.select(
        "tag", "avg_answercount", "avg_score", "avg_engagement_velocity_score", "bubble_size"
    ).orderBy(F.col("avg_answercount").desc_nulls_last(), F.col("tag"))


def question_tags(posts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Latest question versions with ``tags``: distinct non-empty tokens."""
    q = current_questions(posts, list(dict.fromkeys(["Tags", *columns])))
    return q.withColumn("tags", distinct_tags("Tags"))


def dim_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag used on questions: questions, first use, and whether the tag list has it."""
    used = (
        question_tags(posts, ["CreationDate"])
        .select(F.explode("tags").alias("tag"), "CreationDate")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"), F.min("CreationDate").alias("first_used"))
    )
    known = tags.select(F.col("TagName").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    known = known.withColumn("in_tag_list", F.lit(True))
    return used.join(known, "tag", "left").select(
        "tag", "questions", "first_used", F.coalesce(F.col("in_tag_list"), F.lit(False)).alias("in_tag_list")
    )


def tag_health(posts: DataFrame) -> DataFrame:
    """Per tag: questions, unanswered, with an accepted answer, closed, closed share."""
    cur = typed_current_posts(posts, ["Tags", "AcceptedAnswerId", "ClosedDate"])
    questions = cur.where(F.col("post_type_id") == 1).withColumn("tags", distinct_tags("Tags"))
    answered = cur.where(F.col("question_id").isNotNull()).select(
        F.col("question_id").alias("Id")
    ).distinct().withColumn("has_answer", F.lit(True))
    per_q = questions.join(answered, "Id", "left")
    return (
        per_q.select(
            F.explode("tags").alias("tag"),
            F.col("has_answer").isNull().alias("unanswered"),
            F.col("AcceptedAnswerId").isNotNull().alias("accepted"),
            F.col("ClosedDate").isNotNull().alias("closed"),
        )
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if("unanswered").alias("unanswered"),
            F.count_if("accepted").alias("accepted"),
            F.count_if("closed").alias("closed"),
        )
        .withColumn("closed_pct", double_half_up(F.lit(100) * F.col("closed") / F.col("questions")))
    )


def _pairs(tags: Column) -> Column:
    """All unordered pairs ``(a, b)`` with ``a < b`` of a distinct tag array."""
    ordered = F.array_sort(tags)
    return F.flatten(
        F.transform(
            ordered,
            lambda x, i: F.transform(
                F.slice(ordered, i + 2, F.greatest(F.size(ordered) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Per unordered pair of distinct tags, the questions carrying both.

    Pairs are generated inside each question's own tag array (a handful of
    tags), so the work grows with questions, never with tag popularity.
    """
    return (
        question_tags(posts)
        .select(F.explode(_pairs(F.col("tags"))).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def monthly_tag_trend(posts: DataFrame) -> DataFrame:
    """Per tag and month: questions with the tag and their share of the month's questions."""
    q = question_tags(posts, ["CreationDate"]).withColumn("month", month_start("CreationDate"))
    per_month = q.groupBy("month").agg(F.count(F.lit(1)).alias("month_questions"))
    per_tag = (
        q.select("month", F.explode("tags").alias("tag"))
        .groupBy("tag", "month")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    return per_tag.join(per_month, "month").select(
        "tag", "month", "questions", (F.col("questions") / F.col("month_questions")).alias("share")
    )


def top_answerers_by_tag(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per tag, the ``k`` users with the most answers to questions carrying it."""
    cur = typed_current_posts(posts, ["Tags", "OwnerUserId"])
    answers = cur.where(F.col("question_id").isNotNull() & F.col("OwnerUserId").isNotNull()).select("question_id", "OwnerUserId")
    questions = cur.where(F.col("post_type_id") == 1).select(F.col("Id").alias("question_id"), distinct_tags("Tags").alias("tags"))
    counts = (
        answers.join(questions, "question_id")
        .select(F.explode("tags").alias("tag"), F.col("OwnerUserId").alias("user_id"))
        .groupBy("tag", "user_id")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.col("answers").desc(), F.col("user_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "tag", F.col("rank").cast("int").alias("rank"), "user_id", "answers"
    )


# Sets of more tags than this have too many subsets to rank each one.
WIDEST_SET = 8


def subsets(tags: str) -> Column:
    """All subsets of an array of tags, each in the array's order, the empty one included."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(tags, none, lambda found, tag: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(tag)))))


def leading_answerers(sets: DataFrame, answered: DataFrame, n: int) -> DataFrame:
    """``(tags, user_id, score)`` with at least the ``n`` best users of each set of tags, by answers summed over its tags.

    ``sets`` holds distinct sorted ``tags``, ``answered`` the ``answers`` per ``tag`` and ``user_id``. Whoever leads
    another user among those who know the same tags of a set also leads them in the whole set. So the ``n`` best
    users per subset are enough, and a popular tag's users are ranked once, not for every set that has the tag.
    """
    parts = saved(sets.where(F.size("tags") <= WIDEST_SET).select("tags", F.explode(subsets("tags")).alias("subset")).where(F.size("subset") > 0))
    known = saved(parts.select("subset").distinct())
    widest = known.agg(F.max(F.size("subset"))).first()[0] or 0
    held = answered.select("user_id", F.array("tag").alias("subset"), F.col("tag").alias("last"), F.col("answers").alias("score"))
    levels = [saved(held.join(known, "subset", "left_semi"))]
    for _ in range(1, widest):
        wider = levels[-1].join(answered, "user_id").where(F.col("tag") > F.col("last")).select(
            "user_id", F.concat("subset", F.array("tag")).alias("subset"), F.col("tag").alias("last"), (F.col("score") + F.col("answers")).alias("score")
        )
        levels.append(saved(wider.join(known, "subset", "left_semi")))
    best = Window.partitionBy("subset").orderBy(F.col("score").desc(), "user_id")
    leading = reduce(DataFrame.unionByName, levels).withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
    narrow = parts.join(leading, "subset").groupBy("tags", "user_id").agg(F.max("score").alias("score"))
    wide = sets.where(F.size("tags") > WIDEST_SET).select("tags", F.explode("tags").alias("tag")).join(answered, "tag")
    return narrow.unionByName(wide.groupBy("tags", "user_id").agg(F.sum("answers").alias("score")))


def open_question_experts(posts: DataFrame, as_of: str = "2024-01-01 00:00:00", k: int = 5, open_days: int = 90, answer_days: int = 365) -> DataFrame:
    """For each recent question without an answer, the ``k`` users with the most recent answers on its tags.

    An answer counts once for each tag that both questions share. Open questions with the same tags share one ranking.
    """
    now = F.lit(as_of).cast("timestamp")
    within = lambda days: F.col("CreationDate") >= now - F.make_dt_interval(F.lit(days))
    cur = typed_current_posts(posts, ["Tags", "OwnerUserId", "CreationDate", "ClosedDate"]).where(F.col("CreationDate") < now)
    questions = cur.where(F.col("post_type_id") == 1).withColumn("tags", F.array_sort(distinct_tags("Tags")))
    answers = cur.where(F.col("question_id").isNotNull())
    waiting = questions.where(F.col("ClosedDate").isNull() & within(open_days) & (F.size("tags") > 0)).select("Id", "tags", F.col("OwnerUserId").alias("asker"))
    waiting = waiting.join(answers.select(F.col("question_id").alias("Id")), "Id", "left_anti")
    answered = (
        answers.where(within(answer_days) & (F.col("OwnerUserId") != -1))
        .select("question_id", F.col("OwnerUserId").alias("user_id"))
        .join(questions.select(F.col("Id").alias("question_id"), F.explode("tags").alias("tag")), "question_id")
        .groupBy("tag", "user_id").agg(F.count(F.lit(1)).alias("answers"))
    )
    # One more than asked for, as the asker may be among them.
    scores = leading_answerers(waiting.select("tags").distinct(), saved(answered), k + 1)
    best = Window.partitionBy("tags").orderBy(F.col("score").desc(), "user_id")
    ranking = scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    others = waiting.join(ranking, "tags").where(~F.col("asker").eqNullSafe(F.col("user_id")))
    rank = F.row_number().over(Window.partitionBy("Id").orderBy("place"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("Id").alias("question_id"), F.col("rank").cast("int").alias("rank"), "user_id", "score")


def _double_mean(column: str):
    """Mean as a double; a decimal mean would be cut to 6 places first."""
    return F.avg(F.col(column).cast("double"))


def _overall_mean(df: DataFrame, column: str):
    """The mean of one column as a driver-side scalar (a single aggregated value)."""
    return df.agg(_double_mean(column).alias("m")).first()["m"]


def tag_velocity_lift(velocity: DataFrame) -> DataFrame:
    """Per tag: questions, mean rounded velocity and its lift over the all-question mean."""
    velocity = saved(velocity.select("Tags", "engagement_velocity_score"))
    overall = _overall_mean(velocity, "engagement_velocity_score")
    per_tag = (
        velocity.select(F.explode(distinct_tags("Tags")).alias("tag"), "engagement_velocity_score")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"), _double_mean("engagement_velocity_score").alias("avg_velocity"))
    )
    lift = F.lit(None).cast("double")
    if overall is not None and overall != 0:
        lift = F.col("avg_velocity") / F.lit(overall)
    return per_tag.select("tag", "questions", "avg_velocity", lift.alias("lift"))


def tag_count_bucket(n: Column) -> Column:
    return (
        F.when(n == 0, "0")
        .when(n == 1, "1")
        .when(n == 2, "2")
        .when(n <= 5, "3-5")
        .otherwise("6+")
    )


def engagement_by_tag_count(velocity: DataFrame) -> DataFrame:
    """Questions, mean velocity and mean answers by number of distinct tags (0, 1, 2, 3-5, 6+)."""
    return (
        velocity.withColumn("bucket", tag_count_bucket(F.size(distinct_tags("Tags"))))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            _double_mean("engagement_velocity_score").alias("avg_velocity_score"),
            F.avg("AnswerCount").alias("avg_answers"),
        )
    )


def tag_day_location_metrics(velocity: DataFrame, users: DataFrame) -> DataFrame:
    """Question engagement per (tag, posting day, owner location).

    ``velocity`` must carry the question's ``OwnerUserId``. The owner's
    location comes from their latest users row; unknown owners give null.
    """
    owners = current_users(users, ["Location"]).select(
        F.col("Id").alias("OwnerUserId"), F.col("Location").alias("location")
    )
    return (
        velocity.join(owners, "OwnerUserId", "left")
        .select(
            F.explode(distinct_tags("Tags")).alias("tag"),
            utc_day("CreationDate").alias("day"),
            "location",
            "ViewCount",
            "AnswerCount",
            "engagement_velocity_score",
        )
        .groupBy("tag", "day", "location")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.sum(F.coalesce(F.col("ViewCount"), F.lit(0))).cast("bigint").alias("total_views"),
            F.sum(F.coalesce(F.col("AnswerCount"), F.lit(0))).cast("bigint").alias("total_answers"),
            _double_mean("engagement_velocity_score").alias("avg_velocity_score"),
        )
    )


def tag_velocity_quantiles(velocity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tag: exact question count and approximate p50 and p90 of the rounded scores.

    ``percentile_approx`` keeps a bounded sketch per tag (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    return (
        velocity.select(F.explode(distinct_tags("Tags")).alias("tag"), "engagement_velocity_score")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.percentile_approx("engagement_velocity_score", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "tag",
            "questions",
            F.col("q")[0].cast("decimal(19,2)").alias("p50"),
            F.col("q")[1].cast("decimal(19,2)").alias("p90"),
        )
    )


# -- jobs -----------------------------------------------------------------


def _velocity(spark: SparkSession, source_dir: str, as_of: str, keep: Sequence[str] = ()) -> DataFrame:
    use_utc(spark)
    return engagement_velocity(Source(spark, source_dir).posts, as_of, keep=keep)


def tag_metrics_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return tag_metrics(_velocity(spark, source_dir, as_of))


def tag_leaderboard_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return tag_leaderboard(tag_metrics(_velocity(spark, source_dir, as_of)), k)


def dim_tags_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Dimension table ``dim_tags``, written in full and returned."""
    use_utc(spark)
    src = Source(spark, source_dir)
    store = store or TableStore(spark)
    return store.overwrite(dim_tags(src.posts, src.tags), "dim_tags")


def tag_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return tag_health(Source(spark, source_dir).posts)


def tag_cooccurrence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return tag_cooccurrence(Source(spark, source_dir).posts)


def monthly_tag_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return monthly_tag_trend(Source(spark, source_dir).posts)


def top_answerers_by_tag_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    use_utc(spark)
    return top_answerers_by_tag(Source(spark, source_dir).posts, k)


def tag_velocity_lift_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return tag_velocity_lift(_velocity(spark, source_dir, as_of))


def engagement_by_tag_count_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return engagement_by_tag_count(_velocity(spark, source_dir, as_of))


def revision_metrics_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Question engagement by tag, posting day and owner location."""
    velocity = _velocity(spark, source_dir, as_of, keep=["OwnerUserId"])
    return tag_day_location_metrics(velocity, Source(spark, source_dir).users)


def approx_tag_velocity_quantiles_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return tag_velocity_quantiles(_velocity(spark, source_dir, as_of))


def explode_tags_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Velocity rows, one per raw tag token (empty and repeated tokens included)."""
    return explode_tags(_velocity(spark, source_dir, as_of))


def top_tags_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` tags with the highest mean answer count (ties to the smaller tag)."""
    metrics = tag_metrics(_velocity(spark, source_dir, as_of))
    return metrics.orderBy(F.col("avg_answercount").desc_nulls_last(), F.col("tag")).limit(k).drop("occurrences")


def metric_range_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Minimum and maximum mean velocity over the leaderboard's tags."""
    top = top_tags_job(spark, source_dir, as_of, k)
    return top.agg(
        F.min("avg_engagement_velocity_score").alias("min_value"), F.max("avg_engagement_velocity_score").alias("max_value")
    )


def open_question_experts_job(spark: SparkSession, source_dir: str, as_of: str = "2024-01-01 00:00:00", k: int = 5) -> DataFrame:
    use_utc(spark)
    return open_question_experts(Source(spark, source_dir).posts, as_of, k)
