"""Vote reports: per-post breakdowns, bounties, heavy hitters, distinct
voters, late arrivals and the trending window.

Votes are the largest table and one question draws about a tenth of them,
so every per-post result is a partial (map-side) aggregate; repeated vote
Ids are removed by a shuffle on the vote Id, which is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import month_start, utc_day
from forumflow.plans.entities import current_posts
from forumflow.session import saved, use_utc
from forumflow.sources import Source, TableStore

UP, DOWN, ACCEPTED, FAVORITE, BOUNTY_START, BOUNTY_CLOSE = 2, 3, 1, 5, 8, 9


def distinct_votes(votes: DataFrame) -> DataFrame:
    """Votes once per Id (rows equal in Id are copies)."""
    return votes.dropDuplicates(["Id"])


def vote_breakdown_per_post(votes: DataFrame) -> DataFrame:
    t = F.col("VoteTypeId")
    return (
        distinct_votes(votes.select("Id", "PostId", "VoteTypeId", "BountyAmount"))
        .groupBy(F.col("PostId").alias("post_id"))
        .agg(
            F.count_if(t == UP).alias("up"),
            F.count_if(t == DOWN).alias("down"),
            F.count_if(t == FAVORITE).alias("favorites"),
            F.sum(F.when(t == BOUNTY_START, F.coalesce(F.col("BountyAmount"), F.lit(0))).otherwise(0)).cast("bigint").alias("bounty_offered"),
            F.count_if(~t.isin(UP, DOWN, FAVORITE, BOUNTY_START)).alias("other"),
        )
        .withColumn("net", F.col("up") - F.col("down"))
    )


def author_votes_by_month(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per author and month: the votes on their posts, and the net score up to that month.

    Votes are counted per post and month before they meet the posts, so a question with very many
    votes is a few rows. The running score goes over one author's months.
    """
    t = F.col("VoteTypeId")
    counted = (
        distinct_votes(votes.select("Id", "PostId", "VoteTypeId", "CreationDate"))
        .groupBy("PostId", month_start("CreationDate").alias("month"))
        .agg(F.count_if(t == UP).alias("up"), F.count_if(t == DOWN).alias("down"), F.count_if(t == ACCEPTED).alias("accepted"))
    )
    authors = current_posts(posts, ["OwnerUserId"]).where(F.col("OwnerUserId").isNotNull()).select(F.col("Id").alias("PostId"), F.col("OwnerUserId").alias("user_id"))
    months = counted.join(authors, "PostId").groupBy("user_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("up", "down", "accepted")], F.count(F.lit(1)).alias("posts")
    )
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("net_to_date", F.sum(F.col("up") - F.col("down")).over(so_far))


def bounty_summary(votes: DataFrame) -> DataFrame:
    t = F.col("VoteTypeId")
    amount = F.coalesce(F.col("BountyAmount"), F.lit(0))
    return (
        distinct_votes(votes.where(t.isin(BOUNTY_START, BOUNTY_CLOSE)).select("Id", "PostId", "VoteTypeId", "BountyAmount", "CreationDate"))
        .groupBy(F.col("PostId").alias("post_id"))
        .agg(
            F.count_if(t == BOUNTY_START).alias("started"),
            F.sum(F.when(t == BOUNTY_START, amount).otherwise(0)).cast("bigint").alias("offered"),
            F.count_if(t == BOUNTY_CLOSE).alias("closed"),
            F.sum(F.when(t == BOUNTY_CLOSE, amount).otherwise(0)).cast("bigint").alias("closed_amount"),
            F.min(utc_day("CreationDate")).alias("first_day"),
            F.max(utc_day("CreationDate")).alias("last_day"),
        )
    )


def top_voted_posts(votes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Posts drawing at least ``min_share`` of all distinct votes.

    Counts are exact: the per-post counts come from a partial aggregate (a
    bounded hash map per task that spills), and the share threshold is a
    single scalar summed from the saved counts, so nothing is sampled or capped.
    """
    once = distinct_votes(votes.select("Id", "PostId"))
    per_post = saved(once.groupBy(F.col("PostId").alias("post_id")).agg(F.count(F.lit(1)).alias("votes_estimate")))
    total = per_post.agg(F.sum("votes_estimate")).first()[0] or 0
    return per_post.where(F.col("votes_estimate") >= F.lit(min_share * total)).select(
        "post_id", "votes_estimate", (F.col("votes_estimate") / F.lit(float(total))).alias("share")
    )


def distinct_voters_per_post(votes: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct identified voters per post.

    By default the count is exact: distinct (post, user) pairs are formed by
    a shuffle on both columns (a hot post's voters spread over all tasks),
    then counted per post. With ``rsd`` a HyperLogLog++ sketch per post
    estimates the count in bounded memory, never below 1.
    """
    identified = votes.where(F.col("UserId").isNotNull()).select("PostId", "UserId")
    if rsd is not None:
        return identified.groupBy(F.col("PostId").alias("post_id")).agg(
            F.greatest(F.approx_count_distinct("UserId", rsd), F.lit(1)).cast("bigint").alias("voters_estimate")
        )
    return (
        identified.distinct()
        .groupBy(F.col("PostId").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("voters_estimate"))
    )


def id_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """``rows`` with the number of their ``range``: ascending in Id and about equally full, however Ids are spread.

    The rows are saved, as the cuts come from a sample and must not move afterwards.
    """
    return saved(rows.repartitionByRange(max(1, ranges), "Id").withColumn("range", F.spark_partition_id()))


def late_votes(votes: DataFrame, max_days: int = 2, rows_per_range: int = 2_000_000) -> DataFrame:
    """Votes dated more than ``max_days`` before the newest vote with a smaller Id.

    The running maximum over Id order is computed in two levels so that no
    single task sees all votes: votes are cut into Id ranges of about
    ``rows_per_range`` votes each; each range's maximum is prefix-maximized
    over the ranges (one row per range), and within a range a windowed
    running maximum finishes the job. Votes without an Id have no place in
    the order and are left out.
    """
    ranged = id_ranges(distinct_votes(votes.where(F.col("Id").isNotNull()).select("Id", "PostId", "CreationDate")), -(-votes.count() // rows_per_range))
    per_range = ranged.groupBy("range").agg(F.max("CreationDate").alias("range_max"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("range", F.max("range_max").over(before).alias("carried"))
    within = Window.partitionBy("range").orderBy("Id").rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        ranged.withColumn("local", F.max("CreationDate").over(within))
        .join(carried, "range")
        .withColumn("high_mark", F.greatest("local", "carried"))
    )
    late = marked.where(F.col("CreationDate") < F.col("high_mark") - F.make_interval(days=F.lit(max_days)))
    return late.select(
        F.col("Id").alias("vote_id"),
        F.col("PostId").alias("post_id"),
        F.col("CreationDate").alias("created"),
        "high_mark",
        F.datediff(utc_day("high_mark"), utc_day("CreationDate")).alias("days_late"),
    )


def trending_posts(votes: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Per 7-day window sliding by a day, the ``k`` posts with the most up votes."""
    up = distinct_votes(votes.where(F.col("VoteTypeId") == UP).select("Id", "PostId", "CreationDate"))
    return rank_windows(up, days, k)


def rank_windows(up_votes: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Top ``k`` posts per sliding window from distinct up-vote rows ``(PostId, CreationDate)``.

    Each vote falls into ``days`` windows; counts per (window, post) are a
    partial aggregate and the per-window top-k is a ``row_number() <= k``
    filter, which Spark limits per map task before the shuffle.
    """
    counts = up_votes.groupBy(
        F.window("CreationDate", f"{days} days", "1 day").alias("w"), F.col("PostId").alias("post_id")
    ).agg(F.count(F.lit(1)).alias("up_votes"))
    rank = F.row_number().over(Window.partitionBy("w").orderBy(F.col("up_votes").desc(), F.col("post_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("w.start").alias("window_start"), F.col("rank").cast("int").alias("rank"),
        F.col("w.end").alias("window_end"), "post_id", "up_votes",
    )


# -- jobs -----------------------------------------------------------------


def _votes(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Source(spark, source_dir).votes


def vote_breakdown_per_post_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return vote_breakdown_per_post(_votes(spark, source_dir))


def bounty_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bounty_summary(_votes(spark, source_dir))


def approx_top_voted_posts_job(spark: SparkSession, source_dir: str, min_share: float = 0.001) -> DataFrame:
    return top_voted_posts(_votes(spark, source_dir), min_share)


def approx_distinct_voters_per_post_job(spark: SparkSession, source_dir: str, rsd: float | None = None) -> DataFrame:
    return distinct_voters_per_post(_votes(spark, source_dir), rsd)


def author_votes_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return author_votes_by_month(Source(spark, source_dir).posts, _votes(spark, source_dir))


def late_vote_audit_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Late votes, written to the side table ``late_votes`` and returned."""
    store = store or TableStore(spark)
    return store.overwrite(late_votes(_votes(spark, source_dir)), "late_votes")


def trending_questions_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trending_posts(_votes(spark, source_dir))
