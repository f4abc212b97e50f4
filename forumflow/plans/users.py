"""User profiles: the dimension with history, location segments, reputation distribution, badges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import month_start, utc_day, whole_number
from forumflow.operators.latest import latest_per_key
from forumflow.operators.merge import MergedTable
from forumflow.plans.activity import user_activity_events
from forumflow.plans.entities import current_users, typed_current_posts
from forumflow.plans.posts import question_answer_times
from forumflow.plans.silver import decode_binary
from forumflow.plans.velocity import DEFAULT_AS_OF, as_of_column
from forumflow.session import use_utc
from forumflow.sources import Source, TableStore


# -- profiles with history ---------------------------------------------------


def _version_order() -> list[Column]:
    """Of versions dated alike, the one that the current-users table prefers comes first."""
    return [whole_number("Reputation", "bigint").desc_nulls_last(), F.col("Views").desc_nulls_last()]


def profile_periods(versions: DataFrame) -> DataFrame:
    """Versions of users with the period in which each held: from ``valid_from`` until the next version of the same Id."""
    settle = [F.col(c).desc_nulls_last() for c in versions.columns]
    ends = F.lead("valid_from").over(Window.partitionBy("Id").orderBy("valid_from"))
    periods = latest_per_key(versions, ["Id", "valid_from"], [*_version_order(), *settle]).withColumn("valid_to", ends)
    rest = [c for c in versions.columns if c not in ("Id", "valid_from")]
    return periods.select("Id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *rest)


class ProfileHistory:
    """The stored table of all known profile versions and their periods.

    Only users that a batch names get new periods. Versions are only ever added, so a period can
    only get shorter: of two rows for one version, the one that ends first is the newer. This is
    why batches may come in any order, and any of them twice.
    """

    def __init__(self, store: TableStore, name: str = "user_dimension_history"):
        self.table = MergedTable(store, name, ["Id", "valid_from"], [F.col("valid_to").asc_nulls_last(), *_version_order()])

    def add(self, users: DataFrame) -> None:
        """Merges ``users`` rows, each a version from its LastAccessDate on."""
        versions = decode_binary(users).withColumnRenamed("LastAccessDate", "valid_from")
        if self.table.exists():
            known = self.table.read().join(users.select("Id").distinct(), "Id", "left_semi")
            versions = versions.unionByName(known.select(*versions.columns))
        self.table.merge(profile_periods(versions))

    def read(self) -> DataFrame:
        return self.table.read()


# -- reports -------------------------------------------------------------------


def badge_activity_lift(badges: DataFrame, events: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per badge name: its holders' activity in the ``days`` after the award against those before.

    ``events`` are those of ``user_activity_events``. Awards and activity are counted per user and day
    first; the sums before and after a day then run over one user's days, however busy the user is.
    """
    awards = (
        badges.select("Id", "UserId", "Name", "Date").dropDuplicates(["Id"])
        .select(F.col("UserId").alias("user_id"), F.col("Name").alias("name"), utc_day("Date").alias("day"))
        .where(F.date_add("day", days) < F.to_date(as_of_column(as_of)))
        .groupBy("user_id", "day", "name").agg(F.count(F.lit(1)).alias("awards"))
    )
    active = events.select("user_id", utc_day("activity_time").alias("day"), F.lit(1).alias("n"))
    marks = awards.select("user_id", "day", F.lit(0).alias("n"))
    per_day = active.unionByName(marks).groupBy("user_id", "day").agg(F.sum("n").alias("n"))
    span = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
    around = per_day.select(
        "user_id", "day",
        F.coalesce(F.sum("n").over(span.rangeBetween(-days, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(span.rangeBetween(1, days)), F.lit(0)).alias("after"),
    )
    return awards.join(around, ["user_id", "day"]).groupBy("name").agg(
        F.sum("awards").alias("awards"),
        F.count_distinct("user_id").alias("holders"),
        F.sum(F.col("awards") * F.col("before")).alias("before"),
        F.sum(F.col("awards") * F.col("after")).alias("after"),
    ).withColumn("lift", F.try_divide(F.col("after").cast("double"), F.col("before")))


def first_question_funnel(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per signup month: users, and how many asked, got an answer, accepted one and asked again."""
    questions = typed_current_posts(posts, ["OwnerUserId", "CreationDate"]).where((F.col("post_type_id") == 1) & F.col("OwnerUserId").isNotNull())
    askers = questions.groupBy(F.col("OwnerUserId").alias("user_id")).agg(
        F.min(F.struct("CreationDate", "Id"))["Id"].alias("question_id"), (F.count(F.lit(1)) > 1).alias("again")
    )
    outcome = question_answer_times(posts).select("question_id", (F.col("answers") > 0).alias("answered"), F.col("accepted_answer_id").isNotNull().alias("accepted"))
    cohorts = current_users(users, ["CreationDate"]).select(F.col("Id").alias("user_id"), month_start("CreationDate").alias("cohort_month"))
    return cohorts.join(askers.join(outcome, "question_id"), "user_id", "left").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("question_id").alias("asked"),
        F.count_if("answered").alias("answered"),
        F.count_if("accepted").alias("accepted"),
        F.count_if("again").alias("asked_again"),
        F.count_if(F.col("answered") & F.col("again")).alias("answered_asked_again"),
    )


def normalized_location(c: Column) -> Column:
    """Location trimmed, inner blank runs collapsed, lower-cased; blank gives null."""
    norm = F.lower(F.regexp_replace(F.trim(c), " +", " "))
    return F.when(norm != "", norm)


def location_segments(users: DataFrame) -> DataFrame:
    """Per normalized location: users and the distinct raw spellings merged into it."""
    cur = current_users(users, ["Location"])
    return cur.groupBy(normalized_location(F.col("Location")).alias("segment")).agg(
        F.count(F.lit(1)).alias("users"), F.count_distinct("Location").alias("spellings")
    )


def nearest_rank_percentiles(values: DataFrame, column: str, percents: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of a numeric column, plus its null count.

    Values are first counted per distinct value (a map-side aggregate), so
    the ordered pass runs over distinct values only, never over rows; the
    p-th percentile is the smallest value whose cumulative count reaches
    ceil(p/100 * n), with n the non-null count. One row: ``n``, ``nulls``,
    one column per percentile and ``max``.
    """
    v = F.col(column)
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    nulls = F.sum(F.when(v.isNull(), F.col("c")).otherwise(0)).over(whole)
    cum = (
        counts.withColumn("nulls", nulls)
        .withColumn("n", F.sum(F.when(v.isNotNull(), F.col("c")).otherwise(0)).over(whole))
        .withColumn("cum", F.sum("c").over(ordered) - F.col("nulls"))
    )
    reached = [
        F.min(F.when(v.isNotNull() & (F.col("cum") >= F.ceil(F.lit(p / 100.0) * F.col("n"))), v)).alias(name)
        for name, p in percents.items()
    ]
    return cum.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.coalesce(F.max("nulls"), F.lit(0)).alias("nulls"), *reached, F.max(v).alias("max")
    )


def reputation_percentiles(users: DataFrame) -> DataFrame:
    """Users, unreadable reputations and nearest-rank p50/p90/p99 and maximum."""
    cur = current_users(users, ["Reputation"]).select(whole_number("Reputation", "bigint").alias("rep"))
    pct = nearest_rank_percentiles(cur, "rep", {"p50": 50, "p90": 90, "p99": 99})
    return pct.select(
        F.col("n").cast("bigint").alias("users"),
        F.col("nulls").cast("bigint").alias("unreadable"),
        F.col("p50").cast("bigint"), F.col("p90").cast("bigint"), F.col("p99").cast("bigint"),
        F.col("max").cast("bigint").alias("max_reputation"),
    )


def badge_counts_by_user(badges: DataFrame) -> DataFrame:
    """Per badge holder: gold, silver, bronze, distinct names and tag-based badges."""
    once = badges.dropDuplicates(["Id"])
    return once.groupBy(F.col("UserId").alias("user_id")).agg(
        F.count_if(F.col("Class") == 1).alias("gold"),
        F.count_if(F.col("Class") == 2).alias("silver"),
        F.count_if(F.col("Class") == 3).alias("bronze"),
        F.count_distinct("Name").alias("distinct_names"),
        F.count_if(F.col("TagBased") == 1).alias("tag_based"),
    )


def location_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return location_segments(Source(spark, source_dir).users)


def reputation_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return reputation_percentiles(Source(spark, source_dir).users)


def badge_counts_by_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return badge_counts_by_user(Source(spark, source_dir).badges)


def user_dimension_history_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge all user rows into the stored profile history and return it."""
    use_utc(spark)
    history = ProfileHistory(store or TableStore.for_source(spark, source_dir))
    history.add(Source(spark, source_dir).users)
    return history.read()


def badge_activity_lift_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    s = Source(spark, source_dir)
    return badge_activity_lift(s.badges, user_activity_events(s.posts, s.comments, s.votes), as_of)


def first_question_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    s = Source(spark, source_dir)
    return first_question_funnel(s.users, s.posts)
