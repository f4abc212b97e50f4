"""Post-level reports and the current-version tables.

``posts_latest_merge`` and ``users_latest_merge`` maintain one row per Id
with the latest version, by upserts that only append (see
``operators.merge``). ``incremental_load`` keeps a day-partitioned copy of
comments where each batch replaces exactly the days it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions import post_type_id, utc_day, utf8_text
from forumflow.operators.merge import MergedTable
from forumflow.plans.entities import current_posts, current_questions, post_version_order, typed_current_posts, user_version_order
from forumflow.plans.silver import decode_binary
from forumflow.session import use_utc
from forumflow.sources import Source, TableStore

COMMENT_LIST = "array<struct<comment_id:bigint,user_id:bigint,text:string>>"
ANSWER_LIST = f"array<struct<answer_id:bigint,accepted:boolean,score:int,body:string,comments:{COMMENT_LIST}>>"


def question_answer_times(posts: DataFrame) -> DataFrame:
    """Per question: answers, first answer time and hours to it, accepted answer and hours to it."""
    cur = typed_current_posts(posts, ["CreationDate", "AcceptedAnswerId"])
    q = cur.where(F.col("post_type_id") == 1).select("Id", "CreationDate", "AcceptedAnswerId")
    a = cur.where(F.col("question_id").isNotNull()).select(
        F.col("Id").alias("answer_id"), "question_id", F.col("CreationDate").alias("answered")
    )
    joined = q.join(a, q["Id"] == a["question_id"], "left")
    per_q = joined.groupBy(q["Id"], q["CreationDate"], q["AcceptedAnswerId"]).agg(
        F.count("answer_id").alias("answers"),
        F.min("answered").alias("first_answer_at"),
        F.max(F.when(F.col("answer_id") == F.col("AcceptedAnswerId"), F.col("answered"))).alias("accepted_at"),
        F.max(F.when(F.col("answer_id") == F.col("AcceptedAnswerId"), F.col("answer_id"))).alias("accepted_answer_id"),
    )

    def hours(t):
        return (F.unix_micros(t) - F.unix_micros("CreationDate")) / F.lit(3_600_000_000.0)

    return per_q.select(
        F.col("Id").alias("question_id"),
        "answers",
        "first_answer_at",
        hours(F.col("first_answer_at")).alias("hours_to_first_answer"),
        "accepted_answer_id",
        hours(F.col("accepted_at")).alias("hours_to_accepted"),
    )


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One document per question: its text and comments, and its answers with theirs.

    The accepted answer comes first, then the best scored. Comments are in order of time. Missing parts are
    empty lists. Answers to absent questions and comments on other posts are left out.
    """
    remarks = (
        comments.select("Id", "PostId", "CreationDate", "UserId", "Text").dropDuplicates(["Id"])
        .groupBy(F.col("PostId").alias("post_id"))
        .agg(F.array_sort(F.collect_list(F.struct("CreationDate", F.col("Id").alias("comment_id"), F.col("UserId").alias("user_id"), utf8_text("Text").alias("text")))).alias("dated"))
        .select("post_id", F.transform("dated", lambda c: F.struct(c["comment_id"], c["user_id"], c["text"])).cast(COMMENT_LIST).alias("comments"))
    )
    cur = typed_current_posts(posts, ["AcceptedAnswerId", "Score", "Title", "Body"])
    threads = cur.where(F.col("post_type_id").isin(1, 2)).join(remarks, F.col("Id") == F.col("post_id"), "left").select(
        "Id", "post_type_id", "question_id", "AcceptedAnswerId", "Score", "Title", utf8_text("Body").alias("body"),
        F.coalesce("comments", F.array().cast(COMMENT_LIST)).alias("comments"),
    )
    asked = threads.where(F.col("post_type_id") == 1).select(F.col("Id").alias("question_id"), "AcceptedAnswerId", F.col("Title").alias("title"), "body", "comments")
    entry = F.struct(F.col("Id").alias("answer_id"), F.col("Score").cast("int").alias("score"), "body", "comments")
    answers = threads.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(F.collect_list(entry).alias("entries"))
    # Sorted by what orders them; ids are unique, so texts are never compared.
    placed = F.transform("entries", lambda a: F.struct(
        ~F.coalesce(a["answer_id"] == F.col("AcceptedAnswerId"), F.lit(False)), -a["score"].cast("bigint"), a["answer_id"], a["score"], a["body"], a["comments"]))
    ordered = F.transform(F.array_sort(placed), lambda a: F.struct(a["answer_id"], ~a["col1"], a["score"], a["body"], a["comments"]))
    return asked.join(answers, "question_id", "left").select(
        "question_id", "title", "body", "comments", F.coalesce(ordered.cast(ANSWER_LIST), F.array().cast(ANSWER_LIST)).alias("answers")
    )


def comment_counts_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: stored comment counter, comments present, commenters and the difference."""
    counted = (
        comments.select("Id", "PostId", "UserId")
        .dropDuplicates(["Id"])
        .groupBy("PostId")
        .agg(F.count(F.lit(1)).alias("counted"), F.count_distinct("UserId").alias("commenters"))
    )
    cur = current_posts(posts, ["CommentCount"])
    return cur.join(counted, cur["Id"] == counted["PostId"], "left").select(
        F.col("Id").alias("post_id"),
        F.col("CommentCount").cast("int").alias("stored"),
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        F.coalesce("commenters", F.lit(0)).cast("bigint").alias("commenters"),
        (F.col("CommentCount") - F.coalesce("counted", F.lit(0))).cast("bigint").alias("diff"),
    )


def answers_by_posting_hour(posts: DataFrame) -> DataFrame:
    """Per UTC hour of posting: questions, mean answer count and its lift over all hours."""
    q = current_questions(posts, ["CreationDate", "AnswerCount"])
    per_hour = q.groupBy(F.hour("CreationDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("AnswerCount").alias("avg_answers"),
        F.sum("AnswerCount").alias("answers"),
        F.count("AnswerCount").alias("counted"),
    )
    # The hours are at most 25 rows, so one task can hold them all.
    every = Window.partitionBy()
    overall = F.try_divide(F.sum("answers").over(every).cast("double"), F.sum("counted").over(every))
    return per_hour.select(
        F.col("hour").cast("int"), "questions", "avg_answers", F.try_divide(F.col("avg_answers"), overall).alias("lift")
    )


def stratified_post_sample(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Current posts kept independently with probability ``fraction`` within each type.

    The draw is a hash of (Id, seed), so it is reproducible whatever the
    partitioning and independent of every other post; each stratum keeps
    about ``fraction`` of its posts.
    """
    cur = current_posts(posts, ["PostTypeId", "CreationDate", "Score", "OwnerUserId", "Tags"])
    u = F.pmod(F.xxhash64(F.col("Id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return cur.where(u < fraction).select(
        "Id", post_type_id("PostTypeId").alias("post_type_id"), "CreationDate", "Score", "OwnerUserId", "Tags"
    )


def current_post_rows(posts: DataFrame) -> DataFrame:
    typed = decode_binary(posts)
    return typed.withColumn("post_type_id", post_type_id("PostTypeId"))


# -- jobs -----------------------------------------------------------------


def question_answer_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return question_answer_times(Source(spark, source_dir).posts)


def comment_counts_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    s = Source(spark, source_dir)
    return comment_counts_reconciliation(s.posts, s.comments)


def answers_by_posting_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return answers_by_posting_hour(Source(spark, source_dir).posts)


def stratified_post_sample_job(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    use_utc(spark)
    return stratified_post_sample(Source(spark, source_dir).posts, fraction, seed)


def current_posts_table(store: TableStore, name: str = "current_posts") -> MergedTable:
    """The stored table with the latest version of each post."""
    return MergedTable(store, name, "Id", post_version_order())


def posts_latest_merge_job(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, table_name: str = "current_posts"
) -> DataFrame:
    """Upsert all post rows into the current-posts table and return it."""
    use_utc(spark)
    store = store or TableStore.for_source(spark, source_dir)
    table = current_posts_table(store, table_name)
    table.merge(current_post_rows(Source(spark, source_dir).posts))
    return table.read()


def users_latest_merge_job(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, table_name: str = "current_users"
) -> DataFrame:
    """Upsert all user rows into the current-users table and return it."""
    use_utc(spark)
    store = store or TableStore.for_source(spark, source_dir)
    table = MergedTable(store, table_name, "Id", user_version_order())
    table.merge(decode_binary(Source(spark, source_dir).users))
    return table.read()


def load_comment_days(store: TableStore, batch: DataFrame, table_name: str = "comments_by_day", rows_per_file: int = 5_000_000) -> None:
    """Replace exactly the days ``batch`` covers in the day-partitioned comments table.

    Rows are gathered by day first. A day has a file for each ``rows_per_file`` of its rows, about, and as many tasks write it.
    """
    rows = decode_binary(batch).withColumn("day", utc_day("CreationDate"))
    sizes = rows.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files"))
    # One row for each day of the batch.
    spread = rows.join(F.broadcast(sizes), "day").repartition("day", F.pmod(F.xxhash64("Id"), F.col("files")))
    store.replace_partitions(spread.select(*rows.columns), table_name, ["day"])


def incremental_load_job(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    table_name: str = "comments_by_day",
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Load comments in yearly batches of whole days and report rows per stored day.

    Each batch replaces only its own days, so reruns and backfills of any
    batch are idempotent. The batches here are the calendar years present.
    With ``first_day`` or ``last_day`` (UTC, inclusive) only these days are loaded.
    """
    use_utc(spark)
    store = store or TableStore.for_source(spark, source_dir)
    comments = Source(spark, source_dir).comments
    if first_day:
        comments = comments.where(F.col("CreationDate") >= F.lit(first_day).cast("timestamp"))
    if last_day:
        comments = comments.where(F.col("CreationDate") < F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp"))
    years = sorted(r[0] for r in comments.select(F.year("CreationDate")).distinct().collect() if r[0] is not None)
    for y in years:
        start = F.lit(f"{y}-01-01 00:00:00").cast("timestamp")
        end = F.lit(f"{y + 1}-01-01 00:00:00").cast("timestamp")
        load_comment_days(store, comments.where((F.col("CreationDate") >= start) & (F.col("CreationDate") < end)), table_name)
    stored = spark.read.parquet(store.path(table_name))
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Id").alias("distinct_ids"))


def question_threads_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write table ``question_threads`` in full and return it."""
    use_utc(spark)
    s = Source(spark, source_dir)
    return (store or TableStore.for_source(spark, source_dir)).overwrite(question_threads(s.posts, s.comments), "question_threads")
