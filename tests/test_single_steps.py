"""Hand-worked results of the single-step jobs over a small export that the test writes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumflow.plans import activation, tags, velocity
from forumflow.plans.retention import posts_since_signup, time_to_first_post
from forumflow.plans.tags import leading_answerers
from forumflow.plans.votes import id_ranges, late_votes
from forumflow.sources import TableStore, ingest

T = dt.datetime
POSTS = (
    "Id bigint, PostTypeId string, CreationDate timestamp, LastActivityDate timestamp, Score int, ViewCount int, "
    "AnswerCount smallint, OwnerUserId bigint, Title string, Tags string, Body binary"
)
USERS = "Id bigint, CreationDate timestamp, LastAccessDate timestamp, Reputation string, Views int"
COMMENTS = "Id bigint, PostId bigint, Score int, Text binary, CreationDate timestamp, UserDisplayName string, UserId bigint"
VOTES = "Id bigint, PostId bigint, VoteTypeId int, CreationDate timestamp, UserId bigint, BountyAmount int"


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    """Two questions with points, one asked at the very time of the report, an answer, and an old version of question 1."""
    folder = str(tmp_path_factory.mktemp("export"))
    asked = T(2023, 12, 31, 14)
    tables = {
        "posts": (POSTS, [
            (1, "1", asked, T(2023, 12, 31, 20), 4, 100, 2, 1, "one", "|a|b|", "café".encode()),
            (1, "1", asked, asked, 0, 0, 0, 1, "one", "|a|", b"old"),
            (2, "1", T(2023, 12, 31, 19), T(2023, 12, 31, 19), 0, 10, 1, 2, "two", "|b|", None),
            (3, "1", T(2024, 1, 1), T(2024, 1, 1), 0, 50, 0, 1, "three", None, b""),
            (4, "2", T(2022, 5, 5), T(2022, 5, 5), 1, None, None, 2, None, None, b"answer"),
        ]),
        "users": (USERS, [
            (1, T(2021, 3, 10), T(2023, 1, 1), "5", 0),
            (1, T(2020, 1, 1), T(2021, 6, 1), "1", 0),
            (2, T(2022, 1, 20), T(2023, 1, 1), "1", 0),
        ]),
        "comments": (COMMENTS, [
            (1, 1, 0, b"later", T(2022, 1, 1), None, 1),
            (2, 1, 0, "früh".encode(), T(2021, 12, 1), None, 1),
            (3, 1, 0, b"nobody", T(2020, 1, 1), "guest", None),
        ]),
        "votes": (VOTES, [
            (1, 1, 2, T(2022, 2, 1), 2, None), (2, 1, 3, T(2023, 1, 1), 3, None), (3, 1, 2, T(2023, 6, 1), None, None),
        ]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TableStore:
    return TableStore(spark, "single_steps", str(tmp_path_factory.mktemp("store")))


def pairs(df, *columns) -> dict:
    return {r[0]: r[1] for r in df.select(*columns).collect()}


def test_scans(spark, export):
    raw = ingest.parquet_scan_job(spark, export)
    assert Counter(r.Id for r in raw.collect()) == {1: 2, 2: 1, 3: 1, 4: 1}
    assert dict(raw.dtypes)["Body"] == "binary"
    assert [r.Id for r in ingest.year_scoped_scan_job(spark, export, year=2022).collect()] == [4]
    assert ingest.year_scoped_scan_job(spark, export, "users", 2022).count() == 3


def test_binary_columns_become_text(spark, export):
    bodies = Counter(r.Body for r in ingest.binary_to_string_job(spark, export).collect())
    assert bodies == {"café": 1, "old": 1, None: 1, "": 1, "answer": 1}


def test_stored_copies(spark, export, store):
    written = ingest.table_overwrite_job(spark, export, store=store)
    assert sorted((r.Id, r.Reputation) for r in written.collect()) == [(1, "1"), (1, "5"), (2, "1")]
    years = ingest.year_partitioned_write_job(spark, export, store=store)
    assert pairs(years, ingest.PARTITION_COLUMN, "rows") == {2022: 1, 2023: 2}
    assert pairs(ingest.catalog_scan_job(spark, export, store=store), "Id", "Text") == {1: "later", 2: "früh", 3: "nobody"}


def test_first_activity(spark, export):
    when = ("user_id", "first_activity_date")
    assert pairs(activation.first_post_job(spark, export), *when) == {1: T(2023, 12, 31, 14), 2: T(2022, 5, 5)}
    assert pairs(activation.first_comment_job(spark, export), *when) == {1: T(2021, 12, 1)}
    assert pairs(activation.first_vote_job(spark, export), *when) == {2: T(2022, 2, 1), 3: T(2023, 1, 1)}
    assert pairs(activation.earliest_activity_job(spark, export), *when) == {1: T(2021, 12, 1), 2: T(2022, 2, 1), 3: T(2023, 1, 1)}


def test_cohorts_and_their_trend(spark, export):
    assert pairs(activation.user_cohorts_job(spark, export), "user_id", "cohort_month") == {1: T(2021, 3, 1), 2: T(2022, 1, 1)}
    rate = activation.activation_rate_job(spark, export)
    # User 1 was first active nine months after signup, user 2 after twelve days.
    for year, row in ((2021, (T(2021, 3, 1), 1, 0)), (2022, (T(2022, 1, 1), 1, 100)), (2023, None)):
        assert [tuple(r) for r in activation.activation_trend(rate, year).collect()] == ([row] if row else [])


def test_age_and_velocity(spark, export):
    assert pairs(velocity.question_age_job(spark, export), "question_id", "hours_since_posted") == {1: 10, 2: 5, 3: 0}
    # Question 1: 100 views + 2 answers * 10 + score 4 * 5 = 140 points in 10 hours.
    assert pairs(velocity.velocity_score_job(spark, export), "question_id", "engagement_velocity") == {1: 14, 2: 4, 3: 0}


def test_tags(spark, export):
    tokens = sorted((r.question_id, r.tag) for r in tags.explode_tags_job(spark, export).collect())
    assert tokens == [(1, ""), (1, ""), (1, "a"), (1, "b"), (2, ""), (2, ""), (2, "b")]
    top = [(r.tag, r.avg_answercount) for r in tags.top_tags_job(spark, export, k=2).collect()]
    assert top == [("a", 2.0), ("", 1.5)]
    assert tuple(tags.metric_range_job(spark, export).first()) == (9, 14)


@pytest.fixture
def shuffled_joins(spark):
    """Joins that shuffle into all partitions, as they do on large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_posts_of_a_busy_owner_are_spread(spark, shuffled_joins):
    signup = T(2020, 1, 1)
    posts = spark.range(3000).select(
        F.col("id").alias("Id"), F.lit(7).cast("bigint").alias("OwnerUserId"),
        (F.lit(signup) + F.make_dt_interval(hours=F.col("id").cast("int") - 10)).alias("CreationDate"),
    ).where(F.col("Id") != 10)
    users = spark.createDataFrame([(7, signup, signup, "1", 0, "Here")], USERS + ", Location string")
    joined = posts_since_signup(posts, users.select(F.col("Id").alias("user_id"), F.col("CreationDate").alias("signup")))
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2989 and len(tasks) > 2 and max(tasks) < 2000
    assert [(r.posters, r.avg_hours_to_first_post) for r in time_to_first_post(users, posts).collect()] == [(1, 1.0)]


def test_copied_signups_are_never_broadcast(spark):
    signup = T(2020, 1, 1)
    posts = spark.createDataFrame([(1, 7, signup)], "Id bigint, OwnerUserId bigint, CreationDate timestamp")
    joined = posts_since_signup(posts, spark.createDataFrame([(7, signup)], "user_id bigint, signup timestamp"))
    assert joined.count() == 1
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_first_posts_are_found_without_broadcasting_copies(spark):
    signup = T(2020, 1, 1)
    posts = spark.createDataFrame([(1, 7, T(2020, 1, 2)), (2, 7, T(2020, 1, 3))], "Id bigint, OwnerUserId bigint, CreationDate timestamp")
    found = time_to_first_post(spark.createDataFrame([(7, signup, signup, "1", 0, "Here")], USERS + ", Location string"), posts)
    assert [(r.posters, r.avg_hours_to_first_post) for r in found.collect()] == [(1, 24.0)]
    assert "SortMergeJoin [user_id" in found._jdf.queryExecution().executedPlan().toString()


def test_users_and_their_first_posts_are_not_broadcast(spark):
    signup = T(2020, 1, 1)
    posts = spark.createDataFrame([(1, 7, T(2020, 1, 2))], "Id bigint, OwnerUserId bigint, CreationDate timestamp")
    found = time_to_first_post(spark.createDataFrame([(7, signup, signup, "1", 0, "Here")], USERS + ", Location string"), posts)
    assert [(r.posters, r.avg_hours_to_first_post) for r in found.collect()] == [(1, 24.0)]
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_vote_ranges_are_even_despite_an_outlying_id(spark):
    ids = [*range(1, 1001), 10**12]
    days = {i: (i * 37) % 11 for i in ids}
    votes = spark.createDataFrame([(i, 1, T(2020, 1, 1 + days[i])) for i in ids], "Id bigint, PostId bigint, CreationDate timestamp")
    assert max(r["count"] for r in id_ranges(votes, 10).groupBy("range").count().collect()) < 300
    high, late = -1, set()
    for i in ids:
        if days[i] < high - 2:
            late.add(i)
        high = max(high, days[i])
    assert {r.vote_id for r in late_votes(votes, rows_per_range=100).collect()} == late


def test_a_popular_tag_is_not_matched_with_all_its_users_per_set(spark):
    answers = {("hot", u): 1 + u % 3 for u in range(300)} | {(f"t{i}", u): 1 + (u * i) % 4 for i in range(9) for u in range(i, 300, 7 + i)}
    sets = [["hot"], ["hot", "t1"], ["hot", "t1", "t2"], ["t3", "t4"], sorted(["hot", *[f"t{i}" for i in range(9)]])]
    answered = spark.createDataFrame([(t, u, n) for (t, u), n in answers.items()], "tag string, user_id bigint, answers bigint")
    found = leading_answerers(spark.createDataFrame([(s,) for s in sets], "tags array<string>"), answered, 3).collect()
    for tags in sets:
        scores = {u: sum(answers.get((t, u), 0) for t in tags) for u in range(300)}
        mine = sorted((-r.score, r.user_id) for r in found if r.tags == tags)
        assert mine[:3] == sorted((-n, u) for u, n in scores.items())[:3]
        assert len(mine) <= 3 * 2 ** len(tags)
