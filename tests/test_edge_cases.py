"""Hand-worked boundary cases on small frames built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forumflow.functions import nanos_to_timestamp, post_type_id, split_tags
from forumflow.operators.scaling import minmax_scale
from forumflow.plans.activation import activation_rate, activation_status
from forumflow.plans.activity import sessionize
from forumflow.plans.quality import zscore_outliers
from forumflow.plans.tags import tag_leaderboard, tag_metrics
from forumflow.plans.velocity import engagement_velocity
from forumflow.plans.votes import late_votes

T = dt.datetime
POSTS = (
    "Id bigint, PostTypeId string, CreationDate timestamp, LastActivityDate timestamp, Score int, "
    "ViewCount int, AnswerCount smallint, OwnerUserId bigint, Title string, Tags string"
)
USERS = "Id bigint, CreationDate timestamp, LastAccessDate timestamp, Reputation string, Views int"
ACTS = "UserId bigint, CreationDate timestamp"


def post(i, created, owner=None, type_="1", views=None, answers=None, score=None, tags=None):
    return (i, type_, created, created, score, views, answers, owner, f"t{i}", tags)


@pytest.fixture
def activation_frames(spark):
    signup = T(2020, 1, 1, 12, 0, 0)
    users = spark.createDataFrame([(u, signup, signup, "1", 0) for u in range(1, 7)], USERS)
    posts = spark.createDataFrame(
        [post(1, T(2020, 1, 1, 13)), post(2, T(2019, 6, 1)), post(3, T(2020, 3, 1))], POSTS
    ).withColumn("OwnerUserId", F.element_at(F.array(F.lit(1), F.lit(5), F.lit(6)), F.col("Id").cast("int")).cast("bigint"))
    comments = spark.createDataFrame(
        [(2, T(2020, 1, 31, 23, 59, 59)), (None, T(2020, 1, 2)), (99, T(2020, 1, 2))], ACTS
    )
    votes = spark.createDataFrame([(3, T(2020, 2, 1)), (6, T(2020, 1, 5))], ACTS)
    return users, posts, comments, votes


def test_activation_window_boundaries(activation_frames):
    users, posts, comments, votes = activation_frames
    status = {r.user_id: r.activated_30d for r in activation_status(users, posts, comments, votes).collect()}
    assert status == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1}
    (row,) = activation_rate(activation_status(users, posts, comments, votes)).collect()
    assert (row.total_users, row.activated_users, row.activation_rate_pct) == (6, 4, Decimal("66.67"))


def test_after_signup_only_drops_earlier_activity(activation_frames):
    users, posts, comments, votes = activation_frames
    status = activation_status(users, posts, comments, votes, after_signup_only=True)
    flags = {r.user_id: r.activated_30d for r in status.collect()}
    assert flags[5] == 0 and flags[1] == 1


def test_activation_never_falls_as_window_grows(activation_frames):
    users, posts, comments, votes = activation_frames
    a7 = activation_rate(activation_status(users, posts, comments, votes, 7), "activated_7d").first()
    a30 = activation_rate(activation_status(users, posts, comments, votes, 30)).first()
    assert a7.activated_users <= a30.activated_users


def test_velocity_cases(spark):
    as_of = "2024-01-01 00:00:00"
    base = T(2024, 1, 1)
    rows = [
        post(1, base - dt.timedelta(hours=10), views=100, answers=2, score=4),
        post(2, base - dt.timedelta(hours=2), answers=1),
        post(3, base - dt.timedelta(hours=1000), views=1, answers=0, score=0),
        post(4, base - dt.timedelta(hours=200), views=201, answers=0, score=0),
        post(5, base - dt.timedelta(seconds=1), views=1_000_000, answers=0, score=0),
        post(6, base - dt.timedelta(hours=1), views=5, answers=0, score=-1),
        post(7, base, views=100, answers=0, score=0),
        post(8, base + dt.timedelta(hours=1), views=100, answers=0, score=0),
        post(9, None, views=100, answers=0, score=0),
        post(10, base - dt.timedelta(hours=1), type_="2", views=100, answers=0, score=0),
    ]
    got = {r.question_id: r for r in engagement_velocity(spark.createDataFrame(rows, POSTS), as_of).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].engagement_velocity_score == Decimal("14.00")
    assert got[2].engagement_velocity_score == Decimal("5.00") and got[2].ViewCount is None and got[2].Score is None
    assert got[3].engagement_velocity_score == Decimal("0.00")
    assert got[4].engagement_velocity_score == Decimal("1.01")
    assert got[5].engagement_velocity_score == Decimal("3597122302.16")


def test_tag_split_tokens(spark):
    df = spark.createDataFrame([("|a|b|",), ("a|b",), ("",), (None,)], "Tags string")
    got = [r[0] for r in df.select(split_tags("Tags")).collect()]
    assert got == [["", "a", "b", ""], ["a", "b"], [""], None]


def test_leaderboard_ties_and_null_means(spark):
    base = T(2020, 1, 1)
    rows = []
    for i in range(21):
        rows.append((i, f"tag{i:02d}", base, Decimal("1.00"), 1, 2))
    rows.append((99, "zz_null", base, Decimal("1.00"), 1, None))
    velocity = spark.createDataFrame(
        rows, "question_id bigint, Tags string, CreationDate timestamp, engagement_velocity_score decimal(19,2), Score int, AnswerCount smallint"
    )
    top = [r.tag for r in tag_leaderboard(tag_metrics(velocity)).collect()]
    assert top == [f"tag{i:02d}" for i in range(20)]
    metrics = {r.tag: r for r in tag_metrics(velocity.where("question_id = 99")).collect()}
    assert metrics["zz_null"].avg_answercount is None


def test_repeated_tag_counts_twice(spark):
    velocity = spark.createDataFrame(
        [(1, "a|a", Decimal("2.00"), 1, 3)],
        "question_id bigint, Tags string, engagement_velocity_score decimal(19,2), Score int, AnswerCount smallint",
    )
    (row,) = tag_metrics(velocity).collect()
    assert (row.tag, row.occurrences) == ("a", 2)


def test_minmax_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    for bounded in (True, False):
        got = sorted(r.s for r in minmax_scale(df, "v", "s", bounded_rows=bounded).collect())
        assert got == [10.0, 55.0, 100.0]
    same = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert [r.s for r in minmax_scale(same, "v", "s").collect()] == [50.0, 50.0]


def test_post_type_parsing(spark):
    df = spark.createDataFrame([(" 2",), ("2 ",), ("",), ("?",), ("one",), ("1.5",), (None,)], "PostTypeId string")
    assert [r[0] for r in df.select(post_type_id("PostTypeId")).collect()] == [2, 2, None, None, None, None, None]


def test_nanoseconds_truncate_to_microseconds(spark):
    df = spark.createDataFrame([(1600000000999999999,)], "ns bigint")
    (row,) = df.select(nanos_to_timestamp("ns").alias("t")).collect()
    assert row.t == T(2020, 9, 13, 12, 26, 40, 999999)


def test_session_gap_boundaries(spark):
    base = T(2020, 3, 1, 23, 40, 0)
    events = spark.createDataFrame(
        [
            (1, base, 1),
            (1, base, 0),  # equal times share a session
            (1, base + dt.timedelta(minutes=30), 0),  # exactly 30 minutes: same session
            (1, base + dt.timedelta(minutes=60, microseconds=1), 1),  # just over: new session, after midnight
            (1, base + dt.timedelta(minutes=75), 0),
            (2, base, 1),
        ],
        "user_id bigint, t timestamp, is_post int",
    )
    got = sorted((r.user_id, r.session_start, r.session_end, r.events, r.posts) for r in sessionize(events).collect())
    assert got == [
        (1, base, base + dt.timedelta(minutes=30), 3, 1),
        (1, base + dt.timedelta(minutes=60, microseconds=1), base + dt.timedelta(minutes=75), 2, 1),
        (2, base, base, 1, 1),
    ]


def test_session_stitched_across_midnight(spark):
    events = spark.createDataFrame(
        [(1, T(2020, 3, 1, 23, 50), 1), (1, T(2020, 3, 2, 0, 10), 0), (1, T(2020, 3, 2, 0, 35), 0)],
        "user_id bigint, t timestamp, is_post int",
    )
    (row,) = sessionize(events).collect()
    assert (row.session_start, row.session_end, row.events) == (T(2020, 3, 1, 23, 50), T(2020, 3, 2, 0, 35), 3)


def test_late_vote_threshold(spark):
    votes = spark.createDataFrame(
        [
            (1, 10, T(2020, 1, 10)),
            (2, 10, T(2020, 1, 8)),  # exactly two days before the high mark: not late
            (3, 11, T(2020, 1, 7)),  # three days before: late
            (3, 11, T(2020, 1, 7)),  # a copy counts once
            (4, 12, T(2020, 1, 12)),
        ],
        "Id bigint, PostId bigint, CreationDate timestamp",
    )
    got = [(r.vote_id, r.high_mark, r.days_late) for r in late_votes(votes, rows_per_range=2).collect()]
    assert got == [(3, T(2020, 1, 10), 3)]


def test_zscore_without_spread_flags_nothing(spark):
    df = spark.createDataFrame([(i, Decimal("1.00")) for i in range(10)], "question_id bigint, s decimal(19,2)")
    assert zscore_outliers(df, "s").count() == 0
    spread = spark.createDataFrame([(i, Decimal("1.00")) for i in range(20)] + [(99, Decimal("100.00"))], "question_id bigint, s decimal(19,2)")
    assert [r.question_id for r in zscore_outliers(spread, "s").collect()] == [99]
