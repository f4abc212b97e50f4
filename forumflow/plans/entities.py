"""Entity views shared by the jobs: current posts and users, questions,
answers and the long activity table.

All functions are lazy DataFrame transforms over raw (or bronze) tables and
select only the columns their callers need, so scans stay pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import parent_id, post_type_id, utc_day, whole_number
from forumflow.operators.latest import latest_per_key

QUESTION = 1
ANSWER = 2


def post_version_order():
    """Posts: the latest version of an Id has the greatest LastActivityDate,
    then the greatest Score, then the greatest ViewCount (null lowest)."""
    return (
        F.col("LastActivityDate").desc_nulls_last(),
        F.col("Score").desc_nulls_last(),
        F.col("ViewCount").desc_nulls_last(),
    )


def user_version_order():
    """Users: greatest LastAccessDate, then greatest Reputation read as a
    whole number (null or non-numeric lowest), then greatest Views."""
    return (
        F.col("LastAccessDate").desc_nulls_last(),
        whole_number("Reputation", "bigint").desc_nulls_last(),
        F.col("Views").desc_nulls_last(),
    )


def current_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post Id, its latest version, restricted to ``columns``.

    The ordering columns are read whatever ``columns`` says and dropped
    afterwards if not asked for.
    """
    needed = ["Id", "LastActivityDate", "Score", "ViewCount"]
    wanted = list(columns) if columns is not None else posts.columns
    cols = list(dict.fromkeys(["Id", *wanted, *needed]))
    # Versions tied on the version order are settled by the greatest value of
    # the requested columns, in order (nulls lowest): deterministic results.
    settle = [F.col(c).desc_nulls_last() for c in wanted]
    latest = latest_per_key(posts.select(*cols), "Id", [*post_version_order(), *settle])
    return latest.select(*dict.fromkeys(["Id", *wanted]))


def current_users(users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per user Id, its latest snapshot, restricted to ``columns``."""
    needed = ["Id", "LastAccessDate", "Reputation", "Views"]
    wanted = list(columns) if columns is not None else users.columns
    cols = list(dict.fromkeys(["Id", *wanted, *needed]))
    settle = [F.col(c).desc_nulls_last() for c in wanted]
    latest = latest_per_key(users.select(*cols), "Id", [*user_version_order(), *settle])
    return latest.select(*dict.fromkeys(["Id", *wanted]))


def typed_current_posts(posts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Latest post versions with ``post_type_id`` and ``question_id`` (an answer's parent).

    Questions and answers derived from this one frame share its shuffle
    (Spark reuses the exchange), instead of each picking latest versions.
    """
    cur = current_posts(posts, list(dict.fromkeys([*columns, "PostTypeId", "ParentId"])))
    return cur.withColumn("post_type_id", post_type_id("PostTypeId")).withColumn(
        "question_id", F.when(F.col("post_type_id") == ANSWER, parent_id("ParentId"))
    )


def current_questions(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Latest version of every question (trimmed PostTypeId reads as 1)."""
    cur = current_posts(posts, list(dict.fromkeys([*columns, "PostTypeId"])))
    return cur.where(post_type_id("PostTypeId") == QUESTION).select(*dict.fromkeys(["Id", *columns]))


def activity_rows(posts: DataFrame, comments: DataFrame, votes: DataFrame, with_kind: bool = False) -> DataFrame:
    """Every post, comment and vote row with a non-null user.

    Columns ``user_id`` and ``activity_time`` (plus ``activity_type`` when
    ``with_kind``). Null users are dropped before any shuffle.
    """

    def part(df: DataFrame, user_col: str, kind: str) -> DataFrame:
        cols = [F.col(user_col).alias("user_id"), F.col("CreationDate").alias("activity_time")]
        if with_kind:
            cols.append(F.lit(kind).alias("activity_type"))
        return df.where(F.col(user_col).isNotNull()).select(*cols)

    return (
        part(posts, "OwnerUserId", "post")
        .unionByName(part(comments, "UserId", "comment"))
        .unionByName(part(votes, "UserId", "vote"))
    )


def activity_days(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs with any activity (UTC dates).

    The map-side partial aggregate collapses a busy user's many rows per
    day before the shuffle, so a user holding a large share of all activity
    still sends at most one row per day and map task.
    """
    return (
        activity_rows(posts, comments, votes)
        .select("user_id", utc_day("activity_time").alias("day"))
        .distinct()
    )
