"""Following releases of the export, and the risk that users fall silent."""

from __future__ import annotations

from datetime import datetime, timedelta

from forumflow.plans import releases
from forumflow.sources import Source, TableStore

from .conftest import table_dir


def as_set(df):
    return {tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect()}


def test_the_feed_turns_one_release_into_the_next(spark, tmp_path):
    s = Source(spark, table_dir("odd"))
    old, new = releases.releases_around(s.posts, s.votes)
    table = releases.ReleasedPosts(TableStore(spark, root=str(tmp_path)))
    table.load(old)
    assert as_set(table.read()) == as_set(old)
    feed = releases.release_changes(old, new)
    assert {r[0] for r in feed.select("change").distinct().collect()} >= {"insert", "update"}
    for _ in range(2):
        table.apply(feed, new, 1)
        assert as_set(table.read().select(*new.columns)) == as_set(new)
    assert releases.release_changes(table.read(), new).isEmpty()


def test_removed_posts_leave_the_table_and_equal_nulls_are_no_change(spark, tmp_path):
    schema = "Id bigint, Title string, Body binary"
    old = spark.createDataFrame([(1, None, b"a"), (2, "b", None), (3, "c", b"c")], schema)
    new = spark.createDataFrame([(1, None, b"a"), (2, None, b"b"), (4, None, None)], schema)
    feed = releases.release_changes(old, new)
    assert {(r[0], r[1], tuple(r[2] or ())) for r in feed.collect()} == {(2, "update", ("Title", "Body")), (3, "delete", ()), (4, "insert", ())}
    table = releases.ReleasedPosts(TableStore(spark, root=str(tmp_path)))
    table.load(old)
    table.apply(feed, new, 1)
    assert as_set(table.read()) == as_set(new)
