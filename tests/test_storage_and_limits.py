"""Safe table replacement, exact times, and results without caps."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumflow.operators.graph import connected_components, pagerank
from forumflow.operators.merge import MergedTable
from forumflow.plans import posts, users
from forumflow.sources import Source, TableStore


def test_long_chain_is_one_component(spark):
    # The smallest id at one end, the others descending away from it.
    order = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    found = connected_components(edges)
    assert found.count() == 1000
    assert [r[0] for r in found.select("component").distinct().collect()] == [0]


def test_components_ignore_loops_and_repeats(spark):
    edges = spark.createDataFrame([(1, 1), (5, 3), (3, 5), (7, 5), (9, 8)], "src bigint, dst bigint")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(3, 3), (5, 3), (7, 3), (8, 8), (9, 8)]


def test_pagerank_raises_instead_of_stopping_early(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        pagerank(edges, tolerance=1e-12, max_iterations=2)


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    store = TableStore(spark, "replace_test", str(tmp_path))
    store.overwrite(spark.range(5), "t")
    before = store.read("t")
    with pytest.raises(Exception):
        store.overwrite(spark.range(9).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id")), "t")
    assert store.read("t").count() == 5
    store.overwrite(spark.range(7), "t")
    assert (before.count(), store.read("t").count(), spark.table("replace_test.t").count()) == (5, 7, 7)


def test_empty_partitioned_table_can_be_read(spark, tmp_path):
    store = TableStore(spark, "replace_test", str(tmp_path))
    empty = spark.range(0).withColumn("year", F.lit(2020))
    assert store.overwrite(empty, "e", ["year"]).count() == 0


def test_nanosecond_times_are_read_exactly(spark, tmp_path):
    moment = 1_600_000_000_123_456_789
    table = pa.table({"Id": pa.array([1], pa.int64()), "CreationDate": pa.array([moment], pa.timestamp("ns"))})
    pq.write_table(table, os.path.join(tmp_path, "posthistory.parquet"), version="2.6")
    row = Source(spark, str(tmp_path)).posthistory.first()
    assert row["CreationDate"] == moment


def test_loading_one_day_changes_only_that_day(spark, tmp_path):
    source, store = str(tmp_path / "in"), TableStore(spark, "daily_test", str(tmp_path / "out"))

    def write(texts):
        rows = [(i, 1, 0, bytearray(t, "utf-8"), dt.datetime(2020, 1, 1 + i % 2, 12), 1, None) for i, t in enumerate(texts)]
        schema = "Id bigint, PostId bigint, Score smallint, Text binary, CreationDate timestamp, UserId bigint, UserDisplayName string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{source}/comments.parquet")

    write(["a", "b", "c"])
    posts.incremental_load_job(spark, source, store)
    write(["A", "B", "C", "D"])
    posts.incremental_load_job(spark, source, store, first_day="2020-01-02", last_day="2020-01-02")
    stored = spark.read.parquet(store.path("comments_by_day"))
    assert sorted(r["Text"] for r in stored.collect()) == ["B", "D", "a", "c"]


def test_merge_stopped_before_its_batch_is_complete_loses_nothing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, "merge_test", str(tmp_path))
    table = MergedTable(store, "t", "id", [F.col("n").desc()])
    rows = lambda *r: spark.createDataFrame(r, "id bigint, n bigint")
    table.merge(rows(*[(i, 0) for i in range(1000)]))
    monkeypatch.setattr(MergedTable, "compact", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.merge(rows(*[(i, 1) for i in range(500, 1500)]))
    monkeypatch.undo()
    found = lambda: {r["id"]: r["n"] for r in table.read().collect()}
    expected = {i: int(i >= 500) for i in range(1500)}
    assert found() == expected
    table.merge(rows((7, 0), (7, 2), (501, 0)))
    assert found() == expected | {7: 2}
    table.compact()
    assert found() == expected | {7: 2} and spark.table("merge_test.t").count() == 1500


def test_merge_writes_one_file_per_partition(spark, tmp_path):
    store = TableStore(spark, "merge_files_test", str(tmp_path))
    table = MergedTable(store, "t", "id", [F.col("n").desc()], "part")
    rows = spark.range(4000).select("id", F.lit(1).alias("n"), (F.col("id") % 5).alias("part"))
    table.merge(rows)
    table.merge(rows.where("id < 500"))
    assert table.read().count() == 4000
    assert len(list(tmp_path.glob("_versions/t/*/part=*/*.parquet"))) == 5


def test_only_versions_replaced_in_this_run_are_removed(spark, tmp_path):
    earlier, store = TableStore(spark, "remove_test", str(tmp_path)), TableStore(spark, "remove_test", str(tmp_path))
    earlier.overwrite(spark.range(1), "t")
    for n in (2, 3, 4):
        store.overwrite(spark.range(n), "t")
    assert store.remove_replaced("t") == 2
    assert len(os.listdir(tmp_path / "_versions" / "t")) == 2
    assert store.read("t").count() == 4


def test_late_and_repeated_profile_versions_split_periods(spark, tmp_path):
    schema = (
        "Id bigint, Reputation string, CreationDate timestamp, DisplayName string, LastAccessDate timestamp, AboutMe binary, Views int, "
        "UpVotes int, DownVotes int, WebsiteUrl string, Location string, AccountId bigint"
    )
    day = lambda d: dt.datetime(2020, 1, d)
    version = lambda i, d, name, views=0: (i, "1", None, name, day(d), None, views, 0, 0, None, None, None)
    batches = [[version(1, 1, "a"), version(1, 20, "c"), version(2, 5, "x")], [version(1, 10, "b"), version(1, 20, "c"), version(1, 20, "C", 3)], [version(2, 2, "w")]]
    expected = {
        (1, day(1), day(10), False, "a"), (1, day(10), day(20), False, "b"), (1, day(20), None, True, "C"),
        (2, day(2), day(5), False, "w"), (2, day(5), None, True, "x"),
    }
    for number, order in enumerate(([0, 1, 2], [2, 1, 0, 1, 0], [1, 0, 0, 2, 1])):
        history = users.ProfileHistory(TableStore(spark, "history_test", str(tmp_path / str(number))))
        for i in order:
            history.add(spark.createDataFrame(batches[i], schema))
        rows = history.read().select("Id", "valid_from", "valid_to", "is_current", "DisplayName").collect()
        assert len(rows) == 5 and set(map(tuple, rows)) == expected
