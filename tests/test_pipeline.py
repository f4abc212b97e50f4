"""Pipeline-level checks: full refresh, schema setup, the quality run report,
post-type recommendations and monthly edit activity."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from forumflow.plans import history, quality, velocity
from forumflow.sources import TableStore
from forumflow.sources.ingest import bronze_schema_setup_job

from .conftest import table_dir


def fresh_store(spark) -> TableStore:
    return TableStore(spark, database="forumflow_test", root=tempfile.mkdtemp(prefix="forumflow-store-"))


def test_bronze_schema_setup_declares_typed_tables(spark):
    store = fresh_store(spark)
    rows = bronze_schema_setup_job(spark, table_dir("sf0.01"), store=store).collect()
    cols = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert len(rows) == 69
    assert cols[("posthistory", "CreationDate")] == "timestamp"
    assert cols[("posts", "Body")] == "string" and cols[("posts", "post_type_id")] == "int"
    positions = [r.position for r in rows if r.table_name == "posts"]
    assert positions == list(range(1, 24))
    assert spark.table("forumflow_test.posts").count() == 0


def test_run_report_replaces_its_own_run(spark):
    store = fresh_store(spark)
    folder = table_dir("sf0.01")
    run = dt.datetime(2024, 1, 2, 3, 4, 5)
    first = sorted(tuple(r) for r in quality.dq_run_report_job(spark, folder, run_at=run, store=store).collect())
    assert len(first) == 7 and all(r[3] == run for r in first)
    quality.dq_run_report_job(spark, folder, run_at=run, store=store)
    quality.dq_run_report_job(spark, folder, run_at=dt.datetime(2024, 1, 3), store=store)
    history = spark.read.parquet(store.path("dq_history"))
    assert history.count() == 14
    checks = {r[0]: r for r in first}
    assert checks["duplicates"][1] > 0 and not checks["duplicates"][2]


def test_post_type_recommendations_brute_force(spark):
    folder = table_dir("sf0.01")
    as_of = "2023-12-31 00:00:00"
    got = {}
    for r in velocity.post_type_recommendations_job(spark, folder, as_of=as_of, k=3).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.post_type_id, r.from_segment))
    users = pq.read_table(f"{folder}/users.parquet").to_pandas()
    users["rep"] = pd.to_numeric(users.Reputation.str.strip(), errors="coerce")
    users = users.sort_values(["Id", "LastAccessDate", "rep", "Views"], ascending=[True, False, False, False], na_position="last")
    users = users.drop_duplicates("Id")
    users["segment"] = users.Location.str.strip().str.lower().replace("", None)
    pv = velocity.post_velocity(velocity.Source(spark, folder).posts, as_of).toPandas()
    pv["velocity"] = pv.velocity.astype(float)
    pv = pv.merge(users[["Id", "segment"]].rename(columns={"Id": "OwnerUserId"}), on="OwnerUserId", how="left")

    def top(frame):
        means = frame.groupby("post_type_id").velocity.mean().reset_index()
        means = means.sort_values(["velocity", "post_type_id"], ascending=[False, True])
        return list(means.post_type_id[:3])

    overall = top(pv)
    end = pd.Timestamp(as_of, tz="UTC")
    new = users[(users.CreationDate <= end) & (users.CreationDate >= end - pd.Timedelta(days=7))]
    assert len(new) > 0
    for _, u in new.iterrows():
        seg_posts = pv[pv.segment == u.segment] if u.segment is not None else pv.iloc[0:0]
        expected_types = top(seg_posts) if len(seg_posts) else overall
        from_segment = bool(len(seg_posts))
        assert sorted(got[u.Id]) == [(i + 1, t, from_segment) for i, t in enumerate(expected_types)]
