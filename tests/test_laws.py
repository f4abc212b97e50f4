"""Brute-force and law checks for jobs whose results SQL cannot state simply.

Expected values are computed in plain Python/pandas over the same Parquet
files the jobs read.
"""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from forumflow.plans import activity, links, posts, quality, tags, votes
from forumflow.plans.velocity import engagement_velocity
from forumflow.sources import Source, TableStore
from forumflow.sources.ingest import bronze_ingest_job, year_scoped_ingest_job

from .compare import assert_same_rows, rows_of_duck, rows_of_spark


def fresh_store(spark) -> TableStore:
    return TableStore(spark, root=tempfile.mkdtemp(prefix="forumflow-store-"))


def read(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def test_duplicate_clusters_match_union_find(spark, dataset):
    links_df = read(dataset, "postlinks")
    dup = links_df[links_df.LinkTypeId == 3]
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(dup.PostId, dup.RelatedPostId):
        if a == b:
            continue
        ra, rb = find(int(a)), find(int(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = sorted((n, min(m), len(m)) for m in members.values() for n in m if len(m) >= 2)
    got = sorted(tuple(r) for r in links.duplicate_question_clusters_job(spark, dataset).collect())
    assert got == expected


def test_pagerank_is_the_fixed_point(spark, dataset):
    edges = read(dataset, "postlinks")[["PostId", "RelatedPostId"]].drop_duplicates()
    edges = edges[edges.PostId != edges.RelatedPostId]
    nodes = sorted(set(edges.PostId) | set(edges.RelatedPostId))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = edges.groupby("PostId").size().to_dict()
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        nxt = np.full(n, (1 - 0.85) / n + 0.85 * dangling / n)
        for u, v in zip(edges.PostId, edges.RelatedPostId):
            nxt[idx[v]] += 0.85 * r[idx[u]] / out[u]
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.post_id: row.rank for row in links.post_link_pagerank_job(spark, dataset).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


def test_sessions_match_sequential_scan(spark, dataset, duck_cache):
    con = duck_cache(dataset)
    events = con.execute(
        """
        WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC,
                     Score DESC, ViewCount DESC NULLS LAST) = 1)
        SELECT OwnerUserId AS u, epoch_us(CreationDate) AS t, 1 AS p FROM cur WHERE OwnerUserId IS NOT NULL
        UNION ALL SELECT DISTINCT ON (Id) UserId, epoch_us(CreationDate), 0 FROM comments WHERE UserId IS NOT NULL
        ORDER BY 1, 2
        """
    ).fetchall()
    expected = []
    cur = None
    for u, t, p in events:
        if cur and cur[0] == u and t - cur[2] <= 30 * 60 * 1_000_000:
            cur = [u, cur[1], t, cur[3] + 1, cur[4] + p]
        else:
            if cur:
                expected.append(tuple(cur))
            cur = [u, t, t, 1, p]
    if cur:
        expected.append(tuple(cur))
    df = activity.user_sessions_job(spark, dataset)
    got = sorted(
        (r.user_id, int(r.session_start.timestamp() * 1e6), int(r.session_end.timestamp() * 1e6), r.events, r.posts)
        for r in df.collect()
    )
    assert got == sorted(expected)


def test_tag_quantiles_within_rank_error(spark, dataset):
    velocity = engagement_velocity(Source(spark, dataset).posts)
    scores = defaultdict(list)
    for r in velocity.select("Tags", "engagement_velocity_score").collect():
        for t in {t for t in (r.Tags or "").split("|") if t}:
            scores[t].append(r.engagement_velocity_score)
    for row in tags.approx_tag_velocity_quantiles_job(spark, dataset).collect():
        vals = scores[row.tag]
        n = len(vals)
        assert row.questions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v)
            assert abs(at_or_below - q * n) <= max(1, 0.01 * n) + sum(1 for x in vals if x == v)


def test_stratified_sample_bounds_and_reproducibility(spark, dataset):
    f = 0.3
    a = posts.stratified_post_sample_job(spark, dataset, fraction=f, seed=7)
    b = posts.stratified_post_sample_job(spark, dataset, fraction=f, seed=7)
    assert sorted(r.Id for r in a.collect()) == sorted(r.Id for r in b.collect())
    strata = posts.current_posts(Source(spark, dataset).posts, ["PostTypeId"]).selectExpr(
        "Id", "CASE WHEN trim(PostTypeId) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(PostTypeId) AS int) END AS t"
    )
    sizes = {r.t: r["count"] for r in strata.groupBy("t").count().collect()}
    kept = {r.post_type_id: r["count"] for r in a.groupBy("post_type_id").count().collect()}
    for t, n in sizes.items():
        k = kept.get(t, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_posts_merge_is_order_free_and_idempotent(spark, dataset):
    raw = posts.current_post_rows(Source(spark, dataset).posts)
    one = fresh_store(spark)
    one = posts.current_posts_table(one)
    one.merge(raw)
    batches = posts.current_posts_table(fresh_store(spark))
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        batches.merge(part)
    a = rows_of_spark(one.read())
    b = rows_of_spark(batches.read())
    assert sorted(a, key=str) == sorted(b, key=str)
    assert len({r[0] for r in a}) == len(a)


def test_users_merge_keeps_latest_snapshot(spark, dataset, duck_cache):
    df = posts.users_latest_merge_job(spark, dataset, store=fresh_store(spark))
    expected = rows_of_duck(
        duck_cache(dataset),
        """SELECT Id, LastAccessDate FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC,
           CASE WHEN regexp_full_match(trim(Reputation), '[+-]?[0-9]+') THEN TRY_CAST(trim(Reputation) AS BIGINT) END DESC NULLS LAST,
           Views DESC NULLS LAST) = 1""",
        ["Id", "LastAccessDate"],
    )
    assert_same_rows(rows_of_spark(df.select("Id", "LastAccessDate")), expected, ["Id", "LastAccessDate"])


def test_incremental_load_replays_are_idempotent(spark, dataset):
    store = fresh_store(spark)
    first = rows_of_spark(posts.incremental_load_job(spark, dataset, store=store))
    comments = Source(spark, dataset).comments
    posts.load_comment_days(store, comments.where("year(CreationDate) = 2015"))
    again = rows_of_spark(posts.incremental_load_job(spark, dataset, store=store))
    assert sorted(first, key=str) == sorted(again, key=str)


def test_bronze_ingest_round_trip(spark, dataset):
    store = fresh_store(spark)
    report = {r.table_name: r for r in bronze_ingest_job(spark, dataset, store=store).collect()}
    assert set(report) == {"posts", "users", "comments", "votes", "badges", "postlinks", "posthistory"}
    for name, r in report.items():
        assert r.rows_read == r.rows_written == len(read(dataset, name))
    assert report["posts"].binary_columns == 2
    again = {r.table_name: r.rows_written for r in bronze_ingest_job(spark, dataset, store=store).collect()}
    assert again == {k: v.rows_written for k, v in report.items()}
    hist = spark.read.parquet(store.path("posthistory"))
    assert dict(hist.dtypes)["CreationDate"] == "timestamp" and dict(hist.dtypes)["Text"] == "string"


def test_year_scoped_ingest_counts(spark, dataset, duck_cache):
    got = {r.table_name: r.rows_written for r in year_scoped_ingest_job(spark, dataset, 2015, store=fresh_store(spark)).collect()}
    con = duck_cache(dataset)
    for name in ("posts", "comments", "votes"):
        n = con.execute(f"SELECT count(*) FROM {name} WHERE year(timezone('UTC', CreationDate)) = 2015").fetchone()[0]
        assert got[name] == n
    assert got["users"] == len(read(dataset, "users"))
    n = con.execute("SELECT count(*) FROM posthistory WHERE year(make_timestamp(CreationDate // 1000)) = 2015").fetchone()[0]
    assert got["posthistory"] == n


def test_quarantine_partitions_rows(spark, dataset):
    store = fresh_store(spark)
    result = {(r.table_name, r.reason): r.quarantined for r in quality.bronze_quarantine_job(spark, dataset, store=store).collect()}
    for name in ("posts", "users", "posthistory"):
        clean = spark.read.parquet(store.path(name)).count()
        bad = sum(v for (t, _), v in result.items() if t == name)
        assert clean + bad == len(read(dataset, name))


def test_duplicate_profile_matches_pandas(spark, dataset):
    got = {r.table_name: r for r in quality.dq_duplicate_rows_job(spark, dataset).collect()}
    for name in ("posts", "users", "comments", "votes", "badges", "postlinks", "posthistory"):
        pdf = read(dataset, name)
        as_text = pdf.astype(str)
        distinct_rows = len(as_text.drop_duplicates())
        r = got[name]
        assert r.rows == len(pdf)
        assert r.distinct_ids == pdf.Id.dropna().nunique()
        assert r.exact_repeats == len(pdf) - distinct_rows
        versions = as_text.drop_duplicates().groupby("Id").size()
        assert r.conflicting_ids == int((versions[versions.index != "<NA>"] >= 2).sum())


def test_referential_integrity_counts(spark, dataset, duck_cache):
    con = duck_cache(dataset)
    got = {r.relation: (r.checked, r.orphans) for r in quality.dq_referential_integrity_job(spark, dataset, store=fresh_store(spark)).collect()}
    checked, orphans = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE PostId NOT IN (SELECT Id FROM posts WHERE Id IS NOT NULL)) FROM votes"
    ).fetchone()
    assert got["votes.PostId"] == (checked, orphans)
    checked, orphans = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE UserId NOT IN (SELECT Id FROM users WHERE Id IS NOT NULL)) FROM comments WHERE UserId IS NOT NULL"
    ).fetchone()
    assert got["comments.UserId"] == (checked, orphans)


def test_row_count_anomaly_matches_pandas(spark, dataset):
    votes = read(dataset, "votes")
    days = votes.CreationDate.dt.tz_convert("UTC").dt.date.value_counts().sort_index()
    full = pd.Series(0, index=pd.date_range(min(days.index), max(days.index), freq="D").date)
    full.update(days)
    got = {r.day: r for r in quality.dq_row_count_anomaly_job(spark, dataset).collect()}
    values = full.values.astype(float)
    for i, (day, n) in enumerate(full.items()):
        r = got[day]
        assert r.rows == n
        if i < 28:
            assert r.prev_mean is None
            continue
        window = values[i - 28:i]
        assert math.isclose(r.prev_mean, window.mean(), rel_tol=1e-9)
        sd = window.std(ddof=1)
        assert math.isclose(r.prev_sd, sd, rel_tol=1e-9, abs_tol=1e-12)
        s1, s2 = window.sum(), (window * window).sum()
        spread = 28 * s2 - s1 * s1
        assert r.anomaly == bool(spread > 0 and (28 * n - s1) ** 2 * 27 > 9 * 28 * spread)


def test_schema_check_flags_text_columns(spark, dataset):
    got = {(r.table_name, r.column_name): r for r in quality.dq_schema_job(spark, dataset, store=fresh_store(spark)).collect()}
    pt = got[("posts", "PostTypeId")]
    assert (pt.expected_type, pt.actual_type, pt.status) == ("int", "string", "type_mismatch")
    raw = read(dataset, "posts").PostTypeId.dropna().str.strip()
    assert pt.failed_casts == int((~raw.str.fullmatch(r"[+-]?[0-9]+")).sum())
    assert got[("votes", "Id")].status == "ok"


def test_sketched_voter_counts_within_bounds(spark, dataset):
    exact = {r.post_id: r.voters_estimate for r in votes.approx_distinct_voters_per_post_job(spark, dataset).collect()}
    sketched = {r.post_id: r.voters_estimate for r in votes.approx_distinct_voters_per_post_job(spark, dataset, rsd=0.01).collect()}
    assert set(exact) == set(sketched)
    errors = [abs(sketched[p] - n) / n for p, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.10
