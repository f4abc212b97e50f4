"""Physical-plan checks: pruning, pushdown, shuffles and no Python evaluation."""

from __future__ import annotations

import re

from forumflow.plans.activation import activation_rate, activation_status
from forumflow.plans.velocity import engagement_velocity
from forumflow.sources import Source
from forumflow.sources.ingest import year_scoped_scan_job

from .conftest import table_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[([^\]]*)\]", plan)


def test_velocity_prunes_text_and_shuffles_once(spark):
    plan = plan_of(engagement_velocity(Source(spark, table_dir("sf0.01")).posts))
    assert all("Body" not in cols for cols in read_schemas(plan))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_activation_pushes_null_filters_and_stays_in_the_jvm(spark):
    src = Source(spark, table_dir("sf0.01"))
    plan = plan_of(activation_rate(activation_status(src.users, src.posts, src.comments, src.votes)))
    assert "PushedFilters: [IsNotNull(OwnerUserId)]" in plan
    assert plan.count("PushedFilters: [IsNotNull(UserId)]") == 2
    assert "Python" not in plan
    assert all("Body" not in cols and "Text" not in cols for cols in read_schemas(plan))


def test_year_filter_reaches_the_scan(spark):
    plan = plan_of(year_scoped_scan_job(spark, table_dir("sf0.01"), "votes", 2015))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(CreationDate", plan)
