"""Column expressions shared by the jobs."""

from forumflow.functions.columns import (
    distinct_tags,
    double_half_up,
    month_start,
    nanos_to_timestamp,
    parent_id,
    pct,
    post_type_id,
    split_tags,
    utc_day,
    utf8_text,
    whole_number,
)

__all__ = [
    "distinct_tags",
    "double_half_up",
    "month_start",
    "nanos_to_timestamp",
    "parent_id",
    "pct",
    "post_type_id",
    "split_tags",
    "utc_day",
    "utf8_text",
    "whole_number",
]
