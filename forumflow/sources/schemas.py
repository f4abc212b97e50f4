"""Declared schemas of the raw export.

These are the column lists and types the export documents; ``dq_schema``
checks the files against them. Two columns are declared with the type
their values should have rather than the text the export stores.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

# Column names and Spark SQL types of each raw table, in file order.
RAW_SCHEMAS = {
    "posts": (
        "Id bigint, PostTypeId string, AcceptedAnswerId bigint, CreationDate timestamp, Score int, "
        "ViewCount int, Body binary, OwnerUserId bigint, OwnerDisplayName string, LastEditorUserId bigint, "
        "LastEditorDisplayName string, LastEditDate timestamp, LastActivityDate timestamp, Title string, "
        "Tags string, AnswerCount smallint, CommentCount smallint, FavoriteCount smallint, "
        "ContentLicense string, ParentId binary, CommunityOwnedDate timestamp, ClosedDate timestamp"
    ),
    "users": (
        "Id bigint, Reputation string, CreationDate timestamp, DisplayName string, LastAccessDate timestamp, "
        "AboutMe binary, Views int, UpVotes int, DownVotes int, WebsiteUrl string, Location string, "
        "AccountId bigint"
    ),
    "comments": (
        "Id bigint, PostId bigint, Score smallint, Text binary, CreationDate timestamp, UserId bigint, "
        "UserDisplayName string"
    ),
    "votes": "Id bigint, PostId bigint, VoteTypeId smallint, CreationDate timestamp, UserId bigint, BountyAmount int",
    "badges": "Id bigint, UserId bigint, Name string, Date timestamp, Class tinyint, TagBased bigint",
    "postlinks": "Id bigint, CreationDate timestamp, PostId bigint, RelatedPostId bigint, LinkTypeId tinyint",
    "posthistory": (
        "Id bigint, PostHistoryTypeId int, PostId bigint, RevisionGUID string, CreationDate bigint, "
        "UserId bigint, Text binary, ContentLicense string, Comment string, UserDisplayName string"
    ),
    "tags": "Id bigint, TagName string, ExcerptPostId bigint, WikiPostId bigint",
}

# Columns whose values are validated as a stricter type than stored.
VALIDATED_TYPES = {("posts", "PostTypeId"): "int", ("users", "Reputation"): "bigint"}


def raw_schema(name: str) -> StructType:
    return _parse_datatype_string(RAW_SCHEMAS[name])


def expected_schema(name: str) -> StructType:
    """The declared schema with validated columns at their stricter type."""
    fields = []
    for f in raw_schema(name).fields:
        t = VALIDATED_TYPES.get((name, f.name))
        fields.append(f"`{f.name}` {t or f.dataType.simpleString()}")
    return _parse_datatype_string(", ".join(fields))
