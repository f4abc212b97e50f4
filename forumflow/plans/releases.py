"""Following a full export from release to release.

Each release holds every post anew. Comparing two of them gives a feed of the
posts that were added, changed or removed, and the stored table is brought up to date from
that feed alone: changed rows are appended to it, not the whole release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.latest import latest_per_key
from forumflow.operators.merge import MergedTable
from forumflow.plans.entities import post_version_order
from forumflow.session import use_utc
from forumflow.sources import Source, TableStore

RELEASE_DATE = "2023-10-01 00:00:00"


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per post that differs: ``post_id``, ``change`` and, for updates, ``changed_columns``.

    Both releases have one row per Id. Columns are compared exactly, null equal to null.
    """
    before, after = old.select("Id", F.struct(*old.columns).alias("before")), new.select("Id", F.struct(*old.columns).alias("after"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in old.columns]))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return (
        before.join(after, "Id", "full")
        .select(F.col("Id").alias("post_id"), change.alias("change"), changed.alias("changed"))
        .where((F.col("change") != "update") | (F.size("changed") > 0))
        .select("post_id", "change", F.when(F.col("change") == "update", F.col("changed")).alias("changed_columns"))
    )


class ReleasedPosts:
    """A stored table of posts that follows the releases."""

    def __init__(self, store: TableStore, name: str = "released_posts"):
        self.store, self.name = store, name
        self.table = MergedTable(store, name, "Id", [F.col("release").desc()])

    def load(self, release: DataFrame) -> None:
        """Replaces the table with a whole release."""
        self.store.overwrite(release.withColumns({"release": F.lit(0), "removed": F.lit(False)}), self.name)

    def apply(self, feed: DataFrame, new: DataFrame, number: int) -> None:
        """Applies the changes that lead to release ``number``; applying them again changes nothing."""
        filled = new.join(feed.where("change != 'delete'"), F.col("Id") == F.col("post_id"), "left_semi").withColumn("removed", F.lit(False))
        gone = feed.where("change = 'delete'").select(F.col("post_id").alias("Id"), F.lit(True).alias("removed"))
        self.table.merge(filled.unionByName(gone, allowMissingColumns=True).withColumn("release", F.lit(number)))

    def read(self) -> DataFrame:
        return self.table.read().where("not removed").drop("release", "removed")


def releases_around(posts: DataFrame, votes: DataFrame, date: str = RELEASE_DATE) -> tuple[DataFrame, DataFrame]:
    """The posts as a release before ``date`` and a later one would hold them.

    The earlier one has the first version of each post created before ``date``, the later one the
    last version of each post that has not been deleted since.
    """
    columns = [F.col(f"`{c}`") for c in posts.columns]
    newest = [*post_version_order(), *[c.desc_nulls_last() for c in columns]]
    oldest = [F.col(c).asc_nulls_first() for c in ("LastActivityDate", "Score", "ViewCount")] + [c.asc_nulls_first() for c in columns]
    start = F.lit(date).cast("timestamp")
    deleted = votes.where((F.col("VoteTypeId") == 10) & (F.col("CreationDate") >= start)).select(F.col("PostId").alias("Id")).distinct()
    old = latest_per_key(posts, "Id", oldest).where(F.col("CreationDate") < start)
    return old, latest_per_key(posts, "Id", newest).join(deleted, "Id", "left_anti").select(*columns)


def release_change_feed_job(spark: SparkSession, source_dir: str, store: TableStore | None = None, date: str = RELEASE_DATE) -> DataFrame:
    """Store the earlier release, bring it up to date by the changes of the later one, and return these changes."""
    use_utc(spark)
    store = store or TableStore.for_source(spark, source_dir)
    s = Source(spark, source_dir)
    old, new = releases_around(s.posts, s.votes, date)
    released = ReleasedPosts(store)
    released.load(old)
    feed = store.overwrite(release_changes(released.read(), new), "post_changes")
    released.apply(feed, new, 1)
    return feed
