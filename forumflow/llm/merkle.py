"""A Merkle manifest of a data set: one digest that vouches for every row.

Each row is a leaf. The leaves of a source, in order, form a tree in which every
16 consecutive nodes have one parent; the tops of the sources' trees form one
more tree, whose top is the root. A leaf's path holds its siblings on every level,
from which anyone who has the row can recompute the root.

Nodes are labelled with the interval of leaf ranks that they cover. A node's
parent is the one of the next level whose interval contains its own, found by the
bucket of that level's width, and the siblings are what the parent's interval holds
beside the node's own. No task gets more than the 16 nodes of a parent at
a time, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.tables import ranked, saved

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: str | Column) -> Column:
    """SHA-256 over fields of a row: each as its length in bytes, a colon and the value, or ``-`` if null."""
    parts = []
    for field in fields or FIELDS:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _bucket(low: str, width: int) -> Column:
    """The first leaf rank of the stretch of ``width`` ranks that holds ``low``."""
    return F.col(low) - F.col(low) % width


def _parents(nodes: DataFrame, width: int, *more: Column) -> DataFrame:
    """The next level over nodes that cover at most ``width`` leaves each; the top of a finished tree stays as it is."""
    members = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
    level = nodes.groupBy("tree", "total", _bucket("low", width * FAN_OUT).alias("bucket")).agg(members.alias("members"), *more)
    first, last = F.col("members")[0], F.element_at("members", -1)
    digest = F.when(F.col("total") > width, F.sha2(_joined(F.col("members")), 256)).otherwise(first["digest"])
    return level.withColumns({"low": first["low"], "high": last["high"], "digest": digest}).drop("bucket")


def _levels(leaves: DataFrame, order: list[Column]) -> list[DataFrame]:
    """The nodes above the leaves, level by level; the last level has one node for each tree.

    ``leaves`` has ``tree``, ``digest`` and ``row``, a struct that the lowest nodes carry along.
    """
    nodes = ranked(leaves, "tree", order).select("tree", "total", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "row")
    levels, width = [saved(_parents(nodes, 1, F.collect_list(F.struct("low", "row")).alias("rows")))], FAN_OUT
    largest = levels[0].agg(F.max("total")).first()[0] or 0
    while width < largest:
        levels.append(saved(_parents(levels[-1], width)))
        width *= FAN_OUT
    return levels


def _step_down(path: str, low: Column, high: Column, width: int) -> Column:
    """``path`` with the members of the parent before and after [low, high) in front; members cover at most ``width`` leaves."""
    before, after = (F.filter("members", f) for f in (lambda m: m["high"] <= low, lambda m: m["low"] >= high))
    step = F.struct(_joined(before).alias("left"), _joined(after).alias("right"))
    return F.when(F.col("total") > width, F.concat(F.array(step), F.col(path))).otherwise(F.col(path))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of all leaves with their paths.

    ``above`` has for each ``tree`` the ``path`` from its top on, and may have more columns, which every leaf gets.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    tops = above.withColumnRenamed("tree", "of")
    found = levels[-1].join(tops, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
    for depth in range(len(levels) - 2, -1, -1):
        width = FAN_OUT ** (depth + 1)
        # The parent's members are known by now; those of the node itself are for the next step.
        parents = found.select(
            F.col("tree").alias("of"), _bucket("low", width * FAN_OUT).alias("bucket"), F.col("members").alias("beside"), F.col("path").alias("onward"), *more
        )
        same = F.col("tree").eqNullSafe(F.col("of")) & (_bucket("low", width * FAN_OUT) == F.col("bucket"))
        joined = levels[depth].withColumnRenamed("members", "own").join(parents, same).withColumnRenamed("beside", "members")
        path = _step_down("onward", F.col("low"), F.col("high"), width)
        found = joined.withColumn("path", path).drop("members", "of", "bucket", "onward").withColumnRenamed("own", "members")
    leaves = found.select("total", "members", "path", *more, F.explode("rows").alias("leaf"))
    return leaves.select("leaf.row", _step_down("path", F.col("leaf.low"), F.col("leaf.low") + 1, 1).alias("path"), *more)


def manifest(leaves: DataFrame) -> DataFrame:
    """``(row, subroot, root, path)`` for each row of ``leaves``: the top of its source's tree, the root, and its siblings up to there.

    ``leaves`` has doc_id, source and leaf; all its columns come back in ``row``. Leaves go by doc_id, nulls first, and those of
    equal ids by their digests; a null source is a source of its own, ordered first. Without rows there is no root.
    """
    rows = leaves.select(F.col("source").alias("tree"), F.col("leaf").alias("digest"), F.struct(*[f"`{c}`" for c in leaves.columns]).alias("row"))
    levels = _levels(rows, [F.col("row.doc_id").asc_nulls_first(), F.col("digest")])
    subroots = levels[-1].select(F.lit(None).cast("string").alias("tree"), "digest", F.struct(F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("row"))
    head = _levels(subroots, [F.col("row.source").asc_nulls_first()])
    root = head[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root"))
    return _paths(levels, _paths(head, root).select(F.col("row.source").alias("tree"), "path", "row.subroot", "root"))


def path_digest(path: str | Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf gives together with the siblings of its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
