"""Graph algorithms over edge DataFrames, as iterated joins and aggregates.

Both algorithms run as a loop of distributed Spark jobs. Each iteration is
a join of the edge list with the current node state and an aggregate per
node; every few iterations the state is checkpointed to the shared
checkpoint folder so the plan (and recovery after a lost executor) does
not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.session import checkpoint_dir

#: Up to so many links (a few tens of MB) are worked on in one partition, which spares every shuffle.
FEW_LINKS = 500_000


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node it connects to.

    Edges are undirected; links to itself and to null are ignored. Two steps
    alternate until the edges stop changing: every node ties its larger
    neighbours to its smallest one, then itself and its smaller neighbours
    to the smallest of them. Both keep components whole while every edge
    moves towards the component's minimum, so that long chains fold up in
    a logarithmic number of steps. There is no limit on the steps.
    """
    links = _cut(
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    few, mark = links.count() <= FEW_LINKS, None
    while True:
        if few:
            links = links.coalesce(1)
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(nearest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        # The link to the smallest neighbour stays; the others are tied to that neighbour instead.
        links = _cut(
            large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``(node, rank)`` by power iteration; ranks sum to 1.

    Repeated edges count once and self-links are dropped. Rank held by nodes
    without out-edges is spread evenly over all nodes. Iterates until the
    largest relative change of any rank falls below ``tolerance``; the
    remaining error is then within about ``tolerance * d / (1 - d)``
    relative, whatever the node count. Raises an error if that takes more than
    ``max_iterations``.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v")).distinct()
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    out_deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _cut(e.join(out_deg, "u").select("u", "v", (F.lit(1.0) / F.col("deg")).alias("w")))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    has_out = out_deg.select(F.col("u").alias("node"), F.lit(True).alias("has_out"))
    state = _cut(
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
    )
    for i in range(max_iterations):
        dangling = state.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        base = (1.0 - damping) / n + damping * dangling / n
        inflow = (
            weighted.join(state.select(F.col("node").alias("u"), "rank"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        nxt = state.join(inflow, "node", "left").select(
            "node", "has_out", "rank", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("new_rank")
        )
        nxt = _cut(nxt) if (i + 1) % checkpoint_every == 0 else nxt.cache()
        delta = nxt.agg(F.max(F.abs(F.col("new_rank") - F.col("rank")) / F.col("new_rank"))).first()[0]
        state = nxt.select("node", "has_out", F.col("new_rank").alias("rank"))
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} iterations")
    return state.select("node", "rank")
