"""Post-link reports: inbound links, duplicate clusters and link PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.graph import connected_components, pagerank
from forumflow.session import use_utc
from forumflow.sources import Source

LINKED, DUPLICATE = 1, 3


def inbound_links_per_post(postlinks: DataFrame) -> DataFrame:
    once = postlinks.dropDuplicates(["Id"])
    return once.groupBy(F.col("RelatedPostId").alias("post_id")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("LinkTypeId") == DUPLICATE).alias("duplicates"),
        F.count_distinct("PostId").alias("sources"),
    )


def duplicate_question_clusters(postlinks: DataFrame) -> DataFrame:
    """Clusters of posts joined by duplicate links, of any chain length."""
    edges = postlinks.where(F.col("LinkTypeId") == DUPLICATE).select(
        F.col("PostId").alias("src"), F.col("RelatedPostId").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def post_link_pagerank(postlinks: DataFrame) -> DataFrame:
    edges = postlinks.select(F.col("PostId").alias("src"), F.col("RelatedPostId").alias("dst"))
    return pagerank(edges).select(F.col("node").alias("post_id"), "rank")


def inbound_links_per_post_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return inbound_links_per_post(Source(spark, source_dir).postlinks)


def duplicate_question_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return duplicate_question_clusters(Source(spark, source_dir).postlinks)


def post_link_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return post_link_pagerank(Source(spark, source_dir).postlinks)
