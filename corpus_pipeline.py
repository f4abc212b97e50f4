"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before has written and returns
what it keeps of them; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm import byte_pairs, decontamination, near_duplicates, quality_rules, repeated_passages
from forumflow.llm.tables import content_key, documents, if_small, new_folder, saved
from forumflow.sources.raw import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops rejected documents and takes boilerplate lines out of the others.

    Null and empty texts have no words and are rejected. Repeated rows are judged alike. Further columns are kept.
    """
    return quality_rules.cleaned(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: the one with the smallest id.

    Texts without a word all stay. Of rows that are equal in id and text one stays. Further columns are kept.
    """
    return near_duplicates.one_of_each_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages that occur more than once out of the texts; every document stays.

    A null text becomes empty. Repeated rows lose what they have in common, if it is long enough. Further columns are kept.
    """
    rows = repeated_passages.without_repeats(docs)
    return rows.select("row.*", "text").withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item.

    Null and empty texts contain none and stay. Repeated rows go or stay together. Further columns are kept.
    """
    found = saved(decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("key").distinct())
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), content_key("text").alias("text_key"))
    return rows.join(if_small(found), F.col("text_key") == F.col("key"), "left_anti").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them.

    Null and empty texts have no ids. Repeated rows come out alike. Columns other than doc_id, lang and source are left out.
    """
    tokens = byte_pairs.read_ranks()
    # Saved in between, so that a task needs one Python process at a time, not one that encodes and one that decodes.
    ids = saved(byte_pairs.encoded(docs.select("doc_id", "lang", "source", "text"), tokens))
    rows = byte_pairs.decoded(ids, tokens)
    return byte_pairs.with_digests(rows).drop("bytes")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written and read again."""
    folder = new_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
