"""The corpus jobs: each applies one operator to its whole table under a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_files,
    token_rollups,
    toxicity,
)
from forumflow.llm.tables import documents, new_folder, saved
from forumflow.sources.raw import read_table


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they contain."""
    return decontamination.contaminated_documents(documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.quality_verdicts(documents(spark, source_dir))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages that occur elsewhere are removed."""
    return repeated_passages.without_repeats(documents(spark, source_dir)).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the smallest id of its class of near duplicates, and the size of the class."""
    rows = near_duplicates.near_duplicate_classes(documents(spark, source_dir))
    classes = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes.where(F.col("class_key").isNotNull()), "class_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of each document, encoded with a byte-level vocabulary and decoded again."""
    tokens = byte_pairs.read_ranks()
    rows = byte_pairs.decoded(byte_pairs.encoded(documents(spark, source_dir).select("doc_id", "text"), tokens), tokens)
    return byte_pairs.with_digests(rows).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document by a network trained on four fifths of the labels; the rest is held out."""
    docs, held_out = documents(spark, source_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scores = quality_classifier.scored(docs, quality_classifier.train(docs.where(~held_out), labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity and grade of the toxicity of each document."""
    docs = documents(spark, source_dir)
    return toxicity.graded(docs, toxicity.train(docs, read_table(spark, source_dir, "labels")))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Documents enter with an estimate of four characters a token, so that totals
    are there at once; a second batch revises it to the real counts.
    """
    docs = documents(spark, source_dir)
    files = token_rollups.default_rank_files()
    exact = saved(token_rollups.token_counts(docs, files))
    versions = F.explode(F.array(*[F.lit(v) for v in files]))
    estimate = docs.select("source", "lang", versions.alias("tokenizer"), F.floor(F.coalesce("n_chars", F.lit(0)) / 4).alias("tokens"))
    rollups = token_rollups.Rollups(spark, new_folder(spark, "token-totals"))
    rollups.commit("estimate", token_rollups.inserts(estimate))
    rollups.commit("exact", token_rollups.revisions(estimate, exact))
    return rollups.totals()


def word_tokenizer() -> str:
    """The vocabulary with word ends of the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files."""
    rows = token_files.round_trip(documents(spark, source_dir), word_tokenizer(), new_folder(spark, "token-files"))
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048, with a checksum of each piece."""
    pieces = packing.pieces(documents(spark, source_dir), word_tokenizer())
    length = (F.octet_length("ids") / 4).cast("bigint")
    return packing.packed(saved(pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"))))
