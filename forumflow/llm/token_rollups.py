"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is a set of signed rows: an inserted document adds its
tokens, a deleted one takes them away, a revised count does both. Only the
sums of a batch are stored, in a folder of its own, and the totals are the
sums over all batches. A batch that is committed already is left alone, so
replaying it changes nothing; one that broke off is written anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm.arrays import chunk_spans, distinct_spans, regrouped, text_buffer
from forumflow.llm.byte_pairs import PATTERN, read_ranks

GROUP = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
BLOCK_BYTES = 10 << 20


def token_counts(docs: DataFrame, rank_files: dict[str, str]) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, tokens)``: a row for each document and tokenizer version.

    ``rank_files`` maps versions to rank files. Null and empty texts have no tokens.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast({name: read_ranks(path) for name, path in rank_files.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {
            name: tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
            for name, tokens in vocabularies.value.items()
        }
        for batch in regrouped(batches, "text", BLOCK_BYTES):
            code, counts, texts = distinct_spans(*text_buffer(batch.column("text")), chunk_spans)
            texts = [t.decode() for t in texts]
            ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            for name, encoder in encoders.items():
                sizes = np.fromiter((len(encoder.encode_ordinary(t)) for t in texts), np.int64, len(texts))
                tokens = np.diff(np.concatenate([[0], np.cumsum(sizes[code])])[ends])
                rows = [*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array([name] * len(tokens)), pa.array(tokens)]
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "source", "lang", "tokenizer", "tokens"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        count, "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
    )


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the old counts of the same documents by new ones."""
    return deletes(old).unionByName(inserts(new))


class Rollups:
    """Token totals under one folder of a file system that the whole cluster shares."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> list[str]:
        """The folders of the batches that were written to their end."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [f.getPath().getParent().toString() for f in found or []]

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds the sums of a batch; False if a batch of that name is committed already."""
        if any(folder.endswith(f"/batch={batch}") for folder in self._committed()):
            return False
        sums = changes.groupBy(*GROUP).agg(F.sum("documents").cast("bigint").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)`` over all committed batches; groups without documents are left out."""
        folders = self._committed()
        rows = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(F.col("documents") != 0)


def default_rank_files() -> dict[str, str]:
    """The two byte-level vocabularies of the folder TOKENIZER_DIR."""
    return {name: os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k")}
