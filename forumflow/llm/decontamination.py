"""Benchmark decontamination by MinHash containment search.

Test items are short and documents long, so whole-document similarity says
nothing; what counts is the share of an item's shingles that a document
contains. Items are partitioned by size. The signature of an item is the
set of its smallest shingle hashes, and its length is set for its size
partition so that a document containing the required share of the item must
contain at least one of them: with n shingles and a share t, that takes
``n - ceil(t * n) + 1`` hashes. Documents that hit a signature are
candidates, and each is verified by the exact containment of the shingles.

Everything is built from SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import SHINGLE_WORDS
from forumflow.llm.tables import content_key, if_small, saved

CONTAINMENT = 0.8
#: Characters of scripts that are written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces between words each character is one."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.filter(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def text_shingles(text: Column, make, sizes: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """``make(words)`` for each run of so many words."""

    def runs(words: Column, size: int) -> Column:
        return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: make(F.slice(words, i, size))))

    # The array is bound to a variable, so that it is split once and not for each shingle.
    if len(sizes) == 1:
        return F.transform(F.array(text_words(text)), lambda w: runs(w, sizes[0]))[0]
    found = F.transform(F.array(text_words(text)), lambda w: F.array(*[runs(w, size) for size in sizes]))[0]
    return F.flatten(F.filter(found, lambda r: r.isNotNull()))


def item_signatures(items: DataFrame, containment: float) -> DataFrame:
    """``(item_key, run, shingles, size_class, signature)`` of each distinct item text with at least two words.

    The shingles of an item are its runs of five words; a shorter item is one shingle as a whole. ``run`` is the number of words in a shingle.
    """
    run = F.least(F.size(text_words(F.col("text"))), F.lit(SHINGLE_WORDS))
    joined = lambda w: F.array_join(w, " ")
    sized = (
        items.select(content_key("text").alias("item_key"), "text").dropDuplicates(["item_key"]).withColumn("run", run).where(F.col("run") > 1)
        .select(
            "item_key", "run",
            F.array_distinct(F.when(F.col("run") < SHINGLE_WORDS, F.array(joined(text_words(F.col("text"))))).otherwise(text_shingles(F.col("text"), joined))).alias("shingles"),
        )
        .where(F.size("shingles") > 0)
        .withColumn("size_class", F.ceil(F.log2(F.size("shingles"))).cast("int"))
    )
    largest = F.pow(F.lit(2.0), F.col("size_class"))
    length = (largest - F.ceil(F.lit(containment) * largest) + 2).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return sized.withColumn("signature", F.slice(hashes, F.lit(1), length))


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(key, item_key, containment)``: document texts that contain test items, by content key.

    An item of two to four words must stand in the document as it is. One word, or
    none, says nothing about where a text comes from, and such items match nothing. Copies of a text are searched once.
    """
    signed = saved(item_signatures(items, containment))
    # At most five lengths.
    sizes = sorted(r["run"] for r in signed.select("run").distinct().collect()) or [SHINGLE_WORDS]
    marks = saved(signed.select("item_key", F.explode("signature").alias("hash")).groupBy("hash").agg(F.collect_set("item_key").alias("items")))
    hits = (
        docs.select(content_key("text").alias("key"), F.explode(text_shingles(F.col("text"), lambda w: F.xxhash64(F.array_join(w, " ")), sizes)).alias("hash"))
        .join(if_small(marks), "hash")
        .select("key", F.explode("items").alias("item_key"))
        .distinct()
    )
    candidates = saved(hits)
    texts = (
        docs.select(content_key("text").alias("key"), "text")
        .join(if_small(candidates.select("key").distinct()), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("key", F.array_distinct(text_shingles(F.col("text"), lambda w: F.array_join(w, " "), sizes)).alias("document"))
    )
    share = F.size(F.array_intersect("document", "shingles")) / F.size("shingles")
    return (
        candidates.join(if_small(signed.select("item_key", "shingles")), "item_key")
        .join(texts, "key")
        .select("key", "item_key", share.alias("containment"))
        .where(F.col("containment") >= containment)
    )


def contaminated_documents(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)``: one row for each document and each test item it contains."""
    found = saved(contaminated(docs, items, containment))
    names = items.select("item_id", content_key("text").alias("item_key"))
    rows = docs.select("doc_id", content_key("text").alias("key"))
    return found.join(if_small(names), "item_key").join(rows, "key").select("doc_id", "item_id", "containment")
