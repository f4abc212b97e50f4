"""Rule-based document quality, with cross-document line frequencies.

Two steps decide on a document. Base rules look at the text alone: too few
words, or too many words in repeated eight-word windows. The second step
looks across documents: a line that many distinct texts of one host carry
(navigation, licence notes, footers) is boilerplate there and is removed; a
document left with few words after that is rejected.

Lines are compared by a hash of their normalised form (lower case, digits
as 0, single blanks). Near duplicates count as one text, so a document with
many copies, exact or not, does not turn its own lines into boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import is_white, prefix_hash, span_hash, text_blocks, words
from forumflow.llm.near_duplicates import near_duplicate_classes
from forumflow.llm.tables import content_key, if_small, saved

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: A line is boilerplate of its host if at least this many distinct texts, and this share of the host's texts, carry it.
#: Near duplicates count as one text.
MIN_LINE_TEXTS = 20
MIN_LINE_SHARE = 0.01
#: A document is depleted if less than this share of its words is left.
MIN_SHARE_LEFT = 0.2

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, buffer, offsets in text_blocks(batch.column("text")):
            n = stop - start
            per_row = lambda mask: np.add.reduceat(np.append(mask, 0).astype(np.int64), offsets[:-1]) * (np.diff(offsets) > 0)
            row, first, last = words(buffer, offsets)
            sums = prefix_hash(buffer)
            count = np.bincount(row, minlength=n)
            inside = ~is_white(buffer) & ((buffer & 0xC0) != 0x80)
            # Words that any repeated window of the same row covers.
            covered = np.zeros(len(row) + 1, np.int64)
            windows = len(row) - WINDOW_WORDS + 1
            if windows > 0:
                value = span_hash(sums, first, last)
                key = row[:windows].astype(np.uint64)
                for i in range(WINDOW_WORDS):
                    key = key * np.uint64(0xD1342543DE82EF95) + value[i : i + windows]
                at = np.flatnonzero(row[:windows] == row[WINDOW_WORDS - 1 :])
                at = at[_repeated(key[at])]
                covered[at] += 1
                np.subtract.at(covered, at + WINDOW_WORDS, 1)
            repeat = np.bincount(row[np.cumsum(covered[:-1]) > 0], minlength=n)
            # Lines with a word that equal an earlier line of their row.
            edge = np.zeros(len(buffer) + 1, bool)
            edge[offsets] = True
            cut = np.flatnonzero(buffer == 10)
            line_start = np.union1d(np.flatnonzero(edge[:-1]), cut + 1)
            line_start = line_start[line_start < len(buffer)]
            line_end = np.append(line_start[1:], len(buffer))[: len(line_start)]
            line_end = line_end - ((line_end > line_start) & (buffer[line_end - 1] == 10) if len(line_end) else 0)
            filled = np.searchsorted(first, line_end) > np.searchsorted(first, line_start)
            line_start, line_end = line_start[filled], line_end[filled]
            owner = np.searchsorted(offsets, line_start, "right") - 1
            line = span_hash(sums, line_start, line_end) + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
            distinct = np.unique(line, return_index=True)[1]
            duplicate = np.bincount(owner, minlength=n) - np.bincount(owner[distinct], minlength=n)
            columns = [count, per_row(inside), per_row(_SYMBOLS[buffer]), duplicate, repeat]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[start:stop] for c in ("doc_id", "source", "content", "lines")), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["doc_id", "source", "content", "lines", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def _line_hash(line: Column) -> Column:
    """Hash of a normalised line; null for one without a word."""
    plain = F.trim(F.regexp_replace(F.translate(F.lower(line), "123456789", "000000000"), r"[\x20\x09-\x0D]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def measured(docs: DataFrame) -> DataFrame:
    """Counts of each text, and its distinct lines as ``(hash, words)``; saved, without the text."""
    lines = F.transform(
        text_lines(F.col("text")), lambda x: F.struct(_line_hash(x).alias("hash"), F.size(F.split(F.trim(x), r"[\x20\x09-\x0D]+")).alias("words"))
    )
    return saved(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", content_key("text").alias("content"),
                    F.filter(lines, lambda x: x["hash"].isNotNull()).alias("lines"))
        .mapInArrow(_statistics, "doc_id bigint, source string, content binary, lines array<struct<hash:bigint,words:int>>, "
                    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint")
    )


def boilerplate(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``(source, common)``: the hashes of each host's boilerplate lines; ``counts`` are those of ``docs``.

    A host has at most ``1 / MIN_LINE_SHARE`` times as many of them as its texts have lines on average.
    """
    lines = counts.select("source", "content", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    # Classes are at most as many as texts, so only these lines can be boilerplate.
    # Rows are counted first, as their counts add up before the shuffle; few lines are left for counting distinct texts.
    often = saved(lines.groupBy("source", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_LINE_TEXTS).select("source", "hash"))
    lines = lines.join(if_small(often), ["source", "hash"], "left_semi")
    frequent = saved(lines.groupBy("source", "hash").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= MIN_LINE_TEXTS))
    # Texts without any such line count in full towards their host's texts, so a line with too small a share of them alone is out.
    total = counts.groupBy("source").agg(F.count_distinct("content").alias("total"))
    carrying = lines.join(if_small(frequent), ["source", "hash"], "left_semi").groupBy("source").agg(F.count_distinct("content").alias("carrying"))
    others = saved(total.join(carrying, "source").select("source", (F.col("total") - F.col("carrying")).alias("others")))
    frequent = saved(frequent.join(if_small(others), "source").where(F.col("n") >= MIN_LINE_SHARE * F.col("others")).select("source", "hash"))
    if frequent.isEmpty():
        return frequent.groupBy("source").agg(F.collect_list("hash").alias("common"))
    # Near copies count once. Only texts with such a line are compared; the others count as they are.
    carriers = if_small(saved(lines.join(if_small(frequent), ["source", "hash"], "left_semi").select("content").distinct()))
    compared = docs.select("doc_id", "text").join(carriers, content_key("text") == F.col("content"), "left_semi")
    classes = near_duplicate_classes(compared).select(F.col("key").alias("content"), "class_key").distinct()
    classes = saved(counts.select("source", "content").distinct().join(classes, "content", "left").select("source", "content", F.coalesce("class_key", "content").alias("class")))
    texts = classes.groupBy("source").agg(F.count_distinct("class").alias("texts"))
    carried = lines.join(if_small(frequent), ["source", "hash"], "left_semi").distinct().join(classes, ["source", "content"])
    common = carried.groupBy("source", "hash").agg(F.count_distinct("class").alias("n")).where(F.col("n") >= MIN_LINE_TEXTS)
    return saved(
        common.join(texts, "source").where(F.col("n") >= MIN_LINE_SHARE * F.col("texts")).groupBy("source").agg(F.collect_list("hash").alias("common"))
    )


def _judged(counts: DataFrame, common: DataFrame) -> DataFrame:
    lost = F.aggregate("lines", F.lit(0), lambda total, x: total + F.when(F.array_contains("common", x["hash"]), x["words"]).otherwise(0))
    return (
        counts.join(if_small(common, 10_000), "source", "left")
        .withColumn("words_left", F.col("n_words") - F.when(F.col("common").isNull(), 0).otherwise(lost))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= MIN_SHARE_LEFT * F.col("n_words")))
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``words_left`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Rows are
    judged one by one, whatever their ids; a null ``source`` is a host of its own.
    """
    counts = measured(docs)
    return _judged(counts, boilerplate(docs, counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"
    )


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, in the columns of ``docs``, without their boilerplate lines."""
    counts = measured(docs)
    common = boilerplate(docs, counts)
    host = F.coalesce("source", F.lit(""))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), host.alias("host"), "text", content_key("text").alias("content"))
    kept = _judged(counts, common).where("kept").select(F.col("source").alias("host"), "content").distinct()
    left = F.filter(text_lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains("common", _line_hash(x)), F.lit(False)))
    cut = (
        rows.join(kept, ["host", "content"], "left_semi").join(if_small(common.withColumnRenamed("source", "host"), 10_000), "host", "left")
        .withColumn("text", F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])
