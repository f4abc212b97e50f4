"""Near-duplicate classes by weighted MinHash over word shingles.

A text is the multiset of its five-word shingles. Its signature comes from
hierarchical Poisson processes over discretised weights: each shingle owns
one process for the weight interval (0, 1] and one for every further
dyadic interval (1, 2], (2, 4], (4, 8] ... A point of a process has a time,
a signature slot and a weight at which it sits; it counts for every text in
which the shingle is at least that frequent. The earliest time in each slot
is the signature, and two texts agree in a slot with a probability equal to
their weighted Jaccard similarity. Points later than all slots of a text
are never made, which keeps the work near one point per shingle.

Signatures are cut into bands. Texts that share a band are candidates; a
candidate pair is a link if the exact multiset overlap of the shingles
reaches the threshold; classes are the connected components of the links.
A band's bucket is not expanded into all pairs. Each text is compared with
one leader of its buckets, which a count of the buckets names along the way,
then with a few more outside its class so far;
buckets whose texts are all in one class are left out. If few pairs are left
between the classes of the buckets, these are compared one by one. Otherwise
an exact similarity join finds the links among the texts still apart: with
the shingles of each text in order of rarity, two similar texts must meet
early in both orders. So no candidate is lost, and a large group of texts
that are almost similar enough makes few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import SHINGLE_WORDS, mix, row_blocks, shingles, text_buffer
from forumflow.llm.tables import content_key, documents, if_small, saved
from forumflow.operators.graph import connected_components

BANDS = 32
BAND_ROWS = 6
THRESHOLD = 0.8
#: Pairs between classes are compared one by one if there are at most so many for each text.
PAIRS_PER_TEXT = 4
#: Leaders of each bucket in the round before the similarity join.
LEADERS = 4
BROADCAST_TEXT_BYTES = 24 << 20
#: A draw keeps the number of words of its text in so many of its lowest bits.
_WORD_BITS = 20


def multiset(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, value)`` pairs packed into one sorted integer, with their counts.

    The upper 20 bits hold the row, the lower 44 bits the value's hash.
    """
    packed = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.empty(0, np.int64)
    return packed[first], np.diff(np.append(first, len(packed)))


def _points(element: np.ndarray, level: np.ndarray, at: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gap to the previous point, slot and relative weight of point number ``at`` of each process."""
    draw = mix(element + mix((at.astype(np.uint64) << np.uint64(8)) + level.astype(np.uint64)))
    gap = -np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53)
    second = mix(draw)
    return gap, (second % np.uint64(slots)).astype(np.int64), (second >> np.uint64(32)).astype(np.float64) * 2.0**-32


def signatures(rows: np.ndarray, values: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """Weighted MinHash signature (earliest times) of each row's multiset; infinite for an empty one."""
    times = np.full((n_rows, slots), np.inf)
    packed, weight = multiset(rows, values)
    if not len(packed):
        return times
    owner = (packed >> np.uint64(44)).astype(np.int64)
    element = mix(packed & np.uint64((1 << 44) - 1))
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    process = np.repeat(np.arange(len(packed)), levels)
    level = np.arange(len(process)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1, low)
    owner, element, weight = owner[process], element[process], weight[process]
    clock, done = np.zeros(len(process)), 0
    flat = times.reshape(-1)
    while len(owner):
        # One point for each process while there are many, then several at a time.
        step = 1 if len(owner) > 4096 else 32
        at = np.arange(done, done + step)
        gap, slot, where = _points(element[:, None], level[:, None], at[None, :], slots)
        when = np.cumsum(np.concatenate([clock[:, None], gap / width[:, None]], axis=1), axis=1)[:, 1:]
        inside = np.ceil(low[:, None] + where * width[:, None]) <= weight[:, None]
        np.minimum.at(flat, (owner[:, None] * slots + slot)[inside], when[inside])
        clock, done = when[:, -1], done + step
        alive = clock < times.max(axis=1)[owner]
        owner, element, weight, level = owner[alive], element[alive], weight[alive], level[alive]
        low, width, clock = low[alive], width[alive], clock[alive]
    return times


def band_keys(times: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    slots = times.view(np.uint64).reshape(len(times), bands, times.shape[1] // bands)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), slots.shape[:2])
    for i in range(slots.shape[2]):
        key = mix(key ^ slots[:, :, i])
    return key


def _lowered_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a block of texts; only a block at a time is held in lower case."""
    return shingles(*text_buffer(pa.compute.utf8_lower(column)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        for start, stop in row_blocks(text_buffer(text)[1]):
            rows, values, counts = _lowered_shingles(text[start:stop])
            filled = np.flatnonzero(counts >= SHINGLE_WORDS)
            dense = np.zeros(stop - start, np.int64)
            dense[filled] = np.arange(len(filled))
            keys = band_keys(signatures(dense[rows], values, len(filled), BANDS * BAND_ROWS), BANDS)
            ends = np.zeros(stop - start + 1, np.int32)
            ends[1:] = np.cumsum(counts >= SHINGLE_WORDS) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[start:stop],
                    batch.column("key")[start:stop],
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "key", "n_words", "bands"],
            )


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact multiset Jaccard similarity of the shingles of two texts."""
    for batch in batches:
        sides = [batch.column(c) for c in ("text_a", "text_b")]
        for start, stop in row_blocks(sum(text_buffer(side)[1] for side in sides)):
            (a, n_a), (b, n_b) = (multiset(*_lowered_shingles(side[start:stop])[:2]) for side in sides)
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            total = lambda packed, n: np.bincount((packed >> np.uint64(44)).astype(np.int64), n, minlength=stop - start)
            shared = total(a[i], np.minimum(n_a[i], n_b[j]))
            either = total(a, n_a) + total(b, n_b) - shared
            yield pa.RecordBatch.from_arrays(
                [batch.column("a")[start:stop], batch.column("b")[start:stop], pa.array(shared / np.maximum(either, 1))],
                ["a", "b", "similarity"],
            )


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the similarity.

    Each pair takes both its texts along. If the texts of all pairs are small
    together, they are broadcast, which spares shuffling them.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = texts.join(if_small(saved(needed)), "key", "left_semi")
    if (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= BROADCAST_TEXT_BYTES:
        texts = F.broadcast(texts)
    both = pairs.join(texts.withColumnsRenamed({"key": "b", "text": "text_b"}), "b").join(
        texts.withColumnsRenamed({"key": "a", "text": "text_a"}), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_overlap, "a binary, b binary, similarity double").where(
        F.col("similarity") >= threshold
    )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text as a set: repeats of a shingle are elements of their own."""
    for batch in batches:
        text = batch.column("text")
        for start, stop in row_blocks(text_buffer(text)[1]):
            packed, n = multiset(*_lowered_shingles(text[start:stop])[:2])
            repeat = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row = np.repeat((packed >> np.uint64(44)).astype(np.int64), n)
            element = mix(np.repeat(packed & np.uint64((1 << 44) - 1), n) + (repeat.astype(np.uint64) << np.uint64(44)))
            ends = np.searchsorted(row, np.arange(stop - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key")[start:stop], pa.ListArray.from_arrays(pa.array(ends), pa.array(element.view(np.int64)))], ["key", "elements"]
            )


def _meeting_early(apart: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different components that can reach the similarity, as ``key_x, component_x, key_y, component_y``.

    Two texts can share no more elements than follow their first common one,
    in an order that is the same for all texts. Rare elements come first, so
    that texts meet there only if they have little of their own.
    """
    sets = saved(texts.join(if_small(apart), "key", "left_semi").mapInArrow(_elements, "key binary, elements array<bigint>"))
    rows = sets.select("key", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    shared = rows.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Elements of one text alone come before all others; their number is enough.
    ordered = rows.join(if_small(saved(shared)), "element").groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("order"))
    placed = ordered.select("key", "size", (F.col("size") - F.size("order")).alias("own"), F.posexplode("order").alias("at", "e"))
    early = saved(
        placed.select("key", "size", F.col("e.element").alias("element"), (F.col("size") - F.col("own") - F.col("at")).alias("rest"))
        .where(F.col("rest") >= F.lit(threshold) * F.col("size") - 1e-6)
        .join(if_small(apart), "key")
    )
    x, y = (early.select("element", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "size", "rest", "component")]) for side in "xy")
    needed = F.lit(threshold / (1 + threshold)) * (F.col("size_x") + F.col("size_y")) - 1e-6
    met = (F.col("key_x") < F.col("key_y")) & (F.col("component_x") != F.col("component_y")) & (F.least("rest_x", "rest_y") >= needed)
    return x.join(y, (x["element"] == y["element"]) & met).select("key_x", "component_x", "key_y", "component_y").distinct()


def _merged(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with the component that each of their components has become part of."""
    return rows.join(merges, "component", "left").withColumn("component", F.coalesce("whole", "component")).select(*rows.columns)


def _lengths_allow(a: str, b: str, threshold: float) -> Column:
    """Whether texts of so many words can be that similar: shared shingles are at most those of the shorter text."""
    one, other = (F.col(c) - (SHINGLE_WORDS - 1) for c in (a, b))
    return F.least(one, other) >= F.lit(threshold) * F.greatest(one, other)


def _one_text_each(source: DataFrame, sketches: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(key, text)`` for each key of ``wanted``, from the ``(doc_id, key, text)`` of ``source``.

    One document stands for all copies of a text, so that texts needn't be shuffled to find equal ones.
    Only where rows repeat both id and text are their texts grouped.
    """
    rows = sketches.select("doc_id", "key").join(if_small(wanted.select("key").distinct()), "key", "left_semi").groupBy("key", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    chosen = saved(rows.groupBy("key").agg(F.min(F.struct((F.col("n") > 1).alias("repeated"), "doc_id")).alias("of")).select(F.col("key").alias("of_key"), "of.*"))
    chosen = chosen.withColumnRenamed("doc_id", "of_id")
    same = (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    single = source.join(if_small(chosen.where("not repeated")), same, "left_semi").select("key", "text")
    repeated = chosen.where("repeated")
    if repeated.isEmpty():
        return single
    return single.unionByName(source.join(if_small(repeated), same, "left_semi").groupBy("key").agg(F.first("text").alias("text")))


def _with_leaders(members: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, of_a, of_b)``: each text with one of the texts that were drawn first in its buckets, if any is of fitting length.

    ``first`` is that text's draw. It tells texts apart, so each text is
    joined with its leader once and not in every bucket.
    """
    leaders = members.where(F.col("draw") == F.col("first")).select("first", F.col("key").alias("leader")).distinct()
    words = F.col("first").bitwiseAND((1 << _WORD_BITS) - 1)
    fits = _lengths_allow("n_words", "leader_words", threshold) | (F.col("leader_words") == (1 << _WORD_BITS) - 1)
    led = members.where(F.col("draw") != F.col("first")).withColumn("leader_words", words).where(fits).groupBy("key").agg(F.min("first").alias("first"))
    pairs = led.join(leaders, "first").where(F.col("key") != F.col("leader")).select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b"))
    return pairs.distinct().withColumns({"of_a": F.col("a"), "of_b": F.col("b")})


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, key, class_key)``: one row per document; rows of one class share ``class_key``.

    ``key`` identifies the text. Exact copies are always in one class.
    Texts under five words have no shingles and match only their exact
    copies; texts without any word (null, empty, blank) match nothing and
    carry a null ``class_key``.
    """
    source = docs.select("doc_id", "text", content_key("text").alias("key"))
    sketches = saved(source.mapInArrow(_sketch, "doc_id bigint, key binary, n_words bigint, bands array<bigint>"))
    distinct = sketches.where(F.size("bands") > 0).groupBy("key").agg(F.first("bands").alias("bands"), F.first("n_words").alias("n_words"))
    draw = F.xxhash64("key").bitwiseAND(-1 << _WORD_BITS).bitwiseOR(F.least("n_words", F.lit((1 << _WORD_BITS) - 1)))
    # Most buckets hold one text. So texts are dealt to them once, by their short draws, and only those in crowded ones get their keys back.
    dealt = distinct.select(draw.alias("draw"), F.explode("bands").alias("bucket")).repartition("bucket")
    crowded = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("first")).where(F.col("n") > 1)
    drawn = saved(dealt.join(crowded, "bucket"))
    members = saved(drawn.join(distinct.select(draw.alias("draw"), "key", "n_words"), "draw").withColumn("component", F.col("key")))
    classes = saved(members.select("key", "component").distinct())
    texts = saved(_one_text_each(source, sketches, classes))
    cheap, pairs = PAIRS_PER_TEXT * classes.count(), None

    def merged(fresh: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """All pairs compared so far, and classes and members after the similar ones of the ``fresh`` pairs are merged."""
        fresh = saved(fresh if pairs is None else fresh.join(pairs, ["a", "b"], "left_anti"))
        found = saved(verified(fresh.select("a", "b"), texts, threshold).select("a", "b"))
        merges = connected_components(fresh.join(if_small(found), ["a", "b"], "left_semi").select("of_a", "of_b").distinct(), "of_a", "of_b")
        merges = if_small(saved(merges.select(F.col("node").alias("component"), F.col("component").alias("whole"))))
        compared = fresh.select("a", "b") if pairs is None else pairs.unionByName(fresh.select("a", "b"))
        return compared, saved(_merged(classes, merges)), _merged(members, merges)

    # Each row stands for its pairs with the others of its bucket, and each pair has two rows.
    if (members.agg(F.sum((F.col("n") - 1) / 2)).first()[0] or 0) > cheap:
        pairs, classes, members = merged(_with_leaders(members, threshold), members)
    members, turn, last = members.select("key", "n_words", "bucket", "component"), 0, False
    while not last:
        drawn = members.withColumn("draw", F.xxhash64("key", F.lit(turn)))
        parts = drawn.groupBy("bucket", "component").agg(F.count(F.lit(1)).cast("double").alias("n"), F.min("draw").alias("draw"))
        split = saved(
            parts.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.min("draw").alias("first"), F.sum(F.col("n") * F.col("n")).alias("within"),
                 F.max(F.struct("n", "component"))["component"].alias("largest"))
            .where(F.col("parts") > 1)
        )
        cost = split.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()[0]
        if cost is None:
            break
        few, last = cost <= cheap, cost <= cheap or turn == 1
        leaders = 1 if last else LEADERS
        apart = saved(drawn.join(if_small(split.select("bucket", "n", "first", "largest")), "bucket"))
        # Any pair between components has a member outside the bucket's largest one, so these are enough on one side.
        # Otherwise some lead: draws are even over all 64-bit integers, so this share of a bucket's members does.
        drawn_first = (F.col("draw") == F.col("first")) | (F.col("draw") / 2.0**64 + 0.5 < F.lit(leaders - 1) / F.col("n"))
        leads = F.col("component") != F.col("largest") if few else drawn_first
        left, right = (apart.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("draw", "key", "n_words", "component")], leads.alias(f"leads_{side}")) for side in "xy")
        other = left.where("leads_x").join(right, "bucket").where(
            (F.col("component_x") != F.col("component_y")) & _lengths_allow("n_words_x", "n_words_y", threshold)
            & (~F.col("leads_y") | (F.col("key_x") < F.col("key_y")))
        )
        if last and not few:
            other = _meeting_early(saved(apart.select("key", "component").distinct()), texts, threshold)
        ends = F.array_sort(F.array(*[F.struct(F.col(f"key_{side}").alias("key"), F.col(f"component_{side}").alias("component")) for side in "xy"]))
        fresh = other.select(ends.alias("ends")).select(
            F.col("ends")[0]["key"].alias("a"), F.col("ends")[1]["key"].alias("b"), F.col("ends")[0]["component"].alias("of_a"), F.col("ends")[1]["component"].alias("of_b")
        ).distinct()
        pairs, classes, members = merged(fresh, apart.select(*members.columns))
        turn += 1
    return (
        sketches.select("doc_id", "key", "n_words")
        .join(classes, "key", "left")
        .select("doc_id", "key", F.when(F.col("n_words") > 0, F.coalesce("component", "key")).alias("class_key"))
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest id.

    Rows with texts that match nothing all stay. Of rows that are equal in
    id and text any one stays.
    """
    rows = near_duplicate_classes(docs)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = rows.where(F.col("class_key").isNotNull()).groupBy("class_key").agg(best.alias("best")).select("best.*")
    chosen = if_small(saved(chosen.select("doc_id", "key")))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col("doc_id").alias("of"), content_key("text").alias("text_key"), "text")
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    named = rows.where(~wordless).join(chosen, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("key")), "left_semi")
    return named.dropDuplicates(["of", "text_key"]).unionByName(rows.where(wordless)).select("row.*")
