"""Removal of repeated passages by a distributed merge sort of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else in the corpus. Sorting the suffix at every byte would cost many
times the corpus, so suffixes are sampled by content: in every stretch of
``length`` bytes the position with the smallest hash of its next ``GRAM``
bytes is an anchor. Equal stretches have their anchor at the same place,
so it is enough to compare suffixes that start at anchors, and only those
whose first ``GRAM`` bytes occur more than once.

Each task sorts its own suffixes into runs and front-codes them: a suffix
is stored as the length of the prefix it shares with the one before, and
the rest. Runs go to the partition of their first bytes and are combined
there by a loser tree. The tree knows for each head how long a prefix it
shares with the last suffix put out, so the head that shares more wins
without a look at its bytes, and only unknown bytes are ever compared. The
merge gives the common prefix of all neighbours for free; with the same
for the bytes before the anchors, it tells for every stretch around an
anchor whether it occurs twice.

Equal surroundings (by a 128-bit hash) are stored once per run, and their
places apart from them. Surroundings still differ from document to document
near the edges of a passage, so suffixes whose first bytes are very common
are not merged: all stretches around them are hashed and counted instead,
which spreads a passage in a third of all documents over all tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import mix, prefix_hash, span_hash, text_blocks, text_buffer
from forumflow.llm.tables import content_key, if_small, saved

LENGTH = 200
GRAM = 50
#: Suffixes are merged in one task if at most so many share their first ``GRAM`` bytes.
MERGED_SUFFIXES = 10_000
#: Suffixes with their surroundings that a task holds before it writes a run.
RUN_ANCHORS = 50_000
_OFFSET_BITS = 24


def anchors(buffer: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """``(position, hash of the next gram bytes)`` of the anchors of all stretches inside one row."""
    span, n = length - gram + 1, len(buffer)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(n - gram + 1)
    value = span_hash(prefix_hash(buffer), at, at + gram)
    # The smallest hash of every window of ``span`` positions, the first one on ties.
    low = (value & ~np.uint64((1 << _OFFSET_BITS) - 1)) | at.astype(np.uint64)
    padded = np.full(-(-len(low) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(low)] = low
    blocks = padded.reshape(-1, span)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = n - length + 1
    least = np.minimum(after[:starts], before[span - 1 : span - 1 + starts])
    ends = np.zeros(starts + 1, np.int32)
    # A stretch must not cross the end of its row.
    for edge in offsets[1:-1]:
        ends[min(max(edge - length + 1, 0), starts)] += 1
        ends[min(edge, starts)] -= 1
    least = least[np.cumsum(ends[:-1]) == 0]
    places = np.unique(least & np.uint64((1 << _OFFSET_BITS) - 1)).astype(np.int64)
    return places, value[places]


def _long_rows(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows; a row longer than anchors can address is cut into overlapping pieces."""
    for start, stop, buffer, offsets in text_blocks(column):
        if len(buffer) < 1 << _OFFSET_BITS:
            yield start, 0, buffer, offsets
        else:
            step = 1 << (_OFFSET_BITS - 1)
            for begin in range(0, len(buffer) - LENGTH + 1, step):
                piece = buffer[begin : begin + step + LENGTH - 1]
                yield start, begin, piece, np.array([0, len(piece)])


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors' hashes of each text, a row for each text or piece with any."""
    for batch in batches:
        for start, _, buffer, offsets in _long_rows(batch.column("text")):
            places, value = anchors(buffer, offsets)
            row, first = np.unique(np.searchsorted(offsets, places, "right") - 1, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(row + start)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(places)).astype(np.int32)), pa.array(value.view(np.int64))),
                ],
                ["key", "grams"],
            )


# -- runs -----------------------------------------------------------------


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row of bytes, how many leading bytes it shares with the row before; 0 for the first."""
    out = np.zeros(len(rows), np.int64)
    for i in range(0, len(rows) - 1, 4096):
        differ = rows[i + 1 : i + 4097] != rows[i : i + 4096][: len(rows) - 1 - i]
        out[i + 1 : i + 4097] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def encode_run(right: np.ndarray, left: np.ndarray, facts: np.ndarray) -> bytes:
    """A front-coded run of sorted suffixes, each with the bytes before it and its facts."""
    shared = common_prefixes(right)
    rest = right[np.arange(right.shape[1]) >= shared[:, None]]
    return zlib.compress(b"".join([np.int64(len(right)).tobytes(), shared.astype(np.uint8).tobytes(), facts.tobytes(), left.tobytes(), rest.tobytes()]), 1)


def decode_run(run: bytes, width: int, before: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """``(shared, rests, left, facts)``; suffixes stay front-coded."""
    data = zlib.decompress(run)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    shared = np.frombuffer(data, np.uint8, n, 8).astype(np.int64)
    facts = np.frombuffer(data, np.int64, 4 * n, 8 + n).reshape(n, 4)
    left = np.frombuffer(data, np.uint8, n * before, 8 + 33 * n).reshape(n, before)
    at = 8 + 33 * n + n * before + np.concatenate([[0], np.cumsum(width - shared)])
    return shared, [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], left, facts


def merge_runs(runs: list[tuple[np.ndarray, list[bytes]]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs with a loser tree: ``(run, index, prefix shared with the one before)``.

    A head is ``[shared, text, run, index]``, where ``shared`` counts the
    bytes it is known to have in common with the last suffix put out. Of two
    heads the one that shares more is smaller. If both share as much, their
    bytes are compared from there on, and the loser notes what it shares
    with the winner, which is put out before it.
    """
    size = 1
    while size < len(runs):
        size *= 2
    done = [-1, b"", size, 0]

    def play(a: list, b: list) -> tuple[list, list]:
        """The smaller and the larger head."""
        if a is done or b is done:
            return (b, a) if a is done else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y, i = a[1], b[1], a[0]
        if x == y:
            i = width
        else:
            while x[i : i + 16] == y[i : i + 16]:
                i += 16
            while x[i] == y[i]:
                i += 1
        if i == width or x[i] < y[i]:
            b[0] = i
            return a, b
        a[0] = i
        return b, a

    shared_of = [shared.tolist() for shared, _ in runs]
    heads = [[0, rests[0], k, 0] if rests else done for k, (_, rests) in enumerate(runs)] + [done] * (size - len(runs))
    losers: list = [done] * size
    level = heads
    for base in [size >> i for i in range(1, size.bit_length())]:
        winners = []
        for i in range(base):
            winner, losers[base + i] = play(level[2 * i], level[2 * i + 1])
            winners.append(winner)
        level = winners
    head, out_run, out_index, out_shared = level[0], [], [], []
    while head is not done:
        known, text, k, i = head
        out_run.append(k)
        out_index.append(i)
        out_shared.append(known)
        i += 1
        if i < len(shared_of[k]):
            common = shared_of[k][i]
            head = [common, text[:common] + runs[k][1][i], k, i]
        else:
            head = done
        node = (size + k) >> 1
        while node:
            head, losers[node] = play(head, losers[node])
            node >>= 1
    return np.array(out_run, np.int64), np.array(out_index, np.int64), np.array(out_shared, np.int64)


def _pairs(identity: np.ndarray) -> np.ndarray:
    """Two 64-bit columns as one column of sortable 128-bit values."""
    return np.ascontiguousarray(identity).view("V16").reshape(-1).astype("V16").view([("a", np.int64), ("b", np.int64)])


def _contexts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the suffixes at repeated anchors, and the places of each.

    Rows of kind "run" carry a bucket and a run; rows of kind "place" carry a
    text's key and the positions and identities of its surroundings. Suffixes
    with very common first bytes are in runs of bucket -1.
    """
    before = LENGTH - GRAM
    pending: list[tuple[np.ndarray, ...]] = []
    waiting = 0

    def places(keys, row, at, identity):
        order = np.argsort(row, kind="stable")
        rows, first = np.unique(row[order], return_index=True)
        ends = pa.array(np.append(first, len(order)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (at.astype(np.int64), identity[:, 0], identity[:, 1])]
        none = pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())
        return pa.RecordBatch.from_arrays([*none, keys.take(pa.array(rows)), *lists], ["bucket", "run", "key", "at", "id1", "id2"])

    def runs():
        around, facts, common = (np.concatenate(x) for x in zip(*pending))
        _, first, count = np.unique(_pairs(facts[:, :2]), return_index=True, return_counts=True)
        around, facts, common = around[first], facts[first], common[first]
        facts[:, 3] |= np.minimum(count, 2) << 32
        right = np.ascontiguousarray(around[:, before:])
        order = np.argsort(right.view(f"S{LENGTH}").reshape(-1), kind="stable")
        bucket = np.where(common[order], -1, (facts[order, 2].view(np.uint64) % np.uint64(buckets)).astype(np.int64))
        blobs = []
        for b in (present := np.unique(bucket)):
            own = order[bucket == b]
            blobs.append(encode_run(right[own], around[own, :before], facts[own]))
        none = [pa.nulls(len(blobs), x) for x in (pa.binary(), *[pa.list_(pa.int64())] * 3)]
        pending.clear()
        return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array(blobs, pa.binary()), *none], ["bucket", "run", "key", "at", "id1", "id2"])

    for batch in batches:
        repeated_lists, common_lists = batch.column("grams"), batch.column("common")
        for start, begin, buffer, offsets in _long_rows(batch.column("text")):
            repeated, common = (np.unique(x[start : start + len(offsets) - 1].flatten().to_numpy(zero_copy_only=False)) for x in (repeated_lists, common_lists))
            at, value = anchors(buffer, offsets)
            wanted = np.isin(value.view(np.int64), repeated)
            at, value = at[wanted], value[wanted]
            if not len(at):
                continue
            sums, width = prefix_hash(buffer), before + LENGTH
            windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(before, np.uint8), buffer, np.zeros(LENGTH, np.uint8)]), width)
            column = np.arange(width)
            # A run of one character has an anchor at every byte, so they are taken in slices.
            slices = [(at[i : i + RUN_ANCHORS], value[i : i + RUN_ANCHORS]) for i in range(0, len(at), RUN_ANCHORS)]
            for at, value in slices:
                row = np.searchsorted(offsets, at, "right") - 1
                room_before, room_after = np.minimum(at - offsets[row], before), np.minimum(offsets[row + 1] - at, LENGTH)
                around = windows[at]
                around[(column < (before - room_before)[:, None]) | (column >= (before + room_after)[:, None])] = 0
                sides = [span_hash(sums, at - room_before, at), span_hash(sums, at, at + room_after)]
                identity = np.stack([mix(sides[0] ^ mix(sides[1])), mix(sides[1] ^ mix(sides[0] + np.uint64(1)))], axis=1).view(np.int64)
                yield places(batch.column("key")[start : start + len(offsets) - 1], row, at - offsets[row] + begin, identity)
                pending.append((around, np.column_stack([identity, value.view(np.int64), room_before << 16 | room_after]), np.isin(value.view(np.int64), common)))
                waiting += len(at)
                if waiting > RUN_ANCHORS:
                    yield runs()
                    waiting = 0
    if pending:
        yield runs()


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct stretches around the suffixes of each run: how far they start before the anchor, and the hashes of their two parts.

    ``copies`` is 1 for a stretch seen once so far and 2 for one seen more often. Rows
    with 0 copies are the outermost of the stretches around a suffix that are known to repeat.
    """
    before = LENGTH - GRAM
    back = np.arange(before + 1)
    for batch in batches:
        for run in batch.column("run"):
            shared, rests, left, facts = decode_run(run.as_py(), LENGTH, before)
            text, right = b"", []
            for known, rest in zip(shared.tolist(), rests):
                text = text[:known] + rest
                right.append(text)
            around = np.concatenate([left, np.frombuffer(b"".join(right), np.uint8).reshape(-1, LENGTH)], axis=1)
            for i in range(0, len(around), 4096):
                sums, some = prefix_hash(around[i : i + 4096].reshape(-1)), facts[i : i + 4096]
                fits = ((some[:, 3] >> 16 & 0xFFFF)[:, None] >= back) & ((some[:, 3] & 0xFFFF)[:, None] >= LENGTH - back)
                row, at = np.nonzero(fits)
                anchor = row * around.shape[1] + before
                parts = span_hash(sums, anchor - at, anchor), span_hash(sums, anchor, anchor - at + LENGTH)
                order = np.lexsort(parts)
                new = np.append(True, (parts[0][order][1:] != parts[0][order][:-1]) | (parts[1][order][1:] != parts[1][order][:-1]))[: len(order)]
                group = np.cumsum(new) - 1
                copies = np.minimum(np.bincount(group, (some[row, 3] >> 32)[order]).astype(np.int64), 2)
                known = np.sort(order[copies[group] > 1])
                outermost = np.concatenate([known[np.diff(row[known], prepend=-1) != 0], known[np.diff(row[known], append=-1) != 0]])
                out = np.concatenate([order[new], outermost])
                copies = np.append(copies, np.zeros(len(outermost), np.int64))
                columns = [some[row[out], 0], some[row[out], 1], at[out], copies, *(x[out].view(np.int64) for x in parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id1", "id2", "back", "copies", "part1", "part2"])


def _counted(runs: DataFrame) -> DataFrame:
    """``(id1, id2, first, last)`` as from merging, by counting equal stretches."""
    stretches = runs.mapInArrow(_stretches, "id1 bigint, id2 bigint, back bigint, copies bigint, part1 bigint, part2 bigint")
    repeated = stretches.groupBy("part1", "part2").agg(F.sum("copies").alias("n")).where(F.col("n") > 1).select("part1", "part2")
    found = stretches.where(F.col("copies") == 1).join(if_small(saved(repeated)), ["part1", "part2"], "left_semi")
    found = found.select("id1", "id2", "back").unionByName(stretches.where(F.col("copies") == 0).select("id1", "id2", "back"))
    return found.groupBy("id1", "id2").agg(F.max("back").alias("first"), F.min("back").alias("last"))


def _repeats(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(identity, first, last)``: the outermost repeated stretches around each anchor, as starts before it."""
    before = LENGTH - GRAM
    decoded = [decode_run(x, LENGTH, before) for x in runs]
    run, index, shared = merge_runs([(x[0], x[1]) for x in decoded], LENGTH)
    base = np.cumsum([0] + [len(x[0]) for x in decoded])
    at = base[run] + index
    facts = np.concatenate([x[3] for x in decoded])[at]
    left = np.ascontiguousarray(np.concatenate([x[2] for x in decoded])[at][:, ::-1])
    order = np.argsort(left.view(f"S{before}").reshape(-1), kind="stable")
    shared_left = common_prefixes(left[order])
    room_before, room_after = facts[:, 3] >> 16 & 0xFFFF, facts[:, 3] & 0xFFFF
    many = facts[:, 3] >> 32 > 1
    first, last = np.full(len(at), -1), np.full(len(at), -1)
    place = np.empty(len(at), np.int64)
    for back in range(before + 1):
        # Two stretches that start ``back`` bytes before their anchors are equal if both halves are.
        fits = np.flatnonzero((room_before >= back) & (room_after >= LENGTH - back))
        place[order] = np.cumsum(shared_left < back)
        half = np.cumsum(shared < LENGTH - back)
        both = half[fits] * (len(at) + 1) + place[fits]
        sorting = np.argsort(both)
        same = both[sorting][1:] == both[sorting][:-1]
        twice = many[fits]
        twice[sorting[1:]] |= same
        twice[sorting[:-1]] |= same
        found = fits[twice]
        first[found] = back
        last[found] = np.where(last[found] < 0, back, last[found])
    hit = first >= 0
    return facts[hit, :2], first[hit], last[hit]


def _merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by bucket; the runs of one bucket are merged at a time."""

    def result(runs):
        identity, first, last = _repeats(runs)
        _, one = np.unique(_pairs(identity), return_index=True)
        columns = [identity[one, 0], identity[one, 1], first[one], last[one]]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["id1", "id2", "first", "last"])

    current, runs = None, []
    for batch in batches:
        for bucket, run in zip(batch.column("bucket").to_pylist(), batch.column("run")):
            if bucket != current and runs:
                yield result(runs)
                runs = []
            current = bucket
            runs.append(run.as_py())
    if runs:
        yield result(runs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, offsets = text_buffer(batch.column("text"))
        spans, copies = batch.column("spans").to_pylist(), batch.column("copies").to_pylist()
        removed, runs, digests, rests = [], [], [], []
        for i, found in enumerate(spans):
            text = buffer[offsets[i] : offsets[i + 1]]
            gone = np.zeros(len(text) + 1, np.int32)
            if copies[i] > 1 and len(text) >= LENGTH:
                gone[0] = 1
            for span in found or ():
                gone[span["start"]] += 1
                gone[span["end"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            rest = text[~gone].tobytes()
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            digests.append(hashlib.sha256(rest).hexdigest())
            rests.append(rest.decode(errors="ignore"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string()), pa.array(rests, pa.string())],
            ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(key, copies, spans)``: the repeated byte ranges of each distinct text.

    A text of at least ``LENGTH`` bytes with several copies is repeated as a whole; its
    spans need not say so.
    """
    texts = docs.select(content_key("text").alias("key"), "text").where(F.octet_length("text") >= LENGTH)
    grams = saved(texts.mapInArrow(_anchor_hashes, "key binary, grams array<bigint>"))
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    repeated = grams.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    common = F.when(F.col("n") > MERGED_SUFFIXES, F.col("gram"))
    marked = grams.select("key", F.explode("grams").alias("gram")).join(repeated, "gram").groupBy("key").agg(
        F.collect_set("gram").alias("grams"), F.collect_set(common).alias("common")
    )
    one = texts.join(marked, "key").dropDuplicates(["key"])
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    contexts = saved(
        one.select("key", "text", "grams", "common").mapInArrow(
            lambda batches: _contexts(batches, buckets), "bucket int, run binary, key binary, at array<bigint>, id1 array<bigint>, id2 array<bigint>"
        )
    )
    found = (
        contexts.where(F.col("bucket") >= 0).select("bucket", "run").repartition(buckets, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_merge_bucket, "id1 bigint, id2 bigint, first bigint, last bigint")
    )
    common_runs = contexts.where(F.col("bucket") < 0).select("run")
    if not common_runs.isEmpty():
        found = found.unionByName(_counted(common_runs))
    places = contexts.where(F.col("key").isNotNull()).select("key", F.explode(F.arrays_zip("at", "id1", "id2")).alias("p")).select("key", "p.*")
    spans = (
        places.join(found, ["id1", "id2"])
        .groupBy("key")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("first")).alias("start"), (F.col("at") - F.col("last") + LENGTH).alias("end"))).alias("spans"))
    )
    return saved(copies.join(spans, "key", "left").where((F.col("copies") > 1) | F.col("spans").isNotNull()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with what is left of its text and the counts of what went.

    ``kept_sha256`` is of the exact bytes left; ``text`` leaves out characters
    that a removal has cut in half.
    Null texts count as empty, and texts under ``LENGTH`` bytes stay as they are.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text", content_key("text").alias("key"))
    schema = keyed.select("row").schema["row"].dataType.simpleString()
    return (
        keyed.join(repeated_spans(docs), "key", "left")
        .select("row", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "spans")
        .mapInArrow(_cut, f"row {schema}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
    )
