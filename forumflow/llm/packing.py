"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made over counts, not documents: for each length from the longest
down, all pieces of that length go at once into the open sequences that they fill
best. Sequences that hold the same lengths are one run of numbers, so the plan's
size depends on the number of different lengths and not on that of the documents.
Each document then takes its planned place by its rank among those of its length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.tables import ranked
from forumflow.llm.token_files import binary_ids, tokenized

CAPACITY = 2048
END = 0


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, ids)``: the ids of each text and the end id, cut every ``capacity`` ids.

    ``start`` is the number of the document's ids before the piece. Ids are little-endian 32-bit
    integers. A null or empty text has only the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = binary_ids(batch.column("ids"))
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            bounds = np.append((np.cumsum(sizes) - sizes)[row] + piece * capacity, len(ids))
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), data], ["doc_id", "piece", "start", "ids"]
            )

    return tokenized(docs, tokenizer_file, end).mapInArrow(cut, "doc_id bigint, piece int, start bigint, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in sequences of ``capacity``.

    Returns rows ``(length, first, last, sequence, each, offset)``: the pieces of that length with ranks
    ``first`` to ``last`` go ``each`` to a sequence, from number ``sequence`` on, one after another from ``offset`` on.
    """
    plan, new = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free places: runs of sequences, as first number and end
    sizes: list[int] = []  # the keys of room, ascending

    def put(free: int, first: int, end: int) -> None:
        if free and first < end:
            if free not in room:
                bisect.insort(sizes, free)
            room[free].append((first, end))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            free = sizes[at] if at < len(sizes) else capacity
            each = free // length
            if at < len(sizes):
                first, end = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                first, end = new, new + -(-left // each)
                new = end
            full = min(end - first, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, capacity - free))
                put(free - each * length, first, first + full)
                rank, left, first = rank + full * each, left - full * each, first + full
            if left and first < end:
                plan.append((length, rank, rank + left - 1, first, left, capacity - free))
                put(free - left * length, first, first + 1)
                left, first = 0, first + 1
            put(free, first, end)
    return plan


def packed(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` with the ``sequence_id`` and ``offset`` of each.

    ``rows`` has doc_id, piece and length, a number from 1 to ``capacity``, and may have more columns. It is read
    twice and should be saved. Rows of one length take their places in order of doc_id, nulls first, and piece; equal rows take one each.
    """
    order = [F.col("row.doc_id").asc_nulls_first(), F.col("row.piece")]
    numbered = ranked(rows.select("length", F.struct(*[f"`{c}`" for c in rows.columns]).alias("row")), "length", order)
    # At most one row for each length.
    counts = {r["length"]: r["total"] for r in numbered.select("length", "total").distinct().collect()}
    plan = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 6)
    shared = rows.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, firsts, _, sequence, each, offset = shared.value.T
        at = np.searchsorted(lengths << 40 | firsts, length.to_numpy(np.int64) << 40 | rank.to_numpy(), "right") - 1
        behind, beside = np.divmod(rank.to_numpy() - firsts[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + behind, "offset": offset[at] + beside * lengths[at]})

    return numbered.withColumn("place", place("length", "rank")).select("row.*", "place.*")


def sequences(rows: DataFrame) -> DataFrame:
    """``(sequence_id, ids, lengths)``: the packed rows of each sequence joined, and where one piece ends and the next begins.

    ``rows`` comes from ``packed`` and has the ``ids`` of the pieces.
    """
    members = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("members", F.lit(b""), lambda ids, m: F.concat(ids, m["ids"]))
    return rows.groupBy("sequence_id").agg(members.alias("members")).select(
        "sequence_id", joined.alias("ids"), F.transform("members", lambda m: m["length"]).alias("lengths")
    )
