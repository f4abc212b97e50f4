"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

A task gathers a large block of the corpus and splits it into pieces. Each
distinct piece is encoded once, and all of them together: an inverted index
leads from every mergeable token pair to the places where it stands, and
merges are applied to all their places at a time, in rank order. A merge
changes only its two neighbours, whose new pairs enter the index. If a new
pair ranks before the current one it is taken next, so that every piece
sees exactly the merges that encoding it alone would apply.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import chunk_spans, distinct_spans, gather_ragged, regrouped, text_buffer

#: How the vocabulary splits a text into pieces; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REPLAY_BYTES = 4 << 20
_NONE = np.int64(1 << 40)


def read_ranks(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file, by id. The default is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Encodes many pieces at once with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ids[t[:cut]] << 20 | ids[t[cut:]]: rank for t, rank in ids.items() for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        # Tokens that a merge of lower rank than their own can take up.
        self.undercut = np.zeros(len(tokens), bool)
        for part in (self.pairs >> 20, self.pairs & (1 << 20) - 1):
            self.undercut[part[self.ranks < part]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: the tokens of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(lengths.sum())
        piece = np.repeat(np.arange(len(pieces)), lengths)
        # One more token at the end stands for "no neighbour".
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
        last = np.cumsum(lengths)[lengths > 0] - 1
        after[last] = n
        before[np.append(0, last[:-1] + 1) if n else last] = n
        rank = np.full(n + 1, _NONE)
        joined = np.flatnonzero(after[:n] < n)
        rank[joined] = self.rank(token[joined], token[joined + 1])

        index: dict[int, list[int]] = {}
        queue: list[int] = []

        def add(places: np.ndarray) -> None:
            found = rank[places]
            if len(places) < 24:
                for r, i in zip(found.tolist(), places.tolist()):
                    if r in index:
                        index[r].append(i)
                    elif r < _NONE:
                        index[r] = [i]
                        heapq.heappush(queue, r)
                return
            places = places[found < _NONE]
            found = found[found < _NONE]
            if not len(places):
                return
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            starts = [0, *cuts.tolist(), len(places)]
            places = places.tolist()
            for r, a, b in zip(found[starts[:-1]].tolist(), starts, starts[1:]):
                if r in index:
                    index[r] += places[a:b]
                else:
                    index[r] = places[a:b]
                    heapq.heappush(queue, r)

        add(joined)
        alive = np.ones(n + 1, bool)
        while queue:
            r = heapq.heappop(queue)
            places = np.array(index.pop(r))
            places = places[rank[places] == r]
            if len(places) > 1:
                places = np.unique(places)
            if len(places) > 1 and self.undercut[r]:
                # Only the first place in each piece: the next merge there may come before the others.
                own = piece[places]
                again = own[1:] == own[:-1]
                if again.any():
                    again = np.append(False, again)
                    index[r] = places[again].tolist()
                    heapq.heappush(queue, r)
                    places = places[~again]
            elif len(places) > 1:
                # Of places that share a token, as in a run of one character, every second goes.
                shared = np.append(False, places[1:] == after[places[:-1]])
                number = np.arange(len(places))
                places = places[(number - np.maximum.accumulate(np.where(shared, 0, number))) % 2 == 0]
            elif not len(places):
                continue
            gone = after[places]
            following = after[gone]
            token[places] = r
            alive[gone] = False
            rank[gone] = _NONE
            after[places] = following
            before[following] = places
            touched = np.concatenate([places, before[places]])
            right = after[touched]
            rank[touched] = np.where((right < n) & (touched < n), self.rank(token[touched], token[right]), _NONE)
            add(touched)
        offsets = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.bincount(piece[alive[:n]], minlength=len(pieces)), out=offsets[1:])
        return offsets, token[:n][alive[:n]]


@functools.cache
def merge_replay(tokens: tuple[bytes, ...]) -> MergeReplay:
    """One encoder for each vocabulary and Python worker."""
    return MergeReplay(tokens)


def encoded(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """The rows of ``docs`` with ``text`` replaced by ``ids``, its token ids.

    Null and empty texts have no ids. A column called ``ids`` in ``docs`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids")]
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, replay = regex.compile(pattern).findall, merge_replay(vocabulary.value)
        for batch in regrouped(batches, "text", REPLAY_BYTES):
            code, counts, texts = distinct_spans(*text_buffer(batch.column("text")), chunk_spans)
            pieces, parts, sizes = {}, [], []
            for text in texts:
                found = split(text.decode())
                sizes.append(len(found))
                for piece in found:
                    parts.append(pieces.setdefault(piece, len(pieces)))
            offsets, ids = replay.encode([piece.encode() for piece in pieces])
            # Tokens of each distinct chunk, then of each text.
            ids, lengths = gather_ragged(np.array(parts, np.int64), offsets, ids)
            offsets = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
            rows, row, chunk = [batch.column(c) for c in kept], 0, 0
            for count in counts:
                used = int(count.sum())
                values, lengths = gather_ragged(code[chunk : chunk + used], offsets, ids)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(count)])]
                column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(count)) for c in rows), column], [*kept, "ids"])
                row, chunk = row + len(count), chunk + used

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept)
    return docs.select(*[f"`{c}`" for c in kept], "text").mapInArrow(encode, f"{fields}, ids array<int>")


def decoded(rows: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``rows`` with ``bytes``, the text that ``ids`` stand for. A column called ``bytes`` in ``rows`` is replaced."""
    kept = [c for c in rows.columns if c != "bytes"]
    vocabulary = rows.sparkSession.sparkContext.broadcast(tuple(tokens))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(b"".join(vocabulary.value), np.uint8)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.value])])
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column("ids")
                values, lengths = gather_ragged(lists.flatten().to_numpy(zero_copy_only=False), starts, table)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                text = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), text], [*kept, "bytes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in kept)
    return rows.select(*[f"`{c}`" for c in kept]).mapInArrow(decode, f"{fields}, bytes binary")


def with_digests(rows: DataFrame) -> DataFrame:
    """Adds the number of tokens and the hashes of the ids (decimal, one space between) and of the decoded text."""
    return rows.withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(F.array_join("ids", " ").cast("binary"), 256),
            "decoded_sha256": F.sha2("bytes", 256),
        }
    )
