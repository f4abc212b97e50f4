"""Token-id files coded with a static range asymmetric numeral system.

One frequency table, counted over all tokens, serves every block. A block
holds whole documents and is coded on its own: its tokens are dealt to 1024
interleaved lanes, each with a state of its own, so that numpy codes a step of
all lanes at a time. Checkpoints keep the lanes' states and the place in the
stream at regular steps, from which decoding can start in several places at
once, and a checksum guards the ids of the block.

Blocks are rows of Parquet files, so that Spark commits them and any file
system will do: ``part`` and ``block`` give their order, which is that of the
documents' ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumflow.llm.arrays import gather_ragged, numbered_spans, regrouped, substrings, text_buffer, words
from forumflow.llm.tables import saved

LANES = 1024
BLOCK_TOKENS = 1 << 18
CHECKPOINT_STEPS = 128
END = 1
_SCALE = 20
_LOW = np.uint64(1 << 31)
_TEXT_BYTES = 4 << 20
_PIECES = 1 << 13
_REMEMBERED = 1 << 20


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**20, at least 1 for every symbol that occurs."""
    total = 1 << _SCALE
    table = np.where(counts > 0, np.maximum(1, (counts * (total / max(counts.sum(), 1))).astype(np.int64)), 0)
    while (over := int(table.sum()) - total) > 0:
        order = np.argsort(-table)[:over]
        table[order[table[order] > 1]] -= 1
    table[np.argmax(table)] -= over
    return table


class Coder:
    """Codes runs of token ids with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.uint64)
        self.start = np.cumsum(table).astype(np.uint64) - self.frequency
        self.symbol = np.repeat(np.arange(len(table)), table)
        self.filler = int(np.argmax(table))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(words, states, places)``: the stream, and at each checkpoint the lanes' states and the place in the stream."""
        steps = -(-len(ids) // LANES)
        grid = np.full(steps * LANES, self.filler)
        grid[: len(ids)] = ids
        grid = grid.reshape(steps, LANES)
        state, stream, states, left = np.full(LANES, _LOW), [], [], []
        written = 0
        for step in range(steps - 1, -1, -1):
            frequency, start = self.frequency[grid[step]], self.start[grid[step]]
            full = state >= frequency << np.uint64(63 - _SCALE)
            stream.append(state[full].astype(np.uint32))
            written += len(stream[-1])
            state = np.where(full, state >> np.uint64(32), state)
            state = (state // frequency << np.uint64(_SCALE)) + state % frequency + start
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
                left.append(written)
        words = np.concatenate(stream[::-1]) if stream else np.empty(0, np.uint32)
        return words, np.array(states[::-1], np.uint64).reshape(-1), written - np.array(left[::-1], np.int64)

    def decode(self, words: np.ndarray, states: np.ndarray, places: np.ndarray, n: int, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids from one checkpoint on, up to the end or for a number of checkpoints."""
        steps = -(-n // LANES)
        first = checkpoint * CHECKPOINT_STEPS
        last = steps if checkpoints is None else min(steps, first + checkpoints * CHECKPOINT_STEPS)
        if first >= last:
            return np.empty(0, np.int64)
        state, at = states[checkpoint * LANES : (checkpoint + 1) * LANES], int(places[checkpoint])
        out = np.empty((last - first, LANES), np.int64)
        for step in range(last - first):
            slot = state & np.uint64((1 << _SCALE) - 1)
            found = self.symbol[slot]
            out[step] = found
            state = self.frequency[found] * (state >> np.uint64(_SCALE)) + slot - self.start[found]
            low = np.flatnonzero(state < _LOW)
            state[low] = state[low] << np.uint64(32) | words[at : at + len(low)]
            at += len(low)
        return out.reshape(-1)[: n - first * LANES]


def _piece_spans(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, cut between an ASCII letter and ASCII punctuation other than an apostrophe.

    Tokenizers with word ends cut there too, and far fewer distinct pieces remain.
    """
    _, start, end = words(buffer, offsets)
    letter = buffer - np.uint8(97) < 26
    mark = ((buffer > 0x20) & (buffer < 0x30) & (buffer != 0x27)) | ((buffer > 0x39) & (buffer < 0x41)) | ((buffer > 0x5A) & (buffer < 0x61)) | ((buffer > 0x7A) & (buffer < 0x7F))
    cut = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
    # A cut between the texts of two rows is a start already.
    cut = cut[~np.isin(cut, offsets)]
    return np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))


class _PieceEncoder:
    """Ids of pieces, remembered from one block of text to the next.

    No piece may hold the string of a special token.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.mark, self.name = next((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not t.content.isalnum())
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.uint16), np.zeros(1, np.int64)

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has.

        Many pieces are encoded as one text, with a special token between them. The library's
        results are large, so only a few thousand pieces have theirs at a time.
        """
        found = [np.empty(0, np.uint16)]
        for first in range(0, len(pieces), _PIECES):
            texts = [self.name.join([p.decode() for p in pieces[at : min(at + 256, first + _PIECES)]]) + self.name for at in range(first, min(first + _PIECES, len(pieces)), 256)]
            found.extend(np.array(e.ids, np.uint16) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ids = np.concatenate(found)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(pieces):
            raise ValueError("the tokenizer does not keep pieces apart")
        return ids[ids != self.mark], np.diff(marks, prepend=-1) - 1

    def encode(self, buffer: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces of ``buffer``, and how many each has."""
        if len(self.hashes) > _REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool))
        new = new[np.argsort(hashes[new])]
        ids, lengths = self._encoded(substrings(buffer, starts[new], ends[new]))
        at = np.searchsorted(self.hashes, hashes[new])
        self.numbers = np.insert(self.numbers, at, len(self.ends) - 1 + np.arange(len(new)))
        self.hashes = np.insert(self.hashes, at, hashes[new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        return gather_ragged(self.numbers[np.searchsorted(self.hashes, hashes)], self.ends, self.ids)


@lru_cache(maxsize=1)
def _piece_encoder(model: str) -> _PieceEncoder:
    """The encoder of a vocabulary, kept for as long as Spark keeps the worker."""
    return _PieceEncoder(model)


def _with_added_tokens(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Which texts may hold the string of an added token, in any case."""
    found = np.zeros(len(texts), bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        found |= pc.fill_null(pc.match_substring(texts, token.content, ignore_case=True), False).to_numpy(zero_copy_only=False)
    return found


def tokenized(docs: DataFrame, tokenizer_file: str, end: int = END) -> DataFrame:
    """``(doc_id, ids)``: the tokens of each text and the end id, as little-endian 16-bit integers.

    The tokenizer must treat words apart from each other, drop white space and
    lower the case, as the usual ones with word ends do; each distinct piece is
    then encoded once for many texts. Texts with the string of an added token, which
    has an id of its own, are encoded whole. Null texts count as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as text:
        model = docs.sparkSession.sparkContext.broadcast(text.read())
    if Tokenizer.from_str(model.value).get_vocab_size() > 1 << 16:
        raise ValueError("ids of this vocabulary do not fit in 16 bits")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_encoder(model.value)
        tokenizer = encoder.tokenizer
        for batch in regrouped(batches, "text", _TEXT_BYTES):
            texts = batch.column("text")
            whole = _with_added_tokens(tokenizer, texts)
            entire = [np.array(e.ids, np.uint16) for e in tokenizer.encode_batch_fast(texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)]
            buffer, offsets = text_buffer(pc.if_else(pa.array(whole), "", texts))
            lowered = np.where((buffer >= 65) & (buffer <= 90), buffer | 0x20, buffer)
            code, counts, *pieces = numbered_spans(lowered, offsets, _piece_spans)
            values, lengths = encoder.encode(lowered, *pieces)
            # The end id is one more piece after each text; the texts encoded whole are the pieces after it.
            values = np.concatenate([values, np.array([end], np.uint16), *entire])
            ends = np.concatenate([[0], np.cumsum(np.concatenate([lengths, [1], [len(x) for x in entire]]).astype(np.int64))])
            number = len(pieces[0]) + np.cumsum(whole)
            row = word = 0
            for count in counts:
                used = int(count.sum())
                one = whole[row : row + len(count)]
                places = np.concatenate([np.cumsum(count)[one], np.cumsum(count)])
                last = np.concatenate([number[row : row + len(count)][one], np.full(len(count), len(pieces[0]))])
                order = np.argsort(np.concatenate([2 * np.flatnonzero(one), 2 * np.arange(len(count)) + 1]))
                own = np.insert(code[word : word + used], places[order], last[order])
                ids, lengths = gather_ragged(own, ends, values)
                bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(count + 1 + one)])]
                column = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(count)), column], ["doc_id", "ids"])
                row, word = row + len(count), word + used

    return docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id bigint, ids binary")


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        total += np.bincount(binary_ids(batch.column("ids"))[0], minlength=1 << 16)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def binary_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and the number in each row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint16), np.zeros(len(column), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(np.uint16), np.diff(offsets) // 2


def write(tokens: DataFrame, folder: str) -> np.ndarray:
    """Writes ``(doc_id, ids)`` rows in order of their ids, nulls first, and returns the frequency table.

    ``tokens`` is read three times and should be saved. Rows with equal ids are put in order of their tokens.
    """
    counts = np.zeros(1 << 16, np.int64)
    for r in tokens.select("ids").mapInArrow(_token_counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    table = frequency_table(counts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(table), TaskContext.get().partitionId()
        block = first = size = 0
        ids, names, lengths = [], [], []

        def finished():
            joined = np.concatenate(ids).astype(np.int64)
            stream, states, places = coder.encode(joined)
            return pa.RecordBatch.from_pylist(
                [{
                    "part": part, "block": block, "first": first, "n": len(joined), "words": stream.tobytes(), "states": states.tobytes(),
                    "places": places.tolist(), "checksum": zlib.crc32(joined.astype("<u4").tobytes()), "doc_ids": names, "lengths": lengths,
                }],
                schema=schema,
            )

        for batch in batches:
            values, each = binary_ids(batch.column("ids"))
            ends = np.cumsum(each)
            for name, a, b in zip(batch.column("doc_id").to_pylist(), (ends - each).tolist(), ends.tolist()):
                ids.append(values[a:b])
                names.append(name)
                lengths.append(b - a)
                size += b - a
                if size >= BLOCK_TOKENS:
                    yield finished()
                    block, first, size, ids, names, lengths = block + 1, first + size, 0, [], [], []
        if names:
            yield finished()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("words", pa.binary()), ("states", pa.binary()),
        ("places", pa.list_(pa.int64())), ("checksum", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ])
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        tokens.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "ids")
        .mapInArrow(encode, "part int, block int, first bigint, n bigint, words binary, states binary, places array<bigint>, checksum bigint, doc_ids array<bigint>, lengths array<bigint>")
        .write.option("compression", "none").parquet(folder)
    )
    return table


def read(spark: SparkSession, folder: str, table: np.ndarray) -> DataFrame:
    """``(doc_id, start, ids)``: the documents of a folder, with the number of ids before each; ids as 32-bit integers.

    Blocks are decoded apart from each other, wherever they are. A block whose checksum is wrong raises an error.
    """
    blocks = spark.read.parquet(folder)
    sizes = blocks.groupBy("part").agg(F.sum("n").alias("size"))
    # One row for each part, not for each document: the running sum is small.
    before = sizes.alias("a").join(F.broadcast(sizes.alias("b")), F.col("b.part") < F.col("a.part"), "left").groupBy(F.col("a.part").alias("part")).agg(
        F.coalesce(F.sum("b.size"), F.lit(0)).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                stream, states = (np.frombuffer(row[c].as_buffer(), kind) for c, kind in (("words", np.uint32), ("states", np.uint64)))
                ids = coder.decode(stream, states, row["places"].values.to_numpy(), row["n"].as_py()).astype("<u4")
                if zlib.crc32(ids) != row["checksum"].as_py():
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
                column = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                start = pa.array(ends[:-1] + row["before"].as_py() + row["first"].as_py())
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, start, column], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(decode, "doc_id bigint, start bigint, ids binary")


def round_trip(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Tokenizes ``docs``, writes the files to a new ``folder`` and returns them read back."""
    table = write(saved(tokenized(docs, tokenizer_file)), folder)
    return read(docs.sparkSession, folder, table)
