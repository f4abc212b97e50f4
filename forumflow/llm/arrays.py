"""Vectorised text helpers that run inside Spark tasks, on Arrow columns.

A batch of texts is treated as one byte buffer with row offsets, so that
hashing words or substrings costs a few numpy passes instead of a Python
loop per word. Blocks keep the buffers small however many rows a batch has;
only a single text longer than a block is handled as a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 16
SHINGLE_WORDS = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler: close inputs give unrelated outputs."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64))


def is_white(buffer: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (buffer == 0x20) | ((buffer >= 0x09) & (buffer <= 0x0D))


#: UTF-8 forms of the white space beyond ASCII, as integers.
_WIDE_WHITE = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def is_any_white(buffer: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, ASCII or not."""
    white = is_white(buffer)
    for size, lead in ((2, buffer == 0xC2), (3, (buffer >= 0xE1) & (buffer <= 0xE3))):
        at = np.flatnonzero(lead[: len(buffer) - size + 1])
        value = np.zeros(len(at), np.int64)
        for i in range(size):
            value = value << 8 | buffer[at + i]
        at = at[np.isin(value, _WIDE_WHITE)]
        for i in range(size):
            white[at + i] = True
    return white


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` each; a longer single row is a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + max_rows, rows)
        yield start, stop
        start = stop


def text_blocks(column: pa.Array, **limits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for each block of a string column."""
    buffer, offsets = text_buffer(column)
    for start, stop in row_blocks(offsets, **limits):
        yield start, stop, buffer[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]


def prefix_hash(buffer: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any substring."""
    powers, _ = _power_tables(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[buffer] * powers[: len(buffer)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end), the same wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, start, end)`` of each word: a run of bytes other than ASCII white space."""
    inside = ~is_white(buffer)
    edge = np.zeros(len(buffer) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.flatnonzero(last) + 1


def shingles(buffer: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash)`` of every run of ``size`` words, repeats included, and the words of each row.

    A text with fewer words than ``size`` has no shingles.
    """
    row, starts, ends = words(buffer, offsets)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    n = len(row) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), counts
    word = span_hash(prefix_hash(buffer), starts, ends)
    whole = row[:n] == row[size - 1 :]
    value = np.zeros(n, np.uint64)
    for i in range(size):
        value = value * np.uint64(_BASE) + word[i : i + n]
    return row[:n][whole], mix(value[whole]), counts


def gather_ragged(index: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``values[offsets[i]:offsets[i + 1]]`` for each i of ``index``, joined, and their lengths."""
    lengths = np.diff(offsets)[index]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[index] - (ends - lengths), lengths)
    return values[at], lengths


def regrouped(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, however they arrived."""
    waiting, size = [], 0
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        for start, stop in row_blocks(offsets, max_bytes, 1 << 20):
            waiting.append(batch.slice(start, stop - start))
            size += int(offsets[stop] - offsets[start])
            if size >= max_bytes // 2:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, size = [], 0
    rest = pa.Table.from_batches(waiting).combine_chunks().to_batches() if waiting else []
    yield from rest[:1]


def chunk_spans(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, end)`` of chunks across which byte-level tokenizers never join pieces; together they cover the buffer.

    A chunk is a word with the blank before it, or a stretch of white space.
    Of white space before a word the last character stands alone, and
    belongs to the word if it is a blank.
    """
    if not len(buffer):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    white = is_any_white(buffer)
    edge = np.zeros(len(buffer) + 1, bool)
    edge[offsets] = True
    edge, ends = edge[:-1], edge[1:]
    before = np.append(False, white[:-1])
    # The first byte of the last character.
    at = np.flatnonzero(white & ~np.append(white[1:], True) & ~ends)
    for _ in range(2):
        at = at - ((buffer[at] & 0xC0) == 0x80)
    last = np.zeros(len(buffer), bool)
    last[at] = True
    blank = np.append(False, buffer[:-1] == 0x20)
    start = np.flatnonzero(edge | (white & (~before | last)) | (~white & before & ~blank))
    return start, np.append(start[1:], len(buffer))


def numbered_spans(buffer: np.ndarray, offsets: np.ndarray, spans) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Numbers the distinct substrings that ``spans`` cuts the rows into.

    Returns the number of each substring in order, how many each row has
    (a list of arrays, one for each block of rows), and by number the hash of each distinct
    substring with a place where it stands, as start and end. They are told apart by a 64-bit hash.
    """
    starts, ends, hashes, counts = [], [], [], []
    for first, stop in row_blocks(offsets):
        block, own = buffer[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]
        start, end = spans(block, own)
        hashes.append(span_hash(prefix_hash(block), start, end))
        counts.append(np.diff(np.searchsorted(start, own)))
        starts.append(start + offsets[first])
        ends.append(end + offsets[first])
    if not hashes:
        none = np.empty(0, np.int64)
        return none, [], none.astype(np.uint64), none, none
    code, known = pd.factorize(np.concatenate(hashes))
    at = np.empty(len(known), np.int64)
    at[code[::-1]] = np.arange(len(code))[::-1]
    return code.astype(np.int32), counts, known, np.concatenate(starts)[at], np.concatenate(ends)[at]


def substrings(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = memoryview(buffer)
    return [bytes(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]


def distinct_spans(buffer: np.ndarray, offsets: np.ndarray, spans) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """As ``numbered_spans``, with the distinct substrings themselves."""
    code, counts, _, starts, ends = numbered_spans(buffer, offsets, spans)
    return code, counts, substrings(buffer, starts, ends)
