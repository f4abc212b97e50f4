"""Quality classifier: a byte-level convolutional network in numpy.

A text is cut into chunks of 32 bytes, each overlapping the next by half,
from its first byte to its last. Learned filters respond to each chunk, every
filter keeps its largest response in the text, and these are combined
into one probability. Besides its value, a byte tells the filters whether it
lies in a stretch that repeats what stands up to 40 bytes before, which
filters over 32 bytes could not see.

The network is trained on the driver, on a bounded sample of labelled
texts, and scores every text whole inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import row_blocks, text_buffer

CHUNK = 32
STRIDE = 16
FILTERS = 12
EMBEDDING = 6
MAX_LAG = 40
#: Labelled texts that the network is trained on at most, and bytes of them in total.
SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 16 << 20


def symbols(buffer: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Byte values, plus 256 in stretches of eight or more bytes that repeat what stands up to 40 bytes before in the same row."""
    borders = np.empty(0, np.int64) if offsets is None else np.unique(offsets)
    repeats = np.zeros(len(buffer), bool)
    for lag in range(2, min(MAX_LAG, len(buffer) - 8) + 1):
        run = buffer[lag:] == buffer[:-lag]
        across = (borders[:, None] - np.arange(1, lag + 1)).reshape(-1)
        run[across[(across >= 0) & (across < len(run))]] = False
        for step in (1, 2, 4):
            run = run[:-step] & run[step:]
        repeats[lag + 7 : lag + 7 + len(run)] |= run
    return buffer + (repeats.astype(np.uint16) << np.uint16(8))


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, start)`` of the chunks; each row has at least one and its last one reaches the row's end."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - CHUNK) // STRIDE) + 1)
    row = np.repeat(np.arange(len(lengths)), counts)
    return row, offsets[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))


class ByteNetwork:
    """Weights: symbol embeddings, filters over a chunk, filter biases, output weights and bias."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = [
            draw.normal(0, 0.5, (513, EMBEDDING)),
            draw.normal(0, 0.15, (CHUNK, EMBEDDING, FILTERS)),
            np.zeros(FILTERS),
            draw.normal(0, 0.3, FILTERS),
            np.zeros(1),
        ]

    def tables(self) -> np.ndarray:
        """What each symbol adds to each filter at each place of a chunk; symbol 512 is "beyond the end"."""
        table = np.einsum("se,cef->csf", self.weights[0], self.weights[1]).astype(np.float32)
        table[:, 512] = 0
        return table

    def pooled(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each row, and the chunk it comes from."""
        row, start = chunk_starts(offsets)
        padded = np.append(text, np.full(CHUNK, 512, np.uint16))
        table, response = self.tables(), np.zeros((len(row), FILTERS), np.float32)
        room = offsets[row + 1] - start
        short = np.flatnonzero(room < CHUNK)
        for place in range(CHUNK):
            value = padded[start + place]
            value[short[room[short] <= place]] = 512
            response += table[place][value]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        return np.maximum.reduceat(response, first, axis=0), response, start

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh(pooled + self.weights[2])
        return 1 / (1 + np.exp(-(hidden @ self.weights[3] + self.weights[4])))

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 160, rate: float = 0.02, batch: int = 256, seed: int = 7) -> ByteNetwork:
        """Adam on the cross-entropy, both classes weighted alike. Texts of one class leave the output at that class."""
        draw = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        coded = [symbols(np.frombuffer(t, np.uint8)) for t in texts]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        taken = 0
        while taken < steps:
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                offsets = np.concatenate([[0], np.cumsum([len(coded[i]) for i in chosen])])
                text = np.concatenate([coded[i] for i in chosen])
                pooled, response, start = self.pooled(text, offsets)
                row, _ = chunk_starts(offsets)
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                best = np.empty(pooled.shape, np.int64)
                for f in range(FILTERS):
                    hit = np.flatnonzero(response[:, f] == pooled[row, f])
                    best[row[hit[::-1]], f] = hit[::-1]
                hidden = np.tanh(pooled + self.weights[2])
                error = (self.probability(pooled) - labels[chosen]) * weight[chosen] / len(chosen)
                back = error[:, None] * self.weights[3] * (1 - hidden**2)
                padded = np.append(text, np.full(CHUNK, 512, np.uint16))
                embeddings, filters = np.zeros_like(self.weights[0]), np.zeros_like(self.weights[1])
                for f in range(FILTERS):
                    places = start[best[:, f]][:, None] + np.arange(CHUNK)
                    value = np.where(places < offsets[1:, None], padded[places], 512)
                    filters[:, :, f] = np.einsum("r,rce->ce", back[:, f], np.where((value == 512)[..., None], 0, self.weights[0][value]))
                    np.add.at(embeddings, value, back[:, f, None, None] * self.weights[1][None, :, :, f])
                embeddings[512] = 0
                gradients = [embeddings, filters + 1e-4 * self.weights[1], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
                taken += 1
                for w, g, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * max(0.02, 1 - taken / steps) * (m / (1 - 0.9**taken)) / (np.sqrt(v / (1 - 0.999**taken)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> ByteNetwork:
    """Fits a network to ``labels(doc_id, quality)``; rows with a null label are not used.

    Up to ``SAMPLE_TEXTS`` labelled documents are taken, spread over all ids by a hash,
    as many of the rarer class as there are up to half.
    """
    marked = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    mixed = F.xxhash64("doc_id", F.lit(seed))
    low, high = (marked.where(F.col("quality") == q).orderBy(mixed).limit(SAMPLE_TEXTS // 2) for q in (0, 1))
    chosen = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes")).join(F.broadcast(low.unionByName(high)), "doc_id")
    kept, size = [], 0
    for r in chosen.where(F.length("bytes") <= SAMPLE_BYTES).select("bytes", "quality").orderBy(mixed).toLocalIterator():
        # A text that does not fit is left out; shorter ones after it may.
        if size + len(r["bytes"]) > SAMPLE_BYTES:
            continue
        size += len(r["bytes"])
        kept.append((bytes(r["bytes"]), r["quality"]))
    network = ByteNetwork(seed)
    return network.fit([t for t, _ in kept], np.array([q for _, q in kept], float)) if kept else network


def scored(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``(doc_id, score)``: the probability of label 1 for each document; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, offsets = text_buffer(batch.column("text"))
            for start, stop in row_blocks(offsets):
                own = offsets[start : stop + 1] - offsets[start]
                pooled, _, _ = network.pooled(symbols(buffer[offsets[start] : offsets[stop]], own), own)
                result = pa.array(network.probability(pooled).astype(float))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:stop], result], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
