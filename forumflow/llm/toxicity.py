"""Toxicity grades by cumulative-link ordinal regression over sparse text features.

One set of feature weights gives each text a latent severity; ordered
thresholds on it separate the grades. P(grade > k) is the logistic function of
the severity minus threshold k, and the sum of these over all thresholds is the
expected severity, from 0 to the highest grade.

Features are lower-case words and their first few bytes, which covers
inflected and compound forms. Only features that go with a grade above 0 in
the training texts are kept, so long texts do not gather severity from
ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import prefix_hash, row_blocks, span_hash, text_buffer, words

PREFIX_BYTES = (4, 5, 6)
FEATURES = 4096
GRADES = 3
#: How many false alarms a missed toxic text is worth.
MISS_COST = 3
#: Labelled texts that the model is trained on at most, and bytes of them in total.
SAMPLE_TEXTS = 6000
SAMPLE_BYTES = 12 << 20


def features(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each word and of its beginnings; punctuation around a word does not count."""
    letters = (buffer >= 0x80) | ((buffer | 0x20) - np.uint8(97) < 26)
    lowered = np.where((buffer >= 65) & (buffer <= 90), buffer | 0x20, np.where(letters, buffer, 0x20)).astype(np.uint8)
    row, start, end = words(lowered, offsets)
    sums = prefix_hash(lowered)
    rows, values = [row], [span_hash(sums, start, end)]
    for size in PREFIX_BYTES:
        longer = end - start > size
        rows.append(row[longer])
        values.append(span_hash(sums, start[longer], start[longer] + size) + np.uint64(size))
    return np.concatenate(rows), np.concatenate(values)


class OrdinalModel:
    """Feature hashes with their weights, and ordered thresholds."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.hashes, self.weights, self.thresholds = hashes, weights, thresholds

    def counts(self, rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, feature number)`` of the known features."""
        at = np.minimum(np.searchsorted(self.hashes, values), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == values if len(self.hashes) else np.zeros(len(values), bool)
        return rows[known], at[known]

    def above(self, severity: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return 1 / (1 + np.exp(-np.clip(severity[:, None] - self.thresholds, -30, 30)))


def _damped(row: np.ndarray, feature: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's features once, with log(1 + count)."""
    pair, count = np.unique(row * n_features + feature, return_counts=True)
    return pair // n_features, pair % n_features, np.log1p(count)


def fit(texts: list[bytes], toxic: np.ndarray, grades: int = GRADES, steps: int = 400, rate: float = 0.05) -> OrdinalModel:
    """Fits the model to texts labelled 0 (clean) or 1 (toxic).

    Labels of two values are spread over ``grades`` levels above 0 by how often a toxic
    text uses the features of toxic texts, in equal groups. Labels with more values are
    used as they are.
    """
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    found = [(r + start, v) for start, stop in row_blocks(offsets) for r, v in [features(buffer[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])]]
    row, value = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64))
    hashes, code = np.unique(value, return_inverse=True)
    once = np.unique(row * max(len(hashes), 1) + code)
    bad = toxic[once // max(len(hashes), 1)] > 0
    hits = [np.bincount(once[m] % max(len(hashes), 1), minlength=len(hashes)) for m in (bad, ~bad)]
    odds = np.log((hits[0] + 0.5) / ((toxic > 0).sum() + 1)) - np.log((hits[1] + 0.5) / ((toxic == 0).sum() + 1))
    worth = np.where(hits[0] >= 3, hits[0] * odds, 0)
    chosen = np.sort(np.argsort(-worth)[:FEATURES])
    chosen = chosen[(worth[chosen] > 0) & (odds[chosen] > 1)]
    model = OrdinalModel(hashes[chosen], np.zeros(len(chosen)), np.arange(1.0, grades + 1))
    row, feature, amount = _damped(*model.counts(row, value), max(len(chosen), 1))
    grade = toxic.astype(int)
    if grade.max(initial=0) <= 1:
        share = np.bincount(row, amount, minlength=len(texts)) / np.log(np.diff(offsets) + 10)
        rank = np.argsort(np.argsort(share[grade == 1]))
        grade[grade == 1] = 1 + rank * grades // max(len(rank), 1)
    # Thresholds are a first one and positive gaps, which keeps them in order.
    gaps, moments = np.array([2.0] + [0.0] * (grades - 1)), [np.zeros((2, n)) for n in (len(chosen), grades)]
    target = grade[:, None] > np.arange(grades)
    for step in range(1, steps + 1):
        model.thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
        severity = np.bincount(row, amount * model.weights[feature], minlength=len(texts)) if len(row) else np.zeros(len(texts))
        error = (model.above(severity) - target) / max(len(texts), 1)
        slope = np.bincount(feature, amount * error.sum(axis=1)[row], minlength=len(chosen)) + 1e-5 * model.weights
        each = -error.sum(axis=0)
        tail = np.cumsum(each[::-1])[::-1]
        for w, g, m in zip((model.weights, gaps), (slope, np.concatenate([tail[:1], tail[1:] * np.exp(gaps[1:])])), moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    model.thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
    return model


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> OrdinalModel:
    """Fits the model to ``labels(doc_id, toxic)``, on a bounded sample spread over all ids by a hash."""
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id", F.lit(seed))
    clean, toxic = (marked.where(c).orderBy(mixed).limit(SAMPLE_TEXTS // 2) for c in (F.col("toxic") == 0, F.col("toxic") > 0))
    chosen = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes")).join(F.broadcast(clean.unionByName(toxic)), "doc_id")
    texts, grades, size = [], [], 0
    for r in chosen.where(F.length("bytes") <= SAMPLE_BYTES).select("bytes", "toxic").orderBy(mixed).toLocalIterator():
        # A text that does not fit is left out; shorter ones after it may.
        if size + len(r["bytes"]) > SAMPLE_BYTES:
            continue
        size += len(r["bytes"])
        texts.append(bytes(r["bytes"]))
        grades.append(r["toxic"])
    grades = np.array(grades, int)
    model = fit(texts, grades)
    # The sample holds more toxic texts than the labels do; thresholds move by the logarithm of that.
    toxic, clean = marked.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    if toxic and clean and 0 < (n := int((grades > 0).sum())) < len(grades):
        model.thresholds += max(0.0, np.log(n / (len(grades) - n)) - np.log(toxic / clean) - np.log(MISS_COST))
    return model


def graded(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``(doc_id, expected_severity, grade, toxic)`` for each document; null and empty texts have the lowest severity.

    ``grade`` is the number of thresholds that the text more likely than not exceeds.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = max(len(model.hashes), 1)
        for batch in batches:
            buffer, offsets = text_buffer(batch.column("text"))
            for start, stop in row_blocks(offsets):
                found = features(buffer[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
                row, feature, amount = _damped(*model.counts(*found), n)
                severity = np.zeros(stop - start)
                np.add.at(severity, row, amount * model.weights[feature] if len(row) else 0.0)
                above = model.above(severity)
                columns = [pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1).astype(np.int32)), pa.array(above[:, 0] > 0.5)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:stop], *columns], ["doc_id", "expected_severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id bigint, expected_severity double, grade int, toxic boolean")
