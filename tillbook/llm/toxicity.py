"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal, which keeps a learning rate per
feature and sets weights without clear evidence to exactly zero, so the model
that every task gets is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.text_arrays import mix, span_hashes, text_chunks, word_bounds

BITS = 22
#: Words end at every ASCII character that is neither a letter nor a digit.
NOT_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


#: Inflected words share the hash of their first bytes.
STEM = 6
#: A feature that occurs this often in a text counts as a feature of its own; the values tell its slot from the first.
REPEATS = {2: 0x155555, 4: 0x2AAAAA}


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, slot) of every word, word stem, word pair and pair that skips one word."""
    starts, stops, words = word_bounds(data, offsets, NOT_WORD)
    hashes, rows = span_hashes(data, starts, stops), np.repeat(np.arange(len(words)), words)
    slot = lambda x: (x >> np.uint64(64 - BITS)).astype(np.int64)
    stems = span_hashes(data, starts, np.minimum(stops, starts + STEM))
    found = [(rows, slot(hashes)), (rows, slot(mix(stems)))]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append((rows[gap:][same], slot(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:]))[same]))
    return found


def distinct_features(rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Sorted row * 2**BITS + slot of all features, those for repetition included."""
    once, times = np.unique(rows * 2**BITS + slots, return_counts=True)
    return np.unique(np.concatenate([once, *(once[times >= least] ^ other for least, other in REPEATS.items())]))


def train_ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 15.0, l2: float = 0.1, passes: int = 5) -> np.ndarray:
    """Weights by feature; the last one is the intercept, which every example has."""
    z, squares = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    weights = lambda at: np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(squares[at])) / alpha + l2))
    for _ in range(passes):
        for features, label in examples:
            w = weights(features)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = np.sqrt(squares[features] + error * error) - np.sqrt(squares[features])
            z[features] += error - more / alpha * w
            squares[features] += error * error
    return weights(np.arange(len(z)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        ids, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, data, offsets in text_chunks(batch.column(2)):
            found = hashed_features(data, offsets)
            rows, slots = (np.concatenate(x) for x in zip(*found, strict=True))
            pairs = distinct_features(rows, slots)
            edges = np.searchsorted(pairs, np.arange(len(offsets)) * 2**BITS)
            for k in range(len(offsets) - 1):
                own = np.append(pairs[edges[k] : edges[k + 1]] % 2**BITS, 2**BITS)
                examples.append((ids[first + k], own, labels[first + k]))
    examples.sort(key=lambda x: (x[0] * 0x9E3779B97F4A7C15 % 2**64, len(x[1])))
    weights = train_ftrl([(x, y) for _, x, y in examples])
    used = np.flatnonzero(weights)
    yield pa.record_batch([pa.array(used), pa.array(weights[used])], ["feature", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = 12_000, sample_bytes: int = 64 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights (features, values) learned from the texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    Training uses a bounded sample: the labelled texts that come first in a
    pseudorandom order, at most ``sample_texts`` of them and ``sample_bytes`` in
    all. Texts longer than a 64th of that are not learned from. The sample is
    chosen by id before any text is fetched.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    turn = F.xxhash64("doc_id")
    picked = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(turn, "doc_id").limit(sample_texts)
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    texts = docs.select("doc_id", "text").where(length <= sample_bytes // 64).join(F.broadcast(picked), "doc_id")
    # One task learns; the texts reach it in their order until the bytes are used up.
    used = F.sum(length).over(Window.orderBy(turn, "doc_id", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0))
    sample = texts.withColumn("used", used).where(F.col("used") <= sample_bytes).select("doc_id", "toxic", "text")
    found = sample.mapInArrow(_train, "feature bigint, weight double").toPandas()
    return found["feature"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def _score(features: np.ndarray, values: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(2**BITS + 1, np.float32)
        weights[features] = values
        told = weights[:-1] != 0
        for other in REPEATS.values():
            told |= weights[np.arange(2**BITS) ^ other] != 0
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                sums = np.full(len(offsets) - 1, float(weights[-1]))
                hits = [(rows[keep], slots[keep]) for rows, slots in hashed_features(data, offsets) for keep in [told[slots]]]
                pairs = distinct_features(*(np.concatenate(x) for x in zip(*hits, strict=True)))
                sums += np.bincount(pairs >> BITS, weights[pairs % 2**BITS], len(sums))
                yield pa.record_batch([batch.column(0).slice(first, len(sums)), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): doc_id and score, the probability of being toxic.

    The model is learned from those that ``labels`` (doc_id, toxic 0/1) covers.
    NULL and empty texts get the score of a text without any feature. Without
    labels every score is 0.5. Repeated rows each get their score.
    """
    features, values = learn_toxicity(docs, labels)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(features, values), "doc_id bigint, score double")
