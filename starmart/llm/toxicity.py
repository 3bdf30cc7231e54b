"""Scores texts for toxicity with logistic regression trained by FTRL-proximal.

Features are hashed word n-grams and skip-grams: single words, word beginnings, neighbouring pairs and
pairs with one word between them. FTRL-proximal keeps a learning rate for each of them and sets the
weights of weak ones to exactly zero, so the model that goes to all tasks is small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.labelled import score_texts, sparse_rows, training_rows
from starmart.llm.text import LOWER, TERM_BYTES, SpanHash, byte_codes, mix, words

#: Hashed features, a power of two: the bound of the model's size.
DIMENSIONS = 1 << 20

#: Labelled rows that one model learns from at most.
TRAINING_ROWS = 12_000

#: Settings of FTRL-proximal: step size, its smoothing, and the penalties of absolute and squared weights.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0

PASSES = 10

#: Bytes of the word beginnings that are features too, for words that vary in their endings.
STEMS = (4, 6)


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of each word n-gram and skip-gram."""
    data = LOWER[data]
    start, end, at = words(data, offsets, TERM_BYTES)
    hashes = SpanHash(byte_codes(data))
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    word = mix(hashes.spans(start, end))
    rows, grams = [row], [word]
    for k, size in enumerate(STEMS):
        rows.append(row)
        grams.append(mix(hashes.spans(start, np.minimum(end, start + size)) + np.uint64(k + 1)))
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        grams.append(mix(word[:-gap][same] * np.uint64(2 * gap + 1) + word[gap:][same]))
    return np.concatenate(rows), (np.concatenate(grams) & np.uint64(DIMENSIONS - 1)).astype(np.int64)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights of the features, and the bias after them."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x = np.append(rows[i], np.uint32(DIMENSIONS))
            own_z, own_n = z[x], n[x]
            w = weights(own_z, own_n)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            grown = own_n + error**2
            z[x] = own_z + error - (np.sqrt(grown) - np.sqrt(own_n)) / ALPHA * w
            n[x] = grown
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit the model in one task on at most `rows` labelled texts; without any, every weight is 0."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += [np.frombuffer(x, np.uint32) for x in batch.column(0).to_pylist()]
            marks += batch.column(1).to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (zlib.crc32(texts[i]), len(texts[i]), marks[i]))
        w = ftrl([texts[i] for i in order], np.array([marks[i] for i in order]))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["feature", "weight"])

    weights = np.zeros(DIMENSIONS + 1)
    fitted = sparse_rows(training_rows(docs, labels, "toxic", rows), word_grams).repartition(1).mapInArrow(fit, "feature long, weight double").toArrow()
    weights[fitted["feature"].to_numpy()] = fitted["weight"].to_numpy()
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text (doc_id, text) for toxicity, learning from labels (doc_id, toxic).

    Returns doc_id, held_out (the document's label was not for learning), score from 0 to 1 and
    predicted, which is 1 from a score of 0.5 on. A null or empty text gets the score of no evidence.
    Labels other than 0 and 1 are ignored, and a document labelled twice counts as toxic if one label says so.
    Repeated rows are scored alike. Other columns are ignored; an empty table gives an empty result.
    """
    weights, bias = train(docs, labels)
    return score_texts(docs, word_grams, weights, bias, 0.5)


def run_score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/labels.parquet"))
