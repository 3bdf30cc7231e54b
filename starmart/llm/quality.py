"""Scores texts for quality with naive Bayes support vectors.

Features are n-grams of text runs: words, their writing (lower, upper, mixed), marks, and whether a word
repeats the one before it. Each is an indicator scaled by the log of how much more often it occurs in one
class than in the other. A linear classifier with hinge loss is then
fitted to the scaled indicators by dual coordinate descent, and its margins are turned into probabilities.

Counts and classifier are learnt from the same labelled texts, a bounded number of them; every text is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.labelled import score_texts, sparse_rows, training_rows
from starmart.llm.text import LOWER, SpanHash, byte_codes, mix, word_table, words

#: Hashed features, a power of two: the bound of the model's size.
DIMENSIONS = 1 << 18

#: Labelled rows that the class ratios and the support vectors are learnt from at most.
TRAINING_ROWS = 12_000

#: Added to every count of a feature.
SMOOTHING = 1.0

#: Upper bound of a text's influence, and passes of dual coordinate descent.
PENALTY, PASSES = 0.1, 8

_SPACED = word_table(b" \t\n\v\f\r")
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def run_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of the n-grams of each row's words, endings and writing."""
    start, end, at = words(data, offsets, _SPACED)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    if not len(start):
        return row, row
    plain = SpanHash(byte_codes(LOWER[data]))
    letters, upper = np.append(0, np.cumsum(_LETTERS[data])), np.append(0, np.cumsum(_UPPER[data]))
    n_letters, n_upper = letters[end] - letters[start], upper[end] - upper[start]
    word = mix(plain.spans(start, end))
    tail = np.maximum(start, end - 2)
    marks = np.where(letters[end] == letters[tail], mix(plain.spans(tail, end)), np.uint64(7))
    writing = np.minimum(n_letters, 1) + (n_upper > 0) + 2 * (n_upper == n_letters) * (n_letters > 1)
    repeats = np.append(False, (word[1:] == word[:-1]) & (row[1:] == row[:-1]))
    shape = mix(marks + (writing * 2 + repeats).astype(np.uint64))
    same = row[1:] == row[:-1]
    pairs = mix(shape[:-1][same] * np.uint64(3) + shape[1:][same])
    grams = np.concatenate([word, shape, pairs])
    return np.concatenate([row, row, row[1:][same]]), (mix(grams) & np.uint64(DIMENSIONS - 1)).astype(np.int64)


def count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share of texts labelled 1 over its share of those labelled 0."""
    shares = np.full((2, DIMENSIONS), SMOOTHING)
    for features, label in zip(rows, labels, strict=True):
        shares[label, features] += 1
    return np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())


def support_vectors(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the scaled indicators, and the bias after them, by dual coordinate descent on the hinge loss."""
    sign = np.where(labels == 1, 1.0, -1.0)
    bound = PENALTY * np.where(labels == 1, 1, max(1.0, (labels == 1).sum() / max(1, (labels == 0).sum())))
    w, alpha = np.zeros(DIMENSIONS + 1), np.zeros(len(rows))
    scaled = []
    for x in rows:
        values = np.append(scale[x], 1.0)
        scaled.append((np.append(x, DIMENSIONS), values / max(1.0, np.sqrt((values**2).sum()))))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            x, values = scaled[i]
            gradient = sign[i] * (w[x] @ values) - 1
            new = min(max(alpha[i] - gradient / (values @ values), 0), bound[i])
            w[x] += (new - alpha[i]) * sign[i] * values
            alpha[i] = new
    return w


def margins(w: np.ndarray, scale: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Signed distance of texts from the classifier's plane, for texts scaled to length 1."""
    return np.array([(w[x] @ scale[x] + w[-1]) / max(1.0, np.sqrt(scale[x] @ scale[x] + 1)) for x in rows])


def calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into log-odds of label 1, by Newton's method."""
    slope, intercept = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -30, 30)))
        v = p * (1 - p) + 1e-6
        gradient = np.array([((labels - p) * margin).sum() - 1e-2 * slope, (labels - p).sum()])
        hessian = np.array([[(v * margin**2).sum() + 1e-2, (v * margin).sum()], [(v * margin).sum(), v.sum()]])
        step = np.linalg.solve(hessian, gradient)
        slope, intercept = slope + np.clip(step[0], -2, 2), intercept + np.clip(step[1], -2, 2)
    return float(slope), float(intercept)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text (doc_id, text) for quality, learning from labels (doc_id, quality).

    Returns doc_id, held_out (the document's label was not for learning), score from 0 to 1 and
    predicted, which is 1 from a score of 0.3 on. A null or empty text gets the score of no evidence.
    Labels other than 0 and 1 are ignored, and a document labelled twice counts as good if one label says so.
    Repeated rows are scored alike. Other columns are ignored; an empty table gives an empty result. At most
    `rows` labels are learnt from: those whose ids hash lowest.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += [np.frombuffer(x, np.uint32).astype(np.int64) for x in batch.column(0).to_pylist()]
            marks += batch.column(1).to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (zlib.crc32(texts[i]), len(texts[i]), marks[i]))
        texts, label = [texts[i] for i in order], np.array([marks[i] for i in order], int)
        scale = count_ratios(texts, label)
        w = support_vectors(texts, label, scale)
        slope, intercept = calibrate(margins(w, scale, texts), label) if len(texts) else (1.0, 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (scale, w, np.array([slope, intercept]))], names=["scale", "weights", "line"])

    learnt = sparse_rows(training_rows(docs, labels, "quality", rows), run_grams).repartition(1).mapInArrow(fit, "scale binary, weights binary, line binary").first()
    if learnt is None:
        scale, w, slope, intercept = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS + 1), 1.0, 0.0
    else:
        scale, w, (slope, intercept) = (np.frombuffer(x) for x in learnt)
    return score_texts(docs, run_grams, w[:-1] * scale, float(w[-1]), 0.3, scale=scale, slope=float(slope), intercept=float(intercept))


def run_score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/labels.parquet"))
