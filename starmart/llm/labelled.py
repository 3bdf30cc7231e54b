"""What the text classifiers share: labelled training rows and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import chunks, utf8

#: Turns some rows' bytes and their offsets into the row and the hashed feature of each of their features.
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int | None = None) -> DataFrame:
    """Texts and labels that may be learnt from: `text` and `label`; with a limit, those whose ids hash lowest."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    if limit:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", F.col("text").cast("string")).join(known, "doc_id").select("text", "label")


def distinct(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per row, ordered by row."""
    both = np.unique(row.astype(np.int64) << 32 | feature.astype(np.int64))
    return both >> 32, both & 0xFFFFFFFF


def score_texts(docs: DataFrame, features: Features, weights: np.ndarray, bias: float, threshold: float, scale: np.ndarray | None = None, slope: float = 1.0, intercept: float = 0.0) -> DataFrame:
    """Logistic score of every text: doc_id, held_out, score and predicted (1 from the threshold on).

    With `scale`, the size of each feature, texts are first brought to length 1.
    """
    used = np.flatnonzero(weights if scale is None else scale)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used], None if scale is None else scale[used] ** 2, len(weights)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, squares, size = model.value
        dense, length, used = np.zeros(size), np.zeros(size), np.zeros(size, bool)
        dense[at], used[at] = values, True
        if squares is not None:
            length[at] = squares
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for first, last in chunks(offsets):
                row, feature = features(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                known = used[feature]
                row, feature = distinct(row[known], feature[known])
                margin = bias + np.bincount(row, dense[feature], minlength=last - first)
                if squares is not None:
                    margin /= np.maximum(1, np.sqrt(1 + np.bincount(row, length[feature], minlength=last - first)))
                own = batch.slice(first, last - first)
                value = 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -500, 500)))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(value), pa.array((value >= threshold).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def sparse_rows(rows: DataFrame, features: Features) -> DataFrame:
    """The distinct features of each training row, as packed 32-bit numbers, with its label."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for first, last in chunks(offsets):
                row, feature = distinct(*features(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]))
                cuts = np.searchsorted(row, np.arange(last - first + 1))
                packed = feature.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()), batch.column(1)[first:last]], names=["features", "label"])

    return rows.mapInArrow(read, "features binary, label int")
