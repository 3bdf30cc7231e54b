"""Finds nearest vectors along several shifted space-filling curves.

Each curve projects all vectors to a few random directions, shifts them and orders them by their place on a
Hilbert curve, so that vectors close to each other are mostly close in the order. Every order is cut into
ranges that Spark deals out; a query looks into its own range and those next to it, and what it finds on all
curves is merged and ranked by distances between the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Curves, the directions each one projects to, and the bits of a coordinate on it.
CURVES, DIRECTIONS, BITS = 16, 6, 6

#: Ranges of each curve at most, and how many of them on each side of its own a query looks into.
RANGES, REACH = 40, 2

#: Vectors of a range at least, for each neighbour wanted. Small tables have fewer ranges, or one.
SPARE = 4

#: Vectors from which the ranges' borders are taken; every vector is indexed.
SAMPLE = 10_000

#: Vectors of a range that one group holds on average. More vectors make more groups, not larger ones.
GROUP = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2**bits."""
    x = cells.T.astype(np.int64).copy()
    side = 1 << (bits - 1)
    while side > 1:
        low = side - 1
        for axis in x:
            upper = (axis & side) > 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
        side >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> b & 1
    return keys


class Curves:
    """The projections of all curves and the borders of their ranges, fitted to a sample."""

    def __init__(self, sample: np.ndarray, ranges: int = RANGES, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.axes = [np.linalg.qr(rng.normal(size=(size, min(DIRECTIONS, size))))[0] for _ in range(CURVES)]
        self.low, self.step, self.borders = [], [], []
        for axes in self.axes:
            placed = sample @ axes
            spread = np.maximum(np.ptp(placed, axis=0), 1e-12)
            self.low.append(placed.min(axis=0) - rng.uniform(0, 0.25, len(spread)) * spread)
            self.step.append(1.25 * spread / (1 << BITS))
            self.borders.append(np.quantile(self.keys(sample, len(self.borders)), np.arange(1, ranges) / ranges))

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        cells = np.clip((vectors @ self.axes[curve] - self.low[curve]) / self.step[curve], 0, (1 << BITS) - 1)
        return hilbert_keys(cells.astype(np.int64), BITS)

    def ranges(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.borders[curve], self.keys(vectors, curve), "right")


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, its k nearest other vectors: exact distances, ties to the smaller id."""
    squares = (vectors**2).sum(axis=1)
    for low in range(0, len(queries), 256):
        own = queries[low : low + 256]
        rough = squares[None] - 2 * own @ vectors.T + (own**2).sum(axis=1)[:, None]
        rough[query_ids[low : low + 256, None] == ids[None]] = np.inf
        limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for i, row in enumerate(rough):
            near = np.flatnonzero(np.isfinite(row) & (row <= limit[i] + 1e-9 * (1 + squares.max() + (own[i] ** 2).sum())))
            distance = np.sqrt(((vectors[near] - own[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            yield np.full(len(best), query_ids[low + i]), ids[near[best]], distance[best]


def find_nearest(vectors: DataFrame, query_ids: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of each query: query_id, rank from 1, vec_id and score, the Euclidean distance.

    `query_ids` is a condition that tells which vectors are queries; a query is no candidate of its own.
    Ties go to the smaller id. Vectors that are null, zero, of another length than most, without an id, or
    hold null or non-finite numbers take no part. Repeated ids count once, with the largest vector.
    Other columns are ignored; an empty table gives an empty result.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    values = F.col("vector")
    sound = F.size(values) > 0
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.expr(query_ids).alias("is_query"), F.col(vector_col).cast("array<double>").alias("vector"))
    given = given.filter(F.col("id").isNotNull() & values.isNotNull() & sound & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0))
    sizes = given.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    given = given.filter(F.size("vector") == sizes.size).groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query"))
    sample = given.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    rows = len(sample) if len(sample) < SAMPLE else sizes.n
    ranges = min(max(rows // (SPARE * k), 1), RANGES)
    curves = Curves(sample.flatten().to_numpy().reshape(-1, sizes.size), ranges)
    salts = -(-sizes.n // (ranges * GROUP))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, is_query = batch.column(0).to_numpy(), np.asarray(batch.column(2).fill_null(False))
            matrix = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
            asked = np.flatnonzero(is_query)
            for curve in range(CURVES if len(ids) else 0):
                own = curves.ranges(matrix, curve)
                reach = own[asked][:, None] + np.arange(-REACH, REACH + 1)
                row, side = np.nonzero((reach >= 0) & (reach < ranges))
                row, near = np.repeat(asked[row], salts), np.repeat(reach[row, side], salts)
                salt = np.tile(np.arange(salts), len(row) // salts)
                which = np.append(np.arange(len(ids)), row)
                group = (curve * ranges + np.append(own, near)) * salts + np.append(np.mod(ids, salts), salt)
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(np.arange(len(which)) >= len(ids)), pa.array(ids[which]), batch.column(1).take(pa.array(which))], names=["group", "asks", "id", "vector"])

    def search(table: pa.Table) -> pa.Table:
        asks, ids = np.asarray(table["asks"]), table["id"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [*_nearest(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k)] if asks.any() and not asks.all() else []
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    placed = given.select("id", "vector", "is_query").mapInArrow(place, "group long, asks boolean, id long, vector array<double>")
    found = placed.groupBy("group").applyInArrow(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_find_nearest(spark: SparkSession, source: str) -> DataFrame:
    """The 10 nearest of every hundredth vector, among all vectors."""
    return find_nearest(spark.read.parquet(f"{source}/embeddings.parquet"), "vec_id % 100 = 0")
