"""Mines hard negatives by inner product with cover trees.

Vectors get one more coordinate that brings them all to the same length, so they lie on a sphere and the
inner product with an anchor depends only on the angle between them. Cells around a few centres form the
top of a cover tree; Spark deals out cells, and large ones in several shards, and each shard grows the lower
levels. Every node knows the largest angle between its centre and its vectors, which bounds the inner product
of an anchor with all of them from both sides. A search goes to the node with the best bound first, leaves
out nodes that lie outside its window or can't improve on what it has, and computes leaves exactly.

An anchor starts with what a bounded sample of the vectors offers, so it travels only to shards that can do
better. Positives are found in one pass, and the windows they open are searched in a second one.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256

#: Vectors whose best matches every search starts from; every vector is indexed.
SAMPLE = 8192

#: Cells at most, vectors of a shard on average, and anchors that search a shard together.
CELLS, SHARD, ANCHORS = 256, 8192, 4096

#: Vectors of a leaf at most, unless they are equal, and children of a node. Comparing hundreds of vectors at
#: once costs less than a step down the tree, so leaves are large.
LEAF, FAN = 1024, 16

#: Positives of an anchor, negatives of a positive, and the negatives' least and largest score in percent of the positive's.
POSITIVES, NEGATIVES, LEAST, MOST = 5, 3, 50, 95

_TREE = "shard int, ids binary, labels binary, vectors binary, centres binary, angles binary, spans binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass
class Sphere:
    """Lifts vectors to a sphere of this radius, which no vector is longer than."""

    radius: float

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors from the centre of the sphere."""
        last = np.sqrt(np.maximum(0, 1 - ((vectors / self.radius) ** 2).sum(axis=1)))
        return np.column_stack([vectors / self.radius, last])

    def bounds(self, anchors: np.ndarray, centres: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each anchor with the vectors around each centre."""
        length = np.sqrt((anchors**2).sum(axis=1))[:, None]
        cosine = anchors @ centres[:, :-1].T / np.maximum(length, 1e-300)
        between = np.arccos(np.clip(cosine, -1, 1))
        slack = 1 + 1e-6 * length * self.radius
        low = length * self.radius * np.cos(np.minimum(np.pi, between + angles)) - slack
        return low, length * self.radius * np.cos(np.maximum(0, between - angles)) + slack


def spread_centres(points: np.ndarray, most: int, near: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres far from each other until all points lie within `near`: their rows, and each point's centre and angle."""
    chosen, owner, angle = [0], np.zeros(len(points), np.int64), _angles(points, points[0])
    while len(chosen) < most and angle.max() > near:
        chosen.append(int(angle.argmax()))
        own = _angles(points, points[chosen[-1]])
        closer = own < angle
        owner[closer], angle[closer] = len(chosen) - 1, own[closer]
    return np.array(chosen), owner, angle


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    # The distance is exact for close points, where the cosine isn't.
    return 2 * np.arcsin(np.clip(np.sqrt(((points - centre) ** 2).sum(axis=1)) / 2, 0, 1))


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A cover tree level by level: the order of the points, and each node's centre, angle and span.

    A span is first and last point of the node and its first and last child; a leaf has no children. Children
    cover their parent's points within half its angle, or there are FAN of them.
    """
    order = np.arange(len(points))
    centres, angles, spans = [points[0]], [_angles(points, points[0]).max()], [[0, len(points), 0, 0]]
    at = 0
    while at < len(spans):
        first, last = spans[at][:2]
        if last - first > LEAF and angles[at] > 1e-7:
            own = points[order[first:last]]
            chosen, owner, angle = spread_centres(own, FAN, angles[at] / 2)
            by_owner = np.argsort(owner, kind="stable")
            order[first:last] = order[first:last][by_owner]
            cuts = first + np.searchsorted(owner[by_owner], np.arange(len(chosen) + 1))
            spans[at][2:] = [len(spans), len(spans) + len(chosen)]
            for k, row in enumerate(chosen):
                centres.append(own[row])
                angles.append(angle[owner == k].max())
                spans.append([int(cuts[k]), int(cuts[k + 1]), 0, 0])
        at += 1
    return order, np.array(centres), np.array(angles) + 1e-7, np.array(spans)


class WholeVectors:
    """Integer vectors with exact inner products; through floating point where that is exact too."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.whole, self.floats = vectors, vectors.astype(float)
        self.largest = float(np.abs(self.floats).max(initial=0))

    def against(self, anchor: np.ndarray) -> Callable[[int, int], np.ndarray]:
        """Gives the scores of a span of the vectors with this anchor."""
        floats = anchor.astype(float)
        if self.largest * np.abs(floats).max(initial=0) * len(anchor) < 2**53:
            return lambda first, last: (self.floats[first:last] @ floats).astype(np.int64)
        return lambda first, last: (self.whole[first:last] * anchor).sum(axis=1)


class Best:
    """The best few candidates of a window of scores: higher scores first, then smaller ids."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf, limit: float = -np.inf) -> None:
        self.size, self.low, self.high, self.limit = size, low, high, max(low, limit)
        self.rows: list[tuple[int, int]] = []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.limit) & (scores <= self.high))
        if len(fits):
            fits = fits[np.lexsort((ids[fits], -scores[fits]))[: self.size]]
            found = [(-s, i) for s, i in zip(scores[fits].tolist(), ids[fits].tolist(), strict=True)]
            self.rows = sorted(self.rows + found)[: self.size]
            if len(self.rows) == self.size:
                self.limit = max(self.limit, -self.rows[-1][0])

    def wants(self, low: float, high: float) -> bool:
        return high >= self.limit and low <= self.high


def windows_of(positives: list[dict] | None) -> list[Best]:
    """What an anchor looks for: its positives at first, then the negatives of each positive."""
    if positives is None:
        return [Best(POSITIVES)]
    return [Best(NEGATIVES, -(-LEAST * p["score"] // 100), MOST * p["score"] // 100) for p in positives]


def descend(wanted: list[Best], low: np.ndarray, high: np.ndarray, spans: np.ndarray, leaf) -> None:
    """Visit a tree's nodes by their upper bound; `leaf` gives scores and ids of a span's candidates."""
    waiting = [(-high[0], 0)]
    while waiting:
        _, node = heapq.heappop(waiting)
        asking = [w for w in wanted if w.wants(low[node], high[node])]
        if not asking:
            continue
        first, last, child, end = spans[node]
        if child == end:
            scores, ids = leaf(first, last)
            for w in asking:
                w.add(scores, ids)
        else:
            for k in range(child, end):
                heapq.heappush(waiting, (-high[k], k))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(rows, -1)


def sound_vectors(vectors: DataFrame, anchors: str, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows that take part: id, label, vector (integers) and is_anchor."""
    values = F.col("given")
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("given"), F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"))
    named = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(values, lambda x: F.floor(x * SCALE).cast("long"))
    return named.select("id", "label", whole.alias("vector"), "is_anchor").groupBy("id").agg(F.max(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")


def mine_hard_negatives(vectors: DataFrame, anchors: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: vectors of other labels that score nearly as high.

    `anchors` is a condition that tells which rows are anchors. A score is the inner product with the anchor, of
    components multiplied by 256 and rounded down; higher scores come first, ties by smaller id. An anchor's
    positives are its first 5 other rows of the same label. The negatives of a positive are the first 3 rows of
    other labels whose score is 50 to 95 percent of the positive's. Fewer come back where there are fewer.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows without id
    or label, and vectors that are null, empty, of another length than most, or hold null or non-finite numbers
    take no part. Repeated ids count once, with the largest label and vector. Scores are exact within 64 bits.
    Other columns are ignored; an empty table gives an empty result.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = stored(sound_vectors(vectors, anchors, id_col, vector_col, label_col), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"), F.count_if("is_anchor").alias("anchors")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == sizes.size)
    sphere = Sphere(max(1.0, float(np.sqrt(sizes.norm))) * (1 + 1e-9))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow()
    known_ids, known_labels, known = sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"], len(sample))
    placed, sampled = sphere.place(known), WholeVectors(known)
    centres = placed[spread_centres(placed, min(CELLS, -(-sizes.n // SHARD)))[0]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = sphere.place(_matrix(batch.column("vector"), batch.num_rows)) if batch.num_rows else np.zeros((0, centres.shape[1]))
            cell = (points @ centres.T).argmax(axis=1)
            angle = 2 * np.arcsin(np.clip(np.sqrt(((points - centres[cell]) ** 2).sum(axis=1)) / 2, 0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angle)], names=[*batch.schema.names, "cell", "angle"])

    dealt = stored(rows.mapInArrow(assign, "id long, label long, vector array<long>, is_anchor boolean, cell int, angle double"), "cells")
    cells = dealt.groupBy("cell").agg(F.max("angle").alias("angle"), F.ceil(F.count("*") / SHARD).alias("shards")).orderBy("cell").toArrow()
    cell, angles, shards = (cells[x].to_numpy() for x in ("cell", "angle", "shards"))
    middle, angles, first = centres[cell], angles + 1e-7, np.cumsum(shards) - shards
    #: For each cell its first shard and how many it has; at most CELLS entries.
    layout = F.create_map(*[F.lit(int(x)) for x in np.column_stack([cell, first]).ravel()]), F.create_map(*[F.lit(int(x)) for x in np.column_stack([cell, shards]).ravel()])
    shard = (layout[0][F.col("cell")] + F.pmod(F.xxhash64("id"), layout[1][F.col("cell")])).cast("int")

    def build(table: pa.Table) -> pa.Table:
        own = _matrix(table["vector"], len(table))
        order, centres, angles, spans = grow(sphere.place(own))
        columns = [table["id"].to_numpy()[order], table["label"].to_numpy()[order], own[order], centres, angles, spans]
        return pa.table({"shard": table["shard"][:1], **{name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("ids", "labels", "vectors", "centres", "angles", "spans"), columns, strict=True)}})

    trees = stored(dealt.select(shard.alias("shard"), "id", "label", "vector").groupBy("shard").applyInArrow(build, _TREE), "trees")
    blocks = -(-sizes.anchors // ANCHORS)

    def start(own_id: int, label: int, vector: np.ndarray, positives: list[dict] | None, scores: np.ndarray) -> list[Best]:
        """What to look for, given that the sample's rows are there to be found."""
        wanted = windows_of(positives)
        fits = (known_labels == label) & (known_ids != own_id) if positives is None else known_labels != label
        for w in wanted:
            w.add(scores[fits], known_ids[fits])
            w.rows = []
        return wanted

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), batch.num_rows)
            low, high = sphere.bounds(vectors.astype(float), middle, angles)
            to_row, to_shard, limits = [], [], []
            for row, (own_id, label, positives) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("id", "label", "positives")), strict=True)):
                wanted = start(own_id, label, vectors[row], positives, sampled.against(vectors[row])(0, len(known)))
                for k in range(len(cell)):
                    if any(w.wants(low[row, k], high[row, k]) for w in wanted):
                        to_shard += range(first[k], first[k] + shards[k])
                to_row += [row] * (len(to_shard) - len(to_row))
                limits += [[w.limit for w in wanted]] * (len(to_shard) - len(limits))
            moved = batch.take(pa.array(to_row, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(to_shard, pa.int32()), *moved.columns, pa.array(limits, pa.list_(pa.float64()))], names=["shard", *moved.schema.names, "limits"])

    def search(asked: pa.Table, tree: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(tree):
            ids, labels, spans = (np.frombuffer(tree[x][0].as_py(), np.int64) for x in ("ids", "labels", "spans"))
            vectors = WholeVectors(np.frombuffer(tree["vectors"][0].as_py(), np.int64).reshape(len(ids), -1))
            angles = np.frombuffer(tree["angles"][0].as_py(), float)
            centres = np.frombuffer(tree["centres"][0].as_py(), float).reshape(len(angles), -1)
            own = _matrix(asked["vector"], len(asked))
            low, high = sphere.bounds(own.astype(float), centres, angles)
            spans = spans.reshape(-1, 4).tolist()
            for row, (own_id, label, positives, limits) in enumerate(zip(*(asked[x].to_pylist() for x in ("id", "label", "positives", "limits")), strict=True)):
                wanted = windows_of(positives)
                for w, limit in zip(wanted, limits, strict=True):
                    w.limit = max(w.limit, limit)
                scores = vectors.against(own[row])
                fits = (labels == label) & (ids != own_id) if positives is None else labels != label

                def leaf(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
                    there = fits[first:last]
                    return scores(first, last)[there], ids[first:last][there]

                descend(wanted, low[row], high[row], spans, leaf)
                for w, positive in zip(wanted, positives or [{"id": None, "score": None}], strict=True):
                    found += [(own_id, positive["id"], positive["score"], i, -s) for s, i in w.rows]
        names = [x.split()[0] for x in _FOUND.split(", ")]
        return pa.table({name: pa.array([row[k] for row in found], pa.int64()) for k, name in enumerate(names)})

    def best(asked: DataFrame, size: int) -> DataFrame:
        """Route anchors (id, label, vector, positives) to shards, search them and merge what they find."""
        routed = asked.mapInArrow(route, "shard int, id long, label long, vector array<long>, positives array<struct<id: long, score: long>>, limits array<double>")
        routed = routed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))))
        copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, blocks - 1)).cast("long"))))
        found = routed.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInArrow(search, _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)

    asked = dealt.filter("is_anchor").select("id", "label", "vector")
    none = F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives")
    positives = best(asked.select("*", none), POSITIVES).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    negatives = best(asked.join(stored(positives, "positives"), "id"), NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
