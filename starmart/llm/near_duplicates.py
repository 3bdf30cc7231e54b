"""Joins documents whose word n-gram sets are nearly equal, by MinHash banding.

Each set is reduced to minima of many hash functions, taken in bands. Sets that agree in all minima of a
band are candidates; the numbers of bands and rows follow from the similarity and the recall asked for.
Candidates are verified on their full sets, never on the minima.

Documents with equal sets travel as one from the start. Candidates form clusters; clusters are compared in
pairs of blocks of bounded size, so a cluster of any size spreads over many tasks, and a task returns one
row for each document and block pair instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.text import SpanHash, chunks, mix, pack, unpack, utf8, word_codes, word_table, words

#: Words of an n-gram; a shorter text is one n-gram.
GRAM_WORDS = 5

#: Jaccard similarity from which two documents are linked, and the share of such links to find at least.
SIMILARITY, RECALL = 0.8, 0.999

#: Minima per band. More make unlike documents meet less often and need more bands.
BAND_ROWS = 6

#: Documents of a cluster that are compared at once.
BLOCK = 1024

#: N-grams that are compared at once.
COLUMNS = 1 << 13

#: Bits of the bitmap that tells which sets may be in a cluster: 4 MB, whatever the input.
MEMBER_BITS = 1 << 25

_WORD_BYTES = word_table(b" \t\n\v\f\r")


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands so that two sets of this similarity share one with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def gram_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, as 40-bit codes end to end, and where each row's begin."""
    start, end, at = words(data, offsets, _WORD_BYTES)
    hashes = SpanHash(word_codes(data, start, end))
    size = np.diff(at)
    many = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    row = np.repeat(np.arange(len(size)), many)
    first = at[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    gram = mix(hashes.spans(first, first + np.minimum(size, length)[row])) >> np.uint64(24)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return gram[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def signatures(docs: DataFrame, id_col: str, text_col: str, length: int, bands: int, rows: int) -> DataFrame:
    """For each document its n-gram set, the set's fingerprint and its band hashes; no bands without n-grams."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                gram, at = gram_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], length)
                full = np.flatnonzero(np.diff(at))
                begin = at[full]
                mixed = mix(gram)
                prints = np.zeros(last - first, np.uint64)
                keys = np.zeros((last - first, bands), np.uint64)
                if len(full):
                    prints[full] = mix(np.add.reduceat(mixed, begin) + np.diff(at)[full].astype(np.uint64))
                    for i, factor in enumerate(factors):
                        band = keys[:, i // rows]
                        band[full] = mix(band[full] + np.minimum.reduceat(mixed * factor, begin) + np.uint64(i))
                sets = [pack(gram[a:b], 5) for a, b in zip(at[:-1], at[1:], strict=True)]
                own = keys.astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(prints.astype(np.int64)), pa.array([own[i] if b > a else own[i, :0] for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True))], pa.list_(pa.int64())), pa.array(sets, pa.binary())], names=["doc_id", "print", "bands", "grams"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(sign, "doc_id long, print long, bands array<long>, grams binary")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): for each node its component's least node.

    Alternates two steps until nothing changes: every node passes its least neighbour on to its larger
    neighbours, then to its smaller ones. Each step keeps at most as many edges as it got.
    """

    def pass_on(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return edges.join(least, "a")

    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = pass_on(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = pass_on(larger.filter("a > b").distinct())
        edges = stored(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _links(grams: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets are similar enough."""
    size = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), size)
    _, code, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = seen[code] > 1
    renumbered = (np.cumsum(seen > 1) - 1)[code[shared]]
    owner = owner[shared]
    order = np.argsort(renumbered, kind="stable")
    renumbered, owner = renumbered[order], owner[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    for low in range(0, int((seen > 1).sum()), COLUMNS):
        a, b = np.searchsorted(renumbered, (low, low + COLUMNS))
        table = np.zeros((len(grams), min(COLUMNS, int(renumbered[b - 1]) - low + 1)), np.float32)
        table[owner[a:b], renumbered[a:b] - low] = 1
        common += table @ table.T
    linked = common >= similarity * (size[:, None] + size[None] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _possible_members(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most sets that are in no cluster before they are shuffled, by a bitmap of fixed size; keep all members."""
    bit = F.pmod("print", F.lit(MEMBER_BITS)) + 1  # these functions count from 1
    marks = np.zeros(MEMBER_BITS // 8, np.uint8)
    for row in members.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        marks[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = sets.sparkSession.sparkContext.broadcast(marks)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.mod(batch.column(0).to_numpy(), MEMBER_BITS)
            yield batch.filter(pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))

    return sets.mapInArrow(keep, "print long, grams binary")


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = GRAM_WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Give each document its class and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of `length`-word n-grams is at least
    `similarity`; words are separated by ASCII white space and compared unchanged. A class holds all
    documents that links connect. Returns doc_id, class_id (the least doc_id of the class) and n_links.

    Equal texts are linked, repeated rows too. Texts of any length are compared whole. A null text or one without words has no links and is a class
    of its own. Rows without an id keep their null id; their class takes another document's id if there is one.
    Other columns are ignored; an empty table gives an empty result.
    """
    bands = bands_for(similarity, recall, BAND_ROWS)
    signed = stored(signatures(docs, id_col, text_col, length, bands, BAND_ROWS), "signatures")
    keys = signed.filter("size(bands) > 0").groupBy("print").agg(F.first("bands").alias("bands")).select("print", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("print").alias("b"), F.max("print").alias("last")).filter("b != last").drop("last")
    clusters = components(stored(keys.join(buckets, "key").select(F.col("print").alias("a"), "b").filter("a != b").distinct(), "candidates"))
    members = clusters.select(F.col("node").alias("print"), F.col("root").alias("cluster")).unionByName(clusters.select(F.col("root").alias("print"), F.col("root").alias("cluster")).distinct())
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # Equal sets become one row in the tasks that read them, so a set with very many copies never gathers in one task.
    distinct = _possible_members(signed.select("print", "grams"), members).groupBy("print").agg(F.first("grams").alias("grams"), F.count("*").alias("copies"))
    sets = distinct.join(members, "print")
    placed = sets.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.select("print", "cluster", "grams", "copies", "blocks", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).withColumn("part", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(parts)))

    def verify(table: pa.Table) -> pa.Table:
        cluster, low, high, own, prints, copies, several = (table[c].to_numpy() for c in ("cluster", "low", "high", "own", "print", "copies", "blocks"))
        order = np.lexsort((prints, high, low, cluster))
        key = np.stack([cluster, low, high])[:, order]
        cuts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        out: list[tuple[np.ndarray, ...]] = []
        for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
            rows = order[a:b]
            linked = _links([unpack(x, 5) for x in table["grams"].take(pa.array(rows)).to_pylist()], similarity)
            if low[rows[0]] != high[rows[0]]:
                linked &= own[rows][:, None] != own[rows][None]
            root, before = np.arange(len(rows)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None], len(rows)).min(axis=1))
            out.append((prints[rows], prints[rows][root], linked @ copies[rows], several[rows]))
        return pa.table(dict(zip(("print", "root", "links", "blocks"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    verified = stored(dealt.groupBy("part").applyInArrow(verify, "print long, root long, links long, blocks long"), "verified")
    parted = verified.filter("blocks > 1 AND print != root").select(F.col("print").alias("a"), F.col("root").alias("b"))
    joined = components(parted).select(F.col("node").alias("print"), F.col("root").alias("joined"))
    links = verified.groupBy("print").agg(F.sum("links").alias("links"), F.min(F.when(F.col("blocks") == 1, F.col("root"))).alias("root")).join(joined, "print", "left").select("print", "links", F.coalesce("joined", "root", "print").alias("root"))
    copies = signed.filter("size(bands) > 0").groupBy("print").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"))
    prints = copies.join(links, "print", "left").select("print", F.coalesce("root", "print").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least")
    classes = prints.groupBy("root").agg(F.min("least").alias("class_id"))
    named = prints.join(classes, "root").select("print", "class_id", "n_links")
    rows = signed.select("doc_id", F.when(F.size("bands") > 0, F.col("print")).alias("print"))
    return rows.join(named, "print", "left").select("doc_id", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def run_link_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near duplicates among all documents: five-word n-grams, similarity 0.8 or more."""
    return link_near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
