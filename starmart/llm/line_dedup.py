"""Finds lines that an earlier document has too, and keeps the verdicts as one bitmap per document.

Each line is reduced to a 128-bit hash. The hashes are dealt out by range and sorted by hash, document
and position, so that a task reads every place of a line one after the other and needs to remember only
the first document that holds it. Verdicts go back to their documents as positions and become a
compressed bitmap of the lines to keep; texts are never sorted, and are read again only to apply it.

A task first compares the documents it reads together, so of a line that a third of all documents holds
only one place for each batch of documents travels by its hash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import NO_ID

#: Lines whose key is shorter, in code points, are always kept.
MIN_LENGTH = 10

#: Stripped from both ends of a line before it is compared.
BLANKS = b" \t\n\v\f\r"

_PLACES = "part int, high long, low long, doc long, tag long, position int, n_lines int, dropped binary"
_VERDICTS = "doc long, tag long, n_lines int, dropped binary"


def line_key(line: bytes, min_length: int) -> bytes | None:
    """Hash of a line without outer blanks and with A-Z in lower case; None if too short to compare."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_length or not key.isascii() and len(key.decode()) < min_length:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with `doc`, which puts those without an id last, and `tag`, which tells apart texts that share an id."""
    text = F.col(text_col).cast("string")
    own = F.col(id_col).cast("long")
    return docs.select(own.alias("doc_id"), F.coalesce(own, F.lit(int(NO_ID))).alias("doc"), F.xxhash64(text).alias("tag"), text.alias("text"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Which lines of each document to keep: doc, tag, n_lines, n_dropped and keep.

    A text is split at each newline; a null or empty text is one empty line. A line is dropped if a
    document with a smaller id has a line with the same key. `keep` holds a bit for each line, the first
    one highest, compressed by zlib (see `read_bitmap`). Documents without an id come after all others, and
    documents that share an id never drop each other's lines; `tag`, the xxhash64 of the text, tells them
    apart. Equal rows share one bitmap. Other columns are ignored; an empty table gives an empty result.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keys, rows, positions, n_lines = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                lines = (text.as_py() or "").encode().split(b"\n")
                n_lines.append(len(lines))
                for position, line in enumerate(lines):
                    key = line_key(line, min_length)
                    if key is not None:
                        keys.append(key)
                        rows.append(row)
                        positions.append(position)
            row, position = np.array(rows, np.int64), np.array(positions, np.int32)
            first: dict[bytes, int] = {}
            for key, own in zip(keys, doc[row].tolist(), strict=True):
                if own < first.get(key, int(NO_ID) + 1):
                    first[key] = own
            later = doc[row] > np.array([first[key] for key in keys], np.int64)
            cuts = np.searchsorted(row[later], np.arange(len(doc) + 1))
            settled = [position[later][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield places(tag, np.zeros(len(doc), np.int64), doc, tag, None, np.array(n_lines, np.int32), settled)
            open_keys = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)[~later]
            yield places(open_keys[:, 0], open_keys[:, 1], doc[row[~later]], tag[row[~later]], position[~later], None, None)

    def places(high: np.ndarray, low: np.ndarray, doc: np.ndarray, tag: np.ndarray, position: np.ndarray | None, n_lines: np.ndarray | None, dropped: list[bytes] | None) -> pa.RecordBatch:
        part = ((high >> 33) + (1 << 30)) * parts >> 31
        columns = [part.astype(np.int32), high, low, doc, tag]
        rest = [pa.nulls(len(doc), kind) if x is None else pa.array(x, kind) for x, kind in ((position, pa.int32()), (n_lines, pa.int32()), (dropped, pa.binary()))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *rest], names=["part", "high", "low", "doc", "tag", "position", "n_lines", "dropped"])

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, holder = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            yield batch.filter(batch.column("position").is_null()).select(["doc", "tag", "n_lines", "dropped"])
            lines = batch.filter(batch.column("position").is_valid())
            if not lines.num_rows:
                continue
            high, low, doc = (lines.column(x).to_numpy() for x in ("high", "low", "doc"))
            new = np.append(last != (high[0], low[0]), (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            held = np.append(holder, doc[new])[np.cumsum(new)]
            last, holder = (high[-1], low[-1]), held[-1]
            later = doc > held
            position = lines.column("position").to_numpy()[later]
            yield pa.RecordBatch.from_arrays([pa.array(doc[later]), lines.column("tag").filter(pa.array(later)), pa.nulls(len(position), pa.int32()), pa.array([x.tobytes() for x in position], pa.binary())], names=["doc", "tag", "n_lines", "dropped"])

    def to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, n_dropped = [], []
            for n_lines, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped").to_pylist(), strict=True):
                bits = np.ones(n_lines, bool)
                bits[np.frombuffer(b"".join(dropped), np.int32)] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
                n_dropped.append(n_lines - int(bits.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("tag"), batch.column("n_lines"), pa.array(n_dropped, pa.int32()), pa.array(keep, pa.binary())], names=["doc", "tag", "n_lines", "n_dropped", "keep"])

    read_lines = _identified(docs, id_col, text_col).select("doc", "tag", "text").mapInArrow(read, _PLACES)
    ranges = read_lines.repartitionById(parts, "part").sortWithinPartitions("high", "low", "doc", "position")
    verdicts = ranges.mapInArrow(first_places, _VERDICTS).groupBy("doc", "tag").agg(F.max("n_lines").alias("n_lines"), F.collect_list("dropped").alias("dropped"))
    return verdicts.mapInArrow(to_bitmaps, "doc long, tag long, n_lines int, n_dropped int, keep binary")


def read_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """For each line, whether to keep it."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Each document without the lines that an earlier one has: doc_id, n_lines, n_dropped and text.

    The lines that stay are joined by newlines; a text that loses all of them is empty, as is a null text.
    See `keep_bitmaps` for what counts as repeated.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, keep, n_lines, n_dropped in zip(*(batch.column(x).to_pylist() for x in ("text", "keep", "n_lines", "n_dropped")), strict=True):
                text = text or ""
                if n_dropped:
                    text = "\n".join(line for line, kept in zip(text.split("\n"), read_bitmap(keep, n_lines), strict=True) if kept)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_lines").cast(pa.int64()), batch.column("n_dropped").cast(pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    joined = _identified(docs, id_col, text_col).join(keep_bitmaps(docs, id_col, text_col, min_length), ["doc", "tag"])
    return joined.select("doc_id", "text", "keep", "n_lines", "n_dropped").mapInArrow(apply, "doc_id long, n_lines long, n_dropped long, text string")


def run_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """How many lines of each document an earlier one has, and the digest of what is left."""
    left = drop_repeated_lines(spark.read.parquet(f"{source}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
