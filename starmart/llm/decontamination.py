"""Finds benchmark passages in training documents with a distributed positional inverted index.

The index is stored in shards of neighbouring documents. A shard lists, for each of its terms, the
positions at which the term stands. A benchmark passage is a phrase of a few terms: its search starts
from the positions of the term that is rarest in the whole corpus, shifts them to where the phrase
would begin, and keeps those from which each further term, rarest first, stands at its own offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.text import LOWER, TERM_BYTES, chunks, pack, unpack, utf8, word_codes, words

#: Words of a phrase; a benchmark item of fewer words is one phrase.
PHRASE_WORDS = 10

#: Bytes of benchmark text searched for in one pass, and so the bound of what each task is sent.
BLOCK_BYTES = 4 << 20

#: Positions of rarest terms that are followed up at once.
CANDIDATES = 1 << 18

_TERM_MASK = np.uint64((1 << 48) - 1)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 48-bit code for each term and the first term of each row."""
    data = LOWER[data]
    start, end, at = words(data, offsets, TERM_BYTES)
    return word_codes(data, start, end) & _TERM_MASK, at


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard: its documents and their lengths, its terms, and the positions of each term.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                codes, at = _terms(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                position = np.argsort(codes, kind="stable")
                new = np.diff(codes[position], prepend=np.uint64(1 << 63)) != 0
                begin = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid4().hex]), pa.array([batch.column(0)[first:last].to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(at)], pa.list_(pa.int64())), pa.array([pack(codes[position][begin], 6)]), pa.array([pack(np.diff(begin, append=len(codes)), 4)]), pa.array([pack(position, 4)])],
                    names=["shard", "doc_ids", "n_words", "terms", "counts", "positions"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(index, "shard string, doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary")


def _phrases(items: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each phrase its item's row and its terms; a shorter phrase repeats its last term. Also its number of terms."""
    data, offsets = utf8(items["text"])
    codes, at = _terms(data, offsets)
    size = np.diff(at)
    many = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    item = np.repeat(np.arange(len(size)), many)
    first = at[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many)
    terms = np.minimum(size, length)[item]
    if not len(item):
        return item, np.zeros((0, length), np.uint64), terms
    return item, codes[first[:, None] + np.minimum(np.arange(length), terms[:, None] - 1)], terms


def _slots(sorted_terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted term, or -1."""
    if not len(sorted_terms):
        return np.full(wanted.shape, -1)
    at = np.minimum(np.searchsorted(sorted_terms, wanted), len(sorted_terms) - 1)
    return np.where(sorted_terms[at] == wanted, at, -1)


def find_phrases(index: DataFrame, benchmark: pa.Table, length: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Look up all phrases of some benchmark items (item_id, text) in a stored index.

    With `slack` 0, matches are exact. Otherwise it finds phrases whose terms each stand up to that many
    words away from their place. Returns for each document with a match: shard, row (its place in the
    shard), word positions covered by matches, and the ids of the matching items.
    """
    spark = index.sparkSession
    item, terms, sizes = _phrases(benchmark, length)
    vocabulary = np.unique(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for own, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                at = _slots(unpack(own, 6), vocabulary)
                total += np.where(at >= 0, np.append(unpack(counts, 4).astype(np.int64), 0)[at], 0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    frequency = np.zeros(len(vocabulary), np.int64)
    for row in index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[row.term] = row.n
    place = np.searchsorted(vocabulary, terms)
    here = (frequency[place] > 0).all(axis=1) if len(terms) else np.zeros(0, bool)
    item, place, sizes = item[here], place[here], sizes[here]
    rarest = np.argsort(frequency[place], axis=1, kind="stable") if len(place) else place
    item_ids = np.array([str(x) for x in benchmark["item_id"].to_pylist()], object)
    query = spark.sparkContext.broadcast((vocabulary, place, rarest, sizes, item, item_ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, place, rarest, sizes, item, item_ids = query.value
        offsets = np.minimum(rarest, sizes[:, None] - 1) if len(sizes) else rarest

        def match(phrase: np.ndarray, first: np.ndarray, shard: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
            """Phrases and where they begin, from the positions of each one's rarest term."""
            slot, counts, begin, positions, posting = shard
            many = counts[first]
            start = positions[np.arange(many.sum()) + np.repeat(begin[first] - np.cumsum(many) + many, many)] - np.repeat(offsets[phrase, 0], many)
            phrase = np.repeat(phrase, many)
            for k in range(1, rarest.shape[1]):
                least = (slot[place[phrase, rarest[phrase, k]]] << 32) + np.maximum(start + offsets[phrase, k] - slack, 0)
                at = np.minimum(np.searchsorted(posting, least), len(posting) - 1)
                found = (posting[at] >= least) & (posting[at] <= least + 2 * slack)
                phrase, start = phrase[found], start[found]
            return phrase, start

        for batch in batches:
            for shard, n_words, own, counts, positions in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                ends = np.cumsum(n_words)
                slot = _slots(unpack(own, 6), vocabulary)
                counts, positions = unpack(counts, 4).astype(np.int64), unpack(positions, 4).astype(np.int64)
                begin = np.cumsum(counts) - counts
                posting = np.repeat(np.arange(len(counts)) << 32, counts) + positions
                phrase = np.flatnonzero((slot[place] >= 0).all(axis=1)) if len(place) else np.zeros(0, np.int64)
                if not len(phrase):
                    continue
                first = slot[place[phrase, rarest[phrase, 0]]]
                reach = np.cumsum(counts[first]) // CANDIDATES
                parts = [match(phrase[reach == k], first[reach == k], (slot, counts, begin, positions, posting)) for k in np.unique(reach)]
                phrase, start = (np.concatenate(x) for x in zip(*parts, strict=True))
                row = np.searchsorted(ends, start, "right")
                inside = (start >= 0) & (start + sizes[phrase] <= np.append(ends, 0)[row])
                phrase, start, row = phrase[inside], start[inside], row[inside]
                for r in np.unique(row):
                    own_phrases, own_start = phrase[row == r], start[row == r]
                    covered = np.unique(np.concatenate([np.arange(a, a + n) for a, n in set(zip(own_start.tolist(), sizes[own_phrases].tolist(), strict=True))]))
                    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([int(r)]), pa.array([covered - (ends[r] - n_words[r])], pa.list_(pa.int64())), pa.array([sorted(set(item_ids[item[own_phrases]].tolist()))], pa.list_(pa.string()))], names=["shard", "row", "words", "items"])

    return index.select("shard", "n_words", "terms", "counts", "positions").mapInArrow(search, "shard string, row long, words array<long>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Report, for each document, the words that benchmark passages cover and the items they come from.

    A passage is `length` neighbouring words of an item (item_id, text), or the whole of a shorter item.
    The benchmark is searched in blocks of bounded size, each against the whole index. Returns doc_id,
    n_words, n_hit, n_items, items_sha256 (SHA-256 of the item ids, sorted as strings and joined by
    commas) and contaminated.

    Null texts have no words. Items without an id or words match nothing; items that share an id count
    once. Rows without an id keep their null id, and rows that share an id are reported one by one.
    Other columns are ignored; an empty table gives an empty result, an empty benchmark clean documents.
    """
    index = stored(build_index(docs, id_col, text_col), "positional-index")
    items = benchmark.select("item_id", F.col("text").cast("string")).filter("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    hits = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = find_phrases(index, own, length, slack)
        hits = found if hits is None else hits.unionByName(found)
    rows = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc")).select("shard", F.col("row").cast("long"), F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))
    if hits is None:
        hits = index.sparkSession.createDataFrame([], "shard string, row long, words array<long>, items array<string>")
    together: dict[str, Column] = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))) for c in ("words", "items")}
    merged = hits.groupBy("shard", "row").agg(*(v.alias(k) for k, v in together.items()))
    n_hit = F.coalesce(F.size("words"), F.lit(0)).cast("long")
    found_items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(merged, ["shard", "row"], "left").select("doc_id", "n_words", F.when(F.col("words").isNull(), 0).otherwise(n_hit).cast("long").alias("n_hit"), F.size(found_items).cast("long").alias("n_items"), F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"), F.col("words").isNotNull().alias("contaminated"))



def run_find_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 10 words or more of the benchmark, in all documents."""
    return find_contamination(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
