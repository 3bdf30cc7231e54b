"""Removes word passages that an earlier document already has, found by recompression.

Recompression replaces neighbouring symbols by new ones in rounds. In each round a hash of its name
puts every symbol into one of two classes, the same in every task; a symbol of the first class
followed by one of the second becomes one new symbol, and runs of one symbol count as closed. What
happens inside a passage then depends on its own words only, so equal passages have equal interior
symbols in every document. The border that survives most rounds marks a passage: documents that share
a passage share the symbols around that border, which reveals the repeat and is then verified.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.repeats import repeated_windows
from starmart.llm.text import SpanHash, mix, word_codes, word_table, words

#: Words of a window: a passage counts as repeated from this length on.
WINDOW_WORDS = 13

#: Rounds of recompression. A border that survives them is settled by 2**(rounds - 1) words to each side.
ROUNDS = 3

_WORD_BYTES = word_table(b" \t\n\v\f\r")


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, at = words(data, offsets, _WORD_BYTES)
    return word_codes(data, start, end), at


def surviving_rounds(codes: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """For the border before each unit, how many rounds it survives."""
    survived = np.zeros(len(codes), np.uint64)
    begin, name = np.arange(len(codes)), codes
    for step in range(rounds):
        right = mix(name + np.uint64(step + 1)) >> np.uint64(63) == 1
        joined = np.zeros(len(name), bool)
        joined[1:] = ~right[:-1] & right[1:]
        in_run = np.zeros(len(name), bool)
        in_run[1:] = name[1:] == name[:-1]
        survived[begin[~joined & ~in_run]] += 1
        pair = np.flatnonzero(joined)
        name = name.copy()
        name[pair - 1] = mix(name[pair - 1] * np.uint64(3) + name[pair])
        begin, name = begin[~joined], name[~joined]
    return survived


def _rank(codes: np.ndarray, hashes: SpanHash, context: int) -> np.ndarray:
    """The border in the middle of each span: those that survive most rounds come first, then by hash."""
    order = mix(hashes.every(context)) >> np.uint64(2)
    survived = surviving_rounds(codes)[context // 2 :][: len(order)]
    return (np.uint64(ROUNDS) - survived) << np.uint64(62) | order


def _kept(rows: pa.Table, at: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    removed = np.add.reduceat(np.append(covered, False).astype(np.int64), at[:-1]) * (np.diff(at) > 0)
    digests = []
    for i, text in enumerate(rows[1].to_pylist()):
        kept = (text or "").encode().split()
        if removed[i]:
            kept = compress(kept, ~covered[at[i] : at[i + 1]])
        digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
    return pa.RecordBatch.from_arrays([rows[0].combine_chunks(), pa.array(np.diff(at)), pa.array(removed), pa.array(digests)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Count and digest what is left of each text without the passages that an earlier document has.

    Words are separated by ASCII white space and compared unchanged. A word goes if a window of
    `window` words covers it that also starts in a document with a smaller id. Windows are judged on
    the texts as they are, so it doesn't matter which repeats go first. Returns for each row doc_id,
    n_words, n_removed and kept_sha256, the SHA-256 of the words left, joined by single spaces.

    A null or empty text has no words. Rows without an id come last and keep their null id; rows that
    share an id leave each other alone. Other columns are ignored; an empty table gives an empty result.
    """
    context = 2**ROUNDS
    if window < context:
        raise ValueError(f"a window needs {context} words or more")
    return repeated_windows(docs, id_col, text_col, length=window, context=context, units=_word_units, rank=_rank, finish=_kept, schema="doc_id long, n_words long, n_removed long, kept_sha256 string")


def run_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Repeated passages of 13 words or more, over all documents."""
    return drop_repeated_passages(spark.read.parquet(f"{source}/documents.parquet"))
