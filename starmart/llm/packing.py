"""Packs tokenised documents into training sequences of several context sizes.

Each context size, a power of two, has a tier. A long document fills whole windows of the longest tier;
what remains of it, and every shorter document, is routed to the smallest tier that holds it. Tiers are
packed from the longest down: a piece of the tier opens a window of its size, and the gap behind it is
filled with the largest pieces of the shorter tiers that fit, cutting one only where none does. What the
long windows leave over is packed at the shorter size. Sequences of one size and of similar attention cost
are then spread over step groups, so that the groups of a training step cost about the same.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmart.llm.text import chunks, utf8, word_table

#: Tokens of the longest context; a power of two.
MAX_TOKENS = 1024

#: Tokens of the shortest tier; only a task's last few tokens go to shorter contexts.
LEAST_TIER = 128

#: Sequences that one training step takes together.
STEP_SEQUENCES = 32

#: Id that ends each document.
END_ID = 0

#: Characters of known words that a task remembers at most.
KNOWN_CHARACTERS = 1 << 23

# Lead bytes of the characters beyond ASCII that some Unicode version counts as blank or as a format character.
_BLANK_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, 0xEF])
_BLANKS = np.array([0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), *range(0x2028, 0x2030), *range(0x205F, 0x2070), 0x3000, 0xFEFF])

_SOLID = word_table(b"\t\n\v\f\r\x1c\x1d\x1e\x1f ")
_SPACES = ~word_table(b" \n")
_MARKS = ~word_table(b".,!?")
_LETTERS = ~word_table(bytes(range(0x61, 0x7B)))
# Second bytes of à to ÿ, without the division sign; their first byte is 0xC3.
_ACCENTED = ~word_table(bytes([*range(0xA0, 0xB7), *range(0xB8, 0xC0)]))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the words of UTF-8 texts; a word ends where the next one starts.

    No token of a byte-level BPE reaches across these places, so each word can be encoded on its own: before
    a mark that follows a letter, and around a single blank between two characters that no Unicode version
    counts as blank.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    solid = _SOLID[data]
    leads = np.flatnonzero(_BLANK_LEADS[data])
    first, second, third = (data[np.minimum(leads + i, len(data) - 1)].astype(np.int64) & 0x3F for i in range(3))
    code = np.where(data[leads] == 0xC2, 0x80 | second, (first & 0xF) << 12 | second << 6 | third)
    blank = leads[np.isin(code, _BLANKS)]
    # A blank of two bytes also takes the byte behind it, so at most a cut is left out there.
    for i in range(3):
        solid[np.minimum(blank + i, len(data) - 1)] = False
    single = np.flatnonzero(_SPACES[data[1:-1]] & solid[:-2] & solid[2:] & ~starts[1:-2] & ~starts[2:-1]) + 1
    letter = _LETTERS[data]
    letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
    starts[1:-1] |= _MARKS[data[1:]] & letter[:-1]
    starts[single] = True
    starts[single[data[single] == 0x0A] + 1] = True
    return np.flatnonzero(starts[:-1])


class WordEncoder:
    """Token ids of texts by a byte-level BPE, encoding each word only when it is new."""

    def __init__(self, tokenizer_path: str) -> None:
        # Spark runs a worker on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit numbers, followed by END_ID."""
        return self.encode_utf8(*utf8(pa.array(texts, pa.large_string())))

    def encode_utf8(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The same for texts that lie one behind the other in UTF-8."""
        starts = word_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        encoded = self._encode_words(words.dictionary.to_pylist())
        vocabulary = np.frombuffer(b"".join(encoded), "<u4")
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // vocabulary.itemsize
        word = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[word]))
        shift = (np.cumsum(lengths) - lengths)[word] - ends[:-1]
        ids = vocabulary[np.repeat(shift, lengths[word]) + np.arange(ends[-1])]
        text_ends = ends[np.searchsorted(starts, offsets[1:])]
        ids = np.insert(ids, text_ends, END_ID)
        return [ids[first:last] for first, last in pairwise([0, *(text_ends + np.arange(1, len(offsets))).tolist()])]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if self._characters > KNOWN_CHARACTERS:
            self._known, self._characters = {}, 0
        new = [word for word in words if word not in self._known]
        for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = array("I", encoded.ids).tobytes()
        self._characters += sum(map(len, new))
        return [self._known[word] for word in words]


@cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for each vocabulary file and worker."""
    return WordEncoder(tokenizer_path)


@dataclass(order=True)
class _Piece:
    length: int
    start: int
    row: int
    doc_id: int | None
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        rest = _Piece(self.length - length, self.start + length, self.row, self.doc_id, self.doc_tokens, self.ids[length:])
        return _Piece(length, self.start, self.row, self.doc_id, self.doc_tokens, self.ids[:length]), rest


def _key(piece: _Piece) -> int:
    return piece.length


class Tiers:
    """Waiting pieces, by the context size that holds them; each tier is ordered by length."""

    def __init__(self, longest: int) -> None:
        self.sizes = [longest]
        while self.sizes[-1] > min(longest, LEAST_TIER):
            self.sizes.append(self.sizes[-1] // 2)
        self.waiting: dict[int, list[_Piece]] = {size: [] for size in self.sizes}

    def route(self, piece: _Piece) -> None:
        """Put a piece into the smallest tier that holds it."""
        insort(self.waiting[min(size for size in self.sizes if size >= piece.length)], piece, key=_key)

    def tokens(self, longest: int) -> int:
        """Tokens that wait in the tiers up to this size."""
        return sum(piece.length for size in self.sizes if size <= longest for piece in self.waiting[size])

    def _take(self, gap: int, longest: int) -> _Piece:
        """The largest piece that fits into a gap, from the tiers up to this size; if none does, a piece cut to fit."""
        tiers = [self.waiting[size] for size in self.sizes if size <= longest and self.waiting[size]]
        for tier in tiers:
            if at := bisect_right(tier, gap, key=_key):
                return tier.pop(at - 1)
        piece, rest = tiers[-1].pop(0).cut(gap)
        self.route(rest)
        return piece

    def fill(self, size: int, longest: int) -> list[_Piece]:
        """A sequence of exactly this size from the tiers up to `longest`, which must hold enough."""
        taken, gap = [], size
        while gap:
            taken.append(self._take(gap, longest))
            gap -= taken[-1].length
        return taken

    def full_windows(self) -> Iterator[list[_Piece]]:
        """Pack each tier, the longest first, as long as it has pieces to open a window and enough to fill it."""
        for size in self.sizes:
            tokens = self.tokens(size)
            while self.waiting[size] and tokens >= size:
                tokens -= size
                yield self.fill(size, size)

    def rest(self) -> Iterator[list[_Piece]]:
        """Empty all tiers into contexts of falling powers of two, which leaves nothing to pad."""
        tokens = self.tokens(self.sizes[0])
        while tokens:
            size = min(self.sizes[0], 1 << (tokens.bit_length() - 1))
            tokens -= size
            yield self.fill(size, self.sizes[0])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pack every document into sequences of up to `max_tokens` tokens without padding.

    A document is its token ids and one END_ID; a null or empty text is that id alone. Each id lies in
    exactly one piece. Each sequence fills its context size, a power of two, so nothing is padded. Tasks pack
    what they read and keep pieces that can't fill a window yet for the next texts.

    Texts may be of any length: each is encoded whole, and the windows it fills are written before the next
    texts are read.

    Returns for each piece doc_id, start (ids of the document before it), length, ids_crc32 (of the ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id, offset in the sequence, context_size and
    step_group. Rows without an id keep their null id; rows that share an id are packed as documents of
    their own. Other columns are ignored; an empty table gives an empty result.
    """
    if max_tokens & (max_tokens - 1) or max_tokens < 1:
        raise ValueError("max_tokens must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        base = TaskContext.get().partitionId() << 40
        tiers = Tiers(max_tokens)
        made = groups = 0

        def write(sequences: list[list[_Piece]]) -> pa.RecordBatch:
            nonlocal made, groups
            sequences.sort(key=lambda s: (-sum(p.length for p in s), -sum(p.length**2 for p in s)))
            n_groups = -(-len(sequences) // STEP_SEQUENCES)
            rows = []
            for i, sequence in enumerate(sequences):
                turn, place = divmod(i, n_groups)
                group = base + groups + (place if turn % 2 == 0 else n_groups - 1 - place)
                offset, size = 0, sum(p.length for p in sequence)
                for p in sequence:
                    rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids.tobytes()), p.doc_tokens, base + made + i, offset, size, group))
                    offset += p.length
            made += len(sequences)
            groups += n_groups
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=names)

        row = 0
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                sequences = []
                encoded = encoder.encode_utf8(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                for doc_id, ids in zip(batch.column(0).slice(first, last - first).to_pylist(), encoded, strict=True):
                    whole = len(ids) - len(ids) % max_tokens
                    sequences += ([_Piece(max_tokens, at, row, doc_id, len(ids), ids[at : at + max_tokens])] for at in range(0, whole, max_tokens))
                    if whole < len(ids):
                        tiers.route(_Piece(len(ids) - whole, whole, row, doc_id, len(ids), ids[whole:].copy()))
                    row += 1
                sequences += tiers.full_windows()
                if sequences:
                    yield write(sequences)
        if sequences := [*tiers.rest()]:
            yield write(sequences)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step_group"]
    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(pack, ", ".join(f"{x} long" for x in names))


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), default_tokenizer())
