"""Exact search for windows of a fixed length that also start in an earlier document.

Each window is filed under an anchor that its own content determines, so equal windows agree on
their anchor wherever they occur. The search then runs in three exchanges of compact arrays:

1. Neighbouring windows with the same anchor travel as one entry, which holds a fingerprint of the
   anchor and one of the whole stretch that the windows cover. An anchor that only one document has
   rules out all its windows. A stretch that an earlier document has too settles them all as repeats.
2. What is left are stretches that share their anchor with a different stretch: the edges of
   repeats. Their text travels by anchor to a function that compares their windows. Where there is no
   such function, or an anchor has very many different stretches, the windows travel one by one,
   spread over all tasks, and are settled by their own fingerprints.
3. The settled windows return to their documents.

Each task first settles what its own documents decide, so a passage that a third of all documents
holds leaves a task once. Fingerprints that decide on a removal have 64 bits or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import NO_ID, SpanHash, chunks, ids, mix, pack, unpack, utf8

#: Turns the bytes of some rows and their offsets into codes of units and the offsets of the rows in units.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Ranks the span of `context` units at each start, by its content alone; the least rank of a window is its anchor.
Rank = Callable[[np.ndarray, SpanHash, int], np.ndarray]

#: Makes result rows of some rows (id, text), the offsets of their units and which units are repeats.
Finish = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]

#: Gets stretches of text end to end and the starts of all windows in them; names equal windows alike.
SameWindows = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

#: Bytes of text in one part, on average.
PART_BYTES = 1 << 26

#: An anchor with more different stretches than this in one part is settled by window fingerprints.
CROWDED = 2000

_ENTRIES = "part int, kind int, text binary, key binary, stretch binary, doc binary, tag binary, start binary, count binary"
_SETTLED, _STRETCH, _WINDOW, _TEXT = 0, 1, 2, 3
#: Bytes of each number; a count has as many more as the largest one in its row needs.
_WIDTHS = {"key": 6, "stretch": 6, "doc": 8, "tag": 2, "start": 5, "count": 1}


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, end to end."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _write(kind: int, part: np.ndarray, text: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part, holding its entries ordered by document; text: bytes, and start and size of each entry's."""
    if not len(part):
        return
    order = np.lexsort((columns["start"], columns["tag"], columns["doc"], part))
    part = part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
    out: dict[str, list] = {"part": part[cuts].tolist(), "kind": [kind] * len(cuts)}
    sorted_columns = {k: v[order] for k, v in columns.items()}
    for name, width in _WIDTHS.items():
        values = sorted_columns.get(name)
        out[name] = []
        for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True):
            if values is None:
                out[name].append(b"")
            else:
                piece = values[a:b].astype(np.uint64)
                if name == "count":
                    width = max(-(-int(piece.max()).bit_length() // 8), 1)
                out[name].append(pack(np.diff(piece, prepend=np.uint64(0)) if name == "doc" else piece, width))
    out["text"] = [b""] * len(cuts)
    if text:
        data, begin, size = text[0], text[1][order], text[2][order]
        out["text"] = [data[_ranges(begin[a:b], size[a:b])].tobytes() for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(out[x.name], x.type) for x in _SCHEMA], schema=_SCHEMA)


_SCHEMA = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("text", pa.binary()), *((k, pa.binary()) for k in _WIDTHS)])


def _read(table: pa.Table, kind: int) -> dict[str, np.ndarray]:
    rows = table.filter(pc.equal(table["kind"], kind))
    out = {}
    for name, width in _WIDTHS.items():
        widths = [len(x) * _WIDTHS["start"] // len(y) if name == "count" and y else width for x, y in zip(rows[name].to_pylist(), rows["start"].to_pylist(), strict=True)]
        pieces = [unpack(x, w) for x, w in zip(rows[name].to_pylist(), widths, strict=True)]
        if name == "doc":
            pieces = [np.cumsum(x, dtype=np.uint64) for x in pieces]
        out[name] = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
    out["doc"] = out["doc"].astype(np.int64)
    return out


def _take(entries: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[which] for k, v in entries.items() if len(v) == len(entries["doc"])}


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry of an earlier document has too."""
    if not len(key):
        return np.zeros(0, bool)
    order = np.lexsort((doc, key))
    new = np.diff(key[order], prepend=key[order[0]] ^ np.uint64(1)) != 0
    first = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.empty(len(key), bool)
    out[order] = doc[order] > first
    return out


def _anchors(rank: np.ndarray, candidates: int) -> np.ndarray:
    """For each window, the position of the least rank among its candidates, the leftmost if equal."""
    value, place, span = rank, np.arange(len(rank), dtype=np.int32), 1
    while span < candidates:
        step = min(span, candidates - span)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = np.where(right, value[step:], value[:-step])
        span += step
    return place


def _tags(hashes: SpanHash, offsets: np.ndarray) -> np.ndarray:
    """Tells apart rows that share a document id."""
    return mix(hashes.spans(offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64)) >> np.uint64(48)


def _doc_part(doc: np.ndarray, parts: int) -> np.ndarray:
    return np.mod(doc, parts).astype(np.int64)


def _key_part(key: np.ndarray, parts: int) -> np.ndarray:
    return (mix(key) % np.uint64(parts)).astype(np.int64)


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, *, length: int, context: int, units: Units, rank: Rank, finish: Finish, schema: str, same_windows: SameWindows | None = None, parts: int | None = None) -> DataFrame:
    """Find the units of each document that a window of `length` units covers if an earlier document has it too.

    A window is `length` neighbouring units of one row; earlier means a smaller id. Rows without an
    id come after all others; rows that share an id never make each other repeats, and equal rows
    get equal results. Null texts have no units.

    `same_windows` may compare windows by their text where units are bytes.
    `finish` makes the rows of the result, which have the columns of `schema`.
    `parts` is how many parts the texts and fingerprints are dealt into; a part is handled by one task in one
    piece. By default their number grows with the texts, so that a part holds PART_BYTES of them or less, and
    there are at least three for every two shuffle partitions of the session.
    """
    if not parts:
        size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
        parts = max(3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2, size // PART_BYTES) + 1
    candidates = length - context + 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            doc_ids = ids(batch.column(0))
            for first, last in chunks(offsets):
                codes, at = units(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                if len(codes) < length:
                    continue
                hashes = SpanHash(codes)
                place = _anchors(rank(codes, hashes, context), candidates)
                row = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(at))[: len(place)]
                whole = np.arange(len(place)) + length <= at[1:][row]
                new = whole.copy()
                new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
                start = np.flatnonzero(new)
                if not len(start):
                    continue
                count = np.diff(np.append(np.flatnonzero(new[whole]), np.count_nonzero(whole)))
                anchor = place[start]
                key = mix(hashes.spans(anchor, anchor + context))
                stretch = mix(hashes.spans(start, start + count - 1 + length) + mix((anchor - start) * max(candidates + 1, 256) + count))
                entry = {"key": key & np.uint64((1 << 48) - 1), "stretch": stretch & np.uint64((1 << 48) - 1), "doc": doc_ids[first:last][row[start]], "tag": _tags(hashes, at)[row[start]], "start": start - at[row[start]], "count": count}
                later = _later(mix(key) ^ stretch, entry["doc"])
                done = _take(entry, later)
                yield from _write(_SETTLED, _key_part(done["doc"].astype(np.uint64), parts), **{k: done[k] for k in ("doc", "tag", "start", "count")})
                yield from _write(_STRETCH, _key_part(entry["key"][~later], parts), **_take(entry, ~later))

    def to_docs(kind: int, entries: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield from _write(kind, _doc_part(entries["doc"], parts), **{k: entries[k] for k in (*(["key"] if kind == _TEXT else []), "doc", "tag", "start", "count")})

    def match_stretches(table: pa.Table) -> pa.Table:
        out = list(to_docs(_SETTLED, _read(table, _SETTLED)))
        entries = _read(table, _STRETCH)
        if len(entries["doc"]):
            order = np.lexsort((entries["doc"], entries["stretch"], entries["key"]))
            entries = _take(entries, order)
            key, stretch, doc = entries["key"], entries["stretch"], entries["doc"]
            new_key = np.diff(key, prepend=key[0] ^ np.uint64(1)) != 0
            new = new_key | (np.diff(stretch, prepend=stretch[0]) != 0)
            later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
            group = np.cumsum(new_key) - 1
            heads = np.flatnonzero(new_key)
            several = (np.add.reduceat(new.astype(np.int64), heads) > 1) & (np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads))
            out += to_docs(_SETTLED, _take(entries, later))
            unsettled = ~later & several[group]
            crowded = (np.add.reduceat(unsettled.astype(np.int64), heads) > CROWDED)[group] if same_windows else unsettled
            out += to_docs(_WINDOW, _take(entries, unsettled & crowded))
            out += to_docs(_TEXT, _take(entries, unsettled & ~crowded))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    def locate(table: pa.Table, entries: dict[str, np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, SpanHash, np.ndarray]]:
        """Chunks of the rows of a part, and for each row the range of its entries, which are ordered."""
        data, offsets = utf8(table[table.column_names[1]])
        doc_ids = ids(table[table.column_names[0]])
        entry_row = mix(entries["doc"].astype(np.uint64)) ^ entries["tag"]
        order = np.argsort(entry_row, kind="stable")
        entry_row = entry_row[order]
        for first, last in chunks(offsets):
            codes, at = units(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            hashes = SpanHash(codes)
            row = mix(doc_ids[first:last].astype(np.uint64)) ^ _tags(hashes, at)
            low, high = np.searchsorted(entry_row, row, "left"), np.searchsorted(entry_row, row, "right")
            which = np.repeat(np.arange(last - first), high - low)
            found = order[_ranges(low, high - low)]
            yield first, last, doc_ids[first:last], at, which, found, hashes, _tags(hashes, at)

    def windows(rows: pa.Table, table: pa.Table) -> pa.Table:
        done = _read(table, _SETTLED)
        out = list(_write(_SETTLED, _key_part(done["doc"].astype(np.uint64), parts), **{k: done[k] for k in ("doc", "tag", "start", "count")}))
        entries = _read(table, _TEXT)
        if len(entries["doc"]):
            data, offsets = utf8(rows[1])
            for first, _, _, at, which, found, _, _ in locate(rows, entries):
                entry = _take(entries, found)
                size = entry["count"].astype(np.int64) - 1 + length
                out += _write(_TEXT, _key_part(entry["key"], parts), (data, offsets[first] + at[which] + entry["start"].astype(np.int64), size), **{k: entry[k] for k in ("doc", "tag", "start", "count")})
        entries = _read(table, _WINDOW)
        if len(entries["doc"]):
            for _, _, doc_ids, at, which, found, hashes, tags in locate(rows, entries):
                count = entries["count"][found].astype(np.int64)
                start = _ranges(entries["start"][found].astype(np.int64), count)
                row = np.repeat(which, count)
                at_unit = at[row] + start
                key = mix(hashes.spans(at_unit, at_unit + length))
                more = mix(key + np.uint64(length)) ^ hashes.spans(at_unit, at_unit + length // 2)
                entry = {"key": key & np.uint64((1 << 48) - 1), "stretch": more & np.uint64((1 << 48) - 1), "doc": doc_ids[row], "tag": tags[row], "start": start, "count": np.ones(len(start), np.int64)}
                later = _later(key, entry["doc"])
                done = _take(entry, later)
                out += _write(_SETTLED, _key_part(done["doc"].astype(np.uint64), parts), **{k: done[k] for k in ("doc", "tag", "start", "count")})
                out += _write(_WINDOW, _key_part(entry["key"][~later], parts), **_take(entry, ~later))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    def match_windows(table: pa.Table) -> pa.Table:
        out = list(to_docs(_SETTLED, _read(table, _SETTLED)))
        entries = _read(table, _WINDOW)
        if len(entries["doc"]):
            both = mix(entries["key"]) ^ entries["stretch"]
            out += to_docs(_SETTLED, _take(entries, _later(both, entries["doc"])))
        entries = _read(table, _TEXT)
        if same_windows and len(entries["doc"]):
            data = np.frombuffer(b"".join(table.filter(pc.equal(table["kind"], _TEXT))["text"].to_pylist()), np.uint8)
            count = entries["count"].astype(np.int64)
            size = count - 1 + length
            name = same_windows(data, _ranges(np.cumsum(size) - size, count), length)
            window = {k: np.repeat(entries[k], count) for k in ("doc", "tag")} | {"start": _ranges(entries["start"].astype(np.int64), count), "count": np.ones(len(name), np.uint64)}
            out += to_docs(_SETTLED, _take(window, _later(name, window["doc"])))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    def gather(rows: pa.Table, table: pa.Table) -> pa.Table:
        entries = _read(table, _SETTLED)
        out = []
        for first, last, _, at, which, found, _, _ in locate(rows, entries):
            edges = np.zeros(at[-1] + 1, np.int32)
            start = at[which] + entries["start"][found].astype(np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + entries["count"][found].astype(np.int64) - 1 + length, -1)
            out.append(finish(rows.slice(first, last - first), at, np.cumsum(edges[:-1]) > 0))
        return pa.Table.from_batches(out)

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    dealt = texts.withColumn("part", F.pmod(F.coalesce(F.col(id_col), F.lit(int(NO_ID))), F.lit(parts)).cast("int"))
    by_doc = lambda: dealt.groupBy("part")
    found = texts.mapInArrow(stretches, _ENTRIES).groupBy("part").applyInArrow(match_stretches, _ENTRIES)
    open_windows = by_doc().cogroup(found.groupBy("part")).applyInArrow(windows, _ENTRIES)
    settled = open_windows.groupBy("part").applyInArrow(match_windows, _ENTRIES)
    return by_doc().cogroup(settled.groupBy("part")).applyInArrow(gather, schema)
