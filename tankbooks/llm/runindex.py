"""Byte-level substring deduplication with a run-length compressed index.

Windows of equal text choose the same anchor: their smallest k-gram hash.  Runs of
windows with one anchor form segments, and equal segments at later places are
repeats as a whole.  What is left are segments that share an anchor but differ, at
the edges of repeats.  Their text goes to one bucket per anchor, which builds a
Burrows-Wheeler transform, keeps the suffix-array samples at the ends of its runs,
and streams through the text with them: within a run, the longest match of a byte
follows from that of the byte before, so only the runs' ends are ever compared.
Matches of the window's length or more mark the repeats.

A common line can have more such segments than one index should hold.  The windows of
its anchor are then dealt by their own hashes, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tankbooks.llm import postings
from tankbooks.llm.textarrays import covered, mixed, raw, rolling, slices

GRAM = 40  #: bytes of an anchor; long enough that texts rarely share one by chance
AT_ONCE = 2_000_000  #: bytes of text that one index is built over, and most bytes of one anchor in it
PART = 64  #: most windows in a segment
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
SEGMENT = {"anchor": np.uint32, "text": np.uint64, "doc": np.int64, "at": np.int32, "windows": np.uint8}
SPAN = {"doc": np.int64, "at": np.int32, "windows": np.uint8, "anchor": np.uint32}
WINDOW = {"window_hash": np.uint64, "window_doc": np.int64, "window_at": np.int32}
COMMON = np.uint32(2)  #: instead of an anchor with more than AT_ONCE bytes; the others are odd


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def segments(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, start, windows, anchor, text hash, and
    whether the anchor occurs twice in them, so that they may hold repeats of their own."""
    if len(data) < window:
        return {name: np.empty(0, np.int64) for name in ("text", "start", "windows", "anchor", "hash", "twice")}
    values = BYTES[data]
    grams = rolling(values, GRAM)
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64(127)
    width = window - GRAM + 1
    low = _smallest((grams & ~np.uint64(127)) | place, width)
    high = _smallest((grams & ~np.uint64(127)) | (np.uint64(127) - place), width)
    anchor = low >> np.uint64(7)
    twice = (low & np.uint64(127)) != np.uint64(127) - (high & np.uint64(127))
    whole = rolling(values, window)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(whole)]
    at = np.arange(len(whole))
    inside = at + window <= offsets[text + 1]
    opens = inside.copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.maximum.accumulate(np.where(opens, at, 0))
    long = np.zeros(len(at), bool)
    long[at - first >= width] = True
    opens |= inside & ((at - first) % PART == 0)
    start = np.flatnonzero(opens)
    ends = np.append(start[1:], len(at)) if len(start) else start
    end = np.minimum(ends, offsets[text[start] + 1] - window + 1)
    count = np.concatenate([[0], np.cumsum(twice | long)])
    hashed = mixed(whole[start] + mixed(whole[end - 1] + (end - start).astype(np.uint64)))
    return {
        "text": text[start], "start": start, "windows": end - start, "anchor": anchor[start],
        "hash": hashed, "twice": count[end] > count[start],
    }


def suffix_array(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling.  ``left`` is the distance to the end of each
    one's string, where a 0 stands; strings that are equal to the end keep their order."""
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
    key = np.zeros(len(symbols), np.uint64)
    for i in range(8):
        reached = padded[i : i + len(symbols)] if i == 0 else np.where(left >= i, padded[i : i + len(symbols)], 0)
        key = (key << np.uint64(8)) | reached.astype(np.uint64)
    size, longest = 8, int(left.max(initial=0)) + 1
    while True:
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=key[order[:1]]) != 0
        if size >= longest or new[1:].all():
            return order
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64) + np.uint64(1)
        after = np.minimum(np.arange(len(key)) + size, len(key) - 1)
        key = (rank << np.uint64(32)) | np.where(left >= size, rank[after], 0)
        size *= 2


def _common(symbols: np.ndarray, one: np.ndarray, other: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the common prefixes of pairs of suffixes, up to the ends of their strings."""
    length = np.zeros(len(one), np.int64)
    open_ = np.arange(len(one))
    for step in range(limit):
        a = symbols[one[open_] + step]
        open_ = open_[(a == symbols[other[open_] + step]) & (a > 0)]
        if not len(open_):
            break
        length[open_] += 1
    return length


def long_matches(symbols: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, another one next to it in order, and whether they share ``window`` bytes.

    Only the samples at run ends of the transform are kept from the suffix array.
    """
    order = suffix_array(symbols, left)
    before = symbols[order - 1]
    before[order == 0] = 0
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    sampled, neighbour = order[ends], order[ends - 1]
    first = order[0]
    del order, before
    match, length, known = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64), np.zeros(len(symbols), bool)
    match[sampled], known[sampled], known[first] = neighbour, True, True
    match[first] = first
    length[sampled] = _common(symbols, sampled, neighbour, int(left.max(initial=0)) + 1)
    at = np.arange(len(symbols))
    sample = np.maximum.accumulate(np.where(known, at, 0))
    return match[sample] + at - sample, length[sample] - (at - sample) >= window


def repeated_starts(symbols: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """Starts of windows that also start earlier in the joined strings."""
    match, is_long = long_matches(symbols, left, window)
    top = np.where(is_long, match, np.arange(len(symbols)))
    while True:  # each step doubles the way towards the first suffix of the group
        higher = top[top]
        if (higher == top).all():
            break
        top = higher
    earliest = np.full(len(symbols), len(symbols))
    np.minimum.at(earliest, top, np.arange(len(symbols)))
    return np.flatnonzero(earliest[top] < np.arange(len(symbols)))


def hashed_windows(texts: list[bytes], doc: np.ndarray, at: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Hash and place of every window of texts that start at the given places; no hash is 0."""
    data, offsets = raw(pa.array(texts, pa.large_binary()))
    hashes = rolling(BYTES[data], window)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(hashes)]
    start = np.arange(len(hashes))
    inside = start + window <= offsets[text + 1]
    text, start = text[inside], start[inside]
    place = at[text] + start - offsets[text]
    return {"window_hash": hashes[inside] | np.uint64(1), "window_doc": doc[text], "window_at": place.astype(np.int32)}


def later_windows(windows: dict[str, np.ndarray]) -> np.ndarray:
    """Which windows have the hash of one at an earlier place."""
    order = np.lexsort([windows[name] for name in reversed(WINDOW)])
    value, doc, at = (windows[name][order] for name in WINDOW)
    opens = np.concatenate([[True], value[1:] != value[:-1]])[: len(order)]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    later = np.empty(len(order), bool)
    later[order] = (doc != doc[first]) | (at != at[first])
    return later


def mark_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """``document, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes (64 to 150)
    that covers it also starts earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one.  Strings are judged on the input and never cross
    documents.  ``kept`` (binary) is the rest, which may end inside a character;
    ``n_spans`` counts the removed runs; ``document`` is the whole row, so its other
    columns may have any names.

    A null text has no bytes.  Null counts as the smallest id, and rows that share an
    id are taken for copies of one document, which are not repeats of each other.
    """
    buckets = postings.bucket_count(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2_000_000):
            data, offsets = raw(batch.column("text"))
            found = segments(data, offsets, window)
            text = found["text"].astype(np.int64)
            anchor = mixed(found["anchor"].astype(np.uint64))
            yield from postings.packed(
                postings.bucket_of(anchor, buckets),
                {
                    "anchor": ((anchor.astype(np.uint32) | np.uint32(1)) ^ (found["twice"] == 0).astype(np.uint32)),
                    "text": found["hash"].astype(np.uint64),
                    "doc": np.asarray(batch.column("place_id"))[text],
                    "at": (found["start"] - offsets[text]).astype(np.int32),
                    "windows": found["windows"].astype(np.uint8),
                },
            )

    def to_documents(spans: dict[str, np.ndarray]) -> pa.Table:
        return _table(postings.packed(postings.id_bucket(spans["doc"], buckets), spans), SPAN)

    def compare(table: pa.Table) -> pa.Table:
        """Later copies of a segment are repeats (anchor 0); the first one's text is asked for if
        other segments have its anchor, or if it may repeat itself."""
        found = postings.unpacked(table, SEGMENT)
        order = np.lexsort((found["at"], found["doc"], found["text"], found["anchor"] >> np.uint32(1)))
        found = {name: values[order] for name, values in found.items()}
        anchor, text, doc, at = found["anchor"] | np.uint32(1), found["text"], found["doc"], found["at"]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)]
        new = new_anchor | np.concatenate([[True], text[1:] != text[:-1]])[: len(anchor)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (doc != doc[first]) | (at != at[first])
        group = np.cumsum(new_anchor) - 1
        shared = (np.bincount(group, new) > 1)[group] if len(group) else new
        asked = new & (shared | (found["anchor"] & np.uint32(1) == 1))
        size = np.bincount(group, asked * (found["windows"] + np.float64(window - 1)))
        anchor = np.where(size[group] > AT_ONCE, COMMON, anchor)
        send = later | asked
        return to_documents(
            {
                "doc": doc[send], "at": at[send], "windows": found["windows"][send],
                "anchor": np.where(later, np.uint32(0), anchor)[send].astype(np.uint32),
            }
        )

    def fetch(texts: pa.Table, spans: pa.Table) -> pa.Table:
        asked = postings.unpacked(spans, SPAN)
        asked = {name: values[asked["anchor"] > 0] for name, values in asked.items()}
        parts, windows = [], []
        texts = postings.with_text(texts)
        ids = texts.column("place_id").to_pylist()
        data, offsets = raw(texts.column("text").combine_chunks())
        start_of = dict(zip(reversed(ids), reversed(offsets[:-1].tolist()), strict=True))
        if len(asked["doc"]):
            start = np.fromiter(map(start_of.__getitem__, asked["doc"].tolist()), np.int64) + asked["at"]
            whole = data.tobytes()
            size = asked["windows"].astype(np.int64) + window - 1
            text = [whole[a:b] for a, b in zip(start.tolist(), (start + size).tolist(), strict=True)]
            common = asked["anchor"] == COMMON
            windows = deal_windows(asked, text, np.flatnonzero(common))
            asked = {name: values[~common] for name, values in asked.items()}
            text = [text[i] for i in np.flatnonzero(~common)]
        if len(asked["doc"]):
            spread = mixed(asked["anchor"].astype(np.uint64))
            bucket = postings.bucket_of(spread, buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            for part in np.split(order, cuts):
                places = (asked[name][part].tolist() for name in ("doc", "at", "anchor"))
                parts.append((int(bucket[part[0]]), *places, [text[i] for i in part]))
        segments_of = pa.table(
            [pa.array(column, kind) for column, kind in zip(zip(*parts, strict=True) if parts else [[]] * 5, FETCHED.types, strict=True)],
            schema=FETCHED,
        )
        return pa.concat_tables([segments_of, _table(windows, WINDOW)], promote_options="default")

    def deal_windows(asked: dict[str, np.ndarray], text: list[bytes], chosen: np.ndarray) -> list[pa.RecordBatch]:
        """Windows of common anchors by their hashes.  Those that repeat others of this task are
        known repeats (hash 0) and stay with their documents, so no hash gathers many places."""
        parts = []
        step = max(AT_ONCE // (PART + window), 1)
        for low in range(0, len(chosen), step):
            part = chosen[low : low + step]
            found = hashed_windows([text[i] for i in part], asked["doc"][part], asked["at"][part], window)
            later = later_windows(found)
            bucket = np.where(later, postings.id_bucket(found["window_doc"], buckets), postings.bucket_of(found["window_hash"], buckets))
            found["window_hash"][later] = 0
            parts += postings.packed(bucket, found)
        return parts

    def index(table: pa.Table) -> pa.Table:
        """Index the segments in groups of whole anchors, one group after the other, and compare
        the windows of common anchors."""
        windows = postings.unpacked(table.select(list(WINDOW)).drop_null(), WINDOW)
        later = later_windows(windows) | (windows["window_hash"] == 0)
        table = pa.table({name: table.column(name).combine_chunks().flatten() for name in ("doc", "at", "anchor", "text")})
        groups = 1 + table.column("text").nbytes // AT_ONCE
        group = mixed(np.asarray(table.column("anchor")).astype(np.uint64)) % np.uint64(groups)
        found = [repeats_of(table.filter(pa.array(group == i))) for i in np.unique(group)]
        found.append(single_windows(windows["window_doc"][later], windows["window_at"][later]))
        return to_documents({name: np.concatenate([part[name] for part in found]) for name in SPAN})

    def repeats_of(table: pa.Table) -> dict[str, np.ndarray]:
        doc, at = np.asarray(table.column("doc")), np.asarray(table.column("at"))
        texts = table.column("text").combine_chunks()
        order = np.lexsort((at, doc))
        data, offsets = raw(texts.take(pa.array(order)))
        doc, at = doc[order], at[order]
        size = np.diff(offsets)
        which = np.repeat(np.arange(len(size)), size + 1)
        ends = np.cumsum(size + 1) - 1
        symbols = np.zeros(len(which) + 8, np.uint8)
        solid = np.ones(len(which), bool)
        solid[ends] = False
        symbols[:-8][solid] = data + np.uint8(1)
        starts = repeated_starts(symbols[:-8], ends[which] - np.arange(len(which)), window)
        text = which[starts]
        place = at[text] + starts - (ends - size)[text]
        return single_windows(doc[text], place.astype(np.int32))

    def single_windows(doc: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        return {"doc": doc, "at": at, "windows": np.ones(len(doc), np.uint8), "anchor": np.zeros(len(doc), np.uint32)}

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        gone = postings.unpacked(spans, SPAN)
        gone = {name: values[gone["anchor"] == 0] for name, values in gone.items()}
        order = np.argsort(gone["doc"], kind="stable")
        doc, start = gone["doc"][order], gone["at"][order].astype(np.int64)
        end = start + gone["windows"][order] + window - 1
        parts = []
        for batch in slices(postings.with_text(texts).to_batches()):
            data, offsets = raw(batch.column("text"))
            ids = np.asarray(batch.column("place_id"))
            low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
            which = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)] or [[]]).astype(np.int64)
            shift = np.repeat(offsets[:-1], high - low)
            dropped = covered(len(data), start[which] + shift, end[which] + shift)
            stay = np.concatenate([[0], np.cumsum(~dropped)])[offsets]
            opens = dropped.copy()
            opens[1:] &= ~dropped[:-1]
            filled = offsets[:-1][np.diff(offsets) > 0]
            opens[filled] = dropped[filled]
            spans_before = np.concatenate([[0], np.cumsum(opens)])[offsets]
            kept = pa.Array.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(stay.astype(np.int64)), pa.py_buffer(data[~dropped])]
            )
            parts.append(
                pa.RecordBatch.from_arrays(
                    [batch.column("document"), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(stay)),
                     pa.array(np.diff(spans_before)), kept.cast(pa.binary())],
                    ["document", "n_bytes", "n_removed", "n_spans", "kept"],
                )
            )
        return pa.Table.from_batches(parts)

    rows = postings.keyed(docs, buckets)
    texts = rows.groupBy("bucket")
    found = (
        rows.select("place_id", "document.text").mapInArrow(cut, postings.schema(SEGMENT))
        .groupBy("bucket").applyInArrow(compare, postings.schema(SPAN))
    )
    repeats = (
        texts.cogroup(found.groupBy("bucket"))
        .applyInArrow(fetch, "bucket int, doc array<long>, at array<int>, anchor array<long>, text array<binary>, " + ", ".join(f"{name} binary" for name in WINDOW))
        .groupBy("bucket").applyInArrow(index, postings.schema(SPAN))
    )
    shape = rows.schema["document"].dataType.simpleString()
    return texts.cogroup(found.unionByName(repeats).groupBy("bucket")).applyInArrow(
        remove, f"document {shape}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


FETCHED = pa.schema([("bucket", pa.int32()), ("doc", pa.list_(pa.int64())), ("at", pa.list_(pa.int32())), ("anchor", pa.list_(pa.int64())), ("text", pa.list_(pa.binary()))])


def _table(batches: Iterator[pa.RecordBatch], columns: dict[str, type]) -> pa.Table:
    return pa.Table.from_batches(batches, pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in columns)]))
