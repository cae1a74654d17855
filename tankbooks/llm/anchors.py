"""Substring deduplication with fixed-block anchors.

Every document is cut into non-overlapping blocks of words, and the blocks are
indexed by hash.  All rolling windows of the same length probe the index.  A
repeat of at least twice that length (less one) contains a whole block of its
other occurrence, so each repeat is hit; around the hits, windows of the full
length are compared, and their union is the maximal exact repeats.

Only hashes travel: texts move once, to the bucket of their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tankbooks.llm import postings
from tankbooks.llm.textarrays import Words, covered, raw, rolling, slices, split_words, word_hashes

OTHER_BASE = 0xD6E8FEB86659FD93
SLICE = 1_000_000  #: bytes of text handled at once
PROBE = {"hash": np.uint32, "doc": np.int64, "at": np.int32}
WINDOW = {"hash": np.uint64, "doc": np.int64, "at": np.int32}
PLACE = {"doc": np.int64, "at": np.int32}


def _rolled(values: np.ndarray, first: np.ndarray, width: int, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the windows that lie in one text, with their text and first word."""
    hashes = rolling(values, width, base)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(hashes)]
    start = np.arange(len(hashes))
    inside = start + width <= first[text + 1]
    return hashes[inside], text[inside], start[inside]


def _hits(probes: dict[str, np.ndarray], block: int) -> np.ndarray:
    """Probes that equal an indexed block somewhere else, and the blocks they hit."""
    order = np.argsort(probes["hash"], kind="stable")
    value = probes["hash"][order]
    group = np.cumsum(np.diff(value, prepend=value[:1]) != 0)
    size = np.bincount(group)
    indexed = np.bincount(group, probes["at"][order] % block == 0)
    return order[((size > 1) & (indexed > 0))[group]]


def _repeats(windows: dict[str, np.ndarray]) -> np.ndarray:
    """Windows whose hash also occurs at an earlier place."""
    order = np.lexsort((windows["at"], windows["doc"], windows["hash"]))
    value, doc, at = (windows[name][order] for name in WINDOW)
    opens = np.concatenate([[True], value[1:] != value[:-1]])[: len(order)]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    return order[(doc != doc[first]) | (at != at[first])]


def _by_document(table: pa.Table) -> dict[int, np.ndarray]:
    """Places of a bucket's postings by document."""
    places = postings.unpacked(table, PLACE)
    order = np.argsort(places["doc"], kind="stable")
    doc, at = places["doc"][order], places["at"][order]
    ids, starts = np.unique(doc, return_index=True)
    return dict(zip(ids.tolist(), np.split(at, starts[1:]), strict=False))


def _without(data: np.ndarray, offsets: np.ndarray, words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts without runs of dropped words; all white space around the runs stays."""
    opens, closes = dropped.copy(), dropped.copy()
    opens[1:] &= ~dropped[:-1]
    closes[:-1] &= ~dropped[1:]
    edges = words.first[(words.first > 0) & (words.first < len(dropped))]
    opens[edges], closes[edges - 1] = dropped[edges], dropped[edges - 1]
    stay = ~covered(len(data), words.start[opens], words.end[closes])
    ends = np.concatenate([[0], np.cumsum(stay)])[offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[stay])]).cast(pa.binary()).cast(pa.string())


def mark_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``document, n_words, n_removed, kept, rest`` for every row of ``docs``.

    A word is removed if a run of ``window`` words that covers it also starts earlier:
    in a document with a smaller ``doc_id``, or earlier in the same one.  Runs are
    judged on the input.  ``kept`` has the other words, joined by single spaces; ``rest``
    is the text as it was, without the removed words and the white space between them.
    ``document`` is the whole row, so its other columns may have any names.

    A null text has no words.  Null counts as the smallest id, and rows that share an
    id are taken for copies of one document, which are not repeats of each other.
    """
    block = (window + 1) // 2
    buckets = postings.bucket_count(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            words = split_words(*raw(batch.column("text")))
            hashes, text, start = _rolled(word_hashes(words), words.first, block, OTHER_BASE)
            ids = np.asarray(batch.column("place_id"))
            yield from postings.packed(
                postings.bucket_of(hashes, buckets),
                {"hash": hashes.astype(np.uint32), "doc": ids[text], "at": (start - words.first[text]).astype(np.int32)},
            )

    def join(table: pa.Table) -> pa.Table:
        probes = postings.unpacked(table, PROBE)
        return to_documents(probes, np.sort(_hits(probes, block)))

    def compare(table: pa.Table) -> pa.Table:
        windows = postings.unpacked(table, WINDOW)
        return to_documents(windows, np.sort(_repeats(windows)))

    def to_documents(places: dict[str, np.ndarray], found: np.ndarray) -> pa.Table:
        doc, at = places["doc"][found], places["at"][found]
        return pa.Table.from_batches(
            postings.packed(postings.id_bucket(doc, buckets), {"doc": doc, "at": at}), _arrow_schema(PLACE)
        )

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        found = _by_document(hits)
        parts = []
        for batch in slices(postings.with_text(texts).to_batches(), limit=SLICE):
            ids = np.asarray(batch.column("place_id"))
            words = split_words(*raw(batch.column("text")))
            hashes, text, start = _rolled(word_hashes(words), words.first, window, OTHER_BASE)
            near = [found[i] + first for i, first in zip(ids.tolist(), words.first, strict=False) if i in found]
            if near:
                hit = np.concatenate(near)
                low = np.maximum(hit - (window - block), 0)
                chosen = covered(len(words.start), low, hit + 1)[start]
                hashes, text, start = hashes[chosen], text[chosen], start[chosen]
                spread = hashes * np.uint64(OTHER_BASE)
                parts += postings.packed(
                    postings.bucket_of(spread, buckets),
                    {"hash": hashes, "doc": ids[text], "at": (start - words.first[text]).astype(np.int32)},
                )
        return pa.Table.from_batches(parts, _arrow_schema(WINDOW))

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        found = _by_document(repeats)
        parts = []
        for batch in slices(postings.with_text(texts).to_batches(), limit=SLICE):
            data, offsets = raw(batch.column("text"))
            words = split_words(data, offsets)
            ids = batch.column("place_id").to_pylist()
            removed, kept = [], []
            gone = [found[i] + first for i, first in zip(ids, words.first, strict=False) if i in found]
            start = np.concatenate(gone) if gone else np.empty(0, np.int64)
            dropped = covered(len(words.start), start, start + window)
            rest = _without(data, offsets, words, dropped)
            data = words.data.tobytes()
            for low, high in zip(words.first, words.first[1:], strict=False):
                stay = np.flatnonzero(~dropped[low:high]) + low
                removed.append(high - low - len(stay))
                spans = zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)
                kept.append(b" ".join([data[a:b] for a, b in spans]))
            parts.append(
                pa.RecordBatch.from_arrays(
                    [batch.column("document"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), rest],
                    ["document", "n_words", "n_removed", "kept", "rest"],
                )
            )
        return pa.Table.from_batches(parts)

    rows = postings.keyed(docs, buckets)
    hits = (
        rows.select("place_id", "document.text").mapInArrow(probe, postings.schema(PROBE))
        .groupBy("bucket").applyInArrow(join, postings.schema(PLACE))
    )
    texts = rows.groupBy("bucket")
    repeats = (
        texts.cogroup(hits.groupBy("bucket")).applyInArrow(extend, postings.schema(WINDOW))
        .groupBy("bucket").applyInArrow(compare, postings.schema(PLACE))
    )
    shape = rows.schema["document"].dataType.simpleString()
    return texts.cogroup(repeats.groupBy("bucket")).applyInArrow(
        remove, f"document {shape}, n_words long, n_removed long, kept string, rest string"
    )


def _arrow_schema(columns: dict[str, type]) -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in columns)])
