"""Words and hashes of Arrow text columns as numpy arrays.

Texts of a batch are handled as one run of UTF-8 bytes with offsets, in slices
that bound the memory of a task whatever the number or length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that separate words: space, and tab to carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15
FULL = 2**64


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its texts in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row.

    After the last one, Arrow gives back the memory it holds in reserve, as Spark keeps
    idle workers beside those of the next step.
    """
    for batch in batches:
        _, offsets = raw(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    data: np.ndarray  #: the texts' bytes
    start: np.ndarray  #: of each word in ``data``
    end: np.ndarray
    first: np.ndarray  #: number of words before each text, and in all


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Words between the bytes marked in ``between``, ASCII white space; no word spans two texts."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return Words(data, start, end, np.searchsorted(start, offsets))


def word_array(words: Words) -> pa.Array:
    size = words.end - words.start
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    kept = words.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = word_array(words).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[np.asarray(coded.indices)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """A hash of every run of ``width`` values, from hashes of runs of 1, 2, 4, ..."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, block, size = np.zeros(n, np.uint64), 0, values, 1
    while True:
        if width & size:
            total += block[done : done + n] * np.uint64(pow(base, done, FULL))
            done += size
        if done == width:
            return mixed(total)
        block = block[:-size] + block[size:] * np.uint64(pow(base, size, FULL))
        size *= 2


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the spans."""
    depth = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0
