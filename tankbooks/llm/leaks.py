"""Benchmark decontamination with suffix arrays over the training text.

Every slice of the training text gets a suffix array: the places of its words, sorted
by the words that follow.  Every suffix of every test text is then looked up in it by
binary search.  Suffixes that agree in a whole window of words are verbatim matches;
matches in neighbouring places join to the longest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tankbooks.llm.storage import materialised
from tankbooks.llm.textarrays import LOWER, Words, raw, slices, split_words, word_array

#: Bytes between words: all of ASCII but digits and letters.
BETWEEN = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
PIECE = 4096  #: most windows of a test text that travel in one row
AT_ONCE = 8_000_000  #: bytes of test text looked up in one pass over the training text
MATCHES = "array<struct<item: string, first: bigint, last: bigint>>"


def _words(texts: pa.Array) -> Words:
    data, offsets = raw(texts)
    return split_words(LOWER[data], offsets, BETWEEN)


class Windows:
    """Windows of test texts, with their words numbered from 1; small enough to travel with each task."""

    def __init__(self, items: list[str], texts: list[bytes], window: int):
        split = [text.split(b" ") for text in texts]
        self.vocabulary = pa.array(sorted({word for text in split for word in text}), pa.large_binary())
        number = {word: i + 1 for i, word in enumerate(self.vocabulary.to_pylist())}
        self.bits = max(1, len(number).bit_length())
        self.packed = 63 // self.bits  #: words that fit in one sorting key
        self.reach = -(-window // self.packed) * self.packed
        length = np.array([len(text) for text in split], np.int64)
        count = length - np.minimum(length, window) + 1
        first = np.cumsum(length) - length
        self.items = items
        self.item = np.repeat(np.arange(len(split)), count)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.size = np.minimum(length, window)[self.item]
        words = np.array([number[word] for text in split for word in text] + [0] * self.reach, np.int64)
        start = first[self.item] + self.place
        self.low, self.high = (
            self.keys(lambda i, other=other: np.where(i < self.size, words[start + i], other)) for other in (0, (1 << self.bits) - 1)
        )

    def keys(self, word: Callable[[int], np.ndarray]) -> list[np.ndarray]:
        """Sorting keys of word sequences, from a function that gives the i-th word of each."""
        found = []
        for at in range(0, self.reach, self.packed):
            key = word(at)
            for i in range(at + 1, at + self.packed):
                key = (key << self.bits) + word(i)
            found.append(key)
        return found


def suffix_array(numbers: np.ndarray, windows: Windows) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of ``numbers`` sorted by the words from there on, as far as a window reaches, and their sorting keys.

    Words that no test text has are 0 and match nothing, so suffixes that meet one
    within the shortest window are left out.
    """
    padded = np.concatenate([numbers, np.zeros(windows.reach, np.int64)])
    unknown = np.concatenate([[0], np.cumsum(padded == 0)])
    shortest = int(windows.size.min(initial=windows.reach))
    places = np.flatnonzero(unknown[shortest : shortest + len(numbers)] == unknown[: len(numbers)])
    keys = windows.keys(lambda i: padded[places + i])
    order = np.lexsort(keys[::-1])
    return places[order], [key[order] for key in keys]


def _bisect(key: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Where each wanted value would go in its own range of ``key``, before or after equal ones."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        found = key[middle]
        right = found <= wanted[open_] if after else found < wanted[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def look_up(windows: Windows, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The range of the suffix array that begins with each window."""
    low, high = np.zeros(len(windows.item), np.int64), np.full(len(windows.item), len(keys[0]))
    for key, least, most in zip(keys, windows.low, windows.high, strict=True):
        low, high = _bisect(key, least, low, high, False), _bisect(key, most, low, high, True)
    return low, high


def find_matches(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the longest matches as rows of ``text, item, first, last``."""
    words = _words(texts)
    known = pc.index_in(word_array(words), value_set=windows.vocabulary)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    numbers = np.zeros(len(text) + len(count), np.int64)  # a zero after each text keeps matches within it
    numbers[np.arange(len(text)) + text] = np.asarray(pc.fill_null(known, -1)) + 1
    places, keys = suffix_array(numbers, windows)
    low, high = look_up(windows, keys)
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    start = places[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + low[which]]
    # Windows of one item that follow each other in both texts are one match.
    item, shift, end = windows.item[which], start - windows.place[which], start + windows.size[which]
    order = np.lexsort((start, shift, item))
    item, shift, start, end = item[order], shift[order], start[order], end[order]
    opens = np.ones(len(order) + 1, bool)
    opens[1:-1] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)
    begin = words.first[:-1] + np.arange(len(count))
    of = np.searchsorted(begin, start[opens[:-1]], side="right") - 1
    return count, np.column_stack([of, item[opens[:-1]], start[opens[:-1]] - begin[of], end[opens[1:]] - begin[of]])


def cut_items(tests: DataFrame, window: int) -> DataFrame:
    """``item, words``: the words of the test texts joined by spaces, long ones in parts that overlap by a window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _words(batch.column("text"))
            text, rows = word_array(words).to_pylist(), []
            for item, begin, end in zip(batch.column("item").to_pylist(), words.first, words.first[1:], strict=False):
                last = max(end - window + 1, min(begin + 1, end))
                rows += [(item, b" ".join(text[at : min(at + PIECE + window - 1, end)])) for at in range(begin, last, PIECE)]
            items, parts = zip(*rows, strict=True) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(parts, pa.binary())], ["item", "words"])

    named = tests.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    return named.mapInArrow(cut, "item string, words binary").distinct()


def _add_matches(marked: DataFrame, windows: Windows) -> DataFrame:
    """``n_words``, and ``matches`` with those of the windows appended."""
    names = pa.array(windows.items, pa.string())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.append_column("text", pc.struct_field(whole.column("document"), "text"))
            for batch in slices(iter([whole])):
                count, found = find_matches(windows, batch.column("text"))
                found = found[np.argsort(found[:, 0], kind="stable")]
                offsets = np.searchsorted(found[:, 0], np.arange(len(batch) + 1))
                values = [names.take(pa.array(found[:, 1])), pa.array(found[:, 2], pa.int64()), pa.array(found[:, 3], pa.int64())]
                matches = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["item", "first", "last"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document"), batch.column("matches"), pa.array(count, pa.int64()), matches],
                    ["document", "matches", "n_words", "found"],
                )

    searched = marked.select("document", "matches").mapInArrow(
        search, StructType([*marked.select("document", "matches").schema]).add("n_words", "long").add("found", marked.schema["matches"].dataType)
    )
    return searched.select("document", "n_words", F.concat("matches", "found").alias("matches"))


def _words_inside(matches: Column) -> Column:
    """Words that lie in any of the matches."""

    def add(total: Column, match: Column) -> Column:
        more = F.greatest(match["last"] - F.greatest(match["first"], total["end"]), F.lit(0).cast("long"))
        return F.struct((total["n"] + more).alias("n"), F.greatest(total["end"], match["last"]).alias("end"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), add, lambda total: total["n"])


def mark_leaks(docs: DataFrame, tests: DataFrame, window: int = 10) -> DataFrame:
    """``document, n_words, n_hit, items, matches``: what each document shares with the test texts.

    ``document`` is the whole row of ``docs``; ``tests`` has ``item_id`` and ``text``.
    Words are runs of letters and digits (and of all that is not ASCII), with A-Z in
    lower case.  ``window`` words of a test text in a row are a match, and so is a whole
    test text with fewer words.  ``n_hit`` counts the document's words inside matches,
    ``items`` are the ids found, as sorted text, and ``matches`` the longest verbatim
    matches, with the numbers of their first word and of the word after their last.

    Null texts have no words; test texts without words or with a null id match nothing;
    test rows that share an id are one item.  A test set of any size is looked up in
    parts of a bounded size, in one pass over ``docs`` for each part.
    """
    pieces = materialised(cut_items(tests, window))
    size = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, -(-size // AT_ONCE))
    marked = docs.select(F.struct("*").alias("document"), F.array().cast(MATCHES).alias("matches"))
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        windows = Windows([row["item"] for row in rows], [bytes(row["words"]) for row in rows], window)
        marked = _add_matches(materialised(marked) if part else marked, windows)
    return marked.select(
        "document", "n_words", _words_inside(F.col("matches")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item"]))).alias("items"), "matches",
    )


def without_leaks(docs: DataFrame, tests: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window of words with any test text."""
    return mark_leaks(docs, tests, window).where("n_hit = 0").select("document.*")
