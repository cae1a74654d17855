"""SentencePiece encoding and decoding with a BPE model.

Byte-pair encodings nest: the encoding of a text's prefix ends in one certain
token, and without that token it is the encoding of a shorter prefix.  So one pass
over the text stores each prefix's last token: of the vocabulary's tokens that end
here, found by an automaton, it is the one that may follow the last token of the
prefix before it.  Reading the table backwards gives the ids.  The time is linear
in the text, also where it is one very long word.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tankbooks.llm.textarrays import raw, slices

MARK = "▁"  #: stands for a space inside pieces
REMEMBERED = 100_000  #: words that a worker notes before it drops those not seen since the last time
SLICE = 1_000_000  #: bytes of text encoded at once


class PieceTable:
    """The vocabulary with its automaton, merge ranks and the halves of each piece."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(self.size)]
        special = [
            processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i)
            for i in range(self.size)
        ]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.names = names
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.rank = [-processor.get_score(i) for i in range(self.size)]
        self.output = [b"" if special[i] else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        for value, i in enumerate(self.bytes):
            self.output[i] = bytes([value])
        self.words_split = not any(MARK in name.lstrip(MARK) for name in self.ids)
        self.chars = {name for name in self.ids if len(name) == 1}
        self.automaton = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.automaton.add_word(name, (len(name) - 1, i))
        self.automaton.make_automaton()
        # Each memory has an older half, from which what is still in use moves back.
        self.follows: dict[int, bool] = {}
        self.followed: dict[int, bool] = {}
        self.known: dict[bytes, bytes] = {}
        self.knew: dict[bytes, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair again and again."""
        parts = list(text)
        while True:
            pairs = [
                (self.rank[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids
            ]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, one: int, other: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        In place of a first token, ``size`` asks whether the other one is what its
        own text is encoded to.
        """
        pair = one * self.size + other
        stays = self.followed.get(pair)
        if stays is None:
            a, b = [] if one == self.size else [self.names[one]], self.names[other]
            stays = self.merged("".join(a) + b) == [*a, b]
        if len(self.follows) >= 2 * REMEMBERED:
            self.followed = self.follows.copy()
            self.follows.clear()  # in place, as encode_run holds it
        self.follows[pair] = stays
        return stays

    def encode_run(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        size, follows = self.size, self.follows
        last = [size, *[-1] * len(text)]
        before = [0] * (len(text) + 1)
        for end, (less, token) in self.automaton.iter(text):
            if last[end + 1] < 0 <= (previous := last[end - less]):
                stays = follows.get(previous * size + token)
                if stays or stays is None and self.may_follow(previous, token):
                    last[end + 1], before[end + 1] = token, end - less
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = before[at]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which marks already stand for spaces."""
        if self.chars.issuperset(text):
            return self.encode_run(text)
        ids: list[int] = []
        for inside, run in groupby(text, self.chars.__contains__):
            run = "".join(run)
            ids += self.encode_run(run) if inside else [self.bytes[b] for b in run.encode()]
        return ids

    def encode_word(self, word: bytes) -> bytes:
        """Ids of a word as 32-bit integers, remembered for short words."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.knew.get(word)
            if ids is None:
                ids = array("i", self.encode(word.decode().replace(" ", MARK))).tobytes()
            if len(word) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known, self.knew = {}, self.known
                self.known[word] = ids
        return ids


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _chunks(data: np.ndarray, offsets: np.ndarray, split: bool) -> tuple[pa.Array, np.ndarray]:
    """Words with the spaces before them, each text led by one more space; chunks before each text."""
    filled = np.diff(offsets) > 0
    led = offsets[:-1][filled]
    data = np.insert(data, led, 0x20)
    begin = led + np.arange(len(led))
    cut = np.zeros(len(data) + 1, bool)
    cut[begin] = True
    if split and len(data):
        blank = data == 0x20
        cut[1:-1] |= blank[1:] & ~blank[:-1]
    starts = np.flatnonzero(cut[:-1])
    bounds = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    ends = offsets + np.concatenate([[0], np.cumsum(filled)])
    return chunks, np.searchsorted(starts, ends)


def encode_batch(table: PieceTable, texts: pa.Array) -> pa.Array:
    """Ids of each text as a list column."""
    plain = pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")
    chunks, first = _chunks(*raw(plain), table.words_split)
    coded = chunks.dictionary_encode()
    known = pa.array(map(table.encode_word, coded.dictionary.to_pylist()), pa.large_binary())
    ids, ends = raw(known.take(coded.indices))
    return pa.ListArray.from_arrays(pa.array(ends[first] // 4, pa.int32()), pa.array(ids.view(np.int32)))


def decode_batch(table: PieceTable, ids: pa.Array) -> pa.Array:
    """Texts of lists of ids: the pieces' bytes joined, without the leading space."""
    pieces = pa.array(table.output, pa.large_binary()).take(ids.flatten())
    data, offsets = raw(pieces)
    starts = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))])
    bounds, whole = offsets[starts], data.tobytes()
    texts = [whole[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(bounds, bounds[1:], strict=False)]
    return pa.array(texts, pa.string())


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` as the array column ``ids``, which replaces one of that name.

    The ids are those of the sentencepiece library with the same model, without begin
    and end ids.  A null text counts as an empty one, with no ids.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.drop(ids)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE):
            yield batch.append_column(ids, encode_batch(piece_table(model), batch.column(text)))

    return docs.mapInArrow(encoded, f"{_schema(docs)}{ids} array<int>")


def decode(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids`` as the string column ``text``, which replaces one of that name."""
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield part.append_column(text, decode_batch(piece_table(model), part.column(ids)))

    return docs.mapInArrow(decoded, f"{_schema(docs)}{text} string")


def _schema(df: DataFrame) -> str:
    return "".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}, " for field in df.schema)
