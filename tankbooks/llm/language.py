"""Language identification with unigrams summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's score is the product over its words.  The
probabilities are learned by expectation maximisation with the matching backward
pass.  Words are scored once per batch, side by side with others of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tankbooks.llm.storage import materialised
from tankbooks.llm.textarrays import raw, slices, split_words, word_array

LONGEST = 48  #: bytes of a word scored at once; longer words are scored in parts
SIDE_BY_SIDE = 20_000
UNKNOWN = "und"


def vocabulary(model_file: str) -> list[bytes]:
    """The model's pieces as bytes, a space for its word mark, and every single byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    return sorted({piece for piece in pieces if len(piece) <= LONGEST} | {bytes([b]) for b in range(256)})


class Trie:
    """Pieces as a trie in flat arrays: the child of node n by byte b is at ``base[n] + b``."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        piece = [-1]
        for i, name in enumerate(pieces):
            node = 0
            for byte in name:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                node = children[node][byte]
            piece[node] = i
        self.piece = np.array(piece)
        self.base = np.zeros(len(children), np.int64)
        self.owner = np.full(4 * len(children) + 1024, -1)
        self.child = np.zeros(len(self.owner), np.int64)
        taken = bytearray(len(self.owner))
        start = [0, 256]  # where to look for room: for single children, which fill gaps, and for families
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            if own := children[node]:
                low, family = min(own), len(own) > 1
                at = taken.index(0, start[family])
                start[family] = at
                while at < low or any(taken[at - low + byte] for byte in own):
                    at = taken.index(0, at + 1)
                if family:
                    start[1] = at
                self.base[node] = at - low
                for byte, below in own.items():
                    taken[at - low + byte] = 1
                    self.owner[at - low + byte], self.child[at - low + byte] = node, below

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces inside words of one length, as start, end, rows and pieces, by start."""
        for start in range(words.shape[1]):
            rows, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
            for end in range(start, words.shape[1]):
                place = self.base[nodes] + words[rows, end]
                alive = self.owner[place] == nodes
                rows, nodes = rows[alive], self.child[place[alive]]
                if not len(rows):
                    break
                pieces = self.piece[nodes]
                ends = pieces >= 0
                yield start, end + 1, rows[ends], pieces[ends]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their bytes as a matrix led by a space."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(size, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        for at in range(0, len(group), SIDE_BY_SIDE):
            part = group[at : at + SIDE_BY_SIDE]
            if len(part) and size[part[0]]:
                text = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), -1)
                yield part, np.insert(text, 0, 0x20, axis=1)


def _forward(trie: Trie, words: np.ndarray, chance: np.ndarray) -> np.ndarray:
    alpha = np.zeros((words.shape[1] + 1, len(words), chance.shape[1]))
    alpha[0] = 1
    for start, end, rows, pieces in trie.matches(words):
        alpha[end, rows] += alpha[start, rows] * chance[pieces]
    return alpha


def word_scores(trie: Trie, chance: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), chance.shape[1]))
    for part, text in _by_length(words):
        scores[part] = np.log(_forward(trie, text, chance)[-1])
    return scores


def expected_pieces(trie: Trie, chance: np.ndarray, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used by each language, over all segmentations of the counted words."""
    used = np.zeros_like(chance)
    for part, text in _by_length(words):
        alpha = _forward(trie, text, chance)
        beta = np.zeros_like(alpha)
        beta[-1] = 1
        for start, end, rows, pieces in reversed(list(trie.matches(text))):
            onward = chance[pieces] * beta[end, rows]
            share = counts[part][rows] * alpha[start, rows] * onward / alpha[-1, rows]
            beta[start, rows] += onward
            for language in range(chance.shape[1]):
                used[:, language] += np.bincount(pieces, share[:, language], len(used))
    return used



class LanguageModel:
    """Piece probabilities per language; small enough to travel with each task."""

    def __init__(self, languages: list[str], pieces: list[bytes], used: np.ndarray, smoothing: float = 0.01):
        kept = (used.sum(axis=1) > 0.5) | np.array([len(piece) == 1 for piece in pieces])
        self.languages = languages
        self.pieces = [piece for piece, keep in zip(pieces, kept, strict=True) if keep]
        self.trie = Trie(self.pieces)
        used = used[kept] + smoothing
        self.chance = np.maximum(used / used.sum(axis=0), 1e-6)


def _long_words_cut(words) -> tuple[pa.Array, np.ndarray]:
    """Words in parts of at most LONGEST bytes, and for each part its word."""
    size = words.end - words.start
    parts = np.maximum(1, -(-size // LONGEST))
    of = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = words.start[of] + nth * LONGEST
    end = np.minimum(start + LONGEST, words.end[of])
    return word_array(words._replace(start=start, end=end)) if len(of) > len(size) else word_array(words), of


def predict_batch(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The most likely language of each text, and its probability among the learned ones."""
    words = split_words(*raw(texts))
    parts, of = _long_words_cut(words)
    coded = parts.dictionary_encode()
    scores = word_scores(model.trie, model.chance, coded.dictionary.to_pylist())
    text = np.searchsorted(words.first, of, side="right") - 1
    word = np.asarray(coded.indices)
    total = np.column_stack([np.bincount(text, column[word], len(texts)) for column in scores.T])
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False), bool)
    names = np.array([*model.languages, UNKNOWN], object)[np.where(lettered, best, len(model.languages))]
    return pa.array(names, pa.string()), np.where(lettered, score, 0.0)


def fit(
    labelled: DataFrame, model_file: str, per_language: int = 1500, passes: int = 3, seed: int = 5
) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang``; None if there is nothing to learn from.

    About ``per_language`` documents of each language are drawn by a hash of their
    text, whatever the size of the table.  The words are counted and the expected
    pieces summed on the executors; the driver receives one number per piece and
    language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    found = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        return None
    share = F.lit(1.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, per_language / found[name])).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) * F.lit(2.0**-53)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2_000_000):
            words = split_words(*raw(batch.column("text")))
            parts, of = _long_words_cut(words)
            text = np.searchsorted(words.first, of, side="right") - 1
            table = pa.table({"lang": batch.column("lang").take(pa.array(text)), "word": parts.cast(pa.binary())})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).select(
                ["lang", "word", "count_all"]
            ).to_batches()

    sample = labelled.where(draw < share).mapInArrow(count_words, "lang string, word binary, n long")
    sums = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    counted = materialised(sample.groupBy("word").agg(*sums))
    pieces = vocabulary(model_file)
    trie = Trie(pieces)
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    used = np.zeros_like(chance)
    for _ in range(passes):

        def count_pieces(batches: Iterator[pa.RecordBatch], chance: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(chance)
            for batch in batches:
                counts = np.column_stack([np.asarray(column, float) for column in batch.columns[1:]])
                used += expected_pieces(trie, chance, batch.column("word").to_pylist(), counts)
            piece, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(used[piece, language])], ["piece", "language", "used"]
            )

        rows = counted.mapInArrow(count_pieces, "piece long, language long, used double")
        total = rows.groupBy("piece", "language").agg(F.sum("used").alias("used")).toPandas()
        used = np.zeros_like(chance)
        used[total["piece"], total["language"]] = total["used"]
        chance = np.maximum((used + 1e-3) / (used + 1e-3).sum(axis=0), 1e-6)
    return LanguageModel(languages, pieces, used)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents, by a checksum of their ids, that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    Whole texts are scored.  A text that is null or has no letter gets ``und`` with
    score 0, and so does every text if there was nothing to learn from.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2_000_000):
            names, scores = predict_batch(model, batch.column("text"))
            yield batch.append_column("lang_pred", names).append_column("score", pa.array(scores))

    return docs.mapInArrow(predicted, StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))


def identify(docs: DataFrame, model_file: str) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict every document."""
    return predict(docs, fit(docs.where(~held_out(F.col("doc_id"))), model_file))
