"""N-gram Jaccard join with token-combination prefixes.

A document is its set of distinct word shingles.  Sets are ordered rare shingles
first, and only a prefix is indexed: two sets that are similar enough must share a
shingle of their prefixes.  Frequent shingles would bring too many sets together,
so they are indexed in pairs, for which the prefix is extended until no allowed
number of differences can break all of its entries.  Sets that share an entry are
then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tankbooks.llm import postings
from tankbooks.llm.components import components
from tankbooks.llm.storage import join_named, materialised
from tankbooks.llm.textarrays import LOWER, Words, mixed, raw, rolling, slices, split_words, word_hashes

PART = 1 << 18  #: counters of the frequency sketch that one group adds up
LEAST_CELLS, MOST_CELLS = 20, 28  #: powers of two between which the sketch grows with the texts
HELD = 1 << 22  #: shingles counted at once
SLICE = 1_000_000  #: bytes of text handled at once
GROUP = 2048  #: most sets compared side by side
PAIRED = 32  #: sets of an entry up to which each pair is looked at by itself
PARITY = ((1024, 0), (8192, 750))  #: classes of values, and from what size of set they are counted
FREQUENT = np.uint64(1 << 63)
EARLIER = ("even", "odd")  #: kinds of entries of which the smallest of a set travels with all others
OWNER = {"set": np.uint64, "count": np.uint32, "size": np.uint8} | dict.fromkeys(EARLIER, np.uint32)
SIZE_STEP = 1.06  #: sizes of sets travel as powers of this, in one byte


def size_levels(similarity: int) -> np.ndarray:
    """Bounds of size levels such that similar sets are at most one level apart."""
    bounds, similarity = [1], min(similarity, 75)
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // similarity + 1)
    return np.array(bounds)


def shingles(texts: pa.Array, width: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, rare ones first, and the offsets of the texts.

    ``frequent`` has a bit for each cell of the sketch; without it the order is by hash.
    """
    data, offsets = raw(texts)
    words = split_words(LOWER[data], offsets)
    hashes = word_hashes(Words(*words))
    count = np.diff(words.first)
    rolled = rolling(hashes, width)
    text = np.repeat(np.arange(len(count)), count)[: len(rolled)]
    inside = np.arange(len(rolled)) + width <= words.first[text + 1]
    values, of = [rolled[inside]], [text[inside]]
    for short in range(1, width):
        which = np.flatnonzero(count == short)
        if len(which):
            values.append(mixed(rolling(hashes, short)[words.first[which]] + np.uint64(short)))
            of.append(which)
    value, text = np.concatenate(values) >> np.uint64(1), np.concatenate(of)
    if frequent is not None:
        cell = value & np.uint64(8 * len(frequent) - 1)
        often = frequent[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8) & 1
        value |= often.astype(np.uint64) * FREQUENT
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, whatever the order of its values."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values & ~FREQUENT), dtype=np.uint64)])
    return mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def rough_sizes(first: np.ndarray) -> np.ndarray:
    """The size of each set as a whole power of SIZE_STEP, up to the 255th."""
    return np.minimum(np.log(np.maximum(np.diff(first), 1)) / np.log(SIZE_STEP), 255).astype(np.uint8)


def parities(values: np.ndarray, first: np.ndarray, classes: int, least: int) -> pa.Array:
    """For each set, a bit for each class of values: whether it has an odd number of them.

    Sets of fewer than ``least`` values get null.
    """
    text, _ = _places(values, first)
    large = np.diff(first) >= least
    row = np.cumsum(large) - large
    chosen = large[text]
    place = row[text[chosen]] * classes + (values[chosen] >> np.uint64(32)).astype(np.int64) % classes
    bits = np.packbits((np.bincount(place, minlength=classes * large.sum()) & 1).astype(bool)).view(np.int64)
    offsets = np.append(row, large.sum()) * (classes // 64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bits), mask=pa.array(~large))


def may_be_similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Drop pairs ``a, b`` that cannot be similar.

    Their sizes are too far apart, or their parities differ in more classes than
    similar sets of those sizes have differences.
    """
    known = sets.groupBy("set_id").agg(*(F.any_value(x).alias(x) for x in ("n_shingles", "coarse", "fine")))
    one, other = (known.select(F.col("set_id").alias(x), F.struct("n_shingles", "coarse", "fine").alias(f"set_{x}")) for x in "ab")

    def differ(name: str) -> Column:
        changed = F.zip_with(f"set_a.{name}", f"set_b.{name}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(changed, F.lit(0), lambda total, x: total + x)

    sizes = F.col("set_a.n_shingles"), F.col("set_b.n_shingles")
    near = (100 * F.least(*sizes) >= similarity * F.greatest(*sizes)) & (
        F.coalesce(differ("fine"), differ("coarse")) * (100 + similarity) <= (sizes[0] + sizes[1]) * (100 - similarity)
    )
    return pairs.join(one, "a").join(other, "b").where(near).select("a", "b")


def _places(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return text, np.arange(len(values)) - first[text]


def entries(values: np.ndarray, first: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of sets, with the set each belongs to.

    A set of n values may lack ``n - ceil(n * similarity / 100)`` of them in a similar
    set.  The prefix must hold one entry more than that many differences can break.
    """
    text, place = _places(values, first)
    size = np.diff(first)
    need = size - -(-size * similarity // 100) + 1
    often = values >= FREQUENT
    single = ~often & (place < need[text])
    found, of = [values[single]], [text[single]]
    few = np.bincount(text, ~often, len(size)) < need
    few &= size > 0
    levels = size_levels(similarity)
    level = np.searchsorted(levels, size, side="right") - 1
    for above in (0, 1):
        least = levels[np.maximum(level + above - 1, 0)]
        salt = mixed((level + above).astype(np.uint64) + np.uint64(1))
        groups = np.maximum(np.minimum(least // 8, least * similarity // 100 - 1), 1).astype(np.uint64)
        alone = few & (least < max(16, 200 // similarity + 1))
        chosen = alone[text] & often & (place < need[text])
        found.append(mixed(values[chosen] ^ salt[text[chosen]]))
        of.append(text[chosen])
        # In pairs: of each group of frequent values, all but one count towards the prefix.
        part = np.flatnonzero((few & ~alone)[text])
        group = mixed(values[part]) % groups[text[part]]
        order = np.lexsort((place[part], group, text[part], ~often[part]))
        opens = np.ones(len(part), bool)
        a, b = order[1:], order[:-1]
        opens[a] = (group[a] != group[b]) | (text[part[a]] != text[part[b]]) | ~often[part[b]]
        counts = ~(opens & often[part])
        total = np.concatenate([[0], np.cumsum(counts)])
        begin = np.searchsorted(text[part], text[part])
        inside = total[:-1] - total[begin] < need[text[part]]
        kept = order[(inside & often[part])[order]]
        for step in range(1, len(kept)):
            a, b = kept[:-step], kept[step:]
            same = (group[a] == group[b]) & (text[part[a]] == text[part[b]])
            if not same.any():
                break
            a, b = part[a[same]], part[b[same]]
            found.append(mixed(mixed(values[a] ^ salt[text[a]]) + values[b]))
            of.append(text[a])
    return mixed(np.concatenate(found)), np.concatenate(of)


def linked_pairs(values: np.ndarray, first: np.ndarray, similarity: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets; sets already connected are not compared again."""
    size = np.diff(first)
    text, _ = _places(values, first)
    known, token = np.unique(values, return_inverse=True)
    group = np.arange(len(size))
    marked = np.zeros(len(known), bool)
    for i in range(len(size) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        if not len(rest):
            continue
        own = token[first[i] : first[i + 1]]
        marked[own] = True
        low = first[rest[0]]
        both = np.bincount(text[low:], marked[token[low:]], len(size))[rest]
        marked[own] = False
        for j in rest[100 * both >= similarity * (size[i] + size[rest] - both)]:
            if group[j] != group[i]:
                yield i, int(j)
                group[group == group[j]] = group[i]


def index_postings(values: np.ndarray, first: np.ndarray, similarity: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The index entries of sets, packed by bucket, and for each bucket the sets they belong to.

    With a set go its smallest even and smallest odd entry, where they are in a smaller
    bucket; otherwise its own id, which no other set has.
    """
    entry, text = entries(values, first, similarity)
    order = np.lexsort((entry, text))
    entry, text = entry[order], text[order]
    bucket = postings.bucket_of(entry, buckets)
    opens = np.ones(len(entry), bool)
    opens[1:] = (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])
    start = np.flatnonzero(opens)
    of, ids = text[start], set_ids(values, first)
    owner = {"set": ids[of], "count": np.diff(start, append=len(entry)), "size": rough_sizes(first)[of]}
    for odd, name in enumerate(EARLIER):
        chosen = np.flatnonzero((entry & np.uint64(1)) == odd)[::-1]
        least = np.full(len(ids), np.iinfo(np.uint64).max)
        least[text[chosen]] = entry[chosen]  # the last one assigned is the smallest
        owner[name] = np.where(postings.bucket_of(least, buckets)[of] < bucket[start], least[of], ids[of])
    packed = postings.packed(bucket, {"entry": entry.astype(np.uint32)})
    owners = postings.packed(bucket[start], {name: owner[name].astype(kind) for name, kind in OWNER.items()})
    for one, other in zip(packed, owners, strict=True):
        yield pa.RecordBatch.from_arrays([*one.columns, *other.columns[1:]], ["bucket", "entry", *OWNER])


def frequent_cells(texts: DataFrame, width: int, total: int) -> np.ndarray:
    """Which cells of a count of all ``total`` shingles stand out, as packed bits.

    The cells grow with the shingles, so that what counts as frequent stays the same in
    larger tables.  They only order the shingles: a wrong guess costs time, never a link.
    """
    cells = 1 << min(max(total.bit_length() - 1, LEAST_CELLS), MOST_CELLS)

    def pack(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cell = np.sort(np.concatenate(held))
        yield from postings.packed(cell // PART, {"cell": cell % PART})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int32)]
        for batch in slices(batches, limit=SLICE):
            values, _ = shingles(batch.column("text"), width)
            held.append((values & np.uint64(cells - 1)).astype(np.int32))
            if sum(map(len, held)) >= HELD:
                yield from pack(held)
                held = held[:1]
        yield from pack(held)

    def add(table: pa.Table) -> pa.Table:
        counts = np.bincount(postings.unpacked(table, {"cell": np.int32})["cell"], minlength=PART)
        usual = counts.mean()
        often = np.packbits(counts > usual + 3 * usual**0.5 + 2)
        return pa.table({"bucket": table.column("bucket")[:1], "often": pa.array([often.tobytes()], pa.binary())})

    frequent = np.zeros((cells // PART, PART // 8), np.uint8)
    counted = texts.mapInArrow(count, postings.schema({"cell": np.int32})).groupBy("bucket").applyInArrow(add, "bucket int, often binary")
    for row in counted.collect():
        frequent[row["bucket"]] = np.frombuffer(row["often"], np.uint8)
    return frequent.ravel()


def similar_groups(docs: DataFrame, width: int = 5, similarity: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by Jaccard similarity.

    Words are runs without ASCII white space, with A-Z in lower case.  Two documents
    link if they share at least ``similarity`` percent of the distinct shingles of both;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text with fewer
    than ``width`` words is one shingle; a null or blank text has none and stays alone.

    Equal sets are one node throughout, so copies cost nothing but their row.  A row with a
    null ``doc_id`` is kept and links only to equal sets.  Other columns are ignored.

    Where ids are shared or missing, ``doc_id`` may be a struct that tells the rows apart.
    """
    buckets = postings.bucket_count(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "long"
    texts = docs.select(F.col("doc_id").cast(kind).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            values, first = shingles(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(set_ids(values, first).view(np.int64)), *(parities(values, first, *kind) for kind in PARITY)],
                ["doc_id", "n_shingles", "set_id", "coarse", "fine"],
            )

    far = int(np.log(100 / similarity) / np.log(SIZE_STEP)) + 1  # steps between the sizes of similar sets, at most
    sets = materialised(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long, coarse array<long>, fine array<long>"))
    frequent = frequent_cells(texts, width, sets.agg(F.sum("n_shingles")).first()[0] or 0)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            values, first = shingles(batch.column("text"), width, frequent)
            yield from index_postings(values, first, similarity, buckets)

    def meet(table: pa.Table) -> pa.Table:
        """Pair the sets of an entry whose sizes allow it; many of them are linked to the first instead.

        Two sets that also share an entry of a smaller bucket have already met there.
        """
        entry = postings.unpacked(table, {"entry": np.uint32})["entry"]
        owner = postings.unpacked(table, OWNER)
        of = np.repeat(np.arange(len(owner["set"])), owner["count"])
        node, size = owner["set"].view(np.int64)[of], owner["size"].astype(np.int64)[of]
        earlier = np.column_stack([owner[name] for name in EARLIER])[of]
        order = np.lexsort((node, size, entry))
        entry, node, size, earlier = entry[order], node[order], size[order], earlier[order]
        new = np.ones(len(entry), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])
        entry, node, size, earlier = entry[new], node[new], size[new], earlier[new]
        # Similar sets of one entry have no gap between their sizes, so a gap ends a group.
        opens = np.ones(len(entry), bool)
        opens[1:] = (entry[1:] != entry[:-1]) | (size[1:] - size[:-1] > far)
        group = np.cumsum(opens)
        start = np.searchsorted(group, group)
        many = np.searchsorted(group, group, side="right") - start > PAIRED
        stars = np.column_stack([node, node[start], many])[many & (start < np.arange(len(node)))]
        pairs = [stars]
        for step in range(1, PAIRED):
            together = (group[step:] == group[:-step]) & ~many[step:]
            if not together.any():
                break
            same = np.flatnonzero(together & (size[step:] - size[:-step] <= far) & (earlier[step:] != earlier[:-step]).all(axis=1))
            high, low = np.maximum(node[same + step], node[same]), np.minimum(node[same + step], node[same])
            pairs.append(np.column_stack([high, low, many[same]]))
        a, b, many = np.unique(np.concatenate(pairs), axis=0).T
        return pa.table({"a": a, "b": b, "many": many == 1})

    met = materialised(
        texts.mapInArrow(index, postings.schema({"entry": np.uint32} | OWNER))
        .groupBy("bucket").applyInArrow(meet, "a long, b long, many boolean")
        .groupBy("a", "b").agg(F.max("many").alias("many"))
    )
    near = may_be_similar(met.where("not many").select("a", "b"), sets, similarity)
    candidates = components(met.where("many").select("a", "b").union(near))
    links = compare_sets(texts, sets, candidates, width, similarity)

    unique = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    joined = components(links).withColumnRenamed("node", "set_id")
    group = F.coalesce("component", "set_id")
    grouped = unique.join(joined, "set_id", "left").select("set_id", "least", group.alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("set_id", "component_id")
    filled = sets.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return filled.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def compare_sets(texts: DataFrame, sets: DataFrame, candidates: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links ``a, b`` between similar sets among the ``candidates`` (``node, component``).

    One document stands for each set.  Large components are cut into blocks, and every
    two blocks meet in a group of their own.
    """
    buckets = postings.bucket_count(texts.sparkSession)
    size = candidates.groupBy("component").agg(F.ceil(F.count("*") / (GROUP // 2)).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    chosen = (
        candidates.withColumnRenamed("node", "set_id")
        .join(sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id")
        .join(size, "component")
        .select("doc_id", "set_id", "component", "blocks", block.alias("block"))
    )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            values, first = shingles(batch.column("text"), width)
            data = [values[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
            same = set_ids(values, first).view(np.int64) == np.asarray(batch.column("set_id"))  # not so where two texts share an id
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(data, pa.binary())).filter(pa.array(same))

    def compare(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        table = table.sort_by([(name, "ascending") for name in ("component", "low", "high", "set_id")])
        keys = np.column_stack([np.asarray(table.column(name)) for name in ("component", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            part = table.slice(low, high - low)
            data, offsets = raw(part.column("shingles").combine_chunks())
            ids = part.column("set_id").to_pylist()
            found += [(ids[i], ids[j]) for i, j in linked_pairs(np.frombuffer(data.tobytes(), np.uint64), offsets // 8, similarity)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return (
        join_named(texts, chosen, "doc_id")
        .select("set_id", "component", "block", "blocks", "text")
        .mapInArrow(collect_sets, "set_id long, component long, block long, blocks long, shingles binary")
        .select("set_id", "component", "block", "shingles", other)
        .select("set_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles")
        .withColumn("bucket", F.pmod(F.xxhash64("component", "low", "high"), F.lit(buckets)))
        .groupBy("bucket").applyInArrow(compare, "a long, b long")
    )
