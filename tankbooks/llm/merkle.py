"""Document fingerprints: a Merkle tree over clauses, paragraphs and sections.

Blank lines end sections, line ends end paragraphs, and clause marks cut a
paragraph into leaves.  A long clause is also cut after words with certain last letters,
so that an edit changes only the leaves near it.  The pieces keep every character, so equal
roots mean equal texts.  A fingerprint lists the root and below it the leaves, branch by branch:

    root:leaf,leaf/leaf|leaf

with ``/`` between paragraphs and ``|`` between sections.  Two fingerprints can
be compared without their texts, and branches that differ show where an edit lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tankbooks.llm.storage import shuffle_partitions

SECTION = r"(?<=\n\n)(?!\z)"
PARAGRAPH = r"(?<=\n)(?!\z)"
MARKS = ".,;:!?"
# A word that ends in every fourth Latin letter, by code point, ends a leaf once its clause has 40 characters.
LAST_LETTERS = "".join(f"\\u{letter:04X}" for letter in range(0x20, 0x100, 4))
CLAUSE = rf"(?<= )(?:(?<=[{MARKS}] )|(?<=[{LAST_LETTERS}] )(?<=[^{MARKS}]{{40}}))(?!\z)"
LEAF_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as the empty text."""

    def leaves(part: Column) -> Column:
        return F.transform(F.split(part, CLAUSE), lambda leaf: F.lpad(F.hex(F.xxhash64(leaf)), 16, "0"))

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION), lambda section: F.transform(F.split(section, PARAGRAPH), leaves)
    )
    return _with_root(sections)


def _with_root(sections: Column) -> Column:
    """Hash paragraph, section and root from the leaves, and write the tree down."""

    def written(tree: Column) -> Column:
        branches = F.transform(tree, lambda section: F.xxhash64(F.transform(section, lambda part: F.xxhash64(part))))
        root = F.substring(F.sha2(F.array_join(branches.cast("array<string>"), ","), 256), 1, 32)
        short = F.transform(
            tree,
            lambda section: F.array_join(
                F.transform(
                    section,
                    lambda part: F.array_join(F.transform(part, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), ","),
                ),
                "/",
            ),
        )
        return F.concat(root, F.lit(":"), F.array_join(short, "|"))

    # A one-element array names the tree once, so that it is not computed for each use.
    return F.transform(F.array(sections), written)[0]


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[,/|]"))


def likeness(one: Column, other: Column) -> Column:
    """Shared leaves over the leaves of the larger fingerprint, 0 to 1; 1 for equal roots."""

    def shared(both: Column) -> Column:
        return F.size(F.array_intersect(both[0], both[1])) / F.greatest(F.size(both[0]), F.size(both[1]))

    compared = F.transform(F.array(F.array(_leaves(one), _leaves(other))), shared)[0]
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(compared)


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Positions (from 0, sections joined) of the paragraphs of ``one`` that ``other`` lacks."""

    def parts(print_: Column) -> Column:
        return F.split(F.substring_index(print_, ":", -1), "[/|]")

    found = F.transform(parts(one), lambda part, i: F.when(~F.array_contains(parts(other), part), i))
    return F.filter(found, lambda i: i.isNotNull())


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document beside the one with the next smaller id.

    The last document is followed by the first.  Ids are cut into blocks at their
    quantiles; texts move once, to their block, and only the first document of each
    block is also sent to the block above.  Null texts count as empty, null ids come
    last, and rows of one id follow each other in the order of their texts.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = 4 * shuffle_partitions(docs.sparkSession)
    cuts = sorted(set(map(int, rows.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks))))
    group = max(1, int(len(cuts) ** 0.5))
    fine = [cuts[i : i + group] for i in range(0, len(cuts), group)]

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= F.col("doc_id")))

    block = F.lit(0)
    if fine:
        coarse = passed(F.lit([part[0] for part in fine]))
        within = passed(F.array(*map(F.lit, fine))[F.greatest(coarse - 1, F.lit(0))])
        block = F.when(coarse > 0, (coarse - 1) * group + within).otherwise(0)
    rows = rows.withColumn("block", block)

    tops = rows.groupBy("block").agg(F.max("doc_id").alias("top"))
    below = Window.orderBy("block")
    last = F.max_by("top", "block").over(Window.partitionBy())
    next_top = F.when(F.row_number().over(below) == 1, last).otherwise(F.lag("top").over(below))  # NULL if only null ids follow
    follows = tops.select(F.col("block").alias("of_block"), next_top.alias("top"))
    heads = (
        rows.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy("of_block")
        .agg(F.max("text").alias("head"))
    )
    order = Window.partitionBy("block").orderBy(F.col("doc_id").desc_nulls_last(), F.col("text").desc())
    return (
        rows.withColumn("after", F.lead("text").over(order))
        .join(heads, F.col("block") == F.col("of_block"), "left")
        .select("doc_id", "text", F.coalesce("after", "head").alias("next_text"))
    )


def with_tail_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last third (rounded down, in code points) replaced by the start of ``other``."""
    third = F.floor(F.char_length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - third), F.substring(other, F.lit(1), third))
