"""Chat formatting by quotation linking.

Replies in mail and forums quote what they answer with ``>`` marks, nested once
per reply.  Quoted passages are hashed after normalising, joined to the message of
the same thread that first wrote them, and so tell each message's parent.  A passage is
a run of lines of one quote level, so a mail program may wrap it anew; each of its lines
counts too, for replies that quote only a part.  The
result is the thread in reply order, with the quotes taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankbooks.llm.storage import materialised

MARKS = r"^(?:[ \t]*>)+"


def _quoted(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t")).startswith(">")


def _level(line: Column) -> Column:
    marks = F.regexp_replace(F.regexp_substr(line, F.lit(MARKS)), "[^>]", "")
    return F.when(_quoted(line), F.length(marks)).otherwise(0)


def _normal(line: Column) -> Column:
    words = F.when(_quoted(line), F.regexp_replace(line, MARKS, "")).otherwise(line)
    return F.trim(F.lower(F.regexp_replace(words, r"\s+", " ")))


def _passages(text: Column) -> Column:
    """``level, text`` of each run of lines that share a quote level, with single spaces; blank lines end a run."""

    def joined(lines: Column) -> Column:
        def part(line: Column, at: Column) -> Column:
            before = F.get(lines, at - 1)
            goes_on = F.coalesce((before["level"] == line["level"]) & (before["text"] != ""), F.lit(False))
            start = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(">"))
            return F.when(line["text"] == "", "").otherwise(F.concat(F.when(goes_on, " ").otherwise(start), line["text"]))

        return F.array_join(F.transform(lines, part), "")

    # A one-element array names the lines once, so that they are not parsed again for each line.
    runs = F.transform(F.array(_lines(text)), joined)[0]
    return F.transform(
        F.filter(F.split(runs, "\n"), lambda run: run != ""),
        lambda run: F.struct(
            F.substring_index(run, ">", 1).cast("int").alias("level"), F.substr(run, F.instr(run, ">") + 1).alias("text")
        ),
    )


def _lines(text: Column) -> Column:
    """``level, text`` of every line, normalised."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(_level(line).alias("level"), _normal(line).alias("text")))


def parse_passages(messages: DataFrame) -> DataFrame:
    """Passages and their lines as ``thread, message, level, hash, size``; level 0 is the message's own."""
    parts = F.array_distinct(F.concat(_passages(F.col("text")), F.filter(_lines(F.col("text")), lambda line: line["text"] != "")))
    return messages.select("thread", "message", F.explode(parts).alias("part")).select(
        "thread", "message", "part.level", F.xxhash64("part.text").alias("hash"), F.length("part.text").alias("size")
    )


def find_parents(passages: DataFrame) -> DataFrame:
    """``thread, message, parent``: the earlier message whose passages a message quotes.

    Each passage counts for the message that wrote it first.  The outermost quote level
    with a match decides; within it, the message with the most quoted text, then the
    latest one.  Passages are brought down to one row per text and author before the
    join, so one that everybody writes is matched once per message, not in pairs.
    """
    first = passages.where("level = 0").groupBy("thread", "hash").agg(F.min("message").alias("author"))
    quoted = passages.where("level > 0").groupBy("thread", "message", "hash").agg(F.min("level").alias("level"), F.max("size").alias("size"))
    found = quoted.join(first, ["thread", "hash"]).where("author < message")
    votes = found.groupBy("thread", "message", "level", "author").agg(F.sum("size").alias("size"))
    best = F.min(F.struct("level", (-F.col("size")).alias("size"), (-F.col("author")).alias("author")))
    return votes.groupBy("thread", "message").agg((-best["author"]).alias("parent"))


def reply_depths(tree: DataFrame) -> DataFrame:
    """``thread, message, parent, root, depth`` by pointer doubling.

    Each pass doubles how far up a message sees, so a thread of depth d takes about
    log2(d) passes, and messages that have reached their root take no part in later
    ones.  Parents are earlier than their replies, so it always ends.
    """
    below = F.col("parent").isNotNull()
    climbing = materialised(
        tree.withColumns({"root": F.coalesce("parent", "message"), "depth": below.cast("int"), "arrived": ~below})
    )
    placed = climbing.where("arrived")
    while not (rest := climbing.where("not arrived")).isEmpty():
        above = placed.unionByName(rest).select(
            "thread", F.col("message").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"),
            F.col("arrived").alias("ends"),
        )
        climbing = materialised(
            rest.join(above, ["thread", "root"]).select(
                "thread", "message", "parent", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
                F.col("ends").alias("arrived"),
            )
        )
        placed = placed.unionByName(climbing.where("arrived"))
    return placed.drop("arrived")


def link_quotations(messages: DataFrame, thread: str = "conv_id", message: str = "turn") -> DataFrame:
    """Messages without their quotes, with their place in the thread's tree of replies.

    Columns: ``thread, message, role, text, parent, root, depth, chat``.  Ordered by
    ``thread, root, depth, message`` every reply follows what it answers; ``chat`` is
    the message as a turn of a chat transcript.  Threads are rows, not arrays, so one
    huge thread is spread over many tasks.

    ``message`` must be an integer that grows with time.  Rows that share thread and
    message count once, with the greatest text.  A null text is empty; a message
    without a known quote, or with a null thread or message, is a root.  Other columns
    are ignored.
    """
    rows = (
        messages.select(F.col(thread).alias("thread"), F.col(message).alias("message"), "role", F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("thread", "message")
        .agg(F.max(F.struct("text", "role")).alias("said"))
        .select("thread", "message", "said.*")
    )
    parents = find_parents(materialised(parse_passages(rows)))
    placed = reply_depths(rows.select("thread", "message").join(parents, ["thread", "message"], "left"))
    own = F.filter(F.split("text", "\n"), lambda line: ~_quoted(line))
    text = F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))
    same = rows["thread"].eqNullSafe(placed["thread"]) & rows["message"].eqNullSafe(placed["message"])
    return rows.join(placed, same).select(
        rows["thread"], rows["message"], "role", text.alias("text"), "parent", "root", "depth",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n")).alias("chat"),
    )
