"""Document operators against plain Python on small made-up texts.

The rows hold nulls, blank and very long texts, exact and near copies, and columns
whose names the operators use themselves.
"""

import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tankbooks.llm import anchors, jaccard, language, merkle, mixing, pieces, postings, runindex, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, bucket string, size string, kept string, ids string"


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \t\n", "één", "a b c", "A B C", "x " * 400, "aaaa" * 200, "🎉 \x00 ▁ tail  "]
    shared = " ".join(rng.choice(words) for _ in range(45))
    for i in range(60):
        own = [rng.choice(words) for _ in range(rng.choice([3, 30, 90, 200]))]
        if i % 4 == 0:
            own[len(own) // 2 : len(own) // 2] = shared.split(" ")
        texts.append(" ".join(own))
        if i % 5 == 0:
            near = own.copy()
            near[len(near) // 3] = "changed"
            texts += [" ".join(near), " ".join(own)]
    texts.append("\n".join(rng.choice(words) for _ in range(20_000)))
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "xy"[i % 2], [None, "s1", "s2"][i % 3], "b", "s", "k", "i") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def without_repeats(sequences, window):
    seen, kept = set(), []
    for items in sequences:
        gone = [False] * len(items)
        for start in range(len(items) - window + 1):
            part = tuple(items[start : start + window])
            if part in seen:
                gone[start : start + window] = [True] * window
            seen.add(part)
        kept.append([item for item, out in zip(items, gone, strict=True) if not out])
    return kept


def test_repeated_words_are_cut(docs):
    expected = without_repeats([WORD.findall(text or "") for text in TEXTS], 20)
    found = {row["document"]["doc_id"]: row["kept"] for row in anchors.mark_repeats(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == [" ".join(words) for words in expected]


def test_repeated_bytes_are_cut(docs):
    expected = without_repeats([(text or "").encode() for text in TEXTS], 100)
    found = {row["document"]["doc_id"]: bytes(row["kept"]) for row in runindex.mark_repeats(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == [bytes(data) for data in expected]


def test_cut_texts_keep_their_lines(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [passage, f"def f(x):\n\treturn  x\n\n{passage}\n  é end\n", f"{passage} {passage}", f"\n{passage}\nlast", None, " \n"]
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {row["doc_id"]: (row["text"], row["n_chars"]) for row in corpus_pipeline.cut_repeated_passages(spark, rows.coalesce(1), "").collect()}
    cut = {0: passage, 1: "def f(x):\n\treturn  x\n\n\n  é end\n", 3: "\n\nlast", 4: None, 5: " \n"}
    assert found == {i: (text, None if text is None else len(text)) for i, text in cut.items()}


def test_a_common_passage_is_spread(spark, monkeypatch):
    """Many surroundings of one passage never meet in one index, and all its repeats are found."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz "
    passage = "".join(rng.choices(letters, k=130))
    texts = ["".join(rng.choices(letters, k=200)) + passage + "".join(rng.choices(letters, k=200)) for _ in range(300)]
    whole = runindex.repeated_starts

    def bounded(symbols, left, window):
        assert len(symbols) < 20_000
        return whole(symbols, left, window)

    monkeypatch.setattr(runindex, "AT_ONCE", 5_000)
    monkeypatch.setattr(runindex, "repeated_starts", bounded)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["document"]["doc_id"]: bytes(row["kept"]) for row in runindex.mark_repeats(rows).collect()}
    expected = without_repeats([text.encode() for text in texts], 100)
    assert [found[i] for i in range(len(texts))] == [bytes(data) for data in expected]


def test_similar_groups(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").translate(lower))
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard.similar_groups(docs).collect()}
    assert [found[i] for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_one_row_of_each_group_stays(spark):
    """Also where rows are repeated, ids are missing, or two texts share an id."""
    one, other, third = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    texts = [(5, one), (5, one), (6, one + " end"), (None, other), (None, other), (7, third), (7, "alone"), (8, third + " end"), (9, ""), (10, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()]
    expected = [(5, one), (None, other), (7, third), (7, "alone"), (9, ""), (10, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_index_entries_of_similar_sets_meet():
    """Also where all values are frequent, so that only pairs are indexed."""
    import numpy as np

    rng = np.random.default_rng(4)
    for size in [1, 3, 5, 16, 21, 40, 150, 700]:
        for share in (0.0, 0.5, 1.0):
            pool = rng.integers(0, 2**62, 2 * size + 2, dtype=np.uint64)
            pool[rng.random(len(pool)) < share] |= jaccard.FREQUENT
            one, less = pool[:size], size // 4
            other = one[less:] if rng.random() < 0.5 else np.append(one, pool[size : size + size // 3])
            values = np.concatenate([np.sort(one), np.sort(other)])
            found, of = jaccard.entries(values, np.array([0, size, len(values)]), 75)
            assert set(found[of == 0]) & set(found[of == 1]), (size, share)


@pytest.mark.parametrize("similarity", [5, 30, 50, 60, 90, 100])
def test_entries_meet_at_any_similarity(similarity):
    """Sets of frequent values whose sizes are as far apart as the similarity allows."""
    import numpy as np

    rng = np.random.default_rng(6)
    for size in [*range(1, 60), 100, 333, 700]:
        pool = rng.integers(0, 2**62, size, dtype=np.uint64) | jaccard.FREQUENT
        less = pool[: -(-size * similarity // 100)]
        values = np.concatenate([np.sort(pool), np.sort(less)])
        found, of = jaccard.entries(values, np.array([0, size, len(values)]), similarity)
        assert set(found[of == 0]) & set(found[of == 1]), size


def test_similar_sets_are_paired_in_few_buckets():
    """In the first one that both have an entry of, so that no link is lost, and in hardly any other."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(7)
    shared = paired = 0
    for _ in range(20):
        one = np.sort(rng.integers(0, 2**62, 600, dtype=np.uint64))
        other = one[rng.random(600) < 0.95]
        found = pa.Table.from_batches(jaccard.index_postings(np.concatenate([one, other]), np.array([0, 600, 600 + len(other)]), 75, 40))
        together = []
        for row in range(found.num_rows):
            entry = postings.unpacked(found.slice(row, 1), {"entry": np.uint32})["entry"]
            owner = postings.unpacked(found.slice(row, 1), jaccard.OWNER)
            if len(owner["set"]) == 2 and set(entry[: owner["count"][0]]) & set(entry[owner["count"][0] :]):
                together.append(all(owner[name][0] != owner[name][1] for name in jaccard.EARLIER))
        assert together[0]
        shared, paired = shared + len(together), paired + sum(together)
    assert shared > 20 * 30 and paired < 20 * 4


def test_pieces_match_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    for row in rows:
        expected = library.encode(row["text"] or "")
        assert row["ids"] == expected and row["decoded"] == library.decode(expected)


def test_a_worker_remembers_few_words(monkeypatch):
    """Words beyond the bound are dropped, except those still in use, and ids stay the same."""
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    with open(MODEL, "rb") as file:
        table = pieces.PieceTable(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i in range(2000):
        text = f"the word{i} the"
        assert pieces.encode_batch(table, pa.array([text]))[0].as_py() == library.encode(text)
        assert len(table.known) + len(table.knew) <= 100 and b" the" in table.known | table.knew
        assert len(table.follows) + len(table.followed) <= 200


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    parts = {"xx": ["sta", "mur", "ok "], "yy": ["lei", "no ", "vé"]}  # two invented languages
    rows = [(i, "".join(rng.choice(parts[name]) for _ in range(60)), name) for i, name in enumerate(["xx", "yy"] * 60)]
    rows += [(900, None, "xx"), (901, "12 !", "yy"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.identify(docs, MODEL).collect()
    assert all(row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in out if row["doc_id"] < 900)
    assert {row["lang_pred"] for row in out if row["doc_id"] >= 900} == {"und"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row["lang_pred"] for row in language.identify(unlabelled, MODEL).collect()} == {"und"}


def test_fingerprints(docs):
    rows = merkle.with_next_text(docs).withColumn("print", merkle.fingerprint(F.col("text")))
    found = {row["doc_id"]: row for row in rows.collect()}
    for i, text in enumerate(TEXTS):
        assert found[i]["next_text"] == (TEXTS[i - 1] or "")
        for j in range(i):
            assert (found[i]["print"] == found[j]["print"]) == ((text or "") == (TEXTS[j] or ""))


def test_rows_without_an_id_follow_the_smallest(spark):
    rows = [(None, "none"), (1, "one"), (2, "two"), (3, "three")]
    found = merkle.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["text"]: row["next_text"] for row in found} == {"three": "two", "two": "one", "one": "none", "none": "three"}


def test_a_long_text_without_marks_resembles_its_edit(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(120)]
    text, edited = " ".join(words), " ".join(words[:80] + words[:40])
    one, other = merkle.fingerprint(F.lit(text)), merkle.fingerprint(F.lit(edited))
    near, far = spark.range(1).select(merkle.likeness(one, other), merkle.likeness(one, merkle.fingerprint(F.lit(" ".join(words[::-1]))))).first()
    assert near > 0.4 and far < 0.1


def test_an_edit_is_located(spark):
    rows = spark.createDataFrame([("one.\ntwo.\n\nthree. four.\n", "one.\ntwo.\n\nthree. five.\n")], "a string, b string")
    one, other = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    row = rows.select(merkle.changed_paragraphs(one, other), merkle.likeness(one, other)).first()
    assert row[0] == [3]
    assert 0.5 < row[1] < 1


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(len(WORD.findall(text or "")) for text in TEXTS)
    targets = {row["document"]["source"]: (row["source_size"], row["target"]) for row in rows}
    assert sum(target for _, target in targets.values()) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size for size, target in targets.values()) and max(row["copies"] for row in rows) <= 2
    assert mixing.repeated(mixing.mix_sources(docs)).count() == sum(row["copies"] for row in rows)


def test_shards(docs):
    rows = sharding.shard_documents(docs, 16).collect()
    assert all(row["grown_shard"] in (row["shard"], 16) for row in rows)
    for shard in range(16):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    jobs = [anchors.mark_repeats, runindex.mark_repeats, jaccard.similar_groups, merkle.with_next_text, mixing.mix_sources, sharding.shard_documents]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    assert language.identify(none, MODEL).count() == pieces.encode(none, MODEL).count() == 0
