"""Benchmark decontamination against a plain scan, on small made-up texts."""

import random
import re

from tankbooks.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, test in items:
        test = words_of(test)
        size = min(10, len(test))
        windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows and item is not None:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_are_those_of_a_plain_scan(spark, monkeypatch):
    rng = random.Random(1)
    pool = ["a", "b", "cé", "d1", "ß", "zz"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(pool) for _ in range(n))
    tests = [(i, text(rng.choice([1, 4, 9, 10, 11, 40]))) for i in range(8, 40)]
    tests += [(1, None), (2, ""), (3, "?!"), (None, "a"), (8, tests[0][1]), (9, "again b"), (50, text(9000))]
    tests = [(item, test) for item, test in tests if test != "a"] + [(None, "a b")]
    docs = [None, "", "--", "Again B", "xx " * 30, tests[-2][1] + " tail", text(3000)]
    docs += [f"New {tests[i][1].upper() if i % 2 else tests[i][1]}-new {text(5)}" for i in range(20)] + ["a\x00b"] * 3
    rows = spark.createDataFrame([(i, doc, "x") for i, doc in enumerate(docs)], "doc_id long, text string, items string")
    items = spark.createDataFrame(tests, "item_id long, text string")
    wanted = [expected(doc, tests) for doc in docs]
    for limit in (leaks.AT_ONCE, 20_000):
        monkeypatch.setattr(leaks, "AT_ONCE", limit)
        out = {row["document"]["doc_id"]: row for row in leaks.mark_leaks(rows.repartition(2), items).collect()}
        assert [(out[i]["n_words"], out[i]["n_hit"], out[i]["items"]) for i in range(len(docs))] == wanted
    kept = {row["doc_id"] for row in leaks.without_leaks(rows, items).collect()}
    assert kept == {i for i, (_, hit, _) in enumerate(wanted) if not hit}


def test_longest_matches_are_located(spark):
    test = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"intro {test} outro"), (2, " ".join(f"w{i}" for i in range(5, 19)))], "doc_id long, text string")
    tests = spark.createDataFrame([(7, test)], "item_id long, text string")
    found = {row["document"]["doc_id"]: [tuple(m) for m in row["matches"]] for row in leaks.mark_leaks(docs, tests).collect()}
    assert found == {1: [("7", 1, 31)], 2: [("7", 0, 14)]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert leaks.mark_leaks(docs.limit(0), tests).count() == 0
    assert leaks.mark_leaks(docs, tests.limit(0)).first()["n_words"] == 2
