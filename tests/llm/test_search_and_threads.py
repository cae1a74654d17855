"""Vector search and quotation linking on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tankbooks.llm import covertree, quotation


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[50:150] = vectors[50]  # many copies, so that ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (3, vectors[3].tolist())]
    df = spark.createDataFrame(rows, "id long, embedding array<double>")
    df = df.select("id", covertree.whole_numbers(F.col("embedding")).alias("vector"))
    found = {}
    for row in covertree.top_k(df, df.where("id % 20 = 0"), k=7, block=150).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], row["score"]))
    whole = np.floor(64 * vectors)
    for i in range(0, 400, 20):
        scores = whole @ whole[i]
        best = sorted((j for j in range(400) if j != i), key=lambda j: (-scores[j], j))[:7]
        assert found.pop(i) == [(j, int(scores[j])) for j in best]
    assert not found


def test_quotes_become_a_tree(spark):
    rows = [  # an invented thread
        (1, 0, "user", "Shall we meet?\nThanks"),
        (1, 1, "user", "> Shall we  meet?\nYes, at noon.\nThanks"),
        (1, 2, "user", "> > shall we meet?\n> Yes, at noon.\nFine"),
        (1, 3, "user", ">Shall we meet?\nNo"),
        (1, 4, "user", None),
        (2, 5, "user", "> Yes, at noon.\nOther thread"),
        (None, None, "user", "lost"),
        (1, 3, "user", ">Shall we meet?\nNo"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {(r["thread"], r["message"]): r for r in quotation.link_quotations(df).collect()}
    assert {k: (r["parent"], r["depth"]) for k, r in out.items() if k[0] == 1} == {
        (1, 0): (None, 0), (1, 1): (0, 1), (1, 2): (1, 2), (1, 3): (0, 1), (1, 4): (None, 0)
    }
    assert out[1, 2]["text"] == "Fine" and out[1, 1]["text"] == "Yes, at noon.\nThanks"
    assert out[2, 5]["parent"] is None and (None, None) in out


def test_a_quote_wrapped_anew_finds_its_message(spark):
    rows = [  # an invented thread
        (1, 0, "user", "The pump at the north gate\nstopped at noon.\n\nCan you look?"),
        (1, 1, "user", "I can."),
        (1, 2, "user", "> The pump at\n> the north gate stopped\n> at noon.\n>\n> Can you\n> look?\nTomorrow."),
        (1, 3, "user", ">> The pump at the north\n>> gate stopped at noon.\n> Tomorrow.\nThanks"),
        (1, 4, "user", "> stopped at noon.\nAgain?"),
    ]
    out = quotation.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["message"]: r["parent"] for r in out.collect()} == {0: None, 1: None, 2: 0, 3: 2, 4: 0}


def test_quotations_of_an_empty_table(spark):
    assert quotation.link_quotations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
