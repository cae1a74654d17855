"""The stages of the corpus pipeline on made-up rows: nulls, copies, clashing names and empty tables."""

import random

import pytest

import corpus_pipeline

CLASHING = ["score", "lang_pred", "row", "new_text", "document", "others", "component_id", "size", "copies", "kept", "ids"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    parts = {"xx": ["sta", "mur", "ok "], "yy": ["lei", "no ", "vé"]}  # two invented languages
    texts = [("".join(rng.choice(parts[name]) for _ in range(150)), name) for name in ["xx", "yy"] * 30]
    texts += [(texts[0][0], None), (texts[1][0] + " more", "yy"), (None, "xx"), ("", None), ("12 ?", "yy"), (" \n", "xx")]
    rows = [(i, text, lang, [None, "s1", "s2"][i % 3], i, *CLASHING) for i, (text, lang) in enumerate(texts)]
    rows += [(None, texts[2][0], None, None, None, *CLASHING), rows[4], rows[4]]
    names = ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {names}").repartition(3).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_odd_rows(spark, docs, name, stage):
    last = name == corpus_pipeline.STAGES[-1][0]
    out = stage(spark, docs, "")
    rows = out.collect()
    assert rows and stage(spark, docs.limit(0), "").count() == 0
    if not last:
        assert out.columns == docs.columns
        assert all(row[column] == column for row in rows for column in CLASHING)


def test_unknown_languages_go_and_labels_are_filled(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert len(kept) == docs.count() - 4
    assert all(row["lang"] in ("xx", "yy") for row in kept)


def test_mix_repeats_documents_of_heavy_sources(spark, docs):
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    words = lambda df, source: sum(len((row["text"] or "").split()) for row in df.where(source).collect())
    assert words(mixed, "source = 's1'") > 1.3 * words(docs, "source = 's1'")


def test_tokens_of_every_row(spark, docs):
    rows = corpus_pipeline.to_tokens(spark, docs, "").collect()
    assert len(rows) == docs.count()
    assert all(bool(row["ids"]) for row in rows if row["doc_id"] is not None and row["doc_id"] < 60)


def test_the_whole_run(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(row["ids"] for row in rows)
