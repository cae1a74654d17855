"""Hard-negative mining against plain sorting of all scores, on made-up vectors."""

import numpy as np
import pytest

from tankbooks.llm import vertical


def expected(ids, labels, vectors, anchors):
    scores = (vectors @ vectors.T).astype(int)
    out = set()
    for a in anchors:
        ranked = sorted((j for j in range(len(ids)) if j != a), key=lambda j: (-scores[a, j], ids[j]))
        for p in [j for j in ranked if labels[j] == labels[a]][:5]:
            high = scores[a, p]
            inside = [j for j in ranked if labels[j] != labels[a] and 50 * high <= 100 * scores[a, j] <= 95 * high]
            out |= {(ids[a], ids[p], rank, ids[j], high, scores[a, j]) for rank, j in enumerate(inside[:3], 1)}
    return out


@pytest.mark.parametrize("size", [3, 20])
def test_negatives_are_those_of_a_full_sort(spark, monkeypatch, size):
    monkeypatch.setattr(vertical, "BLOCK", 150)
    rng = np.random.default_rng(size)
    vectors = np.floor(rng.normal(size=(500, size)) * 20)
    vectors[:, 0] += 25
    vectors[100:250] = vectors[100]  # copies, so that ties decide
    vectors[400:] *= -1
    labels = rng.integers(0, 4, 500)
    labels[120:200] = 1
    labels[7] = 9  # alone
    rows = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(900, None, vectors[0].tolist(), "x"), (None, 1, vectors[0].tolist(), "x"), (901, 1, None, None), rows[3]]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>, score string")
    found = [tuple(row) for row in vertical.mine_negatives(df, df.where("id % 7 = 0 or id is null or id >= 900")).collect()]
    wanted = expected(range(500), labels, vectors, range(0, 500, 7))
    assert len(found) == len(wanted) and set(found) == wanted


def test_the_scan_drops_rows_before_it_has_read_all_columns():
    rng = np.random.default_rng(1)
    columns = rng.integers(-9, 9, (64, 2000)).astype(float)
    anchor = np.where(np.arange(64) < 6, 100.0, 1.0)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            part = np.asarray(self)[key]
            read.append(part.size)
            return part

    ids, scores = next(vertical.scan(columns.view(Watched), anchor, np.ones(2000, bool), np.arange(2000), np.array([[-np.inf, np.inf]]), 5))
    assert sorted(scores)[::-1] == sorted(anchor @ columns)[:-6:-1]
    assert sum(read) < columns.size / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<double>")
    one = spark.createDataFrame([(1, 1, [1.0])], none.schema)
    assert vertical.mine_negatives(none, none).count() == vertical.mine_negatives(one, one).count() == 0
