"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
import pandas as pd
import pytest

from drawlab.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, rank string"
ODD = [
    (900, None, 1, "x"), (901, [0.0] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [None] + [1.0] * 7, 1, "x"), (904, [], 1, "x"),
    (905, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), (910, [1.0] * 3, 1, "x"),
]


def brute_force(points, labels, anchors):
    ids = np.arange(len(points))
    whole = np.floor(256 * points.astype(float))
    want = []
    for anchor in anchors:
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]
        for positive in same:
            score = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 80 * score <= 100 * scores[i] <= 100 * score][:5]
            want += [(anchor, positive, n + 1, i, int(score), int(scores[i])) for n, i in enumerate(hard)]
    return sorted(tuple(int(x) for x in row) for row in want)


@pytest.mark.parametrize("shard,leaf", [(8192, 256), (150, 10)])
def test_equal_to_brute_force(spark, monkeypatch, shard, leaf):
    monkeypatch.setattr(negatives, "SHARD", shard)
    monkeypatch.setattr(negatives, "LEAF", leaf)
    random = np.random.default_rng(4)
    points = np.float32(random.normal(size=(40, 8)).repeat(15, 0) + random.normal(size=(600, 8)) * 0.3)
    points[50:120] = points[50]  # a group of copies
    labels = random.integers(0, 4, 600)
    rows = [(i, p.tolist(), int(x), "x") for i, (p, x) in enumerate(zip(points, labels))]
    table = spark.createDataFrame(rows + ODD + rows[:30], ROWS)  # some rows come twice
    got = negatives.hard_negatives(table, "vec_id % 10 = 0 and vec_id < 900")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    # The zero vector (id 901) is a row like any other here, but scores 0, too low for these windows.
    assert sorted(tuple(r) for r in got.collect()) == brute_force(points, labels, range(0, 600, 10))


def test_a_tree_leaves_subtrees_out(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 10)
    random = np.random.default_rng(4)
    points = np.floor(256 * (random.normal(size=(40, 8)).repeat(50, 0) + random.normal(size=(2000, 8)) * 0.01))
    tree, looked = negatives.AnnulusTree(points), []
    compare = negatives._Search.compare
    monkeypatch.setattr(negatives._Search, "compare", lambda self, rows, asked: (looked.append(len(rows) * len(asked)), compare(self, rows, asked)))
    asked = pd.DataFrame({"id": range(0, 2000, 50), "low": -np.inf, "high": np.inf})
    label = np.zeros(2000, int)
    negatives._Search(tree, np.arange(2000), label, asked, points[::50], label[::50], 5, True)
    assert sum(looked) < 2000 * 40 / 4


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), "vec_id % 10 = 0").count() == 0
