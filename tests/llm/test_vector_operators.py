"""Vector operators against brute force on small made-up rows, odd ones included."""

import numpy as np

from drawlab.llm import near_vectors, nearest

ROWS = "vec_id long, embedding array<float>, kept string"
ODD = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [None] + [1.0] * 7, "x"), (904, [], "x")]


def made():
    random = np.random.default_rng(4)
    points = random.normal(size=(20, 8)).repeat(10, 0) + random.normal(size=(200, 8)) * 0.25
    points[50:55] = points[50]
    return np.float32(points)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 40)  # several cells and tiles
    points = made()
    rows = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + ODD, ROWS)
    got = {r.vec_id: r for r in near_vectors.near_vectors(rows).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9 - 1e-12
    label = np.arange(200)
    for _ in range(200):
        label = np.where(linked, label, 999).min(1)
    assert [got[i].n_links for i in range(200)] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(200)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0


def test_pivots_that_nearly_coincide_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 10)
    random = np.random.default_rng(5)
    one = random.normal(size=8)
    points = np.vstack([one * random.uniform(0.1, 9, (40, 1)), one + random.normal(size=(40, 8)) * np.logspace(-9, -1, 40)[:, None]])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(rows).collect()}
    assert [got[i] for i in range(80)] == want.tolist()


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 60)
    monkeypatch.setattr(nearest, "LEAF", 8)
    points = made()
    rows = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + ODD, ROWS)
    got = sorted(tuple(r) for r in nearest.top_inner_products(rows, "vec_id % 10 = 0", k=5).collect())
    whole = np.vstack([np.floor(256 * points.astype(float)), np.zeros((1, 8))])
    ids = np.array([*range(200), 901])
    want = []
    for q in range(0, 200, 10):
        order = [i for i in np.lexsort((ids, -(whole @ whole[q]))) if ids[i] != q][:5]
        want += [(q, n + 1, int(ids[i]), int(whole[i] @ whole[q])) for n, i in enumerate(order)]
    assert got == sorted(want)
