import math

import numpy as np

from tripcast.llm import vector_graph
from tripcast.llm.vector_graph import near_duplicate_vectors


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows = list(rng.normal(size=(500, 16)))
    for _ in range(40):
        base = rng.normal(size=16)
        rows += [base + rng.normal(size=16) * 0.12 for _ in range(rng.integers(2, 9))]
    hot = rng.normal(size=16)
    rows += [hot + rng.normal(size=16) * 0.03 for _ in range(700)] + [hot] * 300 + [hot * 2]
    rows = [r.tolist() for r in rows]
    rows += [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, []]
    return [(i * 7 % 10007, r) for i, r in enumerate(rows)]


def brute_force(rows):
    good = [(i, v) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    ids = np.array([i for i, _ in good])
    units = np.array([v for _, v in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low, 1 << 40).min(axis=1))
        if (new == low).all():
            break
        low = new
    result = {i: (0, i) for i, _ in rows}
    return result | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), low)}


def test_links_and_components_reach_the_recall(spark):
    rows = made_up_vectors()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(6)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(docs).collect()}
    truth = brute_force(rows)
    assert got.keys() == truth.keys()
    assert all(got[i][0] <= truth[i][0] for i in truth)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in truth.values())
    assert sum(got[i][1] == truth[i][1] for i in truth) >= 0.99 * len(truth)


def test_few_rows(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], kind)).collect() == []
    rows = [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (1, [2.0, 0.1]), (None, [1.0, 0.0]), (9, None)]
    got = sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert got == [(1, 2, 1, True), (3, 2, 1, False), (3, 2, 1, False), (9, 0, 9, True), (None, 0, None, True)]


def test_vectors_of_different_lengths_are_not_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.1]), (5, [1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]


def test_pairs_split_by_cluster_borders_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CLUSTER_ROWS", 4)
    monkeypatch.setattr(vector_graph, "VISITS", 1)
    rng = np.random.default_rng(8)
    bases = rng.normal(size=(300, 16))
    rows = [v.tolist() for b in bases for v in (b, b + rng.normal(size=16) * 0.3)]
    docs = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = sum(r.n_links for r in near_duplicate_vectors(docs).collect())
    assert found >= 0.95 * sum(n for n, _ in brute_force(list(enumerate(rows))).values())


def test_clusters_keep_their_size_in_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CENTRES", 4)
    monkeypatch.setattr(vector_graph, "CLUSTER_ROWS", 32)
    rng = np.random.default_rng(4)
    sizes = []
    for n in (1500, 6000):
        units = rng.normal(size=(n, 8))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        classes = spark.createDataFrame([(i, 1, u.tolist()) for i, u in enumerate(units)], "id bigint, copies bigint, embedding array<double>")
        homes = [r.homes for r in vector_graph._homes(classes, vector_graph.fit_centres(units, 4), 4, nested=True).select("homes").collect()]
        assert len(homes) == n and all(len(set(h)) == len(h) for h in homes)
        members = np.unique([c for h in homes for c in h[:2]], return_counts=True)[1]
        sizes.append((members ** 2).sum() / n)
    assert sizes[1] < 1.5 * sizes[0]


def test_links_are_found_in_nested_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CENTRES", 4)
    monkeypatch.setattr(vector_graph, "CLUSTER_ROWS", 32)
    monkeypatch.setattr(vector_graph, "CELL_ROWS", 200)
    test_links_and_components_reach_the_recall(spark)
