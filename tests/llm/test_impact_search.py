import math
import os

import duckdb
import numpy as np

from tripcast.llm import impact_search
from tripcast.llm.impact_search import NEAREST_VECTORS_SQL, Segments, nearest_vectors, search_all, whole_vectors


def test_segments_keep_every_possible_member():
    rng = np.random.default_rng(3)
    values = rng.integers(-60, 60, (700, 12))
    values[50:60] = values[3]
    segments = Segments(values)
    for own in range(0, 700, 7):
        rows, scores = segments.search(values[own], own)
        exact = values @ values[own]
        exact[own] = -(1 << 40)
        assert (scores == exact[rows]).all()
        assert set(np.flatnonzero(exact >= np.sort(exact)[-5])) <= set(rows.tolist())


def test_table_equals_sql(spark, tables_mid):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{os.path.join(tables_mid, 'embeddings.parquet')}')")
    got = sorted(map(tuple, nearest_vectors(spark, tables_mid).collect()))
    assert got == sorted(con.execute(NEAREST_VECTORS_SQL).fetchall())


def test_odd_rows(spark):
    kind = "vec_id bigint, embedding array<double>"
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (3, None), (4, [math.nan, 1.0]), (5, [None, 1.0]),
            (6, []), (None, [9.0, 9.0]), (7, [0.0, 0.0]), (8, [1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, kind))
    got = sorted(map(tuple, search_all(vectors, vectors.where("id = 0")).collect()))
    assert got == [(0, 1, 1, 32768), (0, 2, 2, 32768), (0, 3, 7, 0)]
    empty = whole_vectors(spark.createDataFrame([], kind))
    assert search_all(empty, empty).collect() == []


def test_queries_spread_over_many_tasks(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 50), ("QUERY_ROWS", 20), ("TASK_QUERY_BLOCKS", 2)):
        monkeypatch.setattr(impact_search, name, value)
    values = np.random.default_rng(6).integers(-9, 9, (400, 6))
    vectors = spark.createDataFrame(list(enumerate(values.tolist())), "id bigint, vector array<bigint>")
    got = sorted(map(tuple, search_all(vectors, vectors.where("id % 3 = 0")).collect()))
    truth = []
    for q in range(0, 400, 3):
        scores = values @ values[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        truth += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == truth
