"""Exact top-k search by inner product over an impact-ordered index.

The index holds blocks of vectors. In each dimension of a block, vectors with
about the same value form a posting segment with its smallest and largest value.
A query sorts the segments by what they can add to a score at most and adds them
up in that order. After each portion it compares what every vector could still
reach with the scores already certain, and it stops once only a few vectors can
belong to the result. These are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import runs

QUERY_EVERY = 50
TOP = 5
SCALE = 256
BLOCK_ROWS, QUERY_ROWS = 4096, 256
# A task searches one index block for so many blocks of queries.
TASK_QUERY_BLOCKS = 64
LEVELS = 64
PORTIONS = (0.4, 0.7, 1.0)
FEW = 64


class Segments:
    """Posting segments of one block of integer vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        low = values.min(axis=0)
        width = (values.max(axis=0) - low) // LEVELS + 1
        key = ((values - low) // width + np.arange(values.shape[1]) * LEVELS).T.ravel()
        order = np.argsort(key, kind="stable")
        self.starts = np.flatnonzero(np.append(True, np.diff(key[order]) > 0))
        self.sizes = np.diff(np.append(self.starts, len(order)))
        self.rows = order % len(values)
        flat = values.T.ravel()[order]
        self.low, self.high = np.minimum.reduceat(flat, self.starts), np.maximum.reduceat(flat, self.starts)
        self.dimension = key[order][self.starts] // LEVELS
        self.first = np.flatnonzero(np.append(True, np.diff(self.dimension) > 0))

    def search(self, query: np.ndarray, own: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``top`` best, ties included, and their scores.

        ``own`` is a row to leave out, or -1.
        """
        weight = query[self.dimension]
        most = np.where(weight > 0, weight * self.high, weight * self.low)
        least = np.minimum.reduceat(most, self.first)
        impact = most - np.repeat(least, np.diff(np.append(self.first, len(most))))
        order = np.argsort(-impact, kind="stable")
        mass = np.cumsum(self.sizes[order])
        reached = np.full(len(self.values), least.sum())
        done = 0
        for portion in PORTIONS:
            until = int(np.searchsorted(mass, portion * mass[-1], "left")) + 1
            taken = order[done:until]
            sizes = self.sizes[taken]
            places = np.arange(sizes.sum()) + np.repeat(self.starts[taken] - (np.cumsum(sizes) - sizes), sizes)
            reached += np.bincount(self.rows[places], np.repeat(impact[taken], sizes), len(reached)).astype(np.int64)
            done = until
            rest = order[done:]
            open_ = np.zeros(len(self.first), np.int64)
            np.maximum.at(open_, self.dimension[rest], impact[rest])
            if own >= 0:
                reached[own] = np.iinfo(np.int64).min // 2
            count = min(top, len(reached) - (own >= 0))
            if count <= 0:
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            best = np.argpartition(-reached, count - 1)[:count]
            certain = (self.values[best] @ query).min()
            possible = np.flatnonzero(reached + open_.sum() >= certain)
            if len(possible) <= FEW or done >= len(order):
                break
        possible = possible[possible != own]
        return possible, self.values[possible] @ query


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block with its ids and integer vectors."""
    for group in runs(batches, ["block"]):
        ids = group.column("id").to_numpy()
        values = np.array(group.column("vector").to_pylist(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [group.column("block")[:1], pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
            names=["block", "ids", "vectors"])


def search_all(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` best rows for each query.

    Both tables hold ``id`` and ``vector``, an array of whole numbers of one
    length; ids are distinct in each. A row with the query's own id is left out.
    Equal scores are ranked by the smaller id.
    """

    def blocks_of(table: DataFrame, rows: int) -> tuple[DataFrame, int]:
        n = max(-(-table.count() // rows), 1)
        return (table.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block"))
                .repartition("block").sortWithinPartitions("block").mapInArrow(_pack, "block int, ids binary, vectors binary")), n

    index, n = blocks_of(vectors, BLOCK_ROWS)
    asked, m = blocks_of(queries, QUERY_ROWS)
    tasks = -(-m // TASK_QUERY_BLOCKS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # An index block comes once per task, followed by all queries of the task.
    index = index.select("block", every(tasks).alias("task"), F.lit(False).alias("asks"), "ids", "vectors")
    asked = asked.select(every(n).alias("block"), F.pmod("block", F.lit(tasks)).alias("task"), F.lit(True).alias("asks"), "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                own_ids = np.frombuffer(row["ids"], np.int64)
                values = np.frombuffer(row["vectors"], np.int64).reshape(len(own_ids), -1)
                if not row["asks"]:
                    block, ids, segments = row["block"], own_ids, Segments(values)
                    by_id = np.argsort(ids)
                elif row["block"] == block:
                    place = by_id[np.minimum(np.searchsorted(ids[by_id], own_ids), len(ids) - 1)]
                    found: list[list[np.ndarray]] = [[], [], []]
                    for query_id, query, at in zip(own_ids, values, np.where(ids[place] == own_ids, place, -1)):
                        rows, scores = segments.search(query, int(at), top)
                        best = np.lexsort((ids[rows], -scores))[:top]
                        for column, part in zip(found, (np.full(len(best), query_id), ids[rows[best]], scores[best])):
                            column.append(part)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["query_id", "vec_id", "score"])

    found = (index.unionByName(asked).repartition("block", "task").sortWithinPartitions("block", "task", "asks")
             .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``id, vector`` with each component times 256, rounded down.

    Rows without an id, and vectors that are null, hold null or non-finite
    numbers, or differ in length from most others are left out. A repeated id
    counts once, with the smallest of its vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), numbers.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("bigint")).alias("vector"))
    rows = stored(rows.groupBy("id").agg(F.min("vector").alias("vector")), "whole-vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return search_all(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))


# The same result by comparing every pair, as DuckDB SQL over ``embeddings``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id) AS rank,
       c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""
