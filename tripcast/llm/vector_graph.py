"""Near-duplicate vectors found by range search in a pruned neighbour graph.

Two vectors are linked when their cosine is at least 0.9. Equal vectors count as
one with a weight. The others are clustered around centres fitted on a bounded
sample, and each belongs to its two nearest clusters. Larger tables than these
centres can serve are clustered again within each of them, around some of the
vectors, so clusters keep their size however many vectors there are. Every cluster yields a
neighbour graph of its own, pruned so that edges lead in different directions;
a vector's lists from both clusters are united. Every vector then searches its
nearest clusters: from the medoid it follows the edges towards itself and goes
on until no reached vector in range is left unexpanded. Cosines are checked in double
precision. A sample of vectors is compared with the whole table; while too few
of their links were found, the search is repeated in more clusters, and at last
without the graph, by comparison with every vector of the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import runs

LEAST_COSINE = 0.9
SLACK = 0.05
CLUSTER_ROWS, CENTRES, SAMPLE_ROWS = 128, 4096, 20_000
HOMES, VISITS = 2, 4
# Only clusters of more members than a block are cut.
MEMBER_BLOCK, QUERY_BLOCK = 1024, 512
# Most leaders that a cell has on average, and rows for which one task chooses among them.
CELL_LEADERS, CELL_ROWS = 4096, 65_536
NEAR, EDGES, SPREAD = 48, 16, 1.2
EFFORT, STEP = 8, 4
AUDIT_ROWS, LEAST_RECALL = 256, 0.98


def as_units(vectors: pa.Array) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors.to_pylist()])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(units: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; a cluster that runs empty keeps its centre."""
    centres = units[np.random.default_rng(3).permutation(len(units))[:n]].copy()
    for _ in range(rounds):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def pruned_neighbours(units: np.ndarray) -> np.ndarray:
    """Up to 16 neighbours per vector, -1 for none.

    Of the nearest candidates a vector keeps the closest and drops those that are
    much closer to it than to the vector, again and again.
    """
    n = len(units)
    near = min(NEAR, n - 1)
    kept = np.full((n, EDGES), -1)
    if not near:
        return kept
    distance = 1 - units @ units.T
    np.fill_diagonal(distance, np.inf)
    around = np.argpartition(distance, near - 1, axis=1)[:, :near]
    away = np.take_along_axis(distance, around, axis=1)
    rows = np.arange(n)
    for edge in range(EDGES):
        at = away.argmin(axis=1)
        found = np.isfinite(away[rows, at])
        nearest = around[rows, at]
        kept[found, edge] = nearest[found]
        away[rows, at] = np.inf
        away[SPREAD * distance[nearest[:, None], around] <= away] = np.inf
    return kept


def range_search(units: np.ndarray, neighbours: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each query with every vector it reaches; -2 for the others."""
    cosine = np.full((len(queries), len(units)), -2.0)
    open_ = np.zeros(cosine.shape, bool)
    medoid = int((units @ units.sum(axis=0)).argmax())
    cosine[:, medoid] = queries @ units[medoid]
    open_[:, medoid] = True
    active, step = np.arange(len(queries)), 0
    while len(active):
        best = np.where(open_[active], cosine[active], -3)
        top = np.argpartition(-best, min(STEP, best.shape[1]) - 1, axis=1)[:, :STEP]
        value = np.take_along_axis(best, top, axis=1)
        goes_on = (value.max(axis=1) > -3) if step < EFFORT else (value.max(axis=1) >= LEAST_COSINE - SLACK)
        active, top, value = active[goes_on], top[goes_on], value[goes_on]
        rows, columns = np.nonzero(value > -3)
        at = top[rows, columns]
        open_[active[rows], at] = False
        reached = neighbours[at]
        row = np.repeat(active[rows], reached.shape[1])
        pair = np.unique(row[reached.ravel() >= 0] * len(units) + reached[reached >= 0])
        row, at = pair // len(units), pair % len(units)
        new = cosine[row, at] == -2
        row, at = row[new], at[new]
        cosine[row, at] = np.einsum("ij,ij->i", queries[row], units[at])
        open_[row, at] = True
        step += 1
    return cosine


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, ["cluster", "member_block"]):
        ids = group.column("id").to_numpy()
        near = pruned_neighbours(_units(group))
        source, _ = np.nonzero(near >= 0)
        target = near[near >= 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[source], ids[target]])), pa.array(np.concatenate([ids[target], ids[source]]))], names=["id", "near"])


def _units(group: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("unit").to_pylist()), float).reshape(group.num_rows, -1)


def _search(batches: Iterator[pa.RecordBatch], exact: bool) -> Iterator[pa.RecordBatch]:
    """Links of one block of queries with one block of a cluster.

    Each query gets the weight of the vectors it is linked with, and each vector
    the smallest id that links of this block connect it with.
    """
    for group in runs(batches, ["cluster", "member_block", "query_block"]):
        asks = group.column("asks").to_numpy(zero_copy_only=False)
        members, queries = (group.filter(pa.array(x)) for x in (~asks, asks))
        if not members.num_rows or not queries.num_rows:
            continue
        ids, query_ids = members.column("id").to_numpy(), queries.column("id").to_numpy()
        order = np.argsort(ids)
        lists = members.column("neighbours")
        flat = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids[order], flat), len(ids) - 1)
        local = np.where(ids[order][at] == flat, order[at], -1)
        size = np.diff(lists.offsets.to_numpy())
        table = np.full((len(ids), max(int(size.max(initial=0)), 1)), -1)
        table[np.repeat(np.arange(len(ids)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = local
        units, asked = _units(members), _units(queries)
        linked = (asked @ units.T if exact else range_search(units, table, asked)) >= LEAST_COSINE
        linked &= query_ids[:, None] != ids
        first = np.array([h[0] for h in members.column("homes").to_pylist()])
        visited = queries.column("homes").to_pylist()
        most = max(map(len, visited))
        visited = np.array([h + h[-1:] * (most - len(h)) for h in visited])
        cluster = group.column("cluster")[0].as_py()
        counted = (first == cluster) | ~(visited[:, :, None] == first).any(axis=1)
        links = (linked & counted) @ members.column("copies").to_numpy()
        low_query, low = query_ids.copy(), ids.copy()
        largest = np.iinfo(np.int64).max
        while True:
            new_query = np.minimum(low_query, np.where(linked, low, largest).min(axis=1))
            new = np.minimum(low, np.where(linked, new_query[:, None], largest).min(axis=0))
            if (new_query == low_query).all() and (new == low).all():
                break
            low_query, low = new_query, new
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([query_ids, ids])), pa.array(np.concatenate([links, np.zeros(len(ids), np.int64)])),
             pa.array(np.concatenate([low_query, low]))], names=["id", "links", "low"])


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its numbers are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, least_recall: float = LEAST_RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that has it. Null and zero
    vectors and those with null or non-finite numbers are linked with nothing,
    as are rows without an id. Vectors of different lengths are never linked; those
    of each length are searched on their own.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    good = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    found = rows.where(~usable(F.col("embedding")) | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for length in sorted(r[0] for r in good.select(F.size("embedding")).distinct().collect()):
        found = found.unionByName(_near_duplicates(good.where(F.size("embedding") == length), least_recall))
    return found


def _near_duplicates(good: DataFrame, least_recall: float) -> DataFrame:
    """The same for usable vectors of one length."""
    classes = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("embedding").toArrow().column("embedding")
    wanted = max(classes.count() // CLUSTER_ROWS, 1)
    centres = fit_centres(as_units(sample), min(wanted, CENTRES, len(sample)))
    nested = wanted > len(centres) > 0
    # Inner clusters are drawn at random, so there may be some more than wanted.
    clusters = len(centres) + 3 * wanted // 2 if nested else len(centres)
    audited = {r["id"]: r["expected"] for r in _audited(classes).collect()}
    expected = sum(audited.values())
    visits, exact = min(VISITS, clusters), False
    while True:
        found = stored(_links(_homes(classes, centres, visits, nested), exact), "vector-links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        # A vector without any found link has no row here and adds nothing.
        reached = found.where(F.col("id").isin(list(audited))).agg(F.sum("links")).first()[0] or 0
        if reached >= least_recall * expected or exact:
            break
        exact = visits == clusters
        visits = min(2 * visits, clusters)
    parts = connected_components(found.select("id", "low"))
    total = (classes.join(links, "id", "left").join(parts, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return good.join(total, "embedding").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _homes(classes: DataFrame, centres: np.ndarray, visits: int, nested: bool = False) -> DataFrame:
    """``id, copies, unit, homes``: up to ``visits`` clusters of each vector, the nearest first.

    If ``nested``, the centres only part the table into cells with clusters of their own.
    """
    nearest = min(max(visits // 2, HOMES), len(centres)) if nested else visits

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = as_units(batch.column("embedding"))
                homes = np.argsort(-(units @ centres.T), axis=1)[:, :nearest]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("copies"), pa.array([u.tobytes() for u in units], pa.binary()),
                     pa.array(list(homes), pa.list_(pa.int64()))], names=["id", "copies", "unit", "homes"])

    homes = stored(classes.mapInArrow(visit, "id bigint, copies bigint, unit binary, homes array<bigint>"), "vector-homes")
    return stored(_inner_homes(homes, centres, visits), "inner-homes") if nested else homes


def _inner_homes(cells: DataFrame, centres: np.ndarray, visits: int) -> DataFrame:
    """The same with clusters inside the cells that ``homes`` of ``cells`` names.

    One vector in 128 leads a cluster; a cell without any is one cluster. A cell has
    about 4096 leaders at most, so only the clusters of a very crowded one grow.
    """
    near = cells.select("id", "unit", F.posexplode("homes").alias("place", "cell"))
    # One row per centre.
    near = near.join(F.broadcast(near.groupBy("cell").agg(F.count("*").alias("n"))), "cell").withColumn(
        "parts", F.ceil(F.col("n") / CELL_ROWS).cast("int"))
    drawn = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    leaders = near.where((F.col("place") < HOMES) & (drawn < F.least(F.lit(1 / CLUSTER_ROWS), CELL_LEADERS / F.col("n")))).select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"), "id", "unit")
    asking = near.select("cell", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.lit(True).alias("asks"), "id", "unit")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        led, names, units = None, None, None
        for group in runs(batches, ["cell", "part", "asks"]):
            cell, part = group.column("cell")[0].as_py(), group.column("part")[0].as_py()
            if led != (cell, part):
                led, names, units = (cell, part), np.array([-1 - cell]), centres[cell:cell + 1]
            if not group.column("asks")[0].as_py():
                names, units = group.column("id").to_numpy(), _units(group)
                continue
            count = min(visits, len(names))
            for start in range(0, group.num_rows, QUERY_BLOCK):
                asked = group.slice(start, QUERY_BLOCK)
                away = -(_units(asked) @ units.T)
                best = np.argpartition(away, count - 1, axis=1)[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked.column("id").to_numpy(), count)), pa.array(np.take_along_axis(away, best, axis=1).ravel()),
                     pa.array(names[best].ravel())], names=["id", "away", "cluster"])

    keys = ["cell", "part", "asks"]
    found = leaders.unionByName(asking).repartition("cell", "part").sortWithinPartitions(*keys).mapInArrow(
        choose, "id bigint, away double, cluster bigint")
    sorted_homes = F.transform(F.array_sort(F.collect_list(F.struct("away", "cluster"))), lambda x: x["cluster"])
    homes = found.groupBy("id").agg(F.slice(F.array_distinct(sorted_homes), 1, visits).alias("homes"))
    return cells.drop("homes").join(homes, "id")


def _links(homes: DataFrame, exact: bool = False) -> DataFrame:
    """``id, links, low`` from every search of a vector in a block of a cluster.

    An ``exact`` search compares with all vectors of the block.
    """
    visited = homes.select("*", F.posexplode("homes").alias("place", "cluster"))
    sizes = visited.groupBy("cluster").agg(
        F.ceil(F.sum((F.col("place") < HOMES).cast("int")) / MEMBER_BLOCK).cast("int").alias("member_blocks"),
        F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    placed = visited.join(sizes, "cluster")
    block = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1))
    members = placed.where(F.col("place") < HOMES).withColumn("member_block", block("member_blocks"))
    graph = (members.select("cluster", "member_block", "id", "unit").repartition("cluster", "member_block")
             .sortWithinPartitions("cluster", "member_block").mapInArrow(_build, "id bigint, near bigint")
             .groupBy("id").agg(F.collect_set("near").alias("neighbours")))
    shared = ["cluster", "id", "copies", "unit", "homes"]
    answering = members.join(graph, "id", "left").select(
        *shared, F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"), "member_block",
        every("query_blocks").alias("query_block"), F.lit(False).alias("asks"))
    asking = placed.select(*shared, F.array().cast("array<bigint>").alias("neighbours"), every("member_blocks").alias("member_block"),
                           block("query_blocks").alias("query_block"), F.lit(True).alias("asks"))
    keys = ["cluster", "member_block", "query_block"]
    return answering.unionByName(asking).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _search(batches, exact), "id bigint, links bigint, low bigint").where("links > 0 or id <> low")


def _audited(classes: DataFrame) -> DataFrame:
    """Some vectors with the weight of all their links, by comparison with every row."""
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDIT_ROWS).select("id", "embedding").toArrow()
    queries, own = as_units(sample.column("embedding")), sample.column("id").to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                linked = queries @ as_units(batch.column("embedding")).T >= LEAST_COSINE
                linked &= own[:, None] != batch.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(linked @ batch.column("copies").to_numpy())], names=["id", "expected"])

    return classes.mapInArrow(compare, "id bigint, expected bigint").groupBy("id").agg(F.sum("expected").alias("expected"))


def table_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates in the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
