"""Merkle trees over a table: one hash that vouches for every row, and a proof for each.

The rows of each group (a language, say) are the leaves of a tree of their own,
and the tops of these trees are the leaves of a last one. A slot pivot builds
them: conditional aggregates spread the children of each parent into columns.
Concatenating the columns and hashing them gives the parent; leaving out a
child's own column gives its siblings, which prove that child.

One pivot covers several levels, as far as ``PIVOT_SLOTS`` columns reach, so the
nodes are shuffled once for all of them and a group never holds more rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.operators.joins import bounded_broadcast

FANOUT = 2
PIVOT_SLOTS = 16
_STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, concatenated as UTF-8 text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in the given order from 0; equal rows follow in any order.

    The order is spread over range partitions, whose sizes give the place of each one's first row.
    """
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    rows = stored(rows.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
                  .withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("at", 33)
    parts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    ahead = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = parts.select("part", (F.coalesce(ahead, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("part", part).join(F.broadcast(shift), "part").withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _levels(fanout: int) -> int:
    """How many levels of a tree one pivot covers."""
    levels = 1
    while fanout ** (levels + 1) <= PIVOT_SLOTS:
        levels += 1
    return levels


def _spread(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes below each parent ``width`` times as high, one column each."""
    slot = F.col("at") % width
    return nodes.groupBy("tree", "n", F.floor(F.col("at") / width).cast("bigint").alias("at")).agg(
        *[F.max(F.when(slot == s, F.col("node"))).alias(f"slot{s}") for s in range(width)])


def _hashed(spread: DataFrame, fanout: int, level: int) -> DataFrame:
    """Adds the hashes of each level above the slots: ``hashes0`` of the slots themselves up to the last level.

    Level ``j`` of a tree with ``n`` leaves has one node left, its root, as soon as
    ``fanout ** j`` reaches ``n``; from there on it is handed up as it is.
    """
    levels = _levels(fanout)
    rows = spread.withColumn("hashes0", F.array_compact(F.array(*[F.col(f"slot{s}.hash") for s in range(fanout**levels)])))
    for depth in range(levels):
        below = F.col(f"hashes{depth}")
        runs = F.transform(F.sequence(F.lit(1), F.size(below), F.lit(fanout)), lambda i: digest(F.array_join(F.slice(below, i, fanout), "")))
        rows = rows.withColumn(f"hashes{depth + 1}", F.when(_goes_on(fanout, level + depth), runs).otherwise(below))
    return rows


def _goes_on(fanout: int, level: int) -> Column:
    """Whether the tree has more than one node at a level."""
    return F.col("n") > F.lit(fanout**level).cast("decimal(38,0)")


def _siblings(slot: int, fanout: int, level: int) -> Column:
    """Per level, what stands before and after the slot's ancestor in its run."""
    steps = []
    for depth in range(_levels(fanout)):
        own = slot // fanout**depth
        first, row = own - own % fanout, F.col(f"hashes{depth}")
        steps.append(F.when(_goes_on(fanout, level + depth), F.struct(
            F.array_join(F.slice(row, first + 1, own - first), "").alias("before"),
            F.array_join(F.slice(row, own + 2, first + fanout - own - 1), "").alias("after"))))
    return F.array_compact(F.array(*steps))


def _build(leaves: DataFrame, fanout: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Pivots of all trees, lowest first, and ``tree, hash`` of their tops.

    ``leaves`` holds ``tree``, its number of leaves ``n``, the place ``at`` in it and a
    ``node`` with its ``hash``; ``most`` is the largest ``n``.
    """
    levels, pivots, nodes = _levels(fanout), [], leaves
    while True:
        pivots.append(stored(_spread(nodes, fanout**levels), "tree-nodes"))
        nodes = _hashed(pivots[-1], fanout, levels * (len(pivots) - 1)).select("tree", "n", "at", F.struct(F.col(f"hashes{levels}")[0].alias("hash")).alias("node"))
        if fanout ** (levels * len(pivots)) >= most:
            return pivots, nodes.select("tree", F.col("node.hash").alias("hash"))


def _prove(pivots: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The ``node`` of every leaf with its tree's ``top`` and the ``steps`` from the leaf to it and on.

    ``tops`` holds ``tree``, ``top`` and the ``steps`` that lead on from there. Proofs travel
    down from parent to children, so only parents' proofs are shuffled.
    """
    levels = _levels(fanout)
    above = tops.withColumn("at", F.lit(0).cast("bigint"))
    for i in reversed(range(len(pivots))):
        children = F.array_compact(F.array(*[F.when(F.col(f"slot{s}").isNotNull(), F.struct(
            F.col(f"slot{s}").alias("node"), (F.col("at") * fanout**levels + s).alias("at"),
            _siblings(s, fanout, levels * i).alias("own"))) for s in range(fanout**levels)]))
        rows = _hashed(pivots[i], fanout, levels * i).select("tree", "at", children.alias("children"))
        above = rows.join(above, ["tree", "at"]).select("tree", "top", "steps", F.explode_outer("children").alias("c")).select(
            "tree", "top", "c.at", "c.node", F.concat("c.own", "steps").alias("steps"))
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda h, s: digest(s["before"], h, s["after"]))


def manifest(rows: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``key, leaf, claimed, subroot, root, steps`` for every row of ``rows``.

    ``rows`` holds the digest ``leaf`` of each row, its ``key`` and its ``tree``, and
    ``claimed``, the digest of the copy to be checked against the manifest (null if
    there is none). Leaves stand in the order of their keys, null first and ties by
    digest; trees in the order of their names, null first. Runs of ``fanout`` nodes
    become their parent; a last run may be shorter. ``steps`` lists the siblings
    ``before`` and ``after`` each node on the way to ``root``. Repeated rows are
    leaves of their own and an empty table has no rows here either.
    """
    leaves = stored(_numbered(rows.select("tree", "key", "leaf", "claimed"), "tree", "key", "leaf"), "leaves")
    trees = leaves.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = stored(_numbered(trees, "tree").select(F.col("tree").alias("name"), F.col("at").alias("tree"), "first", "n"), "trees")
    size = trees.agg(F.max("n"), F.count(F.lit(1))).first()
    nodes = leaves.withColumnRenamed("tree", "of").join(bounded_broadcast(trees), F.col("of").eqNullSafe(F.col("name"))).select(
        "tree", "n", (F.col("at") - F.col("first")).alias("at"), F.struct(F.col("leaf").alias("hash"), "key", "claimed").alias("node"))
    pivots, subroots = _build(nodes, fanout, size[0] or 0)
    whole = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(size[1]).cast("bigint").alias("n"), F.col("tree").alias("at"),
                            F.struct("hash", "tree").alias("node"))
    above, root = _build(whole, fanout, size[1])
    tops = _prove(above, root.select("tree", F.col("hash").alias("top"), F.array().cast(_STEP).alias("steps")), fanout).select(
        "node.tree", F.struct(F.col("node.hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps")
    return _prove(pivots, tops, fanout).select("node.key", F.col("node.hash").alias("leaf"), "node.claimed", "top.subroot", "top.root", "steps")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of ``documents`` with a tree per language, tried on tampered copies.

    One document in seven, chosen by its id, claims one character more than it has.
    """
    docs = read_table(spark, tables_dir, "documents")
    values = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proofs = manifest(docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), values(F.col("n_chars")).alias("leaf"),
        F.when(tampered, values(F.col("n_chars").cast("decimal(20,0)") + 1)).alias("claimed")))
    siblings = F.concat_ws("", F.flatten(F.transform("steps", lambda s: F.array(s["before"], s["after"]))))
    folded = fold(F.coalesce("claimed", "leaf"), F.col("steps"))
    return proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
