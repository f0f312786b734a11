import hashlib
import os
import zlib

from pyspark.sql import functions as F
from tripcast.llm.dataset_manifest import document_proofs, fold, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(level, fanout, proofs):
    """Root of a list of (hash, leaves below it); adds each step to the proofs of those leaves."""
    while len(level) > 1:
        above = []
        for i in range(0, len(level), fanout):
            run = level[i:i + fanout]
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += "".join(h for j, (h, _) in enumerate(run) if j != own)
            above.append((sha("".join(h for h, _ in run)), [x for _, below in run for x in below]))
        level = above
    return level[0]


def expected(rows, fanout=2):
    """Brute force: (tree, key, leaf) in, (key, leaf, subroot, root, proof) out."""
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    proofs, trees = [""] * len(rows), {}
    for i, row in enumerate(rows):
        trees.setdefault(row[0], []).append((row[2], [i]))
    tops = [climb(leaves, fanout, proofs) for leaves in trees.values()]
    root = climb(list(tops), fanout, proofs)[0]
    subroot = {i: h for h, below in tops for i in below}
    return sorted(((-1 if k is None else k, leaf, subroot[i], root, proofs[i]) for i, (_, k, leaf) in enumerate(rows)))


def check(spark, rows, fanout):
    table = spark.createDataFrame(rows, "tree string, key bigint, leaf string").repartition(3).withColumn("claimed", F.lit(None).cast("string"))
    got = manifest(table, fanout).withColumn("folded", fold(F.col("leaf"), F.col("steps"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((-1 if r.key is None else r.key, r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.steps)) for r in got) == expected(rows, fanout)


def test_trees_of_all_sizes(spark):
    rows = [("a", i, sha(str(i))) for i in range(37)] + [(None, 5, sha("x")), ("b", None, sha("y")), ("é", 1, sha("z"))]
    rows += [("b", 7, sha("same"))] * 3 + [("c", i, sha(f"c{i}")) for i in range(16)]
    check(spark, rows, 2)
    check(spark, rows, 3)
    check(spark, rows[:1], 2)


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "tree string, key bigint, leaf string, claimed string")).collect() == []


def test_documents_of_the_tables(spark, tables_small):
    docs = spark.read.parquet(os.path.join(tables_small, "documents.parquet")).collect()

    def leaf(d, more=0):
        values = (d.doc_id, d.source, d.lang, None if d.n_chars is None else d.n_chars + more, d.text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    want = expected([(d.lang, d.doc_id, leaf(d)) for d in docs])
    got = document_proofs(spark, tables_small).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == [(*r[:4], sha(r[4])) for r in want]
    filled = {d.doc_id for d in docs if d.n_chars is not None}
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or r.doc_id not in filled)
