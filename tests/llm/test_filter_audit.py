import os
import re
from collections import defaultdict
from itertools import permutations

from tripcast.llm import filter_audit
from tripcast.llm.filter_audit import audit, document_filter_audit, possible_repeats


def expected(docs, labels):
    """Run every order document by document. ``docs``: (doc_id, lang, text)."""
    quality = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append((lang or "", i, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and i > first[text]}))
    rows, shapley = {}, defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _, _ in fails}:
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                removed = [f for f in left if f[2][name]]
                failing = [f for f in fails if f[0] == part and f[2][name]]
                left = [f for f in left if not f[2][name]]
                shapley[part, name] += len(removed)
                rows[part, order, step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(sum(f[2].values()) == 1 for f in failing),
                    sum(f[1] in quality for f in removed), sum(f[1] in toxic for f in removed))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def as_dict(result):
    rows = result.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_matches_running_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(1, "en", long), (2, "en", long), (3, "de", long), (4, "en", long + " #"), (5, "en", "a " * 300), (6, None, None),
            (7, "", ""), (8, "de", "ABC\x0bÄ"), (None, "en", long), (None, None, "x"), (9, "fr", long.upper()), (9, "fr", long.upper()),
            (10, "fr", long + " " + long)]
    labels = [(1, 1, 0), (2, 1, 1), (2, None, None), (4, 0, 1), (None, 1, 1), (50, 1, 1), (9, None, 1)]
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id bigint, lang string, text string, mask int").repartition(4)
    assert as_dict(audit(table, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))) == expected(docs, labels)
    assert audit(table.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).collect() == []


def test_full_sketch_misses_no_repeat(spark, monkeypatch):
    """With far too few counters, all repeats are still among the possible ones."""
    monkeypatch.setattr(filter_audit, "SLICE_BYTES", 16)
    monkeypatch.setattr(filter_audit, "MOST_COUNTERS", 256)
    rows = [(i, "", 0, bytes([i % 90]) * 32) for i in range(100)]
    got = possible_repeats(spark.createDataFrame(rows, "doc_id bigint, part string, mask int, digest binary").repartition(5)).collect()
    assert len(got) == 100
    assert {r.doc_id for r in got if r.digest is not None} >= {*range(10), *range(90, 100)}


def test_documents_of_the_tables(spark, tables_small):
    docs, labels = (spark.read.parquet(os.path.join(tables_small, f"{n}.parquet")) for n in ("documents", "labels"))
    want = expected([tuple(r) for r in docs.select("doc_id", "lang", "text").collect()],
                    [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert as_dict(document_filter_audit(spark, tables_small)) == want
