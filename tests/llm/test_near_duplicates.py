import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripcast.llm.near_duplicates import BANDS, _likely_pairs, near_duplicates, sketch

SPACE = " \t\n\v\f\r"


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in SPACE else c for c in text).split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \t ", "one two", "One  TWO", "one two three four five"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[10].upper(), texts[10], "ünï " * 9, "x" * 50_000, "a b c d e f " * 3000]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_components_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"id": F.lit("x"), "component_id": F.lit(None).cast("int"), "band": F.lit(1)})
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(empty).collect() == []
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(4, 4, True), (4, 4, True), (7, 4, False), (None, 4, True)]


def test_sketches_let_every_linked_pair_through():
    rng = np.random.default_rng(3)
    rows = []
    for pair in range(4000):
        union = 4 * int(rng.integers(1, 129))
        values = rng.integers(0, 2**63, union, dtype=np.uint64)
        cut = union * 3 // 4 + int(rng.integers(0, union // 4 + 1))
        for asks, own in ((True, values[:cut]), (False, np.concatenate([values[:union * 3 // 4], values[cut:]]))):
            number = 2 * pair + asks
            rows.append({"band": 0, "block": pair, "id": number, "component": number, "asks": asks, "n_shingles": len(own),
                         "sketch": sketch(own).tobytes(), "bands": [0] * BANDS})
    found = [b.num_rows for b in _likely_pairs(pa.Table.from_pylist(rows).to_batches())]
    assert sum(found) == 4000
