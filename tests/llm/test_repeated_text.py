import random
from collections import Counter

import numpy as np
import pytest

from tripcast.llm.repeated_text import SPAN, remove_repeats


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + SPAN] for r in raw for i in range(len(r) - SPAN + 1))
    result = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - SPAN + 1):
            if seen[r[i:i + SPAN]] > 1:
                gone[i:i + SPAN] = True
        edge = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(int))).tolist()
        result.append(([tuple(edge[i:i + 2]) for i in range(0, len(edge), 2)], bytes(b for b, g in zip(r, gone) if not g)))
    return result


def made_up_texts():
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice("abcdeé 日fgh ij") for _ in range(n))
    passage, other = prose(700), prose(420)
    texts = [None, "", "x" * 399, "x" * 400, "x" * 1500, "ab" * 700, prose(900), " " * 3000 + prose(300)]
    for _ in range(25):
        texts.append(prose(rng.randint(0, 400)) + passage[rng.randint(0, 250):rng.randint(380, 700)] + prose(rng.randint(0, 300)))
        texts.append(prose(rng.randint(0, 90)) + other + prose(rng.randint(0, 90)) + passage)
    twin = prose(1800)
    return texts + [twin, twin, twin[:900] + "!" + twin[900:], twin[100:480], twin + twin]


@pytest.mark.parametrize("part_rows, shard_bytes", [(128, 2 << 20), (3, 6000)])
def test_removed_bytes_equal_brute_force(spark, part_rows, shard_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, anchor string, n int")
    rows = {r.doc_id: r for r in remove_repeats(docs.repartition(4), part_rows, shard_bytes).collect()}
    assert len(rows) == len(texts)
    for i, (spans, kept) in enumerate(brute_force(texts)):
        assert [(s.start, s.end) for s in rows[i].spans] == spans, i
        assert rows[i].n_bytes == len((texts[i] or "").encode())
        if rows[i].kept is None:
            assert kept == (texts[i] or "").encode() and rows[i].whole_sha256
        else:
            assert bytes(rows[i].kept) == kept


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(1).choice("abc def") for _ in range(900))
    rows = [(1, text), (1, text), (None, "tail" * 200), (2, "short")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), sum(s.end - s.start for s in r.spans)) for r in got) == [("1", 900), ("1", 900), ("2", 0), ("None", 800)]
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

