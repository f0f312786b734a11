import random
from collections import Counter, defaultdict

import numpy as np

from tripcast.llm.bpe import codec
from tripcast.llm.packing import SEQUENCE_TOKENS, WINDOW_TOKENS, pack, served


def made_up_documents():
    rng = random.Random(3)
    sources = ["web"] * 12 + ["books"] * 5 + ["code", None, "tiny"]
    rows = [(i, " ".join(rng.choice(["red", "green", "blue", "dark"]) for _ in range(rng.randint(0, 700))), rng.choice(sources))
            for i in range(400)]
    return rows + [(400, None, "web"), (401, "", "rare"), (402, "long " * 90_000, "books"), (3, "again", "web"), (None, "no id", "web")]


def test_every_token_lies_in_one_piece_and_windows_keep_the_mixture(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, queue int")
    pieces = [p for p in pack(docs.repartition(7)).collect()]
    texts = {(i, len(codec().encode(t or "")) + 1): t or "" for i, t, _ in rows}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length > 0 and len(p.ids) == 4 * p.length
        by_document[p.doc_id, p.doc_tokens].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_document.keys() == texts.keys()
    for key, text in texts.items():
        own = sorted(by_document[key], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == codec().encode(text).tolist() + [0]
    total = sum(p.length for p in pieces)
    assert sorted(by_sequence) == list(range(-(-total // SEQUENCE_TOKENS)))
    for number, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) == min(SEQUENCE_TOKENS, total - number * SEQUENCE_TOKENS)
    source = {i: s for i, t, s in rows if i not in (3, None)}
    share, window = Counter(), Counter()
    for p in pieces:
        if p.doc_id in source:
            share[source[p.doc_id]] += p.length
            if p.sequence_id < WINDOW_TOKENS // SEQUENCE_TOKENS:
                window[source[p.doc_id]] += p.length
    for name in ("books", "code", "tiny", None):
        assert abs(window[name] - WINDOW_TOKENS * share[name] / total) <= 3


def test_many_small_sources_are_spread_evenly(spark):
    docs = spark.range(0, 6000, 1, 1).selectExpr("id as doc_id", "concat('s', id div 10) as source", "repeat('red ', 40) as text")
    pieces = pack(docs).where("start = 0").select("doc_id", "sequence_id", "doc_tokens").collect()
    assert len(pieces) == 6000
    half = sum(p.doc_tokens for p in pieces) / SEQUENCE_TOKENS / 2
    early = Counter(p.doc_id // 10 for p in pieces if p.sequence_id < half)
    assert all(3 <= early[source] <= 7 for source in range(600))


def test_served_credit_never_shrinks():
    totals = np.array([1, 3, 500_000, 40, 123_456, 7])
    windows = np.arange(-(-int(totals.sum()) // WINDOW_TOKENS) + 1)
    given = served(totals, windows)
    assert (np.diff(given, axis=0) >= 0).all() and given[-1].tolist() == totals.tolist()
    assert given.sum(axis=1).tolist() == np.minimum(windows * WINDOW_TOKENS, totals.sum()).tolist()


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
