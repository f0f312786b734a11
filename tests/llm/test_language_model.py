import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tripcast.llm.language_model import CONTEXT_BUCKETS, RATIO_BINS, fit_weights, score_texts


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def made_up_documents():
    rng = random.Random(9)
    follows = {f"w{i}": [f"w{rng.randrange(80)}" for _ in range(3)] for i in range(80)}
    rows = []
    for i in range(600):
        word, text = f"w{rng.randrange(80)}", []
        for _ in range(rng.randint(0, 60)):
            text.append(word)
            word = rng.choice(follows[word.lower()]) if rng.random() < 0.9 else f"W{rng.randrange(80)}"
        rows.append((i, " ".join(text)))
    return rows + [(600, None), (601, " \t"), (602, "é" * 2000), (5, rows[5][1]), (None, "w1 w2 w3")]


def test_counts_and_base_score_are_exact_and_held_out_texts_gain(spark):
    rows = made_up_documents()
    remainder = lambda i: None if i is None else zlib.crc32(str(i).encode()) % 5
    seen = Counter(t for i, text in rows if remainder(i) != 1 for t in tokens(text))
    total = sum(seen.values())
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, chunk int").repartition(5)
    got = score_texts(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    gain = 0.0
    for row in got:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            remainder(row.doc_id) == 1, len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0
        gain += (row.score - row.base_score) / len(own) * row.held_out
    assert gain > 20


def test_score_equals_the_mixture_worked_out_token_by_token(spark):
    rows = [r for r in made_up_documents() if r[0] != 5 and r[0] is not None]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    development = {r.doc_id for r in docs.where("pmod(xxhash64(doc_id), 16) = 0").collect()}
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}

    def estimates(learned):
        words = Counter(t for i, text in rows if i in learned for t in tokens(text))
        pairs = Counter(p for i, text in rows if i in learned for p in zip([None] + tokens(text), tokens(text)))
        total = sum(words.values()) + 0.5 * (len(words) + 1)
        return lambda a, b: (words[a].bit_length(), (words[b] + 0.5) / total, pairs[a, b] / max(words[a], 1))

    training = {i for i, _ in rows} - held_out
    judged = estimates(training - development)
    by_bucket = {}
    for i, text in rows:
        if i in development - held_out:
            for bucket, share, pair in map(judged, [None] + tokens(text), tokens(text)):
                by_bucket.setdefault(bucket, []).append((share, pair))
    weights = {}
    for bucket, seen in by_bucket.items():
        share, pair = np.array(seen).T
        weight = 0.5
        for _ in range(300):
            weight = min((weight * pair / (weight * pair + (1 - weight) * share)).mean(), 0.999)
        weights[bucket] = weight
    final = estimates(training)
    got = {r.doc_id: r.score for r in score_texts(docs).collect()}
    for i, text in rows:
        score = 0.0
        for bucket, share, pair in map(final, [None] + tokens(text), tokens(text)):
            weight = weights.get(bucket, 0) if bucket else 0
            score += math.log10((1 - weight) * share + weight * pair)
        assert math.isclose(got[i], score, rel_tol=5e-3), i


def test_weights_follow_the_held_out_counts():
    histogram = np.zeros((CONTEXT_BUCKETS, RATIO_BINS))
    histogram[3, 0], histogram[3, RATIO_BINS // 2] = 70, 30
    histogram[4, 0] = 50
    weights = fit_weights(histogram)
    assert 0.29 < weights[3] < 0.31 and weights[4] < 1e-6 and weights[5] == 0


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
