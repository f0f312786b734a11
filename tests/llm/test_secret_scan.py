"""All credentials below are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa

from tripcast.llm import secret_scan
from tripcast.llm.secret_scan import Network, finder, learn, redact, scan


def expected(text):
    found = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, regex, enough) in enumerate((
            ("assign", re.compile(pattern, re.I | re.A), lambda m: len(m[2]) >= 8),
            ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
            ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32))):
        found += [(m.start(), order, kind, m.end()) for m in regex.finditer(text or "") if enough(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_documents():
    rng = random.Random(8)
    secret = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "toKen", "=", ":", " ", "\n", '"', "'", "AKIA", "AKIAAKIA", "é", "日本",
             "abcdef0123456789", "ABCDEFGH12345678", "word", "x.y-z", "a1b2c3d4", "4400 1234 5678 9999"]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    for i in range(300):
        rows.append(f"the {secret('abcdefgh', 6)} token = \"{secret('0123456789abcdef', 40)}\" of it")
        rows.append(f"see the page-{i}-of-the-long-guide-{i} and mail{i}@long-mail-address-{i}.example.com {secret('0123456789', 16)}")
    return list(enumerate(rows + [None, "", "a" * 100_000, "token=" * 2000, "token=token = abcdefgh1"]))


def test_pattern_findings_are_exact(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, findings string").repartition(4)
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in scan(docs).collect()}
    learned = 0
    for i, text in rows:
        assert [f for f in got[i] if f[0] != "learned"] == expected(text), text
        learned += i >= 300 and any(f[0] == "learned" for f in got[i])
    assert learned <= 6


def test_network_finds_a_key_without_its_name(spark):
    rng = random.Random(1)
    find = finder(learn(spark.createDataFrame(made_up_documents(), "doc_id bigint, text string")))
    keys = ["as in %s for" % "".join(rng.choice("0123456789abcdef") for _ in range(30)) for _ in range(50)]
    plain = [f"see the notes-{i}-of-the-long-guide-{i} on it" for i in range(50)]
    assert sum(map(bool, find(pa.array(keys)))) >= 40
    assert sum(map(bool, find(pa.array(plain)))) <= 2


def test_network_reads_strings_to_their_end(spark):
    """A key behind a long plain beginning is found, and the same beginning alone is not."""
    network = learn(spark.createDataFrame(made_up_documents(), "doc_id bigint, text string"))
    rng, find = random.Random(2), finder(network)
    plain = ["see the notes-%d%s on it" % (i, "-of-the-long-guide" * 12) for i in range(30)]
    keys = [t.replace(" on it", "-" + "".join(rng.choice("0123456789abcdef") for _ in range(60)) + "g on it") for t in plain]
    assert sum(map(bool, find(pa.array(keys)))) > sum(map(bool, find(pa.array(plain)))) + 20
    x = rng.choices(range(97), k=9000)
    whole = network.logits(np.array([x]))
    assert np.isfinite(whole).all() and (whole != network.logits(np.array([x[:100] + [0] * 8884 + x[-16:]]))).all()


def test_rare_findings_of_a_large_table_train_the_network(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", """case
        when id % 2000 = 0 then concat('the token = "', sha1(string(id)), '" of it')
        when id % 2000 = 1 then concat('see the notes-', id, '-of-the-long-guide-', id, ' on it') else 'plain' end as text""")
    assert learn(docs) is not None


def test_network_learns_from_every_string(spark, monkeypatch):
    """More strings than one task takes, of any length, all count towards training or the threshold."""
    docs = spark.range(14_000).selectExpr("id as doc_id", """case
        when id % 2 = 0 then concat('the token = "', sha1(string(id)), '" of it')
        else concat('see the notes-', id, if(id % 100 = 1, repeat('-of-the-long-guide', 9), '-of-the-guide'), ' on it') end as text""")
    seen = []
    fit = Network.fit_threshold
    monkeypatch.setattr(Network, "fit_threshold", lambda self, z, labels, counts, recall: (seen.append(counts.sum()), fit(self, z, labels, counts, recall)))
    taught = spark.sparkContext.accumulator(0)
    trained = secret_scan._trained

    def counted(*given):
        for result in trained(*given):
            taught.add(result[-1])
            yield result

    monkeypatch.setattr(secret_scan, "_trained", counted)
    network = learn(docs)
    assert taught.value == secret_scan.ROUNDS * (14_000 - seen[0]) and 2_500 < seen[0] < 3_100
    assert network.precision > 0.95


def test_threshold_keeps_the_recall_when_findings_are_rare():
    rng = np.random.default_rng(1)
    labels = np.repeat([1.0, 0.0], [40, 2000])
    network = Network()
    network.logits = lambda x: x[:, 0]
    x = (rng.normal(size=2040) + labels)[:, None]
    network.calibrate(x, labels, 0.95)
    found = network.probability(x) >= network.threshold
    assert found[labels > 0].mean() >= 0.95
    assert network.precision == labels[found].mean()


def test_redaction_keeps_the_rest_and_other_columns(spark):
    rows = [(1, 'my token = "abcdef0123456789abcdef0123456789abcdef01" é end', 5), (2, "clean", None), (3, None, 1), (None, "api_key: xyzxyzxyz", 2)]
    got = {r.doc_id: (r.text, r.n) for r in redact(spark.createDataFrame(rows, "doc_id bigint, text string, n int")).collect()}
    assert got == {1: ('my token = "[secret]" é end', 5), 2: ("clean", None), 3: (None, 1), None: ("api_key: [secret]", 2)}


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
