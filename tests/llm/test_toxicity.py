import os
import random

from tripcast.llm.toxicity import document_toxicity, score_toxicity


def made_up_documents():
    """Invented sentences; the words 'vile' and 'rotten' stand for abuse."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    docs, labels = [], []
    for i in range(1500):
        sentences = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 9))) for _ in range(rng.randint(1, 15))]
        toxic = rng.random() < 0.2
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += rng.choice([" vile", " Rotten"])
        docs.append((i, ". ".join(sentences), toxic))
        labels.append((i, int(toxic)))
    return docs, labels


def test_finds_toxic_documents_and_their_sentences(spark):
    docs, labels = made_up_documents()
    rows = docs + [(2000, None, None), (2001, "", None), (2002, "?! .", None), (None, "a vile thing", None), (1, docs[1][1], None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean")
    got = score_toxicity(table, spark.createDataFrame(labels + [(5000, None)], "doc_id bigint, toxic int")).collect()
    assert len(got) == len(rows)
    truth = dict(labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.98
    text = {i: t for i, t, _ in rows}
    for row in got:
        assert 0 <= row.score <= 1
        if row.predicted and row.held_out and row.offending:
            assert any(w in text[row.doc_id].encode()[s.start:s.end].decode().lower() for s in row.offending for w in ("vile", "rotten"))
    assert {r.score for r in got if r.doc_id in (2000, 2001, 2002)} == {0.0}


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.predicted for r in score_toxicity(docs, labels).collect()] == [0]
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_long_clean_texts_stay_clean(spark, tables_mid):
    """A thousand harmless documents in one are harmless; one offending sentence among them is found."""
    docs, labels = (spark.read.parquet(os.path.join(tables_mid, f"{n}.parquet")) for n in ("documents", "labels"))
    marked = {r.doc_id: r.toxic for r in labels.collect()}
    texts = {r.doc_id: r.text for r in docs.where("text is not null").collect()}
    clean = "\n".join(t for i, t in texts.items() if marked.get(i) == 0) * 2
    toxic = min((t for i, t in texts.items() if marked.get(i) == 1), key=len)
    rows = spark.createDataFrame([(-1, clean), (-2, clean + "\n" + toxic)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_toxicity(docs.select("doc_id", "text").unionByName(rows), labels).where("doc_id < 0").collect()}
    assert found[-1].score < 0.5 and not found[-1].offending
    assert found[-2].score >= 0.5 and found[-2].offending


def test_held_out_documents_of_the_tables(spark, tables_mid):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(tables_mid, "labels.parquet")).collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in document_toxicity(spark, tables_mid).collect() if r.held_out and r.doc_id in labels]
    assert sum(p == t for p, t in held) / len(held) > 0.93
