import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents; 'vile' stands for abuse and the keys are made up."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n))
    passage = prose(150)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        rows.append((i, prose(60) + (" vile. " if toxic else ". ") + prose(20), "en", f"src{i % 3}"))
        labels.append((i, 1, int(toxic)))
    rows += [(1000, rows[1][1], "en", "src0"), (1001, rows[1][1] + " more", None, None), (1002, None, "en", "src1"), (1003, "", "en", "src1"),
             (1004, prose(70) + passage + prose(90), "en", "src1"), (1005, prose(70) + passage + prose(80), "en", "src2"),
             (1006, prose(30) + ' token = "0123456789abcdef0123456789abcdef01234567"', "en", "src2"), (None, prose(40), "en", "src0")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, passage


def test_each_stage_acts_on_what_the_last_one_kept(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in kept[name].values() if r.text is not None)
    toxic = {i for i in range(0, 400, 5)}
    assert not toxic & kept["toxicity"].keys() and len(kept["toxicity"]) == 408 - len(toxic)
    assert kept["toxicity"].keys() - kept["near_duplicates"].keys() == {1000, 1001}
    assert kept["repeated_text"].keys() == kept["near_duplicates"].keys() == kept["secrets"].keys()
    assert all(passage[40:-40] not in (r.text or "") for r in kept["repeated_text"].values())
    assert kept["secrets"][1006].text.endswith('token = "[secret]"')
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["secrets"].keys()


def test_empty_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(120))
    twin, nameless, near, other = prose(), prose(), prose(), prose()
    rows = [(5, twin), (5, twin), (None, twin), (None, nameless), (None, nameless), (None, near), (None, near + " end"), (7, other), (7, near + " two"), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = sorted([(5, twin), (None, nameless), (7, other), (7, near + " two"), (8, None), (8, "")], key=str)
    assert sorted(map(tuple, kept.collect()), key=str) == expected
    cut = corpus_pipeline.remove_repeated_text(spark, kept, "")
    assert sorted(map(tuple, cut.collect()), key=str) == expected


def test_odd_rows_and_clashing_columns(spark, corpus):
    """Toxic rows without an id go, those that share an id are judged singly, and columns of any name pass through."""
    folder, passage = corpus
    clean = "plain words " + " ".join(f"x{i}" for i in range(60))
    extra = {n: n for n in ("own_row", "own_key", "cut_text", "cut_key", "row", "component_id", "doc_key", "spans", "score", "first", "task")}
    rows = [(None, clean + " vile."), (None, clean), (1, "so vile. " + clean[::-1]), (1, "other " + clean[::-1] + passage), (9001, passage + " b")]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True).withColumns({k: F.lit(v) for k, v in extra.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *extra]
        assert docs.where(" or ".join(f"`{k}` <> '{v}'" for k, v in extra.items())).isEmpty()
        texts = [r.text for r in docs.where("doc_id is null or doc_id in (1, 9001)").collect()]
        assert not any("vile" in t for t in texts) and any(t.startswith("other plain"[:6]) for t in texts) and clean in texts
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() >= docs.count()


def test_passages_of_over_fifty_words_are_cut_and_short_phrases_stay(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(n))
    passage, phrase = prose(51), prose(50)
    assert len(passage) < 400
    around = [(prose(60), prose(60)) for _ in range(6)]
    rows = [(i, f"{a} {passage if i < 3 else phrase} {b}") for i, (a, b) in enumerate(around)]
    rows += [(6, f"{passage} {prose(9)} {passage}"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_text(spark, docs, "").collect()}
    assert got == {i: t and t.replace(passage, "") for i, t in rows}
