"""Turns a document table into packed training sequences, stage by stage.

Every stage reads what the one before it kept. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.near_duplicates import near_duplicates
from tripcast.llm.packing import pack
from tripcast.llm.repeated_text import doc_key, remove_repeats
from tripcast.llm.secret_scan import redact
from tripcast.llm.storage import passing_tables, read_table, stored
from tripcast.llm.toxicity import without_toxic

# A passage of over 50 words that occurs elsewhere is a repeat, whatever its length in bytes.
PASSAGE_WORDS = 51


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, as its texts now are."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents judged toxic, each row by its own text."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows count singly, even with equal ids; one without an id stays only if no
    row of its group has one.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("own_row")), "numbered-rows")
    with passing_tables(spark):
        groups = near_duplicates(rows.select(F.col("own_row").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("own_row"), "component_id")
        groups = stored(groups.join(rows.select("own_row", "row.doc_id"), "own_row"), "row-groups", lasting=True)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "own_row")).alias("first"))
    rejected = groups.select("own_row").join(first.select("first.own_row"), "own_row", "left_anti")
    return rows.join(rejected, "own_row", "left_anti").select("row.*")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings and passages that occur more than once out of the texts.

    A character cut in two leaves a replacement mark. Documents stay, even with
    nothing left of their text.
    """
    cut = remove_repeats(docs, passage_words=PASSAGE_WORDS).where("size(spans) > 0").select(
        F.col("doc_key").alias("cut_key"), F.make_valid_utf8(F.col("kept").cast("string")).alias("cut_text")).dropDuplicates(["cut_key"])
    joined = docs.select(F.struct("*").alias("row"), doc_key().alias("own_key")).join(cut, F.col("own_key") == F.col("cut_key"), "left")
    return _recounted(joined.select(F.col("row").withField("text", F.coalesce("cut_text", "row.text")).alias("row")).select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _recounted(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of fixed-length token sequences with a steady mixture of sources."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", remove_repeated_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
