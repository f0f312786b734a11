"""What each quality filter removes, in every order in which the filters can run.

Each document gets a mask with one bit per filter it fails. Counts per mask are
all that the orders need, and they add up across tasks.

Whether a text repeats an earlier one is the only costly question. A counting
Bloom filter answers most of it: tasks sketch the texts they read, the sketches
are merged, and a text whose counters don't all reach two occurs once. Only the
others are grouped to find the smallest id of each text. They are told apart by
the SHA-256 of the whole text, so no text is ever shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored

FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

# Counters per text, hashes per text, and the most counters of a sketch (16 MB as sent to the executors).
COUNTERS_PER_TEXT = 16
HASHES = 4
MOST_COUNTERS = 1 << 27
SLICE_BYTES = 1 << 17


def failed(text: bytes) -> int:
    """Mask of the filters that the text fails by itself: too few words, too few
    different ones, too many capitals, or a symbol."""
    words = text.split()
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * len(text.decode())) << 2
            | (symbols > 0) << 3)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array([failed(t) for t in texts], pa.int32()),
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], names=["doc_id", "part", "mask", "digest"])


def _counters(digests: pa.Array, size: int) -> np.ndarray:
    """The counters of each text, one row per hash."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4).T
    return (words[:HASHES] % np.uint64(size)).astype(np.int64)


def possible_repeats(prints: DataFrame) -> DataFrame:
    """``prints`` with a null ``digest`` where the text certainly occurs once.

    A counter only tells none, one and more, so two bits hold it and sketches merge
    by bit operations. Above ``MOST_COUNTERS`` more texts than needed remain
    possible repeats; none is ever missed.
    """
    spark = prints.sparkSession
    size = 8 * SLICE_BYTES
    while size < min(prints.count() * COUNTERS_PER_TEXT, MOST_COUNTERS):
        size *= 2

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.uint8)
        for batch in batches:
            for hashes in _counters(batch.column("digest"), size):
                places, times = np.unique(hashes, return_counts=True)
                seen[places] = np.minimum(seen[places] + times, 2)
        once, twice = np.packbits(seen > 0), np.packbits(seen > 1)
        for part in range(len(once) // SLICE_BYTES):
            cut = slice(part * SLICE_BYTES, (part + 1) * SLICE_BYTES)
            if once[cut].any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([once[cut].tobytes()], pa.binary()),
                                                  pa.array([twice[cut].tobytes()], pa.binary())], names=["part", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, twice = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                new = [np.frombuffer(row[n], np.uint8) for n in ("once", "twice")]
                if row["part"] != part:
                    if part is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([twice.tobytes()], pa.binary())], names=["part", "twice"])
                    part, (once, twice) = row["part"], new
                else:
                    once, twice = once | new[0], twice | new[1] | (once & new[0])
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([twice.tobytes()], pa.binary())], names=["part", "twice"])

    # One sketch per core: more tasks would only make more sketches to merge.
    sketches = prints.select("digest").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(sketch, "part int, once binary, twice binary")
    merged = np.zeros(size // 8, np.uint8)
    for row in sketches.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, twice binary").toLocalIterator():
        merged[row["part"] * SLICE_BYTES:(row["part"] + 1) * SLICE_BYTES] = np.frombuffer(row["twice"], np.uint8)
    filled = spark.sparkContext.broadcast(merged.tobytes())

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(filled.value, np.uint8)
        for batch in batches:
            again = np.ones(batch.num_rows, bool)
            for hashes in _counters(batch.column("digest"), size):
                again &= (bits[hashes >> 3] >> (7 - (hashes & 7)).astype(np.uint8) & 1).astype(bool)
            digests = [d if a else None for d, a in zip(batch.column("digest").to_pylist(), again)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in ("doc_id", "part", "mask")] + [pa.array(digests, pa.binary())],
                                             names=["doc_id", "part", "mask", "digest"])

    return prints.mapInArrow(clear, "doc_id bigint, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents per part and set of failed filters."""
    prints = stored(docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang"), F.lit("")).alias("part"), F.col("text").cast("binary"))
                    .mapInArrow(_measure, "doc_id bigint, part string, mask int, digest binary"), "text-masks")
    # Repeated rows are counted before any join, so no id or text gathers many of them.
    rows = stored(possible_repeats(prints).groupBy("doc_id", "digest", "part", "mask").agg(F.count(F.lit(1)).alias("docs")), "mask-rows")
    again = rows.where("digest is not null")
    first = again.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    again = again.join(first, ["digest", "doc_id"], "left").withColumn("mask", F.col("mask") + F.when(repeated, 1 << REPEATED).otherwise(0))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("bad"))
    kept = ("doc_id", "part", "mask", "docs")
    return rows.where("digest is null").select(*kept).unionByName(again.select(*kept)).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("bad"), F.col("docs")).otherwise(0)).alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    A part is a ``lang`` value, null and empty ones together; a table without rows has
    none. Null texts count as empty. A row repeats another if its text is that of a
    row with a smaller ``doc_id``; rows without an id never do. Of a document's
    repeated labels the highest counts. Other columns are ignored.
    """
    steps = F.array(*[F.struct(
        F.lit(order).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << FILTERS.index(order[i])).alias("own"),
        F.lit(sum(1 << FILTERS.index(f) for f in order[:i])).alias("earlier")) for order in ORDERS for i in range(len(order))])
    fails = (F.col("mask").bitwiseAND(F.col("own"))) != 0
    reached = F.col("mask").bitwiseAND(F.col("earlier")) == 0
    total = lambda condition, count="docs": F.sum(F.when(condition, F.col(count)).otherwise(F.lit(0))).cast("bigint")
    # In all orders together, each of a document's failed filters is the first to meet it equally often.
    share = F.when(fails, F.col("docs") * F.lit(len(ORDERS)) / F.bit_count("mask")).otherwise(F.lit(0.0))
    return mask_counts(docs, labels).select("*", F.explode(steps).alias("s")).select("*", "s.*").groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"), F.sum(share).cast("bigint").alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of five filters over ``documents``, with the labelled ones each step loses."""
    return audit(*(read_table(spark, tables_dir, n) for n in ("documents", "labels")))
