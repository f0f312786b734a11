"""Packs tokenised documents into training sequences with a steady source mixture.

Documents queue up by source. A window of 32 sequences takes tokens from every
queue in turn. Each queue earns credit in proportion to its target share (its
share of all tokens) and what a window cannot pay out in whole tokens is carried
to the next, so every window holds the target proportions to within a token per
queue and all queues run dry together. Because the carried credit follows from the token
totals alone, any task can compute the windows its documents fall into. Documents
of a queue follow each other as the table's tasks read them, so a table split
otherwise gives another packing, with the same proportions.

Small sources share queues. Their documents lie there in the order of their places
within their own source, as shares of its tokens, which spreads each of them evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.bpe import codec
from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import blocks
from tripcast.operators.joins import bounded_broadcast

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 32
WINDOW_TOKENS = SEQUENCE_TOKENS * WINDOW_SEQUENCES
END_OF_DOCUMENT = 0
OWN_QUEUES, SHARED_QUEUES = 192, 64
SLICE_DOCUMENTS = 4096


def served(totals: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Tokens each queue has given before each window: shape (windows, queues).

    Token ``x`` of a queue with ``t`` tokens is due after the share (x + 1/2)/t of
    the whole stream. A window ends where its length is reached in the order of
    due times, which keeps every queue within a token or so of its target.
    """
    share = totals.astype(np.longdouble)
    whole = int(totals.sum())
    goal = np.minimum(windows * WINDOW_TOKENS, whole)
    given = np.floor(goal[:, None] * share / whole + np.longdouble(0.5)).astype(np.int64)
    given = np.minimum(given, totals)
    rows = np.arange(len(windows))
    while True:
        off = given.sum(axis=1) - goal
        if not off.any():
            return given
        due_next = np.where(given < totals, (2 * given + 1) / share, np.inf)
        due_last = np.where(given > 0, (2 * given - 1) / share, -np.inf)
        behind, ahead = off < 0, off > 0
        given[rows[behind], due_next[behind].argmin(axis=1)] += 1
        last = due_last.shape[1] - 1 - due_last[ahead][:, ::-1].argmax(axis=1)
        given[rows[ahead], last] -= 1


def place(queue: int, start: int, lengths: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of consecutive documents at ``start`` in a queue.

    Returns each piece's document (by position), start in it, length, sequence
    and offset there.
    """
    ends = start + np.cumsum(lengths)
    guess = np.array([start, ends[-1]]) / float(totals[queue]) * float(totals.sum()) / WINDOW_TOKENS
    slack = int(totals.sum() / float(totals[queue]) / WINDOW_TOKENS) + 2
    last = -(-int(totals.sum()) // WINDOW_TOKENS)
    windows = np.arange(max(int(guess[0]) - slack, 0), min(int(guess[1]) + slack, last) + 1)
    given = served(totals, windows)
    opens = given[:, queue]
    before = windows * WINDOW_TOKENS
    before[:-1] += np.diff(given[:, :queue], axis=0).sum(axis=1)
    inner = [np.arange(opens[w] - before[w] % SEQUENCE_TOKENS, opens[w + 1], SEQUENCE_TOKENS)
             for w in range(len(windows) - 1) if opens[w + 1] > start and opens[w] < ends[-1]]
    cuts = np.unique(np.concatenate([[start], ends, opens, *inner]))
    cuts = cuts[(cuts >= start) & (cuts <= ends[-1])]
    at, length = cuts[:-1], np.diff(cuts)
    document = np.searchsorted(ends, at, "right")
    window = np.searchsorted(opens, at, "right") - 1
    position = before[window] + at - opens[window]
    return document, at - (ends - lengths)[document], length, position // SEQUENCE_TOKENS, position % SEQUENCE_TOKENS


def _tokenised(docs: DataFrame, folder: str | None) -> DataFrame:
    """Each document's ids with its place among its source's documents in one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = codec(folder), TaskContext.get().partitionId()
        kind = "<u2" if coder.encoding.max_token_value < 2**16 else "<u4"
        ahead: dict[str | None, int] = {}
        for batch in blocks(batches):
            ids, counts, places = [], [], []
            for source, text in zip(batch.column("source").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.append(coder.encode(text or ""), END_OF_DOCUMENT).astype(kind)
                ids.append(tokens.tobytes()), counts.append(len(tokens)), places.append(ahead.get(source, 0))
                ahead[source] = places[-1] + len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([task] * len(ids), pa.int32()),
                 pa.array(places, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "task", "place", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text").mapInArrow(
        encode, "doc_id bigint, source string, task int, place bigint, doc_tokens bigint, ids binary")


def _spread(placed: DataFrame, slices: int) -> DataFrame:
    """``placed`` with ``begin`` in shared queues, in the order of due shares.

    A document is due at the share of its source's tokens that lies before its
    middle. Queues are cut into slices of due shares, so no task sorts a whole one.
    """
    due = placed.withColumn("due", (F.col("begin") + F.col("doc_tokens") / 2) / F.col("source_tokens")).withColumn(
        "slice", F.floor(F.col("due") * slices))
    until = lambda window: window.rowsBetween(Window.unboundedPreceding, 0)
    sums = due.groupBy("queue", "slice").agg(F.sum("doc_tokens").alias("n"))
    opens = stored(sums.select("queue", "slice", (
        F.sum("n").over(until(Window.partitionBy("queue").orderBy("slice"))) - F.col("n")).alias("opens")), "queue-slices")
    inside = until(Window.partitionBy("queue", "slice").orderBy("due", "source", "begin"))
    return due.withColumn("ahead", F.sum("doc_tokens").over(inside) - F.col("doc_tokens")).join(
        opens, ["queue", "slice"]).withColumn("begin", F.col("opens") + F.col("ahead"))


def pack(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pieces of sequences of 1024 tokens, covering every token of ``docs`` once.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Each document ends in an extra id 0, so a null or empty text is that one
    token. Returns ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset`` with ``ids`` as little-endian unsigned 32-bit integers. Only the very
    last sequence can be short. A null source is a queue like any other; the
    largest 192 sources have queues of their own, the rest share 64 and are spread
    evenly over them.
    """
    tokens = stored(_tokenised(docs, folder), "token-ids")
    parts = stored(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"), F.count("*").alias("docs")), "source-tokens")
    largest = (parts.groupBy("source").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "source").limit(OWN_QUEUES)
               .select(F.col("source").alias("own"), F.lit(True).alias("is_own")))
    shared = F.concat(F.lit("shared "), F.pmod(F.xxhash64("source"), F.lit(SHARED_QUEUES)).cast("string"))
    queued = parts.join(F.broadcast(largest), F.col("source").eqNullSafe(F.col("own")), "left").withColumn(
        "queue", F.when(F.col("is_own"), F.concat(F.lit("own "), F.coalesce("source", F.lit("")), F.isnull("source").cast("string")))
        .otherwise(shared))
    names = queued.groupBy("queue").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).orderBy("queue").collect()
    totals = np.array([r["n"] for r in names], np.int64)
    number = F.create_map(*[F.lit(x) for i, r in enumerate(names) for x in (r["queue"], i)]) if names else F.lit(None)
    order, whole = Window.partitionBy("source").orderBy("task"), Window.partitionBy("source")
    bases = queued.select(
        F.col("source").alias("from_source"), F.col("task").alias("from_task"),
        (number[F.col("queue")] if names else F.lit(0)).cast("int").alias("queue"),
        (F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("base"),
        F.sum("n").over(whole).alias("source_tokens"), F.col("is_own").isNull().alias("shares"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "ids"):
            queue, begin, length = (batch.column(n).to_numpy() for n in ("queue", "begin", "doc_tokens"))
            blobs, doc_ids = batch.column("ids"), batch.column("doc_id")
            order = np.lexsort((begin, queue))
            breaks = np.flatnonzero((np.diff(queue[order]) != 0) | (np.diff(begin[order]) != length[order][:-1])) + 1
            for run in np.split(order, breaks):
                doc, start, n, sequence, offset = place(int(queue[run[0]]), int(begin[run[0]]), length[run], totals)
                rows = run[doc]
                ids = []
                for row, a, b in zip(rows.tolist(), start.tolist(), (start + n).tolist()):
                    blob = blobs[row].as_buffer()
                    whole = np.frombuffer(blob, "<u2" if len(blob) == 2 * length[row] else "<u4")
                    ids.append(whole[a:b].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(rows)), pa.array(start), pa.array(n), pa.array(ids, pa.binary()),
                     pa.array(length[rows]), pa.array(sequence), pa.array(offset)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    # One row per source and writing task: broadcast after a check of their number.
    placed = tokens.join(bounded_broadcast(stored(bases, "queue-places")),
                         F.col("source").eqNullSafe(F.col("from_source")) & (F.col("task") == F.col("from_task")))
    placed = placed.withColumn("begin", F.col("base") + F.col("place"))
    columns = ["doc_id", "ids", "doc_tokens", "queue", "begin"]
    most = max((r["docs"] for r in names if r["queue"].startswith("shared ")), default=0)
    if most:
        placed = placed.where("not shares").select(*columns).unionByName(
            _spread(placed.where("shares"), -(-most // SLICE_DOCUMENTS)).select(*columns))
    return placed.select(*columns).mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table, with a checksum of its ids."""
    return pack(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
