"""Scores texts with an interpolated bigram model trained on part of the corpus.

The probability of a token mixes its share among all tokens (smoothed) with its
maximum-likelihood estimate after the previous token. The weight of the latter
depends on how often the previous token occurred: contexts fall into buckets by
frequency, and expectation-maximisation finds each bucket's weight on held-out
counts, those of documents left out of the counts they are judged with.

The counts of a large corpus fit no single machine, so the documents go to the
counts in bulk. Chunks of documents ask for each distinct token and pair once;
the askings are dealt by hash, summed into counts there, and the answers go back
to the chunks. However frequent a word is, a chunk asks for it only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import U64, blocks, mix, runs, text_bytes, word_hashes

HELD_OUT, TRAINING, DEVELOPMENT = 0, 1, 2
DEVELOPMENT_SHARE = 16
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 6 << 20
PAIR_BITS = 40
CONTEXT_BUCKETS = 48
RATIO_STEPS, RATIO_BINS = 16, 1024
_END = U64(0x5851F42D4C957F2D)
_PREVIOUS, _CURRENT = U64(0x9FB21C651E98DF25), U64(0xA0761D6478BD642F)


def fold() -> F.Column:
    """0 to 4 by the document's id; documents of fold 1 are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def token_keys(texts: pa.RecordBatch, pair_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token, hash of each pair with its predecessor, text bounds.

    Every text ends in an end token, which also stands before the first word.
    """
    parts, sizes = [], [np.zeros(1, np.int64)]
    for block in blocks(iter([texts])):
        words, bounds = word_hashes(*text_bytes(block.column("text")))
        parts.append(np.insert(words, bounds[1:], _END))
        sizes.append(np.diff(bounds) + 1)
    tokens, bounds = np.concatenate(parts), np.cumsum(np.concatenate(sizes))
    pairs = mix(np.append(_END, tokens[:-1]) * _PREVIOUS + tokens * _CURRENT) >> U64(64 - pair_bits)
    return tokens, pairs, bounds


def fit_weights(histogram: np.ndarray) -> np.ndarray:
    """Weight of the pair estimate per context bucket by expectation-maximisation.

    ``histogram`` counts held-out tokens by context bucket and by the ratio of
    their pair estimate to their smoothed share; column 0 is a ratio of zero.
    """
    ratio = np.append(0, np.exp2((np.arange(1, RATIO_BINS) - RATIO_BINS // 4) / RATIO_STEPS))
    total = histogram.sum(axis=1)
    weight = np.where(total > 0, 0.5, 0.0)
    for _ in range(300):
        from_pair = weight[:, None] * ratio
        weight = (histogram * from_pair / (from_pair + 1 - weight[:, None])).sum(axis=1) / np.maximum(total, 1)
        weight = np.minimum(weight, 0.999)
    return weight


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows of one role into compressed chunks of bounded size."""
    held: dict[int, list[pa.RecordBatch]] = {HELD_OUT: [], TRAINING: [], DEVELOPMENT: []}
    sizes = dict.fromkeys(held, 0)
    number = TaskContext.get().partitionId() << 32

    def flush(role: int) -> pa.RecordBatch:
        nonlocal number
        table = pa.concat_batches(held[role])
        held[role], sizes[role] = [], 0
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(table)
        number += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([role], pa.int32()), pa.array([table.num_rows], pa.int64()),
             pa.array([table.column("text").nbytes], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            names=["chunk", "role", "n_docs", "n_bytes", "texts"])

    for batch in blocks(batches):
        roles = batch.column("role").to_numpy()
        for role in np.unique(roles).tolist():
            part = batch.select(["doc_id", "text"]).filter(pa.array(roles == role))
            held[role].append(part)
            sizes[role] += part.column("text").nbytes
            if sizes[role] >= CHUNK_BYTES:
                yield flush(role)
    for role in held:
        if held[role]:
            yield flush(role)


def _texts(blob: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(blob.as_buffer()).read_next_batch()


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low bytes of sorted numbers, one byte position after another."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _sizes(kind: int, bits: int) -> tuple[int, int]:
    """Bits below the bucket number and bytes sent for tokens (0) and pairs (1)."""
    return (64 - bits, 8) if kind == 0 else (PAIR_BITS, PAIR_BITS // 8)


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct tokens and pairs with their counts, cut by bucket."""
    for batch in batches:
        for chunk, role, blob in zip(batch.column("chunk"), batch.column("role"), batch.column("texts")):
            tokens, pairs, _ = token_keys(_texts(blob), PAIR_BITS + bits)
            for kind, keys in ((0, tokens), (1, pairs)):
                keys, counts = np.unique(keys, return_counts=True)
                low, width = _sizes(kind, bits)
                bucket = (keys >> U64(low)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(keys)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.as_py()] * (len(cuts) - 1), pa.int64()), pa.array([role.as_py()] * (len(cuts) - 1), pa.int32()),
                     pa.array([kind] * (len(cuts) - 1), pa.int32()), pa.array(bucket[cuts[:-1]], pa.int32()),
                     pa.array([_planes(keys[a:b] & U64((1 << low) - 1), width) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                     pa.array([_planes(counts[a:b], 4) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["chunk", "role", "kind", "bucket", "keys", "counts"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus counts of every asked key, in the order of the asking.

    Development chunks also get the counts without development documents.
    """
    for group in runs(batches, ["kind", "bucket"]):
        width = _sizes(group.column("kind")[0].as_py(), 0)[1]
        asked = [_from_planes(k, width) for k in group.column("keys").to_pylist()]
        roles = group.column("role").to_pylist()
        keys = np.unique(np.concatenate(asked))
        counts = np.zeros((2, len(keys)), np.int64)
        places = [np.searchsorted(keys, a) for a in asked]
        for role, place, given in zip(roles, places, group.column("counts").to_pylist()):
            if role != HELD_OUT:
                counts[int(role == DEVELOPMENT), place] += _from_planes(given, 4).astype(np.int64)
        whole = counts.sum(axis=0)
        n = len(asked)
        first = [True] + [False] * (n - 1)
        stats = [(int((c > 0).sum()), int(c.sum())) for c in (whole, counts[0])]
        yield pa.RecordBatch.from_arrays(
            [group.column(c) for c in ("chunk", "role", "kind", "bucket")]
            + [pa.array([_planes(whole[p], 6) for p in places], pa.binary()),
               pa.array([_planes(counts[0][p], 6) if r == DEVELOPMENT else None for r, p in zip(roles, places)], pa.binary())]
            + [pa.array([x if f else 0 for f in first], pa.int64()) for pair in stats for x in pair],
            names=["chunk", "role", "kind", "bucket", "whole", "partial", "types", "tokens", "partial_types", "partial_tokens"])


def _with_counts(batches: Iterator[pa.RecordBatch], column: str, bits: int) -> Iterator[tuple]:
    """Each chunk's texts with the counts of its tokens, contexts and pairs."""
    for rows in runs(batches, ["chunk"]):
        texts = _texts(rows.column("texts")[0])
        tokens, pairs, bounds = token_keys(texts, PAIR_BITS + bits)
        kinds = np.array(rows.column("kind").to_pylist())
        token_count, pair_count = (
            _from_each(rows.column(column).filter(pa.array(kinds == kind)))[np.unique(keys, return_inverse=True)[1]]
            for kind, keys in ((0, tokens), (1, pairs)))
        context = np.empty_like(token_count)
        context[1:] = token_count[:-1]
        context[:1] = token_count[-1:]
        yield rows.column("role")[0].as_py(), texts.column("doc_id"), bounds, token_count, context, pair_count


def _from_each(blobs: pa.Array) -> np.ndarray:
    return np.concatenate([_from_planes(b, 6) for b in blobs.to_pylist()]).astype(np.int64)


def _estimates(count: np.ndarray, context: np.ndarray, pair: np.ndarray, tokens: int, types: int) -> tuple:
    share = (count + 0.5) / (tokens + 0.5 * (types + 1))
    bucket = np.minimum(np.frexp(context.astype(float))[1], CONTEXT_BUCKETS - 1)
    return share, bucket, pair / np.maximum(context, 1)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probability of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Both scores are base-10 logarithms, ``base_score`` of the smoothed
    token shares alone. Null and empty texts are a single end token. A row
    without an id counts as a training document; other columns are ignored and
    repeated rows count as often as they occur.
    """
    development = F.pmod(F.xxhash64("doc_id"), F.lit(DEVELOPMENT_SHARE)) == 0
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "role", F.when(fold() == 1, HELD_OUT).when(development, DEVELOPMENT).otherwise(TRAINING))
    chunks = stored(rows.mapInArrow(_chunks, "chunk bigint, role int, n_docs bigint, n_bytes bigint, texts binary"), "text-chunks")
    size = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, int(size // BUCKET_BYTES).bit_length())
    asked = chunks.select("chunk", "role", "texts").mapInArrow(
        lambda batches: _ask(batches, bits), "chunk bigint, role int, kind int, bucket int, keys binary, counts binary")
    answers = stored(asked.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket").mapInArrow(
        _answer, "chunk bigint, role int, kind int, bucket int, whole binary, partial binary, "
                 "types bigint, tokens bigint, partial_types bigint, partial_tokens bigint"), "token-counts")
    sums = answers.where("kind = 0").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in answers.columns[6:]]).first()
    texts = chunks.select("chunk", "role", F.lit(-1).alias("kind"), F.lit(0).alias("bucket"), "texts")

    def gathered(role_filter: str, column: str) -> DataFrame:
        counts = answers.select("chunk", "role", "kind", "bucket", column)
        return (texts.unionByName(counts, allowMissingColumns=True).where(role_filter)
                .repartition("chunk").sortWithinPartitions("chunk", "kind", "bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, count, context, pair in _with_counts(batches, "partial", bits):
            share, bucket, estimate = _estimates(count, context, pair, sums["partial_tokens"], sums["partial_types"])
            step = np.rint(np.log2(np.maximum(estimate / share, 1e-30)) * RATIO_STEPS).astype(int) + RATIO_BINS // 4
            cell = bucket * RATIO_BINS + np.where(pair > 0, np.clip(step, 1, RATIO_BINS - 1), 0)
            cells, n = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(n, pa.int64())], names=["cell", "n"])

    histogram = np.zeros(CONTEXT_BUCKETS * RATIO_BINS)
    for row in gathered(f"role = {DEVELOPMENT}", "partial").mapInArrow(compare, "cell int, n bigint").groupBy("cell").agg(
            F.sum("n").alias("n")).collect():
        histogram[row["cell"]] = row["n"]
    weights = fit_weights(histogram.reshape(CONTEXT_BUCKETS, RATIO_BINS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for role, doc_ids, bounds, count, context, pair in _with_counts(batches, "whole", bits):
            share, bucket, estimate = _estimates(count, context, pair, sums["tokens"], sums["types"])
            weight = np.where(context > 0, weights[bucket], 0)
            mixed = (1 - weight) * share + weight * estimate
            per_text = lambda values: np.add.reduceat(values, bounds[:-1])
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([role == HELD_OUT] * n), pa.array(np.diff(bounds)), pa.array(per_text((count > 0).astype(np.int64))),
                 pa.array([sums["tokens"]] * n, pa.int64()), pa.array(per_text(np.log10(share))), pa.array(per_text(np.log10(mixed)))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return gathered("true", "whole").mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return score_texts(read_table(spark, tables_dir, "documents"))
