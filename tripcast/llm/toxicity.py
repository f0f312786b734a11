"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say whether a document is toxic, not where. Every sentence therefore gets
a probability of its own from its words and their beginnings, and a document is toxic unless all its
sentences are harmless (noisy-or): P = 1 - prod(1 - p_sentence). A long text has
many sentences that are hardly suspect; of those only the worst counts, so they
never add up. Training pushes
the document's probability towards its label, which leads the sentences that
explain it to high values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import U64, blocks, span_hashes, text_bytes, word_spans

LABELLED_ROWS = 20_000
STEM_BYTES = (4, 5, 6)
FEATURES = 8192
LEAST_DOCUMENTS = 3
EPOCHS = 200
# Only sentences that are more likely toxic than not add up.
LEAST_SUSPECT = 0.5
_IS_GAP = np.ones(256, bool)
_IS_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_ENDS_SENTENCE = np.zeros(256, np.int64)
_ENDS_SENTENCE[[10, 33, 46, 63]] = 1


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashed words and word beginnings with their sentence; each sentence's text,
    first byte and end.

    Sentences end with a line or with one of ``.!?``; those without words are left out.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, _IS_GAP)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none.astype(U64), none, none, none, none
    text = np.searchsorted(bounds, starts, "right") - 1
    mark = np.cumsum(_ENDS_SENTENCE[data])[starts]
    opens = np.append(True, (mark[1:] != mark[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(starts)) - 1
    sentence = np.cumsum(opens) - 1
    hashes, places = [span_hashes(data, starts, ends)], [sentence]
    for size in STEM_BYTES:
        longer = ends - starts > size
        hashes.append(span_hashes(data, starts[longer], starts[longer] + size))
        places.append(sentence[longer])
    start = bounds[text[first]]
    return np.concatenate(hashes), np.concatenate(places), text[first], starts[first] - start, ends[last] - start


class Features:
    """Numbers the chosen word hashes and finds them among those of a text."""

    def __init__(self, chosen: np.ndarray):
        self.chosen = np.sort(chosen)
        self.may_hold = np.zeros(1 << 20, bool)
        self.may_hold[self.chosen >> U64(44)] = True

    def of(self, hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature and sentence, each pair once."""
        near = np.flatnonzero(self.may_hold[hashes >> U64(44)])
        at = np.searchsorted(self.chosen, hashes[near])
        hit = self.chosen[np.minimum(at, len(self.chosen) - 1)] == hashes[near] if len(self.chosen) else at < 0
        pairs = np.unique(sentence[near[hit]] * FEATURES + at[hit])
        return pairs % FEATURES, pairs // FEATURES


def probabilities(weights: np.ndarray, feature: np.ndarray, sentence: np.ndarray, text: np.ndarray, n_texts: int) -> tuple:
    """Toxicity of each sentence and, by noisy-or over all of them, of each text; the last weight is the bias."""
    z = weights[-1] + np.bincount(sentence, weights[feature], len(text))
    p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    harmless = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), n_texts)
    return p, -np.expm1(harmless)


def judged(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Toxicity of each text: noisy-or over its worst sentence and all suspect ones."""
    worst = np.zeros(n_texts)
    np.maximum.at(worst, text, p)
    suspect = p >= LEAST_SUSPECT
    together = -np.expm1(np.bincount(text[suspect], np.log1p(-np.minimum(p[suspect], 1 - 1e-12)), n_texts))
    return np.maximum(worst, together)


def fit(n_features: int, feature: np.ndarray, sentence: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Feature weights by gradient ascent on the likelihood of the document labels."""
    weights = np.append(np.zeros(n_features), -6.0)
    squares = np.full(len(weights), 1e-3)
    for _ in range(EPOCHS if len(labels) else 0):
        p, whole = probabilities(weights, feature, sentence, text, len(labels))
        pull = np.where(labels > 0, (1 - whole) / np.maximum(whole, 1e-9), -1.0)[text] * p
        step = np.append(np.bincount(feature, pull[sentence], n_features) - 0.05 * weights[:-1], pull.sum())
        squares += step**2
        weights += 0.5 * step / np.sqrt(squares)
    return weights


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Chosen word hashes and their weights from at most ``labelled_rows`` documents.

    The rows are those with the smallest hash of their id, so a rerun takes the
    same ones. Rows without an id, a label or in fold 0 are never used. Features
    are words and beginnings that occur clearly more often in toxic documents.
    """
    sample = F.broadcast(
        labels.where("toxic is not null and doc_id is not null").where(fold() != 0)
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    rows = stored(docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            toxic = batch.column("toxic").to_numpy()
            hashes, sentence, text, _, _ = sentence_features(batch.column("text"))
            row = text[sentence]
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            once = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(hashes)]
            hashes, bad = hashes[once], (toxic[row[once]] > 0).astype(np.int64)
            at = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
            n = np.diff(np.append(at, len(hashes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(n), pa.array(np.add.reduceat(bad, at) if len(at) else n)],
                names=["feature", "n", "toxic"])

    share = rows.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0] or 0.0
    expected = F.col("n") * share
    counts = rows.mapInArrow(count, "feature bigint, n bigint, toxic bigint").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_DOCUMENTS)
    excess = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 0.01)
    chosen = counts.where(excess > 4).orderBy(excess.desc(), "feature").limit(FEATURES).select("feature").collect()
    features = Features(np.array([r["feature"] for r in chosen], np.int64).view(U64))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, sentence, text, _, _ = sentence_features(batch.column("text"))
            columns = (*features.of(hashes, sentence), text, batch.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in columns], names=["feature", "sentence", "text", "toxic"])

    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    sentences = texts = 0
    for row in rows.mapInArrow(prepare, "feature binary, sentence binary, text binary, toxic binary").collect():
        feature, sentence, text, toxic = (np.frombuffer(x, np.int32).astype(np.int64) for x in row)
        for part, values in zip(parts, (feature, sentence + sentences, text + texts, toxic)):
            part.append(values)
        sentences, texts = sentences + len(text), texts + len(toxic)
    return features.chosen, fit(len(features.chosen), *(np.concatenate(p) for p in parts))


def fold() -> F.Column:
    """0 to 4 by the document's id; labels of fold 0 are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, offending`` for every row of ``docs``.

    ``offending`` lists the sentences that are more likely toxic than not, with
    their probability and their place in the text's UTF-8 bytes. Texts without
    words, null ones included, score 0. A row without an id is never held out.
    Only ``doc_id`` and ``text`` are read and repeated rows get equal scores.
    """
    chosen, weights = learn(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(chosen)
        for batch in blocks(batches):
            hashes, sentence, text, start, end = sentence_features(batch.column("text"))
            p, _ = probabilities(weights, *features.of(hashes, sentence), text, batch.num_rows)
            whole = judged(p, text, batch.num_rows)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for s in np.flatnonzero(p >= 0.5).tolist():
                found[text[s]].append({"start": start[s], "end": end[s], "score": p[s]})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(whole.astype(float)), pa.array(found, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))], names=["doc_id", "score", "offending"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, offending array<struct<start: bigint, end: bigint, score: double>>")
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not judged toxic, with all their columns.

    Every row is judged by its own text, whatever its id and those of other rows.
    """
    chosen, weights = learn(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(chosen)
        for batch in blocks(batches):
            hashes, sentence, text, _, _ = sentence_features(batch.column("text"))
            p, _ = probabilities(weights, *features.of(hashes, sentence), text, batch.num_rows)
            yield batch.filter(pa.array(judged(p, text, batch.num_rows) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``, with the offending sentences."""
    return score_toxicity(*(read_table(spark, tables_dir, n) for n in ("documents", "labels"))).select(
        "doc_id", "held_out", "score", "predicted", "offending")
