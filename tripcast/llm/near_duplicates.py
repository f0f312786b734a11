"""Near-duplicate documents by MinHash banding, checked on full shingle sets.

A document's set holds its distinct runs of five words (all words as one run
when it has fewer). Documents whose sets overlap by at least three quarters of
their union are linked, and linked documents form one component.

1. One pass takes 128 minima of universal hashes per document, in 32 bands, and
   a sketch of 512 bins. Two sets at the threshold share a band with probability
   above 0.99999.
2. Documents with equal sets are one class; only its smallest id goes on.
3. Each band value links its classes to the smallest one. The links are confirmed
   on the full sets and joined into components.
4. Classes that share a band value but still lie in different components are
   compared in blocks by their sketches. Pairs that may reach the threshold are
   confirmed on the full sets too, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import U64, blocks, mix, runs, text_bytes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
_rng = np.random.default_rng(7)
_WORD_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=U64) * U64(2) + U64(1)
_FACTOR = (_rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
BINS = 512
BLOCK_ROWS = 256
_BAND_PLACE = _rng.integers(1, 2**63, ROWS, dtype=U64) * U64(2) + U64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(*text_bytes(texts))
    runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), U64)
    for place, factor in enumerate(_WORD_PLACE):
        runs += words[place:place + len(runs)] * factor
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * _WORD_PLACE[:b - a]).sum() + U64(b - a)], U64))
        else:
            yield np.zeros(0, U64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash over the set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> U64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (values[None, at:at + 4096] * _FACTOR + _SHIFT).min(axis=1), out=low)
    return low


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest hash in each of 512 bins; 0 marks an empty bin."""
    values = mix(shingles + _BAND_PLACE[0])
    values.sort()
    bins = values >> U64(55)
    first = np.ones(len(values), bool)
    first[1:] = bins[1:] != bins[:-1]
    out = np.zeros(BINS, np.uint8)
    out[bins[first].astype(np.int64)] = values[first] % U64(255) + U64(1)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sizes, digests, sketches, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if len(shingles):
                digests.append(np.array([shingles.sum(), mix(shingles ^ U64(len(shingles))).sum()]).tobytes())
                sketches.append(sketch(shingles).tobytes())
                low = signature(shingles).reshape(BANDS, ROWS)
                bands.append(mix((low * _BAND_PLACE).sum(axis=1) + np.arange(BANDS, dtype=U64)).view(np.int64))
            else:
                digests.append(None), sketches.append(None), bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "sketch", "bands"])


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())],
            names=["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets overlap enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("a_set"), batch.column("b_set")):
            both = np.concatenate([np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one block, in different components, whose sketches allow a link.

    Bins differ only where a shingle lies that the sets do not share, so a linked
    pair has at most a quarter of its union in differing bins. That bound serves
    unions of up to 512 shingles; for larger ones the sketch errs by less than five
    standard deviations. A pair that shares several bands is reported for the first
    of them only.
    """
    for group in runs(batches, ["band", "block"]):
        column = {n: group.column(n) for n in group.schema.names}
        ids, part, size = (column[n].to_numpy(zero_copy_only=False) for n in ("id", "component", "n_shingles"))
        asks = column["asks"].to_numpy(zero_copy_only=False)
        prints = np.frombuffer(b"".join(column["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
        bands = column["bands"].flatten().to_numpy().reshape(-1, BANDS)
        band = column["band"][0].as_py()
        others = np.flatnonzero(~asks)
        found_a, found_b = [], []
        for i in np.flatnonzero(asks):
            js = others[(part[others] != part[i]) & (100 * np.minimum(size[others], size[i]) >= PERCENT * np.maximum(size[others], size[i]))]
            same = ((prints[js] == prints[i]) & (prints[i] > 0)).sum(axis=1)
            either = ((prints[js] | prints[i]) > 0).sum(axis=1)
            union = (size[js] + size[i]) / (1 + PERCENT / 100)
            unshared = np.floor((1 - PERCENT / 100) * union + 1e-6)
            js = js[np.where(union <= BINS, either - same <= unshared, same >= (PERCENT / 100 - 5 * np.sqrt(0.1875 / BINS)) * either)]
            shared = bands[js] == bands[i]
            js = js[bands[i][shared.argmax(axis=1)] == band]
            found_a.append(np.minimum(ids[i], ids[js])), found_b.append(np.maximum(ids[i], ids[js]))
        if found_a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], names=["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set").mapInArrow(_confirm, "a bigint, b bigint")


def _unresolved(members: DataFrame, components: DataFrame, signed: DataFrame) -> DataFrame:
    """Candidate pairs between components that still meet in some band.

    In each band value the largest component only answers; the members of the
    others ask. Both sides are cut into blocks, so no task holds a whole group.
    """
    labelled = members.join(components, "id", "left").select(
        "band", "id", F.coalesce("component_id", "id").alias("component"))
    split = (labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("band", F.col("top.component").alias("top"),
                     F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("answer_blocks"),
                     F.ceil((F.col("n") - F.col("top.n")) / BLOCK_ROWS).cast("int").alias("ask_blocks")))
    open_members = labelled.join(split, "band")
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["band", "id", "component"]
    asking = open_members.where("component <> top").select(
        *columns, mine("ask_blocks").alias("ask"), spread("answer_blocks").alias("answer"), F.lit(True).alias("asks"))
    answering = open_members.select(
        *columns, spread("ask_blocks").alias("ask"), mine("answer_blocks").alias("answer"), F.lit(False).alias("asks"))
    prints = signed.select(F.col("doc_id").alias("id"), "n_shingles", "sketch", "bands")
    return (asking.unionByName(answering).join(prints, "id")
            .withColumn("block", F.xxhash64("ask", "answer"))
            .repartition("band", "block").sortWithinPartitions("band", "block")
            .mapInArrow(_likely_pairs, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that carries it. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows without an id are kept and show the component of
    their equals, if any; a repeated id is one document with several texts.
    """
    signed = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"), "signatures")
    classes = stored(signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    single = signed.where("digest is not null").join(classes, ["digest"]).where("doc_id = id").dropDuplicates(["doc_id"])
    single = stored(single.select("doc_id", "n_shingles", "sketch", "bands"), "class-signatures")
    banded = single.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band").select("band", "id", "hub"), "band-members")
    candidates = members.select("id").distinct()
    sets = stored(docs.select(F.col("doc_id").cast("bigint"), "text").join(candidates, F.col("doc_id") == F.col("id"), "left_semi")
                  .mapInArrow(_pack_sets, "id bigint, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    stars = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(stars, sets), "links")
    rest = _confirmed(_unresolved(members.select("band", "id"), connected_components(links), single), sets)
    components = connected_components(links.unionByName(stored(rest, "links")))
    found = classes.join(components, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
