"""Removes long byte strings that occur more than once in a corpus.

Every byte covered by a 400-byte string that also starts elsewhere, in the same
or another document, is removed. Documents are not compared with each other:

1. Every 400-byte string has an anchor, the 64-byte gram in it with the smallest
   hash. Equal strings have equal anchors, so only strings whose anchor occurs
   more than once can repeat.
2. The stretches around such anchors are dealt by anchor over shards. Each shard
   sorts the suffixes of stretches that are alike on one side of their anchor
   (Larsson-Sadakane refinement) and measures the common prefix of neighbours
   (Kasai); a common prefix of 400 bytes is a repeat.
3. An anchor that is very frequent is split over several shards. They exchange
   sorted fingerprints of their strings, which are merged by binary search.

Repeated passages can also be measured in words, which finds those of many short
words too. Anchors are then grams of 16 words, and the fingerprints of all strings
around repeated anchors are compared as in step 3. They are dealt by anchor, so a
passage stays together however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import passing_tables, read_table, stored
from tripcast.llm.text_arrays import U64, blocks, mix, powers, runs, text_bytes, whole_runs, word_hashes, word_spans

SPAN = 400
GRAM = 64
GRAM_WORDS = 16
SHARD_BYTES = 2 << 20
MERGE_BYTES = 8 << 20
_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BASE = U64(0xD1342543DE82EF95)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 2**64))
_PLACE_BITS = 30
PART_ROWS = 128
LANE_BYTES = 128
BUCKET_STRINGS = 1 << 20
PASSAGE_WORDS = 51


def string_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` codes from every position that has so many left."""
    sums = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(_BASE_INVERSE, len(codes))[:len(codes) - length + 1])


def anchors(codes: np.ndarray, bounds: np.ndarray, span: int = SPAN, gram_length: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor hash, first and last start of each run of strings with one anchor,
    and the number of places where the run has it.

    A string has ``span`` codes, one for each byte or word. Starts count from the
    beginning of ``codes``; strings never leave their text.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < span:
        return none.astype(U64), none, none, none
    grams = string_hashes(codes, gram_length)
    low = U64((1 << _PLACE_BITS) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=U64)
    width = span - gram_length + 1
    padded = np.full(-(-len(grams) // width) * width, np.iinfo(U64).max, U64)
    padded[:len(grams)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(codes) - span + 1
    at = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & low).astype(np.int64)
    valid = np.ones(starts, bool)
    for bound in bounds[1:-1]:
        valid[max(bound - span + 1, 0):bound] = False
    gram = grams[at]
    opens = valid.copy()
    opens[1:] &= (gram[1:] != gram[:-1]) | ~valid[:-1]
    closes = valid.copy()
    closes[:-1] &= (gram[1:] != gram[:-1]) | ~valid[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    places = np.cumsum(np.append(0, at[1:] != at[:-1]))
    return gram[first], first, last, places[last] - places[first] + 1


def suffix_array(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, which end with their block.

    ``words`` holds the eight bytes from each position as one number and ``left``
    how many bytes of the block remain. Groups that agree so far are refined by
    the rank of what follows, twice as far each time. Suffixes equal to their
    ends stay in the order of their positions.
    """
    known = np.minimum(left, 7).astype(U64)
    key = (words >> (U64(64) - known * U64(8)) << (U64(64) - known * U64(8))) | known
    order = np.argsort(key)
    key = key[order]
    opens = np.ones(len(order), bool)
    opens[1:] = key[1:] != key[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    depth, longest = 7, int(left.max())
    slots = np.arange(len(order))
    while True:
        tied = ~opens
        tied[:-1] |= ~opens[1:]
        slots, opens = slots[tied], opens[tied]
        if not len(slots):
            return order
        at = order[slots]
        over = depth >= longest
        further = np.where(left[at] > depth, rank[np.minimum(at + depth, len(rank) - 1)] + 1, 0)
        key = (rank[at] << 32) | (at if over else further)
        resort = np.argsort(key)
        at, key = at[resort], key[resort]
        order[slots] = at
        if over:
            return order
        opens = np.ones(len(slots), bool)
        opens[1:] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(opens, slots, 0))
        depth *= 2


def common_prefixes(words: np.ndarray, left: np.ndarray, order: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Bytes, up to 400, that each sorted suffix shares with the one before it.

    Going one position on in the text loses one shared byte at most. The text is
    cut into ``lanes`` (their starts) which advance together.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    lengths = np.diff(np.append(lanes, len(order)))
    by_length = np.argsort(-lengths, kind="stable")
    lanes, lengths = lanes[by_length], lengths[by_length]
    steps = U64(1) << np.arange(0, 64, 8, dtype=U64)
    shared = np.zeros(len(order), np.int64)
    known = np.zeros(len(lanes), np.int64)
    for step in range(int(lengths[0])):
        active = int(np.searchsorted(-lengths, -step, "left"))
        here = lanes[:active] + step
        slot = place[here]
        before = order[slot - 1]
        limit = np.minimum(np.minimum(left[here], left[before]), SPAN) * (slot > 0)
        known = np.minimum(np.maximum(known[:active] - 1, 0), limit)
        more = np.flatnonzero(known < limit)
        while len(more):
            at = known[more]
            same = 8 - np.searchsorted(steps, words[here[more] + at] ^ words[before[more] + at], "right")
            known[more] = np.minimum(at + same, limit[more])
            more = more[(same == 8) & (known[more] < limit[more])]
        shared[slot] = known
    return shared


def rivals(texts: list[bytes], gram: np.ndarray) -> np.ndarray:
    """Which of a shard's distinct blocks may share a 400-byte string; ``gram`` holds their anchors.

    Equal strings also agree in the 168 bytes before or after their anchor,
    because at least one side of it is that long.
    """
    codes = _CODE[np.frombuffer(b"".join(texts), np.uint8)]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    at = np.flatnonzero(string_hashes(codes, GRAM) == np.repeat(gram, sizes)[:len(codes) - GRAM + 1])
    block = np.searchsorted(ends, at, "right")
    side = GRAM + (SPAN - GRAM) // 2
    sides = string_hashes(codes, side)
    before, after = at + GRAM - side >= (ends - sizes)[block], at + side <= ends[block]
    keys = np.concatenate([sides[at[before] + GRAM - side], ~sides[at[after]]])
    _, group, n = np.unique(keys, return_inverse=True, return_counts=True)
    found = np.zeros(len(texts), bool)
    found[np.concatenate([block[before], block[after]])[n[group] > 1]] = True
    return found


def repeats(texts: list[bytes], copies: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which 400-byte strings of a shard's distinct blocks start elsewhere in it.

    Returns, for every position of the joined blocks, whether its string repeats,
    whether it is the first of its equals, and whether it has 400 bytes at all.
    Only blocks that may share strings are sorted; in the others a string repeats
    if the whole block does.
    """
    sizes = np.array([len(t) for t in texts])
    leads = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum()) >= SPAN
    whole, repeated = leads.copy(), leads & np.repeat(copies > 1, sizes)
    some = rivals(texts, gram)
    if some.any():
        places = np.repeat(some, sizes)
        repeated[places], leads[places] = sorted_repeats([t for t, s in zip(texts, some) if s], copies[some])
    return repeated, leads, whole


def sorted_repeats(texts: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two results of :func:`repeats` by sorting all suffixes of the blocks."""
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8).astype(U64)
    words = (data[:-1] << U64(8)) | data[1:]
    words = (words[:-2] << U64(16)) | words[2:]
    words = (words[:-4] << U64(32)) | words[4:]
    words = words[:len(data) - 8]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(words))
    order = suffix_array(words, left)
    lanes = np.concatenate([np.arange(e - n, e, LANE_BYTES) for n, e in zip(sizes, ends)])
    alike = common_prefixes(words, left, order, lanes) >= SPAN
    long_enough = left >= SPAN
    group = np.cumsum(~alike) - 1
    weight = np.bincount(group, (np.repeat(copies, sizes) * long_enough)[order])
    repeated, leads = np.zeros(len(order), bool), np.zeros(len(order), bool)
    repeated[order] = weight[group] >= 2
    leads[order] = ~alike
    return repeated & long_enough, leads & long_enough


def _find_anchors(batches: Iterator[pa.RecordBatch], words: int | None = None) -> Iterator[pa.RecordBatch]:
    """Each document's anchors with the number of places where they lead."""
    for batch in blocks(batches):
        data, bounds = text_bytes(batch.column("text"))
        if words:
            codes, bounds = word_hashes(data, bounds)
            gram, first, _, places = anchors(codes, bounds, words, min(GRAM_WORDS, words))
        else:
            gram, first, _, places = anchors(_CODE[data], bounds)
        row = np.searchsorted(bounds, first, "right") - 1
        order = np.lexsort((gram, row))
        gram, row, places = gram[order], row[order], np.append(0, np.cumsum(places[order]))
        opens = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (row[1:] != row[:-1]))[:len(gram)])
        keys = batch.column("doc_key").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[row[opens]]), pa.array(gram[opens].view(np.int64)), pa.array(np.diff(places[np.append(opens, len(gram))]))],
            names=["doc_key", "anchor", "n"])


def _marked(gram: np.ndarray, marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which runs have an anchor that occurs more than once, and over how many parts it is split."""
    flat = marks.flatten()
    known, parts = (flat.field(n).to_numpy(zero_copy_only=False) for n in ("anchor", "parts"))
    order = np.argsort(known, kind="stable")
    at = order[np.minimum(np.searchsorted(known[order], gram), len(known) - 1)]
    keep = np.flatnonzero(known[at] == gram)
    return keep, parts[at[keep]]


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text around anchors that occur more than once."""
    for batch in blocks(batches):
        data, bounds = text_bytes(batch.column("text"))
        gram, first, last, _ = anchors(_CODE[data], bounds)
        gram = gram.view(np.int64)
        row = np.searchsorted(bounds, first, "right") - 1
        keep, parts = _marked(gram, batch.column("marks"))
        keys = batch.column("doc_key").to_numpy()[row[keep]]
        first, last, start = first[keep], last[keep], bounds[row[keep]]
        spread = (mix(keys.view(U64) + first.astype(U64)) % parts.astype(U64)).astype(np.int32)
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram[keep]), pa.array(spread), pa.array(parts > 1), pa.array(keys), pa.array(first - start),
             pa.array([raw[a:b + SPAN] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
            names=["anchor", "part", "split", "doc_key", "start", "block"])


_FOUND = "doc_key bigint, first binary, last binary, bucket bigint, prints binary, keys binary, starts binary"


def _found(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """One row per document with the first and last starts of its repeated runs."""
    order = np.argsort(keys, kind="stable")
    keys, first, last = keys[order], first[order], last[order]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    packed = [pa.array([x.tobytes() for x in np.split(a, opens[1:])] if len(keys) else [], pa.binary()) for a in (first, last)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[opens]), *packed, pa.nulls(len(opens), pa.int64())] + [pa.nulls(len(opens), pa.binary())] * 3,
        names=[c.split()[0] for c in _FOUND.split(", ")])


def _found_starts(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The same from single starts of repeated strings."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    opens = np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(keys)]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(keys)) - 1 if len(first) else first
    return _found(keys[first], starts[first], starts[last])


def _asked(prints: np.ndarray, keys: np.ndarray, starts: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Sorted fingerprints of strings to look for elsewhere, one row per bucket."""
    order = np.lexsort((prints, bucket))
    opens = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
    packed = [pa.array([x.tobytes() for x in np.split(a[order], opens[1:])], pa.binary()) for a in (prints, keys, starts)]
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(opens), pa.int64())] + [pa.nulls(len(opens), pa.binary())] * 2 + [pa.array(bucket[order[opens]]), *packed],
        names=[c.split()[0] for c in _FOUND.split(", ")])


def _sort_shard(rows: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """Repeats within one shard, and fingerprints of strings with split anchors.

    Strings that already repeat here only answer the other shards: their start is -1.
    """
    keys, starts, split = (rows.column(n).to_numpy(zero_copy_only=False) for n in ("doc_key", "start", "split"))
    texts: dict[bytes, list[int]] = {}
    for i, block in enumerate(rows.column("block").to_pylist()):
        texts.setdefault(block, []).append(i)
    owners = list(texts.values())
    gram = rows.column("anchor").to_numpy().view(U64)[[o[0] for o in owners]]
    repeated, leads, whole = repeats(list(texts), np.array([len(o) for o in owners]), gram)
    ends = np.cumsum([len(t) for t in texts])
    edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    block = np.searchsorted(ends, opens, "right")
    out: tuple[list, list, list] = ([], [], [])
    for b, a, z in zip(block.tolist(), opens.tolist(), closes.tolist()):
        begin = int(ends[b - 1]) if b else 0
        for i in owners[b]:
            out[0].append(keys[i]), out[1].append(starts[i] + a - begin), out[2].append(starts[i] + z - begin)
    yield _found(*(np.array(x, np.int64) for x in out))
    owner = np.array([o[0] for o in owners])
    shared = np.repeat(split[owner], np.diff(ends, prepend=0)) & whole & leads
    if shared.any():
        at = np.flatnonzero(shared)
        data = np.frombuffer(b"".join(texts), np.uint8)
        prints = string_hashes(_CODE[data], SPAN)[at]
        block = np.searchsorted(ends, at, "right")
        place = np.where(repeated[at], -1, starts[owner[block]] + at - (ends - np.diff(ends, prepend=0))[block])
        key = keys[owner[block]]
        yield _asked(prints, key, place, (mix(prints) % U64(buckets)).astype(np.int64))


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of one shard that binary search finds in another one."""
    for group in whole_runs(batches, "bucket", MERGE_BYTES):
        prints, keys, starts = (np.frombuffer(b"".join(group.column(n).to_pylist()), kind)
                                for n, kind in (("prints", U64), ("keys", np.int64), ("starts", np.int64)))
        merged = np.sort(prints, kind="stable")
        again = (np.searchsorted(merged, prints, "right") - np.searchsorted(merged, prints, "left") > 1) & (starts >= 0)
        yield _found_starts(keys[again], starts[again])


def _repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """``doc_key, passages``: runs of starts, in words, of repeated strings of ``words`` words."""
    found = stored(docs.select("doc_key", "text").mapInArrow(
        lambda batches: _find_anchors(batches, words), "doc_key bigint, anchor bigint, n bigint"), "passage-anchors")
    frequent = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") * words / BUCKET_STRINGS).cast("int").alias("parts"))
    marks = found.join(frequent, "anchor").groupBy("doc_key").agg(F.collect_set(F.struct("anchor", "parts")).alias("marks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Strings that repeat within a block of texts only answer the other blocks.
        for batch in blocks(batches):
            codes, bounds = word_hashes(*text_bytes(batch.column("text")))
            gram, first, last, _ = anchors(codes, bounds, words, min(GRAM_WORDS, words))
            keep, parts = _marked(gram.view(np.int64), batch.column("marks"))
            first, size = first[keep], (last - first + 1)[keep]
            if not len(first):
                continue
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            row = np.searchsorted(bounds, at, "right") - 1
            keys, starts, prints = batch.column("doc_key").to_numpy()[row], at - bounds[row], string_hashes(codes, words)[at]
            _, lead, group, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            again = n[group] > 1
            yield _found_starts(keys[again], starts[again])
            part = prints[lead] % np.repeat(parts, size)[lead].astype(U64)
            bucket = mix(np.repeat(gram[keep], size)[lead] + part).view(np.int64)
            yield _asked(prints[lead], keys[lead], np.where(n > 1, -1, starts[lead]), bucket)

    local = stored(docs.join(marks, "doc_key").select("doc_key", "text", "marks").mapInArrow(compare, _FOUND), "passage-repeats")
    return _spans(local, "passages")


def _spans(local: DataFrame, name: str) -> DataFrame:
    """All repeated runs of each document, with those found by comparing fingerprints."""
    across = local.where("bucket is not null").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge_shards, _FOUND)
    return local.where("bucket is null").unionByName(across).groupBy("doc_key").agg(
        F.collect_list(F.struct("first", "last")).alias(name))


def _unpacked(found: pa.Scalar) -> list[np.ndarray]:
    """First and last starts of a document's repeated runs."""
    return [np.frombuffer(b"".join(f[n] for f in found.as_py() or []), np.int64) for n in ("first", "last")]


def _remove(batches: Iterator[pa.RecordBatch], words: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut the covered bytes out of each candidate text."""
    for batch in blocks(batches):
        kept, spans = [], []
        for text, found, passages in zip(batch.column("text"), batch.column("found"), batch.column("passages")):
            first, last = _unpacked(found)
            covered = list(zip(first.tolist(), (last + SPAN).tolist()))
            if passages.is_valid:
                first, last = _unpacked(passages)
                opens, closes = word_spans(*text_bytes(pa.array([text.as_py()], pa.string())))
                covered += zip(opens[first].tolist(), closes[last + words - 1].tolist())
            joined: list[list[int]] = []
            for a, b in sorted(covered):
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            raw = text.as_py()
            if raw is not None:
                raw = raw.encode()
                cuts = [0, *(x for span in joined for x in span), len(raw)]
                raw = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            kept.append(raw)
            spans.append([{"start": a, "end": b} for a, b in joined])
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in ("doc_id", "doc_key", "n_bytes", "whole_sha256")]
            + [pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "doc_key", "n_bytes", "whole_sha256", "spans", "kept"])


def doc_key() -> Column:
    """Key of a row by its id and text; rows equal in both share it."""
    return F.xxhash64("doc_id", "text")


def remove_repeats(docs: DataFrame, part_rows: int = PART_ROWS, shard_bytes: int = SHARD_BYTES,
                   passage_words: int | None = None) -> DataFrame:
    """Repeated stretches of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, doc_key, n_bytes, whole_sha256, spans, kept``: the removed
    byte ranges in order and the remaining bytes. A text without any repeated
    anchor stays whole and has its digest in ``whole_sha256`` instead of ``kept``.
    An anchor found more than ``part_rows`` times is split over several shards. Texts under 400 bytes and null ones, which count as empty, keep
    everything. Repeated rows are repeats of each other. Other columns are ignored.
    With ``passage_words``, every string of so many words that occurs elsewhere is
    removed too, however short in bytes; spacing and the case of A-Z do not matter.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    docs = docs.select("doc_id", doc_key().alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))
    with passing_tables(docs.sparkSession):
        found = stored(docs.select("doc_key", "text").mapInArrow(_find_anchors, "doc_key bigint, anchor bigint, n bigint"), "anchors")
        frequent = stored(found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(
            "anchor", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")), "frequent-anchors")
        strings = frequent.where("parts > 1").agg(F.sum("parts")).first()[0] or 0
        buckets = 1 + strings * part_rows * SPAN // BUCKET_STRINGS
        marks = found.join(frequent, "anchor").groupBy("doc_key").agg(F.collect_set(F.struct("anchor", "parts")).alias("marks"))
        marked = docs.join(marks, "doc_key", "left")
        if passage_words:
            marked = marked.join(_repeated_passages(docs, passage_words), "doc_key", "left")
        else:
            marked = marked.withColumn("passages", F.lit(None).cast("array<struct<first: binary, last: binary>>"))
        whole = F.col("marks").isNull() & F.col("passages").isNull()
        marked = stored(marked.select(
            "doc_id", "doc_key", F.octet_length("text").cast("bigint").alias("n_bytes"), "marks", "passages",
            F.when(whole, F.sha2(F.col("text").cast("binary"), 256)).alias("whole_sha256"),
            F.when(~whole, F.col("text")).alias("text")), "marked-texts", lasting=True)

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in blocks(batches, "block", shard_bytes // 4):
            for group in runs(iter([batch]), ["anchor"]):
                same = held and held[-1].column("anchor")[-1].as_py() == group.column("anchor")[0].as_py()
                if size > shard_bytes and (not same or group.column("split")[0].as_py()):
                    yield from _sort_shard(pa.concat_batches(held), buckets)
                    held, size = [], 0
                held.append(group)
                size += group.column("block").nbytes
        if held:
            yield from _sort_shard(pa.concat_batches(held), buckets)

    cut = marked.where("marks is not null").select("doc_key", "text", "marks").mapInArrow(
        _cut_blocks, "anchor bigint, part int, split boolean, doc_key bigint, start bigint, block binary")
    sorted_blocks = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    local = stored(sorted_blocks.mapInArrow(sort_shards, _FOUND), "shard-repeats")
    return marked.join(_spans(local, "found"), "doc_key", "left").select(
        "doc_id", "doc_key", "n_bytes", "whole_sha256", "text", "found", "passages").mapInArrow(
        lambda batches: _remove(batches, passage_words),
        "doc_id bigint, doc_key bigint, n_bytes bigint, whole_sha256 string, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary")


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_key, n_passages, n_passage_words`` of the rows of ``docs`` with repeated passages.

    A passage is a stretch of words covered by strings of ``words`` words that
    also start elsewhere, in the same or another row; spacing and the case of A-Z
    do not matter. Rows without one, such as null and short texts, are left out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for passages in batch.column("passages"):
                first, last = _unpacked(passages)
                order = np.argsort(first)
                first, ends = first[order], np.maximum.accumulate(last[order] + words)
                opens = np.flatnonzero(np.append(True, first[1:] > ends[:-1]))
                sizes.append((len(opens), int((ends[np.append(opens[1:], len(ends)) - 1] - first[opens]).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))],
                names=["doc_key", "n_passages", "n_passage_words"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").select(doc_key().alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))
    with passing_tables(docs.sparkSession):
        found = _repeated_passages(texts, words).where("exists(passages, p -> length(p.first) > 0)")
        return stored(found.mapInArrow(measure, "doc_key bigint, n_passages bigint, n_passage_words bigint"), "passages", lasting=True)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings take out of each ``documents`` text, and the repeated passages in it.

    Passages of over 50 words often have fewer bytes than the strings that are
    removed; they are counted, not removed.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = remove_repeats(docs).join(repeated_passages(docs), "doc_key", "left")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.coalesce("whole_sha256", F.sha2("kept", 256)).alias("kept_sha256"),
                        *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_passages", "n_passage_words")])
