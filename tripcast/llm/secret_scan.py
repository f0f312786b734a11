"""Finds credentials in texts by patterns and by a small convolutional network.

Three patterns are certain: an assignment to a name such as ``token``, a cloud
access key, and a long run of hexadecimal digits. Other long strings with digits
may be credentials too. A character network looks at each of them and
at the text around it, and reads strings of any length whole. It learns from every
finding of the patterns and every other candidate in all documents; those with equal
surroundings count once. Tasks train on shares of them at the same time, and their
networks are averaged after each round. Half of the findings are shown in
the surroundings of another string, so that the network judges the string itself
as well. A fifth of all strings is kept from training. The output is calibrated on
these, and the threshold is the highest one that still finds the asked share of their findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table, stored
from tripcast.llm.text_arrays import blocks, text_bytes, word_spans

ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGNMENT_NAMES = (b"passw", b"secret", b"token", b"key")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_CANDIDATE = 8, 16, 32, 16
KINDS = ("assign", "access", "hex", "learned")
RECALL = 0.95
BEFORE, INSIDE, AFTER = 32, 80, 16
SLICE = 4096
# Strings and bytes that one task trains on, and how often the tasks' networks are averaged.
SHARE_STRINGS, SHARE_BYTES = 4096, 32 << 20
ROUNDS, EPOCHS = 5, 5
# Outputs of unseen strings are counted in steps of this size.
STEP = 1 / 64
WIDTH, FILTERS, CLASSES = 5, 12, 97


def _gaps(characters: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(characters.encode())] = False
    return table


_DIGITS, _CAPITALS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_HEX, _NOT_ACCESS = _gaps(_DIGITS + "abcdef"), _gaps(_DIGITS + _CAPITALS)
_NOT_TOKEN = _gaps(_DIGITS + _CAPITALS + _CAPITALS.lower() + "+/_=-")
_CLASS = np.full(256, CLASSES - 1, np.int64)
_CLASS[32:127] = np.arange(1, 96)


def pattern_findings(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """``text, start, end, kind, value start`` of every match, in bytes of ``data``."""
    found = []
    raw = data.tobytes()
    low = raw.lower()
    if any(name in low for name in ASSIGNMENT_NAMES):
        for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if any(low.find(name, a, b) >= 0 for name in ASSIGNMENT_NAMES):
                found += [(text, a + m.start(), a + m.end(), 0, a + m.start(2)) for m in ASSIGNMENT.finditer(raw[a:b])
                          if len(m[2]) >= LEAST_VALUE]
    starts, ends = word_spans(data, bounds, _NOT_ACCESS)
    for a, b in zip(*(x[ends - starts >= LEAST_ACCESS].tolist() for x in (starts, ends))):
        at = raw.find(b"AKIA", a, b - 1)
        if at >= 0 and b - at >= LEAST_ACCESS:
            found.append((int(np.searchsorted(bounds, at, "right")) - 1, at, b, 1, at))
    starts, ends = word_spans(data, bounds, _NOT_HEX)
    for a, b in zip(*(x[ends - starts >= LEAST_HEX].tolist() for x in (starts, ends))):
        found.append((int(np.searchsorted(bounds, a, "right")) - 1, a, b, 2, a))
    return sorted(found, key=lambda f: (f[1], f[3]))


def candidates(data: np.ndarray, bounds: np.ndarray, found: list[tuple[int, int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Long strings with a digit that no pattern has touched."""
    starts, ends = word_spans(data, bounds, _NOT_TOKEN)
    long_enough = ends - starts >= LEAST_CANDIDATE
    starts, ends = starts[long_enough], ends[long_enough]
    digits = np.append(0, np.cumsum((data >= 48) & (data < 58)))
    digits = digits[ends] - digits[starts]
    taken = np.zeros(len(starts), bool)
    for _, a, b, _, _ in found:
        taken |= (starts < b) & (ends > a)
    keep = (digits > 0) & ~taken
    return starts[keep], ends[keep]


def windows(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside_length: int = INSIDE) -> np.ndarray:
    """Character classes before, inside and after each string; 0 beyond the text and after a short string."""
    text = np.searchsorted(bounds, starts, "right")
    first, last = bounds[text - 1][:, None], bounds[text][:, None]
    starts, ends = starts[:, None], ends[:, None]
    inside = starts + np.arange(inside_length)
    places = np.concatenate([starts - BEFORE + np.arange(BEFORE), np.where(inside < ends, inside, -1), ends + np.arange(AFTER)], axis=1)
    valid = (places >= first) & (places < last)
    return np.where(valid, _CLASS[data[np.where(valid, places, 0)]] if len(data) else 0, 0)


def by_length(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Places of strings of similar length, a bounded number at a time, and the room they need."""
    size = np.full(len(starts), INSIDE)
    while (size < ends - starts).any():
        size[size < ends - starts] *= 2
    for length in np.unique(size).tolist():
        group = np.flatnonzero(size == length)
        for some in np.array_split(group, -(-len(group) * length // (SLICE * INSIDE))):
            if len(some):
                yield some, length


def _stack(strings: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), -1)


def _batches(strings: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """Cut ``order`` into batches of windows of one length, at most 128 and fewer long ones."""
    widths = np.array([len(strings[i]) for i in order])
    found = []
    for width in np.unique(widths).tolist():
        group = order[widths == width]
        found += np.array_split(group, -(-len(group) // max(1, min(128, SLICE * INSIDE // width))))
    return found


class Network:
    """Convolution over characters, largest response per region, one output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.kernel = rng.normal(0, 0.1, (WIDTH, CLASSES, FILTERS))
        self.output = rng.normal(0, 0.1, 3 * FILTERS + 1)
        self.moments = [np.zeros_like(self.kernel), np.zeros_like(self.output)]
        self.scale, self.shift, self.threshold, self.precision = 1.0, 0.0, 1.0, 1.0

    def _respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and size of each filter's largest response per region, over a slice of the windows at a time."""
        padded = np.pad(x, ((0, 0), (WIDTH // 2, WIDTH // 2)))
        at, best = np.zeros((len(x), 3, FILTERS), np.int64), np.zeros((len(x), 3, FILTERS))
        edges = (0, BEFORE, x.shape[1] - AFTER, x.shape[1])
        for region, (first, last) in enumerate(zip(edges[:-1], edges[1:])):
            for a in range(first, last, SLICE):
                b = min(a + SLICE, last)
                response = sum(self.kernel[k][padded[:, a + k:b + k]] for k in range(WIDTH))
                peak = response.argmax(axis=1)
                value = np.take_along_axis(response, peak[:, None], axis=1)[:, 0]
                at[:, region] = np.where(value > best[:, region], peak + a, at[:, region])
                np.maximum(best[:, region], value, out=best[:, region])
        return at, best

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Output for windows with strings of any length."""
        return self._respond(x)[1].reshape(len(x), -1) @ self.output[:-1] + self.output[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x) + self.shift, -40, 40)))

    def train(self, strings: list[bytes], labels: np.ndarray, positive: float, epochs: int, seed: int) -> None:
        """Learn from ``strings``; both labels weigh the same where a share ``positive`` of all strings is labelled 1."""
        rng = np.random.default_rng(seed)
        balance = np.where(labels > 0, 0.5 / positive, 0.5 / (1 - positive))
        for _ in range(epochs):
            batches = _batches(strings, rng.permutation(len(strings)))
            for place in rng.permutation(len(batches)):
                batch = batches[place]
                x = _stack([strings[i] for i in batch])
                at, best = self._respond(x)
                flat = best.reshape(len(batch), -1)
                p = 1 / (1 + np.exp(-np.clip(flat @ self.output[:-1] + self.output[-1], -40, 40)))
                error = (p - labels[batch]) * balance[batch] / len(batch)
                back = (error[:, None] * self.output[:-1]).reshape(best.shape) * (best > 0)
                kernel = np.zeros_like(self.kernel)
                padded = np.pad(x, ((0, 0), (WIDTH // 2, WIDTH // 2)))
                rows, filters = np.arange(len(batch))[:, None, None], np.broadcast_to(np.arange(FILTERS), best.shape)
                for k in range(WIDTH):
                    np.add.at(kernel[k], (padded[rows, at + k], filters), back)
                for value, moment, step in ((self.kernel, self.moments[0], kernel), (self.output, self.moments[1], np.append(flat.T @ error, error.sum()))):
                    moment += step**2
                    value -= 0.05 * step / np.sqrt(moment + 1e-8)

    def calibrate(self, x: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit probabilities to unseen strings and set the threshold."""
        self.fit_threshold(self.logits(x), labels, np.ones(len(x)), recall)

    def fit_threshold(self, z: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """Fit probabilities to outputs ``z``, each of ``counts`` unseen strings, and set the threshold.

        ``precision`` is the share of findings among the unseen strings that reach it.
        """
        share = counts / counts.sum()
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -40, 40))) - labels) * share
            self.scale -= 0.1 * (error * z).sum() / (1 + (z**2 * share).sum())
            self.shift -= 0.1 * error.sum()
        p = 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -40, 40)))
        order = np.flatnonzero(labels > 0)
        order = order[np.argsort(p[order])]
        below = np.cumsum(counts[order])
        self.threshold = float(p[order][np.searchsorted(below, int((1 - recall) * below[-1]), "right")])
        found = p >= self.threshold
        self.precision = float((labels * counts)[found].sum() / counts[found].sum())


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every finding (1) and other candidate (0), whole and with the text around it."""
    for batch in blocks(batches):
        data, bounds = text_bytes(batch.column("text"))
        found = pattern_findings(data, bounds)
        values = np.array(sorted({(f[4], f[2]) for f in found}), np.int64).reshape(-1, 2)
        for label, (starts, ends) in enumerate((candidates(data, bounds, found), values.T)):
            for some, length in by_length(starts, ends):
                seen = windows(data, bounds, starts[some], ends[some], length).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in seen], pa.binary()), pa.array(np.full(len(some), label, np.int32))],
                                                 names=["window", "label"])


def _trained(network: Network, rows: Iterable, positive: float, turn: int) -> Iterator[list]:
    """The network after learning from one task's strings, times their number, and that number."""
    rows = sorted((r["rank"], r["window"], r["label"]) for r in rows if not r["unseen"])
    if not rows:
        return
    strings, labels = [r[1] for r in rows], [r[2] for r in rows]
    others = [w for w, label in zip(strings, labels) if not label]
    rng = np.random.default_rng([2, turn])
    if others:
        for window in [w for w, label in zip(strings, labels) if label]:
            around = others[rng.integers(len(others))]
            strings.append(around[:BEFORE] + window[BEFORE:-AFTER] + around[-AFTER:])
            labels.append(1)
    network.train(strings, np.array(labels, float), positive, EPOCHS, turn)
    yield [len(rows) * value for value in (network.kernel, network.output, *network.moments)] + [len(rows)]


def _outputs(network: Network, rows: Iterable) -> Iterator[Counter]:
    """How many unseen strings of each label have an output, rounded down to a step."""
    rows = [r for r in rows if r["unseen"]]
    strings, found = [r["window"] for r in rows], Counter()
    for batch in _batches(strings, np.arange(len(rows))):
        z = np.floor(np.clip(network.logits(_stack([strings[i] for i in batch])), -1000, 1000) / STEP).astype(int)
        found.update((rows[i]["label"], step) for i, step in zip(batch, z.tolist()))
    yield found


def learn(docs: DataFrame, recall: float = RECALL) -> Network | None:
    """Train on every finding and every other candidate of ``docs``.

    Returns nothing when the whole table has fewer than 20 of either.
    """
    strings = stored(docs.select("text").mapInArrow(_labelled, "window binary, label int").distinct(), "labelled-strings")
    totals = {r["label"]: r for r in strings.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.length("window")).alias("bytes")).collect()}
    if len(totals) < 2 or min(r["n"] for r in totals.values()) < 20:
        return None
    shares = 1 + max(sum(r["n"] for r in totals.values()) // SHARE_STRINGS, sum(r["bytes"] for r in totals.values()) // SHARE_BYTES)
    rank = F.xxhash64("window")
    dealt = strings.select("window", "label", rank.alias("rank"), (F.pmod(rank, F.lit(5)) == 0).alias("unseen")).repartition(shares, "rank").rdd
    # Findings are shown twice.
    positive = 2 * totals[1]["n"] / (2 * totals[1]["n"] + totals[0]["n"])
    network = Network()
    for turn in range(ROUNDS):
        *values, n = dealt.mapPartitions(lambda rows: _trained(network, rows, positive, turn)).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])
        network.kernel, network.output, *network.moments = (value / n for value in values)
    counts = dealt.mapPartitions(lambda rows: _outputs(network, rows)).treeReduce(lambda a, b: a + b)
    labels, steps = np.array(list(counts), float).reshape(-1, 2).T
    if labels.any():
        network.fit_threshold(steps * STEP, labels, np.array(list(counts.values()), float), recall)
    return network


def likely(network: Network, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which strings the network takes for credentials. Those of similar length are judged together."""
    hit = np.zeros(len(starts), bool)
    for some, length in by_length(starts, ends):
        hit[some] = network.probability(windows(data, bounds, starts[some], ends[some], length)) >= network.threshold
    return hit


def finder(network: Network | None) -> Callable[[pa.Array], list[list[tuple[str, int, int, int]]]]:
    """Function from texts to each text's findings, in code points."""

    def find(texts: pa.Array) -> list[list[tuple[str, int, int, int]]]:
        data, bounds = text_bytes(texts)
        found = pattern_findings(data, bounds)
        if network is not None:
            starts, ends = candidates(data, bounds, found)
            if len(starts):
                hit = likely(network, data, bounds, starts, ends)
                text = np.searchsorted(bounds, starts[hit], "right") - 1
                found += [(t, a, b, 3, a) for t, a, b in zip(text.tolist(), starts[hit].tolist(), ends[hit].tolist())]
                found.sort(key=lambda f: (f[1], f[3]))
        point = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        result: list[list[tuple[str, int, int, int]]] = [[] for _ in range(len(texts))]
        for text, a, b, kind, value in found:
            start = point[bounds[text]]
            result[text].append((KINDS[kind], int(point[a] - start), int(point[b] - start), int(point[value] - start)))
        return result

    return find


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, findings`` for every row of ``docs`` (``doc_id``, ``text``).

    A finding has its ``kind``, ``start`` and ``end`` in code points and
    ``value_start``, where the credential itself begins. Findings are sorted by
    start, then kind. Null and empty texts have none; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    network = learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(network)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())]))
        names = ("kind", "start", "end", "value_start")
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[dict(zip(names, f)) for f in found] for found in find(batch.column("text"))], kind)],
                names=["doc_id", "findings"])

    return docs.mapInArrow(run, "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found credential in ``text`` replaced by ``mark``."""
    network = learn(docs.select(F.col("doc_id").cast("bigint"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(network)
        for batch in blocks(batches):
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(find(batch.column("text"))):
                end = None
                for _, _, stop, start in sorted(found, key=lambda f: (-f[2], f[3])):
                    stop = stop if end is None else min(stop, end)
                    if start < stop:
                        texts[row] = texts[row][:start] + mark + texts[row][stop:]
                        end = start
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the credentials in the ``documents`` table."""
    found = scan(read_table(spark, tables_dir, "documents"))
    place = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    certain = F.filter("findings", lambda f: f["kind"] != "learned")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS[:3]],
        F.sha2(F.array_join(F.transform(certain, place), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("findings", place), ",").alias("spans"))
