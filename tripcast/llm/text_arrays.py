"""Words and their hashes for whole batches of texts, computed on byte arrays.

Texts arrive as Arrow strings; their UTF-8 bytes are used in place. Upper-case
A-Z count as lower case and words are runs of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 2 << 20
_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: U64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for later batches."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, U64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and each text's bounds; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string()) if len(texts) else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``block_bytes`` of ``column``.

    A single longer value stays whole, in a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = np.zeros(batch.num_rows + 1, np.int64)
        np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), out=bounds[1:])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal integer ``keys``, across record batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for column in columns:
            changes[1:] |= column[1:] != column[:-1]
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.concat_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, enough_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows in portions of about ``enough_bytes`` that never part equal ``key`` values."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size + batch.nbytes >= enough_bytes:
            keys = batch.column(key).to_numpy()
            before = held[-1].column(key)[-1].as_py() if held else keys[0]
            changes = np.flatnonzero(keys != np.append(before, keys[:-1]))
            if len(changes):
                cut = int(changes[-1])
                yield pa.concat_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def word_spans(data: np.ndarray, bounds: np.ndarray, is_gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``is_gap`` tells the bytes between words."""
    inside = ~is_gap[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, the same wherever it stands."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and each text's bounds within that array."""
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
