"""Byte-pair encoding and decoding of whole texts, long ones in parallel halves.

The vocabulary is the byte-level one in ``byte_bpe_50k.json``; its merge ranks
are read from ``byte_bpe_50k.tiktoken`` in the same folder. A long text is cut
into halves down to pieces of bounded length, the pieces are encoded on their
own, and neighbours are joined as a tree. A cut may fall inside a word or in a
run without any break, so the tokens around each join are encoded again in a
window that grows until it ends on both sides in the tokens found before.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.storage import read_table
from tripcast.llm.text_arrays import blocks, runs

PIECE_CHARS = 32_768
WINDOW_TOKENS = 16
AGREEING_TOKENS = 4
# The vocabulary's published rule for cutting text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """Encodes texts to token ids and back with one vocabulary folder."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)

    def encode_piece(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str, piece_chars: int = PIECE_CHARS) -> np.ndarray:
        """Token ids of a whole text."""
        return self.join([self.encode_piece(p) for p in halves(text, piece_chars)])

    def join(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Ids of the text whose consecutive pieces have the given ids."""
        while len(pieces) > 1:
            pieces = [self._join_two(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i]
                      for i in range(0, len(pieces), 2)]
        return pieces[0]

    def _join_two(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        window = WINDOW_TOKENS
        while True:
            start, end = max(len(left) - window, 0), min(window, len(right))
            while start and self._inside_character(left[start]):
                start -= 1
            while end < len(right) and self._inside_character(right[end]):
                end += 1
            middle = self.encode_piece(self.decode(np.concatenate([left[start:], right[:end]])))
            n = AGREEING_TOKENS
            if (not start or np.array_equal(middle[:n], left[start:start + n])) and (
                    end == len(right) or np.array_equal(middle[-n:], right[max(end - n, 0):end])):
                return np.concatenate([left[:start], middle, right[end:]])
            window *= 2

    def _inside_character(self, token: int) -> bool:
        """Whether a token begins with a byte that continues a UTF-8 character."""
        return self.encoding.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(folder: str | None = None) -> Codec:
    """The codec of a vocabulary folder; TOKENIZER_DIR names the default one."""
    return Codec(folder or os.environ["TOKENIZER_DIR"])


def halves(text: str, piece_chars: int = PIECE_CHARS) -> list[str]:
    """Cut a text in half until no piece is longer than ``piece_chars``."""
    if len(text) <= piece_chars:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], piece_chars) + halves(text[middle:], piece_chars)


def _result(keys: pa.Array, ids: list[np.ndarray], coder: Codec) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [keys, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
         pa.array([coder.decode(i) for i in ids], pa.string())], names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the text they stand for. Null texts count as empty ones, without
    tokens. Other columns are ignored and repeated rows stay repeated.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(folder)
        for batch in blocks(batches):
            yield _result(batch.column("doc_id"), [coder.encode_piece(t or "") for t in batch.column("text").to_pylist()], coder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            for row, text in enumerate(batch.column("text").to_pylist()):
                pieces = halves(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(n)[row].as_py()] * len(pieces), pa.int64()) for n in ("doc_id", "key")]
                    + [pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.string())],
                    names=["doc_id", "key", "piece", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(folder)
        for batch in blocks(batches):
            ids = [coder.encode_piece(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in ("doc_id", "key", "piece")] + [pa.array(ids, pa.binary())],
                names=["doc_id", "key", "piece", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(folder)
        for text in runs(batches, ["key"]):
            pieces = dict(zip(text.column("piece").to_pylist(), text.column("ids").to_pylist()))
            joined = coder.join([np.frombuffer(pieces[i], np.uint32) for i in range(len(pieces))])
            copies = text.num_rows // len(pieces)
            yield _result(text.column("doc_id")[:copies], [joined] * copies, coder)

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    result = "doc_id bigint, ids binary, decoded string"
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= PIECE_CHARS).mapInArrow(whole, result)
    pieces = (docs.where(F.length("text") > PIECE_CHARS).withColumn("key", F.xxhash64("doc_id", "text"))
              .mapInArrow(cut, "doc_id bigint, key bigint, piece int, text string"))
    long = (pieces.repartition("key", "piece").mapInArrow(encode, "doc_id bigint, key bigint, piece int, ids binary")
            .repartition("key").sortWithinPartitions("key", "piece").mapInArrow(join, result))
    return short.unionByName(long)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded ``documents`` texts."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
