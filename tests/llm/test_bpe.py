import os
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripcast.llm.bpe import PIECE_CHARS, codec, encode_texts


@lru_cache
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


RUNS = st.sampled_from(["a", "ab", " ", "\n", "\t ", "é", "日本", "🎉", "1", "12", "!", "'s", "'", "s", "the ", " word", "xyz",
                        "<|endoftext|>", " ", "ing", "=", "-"])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(RUNS, st.integers(1, 60)), max_size=12), st.integers(3, 50))
def test_joined_halves_equal_the_library(parts, piece):
    text = "".join(part * times for part, times in parts)
    assert codec().encode(text, piece).tolist() == library_ids(text)


def test_documents_round_trip(spark):
    texts = [None, "", "Hello  world's <|endoftext|> ünï\n\n", "a" * (PIECE_CHARS * 3 + 7), "word " * PIECE_CHARS,
             " " * (PIECE_CHARS + 5) + "x", "日本語" * PIECE_CHARS]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, "no id", None)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row.doc_id is None else texts[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == library_ids(text)
        assert row.decoded == (text or "")


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
