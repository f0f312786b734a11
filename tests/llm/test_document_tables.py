"""The text jobs over a whole ``documents`` table, against plain loops over its rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripcast.llm.bpe import document_token_digests
from tripcast.llm.near_duplicates import document_near_duplicates
from tripcast.llm.packing import packed_documents
from tripcast.llm.repeated_text import SPAN, document_repeats
from tripcast.llm.secret_scan import document_secrets

KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tables_small):
    rows = spark.read.parquet(os.path.join(tables_small, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def token_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    return {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}, library


def by_id(rows):
    rows = [tuple(r) for r in rows]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_repeated_strings(spark, tables_small, texts):
    seen = Counter()
    raw = {i: t.encode() for i, t in texts.items()}
    for data in raw.values():
        seen.update(hash(data[a:a + SPAN]) for a in range(len(data) - SPAN + 1))
    expected = {}
    for i, data in raw.items():
        gone = np.zeros(len(data) + 2, bool)
        for a in range(len(data) - SPAN + 1):
            if seen[hash(data[a:a + SPAN])] > 1:
                gone[a + 1:a + SPAN + 1] = True
        kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
        expected[i] = (len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), sha256(kept))
    assert by_id(document_repeats(spark, tables_small).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()) == expected


def test_repeated_passages(spark, tables_small, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in texts.items()}
    seen = Counter(hash(tuple(w[a:a + 51])) for w in words.values() for a in range(len(w) - 50))
    expected = {}
    for i, own in words.items():
        covered = np.zeros(len(own) + 1, bool)
        for a in range(len(own) - 50):
            if seen[hash(tuple(own[a:a + 51]))] > 1:
                covered[a:a + 51] = True
        expected[i] = (int((np.diff(covered.astype(int), prepend=0) == 1).sum()), int(covered.sum()))
    assert sum(n for n, _ in expected.values()) > 0
    assert by_id(document_repeats(spark, tables_small).select("doc_id", "n_passages", "n_passage_words").collect()) == expected


def test_credentials(spark, tables_small, texts):
    got = by_id(document_secrets(spark, tables_small).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans").collect())
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (regex, group, least)) in enumerate(KINDS.items())
                 for m in regex.finditer(text) if len(m[group]) >= least]
        places = [place for _, _, place in sorted(found)]
        counts = tuple(sum(order == k for _, order, _ in found) for k in range(3))
        assert got[i][:4] == (*counts, sha256(",".join(places).encode()))
        assert set(places) <= set(got[i][4].split(","))


def test_token_digests(spark, tables_small, token_ids):
    ids, library = token_ids
    expected = {i: (len(t), sha256(np.array(t, "<u4").tobytes()), sha256(library.decode(t, skip_special_tokens=False).encode()))
                for i, t in ids.items()}
    assert by_id(document_token_digests(spark, tables_small).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()) == expected


def test_packed_pieces(spark, tables_small, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed_documents(spark, tables_small).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert pieces.keys() == token_ids[0].keys()
    for i, ids in token_ids[0].items():
        whole, at = np.array(ids + [0], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(whole)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(whole[at:at + p.length].tobytes())
            at += p.length
        assert at == len(whole)
    lengths = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 1024 and sum(n < 1024 for n in lengths) <= 1


def test_near_duplicates(spark, tables_small, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(len(words) - 4, 1))} if words else set()
    holders = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holders[shingle].append(i)
    low = {i: i for i in sets}
    links = set()
    for i, own in sets.items():
        for j, shared in Counter(j for shingle in own for j in holders[shingle] if j > i).items():
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                links.add((i, j))
    while any(low[i] != low[j] for i, j in links):
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    expected = {i: (len(own), low[i], low[i] == i) for i, own in sets.items()}
    assert by_id(document_near_duplicates(spark, tables_small).select("doc_id", "n_shingles", "component_id", "kept").collect()) == expected
