"""Token files against the tokenizers library: exact round trips."""

import heapq
import os
import zlib

import numpy as np
import pytest
from corpus import frame, rows
from hypothesis import given, settings
from hypothesis import strategies as st

from cellguard.llm import token_file

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def chunks():
    with open(TOKENIZER, encoding="utf-8") as f:
        return token_file.ChunkIds(f.read(), 2)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aBé \n\t\x1ć　Σİ's1!#<|endoftext>"), max_size=20), max_size=4))
def test_chunk_ids_make_up_the_texts_ids(library, chunks, texts):
    texts = [*texts, "a<|endoftext|>b 's"]
    got = [np.frombuffer(x, dtype="<u2").tolist() for x in chunks.encode(texts)]
    assert got == [library.encode(x, add_special_tokens=False).ids for x in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=40))
def test_code_lengths_are_optimal_and_limited(counts):
    counts = np.array(counts)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    free = token_file.code_lengths(counts, 39)
    assert (free * counts).sum() == cost and np.exp2(-free.astype(float)).sum() == 1
    limited = token_file.code_lengths(counts, 6)
    assert limited.max() <= 6 and np.exp2(-limited.astype(float)).sum() <= 1


def test_codes_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 63, 64, 65, 5000):
        ids = (rng.pareto(0.6, n) * 3).astype(np.int64) % 40_000
        used, counts = np.unique(ids, return_counts=True)
        book = token_file.Codebook(used, token_file.code_lengths(counts))
        assert (book.decode(*book.encode(ids), n) == ids).all()


def test_token_files_hold_every_document_in_order(spark, library):
    data = [*rows(), (None, "no id", *[None] * 7), rows()[0]]
    want, start = [], 0
    coded = [(i, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in data]
    for doc_id, ids in sorted(coded, key=lambda x: (x[0] is not None, x[0] or 0)):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    path = token_file.write_tokens(frame(spark, data), TOKENIZER, 2)
    got = [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in token_file.read_tokens(spark, path).collect()]
    assert sorted(got, key=lambda x: x[1]) == want
    assert token_file.read_tokens(spark, token_file.write_tokens(frame(spark, []), TOKENIZER, 2)).count() == 0
