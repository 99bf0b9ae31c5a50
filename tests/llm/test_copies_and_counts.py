"""Token counts, exact copies, fingerprints, mixing and packing against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import frame, rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellguard.llm import exact_dedup, fingerprint, hashing, mixing, packing, sieve, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab \n\t\r▁é;.<s>/𝒳　\x00"), max_size=25))
def test_pre_token_lengths_add_up(pieces, text):
    with open(MODEL, "rb") as f:
        lengths = token_counts.Lengths(f.read())
    assert lengths.count(text) == len(pieces.encode(text))


def test_token_counts_equal_the_library(spark, pieces):
    got = collected(token_counts.token_counts(frame(spark), MODEL, limit=100, frequent=20))
    assert len(got) == len(rows())
    for doc_id, text, *_ in rows():
        n = len(pieces.encode(text or ""))
        assert tuple(got[doc_id])[1:] == (len((text or "").encode()), n, n > 100)
    assert token_counts.token_counts(frame(spark, []), MODEL).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, (1 << 48) - 1), min_size=1, max_size=50, unique=True))
def test_golomb_codes_round_trip(values):
    values = np.array(sorted(values), dtype=np.int64)
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_equal_texts_match_a_plain_grouping(spark):
    data = rows() + [(None, "one", *[None] * 7), (None, "nobody", *[None] * 7), rows()[4]]
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.equal_texts(frame(spark, data)).collect()]
    assert Counter(got) == Counter(want)
    assert exact_dedup.equal_texts(frame(spark, [])).count() == 0


def test_word_and_shingle_hashes_depend_on_the_words_alone():
    import pyarrow as pa

    texts = [t for _, t, *_ in rows()]
    sets = list(hashing.shingle_sets(pa.array(texts), 3))
    seen = {}
    for text, got in zip(texts, sets):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        want = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        assert len(got) == len(want)
        seen.update({h: w for h, w in zip(got.tolist(), [None] * len(got))})
        for other, theirs in zip(texts, sets):
            words2 = re.findall(rb"[^\x20\x09-\x0D]+", (other or "").encode().lower())
            want2 = {tuple(words2[i : i + 3]) for i in range(max(1, len(words2) - 2))} if words2 else set()
            assert len(np.intersect1d(got, theirs)) == len(want & want2)


def test_fingerprints_follow_the_descending_order(spark):
    data = sorted(((i, t or "") for i, t, *_ in rows()), reverse=True)
    got = collected(fingerprint.compare_with_edits(frame(spark)))
    assert len(got) == len(data)
    for at, (doc_id, text) in enumerate(data):
        after = data[(at + 1) % len(data)][1]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, following = fingerprint.sketches([text, edited, after])
        assert (row["fingerprint"], row["edited_fingerprint"]) == (fingerprint.to_text(own), fingerprint.to_text(changed))
        assert (row["near_edited"], row["near_next"]) == (fingerprint.likeness(own, changed), fingerprint.likeness(own, following))
    assert fingerprint.compare_with_edits(frame(spark, [])).count() == 0
    nulls = [(None, "a b", *[None] * 7), (None, None, *[None] * 7), (4, "c", *[None] * 7), (4, "c", *[None] * 7)]
    assert fingerprint.compare_with_edits(frame(spark, nulls)).count() == 4


def test_sketches_merge_and_estimate_containment():
    a, b = (np.unique(hashing.mix(np.arange(x, y, dtype=np.uint64))) for x, y in ((0, 4000), (3000, 50_000)))
    both = fingerprint.sketch(np.union1d(a, b))
    assert (fingerprint.sketch(np.union1d(fingerprint.sketch(a), fingerprint.sketch(b))) == both).all()
    assert abs(fingerprint.likeness(fingerprint.sketch(a), fingerprint.sketch(b)) - 0.25) < 0.06
    assert (fingerprint.from_text(fingerprint.to_text(both)) == both).all()


def test_mixing_reaches_the_target_shares(spark):
    data = [(i, sentence(i % 50, 20), "en", "big" if i % 4 else ("small" if i % 8 else None), 0, "x", "y", 1, 2) for i in range(6000)]
    docs = frame(spark, data)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 2, None: 1}, epochs=2.0)
    assert mixed.columns == [*docs.columns, "copy_number"]
    assert {r["copy"] for r in mixed.select("copy").collect()} == {"x"}  # the input's own column stays
    assert mixing.mix_sources(docs.drop("copy")).columns == [*docs.drop("copy").columns, "copy"]
    size = F.sum(F.length("text")).alias("n")
    total = docs.agg(size).first()["n"]
    shares = {r["source"]: r["n"] / total / 2 for r in mixed.groupBy("source").agg(size).collect()}
    assert all(abs(shares[k] - v) < 0.03 for k, v in {"big": 0.25, "small": 0.5, None: 0.25}.items())
    assert sorted(mixed.select("doc_id", "copy_number").collect()) == sorted(mixing.mix_sources(docs.repartition(5), {"big": 1, "small": 2, None: 1}, epochs=2.0).select("doc_id", "copy_number").collect())
    assert {r["source"] for r in mixing.mix_sources(docs, {"big": 1}).select("source").distinct().collect()} == {"big"}
    assert mixing.mix_sources(frame(spark, [])).count() == 0
    assert mixing.mix_sources(frame(spark)).count() > 0


def test_poisson_counts_have_their_mean_and_variance(spark):
    data = [(i, "ten chars.", "en", "rare" if i < 60 else "common", 0, "x", "y", 1, 2) for i in range(6000)]
    counts = mixing.mix_sources(frame(spark, data), {"rare": 1, "common": 1}).where("source = 'rare'").groupBy("doc_id").count().toPandas()["count"]
    assert abs(counts.mean() - 50) < 3 and 25 < counts.var() < 90  # a mean above one draw's largest


def test_packing_keeps_every_token_and_fills_sequences(spark):
    rng = np.random.default_rng(3)
    lengths = [(i, int(n)) for i, n in enumerate(rng.lognormal(6, 1.2, 3000))] + [(-1, 0), (-2, None), (-3, 20_000), (7, 30), (None, 5)]
    packed = packing.pack_documents(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).toPandas()
    real = packed[packed.n_tokens > 0]
    assert set(packed[packed.n_tokens == 0].doc_id) == {-1, -2}
    assert real.n_tokens.sum() == sum(n or 0 for _, n in lengths)
    fill, size = real.groupby("bin_id").n_tokens.sum(), real.groupby("bin_id").capacity.first()
    assert (fill <= size).all() and fill.sum() / size.sum() > 0.99
    assert all(size[b] == min(c for c in packing.CAPACITIES if c >= fill[b]) for b in fill.index)
    for _, bin_rows in real.sort_values("bin_offset").groupby("bin_id"):
        assert (bin_rows.bin_offset.to_numpy() == np.cumsum([0, *bin_rows.n_tokens[:-1]])).all()
    long = real[real.doc_id == -3].sort_values("start")
    assert long.start.tolist() == np.cumsum([0, *long.n_tokens[:-1]]).tolist()
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0

def test_rows_that_are_not_listed_keep_their_place(spark):
    rows = spark.range(0, 4000, 1, 8).select(F.when(F.col("id") != 7, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    listed = spark.createDataFrame([(3,), (3,), (None,), (90_000,)], "doc_id long")
    assert sorted(r["text"] for r in sieve.only_listed(rows, listed, F.col("doc_id")).collect()) == ["3", "7"]
    assert {r["text"] for r in sieve.without_listed(rows, listed, F.col("doc_id")).collect()} == {str(i) for i in range(4000)} - {"3", "7"}
    passing, others = sieve.split_by(rows, F.col("doc_id"), listed)
    assert {"3", "7"} <= {r["text"] for r in passing.collect()} and passing.count() < 20 and passing.count() + others.count() == 4000
