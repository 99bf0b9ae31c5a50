"""Quality on held-out labels, and near copies against a comparison of all pairs."""

import os
import re

import numpy as np
from corpus import WORDS, frame, rows
from pyspark.sql import functions as F

from cellguard.llm import components, near_dedup, quality


def plain_components(data, width, percent):
    sets, parent = {}, {}
    for doc_id, text, *_ in data:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        parent[doc_id] = doc_id

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited_copies(n, seed, edits):
    rng = np.random.default_rng(seed)
    base = [f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), 150), rng.integers(0, 90, 150))]
    for _ in range(n):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(0, edits + 1)):
            words[at] = f"edit{rng.integers(10**6)}"
        yield " ".join(words)


def test_near_copies_match_all_pairs(spark):
    texts = [t for _, t, *_ in rows()]
    for seed in range(12):
        texts += edited_copies(6, seed, 9)
    data = [(i, t, *[None] * 7) for i, t in enumerate(texts)]
    want = plain_components(data, 3, 85)
    got = {r["doc_id"]: r for r in near_dedup.near_copies(frame(spark, data), 3, 85).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert near_dedup.near_copies(frame(spark, [])).count() == 0


def test_dense_groups_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL", 32)
    data = [(i, t, *[None] * 7) for i, t in enumerate([*edited_copies(400, 1, 5), *edited_copies(60, 2, 9)])]
    want = plain_components(data, 3, 85)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_copies(frame(spark, data), 3, 85).collect()}
    assert sum(got[i] != want[i] for i in want) <= 2  # the trees have a recall of just under 1 here


def test_copies_of_one_original_find_it_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL", 8)
    base = [f"{WORDS[i % len(WORDS)]}{i}" for i in range(306)]
    texts = [" ".join(base)]
    for i in range(1000):  # six edits each, and any two copies have two places in common at most: 0.89 similar to the first text, 0.82 to each other
        words = list(base)
        for k in range(6):
            words[51 * k + 3 * ((i % 17 + i // 17 % 17 * k + i // 289 * k * k) % 17) + 1] = f"own{i}x{k}"
        texts.append(" ".join(words))
    data = [(i, t, *[None] * 7) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_copies(frame(spark, data), 3, 85).collect()}
    assert sum(c != 0 for c in got.values()) <= 2  # the trees have a recall of just under 1


def test_counted_links_join_the_same_sets(monkeypatch):
    monkeypatch.setattr(near_dedup, "COUNTED", 50)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 120).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(120) < 0.93], rng.integers(0, 2**63, rng.integers(0, 9)).astype(np.uint64)])) for _ in range(80)]
    sets += [np.array([5], dtype=np.uint64), np.array([5], dtype=np.uint64), np.array([7], dtype=np.uint64)]

    def joined(links):
        part = list(range(len(sets)))
        for i, j in links:
            part = [part[i] if x == part[j] else x for x in part]
        return {tuple(k for k, x in enumerate(part) if x == y) for y in part}

    for percent in (85, 88, 91):
        assert joined(near_dedup.links_by_counts(sets, percent)) == joined(near_dedup.links_within(sets, percent))


def test_odd_ids_keep_their_rows(spark):
    data = [(None, "a b c d", *[None] * 7), (3, "a b c d", *[None] * 7), (3, "a b c d", *[None] * 7), (None, None, *[None] * 7), (None, "z", *[None] * 7)]
    got = sorted((tuple(r) for r in near_dedup.near_copies(frame(spark, data), 3, 85).collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True), (None, 1, None, True)], key=str)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (59, 3)]
    got = {r["id"]: r["component_id"] for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 3 for i in range(7, 60)}}


def test_quality_holds_on_unseen_labels(spark):
    scores = quality.document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    seen = scores.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("p"), F.count("*").alias("n")).collect()
    share = {r["quality"]: r["p"] for r in seen}
    assert share[1] > 0.97 and share[0] < 0.1


def test_quality_of_odd_rows(spark):
    docs = frame(spark)
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None), (None, 1), (10, 1), (999, 0)], "doc_id long, quality long")
    for space in (quality.fit(docs, labels), quality.fit(docs, labels.where("false"))):
        scored = quality.score_quality(docs, space).collect()
        assert len(scored) == len(rows()) and all(0 <= r["score"] <= 1 for r in scored)
        good = quality.good_documents(docs, space)
        assert good.schema == docs.schema and good.count() == sum(r["predicted"] for r in scored)
    assert quality.score_quality(frame(spark, []), space).count() == 0
