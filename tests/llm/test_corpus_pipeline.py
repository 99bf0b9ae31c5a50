"""The stages of the corpus pipeline, one after the other."""

import os

import corpus_pipeline
from corpus import frame, sentence


def test_each_stage_works_on_what_was_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, seen = docs.columns, {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert ids and ids <= seen, name
        if name != "packing":
            assert docs.columns == columns
        if name in ("quality", "exact copies"):
            assert len(ids) < len(seen) and docs.count() == len(ids)
        seen = ids
    assert {"bin_id", "bin_offset", "capacity"} <= set(docs.columns)


def test_run_applies_all_stages(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert packed.where("n_tokens > 0 and bin_id is not null").count() == packed.count() > 0


def test_one_document_stays_of_each_group_where_ids_are_repeated(spark):
    a, b, c = (sentence(i, 80) for i in (1, 2, 3))
    data = [(1, a), (1, a), (1, a.replace(" ", "\n ")), (2, a), (2, b), (3, b + " more"), (None, c), (None, c), (None, c + " more")]
    docs = frame(spark, [(*row, *[None] * 7) for row in data])
    exact = corpus_pipeline.stored(corpus_pipeline.drop_exact_copies(spark, docs, ""), "test")
    got = sorted(((r["doc_id"], " ".join(r["text"].split())) for r in exact.collect()), key=str)
    assert got == sorted([(1, a), (2, b), (3, b + " more"), (None, c), (None, c + " more")], key=str)
    near = corpus_pipeline.drop_near_copies(spark, exact, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"].split()[:9]) for r in near) == sorted((i, t.split()[:9]) for i, t in ((1, a), (2, b), (0, c)))
