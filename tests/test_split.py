"""Exact shares without sorting rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from cellguard.operators import split
from cellguard.plans import modeling
from cellguard.schema import LABEL, TIME

SCHEMA = "device string, attack int, value long"


def rows():
    """Strata of all sizes, with nulls, and a group of equal rows that the cuts go through."""
    found = [(f"d{d}", d % 3 or None, i) for d in range(12) for i in range(d * d * 3 + 1)]
    return found + [(None, 1, i) for i in range(57)] + [("same", 1, 7)] * 1003 + [("mixed", 2, i % 3) for i in range(100)]


def test_shares_are_exact_in_every_stratum(spark, monkeypatch):
    monkeypatch.setattr(split, "RANGE_ROWS", 20)  # so that the search for a cut goes through ranges
    df = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = split.stratified_split(df, ["device", "attack"]).collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(rows())
    counts = Counter((r["device"], r["attack"], r["split"]) for r in got)
    for (device, attack), n in Counter(r[:2] for r in rows()).items():
        first, second = int(n * 0.8 + 0.5), int(n * (0.8 + 0.1) + 0.5)
        assert [counts[device, attack, s] for s in ("train", "val", "test")] == [first, second - first, n - second]
    again = split.stratified_split(df.repartition(3), ["device", "attack"])
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))
    other = Counter(map(tuple, split.stratified_split(df, ["device", "attack"], seed=7).collect()))
    assert other != Counter(map(tuple, got))


def test_whole_rows_are_neither_sorted_nor_shuffled(spark):
    df = spark.range(5000).select(F.col("id").alias("value"), (F.col("id") % 4).alias("device"))
    plan = split.stratified_split(df, ["device"])._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_balanced_sample_takes_as_many_of_each_class(spark):
    df = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(5000)] + [(1, None)] * 9, "id long, attack int")
    got = split.balanced_sample(df).collect()
    assert Counter(r["attack"] for r in got) == {0: 500, 1: 500} and len({r["id"] for r in got}) == 1000
    assert split.balanced_sample(df.where("attack = 0")).count() == 0


def test_a_split_of_some_columns_equals_the_whole_split_and_computes_its_input_once(spark):
    df = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    whole = Counter((r["value"], r["split"]) for r in split.stratified_split(df, ["device", "attack"]).collect())
    part = split.stratified_split(df.mapInPandas(counted, SCHEMA), ["device", "attack"], columns=["value"])
    assert part.columns == ["value", "split"] and Counter(map(tuple, part.collect())) == whole
    assert seen.value == len(rows())


def test_ticks_of_all_splits_are_averaged_in_one_pass(spark, data_root, monkeypatch):
    folder, passes, average = os.path.join(data_root, "sf0.001"), [], modeling.agg.aggregate_by_time
    monkeypatch.setattr(modeling.agg, "aggregate_by_time", lambda *args, **options: passes.append(1) or average(*args, **options))
    ticks = modeling.split_ticks(spark, folder)
    assert len(passes) == 1
    found = modeling.split_rows(spark, folder, 42).collect()
    for name, got in ticks.items():
        labels = {}
        for r in found:
            if r["split"] == name and (name != "train" or r[LABEL] == 0):
                labels[r[TIME]] = max(labels.get(r[TIME], 0), r[LABEL])
        assert labels and {r[TIME]: r[LABEL] for r in got.collect()} == labels
