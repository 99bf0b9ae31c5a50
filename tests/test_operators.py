"""Operators checked against brute-force Python on small frames built here.

The frames are made up for the tests. They hold ties, nulls, short series and
block boundaries on purpose.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellguard.operators import metrics, runs, split
from cellguard.operators.ordering import running_sums
from cellguard.operators.sequences import cut_sequences, device_time_index
from cellguard.streaming.alerts import debounce_alerts

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def _series(seed: int = 7):
    """Three devices: a long one, a short one (fewer rows than a window) and one with repeated times."""
    rng = random.Random(seed)
    rows = []
    for dev, n in (("d-long", 61), ("d-short", 3), ("d-ties", 25)):
        t = T0
        for i in range(n):
            if dev != "d-ties" or i % 4:
                t = t + dt.timedelta(seconds=rng.choice([1, 7, 400, 5000]))
            rows.append((dev, t, i, float(rng.randint(-50, 50)), rng.choice([0, 1])))
    return rows


def test_device_time_index_is_dense_per_device(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "imeisv string, report_time timestamp, seq int, v double, attack int")
    got = {
        (r["imeisv"], r["seq"]): r["time_idx"]
        for r in device_time_index(df, tie=["seq"], bucket_seconds=600).collect()
    }
    want = {}
    for dev in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            want[(dev, r[2])] = i
    assert got == want


@pytest.mark.parametrize("label_at", ["next", "last"])
def test_cut_sequences_matches_every_window(spark, label_at):
    rows = _series(11)
    df = spark.createDataFrame(rows, "imeisv string, report_time timestamp, seq int, v double, attack int")
    indexed = device_time_index(df, tie=["seq"], bucket_seconds=600)
    seq_len = 5
    got = cut_sequences(
        indexed, seq_len, features=["v"], keys=["imeisv"], label="attack", label_at=label_at, block=6
    ).collect()
    got = sorted((r["imeisv"], r["window_id"], tuple(tuple(s) for s in r["x"]), r["label"]) for r in got)

    want = []
    for dev in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        last_start = len(ordered) - seq_len - (1 if label_at == "next" else 0)
        for i in range(last_start + 1):
            window = ordered[i : i + seq_len]
            lab = ordered[i + seq_len][4] if label_at == "next" else window[-1][4]
            want.append((dev, i, tuple((w[3],) for w in window), lab))
    assert got == sorted(want)


def test_running_sums_across_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.randint(0, 40), rng.randint(1, 9)) for _ in range(300)]
    rows = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, t int, v int, i int")
    out = running_sums(
        df, [F.col("t"), F.col("i")], {"cum": F.col("v")}, keys=["k"], bucket=F.floor(F.col("t") / 7)
    ).collect()
    got = {r["i"]: r["cum"] for r in out}
    want = {}
    for k in "ab":
        total = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[3])):
            total += r[2]
            want[r[3]] = total
    assert got == want


def _scored(n: int = 240, seed: int = 5):
    rng = random.Random(seed)
    # scores on a coarse grid so that many rows tie
    return [(round(rng.randint(0, 30) / 3, 4), rng.choice([0, 0, 1])) for _ in range(n)]


def test_roc_auc_equals_pairwise_count(spark):
    rows = _scored()
    df = spark.createDataFrame(rows, "score double, label int")
    got = metrics.roc_auc(df, range_rows=3).first()["auc"]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "score double, label int")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_roc_curve_drops_only_collinear_interior_points(spark):
    rows = _scored(seed=9) + [(11.0, 1), (12.0, 1), (13.0, 1)]  # a straight run at the top
    df = spark.createDataFrame(rows, "score double, label int")
    got = [
        (r["point_idx"], r["threshold"], r["fpr"], r["tpr"])
        for r in metrics.roc_curve(df, range_rows=4).orderBy("point_idx").collect()
    ]
    P = sum(y for _, y in rows)
    N = len(rows) - P
    steps = []
    for s in sorted({s for s, _ in rows}, reverse=True):
        steps.append((s, sum(1 for t, y in rows if t == s and y == 1), sum(1 for t, y in rows if t == s and y == 0)))
    points = [(math.inf, 0, 0, 0, 0)]
    tp = fp = 0
    for s, p, n in steps:
        tp, fp = tp + p, fp + n
        points.append((s, tp, fp, p, n))
    kept = [points[0]]
    for i in range(1, len(points)):
        last = i == len(points) - 1
        if last or points[i][3:] != points[i + 1][3:]:
            kept.append(points[i])
    want = [(i, s, fp / N, tp / P) for i, (s, tp, fp, _, _) in enumerate(kept)]
    assert got == want


def test_optimal_threshold_is_closest_to_corner(spark):
    rows = _scored(seed=13)
    df = spark.createDataFrame(rows, "score double, label int")
    got = metrics.optimal_threshold(df, range_rows=2).first()
    P = sum(y for _, y in rows)
    N = len(rows) - P
    best = None
    for s in sorted({s for s, _ in rows}, reverse=True):
        tpr = sum(1 for t, y in rows if t >= s and y == 1) / P
        fpr = sum(1 for t, y in rows if t >= s and y == 0) / N
        d = math.hypot(fpr, 1 - tpr)
        if best is None or d < best[1]:
            best = (s, d)
    assert got["threshold"] == best[0]
    assert got["distance"] == pytest.approx(best[1])


def test_stratified_split_shares_and_repeatability(spark):
    rows = [("dev-a", 0, float(i)) for i in range(100)]
    rows += [("dev-a", 3, 1.0)] * 7  # repeated rows still get one split each
    rows += [("dev-b", None, float(i)) for i in range(13)]  # null attack number is its own stratum
    df = spark.createDataFrame(rows, "imeisv string, attack_number bigint, ul_bitrate double")
    out = split.stratified_split(df, seed=42)
    first = sorted(tuple(r) for r in out.collect())
    assert first == sorted(tuple(r) for r in split.stratified_split(df, seed=42).collect())
    assert len(first) == len(rows)
    counts = {}
    for dev, att, _, s in first:
        counts.setdefault((dev, att), {}).setdefault(s, 0)
        counts[(dev, att)][s] += 1
    assert counts[("dev-a", 0)] == {"train": 80, "val": 10, "test": 10}
    for stratum, c in counts.items():
        n = sum(c.values())
        assert abs(c.get("train", 0) - 0.8 * n) <= 1 and abs(c.get("val", 0) - 0.1 * n) <= 1, stratum


def test_balanced_sample_takes_minority_size_from_each_class(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(200)] + [(999, None)]
    df = spark.createDataFrame(rows, "id int, attack int")
    got = split.balanced_sample(df, seed=1).groupBy("attack").count().collect()
    minority = sum(1 for _, y in rows if y == 1)
    assert {r["attack"]: r["count"] for r in got} == {0: minority, 1: minority}


def _alerts_by_rule(times, count=5, window=300):
    store, out = [], []
    for t in times:
        store = [s for s in store if s > t - window] + [t]
        if len(store) >= count:
            out.append(t)
            store = []
    return out


@pytest.mark.parametrize(
    "seconds, alerts",
    [
        ([0, 60, 120, 180, 240, 250], [240]),
        ([0, 75, 150, 225, 300, 310], [310]),
        (list(range(11)), [4, 9]),
    ],
)
def test_debounce_alerts_examples(spark, seconds, alerts):
    rows = [("dev", T0 + dt.timedelta(seconds=s)) for s in seconds]
    df = spark.createDataFrame(rows, "imeisv string, report_time timestamp")
    got = sorted(int((r["alert_time"] - T0).total_seconds()) for r in debounce_alerts(df).collect())
    assert got == alerts


def test_debounce_alerts_matches_rule_on_random_devices(spark):
    rng = random.Random(21)
    rows = []
    for dev in ("a", "b", "c"):
        t = 0
        for _ in range(400):
            t += rng.choice([1, 5, 30, 90, 200])
            rows.append((dev, t))
    df = spark.createDataFrame(
        [(d, T0 + dt.timedelta(seconds=s)) for d, s in rows], "imeisv string, report_time timestamp"
    )
    got = sorted(
        (r["imeisv"], int((r["alert_time"] - T0).total_seconds())) for r in debounce_alerts(df, chunk=97).collect()
    )
    want = sorted((d, t) for d in "abc" for t in _alerts_by_rule([s for x, s in rows if x == d]))
    assert got == want


def test_federated_average_weights_by_examples(spark):
    rows = [
        (1, 1, 1, "w", [2], [1.0, 2.0]),
        (1, 2, 3, "w", [2], [5.0, 6.0]),
        (1, 1, 1, "b", [1], [0.5]),
        (2, 3, 4, "w", [2], [-1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        rows, "round int, client_id int, num_examples bigint, tensor string, shape array<int>, values array<double>"
    )
    got = {(r["round"], r["tensor"]): (list(r["values"]), r["num_examples"]) for r in runs.federated_average(df).collect()}
    assert got == {(1, "w"): ([4.0, 5.0], 4), (1, "b"): ([0.5], 1), (2, "w"): ([-1.0, 1.0], 4)}


def test_score_histogram_matches_numpy_bins(spark):
    rows = _scored(seed=17) + [(30.0, 0)]  # the maximum falls in the last bin
    df = spark.createDataFrame(rows, "score double, label int")
    got = {(r["label"], r["bin"]): (r["count"], r["density"]) for r in metrics.score_histogram(df, bins=10).collect()}
    scores = np.array([s for s, _ in rows])
    lo, hi = scores.min(), scores.max()
    w = (hi - lo) / 10
    want = {}
    for y in (0, 1):
        own = np.array([s for s, lab in rows if lab == y])
        b = np.minimum(np.floor((own - lo) / w), 9).astype(int)
        for k, c in zip(*np.unique(b, return_counts=True)):
            want[(y, int(k))] = (int(c), c / (len(own) * w))
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]), k


def test_score_density_matches_direct_sum(spark):
    rows = _scored(n=120, seed=19) + [(4.0, 2)]  # a class with one row has no density
    df = spark.createDataFrame(rows, "score double, label int")
    got = {(r["label"], r["grid_idx"]): (r["x"], r["density"]) for r in metrics.score_density(df, points=25).collect()}
    scores = np.array([s for s, _ in rows])
    grid = np.linspace(scores.min(), scores.max(), 25)
    assert {k[0] for k in got} == {0, 1}
    for y in (0, 1):
        own = np.array([s for s, lab in rows if lab == y])
        h = 1.6 * own.std(ddof=1) * len(own) ** -0.2
        dens = np.exp(-(((grid[:, None] - own[None, :]) / h) ** 2) / 2).mean(1) / (h * math.sqrt(2 * math.pi))
        for i in range(25):
            assert got[(y, i)][0] == pytest.approx(grid[i])
            assert got[(y, i)][1] == pytest.approx(dens[i], rel=1e-9)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_autoencoder_gradient_matches_finite_differences(dropout):
    from cellguard.functions import autoencoder as ae

    w = ae.init_weights(n_features=3, d=8, latent=4, layers=1, seed=2)
    x = np.random.default_rng(0).normal(size=(2, 5, 3))

    def run():
        return ae.loss_and_grad(w, x, "mse", 1, dropout, np.random.default_rng(3))

    per, grads = run()
    rng = np.random.default_rng(1)
    for name in itertools.islice(sorted(w), 0, None, 3):
        flat = w[name].reshape(-1)
        j = int(rng.integers(flat.size))
        eps = 1e-6
        saved = flat[j]
        flat[j] = saved + eps
        up = run()[0].sum()
        flat[j] = saved - eps
        down = run()[0].sum()
        flat[j] = saved
        numeric = (up - down) / (2 * eps)
        analytic = grads[name].sum(0).reshape(-1)[j]
        assert analytic == pytest.approx(numeric, rel=1e-4, abs=1e-7), name


def test_stream_alerts_restart_neither_drops_nor_repeats(spark, tmp_path):
    from cellguard.streaming.alerts import stream_alerts
    from cellguard.streaming.ticks import run_to_table

    rng = random.Random(4)
    events = []
    for dev in ("a", "b"):
        t = 0
        for _ in range(120):
            t += rng.choice([2, 20, 70, 400])
            events.append((dev, t))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "imeisv string, report_time timestamp"
    cut = sorted(t for _, t in events)[len(events) // 2]

    def add(part, name):
        rows = [(d, T0 + dt.timedelta(seconds=s)) for d, s in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/{name}")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        run_to_table(stream_alerts(stream), out, ckpt)
        return sorted(
            (r["imeisv"], int((r["alert_time"] - T0).total_seconds())) for r in spark.read.parquet(out).collect()
        )

    add([e for e in events if e[1] <= cut], "first")
    run()
    add([e for e in events if e[1] > cut], "second")
    after_restart = run()
    assert run() == after_restart  # a run with no new input adds nothing

    last_watermark = max(t for _, t in events) - 30
    want = sorted(
        (d, t) for d in "ab" for t in _alerts_by_rule([s for x, s in events if x == d and s <= last_watermark])
    )
    assert after_restart == want


def test_tick_messages_round_trip(spark, data_root):
    from cellguard.plans.prepare import raw_telemetry
    from cellguard.sources import messages

    raw = raw_telemetry(spark, f"{data_root}/sf0.001")
    encoded = messages.encode_ticks(raw).withColumn("msg_id", F.monotonically_increasing_id())
    decoded = messages.decode_ticks(encoded)
    cols = ["report_time", "imeisv", "cell", "attack", "ul_bitrate", "dl_retx", "bearer_0_apn"]
    nan_to_null = [F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in raw.select(cols).dtypes]
    want = raw.where(F.col("report_time").isNotNull()).select(nan_to_null)
    got = decoded.select(cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reconstructor_equals_the_forward_pass():
    from cellguard.functions import autoencoder as ae

    x = np.random.default_rng(6).normal(size=(150, 12, 8)) * np.array([1.0, 60.0, 1.0])[np.arange(150) % 3][:, None, None]
    for layers, heads in ((1, 1), (2, 4)):
        weights = ae.init_weights(layers=layers, seed=layers)
        want = ae.forward(weights, x, heads)
        np.testing.assert_allclose(ae.Reconstructor(weights, 12, heads)(x), want, atol=1e-12)
        np.testing.assert_allclose(ae.Reconstructor(weights, 12, heads, np.float32)(x), want, atol=1e-4)
    assert ae.Reconstructor(weights, 12)(x[:0]).shape == (0, 12, 8)


def test_models_without_a_scaler_share_one_fit(spark, tmp_path, monkeypatch):
    from cellguard.plans import serving
    from cellguard.schema import INPUT_FEATURES

    fits, fitted = [], {}

    def fit(spark, data_dir, path):
        fits.append(path)
        spark.createDataFrame([(f, float(i), 2.0) for i, f in enumerate(INPUT_FEATURES)], "feature string, mean double, scale double").write.parquet(path)

    monkeypatch.setattr(serving, "fit_scaler", fit)
    found = [serving.model_scaler(spark, run, str(tmp_path), "telemetry", fitted) for run in ("a", "b", "b")]
    assert len(fits) == 1 and found == [[(float(i), 2.0) for i in range(len(INPUT_FEATURES))]] * 3
    assert (tmp_path / "run_id=b").is_dir()


def test_tick_messages_are_shuffled_before_they_become_text(spark):
    import json

    from cellguard.sources.messages import encode_ticks

    rows = spark.sql("select timestamp'2024-01-01 00:00:00' report_time, 'b' imeisv, double('nan') x union all select timestamp'2024-01-01 00:00:00', 'a', 1.5")
    messages = encode_ticks(rows)
    grouping = [line for line in messages._jdf.queryExecution().optimizedPlan().toString().splitlines() if "collect_list" in line]
    assert grouping and not any("date_format" in line for line in grouping)
    at = "2024-01-01T00:00:00.000000+00:00"
    assert json.loads(messages.first()["payload"]) == {"report_time": [at, at], "imeisv": ["a", "b"], "x": [1.5, None]}


def test_explain_requests_parse_records_tensors_and_bad_input(spark):
    from cellguard.sources.messages import decode_explain_requests
    from cellguard.schema import INPUT_FEATURES

    # made-up request payloads, including broken ones
    rec = '{"request_id": "r1", "sequence": [{"ul_bitrate": 2.5}, {"dl_bitrate": 1.0, "ul_tx": 3}], "is_anomaly": true, "anomaly_score": 0.7}'
    flat = [float(i) for i in range(6)]
    tensor = '{"request_id": "r2", "data": %s, "shape": [3, 2]}' % flat
    rows = [
        (1, "c1", rec),
        (2, "c2", tensor),
        (3, "c3", '{"request_id": "r3", "sequence": []}'),
        (4, "c4", '{"request_id": "r4", "sequ'),
        (5, "c5", '{"data": [1, 2, 3], "shape": [2, 2]}'),
    ]
    df = spark.createDataFrame(rows, "msg_id long, request_id string, payload string")
    got = {r["msg_id"]: r for r in decode_explain_requests(df).collect()}
    first = [0.0] * len(INPUT_FEATURES)
    first[INPUT_FEATURES.index("ul_bitrate")] = 2.5
    second = [0.0] * len(INPUT_FEATURES)
    second[INPUT_FEATURES.index("dl_bitrate")] = 1.0
    second[INPUT_FEATURES.index("ul_tx")] = 3.0
    assert [list(v) for v in got[1]["x"]] == [first, second]
    assert (got[1]["request_id"], got[1]["is_anomaly"], got[1]["anomaly_score"], got[1]["error"]) == ("r1", True, 0.7, None)
    assert [list(v) for v in got[2]["x"]] == [[0.0, 1.0], [2.0, 3.0], [4.0, 5.0]]
    assert (got[3]["x"], got[3]["error"]) == (None, "empty sequence")
    assert (got[4]["x"], got[4]["error"], got[4]["request_id"]) == (None, "bad json", "c4")
    assert got[5]["x"] is None and got[5]["error"] is not None and got[5]["request_id"] == "c5"


def test_ranked_keys_match_sorted_order(spark):
    rng = random.Random(12)
    names = {"".join(rng.choice("0123456789ab") for _ in range(rng.randint(1, 6))) for _ in range(700)}
    rows = [(c,) for c in names for _ in range(rng.randint(1, 3))] + [(None,)]
    df = spark.createDataFrame(rows, "cell string")
    ranked, n = split.ranked_keys(df)
    assert n == len(names)
    assert {r["cell"]: r["_pos"] for r in ranked.collect()} == {c: i for i, c in enumerate(sorted(names))}
    shares = [r["cell"] for p in range(3) for r in split.client_keys(ranked, p, 3).collect()]
    assert sorted(shares) == sorted(names)  # each cell has exactly one client


def test_one_class_keeps_its_support_and_has_no_f1_to_select_by(spark):
    from cellguard.operators import metrics

    scores = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.9, 0)], "score double, label int")
    row = metrics.evaluate_scores(scores).first()
    assert (row["support"], row["auc"], row["threshold"], row["f1"]) == (3, None, None, 0.0)


def test_topics_are_read_from_a_file_or_a_folder(spark, tmp_path):
    from cellguard.streaming.ticks import read_topic

    rows = spark.createDataFrame([(i, "x") for i in range(40)], "msg_id bigint, payload string")
    rows.repartition(4).write.parquet(str(tmp_path / "a" / "feed.parquet"))
    rows.toPandas().to_parquet(tmp_path / "feed.parquet")
    for folder in (tmp_path, tmp_path / "a"):
        stream = read_topic(spark, str(folder), "feed.parquet", "msg_id bigint, payload string")
        out = str(folder / "out")
        stream.writeStream.format("parquet").option("checkpointLocation", out + "-state").trigger(availableNow=True).start(out).awaitTermination()
        assert spark.read.parquet(out).count() == 40


def test_live_scores_equal_scores_of_scaled_sequences(spark):
    from cellguard.functions import autoencoder as ae
    from cellguard.plans.live import detect
    from cellguard.plans.serving import Model

    rng = np.random.default_rng(4)
    x, mean, scale = rng.normal(50, 9, size=(3, 12, 8)), rng.normal(50, 1, 8), rng.uniform(5, 12, 8)
    weights = ae.init_weights(seed=3)
    seqs = spark.createDataFrame([(i, x[i].tolist()) for i in range(3)], "window_id long, x array<array<double>>")
    scaled = (x - mean) / scale
    want = np.abs(scaled - ae.forward(weights, scaled)).mean(axis=(1, 2))
    for r in detect(seqs, Model("r", 0.5, weights, list(zip(mean.tolist(), scale.tolist())))).collect():
        assert abs(r["score"] - want[r["window_id"]]) < 1e-9
        np.testing.assert_allclose(np.array(r["x"]), x[r["window_id"]])


def test_reconstruct_matches_numpy_forward_and_keeps_columns(spark):
    from cellguard.functions import autoencoder as ae
    from cellguard.operators.model import reconstruct

    rng = np.random.default_rng(6)
    x = rng.normal(size=(5, 12, 8))
    w = ae.init_weights(seed=3)
    rows = [(i, f"dev-{i}", x[i].tolist()) for i in range(5)]
    df = spark.createDataFrame(rows, "window_id long, imeisv string, x array<array<double>>")
    out = reconstruct(df, w, 12)
    assert out.columns == ["window_id", "imeisv", "x", "x_hat"]
    want = ae.forward(w, x)
    for r in out.collect():
        i = r["window_id"]
        assert r["imeisv"] == f"dev-{i}"
        np.testing.assert_allclose(np.array(r["x"]), x[i])
        np.testing.assert_allclose(np.array(r["x_hat"]), want[i], rtol=1e-12, atol=1e-12)


def test_pseudonyms_are_stable_salted_and_keep_nulls(spark):
    from cellguard.operators.clean import pseudonymize_devices

    rows = [("3500000000000001",), ("3500000000000002",), ("3500000000000001",), (None,)]
    df = spark.createDataFrame(rows, "imeisv string")

    def names(salt):
        return [r["pseudonym"] for r in pseudonymize_devices(df, salt).collect()]

    a, again, other = names("s1"), names("s1"), names("s2")
    assert a == again
    assert a[0] == a[2] and a[0] != a[1] and a[3] is None
    assert a[0] != other[0] and "3500000000000001" not in a[0]


def test_sample_rows_size_and_repeatability(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(500)], "id int, v int")
    first = sorted(r["id"] for r in split.sample_rows(df, 40, seed=3).collect())
    assert len(first) == 40 and len(set(first)) == 40
    assert first == sorted(r["id"] for r in split.sample_rows(df, 40, seed=3).collect())
    assert split.sample_rows(df, 10_000, seed=3).count() == 500


def test_balanced_head_keeps_attacks_and_earliest_benign(spark):
    rng = random.Random(30)
    rows = [(T0 + dt.timedelta(seconds=rng.randint(0, 5000)), 1 if rng.random() < 0.2 else 0) for _ in range(300)]
    df = spark.createDataFrame(rows, "report_time timestamp, attack int")
    got = split.balanced_head(df).collect()
    attacks = [t for t, y in rows if y == 1]
    benign = sorted(t for t, y in rows if y == 0)[: len(attacks)]
    assert sorted(r["report_time"] for r in got if r["attack"] == 1) == sorted(attacks)
    assert sorted(r["report_time"] for r in got if r["attack"] == 0) == benign


def test_tick_decoding_quarantines_bad_messages_and_counts_repeats_once(spark):
    from cellguard.sources import messages

    # made-up tick payloads: a good one, the same one re-delivered, a truncated one, unequal lists
    good = '{"report_time": ["2026-02-02T00:00:01.000+00:00", "2026-02-02T00:00:01.000+00:00"], "imeisv": ["a", "b"], "ul_bitrate": [1.5, null]}'
    rows = [
        (10, good),
        (11, good),
        (12, '{"report_time": ["2026-02-02T00:00:02.000+00:00"], "imeisv": ["a"'),
        (13, '{"report_time": ["2026-02-02T00:00:03.000+00:00"], "imeisv": ["a", "b"]}'),
    ]
    df = spark.createDataFrame(rows, "msg_id long, payload string")
    decoded = messages.decode_ticks(df).collect()
    assert sorted((r["msg_id"], r["imeisv"], r["ul_bitrate"]) for r in decoded) == [(10, "a", 1.5), (10, "b", None)]
    assert all(r["report_time"] == T0 + dt.timedelta(seconds=1) for r in decoded)
    assert sorted(r["msg_id"] for r in messages.quarantined_ticks(df).collect()) == [12, 13]


def test_streamed_detection_totals_survive_a_restart(spark, tmp_path):
    from cellguard.streaming.stats import detection_totals
    from cellguard.streaming.ticks import latest_rows, run_to_table

    rng = random.Random(44)
    rows = [(rng.choice([0, 1, None]), rng.random() < 0.4) for _ in range(400)]  # null labels count as benign
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "label int, predicted boolean"
    spark.createDataFrame(rows[:250], schema).coalesce(1).write.parquet(f"{src}/first")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        run_to_table(detection_totals(stream), out, ckpt, mode="complete")
        return latest_rows(spark, out, []).first().asDict()

    run()
    spark.createDataFrame(rows[250:], schema).coalesce(1).write.parquet(f"{src}/second")
    got = run()
    y = [0 if lab is None else lab for lab, _ in rows]
    p = [pred for _, pred in rows]
    tp = sum(1 for a, b in zip(y, p) if a == 1 and b)
    tn = sum(1 for a, b in zip(y, p) if a == 0 and not b)
    fp = sum(1 for a, b in zip(y, p) if a == 0 and b)
    fn = sum(1 for a, b in zip(y, p) if a == 1 and not b)
    assert (got["total"], got["tp"], got["tn"], got["fp"], got["fn"]) == (400, tp, tn, fp, fn)
    assert got["tpr"] == pytest.approx(tp / (tp + fn)) and got["fpr"] == pytest.approx(fp / (fp + tn))


def test_error_columns_match_numpy(spark):
    from cellguard.functions import errors

    rng = np.random.default_rng(9)
    x = rng.normal(size=(3, 4, 2))
    xh = rng.normal(size=(3, 4, 2))
    x[2] = 1.5  # a constant matrix has heat level 0 everywhere
    rows = [(i, x[i].tolist(), xh[i].tolist()) for i in range(3)]
    rows.append((3, x[0].tolist(), xh[0][:3].tolist()))  # shapes differ
    df = spark.createDataFrame(rows, "id int, x array<array<double>>, x_hat array<array<double>>")
    out = df.select(
        "id",
        errors.reconstruction_error("x", "x_hat", "l1").alias("l1"),
        errors.reconstruction_error("x", "x_hat", "mse").alias("mse"),
        errors.timestep_error("x", "x_hat").alias("per_step"),
        errors.peak_step(errors.timestep_error("x", "x_hat")).alias("peak"),
        errors.feature_error("x", "x_hat", 2).alias("per_feature"),
        errors.residual_matrix("x", "x_hat").alias("residual"),
        errors.heat_levels("x").alias("heat"),
    ).collect()
    got = {r["id"]: r for r in out}
    for i in range(3):
        d = x[i] - xh[i]
        r = got[i]
        assert r["l1"] == pytest.approx(np.abs(d).mean())
        assert r["mse"] == pytest.approx((d**2).mean())
        np.testing.assert_allclose(r["per_step"], (d**2).mean(1))
        assert r["peak"] == int(np.argmax((d**2).mean(1)))
        np.testing.assert_allclose(r["per_feature"], (d**2).mean(0))
        np.testing.assert_allclose(np.array(r["residual"]), d)
        lo, hi = x[i].min(), x[i].max()
        want = np.zeros_like(x[i], dtype=int) if hi == lo else np.floor((x[i] - lo) / (hi - lo) * 4).astype(int)
        assert np.array(r["heat"]).tolist() == want.tolist()
    assert got[3]["residual"] is None


def test_explanation_reports_order_cells_and_collapse_copies(spark):
    import json

    from cellguard.sources.exports import explanation_reports

    # made-up stored explanation; the ul_tx_3 row appears twice as an exact copy
    at = T0
    rows = [
        (7, 70, "lime", at, "ul_tx_3", 2.0, -0.5, 0.1),
        (7, 70, "lime", at, "ul_tx_3", 2.0, -0.5, 0.1),
        (7, 70, "lime", at, "dl_bitrate_0", 1.23456, 0.25, 0.1),
        (7, 70, "lime", at, "ul_mcs_11", 3.0, 0.5, 0.1),
    ]
    df = spark.createDataFrame(
        rows,
        "report_id long, instance long, method string, created_at timestamp, cell string, value double, weight double, base_value double",
    )
    got = {r["format"]: r["content"] for r in explanation_reports(df).collect()}
    assert set(got) == {"csv", "json", "text", "markdown", "html"}
    lines = got["csv"].splitlines()
    assert lines[0] == "cell,value,weight"
    assert [ln.split(",")[0] for ln in lines[1:]] == ["ul_mcs_11", "ul_tx_3", "dl_bitrate_0"]
    assert lines[3].split(",")[1] == "1.2346"
    assert json.loads(got["json"])["weights"] == {"ul_mcs_11": 0.5, "ul_tx_3": -0.5, "dl_bitrate_0": 0.25}


def test_default_model_has_6440_parameters():
    from cellguard.functions import autoencoder as ae

    assert ae.parameter_count(ae.init_weights()) == 6440


def test_shared_cells_are_cut_into_runs_of_time(spark):
    rows = [(cell, dt.datetime(2026, 1, 1, hour)) for cell in "abc" for hour in range(4)]
    df = spark.createDataFrame(rows, "cell string, report_time timestamp")
    got = {
        p: {(r.cell, r.report_time.hour) for r in split.assign_clients(df, p, cells_per_client=2).collect()} for p in range(3)
    }
    assert got[0] == {("a", 0), ("a", 1), ("b", 2), ("b", 3)}
    assert got[1] == {("b", 0), ("b", 1), ("c", 2), ("c", 3)}
    assert got[2] == {("c", 0), ("c", 1), ("a", 2), ("a", 3)}
    with pytest.raises(ValueError):
        split.assign_clients(df, 3)


def test_alert_digest_numbers_alerts_in_order_of_time(spark):
    from cellguard.sources.exports import alert_digest

    at = dt.datetime(2026, 1, 1, 12)
    rows = [(at, "b", 0.75, 0.5, 5, 1), (at, "a", 0.75, 0.5, 5, None), (at - dt.timedelta(days=2), "c", 1.0, 0.5, 5, 0)]
    df = spark.createDataFrame(rows, "alert_time timestamp, imeisv string, score double, threshold double, anomaly_count int, label int")
    got = [r.line for r in alert_digest(df).orderBy("number").collect()]
    assert got == [
        "#1 2025-12-30 12:00:00 device=c score=1.0000 threshold=0.5000 count=5 truth=benign",
        "#2 2026-01-01 12:00:00 device=a score=0.7500 threshold=0.5000 count=5 truth=unknown",
        "#3 2026-01-01 12:00:00 device=b score=0.7500 threshold=0.5000 count=5 truth=attack",
    ]


def test_versions_of_a_model_count_up_in_its_registry(spark, tmp_path):
    from cellguard.plans.modeling import next_version

    registry = str(tmp_path)
    assert next_version(spark, registry, "a") == 1
    spark.createDataFrame([("a", 1), ("a", 2)], "name string, version int").write.parquet(f"{registry}/model_versions.parquet")
    assert next_version(spark, registry, "a") == 3
    assert next_version(spark, registry, "b") == 1
