"""Detection-quality metrics over a table of scored rows.

Input is any DataFrame with a numeric score, a 0/1 label and, for the
threshold-based metrics, a 0/1 prediction.  Everything is a grouped aggregate,
so the scored table is never collected: counts are summed per task and only the
small results (four counts, one row per distinct score, 100 bins) move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.operators.ordering import BUCKET, dense_index, range_bucket, running_sums
from cellguard.session import cut_lineage

SEVERITY_BANDS = ((50.0, "danger"), (20.0, "warning"))


def severity(percent: Column) -> Column:
    """``danger`` above 50 percent, ``warning`` above 20, else ``success``."""
    out = F.lit("success")
    for bound, name in reversed(SEVERITY_BANDS):
        out = F.when(percent > F.lit(bound), F.lit(name)).otherwise(out)
    return out


def flag_anomalies(
    scores: DataFrame, threshold: float | Column, mode: str = "evaluate", score: str = "score", out: str = "is_anomaly"
) -> DataFrame:
    """Flag rows whose score passes the threshold: ``>=`` to evaluate, ``>`` to serve."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    if mode == "evaluate":
        flag = F.col(score) >= t
    elif mode == "serve":
        flag = F.col(score) > t
    else:
        raise ValueError("mode must be 'evaluate' or 'serve'")
    return scores.withColumn(out, flag)


def outcome(label: Column, predicted: Column) -> Column:
    """``TP``, ``TN``, ``FP`` or ``FN`` for a 0/1 label and prediction."""
    return (
        F.when((label == 1) & (predicted == 1), "TP")
        .when((label == 0) & (predicted == 0), "TN")
        .when((label == 0) & (predicted == 1), "FP")
        .when((label == 1) & (predicted == 0), "FN")
    )


def tag_outcomes(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Add the outcome of each scored row."""
    return scores.withColumn("outcome", outcome(F.col(label), F.col(predicted)))


def confusion_counts(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: ``tp, tn, fp, fn`` as longs."""
    y, p = F.col(label), F.col(predicted)
    return scores.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column, default: Column | None = None) -> Column:
    """``num / den`` as a double; ``default`` (null if not given) when ``den`` is 0."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(r, default) if default is not None else r


def detection_stats(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Totals, detections, true attacks, and TPR / FPR in percent (0 on empty denominators)."""
    c = confusion_counts(scores, label, predicted)
    zero = F.lit(0.0)
    return c.select(
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("total"),
        (F.col("tp") + F.col("fp")).alias("detected"),
        (F.col("tp") + F.col("fn")).alias("true_attacks"),
        (F.lit(100.0) * _ratio(F.col("tp"), F.col("tp") + F.col("fn"), zero)).alias("tpr"),
        (F.lit(100.0) * _ratio(F.col("fp"), F.col("fp") + F.col("tn"), zero)).alias("fpr"),
    )


def confusion_matrix(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Four rows (truth, prediction): count and share of the truth class (0 if empty)."""
    c = confusion_counts(scores, label, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("truth"),
                F.lit(p).alias("prediction"),
                F.col(n).alias("count"),
                _ratio(F.col(n), F.col("tn") + F.col("fp") if t == 0 else F.col("fn") + F.col("tp"), F.lit(0.0)).alias(
                    "share"
                ),
            )
            for t, p, n in cells
        ]
    )
    return c.select(F.inline(rows))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    zero = F.lit(0.0)
    precision = _ratio(tp, tp + fp, zero)
    recall = _ratio(tp, tp + fn, zero)
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall, zero)
    return precision, recall, f1


def classification_report(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1, support, plus accuracy, macro and weighted means.

    An undefined ratio counts as 0.  The headline metrics of the package are the
    macro means.
    """
    c = confusion_counts(scores, label, predicted)
    tp, tn, fp, fn = (F.col(n) for n in ("tp", "tn", "fp", "fn"))
    p1, r1, f1 = _class_metrics(tp, fp, fn)
    p0, r0, f0 = _class_metrics(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    zero = F.lit(0.0)
    acc = _ratio(tp + tn, n, zero)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n, zero)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
        row("accuracy", acc, acc, acc, n),
    )
    return c.select(F.inline(rows))


def macro_metrics(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: macro precision, recall and F1 and the row count."""
    rep = classification_report(scores, label, predicted).where(F.col("label") == "macro avg")
    return rep.select("precision", "recall", "f1", F.col("support"))


def score_counts(scores: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: positives and negatives at that score."""
    return scores.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def _cumulative(counts: DataFrame, range_rows: int) -> DataFrame:
    """Distinct scores, descending, with inclusive running ``tp``/``fp`` and 1-based ``rank``."""
    bucketed = range_bucket(counts, "score", range_rows).withColumn("_qb", F.col(BUCKET))
    return running_sums(
        bucketed,
        [F.col("score").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg"), "rank": F.lit(1)},
        descending_buckets=True,
    )


def roc_points(scores: DataFrame, score: str = "score", label: str = "label", range_rows: int = 100_000) -> DataFrame:
    """All ROC points (one per distinct score) with counts, rates and totals."""
    counts = cut_lineage(score_counts(scores, score, label))  # so that the scores are computed once
    cum = _cumulative(counts, range_rows)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("n_scores"))
    return cum.crossJoin(F.broadcast(totals)).select(
        "score",
        "pos",
        "neg",
        "tp",
        "fp",
        "rank",
        "_qb",
        "P",
        "N",
        "n_scores",
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
    )


def roc_auc(scores: DataFrame, score: str = "score", label: str = "label", range_rows: int = 100_000) -> DataFrame:
    """Exact ROC area (Mann-Whitney, ties count one half); null if a class is absent."""
    pts = roc_points(scores, score, label, range_rows)
    above = F.col("tp") - F.col("pos")
    area = F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0)))
    return pts.groupBy().agg(
        F.try_divide(area, F.first("P").cast("double") * F.first("N").cast("double")).alias("auc")
    ).select(F.when(F.col("auc").isNotNull(), F.col("auc")).alias("auc"))


def roc_curve(scores: DataFrame, score: str = "score", label: str = "label", range_rows: int = 100_000) -> DataFrame:
    """ROC points from (0, 0, +inf) down the distinct scores, collinear interior points removed.

    A point's step in is its own (positives, negatives) count and its step out is
    the next lower score's, so a point is dropped exactly when those two counts
    agree; the last point always stays.
    """
    pts = roc_points(scores, score, label, range_rows)
    nxt = pts.select((F.col("rank") - 1).alias("rank"), F.col("pos").alias("_pn"), F.col("neg").alias("_nn"))
    joined = pts.join(nxt, on="rank", how="left")
    keep = (F.col("rank") == F.col("n_scores")) | (F.col("pos") != F.col("_pn")) | (F.col("neg") != F.col("_nn"))
    kept = joined.where(keep)
    indexed = dense_index(kept, [F.col("score").desc()], bucket=-F.col("_qb"), out="_i")
    curve = indexed.select(
        (F.col("_i") + 1).cast("int").alias("point_idx"),
        F.col("score").cast("double").alias("threshold"),
        "fpr",
        "tpr",
    )
    spark: SparkSession = scores.sparkSession
    origin = spark.range(1).select(
        F.lit(0).alias("point_idx"),
        F.lit(math.inf).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(curve).orderBy("point_idx")


def optimal_threshold(scores: DataFrame, score: str = "score", label: str = "label", range_rows: int = 100_000) -> DataFrame:
    """The score closest to the ROC corner (0, 1); ties go to the highest score."""
    pts = roc_points(scores, score, label, range_rows)
    dist = F.sqrt(F.pow(F.col("fpr"), 2) + F.pow(F.lit(1.0) - F.col("tpr"), 2))
    cand = pts.select("score", "fpr", "tpr", dist.alias("distance")).where(F.col("distance").isNotNull())
    best = cand.agg(
        F.min_by(
            F.struct("score", "fpr", "tpr", "distance"), F.struct(F.col("distance"), (-F.col("score")).alias("s"))
        ).alias("b")
    )
    return best.select(
        F.col("b.score").cast("double").alias("threshold"),
        F.col("b.fpr").alias("fpr"),
        F.col("b.tpr").alias("tpr"),
        F.col("b.distance").alias("distance"),
    ).where(F.col("threshold").isNotNull())


def evaluate_scores(
    scores: DataFrame,
    threshold: float | None = None,
    score: str = "score",
    label: str = "label",
    range_rows: int = 100_000,
) -> DataFrame:
    """One row: AUC, mean score, macro precision / recall / F1, support, threshold.

    Without a threshold the ROC-optimal one is used; prediction is ``score >= t``.
    With one class only there is no such threshold; it is null and no row is predicted.
    All figures come from the counts per distinct score, in one pass.
    """
    pts = roc_points(scores.where(F.col(score).isNotNull()), score, label, range_rows)
    pos, neg, both = F.col("pos"), F.col("neg"), F.col("pos") + F.col("neg")
    if threshold is None:
        distance = F.sqrt(F.pow("fpr", F.lit(2)) + F.pow(1 - F.col("tpr"), F.lit(2)))
        order = F.when(distance.isNotNull(), F.struct(distance, -F.col("score")))
        chosen = F.min_by(F.struct(F.col("score").alias("t"), "tp", "fp"), order)
    else:
        reached = F.col("score") >= threshold
        chosen = F.struct(F.lit(float(threshold)).alias("t"), F.sum(F.when(reached, pos).otherwise(0)).alias("tp"), F.sum(F.when(reached, neg).otherwise(0)).alias("fp"))
    found = pts.agg(
        F.sum(neg.cast("double") * (F.col("tp") - pos / 2)).alias("area"),
        F.sum(F.col("score") * both).alias("total"),
        F.coalesce(F.sum(pos), F.lit(0)).alias("p"),
        F.coalesce(F.sum(neg), F.lit(0)).alias("n"),
        chosen.alias("at"),
    )
    tp, fp = F.col("at.tp"), F.col("at.fp")
    fn, tn = F.col("p") - tp, F.col("n") - fp
    ones, zeros = _class_metrics(tp, fp, fn), _class_metrics(tn, fn, fp)
    macro = [((a + b) / 2).alias(name) for a, b, name in zip(ones, zeros, ("precision", "recall", "f1"))]
    return found.select(
        _ratio(F.col("area"), F.col("p").cast("double") * F.col("n")).alias("auc"),
        _ratio(F.col("total"), F.col("p") + F.col("n")).alias("mean_score"),
        *macro,
        (F.col("p") + F.col("n")).alias("support"),
        F.col("at.t").cast("double").alias("threshold"),
    )


def one_vs_rest_auc(scores: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per class, the ROC area of hard predictions: ``(1 + TPR - FPR) / 2``."""
    c = confusion_counts(scores, label, predicted)
    tp, tn, fp, fn = (F.col(n) for n in ("tp", "tn", "fp", "fn"))

    def row(cls: int, hit: Column, pos: Column, false_hit: Column, neg: Column) -> Column:
        tpr = _ratio(hit, pos)
        fpr = _ratio(false_hit, neg)
        return F.struct(
            F.lit(cls).alias("class"), tpr.alias("tpr"), fpr.alias("fpr"), ((1 + tpr - fpr) / 2).alias("auc")
        )

    rows = F.array(row(0, tn, tn + fp, fn, fn + tp), row(1, tp, tp + fn, fp, fp + tn))
    return c.select(F.inline(rows))


def score_histogram(scores: DataFrame, bins: int = 100, score: str = "score", label: str = "label") -> DataFrame:
    """Equal-width bins over both classes; density normalized within each class."""
    rng = scores.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    rng = rng.select("_lo", F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(1.0).alias("_w"))
    sized = scores.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    b = F.least(F.floor((F.col(score) - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    binned = scores.crossJoin(F.broadcast(rng)).groupBy(F.col(label), b.alias("bin"), "_lo", "_w").agg(
        F.count(F.lit(1)).alias("count")
    )
    return binned.join(F.broadcast(sized), on=label).select(
        F.col(label).cast("int").alias("label"),
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        "count",
        (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def score_density(
    scores: DataFrame, points: int = 200, bandwidth_factor: float = 1.6, score: str = "score", label: str = "label"
) -> DataFrame:
    """Gaussian kernel density per class on an even grid from the min to the max score.

    Bandwidth is ``factor * stddev_samp * n^(-1/5)``; classes with fewer than two
    rows or no spread are left out.  Each row generates the fixed grid itself from
    the overall min and max, and rows are first grouped by distinct
    (class, score) so a repeated score costs one kernel evaluation per grid point.
    """
    rng = scores.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(max(points - 1, 1))
    bw = (
        scores.groupBy(label)
        .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(score).alias("_sd"))
        .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
        .select(label, "_n", (F.lit(bandwidth_factor) * F.col("_sd") * F.pow(F.col("_n"), -0.2)).alias("_h"))
    )
    # Repeated scores share one kernel: weight each distinct (class, score) by its row count.
    distinct = scores.groupBy(label, F.col(score).alias("_s")).agg(F.count(F.lit(1)).alias("_c"))
    rows = distinct.join(F.broadcast(bw), on=label).crossJoin(F.broadcast(rng))
    on_grid = rows.select(
        label, "_s", "_c", "_n", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_idx"),
        "_lo", step.alias("_step"),
    ).withColumn("x", F.col("_lo") + F.col("grid_idx") * F.col("_step"))
    kernel = F.exp(-F.pow((F.col("x") - F.col("_s")) / F.col("_h"), 2) / 2) / (
        F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    )
    dens = on_grid.groupBy(label, "grid_idx", "x").agg((F.sum(F.col("_c") * kernel) / F.first("_n")).alias("density"))
    return dens.select(F.col(label).cast("int").alias("label"), F.col("grid_idx").cast("int"), "x", "density")


def anomaly_rates(scores: DataFrame, key: str, flag: str = "is_anomaly") -> DataFrame:
    """Samples, anomalies, percent and severity band per ``key``."""
    per = scores.groupBy(key).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col(flag)).alias("anomalies")
    )
    pct = F.lit(100.0) * F.col("anomalies") / F.col("samples")
    return per.select(key, "samples", "anomalies", pct.alias("percent"), severity(pct).alias("severity"))


def recent_points(scores: DataFrame, n: int = 200, time_col: str = "report_time") -> DataFrame:
    """The ``n`` newest scored rows (a top-k: each task keeps only its own ``n``)."""
    return scores.where(F.col(time_col).isNotNull()).orderBy(F.col(time_col).desc()).limit(int(n))


def network_status(recent: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Anomaly percent over a set of recent rows, with its severity band."""
    agg = recent.agg(F.count(F.lit(1)).alias("points"), F.count_if(F.col(flag)).alias("anomalies"))
    pct = F.coalesce(F.lit(100.0) * F.try_divide(F.col("anomalies"), F.col("points")), F.lit(0.0))
    return agg.select("points", "anomalies", pct.alias("percent"), severity(pct).alias("severity"))
