"""Training-history, model-registry, search and federation tables.

Metric history is a long table ``run_id, metric, step, value, ts``.  Windows here
are partitioned by run (or experiment, study, round), so each task sees one
run's history, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD_PRIORITY = ("global_test_threshold", "val_threshold", "test_threshold", "threshold")
DEFAULT_THRESHOLD = 0.5
SEARCH_PARAMS = ("learning_rate", "hidden_dim", "num_layers", "num_heads", "dropout", "batch_size", "loss_fn")


def metric_series(history: DataFrame, metric: str) -> DataFrame:
    """One value per (run, step) of ``metric``; NaN and null dropped, a re-logged step keeps its latest value."""
    rows = history.where((F.col("metric") == metric) & F.col("value").isNotNull() & ~F.isnan("value"))
    return rows.groupBy("run_id", "step").agg(F.max_by("value", "ts").alias("value"))


def best_checkpoint(history: DataFrame, metric: str = "val_f1-score", maximize: bool = True) -> DataFrame:
    """Per run and step: strictly-better flag, running best and the run's best step."""
    s = metric_series(history, metric)
    w = Window.partitionBy("run_id").orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best_fn = F.max if maximize else F.min
    prev = best_fn("value").over(before)
    better = (F.col("value") > prev) if maximize else (F.col("value") < prev)
    out = s.select(
        "run_id",
        "step",
        "value",
        (prev.isNull() | better).alias("is_best"),
        best_fn("value").over(upto).alias("running_best"),
    )
    run_best = s.groupBy("run_id").agg(best_fn("value").alias("_b"))
    first = s.join(run_best, "run_id").where(F.col("value") == F.col("_b")).groupBy("run_id").agg(
        F.min("step").alias("best_step")
    )
    return out.join(first, "run_id").select(
        "run_id", F.col("step").cast("int"), "value", "is_best", "running_best", F.col("best_step").cast("int")
    )


def early_stopping(
    history: DataFrame, metric: str = "val_loss", patience: int = 20, warmup: int = 10, maximize: bool = False
) -> DataFrame:
    """Per run, the first step where ``step - max(last improving step, warmup) >= patience``.

    ``best_step`` is the last improving step up to the stop (the run's best if it
    never stops); ``stop_step`` is null when training would not stop.
    """
    marks = best_checkpoint(history, metric, maximize)
    w = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_best = F.max(F.when(F.col("is_best"), F.col("step"))).over(w)
    staged = marks.select("run_id", "step", last_best.alias("_lb"), "best_step")
    stops = staged.withColumn(
        "_stop", (F.col("step") - F.greatest(F.col("_lb"), F.lit(warmup))) >= F.lit(patience)
    )
    return stops.groupBy("run_id").agg(
        F.min_by("_lb", F.when(F.col("_stop"), F.col("step"))).alias("_lb_at_stop"),
        F.min(F.when(F.col("_stop"), F.col("step"))).alias("stop_step"),
        F.first("best_step").alias("_best"),
    ).select(
        "run_id",
        F.when(F.col("stop_step").isNotNull(), F.col("_lb_at_stop")).otherwise(F.col("_best")).cast("int").alias("best_step"),
        F.col("stop_step").cast("int"),
    )


def decision_threshold(versions: DataFrame, priority: Sequence[str] = THRESHOLD_PRIORITY) -> Column:
    """A version's first threshold that is set, in order of ``priority``."""
    present = [F.col(c) for c in priority if c in versions.columns]
    return F.coalesce(*present, F.lit(DEFAULT_THRESHOLD)).cast("double")


def champion_models(versions: DataFrame, priority: Sequence[str] = THRESHOLD_PRIORITY) -> DataFrame:
    """Per model name, the version to serve and its decision threshold.

    A version is champion when its ``val_f1`` ties or beats every earlier non-null
    ``val_f1`` of its experiment (by ``created_at``).  A name serves its latest
    champion, else its highest version.
    """
    w = Window.partitionBy("experiment").orderBy("created_at", "version", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.max("val_f1").over(w)
    marked = versions.withColumn(
        "is_champion", F.col("val_f1").isNotNull() & (prev.isNull() | (F.col("val_f1") >= prev))
    )
    marked = marked.withColumn("threshold", decision_threshold(versions, priority))
    pick = F.struct(
        F.col("is_champion").cast("int").alias("c"),
        F.when(F.col("is_champion"), F.col("created_at")).alias("t"),
        F.col("version").alias("v"),
    )
    chosen = marked.groupBy("name").agg(
        F.max_by(F.struct("version", "run_id", "is_champion", "threshold"), pick).alias("m")
    )
    return chosen.select(
        "name",
        F.col("m.version").cast("int").alias("version"),
        F.col("m.run_id").alias("run_id"),
        F.col("m.is_champion").alias("is_champion"),
        F.col("m.threshold").alias("threshold"),
    )


def search_summary(trials: DataFrame, params: Sequence[str] = SEARCH_PARAMS) -> DataFrame:
    """Per study: each completed trial with the running best, each parameter's importance, the best trial.

    Importance is the between-group share of the population variance of the
    trial value when trials are grouped by the parameter's values.
    """
    done = trials.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull())
    w = Window.partitionBy("study").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trial_rows = done.select(
        "study",
        F.lit("trial").alias("kind"),
        F.lit(None).cast("string").alias("name"),
        F.col("number").cast("int"),
        "value",
        F.max("value").over(w).alias("running_best"),
        F.lit(None).cast("double").alias("importance"),
    )
    stats = done.groupBy("study").agg(
        F.avg("value").alias("_mu"), F.var_pop("value").alias("_var"), F.count(F.lit(1)).alias("_N")
    )
    long = done.select(
        "study",
        "value",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("p"), F.col(p).cast("string").alias("pv")) for p in params])
        ).alias("_e"),
    ).select("study", "value", "_e.p", "_e.pv")
    groups = long.groupBy("study", "p", "pv").agg(F.count(F.lit(1)).alias("_gn"), F.avg("value").alias("_m"))
    between = groups.join(stats, "study").groupBy("study", "p").agg(
        (F.sum(F.col("_gn") * F.pow(F.col("_m") - F.col("_mu"), 2)) / F.first("_N")).alias("_between"),
        F.first("_var").alias("_var"),
    )
    param_rows = between.select(
        "study",
        F.lit("param").alias("kind"),
        F.col("p").alias("name"),
        F.lit(None).cast("int").alias("number"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("running_best"),
        F.when(F.col("_var") > 0, F.col("_between") / F.col("_var")).otherwise(F.lit(0.0)).alias("importance"),
    )
    best = done.groupBy("study").agg(
        F.max_by(F.struct("number", "value"), F.struct(F.col("value"), (-F.col("number")).alias("n"))).alias("b")
    )
    best_rows = best.select(
        "study",
        F.lit("best").alias("kind"),
        F.lit(None).cast("string").alias("name"),
        F.col("b.number").cast("int").alias("number"),
        F.col("b.value").alias("value"),
        F.lit(None).cast("double").alias("running_best"),
        F.lit(None).cast("double").alias("importance"),
    )
    return trial_rows.unionByName(param_rows).unionByName(best_rows)


def weighted_metrics(client_metrics: DataFrame) -> DataFrame:
    """Per round and metric, ``sum(n * value)`` over the clients having it, divided by the round's total ``n``.

    The round total counts every client that reported any metric that round, so a
    client missing one metric lowers that metric's mean.
    """
    clients = client_metrics.groupBy("round", "client_id").agg(F.max("num_examples").alias("_n"))
    totals = clients.groupBy("round").agg(F.sum("_n").alias("_total"))
    per = client_metrics.groupBy("round", "metric").agg(
        F.sum(F.col("num_examples") * F.col("value")).alias("_s"), F.countDistinct("client_id").alias("clients")
    )
    return per.join(totals, "round").select(
        F.col("round").cast("int"),
        "metric",
        F.try_divide(F.col("_s"), F.col("_total").cast("double")).alias("value"),
        F.col("clients").cast("bigint"),
    )


def federated_average(updates: DataFrame, keys: Sequence[str] = ("round",)) -> DataFrame:
    """Element-wise mean of client tensors weighted by example count, per ``keys`` and tensor.

    Tensors are exploded to (position, value) so the sums are ordinary partial
    aggregates, then rebuilt in position order; one tensor is at most a model
    layer, so the rebuilt array is bounded by the model size.
    """
    cells = updates.select(*keys, "tensor", "num_examples", "shape", F.posexplode("values").alias("pos", "v"))
    sums = cells.groupBy(*keys, "tensor", "pos").agg(
        (F.sum(F.col("num_examples") * F.col("v")) / F.sum("num_examples")).alias("v")
    )
    rebuilt = sums.groupBy(*keys, "tensor").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("_vals"))
    meta = updates.groupBy(*keys, "tensor").agg(F.first("shape").alias("shape"), F.sum("num_examples").alias("num_examples"))
    return rebuilt.join(meta, on=[*keys, "tensor"]).select(
        *keys, "tensor", "shape", F.transform("_vals", lambda e: e["v"]).alias("values"), "num_examples"
    )


def best_global_weights(updates: DataFrame, client_metrics: DataFrame, metric: str = "f1-score") -> DataFrame:
    """Merged weights of the round with the highest weighted ``metric``; ties go to the earliest round.

    Rounds without updates or without a number for the metric can't win.
    """
    scores = weighted_metrics(client_metrics).where((F.col("metric") == metric) & F.col("value").isNotNull() & ~F.isnan("value"))
    rated = scores.join(updates.select("round").distinct(), "round", "left_semi").select("round", F.col("value").alias("score"))
    best = rated.orderBy(F.col("score").desc(), "round").limit(1)
    return federated_average(updates.join(F.broadcast(best), "round"), keys=("round", "score"))
