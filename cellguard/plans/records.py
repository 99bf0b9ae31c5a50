"""Jobs over the model-side record tables: explanations, runs, search and federation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import errors
from cellguard.operators import attributions as attr
from cellguard.operators import runs
from cellguard.schema import INPUT_FEATURES
from cellguard.session import new_output_path, table
from cellguard.sources.messages import decode_explain_requests


def sequence_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored attribution cells with feature and step parsed from the name."""
    return attr.sequence_cells(table(spark, data_dir, "attributions"))


def densify_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's weights over the full step x feature grid."""
    return attr.densify_attributions(table(spark, data_dir, "attributions")).drop("feature_idx")


def attribution_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of weights per report and feature."""
    return attr.attribution_by(table(spark, data_dir, "attributions"), "feature")


def attribution_by_timestep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of weights per report and step."""
    return attr.attribution_by(table(spark, data_dir, "attributions"), "step")


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells ranked by mean absolute weight per method."""
    return attr.attribution_summary(table(spark, data_dir, "attributions"))


def attribution_dependence(spark: SparkSession, data_dir: str, cell: str = "ul_bitrate_11") -> DataFrame:
    """Input value and weight of one cell across reports."""
    return attr.attribution_dependence(table(spark, data_dir, "attributions"), cell)


def attribution_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum from the base value through cells by absolute weight."""
    return attr.attribution_path(table(spark, data_dir, "attributions"))


def top_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most important features of each stored explanation."""
    return attr.top_features(table(spark, data_dir, "attributions"), k)


def latest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest explanation per instance and method."""
    return attr.latest_explanations(table(spark, data_dir, "attributions"))


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explanation requests decoded into sequences, with error records."""
    return decode_explain_requests(table(spark, data_dir, "explain_requests"))


def heat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of five heat levels per cell of each requested sequence."""
    req = explain_requests(spark, data_dir).where(F.col("error").isNull())
    levels = req.select("msg_id", "x", errors.heat_levels("x").alias("_lv"))
    rows = F.transform(
        F.sequence(F.lit(0), F.size("x") - 1),
        lambda s: F.transform(
            F.sequence(F.lit(0), F.size(F.element_at("x", s + 1)) - 1),
            lambda j: F.struct(
                s.cast("int").alias("step"),
                F.element_at(F.array(*[F.lit(f) for f in INPUT_FEATURES]), j + 1).alias("feature"),
                F.element_at(F.element_at("x", s + 1), j + 1).alias("value"),
                F.element_at(F.element_at("_lv", s + 1), j + 1).alias("level"),
            ),
        ),
    )
    return levels.select("msg_id", F.inline(F.flatten(rows)))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps that strictly beat all earlier ones, per run (validation F1)."""
    return runs.best_checkpoint(table(spark, data_dir, "run_metrics"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch each run would stop at (validation loss, patience 20, warm-up 10)."""
    return runs.early_stopping(table(spark, data_dir, "run_metrics"))


def champion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version to serve per model name, with its threshold."""
    return runs.champion_models(table(spark, data_dir, "model_versions"))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trials, parameter importances and the best trial per study."""
    return runs.search_summary(table(spark, data_dir, "trials"))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example-weighted client metrics per round."""
    return runs.weighted_metrics(table(spark, data_dir, "client_metrics"))


def federated_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example-weighted element-wise mean of client weights per round and tensor."""
    return runs.federated_average(table(spark, data_dir, "client_updates"))


def best_global_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the clients' weights of the best federated round and store them as a model.

    The stored table has the layout of ``model_tensors``, with a new ``run_id``, so
    the model can be loaded and served like any other.
    """
    out_dir = out_dir or new_output_path(spark, "global-model")
    best = runs.best_global_weights(table(spark, data_dir, "client_updates"), table(spark, data_dir, "client_metrics"))
    columns = [F.col("round").cast("int").alias("round"), "tensor", "shape", "values", F.col("score").alias("f1_score")]
    best.select(F.lit(uuid.uuid4().hex).alias("run_id"), *columns).write.parquet(out_dir)
    return spark.read.parquet(out_dir).drop("run_id")


def explanation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored explanation as CSV, JSON, text, Markdown and HTML documents."""
    from cellguard.sources.exports import explanation_reports as reports

    return reports(table(spark, data_dir, "attributions"))


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
_GRID = (
    "SELECT s AS step, f.feature, f.idx AS feature_idx FROM range(12) r(s), "
    "(SELECT unnest(['" + "','".join(INPUT_FEATURES) + "']) AS feature, "
    "unnest(range(8)) AS idx) f"
)
_PARSED = (
    "SELECT *, CASE WHEN regexp_matches(cell, '^(.*)_([0-9]+)$') THEN regexp_extract(cell, '^(.*)_([0-9]+)$', 1) END AS feature, "
    "CASE WHEN regexp_matches(cell, '^(.*)_([0-9]+)$') THEN CAST(regexp_extract(cell, '^(.*)_([0-9]+)$', 2) AS INTEGER) END AS step "
    "FROM attributions"
)
_DENSE = (
    f"WITH g AS ({_GRID}), p AS ({_PARSED}), r AS (SELECT DISTINCT report_id, method FROM attributions) "
    "SELECT r.report_id, r.method, g.step, g.feature, coalesce(p.weight, 0.0) AS weight, p.value "
    "FROM r CROSS JOIN g LEFT JOIN p ON p.report_id = r.report_id AND p.step = g.step AND p.feature = g.feature"
)

SEQUENCE_CELLS_SQL = f"SELECT report_id, cell, feature, step, weight FROM ({_PARSED})"

DENSE_ATTRIBUTIONS_SQL = f"SELECT report_id, step, feature, weight, value FROM ({_DENSE})"

ATTRIBUTION_BY_FEATURE_SQL = (
    f"SELECT report_id, feature, avg(weight) AS mean_weight, stddev_pop(weight) AS std_weight FROM ({_DENSE}) "
    "GROUP BY report_id, feature"
)

ATTRIBUTION_BY_TIMESTEP_SQL = (
    f"SELECT report_id, step, avg(weight) AS mean_weight, stddev_pop(weight) AS std_weight FROM ({_DENSE}) "
    "GROUP BY report_id, step"
)

ATTRIBUTION_SUMMARY_SQL = f"""
WITH per AS (
  SELECT method, feature || '_' || step AS cell, avg(abs(weight)) AS mean_abs_weight FROM ({_DENSE})
  GROUP BY method, feature, step
)
SELECT method, cell, mean_abs_weight,
       CAST(row_number() OVER (PARTITION BY method ORDER BY mean_abs_weight DESC, cell) AS INTEGER) AS rank
FROM per
"""

ATTRIBUTION_DEPENDENCE_SQL = "SELECT report_id, instance, value, weight FROM attributions WHERE cell = 'ul_bitrate_11'"

ATTRIBUTION_PATH_SQL = """
SELECT report_id,
       CAST(row_number() OVER w AS INTEGER) AS position, cell, weight,
       base_value + sum(weight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM attributions
WINDOW w AS (PARTITION BY report_id ORDER BY abs(weight) DESC, cell)
"""

TOP_FEATURES_SQL = f"""
WITH f AS (SELECT unnest(['{"','".join(INPUT_FEATURES)}']) AS feature, unnest(range(8)) AS idx),
p AS ({_PARSED}),
r AS (SELECT DISTINCT report_id FROM attributions),
per AS (
  SELECT r.report_id, f.feature, f.idx, coalesce(sum(abs(p.weight)), 0) AS s
  FROM r CROSS JOIN f LEFT JOIN p ON p.report_id = r.report_id AND p.feature = f.feature
  GROUP BY r.report_id, f.feature, f.idx
),
imp AS (
  SELECT report_id, feature, idx,
         coalesce(s / nullif(sum(s) OVER (PARTITION BY report_id), 0), 0) AS importance
  FROM per
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY importance DESC, idx) AS rank FROM imp
)
SELECT report_id, CAST(rank AS INTEGER) AS rank, feature, importance FROM ranked WHERE rank <= 3
"""

LATEST_EXPLANATIONS_SQL = """
WITH pick AS (
  SELECT instance, method, arg_max(report_id, (created_at, report_id)) AS report_id
  FROM attributions GROUP BY instance, method
)
SELECT a.instance, a.method, a.report_id, a.created_at, a.cell, a.weight
FROM attributions a JOIN pick USING (instance, method, report_id)
"""

_SERIES = """
  SELECT run_id, step, arg_max(value, ts) AS value FROM run_metrics
  WHERE metric = '{metric}' AND value IS NOT NULL AND NOT isnan(value)
    AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' GROUP BY run_id, step
"""

BEST_CHECKPOINT_SQL = f"""
WITH s AS ({_SERIES.format(metric='val_f1-score')}),
m AS (
  SELECT *, max(value) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
            max(value) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_best,
            max(value) OVER (PARTITION BY run_id) AS best
  FROM s
)
SELECT run_id, CAST(step AS INTEGER) AS step, value, (prev IS NULL OR value > prev) AS is_best, running_best,
       CAST(min(step) FILTER (WHERE value = best) OVER (PARTITION BY run_id) AS INTEGER) AS best_step
FROM m
"""

EARLY_STOPPING_SQL = f"""
WITH s AS ({_SERIES.format(metric='val_loss')}),
m AS (
  SELECT *, min(value) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM s
),
b AS (SELECT *, (prev IS NULL OR value < prev) AS improves FROM m),
l AS (
  SELECT *, max(CASE WHEN improves THEN step END) OVER (PARTITION BY run_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_best
  FROM b
),
stops AS (SELECT run_id, min(step) AS stop_step FROM l WHERE step - greatest(last_best, 10) >= 20 GROUP BY run_id),
best AS (SELECT run_id, min(step) FILTER (WHERE value = mn) AS best_all FROM (SELECT *, min(value) OVER (PARTITION BY run_id) AS mn FROM s) GROUP BY run_id)
SELECT best.run_id,
       CAST(CASE WHEN stops.stop_step IS NULL THEN best.best_all
            ELSE (SELECT last_best FROM l WHERE l.run_id = best.run_id AND l.step = stops.stop_step) END AS INTEGER) AS best_step,
       CAST(stops.stop_step AS INTEGER) AS stop_step
FROM best LEFT JOIN stops USING (run_id)
"""

CHAMPION_MODELS_SQL = """
WITH m AS (
  SELECT *, max(val_f1) OVER (PARTITION BY experiment ORDER BY created_at, version, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM model_versions
), c AS (
  SELECT *, (val_f1 IS NOT NULL AND (prev IS NULL OR val_f1 >= prev)) AS is_champion,
         coalesce(global_test_threshold, val_threshold, test_threshold, threshold, 0.5) AS thr
  FROM m
)
SELECT name, arg_max(version, (CAST(is_champion AS INTEGER), CASE WHEN is_champion THEN created_at END, version)) AS version,
       arg_max(run_id, (CAST(is_champion AS INTEGER), CASE WHEN is_champion THEN created_at END, version)) AS run_id,
       arg_max(is_champion, (CAST(is_champion AS INTEGER), CASE WHEN is_champion THEN created_at END, version)) AS is_champion,
       arg_max(thr, (CAST(is_champion AS INTEGER), CASE WHEN is_champion THEN created_at END, version)) AS threshold
FROM c GROUP BY name
"""

WEIGHTED_METRICS_SQL = """
WITH clients AS (SELECT round, client_id, max(num_examples) AS n FROM client_metrics GROUP BY round, client_id),
totals AS (SELECT round, sum(n) AS total FROM clients GROUP BY round)
SELECT m.round, m.metric, sum(m.num_examples * m.value) / any_value(t.total) AS value,
       count(DISTINCT m.client_id) AS clients
FROM client_metrics m JOIN totals t USING (round) GROUP BY m.round, m.metric
"""

BEST_GLOBAL_MODEL_SQL = """
WITH c AS (SELECT round, client_id, max(num_examples) AS n FROM client_metrics GROUP BY ALL),
f AS (
  SELECT round, sum(num_examples * value) / any_value(total) AS f1_score
  FROM client_metrics JOIN (SELECT round, sum(n) AS total FROM c GROUP BY round) USING (round) WHERE metric = 'f1-score' GROUP BY round
),
b AS (
  SELECT * FROM f WHERE f1_score IS NOT NULL AND NOT isnan(f1_score) AND round IN (SELECT round FROM client_updates)
  ORDER BY f1_score DESC, round LIMIT 1
),
e AS (SELECT round, f1_score, tensor, shape, num_examples AS n, unnest(values) AS v, generate_subscripts(values, 1) AS i FROM client_updates JOIN b USING (round)),
m AS (SELECT round, f1_score, tensor, any_value(shape) AS shape, i, sum(n * v) / sum(n) AS v FROM e GROUP BY round, f1_score, tensor, i)
SELECT round, tensor, any_value(shape) AS shape, list(v ORDER BY i) AS values, f1_score FROM m GROUP BY round, tensor, f1_score
"""
