"""Operators over stored explanations.

An attribution table has one row per non-zero cell of an explained sequence:
``report_id, instance, method, created_at, cell, value, weight, base_value``,
with cells named ``<feature>_<step>``.  Every operator here is a keyed
aggregate or a window partitioned by report, so reports are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.schema import INPUT_FEATURES

DEFAULT_STEPS = 12


def parse_cell(cell: str | Column) -> tuple[Column, Column]:
    """Split ``<feature>_<step>`` on the last underscore; null parts without a numeric suffix."""
    c = F.col(cell) if isinstance(cell, str) else cell
    m = F.regexp_extract(c, r"^(.*)_([0-9]+)$", 0) != ""
    feature = F.when(m, F.regexp_extract(c, r"^(.*)_([0-9]+)$", 1))
    step = F.when(m, F.regexp_extract(c, r"^(.*)_([0-9]+)$", 2).cast("int"))
    return feature, step


def cell_name(feature: str | Column, step: str | Column) -> Column:
    """The cell name of a feature and step."""
    f = F.col(feature) if isinstance(feature, str) else feature
    s = F.col(step) if isinstance(step, str) else step
    return F.concat_ws("_", f, s.cast("string"))


def sequence_cells(attr: DataFrame) -> DataFrame:
    """Each stored cell with its parsed feature and step."""
    feature, step = parse_cell("cell")
    return attr.select("report_id", "cell", feature.alias("feature"), step.alias("step"), "weight")


def densify_attributions(
    attr: DataFrame,
    keys: Sequence[str] = ("report_id",),
    features: Sequence[str] = INPUT_FEATURES,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Spread each report's sparse weights over the full grid, zeros elsewhere.

    One shuffle: each report's cells (at most ``steps * features`` distinct ones)
    are gathered by report, and the fixed grid is generated from them in place;
    cells naming an unknown feature or step fall away.
    """
    width = len(features)
    feature, step = parse_cell("cell")
    names = F.array(*[F.lit(f) for f in features])
    fidx = F.array_position(names, feature).cast("int") - 1
    pos = F.when((fidx >= 0) & (step >= 0) & (step < steps), step * width + fidx)
    entry = F.struct(pos.alias("p"), F.col("weight").alias("w"), F.col("value").alias("v"))
    per_report = attr.groupBy(*keys).agg(F.collect_list(entry).alias("_cells"))
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(steps * width - 1)),
        lambda i: F.get(F.filter("_cells", lambda e: e["p"] == i), 0),
    )
    exploded = per_report.select(*keys, F.posexplode(cells).alias("_i", "_c"))
    return exploded.select(
        *keys,
        (F.col("_i") / width).cast("int").alias("step"),
        F.element_at(names, (F.col("_i") % width + 1).cast("int")).alias("feature"),
        F.coalesce(F.col("_c.w"), F.lit(0.0)).alias("weight"),
        F.col("_c.v").alias("value"),
        (F.col("_i") % width).cast("int").alias("feature_idx"),
    )


def attribution_by(attr: DataFrame, by: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Signed mean and population deviation of dense weights per report and ``by``."""
    dense = densify_attributions(attr, steps=steps)
    return dense.groupBy("report_id", by).agg(
        F.avg("weight").alias("mean_weight"), F.stddev_pop("weight").alias("std_weight")
    )


def attribution_summary(attr: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Per method, cells ranked by mean absolute weight across all reports (absent cells weigh 0)."""
    dense = densify_attributions(attr, keys=("method", "report_id"), steps=steps)
    per = dense.groupBy("method", "step", "feature").agg(F.avg(F.abs("weight")).alias("mean_abs_weight"))
    per = per.select("method", cell_name("feature", "step").alias("cell"), "mean_abs_weight")
    w = Window.partitionBy("method").orderBy(F.col("mean_abs_weight").desc(), F.col("cell").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def attribution_dependence(attr: DataFrame, cell: str) -> DataFrame:
    """For one cell, every report's input value and weight."""
    return attr.where(F.col("cell") == cell).select("report_id", "instance", "value", "weight")


def attribution_path(attr: DataFrame) -> DataFrame:
    """Per report, cells by descending absolute weight with the running sum from the base value."""
    w = Window.partitionBy("report_id").orderBy(F.abs("weight").desc(), F.col("cell").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return attr.select(
        "report_id",
        F.row_number().over(w).cast("int").alias("position"),
        "cell",
        "weight",
        (F.col("base_value") + F.sum("weight").over(running)).alias("cumulative"),
    )


def feature_importance(
    attr: DataFrame, keys: Sequence[str] = ("report_id",), features: Sequence[str] = INPUT_FEATURES
) -> DataFrame:
    """Per report and feature, the share of absolute weight (0 when the report's total is 0).

    One aggregation per report with a conditional sum per feature, then one row
    per feature generated in place.
    """
    feature, _ = parse_cell("cell")
    sums = [
        F.coalesce(F.sum(F.when(feature == F.lit(f), F.abs("weight"))), F.lit(0.0)).alias(f"_s{i}")
        for i, f in enumerate(features)
    ]
    per = attr.groupBy(*keys).agg(*sums)
    total = sum((F.col(f"_s{i}") for i in range(len(features))), F.lit(0.0))
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("feature_idx"),
                F.coalesce(F.try_divide(F.col(f"_s{i}"), total), F.lit(0.0)).alias("importance"),
            )
            for i, f in enumerate(features)
        ]
    )
    return per.select(*keys, F.inline(rows))


def top_features(attr: DataFrame, k: int = 3, features: Sequence[str] = INPUT_FEATURES) -> DataFrame:
    """The ``k`` most important features per report; ties keep model feature order."""
    imp = feature_importance(attr, features=features)
    w = Window.partitionBy("report_id").orderBy(F.col("importance").desc(), F.col("feature_idx").asc())
    ranked = imp.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("report_id", "rank", "feature", "importance")


def latest_explanations(attr: DataFrame) -> DataFrame:
    """The cells of the newest report per (instance, method); ties go to the higher report id."""
    reports = attr.groupBy("instance", "method").agg(
        F.max_by(F.col("report_id"), F.struct("created_at", "report_id")).alias("report_id")
    )
    return attr.join(reports, on=["instance", "method", "report_id"], how="left_semi").select(
        "instance", "method", "report_id", "created_at", "cell", "weight"
    )
