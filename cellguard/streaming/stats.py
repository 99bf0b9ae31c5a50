"""Running detection totals over a stream of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detection_totals(predictions: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: total, TP, TN, FP, FN, TPR and FPR (0 on empty denominators).

    A missing label counts as benign.  On a stream this is a global streaming
    aggregate, run in complete mode; its state is five counters.
    """
    y = F.coalesce(F.col(label), F.lit(0))
    p = F.col(predicted)
    counts = predictions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((y == 1) & p).alias("tp"),
        F.count_if((y == 0) & ~p).alias("tn"),
        F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"),
    )
    def rate(a: str, b: str):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), (F.col(a) + F.col(b)).cast("double")), F.lit(0.0))

    return counts.select("total", "tp", "tn", "fp", "fn", rate("tp", "fn").alias("tpr"), rate("fp", "tn").alias("fpr"))
