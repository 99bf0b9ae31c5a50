"""Reports over the detector's stored scores: incidents, drift, delays and thresholds.

The table ``scored_reports`` has one row per scored device report, with the score,
the threshold in force and, where somebody has labelled it, whether it was an attack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellguard.operators import metrics
from cellguard.operators.ordering import range_bucket, running_sums
from cellguard.operators.split import earliest_rows
from cellguard.plans.prepare import not_nan_sql
from cellguard.schema import CELL, DEVICE, TIME
from cellguard.session import table


def has_score() -> Column:
    """The score is a number."""
    return F.col("score").isNotNull() & ~F.isnan("score")


def utc_day(time_col: str) -> Column:
    """The UTC day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86_400).cast("int"))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reports with a score and a label."""
    return table(spark, data_dir, "scored_reports").where(has_score() & F.col("attack").isin(0, 1))


def device_incidents(spark: SparkSession, data_dir: str, gap_seconds: int = 300, min_reports: int = 5) -> DataFrame:
    """Runs of flagged reports of one device, as incidents for an analyst to work through.

    Reports less than ``gap_seconds`` apart belong to one incident; incidents with
    fewer than ``min_reports`` distinct times are left out.  Times are whole seconds,
    so a device's series is bounded by the time span, however often it is scored.
    """
    flagged = table(spark, data_dir, "scored_reports").where(has_score() & (F.col("score") > F.col("threshold")))
    times = flagged.groupBy(DEVICE, TIME, CELL).agg(
        F.max("score").alias("score"), F.max(F.when(F.col("attack") == 1, F.col(TIME))).alias("attack_time")
    )
    series = Window.partitionBy(DEVICE).orderBy(TIME, CELL)
    seconds = F.unix_micros(TIME) / 1_000_000
    starts = (seconds - F.lag(seconds).over(series) >= gap_seconds).cast("int")
    runs = times.withColumn("starts", starts).withColumn(
        "run", F.coalesce(F.sum("starts").over(series.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    )
    return (
        runs.groupBy(DEVICE, "run")
        .agg(
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            F.count_distinct(TIME).alias("reports"),
            F.sort_array(F.collect_set(CELL)).alias("cells"),
            F.max("score").alias("peak_score"),
            F.count_distinct("attack_time").alias("attack_reports"),
        )
        .where(F.col("reports") >= min_reports)
        .drop("run")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean and spread of the scores per cell and day, to see the model go stale."""
    rows = table(spark, data_dir, "scored_reports").where(has_score())
    return rows.groupBy(CELL, utc_day(TIME).alias("day")).agg(
        F.count("*").alias("scores"), F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("spread")
    )


def attack_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reports that are labelled as part of an attack period."""
    return table(spark, data_dir, "scored_reports").where((F.col("attack") == 1) & (F.col("attack_number") != 0))


def cell_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's share of the attack reports of a period, to find the cells an attack runs through."""
    reports = attack_reports(spark, data_dir).select("attack_number", CELL, DEVICE, TIME).distinct()
    cells = reports.groupBy("attack_number", CELL).agg(F.count("*").alias("reports"))
    totals = cells.groupBy("attack_number").agg(F.sum("reports").alias("total"))
    return cells.join(totals, "attack_number").select("attack_number", CELL, "reports", (F.col("reports") / F.col("total")).alias("share"))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attack period, how many attacking devices were caught and how long that took."""
    seconds = F.unix_micros(TIME) / 1_000_000
    flagged = has_score() & (F.col("score") > F.col("threshold"))
    devices = attack_reports(spark, data_dir).groupBy("attack_number", DEVICE).agg(
        (F.min(F.when(flagged, seconds)) - F.min(seconds)).alias("delay")
    )
    return devices.groupBy("attack_number").agg(
        F.count("*").alias("devices"), F.count("delay").alias("detected"), F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay")
    )


def balanced_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the served predictions on as many benign as attack rows.

    The benign rows are the earliest ones.  Without attack rows every figure is 0.
    """
    rows = labelled_scores(spark, data_dir).select(
        TIME, "score_id", F.col("attack").alias("label"), (F.col("score") > F.col("threshold")).cast("int").alias("predicted")
    )
    attacks = rows.where("label = 1")
    benign = earliest_rows(rows.where("label = 0"), attacks.count(), TIME, [F.col("score_id")])
    return metrics.classification_report(attacks.unionByName(benign))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a threshold picked from earlier days would have beaten the one in force.

    Each day is judged by the ROC-optimal threshold of the latest day before it
    that has both classes, and by the thresholds that its rows were served with.
    """
    rows = labelled_scores(spark, data_dir).select(utc_day(TIME).alias("day"), "attack", "score", F.col("threshold").alias("live"))
    positive, negative = F.count_if(F.col("attack") == 1), F.count_if(F.col("attack") == 0)
    counts = rows.groupBy("day", "score").agg(positive.alias("pos"), negative.alias("neg"))
    sums = running_sums(
        range_bucket(counts, "score"), [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}, keys=["day"], descending_buckets=True
    )
    days = rows.groupBy("day").agg(positive.alias("p"), negative.alias("n"))
    fpr, missed = F.col("fp") / F.col("n"), 1 - F.col("tp") / F.col("p")
    picks = (
        sums.join(F.broadcast(days.where("p > 0 and n > 0")), "day")  # one row per calendar day
        .groupBy("day")
        .agg(F.min_by("score", F.struct(F.sqrt(fpr * fpr + missed * missed), -F.col("score"))).alias("threshold"))
        .select("day", F.struct(F.col("day").alias("picked_on"), "threshold").alias("pick"))
    )
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    replay = days.join(picks, "day", "left").select("day", "p", "n", F.last("pick", ignorenulls=True).over(before).alias("pick")).where("pick is not null")

    def rate(cls: int, threshold: str) -> Column:
        hits = F.count_if((F.col("attack") == cls) & (F.col("score") >= F.col(threshold)))
        return F.coalesce(F.try_divide(hits, F.count_if(F.col("attack") == cls)), F.lit(0.0))

    judged = rows.join(F.broadcast(replay.select("day", "pick.*")), "day")
    return judged.groupBy("day", "picked_on", "threshold").agg(
        rate(1, "threshold").alias("tpr"), rate(0, "threshold").alias("fpr"), rate(1, "live").alias("live_tpr"), rate(0, "live").alias("live_fpr")
    )


# Reference SQL (DuckDB) for the reports above.
_SCORED = f"score IS NOT NULL AND {not_nan_sql('score')}"

DEVICE_INCIDENTS_SQL = f"""
WITH f AS (SELECT * FROM scored_reports WHERE {_SCORED} AND score > threshold),
t AS (SELECT DISTINCT imeisv, report_time FROM f),
g AS (SELECT *, coalesce(epoch(report_time) - epoch(lag(report_time) OVER (PARTITION BY imeisv ORDER BY report_time)) >= 300, true) AS starts FROM t),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY imeisv ORDER BY report_time) AS run FROM g)
SELECT imeisv, min(report_time) AS start_time, max(report_time) AS end_time, count(DISTINCT report_time) AS reports,
       list_sort(list(DISTINCT cell)) AS cells, max(score) AS peak_score,
       count(DISTINCT report_time) FILTER (WHERE attack = 1) AS attack_reports
FROM f JOIN r USING (imeisv, report_time) GROUP BY imeisv, run HAVING count(DISTINCT report_time) >= 5
"""

SCORE_DRIFT_SQL = f"""
SELECT cell, CAST(report_time AS DATE) AS day, count(*) AS scores, avg(score) AS mean_score, stddev_pop(score) AS spread
FROM scored_reports WHERE {_SCORED} GROUP BY ALL
"""

CELL_ATTACK_SHARE_SQL = """
WITH r AS (SELECT DISTINCT attack_number, cell, imeisv, report_time FROM scored_reports WHERE attack = 1 AND attack_number <> 0)
SELECT attack_number, cell, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY attack_number) AS share
FROM r GROUP BY attack_number, cell
"""

DETECTION_DELAY_SQL = f"""
WITH d AS (
  SELECT attack_number, imeisv, epoch(min(report_time) FILTER (WHERE {_SCORED} AND score > threshold)) - epoch(min(report_time)) AS delay
  FROM scored_reports WHERE attack = 1 AND attack_number <> 0 GROUP BY attack_number, imeisv
)
SELECT attack_number, count(*) AS devices, count(delay) AS detected, avg(delay) AS mean_delay, max(delay) AS max_delay FROM d GROUP BY attack_number
"""

BALANCED_REPORT_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY attack ORDER BY report_time, score_id) AS place FROM scored_reports WHERE {_SCORED} AND attack IN (0, 1)),
k AS (SELECT attack AS y, score > threshold AS p FROM s WHERE attack = 1 OR place <= (SELECT count(*) FROM s WHERE attack = 1)),
c AS (
  SELECT l AS label, count(*) FILTER (WHERE y = l) AS support, count(*) AS n, count(*) FILTER (WHERE y = CAST(p AS INT)) AS hits,
         coalesce(count(*) FILTER (WHERE y = l AND CAST(p AS INT) = l) / nullif(count(*) FILTER (WHERE CAST(p AS INT) = l), 0), 0) AS precision,
         coalesce(count(*) FILTER (WHERE y = l AND CAST(p AS INT) = l) / nullif(count(*) FILTER (WHERE y = l), 0), 0) AS recall
  FROM (VALUES (0), (1)) v(l) LEFT JOIN k ON true GROUP BY l
),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM c)
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0), coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support) FROM f
UNION ALL SELECT 'accuracy', max(hits) / max(n), max(hits) / max(n), max(hits) / max(n), sum(support) FROM f
"""

THRESHOLD_BACKTEST_SQL = f"""
WITH s AS (SELECT CAST(report_time AS DATE) AS day, attack, score, threshold AS live FROM scored_reports WHERE {_SCORED} AND attack IN (0, 1)),
c AS (SELECT day, score, count(*) FILTER (WHERE attack = 1) AS pos, count(*) FILTER (WHERE attack = 0) AS neg FROM s GROUP BY day, score),
r AS (
  SELECT day, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY day) AS p, sum(neg) OVER (PARTITION BY day) AS n
  FROM c WINDOW w AS (PARTITION BY day ORDER BY score DESC)
),
picks AS (
  SELECT day, score AS threshold FROM r WHERE p > 0 AND n > 0
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY sqrt((fp / n) * (fp / n) + (1 - tp / p) * (1 - tp / p)), score DESC) = 1
),
earlier AS (SELECT d.day, max(q.day) AS picked_on FROM (SELECT DISTINCT day FROM s) d JOIN picks q ON q.day < d.day GROUP BY d.day)
SELECT s.day, picked_on, threshold,
       coalesce(count(*) FILTER (WHERE attack = 1 AND score >= threshold) / nullif(count(*) FILTER (WHERE attack = 1), 0), 0) AS tpr,
       coalesce(count(*) FILTER (WHERE attack = 0 AND score >= threshold) / nullif(count(*) FILTER (WHERE attack = 0), 0), 0) AS fpr,
       coalesce(count(*) FILTER (WHERE attack = 1 AND score >= live) / nullif(count(*) FILTER (WHERE attack = 1), 0), 0) AS live_tpr,
       coalesce(count(*) FILTER (WHERE attack = 0 AND score >= live) / nullif(count(*) FILTER (WHERE attack = 0), 0), 0) AS live_fpr
FROM s JOIN earlier USING (day) JOIN picks ON picks.day = picked_on GROUP BY s.day, picked_on, threshold
"""
