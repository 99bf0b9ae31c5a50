"""Outgoing documents: threat-sharing events, alert digests and explanation reports.

All are built with Spark expressions per row (or per small group, such as the
at most ``steps x features`` cells of one report), so they scale with the
number of documents and never gather the table on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.operators.ordering import dense_index, range_bucket

# Fixed fields of an exported threat event: not shared beyond the organisation,
# medium threat level, analysis ongoing.
EVENT_DISTRIBUTION = 0
EVENT_THREAT_LEVEL = 2
EVENT_ANALYSIS = 1


def _attribute(kind: str, category: str, relation: str, value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("type"),
        F.lit(category).alias("category"),
        F.lit(relation).alias("object_relation"),
        value.cast("string").alias("value"),
    )


def threat_events(anomalies: DataFrame) -> DataFrame:
    """One event document per anomaly.

    Input columns: ``timestamp`` (timestamp), ``imeisv``, ``cell``,
    ``anomaly_score`` and ``traffic_metrics`` (map of metric to value).
    Output: ``event_id``, ``date`` and ``event`` (the JSON document).
    """
    metrics = F.transform(
        F.map_entries("traffic_metrics"),
        lambda e: F.struct(
            F.lit("float").alias("type"),
            F.lit("Network activity").alias("category"),
            e["key"].alias("object_relation"),
            e["value"].cast("string").alias("value"),
        ),
    )
    attrs = F.concat(
        F.array(
            _attribute("float", "Other", "anomaly-score", F.format_number("anomaly_score", 6)),
            _attribute("text", "Network activity", "device-id", F.col("imeisv")),
            _attribute("text", "Network activity", "cell", F.col("cell")),
            _attribute("datetime", "Other", "detection-time", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ssxxx")),
        ),
        metrics,
    )
    event = F.struct(
        F.concat(F.lit("5G network anomaly on device "), F.col("imeisv")).alias("info"),
        F.lit(EVENT_DISTRIBUTION).alias("distribution"),
        F.lit(EVENT_THREAT_LEVEL).alias("threat_level_id"),
        F.lit(EVENT_ANALYSIS).alias("analysis"),
        F.date_format("timestamp", "yyyy-MM-dd").alias("date"),
        attrs.alias("Attribute"),
    )
    event_id = F.sha2(F.concat_ws("|", "imeisv", F.col("timestamp").cast("string")), 256)
    return anomalies.select(
        event_id.alias("event_id"), F.date_format("timestamp", "yyyy-MM-dd").alias("date"), F.to_json(event).alias("event")
    )


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Numbered alert lines in time order.

    Input columns: ``alert_time``, ``imeisv``, ``score``, ``threshold``,
    ``anomaly_count`` and ``label``.  Alerts are numbered in buckets of time whose
    bounds follow their count, so numbering never gathers all of them in one task.
    """
    timed = range_bucket(alerts.withColumn("_at", F.unix_micros("alert_time")), "_at")
    numbered = dense_index(timed, [F.col("alert_time"), F.col("imeisv")], out="_n")
    label = F.when(F.col("label") == 1, F.lit("attack")).when(F.col("label") == 0, F.lit("benign")).otherwise(F.lit("unknown"))
    line = F.format_string(
        "#%d %s device=%s score=%s threshold=%s count=%d truth=%s",
        F.col("_n") + 1,
        F.date_format("alert_time", "yyyy-MM-dd HH:mm:ss"),
        F.col("imeisv"),
        F.format_number(F.round("score", 4), 4),
        F.format_number(F.round("threshold", 4), 4),
        F.col("anomaly_count"),
        label,
    )
    return numbered.select((F.col("_n") + 1).alias("number"), "alert_time", "imeisv", line.alias("line"))


def _num(c: Column, signed: bool) -> Column:
    """Four decimals (rounded first so half-way cases round up); a leading ``+`` when ``signed``."""
    txt = F.format_string("%.4f", F.round(c, 4))
    if signed:
        return F.when(c >= 0, F.concat(F.lit("+"), txt)).otherwise(txt)
    return txt


def explanation_reports(attributions: DataFrame) -> DataFrame:
    """One report per stored explanation in five formats: ``csv``, ``json``, ``text``, ``markdown``, ``html``.

    Cells are listed by descending absolute weight (ties by name) with values
    and weights at four decimals; LIME weights carry a sign.  Output:
    ``report_id, instance, method, created_at, format, content``.
    """
    signed = F.col("method") == "lime"
    cells = attributions.groupBy("report_id", "instance", "method", "created_at", "base_value").agg(
        # a copied row collapses into its original rather than repeating a cell
        F.collect_set(F.struct("cell", "value", "weight")).alias("_unique")
    ).select(
        "report_id", "instance", "method", "created_at", "base_value",
        F.array_sort(
            "_unique",
            lambda a, b: F.when(F.abs(a["weight"]) > F.abs(b["weight"]), -1)
            .when(F.abs(a["weight"]) < F.abs(b["weight"]), 1)
            .when(a["cell"] < b["cell"], -1)
            .when(a["cell"] > b["cell"], 1)
            .otherwise(0),
        ).alias("_cells"),
    )

    def fmt_rows(template: str, sep: str) -> Column:
        return F.array_join(
            F.transform(
                "_cells",
                lambda e: F.format_string(
                    template, e["cell"], _num(e["value"], False), F.when(signed, _num(e["weight"], True)).otherwise(_num(e["weight"], False))
                ),
            ),
            sep,
        )

    header = F.format_string("Explanation %d (%s) of instance %d", F.col("report_id"), F.col("method"), F.col("instance"))
    base = _num(F.col("base_value"), False)
    csv = F.concat(F.lit("cell,value,weight\n"), fmt_rows("%s,%s,%s", "\n"))
    js = F.to_json(
        F.struct(
            "report_id", "instance", "method", F.col("base_value"),
            F.map_from_entries(F.transform("_cells", lambda e: F.struct(e["cell"], F.round(e["value"], 4)))).alias("sample"),
            F.map_from_entries(F.transform("_cells", lambda e: F.struct(e["cell"], F.round(e["weight"], 4)))).alias("weights"),
        )
    )
    text = F.concat_ws("\n", header, F.concat(F.lit("base value: "), base), fmt_rows("%s: value %s, weight %s", "\n"))
    md = F.concat_ws(
        "\n",
        F.concat(F.lit("# "), header),
        F.concat(F.lit("Base value: "), base),
        F.lit("| cell | value | weight |"),
        F.lit("|---|---|---|"),
        fmt_rows("| %s | %s | %s |", "\n"),
    )
    html = F.concat(
        F.lit("<html><body><h1>"), header, F.lit("</h1><p>Base value: "), base,
        F.lit("</p><table><tr><th>cell</th><th>value</th><th>weight</th></tr>"),
        fmt_rows("<tr><td>%s</td><td>%s</td><td>%s</td></tr>", ""),
        F.lit("</table></body></html>"),
    )
    docs = F.array(
        *[F.struct(F.lit(n).alias("format"), c.alias("content")) for n, c in (("csv", csv), ("json", js), ("text", text), ("markdown", md), ("html", html))]
    )
    return cells.select("report_id", "instance", "method", "created_at", F.inline(docs))
