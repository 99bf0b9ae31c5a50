"""JSON message formats: tick messages, sequence messages and explanation requests.

Messages are parsed with a declared schema (never inferred) and a corrupt-record
column, so an unparsable message is recognised in the same pass that parses the
good ones and can be quarantined with its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.functions.errors import field_of
from cellguard.schema import DECLARED_COLUMNS, INPUT_FEATURES, TIME

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
CORRUPT = "_corrupt"

# Columns a tick message may carry, with their Spark element types.
TICK_COLUMNS: list[tuple[str, str]] = list(DECLARED_COLUMNS)


def parse_json(payload: str | Column, schema: str) -> Column:
    """``from_json`` in permissive mode that records unparsable input in ``_corrupt``."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def encode_ticks(
    df: DataFrame,
    time_col: str = TIME,
    order_col: str = "imeisv",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One JSON message per distinct timestamp: each column to its list of values.

    All lists are aligned (element ``j`` of every list is the same row) with rows
    in ``order_col`` order; times are ISO-8601 with a UTC offset; NaN becomes null.
    Output: ``report_time, devices, payload``.
    """
    cols = [c for c in (columns or df.columns)]
    types = dict(df.dtypes)

    def written(c: str, v: Column) -> Column:
        if types[c] == "timestamp":
            return F.date_format(v, ISO_FORMAT)
        if types[c] in ("double", "float"):
            return F.when(~F.isnan(v), v)
        return v

    # values are shuffled as they are and written as text afterwards; the time, equal in all rows of a message, only as the key
    rows = F.struct(F.col(order_col).alias("_k"), *[F.col(f"`{c}`") for c in cols if c not in (order_col, time_col)])
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(time_col).agg(F.sort_array(F.collect_list(rows)).alias("_rows"))

    def values(c: str) -> Column:
        if c == time_col:
            return F.array_repeat(written(c, F.col(time_col)), F.size("_rows"))
        return F.transform(field_of("_rows", "_k" if c == order_col else c), lambda v: written(c, v))

    payload = F.to_json(F.struct(*[values(c).alias(c) for c in cols]))
    return grouped.select(time_col, F.size("_rows").cast("int").alias("devices"), payload.alias("payload"))


def decode_tick_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse tick messages into ``_m`` (column name to list of raw values), ``_n`` and ``bad``.

    Values are kept as text and typed when rows are built, so one parse serves
    any set of columns.  A message is bad when it is not valid JSON or its lists
    differ in length.
    """
    parsed = messages.withColumn("_m", F.from_json(F.col(payload), "map<string, array<string>>"))
    lengths = F.array_distinct(F.transform(F.map_values("_m"), lambda a: F.size(a)))
    staged = parsed.withColumn("_lengths", lengths)
    bad = F.try_parse_json(F.col(payload)).isNull() | F.col("_m").isNull() | (F.size("_lengths") != 1)
    return staged.withColumn("_n", F.element_at("_lengths", 1)).withColumn("bad", F.coalesce(bad, F.lit(True))).drop(
        "_lengths"
    )


def explode_ticks(
    decoded: DataFrame,
    id_col: str = "msg_id",
    columns: Sequence[tuple[str, str]] = TICK_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per device element of each good decoded message: ``msg_id, pos`` and ``columns``.

    Absent columns and null elements give nulls; times are parsed from ISO text
    with their offset honoured.
    """
    good = decoded.where(~F.col("bad") & (F.col("_n") > 0))
    return good.select(F.col(id_col), *keep, F.inline(device_rows(columns)))


def device_rows(columns: Sequence[tuple[str, str]]) -> Column:
    """The device elements of a good decoded message as an array of structs."""

    def element(name: str, dtype: str, j: Column) -> Column:
        v = F.try_element_at(F.try_element_at(F.col("_m"), F.lit(name)), j + 1)
        if name == TIME:
            return F.to_timestamp(v).alias(name)
        return v.try_cast(dtype).alias(name)

    return F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1),
        lambda j: F.struct(j.alias("pos"), *[element(n, t, j) for n, t in columns]),
    )


def decode_ticks(messages: DataFrame, payload: str = "payload", id_col: str = "msg_id") -> DataFrame:
    """Rows of all good tick messages; a payload delivered twice counts once, under its smallest id."""
    unique = messages.groupBy(payload).agg(F.min(id_col).alias(id_col))
    return explode_ticks(decode_tick_payloads(unique, payload), id_col)


def quarantined_ticks(messages: DataFrame, payload: str = "payload", id_col: str = "msg_id") -> DataFrame:
    """The ids and payloads of tick messages that cannot be decoded."""
    decoded = decode_tick_payloads(messages, payload)
    return decoded.where(F.col("bad")).select(id_col, payload)


EXPLAIN_SCHEMA = (
    "request_id string, sequence array<map<string, double>>, is_anomaly boolean, "
    "anomaly_score double, data string, shape array<int>, dtype string"
)


def decode_explain_requests(
    requests: DataFrame,
    features: Sequence[str] = INPUT_FEATURES,
    payload: str = "payload",
    id_col: str = "msg_id",
) -> DataFrame:
    """Parse explanation requests into a ``steps x features`` matrix ``x``.

    Record form: a list of ``{feature: value}`` objects, an absent feature giving
    0.0.  Tensor form: ``data`` with ``shape``, read row-major (nested or flat).
    ``error`` is ``bad json``, ``empty sequence`` or ``bad shape``; ``x`` is null
    when it is set.
    """
    j = parse_json(payload, EXPLAIN_SCHEMA + f", `{CORRUPT}` string")
    parsed = requests.withColumn("_j", j)
    seq = F.col("_j.sequence")
    from_records = F.transform(
        seq, lambda rec: F.array(*[F.coalesce(F.try_element_at(rec, F.lit(f)), F.lit(0.0)) for f in features])
    )
    data = F.col("_j.data")
    nested = F.from_json(data, "array<array<double>>")
    flat = F.from_json(data, "array<double>")
    shape = F.col("_j.shape")
    n_rows, n_cols = F.element_at(shape, 1), F.element_at(shape, 2)
    reshaped = F.transform(F.sequence(F.lit(0), n_rows - 1), lambda i: F.slice(flat, i * n_cols + 1, n_cols))
    tensor = F.when(nested.isNotNull() & F.forall(nested, lambda r: r.isNotNull()), nested).otherwise(
        F.when(F.size(flat) == n_rows * n_cols, reshaped)
    )
    tensor_ok = (
        F.coalesce(F.size(tensor) == n_rows, F.lit(False))
        & F.coalesce(F.forall(tensor, lambda r: F.size(r) == n_cols), F.lit(False))
    )
    is_bad_json = F.col("_j").isNull() | F.col(f"_j.{CORRUPT}").isNotNull()
    error = (
        F.when(is_bad_json, F.lit("bad json"))
        .when(seq.isNotNull() & (F.size(seq) == 0), F.lit("empty sequence"))
        .when(seq.isNull() & ~tensor_ok, F.lit("bad shape"))
    )
    x = F.when(seq.isNotNull(), from_records).otherwise(tensor)
    return parsed.select(
        F.col(id_col),
        F.coalesce(F.col("_j.request_id"), F.col("request_id")).alias("request_id"),
        F.when(error.isNull(), x).alias("x"),
        F.col("_j.is_anomaly").alias("is_anomaly"),
        F.col("_j.anomaly_score").alias("anomaly_score"),
        error.alias("error"),
    )
