"""Reading raw telemetry exports.

Exports come as Parquet or headered CSV.  Columns are typed **by name** from the
declared schema: an explicit CSV schema in Spark binds by position, which silently
mislabels columns when an export reorders them, so CSV is read as text and cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.schema import DECLARED_COLUMNS, DECLARED_TYPES


def type_by_name(df: DataFrame) -> DataFrame:
    """Cast every declared column present in ``df`` to its declared type.

    Declared columns missing from the input appear as typed nulls; undeclared
    columns are kept after the declared ones.
    """
    present = dict(df.dtypes)
    cols = []
    for name, dtype in DECLARED_COLUMNS:
        if name in present:
            c = F.col(f"`{name}`")
            if present[name] == dtype:
                # Pass a column of the right type through untouched: a cast-and-rename
                # of every column multiplies the optimizer's constraint sets later.
                cols.append(c)
                continue
            if dtype == "timestamp" and present[name] == "string":
                c = F.to_timestamp(c)
            cols.append(c.cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in DECLARED_TYPES]
    return df.select(*cols, *extra)


def read_telemetry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a telemetry export and apply the declared schema by column name.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the path's suffix.
    A path that does not exist raises (Spark's ``PATH_NOT_FOUND``) rather than
    yielding an empty table.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported telemetry format: {fmt}")
    return type_by_name(raw)
