"""Session helpers: table loading and lineage cutting."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "cellguard", master: str | None = None) -> SparkSession:
    """Return the active session or build one with settings the jobs rely on.

    On a cluster the launcher's settings win; the values here only fill gaps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and return the copy.

    Iterative jobs (training loops) reuse one input many times; a reliable
    checkpoint keeps a lost executor from recomputing the whole upstream plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job stores (scalers, splits, checkpoints).

    It is ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh private folder, since there every task shares the one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        import tempfile

        path = tempfile.mkdtemp(prefix="cellguard-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_path(spark: SparkSession, kind: str) -> str:
    """A new, unused location under :func:`work_dir` for one stored table."""
    import uuid

    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Tasks that run NumPy code (the model, explainers, state functions) import
    the package on the executors.  Where it is not installed there, a zip of
    it is distributed with ``addPyFile``, as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    with _SHIP_LOCK:  # jobs started from several threads ship the package once
        if app in _SHIPPED:
            return
        import shutil
        import tempfile

        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        base = os.path.join(tempfile.mkdtemp(prefix="cellguard-py-"), "cellguard")
        archive = shutil.make_archive(base, "zip", root_dir=root, base_dir="cellguard")
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)
