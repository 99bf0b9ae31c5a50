"""Stored splits: nothing is overwritten, and rows without a time are counted."""

import os

import pytest
from pyspark.errors import AnalysisException

from cellguard.plans import prepare


def test_splits_count_missing_times_and_refuse_to_overwrite(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "odd"), str(tmp_path / "splits")
    missing = prepare.raw_telemetry(spark, folder).where("report_time is null").count()
    rows = prepare.prepare_datasets(spark, folder, out)
    assert rows.count() == prepare.cleaned_telemetry(spark, folder).join(spark.read.parquet(os.path.join(folder, "devices.parquet")), "imeisv", "left_semi").count()
    assert spark.read.parquet(f"{out}-missing-times").first()["missing_times"] == missing > 0
    with pytest.raises(AnalysisException):
        prepare.write_splits(spark, folder, out)
    prepare.drop_incomplete(spark, folder, str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).first()["missing_times"] == missing
