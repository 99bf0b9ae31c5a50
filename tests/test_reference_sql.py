"""Each job compared with the DuckDB statement of what it returns, on two table folders."""

import os

import pytest

from cellguard.plans import network, prepare, records, scored
from helpers import assert_same, duck

CASES = {
    "project_columns": (prepare.project_columns, prepare.PROJECT_COLUMNS_SQL),
    "drop_duplicates": (prepare.drop_duplicates, prepare.DISTINCT_KEPT_ROWS_SQL),
    "drop_incomplete": (prepare.drop_incomplete, prepare.COMPLETE_ROWS_SQL),
    "benign_only": (prepare.benign_only, prepare.BENIGN_ROWS_SQL),
    "known_devices": (prepare.known_devices, prepare.REGISTERED_ROWS_SQL),
    "relabel_attacks": (prepare.relabel_attacks, prepare.RELABELLED_ROWS_SQL),
    "aggregate_by_time": (network.aggregate_by_time, network.TICK_AVERAGES_SQL),
    "fit_scaler": (network.fit_scaler, network.NETWORK_SCALER_SQL),
    "network_time_index": (network.network_time_index_job, network.NETWORK_TIME_INDEX_SQL),
    "attack_periods": (network.attack_periods, network.ATTACK_PERIODS_SQL),
    "dataset_profile": (network.dataset_profile, network.DATASET_PROFILE_SQL),
    "device_roles": (network.device_roles, network.DEVICE_ROLES_SQL),
    "device_metric_series": (network.device_metric_series, network.DEVICE_METRIC_SERIES_SQL),
    "sequence_cells": (records.sequence_cells, records.SEQUENCE_CELLS_SQL),
    "densify_attributions": (records.densify_attributions, records.DENSE_ATTRIBUTIONS_SQL),
    "attribution_by_feature": (records.attribution_by_feature, records.ATTRIBUTION_BY_FEATURE_SQL),
    "attribution_by_timestep": (records.attribution_by_timestep, records.ATTRIBUTION_BY_TIMESTEP_SQL),
    "attribution_summary": (records.attribution_summary, records.ATTRIBUTION_SUMMARY_SQL),
    "attribution_dependence": (records.attribution_dependence, records.ATTRIBUTION_DEPENDENCE_SQL),
    "attribution_path": (records.attribution_path, records.ATTRIBUTION_PATH_SQL),
    "top_features": (records.top_features, records.TOP_FEATURES_SQL),
    "latest_explanations": (records.latest_explanations, records.LATEST_EXPLANATIONS_SQL),
    "best_checkpoint": (records.best_checkpoint, records.BEST_CHECKPOINT_SQL),
    "early_stopping": (records.early_stopping, records.EARLY_STOPPING_SQL),
    "champion_models": (records.champion_models, records.CHAMPION_MODELS_SQL),
    "weighted_metrics": (records.weighted_metrics, records.WEIGHTED_METRICS_SQL),
    "best_global_model": (records.best_global_model, records.BEST_GLOBAL_MODEL_SQL),
    "label_by_schedule": (prepare.label_by_schedule, prepare.SCHEDULE_LABELS_SQL),
    "device_incidents": (scored.device_incidents, scored.DEVICE_INCIDENTS_SQL),
    "score_drift": (scored.score_drift, scored.SCORE_DRIFT_SQL),
    "cell_attack_share": (scored.cell_attack_share, scored.CELL_ATTACK_SHARE_SQL),
    "detection_delay": (scored.detection_delay, scored.DETECTION_DELAY_SQL),
    "balanced_report": (scored.balanced_report, scored.BALANCED_REPORT_SQL),
    "threshold_backtest": (scored.threshold_backtest, scored.THRESHOLD_BACKTEST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
