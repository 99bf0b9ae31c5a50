"""Column roles of the radio telemetry table.

Every job in the package derives its projections from this one declaration: which
columns are model inputs, which are carried along, which are labels and keys, and
which are dropped on cleaning.  Feature order is part of the model contract: a
sequence cell ``x[step][j]`` always holds ``INPUT_FEATURES[j]``.
"""

from __future__ import annotations

TIME = "report_time"
DEVICE = "imeisv"
CELL = "cell"
LABEL = "attack"

# The declared telemetry columns with their types, in declaration order.
DECLARED_COLUMNS: list[tuple[str, str]] = [
    ("report_time", "timestamp"),
    ("bearer_0_dl_total_bytes", "double"),
    ("bearer_0_ul_total_bytes", "double"),
    ("bearer_1_dl_total_bytes", "double"),
    ("bearer_1_ul_total_bytes", "double"),
    ("dl_bitrate", "double"),
    ("dl_err", "double"),
    ("dl_mcs", "double"),
    ("dl_retx", "double"),
    ("dl_tx", "double"),
    ("ul_bitrate", "double"),
    ("ul_err", "double"),
    ("ul_mcs", "double"),
    ("ul_path_loss", "double"),
    ("ul_phr", "double"),
    ("ul_retx", "double"),
    ("ul_tx", "double"),
    ("cqi", "double"),
    ("epre", "double"),
    ("initial_ta", "double"),
    ("p_ue", "double"),
    ("pusch_snr", "double"),
    ("turbo_decoder_avg", "double"),
    ("attack", "bigint"),
    ("malicious", "bigint"),
    ("attack_number", "bigint"),
    ("imeisv", "string"),
    ("tmsi_5g", "string"),
    ("amf_ue_id", "string"),
    ("bearer_0_apn", "string"),
    ("bearer_0_ip", "string"),
    ("bearer_0_ipv6", "string"),
    ("bearer_0_pdu_session_id", "string"),
    ("bearer_0_qos_flow_id", "string"),
    ("bearer_0_sst", "string"),
    ("bearer_1_apn", "string"),
    ("bearer_1_ip", "string"),
    ("bearer_1_ipv6", "string"),
    ("bearer_1_pdu_session_id", "string"),
    ("bearer_1_qos_flow_id", "string"),
    ("bearer_1_sst", "string"),
    ("ran_id", "string"),
    ("ran_plmn", "string"),
    ("ran_ue_id", "string"),
    ("registered", "boolean"),
    ("rnti", "string"),
    ("t3512", "bigint"),
    ("tac", "string"),
    ("tac_plmn", "string"),
    ("ue_aggregate_max_bitrate_dl", "double"),
    ("ue_aggregate_max_bitrate_ul", "double"),
    ("cell", "string"),
    ("ul_n_layer", "string"),
    ("ul_rank", "double"),
    ("ri", "double"),
    ("turbo_decoder_max", "double"),
    ("turbo_decoder_min", "double"),
    ("cell_id", "string"),
]

# Model inputs, in the order the model reads them.
INPUT_FEATURES: list[str] = [
    "dl_bitrate",
    "dl_retx",
    "dl_tx",
    "ul_bitrate",
    "ul_mcs",
    "ul_retx",
    "ul_tx",
    "turbo_decoder_avg",
]

# Measurements kept through cleaning but not fed to the model.
CARRIED_FEATURES: list[str] = ["dl_mcs", "ul_path_loss", "ul_phr", "p_ue", "pusch_snr"]

LABEL_COLUMNS: list[str] = ["attack", "malicious", "attack_number"]
KEY_COLUMNS: list[str] = [DEVICE, CELL]

_KEEP = {TIME, *INPUT_FEATURES, *CARRIED_FEATURES, *LABEL_COLUMNS, *KEY_COLUMNS}

# Columns that survive cleaning, in declaration order.
KEPT_COLUMNS: list[str] = [name for name, _ in DECLARED_COLUMNS if name in _KEEP]

# Columns removed on cleaning.
DROPPED_COLUMNS: list[str] = [name for name, _ in DECLARED_COLUMNS if name not in _KEEP]

DECLARED_TYPES: dict[str, str] = dict(DECLARED_COLUMNS)

# The column order most jobs present cleaned rows in: time, keys, labels, inputs, carried.
CLEAN_ORDER: list[str] = [TIME, DEVICE, CELL, *LABEL_COLUMNS, *INPUT_FEATURES, *CARRIED_FEATURES]
