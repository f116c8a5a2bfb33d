"""Explicit schemas for the input tables. Schemas are never inferred from files."""

_HEADERS = "array<struct<key: string, value: binary>>"
ACCOUNT_ROW = "struct<customer_id: string, balance: decimal(14,2), status: string, updated_at: timestamp>"

TRANSACTION = """
    txn_id string, account_id string, amount decimal(14,2), currency string, txn_type string, channel string,
    merchant_id string, event_time timestamp, metadata map<string,string>
"""
TRANSACTION_RECORD = f"""
    {TRANSACTION}, record_key string, record_ts timestamp, partition_no int, offset_no bigint
"""
RECORD = f"""
    topic string, partition_no int, offset_no bigint, record_key string, payload binary, record_ts timestamp,
    headers {_HEADERS}
"""
ALERT_DELIVERY = """
    alert_id string, txn_id string, account_id string, rule_name string, severity string,
    detected_at timestamp, details map<string,string>, partition_no int, offset_no bigint
"""
MARKER = """
    event_id string, consumer_group string, topic string, partition_no int, offset_no bigint,
    processed_at timestamp
"""
CONSUMER_FAILURE = f"""
    topic string, partition_no int, offset_no bigint, record_key string, payload binary, headers {_HEADERS},
    causes array<struct<error_class: string, message: string, payload: binary>>, failed_at timestamp
"""
OFFSET_COMMIT = """
    consumer_group string, topic string, partition_no int, next_offset bigint, committed_at timestamp
"""
ACCOUNT = "account_id string, customer_id string, balance decimal(14,2), status string, updated_at timestamp"
ACCOUNT_CHANGE = f"""
    account_id string, seq bigint, op string, before_row {ACCOUNT_ROW}, after_row {ACCOUNT_ROW},
    changed_at timestamp
"""
LOAD_PROBE = """
    message_id bigint, run_id bigint, target_rate int, outcome string, ts timestamp, error_text string
"""
METRIC_SAMPLE = "metric string, site string, labels map<string,string>, ts timestamp, sample_value double"
CONTAINER_LOG = """
    container string, site string, service string, log_stream string, ts timestamp, log_line string
"""
STRUCTURED_LOG = f"{CONTAINER_LOG}, log_ts timestamp, level string, logger string"

INPUT_TABLES = {
    "bank_txns": f"{TRANSACTION_RECORD}, confirmed_fraud boolean",
    "topic_records": RECORD,
    "alert_deliveries": ALERT_DELIVERY,
    "processed_events": MARKER,
    "consumer_failures": CONSUMER_FAILURE,
    "offset_commits": OFFSET_COMMIT,
    "bank_accounts": ACCOUNT,
    "account_extract": ACCOUNT,
    "account_changes": ACCOUNT_CHANGE,
    "load_probes": LOAD_PROBE,
    "metric_samples": METRIC_SAMPLE,
    "container_logs": CONTAINER_LOG,
    "worker_logs": CONTAINER_LOG,
}
