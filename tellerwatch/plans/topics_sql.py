"""DuckDB SQL reference implementations of the topic queries."""

from tellerwatch.plans.shared_sql import (
    NOW,
    COMMITTED_OFFSETS,
    validated_transactions,
    sorted_json,
    utc_day,
)

_RETENTION_DAYS = """CASE
    WHEN ends_with(topic, '.retry') THEN 1 WHEN ends_with(topic, '.dlq') THEN 14
    WHEN topic = 'bank.transactions.v1' THEN 7 WHEN topic = 'bank.fraud-alerts.v1' THEN 30
    WHEN topic = 'bank.notifications.v1' THEN 3
END"""
_MICROS_LEFT = (
    f"epoch_us(record_ts) + ({_RETENTION_DAYS}) * 86400000000 - epoch_us({NOW})"
)
_SUBSCRIBED = f"""{COMMITTED_OFFSETS}, subscriptions AS (SELECT DISTINCT consumer_group, topic FROM offset_commits),
subscribed AS (
    SELECT *, coalesce(offset_no >= next_offset, true) AS is_unread
    FROM topic_records JOIN subscriptions USING (topic) LEFT JOIN positions USING (consumer_group, topic, partition_no)
)"""

# The target partition and offset are omitted because partition assignment depends on Spark's hash function.
PUBLISHED_TRANSACTION_CONTENT = """
SELECT partition_no AS source_partition, offset_no AS source_offset, account_id AS record_key, txn_id, amount,
    currency, txn_type, channel, merchant_id, event_time, cardinality(metadata)::INT AS metadata_entries
FROM bank_txns
"""

# The target partition and offset are omitted here for the same reason.
MIGRATED_RECORD_CONTENT = f"""
WITH {COMMITTED_OFFSETS}, detector AS (SELECT * FROM positions WHERE consumer_group = 'fraud-detector')
SELECT partition_no AS source_partition, offset_no AS source_offset,
    coalesce(offset_no >= next_offset, true) AS pending, record_key, record_ts, hex(payload) AS payload_hex
FROM topic_records LEFT JOIN detector USING (topic, partition_no) WHERE topic = 'bank.transactions.v1'
"""

TRANSACTION_DECODE = f"""
SELECT partition_no, offset_no, record_key, record_ts, doc ->> 'txn_id' AS txn_id, doc ->> 'account_id' AS account_id,
    (doc ->> 'amount')::DECIMAL(14, 2) AS amount, doc ->> 'currency' AS currency, doc ->> 'type' AS txn_type,
    doc ->> 'channel' AS channel, doc ->> 'merchant_id' AS merchant_id,
    make_timestamptz((doc ->> 'event_time')::BIGINT * 1000) AS event_time,
    {sorted_json("(doc ->> 'metadata')::JSON::MAP(VARCHAR, VARCHAR)")} AS metadata_json
FROM {validated_transactions()} WHERE well_formed
"""

SCHEMA_VERSION_CONFORM = f"""
SELECT topic, partition_no, offset_no,
    CASE
        WHEN doc IS NULL THEN 'UNREADABLE'
        WHEN missing_field IS NOT NULL THEN 'MISSING_FIELD'
        WHEN mistyped_field IS NOT NULL THEN 'WRONG_TYPE'
        WHEN (doc ->> 'geo_region') IS NULL THEN 'DEFAULTED'
        ELSE 'CURRENT'
    END AS status,
    CASE WHEN doc IS NOT NULL THEN coalesce(missing_field, mistyped_field) END AS bad_field,
    CASE WHEN well_formed THEN doc ->> 'txn_id' END AS txn_id,
    CASE WHEN well_formed THEN (doc ->> 'amount')::DECIMAL(14, 2) END AS amount,
    CASE WHEN well_formed THEN doc ->> 'currency' END AS currency,
    CASE WHEN well_formed THEN coalesce(doc ->> 'geo_region', 'unknown') END AS geo_region
FROM {validated_transactions("'bank.transactions.v1', 'bank.transactions.v1.retry'")}
"""

TOPIC_RESUME_READ = f"""
WITH {_SUBSCRIBED}
SELECT consumer_group, topic, partition_no, offset_no, record_key, record_ts,
    octet_length(payload)::INT AS payload_bytes, coalesce(len(headers), 0)::INT AS header_count
FROM subscribed WHERE is_unread
"""

CONSUMER_LAG = f"""
WITH {_SUBSCRIBED}
SELECT consumer_group, topic, partition_no, max(offset_no) + 1 AS end_offset, next_offset AS committed_offset,
    end_offset - next_offset AS offset_lag, count(*) FILTER (is_unread) AS unread_records
FROM subscribed GROUP BY consumer_group, topic, partition_no, next_offset
"""

CONSUMER_REWINDS = """
SELECT consumer_group, topic, partition_no, committed_at,
    lag(max(next_offset)) OVER (PARTITION BY consumer_group, topic, partition_no ORDER BY committed_at) AS from_offset,
    max(next_offset) AS to_offset, from_offset - to_offset AS offsets_rewound
FROM offset_commits GROUP BY consumer_group, topic, partition_no, committed_at QUALIFY offsets_rewound > 0
"""

SPLIT_RECORD_KEYS = """
SELECT account_id, count(*) AS records, count(*) - count(record_key) AS keyless_records,
    count(nullif(record_key, account_id)) AS miskeyed_records, count(DISTINCT partition_no) AS partition_count
FROM bank_txns GROUP BY account_id HAVING bool_or(record_key IS DISTINCT FROM account_id) OR partition_count > 1
"""

TOPIC_TOTALS = """
SELECT topic, count(*) AS partition_count, sum(last_offset + 1)::BIGINT AS total_messages, sum(held)::BIGINT AS records
FROM (SELECT topic, max(offset_no) AS last_offset, count(*) AS held FROM topic_records GROUP BY topic, partition_no)
GROUP BY topic
"""

PARTITION_KEY_SKEW = """
WITH tops AS (
    SELECT topic, partition_no, record_key AS top_key, count(*) AS held FROM topic_records
    WHERE record_key IS NOT NULL GROUP BY topic, partition_no, record_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY held DESC, top_key) = 1
)
SELECT topic, partition_no, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    count(*) - count(record_key) AS null_keys, count(DISTINCT record_key) AS distinct_keys, top_key,
    coalesce(held, 0) AS top_key_records
FROM topic_records LEFT JOIN tops USING (topic, partition_no) GROUP BY topic, partition_no, top_key, held
"""

TOPIC_DAILY_GROWTH = f"""
WITH days AS (
    SELECT topic, {utc_day("record_ts")} AS record_day, count(*) AS records, sum(bytes)::BIGINT AS written_bytes,
        max(bytes) AS largest_bytes
    FROM (SELECT *, coalesce(octet_length(payload), 0) + coalesce(strlen(record_key), 0) AS bytes FROM topic_records)
    GROUP BY ALL
)
SELECT topic, d.record_day, d.records, d.written_bytes, d.largest_bytes, sum(e.written_bytes)::BIGINT AS retained_bytes
FROM days d JOIN days e USING (topic)
WHERE e.record_day <= d.record_day AND coalesce(d.record_day - e.record_day < {_RETENTION_DAYS}, true) GROUP BY ALL
"""

RETENTION_LOSS_RISK = f"""
WITH {_SUBSCRIBED}, unread_records AS (SELECT *, {_MICROS_LEFT} AS micros_left FROM subscribed WHERE is_unread)
SELECT consumer_group, topic, count(offset_no) AS unread, count(*) FILTER (micros_left < 0) AS lost_now,
    count(*) FILTER (micros_left >= 0 AND micros_left < 86400000000) AS lost_next_day,
    min(record_ts) AS oldest_unread_ts
FROM subscriptions LEFT JOIN unread_records USING (consumer_group, topic) GROUP BY ALL
"""

TOPIC_RETENTION = f"""
SELECT topic, partition_no, count(*) FILTER (NOT gone) AS kept, count(*) FILTER (gone) AS expired,
    coalesce(sum(octet_length(payload)) FILTER (gone), 0)::BIGINT AS freed_bytes,
    min(offset_no) FILTER (NOT gone) AS oldest_offset
FROM (SELECT *, coalesce({_MICROS_LEFT} < 0, false) AS gone FROM topic_records) GROUP BY ALL
"""
