"""DuckDB reference SQL for the dead-letter queries."""

from tellerwatch.plans.shared_sql import (
    KNOWN_ACCOUNTS,
    NOW,
    COMMITTED_OFFSETS,
    decoded_transactions,
    parse_digits,
    firings,
    header_bytes,
    header_text,
    validated_alerts,
    validated_transactions,
)

_DEAD_LETTERS = f"""{COMMITTED_OFFSETS}, letters AS (
    SELECT *, coalesce(offset_no >= next_offset, true) AS is_pending,
        {header_text("dlq.original.topic")} AS target_topic
    FROM topic_records LEFT JOIN (FROM positions WHERE consumer_group = 'dlq-replay') USING (topic, partition_no)
    WHERE ends_with(topic, '.dlq')
), routed AS (
    SELECT *, CASE
        WHEN NOT is_pending THEN NULL
        WHEN target_topic IS NULL THEN 'SKIPPED'
        WHEN target_topic IN (SELECT topic FROM topic_records) THEN 'REPLAYED'
        ELSE 'FAILED'
    END AS outcome
    FROM letters
)"""

TRANSACTION_DEAD_LETTERS = f"""
SELECT partition_no AS original_partition, offset_no AS original_offset, topic AS original_topic, record_key,
    hex(payload) AS payload_hex, if(payload IS NULL, 'PROCESSING', 'DESERIALIZATION') AS error_class,
    CASE
        WHEN payload IS NULL THEN 'the record has no payload'
        WHEN doc IS NULL THEN 'UNREADABLE'
        ELSE coalesce('MISSING_FIELD: ' || missing_field, 'WRONG_TYPE: ' || mistyped_field)
    END AS error_message,
    '2025-04-01T00:00:00Z' AS failed_at, 'fraud-detector' AS consumer_group, 1 AS attempts
FROM {validated_transactions()} WHERE NOT well_formed
"""

CONSUMER_DEAD_LETTERS = f"""
WITH failures AS (
    SELECT *, list_filter(causes, lambda c: ends_with(c.error_class, 'DeserializationException')) AS decode_causes,
        {header_bytes("kafka_deliveryAttempt")} AS attempt
    FROM (SELECT DISTINCT * FROM consumer_failures)
), explained AS (
    SELECT *, coalesce(payload, list_filter(decode_causes, lambda c: c.payload IS NOT NULL)[1].payload) AS bytes,
        coalesce(decode_causes[1], causes[-1]) AS cause,
        CASE WHEN octet_length(attempt) = 4 THEN ('0x' || hex(attempt))::BIGINT ELSE 1 END AS unsigned
    FROM failures
)
SELECT topic, partition_no, offset_no, record_key, hex(bytes) AS payload_hex, cause.error_class AS error_class,
    left(replace(replace(coalesce(cause.message, ''), chr(13), ' '), chr(10), ' '), 512) AS error_message,
    if(unsigned >= 2147483648, unsigned - 4294967296, unsigned)::INT AS attempts,
    strftime(make_timestamp(epoch_us(failed_at)), '%Y-%m-%dT%H:%M:%SZ') AS failed_at, 'notifier' AS consumer_group
FROM explained WHERE bytes IS NOT NULL
"""

DLQ_INSPECT = f"""
SELECT topic, partition_no, offset_no, {header_text("dlq.original.topic")} AS original_topic,
    {parse_digits(header_text("dlq.original.partition"), "INT")} AS original_partition,
    {parse_digits(header_text("dlq.original.offset"), "BIGINT")} AS original_offset,
    {header_text("dlq.error.class")} AS error_class, {header_text("dlq.error.message")} AS error_message,
    CASE WHEN regexp_full_match({header_text("dlq.failed.at")}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9:]{{8}}Z')
        THEN make_timestamptz(epoch_us(try_strptime({header_text("dlq.failed.at")}, '%Y-%m-%dT%H:%M:%SZ')))
    END AS failed_at,
    {header_text("dlq.consumer.group")} AS consumer_group, {parse_digits(header_text("dlq.attempts"), "INT")} AS attempts,
    well_formed
FROM (
    FROM {validated_transactions("'bank.transactions.v1.dlq'")}
    UNION ALL
    FROM {validated_alerts("'bank.fraud-alerts.v1.dlq'")}
)
"""

DLQ_SOURCE_AUDIT = f"""
WITH letters AS (
    SELECT *, {header_text("dlq.original.topic")} AS t, {parse_digits(header_text("dlq.original.partition"), "BIGINT")} AS p,
        {parse_digits(header_text("dlq.original.offset"), "BIGINT")} AS o
    FROM topic_records WHERE ends_with(topic, '.dlq')
)
SELECT l.topic, l.partition_no, l.offset_no,
    CASE
        WHEN t IS NULL OR p IS NULL OR o IS NULL THEN 'NO_PROVENANCE'
        WHEN s.topic IS NULL THEN 'SOURCE_MISSING'
        WHEN l.payload IS DISTINCT FROM s.payload OR l.record_key IS DISTINCT FROM s.record_key THEN 'ALTERED'
        ELSE 'INTACT'
    END AS verdict,
    CASE WHEN verdict <> 'NO_PROVENANCE' THEN count(*) OVER (PARTITION BY t, p, o) END AS same_source
FROM letters l LEFT JOIN topic_records s ON s.topic = t AND s.partition_no = p AND s.offset_no = o
"""

DLQ_TRIAGE_STREAM = f"""
SELECT topic, {header_text("dlq.original.topic")} AS original_topic, {header_text("dlq.error.class")} AS error_class,
    count(*) AS dead_letters, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM topic_records WHERE ends_with(topic, '.dlq') GROUP BY ALL
"""

DLQ_REPLAY = f"""
WITH {_DEAD_LETTERS}
SELECT topic, partition_no, offset_no, outcome, target_topic, record_key, hex(payload) AS payload_hex
FROM routed WHERE is_pending
"""

DLQ_REPLAY_TO_RETRY = f"""
WITH {_DEAD_LETTERS}
SELECT partition_no, offset_no, (row_number() OVER (ORDER BY partition_no, offset_no))::INT AS replay_no,
    'bank.transactions.v1.retry' AS target_topic, record_key, hex(payload) AS payload_hex
FROM letters WHERE is_pending AND topic = 'bank.transactions.v1.dlq' QUALIFY replay_no <= 100
"""

DLQ_REPLAY_DRY_RUN = f"""
WITH {_DEAD_LETTERS}
SELECT topic, count(target_topic) FILTER (is_pending) AS replayed,
    count(*) FILTER (is_pending AND target_topic IS NULL) AS skipped, 0::BIGINT AS failed, replayed + skipped AS total
FROM letters GROUP BY topic
"""

DLQ_REPLAY_POSITIONS = f"""
WITH {_DEAD_LETTERS}, moved AS (
    SELECT *, coalesce(
        max(offset_no + 1) FILTER (outcome = 'REPLAYED') OVER (PARTITION BY topic, partition_no), next_offset
    ) AS new_position
    FROM routed
)
SELECT topic, partition_no, next_offset AS old_position, new_position,
    count(*) FILTER (outcome = 'REPLAYED') AS replayed, count(*) FILTER (outcome = 'SKIPPED') AS skipped,
    count(*) FILTER (outcome = 'FAILED') AS failed,
    count(*) FILTER (outcome IN ('SKIPPED', 'FAILED') AND offset_no < new_position) AS passed_over
FROM moved GROUP BY topic, partition_no, next_offset, new_position
"""

# Shift partition numbers beyond the 32-bit range so replayed records sort after all other records.
_SECOND_PASS_OFFSET = 2**40

POISON_MESSAGE_RECOVERY = f"""
WITH replays AS {decoded_transactions("'bank.transactions.v1.dlq'")}, both_passes AS (
    SELECT * FROM {decoded_transactions()}
    UNION ALL
    SELECT * REPLACE (partition_no + {_SECOND_PASS_OFFSET} AS partition_no, {NOW} AS record_ts) FROM replays
), {firings("both_passes")}
SELECT 'OLD' AS origin, partition_no, offset_no, record_key, 'REPLAYED' AS outcome, txn_id,
    (SELECT count(*) FROM firings f
        WHERE f.partition_no = r.partition_no + {_SECOND_PASS_OFFSET} AND f.offset_no = r.offset_no) AS alerts,
    (SELECT count(DISTINCT rule_name) FROM firings f WHERE f.txn_id = r.txn_id AND f.account_id IN {KNOWN_ACCOUNTS})
        AS notifications
FROM replays r
UNION ALL
SELECT if(topic = 'bank.transactions.v1', 'NEW', 'OLD'), partition_no, offset_no, record_key, 'DISCARDED',
    NULL, NULL, NULL
FROM {validated_transactions("'bank.transactions.v1', 'bank.transactions.v1.dlq'")} WHERE NOT well_formed
"""
