"""DuckDB reference SQL for the load test queries."""

MESSAGE_LATENCIES = """
SELECT run_id, target_rate, message_id, min(ts) FILTER (outcome = 'SENT') AS sent_at,
    max(ts) FILTER (outcome = 'SENT') AS last_sent_at,
    epoch_us(min(ts) FILTER (outcome = 'CONSUMED')) - epoch_us(sent_at) AS latency_us
FROM load_probes GROUP BY run_id, target_rate, message_id
"""

STAGED_LOAD_REPORT = f"""
SELECT run_id, target_rate, count(*) AS sent, count(latency_us) AS measured,
    sent / nullif((epoch_us(max(last_sent_at)) - epoch_us(min(sent_at))) / 1e6, 0) AS throughput,
    list(latency_us ORDER BY latency_us NULLS LAST)[(99 * measured + 99) // 100] AS p99_us,
    max(latency_us) AS max_us, p99_us < 200000 AS meets_target
FROM ({MESSAGE_LATENCIES}) WHERE sent_at IS NOT NULL GROUP BY run_id, target_rate
"""

SEND_RUNNING_TOTALS = """
SELECT run_id, to_timestamp(floor(epoch(ts))) AS second_ts, count(*) FILTER (outcome = 'SENT') AS sent,
    count(*) FILTER (outcome = 'FAILED') AS failed, (sum(sent) OVER so_far)::BIGINT AS sent_total,
    (sum(failed) OVER so_far)::BIGINT AS failed_total
FROM (SELECT DISTINCT * FROM load_probes WHERE outcome IN ('SENT', 'FAILED'))
GROUP BY run_id, second_ts WINDOW so_far AS (PARTITION BY run_id ORDER BY second_ts)
"""

LOAD_DELIVERY_RECONCILE = """
WITH messages AS (
    SELECT run_id, target_rate, count(*) FILTER (outcome = 'SENT') > 0 AS was_sent,
        count(*) FILTER (outcome = 'CONSUMED') AS times_read
    FROM (SELECT DISTINCT * FROM load_probes) GROUP BY run_id, target_rate, message_id
)
SELECT run_id, target_rate, count(*) FILTER (was_sent) AS expected,
    count(*) FILTER (was_sent AND times_read = 1) AS delivered_once,
    count(*) FILTER (was_sent AND times_read = 0) AS lost, count(*) FILTER (was_sent AND times_read > 1) AS duplicated,
    count(*) FILTER (NOT was_sent AND times_read > 0) AS unexpected, lost = 0 AND duplicated = 0 AS passed
FROM messages GROUP BY run_id, target_rate
"""

LOAD_LATENCY_STREAM = f"""
SELECT run_id, target_rate, message_id, if(latency_us IS NULL, 'LOST', 'SLOW') AS finding, sent_at, latency_us
FROM ({MESSAGE_LATENCIES}) WHERE sent_at IS NOT NULL AND (latency_us IS NULL OR latency_us >= 200000)
"""

PRODUCER_STREAM = """
WITH sends AS (
    SELECT account_id, amount, if(record_ts < TIMESTAMPTZ '2025-02-15 00:00:00+00', 1, 2) AS sent_in,
        list_transform(map_entries(metadata), lambda e: strlen(e.key) + coalesce(strlen(e.value), 0)) AS sizes,
        coalesce(list_sum(sizes), 0) <= 512 AS fits
    FROM bank_txns
)
SELECT run_no, count(*) FILTER (fits) AS sent, count(*) FILTER (NOT fits) AS failed, sent AS stored_records,
    count(DISTINCT account_id) FILTER (fits) AS stored_keys, coalesce(sum(amount) FILTER (fits), 0) AS stored_amount
FROM (VALUES (1), (2)) runs(run_no) LEFT JOIN sends ON sent_in <= run_no GROUP BY run_no
"""
