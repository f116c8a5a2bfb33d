"""DuckDB reference SQL for the transaction queries."""

from tellerwatch.plans.shared_sql import (
    CHANNEL,
    KNOWN_ACCOUNTS,
    NOTIFIER_MARKERS,
    COMMITTED_OFFSETS,
    arrival_counts,
    decoded_transactions,
    firings,
    validated_alerts,
    validated_transactions,
    name_uuid,
    utc_day,
)

_DECODED = f"decoded AS {decoded_transactions()}"

_EVENT_TIME_COUNTS = """(
    SELECT a.partition_no, a.offset_no, a.record_key, a.record_ts, count(*) AS window_count
    FROM bank_txns a JOIN bank_txns b ON b.record_key = a.record_key
        AND epoch_ms(b.record_ts) BETWEEN epoch_ms(a.record_ts) - 60000 AND epoch_ms(a.record_ts)
    WHERE (b.record_ts, b.partition_no, b.offset_no) <= (a.record_ts, a.partition_no, a.offset_no)
    GROUP BY ALL
)"""

_ALERT_ID = name_uuid("rule_name || ':' || txn_id")

AMOUNT_ALERTS = """
SELECT partition_no, offset_no, record_key, txn_id, account_id, 'AMOUNT_THRESHOLD' AS rule_name,
    if(amount > 20000, 'HIGH', 'MEDIUM') AS severity,
    '{"amount":"' || amount || '","channel":"' || channel || '","threshold":"10000"}' AS details_json
FROM bank_txns WHERE amount > 10000
"""

VELOCITY_COUNTS_BY_TIME = (
    f"SELECT *, window_count = 5 AS fires FROM {_EVENT_TIME_COUNTS}"
)

VELOCITY_COUNTS_BY_ARRIVAL = f"""
SELECT partition_no, offset_no, record_key, record_ts, window_count, window_count = 5 AS fires
FROM {arrival_counts("bank_txns")}
"""

VELOCITY_STATE_REBUILD = f"""
SELECT record_key, list(ms ORDER BY arrival) FILTER (forgotten_at IS NULL) AS history_ms,
    count(*) FILTER (forgotten_at IS NULL) AS history_size, max(window_count) AS peak_size, count(*) AS records
FROM {arrival_counts("bank_txns")} GROUP BY record_key
"""

VELOCITY_LATE_RECORD_IMPACT = f"""
SELECT partition_no, offset_no, live.record_key, txn_id, live.window_count AS arrival_count,
    backfill.window_count AS time_count, if(arrival_count = 5, 'LIVE_ONLY', 'BACKFILL_ONLY') AS effect
FROM {arrival_counts("bank_txns")} live JOIN {_EVENT_TIME_COUNTS} backfill USING (partition_no, offset_no)
WHERE (live.window_count = 5) <> (backfill.window_count = 5)
"""

VELOCITY_ALERTS_STREAM = f"""
SELECT partition_no, offset_no, record_key, txn_id, account_id, 'VELOCITY_WINDOW' AS rule_name, 'MEDIUM' AS severity,
    '{{"amount":"' || amount || '","burst_size":"5","channel":"' || channel || '","limit":"5","window_seconds":"60"}}'
        AS details_json
FROM {arrival_counts("bank_txns")} WHERE window_count = 5
"""

FRAUD_DETECTOR_STREAM = f"""
WITH {_DECODED}, {firings("decoded")}
SELECT partition_no, offset_no, rule_name, {_ALERT_ID} AS alert_id, record_key, txn_id, account_id, severity,
    amount, channel
FROM firings
"""

# Shift archive partition numbers below the live topic's so a single (partition, offset) ordering covers both inputs.
DETECTOR_RESTORE_STREAM = f"""
WITH {_DECODED}, both_inputs AS (
    SELECT partition_no - 4294967296 AS partition_no, offset_no, record_key, record_ts, false AS is_live FROM bank_txns
    UNION ALL
    SELECT partition_no, offset_no, record_key, record_ts, true FROM decoded
)
SELECT record_key, list_sort(max(ms, 5) FILTER (forgotten_at IS NULL)) AS latest_ms,
    count(*) FILTER (is_live AND window_count = 5) AS velocity_alerts
FROM {arrival_counts("both_inputs")} GROUP BY record_key
"""

FRAUD_DETECTOR_BACKFILL = f"""
WITH {firings("bank_txns")}
SELECT rule_name, txn_id, {_ALERT_ID} AS alert_id, account_id, severity, amount, record_ts, partition_no, offset_no,
    count(*) OVER (PARTITION BY rule_name, txn_id) AS firings
FROM firings QUALIFY row_number() OVER (PARTITION BY rule_name, txn_id ORDER BY partition_no, offset_no) = 1
"""

TRANSACTIONS_TO_NOTIFICATIONS = f"""
WITH {_DECODED}, {firings("decoded")}, notified AS (
    SELECT rule_name, severity, customer_id FROM firings JOIN bank_accounts USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY rule_name, txn_id ORDER BY partition_no, offset_no) = 1
)
SELECT rule_name, severity, {CHANNEL} AS channel, count(*) AS notifications, count(DISTINCT customer_id) AS customers
FROM notified GROUP BY ALL
"""

# Omit the committed offsets because they depend on how the new alerts are hash-partitioned.
DRAINED_BACKLOG_COUNTS = f"""
WITH {COMMITTED_OFFSETS}, {_DECODED}, {firings("decoded")}, subscribed AS (
    SELECT 'fraud-detector' AS consumer_group, topic, partition_no, offset_no, well_formed, doc
    FROM {validated_transactions()}
    UNION ALL
    SELECT 'notifier', topic, partition_no, offset_no, well_formed, doc FROM {validated_alerts()}
), records AS (
    SELECT *, coalesce(offset_no >= next_offset, true) AS unread
    FROM subscribed LEFT JOIN positions USING (consumer_group, topic, partition_no)
), effects AS (
    SELECT 'fraud-detector' AS consumer_group, partition_no, offset_no, count(*) AS emitted FROM firings GROUP BY ALL
    UNION ALL
    SELECT consumer_group, partition_no, offset_no, 1 FROM records
    WHERE consumer_group = 'notifier' AND unread AND well_formed
        AND (doc ->> 'alert_id') NOT IN {NOTIFIER_MARKERS} AND (doc ->> 'account_id') IN {KNOWN_ACCOUNTS}
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'alert_id' ORDER BY partition_no, offset_no) = 1
)
SELECT consumer_group, topic, partition_no, next_offset AS start_offset, count(*) FILTER (unread) AS backlog,
    count(*) FILTER (unread AND NOT well_formed) AS dead_letters,
    coalesce(sum(emitted) FILTER (unread), 0)::BIGINT AS emitted, 0::BIGINT AS offset_lag
FROM records LEFT JOIN effects USING (consumer_group, partition_no, offset_no) GROUP BY ALL
"""

_COUNTS_PER_WINDOW = " UNION ALL ".join(
    f"SELECT {seconds} AS seconds, window_count, account_id FROM {arrival_counts('bank_txns', seconds)}"
    for seconds in (30, 60, 300)
)

RULE_SETTING_SWEEP = f"""
SELECT 'AMOUNT_THRESHOLD' AS rule_name, threshold, 0 AS window_seconds, count(account_id) AS alerts,
    count(DISTINCT account_id) AS accounts
FROM (SELECT unnest([2500, 5000, 10000, 20000]) AS threshold) LEFT JOIN bank_txns ON amount > threshold
GROUP BY threshold
UNION ALL
SELECT 'VELOCITY_WINDOW', threshold, window_seconds, count(account_id), count(DISTINCT account_id)
FROM (SELECT threshold, unnest([30, 60, 300]) AS window_seconds FROM (SELECT unnest([3, 5, 10]) AS threshold))
LEFT JOIN ({_COUNTS_PER_WINDOW}) ON seconds = window_seconds AND window_count = threshold
GROUP BY threshold, window_seconds
"""

RULE_LABEL_EVALUATION = f"""
WITH judged AS (
    SELECT t.confirmed_fraud AS fraud, t.amount > 10000 AS large, coalesce(c.window_count = 5, false) AS fast
    FROM bank_txns t LEFT JOIN {arrival_counts("bank_txns")} c USING (partition_no, offset_no)
), verdicts AS (
    SELECT unnest(['AMOUNT_THRESHOLD', 'VELOCITY_WINDOW', 'EITHER']) AS rule_name,
        unnest([large, fast, large OR fast]) AS fired, fraud
    FROM (SELECT * FROM judged UNION ALL SELECT NULL, NULL, NULL)
)
SELECT rule_name, count(*) FILTER (fired AND fraud) AS true_pos, count(*) FILTER (fired AND NOT fraud) AS false_pos,
    count(*) FILTER (NOT fired AND fraud) AS false_neg, count(*) FILTER (NOT fired AND NOT fraud) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_share,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_share
FROM verdicts GROUP BY rule_name
"""

REPEATED_TRANSACTIONS = """
SELECT txn_id, count(*) AS copies, min(partition_no) AS first_partition,
    first(offset_no ORDER BY partition_no, offset_no) AS first_offset,
    epoch_ms(max(record_ts)) - epoch_ms(min(record_ts)) AS spread_ms,
    count(DISTINCT (account_id, amount, currency, txn_type, channel, merchant_id, event_time)) > 1 AS conflicting
FROM bank_txns GROUP BY txn_id HAVING count(*) > 1
"""

HOT_RECORD_KEYS = f"""
SELECT {utc_day("record_ts")} AS record_day, record_key,
    (sum(count(*)) OVER (PARTITION BY record_day))::BIGINT AS day_records, count(*) AS approx_records
FROM bank_txns WHERE record_key IS NOT NULL GROUP BY record_day, record_key
QUALIFY approx_records * 50 > day_records
"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE flagged AS (
    SELECT DISTINCT account_id, customer_id, merchant_id, {utc_day("record_ts")} AS paid_on
    FROM bank_txns LEFT JOIN bank_accounts USING (account_id) WHERE amount > 10000
), links AS (
    SELECT a.account_id AS here, b.account_id AS there FROM flagged a JOIN flagged b USING (customer_id)
    UNION
    SELECT a.account_id, b.account_id FROM flagged a JOIN flagged b USING (merchant_id, paid_on)
), reachable AS (
    SELECT account_id, account_id AS other FROM flagged
    UNION
    SELECT account_id, there FROM reachable JOIN links ON here = other
)
SELECT account_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY account_id
"""
