"""DuckDB reference SQL for the alert queries."""

from tellerwatch.plans.shared_sql import (
    CHANNEL,
    KNOWN_ACCOUNTS,
    LATEST_CHANGES,
    NOTIFIER_MARKERS,
    NOW,
    validated_alerts,
    validated_notifications,
    name_uuid,
    sorted_json,
    utc_day,
)

_IS_FIRST = (
    "row_number() OVER (PARTITION BY alert_id ORDER BY partition_no, offset_no) = 1"
)
_ALERTS = f"alerts AS (SELECT * FROM alert_deliveries QUALIFY {_IS_FIRST})"
_DELIVERIES = "deliveries AS (SELECT DISTINCT ON (partition_no, offset_no) * FROM alert_deliveries)"
_PUBLISHED = f"""events AS (
    SELECT doc ->> 'alert_id' AS alert_id, doc ->> 'channel' AS channel FROM {validated_notifications()} WHERE well_formed
)"""
_ALERT_FIELDS = """partition_no, offset_no, doc ->> 'alert_id' AS alert_id, doc ->> 'txn_id' AS txn_id,
    doc ->> 'account_id' AS account_id, doc ->> 'rule_name' AS rule_name, doc ->> 'severity' AS severity"""

_OUTCOMES = f"""judged AS (
    SELECT *,
        CASE
            WHEN alert_id IN {NOTIFIER_MARKERS} OR count(customer_id) OVER earlier > 0 THEN 'DUPLICATE'
            WHEN customer_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            ELSE 'INGESTED'
        END AS outcome
    FROM deliveries LEFT JOIN bank_accounts USING (account_id)
    WINDOW earlier AS (
        PARTITION BY alert_id ORDER BY partition_no, offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), outcomes AS (
    SELECT partition_no, offset_no, alert_id, outcome,
        CASE WHEN outcome = 'INGESTED' THEN customer_id END AS customer_id,
        CASE WHEN outcome = 'INGESTED' THEN {CHANNEL} END AS channel
    FROM judged
)"""

NOTIFIER_STREAM = f"""
WITH decoded AS (SELECT {_ALERT_FIELDS} FROM {validated_alerts()} WHERE well_formed)
SELECT alert_id, {name_uuid("'notification:' || alert_id")} AS notification_id, partition_no, offset_no, txn_id,
    account_id, rule_name, severity, customer_id, {CHANNEL} AS channel, 'SENT' AS status
FROM decoded JOIN bank_accounts USING (account_id)
WHERE alert_id NOT IN {NOTIFIER_MARKERS} QUALIFY {_IS_FIRST}
"""

ALERT_INGEST_BATCH = f"WITH {_DELIVERIES}, {_OUTCOMES} SELECT * FROM outcomes"

DLQ_ALERT_REINGEST = f"""
WITH letters AS {validated_alerts("'bank.fraud-alerts.v1.dlq'")},
deliveries AS (SELECT {_ALERT_FIELDS} FROM letters WHERE well_formed), {_OUTCOMES}
SELECT partition_no, offset_no, outcome, alert_id, customer_id, channel FROM outcomes
UNION ALL
SELECT partition_no, offset_no, 'STILL_BROKEN', NULL, NULL, NULL FROM letters WHERE NOT well_formed
"""

# Omit `partition_no` because partition assignment depends on Spark's hash function.
PUBLISHED_NOTIFICATION_CONTENT = f"""
SELECT alert_id, {name_uuid("'notification:' || alert_id")} AS notification_id, customer_id AS record_key,
    customer_id, {CHANNEL} AS channel, {NOW} AS created_at
FROM alert_deliveries JOIN bank_accounts USING (account_id)
WHERE alert_id NOT IN {NOTIFIER_MARKERS} QUALIFY {_IS_FIRST}
"""

UNKNOWN_ACCOUNT_RECOVERY = f"""
WITH {_ALERTS}, {LATEST_CHANGES}
SELECT alert_id, account_id, if(is_live, 'RECOVERED', 'STILL_UNKNOWN') AS outcome,
    CASE WHEN is_live THEN after_row.customer_id END AS customer_id, CASE WHEN is_live THEN {CHANNEL} END AS channel
FROM alerts LEFT JOIN latest_changes USING (account_id)
WHERE alert_id NOT IN {NOTIFIER_MARKERS}
    AND alert_id NOT IN (SELECT alert_id FROM alert_deliveries WHERE account_id IN {KNOWN_ACCOUNTS})
"""

ALERT_TABLE_LOAD = f"""
SELECT alert_id, txn_id, account_id, rule_name, severity, {sorted_json("details")} AS details_json, detected_at,
    {NOW} AS created_at
FROM alert_deliveries WHERE account_id IN {KNOWN_ACCOUNTS} QUALIFY {_IS_FIRST}
"""

ALERT_DEDUPE_STREAM = f"""
WITH {_ALERTS}, counts AS (
    SELECT alert_id, count(*) AS deliveries, count(DISTINCT (partition_no, offset_no)) AS positions
    FROM alert_deliveries GROUP BY alert_id
)
SELECT alert_id, partition_no, offset_no, txn_id, account_id, rule_name, severity, detected_at, deliveries, positions
FROM alerts JOIN counts USING (alert_id)
"""

UNPROCESSED_ALERTS = f"""
WITH {_ALERTS}, owed AS (
    SELECT unnest((SELECT list_distinct(list_append(list(consumer_group), 'notifier')) FROM processed_events))
        AS consumer_group, alert_id, partition_no, offset_no, severity, detected_at
    FROM alerts
)
SELECT * FROM owed WHERE (consumer_group, alert_id) NOT IN (SELECT (consumer_group, event_id) FROM processed_events)
"""

UNKNOWN_ACCOUNT_ALERTS = f"""
WITH {_DELIVERIES}
SELECT account_id, count(*) AS deliveries, count(DISTINCT alert_id) AS alerts,
    count(DISTINCT alert_id) FILTER (severity = 'HIGH') AS high_alerts,
    min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM deliveries WHERE account_id NOT IN {KNOWN_ACCOUNTS} GROUP BY account_id
"""

RECENT_ALERTS = f"""
WITH {_ALERTS}
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY detected_at DESC, alert_id))::INT AS recency,
    alert_id, txn_id, rule_name, severity, detected_at
FROM alerts QUALIFY recency <= 5
"""

DOUBLE_ALERTED_TRANSACTIONS = f"""
WITH {_ALERTS}
SELECT alert_id, txn_id, rule_name, account_id, first_value(alert_id) OVER same AS original_alert_id,
    epoch_us(detected_at) - epoch_us(first_value(detected_at) OVER same) AS gap_us
FROM alerts WINDOW same AS (PARTITION BY txn_id, rule_name ORDER BY detected_at, alert_id)
QUALIFY row_number() OVER same > 1
"""

ALERT_INGEST_DELAY = f"""
WITH {_ALERTS}, delays AS (
    SELECT {utc_day("detected_at")} AS detected_day, severity, epoch_us(processed_at) - epoch_us(detected_at) AS delay
    FROM alerts LEFT JOIN processed_events ON event_id = alert_id AND consumer_group = 'notifier'
)
SELECT detected_day, severity, count(delay) AS ingested, count(*) - count(delay) AS waiting,
    list(delay ORDER BY delay NULLS LAST)[(50 * ingested + 99) // 100] AS p50_us,
    list(delay ORDER BY delay NULLS LAST)[(99 * ingested + 99) // 100] AS p99_us, max(delay) AS max_us
FROM delays GROUP BY detected_day, severity
"""

ALERT_CONSTRAINT_VIOLATIONS = f"""
WITH {_DELIVERIES}, checked AS (
    SELECT *, [
        CASE WHEN NOT {_IS_FIRST} THEN 'PRIMARY_KEY' END,
        CASE WHEN account_id NOT IN {KNOWN_ACCOUNTS} THEN 'FOREIGN_KEY' END,
        CASE WHEN length(rule_name) > 64 THEN 'LENGTH' END,
        CASE WHEN severity NOT IN ('LOW', 'MEDIUM', 'HIGH') THEN 'ENUM' END
    ] AS violations
    FROM deliveries
)
SELECT partition_no, offset_no, unnest(list_filter(violations, lambda v: v IS NOT NULL)) AS violation, alert_id
FROM checked
"""

ALERT_ACCOUNT_AS_OF = f"""
WITH {_ALERTS}, states AS (
    SELECT account_id, seq, changed_at, op <> 'd' AND after_row IS NOT NULL AS present,
        CASE WHEN present THEN after_row.customer_id END AS customer,
        CASE WHEN present THEN after_row.status END AS status
    FROM account_changes
    UNION ALL
    SELECT account_id, NULL, TIMESTAMPTZ '-infinity', true, customer_id, status FROM bank_accounts
), past AS (
    SELECT alert_id, a.account_id, detected_at, present, customer, status
    FROM alerts a LEFT JOIN states s ON s.account_id = a.account_id AND changed_at <= detected_at
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC NULLS LAST) = 1
), today AS (
    SELECT account_id, customer AS customer_now FROM states
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT alert_id, account_id, detected_at, coalesce(present, false) AS existed, customer AS customer_then,
    status AS status_then, customer_now, coalesce(customer <> customer_now, false) AS holder_changed
FROM past LEFT JOIN today USING (account_id)
"""

_CHANNEL_COUNTS = """count(*) AS notifications, count(*) FILTER (channel = 'SMS') AS sms,
    count(*) FILTER (channel = 'PUSH') AS push, count(*) FILTER (channel = 'EMAIL') AS email"""

NOTIFICATION_COUNTS = f"""
WITH {_PUBLISHED}
SELECT alert_id, {_CHANNEL_COUNTS} FROM events GROUP BY alert_id
UNION ALL
SELECT 'ALL', {_CHANNEL_COUNTS} FROM events
"""

NOTIFICATION_RECONCILE = f"""
WITH {_PUBLISHED}, counts AS (SELECT alert_id, count(*) AS copies FROM events GROUP BY alert_id),
expected AS (SELECT event_id AS alert_id, processed_at FROM processed_events WHERE consumer_group = 'notifier')
SELECT alert_id,
    CASE WHEN processed_at IS NULL THEN 'UNEXPECTED' WHEN copies IS NULL THEN 'LOST' ELSE 'DUPLICATED' END AS finding,
    coalesce(copies, 0) AS published, processed_at
FROM expected FULL JOIN counts USING (alert_id) WHERE processed_at IS NULL OR copies IS DISTINCT FROM 1
"""
