"""DuckDB reference SQL for the metric queries. `step` is the step's start time in epoch seconds."""

from tellerwatch.plans.shared_sql import CONTAINER, IS_ERROR_LINE, SERVICES

_LABELS = "job instance topic partition consumergroup area le mountpoint fstype alertname alertstate severity".split()
_LABEL_COLUMNS = ", ".join(
    f"coalesce(labels['{name}'], '') AS \"{name}\"" for name in _LABELS
)

_READINGS = f"""readings AS (
    SELECT metric, site, ts, sample_value AS v, {_LABEL_COLUMNS},
        floor(epoch_us(ts) / 15000000)::BIGINT * 15 AS step,
        coalesce(array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ','
        ), '') AS series
    FROM metric_samples WHERE isfinite(sample_value)
    QUALIFY row_number() OVER (PARTITION BY metric, site, series, step ORDER BY ts DESC, v DESC) = 1
)"""

_DISK_USAGE_CTE = """disks AS (
    SELECT site, series, step, 1 - a.v / nullif(s.v, 0) AS used
    FROM readings a JOIN readings s USING (site, series, step)
    WHERE a.metric = 'node_filesystem_avail_bytes' AND s.metric = 'node_filesystem_size_bytes'
        AND a.mountpoint = '/' AND a.fstype NOT IN ('tmpfs', 'overlay', 'shm', 'squashfs')
)"""

_DLQ_DEPTHS = """depths AS (
    SELECT site, topic, step, sum(depth) AS depth, count(*) AS partition_count
    FROM (
        SELECT site, topic, step, max(c.v) - max(o.v) AS depth
        FROM readings c JOIN readings o USING (site, topic, "partition", step)
        WHERE c.metric = 'kafka_topic_partition_current_offset' AND o.metric = 'kafka_topic_partition_oldest_offset'
            AND ends_with(topic, '.dlq') AND length(topic) > 4
        GROUP BY site, topic, "partition", step
    ) GROUP BY ALL
)"""

_FIRING = """firing AS (SELECT * FROM readings WHERE metric = 'ALERTS' AND alertstate = 'firing'), episodes AS (
    SELECT site, alertname, severity, min(step) AS first_step, max(step) AS last_step
    FROM (
        SELECT *, step - 15 * dense_rank() OVER (PARTITION BY site, alertname, severity ORDER BY step) AS island
        FROM firing
    ) GROUP BY site, alertname, severity, island
)"""

_NOTIFIER_HEAP = (
    "metric = 'jvm_memory_used_bytes' AND job = 'notifier' AND area = 'heap'"
)
_NOTIFIER_LAG = "metric = 'kafka_consumergroup_lag' AND consumergroup = 'notifier'"


def _rates(condition: str, window_steps: int) -> str:
    return f"""increases AS (
        SELECT *, lag(step) OVER in_order AS from_step, lag(ts) OVER in_order AS from_ts,
            v < lag(v) OVER in_order AS is_reset, if(is_reset, v, v - lag(v) OVER in_order) AS increase
        FROM readings WHERE {condition} WINDOW in_order AS (PARTITION BY metric, site, series ORDER BY step)
    ), rates AS (
        SELECT metric, site, series, r.step, r.job, r.topic, r.le,
            sum(i.increase) / ((epoch_us(r.ts) - min(epoch_us(i.from_ts))) / 1e6) AS rate,
            count(*) FILTER (i.is_reset) AS resets
        FROM increases r JOIN increases i USING (metric, site, series)
        WHERE i.step <= r.step AND i.from_step >= r.step - {15 * (window_steps - 1)}
        GROUP BY metric, site, series, r.step, r.job, r.topic, r.le, r.ts
    )"""


def _alert_episodes_sql(*rules: tuple[str, int, str, str]) -> str:
    """Build a query that groups consecutive rule breaches into alert episodes.

    Each rule is (name, pending period in seconds, severity, query returning site, series and step).
    """
    breaches = " UNION ALL ".join(
        f"SELECT '{name}' AS alert_name, {pending_seconds} AS hold, '{severity}' AS severity, * FROM ({query})"
        for name, pending_seconds, severity, query in rules
    )
    return f"""
    WITH {_READINGS}, {_DISK_USAGE_CTE}, {_DLQ_DEPTHS}, islands AS (
        SELECT *, step - 15 * row_number() OVER (PARTITION BY site, alert_name, series ORDER BY step) AS island
        FROM ({breaches})
    )
    SELECT site, alert_name, series, to_timestamp(min(step)) AS started_at, severity,
        CASE WHEN min(step) + hold <= max(step) THEN to_timestamp(min(step) + hold) END AS fired_at,
        to_timestamp(max(step)) AS ended_at
    FROM islands GROUP BY site, alert_name, series, severity, hold, island
    """


def _per_series_rule_sql(metric: str, condition: str) -> str:
    return f"SELECT site, series, step FROM readings WHERE metric = '{metric}' AND {condition}"


def _per_site_rule_sql(metric: str, condition: str, series_expr: str = "''") -> str:
    return f"""SELECT site, {series_expr} AS series, step FROM readings WHERE metric = '{metric}'
        GROUP BY 1, 2, 3 HAVING {condition}"""


_CONTROLLER = "kafka_server_kafkacontroller"
_PARTITION = "kafka_topic_partition"
_CLUSTER_RULES = (
    (
        "KafkaExporterTargetDown",
        60,
        "critical",
        _per_series_rule_sql("up", "job = 'kafka-exporter' AND v = 0"),
    ),
    (
        "KafkaBrokerCountBelowExpected",
        60,
        "critical",
        _per_series_rule_sql("kafka_brokers", "v < 3"),
    ),
    (
        "KafkaPartitionIsrBelowMinIsr",
        120,
        "warning",
        _per_series_rule_sql(f"{_PARTITION}_in_sync_replica", "v < 2"),
    ),
    (
        "KafkaOfflinePartitions",
        60,
        "critical",
        _per_site_rule_sql(f"{_CONTROLLER}_offlinepartitionscount", "sum(v) > 0"),
    ),
    (
        "NoActiveController",
        60,
        "critical",
        _per_site_rule_sql(f"{_CONTROLLER}_activecontrollercount", "max(v) <> 1"),
    ),
    (
        "KafkaClusterUnderReplicatedPartitions",
        120,
        "warning",
        _per_site_rule_sql(f"{_PARTITION}_under_replicated_partition", "sum(v) > 0"),
    ),
)
_LAG_RULES = (
    (
        "ConsumerLagHigh",
        300,
        "warning",
        _per_site_rule_sql(
            "kafka_consumergroup_lag",
            "sum(v) > 1000",
            "'consumergroup=' || consumergroup",
        ),
    ),
    (
        "NotifierRecordsLag",
        300,
        "warning",
        _per_series_rule_sql(
            "kafka_consumer_fetch_manager_records_lag", "job = 'notifier' AND v > 500"
        ),
    ),
)
_CERTIFICATE_RULES = (
    (
        "CertExpiringSoon",
        0,
        "warning",
        _per_series_rule_sql("cert_expiry_seconds", "v < 1209600"),
    ),
    (
        "CertExpired",
        0,
        "critical",
        _per_series_rule_sql("cert_expiry_seconds", "v < 0"),
    ),
)
_DISK_RULE = (
    "NodeDiskAlmostFull",
    300,
    "critical",
    "SELECT site, series, step FROM disks WHERE used > 0.70",
)
_BACKLOG_RULE = (
    "DlqBacklog",
    1800,
    "warning",
    "SELECT site, 'topic=' || topic AS series, step FROM depths WHERE depth > 0",
)

BROKER_HEALTH_ALERTS = _alert_episodes_sql(*_CLUSTER_RULES)
CONSUMER_LAG_ALERTS = _alert_episodes_sql(*_LAG_RULES)
CERTIFICATE_ALERTS = _alert_episodes_sql(*_CERTIFICATE_RULES)
DISK_FULL_ALERTS = _alert_episodes_sql(_DISK_RULE)
DLQ_BACKLOG_ALERTS = _alert_episodes_sql(_BACKLOG_RULE)

_ALL_EPISODES = _alert_episodes_sql(
    *_CLUSTER_RULES, *_LAG_RULES, *_CERTIFICATE_RULES, _DISK_RULE, _BACKLOG_RULE
)

MONITORING_RULES_STREAM = f"SELECT * FROM ({_ALL_EPISODES}) WHERE fired_at IS NOT NULL"

ALERT_RULE_SUMMARY = f"""
SELECT site, alert_name, severity, count(fired_at) AS fired, count(*) - fired AS only_pending,
    coalesce(sum(seconds), 0)::BIGINT AS firing_seconds, max(seconds)::BIGINT AS longest_firing_seconds
FROM (SELECT *, epoch(ended_at) - epoch(fired_at) + 15 AS seconds FROM ({_ALL_EPISODES}))
GROUP BY site, alert_name, severity
"""

_SEND_COUNTERS = "metric IN ('transactions_sent_total', 'transactions_failed_total')"
_OFFSETS = "metric = 'kafka_topic_partition_current_offset'"

CLUSTER_OVERVIEW = f"""
WITH {_READINGS}, {_rates(f"{_SEND_COUNTERS} OR {_OFFSETS}", 4)}, panels AS (
    SELECT site, step, 'brokers' AS panel, '' AS item, max(v) AS panel_value
    FROM readings WHERE metric = 'kafka_brokers' GROUP BY site, step
    UNION ALL
    SELECT site, step, 'under_replicated', '', sum(v)
    FROM readings WHERE metric = 'kafka_topic_partition_under_replicated_partition' GROUP BY site, step
    UNION ALL
    SELECT site, step, 'group_lag', consumergroup, sum(v)
    FROM readings WHERE metric = 'kafka_consumergroup_lag' GROUP BY site, step, consumergroup
    UNION ALL
    SELECT site, step, 'heap_bytes', job, sum(v)
    FROM readings WHERE metric = 'jvm_memory_used_bytes' AND area = 'heap' GROUP BY site, step, job
    UNION ALL
    SELECT site, step, 'produced_per_minute', topic, 60 * sum(rate)
    FROM rates WHERE {_OFFSETS} GROUP BY site, step, topic
    UNION ALL
    SELECT site, step, split_part(metric, '_', 2) || '_per_minute', '', 60 * sum(rate)
    FROM rates WHERE {_SEND_COUNTERS} GROUP BY site, step, metric
)
SELECT site, to_timestamp(step) AS step_ts, panel, item, panel_value FROM panels
"""

CONSUMER_GROUP_OVERVIEW = f"""
WITH {_READINGS}, sizes AS (
    SELECT site, step, consumergroup, max(v) AS members
    FROM readings WHERE metric = 'kafka_consumergroup_members' GROUP BY ALL
)
SELECT site, to_timestamp(step) AS step_ts, consumergroup AS consumer_group, topic, v AS worst_lag,
    "partition" AS worst_partition, sum(v) OVER (PARTITION BY site, step, consumergroup) AS group_lag, members
FROM readings LEFT JOIN sizes USING (site, step, consumergroup) WHERE metric = 'kafka_consumergroup_lag'
QUALIFY row_number() OVER (PARTITION BY site, step, consumergroup, topic ORDER BY v DESC, "partition") = 1
"""

SERVICE_GAUGES = f"""
WITH {_READINGS}
SELECT site, metric, series, to_timestamp(step) AS step_ts, if(metric = 'process_cpu_usage', v * 100, v) AS gauge_value
FROM readings
WHERE metric = 'jvm_memory_used_bytes' AND area = 'heap'
    OR metric = 'process_cpu_usage' AND job IN {SERVICES}
    OR metric = 'kafka_consumer_fetch_manager_records_lag_max' AND job IN ('notifier', 'fraud-detector')
"""

COUNTER_RATES = f"""
WITH {_READINGS},
{_rates(f"{_SEND_COUNTERS} OR metric = 'http_server_requests_seconds_count' AND job IN {SERVICES}", 4)}
SELECT site, metric, series, to_timestamp(step) AS step_ts, rate AS per_second, rate * 60 AS per_minute,
    resets::INT AS resets
FROM rates
"""

TOPIC_RATES_STREAM = f"""
WITH {_READINGS}, {_rates(_OFFSETS, 4)}
SELECT site, topic, to_timestamp(step) AS step_ts, sum(rate) AS per_second, 60 * sum(rate) AS per_minute,
    count(*) AS rated_series
FROM rates GROUP BY site, topic, step
"""

HTTP_LATENCY_P99 = f"""
WITH {_READINGS}, {_rates(f"metric = 'http_server_requests_seconds_bucket' AND job IN {SERVICES}", 20)},
levels AS (
    SELECT site, job, step, bound, max(sum(rate)) OVER (PARTITION BY site, job, step ORDER BY bound) AS level
    FROM (SELECT *, if(le = '+Inf', 'infinity'::DOUBLE, try_cast(le AS DOUBLE)) AS bound FROM rates)
    WHERE le = '+Inf' OR isfinite(bound) GROUP BY site, job, step, bound
), ladders AS (
    SELECT site, job, step, list(bound ORDER BY bound) AS bounds, list(level ORDER BY bound) AS heights,
        0.99 * max(level) FILTER (isinf(bound)) AS wanted
    FROM levels GROUP BY ALL
), found AS (
    SELECT *, list_position(list_transform(heights, lambda h: h >= wanted * (1 - 1e-9)), true) AS i,
        coalesce(bounds[i - 1], 0) AS low, coalesce(heights[i - 1], 0) AS below
    FROM ladders
)
SELECT site, job, to_timestamp(step) AS step_ts,
    CASE
        WHEN wanted IS NULL OR wanted <= 0 OR len(bounds) = 1 THEN NULL
        WHEN isinf(bounds[i]) THEN low
        ELSE low + (bounds[i] - low) * (wanted - below) / (heights[i] - below)
    END AS p99_seconds
FROM found
"""

REBALANCE_STORMS = f"""
WITH {_READINGS}, memberships AS (
    SELECT site, consumergroup, step // 300 * 300 AS slot, max(v) AS members,
        members <> lag(members) OVER (PARTITION BY site, consumergroup ORDER BY step) AS changed
    FROM readings WHERE metric = 'kafka_consumergroup_members' GROUP BY site, consumergroup, step
), peaks AS (
    SELECT site, consumergroup, step // 300 * 300 AS slot, max(total) AS peak_lag
    FROM (
        SELECT site, consumergroup, step, sum(v) AS total
        FROM readings WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL
    ) GROUP BY ALL
)
SELECT site, consumergroup AS consumer_group, to_timestamp(slot) AS window_start,
    count(*) FILTER (changed) AS member_changes, min(members) AS min_members, max(members) AS max_members, peak_lag
FROM memberships LEFT JOIN peaks USING (site, consumergroup, slot)
GROUP BY site, consumergroup, slot, peak_lag HAVING member_changes >= 3
"""

DISK_USAGE = f"""
WITH {_READINGS}, {_DISK_USAGE_CTE} SELECT site, series, to_timestamp(step) AS step_ts, used AS used_share FROM disks
"""

DLQ_BACKLOG_DEPTH = f"""
WITH {_READINGS}, {_DLQ_DEPTHS} SELECT site, topic, to_timestamp(step) AS step_ts, depth, partition_count FROM depths
"""

FIRING_ALERT_COUNTS = f"""
WITH {_READINGS}, {_FIRING}
SELECT site, to_timestamp(step) AS step_ts, alertname AS alert_name, count(*) AS firing_series FROM firing GROUP BY ALL
"""

ALERT_NOTICE_SCHEDULE = f"""
WITH {_READINGS}, {_FIRING}, notices AS (
    SELECT *, unnest(generate_series(first_step + 30, last_step, if(severity = 'critical', 3600, 14400))) AS step
    FROM episodes
)
SELECT site, alertname AS alert_name, severity, to_timestamp(first_step) AS started_at,
    (row_number() OVER (PARTITION BY site, alertname, severity, first_step ORDER BY step))::INT AS notice_no,
    to_timestamp(step) AS due_at, string_agg(DISTINCT instance, ',' ORDER BY instance) AS instances
FROM notices JOIN firing USING (site, alertname, severity, step) GROUP BY site, alertname, severity, first_step, step
"""

INCIDENT_ERROR_CONTEXT = f"""
WITH {_READINGS}, {_FIRING}, errors AS (
    SELECT site, {CONTAINER} AS source, epoch_us(ts) AS micros FROM container_logs WHERE {IS_ERROR_LINE}
), counts AS (
    SELECT e.*, source, count(source) AS lines
    FROM episodes e LEFT JOIN errors l
        ON l.site = e.site AND micros >= (first_step - 300) * 1000000 AND micros < (last_step + 15) * 1000000
    GROUP BY ALL
)
SELECT site, alertname AS alert_name, severity, to_timestamp(first_step) AS started_at,
    to_timestamp(last_step) AS ended_at, sum(lines)::BIGINT AS error_lines,
    first(source ORDER BY lines DESC, source) AS top_container
FROM counts GROUP BY site, alertname, severity, first_step, last_step
"""

DISK_FULL_FORECAST = f"""
WITH {_READINGS}, {_DISK_USAGE_CTE}, fits AS (
    SELECT site, series, regr_slope(used, hours) AS slope,
        regr_intercept(used, hours) + slope * max(hours) AS fitted_share
    FROM (SELECT *, (step - min(step) OVER (PARTITION BY site, series)) / 3600 AS hours FROM disks WHERE used NOT NULL)
    GROUP BY site, series HAVING count(*) >= 2
)
SELECT site, series, if(abs(slope) < 1e-9, 0, slope) AS slope_per_hour, fitted_share,
    CASE WHEN fitted_share >= 0.70 THEN 0 WHEN slope_per_hour > 0 THEN (0.70 - fitted_share) / slope END AS hours_left
FROM fits
"""

SOAK_DRIFT_REPORT = f"""
WITH {_READINGS}, warm AS (
    SELECT *, step - min(step) OVER (PARTITION BY site, metric, series) AS seconds FROM readings
    WHERE {_NOTIFIER_HEAP} OR metric = 'broker_log_size_bytes' OR {_NOTIFIER_LAG} QUALIFY seconds >= 300
)
SELECT site, metric, series, count(*) AS readings, first(v ORDER BY step) AS first_reading,
    last(v ORDER BY step) AS last_reading,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT v) = 1 OR abs(regr_slope(v, seconds / 3600)) < 1e-9 THEN 0
        ELSE regr_slope(v, seconds / 3600)
    END AS slope_per_hour
FROM warm GROUP BY site, metric, series
"""

SOAK_SAMPLES_EXPORT = f"""
WITH {_READINGS}
SELECT site, to_timestamp(step) AS step_ts,
    round_even(sum(v) FILTER ({_NOTIFIER_HEAP}) / 1048576, 0) AS notifier_heap_mb,
    round_even(max(v) FILTER (metric = 'broker_log_size_bytes') / 1073741824 * 100, 0) / 100 AS broker_log_gb,
    coalesce(sum(v) FILTER ({_NOTIFIER_LAG}), 0) AS notifier_lag
FROM readings WHERE step % 300 = 0 GROUP BY site, step
"""
