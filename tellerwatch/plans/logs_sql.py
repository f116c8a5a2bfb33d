"""DuckDB reference SQL for the log queries."""

from tellerwatch.plans.shared_sql import (
    CONTAINER,
    IS_ERROR_LINE,
    NOW,
    SERVICES,
    utc_day,
)

_RFC_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"


def _json_string_field(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


_STRUCTURED = f"""structured AS (
    SELECT site, {CONTAINER} AS container, service, log_stream, ts,
        coalesce(try_cast(CASE WHEN regexp_full_match(stamp, '{_RFC_3339}') THEN stamp END AS TIMESTAMPTZ), ts)
            AS log_ts,
        {_json_string_field("level")} AS level, {_json_string_field("logger_name")} AS logger, log_line, {_json_string_field("message")} AS message
    FROM (SELECT *, try_cast(log_line AS JSON) AS doc, {_json_string_field("timestamp")} AS stamp FROM container_logs)
)"""

LOG_INGEST_STREAM = f"WITH {_STRUCTURED} SELECT * EXCLUDE (message) FROM structured"

LOG_RETENTION = f"""
WITH {_STRUCTURED}, judged AS (SELECT *, log_ts < {NOW} - INTERVAL 168 HOURS AS gone FROM structured)
SELECT site, service, {utc_day("log_ts")} AS log_day, count(*) FILTER (NOT gone) AS kept,
    count(*) FILTER (gone) AS expired, coalesce(sum(strlen(log_line)) FILTER (NOT gone), 0)::BIGINT AS kept_bytes
FROM judged GROUP BY ALL
"""

SERVICE_ERRORS = f"""
WITH {_STRUCTURED}
SELECT site, service, container, log_ts, level, logger, message
FROM structured WHERE service IN {SERVICES} AND level IN ('ERROR', 'WARN')
"""

ERROR_TAIL = f"""
SELECT site, container, (row_number() OVER (PARTITION BY site, container ORDER BY ts DESC, log_line))::INT AS recency,
    ts, log_line
FROM (SELECT * REPLACE ({CONTAINER} AS container) FROM container_logs)
WHERE ts BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW} AND {IS_ERROR_LINE} QUALIFY recency <= 40
"""
