"""DuckDB SQL fragments shared by the reference queries.

The reference queries favor easy verification over performance and share no code with the Spark jobs.
"""

NOW = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
SERVICES = "('txn-producer', 'fraud-detector', 'notifier')"
UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
CHANNEL = (
    "CASE severity WHEN 'HIGH' THEN 'SMS' WHEN 'MEDIUM' THEN 'PUSH' ELSE 'EMAIL' END"
)
NOTIFIER_MARKERS = (
    "(SELECT event_id FROM processed_events WHERE consumer_group = 'notifier')"
)
KNOWN_ACCOUNTS = "(SELECT account_id FROM bank_accounts)"
CONTAINER = (
    "CASE WHEN starts_with(container, '/') THEN container[2:] ELSE container END"
)
IS_ERROR_LINE = "regexp_matches(log_line, '(?i)error|exception|fatal')"

COMMITTED_OFFSETS = """positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
)"""

LATEST_CHANGES = """latest_changes AS (
    SELECT *, op <> 'd' AND after_row IS NOT NULL AS is_live FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
)"""


def utc_day(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def name_uuid(name: str) -> str:
    """Return SQL for the name-based (version 3) UUID of a string."""
    return f"""list_transform([md5({name})], lambda h:
        h[1:8] || '-' || h[9:12] || '-3' || h[14:16] || '-'
        || lower(hex(('0x' || h[17])::INT % 4 + 8)) || h[18:20] || '-' || h[21:32])[1]"""


def header_bytes(name: str) -> str:
    """Return SQL for the raw value of the last header with the given name."""
    return f"list_filter(headers, lambda h: h.key = '{name}')[-1].value"


def header_text(name: str) -> str:
    """Return SQL that decodes a header value as UTF-8, yielding NULL if it is invalid."""
    return f"try(decode({header_bytes(name)}))"


def parse_digits(string_expr: str, integer_type: str) -> str:
    """Return SQL that casts a digits-only string to `integer_type`, yielding NULL for other input."""
    return f"CASE WHEN regexp_full_match({string_expr}, '[0-9]+') THEN try_cast({string_expr} AS {integer_type}) END"


def sorted_json(map_expr: str) -> str:
    """Return SQL that serializes a map as compact JSON with sorted keys."""
    return f"to_json(map_from_entries(list_sort(map_entries({map_expr}))))::VARCHAR"


def arrival_counts(records: str, window_seconds: int = 60) -> str:
    """Build a subquery that computes a sliding `window_count` per non-null key, in arrival order.

    `forgotten_at` is the index of the arrival that evicts the record from the window.
    """
    return f"""(
        WITH arrivals AS (
            SELECT *, epoch_ms(record_ts) AS ms,
                row_number() OVER (PARTITION BY record_key ORDER BY partition_no, offset_no) AS arrival
            FROM {records} WHERE record_key IS NOT NULL
        ), lifetimes AS (
            SELECT a.record_key, a.arrival, min(b.arrival) AS forgotten_at
            FROM arrivals a LEFT JOIN arrivals b
                ON b.record_key = a.record_key AND b.arrival > a.arrival AND a.ms < b.ms - {window_seconds * 1000}
            GROUP BY ALL
        ), counts AS (
            SELECT a.record_key, a.arrival, count(*) AS window_count
            FROM arrivals a JOIN lifetimes l ON l.record_key = a.record_key AND l.arrival <= a.arrival
                AND a.arrival < coalesce(l.forgotten_at, 9223372036854775807)
            GROUP BY ALL
        )
        SELECT * FROM arrivals JOIN lifetimes USING (record_key, arrival) JOIN counts USING (record_key, arrival)
    )"""


def _text(pattern: str = "(?s).*") -> str:
    return f"json_type(doc, '$.@') = 'VARCHAR' AND regexp_full_match(doc ->> '$.@', '{pattern}')"


_IS_VALID_MONEY = """json_type(doc, '$.@') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND try_cast(doc ->> '$.@' AS DECIMAL(14, 2)) = try_cast(doc ->> '$.@' AS DECIMAL(38, 20))"""
_IS_VALID_MILLIS = """json_type(doc, '$.@') IN ('UBIGINT', 'BIGINT')
    AND try_cast(doc ->> '$.@' AS BIGINT) BETWEEN 0 AND 253402300799999"""
_IS_VALID_TEXT_MAP = """json_type(doc, '$.@') = 'OBJECT'
    AND len(list_filter(json_type(doc, '$.@.*'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0"""


def _validated_records(
    topics: str, required_fields: dict[str, str], optional_fields: dict[str, str]
) -> str:
    """Build a subquery that parses and validates the JSON payloads in `topics`.

    Adds the parsed object `doc`, the first missing and mistyped fields, and a `well_formed` flag.
    """

    def is_present_sql(name: str) -> str:
        return f"coalesce(json_type(doc, '$.{name}'), 'NULL') <> 'NULL'"

    missing_cases = " ".join(
        f"WHEN NOT {is_present_sql(name)} THEN '{name}'"
        for name in sorted(required_fields)
    )
    mistyped_cases = " ".join(
        f"WHEN {is_present_sql(name)} AND ({check.replace('@', name)}) IS NOT TRUE THEN '{name}'"
        for name, check in sorted({**required_fields, **optional_fields}.items())
    )
    return f"""(
        WITH texts AS (
            SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM topic_records WHERE topic IN ({topics})
        ), objects AS (
            SELECT *, CASE WHEN json_type(parsed) = 'OBJECT'
                AND len(json_keys(parsed)) = len(list_distinct(json_keys(parsed))) THEN parsed END AS doc
            FROM texts
        )
        SELECT *, CASE {missing_cases} END AS missing_field, CASE {mistyped_cases} END AS mistyped_field,
            missing_field IS NULL AND mistyped_field IS NULL AS well_formed
        FROM objects
    )"""


def validated_transactions(topics: str = "'bank.transactions.v1'") -> str:
    """Build a subquery that validates raw records against the transaction schema."""
    required_fields = {
        "txn_id": _text(UUID),
        "account_id": _text(UUID),
        "amount": _IS_VALID_MONEY,
        "currency": _text(),
        "type": _text("DEBIT|CREDIT|TRANSFER"),
        "channel": _text("ATM|POS|ONLINE|BRANCH"),
        "event_time": _IS_VALID_MILLIS,
    }
    return _validated_records(
        topics,
        required_fields,
        {"merchant_id": _text(), "metadata": _IS_VALID_TEXT_MAP, "geo_region": _text()},
    )


def validated_alerts(topics: str = "'bank.fraud-alerts.v1'") -> str:
    """Build a subquery that validates raw records against the alert schema."""
    required_fields = {
        "alert_id": _text(UUID),
        "txn_id": _text(UUID),
        "account_id": _text(UUID),
        "rule_name": _text(),
        "severity": _text("LOW|MEDIUM|HIGH"),
        "detected_at": _IS_VALID_MILLIS,
    }
    return _validated_records(topics, required_fields, {"details": _IS_VALID_TEXT_MAP})


def validated_notifications() -> str:
    """Build a subquery that validates the notification topic's records against their schema."""
    required_fields = {
        "notification_id": _text(UUID),
        "customer_id": _text(UUID),
        "alert_id": _text(UUID),
        "channel": _text("SMS|EMAIL|PUSH"),
        "created_at": _IS_VALID_MILLIS,
    }
    return _validated_records("'bank.notifications.v1'", required_fields, {})


def decoded_transactions(topics: str = "'bank.transactions.v1'") -> str:
    """Build a subquery that selects valid transactions with the fields used by the fraud rules."""
    return f"""(
        SELECT partition_no, offset_no, record_key, record_ts, doc ->> 'txn_id' AS txn_id,
            doc ->> 'account_id' AS account_id, try_cast(doc ->> 'amount' AS DECIMAL(14, 2)) AS amount,
            doc ->> 'channel' AS channel
        FROM {validated_transactions(topics)} WHERE well_formed
    )"""


def firings(records: str) -> str:
    """Build the `firings` CTE, with one row per record and triggered fraud rule."""
    columns = "partition_no, offset_no, record_key, record_ts, txn_id, account_id, amount, channel"
    return f"""firings AS (
        SELECT {columns}, 'AMOUNT_THRESHOLD' AS rule_name, if(amount > 20000, 'HIGH', 'MEDIUM') AS severity
        FROM {records} WHERE amount > 10000
        UNION ALL
        SELECT {columns}, 'VELOCITY_WINDOW', 'MEDIUM' FROM {arrival_counts(records)} WHERE window_count = 5
    )"""
