"""Tests for strict payload decoding. All payloads are synthetic, and some are intentionally malformed."""

from decimal import Decimal

from pyspark.sql import functions as F

from tellerwatch.jobs.transactions import decode_transactions
from tellerwatch.session import session_settings
from tellerwatch.sources import kafka, payloads, schemas
from tests.builders import compact_json, record, transaction, transaction_document, uid
from tests.support import assert_same_rows, make_dataframe, rows_of, values_of

VALID_PAYLOAD = compact_json(transaction_document())
ACCEPTED = ("DEFAULTED", None)
UNREADABLE = ("UNREADABLE", None)
DEEPLY_NESTED_JSON = b"[" * 1100 + b"]" * 1100
OVERSIZED_KEY = "k" * 50_001


def payload_with_overrides(**overrides):
    return compact_json(transaction_document(**overrides))


def payload_with_amount(amount_json):
    return VALID_PAYLOAD.replace(b"50.25", amount_json)


def payload_with_extra_field(field_json):
    return VALID_PAYLOAD[:-1] + b"," + field_json + b"}"


DECODE_CASES = [
    (VALID_PAYLOAD, ACCEPTED),
    (payload_with_overrides(geo_region="north"), ("CURRENT", None)),
    (payload_with_overrides(geo_region=None, metadata=None), ACCEPTED),
    (payload_with_overrides(metadata={"a": None, "b": 'é"\\\n'}), ACCEPTED),
    (
        payload_with_overrides(metadata={f"key{n}": "\\" * 50 for n in range(3000)}),
        ACCEPTED,
    ),
    (payload_with_overrides(relay={"amount": "x", "channel": 1}), ACCEPTED),
    (payload_with_overrides(currency="", event_time=0), ACCEPTED),
    (payload_with_overrides(event_time=253_402_300_799_999), ACCEPTED),
    (b" \n" + VALID_PAYLOAD.replace(b'"amount"', b'"\\u0061mount"'), ACCEPTED),
    *[
        (payload_with_amount(text), ACCEPTED)
        for text in (b"-0", b"12.500", b"1.25e3", b"999999999999.99")
    ],
    *[
        (payload_with_amount(text), ACCEPTED)
        for text in (
            b"0e99999999999",
            b"1." + b"0" * 1100,
            b"1" + b"0" * 400 + b"e-400",
        )
    ],
    (payload_with_extra_field(b'"x":' + b"9" * 1100), ACCEPTED),
    (payload_with_extra_field(b'"x":' + b"[" * 1100 + b"]" * 1100), ACCEPTED),
    (payload_with_extra_field(b'"x":{"a":1,"a":2}'), ACCEPTED),
    *[
        (payload_with_extra_field(text), UNREADABLE)
        for text in (b'"x":1,"x":1', b'"x":1,"\\u0078":2', b"1:2", b'"x":1.', b'"x":-')
    ],
    *[
        (payload, UNREADABLE)
        for payload in (
            None,
            b"",
            b"null",
            b"not json",
            b"\xff" + VALID_PAYLOAD,
            b"[" + VALID_PAYLOAD + b"]",
        )
    ],
    *[
        (VALID_PAYLOAD + suffix, UNREADABLE)
        for suffix in (b"x", b"]", VALID_PAYLOAD, b"," + VALID_PAYLOAD, b",{}]")
    ],
    (VALID_PAYLOAD[:-1], UNREADABLE),
    (VALID_PAYLOAD.replace(b'"', b"'"), UNREADABLE),
    (VALID_PAYLOAD.replace(b"USD", b"U\xc3D"), UNREADABLE),
    (VALID_PAYLOAD.replace(b"USD", b"U\tD"), UNREADABLE),
    (payload_with_amount(b"NaN"), UNREADABLE),
    (payload_with_amount(b"050"), UNREADABLE),
    (payload_with_extra_field(b""), UNREADABLE),
    (payload_with_extra_field(b'"currency":"USD"'), UNREADABLE),
    (payload_with_extra_field(b'"metadata":{"a":"1","a":"1"}'), UNREADABLE),
    (b"{}", ("MISSING_FIELD", "account_id")),
    (payload_with_overrides(currency=None, amount="1"), ("MISSING_FIELD", "currency")),
    (VALID_PAYLOAD.replace(b'"amount"', b'"Amount"'), ("MISSING_FIELD", "amount")),
    *[
        (payload_with_amount(text), ("WRONG_TYPE", "amount"))
        for text in (
            b'"50.25"',
            b"true",
            b"[1]",
            b"1.005",
            b"1e12",
            b"1e-30",
            b"1e99999999",
            b"1.00000000000000000001",
        )
    ],
    *[
        (payload_with_amount(text), ("WRONG_TYPE", "amount"))
        for text in (
            b"1e-400",
            b"1.0000000000000000001e2",
            b"1." + b"0" * 29 + b"1",
            b"1e99999999999",
            b'"#1"',
        )
    ],
    *[
        (payload_with_overrides(event_time=ms), ("WRONG_TYPE", "event_time"))
        for ms in (-1, 1.5, "1", 253_402_300_800_000, 10**30)
    ],
    *[
        (payload_with_overrides(metadata=value), ("WRONG_TYPE", "metadata"))
        for value in ([], "x", {"a": 1}, {"a": {}})
    ],
    (payload_with_overrides(txn_id=uid(10).upper()), ("WRONG_TYPE", "txn_id")),
    (payload_with_overrides(txn_id=uid(1) + "\n"), ("WRONG_TYPE", "txn_id")),
    (payload_with_overrides(type="debit", currency=840), ("WRONG_TYPE", "currency")),
    (payload_with_overrides(geo_region=7), ("WRONG_TYPE", "geo_region")),
    (VALID_PAYLOAD.replace(b"null", DEEPLY_NESTED_JSON), ("WRONG_TYPE", "merchant_id")),
    (
        VALID_PAYLOAD.replace(b"null", b'{"amount":' * 1100 + b'"]}"' + b"}" * 1100),
        ("WRONG_TYPE", "merchant_id"),
    ),
    (
        payload_with_extra_field(b'"metadata":{"a":' + DEEPLY_NESTED_JSON + b"}"),
        ("WRONG_TYPE", "metadata"),
    ),
    (
        payload_with_extra_field(b'"x":' + DEEPLY_NESTED_JSON + b',"amount":99999'),
        UNREADABLE,
    ),
    (
        payload_with_extra_field(b'"x":' + DEEPLY_NESTED_JSON.replace(b"[]", b"[1,]")),
        UNREADABLE,
    ),
    (
        payload_with_extra_field(b'"x":' + DEEPLY_NESTED_JSON.replace(b"[]", b"[}")),
        UNREADABLE,
    ),
    (
        payload_with_extra_field(
            b'"x":' + b"[" * 50_000 + b"]" * 50_000 + b',"geo_region":"north"'
        ),
        ("CURRENT", None),
    ),
    (payload_with_overrides(metadata={OVERSIZED_KEY: "x"}), ACCEPTED),
    (payload_with_overrides(metadata={OVERSIZED_KEY: 1}), ("WRONG_TYPE", "metadata")),
    (
        payload_with_overrides(
            **{OVERSIZED_KEY: {OVERSIZED_KEY: 1}, OVERSIZED_KEY + "2": 2}
        ),
        ACCEPTED,
    ),
    (
        payload_with_extra_field(
            f'"{OVERSIZED_KEY}":1,"\\u006b{OVERSIZED_KEY[1:]}" :2'.encode()
        ),
        UNREADABLE,
    ),
    (
        payload_with_extra_field(
            f'"metadata":{{"{OVERSIZED_KEY}":"a","{OVERSIZED_KEY}":"a"}}'.encode()
        ),
        UNREADABLE,
    ),
    (payload_with_extra_field(f'"{OVERSIZED_KEY}\\x":1'.encode()), UNREADABLE),
]


def create_records_df(spark, payload_list):
    return make_dataframe(
        spark,
        schemas.RECORD,
        (record(n, payload) for n, payload in enumerate(payload_list)),
    )


def test_decode_reports_expected_status_and_bad_field(spark):
    decoded_df = payloads.decode(
        create_records_df(spark, [payload for payload, _ in DECODE_CASES]),
        payloads.TRANSACTION,
    )
    results = [
        row[1:] for row in rows_of(decoded_df, "offset_no", "status", "bad_field")
    ]
    assert [
        (case, result)
        for case, result in zip(DECODE_CASES, results, strict=True)
        if result != case[1]
    ] == []


def test_fast_path_matches_field_by_field_decoding(spark):
    def decode_with_suffix(suffix):
        records_df = create_records_df(
            spark, [payload + suffix for payload, _ in DECODE_CASES if payload]
        )
        return payloads.decode(records_df, payloads.TRANSACTION).drop(
            "payload", "metadata"
        )

    assert_same_rows(decode_with_suffix(b""), decode_with_suffix(b" "))


def assert_matches_full_decode(records_df, *columns):
    projected_df = payloads.decode_selected_columns(
        records_df, payloads.TRANSACTION, columns
    )
    assert projected_df.columns == [
        *records_df.columns,
        *columns,
        "status",
        "bad_field",
    ]
    assert_same_rows(
        projected_df,
        payloads.decode(records_df, payloads.TRANSACTION).select(projected_df.columns),
    )


def test_decode_selected_columns_validates_all_fields(spark):
    records_df = create_records_df(spark, [payload for payload, _ in DECODE_CASES])
    assert_matches_full_decode(records_df, "txn_id", "amount", "txn_type", "event_time")
    assert_matches_full_decode(records_df, "amount", "metadata")


def test_json_like_strings_are_not_parsed_as_fields(spark):
    texts = [
        "",
        ",",
        ":",
        "}",
        "{",
        ":null",
        "null",
        "amount",
        "geo_region",
        "merchant_id",
        "é😀",
        '","amount":1',
    ]
    maps = [
        {},
        *({text: text, "z": text} for text in texts),
        *(dict.fromkeys("abcdefghi"[:n], "x") for n in (8, 9)),
    ]
    valid = [
        payload_with_overrides(metadata=entries).replace(b'"merchant_id":null,', b"")
        for entries in maps
    ]
    valid += [
        payload_with_overrides(currency=text, merchant_id=text, geo_region=text)
        for text in texts
    ]
    duplicates = [
        ",".join(f'"{key}":"x"' for key in keys)
        for keys in ("aba", "abb", "abcdefga", "abcdefgha", ["", ""])
    ]
    invalid = [
        payload_with_extra_field(b'"metadata":{%s}' % entries.encode())
        for entries in (*duplicates, '"a":"x",', '"a":"\t"')
    ]
    records_df = create_records_df(spark, valid + invalid)
    assert_matches_full_decode(
        records_df, "amount", "currency", "channel", "merchant_id", "geo_region"
    )
    accepted_df = payloads.well_formed(
        payloads.decode_selected_columns(records_df, payloads.TRANSACTION, [])
    )
    assert values_of(accepted_df, "offset_no") == list(range(len(valid)))


def test_amounts_decode_exactly_in_any_numeric_notation(spark):
    texts = [
        "-0.05",
        "0.0500",
        "5E-2",
        "12e+2",
        "-99999999999999e-2",
        "0.000001e6",
        "-0.0",
    ]
    decoded_df = payloads.decode(
        create_records_df(
            spark, [payload_with_amount(f"{t} ".encode()) for t in texts]
        ),
        payloads.TRANSACTION,
    )
    assert rows_of(decoded_df, "offset_no", "amount") == list(
        enumerate(map(Decimal, texts))
    )


def test_oversized_metadata_keys_are_not_truncated(spark):
    metadata = {OVERSIZED_KEY: "a", f'é"{OVERSIZED_KEY}': None, "short": OVERSIZED_KEY}
    row = payloads.decode(
        create_records_df(spark, [payload_with_overrides(metadata=metadata)]),
        payloads.TRANSACTION,
    ).first()
    assert (row.metadata, row.amount) == (metadata, Decimal("50.25"))


def test_row_is_rejected_when_guard_evaluates_to_null(spark):
    decoded_df = payloads.decode(
        create_records_df(
            spark, [VALID_PAYLOAD, payload_with_overrides(merchant_id="M-1")]
        ),
        payloads.TRANSACTION,
    )
    result_df = payloads.apply_guards(
        decoded_df, {"known merchant": F.col("merchant_id").startswith("M-")}
    )
    assert rows_of(result_df, "offset_no", "status", "bad_field") == [
        (0, "REFUSED", "known merchant"),
        (1, *ACCEPTED),
    ]


def test_encode_decode_round_trip_preserves_all_fields(spark):
    rows = [
        transaction(
            0, 0.123, "12345.67", merchant_id="MERCH-42", metadata=[("source", "test")]
        ),
        transaction(
            1,
            amount="-999999999999.99",
            currency=' é😀"\\\n',
            merchant_id="",
            metadata=[("a", None)],
        ),
        transaction(2, amount="0", metadata=[]),
    ]
    columns = [field.column for field in payloads.TRANSACTION_V1]
    original_df = make_dataframe(spark, schemas.TRANSACTION, rows)
    encoded_df = original_df.select(
        payloads.encode(payloads.TRANSACTION_V1).alias("payload")
    )
    for decode in (payloads.decode, payloads.decode_trusted):
        decoded_df = decode(encoded_df, payloads.TRANSACTION)
        assert_same_rows(decoded_df.select(columns), original_df)
        assert set(values_of(decoded_df, "geo_region")) == {"unknown"}


def test_each_record_is_written_once_to_typed_table_or_quarantine(spark, tmp_path):
    records_df = create_records_df(
        spark, [payload_with_amount(b"1.25e3"), b"\x00\xff", None]
    )
    for _ in range(2):
        typed_df, quarantine_df = decode_transactions(records_df, str(tmp_path))
    assert rows_of(typed_df, "offset_no", "amount") == [(0, Decimal("1250.00"))]
    assert rows_of(quarantine_df, "offset_no", "record_key", "payload") == [
        (1, uid(1), b"\x00\xff"),
        (2, uid(1), None),
    ]


def test_transcode_converts_csv_to_json_and_preserves_unparseable_payloads(spark):
    fields = [
        payloads.Field("amount", payloads.MONEY),
        payloads.Field("type", payloads.TEXT, stored_as="txn_type"),
    ]
    parsed_col = F.from_csv(
        F.col("payload").cast("string"), "amount decimal(14,2), type string"
    )
    result_df = kafka.transcode(
        create_records_df(spark, [b"1.50,DEBIT", b"\x00?"]), fields, parsed_col
    )
    assert rows_of(result_df, "offset_no", "payload") == [
        (0, b'{"amount":1.50,"type":"DEBIT"}'),
        (1, b"\x00?"),
    ]


def test_records_round_trip_through_kafka_schema(spark):
    records_df = create_records_df(spark, [VALID_PAYLOAD])
    kafka_df = kafka.to_kafka(records_df)
    assert kafka_df.columns == ["topic", "key", "value", "headers"]
    metadata = {
        "partition": F.lit(0),
        "offset": F.lit(0).cast("long"),
        "timestamp": F.lit(records_df.first().record_ts),
    }
    assert_same_rows(
        kafka.from_kafka(
            kafka_df.withColumns({**metadata, "key": F.col("key").cast("binary")})
        ),
        records_df,
    )


def test_to_kafka_distributes_keys_across_tasks_and_preserves_per_key_order(spark):
    keys = [None, *map(str, range(20))]
    rows = [
        record(n % 210, b"%03d" % n, partition_no=n // 210, record_key=keys[n % 21])
        for n in range(420)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        output = kafka.to_kafka(
            make_dataframe(spark, schemas.RECORD, rows[::-1])
        ).select("key", "value", F.spark_partition_id())
        output = output.collect()
    assert len({task for key, _, task in output if key}) > 2
    for target_key in keys:
        values, tasks = zip(
            *((value, task) for key, value, task in output if key == target_key),
            strict=True,
        )
        assert (len(values), len(set(tasks)) > 1) == (20, target_key is None)
        assert target_key is None or list(values) == sorted(values)
