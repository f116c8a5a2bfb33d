"""Tests for log parsing, retention, tailing and template mining. All log lines are synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import product

from pyspark.sql import functions as F

from tellerwatch.jobs.housekeeping import expire_logs
from tellerwatch.jobs.reports import export_error_tail
from tellerwatch.operators import logs
from tellerwatch.operators.log_templates import NO_MESSAGE, mine_templates
from tellerwatch.plans.logs import log_template_mining, worker_log_templates
from tellerwatch.sources import schemas
from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.tables import Table
from tests.builders import START, at, log_line
from tests.support import assert_same_rows, make_dataframe, rows_of, values_of


def create_log_df(spark, lines):
    return make_dataframe(
        spark,
        schemas.CONTAINER_LOG,
        (log_line(line, second) for second, line in enumerate(lines)),
    )


def test_extracts_only_top_level_strings_from_valid_json_objects(spark):
    expected_levels = {
        '{"level":"ERROR"}': "ERROR",
        ' {"level":"\\u0057ARN","x":1,"x":2} ': "WARN",
        '{"level":"30"}': "30",
        '{"level":"{}"}': "{}",
        '{"level":30}': None,
        '{"level":1e999}': None,
        '{"level":{"name":"ERROR"}}': None,
        '{"inner":{"level":"ERROR"}}': None,
        '{"Level":"ERROR"}': None,
        '{"level":"ERROR"} trailing': None,
        '{"level":"ERROR","cut":"sho': None,
        '[{"level":"ERROR"}]': None,
        "{'level':'ERROR'}": None,
        "": None,
        f'{{"{"k" * 50_001}":1,"level":"ERROR"}}': "ERROR",
        f'{{"message":{"[" * 1100}{"]" * 1100},"level":"30"}}': "30",
        f'{{"x":{"9" * 1100},"level":"30"}}': "30",
        f'{{"level":{"[" * 1100}"ERROR"{"]" * 1100}}}': None,
    }
    lines = create_log_df(spark, expected_levels)
    assert (
        dict(rows_of(logs.parse_log_lines(lines), "log_line", "level"))
        == expected_levels
    )
    assert values_of(logs.filter_service_errors(lines), "level") == [
        "ERROR",
        "ERROR",
        "WARN",
    ]


def test_embedded_timestamp_is_used_only_if_valid_rfc_3339(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    valid = {
        "2025-03-01T12:00:00Z": noon,
        "2025-03-01T12:00:00.999999999Z": noon + timedelta(microseconds=999_999),
        "2025-03-01T12:00:00-02:30": noon + timedelta(hours=2.5),
        "2025-03-01T12:00:00+23:00": noon - timedelta(hours=23),
    }
    invalid = [
        "2025-03-01T12:00:00",
        "2025-03-01 12:00:00Z",
        "2025-02-30T12:00:00Z",
        "2025-03-01T12:00Z",
        1740830400,
    ]
    parsed = logs.parse_log_lines(
        create_log_df(spark, [{"timestamp": text} for text in [*valid, *invalid]])
    )
    event_times = [
        log_ts if log_ts != ingest_ts else None
        for ingest_ts, log_ts in rows_of(parsed, "ts", "log_ts")
    ]
    assert event_times == [*valid.values(), *[None] * len(invalid)]


def test_retention_uses_event_time_and_is_idempotent(spark, tmp_path):
    parsed = logs.parse_log_lines(
        create_log_df(spark, ["on the edge", {"timestamp": "2025-03-09T01:59:59Z"}])
    )
    table = Table(
        spark, str(tmp_path), schemas.STRUCTURED_LOG, base=parsed, day_of="log_ts"
    )
    reports = [
        rows_of(expire_logs(table, START + timedelta(hours=168)), "kept", "expired")
        for _ in range(2)
    ]
    assert reports == [[(1, 1)], [(1, 0)]]
    assert values_of(table.read(), "log_line") == ["on the edge"]


def test_error_tail_export_writes_one_text_file_per_container(spark, tmp_path):
    rows = [log_line(f"Error {n}", n) for n in range(45)] + [
        log_line("fine"),
        log_line("FATAL", container="/job/é"),
    ]
    export_error_tail(
        make_dataframe(spark, schemas.CONTAINER_LOG, rows), f"{tmp_path}/tail", at(60)
    )
    files = sorted(
        file.read_text().splitlines() for file in tmp_path.glob("tail/*/*/*.txt")
    )
    assert files == [[f"Error {n}" for n in range(5, 45)], ["FATAL"]]


def test_templates_mask_numbers_and_variable_tokens_without_merging_distinct_messages(
    spark,
):
    names = ["ada", "bo", "cy", "di", "ed", "flo"]
    towns = ["Oslo", "Lima", "Kyiv", "Pune", "Graz"]
    stack_trace = "boom" + "\n\tat frame" * 3000
    lines = [
        *(f"user {name} signed in from {town}" for name, town in product(names, towns)),
        *(
            {
                "level": "ERROR",
                "message": f"lane {n} stalled for {n}.5 ms at 10.0.0.{n}:9092",
            }
            for n in range(7)
        ),
        *(
            f"[2025-03-01 12:00:0{n}.000] cache {verb}"
            for n, verb in enumerate(["opened", "opened", "closed"])
        ),
        "[2025-03-01 12:00:00.000] ERROR lane 9 stalled for 2 ms at 10.1.1.1:9092",
        '{"level":"INFO","mess',
        '{"level":"WA',
        f"{stack_trace} one",
        f"{stack_trace} two",
    ]
    normalized_trace = " ".join(stack_trace.split())
    assert rows_of(
        mine_templates(create_log_df(spark, lines)), "template", "lines", "error_lines"
    ) == [
        (NO_MESSAGE, 2, 0),
        (f"{normalized_trace} one", 1, 0),
        (f"{normalized_trace} two", 1, 0),
        ("cache closed", 1, 0),
        ("cache opened", 2, 0),
        ("lane <*> stalled for <*> ms at <*>", 8, 8),
        ("user <*> signed in from <*>", 30, 0),
    ]


def test_truncated_lines_keep_level_and_text_and_errors_with_shared_prefix_are_not_merged(
    spark,
):
    causes = [
        "disk is full",
        "peer went away",
        "lease has expired",
        "queue was purged",
        "clock jumped back",
    ]
    lines = [
        *(f"ERROR before logging was set up: {cause}" for cause in causes),
        '{"timestamp":"2025-03-01T12:00:00Z","level":"ERROR","logger_name":"app.Relay","threa',
        '{"level":"ERROR","message":"store refused write 7","stack":"at',
        {"level": "WARN", "message": "store refused write 8"},
        {"level": "error", "message": {"text": "nested"}},
    ]
    assert rows_of(
        mine_templates(create_log_df(spark, lines)), "template", "lines", "error_lines"
    ) == [
        (f'{NO_MESSAGE} "app.Relay"', 1, 1),
        (f'{NO_MESSAGE} "nested"', 1, 1),
        *((f"before logging was set up: {cause}", 1, 1) for cause in sorted(causes)),
        ("store refused write <*>", 2, 1),
    ]


def test_templates_cover_all_lines_with_low_cardinality(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    templates = log_template_mining(spark, data_dir)
    lines = read_table(spark, data_dir, "container_logs")
    assert_same_rows(
        templates.groupBy("service").agg(F.sum("lines").alias("count")),
        lines.groupBy("service").count(),
    )
    assert len(set(values_of(templates, "template"))) < lines.count() / 400


def test_messages_with_variable_words_cluster_by_log_statement(spark, data_root):
    templates = worker_log_templates(spark, str(data_root / "sf0.01"))
    line_counts = rows_of(
        templates.groupBy("template").agg(F.sum("lines").alias("lines")),
        "lines",
        "template",
    )[::-1]
    assert sum(count for count, _ in line_counts[:90]) >= 0.95 * sum(
        count for count, _ in line_counts
    )
    assert (
        line_counts[0][1]
        == "card check for <*> at terminal <*> failed because the disk filled"
    )
    assert not any("<*> <*> <*>" in template for _, template in line_counts[:90])
