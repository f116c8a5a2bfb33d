"""Tests for metric readings, rates, quantiles, alert episodes and notifications on synthetic time series."""

from dataclasses import replace

import numpy as np
import pytest

from tellerwatch.jobs.reports import export_soak_samples
from tellerwatch.operators import alerting, series, trends
from tellerwatch.operators.metrics import BROKER_LOG_SIZE, GROUP_LAG
from tellerwatch.operators.series import Selector
from tellerwatch.sources import schemas
from tests.builders import at, samples
from tests.support import make_dataframe, rows_of, values_of

BROKER_RULE = alerting.CLUSTER_RULES[1]
MIDNIGHT_STEP = 22 * 240


@pytest.fixture
def scraped(spark):
    return lambda *batches: make_dataframe(
        spark, schemas.METRIC_SAMPLE, [sample for batch in batches for sample in batch]
    )


def test_reading_is_latest_finite_sample_regardless_of_label_order(scraped):
    (sample,) = samples("m", [9], a1="x", a="y")
    later = {**sample, "ts": at(5), "labels": sample["labels"][::-1]}
    non_finite = [
        {**sample, "ts": at(14), "sample_value": value}
        for value in (None, float("nan"), float("inf"))
    ]
    rows = [
        sample,
        {**later, "sample_value": 1.0},
        {**later, "sample_value": 2.0},
        *non_finite,
    ]
    assert rows_of(
        series.readings(scraped(rows), [Selector("m")]), "series", "value"
    ) == [("a=y,a1=x", 2.0)]


def test_selectors_match_full_label_values_and_treat_missing_labels_as_empty(scraped):
    labelled = [
        samples("m", [n], job=job) for n, job in enumerate(["api", "api-canary", "API"])
    ]
    df = scraped(*labelled, samples("m", [3]))
    expected_by_selector = {
        Selector("m").having("job", "api", ""): [0, 3],
        Selector("m").excluding("job", "api"): [1, 2, 3],
        Selector("m").matching("job", "a.i|canary"): [0],
    }
    for selector, expected in expected_by_selector.items():
        assert (
            values_of(series.select_samples(df, [selector]), "sample_value") == expected
        )


@pytest.mark.parametrize("first_step", [0, MIDNIGHT_STEP - 3])
def test_counter_rates_handle_resets_short_gaps_and_day_boundaries(scraped, first_step):
    counter = samples(
        "m", [100, 130, 15, 45, None, 105, 135, None, None, None, 900], first_step
    )
    rates = series.counter_rates(series.readings(scraped(counter), [Selector("m")]), 60)
    actual = [row[1:] for row in rows_of(rates, "step", "per_second", "resets")]
    assert actual == [(2.0, 0), (1.5, 1), (75 / 45, 1), (2.0, 0), (2.0, 0)]


def test_alert_fires_after_pending_period_and_resets_on_false_or_missing_step(scraped):
    brokers = samples("kafka_brokers", [2, 2, 2, 2, 3, 2, 2, None, 2, 2, 2, 2, 2])
    episodes = alerting.evaluate_alert_rules(
        scraped(brokers), [BROKER_RULE, replace(BROKER_RULE)]
    )
    assert rows_of(episodes, "started_at", "fired_at", "ended_at") == [
        (at(0), None, at(45)),
        (at(75), None, at(90)),
        (at(120), at(180), at(180)),
    ]


def test_alert_episode_can_span_multiple_days(scraped):
    steps = 2 * 24 * 240
    episodes = alerting.evaluate_alert_rules(
        scraped(samples("kafka_brokers", [2, 3, *[2] * steps, 3, 2])), [BROKER_RULE]
    )
    spans = [(0, 0), (2, steps + 1), (steps + 3, steps + 3)]
    assert rows_of(episodes, "started_at", "ended_at") == [
        (at(15 * first), at(15 * last)) for first, last in spans
    ]


def test_conflicting_rules_with_same_name_are_rejected():
    with pytest.raises(ValueError, match="one definition per name"):
        alerting.deduplicate_rules([BROKER_RULE, replace(BROKER_RULE, threshold=2)])


def test_disk_forecast_extrapolates_trend(scraped):
    def make_disk(device, available_bytes):
        labels = {"device": device, "mountpoint": "/"}
        sizes = samples(
            "node_filesystem_size_bytes", [2400] * len(available_bytes), **labels
        )
        return sizes + samples("node_filesystem_avail_bytes", available_bytes, **labels)

    disks = [
        make_disk("a", [1202, 1201, 1200]),
        make_disk("b", [9, 9]),
        make_disk("c", [2000, 2001]),
        make_disk("d", [5]),
    ]
    forecast = [
        row[1]
        for row in rows_of(
            trends.disk_forecast(scraped(*disks)), "series", "hours_left"
        )
    ]
    assert forecast == [pytest.approx(2.0), 0.0, None]


def test_soak_export_writes_csv_with_utc_timestamps_and_na_for_nulls(scraped, tmp_path):
    heap = samples("jvm_memory_used_bytes", [2.5 * 2**20], job="notifier", area="heap")
    sites = ["east", "NA", "", ' a,"b"\r\n']
    result = export_soak_samples(
        scraped([{**heap[0], "site": site} for site in sites]), f"{tmp_path}/soak"
    )
    assert rows_of(result) == [(site, at(0), 2.0, None, 0.0) for site in sorted(sites)]
    lines = [
        line
        for file in tmp_path.glob("soak/*.csv")
        for line in file.read_text().splitlines()
    ]
    assert lines[0] == "site,step_ts,notifier_heap_mb,broker_log_gb,notifier_lag"
    assert "east,2025-03-09T02:00:00Z,2.0,NA,0.0" in lines


def test_multi_day_drift_is_computed_without_window_functions(scraped):
    sizes = (
        1e9 + 50 * np.arange(12_000) + np.random.default_rng(1).normal(0, 1e4, 12_000)
    )
    drift = trends.soak_drift(scraped(samples(BROKER_LOG_SIZE.metric, sizes)))
    slope = np.polyfit(np.arange(20, 12_000) / 240, sizes[20:], 1)[0]
    assert rows_of(drift.drop(*series.SERIES_KEYS)) == [
        (11_980, sizes[20], sizes[-1], pytest.approx(slope, rel=1e-9))
    ]
    assert "Window" not in drift._jdf.queryExecution().executedPlan().toString()
