"""Define and evaluate alert rules on metrics.

An *episode* is a run of consecutive steps in which a rule's condition is true; a false or missing step ends
it. The alert is pending from the start of the episode and fires once the rule's hold duration has elapsed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import eq, gt, lt, ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import first_match
from tellerwatch.functions.times import plus_seconds
from tellerwatch.names import NOTIFIER
from tellerwatch.operators import metrics
from tellerwatch.operators.runs import find_maximal_runs
from tellerwatch.operators.series import (
    STEP_SECONDS,
    Selector,
    label,
    readings,
    select_samples,
    step_start,
)

ALERT_KEYS = ["site", "alert_name", "series"]


@dataclass(frozen=True)
class Gauge:
    """A signal from one selector, evaluated per series or aggregated with `combined` per site and `by` labels."""

    selector: Selector
    combined: Callable[[str], Column] | None = None
    by: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[Selector, ...]:
        """The selectors for this signal's input series."""
        return (self.selector,)


@dataclass(frozen=True)
class DerivedSignal:
    """A signal derived from the samples of each step. `compute` returns site, series, step and value."""

    compute: Callable[[DataFrame], DataFrame]
    inputs: tuple[Selector, ...]


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires once `compare(signal, threshold)` has been true for `hold_seconds`."""

    name: str
    signal: Gauge | DerivedSignal
    compare: Callable[[Column, float], Column]
    threshold: float
    hold_seconds: int
    severity: str


# The platform's twelve rules: name, signal, comparison, threshold, hold duration in seconds and severity.
CLUSTER_RULES = (
    AlertRule(
        "KafkaExporterTargetDown",
        Gauge(metrics.UP.having("job", "kafka-exporter")),
        eq,
        0,
        60,
        "critical",
    ),
    AlertRule(
        "KafkaBrokerCountBelowExpected", Gauge(metrics.BROKERS), lt, 3, 60, "critical"
    ),
    AlertRule(
        "KafkaPartitionIsrBelowMinIsr",
        Gauge(metrics.IN_SYNC_REPLICAS),
        lt,
        2,
        120,
        "warning",
    ),
    AlertRule(
        "KafkaOfflinePartitions",
        Gauge(metrics.OFFLINE_PARTITIONS, F.sum),
        gt,
        0,
        60,
        "critical",
    ),
    AlertRule(
        "NoActiveController",
        Gauge(metrics.ACTIVE_CONTROLLERS, F.max),
        ne,
        1,
        60,
        "critical",
    ),
    AlertRule(
        "KafkaClusterUnderReplicatedPartitions",
        Gauge(metrics.UNDER_REPLICATED, F.sum),
        gt,
        0,
        120,
        "warning",
    ),
)
LAG_RULES = (
    AlertRule(
        "ConsumerLagHigh",
        Gauge(metrics.GROUP_LAG, F.sum, ("consumergroup",)),
        gt,
        1000,
        300,
        "warning",
    ),
    AlertRule(
        "NotifierRecordsLag",
        Gauge(metrics.CLIENT_LAG.having("job", NOTIFIER)),
        gt,
        500,
        300,
        "warning",
    ),
)
DISK_RULES = (
    AlertRule(
        "NodeDiskAlmostFull",
        DerivedSignal(metrics.disk_usage, metrics.DISK_INPUTS),
        gt,
        metrics.DISK_ALERT_THRESHOLD,
        300,
        "critical",
    ),
)
CERTIFICATE_RULES = (
    AlertRule(
        "CertExpiringSoon",
        Gauge(metrics.CERTIFICATE_SECONDS_LEFT),
        lt,
        1_209_600,
        0,
        "warning",
    ),
    AlertRule(
        "CertExpired", Gauge(metrics.CERTIFICATE_SECONDS_LEFT), lt, 0, 0, "critical"
    ),
)
BACKLOG_RULES = (
    AlertRule(
        "DlqBacklog",
        DerivedSignal(metrics.dead_letter_depth, metrics.BACKLOG_INPUTS),
        gt,
        0,
        1800,
        "warning",
    ),
)
STANDARD_RULES = (
    *CLUSTER_RULES,
    *LAG_RULES,
    *DISK_RULES,
    *CERTIFICATE_RULES,
    *BACKLOG_RULES,
)


def deduplicate_rules(rules: Sequence[AlertRule]) -> list[AlertRule]:
    """Remove duplicate rules. Raises `ValueError` if there are no rules or different rules share a name."""
    unique_rules = list(dict.fromkeys(rules))
    if not unique_rules or len({rule.name for rule in unique_rules}) < len(
        unique_rules
    ):
        raise ValueError(
            "a rule set needs at least one rule, and one definition per name"
        )
    return unique_rules


def evaluate_alert_rules(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Evaluate `rules` and return all episodes, both pending and fired."""
    return enrich_episodes(
        find_maximal_runs(find_breaches(samples, rules), ALERT_KEYS), rules
    )


def find_breaches(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return each (site, alert_name, series, step) where a rule's condition is true. All gauges share one scan."""
    rules = deduplicate_rules(rules)
    breach_dfs = [
        rule.signal.compute(samples)
        .where(rule.compare(F.col("value"), rule.threshold))
        .withColumn("alert_name", F.lit(rule.name))
        for rule in rules
        if isinstance(rule.signal, DerivedSignal)
    ]
    if gauge_rules := [rule for rule in rules if isinstance(rule.signal, Gauge)]:
        breach_dfs.append(_find_gauge_breaches(samples, gauge_rules))
    return reduce(
        DataFrame.unionByName, (df.select(*ALERT_KEYS, "step") for df in breach_dfs)
    )


def enrich_episodes(episodes: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add severity and timestamps to episodes. `fired_at` is null for episodes that have not fired."""
    severity = first_match(
        (F.col("alert_name") == rule.name, rule.severity) for rule in rules
    )
    hold_seconds = first_match(
        (F.col("alert_name") == rule.name, rule.hold_seconds) for rule in rules
    )
    started_at = step_start("first_step")
    ended_at = step_start("last_step")
    fires_at = plus_seconds(started_at, hold_seconds)
    return episodes.select(
        *ALERT_KEYS,
        started_at.alias("started_at"),
        severity.alias("severity"),
        F.when(fires_at <= ended_at, fires_at).alias("fired_at"),
        ended_at.alias("ended_at"),
    )


def summarize_episodes(episodes: DataFrame) -> DataFrame:
    """Count fired and pending-only episodes and compute total and longest firing duration per site and rule."""
    firing_seconds = (
        F.unix_seconds("ended_at") + STEP_SECONDS - F.unix_seconds("fired_at")
    )
    return episodes.groupBy("site", "alert_name", "severity").agg(
        F.count("fired_at").alias("fired"),
        F.count_if(F.col("fired_at").isNull()).alias("only_pending"),
        F.zeroifnull(F.sum(firing_seconds)).alias("firing_seconds"),
        F.max(firing_seconds).alias("longest_firing_seconds"),
    )


def _find_gauge_breaches(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Find gauge breaches by tagging each sample with every matching rule and its aggregation `group`, if any."""

    def build_rule_tag(rule: AlertRule) -> Column:
        gauge = rule.signal
        label_pairs = [
            F.concat(F.lit(f"{name}="), label(name)) for name in sorted(gauge.by)
        ]
        group = (
            F.concat_ws(",", *label_pairs)
            if gauge.combined
            else F.lit(None).cast("string")
        )
        return F.when(
            gauge.selector.matches(),
            F.struct(F.lit(rule.name).alias("alert_name"), group.alias("group")),
        )

    def build_breach_case(rule: AlertRule) -> tuple[Column, Column]:
        value = (rule.signal.combined or F.max)("value")
        return F.col("alert_name") == rule.name, rule.compare(value, rule.threshold)

    selectors = [rule.signal.selector for rule in rules]
    tagged = select_samples(samples, selectors).select(
        "*", F.inline(F.array(*map(build_rule_tag, rules)))
    )
    return (
        readings(
            tagged.dropna(subset="alert_name"),
            selectors,
            alert_name=F.col("alert_name"),
            group=F.col("group"),
        )
        .groupBy(
            "site", "alert_name", F.coalesce("group", "series").alias("series"), "step"
        )
        .agg(first_match(map(build_breach_case, rules)).alias("is_breached"))
        .where("is_breached")
    )
