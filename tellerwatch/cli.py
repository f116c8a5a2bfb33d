"""The command line: run a query, or a job whose tables, topics and checkpoints stay in a store folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs.accounts import seed_accounts
from tellerwatch.jobs.archives import merge_archives
from tellerwatch.jobs.detection import backfill_alerts
from tellerwatch.jobs.housekeeping import expire_records
from tellerwatch.jobs.migration import migrate_topic
from tellerwatch.jobs.store import Store
from tellerwatch.jobs.store_reports import incident_report
from tellerwatch.jobs.transactions import publish_transactions
from tellerwatch.names import DETECTOR, PRODUCER, TRANSACTION_TOPIC
from tellerwatch.operators import velocity
from tellerwatch.operators.fraud_rules import DEFAULT_SETTINGS, DetectorSettings
from tellerwatch.operators.retention import STANDARD_POLICY
from tellerwatch.plans import catalog
from tellerwatch.session import build_session
from tellerwatch.sources import rewrites, schemas
from tellerwatch.sources.inputs import has_table, read_table, stream_table
from tellerwatch.sources.segments import BATCH_RECORDS
from tellerwatch.sources.tables import Table
from tellerwatch.streaming.detector import Detector, read_state
from tellerwatch.streaming.flow import Services
from tellerwatch.streaming.monitoring import AlertMonitor
from tellerwatch.streaming.operations import LogCollector
from tellerwatch.streaming.producer import MAX_METADATA_BYTES, Producer
from tellerwatch.streaming.runner import start_periodic_action

_REPORTS = {
    "totals": Store.totals,
    "lag": Store.lag,
    "dead-letters": Store.dead_letters,
    "state": lambda store: read_state(store.spark, store.checkpoint(DETECTOR)),
}


@dataclass(frozen=True)
class Workspace:
    """The input tables in `data`, which are only read, and the store's `folder`, which jobs write to."""

    spark: SparkSession
    data: str | None
    folder: str | None

    def table(self, name: str) -> DataFrame:
        """An input table."""
        return read_table(self.spark, self.data, name)

    def table_if_present(self, name: str) -> DataFrame | None:
        """An input table that a job can do without."""
        return (
            self.table(name)
            if self.data and has_table(self.spark, self.data, name)
            else None
        )

    def accounts(self) -> Table:
        """The store's account table, which continues the given one."""
        return Table(
            self.spark,
            f"{self.folder}/accounts",
            schemas.ACCOUNT,
            self.table_if_present("bank_accounts"),
        )

    def store(self) -> Store:
        """The store's topics, positions and ledger, which continue the archived ones."""
        archived = map(
            self.table_if_present,
            ("topic_records", "offset_commits", "processed_events"),
        )
        return Store(self.spark, self.folder, *archived)

    def logs(self, forget_after: timedelta | None = None) -> LogCollector:
        """The store's structured logs."""
        return LogCollector(self.spark, f"{self.folder}/logs", forget_after)

    def checkpoint(self, name: str) -> str:
        """Where a stream keeps its position."""
        return f"{self.folder}/checkpoints/{name}"


def query(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    _write_or_show(catalog()[args.name](workspace.spark, workspace.data), args)


def seed(workspace: Workspace, args: argparse.Namespace) -> None:
    """Insert the missing accounts of the fixed pool into the store's account table."""
    print(
        f"{seed_accounts(workspace.accounts(), args.pool_size, args.now).count()} accounts inserted"
    )


def publish(workspace: Workspace, args: argparse.Namespace) -> int:
    """Publish the decoded transactions to the store's transaction topic."""
    report = publish_transactions(
        workspace.table("bank_txns"), workspace.store().topics, args.label
    )
    print(f"{report.sent} sent, {report.failed} failed")
    return int(report.failed > 0)


def produce(workspace: Workspace, args: argparse.Namespace) -> None:
    """Publish the decoded transactions as a stream, each file once, and log the counters after every batch."""
    producer = Producer(
        workspace.store().topics,
        workspace.checkpoint(PRODUCER),
        args.max_metadata_bytes,
    )
    transactions = stream_table(
        workspace.spark, workspace.data, "bank_txns", args.max_files
    )
    counters = producer.run(transactions, every=args.every)
    print(f"{counters.sent} sent, {counters.failed} failed in all")


def restore(workspace: Workspace, args: argparse.Namespace) -> None:
    """Rebuild the velocity history from the decoded transactions, for a detector that has no checkpoint."""
    store = workspace.store()
    settings = _build_detector_settings(args)
    history = velocity.get_latest_timestamps(
        workspace.table("bank_txns"), settings.window_seconds, settings.limit
    )
    Detector(store.topics, store.checkpoint(DETECTOR), settings).restore(history)


def detect(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run the fraud detector over the raw transactions from its committed positions on."""
    _run_once_or_on_interval(workspace, args, _build_services(workspace, args).detect)


def notify(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run the notifier over the raw alerts from its committed positions on."""
    services = Services(
        workspace.store(),
        workspace.accounts().read,
        step_records=args.step_records,
        now=args.now,
    )
    _run_once_or_on_interval(workspace, args, services.notify)
    services.store.alerts.notifications().groupBy("channel").count().orderBy(
        "channel"
    ).show()


def catch_up(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run the detector and then the notifier until neither lags."""
    _run_once_or_on_interval(workspace, args, _build_services(workspace, args).catch_up)


def recover(workspace: Workspace, args: argparse.Namespace) -> None:
    """Catch up, replay the transaction dead letters that decode, discard the others, and reprocess."""
    services = _build_services(workspace, args)
    services.recover_from_poison()
    incident_report(services.store).groupBy("origin", "outcome").count().orderBy(
        "origin", "outcome"
    ).show()


def inspect(workspace: Workspace, args: argparse.Namespace) -> None:
    """Show a store's topic totals, consumer lag, dead letters or detector state, without changing it."""
    _write_or_show(_REPORTS[args.report](workspace.store()), args)


def backfill(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run the fraud rules over the decoded transactions, and store the alerts that are new."""
    path = f"{workspace.folder}/backfilled_alerts"
    alerts = backfill_alerts(
        workspace.table("bank_txns"), path, _build_detector_settings(args), now=args.now
    )
    alerts.groupBy("rule_name", "severity").count().orderBy(
        "rule_name", "severity"
    ).show()


def replay(workspace: Workspace, args: argparse.Namespace) -> int:
    """Send dead letters back. The exit code is 1 if any failed."""
    replayer = workspace.store().replay()
    result = replayer.run(
        args.topic,
        target=args.target,
        limit=args.limit,
        dry_run=args.dry_run,
        now=args.now,
    )
    result.summary().orderBy("topic").show(truncate=False)
    return int(result.has_failures)


def expire(workspace: Workspace, args: argparse.Namespace) -> None:
    """Apply retention to one topic or to the log table, and list the folders that are no longer needed."""
    now = args.now or datetime.now(timezone.utc)
    if args.logs:
        workspace.logs().expire(now).show(truncate=False)
        obsolete = workspace.logs().expired_folders()
    else:
        table = workspace.store().topics.table(args.topic)
        expire_records(table, STANDARD_POLICY, now).show(truncate=False)
        obsolete = rewrites.list_retired_folders(table)
    for folder in obsolete:
        print(f"obsolete: {folder}")


def compact(workspace: Workspace, args: argparse.Namespace) -> None:
    """Merge the small batches of the ledger and of the committed positions."""
    workspace.store().compact()


def migrate(workspace: Workspace, args: argparse.Namespace) -> None:
    """Copy a topic to a new one with another number of partitions, and carry a group's position over."""
    store = workspace.store()
    copies = migrate_topic(
        store.topics,
        store.commits,
        args.topic,
        args.target,
        args.partitions,
        args.group,
        args.now,
    )
    copies.groupBy("partition_no", "committed_offset").count().orderBy(
        "partition_no"
    ).show(args.partitions)


def merge(workspace: Workspace, args: argparse.Namespace) -> None:
    """Merge transaction tables of several schema versions into one of the newest, and quarantine the rest."""
    tables = {name: f"{workspace.data}/{name}.parquet" for name in args.tables}
    for rows in merge_archives(workspace.spark, tables, f"{workspace.folder}/archive"):
        rows.groupBy("source", "status").count().orderBy("source", "status").show(
            truncate=False
        )


def monitor(workspace: Workspace, args: argparse.Namespace) -> None:
    """Evaluate the alert rules over the metric samples."""
    alerts = AlertMonitor(workspace.spark, f"{workspace.folder}/monitoring")
    samples = stream_table(
        workspace.spark, workspace.data, "metric_samples", args.max_files
    )
    alerts.start(
        samples, workspace.checkpoint("monitor"), args.every
    ).awaitTermination()
    alerts.read().dropna(subset="fired_at").orderBy("fired_at", ascending=False).show(
        truncate=False
    )


def collect_logs(workspace: Workspace, args: argparse.Namespace) -> None:
    """Store container output as a structured log table."""
    lines = stream_table(
        workspace.spark, workspace.data, "container_logs", args.max_files
    )
    collector = workspace.logs(
        None if args.forget_hours is None else timedelta(hours=args.forget_hours)
    )
    collector.start(
        lines, workspace.checkpoint("collect-logs"), args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    shown, job, rules, detector, stream, ordered, unordered = groups
    shown.add_argument("--rows", type=int, default=50, help="most rows to show")
    shown.add_argument(
        "--out", help="new folder to write all rows to instead, as Parquet"
    )
    job.add_argument(
        "--store", required=True, help="folder for tables, topics and checkpoints"
    )
    job.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="time to use instead of the wall clock; UTC by default",
    )
    rules.add_argument(
        "--threshold",
        type=_amount,
        default=DEFAULT_SETTINGS.threshold,
        help="amount to alert above",
    )
    rules.add_argument(
        "--limit",
        type=int,
        default=DEFAULT_SETTINGS.limit,
        help="count within the window to alert at",
    )
    rules.add_argument(
        "--window-seconds", type=int, default=DEFAULT_SETTINGS.window_seconds
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop when caught up',
    )
    detector.add_argument(
        "--topic", default=TRANSACTION_TOPIC, help="topic of the raw transactions"
    )
    detector.add_argument(
        "--idle-hours",
        type=float,
        help="drop keys idle this long from the velocity history",
    )
    ordered.add_argument(
        "--step-records",
        type=int,
        default=BATCH_RECORDS,
        help="most records between two commits",
    )
    unordered.add_argument(
        "--max-files", type=int, help="most input files per micro-batch"
    )

    parser = argparse.ArgumentParser(prog="tellerwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--data", required=run is not inspect, help="folder of the input tables"
        )
        added.set_defaults(run=run)
        return added

    querying = command(query, shown)
    querying.add_argument("name", choices=catalog(), metavar="NAME")
    querying.set_defaults(store=None)
    command(seed, job).add_argument("--pool-size", type=int, default=200)
    command(publish, job).add_argument(
        "--label", help="name of this load; publishing it again sends nothing"
    )
    producing = command(produce, job, stream, unordered)
    producing.add_argument(
        "--max-metadata-bytes",
        type=int,
        default=MAX_METADATA_BYTES,
        help="larger sends fail",
    )
    command(restore, job, rules)
    command(detect, job, rules, detector, stream, ordered)
    command(notify, job, stream, ordered)
    command(catch_up, job, rules, detector, stream, ordered)
    command(recover, job, rules, detector, ordered)
    command(inspect, job, shown).add_argument("report", choices=_REPORTS)
    command(backfill, job, rules)
    replaying = command(replay, job)
    replaying.add_argument(
        "--topic", help="dead-letter topic to drain; all of them by default"
    )
    replaying.add_argument(
        "--target", help="topic to send to instead of each record's source"
    )
    replaying.add_argument("--limit", type=int, help="most records to take")
    replaying.add_argument("--dry-run", action="store_true", help="only count")
    expiring = command(expire, job).add_mutually_exclusive_group(required=True)
    expiring.add_argument("--topic")
    expiring.add_argument("--logs", action="store_true")
    command(compact, job)
    migrating = command(migrate, job)
    migrating.add_argument("--topic", default=TRANSACTION_TOPIC, help="topic to copy")
    migrating.add_argument("--target", required=True, help="new topic")
    migrating.add_argument(
        "--partitions", type=int, required=True, help="partitions of the new topic"
    )
    migrating.add_argument(
        "--group", default=DETECTOR, help="consumer group whose position moves along"
    )
    command(merge, job).add_argument(
        "tables", nargs="+", metavar="NAME", help="table in the data folder"
    )
    command(monitor, job, stream, unordered)
    collecting = command(collect_logs, job, stream, unordered)
    collecting.add_argument(
        "--forget-hours",
        type=float,
        help="drop files written this long ago from the table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(catalog().items()):
            print(f"{name:32}{function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tellerwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return args.run(Workspace(spark, args.data, args.store), args) or 0


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text!r}") from None


def _build_detector_settings(args: argparse.Namespace) -> DetectorSettings:
    return DetectorSettings(args.threshold, args.limit, args.window_seconds)


def _build_services(workspace: Workspace, args: argparse.Namespace) -> Services:
    idle = None if args.idle_hours is None else timedelta(hours=args.idle_hours)
    return Services(
        workspace.store(),
        workspace.accounts().read,
        _build_detector_settings(args),
        idle,
        args.step_records,
        args.now,
    )


def _run_once_or_on_interval(
    workspace: Workspace, args: argparse.Namespace, drain: Callable[[], int]
) -> None:
    if args.every:
        start_periodic_action(
            workspace.spark, drain, workspace.checkpoint(args.command), args.every
        ).awaitTermination()
    else:
        print(f"caught up in {drain()} steps")


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
