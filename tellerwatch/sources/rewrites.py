"""Table rewrites: retention, snapshots and compaction.

Stored data is never deleted. Superseded directories are moved to the table's hidden `_retired` directory, where they
are invisible to readers but can be restored. Swapping directories takes several renames, and reads fail until the last
one completes. If a job is interrupted mid-swap, rerun it to finish. DataFrames read before a rewrite must be
reloaded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.sources.files import NO_SUCCESS_MARKER_OPTIONS, HadoopPath
from tellerwatch.sources.tables import BASE_LABEL, SWAP_FOLDER, Table, new_label

RETIRED_FOLDER = "_retired"


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema.toNullable().toDDL())
    recover_interrupted_rewrite(table)
    return table.read_batches(_replace(table, table.labels(), df))


def compact(
    table: Table, merge: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact a table's small batches into one, optionally applying `merge` to drop superseded rows.

    The original batch labels are discarded, so the table's writer should have finished its last batch.
    """
    recover_interrupted_rewrite(table)
    labels = set(table.labels()) - table.labels_in_use()
    if len(labels) > 1:
        df = table.read_batches(*labels)
        _replace(table, labels, merge(df) if merge else df)


def expire(table: Table, is_expired: Column, cutoff_day: date) -> None:
    """Remove rows matching `is_expired` from a day-partitioned table. None of them may be later than `cutoff_day`.

    Later partitions are not scanned, and fully expired partitions are only renamed. Partially expired partitions are
    rewritten with their original file names and modification times, so a running stream does not reprocess them.
    The base data is immutable: its retained rows are stored if any of its rows expire, or if the table is new.
    """
    if not table.day_of:
        raise ValueError(f"{table.folder.path} is not partitioned by day")
    recover_interrupted_rewrite(table)
    is_retained = ~is_expired | is_expired.isNull()
    is_new = not table.folder.exists()
    if not is_new:
        _expire_days(
            table, table.read_files().where(F.col("day") <= cutoff_day), is_retained
        )
    base_df = table.base()
    if base_df is not None and (is_new or not base_df.where(is_expired).isEmpty()):
        table.append(base_df.where(is_retained), BASE_LABEL)


def recover_interrupted_rewrite(table: Table) -> None:
    """Complete any pending renames from an unfinished rewrite."""
    swap_dir = table.folder.child(SWAP_FOLDER)
    if not swap_dir.exists():
        return
    retired_dir = table.folder.child(f"{RETIRED_FOLDER}/{new_label()}")
    for name in swap_dir.names():
        target_dir = table.folder.child(unquote(name))
        replacement_dir = swap_dir.child(name)
        if target_dir.exists():
            target_dir.move_to(retired_dir.child(unquote(name)))
        if replacement_dir.names():
            replacement_dir.move_to(target_dir)
    swap_dir.move_to(retired_dir.child(SWAP_FOLDER))


def list_retired_folders(table: Table) -> list[str]:
    """Return the paths of directories retired by rewrites. No job reads them again."""
    retired_dir = table.folder.child(RETIRED_FOLDER)
    return [retired_dir.child(name).path for name in retired_dir.names()]


def _replace(table: Table, labels: Iterable[str], df: DataFrame) -> str:
    superseded_dirs = [table.batch(label) for label in labels]
    label = new_label()
    if not superseded_dirs:
        return table.append(df, label)
    with table.draft() as staging_dir:
        table.write(
            df, _get_replacement_path(table, staging_dir, table.batch(label)).path
        )
        _swap_folders(table, staging_dir, superseded_dirs)
    return label


def _expire_days(table: Table, df: DataFrame, is_retained: Column) -> None:
    stats_df = df.groupBy("batch", F.col("day").cast("string")).agg(
        F.every(is_retained).alias("whole"), F.some(is_retained)
    )
    affected_partitions = {
        (label, day): has_retained
        for label, day, _, has_retained in stats_df.where(~F.col("whole")).collect()
    }
    if not affected_partitions:
        return
    with table.draft() as staging_dir:
        if partially_expired := [
            partition
            for partition, has_retained in affected_partitions.items()
            if has_retained
        ]:
            _write_with_original_names(
                table, df.where(is_retained), partially_expired, staging_dir
            )
        _swap_folders(
            table,
            staging_dir,
            [
                table.batch(label).child(f"day={day}")
                for label, day in affected_partitions
            ],
        )
    retired_dir = table.folder.child(f"{RETIRED_FOLDER}/{new_label()}")
    for label in {label for label, _ in affected_partitions} - table.labels_in_use():
        if not any(name.startswith("day=") for name in table.batch(label).names()):
            table.batch(label).move_to(retired_dir.child(label))


def _write_with_original_names(
    table: Table,
    df: DataFrame,
    partitions: list[tuple[str, str]],
    staging_dir: HadoopPath,
) -> None:
    needs_rewrite = F.concat_ws("/", "batch", "day").isin(
        ["/".join(partition) for partition in partitions]
    )
    rewrite_df = df.where(needs_rewrite).withColumn(
        "file", F.col("_metadata.file_name")
    )
    partition_cols = ["batch", "day", "file"]
    with table.draft() as temp_dir:
        writer = rewrite_df.repartition(*partition_cols).write.options(
            **NO_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=0
        )
        writer.parquet(temp_dir.path, mode="append", partitionBy=partition_cols)
        for label, day in partitions:
            old_dir, new_dir = table.batch(label).child(f"day={day}"), temp_dir.child(
                f"batch={label}/day={day}"
            )
            for entry in new_dir.names():
                original_name, (part_file,) = (
                    entry.removeprefix("file="),
                    new_dir.child(entry).names(),
                )
                staged_file = _get_replacement_path(table, staging_dir, old_dir).child(
                    original_name
                )
                new_dir.child(f"{entry}/{part_file}").move_to(staged_file)
                staged_file.set_modified_ms(old_dir.child(original_name).modified_ms())


def _get_replacement_path(
    table: Table, staging_dir: HadoopPath, target_dir: HadoopPath
) -> HadoopPath:
    """Return the path under `staging_dir` that holds the replacement for `target_dir`."""
    return staging_dir.child(
        quote(target_dir.path.removeprefix(f"{table.folder.path}/"), safe="=")
    )


def _swap_folders(
    table: Table, staging_dir: HadoopPath, superseded_dirs: Iterable[HadoopPath]
) -> None:
    """Swap in the staged directories. A superseded directory whose replacement is empty is only retired."""
    for target_dir in superseded_dirs:
        _get_replacement_path(table, staging_dir, target_dir).make_folder()
    staging_dir.move_to(table.folder.child(SWAP_FOLDER))
    recover_interrupted_rewrite(table)
