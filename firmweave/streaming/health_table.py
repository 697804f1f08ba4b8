"""Per-minute host health table, appended to by a stream and compacted by day independently of it.

Each batch writes a directory in every day partition it changes, so one batch per minute produces 1,440 per day.
Compaction merges them into a few sorted files, and is versioned with the id of the first batch it may not include. A
day's current rows therefore come from its latest compaction plus all batches from that id onward, such as those with
late requests. Nothing is deleted here; superseded directories are left to the retention policy.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmweave.sources.folders import CommitLog, glob_paths, read_folders
from firmweave.streaming.live_tables import current_rows

KEY_COLUMNS = ["host", "minute_start"]
HEALTH_CHANGES_SCHEMA = """
    host string, minute_start timestamp_ntz, requests bigint, successes bigint, success_rate double, action string,
    batch_id int"""


def append_health(changed: DataFrame, batch_id: int, output_dir: str) -> None:
    """Append a batch's changed minutes. Replaying a batch does not affect the table's current rows."""
    partition_cols = {"day": col("minute_start").cast("date"), "batch": lit(batch_id)}
    changed = changed.withColumns({"batch_id": lit(batch_id), **partition_cols})
    changed.write.mode("append").partitionBy(*partition_cols).parquet(
        f"{output_dir}/host_health.parquet"
    )


def host_health(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest row for each host and minute.

    Safe to call while the stream is running. Only days with uncompacted batches are shuffled.
    """
    compacted_paths, batch_paths = _list_current_partitions(spark, output_dir)
    compacted_df = read_folders(
        spark,
        [path for day, path in compacted_paths.items() if day not in batch_paths],
        HEALTH_CHANGES_SCHEMA,
    )
    return compacted_df.drop("batch_id").union(
        _merge_batches(spark, compacted_paths, batch_paths)
    )


def compact_health_table(
    spark: SparkSession, output_dir: str, min_batches: int = 1, caught_up: bool = False
) -> None:
    """Atomically compact the days with at least ``min_batches`` uncompacted batches.

    Safe to run concurrently with the stream and its readers. The latest batch may be partially written, so it is
    skipped unless ``caught_up`` indicates that the stream has processed all input and stopped.

    Raises:
        ConcurrentCommit: If another writer commits the same compaction first.
    """
    compaction_log = CommitLog(spark, f"{output_dir}/compacted_health")
    latest_batch_id = max(
        (batch_id for _, batch_id, _ in _list_batch_partitions(spark, output_dir)),
        default=-1,
    )
    cutoff_batch_id = latest_batch_id + 1 if caught_up else latest_batch_id
    # Earlier batches were complete by the time the latest was listed, so this second listing has all their partitions.
    compacted_paths, batch_paths = _list_current_partitions(
        spark, output_dir, before=cutoff_batch_id
    )
    paths_to_compact = {
        day: paths for day, paths in batch_paths.items() if len(paths) >= min_batches
    }
    if not paths_to_compact or compaction_log.note(cutoff_batch_id):
        return
    merged_df = _merge_batches(spark, compacted_paths, paths_to_compact).withColumns(
        {"batch_id": lit(cutoff_batch_id - 1), "day": col("minute_start").cast("date")}
    )
    with compaction_log.commit(cutoff_batch_id) as txn:
        merged_df.hint("rebalance", "day").sortWithinPartitions(
            "day", *KEY_COLUMNS
        ).write.partitionBy("day").parquet(txn.path)


def _list_batch_partitions(
    spark: SparkSession, output_dir: str
) -> list[tuple[str, int, str]]:
    """Return ``(day, batch_id, path)`` for every partition appended by a batch."""
    paths = glob_paths(spark, f"{output_dir}/host_health.parquet/day=*/batch=*")
    return [
        (day, int(batch_id), path)
        for path, (day, batch_id) in zip(paths, map(_parse_partition_values, paths))
    ]


def _list_current_partitions(
    spark: SparkSession, output_dir: str, before: float = float("inf")
) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Return the latest compaction path and the paths of the batches it may not include, both keyed by day."""
    compacted_paths = {}
    cutoff_by_day = defaultdict(int)
    batch_paths = defaultdict(list)
    for path in glob_paths(spark, f"{output_dir}/compacted_health/step=*/day=*"):
        step, day = _parse_partition_values(path)
        if int(step) > cutoff_by_day[day]:
            compacted_paths[day], cutoff_by_day[day] = path, int(step)
    for day, batch_id, path in _list_batch_partitions(spark, output_dir):
        if cutoff_by_day[day] <= batch_id < before:
            batch_paths[day].append(path)
    return compacted_paths, dict(batch_paths)


def _parse_partition_values(folder: str) -> list[str]:
    return [segment.partition("=")[2] for segment in folder.split("/")[-2:]]


def _merge_batches(
    spark: SparkSession,
    compacted_paths: dict[str, str],
    batch_paths: dict[str, list[str]],
) -> DataFrame:
    """Merge the batches with the compacted data for their days, keeping the latest row per key."""
    paths = [compacted_paths[day] for day in batch_paths if day in compacted_paths]
    paths += [path for day_paths in batch_paths.values() for path in day_paths]
    return current_rows(read_folders(spark, paths, HEALTH_CHANGES_SCHEMA), KEY_COLUMNS)
