"""Track each host's health and allowed request rate from a stream of request outcomes.

Both jobs use Spark's keyed state, so a batch reads only its own rows regardless of how long the stream has run. Late
rows are never dropped, and duplicates are counted once. The trade-off is unbounded state, with one key per request and
one per host and minute; :mod:`~firmweave.streaming.closed_minutes` is the bounded alternative.

They start, stop and resume like the jobs in :mod:`~firmweave.streaming.live_tables`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_dt_interval,
    timestamp_millis,
    unix_date,
    unix_millis,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firmweave.plans.crawl import (
    MAX_RATE,
    MIN_RATE,
    START_RATE,
    THROTTLE_FACTOR,
    action_factor,
    host_minutes,
)
from firmweave.settings import default_output_dir
from firmweave.sources import schemas
from firmweave.sources.folders import CommitLog
from firmweave.streaming.health_table import (
    append_health,
    compact_health_table,
    host_health,
)
from firmweave.streaming.live_tables import ChangeLog, current_rows
from firmweave.streaming.queries import (
    FILES_PER_BATCH,
    PARQUET_SUFFIX_GLOB,
    await_all,
    start_stateful_query,
)

EPOCH = "1970-01-01"
MINUTES_PER_DAY = 1440
MS_PER_DAY = 86_400_000
# The last epoch day that a pandas timestamp can represent.
MAX_EPOCH_DAY = 106_750

HOST_MINUTES_SCHEMA = """
    host string, minute_start timestamp_ntz, requests bigint, successes bigint, throttled bigint, success_rate double,
    action string, batch_id int, day date"""
MINUTE_CHANGES_SCHEMA = "host string, minute bigint, requests bigint, throttled bigint, factor double, clock timestamp"
HOST_RATES_SCHEMA = "host string, current_rate double, last_minute timestamp_ntz, requests bigint, throttled bigint"
HOST_STATE_SCHEMA = """
    open_minutes array<struct<minute: bigint, requests: bigint, throttled: bigint, factor: double>>,
    days array<struct<
        last_minute: bigint, requests: bigint, throttled: bigint, scale: double, lowest: double, highest: double>>"""


class MinuteStats(NamedTuple):
    """A host's request statistics for one epoch minute. Counts only increase, so newer versions compare greater."""

    minute: int
    requests: int
    throttled: int
    factor: float


class DaySummary(NamedTuple):
    """A host's daily totals and the day's net effect on any starting rate.

    The rate is multiplied by ``scale`` and clamped to ``[lowest, highest]``, the results of starting the day at the
    minimum and maximum rates.
    """

    last_minute: int
    requests: int
    throttled: int
    scale: float
    lowest: float
    highest: float


def stream_host_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Compute the success rate and the resulting rate action for each host and minute.

    Each batch appends the minutes whose counts changed to a table partitioned by day, so a late request updates the
    minute in which it was made.
    """
    output_dir = output_dir or default_output_dir(spark)
    append_batch = partial(append_health, output_dir=output_dir)
    writer = (
        _aggregate_host_minutes(spark, data_dir, files_per_batch)
        .writeStream.outputMode("update")
        .foreachBatch(append_batch)
    )
    await_all(
        start_stateful_query(
            spark, writer, f"{output_dir}/checkpoints/host_health", every
        )
    )
    return host_health(spark, output_dir)


def refresh_and_compact_host_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run :func:`stream_host_health` on all available data, then compact the changed days so reads avoid a shuffle."""
    output_dir = output_dir or default_output_dir(spark)
    stream_host_health(spark, data_dir, output_dir, files_per_batch)
    compact_health_table(spark, output_dir, caught_up=True)
    return host_health(spark, output_dir)


def stream_adaptive_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    open_days: int = 3,
) -> DataFrame:
    """Compute each host's allowed request rate from all of its responses so far.

    The first query aggregates by minute, which reduces even the busiest host to one row per minute, and emits the
    changed minutes. The second maintains per-host state: minute statistics for open days, and a :class:`DaySummary`
    for every day. A late request affects all subsequent rates, but only its own day's summary must be recomputed.

    An event-time timeout closes a day and evicts its minutes from state once the crawl is more than ``open_days`` past
    it, even if the host has no new data. A day that is already that old on arrival is closed immediately, so a backfill
    processes each host only once. If a request arrives for a closed day, the first query re-emits all of the host's
    minutes for that day. ``open_days`` therefore affects the cost but never the result. It can't be changed when the
    job resumes.
    """
    if open_days < 1:
        raise ValueError(f"open_days must be positive, not {open_days}")
    output_dir = output_dir or default_output_dir(spark)
    feed = CommitLog(spark, f"{output_dir}/minute_changes")
    if (first_metadata := feed.note(0)) and first_metadata["open_days"] != open_days:
        raise ValueError(
            f"The stream in {output_dir} was started with open_days={first_metadata['open_days']}"
        )
    get_latest_per_host = partial(current_rows, keys=["host"])
    rates_log = ChangeLog(
        f"{output_dir}/host_rates.parquet",
        f"{output_dir}/committed_rates.parquet",
        HOST_RATES_SCHEMA,
        get_latest_per_host,
    )
    rates_log.commit(spark, -1)

    write_batch = partial(
        _write_minutes_and_feed,
        path=f"{output_dir}/host_minutes.parquet",
        feed=feed,
        open_days=open_days,
    )
    writer = (
        _aggregate_host_minutes(spark, data_dir, files_per_batch)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    counts_query = start_stateful_query(
        spark, writer, f"{output_dir}/checkpoints/host_minutes", every
    )
    if not every:
        await_all(counts_query)

    epoch_offset = make_dt_interval(mins=lit(1)) * col("last_minute")
    changed_hosts = (
        spark.readStream.schema(MINUTE_CHANGES_SCHEMA)
        .parquet(feed.path("*"))
        .withWatermark("clock", f"{open_days} days")
        .withColumn(
            "first_open_day",
            (unix_millis("clock") / MS_PER_DAY).cast("bigint") - open_days,
        )
        .groupBy("host")
        .applyInPandasWithState(
            _update_host_state,
            "host string, current_rate double, last_minute bigint, requests bigint, throttled bigint",
            HOST_STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("last_minute", lit(EPOCH).cast("timestamp_ntz") + epoch_offset)
    )
    writer = changed_hosts.writeStream.outputMode("update").foreachBatch(
        rates_log.append
    )
    await_all(
        counts_query,
        start_stateful_query(
            spark, writer, f"{output_dir}/checkpoints/host_rates", every
        ),
    )
    return get_latest_per_host(rates_log.committed_changes(spark))


def _aggregate_host_minutes(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Return streaming counts per host and minute. Both the deduplication and the aggregation are stateful."""
    requests = (
        spark.readStream.schema(schemas.CRAWL_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/crawl_requests.{PARQUET_SUFFIX_GLOB}")
    )
    return host_minutes(requests)


def _append_minutes(changed: DataFrame, batch_id: int, path: str) -> None:
    changed = changed.withColumns(
        {"batch_id": lit(batch_id), "day": col("minute_start").cast("date")}
    )
    changed.write.mode("append").partitionBy("day").parquet(path)


def _write_minutes_and_feed(
    changed: DataFrame, batch_id: int, path: str, feed: CommitLog, open_days: int
) -> None:
    """Append a batch's changed minutes and commit them to the change feed.

    A change to a closed day re-emits all of the host's minutes for that day. The feed's event time is ``clock``, the
    latest crawl day seen so far. It never decreases, so the watermark never drops a row.
    """
    changed = changed.withColumn("day", col("minute_start").cast("date")).persist()
    try:
        _append_minutes(changed, batch_id, path)
        if feed.note(batch_id):
            return
        prev_clock = feed.note(batch_id - 1)["clock"] if batch_id else open_days
        epoch_days = dict(changed.select("day", unix_date("day")).distinct().collect())
        clock = min(max([prev_clock, *epoch_days.values()]), MAX_EPOCH_DAY)

        feed_df = changed
        if closed_days := [
            day
            for day, epoch_day in epoch_days.items()
            if epoch_day < prev_clock - open_days
        ]:
            reader = changed.sparkSession.read.schema(HOST_MINUTES_SCHEMA).option(
                "basePath", path
            )
            history_df = reader.parquet(
                *[f"{path}/day={day}" for day in closed_days]
            ).drop("batch_id")
            feed_df = changed.unionByName(
                history_df.join(changed, ["host", "day"], "left_semi")
            )
        seconds = (col("minute_start") - lit(EPOCH).cast("timestamp_ntz")).cast(
            "bigint"
        )
        with feed.commit(batch_id) as txn:
            txn.note.update(clock=clock, open_days=open_days)
            feed_df.select(
                "host",
                floor(seconds / 60).alias("minute"),
                "requests",
                "throttled",
                action_factor(col("action")).alias("factor"),
                timestamp_millis(lit(clock * MS_PER_DAY)).alias("clock"),
            ).write.parquet(txn.path)
    finally:
        changed.unpersist()


def _update_host_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a host's state on new data or a timeout, and yield its updated row if any minutes changed."""
    open_minutes, summaries = state.get if state.exists else ([], [])
    stats_by_minute = {
        stats.minute: stats for stats in map(MinuteStats._make, open_minutes)
    }
    summary_by_day = {
        summary.last_minute // MINUTES_PER_DAY: summary
        for summary in map(DaySummary._make, summaries)
    }

    # The watermark lags the clock of these rows by one batch.
    changed_days, first_open_day = set(), state.getCurrentWatermarkMs() // MS_PER_DAY
    for batch in () if state.hasTimedOut else batches:
        first_open_day = max([first_open_day, *batch["first_open_day"].tolist()])
        for change in map(
            MinuteStats._make,
            zip(*(batch[name].tolist() for name in MinuteStats._fields)),
        ):
            stats_by_minute[change.minute] = max(
                change, stats_by_minute.get(change.minute, change)
            )
            changed_days.add(_get_epoch_day(change))
    sorted_stats = sorted(stats_by_minute.values())
    summary_by_day |= {
        day: _summarize_day(list(group))
        for day, group in groupby(sorted_stats, _get_epoch_day)
        if day in changed_days
    }

    open_minutes, summaries = [
        stats for stats in sorted_stats if _get_epoch_day(stats) >= first_open_day
    ], sorted(summary_by_day.values())
    state.update((list(map(tuple, open_minutes)), list(map(tuple, summaries))))
    if open_minutes:
        state.setTimeoutTimestamp(_get_epoch_day(open_minutes[0]) * MS_PER_DAY + 1)

    if changed_days:
        rate = START_RATE
        for summary in summaries:
            rate = min(max(rate * summary.scale, summary.lowest), summary.highest)
        totals = {
            name: [sum(getattr(summary, name) for summary in summaries)]
            for name in ("requests", "throttled")
        }
        yield pd.DataFrame(
            {
                "host": key,
                "current_rate": [rate],
                "last_minute": [summaries[-1].last_minute],
                **totals,
            }
        )


def _get_epoch_day(minute: MinuteStats) -> int:
    return minute.minute // MINUTES_PER_DAY


def _summarize_day(minutes: list[MinuteStats]) -> DaySummary:
    """Aggregate a day's sorted minute statistics into a summary.

    Each throttled request halves the rate, then the minute's action scales it. The rate is clamped after each step.
    """
    scale, bounds = 1.0, [MIN_RATE, MAX_RATE]
    for minute in minutes:
        backoff = THROTTLE_FACTOR**minute.throttled
        scale *= backoff * minute.factor
        bounds = [
            min(max(max(rate * backoff, MIN_RATE) * minute.factor, MIN_RATE), MAX_RATE)
            for rate in bounds
        ]
    requests = sum(minute.requests for minute in minutes)
    throttled = sum(minute.throttled for minute in minutes)
    return DaySummary(minutes[-1].minute, requests, throttled, scale, *bounds)
