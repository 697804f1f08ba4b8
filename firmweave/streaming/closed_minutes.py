"""Publish final per-minute crawl metrics exactly once, and store late requests as corrections.

Requests arrive in id order, and the event-time ``clock`` is the maximum request time seen so far. A one-minute window
closes for all hosts when the clock passes its end by the allowed lateness. A request for a closed window is late.

Spark's watermark advances only between batches and drops older rows, so on its own it would lose requests, and which
ones would depend on batch boundaries. The job therefore uses two queries:

1. The first computes the clock for every request in a batch. It writes late requests to ``corrections`` and forwards
   on-time requests.
2. The second uses a watermark that lags the clock just enough to never drop a row. It deduplicates with
   ``dropDuplicatesWithinWatermark``, aggregates over one-minute windows and appends each to ``closed_minutes`` as it
   closes. Its state holds only the counts of open windows, plus request ids, which are retained twice as long.

A row with a null ``request_id`` is the end-of-stream marker and closes all remaining windows.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    lower,
    percentile_approx,
    timestamp_seconds,
    try_divide,
    window,
)

from firmweave.operators.skew import with_running_totals
from firmweave.plans.crawl import truncate_to_minute, rate_action
from firmweave.settings import default_output_dir
from firmweave.sources import schemas
from firmweave.sources.folders import CommitLog
from firmweave.streaming.queries import (
    PARQUET_SUFFIX_GLOB,
    await_all,
    start,
    start_stateful_query,
)

# The event-time clock is computed in parallel over buckets of this many consecutive ids.
IDS_PER_BUCKET = 1 << 18
# Minutes are numbered from this date, because Spark's watermark starts at zero and would drop negative event times.
MINUTE_ORIGIN = "0001-01-01"

ON_TIME_REQUESTS_SCHEMA = "request_id bigint, host string, minute_start timestamp_ntz, succeeded boolean, minute bigint"
CORRECTIONS_SCHEMA = f"{schemas.CRAWL_REQUESTS}, minutes_late bigint"
CLOSED_MINUTES_SCHEMA = "host string, minute_start timestamp_ntz, requests bigint, successes bigint, action string"


def stream_close_crawl_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = 10,
    requests_per_delivery: int = 1_000_000_000,
) -> DataFrame:
    """Replay a recorded crawl to completion and return the published and corrected metrics for each minute.

    The input does not need to be sorted. It is split by id range into two or more deliveries, which are processed
    sequentially. A rerun with the same output directory resumes after the last delivered id.
    """
    output_dir = output_dir or default_output_dir(spark)
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )
    delivery_log = CommitLog(spark, f"{output_dir}/deliveries")
    request_id = col("request_id")

    last_step = delivery_log.last() or 0
    if last_step:
        requests = requests.filter(request_id > delivery_log.note(last_step)["last_id"])
    count, max_id = requests.agg(F.count("*"), F.max(request_id)).first()
    num_deliveries = max(2, math.ceil(count / requests_per_delivery))
    boundaries = requests.agg(
        percentile_approx(
            request_id, [n / num_deliveries for n in range(1, num_deliveries)]
        )
    ).first()[0]

    if not count:
        run_close_minutes_queries(
            spark, delivery_log.path("*"), output_dir, lateness_minutes
        )
    for step, last_id in enumerate(
        sorted({*boundaries, max_id}) if count else [], last_step + 1
    ):
        delivery = requests.filter(request_id <= last_id)
        if step > 1:
            delivery = delivery.filter(
                request_id > delivery_log.note(step - 1)["last_id"]
            )
        if last_id == max_id:
            delivery = delivery.unionByName(
                spark.range(0, 1, numPartitions=1).select(), allowMissingColumns=True
            )
        with delivery_log.commit(step) as txn:
            txn.note["last_id"] = last_id
            delivery.write.parquet(txn.path)
        run_close_minutes_queries(
            spark, delivery_log.path("*"), output_dir, lateness_minutes
        )
    return read_corrected_minutes(spark, output_dir)


def stream_live_crawl_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = 10,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process a running crawl's files as they arrive and return the windows closed so far, with their corrections.

    The job stops after processing all available data unless ``every`` sets a trigger interval, and resumes when rerun
    with the same output directory. Stopping does not end the stream: open windows stay open. Lateness for an
    out-of-order file is evaluated when that file arrives.
    """
    output_dir = output_dir or default_output_dir(spark)
    input_glob = f"{data_dir}/crawl_requests.{PARQUET_SUFFIX_GLOB}"
    run_close_minutes_queries(
        spark, input_glob, output_dir, lateness_minutes, files_per_batch, every
    )
    return read_corrected_minutes(spark, output_dir)


def run_close_minutes_queries(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    lateness_minutes: int,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Run the routing and window aggregation queries on the files that match the ``inbox`` glob."""
    if lateness_minutes < 0:
        raise ValueError(
            f"lateness_minutes must not be negative, but is {lateness_minutes}"
        )
    on_time_log = CommitLog(spark, f"{output_dir}/timely_requests")
    if (first_metadata := on_time_log.note(0)) and first_metadata[
        "lateness"
    ] != lateness_minutes:
        raise ValueError(
            f"The stream in {output_dir} was started with lateness_minutes={first_metadata['lateness']}"
        )

    reader = spark.readStream.schema(schemas.CRAWL_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    route_batch = partial(
        _route_requests_by_lateness, output_dir=output_dir, lateness=lateness_minutes
    )
    writer = reader.parquet(inbox).writeStream.foreachBatch(route_batch)
    routing_query = start(writer, f"{output_dir}/checkpoints/timely_requests", every)
    if not every:
        await_all(routing_query)

    # Event times are set to the middle of each minute, so the watermark falls at the start of the oldest open window.
    closed_minutes = (
        spark.readStream.schema(ON_TIME_REQUESTS_SCHEMA)
        .parquet(on_time_log.path("*"))
        .withColumn("event_time", timestamp_seconds(60 * col("minute") + 30))
        .withWatermark("event_time", f"{60 * lateness_minutes + 30} seconds")
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(window("event_time", "1 minute"), "host", "minute_start")
        .agg(
            F.count("request_id").alias("requests"),
            count_if("succeeded").alias("successes"),
        )
        .filter(col("requests") > 0)
        .select(
            "host",
            "minute_start",
            "requests",
            "successes",
            _rate_action_from_counts("successes", "requests").alias("action"),
        )
    )
    writer = closed_minutes.writeStream.format("parquet").option(
        "path", f"{output_dir}/closed_minutes.parquet"
    )
    await_all(
        routing_query,
        start_stateful_query(
            spark, writer, f"{output_dir}/checkpoints/closed_minutes", every
        ),
    )


def read_corrected_minutes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the published metrics, late counts and corrected rate action for each host and closed minute.

    Safe to call while the stream is running. ``published_action`` is null if all requests in the minute were late.
    """
    published_df = spark.read.schema(CLOSED_MINUTES_SCHEMA).parquet(
        f"{output_dir}/closed_minutes.parquet"
    )
    late_df = late_requests(spark, output_dir).select(
        lower("host").alias("host"),
        truncate_to_minute(col("requested_at")).alias("minute_start"),
        col("error_type").isNull().alias("late_success"),
    )
    counts = (
        published_df.unionByName(late_df, allowMissingColumns=True)
        .fillna(0, ["requests", "successes"])
        .groupBy("host", "minute_start")
        .agg(
            F.sum("requests").alias("published_requests"),
            F.sum("successes").alias("published_successes"),
            _rate_action_from_counts(F.sum("successes"), F.sum("requests")).alias(
                "published_action"
            ),
            F.count("late_success").alias("late_requests"),
            count_if("late_success").alias("late_successes"),
        )
    )
    successes, requests = (
        col(f"published_{name}") + col(f"late_{name}")
        for name in ("successes", "requests")
    )
    return counts.withColumn(
        "corrected_action", _rate_action_from_counts(successes, requests)
    )


def late_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deduplicated late requests. ``minutes_late`` is how far each exceeded the allowed lateness."""
    corrections_log = CommitLog(spark, f"{output_dir}/corrections.parquet")
    if corrections_log.note(0) is None:
        return corrections_log.read([], CORRECTIONS_SCHEMA)
    return (
        spark.read.schema(CORRECTIONS_SCHEMA)
        .parquet(corrections_log.folder)
        .drop("step")
    )


def profile_crawl_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of request lateness, for tuning ``lateness_minutes``.

    Each row counts the requests that need exactly that allowed lateness, and those that exceed it (``still_late``).
    """
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )
    histogram = (
        with_event_time_clock(requests.select("request_id", "requested_at").distinct())
        .groupBy((col("minute") - col("clock")).alias("lead"))
        .agg(F.count("*").alias("requests"))
    )
    running_aggs = {"at_least": (F.sum, col("requests"))}
    return with_running_totals(
        histogram, [], ["lead"], floor(col("lead") / IDS_PER_BUCKET), running_aggs
    ).select(
        (-col("lead")).alias("lateness_minutes"),
        "requests",
        (col("at_least") - col("requests")).alias("still_late"),
    )


def with_event_time_clock(df: DataFrame) -> DataFrame:
    """Add each request's ``minute`` index, and ``clock``, the running maximum of ``minute`` in request id order."""
    seconds = (col("requested_at") - lit(MINUTE_ORIGIN).cast("timestamp_ntz")).cast(
        "bigint"
    )
    indexed_df = df.withColumn("minute", floor(seconds / 60))
    id_bucket = floor(col("request_id") / IDS_PER_BUCKET)
    return with_running_totals(
        indexed_df, [], ["request_id"], id_bucket, {"clock": (F.max, col("minute"))}
    )


def _route_requests_by_lateness(
    batch: DataFrame, batch_id: int, output_dir: str, lateness: int
) -> None:
    """Commit a batch's late requests, then its on-time requests. A retry skips any output that is already committed."""
    spark = batch.sparkSession
    on_time_log, corrections_log = (
        CommitLog(spark, f"{output_dir}/{name}")
        for name in ("timely_requests", "corrections.parquet")
    )
    if on_time_log.note(batch_id):
        return
    prev_metadata = (
        on_time_log.note(batch_id - 1) if batch_id else {"clock": 0, "last_id": None}
    )

    requests = with_event_time_clock(batch.filter(col("request_id").isNotNull()))
    minutes_late = (
        greatest("clock", lit(prev_metadata["clock"])) - col("minute") - lateness
    )
    requests = requests.withColumn("minutes_late", minutes_late).persist()
    try:
        first_id, last_id, clock = requests.agg(
            F.min("request_id"),
            greatest(F.max("request_id"), lit(prev_metadata["last_id"])),
            greatest(F.max("minute"), lit(prev_metadata["clock"])),
        ).first()
        if not corrections_log.note(batch_id):
            # A duplicate can arrive after its window has closed, so check earlier batches that may contain its id.
            batch_ids = _find_overlapping_batches(on_time_log, batch_id, first_id)
            seen_ids = on_time_log.read(batch_ids, "request_id bigint").union(
                corrections_log.read(batch_ids, "request_id bigint")
            )
            late_df = requests.filter(col("minutes_late") > 0).dropDuplicates(
                ["request_id"]
            )
            with corrections_log.commit(batch_id) as txn:
                new_late_df = late_df.join(seen_ids, "request_id", "left_anti")
                new_late_df.select(*batch.columns, "minutes_late").write.parquet(
                    txn.path
                )

        on_time_df = requests.filter(col("minutes_late") <= 0).select(
            "request_id",
            lower("host").alias("host"),
            truncate_to_minute(col("requested_at")).alias("minute_start"),
            col("error_type").isNull().alias("succeeded"),
            "minute",
        )
        if not batch.filter(col("request_id").isNull()).isEmpty():
            # Forward an uncounted end-of-stream marker that advances the watermark just enough to close the last window.
            clock += lateness + 1
            end_marker = spark.range(clock, clock + 1, numPartitions=1).toDF("minute")
            on_time_df = on_time_df.unionByName(end_marker, allowMissingColumns=True)
        with on_time_log.commit(batch_id) as txn:
            txn.note.update(clock=clock, last_id=last_id, lateness=lateness)
            on_time_df.write.parquet(txn.path)
    finally:
        requests.unpersist()


def _find_overlapping_batches(
    on_time_log: CommitLog, batch_id: int, first_id: int | None
) -> range:
    """Return the earlier batches that may contain ids >= ``first_id``: at most one if ids arrive in order."""
    start_batch_id = batch_id
    while start_batch_id and first_id is not None:
        last_id = (on_time_log.note(start_batch_id - 1) or {}).get("last_id")
        if last_id is None or last_id < first_id:
            break
        start_batch_id -= 1
    return range(start_batch_id, batch_id)


def _rate_action_from_counts(successes: Column | str, requests: Column | str) -> Column:
    return rate_action(try_divide(successes, requests))
