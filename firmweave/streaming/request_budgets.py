"""Publish each host's remaining per-minute and per-hour request budget for the crawlers as each minute closes.

The job streams from the table written by :mod:`~firmweave.streaming.closed_minutes`, where requests are deduplicated
and aggregated to one row per host and minute. It applies one-hour sliding event-time windows and emits each window
once, when its last minute closes. State is therefore bounded to 59 windows for each host with requests in the last
hour, and no state is kept for other hosts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    lower,
    max_by,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    window,
)

from firmweave.operators.skew import with_running_totals
from firmweave.plans.crawl import (
    DEFAULT_LIMITS,
    truncate_to_minute,
    get_host_rate_limits,
)
from firmweave.settings import default_output_dir
from firmweave.sources import schemas
from firmweave.streaming.closed_minutes import (
    CLOSED_MINUTES_SCHEMA,
    MINUTE_ORIGIN,
    late_requests,
    stream_close_crawl_minutes,
)
from firmweave.streaming.queries import await_all, start_stateful_query

BUDGETS_SCHEMA = """
    host string, minute_start timestamp_ntz, requests_in_minute bigint, requests_in_hour bigint,
    left_of_minute bigint, left_of_hour bigint"""


def stream_request_budgets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = 10,
) -> DataFrame:
    """Replay a recorded crawl to completion and return its budgets via :func:`read_corrected_budgets`."""
    output_dir = output_dir or default_output_dir(spark)
    stream_close_crawl_minutes(spark, data_dir, output_dir, lateness_minutes)
    return stream_live_request_budgets(
        spark, data_dir, output_dir, tables_dir=output_dir
    )


def stream_live_request_budgets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish a budget for each closed minute in ``tables_dir`` and return all budgets published so far.

    Rate limits are read from ``data_sources`` at startup. The remaining budget is negative when a limit is exceeded.
    The job stops after processing the available data unless ``every`` sets a trigger interval, and resumes from its
    checkpoint when rerun with the same output directory.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    sources_df = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )
    minutes_df = spark.readStream.schema(CLOSED_MINUTES_SCHEMA).parquet(
        f"{tables_dir}/closed_minutes.parquet"
    )

    # Minutes close in order and for all hosts at once, so no watermark delay is needed. Each row is aggregated at the
    # midpoint of its minute, and a copy timestamped at the end of the minute advances the watermark.
    hourly_df = (
        minutes_df.withColumn(
            "second",
            (col("minute_start") - lit(MINUTE_ORIGIN).cast("timestamp_ntz")).cast(
                "bigint"
            ),
        )
        .withColumn("offset", explode(lit([30, 60])))
        .withColumn("event_time", timestamp_seconds(col("second") + col("offset")))
        .withWatermark("event_time", "0 seconds")
        .filter(unix_seconds("event_time") % 60 == 30)
        .groupBy(window("event_time", "1 hour", "1 minute"), "host")
        .agg(
            F.max("second").alias("second"),
            F.max("minute_start").alias("minute_start"),
            max_by("requests", "second").alias("requests_in_minute"),
            F.sum("requests").alias("requests_in_hour"),
        )
        .filter(unix_seconds("window.end") == col("second") + 60)
        .drop("window", "second")
    )
    remaining_cols = [
        (col(f"requests_per_{period}") - col(f"requests_in_{period}")).alias(
            f"left_of_{period}"
        )
        for period in ("minute", "hour")
    ]
    budgets_df = (
        hourly_df.join(get_host_rate_limits(sources_df), "host", "left")
        .fillna(DEFAULT_LIMITS)
        .select(*hourly_df.columns, *remaining_cols)
    )
    writer = budgets_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/request_budgets.parquet"
    )
    await_all(
        start_stateful_query(
            spark, writer, f"{output_dir}/checkpoints/request_budgets", every
        )
    )
    return read_corrected_budgets(spark, output_dir, tables_dir)


def read_corrected_budgets(
    spark: SparkSession, output_dir: str, tables_dir: str
) -> DataFrame:
    """Read the published budgets and add ``late_in_hour``, the number of late requests each hourly count missed.

    If all of a host's requests in a minute were late, that minute has no budget row, but the requests still count
    toward the host's later budgets. Safe to call while the streams are running.
    """
    published_df = spark.read.schema(BUDGETS_SCHEMA).parquet(
        f"{output_dir}/request_budgets.parquet"
    )
    window_deltas = arrays_zip(
        lit([0, 60]).alias("delay"), lit([1, -1]).alias("change")
    )
    late_deltas_df = (
        late_requests(spark, tables_dir)
        .select(
            lower("host").alias("host"),
            truncate_to_minute(col("requested_at")).alias("made"),
            inline(window_deltas),
        )
        .groupBy("host", timestamp_add("MINUTE", "delay", "made").alias("minute_start"))
        .agg(F.sum("change").alias("change"))
    )
    combined_df = published_df.unionByName(late_deltas_df, allowMissingColumns=True)
    day_bucket = col("minute_start").cast("date")
    running_totals = {"late_in_hour": (F.sum, col("change"))}
    return (
        with_running_totals(
            combined_df,
            ["host"],
            ["minute_start", "requests_in_minute"],
            day_bucket,
            running_totals,
        )
        .filter(col("requests_in_minute").isNotNull())
        .fillna(0, list(running_totals))
        .drop("change")
    )
