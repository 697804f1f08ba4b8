"""Aggregate JSON Lines application logs: stage durations, throughput, extraction success rates, errors and metrics.

The jobs read the ``log_lines`` table, which :func:`import_log_files` builds from a directory of log files. Lines
delivered more than once are deduplicated.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    from_json,
    least,
    lit,
    lower,
    map_entries,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    reverse,
    schema_of_variant,
    struct,
    transform,
    try_divide,
    when,
)

from firmweave.functions.text import parse_json_object, json_field_text
from firmweave.operators.skew import skew_join, with_neighbour, with_position
from firmweave.settings import default_output_dir, ensure_checkpoint_dir
from firmweave.sources import schemas

# Typed log fields, mapped to (accepted variant types, target Spark type).
# Values of any other type are treated as null. All other fields are read as strings.
LOG_FIELD_TYPES = {
    "line": ("BIGINT", "int"),
    "source": ("STRING", "string"),
    "records_extracted": ("BIGINT", "bigint"),
    "errors": ("BIGINT", "bigint"),
    "metric_type": ("STRING", "string"),
    "metric_name": ("STRING", "string"),
    "value": ("BIGINT|DECIMAL|DOUBLE", "double"),
    "tags": ("OBJECT", "map<string,string>"),
}
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
STAGE_MESSAGE_PATTERN = r"(?s)\A(Starting|Completed|Failed) (.*)"
PROGRESS_MESSAGE_PATTERN = r"\ACleaned ([0-9]{1,15})/[0-9]{1,15} companies\z"
# Log levels included in the error summary, and a pattern for the last line of a traceback, which names the exception.
PROBLEM_LEVELS = ("WARNING", "ERROR", "CRITICAL")
LAST_LINE_PATTERN = r"(?:\A|\n)([^\n]++)\n*+\z"

LINE_ORDER = ("logged_at", "line_id")
EXTRACTION_TARGET_PERCENT = 95
# Accuracy for percentile_approx: the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


# Ingestion and parsing


def import_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of log files into the ``log_lines`` table, deriving ``run_id`` from each file name."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    lines = spark.read.text(f"{data_dir}").select(
        regexp_replace(
            "_metadata.file_name", r"\.(?:log|jsonl?|txt)(?:\.gz)?\z", ""
        ).alias("run_id"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )

    numbered_lines = with_position(lines.checkpoint(), ["file", "block", "place"])
    log_lines = numbered_lines.select(
        col("position").alias("line_id"), "run_id", "raw_line"
    )
    log_lines.write.parquet(f"{output_dir}/log_lines.parquet")
    return spark.read.parquet(f"{output_dir}/log_lines.parquet")


def ingest_json_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_folder: str | None = None,
) -> DataFrame:
    """Parse ``log_lines``, or the files in ``log_folder``, into a typed table. Quarantine malformed lines unchanged."""
    output_dir = output_dir or default_output_dir(spark)
    if log_folder:
        lines = import_log_files(spark, log_folder, output_dir)
    else:
        lines = spark.read.schema(schemas.LOG_LINES).parquet(
            f"{data_dir}/log_lines.parquet"
        )

    malformed_lines = (
        parse_lines(lines)
        .filter(col("logged_at").isNull())
        .select(*lines.columns)
        .distinct()
    )
    entries = (
        parse_lines(lines, "level", "logger", "message", "module", "function", "line")
        .filter(col("logged_at").isNotNull())
        .withColumnsRenamed({"function": "function_name", "line": "line_number"})
        .drop("raw_line")
        .distinct()
    )
    malformed_lines.write.parquet(f"{output_dir}/quarantined_log_lines.parquet")
    entries.write.parquet(f"{output_dir}/log_entries.parquet")
    return spark.read.parquet(f"{output_dir}/log_entries.parquet")


def parse_lines(
    lines: DataFrame, *keys: str, mentioning: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``logged_at`` and one typed column per key. ``logged_at`` is null if and only if the line is malformed.

    JSON parsing is expensive, so ``mentioning`` pre-filters to lines that contain one of the given keywords or a
    Unicode escape that could encode one.
    """
    raw_line = col("raw_line")
    entry = col("entry")
    if mentioning:
        lines = lines.filter(
            reduce(
                operator.or_,
                [raw_line.contains(keyword) for keyword in (*mentioning, "\\u")],
            )
        )

    def extract_field(key: str) -> Column:
        if key not in LOG_FIELD_TYPES:
            return json_field_text(raw_line, entry, key)
        variant_types, data_type = LOG_FIELD_TYPES[key]
        value = when(
            schema_of_variant(entry[key]).rlike(rf"\A(?:{variant_types})"),
            entry[key].try_cast(data_type),
        )
        if variant_types == "OBJECT":
            # An object with duplicate keys is not a valid variant, so fall back to parsing it as a map.
            value = value.when(
                entry[key].isNull(), from_json(raw_line, f"{key} {data_type}")[key]
            )
        return value

    field_types = {
        key: "variant" if key in LOG_FIELD_TYPES else "string"
        for key in ("timestamp", *keys)
    }
    return lines.withColumn("entry", parse_json_object(raw_line, field_types)).select(
        *lines.columns,
        regexp_substr(entry["timestamp"], lit(ISO_TIMESTAMP_PATTERN))
        .try_cast("timestamp_ntz")
        .alias("logged_at"),
        *[extract_field(key).alias(key) for key in keys],
    )


# Stages, progress and errors


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and status of each stage attempt.

    An attempt is unfinished unless the next event for the same run and stage is a completion or failure.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )

    events = (
        parse_lines(lines, "message", mentioning=("Starting", "Completed", "Failed"))
        .filter(
            col("logged_at").isNotNull() & col("message").rlike(STAGE_MESSAGE_PATTERN)
        )
        .select(
            "run_id",
            *LINE_ORDER,
            lower(regexp_extract("message", STAGE_MESSAGE_PATTERN, 1)).alias("event"),
            regexp_extract("message", STAGE_MESSAGE_PATTERN, 2).alias("stage"),
        )
        .distinct()
        .checkpoint()
    )
    events_with_next = with_neighbour(
        events,
        ["run_id", "stage"],
        LINE_ORDER,
        struct("event", "logged_at"),
        slice_length="10 seconds",
        ahead=True,
    )

    end_event = when(col("neighbour.event") != "starting", col("neighbour"))
    return events_with_next.filter(col("event") == "starting").select(
        col("line_id").alias("start_line_id"),
        "run_id",
        "stage",
        col("logged_at").alias("started_at"),
        end_event["logged_at"].alias("ended_at"),
        coalesce(end_event["event"], lit("unfinished")).alias("status"),
        (end_event["logged_at"] - col("logged_at"))
        .cast("decimal(18,6)")
        .cast("double")
        .alias("duration_seconds"),
    )


def cleaning_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and minimum cleaning throughput per run from consecutive progress lines.

    A retry resets the progress counter, and measurement resumes from the new count.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )

    progress = (
        parse_lines(lines, "message", mentioning=("Cleaned",))
        .filter(
            col("logged_at").isNotNull()
            & col("message").rlike(PROGRESS_MESSAGE_PATTERN)
        )
        .select(
            "run_id",
            *LINE_ORDER,
            regexp_extract("message", PROGRESS_MESSAGE_PATTERN, 1)
            .cast("bigint")
            .alias("done"),
        )
        .distinct()
        .checkpoint()
    )
    intervals = (
        with_neighbour(
            progress,
            ["run_id"],
            LINE_ORDER,
            struct("done", "logged_at"),
            slice_length="10 seconds",
        )
        .withColumn("records", col("done") - col("neighbour.done"))
        .withColumn(
            "seconds",
            (col("logged_at") - col("neighbour.logged_at")).cast("decimal(18,6)"),
        )
        .filter((col("records") > 0) & (col("seconds") > 0))
    )

    elapsed_seconds = F.sum("seconds").cast("double")
    return intervals.groupBy("run_id").agg(
        count("*").alias("intervals"),
        F.sum("records").alias("records_cleaned"),
        elapsed_seconds.alias("elapsed_seconds"),
        (F.sum("records") / elapsed_seconds).alias("records_per_second"),
        F.min(col("records") / col("seconds").cast("double")).alias("slowest_rate"),
    )


def extraction_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extracted records, errors and success rate per source and day, flagging rates below the target."""
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )
    attempts = col("records_extracted").cast("double") + col("errors")
    return (
        parse_lines(
            lines,
            "source",
            "records_extracted",
            "errors",
            mentioning=("records_extracted",),
        )
        .dropna(subset=["logged_at", "source", "records_extracted"])
        .drop("run_id", "raw_line")
        .distinct()
        .groupBy("source", col("logged_at").cast("date").alias("log_date"))
        .agg(
            count("*").alias("extractions"),
            F.sum("records_extracted").alias("records_extracted"),
            coalesce(F.sum("errors"), lit(0)).alias("errors"),
        )
        .withColumn(
            "success_rate",
            when(attempts > 0, col("records_extracted") * 100.0 / attempts).otherwise(
                0.0
            ),
        )
        .withColumn("below_target", col("success_rate") < EXTRACTION_TARGET_PERCENT)
    )


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warnings and errors per day with occurrence counts, affected run counts, and first and last timestamps.

    Lines are grouped by level, logger, error and message pattern (the message with numbers and quoted strings
    masked).
    """
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )
    message_pattern = regexp_replace(
        regexp_replace("message", '"[^"]*"', '"*"'), "[0-9]+", "N"
    )
    return (
        parse_lines(
            lines, "level", "logger", "message", "exception", mentioning=PROBLEM_LEVELS
        )
        .filter(col("logged_at").isNotNull() & col("level").isin(*PROBLEM_LEVELS))
        .select(
            "run_id",
            *LINE_ORDER,
            "level",
            "logger",
            message_pattern.alias("message_pattern"),
            regexp_extract("exception", LAST_LINE_PATTERN, 1).alias("error"),
        )
        .distinct()
        .groupBy(
            col("logged_at").cast("date").alias("log_date"),
            "level",
            "logger",
            "message_pattern",
            "error",
        )
        .agg(
            count("*").alias("occurrences"),
            count_distinct("run_id").alias("runs"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


# Metrics


def metric_counters_and_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each counter and the latest value of each gauge, per metric and tag set."""
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )
    latest_value = max_by("value", struct(*LINE_ORDER))
    return (
        extract_metric_values(lines, "counter", "gauge")
        .groupBy("metric_type", "metric_name", "tag_set")
        .agg(
            count("*").alias("observations"),
            when(col("metric_type") == "counter", F.sum("value"))
            .otherwise(latest_value)
            .alias("metric_value"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max and mean, and sketch-based approximate percentiles, per histogram and tag set."""
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )
    percentiles = percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        extract_metric_values(lines, "histogram")
        .groupBy("metric_name", "tag_set")
        .agg(
            count("*").alias("observations"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
            percentiles[2].alias("p99"),
        )
    )


def metric_histogram_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 10
) -> DataFrame:
    """Count observations in equal-width buckets per histogram metric and tag set, omitting empty buckets."""
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(schemas.LOG_LINES).parquet(
        f"{data_dir}/log_lines.parquet"
    )

    series_key = struct("metric_name", "tag_set").alias("series")
    observations = (
        extract_metric_values(lines, "histogram")
        .select(series_key, "line_id", "value")
        .checkpoint()
    )
    value_ranges = observations.groupBy("series").agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )

    bucket_width = (col("highest") - col("lowest")) / buckets
    bucket_index = coalesce(
        floor(try_divide(col("value") - col("lowest"), bucket_width)), lit(0)
    )
    return (
        skew_join(observations, value_ranges, "series")
        .groupBy(
            "series",
            "lowest",
            "highest",
            least(bucket_index + 1, lit(buckets)).alias("bucket"),
        )
        .agg(count("*").alias("observations"))
        .select(
            "series.*",
            "bucket",
            (col("lowest") + (col("bucket") - 1) * bucket_width).alias("lower_bound"),
            (col("lowest") + col("bucket") * bucket_width).alias("upper_bound"),
            "observations",
        )
    )


def extract_metric_values(lines: DataFrame, *metric_types: str) -> DataFrame:
    """Extract observations of the given metric types, with tags formatted as ``key=value`` pairs sorted by key.

    If a line has duplicate tag keys, the last value is kept.
    """
    reversed_tags = reverse(map_entries("tags"))
    deduped_tags = F.filter(
        reversed_tags,
        lambda tag, i: array_position(reversed_tags["key"], tag["key"]) == i + 1,
    )
    sorted_tags = array_sort(deduped_tags)
    formatted_tags = transform(
        sorted_tags, lambda tag: concat(tag["key"], lit("="), tag["value"])
    )
    return (
        parse_lines(
            lines,
            "metric_type",
            "metric_name",
            "value",
            "tags",
            mentioning=metric_types,
        )
        .filter(col("metric_type").isin(*metric_types))
        .dropna(subset=["logged_at", "metric_name", "value"])
        .select(
            *LINE_ORDER,
            "metric_type",
            "metric_name",
            concat_ws(",", formatted_tags).alias("tag_set"),
            "value",
        )
        .distinct()
    )
