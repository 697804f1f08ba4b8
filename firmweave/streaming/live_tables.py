"""Incrementally maintain tables from streams of payloads and records.

Each job reads the Parquet files that arrive in its input table's directory. It stops after processing all available
data and returns the table it maintains, unless ``every`` sets a trigger interval such as ``"1 minute"``. When restarted
with the same ``output_dir``, it resumes from its checkpoint and reads only new files.

Each batch appends only its changed rows, tagged with its ``batch_id``, and the current row for a key is the one from
the latest batch. Replays are idempotent: a batch retried after a restart appends the same rows, which does not affect
the result. Late rows are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when
from pyspark.sql.types import StructType

from firmweave.plans.cleaning import clean_name, clean_records, clean_uen
from firmweave.plans.extraction import parse_payloads
from firmweave.plans.loading import UPDATED_COLUMNS, build_company_rows
from firmweave.settings import DEFAULTS, Settings, default_output_dir
from firmweave.sources import schemas
from firmweave.sources.versions import get_table_path
from firmweave.streaming.queries import (
    FILES_PER_BATCH,
    PARQUET_SUFFIX_GLOB,
    await_all,
    start_stateful_query,
)

BATCHES_PER_GENERATION = 32
COMPANY_CHANGES_SCHEMA = (
    f"{schemas.COMPANIES}, first_record_id bigint, last_record_id bigint"
)


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as an append-only change log, with atomic batch commits and periodic compaction.

    Changes are partitioned into *generations*. The first batch of each writes a compacted snapshot of the whole table,
    so readers need only the latest generation, and older ones can be deleted. A batch becomes visible once its id is
    recorded in ``commits``.

    Attributes:
        path: Root directory of the generation partitions.
        commits: Path to the table of committed batch ids.
        schema: Schema of a change row, excluding ``batch_id``.
        merge: Reduces changes, including duplicates, to one row per key without ``batch_id``.
    """

    path: str
    commits: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def changes_up_to(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the changes needed to reconstruct the table as of ``batch_id``, or no rows if it is negative."""
        schema = f"{self.schema}, batch_id int"
        if batch_id < 0:
            return spark.createDataFrame([], schema).limit(0)
        generation_df = spark.read.schema(schema).parquet(
            f"{self.path}/generation={batch_id // BATCHES_PER_GENERATION}"
        )
        return generation_df.filter(col("batch_id") <= batch_id)

    def committed_changes(self, spark: SparkSession) -> DataFrame:
        """Return the changes as of the last committed batch. Safe to call while the stream is running."""
        return self.changes_up_to(
            spark, spark.read.parquet(self.commits).agg(F.max("batch_id")).first()[0]
        )

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Append and commit a batch's changes, compacting the log at the start of each new generation."""
        changed = changed.withColumn("batch_id", lit(batch_id))
        if batch_id > 0 and batch_id % BATCHES_PER_GENERATION == 0:
            all_changes = self.changes_up_to(
                changed.sparkSession, batch_id - 1
            ).unionByName(changed)
            changed = self.merge(all_changes).withColumn("batch_id", lit(batch_id))
        changed.write.mode("append").parquet(
            f"{self.path}/generation={batch_id // BATCHES_PER_GENERATION}"
        )
        self.commit(changed.sparkSession, batch_id)

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        """Mark a batch as committed. Committing -1 initializes an empty table."""
        entry = spark.range(0, 1, numPartitions=1).select(
            lit(batch_id).alias("batch_id")
        )
        entry.write.mode("append").parquet(self.commits)


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream's appended changes, keeping the row from the latest batch for each key."""
    columns = changes.drop("batch_id").columns
    values = struct(*[name for name in columns if name not in keys])
    latest_df = changes.groupBy(*keys).agg(max_by(values, "batch_id").alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*columns)


def stream_first_seen_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the registry feed by company, keeping the listing with the lowest ``payload_id``.

    The result does not depend on file arrival order. Malformed payloads are quarantined.
    """
    output_dir = output_dir or default_output_dir(spark)
    payloads = (
        spark.readStream.schema(schemas.SOURCE_PAYLOADS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/source_payloads.{PARQUET_SUFFIX_GLOB}")
    )

    parsed_df = parse_payloads(payloads.filter(col("feed") == "registry"))
    first_listings = (
        parsed_df.withColumn("uen", clean_uen(col("record.uen"), settings.uen_digits))
        .withColumn("company_name", clean_name(col("record.company_name")))
        .dropna(subset=["uen", "company_name"])
        .groupBy("uen")
        .agg(F.min(struct("payload_id", "fetched_at", "company_name")).alias("first"))
        .select("uen", "first.*")
    )

    def append_companies(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("batch_id", lit(batch_id))
        changed.write.mode("append").parquet(
            f"{output_dir}/first_seen_companies.parquet"
        )

    # Append an empty DataFrame to create the table, so that it can be read before the first batch.
    append_companies(
        spark.createDataFrame([], first_listings.schema).limit(0), batch_id=0
    )
    writer = first_listings.writeStream.outputMode("update").foreachBatch(
        append_companies
    )
    companies_query = start_stateful_query(
        spark, writer, f"{output_dir}/checkpoints/first_seen_companies", every
    )
    quarantine_query = (
        parsed_df.filter(col("problem").isNotNull())
        .drop("record")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/quarantined_payloads")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(f"{output_dir}/quarantined_payloads.parquet")
    )
    await_all(companies_query, quarantine_query)
    return current_rows(
        spark.read.parquet(f"{output_dir}/first_seen_companies.parquet"), ["uen"]
    )


def stream_company_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Clean and upsert records in micro-batches and return the company table. Rejected records are quarantined.

    One query cleans each input batch once and repartitions it into staging files. A second upserts those files, half an
    input batch at a time, so an interruption never loses all progress on a large batch, whatever its file layout.

    Each change stores the ids of the records that inserted and last updated its company. Merging is therefore
    order-independent and idempotent. A batch never reads the base table, and reads earlier changes only to compact them.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    change_log = _get_company_change_log(output_dir)
    staging_path = f"{output_dir}/prepared_rows.parquet"
    trigger = {"processingTime": every, "availableNow": None if every else True}
    num_cores = spark.sparkContext.defaultParallelism
    records = (
        spark.readStream.schema(schemas.COMPANY_RECORDS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/company_records.{PARQUET_SUFFIX_GLOB}")
        .drop(*schemas.SITE_TEXT_COLUMNS)
    )

    is_rejected = col("reason").isNotNull()
    repartitioned_df = records.repartition(2 * num_cores, "record_id").withColumn(
        "delivered", struct("*")
    )
    company_rows = build_company_rows(
        clean_records(repartitioned_df, settings, keep_nameless=True),
        settings.run_time,
        keep=["delivered"],
    )
    company_rows = company_rows.withColumn(
        "delivered", when(is_rejected, col("delivered"))
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        record_ids = {
            "first_record_id": col("record_id"),
            "last_record_id": col("record_id"),
        }
        change_log.append(change_log.merge(batch.withColumns(record_ids)), batch_id)

    change_log.commit(spark, -1)
    staging_query = (
        company_rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/prepared_rows")
        .trigger(**trigger)
        .start(staging_path)
    )
    if not every:
        staging_query.awaitTermination()

    staged_df = (
        spark.readStream.schema(company_rows.schema)
        .option("maxFilesPerTrigger", num_cores)
        .parquet(staging_path)
    )
    upsert_query = (
        staged_df.filter(~is_rejected)
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/company_changes")
        .trigger(**trigger)
        .start()
    )
    quarantine_query = (
        staged_df.filter(is_rejected)
        .select("delivered.*", "reason")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/quarantined_records")
        .trigger(**trigger)
        .start(f"{output_dir}/quarantined_records.parquet")
    )
    await_all(staging_query, upsert_query, quarantine_query)
    return read_live_companies(spark, tables_dir, output_dir)


def read_live_companies(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Return the company table with all committed upserts applied. Safe to call while the stream is running."""
    base_df = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir, "companies")
    )
    change_log = _get_company_change_log(output_dir)
    combined_df = base_df.unionByName(
        change_log.committed_changes(spark), allowMissingColumns=True
    )
    return change_log.merge(combined_df).select(*base_df.columns)


def _get_company_change_log(output_dir: str) -> ChangeLog:
    """Return the upsert stream's change log.

    Merging takes the updatable columns from a company's last record and all other columns from its first. Base table
    rows have null for both record ids, and nulls sort first inside a struct.
    """
    update_cols = [*UPDATED_COLUMNS, "last_record_id"]
    insert_only_cols = [
        name
        for name in StructType.fromDDL(COMPANY_CHANGES_SCHEMA).names
        if name not in update_cols
    ]

    def merge(changes: DataFrame) -> DataFrame:
        first = min_by(struct(*insert_only_cols), struct("first_record_id")).alias(
            "first"
        )
        last = max_by(struct(*update_cols), struct("last_record_id")).alias("last")
        return changes.groupBy("uen").agg(first, last).select("first.*", "last.*")

    paths = (
        f"{output_dir}/company_changes.parquet",
        f"{output_dir}/committed_batches.parquet",
    )
    return ChangeLog(*paths, COMPANY_CHANGES_SCHEMA, merge)
