"""An incremental company store that writes only changed rows and updates its summary from those deltas.

Step 0 is a full snapshot of the companies, their social media links and their summary. Each later step atomically
commits only the rows that it inserts, updates or deletes in the three tables. For each key, the row from the latest
step is current. :func:`compact_store` merges accumulated deltas into a new snapshot; nothing is ever overwritten.

The summary is stored as exact sums and counts. A step subtracts the previous contributions of the affected companies
and adds their new ones. Companies can therefore move between groups, and groups can be created or deleted, without
re-aggregating any other company.

Snapshots are sharded by uen. To find the affected rows, a load reads only the shards of its own companies and the
deltas since the snapshot, and avoids shuffling them unless the load is very large.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lit, max_by, struct, when

from firmweave.operators.skew import filter_by_keys, skew_join
from firmweave.plans.analytics import (
    SUMMARY_GROUPS,
    SUMMARY_TOTALS_SCHEMA,
    compute_summary_averages,
    summary_totals,
)
from firmweave.plans.cleaning import clean_records
from firmweave.plans.deliveries import DELIVERY_TIMES, cut_into_deliveries
from firmweave.plans.loading import (
    UPDATED_SOCIAL_COLUMNS,
    build_company_rows,
    build_social_media_batch,
    upsert_child_rows,
    upsert_company_rows,
)
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.folders import (
    ConcurrentCommitError,
    PendingCommit,
    CommitLog,
    fingerprint,
)
from firmweave.sources.sharded import read_sharded, write_sharded
from firmweave.sources.versions import validate_tables, get_table_paths

# Schema and primary key of each table.
STORE_TABLES = {
    "companies": (schemas.COMPANIES, ("uen",)),
    "company_social_media": (schemas.SOCIAL_MEDIA, ("social_id",)),
    "summary_totals": (SUMMARY_TOTALS_SCHEMA, SUMMARY_GROUPS),
}
SHARDED_TABLES = ("companies", "company_social_media")


@dataclass(frozen=True)
class StoreVersion:
    """An immutable view of the store as of one step, unaffected by later commits.

    Attributes:
        steps: The store's commit log.
        step: The step number of this version.
        full_step: The step of the latest full snapshot at or before this version.
        labels: The label of each step so far, used as an idempotency key.
        last_social_id: The highest ``social_id`` ever assigned.
    """

    steps: CommitLog
    step: int
    full_step: int
    labels: list[str]
    last_social_id: int

    def table(self, name: str) -> DataFrame:
        """Read a full table. Only the deltas are deduplicated by key; the snapshot is anti-joined against them."""
        key = struct(*STORE_TABLES[name][1]).alias("key")
        snapshot, deltas = self._full_rows_and_changes(name)
        unchanged = (
            snapshot.select("*", key)
            .join(deltas.select(key), "key", "left_anti")
            .drop("key")
        )
        return unchanged.drop("changed_in", "is_deleted").unionByName(
            _get_latest_rows(deltas, name)
        )

    def rows_of(self, name: str, companies: DataFrame) -> DataFrame:
        """Read a table's rows for the uens in ``companies``, which should come from a table or a checkpoint."""
        snapshot, deltas = self._full_rows_and_changes(name, companies)
        candidates = filter_by_keys(snapshot.union(deltas), companies, "uen")
        matched = skew_join(
            candidates, companies.select("uen").distinct(), "uen", "left_semi"
        )
        return _get_latest_rows(matched.select(*candidates.columns), name)

    def written_since(self, baseline: "StoreVersion") -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows of the companies upserted or deleted since the baseline version."""
        later_steps = range(baseline.step + 1, self.step + 1)
        delta_steps = [
            step for step in later_steps if self.steps.note(step)["full_step"] < step
        ]
        affected_uens = self.steps.read(delta_steps, "uen string", "companies.parquet")
        return baseline.rows_of("companies", affected_uens), self.rows_of(
            "companies", affected_uens
        )

    def summary(self) -> DataFrame:
        """Return the company summary by industry, size and founding year, equivalent to a full refresh."""
        return compute_summary_averages(self.table("summary_totals"))

    def _full_rows_and_changes(
        self, name: str, companies: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        schema = f"{STORE_TABLES[name][0]}, changed_in int, is_deleted boolean"
        table = f"{name}.parquet"
        deltas = self.steps.read(
            range(self.full_step + 1, self.step + 1), schema, table
        )
        if name not in SHARDED_TABLES:
            return self.steps.read([self.full_step], schema, table), deltas
        return (
            read_sharded(
                self.steps.spark,
                f"{self.steps.path(self.full_step)}/{table}",
                schema,
                companies,
            ),
            deltas,
        )


def incremental_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_times: Sequence[datetime] = DELIVERY_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create a store, load each delivery, then delete low-quality companies, committing one step per operation.

    Returns the full summary as of every step. A rerun on the same directory commits only the missing steps.
    """
    store_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    version = create_store(spark, data_dir, store_dir)
    for delivery_number, records in enumerate(
        cut_into_deliveries(raw, delivery_times), 1
    ):
        version = load_delivery(
            version, records, f"delivery {delivery_number}", settings
        )
    return read_summary_history(
        delete_low_quality_companies(version, "deletion after the deliveries", settings)
    )


def load_store_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    steps_per_compaction: int = 32,
) -> DataFrame:
    """Idempotently load the records in ``data_dir`` into the store in ``output_dir`` and return its summary.

    A missing store is initialized from the tables in ``tables_dir``. Compaction runs once ``steps_per_compaction``
    delta steps have accumulated. If it conflicts with a concurrent commit, it is deferred to a later load.
    """
    path = f"{data_dir}/company_records.parquet"
    version = create_store(
        spark, tables_dir or data_dir, output_dir or default_output_dir(spark)
    )
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(path)
    version = load_delivery(version, raw, fingerprint(spark, path), settings)
    if version.step - version.full_step >= max(steps_per_compaction, 1):
        with suppress(ConcurrentCommitError):
            version = compact_store(version)
    return version.summary()


def open_store(
    spark: SparkSession, store_dir: str, step: int | None = None
) -> StoreVersion:
    """Open the store as of the given step, defaulting to the latest."""
    commit_log = CommitLog(spark, store_dir)
    step = commit_log.last() if step is None else step
    metadata = None if step is None else commit_log.note(step)
    if metadata is None:
        raise ValueError(f"{store_dir} has no such step")
    return StoreVersion(
        commit_log,
        step,
        metadata["full_step"],
        metadata["labels"],
        metadata["last_social_id"],
    )


def create_store(spark: SparkSession, tables_dir: str, store_dir: str) -> StoreVersion:
    """Create a store from the tables in ``tables_dir`` if it doesn't exist, and return its latest version."""
    commit_log = CommitLog(spark, store_dir)
    if commit_log.note(0) is None:
        validate_tables(spark, tables_dir, ["companies", "company_social_media"])
        paths = get_table_paths(spark, tables_dir)
        companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
        social_media = spark.read.schema(schemas.SOCIAL_MEDIA).parquet(
            paths["company_social_media"]
        )
        with commit_log.commit(0) as commit:
            last_social_id = social_media.agg(F.max("social_id")).first()[0] or 0
            commit.note.update(
                full_step=0, labels=["initial"], last_social_id=last_social_id
            )
            _write_snapshot(commit, 0, "companies", companies)
            _write_snapshot(commit, 0, "company_social_media", social_media)
            _write_snapshot(
                commit, 0, "summary_totals", summary_totals(companies, social_media)
            )
    return open_store(spark, store_dir)


def load_delivery(
    version: StoreVersion, raw: DataFrame, label: str, settings: Settings = DEFAULTS
) -> StoreVersion:
    """Upsert raw records and their social media links as the next step, and return the store's latest version.

    Rejected records are written to the step's ``quarantined_records``. This is a no-op if the label is already committed.

    Raises:
        ConcurrentCommitError: If another step was committed after ``version``, either before or during this write.
    """
    spark = version.steps.spark
    step = version.step + 1
    if label in (latest := _reopen_store(version)).labels:
        return latest
    ensure_checkpoint_dir(spark)

    rejected = col("reason").isNotNull()
    delivered = raw.drop(*schemas.SITE_TEXT_COLUMNS).withColumn(
        "delivered", struct("*")
    )
    rows = build_company_rows(
        clean_records(delivered, settings, keep_nameless=True),
        settings.run_time,
        keep=["delivered"],
    )
    rows = rows.withColumn("delivered", when(rejected, col("delivered"))).checkpoint()
    accepted = rows.filter(~rejected)

    old_companies = version.rows_of("companies", accepted).checkpoint()
    old_links = version.rows_of("company_social_media", accepted).checkpoint()
    batch = build_social_media_batch(accepted, settings.run_time)
    links = upsert_child_rows(
        old_links, batch, UPDATED_SOCIAL_COLUMNS, version.last_social_id
    ).checkpoint()
    last_social_id = max(
        version.last_social_id, links.agg(F.max("social_id")).first()[0] or 0
    )

    with version.steps.commit(step) as commit:
        commit.note.update(
            _next_commit_metadata(version, label), last_social_id=last_social_id
        )
        rows.filter(rejected).select("delivered.*", "reason").write.parquet(
            f"{commit.path}/quarantined_records.parquet"
        )
        companies = _write_step_table(
            commit, step, "companies", upsert_company_rows(old_companies, accepted)[0]
        )
        _write_step_table(
            commit,
            step,
            "company_social_media",
            links.filter(col("change").isNotNull()).drop("change"),
        )
        old_totals = summary_totals(old_companies, old_links)
        new_totals = summary_totals(companies, links)
        _write_summary(commit, version, _negate_totals(old_totals).union(new_totals))
    return _reopen_store(version)


def delete_low_quality_companies(
    version: StoreVersion, label: str, settings: Settings = DEFAULTS
) -> StoreVersion:
    """Delete companies below the minimum quality score, and their social media links, as the next step.

    Companies with a null score are kept. Duplicate labels and stale versions are handled as in :func:`load_delivery`.
    """
    if label in (latest := _reopen_store(version)).labels:
        return latest
    step = version.step + 1
    low_quality = version.table("companies").filter(
        col("data_quality_score") < settings.min_quality
    )
    with version.steps.commit(step) as commit:
        commit.note.update(_next_commit_metadata(version, label))
        low_quality = _write_step_table(
            commit, step, "companies", low_quality.withColumn("is_deleted", lit(True))
        )
        links = version.rows_of("company_social_media", low_quality).withColumn(
            "is_deleted", lit(True)
        )
        links = _write_step_table(commit, step, "company_social_media", links)
        _write_summary(
            commit, version, _negate_totals(summary_totals(low_quality, links))
        )
    return _reopen_store(version)


def compact_store(version: StoreVersion) -> StoreVersion:
    """Write a full snapshot as the next step. The data is unchanged, but readers no longer need earlier steps."""
    step = version.step + 1
    with version.steps.commit(step) as commit:
        commit.note.update(
            _next_commit_metadata(version, f"compaction in step {step}"), full_step=step
        )
        for name in STORE_TABLES:
            _write_snapshot(commit, step, name, version.table(name))
    return _reopen_store(version)


def read_summary_history(version: StoreVersion) -> DataFrame:
    """Return the full summary as of each ``step``, up to and including the given version."""
    history = version.summary().select(lit(version.step).alias("step"), "*")
    for step in range(version.step):
        prior_version = open_store(version.steps.spark, version.steps.folder, step)
        history = history.union(prior_version.summary().select(lit(step), "*"))
    return history


def _reopen_store(version: StoreVersion) -> StoreVersion:
    return open_store(version.steps.spark, version.steps.folder)


def _next_commit_metadata(version: StoreVersion, label: str) -> dict:
    labels = [*version.labels, label]
    return {
        "full_step": version.full_step,
        "labels": labels,
        "last_social_id": version.last_social_id,
    }


def _get_latest_rows(df: DataFrame, name: str) -> DataFrame:
    """Return the latest row for each key, excluding keys whose latest row is a tombstone."""
    latest = df.groupBy(*STORE_TABLES[name][1]).agg(
        max_by(struct(*df.columns), "changed_in").alias("row")
    )
    return (
        latest.select("row.*")
        .filter(~col("is_deleted").eqNullSafe(True))
        .drop("changed_in", "is_deleted")
    )


def _write_step_table(
    commit: PendingCommit, step: int, name: str, df: DataFrame
) -> DataFrame:
    """Write a table's rows for one step and read them back."""
    path = f"{commit.path}/{name}.parquet"
    df.withColumn("changed_in", lit(step)).write.parquet(path)
    return df.sparkSession.read.schema(STORE_TABLES[name][0]).parquet(path)


def _write_snapshot(commit: PendingCommit, step: int, name: str, df: DataFrame) -> None:
    if name in SHARDED_TABLES:
        write_sharded(
            df.withColumn("changed_in", lit(step)),
            f"{commit.path}/{name}.parquet",
            "uen",
        )
    else:
        _write_step_table(commit, step, name, df)


def _negate_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: -col(name) for name in totals.drop(*SUMMARY_GROUPS).columns}
    )


def _write_summary(
    commit: PendingCommit, version: StoreVersion, signed_deltas: DataFrame
) -> None:
    """Add signed deltas to the stored totals and write the changed groups. Empty groups are marked as deleted."""
    measures = signed_deltas.drop(*SUMMARY_GROUPS).columns
    is_change = col("is_change")
    has_changed = array_contains(
        array(*[F.sum(when(is_change, col(name))) != 0 for name in measures]), True
    )
    changed_groups = (
        signed_deltas.withColumn("is_change", lit(True))
        .unionByName(version.table("summary_totals"), allowMissingColumns=True)
        .groupBy(*SUMMARY_GROUPS)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            has_changed.alias("is_change"),
        )
        .filter(is_change)
        .select(*signed_deltas.columns, (col("company_count") == 0).alias("is_deleted"))
    )
    _write_step_table(commit, version.step + 1, "summary_totals", changed_groups)
