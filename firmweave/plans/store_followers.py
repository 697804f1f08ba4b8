"""Change data capture for the company store: a feed for downstream systems and an incrementally updated name index.

Both read only the before and after images of the companies written by the store's steps.

The index has its own commit log. Its first step holds the postings for all names. Later steps add postings for new and
renamed companies, and *tombstone* the earlier postings of renamed and deleted ones, so a load that leaves a name
unchanged adds nothing to the index. A periodic full rebuild drops the tombstoned postings.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmweave.plans.deliveries import DELIVERY_TIMES
from firmweave.plans.incremental_store import (
    StoreVersion,
    incremental_store_refresh,
    open_store,
)
from firmweave.plans.layout import compare_versions
from firmweave.plans.name_search import (
    ENGLISH_SEARCHES,
    NAME_POSTINGS_SCHEMA,
    NAME_TERMS_SCHEMA,
    search_postings,
    write_postings,
)
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources.folders import CommitLog, read_folders

CHANGE_FEED_SCHEMA = (
    "step int, uen string, change string, changed_columns array<string>"
)
NAME_TOMBSTONES_SCHEMA = "retired_uen string, retired_in int"


def store_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_times: Sequence[datetime] = DELIVERY_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the store in ``output_dir`` and return its full change feed (see :func:`read_change_feed`)."""
    store_dir = output_dir or default_output_dir(spark)
    incremental_store_refresh(spark, data_dir, store_dir, delivery_times, settings)
    return read_change_feed(open_store(spark, store_dir))


def read_change_feed(version: StoreVersion, after_step: int = 0) -> DataFrame:
    """Return each inserted, updated or deleted ``uen`` and its ``changed_columns``, per ``step`` up to ``version``.

    Consumers pass the last step they processed as ``after_step``. Compactions change no data and produce no rows.
    """
    spark = version.steps.spark
    versions = [
        open_store(spark, version.steps.folder, step)
        for step in range(after_step, version.step + 1)
    ]
    changes = [
        compare_versions(*current.written_since(previous)).select(
            lit(current.step).alias("step"), "*"
        )
        for previous, current in pairwise(versions)
    ]
    return reduce(DataFrame.union, changes, read_folders(spark, [], CHANGE_FEED_SCHEMA))


def live_name_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    texts: Sequence[str] = ENGLISH_SEARCHES,
    delivery_times: Sequence[datetime] = DELIVERY_TIMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run English name searches against the store in ``output_dir`` after applying its deliveries and deletions.

    The index is built from the store's initial version and then updated incrementally.
    """
    store_dir = output_dir or default_output_dir(spark)
    incremental_store_refresh(spark, data_dir, store_dir, delivery_times, settings)
    index = CommitLog(spark, f"{store_dir}/name_index")
    sync_name_index(open_store(spark, store_dir, step=0), index)
    sync_name_index(open_store(spark, store_dir), index)
    queries = spark.createDataFrame(
        pa.table({"search_text": pa.array(list(texts), pa.string())})
    )
    return search_synced_index(queries, index)


def sync_name_index(
    version: StoreVersion, index: CommitLog, steps_per_rebuild: int = 32
) -> None:
    """Sync the index to a store version in one atomic commit. No-op if it is already at or past that version.

    Raises:
        ValueError: If the index was built from a different store.
        ConcurrentCommitError: If another writer commits the index's next step first.
    """
    spark, step = index.spark, (index.last() or 0) + 1
    last_sync = index.note(step - 1)
    store_id = version.steps.note(0)["attempt"]
    if last_sync and last_sync["store_id"] != store_id:
        raise ValueError(
            f"The index in {index.folder} follows another store than {version.steps.folder}"
        )
    if last_sync and last_sync["store_step"] >= version.step:
        return

    if last_sync is None or step - last_sync["full_step"] >= steps_per_rebuild:
        rebuild_step = step
        added = version.table("companies")
        tombstones = added.limit(0)
    else:
        ensure_checkpoint_dir(spark)
        before_df, after_df = version.written_since(
            open_store(spark, version.steps.folder, last_sync["store_step"])
        )
        names = before_df.select("uen", col("company_name").alias("former_name")).join(
            after_df, "uen", "full"
        )
        changes = names.filter(~col("former_name").eqNullSafe(col("company_name")))
        changes = changes.select("uen", "former_name", "company_name").checkpoint()
        rebuild_step = last_sync["full_step"]
        added = changes
        tombstones = changes.dropna(subset=["former_name"])

    with index.commit(step) as pending_commit:
        pending_commit.note.update(
            store_id=store_id, store_step=version.step, full_step=rebuild_step
        )
        write_postings(
            added.select("uen", "company_name", lit(step).alias("indexed_in")),
            pending_commit.path,
        )
        tombstones = tombstones.select(
            col("uen").alias("retired_uen"), lit(step).alias("retired_in")
        )
        tombstones.write.parquet(f"{pending_commit.path}/retired_names.parquet")


def search_synced_index(queries: DataFrame, index: CommitLog) -> DataFrame:
    """Return one row per distinct ``search_text`` and matching company, reading only the index.

    Results are the same as for a freshly built index.
    """
    last_step = index.last()
    if last_step is None:
        raise ValueError(f"There is no index in {index.folder}")
    steps = range(index.note(last_step)["full_step"], last_step + 1)
    postings = index.read(
        steps, f"{NAME_POSTINGS_SCHEMA}, indexed_in int", "name_postings.parquet"
    )
    tombstones = index.read(steps[1:], NAME_TOMBSTONES_SCHEMA, "retired_names.parquet")
    is_tombstoned = (col("uen") == col("retired_uen")) & (
        col("indexed_in") < col("retired_in")
    )
    # Document frequencies include tombstoned postings, since a search still has to scan them.
    terms = index.read(steps, NAME_TERMS_SCHEMA, "name_terms.parquet")
    doc_frequencies = terms.groupBy("term").agg(F.sum("companies").alias("companies"))
    return search_postings(
        queries, postings.join(tombstones, is_tombstoned, "left_anti"), doc_frequencies
    )
