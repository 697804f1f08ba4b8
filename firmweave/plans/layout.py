"""Optimize the company table's physical layout: bucketing for loads, or clustering for screening queries.

Both layouts are plain Parquet and are published like any other table version, so every job can read them. A rewrite by
a job that isn't layout-aware discards the layout, and the jobs in this module then reapply it.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from firmweave.operators.clustering import cluster_by
from firmweave.plans.analytics import (
    SCREENS,
    Bounds,
    screen_companies,
    screen_condition,
)
from firmweave.plans.loading import prepare_company_rows, upsert_company_rows
from firmweave.settings import DEFAULTS, Settings, default_output_dir
from firmweave.sources import schemas
from firmweave.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from firmweave.sources.folders import read_metadata, size_in_bytes, write_metadata
from firmweave.sources.versions import get_next_step, publish_tables, get_table_path

FILE_BYTES = 128 << 20
MIN_BUCKETS = 8
# With fewer files, a space-filling curve over five columns can't give each column narrow per-file min/max ranges.
MIN_CLUSTERED_FILES = 128
CLUSTERING_COLUMNS = (
    "industry",
    "company_size",
    "revenue",
    "founding_year",
    "number_of_employees",
)


# Bucketing by registration number (uen)


def bucket_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish and return the company table bucketed and sorted by uen. This one-time shuffle avoids later ones.

    The default bucket count is a power of two that keeps files at or below 128 MB. Rerun the job when the table
    outgrows its buckets. Each uen is unique, so the buckets aren't skewed.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    step = get_next_step(spark, output_dir)
    source_path = get_table_path(spark, tables_dir, "companies")
    buckets = buckets or max(
        MIN_BUCKETS, 1 << (size_in_bytes(spark, source_path) // FILE_BYTES).bit_length()
    )

    path = f"{output_dir}/versions/{uuid4().hex}/companies.parquet"
    companies = spark.read.schema(schemas.COMPANIES).parquet(source_path)
    write_bucketed(companies.repartition(buckets, "uen"), path, "uen", buckets)
    publish_tables(
        spark, output_dir, "bucket_companies", {"companies": path}, tables_dir, step
    )
    return read_bucketed(spark, path)


def bucketed_company_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert records like ``upsert_companies``, but without shuffling the stored table. Returns the updated table.

    Only the batch is shuffled: each task merges one stored bucket with the matching batch partition and writes that
    bucket of the next version. An unbucketed table is bucketed first.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    stored_path = _ensure_bucketed(spark, tables_dir, output_dir)
    buckets = bucket_count(spark, stored_path)
    path = f"{output_dir}/companies.parquet"
    batch = prepare_company_rows(spark, data_dir, output_dir, settings)

    companies, metrics = upsert_company_rows(
        read_bucketed(spark, stored_path), batch, buckets=buckets
    )
    write_bucketed(companies, path, "uen", buckets)
    spark.createDataFrame(pa.Table.from_pylist([metrics.get])).write.json(
        f"{output_dir}/reports/company_upsert"
    )
    publish_tables(
        spark, output_dir, "bucketed_company_upsert", ["companies"], tables_dir
    )
    return read_bucketed(spark, path)


def bucketed_load_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the bucketed upsert and return a change feed for downstream replicas. See :func:`compare_versions`."""
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    after = bucketed_company_upsert(spark, data_dir, output_dir, tables_dir, settings)
    return compare_versions(
        read_bucketed(spark, _ensure_bucketed(spark, tables_dir, output_dir)), after
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each changed ``uen``, its ``change`` (inserted, updated or deleted) and an update's ``changed_columns``.

    Versions with the same bucket count are compared bucket by bucket, without a shuffle.
    """
    value_cols = before.drop("uen").columns
    old, new = col("old"), col("new")
    joined = before.select("uen", struct(*value_cols).alias("old")).join(
        after.select("uen", struct(*value_cols).alias("new")), "uen", "full"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    diff_cols = [
        when((col("change") == "updated") & ~old[name].eqNullSafe(new[name]), name)
        for name in value_cols
    ]
    changed = joined.filter(~old.eqNullSafe(new)).withColumn("change", change_type)
    return changed.select(
        "uen", "change", array_compact(array(*diff_cols)).alias("changed_columns")
    )


def companies_by_uen(
    spark: SparkSession, tables_dir: str, uens: Sequence[str]
) -> DataFrame:
    """Look up companies by uen. If the table is bucketed, bucket pruning limits the scan to the matching buckets."""
    path = get_table_path(spark, tables_dir, "companies")
    if bucket_count(spark, path):
        return read_bucketed(spark, path).filter(col("uen").isin(*uens))
    return (
        spark.read.schema(schemas.COMPANIES)
        .parquet(path)
        .filter(col("uen").isin(*uens))
    )


def _ensure_bucketed(spark: SparkSession, tables_dir: str, output_dir: str) -> str:
    """Return the path of a bucketed company table, creating a bucketed copy under ``output_dir`` if needed."""
    for candidate_dir in (tables_dir, f"{output_dir}/before"):
        if bucket_count(
            spark, path := get_table_path(spark, candidate_dir, "companies")
        ):
            return path
    bucket_companies(spark, tables_dir, f"{output_dir}/before")
    return get_table_path(spark, f"{output_dir}/before", "companies")


# Clustering for screening queries


def cluster_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    columns: Sequence[str] = CLUSTERING_COLUMNS,
    files: int | None = None,
) -> DataFrame:
    """Publish and return the company table clustered by the columns that screens filter on.

    A filter on any clustering column skips most of the table, and a filter on several skips more. Each extra column
    weakens data skipping on the others, so list only columns used in filters. By default files are at most about 128 MB.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    step = get_next_step(spark, output_dir)
    source_path = get_table_path(spark, tables_dir, "companies")
    files = files or max(
        MIN_CLUSTERED_FILES, math.ceil(size_in_bytes(spark, source_path) / FILE_BYTES)
    )

    path = f"{output_dir}/versions/{uuid4().hex}/companies.parquet"
    cluster_by(
        spark.read.schema(schemas.COMPANIES).parquet(source_path), columns, "uen", files
    ).write.parquet(path)
    write_metadata(spark, path, {"clustered_by": list(columns)})
    publish_tables(
        spark, output_dir, "cluster_companies", {"companies": path}, tables_dir, step
    )
    return spark.read.schema(schemas.COMPANIES).parquet(path)


def clustered_company_screens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screens: Mapping[str, Mapping[str, Bounds]] = SCREENS,
) -> DataFrame:
    """Run ``screen_companies`` against the clustered table, clustering it first if needed."""
    conditions = {name: screen_condition(screen) for name, screen in screens.items()}
    return screen_companies(
        spark, _ensure_clustered(spark, data_dir, output_dir), conditions
    )


def screen_skipping_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screens: Mapping[str, Mapping[str, Bounds]] = SCREENS,
) -> DataFrame:
    """Report data skipping per screen, to help choose clustering columns and decide when to recluster.

    For each ``screen``, returns the ``matching_rows``, the ``files_read`` and ``rows_read`` after min/max pruning,
    the table's ``files`` and ``total_rows``, and the fraction of rows skipped as ``skipped_share``.
    """
    path = get_table_path(
        spark, _ensure_clustered(spark, data_dir, output_dir), "companies"
    )
    screen_stats = []
    for name, screen in screens.items():
        range_checks = [
            F.max(column) >= bounds.lowest for column, bounds in screen.items()
        ]
        range_checks += [
            F.min(column) <= upper
            for column, (_, upper) in screen.items()
            if upper is not None
        ]
        is_read = reduce(operator.and_, range_checks)
        matches = count_if(screen_condition(screen))
        screen_stats.append(
            struct(
                lit(name).alias("screen"),
                is_read.alias("is_read"),
                matches.alias("matches"),
            )
        )
    return (
        spark.read.schema(schemas.COMPANIES)
        .parquet(path)
        .groupBy("_metadata.file_path")
        .agg(count("*").alias("file_rows"), array(*screen_stats).alias("outcomes"))
        .select("file_rows", inline("outcomes"))
        .groupBy("screen")
        .agg(
            F.sum("matches").alias("matching_rows"),
            count_if("is_read").alias("files_read"),
            F.sum(when(col("is_read"), col("file_rows")).otherwise(0)).alias(
                "rows_read"
            ),
            count("*").alias("files"),
            F.sum("file_rows").alias("total_rows"),
        )
        .withColumn("skipped_share", 1 - col("rows_read") / col("total_rows"))
    )


def _ensure_clustered(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> str:
    """Return ``tables_dir`` if its company table is clustered, or publish a clustered copy and return its directory."""
    if "clustered_by" in (
        read_metadata(spark, get_table_path(spark, tables_dir, "companies")) or {}
    ):
        return tables_dir
    output_dir = output_dir or default_output_dir(spark)
    cluster_companies(spark, tables_dir, output_dir)
    return output_dir
