"""Store-wide maintenance: run jobs sequentially, enforce referential integrity and merge placeholder companies."""

from collections.abc import Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from firmweave.functions.text import NON_SPACE
from firmweave.operators.skew import skew_join
from firmweave.plans import analytics, enrichment, layout, loading, matching, quality
from firmweave.plans.cleaning import clean_name, normalize_name
from firmweave.plans.similar_names import find_closest_names
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.schemas import LIST_FIELDS, LOG_KEYS, SCORE_TYPE
from firmweave.sources.versions import (
    TABLE_VERSIONS_SCHEMA,
    validate_tables,
    get_current_versions,
    get_next_step,
    publish_tables,
    get_table_paths,
)

MAINTENANCE_JOBS = (
    "upsert_companies",
    "load_company_tables",
    "company_analytics_refresh",
    "cascade_delete_companies",
    "company_analytics_refresh",
    "cascade_delete_companies",
)
# Minimum name similarity score for merging a placeholder into a registered company.
MIN_PLACEHOLDER_MATCH_SCORE = 90


# Job orchestration


def maintain_company_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = MAINTENANCE_JOBS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the named jobs sequentially on the store in ``output_dir``, each reading the latest table versions.

    A new store is initialized as step 0 from the stored tables and LLM responses in ``data_dir``. An existing store
    resumes from its last step. Each job writes to its own directory, and its tables are published only after it
    completes, so a failed or interrupted step leaves the store unchanged. If another writer publishes a step in the
    meantime, the job's output is stale: it is not published, and ConcurrentCommitError is raised.

    Returns each table's row count, distinct UEN count and mean quality score for the starting step and each new step.
    """
    store_dir = output_dir or default_output_dir(spark)
    load_jobs = (
        loading.upsert_companies,
        loading.upsert_social_media,
        loading.upsert_financials,
        loading.insert_headquarters,
        loading.field_lineage,
        loading.load_company_tables,
        loading.cascade_delete_companies,
        consolidate_stand_in_companies,
        layout.bucketed_company_upsert,
    )
    job_registry = {job.__name__: partial(job, settings=settings) for job in load_jobs}
    for job in (
        analytics.company_analytics_refresh,
        layout.bucket_companies,
        layout.cluster_companies,
    ):
        job_registry[job.__name__] = job
    if unknown_jobs := [name for name in jobs if name not in job_registry]:
        raise ValueError(
            f"Unknown jobs {unknown_jobs}; a store can run {', '.join(job_registry)}"
        )

    if not get_current_versions(spark, store_dir):
        seed_tables = [*schemas.STORED_TABLES, "llm_responses"]
        initial_dir = f"{store_dir}/steps/{uuid4().hex}"
        validate_tables(spark, data_dir, seed_tables)
        initial_paths = {
            table: path
            for table, path in get_table_paths(spark, data_dir).items()
            if table in seed_tables
        }
        empty_tables = {
            "company_field_sources": schemas.FIELD_SOURCES,
            "company_analytics": schemas.ANALYTICS,
        }
        for table, schema in empty_tables.items():
            initial_paths[table] = f"{initial_dir}/{table}.parquet"
            spark.createDataFrame([], schema).limit(0).write.parquet(
                initial_paths[table]
            )
        publish_tables(
            spark, store_dir, "initial", initial_paths, started_from=store_dir, step=0
        )
    first_step = get_next_step(spark, store_dir) - 1

    for step, name in enumerate(jobs, first_step + 1):
        step_id = uuid4().hex
        job_registry[name](
            spark,
            data_dir,
            output_dir=f"{store_dir}/steps/{step_id}",
            tables_dir=store_dir,
        )
        job_versions = get_current_versions(spark, f"{store_dir}/steps/{step_id}")
        written_paths = {
            row["table_name"]: row["path"]
            for row in job_versions
            if step_id in row["path"]
        }
        publish_tables(
            spark, store_dir, name, written_paths, started_from=store_dir, step=step
        )

    # Compute stats once per table version, even if several steps share it. Missing columns are read as null.
    versions = spark.read.schema(TABLE_VERSIONS_SCHEMA).parquet(
        f"{store_dir}/table_versions.parquet"
    )
    versions = versions.filter(col("step") >= first_step)
    version_dfs = [
        spark.read.schema(f"uen string, data_quality_score {SCORE_TYPE}")
        .parquet(path)
        .withColumn("path", lit(path))
        for path in sorted({row.path for row in versions.collect()})
    ]
    mean_score = try_divide(
        F.sum("data_quality_score").cast("double"), count("data_quality_score")
    )
    table_stats = (
        reduce(DataFrame.union, version_dfs)
        .groupBy("path")
        .agg(
            count("*").alias("rows"),
            count_distinct("uen").alias("uens"),
            mean_score.alias("avg_quality_score"),
        )
    )
    return (
        versions.join(table_stats, "path", "left")
        .fillna(0, ["rows", "uens"])
        .select(
            col("step").cast("int"),
            "table_name",
            "job",
            col("rows").alias("row_count"),
            when(col("table_name") != "company_analytics", col("uens")).alias(
                "distinct_uens"
            ),
            "avg_quality_score",
        )
    )


# Referential integrity of the lineage and log tables


def enforce_log_table_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find orphan keys in the lineage table and the three log tables, then cascade-delete low-quality companies.

    Each table is read from ``tables_dir`` if present, and otherwise built by its own job. Writes ``orphan_keys``, then
    writes the filtered companies, lineage and log tables and publishes those five atomically.
    Returns one row of counts per foreign key. Rows with a null key are neither counted as orphans nor deleted.
    """
    output_dir, tables_dir = (
        output_dir or default_output_dir(spark),
        tables_dir or data_dir,
    )
    paths = get_table_paths(spark, tables_dir)
    staging_dir = f"{output_dir}/before"
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )

    if "company_field_sources" not in paths:
        loading.field_lineage(spark, data_dir, staging_dir, tables_dir, settings)
    if "entity_matches" not in paths:
        matching.entity_match_log(spark, data_dir, staging_dir, settings)
    if "data_quality_log" not in paths:
        quality.constraint_audit(spark, tables_dir, staging_dir, settings)
    if "llm_processing_log" not in paths:
        enrichment.llm_processing_log(spark, data_dir, staging_dir)
    logs = {
        table: spark.read.parquet(paths.get(table, f"{staging_dir}/{table}.parquet"))
        for table in LOG_KEYS
    }

    # Aggregate by key before joining to the parent table, so a hot key is a single row and cannot skew the join.
    foreign_keys = [
        (table, key, companies.select("uen")) for table, key in LOG_KEYS.items()
    ]
    foreign_keys.append(
        ("company_field_sources", "source_id", sources.select("source_id"))
    )
    orphan_dfs = [
        logs[table]
        .filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .join(parent_keys.toDF(key).withColumn("has_parent", lit(True)), key, "left")
        .filter(col("has_parent").isNull())
        .select(lit(table), lit(key), col(key).cast("string"), "count")
        .toDF("table_name", "key_column", "key", "row_count")
        for table, key, parent_keys in foreign_keys
    ]
    reduce(DataFrame.union, orphan_dfs).write.parquet(
        f"{output_dir}/orphan_keys.parquet"
    )

    is_low_quality = coalesce(
        col("data_quality_score") < settings.min_quality, lit(False)
    )
    for table, key in LOG_KEYS.items():
        remaining = skew_join(
            logs[table],
            companies.filter(is_low_quality).select(col("uen").alias(key)),
            key,
            "left_anti",
        )
        remaining.select(*logs[table].columns).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    companies.filter(~is_low_quality).write.parquet(f"{output_dir}/companies.parquet")
    publish_tables(
        spark,
        output_dir,
        "enforce_log_table_keys",
        ["companies", *LOG_KEYS],
        started_from=tables_dir,
    )

    row_count_dfs = [
        df.select(lit(table), count("*") * is_before, count("*") * (1 - is_before))
        for table, log in logs.items()
        for df, is_before in (
            (log, 1),
            (spark.read.schema(log.schema).parquet(f"{output_dir}/{table}.parquet"), 0),
        )
    ]
    key_columns = coalesce(
        *[
            when(
                col("table_name") == table,
                lit([key for name, key, _ in foreign_keys if name == table]),
            )
            for table in logs
        ]
    )
    orphan_counts = (
        spark.read.parquet(f"{output_dir}/orphan_keys.parquet")
        .groupBy("table_name", "key_column")
        .agg(F.sum("row_count").alias("orphan_rows"), count("*").alias("orphan_keys"))
    )
    return (
        reduce(DataFrame.union, row_count_dfs)
        .toDF("table_name", "before", "after")
        .groupBy("table_name")
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
        .withColumn("key_column", explode(key_columns))
        .join(orphan_counts, ["table_name", "key_column"], "left")
        .fillna(0, ["orphan_rows", "orphan_keys"])
        .withColumn("rows_deleted", col("rows_before") - col("rows_after"))
        .select(
            "table_name",
            "key_column",
            "rows_before",
            "orphan_rows",
            "orphan_keys",
            "rows_deleted",
            "rows_after",
        )
    )


# Company deduplication


def consolidate_stand_in_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge each company with a placeholder UEN into its registered record, matching by website and then by name.

    The placeholder fills missing values in the registered record, and its child rows are remapped to the registered
    UEN. So are its rows in the lineage, log and LLM response tables, if those exist. If lineage keys then collide, the
    registered company's row is kept, falling back to that of the lowest placeholder UEN. Publishes all these tables
    atomically and logs each merge in ``stand_in_merges``. Returns the remaining companies, each with its merged
    placeholders (``merged_uens``) and the number of rows remapped in the three child tables (``moved_rows``).
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    paths = {
        table: path
        for table, path in get_table_paths(spark, data_dir).items()
        if table == "llm_responses"
    }
    paths |= get_table_paths(spark, tables_dir)
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    child_dfs = {
        table: spark.read.schema(ddl).parquet(paths[table])
        for table, ddl in schemas.CHILD_TABLES.items()
    }
    logs = {
        table: spark.read.parquet(paths[table])
        for table in (*LOG_KEYS, "llm_responses")
        if table in paths
    }

    # Match by website, falling back to fuzzy name matching only when that fails. Break ties by lowest UEN.
    keys = companies.select(
        "uen", "website", normalize_name(clean_name(col("company_name"))).alias("name")
    )
    registered = keys.filter(~col("uen").endswith("T"))
    placeholders = keys.filter(col("uen").endswith("T"))
    websites = (
        registered.filter(col("website").rlike(NON_SPACE))
        .groupBy("website")
        .agg(F.min("uen").alias("owner"))
    )
    has_website_match = col("owner").isNotNull()
    placeholders = (
        skew_join(placeholders, websites, "website", "left")
        .select("uen", "owner", when(~has_website_match, col("name")).alias("name"))
        .checkpoint()
    )
    known_names = registered.groupBy("name").agg(F.min("uen").alias("rank"))
    name_matches = find_closest_names(
        placeholders.select("name").distinct(),
        known_names,
        MIN_PLACEHOLDER_MATCH_SCORE,
        settings.name_digits_must_match,
    )
    merges = skew_join(placeholders, name_matches, "name", "left").select(
        col("uen").alias("stand_in_uen"),
        coalesce("owner", "partner_rank").alias("registered_uen"),
        when(has_website_match, "website_exact")
        .otherwise("name_fuzzy")
        .alias("match_type"),
        when(has_website_match, 1.0).otherwise(col("score") / 100).alias("match_score"),
    )
    merges.filter(col("registered_uen").isNotNull()).write.parquet(
        f"{output_dir}/stand_in_merges.parquet"
    )
    merges = spark.read.parquet(f"{output_dir}/stand_in_merges.parquet")
    uen_mapping = merges.select(col("stand_in_uen").alias("uen"), "registered_uen")

    # Remap foreign keys from placeholder UENs to registered UENs.
    for table, df in (child_dfs | logs).items():
        key = LOG_KEYS.get(table, "uen")
        remapped = (
            skew_join(df, uen_mapping.toDF(key, "registered_uen"), key, "left")
            .withColumn("moved_from", when(col("registered_uen").isNotNull(), col(key)))
            .withColumn(key, coalesce("registered_uen", key))
        )
        if table == "company_field_sources":
            preferred_row = min_by(struct(*df.columns), struct("moved_from")).alias(
                "row"
            )
            remapped = (
                remapped.groupBy(*loading.LINEAGE_KEYS)
                .agg(preferred_row)
                .select("row.*")
            )
        remapped.select(*df.columns).write.parquet(f"{output_dir}/{table}.parquet")

    # Merge each matched company with its placeholders. The registered row comes first, then placeholders by UEN.
    members = (
        merges.select("stand_in_uen", "registered_uen", "stand_in_uen")
        .union(merges.select("registered_uen", "registered_uen", lit("")).distinct())
        .toDF("uen", "entity_id", "record_id")
    )
    scalar_fields = companies.drop(
        "uen", "data_quality_score", "last_updated", *LIST_FIELDS
    ).columns
    merged = matching.merge_entity_records(
        companies.join(members, "uen"), scalar_fields, LIST_FIELDS
    ).withColumns(
        {
            "uen": col("entity_id"),
            "data_quality_score": (loading.filled_fields() / loading.TOTAL_FIELDS).cast(
                SCORE_TYPE
            ),
            "last_updated": lit(settings.run_time.isoformat()).cast("timestamp_ntz"),
        }
    )
    remaining = companies.join(members, "uen", "left_anti").unionByName(
        merged.select(*companies.columns)
    )
    remaining.write.parquet(f"{output_dir}/companies.parquet")
    publish_tables(
        spark,
        output_dir,
        "consolidate_stand_in_companies",
        ["companies", *child_dfs, *logs],
        tables_dir,
    )

    child_counts = (
        reduce(DataFrame.union, [df.select("uen") for df in child_dfs.values()])
        .groupBy("uen")
        .count()
    )
    merge_summary = (
        uen_mapping.join(child_counts, "uen", "left")
        .groupBy("registered_uen")
        .agg(
            sort_array(collect_list("uen")).alias("merged_uens"),
            F.sum("count").alias("moved_rows"),
        )
        .withColumnRenamed("registered_uen", "uen")
    )
    return (
        spark.read.parquet(f"{output_dir}/companies.parquet")
        .join(merge_summary, "uen", "left")
        .withColumn("merged_uens", coalesce("merged_uens", array()))
        .fillna(0, ["moved_rows"])
    )
