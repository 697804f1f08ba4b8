"""Load records into the company table and its child tables, and maintain those tables.

Jobs never modify tables in place. Each job reads the current version from ``tables_dir``, writes the next version to
its own ``output_dir`` and publishes it there along with the unchanged tables. This makes loads atomic: on failure the
existing tables are unaffected, and on success ``output_dir`` becomes the ``tables_dir`` of whichever job runs next.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    length,
    lit,
    lpad,
    max_by,
    md5,
    min_by,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    when,
)

from firmweave.operators.skew import skew_join, with_new_ids
from firmweave.plans.cleaning import MISSING_NAME_REASON, clean_records
from firmweave.plans.market import sources_of_texts
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.schemas import (
    LIST_FIELDS,
    MONEY_TYPE,
    SCORE_TYPE,
    SOCIAL_FIELDS,
    UNKNOWN_SIZE,
)
from firmweave.sources.versions import publish_tables, get_table_path, get_table_paths

PLACEHOLDER_UEN_YEAR = 2020
# Columns that an upsert overwrites for an existing company. All other columns are set on insert only.
UPDATED_COLUMNS = (
    "company_name",
    "website",
    "industry",
    "number_of_employees",
    "company_size",
    "revenue",
    "contact_email",
    "contact_phone",
    *LIST_FIELDS,
    "data_quality_score",
    "last_updated",
)
UPDATED_SOCIAL_COLUMNS = (*SOCIAL_FIELDS, "updated_at")
UPDATED_FINANCIAL_COLUMNS = ("annual_revenue", "revenue_year", "updated_at")

# Fields tracked in the lineage table. Keywords are also tracked, but are always attributed to the language model.
LINEAGE_FIELDS = (
    "company_name",
    "website",
    "industry",
    "contact_email",
    "contact_phone",
)
MODEL_SOURCE = "Local Language Model"
UNKNOWN_SOURCE = "Unknown"
LINEAGE_CONFIDENCE = 0.8
LINEAGE_KEYS = ["uen", "field_name", "source_id"]

# The stored quality score counts these fields, a known company size and the three array columns. The denominator is
# the table's total field count rather than the number of scored fields, so the maximum score is 0.60.
SCORED_FIELDS = (
    "company_name",
    "website",
    "industry",
    "number_of_employees",
    "revenue",
    "founding_year",
    "contact_email",
    "contact_phone",
)
TOTAL_FIELDS = 20
# SQL UDF that exposes the same score to SQL users.
CREATE_SCORE_FUNCTION = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION company_quality_score(
        company_name string, website string, industry string, number_of_employees int, revenue {MONEY_TYPE},
        founding_year int, contact_email string, contact_phone string, company_size string,
        keywords array<string>, products_offered array<string>, services_offered array<string>
    ) RETURNS {SCORE_TYPE}
    RETURN (
        nvl2(company_name, 1, 0) + nvl2(website, 1, 0) + nvl2(industry, 1, 0) + nvl2(number_of_employees, 1, 0)
        + nvl2(revenue, 1, 0) + nvl2(founding_year, 1, 0) + nvl2(contact_email, 1, 0) + nvl2(contact_phone, 1, 0)
        + if(company_size <> '{UNKNOWN_SIZE}', 1, 0) + if(size(keywords) > 0, 1, 0)
        + if(size(products_offered) > 0, 1, 0) + if(size(services_offered) > 0, 1, 0)
    ) / {TOTAL_FIELDS}"""

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# RFC 4180 quoting. Null is written as \N to distinguish it from the empty string.
CSV_OPTIONS = JSON_OPTIONS | {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Row preparation and validation


def prepare_company_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return valid records conformed to the company schema, and quarantine invalid ones with a rejection reason."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    raw = raw.drop(*schemas.SITE_TEXT_COLUMNS)

    # Keep the raw record on rejected rows so that a single cleaning pass produces both outputs.
    cleaned = clean_records(
        raw.withColumn("delivered", struct("*")), settings, keep_nameless=True
    )
    is_rejected = col("reason").isNotNull()
    prepared = build_company_rows(cleaned, settings.run_time, keep=["delivered"])
    prepared = prepared.withColumn("delivered", when(is_rejected, col("delivered")))
    prepared.write.parquet(f"{output_dir}/prepared_rows.parquet")

    rows = spark.read.parquet(f"{output_dir}/prepared_rows.parquet")
    rows.filter(is_rejected).select("delivered.*", "reason").write.parquet(
        f"{output_dir}/quarantined_records.parquet"
    )
    return rows.filter(~is_rejected).drop("reason", "delivered")


def build_company_rows(
    cleaned: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform cleaned records to the company schema, setting ``reason`` on rows that violate a constraint.

    Records without a registration number (UEN) get a deterministic placeholder: the founding year, a six-digit hash
    of the name and a "T" suffix. Columns in ``keep`` pass through. Write or checkpoint the result before filtering on
    ``reason``, or Spark re-evaluates the cleaning expressions for the filter.
    """
    year = coalesce("founding_year", lit(PLACEHOLDER_UEN_YEAR))
    name_hash = (
        conv(substring(md5("company_name"), 1, 8), 16, 10).cast("bigint") % 1_000_000
    )
    placeholder_uen = concat(
        year.cast("string"), lpad(name_hash.cast("string"), 6, "0"), lit("T")
    )
    run_ts = lit(run_time.isoformat()).cast("timestamp_ntz")
    return cleaned.select(
        "record_id",
        coalesce("uen", placeholder_uen).alias("uen"),
        "company_name",
        "company_name_normalized",
        "website",
        "hq_country",
        "no_of_locations",
        "industry",
        col("number_of_employees").try_cast("int").alias("number_of_employees"),
        coalesce("company_size", lit(UNKNOWN_SIZE)).alias("company_size"),
        coalesce("is_it_delisted", lit(False)).alias("is_it_delisted"),
        "stock_exchange_code",
        col("revenue").try_cast(MONEY_TYPE).alias("revenue"),
        "founding_year",
        "contact_email",
        "contact_phone",
        *LIST_FIELDS,
        col("data_quality_score").cast(SCORE_TYPE).alias("data_quality_score"),
        run_ts.alias("last_updated"),
        run_ts.alias("created_at"),
        "source_of_data",
        *SOCIAL_FIELDS,
        when(col("company_name").isNull(), MISSING_NAME_REASON)
        .otherwise(first_constraint_violation(cleaned.columns))
        .alias("reason"),
        *keep,
    )


def first_constraint_violation(columns: Sequence[str]) -> Column:
    """Return an expression for the first company table constraint that a row violates, or null if it is valid."""
    violations = []
    for name, target_type in (("number_of_employees", "int"), ("revenue", MONEY_TYPE)):
        in_range = coalesce(col(name).try_cast(target_type) >= 0, col(name).isNull())
        violations.append(when(~in_range, f"{name} out of range"))
    violations.append(
        when(~col("industry").isin(*schemas.INDUSTRIES), "unlisted industry")
    )
    for name, max_length in schemas.LENGTH_LIMITS.items():
        if name in columns:
            violations.append(when(length(name) > max_length, f"{name} too long"))
    return coalesce(*violations)


# Company table


def upsert_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert records into the company table, write a row count report and return the updated table."""
    output_dir = output_dir or default_output_dir(spark)
    existing = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir or data_dir, "companies")
    )
    rows = prepare_company_rows(spark, data_dir, output_dir, settings)

    companies, metrics = upsert_company_rows(existing, rows)
    companies.write.parquet(f"{output_dir}/companies.parquet")
    spark.createDataFrame(pa.Table.from_pylist([metrics.get])).write.json(
        f"{output_dir}/reports/company_upsert"
    )
    publish_tables(
        spark, output_dir, "upsert_companies", ["companies"], tables_dir or data_dir
    )
    return spark.read.parquet(f"{output_dir}/companies.parquet")


def upsert_company_rows(
    existing: DataFrame,
    rows: DataFrame,
    order_by: str = "record_id",
    updated: Sequence[str] = UPDATED_COLUMNS,
    buckets: int | None = None,
) -> tuple[DataFrame, Observation]:
    """Upsert rows as if applied sequentially by ``order_by``, and return the merged table and row count metrics.

    A new UEN takes all columns from its first row. Every other row overwrites only the ``updated`` columns, even with
    nulls. Rows are deduplicated by UEN before the join to keep it one-to-one. For a bucketed table, pass ``buckets``
    to repartition the batch to match, which avoids shuffling the existing table. The metrics are available only after
    the result has been written.
    """
    insert_only_cols = [name for name in existing.columns if name not in updated]
    batch = rows.groupBy("uen").agg(
        min_by(struct(*insert_only_cols), order_by).alias("first"),
        max_by(struct(*updated), order_by).alias("last"),
    )
    if buckets:
        batch = batch.repartition(buckets, "uen")
    joined = existing.withColumn("stored", lit(True)).join(batch, "uen", "full")

    in_table = col("stored").isNotNull()
    in_batch = col("last").isNotNull()
    merge_exprs = {
        name: when(in_table, col(name)).otherwise(col("first")[name])
        for name in insert_only_cols
    }
    merge_exprs |= {
        name: when(in_batch, col("last")[name]).otherwise(col(name)) for name in updated
    }
    metrics = Observation()
    observed = joined.observe(
        metrics,
        count_if(~in_table).alias("rows_inserted"),
        count_if(in_table & in_batch).alias("rows_updated"),
        count("*").alias("rows_after"),
    )
    return (
        observed.select(*[merge_exprs[name].alias(name) for name in existing.columns]),
        metrics,
    )


def recompute_quality_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all quality scores from field completeness and register the ``company_quality_score`` SQL UDF."""
    output_dir = output_dir or default_output_dir(spark)
    existing = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )

    rescored = (
        existing.withColumn("old_score", col("data_quality_score"))
        .withColumn("filled_fields", filled_fields())
        .withColumn(
            "data_quality_score", (col("filled_fields") / TOTAL_FIELDS).cast(SCORE_TYPE)
        )
    )
    rescored.select(*existing.columns).write.parquet(f"{output_dir}/companies.parquet")
    rescored.agg(count("*").alias("rows_rescored")).write.json(
        f"{output_dir}/reports/rescoring"
    )
    publish_tables(
        spark, output_dir, "recompute_quality_scores", ["companies"], data_dir
    )
    spark.sql(CREATE_SCORE_FUNCTION)
    return rescored.select("uen", "old_score", "filled_fields", "data_quality_score")


def filled_fields() -> Column:
    """Return an expression that counts how many of the twelve scored fields are populated."""
    conditions = [col(name).isNotNull() for name in SCORED_FIELDS]
    conditions.append(col("company_size") != UNKNOWN_SIZE)
    conditions += [size(name) > 0 for name in LIST_FIELDS]
    return sum(when(condition, 1).otherwise(0) for condition in conditions)


# Social media and financials


def upsert_social_media(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert social media links and return the updated table, with ``stored_id`` set for pre-existing rows."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    table_path = get_table_path(spark, tables_dir or data_dir, "company_social_media")
    existing = spark.read.schema(schemas.SOCIAL_MEDIA).parquet(table_path)

    rows = build_company_rows(clean_records(raw, settings), settings.run_time)
    rows = rows.select("record_id", "uen", *SOCIAL_FIELDS, "reason").checkpoint()
    valid_rows = rows.filter(col("reason").isNull())
    batch = build_social_media_batch(valid_rows, settings.run_time)

    last_id = existing.agg(F.max("social_id")).first()[0] or 0
    social_media = upsert_child_rows(existing, batch, UPDATED_SOCIAL_COLUMNS, last_id)
    social_media.drop("change").write.parquet(
        f"{output_dir}/company_social_media.parquet"
    )
    publish_tables(
        spark,
        output_dir,
        "upsert_social_media",
        ["company_social_media"],
        tables_dir or data_dir,
    )

    stored_id = when(col("social_id") <= last_id, col("social_id")).alias("stored_id")
    result = spark.read.parquet(f"{output_dir}/company_social_media.parquet")
    return result.select(
        "uen",
        stored_id,
        *SOCIAL_FIELDS,
        "twitter",
        "youtube",
        "tiktok",
        "created_at",
        "updated_at",
    )


def upsert_financials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert revenue and return the updated table's main columns, with ``stored_id`` set for pre-existing rows."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    table_path = get_table_path(spark, tables_dir or data_dir, "company_financials")
    existing = spark.read.schema(schemas.FINANCIALS).parquet(table_path)

    rows = build_company_rows(clean_records(raw, settings), settings.run_time)
    rows = rows.select(
        "record_id", "uen", "revenue", "stock_exchange_code", "is_it_delisted", "reason"
    ).checkpoint()
    valid_rows = rows.filter(col("reason").isNull())
    batch = build_financials_batch(valid_rows, settings.run_time)

    last_id = existing.agg(F.max("financial_id")).first()[0] or 0
    financials = upsert_child_rows(existing, batch, UPDATED_FINANCIAL_COLUMNS, last_id)
    financials.drop("change").write.parquet(f"{output_dir}/company_financials.parquet")
    publish_tables(
        spark,
        output_dir,
        "upsert_financials",
        ["company_financials"],
        tables_dir or data_dir,
    )

    return spark.read.parquet(f"{output_dir}/company_financials.parquet").select(
        "uen",
        when(col("financial_id") <= last_id, col("financial_id")).alias("stored_id"),
        "annual_revenue",
        "revenue_currency",
        "revenue_year",
        "funding_raised",
        "valuation",
        "is_profitable",
        "created_at",
        "updated_at",
    )


def build_social_media_batch(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return the social media links from each UEN's latest row that has at least one link."""
    run_ts = lit(run_time.isoformat()).cast("timestamp_ntz")
    return (
        rows.filter(coalesce(*SOCIAL_FIELDS).isNotNull())
        .groupBy("uen")
        .agg(max_by(struct(*SOCIAL_FIELDS), "record_id").alias("links"))
        .select(
            "uen", "links.*", run_ts.alias("created_at"), run_ts.alias("updated_at")
        )
    )


def build_financials_batch(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Return the revenue from each UEN's latest row that has positive revenue or a current or former stock listing."""
    run_ts = lit(run_time.isoformat()).cast("timestamp_ntz")
    return (
        rows.filter(
            (col("revenue") > 0)
            | (col("stock_exchange_code") != "")
            | col("is_it_delisted")
        )
        .groupBy("uen")
        .agg(max_by("revenue", "record_id").alias("annual_revenue"))
        .withColumns(
            {
                "revenue_currency": lit(schemas.DEFAULT_CURRENCY),
                "revenue_year": lit(run_time.year),
            }
        )
        .withColumns({"created_at": run_ts, "updated_at": run_ts})
    )


def upsert_child_rows(
    existing: DataFrame, batch: DataFrame, updated: Sequence[str], last_id: int
) -> DataFrame:
    """Upsert a batch with one row per UEN into a child table, marking inserts and updates in ``change``.

    The ``updated`` columns are overwritten in all existing rows that match a batch UEN. Unmatched UENs are inserted
    with IDs greater than ``last_id``. The table's first column must be its ID column.
    """
    id_column = existing.columns[0]
    updates = batch.select("uen", struct(*updated).alias("new"))
    is_matched = col("new").isNotNull()
    existing_rows = (
        skew_join(existing, updates, "uen", "left")
        .withColumns(
            {
                name: when(is_matched, col("new")[name]).otherwise(col(name))
                for name in updated
            }
        )
        .select(*existing.columns, when(is_matched, "updated").alias("change"))
    )
    unmatched = batch.join(existing.select("uen").distinct(), "uen", "left_anti")
    new_rows = with_new_ids(unmatched, id_column, ["uen"], after=last_id).withColumn(
        "change", lit("inserted")
    )
    return existing_rows.unionByName(new_rows, allowMissingColumns=True)


# Locations and lineage


def insert_headquarters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert missing headquarters for the loaded companies, write a row count report and return the new rows."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    table_path = get_table_path(spark, tables_dir or data_dir, "company_locations")
    existing = spark.read.schema(schemas.LOCATIONS).parquet(table_path)

    rows = build_company_rows(clean_records(raw, settings), settings.run_time)
    rows = rows.select("uen", "reason").checkpoint()
    valid_rows = rows.filter(col("reason").isNull())

    last_id = existing.agg(F.max("location_id")).first()[0] or 0
    new_rows = build_missing_headquarters(
        existing, valid_rows, settings.run_time, last_id
    )
    existing.unionByName(new_rows, allowMissingColumns=True).write.parquet(
        f"{output_dir}/company_locations.parquet"
    )
    publish_tables(
        spark,
        output_dir,
        "insert_headquarters",
        ["company_locations"],
        tables_dir or data_dir,
    )

    inserted = spark.read.parquet(f"{output_dir}/company_locations.parquet").filter(
        col("location_id") > last_id
    )
    inserted.agg(count("*").alias("rows_inserted")).write.json(
        f"{output_dir}/reports/headquarters"
    )
    return inserted.select(
        "uen", "location_type", "city", "country", "is_primary", "created_at"
    )


def build_missing_headquarters(
    locations: DataFrame, rows: DataFrame, run_time: datetime, last_id: int
) -> DataFrame:
    """Build a headquarters row for each UEN in ``rows`` that lacks one, with IDs greater than ``last_id``."""
    uens_with_hq = (
        locations.filter(col("location_type") == "headquarters")
        .select("uen")
        .distinct()
    )
    uens_without_hq = (
        rows.select("uen").distinct().join(uens_with_hq, "uen", "left_anti")
    )
    return with_new_ids(
        uens_without_hq, "location_id", ["uen"], after=last_id
    ).withColumns(
        {
            "location_type": lit("headquarters"),
            "city": lit(schemas.DEFAULT_CITY),
            "country": lit(schemas.DEFAULT_COUNTRY),
            "is_primary": lit(True),
            "created_at": lit(run_time.isoformat()).cast("timestamp_ntz"),
        }
    )


def field_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record the sources of each company's tracked fields in the lineage table and return the updated table."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )
    existing = read_lineage(spark, tables_dir or data_dir)

    rows = build_company_rows(clean_records(raw, settings), settings.run_time)
    rows = rows.select(
        "record_id", "uen", "source_of_data", *LINEAGE_FIELDS, "keywords", "reason"
    ).checkpoint()
    valid_rows = rows.filter(col("reason").isNull())

    new_rows = build_field_lineage(valid_rows, sources, settings.run_time).join(
        existing, LINEAGE_KEYS, "left_anti"
    )
    existing.unionByName(new_rows).write.parquet(
        f"{output_dir}/company_field_sources.parquet"
    )
    publish_tables(
        spark,
        output_dir,
        "field_lineage",
        ["company_field_sources"],
        tables_dir or data_dir,
    )
    return spark.read.parquet(f"{output_dir}/company_field_sources.parquet")


def read_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lineage table, or return an empty DataFrame if it does not exist yet."""
    path = get_table_paths(spark, tables_dir).get("company_field_sources")
    if path is None:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schemas.FIELD_SOURCES).limit(0)
    return spark.read.schema(schemas.FIELD_SOURCES).parquet(path)


def build_field_lineage(
    rows: DataFrame, sources: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one lineage row per company, tracked field and catalogued source that supplied the field."""
    populated = array_compact(
        array(*[when(col(name) != "", name) for name in LINEAGE_FIELDS])
    )
    record_source = coalesce("source_of_data", lit(UNKNOWN_SOURCE))
    record_fields = rows.select(
        "record_id",
        "uen",
        record_source.alias("source_of_data"),
        populated.alias("fields"),
    )
    llm_fields = rows.filter(size("keywords") > 0).select(
        "record_id", "uen", lit(MODEL_SOURCE), lit(["keywords"])
    )
    attributions = record_fields.union(llm_fields)
    return (
        skew_join(
            attributions, sources_of_texts(attributions, sources), "source_of_data"
        )
        .select("uen", explode("fields").alias("field_name"), "source_id")
        .distinct()
        .withColumn("confidence_score", lit(LINEAGE_CONFIDENCE).cast(SCORE_TYPE))
        .withColumn("extracted_at", lit(run_time.isoformat()).cast("timestamp_ntz"))
    )


# Multi-table operations


def load_company_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the company table, its three child tables and the lineage table, and return row counts per table."""
    output_dir = output_dir or default_output_dir(spark)
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )
    rows = prepare_company_rows(spark, data_dir, output_dir, settings)

    counts_by_table = load_rows(
        rows, sources, tables_dir or data_dir, output_dir, settings.run_time
    )
    publish_tables(
        spark,
        output_dir,
        "load_company_tables",
        list(counts_by_table),
        tables_dir or data_dir,
    )
    summaries = [
        {
            "table_name": table,
            "rows_before": counts["rows_after"] - counts["rows_inserted"],
            **counts,
        }
        for table, counts in counts_by_table.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summaries))


def load_rows(
    rows: DataFrame,
    sources: DataFrame,
    tables_dir: str,
    output_dir: str,
    run_time: datetime,
) -> dict[str, dict[str, int]]:
    """Write the next version of all five tables, companies first, and return their inserted, updated and total counts.

    ``rows`` is scanned once per table, so it should be backed by a materialized table.
    """
    spark = rows.sparkSession
    paths = get_table_paths(spark, tables_dir)
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    social_media = spark.read.schema(schemas.SOCIAL_MEDIA).parquet(
        paths["company_social_media"]
    )
    financials = spark.read.schema(schemas.FINANCIALS).parquet(
        paths["company_financials"]
    )
    locations = spark.read.schema(schemas.LOCATIONS).parquet(paths["company_locations"])
    lineage = read_lineage(spark, tables_dir)

    upserted, company_metrics = upsert_company_rows(companies, rows)
    rescored = upserted.withColumn(
        "data_quality_score", (filled_fields() / TOTAL_FIELDS).cast(SCORE_TYPE)
    )
    rescored.write.parquet(f"{output_dir}/companies.parquet")

    ids = (
        social_media.select("social_id")
        .unionByName(financials.select("financial_id"), allowMissingColumns=True)
        .unionByName(locations.select("location_id"), allowMissingColumns=True)
    )
    last_social_id, last_financial_id, last_location_id = (
        max_id or 0 for max_id in ids.groupBy().max().first()
    )
    social_batch = build_social_media_batch(rows, run_time)
    financials_batch = build_financials_batch(rows, run_time)
    insert_marker = lit("inserted").alias("change")
    new_locations = build_missing_headquarters(
        locations, rows, run_time, last_location_id
    ).select("*", insert_marker)
    new_lineage = (
        build_field_lineage(rows, sources, run_time)
        .join(lineage, LINEAGE_KEYS, "left_anti")
        .select("*", insert_marker)
    )
    child_tables = {
        "company_social_media": upsert_child_rows(
            social_media, social_batch, UPDATED_SOCIAL_COLUMNS, last_social_id
        ),
        "company_financials": upsert_child_rows(
            financials, financials_batch, UPDATED_FINANCIAL_COLUMNS, last_financial_id
        ),
        "company_locations": locations.unionByName(
            new_locations, allowMissingColumns=True
        ),
        "company_field_sources": lineage.unionByName(
            new_lineage, allowMissingColumns=True
        ),
    }

    def write_child_table(table: str) -> dict[str, int]:
        metrics = Observation()
        observed = child_tables[table].observe(
            metrics,
            count_if(col("change") == "inserted").alias("rows_inserted"),
            count_if(col("change") == "updated").alias("rows_updated"),
            count("*").alias("rows_after"),
        )
        observed.drop("change").write.parquet(f"{output_dir}/{table}.parquet")
        return metrics.get

    # The child tables are independent, so write them concurrently to use otherwise idle cores.
    with ThreadPoolExecutor(len(child_tables)) as pool:
        futures = {
            table: pool.submit(
                inheritable_thread_target(spark)(write_child_table), table
            )
            for table in child_tables
        }
    return {"companies": company_metrics.get} | {
        table: future.result() for table, future in futures.items()
    }


def cascade_delete_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete companies below the minimum quality score and all rows referencing them, and return counts per table.

    The delete also cascades to any lineage and log tables in ``tables_dir``. All tables are published atomically, so
    an interrupted job never leaves orphaned rows.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    paths = {"llm_responses": f"{data_dir}/llm_responses.parquet"} | get_table_paths(
        spark, tables_dir
    )
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    child_tables = {
        table: spark.read.schema(ddl).parquet(paths[table])
        for table, ddl in schemas.CHILD_TABLES.items()
    }
    child_tables["llm_responses"] = spark.read.parquet(paths["llm_responses"])
    log_tables = {
        table: spark.read.parquet(paths[table])
        for table in schemas.LOG_KEYS
        if table in paths
    }

    score = col("data_quality_score")
    uens_to_delete = companies.filter(score < settings.min_quality).select("uen")
    for table, rows in (child_tables | log_tables).items():
        join_key = schemas.LOG_KEYS.get(table, "uen")
        remaining = skew_join(
            rows, uens_to_delete.toDF(join_key), join_key, "left_anti"
        )
        remaining.select(*rows.columns).write.parquet(f"{output_dir}/{table}.parquet")
    companies.filter(score.isNull() | (score >= settings.min_quality)).write.parquet(
        f"{output_dir}/companies.parquet"
    )
    publish_tables(
        spark,
        output_dir,
        "cascade_delete_companies",
        ["companies", *child_tables, *log_tables],
        tables_dir,
    )

    counts = []
    for table, before in {"companies": companies, **child_tables}.items():
        after = spark.read.schema(before.schema).parquet(
            f"{output_dir}/{table}.parquet"
        )
        counts.append(before.select(lit(table), count("*"), lit(0)))
        counts.append(after.select(lit(table), lit(0), count("*")))
    return (
        reduce(DataFrame.union, counts)
        .toDF("table_name", "before", "after")
        .groupBy("table_name")
        .agg(
            F.sum("before").alias("rows_before"),
            (F.sum("before") - F.sum("after")).alias("rows_deleted"),
            F.sum("after").alias("rows_after"),
        )
    )


# Exports


def export_and_bulk_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the companies as CSV and JSON Lines, and append each export to the ``imported_companies`` table.

    Both formats round-trip losslessly. A record that doesn't match the schema fails the load instead of being parsed
    as nulls.
    """
    output_dir = output_dir or default_output_dir(spark)
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    string_cols = [
        name for name, data_type in companies.dtypes if data_type == "string"
    ]

    # For CSV, serialize arrays as JSON and escape strings that look like the null marker with an extra backslash.
    csv_rows = companies.withColumns({name: to_json(name) for name in LIST_FIELDS})
    csv_rows = csv_rows.withColumns(
        {name: regexp_replace(name, r"\A(?=\\+N\z)", r"\\") for name in string_cols}
    )
    csv_rows.write.options(**CSV_OPTIONS, quoteAll=True).csv(
        f"{output_dir}/companies.csv"
    )
    companies.write.options(**JSON_OPTIONS, ignoreNullFields=False).json(
        f"{output_dir}/companies.json"
    )

    from_csv = (
        spark.read.schema(csv_rows.schema)
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(f"{output_dir}/companies.csv")
        .withColumns(
            {
                name: F.from_json(name, "array<string>", {"mode": "FAILFAST"})
                for name in LIST_FIELDS
            }
        )
        .withColumns(
            {name: regexp_replace(name, r"\A\\(?=\\+N\z)", "") for name in string_cols}
        )
    )
    from_json = (
        spark.read.schema(companies.schema)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(f"{output_dir}/companies.json")
    )
    for file_format, rows in (("csv", from_csv), ("json", from_json)):
        imported = rows.select(lit(file_format).alias("file_format"), "*")
        imported.write.mode("append").parquet(
            f"{output_dir}/imported_companies.parquet"
        )
    return spark.read.parquet(f"{output_dir}/imported_companies.parquet")
