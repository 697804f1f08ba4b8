"""Loads that write directly to the company table, without matching or enrichment.

Like all loads, they leave the existing table in ``tables_dir`` unchanged and write its next version to a new
directory, so a failure at any point causes no data loss.
"""

from datetime import date, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    max_by,
    regexp_substr,
    struct,
    trunc,
    try_divide,
    when,
)

from firmweave.functions.text import WHITE_SPACE, parse_json_object, json_field_text
from firmweave.plans.cleaning import clean_records
from firmweave.plans.loading import (
    first_constraint_violation,
    build_company_rows,
    upsert_company_rows,
)
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.versions import validate_tables, publish_tables, get_table_path

# Columns set by the simple load and the registry load.
CORE_COLUMNS = (
    "company_name",
    "company_name_normalized",
    "industry",
    "website",
    "number_of_employees",
    "revenue",
)
# Registry feed schema for a direct load: maps each company column to its JSON key.
REGISTRY_KEYS = {
    "uen": "uen",
    "company_name": "company_name",
    "website": "website",
    "industry": "industry",
    "number_of_employees": "employee_count",
    "revenue": "annual_revenue",
}

# Append-only run log of the monthly load. ``folder`` is the output directory of a completed month.
RUN_COUNTS = (
    "records_processed",
    "records_inserted",
    "records_updated",
    "records_failed",
)
RUN_LOG_SCHEMA = pa.schema(
    {
        "entry": pa.int64(),
        "run_month": pa.date32(),
        "status": pa.string(),
        "folder": pa.string(),
    }
    | dict.fromkeys(RUN_COUNTS, pa.int64())
)


def simple_company_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate required fields, apply minimal cleaning, upsert on the raw UEN and write summary reports."""
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    validate_tables(spark, tables_dir, ["companies"])
    validate_tables(spark, data_dir, ["company_records"])
    existing = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir, "companies")
    )
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    raw = raw.drop(*schemas.SITE_TEXT_COLUMNS)

    whitespace = lit(WHITE_SPACE)
    integer_pattern = lit(r"\A[+-]?[0-9]+\z")
    website = col("website")
    lacks_scheme = (website != "") & ~website.startswith("http")
    cleaned = raw.select(
        "record_id",
        "uen",
        btrim("company_name", whitespace).alias("company_name"),
        "industry",
        when(lacks_scheme, concat(lit("https://"), website))
        .otherwise(website)
        .alias("website"),
        regexp_substr(btrim("number_of_employees", whitespace), integer_pattern).alias(
            "number_of_employees"
        ),
        regexp_substr(btrim("revenue", whitespace), integer_pattern).alias("revenue"),
        ((col("uen") != "") & (col("company_name") != "")).alias("has_required_fields"),
        struct("*").alias("delivered"),
    )
    reason = when(
        col("has_required_fields"), first_constraint_violation(cleaned.columns)
    ).otherwise("uen or name missing")
    rows = cleaned.withColumn("reason", reason)
    is_valid = col("reason").isNull()

    rows.filter(~is_valid).select("delivered.*", "reason").write.parquet(
        f"{output_dir}/quarantined_records.parquet"
    )
    upserted = _upsert_core_columns(
        existing, rows.filter(is_valid), "record_id", settings.run_time
    )
    upserted.write.parquet(f"{output_dir}/companies.parquet")
    publish_tables(spark, output_dir, "simple_company_load", ["companies"], tables_dir)

    companies = spark.read.parquet(f"{output_dir}/companies.parquet")
    with_revenue = companies.filter(col("revenue").isNotNull()).select(
        "uen", "company_name", "industry", "revenue"
    )
    reports = {
        "records": rows.agg(
            count("*").alias("read"),
            count_if(is_valid).alias("saved"),
            (100 * avg(is_valid.cast("int"))).alias("saved_pct"),
        ),
        "total": companies.agg(count("*").alias("companies")),
        "companies_by_industry": companies.groupBy("industry").agg(
            count("*").alias("company_count")
        ),
        "top_by_revenue": with_revenue.orderBy(desc("revenue"), "uen").limit(3),
    }
    for name, report in reports.items():
        report.write.json(f"{output_dir}/reports/{name}", ignoreNullFields=False)
    return companies.select("uen", *CORE_COLUMNS)


def registry_atomic_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the registry feed atomically, write the standard reports and return per-industry averages.

    A listing is quarantined in full if its numeric fields aren't plain digits or it violates a table constraint.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    validate_tables(spark, tables_dir, ["companies"])
    validate_tables(spark, data_dir, ["source_payloads"])
    existing = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir, "companies")
    )
    payloads = spark.read.schema(schemas.SOURCE_PAYLOADS).parquet(
        f"{data_dir}/source_payloads.parquet"
    )

    payload = col("payload")
    listing = col("listing")
    reason = (
        when(listing.isNull(), "malformed payload")
        .when(col("uen").isNull() | col("company_name").isNull(), "uen or name missing")
        .when(
            ~col("number_of_employees").rlike(r"\A[0-9]+\z"),
            "number_of_employees is not a whole number",
        )
        .when(~col("revenue").rlike(r"\A[0-9]+\z"), "revenue is not a whole number")
        .otherwise(first_constraint_violation(list(REGISTRY_KEYS)))
    )
    rows = (
        payloads.filter(col("feed") == "registry")
        .withColumn(
            "listing",
            parse_json_object(payload, dict.fromkeys(REGISTRY_KEYS.values(), "string")),
        )
        .withColumns(
            {
                name: json_field_text(payload, listing, key)
                for name, key in REGISTRY_KEYS.items()
            }
        )
        .withColumn("reason", reason)
        .select(
            "payload_id",
            *REGISTRY_KEYS,
            "reason",
            when(col("reason").isNotNull(), payload).alias("payload"),
        )
        .checkpoint()
    )

    quarantined = (
        rows.filter(col("reason").isNotNull())
        .select("payload_id", "payload", "reason")
        .distinct()
    )
    quarantined.write.parquet(f"{output_dir}/quarantined_listings.parquet")
    upserted = _upsert_core_columns(
        existing, rows.filter(col("reason").isNull()), "payload_id", settings.run_time
    )
    upserted.write.parquet(f"{output_dir}/companies.parquet")
    publish_tables(spark, output_dir, "registry_atomic_load", ["companies"], tables_dir)

    companies = spark.read.parquet(f"{output_dir}/companies.parquet")
    profiles = companies.select(
        "uen", "company_name", "industry", "website", "number_of_employees", "revenue"
    )
    tech_companies = profiles.filter(col("industry") == "Technology")
    completeness = [
        (100 * try_divide(count(name), count("*"))).alias(f"{name}_pct")
        for name in ("website", "number_of_employees", "revenue")
    ]
    reports = {
        "total": companies.agg(count("*").alias("companies"), *completeness),
        "companies_by_industry": companies.groupBy("industry").agg(
            count("*").alias("company_count")
        ),
        "top_by_revenue": profiles.filter(col("revenue").isNotNull())
        .orderBy(desc("revenue"), "uen")
        .limit(5),
        "technology_companies": tech_companies.orderBy(
            desc_nulls_first("number_of_employees"), "uen"
        ),
        "companies_by_name": profiles.orderBy("company_name", "uen"),
    }
    for name, report in reports.items():
        report.write.json(f"{output_dir}/reports/{name}", ignoreNullFields=False)

    return (
        companies.dropna(subset=["number_of_employees", "revenue"])
        .groupBy("industry")
        .agg(
            count("*").alias("company_count"),
            avg("number_of_employees").alias("avg_employees"),
            (
                F.sum(col("revenue").cast("decimal(38,2)")).cast("double") / count("*")
            ).alias("avg_revenue"),
        )
    )


def _upsert_core_columns(
    existing: DataFrame, rows: DataFrame, order_col: str, run_time: datetime
) -> DataFrame:
    """Upsert the core columns from the latest row per UEN. New companies get defaults for the other columns."""
    run_timestamp = lit(run_time.isoformat()).cast("timestamp_ntz")
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in existing.schema
        if field.name not in rows.columns
    }
    batch = rows.withColumns(missing_cols).withColumns(
        {
            "company_name_normalized": col("company_name"),
            "number_of_employees": col("number_of_employees").try_cast("int"),
            "revenue": col("revenue").try_cast(schemas.MONEY_TYPE),
            "hq_country": lit(schemas.DEFAULT_COUNTRY),
            "no_of_locations": lit(1),
            "company_size": lit(schemas.UNKNOWN_SIZE),
            "is_it_delisted": lit(False),
            "data_quality_score": lit(0).cast(schemas.SCORE_TYPE),
            "last_updated": run_timestamp,
            "created_at": run_timestamp,
        }
    )
    companies, _ = upsert_company_rows(
        existing, batch, order_col, updated=(*CORE_COLUMNS, "last_updated")
    )
    return companies


def incremental_load_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load records in monthly batches by ``fetched_at``, oldest first, and return the run log.

    Each attempt at a month writes the company table and its quarantined records to a separate directory. The output
    is committed only when the run log marks that directory as completed. This takes a single small file, so each
    month commits atomically. When restarted with the same ``output_dir``, the job skips completed months, resumes
    from the last committed table and retries the month that was running or failed.
    """
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    raw = raw.drop(*schemas.SITE_TEXT_COLUMNS)

    # The log has only a few entries per month, so it is safe to collect. An empty append creates it on the first run.
    log_path = f"{output_dir}/monthly_runs.parquet"
    spark.createDataFrame(RUN_LOG_SCHEMA.empty_table()).write.mode("append").parquet(
        log_path
    )
    entries = [row.asDict() for row in sorted(spark.read.parquet(log_path).collect())]
    completed = [entry for entry in entries if entry["status"] == "completed"]
    tables_dir = completed[-1]["folder"] if completed else tables_dir or data_dir

    def append_log_entry(month: date, status: str, **details: object) -> None:
        entries.append(
            {"entry": len(entries), "run_month": month, "status": status, **details}
        )
        spark.createDataFrame(
            pa.Table.from_pylist(entries[-1:], RUN_LOG_SCHEMA)
        ).write.mode("append").parquet(log_path)

    # All pending months are cleaned in one pass, and each run then reads only its own partition.
    attempt_dir = f"{output_dir}/attempts/{uuid4().hex}"
    pending = (
        raw.withColumn("delivered", struct("*"))
        .withColumn("run_month", trunc(col("fetched_at").cast("date"), "month"))
        .filter(~col("run_month").isin([entry["run_month"] for entry in completed]))
    )
    is_rejected = col("reason").isNotNull()
    cleaned = clean_records(pending, settings, keep_nameless=True)
    prepared = build_company_rows(
        cleaned, settings.run_time, keep=["delivered", "run_month"]
    )
    prepared = prepared.withColumn("delivered", when(is_rejected, col("delivered")))
    prepared.write.partitionBy("run_month").parquet(
        f"{attempt_dir}/prepared_rows.parquet"
    )
    rows = spark.read.schema(prepared.schema).parquet(
        f"{attempt_dir}/prepared_rows.parquet"
    )

    for month, processed, failed in sorted(
        rows.groupBy("run_month").agg(count("*"), count("reason")).collect()
    ):
        append_log_entry(month, "running")
        month_dir = f"{attempt_dir}/{month:%Y-%m}"
        month_rows = rows.filter(col("run_month") == month)
        try:
            existing = spark.read.schema(schemas.COMPANIES).parquet(
                get_table_path(spark, tables_dir, "companies")
            )
            companies, upsert_metrics = upsert_company_rows(
                existing, month_rows.filter(~is_rejected)
            )
            companies.write.parquet(f"{month_dir}/companies.parquet")
            quarantined = month_rows.filter(is_rejected).select("delivered.*", "reason")
            quarantined.write.parquet(f"{month_dir}/quarantined_records.parquet")
            publish_tables(
                spark,
                month_dir,
                "incremental_load_with_restart",
                ["companies"],
                tables_dir,
            )
        except Exception:
            append_log_entry(month, "failed")
            raise
        append_log_entry(
            month,
            "completed",
            folder=month_dir,
            records_processed=processed,
            records_inserted=upsert_metrics.get["rows_inserted"],
            records_updated=upsert_metrics.get["rows_updated"],
            records_failed=failed,
        )
        tables_dir = month_dir
    return monthly_run_log(spark, output_dir).drop("folder")


def monthly_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status (running, completed or failed) of each monthly run logged in ``data_dir``.

    Safe to call while the load is running. The current company table is in the ``folder`` of the last completed run.
    """
    entries = spark.read.parquet(f"{data_dir}/monthly_runs.parquet")
    return (
        entries.groupBy("run_month")
        .agg(max_by(struct("status", *RUN_COUNTS, "folder"), "entry").alias("latest"))
        .select("run_month", lit("incremental").alias("run_type"), "latest.*")
    )
