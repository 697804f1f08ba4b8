"""Build each company's current profile and version history.

Both tables are fully rebuilt and published as a new version, so reruns leave no stale rows.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    unix_date,
    when,
)

from firmweave.functions.text import NON_SPACE
from firmweave.operators.skew import with_slices
from firmweave.plans.cleaning import clean_records
from firmweave.plans.loading import build_company_rows
from firmweave.plans.quality import WATCHED_FIELDS
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.versions import publish_tables, get_table_path, get_table_paths

COMPANY_FIELDS = (
    "company_name",
    "industry",
    "company_size",
    "website",
    "contact_email",
    "contact_phone",
)
LINK_FIELDS = ("linkedin", "facebook", "instagram", "twitter", "youtube", "tiktok")
REVENUE_FIELDS = ("annual_revenue", "revenue_currency", "revenue_year")
FUNDING_FIELDS = (
    "funding_raised",
    "funding_currency",
    "last_funding_round",
    "last_funding_date",
    "valuation",
)
ADDRESS_FIELDS = (
    "address_line_1",
    "address_line_2",
    "postal_code",
    "city",
    "latitude",
    "longitude",
)


def publish_company_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Publish one profile per company: master data, latest social links, revenue and funding, and primary address.

    Each child table is aggregated to one row per UEN before the join, so a chain with millions of rows does not skew
    it. In every ordering, nulls rank lowest and ties go to the highest ID.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    paths = get_table_paths(spark, tables_dir)
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    social_media = spark.read.schema(schemas.SOCIAL_MEDIA).parquet(
        paths["company_social_media"]
    )
    financials = spark.read.schema(schemas.FINANCIALS).parquet(
        paths["company_financials"]
    )
    locations = spark.read.schema(schemas.LOCATIONS).parquet(paths["company_locations"])

    link_order = struct("updated_at", "social_id")
    latest_links = social_media.groupBy("uen").agg(
        *[
            max_by(name, when(col(name).rlike(NON_SPACE), link_order)).alias(name)
            for name in LINK_FIELDS
        ]
    )

    revenue_order = when(
        col("annual_revenue").isNotNull(),
        struct("revenue_year", "updated_at", "financial_id"),
    )
    funding_order = when(
        col("funding_raised").isNotNull(), struct("last_funding_date", "financial_id")
    )
    latest_financials = financials.groupBy("uen").agg(
        max_by(struct(*REVENUE_FIELDS), revenue_order).alias("latest_revenue"),
        max_by(struct(*FUNDING_FIELDS), funding_order).alias("latest_funding"),
    )

    is_headquarters = col("location_type").eqNullSafe("headquarters")
    address_order = struct(
        col("is_primary").eqNullSafe(True), is_headquarters, "location_id"
    )
    addresses = locations.groupBy("uen").agg(
        max_by(struct(*ADDRESS_FIELDS), address_order).alias("address"),
        count("*").alias("location_count"),
    )

    profiles = (
        companies.join(latest_links, "uen", "left")
        .join(latest_financials, "uen", "left")
        .join(addresses, "uen", "left")
        .fillna(0, ["location_count"])
        .select(
            "uen",
            *COMPANY_FIELDS,
            *LINK_FIELDS,
            "latest_revenue.*",
            "latest_funding.*",
            "address.*",
            "location_count",
        )
    )
    path = f"{output_dir}/versions/{uuid4().hex}/company_profiles.parquet"
    profiles.write.parquet(path)
    publish_tables(
        spark,
        output_dir,
        "publish_company_profiles",
        {"company_profiles": path},
        started_from=tables_dir,
    )
    return spark.read.schema(profiles.schema).parquet(path)


def company_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish an SCD Type 2 history of the watched fields, with validity intervals, changed fields and source records.

    A stored company's first version holds its stored values. Its records are then applied in fetch order, and each one
    that changes a value creates a new version. Nulls never overwrite a value.

    To avoid skew, no window spans a company's full history, which for a chain may be a third of all records. Histories
    are partitioned into slices by day, or into equal ranges if a day has too many rows. A summary with one row per
    slice carries field values and version numbers forward between slices.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir, "companies")
    )

    # The stored row gets a sentinel day so that it sorts first, regardless of its timestamp.
    incoming = (
        build_company_rows(
            clean_records(raw, settings), settings.run_time, keep=["fetched_at"]
        )
        .withColumnRenamed("fetched_at", "valid_from")
        .select(
            "uen",
            *WATCHED_FIELDS,
            "record_id",
            "source_of_data",
            "valid_from",
            "reason",
        )
        .checkpoint()
        .filter(col("reason").isNull())
        .withColumn("day", unix_date(col("valid_from").cast("date")))
    )
    stored = companies.select(
        "uen", *WATCHED_FIELDS, col("last_updated").alias("valid_from")
    )
    events = incoming.unionByName(
        stored.withColumn("day", lit(-(2**31))), allowMissingColumns=True
    )

    sort_keys = ["day", "valid_from", "record_id"]
    events = with_slices(events, ["uen"], sort_keys, usual=col("day"))
    company_window = Window.partitionBy("uen").orderBy("slice")
    slice_window = Window.partitionBy("slice", "uen").orderBy(*sort_keys)

    def lag_non_null(name: str, window: Window) -> Column:
        return last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Forward-fill the values in effect at the start of each slice, then those in effect just before each row.
    slice_end_values = [
        max_by(name, when(col(name).isNotNull(), struct(*sort_keys))).alias(name)
        for name in WATCHED_FIELDS
    ]
    slice_start_values = (
        events.groupBy("slice", "uen")
        .agg(*slice_end_values)
        .select(
            "slice",
            "uen",
            struct(
                *[
                    lag_non_null(name, company_window).alias(name)
                    for name in WATCHED_FIELDS
                ]
            ).alias("opening"),
            (row_number().over(company_window) == 1).alias("is_first_slice"),
        )
    )
    previous_values = [
        coalesce(lag_non_null(name, slice_window), f"opening.{name}").alias(name)
        for name in WATCHED_FIELDS
    ]
    changed_fields = [
        when(
            ~col("is_first")
            & col(name).isNotNull()
            & ~col(name).eqNullSafe(col("before")[name]),
            name,
        )
        for name in WATCHED_FIELDS
    ]
    # The sort-merge joins already produce the partitioning that the windows require.
    versions = (
        events.join(slice_start_values.hint("merge"), ["slice", "uen"])
        .withColumn("before", struct(*previous_values))
        .withColumn(
            "is_first", col("is_first_slice") & (row_number().over(slice_window) == 1)
        )
        .withColumn("changed_fields", array_compact(array(*changed_fields)))
        .filter(col("is_first") | (size("changed_fields") > 0))
        .withColumns(
            {name: coalesce(name, f"before.{name}") for name in WATCHED_FIELDS}
        )
        .select(
            "slice",
            "uen",
            "day",
            *WATCHED_FIELDS,
            "changed_fields",
            "record_id",
            "source_of_data",
            "valid_from",
        )
        .checkpoint()
    )

    slice_summaries = (
        versions.groupBy("slice", "uen")
        .agg(count("*").alias("versions"), F.min("valid_from").alias("first_from"))
        .select(
            "slice",
            "uen",
            (F.sum("versions").over(company_window) - col("versions")).alias(
                "versions_before"
            ),
            lead("first_from").over(company_window).alias("next_from"),
        )
    )
    history = (
        versions.join(slice_summaries.hint("merge"), ["slice", "uen"])
        .select(
            "uen",
            (col("versions_before") + row_number().over(slice_window))
            .cast("int")
            .alias("version"),
            *versions.drop("slice", "uen", "day").columns,
            coalesce(lead("valid_from").over(slice_window), "next_from").alias(
                "valid_to"
            ),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    path = f"{output_dir}/versions/{uuid4().hex}/company_history.parquet"
    history.write.parquet(path)
    publish_tables(
        spark,
        output_dir,
        "company_version_history",
        {"company_history": path},
        started_from=tables_dir,
    )
    return spark.read.schema(history.schema).parquet(path)
