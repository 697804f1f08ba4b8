"""Reports and searches over the stored companies. ``data_dir`` may be the output directory of any load."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from firmweave.functions.text import WORD, pad_words, trigrams
from firmweave.operators.skew import with_position
from firmweave.plans.cleaning import URL_DOMAIN
from firmweave.plans.loading import CREATE_SCORE_FUNCTION
from firmweave.settings import default_output_dir, ensure_checkpoint_dir
from firmweave.sources import schemas
from firmweave.sources.versions import publish_tables, get_table_path, get_table_paths


class ListSearch(NamedTuple):
    """An exact-match search for any or all of the terms among the elements of an array column."""

    column: str
    terms: tuple[str, ...]
    match_all: bool = False


class Bounds(NamedTuple):
    """Inclusive range filter on one column of a screen. A ``highest`` of None means no upper bound."""

    lowest: object
    highest: object = None

    @classmethod
    def only(cls, value: object) -> "Bounds":
        """Return bounds that match exactly one value."""
        return cls(value, value)


SUMMARY_GROUPS = ("industry", "company_size", "founding_year")
# Source columns averaged in the summary, keyed by output column name without the "avg_" prefix.
AVERAGED_COLUMNS = {
    "employees": "number_of_employees",
    "revenue": "revenue",
    "quality_score": "data_quality_score",
}
SUMMARY_TOTALS_SCHEMA = """
    industry string, company_size string, founding_year int, company_count bigint, companies_with_website bigint,
    companies_with_linkedin bigint, employees_sum decimal(38,2), employees_count bigint, revenue_sum decimal(38,2),
    revenue_count bigint, quality_score_sum decimal(38,2), quality_score_count bigint"""

# Saved searches that the jobs run by default.
OFFERING_SEARCHES = {
    "has_keyword": ListSearch("keywords", ("cold chain",)),
    "all_keywords": ListSearch("keywords", ("payroll", "tax filing"), match_all=True),
    "any_product": ListSearch(
        "products_offered", ("cloud hosting plans", "mobile apps bundles")
    ),
    "any_service": ListSearch(
        "services_offered", ("bookkeeping support", "network security audits")
    ),
}
SCREENS = {
    "small_fintech": {
        "industry": Bounds.only("FinTech"),
        "company_size": Bounds.only("Small (11-50)"),
    },
    "mid_logistics": {
        "industry": Bounds.only("Logistics"),
        "number_of_employees": Bounds(50, 500),
    },
    "rich_micro": {
        "company_size": Bounds.only("Micro (1-10)"),
        "revenue": Bounds(1_000_000),
    },
    "young_health": {
        "industry": Bounds.only("Healthcare"),
        "founding_year": Bounds(2020, 2025),
    },
}
WORD_SEARCHES = ("noodle house", "Labs DATA", "café pte")
TRIGRAM_SEARCHES = (
    "Zumbrello Kavy noodle",
    "precison pte ltd",
    "secretarial private limited",
)
COMPANIES_BY_INDUSTRY_SQL = """
    SELECT uen, company_name, number_of_employees, website FROM companies WHERE industry = :industry"""


# Summaries


def company_analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Fully refresh and return the summary table of companies by industry, size and founding year.

    The new version is published in ``output_dir``, where it supersedes any previous version.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or data_dir
    paths = get_table_paths(spark, tables_dir)
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    social_media = spark.read.schema(schemas.SOCIAL_MEDIA).parquet(
        paths["company_social_media"]
    )

    path = f"{output_dir}/versions/{uuid4().hex}/company_analytics.parquet"
    compute_summary_averages(summary_totals(companies, social_media)).write.parquet(
        path
    )
    publish_tables(
        spark,
        output_dir,
        "company_analytics_refresh",
        {"company_analytics": path},
        started_from=tables_dir,
    )
    return spark.read.schema(schemas.ANALYTICS).parquet(path)


def summary_totals(companies: DataFrame, social_media: DataFrame) -> DataFrame:
    """Compute the summary's sums and counts. They are exact, so they can be added and subtracted in any order.

    Each company counts once per social media row, or once if it has none. Social media rows are pre-aggregated into
    weights, so the join stays one-to-one even for a company with millions of them.
    """
    weight = col("weight")

    def count_non_null_weighted(column: str) -> Column:
        return F.sum(when(col(column).isNotNull(), weight).otherwise(0))

    aggregations = {
        "company_count": F.sum(weight),
        "companies_with_website": count_non_null_weighted("website"),
    }
    aggregations["companies_with_linkedin"] = F.sum("linkedin_rows")
    for name, column in AVERAGED_COLUMNS.items():
        aggregations[f"{name}_sum"] = F.sum(
            coalesce(column, lit(0)).cast(schemas.MONEY_TYPE) * weight
        )
        aggregations[f"{name}_count"] = count_non_null_weighted(column)
    weights = social_media.groupBy("uen").agg(
        count("*").alias("weight"), count("linkedin").alias("linkedin_rows")
    )
    return (
        companies.join(weights, "uen", "left")
        .fillna({"weight": 1, "linkedin_rows": 0})
        .groupBy(*SUMMARY_GROUPS)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )


def compute_summary_averages(totals: DataFrame) -> DataFrame:
    """Convert sums and counts into the final summary's averages. An average over no values is null."""

    def compute_average(name: str) -> Column:
        return try_divide(col(f"{name}_sum").cast("double"), f"{name}_count").alias(
            f"avg_{name}"
        )

    return totals.select(
        *SUMMARY_GROUPS,
        "company_count",
        compute_average("employees"),
        compute_average("revenue"),
        "companies_with_website",
        "companies_with_linkedin",
        compute_average("quality_score"),
    )


def top_industries(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the industries with the most companies."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    order_by = [desc("company_count"), "industry"]
    return (
        companies.filter(col("industry").isNotNull())
        .groupBy("industry")
        .agg(count("*").alias("company_count"))
        .orderBy(*order_by)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*order_by)).alias("position"),
            "industry",
            "company_count",
        )
    )


def industry_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average headcount and revenue per industry over companies that have both, ranking the highest revenue first."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    # Sum as decimals so that the averages, and therefore the ranking, do not depend on row order.
    total_revenue = F.sum(col("revenue").cast("decimal(38,2)")).cast("double")
    averages = (
        companies.filter(
            col("number_of_employees").isNotNull() & col("revenue").isNotNull()
        )
        .groupBy("industry")
        .agg(
            count("*").alias("company_count"),
            avg("number_of_employees").alias("avg_employees"),
            (total_revenue / count("*")).alias("avg_revenue"),
        )
    )
    # The stored industry column is free text, so its cardinality is unbounded.
    ranked = with_position(averages, [desc("avg_revenue"), asc_nulls_last("industry")])
    return ranked.select(
        "industry",
        col("position").cast("int"),
        "company_count",
        "avg_employees",
        "avg_revenue",
    )


def shared_website_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return website domains used by multiple companies, which indicate duplicates or shared hosting."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    return (
        companies.groupBy(regexp_extract("website", URL_DOMAIN, 1).alias("domain"))
        .agg(
            count("*").alias("company_count"),
            count_distinct("industry").alias("industry_count"),
            F.min("uen").alias("first_uen"),
        )
        .filter((col("domain") != "") & (col("company_count") > 1))
    )


# Listings


def top_companies_by_revenue(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the companies with the highest revenue."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    order_by = [desc("revenue"), "uen"]
    return (
        companies.filter(col("revenue").isNotNull())
        .select("uen", "company_name", "industry", "revenue", "number_of_employees")
        .orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def sorted_company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all companies, numbered in name order."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    return with_position(
        companies.select("uen", "company_name", "industry", "website"),
        ["company_name", "uen"],
    )


def industry_companies_by_headcount(
    spark: SparkSession, data_dir: str, industry: str = "Technology"
) -> DataFrame:
    """Rank all companies in one industry by descending headcount, nulls first."""
    companies = query_tables(
        spark, data_dir, COMPANIES_BY_INDUSTRY_SQL, {"industry": industry}
    )
    return with_position(companies, [desc_nulls_first("number_of_employees"), "uen"])


def query_tables(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL over the tables in ``data_dir``. ``:name`` parameters are bound as values, never interpolated."""
    for table, path in get_table_paths(spark, data_dir).items():
        if table in sql.lower():
            spark.read.parquet(path).createOrReplaceTempView(table)
    spark.sql(CREATE_SCORE_FUNCTION)
    return spark.sql(sql, args=dict(parameters or {}))


# Searches. Each job evaluates all of its searches in a single scan.


def screen_companies(
    spark: SparkSession, data_dir: str, screens: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per company and matching screen (a named filter condition). Uses ``SCREENS`` by default."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    screens = screens or {
        name: screen_condition(bounds) for name, bounds in SCREENS.items()
    }
    matched_screens = array_compact(
        array(*[when(condition, name) for name, condition in screens.items()])
    )
    # The filter is logically redundant, but unlike the explode it is pushed down to the Parquet scan.
    return companies.filter(reduce(operator.or_, screens.values())).select(
        explode(matched_screens).alias("screen"),
        "uen",
        "company_name",
        "industry",
        "company_size",
        "number_of_employees",
        "revenue",
        "founding_year",
    )


def screen_condition(screen: Mapping[str, Bounds]) -> Column:
    """Build a predicate that checks every column in the screen against its bounds. Nulls never match."""
    conditions = []
    for name, (lower, upper) in screen.items():
        if upper is None:
            conditions.append(col(name) >= lower)
        else:
            conditions.append(
                col(name) == lower
                if lower == upper
                else col(name).between(lower, upper)
            )
    return reduce(operator.and_, conditions)


def offering_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, ListSearch] = OFFERING_SEARCHES,
) -> DataFrame:
    """Return the companies whose keywords, products or services match each search, with the matched terms."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    match_structs = [
        struct(
            lit(name).alias("search_name"),
            array_intersect(lit(list(search.terms)), search.column).alias(
                "matched_terms"
            ),
            lit(len(set(search.terms)) if search.match_all else 1).alias(
                "terms_needed"
            ),
        )
        for name, search in searches.items()
    ]
    return (
        companies.select("uen", "company_name", inline(array(*match_structs)))
        .filter(size("matched_terms") >= col("terms_needed"))
        .select("search_name", "uen", "company_name", "matched_terms")
    )


def name_text_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = WORD_SEARCHES
) -> DataFrame:
    """For each search text, return the companies whose name contains all its words, ignoring case and word order."""
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    searches = [
        struct(
            lit(text).alias("search_text"),
            regexp_extract_all(F.lower(lit(text)), lit(WORD), 0).alias("search_words"),
        )
        for text in dict.fromkeys(texts)
    ]
    return (
        companies.withColumn(
            "name_words", regexp_extract_all(F.lower("company_name"), lit(WORD), 0)
        )
        .select("uen", "company_name", "name_words", inline(array(*searches)))
        .filter(size(array_except("search_words", "name_words")) == 0)
        .select("search_text", "uen", "company_name")
    )


def trigram_name_search(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = TRIGRAM_SEARCHES,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Fuzzy-match company names to each misspelled or partial search text, ranked by trigram Jaccard similarity."""
    ensure_checkpoint_dir(spark)
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    searches = [
        struct(lit(text).alias("search_text"), trigrams(lit(text)).alias("wanted"))
        for text in dict.fromkeys(texts)
    ]

    intersection_size = col("shared")
    query_size = size("wanted")
    union_size = query_size + size(trigrams(col("company_name"))) - intersection_size
    matches = (
        companies.withColumn("padded", pad_words(col("company_name")))
        .select("uen", "company_name", "padded", inline(array(*searches)))
        .withColumn(
            "shared",
            size(F.filter("wanted", lambda trigram: col("padded").contains(trigram))),
        )
        # Pre-filter on an upper bound of the similarity to avoid computing trigrams for most names.
        .filter(try_divide(intersection_size, query_size) >= min_similarity)
        .select(
            "search_text",
            "uen",
            "company_name",
            try_divide(intersection_size, union_size).alias("similarity"),
        )
        .checkpoint()
        .filter(col("similarity") >= min_similarity)
    )

    # Number all matches globally, then offset each search's positions to start at 1. There is one offset per search
    # text, so the broadcast size is bounded by the length of ``texts``.
    ranked = with_position(matches, ["search_text", desc("similarity"), "uen"])
    offsets = ranked.groupBy("search_text").agg(F.min("position").alias("start"))
    return ranked.join(broadcast(offsets), "search_text").select(
        "search_text",
        "uen",
        "company_name",
        "similarity",
        (col("position") - col("start") + 1).alias("position"),
    )
