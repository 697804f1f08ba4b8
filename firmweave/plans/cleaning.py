"""Clean raw company records, in full or by field group, and report rejected records and values.

Every cleaner is a built-in Spark expression, so cleaning runs in a single pass with no shuffle or Python UDFs. Invalid
values become null instead of raising an error.
"""

import json
import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_repeat,
    bit_count,
    bitwise_not,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    least,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    rint,
    split,
    struct,
    substring,
    trim,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from firmweave.functions.text import (
    NON_SPACE,
    NON_WORD,
    SPACE,
    WHITE_SPACE,
    split_list_items,
)
from firmweave.settings import DEFAULTS, Settings, default_output_dir
from firmweave.sources import schemas
from firmweave.sources.schemas import (
    DEFAULT_COUNTRY,
    INDUSTRIES,
    LIST_FIELDS,
    OTHER_INDUSTRY,
    SIZE_BANDS,
    SIZES,
    SOCIAL_FIELDS,
    UNKNOWN_SIZE,
    UNKNOWN_SIZE_RANGE,
)
from firmweave.sources.versions import get_table_path

# Legal suffixes ignored during matching, in the order they are stripped from the end of a name.
LEGAL_SUFFIXES = (
    "pte ltd",
    "private limited",
    "pvt ltd",
    "ltd",
    "limited",
    "inc",
    "incorporated",
    "corp",
    "corporation",
    "llc",
    "sdn bhd",
    "bhd",
    "co",
    "company",
)
MAX_NAME_LENGTH = 200
MISSING_NAME_REASON = "no valid company name"

# Lowercase synonyms that sources use for each canonical industry.
INDUSTRY_SYNONYMS = {
    "Technology": ("information technology", "it", "software"),
    "FinTech": ("financial technology", "banking", "finance"),
    "F&B": ("food & beverage", "food and beverage", "restaurant"),
    "Professional Services": ("professional service", "consulting"),
    "Real Estate": ("property",),
    "Healthcare": ("medical",),
    "E-commerce": ("ecommerce", "online retail"),
}
MIN_INDUSTRY_SCORE = 80
MIN_SIZE_SCORE = 70

# Patterns matching the start of a URL with no scheme, and a URL's domain without a leading "www.".
MISSING_SCHEME = r"\A(?!https?://)"
URL_DOMAIN = r"https?://(?:www\.)?+([^/]*)"

# Fields whose values can be rejected during cleaning.
REJECTABLE_FIELDS = (
    "uen",
    "website",
    "contact_email",
    "contact_phone",
    *SOCIAL_FIELDS,
    "revenue",
    "founding_year",
    "number_of_employees",
)


# Names


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaned name, its length, and the normalized name used for matching."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return (
        raw_df.select(
            "record_id", clean_name(col("company_name")).alias("company_name")
        )
        .withColumn("name_length", length("company_name"))
        .withColumn("company_name_normalized", normalize_name(col("company_name")))
    )


def is_valid_name(name: Column) -> Column:
    """Check that the name has at least two non-whitespace characters."""
    return name.isNotNull() & name.rlike(rf"\A(?:{SPACE}*+{NON_SPACE}){{2}}")


def clean_name(name: Column) -> Column:
    """Trim and collapse whitespace and truncate to ``MAX_NAME_LENGTH``; return null if the name is too short."""
    trimmed = trim(regexp_replace(name, f"{SPACE}+", " "))
    return when(is_valid_name(name), substring(trimmed, 1, MAX_NAME_LENGTH))


def normalize_name(cleaned_name: Column) -> Column:
    """Normalize a cleaned name for matching: lowercase it and strip legal suffixes and punctuation."""
    # Reversing the name puts the suffixes in LEGAL_SUFFIXES order, so one anchored match strips them all.
    suffix_pattern = r"\A" + "".join(
        f"(?:{suffix[::-1]} )?+" for suffix in LEGAL_SUFFIXES
    )
    base_name = reverse(
        regexp_replace(reverse(lower(cleaned_name)), suffix_pattern, "")
    )
    return trim(regexp_replace(base_name, f"{NON_WORD}+", " "))


# UENs, websites and contacts


def clean_uens_and_websites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's normalized exact-match keys (UEN and website) and its website domain."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id",
        clean_uen(col("uen"), settings.uen_digits).alias("uen"),
        clean_website(col("website")).alias("website"),
    ).withColumn("domain", regexp_extract("website", URL_DOMAIN, 1))


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validated email address and its phone number in international format."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id",
        clean_email(col("contact_email")).alias("contact_email"),
        clean_phone(col("contact_phone")).alias("contact_phone"),
    )


def clean_social_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's social media URLs, nulling any that do not point to the expected platform."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id",
        clean_social_link(col("linkedin"), settings.social_hosts.linkedin).alias(
            "linkedin"
        ),
        clean_social_link(col("facebook"), settings.social_hosts.facebook).alias(
            "facebook"
        ),
        clean_social_link(col("instagram"), settings.social_hosts.instagram).alias(
            "instagram"
        ),
    )


def clean_uen(uen: Column, digits: tuple[int, int] = DEFAULTS.uen_digits) -> Column:
    """Extract the first UEN: a year, a digit sequence within the ``digits`` length range, and a letter."""
    min_digits, max_digits = digits
    return regexp_substr(
        upper(uen), lit(f"(?:19|20)[0-9]{{2}}[0-9]{{{min_digits},{max_digits}}}[A-Z]")
    )


def clean_website(url: Column) -> Column:
    """Normalize a URL to scheme, lowercase authority and path, dropping any query, fragment or bare ``/`` path."""
    absolute_url = regexp_replace(
        btrim(url, lit(WHITE_SPACE)), MISSING_SCHEME, "https://"
    )
    origin = lower(regexp_substr(absolute_url, lit(r"\Ahttps?://[^/?#]+")))
    return concat(
        origin, regexp_extract(absolute_url, r"\Ahttps?://[^/?#]++(/[^?#;]+)", 1)
    )


def clean_social_link(url: Column, allowed_hosts: Sequence[str]) -> Column:
    """Return the URL with a scheme if its entire authority matches one of ``allowed_hosts``, otherwise null."""
    absolute_url = regexp_replace(
        btrim(url, lit(WHITE_SPACE)), MISSING_SCHEME, "https://"
    )
    authority = lower(regexp_extract(absolute_url, r"\Ahttps?://([^/?#]*)", 1))
    return when(authority.isin(*allowed_hosts), absolute_url)


def clean_email(email: Column) -> Column:
    """Return the lowercased email address if its syntax is valid, otherwise null."""
    address = lower(btrim(email, lit(WHITE_SPACE)))
    return regexp_substr(
        address, lit(r"\A[a-z0-9._%+-]++@(?:[a-z0-9-]++\.)++[a-z]{2,}+\z")
    )


def clean_phone(phone: Column) -> Column:
    """Format a Singapore phone number as ``+65 dddd dddd``; return null if it is invalid."""
    local_number = regexp_extract(
        regexp_replace(phone, "[^0-9]+", ""), r"\A(?:65)?([3689][0-9]{7})\z", 1
    )
    return regexp_replace(nullif(local_number, lit("")), "(.{4})(.{4})", "+65 $1 $2")


# Numeric and list fields


def clean_numeric_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each record's revenue, founding year and employee count as numbers."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id",
        clean_revenue(col("revenue")).alias("revenue"),
        clean_founding_year(col("founding_year"), settings.run_time.year).alias(
            "founding_year"
        ),
        clean_head_count(col("number_of_employees"), settings.strip_thousands).alias(
            "number_of_employees"
        ),
    )


def clean_list_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's keywords, products and services into arrays."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id", *[clean_list(col(field)).alias(field) for field in LIST_FIELDS]
    )


def impute_employee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored company's employee count, imputing missing values within its size band.

    The offset within the band is a hash of the company's UEN, so imputation is deterministic across runs.
    """
    companies_df = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )
    size_range = coalesce(
        *[
            when(col("company_size") == size, lit(list(bounds)))
            for size, bounds in SIZE_BANDS.items()
        ],
        lit(list(UNKNOWN_SIZE_RANGE)),
    )
    imputed_count = size_range[0] + pmod(
        xxhash64("uen"), size_range[1] - size_range[0] + 1
    ).cast("int")
    return companies_df.select(
        "uen",
        size_range[0].alias("range_low"),
        size_range[1].alias("range_high"),
        col("number_of_employees").isNull().alias("imputed"),
        coalesce("number_of_employees", imputed_count).alias("number_of_employees"),
    )


def clean_revenue(revenue: Column) -> Column:
    """Parse revenue from its digits and decimal points; signs and unit suffixes are discarded."""
    return nullif(
        regexp_replace(revenue, "[^0-9.]+", "").try_cast("double"), lit(float("inf"))
    )


def clean_founding_year(year: Column, max_year: int) -> Column:
    """Extract the first 19xx or 20xx year; return null if it is after ``max_year``."""
    parsed_year = regexp_substr(year, lit("(?:19|20)[0-9]{2}")).cast("int")
    return when(parsed_year <= max_year, parsed_year)


def clean_head_count(employees: Column, with_thousands: bool = False) -> Column:
    """Parse the first sequence of digits as the employee count."""
    text = strip_thousands(employees) if with_thousands else employees
    return regexp_substr(text, lit("[0-9]+")).try_cast("bigint")


def strip_thousands(text: Column) -> Column:
    """Remove commas used as thousands separators."""
    return regexp_replace(text, "(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")


def clean_list(text: Column) -> Column:
    """Split on commas, semicolons or pipes and keep the first ten items with at least three characters."""
    return split_list_items(text, ",;|", min_length=3, max_items=10)


# Industries and sizes


def normalize_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's industry to a canonical value using synonyms and fuzzy matching."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return raw_df.select(
        "record_id", normalize_industry(col("industry")).alias("industry")
    )


def normalize_company_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each record's company size to a canonical size band, defaulting to Unknown."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    size = normalize_size(col("company_size"), settings.strip_thousands)
    return raw_df.select(
        "record_id", coalesce(size, lit(UNKNOWN_SIZE)).alias("company_size")
    )


def normalize_industry(industry: Column) -> Column:
    """Return the canonical industry by exact, synonym or fuzzy match; Other if unmatched, null if blank."""
    lookup = {canonical.lower(): canonical for canonical in INDUSTRIES}
    lookup |= {
        synonym: canonical
        for canonical, synonyms in INDUSTRY_SYNONYMS.items()
        for synonym in synonyms
    }
    lookup_col = map_from_arrays(lit(list(lookup)), lit(list(lookup.values())))
    exact_match = try_element_at(lookup_col, lower(btrim(industry, lit(WHITE_SPACE))))
    fuzzy_match = closest_label(industry, INDUSTRIES, MIN_INDUSTRY_SCORE)
    return when(
        industry.rlike(NON_SPACE),
        coalesce(exact_match, fuzzy_match, lit(OTHER_INDUSTRY)),
    )


def normalize_size(size: Column, with_thousands: bool = False) -> Column:
    """Return the size band by exact match, the largest number in the text, or fuzzy match; null only for null input."""
    text = strip_thousands(size) if with_thousands else size
    trimmed = btrim(text, lit(WHITE_SPACE))
    exact_match = when(trimmed.isin(*SIZES), trimmed)

    head_count = array_max(
        regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<double>")
    )
    *bounded_bands, top_band = SIZE_BANDS
    band = coalesce(
        *[when(head_count <= SIZE_BANDS[name][1], name) for name in bounded_bands],
        lit(top_band),
    )
    numeric_match = when(text.rlike("[0-9]"), band)

    fuzzy_match = closest_label(text, SIZES, MIN_SIZE_SCORE)
    return when(
        size.isNotNull(),
        coalesce(exact_match, numeric_match, fuzzy_match, lit(UNKNOWN_SIZE)),
    )


def closest_label(text: Column, labels: Sequence[str], min_score: int) -> Column:
    """Return the best fuzzy match in ``labels``, ignoring case and punctuation; null if it scores below ``min_score``.

    The score is 200 times the length of the longest common subsequence (LCS) divided by the sum of both lengths. Ties
    go to the earlier label. The LCS length uses the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid
    (2001). It needs one bit per label character, so the state fits in a bigint and no Python UDF is required.
    """
    label_metadata = []
    for index, label in enumerate(labels):
        normalized = re.sub(r"\W", " ", label.lower()).strip()
        if len(normalized) >= 64:
            raise ValueError(f"A label must be shorter than 64 characters: {label!r}")
        # Map each character to a bitmask of its positions in the label.
        masks = {
            char: sum(1 << pos for pos, other in enumerate(normalized) if other == char)
            for char in normalized
        }
        label_metadata.append(
            {
                "precedence": -index,
                "label": label,
                "length": len(normalized),
                "masks": masks,
            }
        )
    label_specs = from_json(
        lit(json.dumps(label_metadata)),
        "array<struct<precedence:int,label:string,length:int,masks:map<string,bigint>>>",
    )

    def score_label(spec: Column, chars: Column) -> Column:
        def update_lcs_state(state: Column, char: Column) -> Column:
            match_bits = state.bitwiseAND(try_element_at(spec["masks"], char))
            return coalesce((state + match_bits).bitwiseOR(state - match_bits), state)

        total_length = F.size(chars) + spec["length"]
        max_possible_score = rint(
            200 * least(F.size(chars), spec["length"]) / total_length
        )
        lcs_length = bit_count(
            bitwise_not(aggregate(chars, lit(-1).cast("bigint"), update_lcs_state))
        )
        score = when(
            max_possible_score >= min_score, rint(200 * lcs_length / total_length)
        )
        return struct(
            score.alias("score"),
            spec["precedence"].alias("precedence"),
            spec["label"].alias("label"),
        )

    chars = split(trim(regexp_replace(lower(text), NON_WORD, " ")), "")
    candidates = zip_with(label_specs, array_repeat(chars, len(labels)), score_label)
    return array_max(
        F.filter(candidates, lambda candidate: candidate["score"] >= min_score)
    )["label"]


# Record-level cleaning and validation


def clean_company_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean, score and write the records, quarantining those without a valid name."""
    output_dir = output_dir or default_output_dir(spark)
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    invalid_df = raw_df.filter(~is_valid_name(col("company_name"))).withColumn(
        "reason", lit(MISSING_NAME_REASON)
    )
    invalid_df.write.parquet(f"{output_dir}/quarantined_records.parquet")
    clean_records(raw_df, settings).write.parquet(
        f"{output_dir}/cleaned_records.parquet"
    )
    return spark.read.parquet(f"{output_dir}/cleaned_records.parquet")


def clean_records(
    raw_df: DataFrame, settings: Settings = DEFAULTS, keep_nameless: bool = False
) -> DataFrame:
    """Clean each record's fields and add its normalized name and data quality score.

    Other columns pass through, and Spark prunes fields that are not used downstream. Records without a valid name
    are dropped unless ``keep_nameless`` is set, in which case their ``company_name`` is null.
    """
    if not keep_nameless:
        raw_df = raw_df.filter(is_valid_name(col("company_name")))
    insert_index = raw_df.columns.index("company_name") + 1
    return raw_df.withColumns(_cleaned_fields(settings)).select(
        *raw_df.columns[:insert_index],
        normalize_name(col("company_name")).alias("company_name_normalized"),
        *raw_df.columns[insert_index:],
        record_completeness_score().alias("data_quality_score"),
    )


@cache
def _cleaned_fields(settings: Settings) -> dict[str, Column]:
    """Return the cleaning expression for each field. Cached because building them takes about a thousand JVM calls."""
    return {
        "uen": clean_uen(col("uen"), settings.uen_digits),
        "company_name": clean_name(col("company_name")),
        "website": clean_website(col("website")),
        "industry": normalize_industry(col("industry")),
        "company_size": normalize_size(col("company_size"), settings.strip_thousands),
        "number_of_employees": clean_head_count(
            col("number_of_employees"), settings.strip_thousands
        ),
        "revenue": clean_revenue(col("revenue")),
        "founding_year": clean_founding_year(
            col("founding_year"), settings.run_time.year
        ),
        "contact_email": clean_email(col("contact_email")),
        "contact_phone": clean_phone(col("contact_phone")),
        "linkedin": clean_social_link(col("linkedin"), settings.social_hosts.linkedin),
        "facebook": clean_social_link(col("facebook"), settings.social_hosts.facebook),
        "instagram": clean_social_link(
            col("instagram"), settings.social_hosts.instagram
        ),
        "keywords": clean_list(col("keywords")),
        "products_offered": clean_list(col("products_offered")),
        "services_offered": clean_list(col("services_offered")),
        "hq_country": coalesce("hq_country", lit(DEFAULT_COUNTRY)),
        "no_of_locations": coalesce("no_of_locations", lit(1)),
    }


def record_completeness_score() -> Column:
    """Score a cleaned record's completeness from 0 to 1, to two decimals. The four core fields have double weight."""
    core_checks = [
        col(name).isNotNull() for name in ("uen", "company_name", "website", "industry")
    ]
    other_checks = [
        col(name).isNotNull()
        for name in ("contact_email", "contact_phone", "linkedin", "company_size")
    ]
    other_checks += [
        col("number_of_employees") != 0,
        col("founding_year") != 0,
        F.size("keywords") > 0,
    ]
    points = sum(when(is_populated, 2).otherwise(0) for is_populated in core_checks)
    points += sum(when(is_populated, 1).otherwise(0) for is_populated in other_checks)
    return F.round(points / (2 * len(core_checks) + len(other_checks)), 2)


def validate_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation results for each record with a valid name, and whether it meets the minimum quality score."""
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    return with_validation_results(
        raw_df.filter(is_valid_name(col("company_name"))), settings
    ).select(
        "record_id",
        "is_valid",
        "issues",
        col("data_quality_score").alias("quality_score"),
        (col("data_quality_score") >= settings.min_quality).alias("meets_min_score"),
    )


def with_validation_results(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean all raw records and add ``issues`` and ``is_valid``. Records without a valid name are always invalid."""
    cleaned_df = clean_records(
        df.withColumn("had_email", col("contact_email") != ""),
        settings,
        keep_nameless=True,
    )
    issues = array(
        when(col("uen").isNull(), "Invalid UEN format"),
        when(col("had_email") & col("contact_email").isNull(), "Invalid email format"),
    )
    return (
        cleaned_df.withColumn("issues", array_compact(issues))
        .withColumn(
            "is_valid", col("company_name").isNotNull() & (F.size("issues") == 0)
        )
        .drop("had_email")
    )


def cleaning_issue_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every raw value rejected during cleaning, with its severity."""
    output_dir = output_dir or default_output_dir(spark)
    raw_df = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    # Use inline_outer: with inline, Spark first filters out empty arrays, which cleans every record a second time.
    issues_df = (
        with_rejected_values(raw_df, settings)
        .select("record_id", inline_outer("losses"), "source_of_data")
        .filter(col("field_name").isNotNull())
    )
    issues_df.write.parquet(f"{output_dir}/cleaning_issues.parquet")
    return spark.read.parquet(f"{output_dir}/cleaning_issues.parquet")


def with_rejected_values(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean all raw records and add ``losses``: an error for an invalid name, else a warning per rejected field."""
    with_raw_values_df = df.withColumn(
        "delivered", struct("company_name", *REJECTABLE_FIELDS)
    )
    cleaned_df = clean_records(with_raw_values_df, settings, keep_nameless=True)
    raw_values = col("delivered")
    has_name = col("company_name").isNotNull()

    def build_issue(field: str, severity: str) -> Column:
        return struct(
            lit(field).alias("field_name"),
            lit(severity).alias("severity"),
            raw_values[field].alias("raw_value"),
        )

    error = when(~has_name, build_issue("company_name", "error"))
    warnings = [
        when(
            has_name & col(field).isNull() & raw_values[field].rlike(NON_SPACE),
            build_issue(field, "warning"),
        )
        for field in REJECTABLE_FIELDS
    ]
    return cleaned_df.withColumn("losses", array_compact(array(error, *warnings))).drop(
        "delivered"
    )
