"""DuckDB SQL equivalents of the cleaning jobs."""

from firmweave.plans.shared_sql import (
    INDUSTRY_LIST,
    SIZE_LIST,
    WHITESPACE_CHARS,
    lower,
    split_and_trim,
    query,
    score,
    trim,
)


def clean_name(name: str) -> str:
    """Build SQL that collapses whitespace in a name and truncates it, yielding null if it is too short."""
    trimmed = f"trim(regexp_replace({name}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    return f"CASE WHEN length({trimmed}) >= 2 THEN left({trimmed}, 200) END"


def normalized_name(cleaned_name: str) -> str:
    """Build SQL that normalizes a cleaned name for matching, stripping legal suffixes in order."""
    name = lower(cleaned_name)
    suffixes = "pte ltd,private limited,pvt ltd,ltd,limited,inc,incorporated,corp,corporation,llc,sdn bhd,bhd,co,company"
    for suffix in suffixes.split(","):
        name = f"regexp_replace({name}, ' {suffix}$', '')"
    return rf"trim(regexp_replace({name}, '[^\p{{L}}\p{{N}}_]+', ' ', 'g'), ' ')"


def _with_scheme(url: str) -> str:
    return (
        f"if(regexp_matches({trim(url)}, '^https?://'), '', 'https://') || {trim(url)}"
    )


def _social_link(column: str, allowed_hosts: str) -> str:
    url = _with_scheme(column)
    return f"CASE WHEN lower(regexp_extract({url}, '^https?://([^/?#]*)', 1)) IN ({allowed_hosts}) THEN {url} END"


def _closest_labels(column: str, labels: str, min_score: int) -> str:
    def normalize_text(text: str) -> str:
        return (
            rf"trim(regexp_replace(lower({text}), '[^\p{{L}}\p{{N}}_]', ' ', 'g'), ' ')"
        )

    return f"""
    closest_{column} AS (
        SELECT written, first(label ORDER BY score DESC, list_position({labels}, label)) AS label
        FROM (
            SELECT written, label, {score("a", "b")} AS score
            FROM (SELECT *, {normalize_text("label")} AS a, {normalize_text("written")} AS b
                  FROM (SELECT DISTINCT {column} AS written, unnest({labels}) AS label FROM raw))
        ) WHERE score >= {min_score} GROUP BY written)"""


RECORD_SCORE = """round((
    2 * ((uen IS NOT NULL)::INT + (company_name IS NOT NULL)::INT + (website IS NOT NULL)::INT
         + (industry IS NOT NULL)::INT)
    + (contact_email IS NOT NULL)::INT + (contact_phone IS NOT NULL)::INT + (linkedin IS NOT NULL)::INT
    + (coalesce(number_of_employees, 0) <> 0)::INT + (company_size IS NOT NULL)::INT
    + (founding_year IS NOT NULL)::INT + (len(keywords) > 0)::INT) / 15, 2)"""

# CTEs that transform `raw` into `all_cleaned` (all records) and `cleaned` (only records with a valid name).
CLEANING = rf"""
    {_closest_labels("industry", INDUSTRY_LIST, 80)},
    {_closest_labels("company_size", SIZE_LIST, 70)},
    half_cleaned AS (
        SELECT raw.*, {clean_name("company_name")} AS tidy_name, {_with_scheme("website")} AS link,
            regexp_extract(link, '^(https?://)([^/?#]*)([^?#;]*)', ['scheme', 'authority', 'path']) AS url,
            lower({trim("industry")}) AS trade, {trim("company_size")} AS size_text,
            list_max(regexp_extract_all(company_size, '[0-9]+')::DOUBLE[]) AS size_number,
            try_cast(regexp_replace(revenue, '[^0-9.]', '', 'g') AS DOUBLE) AS amount,
            try_cast(regexp_extract(founding_year, '(19|20)[0-9][0-9]') AS INT) AS first_year,
            lower({trim("contact_email")}) AS email, regexp_replace(contact_phone, '[^0-9]', '', 'g') AS digits,
            if(length(digits) = 10 AND digits LIKE '65%', digits[3:], digits) AS phone,
            closest_industry.label AS near_industry, closest_company_size.label AS near_size
        FROM raw
        LEFT JOIN closest_industry ON closest_industry.written = industry
        LEFT JOIN closest_company_size ON closest_company_size.written = company_size),
    cleaned_fields AS (
        SELECT record_id, fetched_at, source_of_data,
            nullif(regexp_extract(upper(replace(uen, 'ß', 'SS')), '(19|20)[0-9]{{8}}[A-Z]'), '') AS uen,
            tidy_name AS company_name, {normalized_name("tidy_name")} AS company_name_normalized,
            CASE WHEN url.authority <> '' THEN url.scheme || lower(url.authority) || if(url.path = '/', '', url.path)
            END AS website,
            CASE WHEN trade <> '' THEN coalesce(
                list_filter({INDUSTRY_LIST}, lambda listed: lower(listed) = trade)[1],
                CASE WHEN trade IN ('information technology', 'it', 'software') THEN 'Technology'
                     WHEN trade IN ('financial technology', 'banking', 'finance') THEN 'FinTech'
                     WHEN trade IN ('food & beverage', 'food and beverage', 'restaurant') THEN 'F&B'
                     WHEN trade IN ('professional service', 'consulting') THEN 'Professional Services'
                     WHEN trade = 'property' THEN 'Real Estate'
                     WHEN trade = 'medical' THEN 'Healthcare'
                     WHEN trade IN ('ecommerce', 'online retail') THEN 'E-commerce' END,
                near_industry, 'Other') END AS industry,
            CASE WHEN size_text IS NULL OR list_contains({SIZE_LIST}, size_text) THEN size_text
                 WHEN size_number <= 10 THEN 'Micro (1-10)' WHEN size_number <= 50 THEN 'Small (11-50)'
                 WHEN size_number <= 200 THEN 'Medium (51-200)' WHEN size_number <= 1000 THEN 'Large (201-1000)'
                 WHEN size_number > 1000 THEN 'Enterprise (1000+)' ELSE coalesce(near_size, 'Unknown')
            END AS company_size,
            try_cast(regexp_extract(number_of_employees, '[0-9]+') AS BIGINT) AS number_of_employees,
            CASE WHEN isfinite(amount) THEN amount END AS revenue,
            CASE WHEN first_year <= 2025 THEN first_year END AS founding_year,
            CASE WHEN regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{{2,}}') THEN email
            END AS contact_email,
            CASE WHEN regexp_full_match(phone, '[3689][0-9]{{7}}') THEN '+65 ' || phone[1:4] || ' ' || phone[5:8]
            END AS contact_phone,
            {_social_link("linkedin", "'linkedin.example', 'www.linkedin.example'")} AS linkedin,
            {_social_link("facebook", "'facebook.example', 'www.facebook.example', 'fb.example'")} AS facebook,
            {_social_link("instagram", "'instagram.example', 'www.instagram.example'")} AS instagram,
            coalesce({split_and_trim("keywords", "[,;|]", 3, 10)}, []) AS keywords,
            coalesce({split_and_trim("products_offered", "[,;|]", 3, 10)}, []) AS products_offered,
            coalesce({split_and_trim("services_offered", "[,;|]", 3, 10)}, []) AS services_offered,
            coalesce(hq_country, 'Singapore') AS hq_country, coalesce(no_of_locations, 1) AS no_of_locations,
            is_it_delisted, stock_exchange_code, description, website_content, about_content, team_content,
            products_content, contact_content
        FROM half_cleaned),
    all_cleaned AS MATERIALIZED (SELECT *, {RECORD_SCORE} AS data_quality_score FROM cleaned_fields),
    cleaned AS (SELECT * FROM all_cleaned WHERE company_name IS NOT NULL)"""
CLEANED = f"raw AS (SELECT * FROM company_records), {CLEANING}"

VALIDATION_CTE = """
    verdicts AS (
        SELECT record_id, len(issues) = 0 AS is_valid, issues, quality_score, quality_score >= 0.5 AS meets_min_score
        FROM (
            SELECT record_id, data_quality_score AS quality_score,
                if(cleaned.uen IS NULL, ['Invalid UEN format'], [])
                || if(raw.contact_email <> '' AND cleaned.contact_email IS NULL, ['Invalid email format'], []) AS issues
            FROM cleaned JOIN raw USING (record_id)))"""

_REJECTABLE_FIELDS = "uen website contact_email contact_phone linkedin facebook instagram revenue founding_year number_of_employees"
_WARNINGS = "".join(
    f"""
        UNION ALL SELECT record_id, '{field}', 'warning', raw.{field}, raw.source_of_data
        FROM cleaned JOIN raw USING (record_id) WHERE cleaned.{field} IS NULL AND {trim(f"raw.{field}")} <> ''"""
    for field in _REJECTABLE_FIELDS.split()
)
REJECTED_VALUES_CTE = f"""
    lost_values AS (
        SELECT record_id, 'company_name' AS field_name, 'error' AS severity, company_name AS raw_value, source_of_data
        FROM raw ANTI JOIN cleaned USING (record_id){_WARNINGS})"""

CLEANED_RECORDS = query(CLEANED, "SELECT * FROM cleaned")
NAMES = query(
    CLEANED,
    """SELECT record_id, company_name, length(company_name)::INT AS name_length, company_name_normalized
    FROM all_cleaned""",
)
UENS_AND_WEBSITES = query(
    CLEANED,
    r"""SELECT record_id, uen, website, regexp_replace(split_part(website, '/', 3), '^www\.', '') AS domain
    FROM all_cleaned""",
)
CONTACTS = query(
    CLEANED, "SELECT record_id, contact_email, contact_phone FROM all_cleaned"
)
INDUSTRIES = query(CLEANED, "SELECT record_id, industry FROM all_cleaned")
SIZES = query(
    CLEANED,
    "SELECT record_id, coalesce(company_size, 'Unknown') AS company_size FROM all_cleaned",
)
SOCIAL_LINKS = query(
    CLEANED, "SELECT record_id, linkedin, facebook, instagram FROM all_cleaned"
)
NUMBERS = query(
    CLEANED,
    "SELECT record_id, revenue, founding_year, number_of_employees FROM all_cleaned",
)
LISTS = query(
    CLEANED,
    "SELECT record_id, keywords, products_offered, services_offered FROM all_cleaned",
)
VALIDATION_RESULTS = query(CLEANED, VALIDATION_CTE, "SELECT * FROM verdicts")
ISSUE_LOG = query(CLEANED, REJECTED_VALUES_CTE, "SELECT * FROM lost_values")
