"""DuckDB reference queries for the data quality audits."""

from firmweave.plans.cleaning_sql import CLEANED
from firmweave.plans.shared_sql import INDUSTRY_LIST, SIZE_LIST, query, trim
from firmweave.sources.schemas import TABLES

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, *, (SELECT count(*) FROM {table}) AS total_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)"""
    for table in TABLES
)
KEY_UNIQUENESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count({key}) AS rows_without_key,
        (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
        (SELECT count({key}) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL HAVING count(*) > 1))
            AS conflicting_keys
    FROM {table}""" for table, columns in TABLES.items() for key in columns.split()[:1])
FIELD_COVERAGE = """
    SELECT count(DISTINCT uen) AS total_companies, count(*) AS joined_rows,
        100 * avg((website IS NOT NULL)::INT) AS website_coverage,
        100 * avg((contact_email IS NOT NULL)::INT) AS email_coverage,
        100 * avg((contact_phone IS NOT NULL)::INT) AS phone_coverage,
        100 * avg((linkedin IS NOT NULL)::INT) AS linkedin_coverage,
        100 * avg(if(len(keywords) > 0, 1, 0)) AS keywords_coverage, avg(data_quality_score) AS avg_quality_score
    FROM companies LEFT JOIN company_social_media USING (uen)"""
TIER_COUNTS = """
    SELECT CASE WHEN data_quality_score >= 0.8 THEN 'High (0.8+)' WHEN data_quality_score >= 0.6 THEN 'Medium (0.6-0.8)'
                WHEN data_quality_score >= 0.4 THEN 'Low (0.4-0.6)' ELSE 'Very Low (<0.4)' END AS quality_tier,
        count(*) AS company_count, min(data_quality_score) AS min_score
    FROM companies GROUP BY ALL"""
SUBSET_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{subset}' AS subset, '{table}' AS table_name, count(*) AS total_rows,
        count(*) FILTER ({condition}) AS matching_rows, 100 * matching_rows / nullif(total_rows, 0) AS share_pct
    FROM {table}"""
    for subset, table, condition in [
        ("all_companies", "companies", "true"),
        ("with_website", "companies", "website IS NOT NULL"),
        ("with_revenue", "companies", "revenue IS NOT NULL"),
        ("with_employees", "companies", "number_of_employees IS NOT NULL"),
        ("high_quality", "companies", "data_quality_score >= 0.8"),
        ("recent", "companies", "founding_year >= 2000"),
        ("with_linkedin", "company_social_media", "linkedin IS NOT NULL"),
        ("with_facebook", "company_social_media", "facebook IS NOT NULL"),
        (
            "geocoded",
            "company_locations",
            "latitude IS NOT NULL AND longitude IS NOT NULL",
        ),
        ("primary_location", "company_locations", "is_primary"),
        ("active_source", "data_sources", "is_active"),
    ]
)
CONSTRAINT_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_type, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows,
        if(failed_rows = 0, 'pass', 'fail') AS check_result FROM companies"""
    for check, failure_condition in {
        "valid_founding_year": "founding_year < 1800 OR founding_year > 2025",
        "valid_employees": "number_of_employees < 0",
        "valid_revenue": "revenue < 0",
        "valid_quality_score": "data_quality_score < 0 OR data_quality_score > 1",
        "valid_industry": f"NOT list_contains({INDUSTRY_LIST}, industry)",
        "valid_size": f"NOT list_contains({SIZE_LIST}, company_size)",
        "valid_lengths": """length(uen) > 20 OR length(company_name) > 255 OR length(company_name_normalized) > 255
            OR length(website) > 500 OR length(hq_country) > 50 OR length(stock_exchange_code) > 20
            OR length(contact_email) > 255 OR length(contact_phone) > 50""",
        "required_fields": "uen IS NULL OR company_name IS NULL",
    }.items()
)
KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, 'orphan' AS check_type, uen, NULL::TEXT AS location_type, count(*) AS row_count
    FROM {table} ANTI JOIN companies USING (uen) WHERE uen IS NOT NULL GROUP BY uen
    UNION ALL SELECT '{table}', 'repeated_key', uen, {location_type}, count(*)
    FROM {table} WHERE {" || ".join(key)} IS NOT NULL GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for table, key, location_type in [
        ("company_social_media", ["uen"], "NULL"),
        ("company_financials", ["uen"], "NULL"),
        ("company_locations", ["uen", "location_type"], "location_type"),
    ]
)

_CHANGED_FIELDS = " || ".join(
    f"if(new.{field} IS NOT NULL AND new.{field} IS DISTINCT FROM old.{field}, ['{field}'], [])"
    for field in "company_name website industry number_of_employees revenue contact_email contact_phone".split()
)
COMPANY_CHANGES = query(
    CLEANED,
    """newest AS (
        SELECT * REPLACE (if(revenue > 1e20, 1e20, revenue)::TEXT::DECIMAL(30, 2) AS revenue)
        FROM cleaned WHERE uen IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uen ORDER BY fetched_at DESC, record_id DESC) = 1)""",
    f"""SELECT uen, 'new' AS change_type, []::TEXT[] AS changed_fields FROM newest ANTI JOIN companies USING (uen)
    UNION ALL SELECT uen, 'removed', [] FROM companies ANTI JOIN newest USING (uen)
    UNION ALL SELECT uen, if(len(fields) > 0, 'changed', 'unchanged'), fields
    FROM (SELECT uen, {_CHANGED_FIELDS} AS fields FROM newest new JOIN companies old USING (uen))""",
)

_SOURCE_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT uen, source_of_data, fetched_at, record_id, '{field}' AS field_name, {field}::TEXT AS claim FROM cleaned"
    for field in "website industry founding_year number_of_employees contact_email contact_phone".split()
)
SOURCE_CONFLICTS = query(
    CLEANED,
    f"""claims AS (
        SELECT uen, field_name, claim, lower({trim("source_of_data")}) AS source FROM ({_SOURCE_FIELD_VALUES})
        WHERE uen IS NOT NULL AND claim IS NOT NULL AND source <> ''
        QUALIFY row_number() OVER (PARTITION BY uen, field_name, source ORDER BY fetched_at DESC,
            record_id DESC) = 1)""",
    "votes AS (SELECT uen, field_name, claim, count(*) AS votes FROM claims GROUP BY ALL)",
    """SELECT uen, field_name, sum(votes)::BIGINT AS sources, count(*) AS distinct_values,
        first(claim ORDER BY votes DESC, claim) AS top_value, max(votes) AS top_sources
    FROM votes GROUP BY uen, field_name HAVING count(*) > 1""",
)
