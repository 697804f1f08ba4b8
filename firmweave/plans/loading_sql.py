"""DuckDB SQL equivalents of the loading jobs."""

from firmweave.plans.cleaning_sql import CLEANED
from firmweave.plans.shared_sql import INDUSTRY_LIST, RUN_TIME, query


def build_preparation_ctes(cleaned_table: str) -> str:
    """Build the ``prepared`` CTE from a table of cleaned records."""
    return f"""
    prepared AS MATERIALIZED (
        SELECT record_id,
            coalesce(uen, coalesce(founding_year, 2020)
                || lpad((('0x' || md5(company_name)[:8])::BIGINT % 1000000)::TEXT, 6, '0') || 'T') AS uen,
            company_name, company_name_normalized, website, hq_country, no_of_locations, industry,
            try_cast(number_of_employees AS INT) AS number_of_employees,
                coalesce(company_size, 'Unknown') AS company_size,
            coalesce(is_it_delisted, false) AS is_it_delisted, stock_exchange_code,
            try_cast(revenue::TEXT AS DECIMAL(15, 2)) AS revenue, founding_year, contact_email, contact_phone,
            keywords, products_offered, services_offered, data_quality_score::TEXT::DECIMAL(3, 2) AS data_quality_score,
            {RUN_TIME} AS last_updated, {RUN_TIME} AS created_at, source_of_data, linkedin, facebook, instagram
        FROM {cleaned_table} r
        WHERE NOT coalesce(
            r.number_of_employees > 2147483647 OR NOT list_contains({INDUSTRY_LIST}, industry)
            OR (r.revenue IS NOT NULL AND try_cast(r.revenue::TEXT AS DECIMAL(15, 2)) IS NULL)
            OR length(website) > 500 OR length(company_name_normalized) > 255 OR length(contact_email) > 255
            OR length(hq_country) > 50 OR length(contact_phone) > 50 OR length(stock_exchange_code) > 20, false))"""


_UPDATE_EXPRS = ", ".join(
    f"if(last.uen IS NULL, base.{column}, last.{column}) AS {column}"
    for column in """company_name website industry number_of_employees company_size revenue contact_email contact_phone
        keywords products_offered services_offered data_quality_score last_updated""".split()
)
_IS_LATEST_PER_UEN = "row_number() OVER (PARTITION BY uen ORDER BY record_id DESC) = 1"

# Merges `prepared` into the company table to produce `upserted`.
UPSERT_CTE = f"""
    upserted AS (
        SELECT base.* REPLACE ({_UPDATE_EXPRS})
        FROM (SELECT * FROM companies
              UNION ALL SELECT * EXCLUDE (record_id, source_of_data, linkedin, facebook, instagram)
              FROM prepared ANTI JOIN companies USING (uen)
              QUALIFY row_number() OVER (PARTITION BY uen ORDER BY record_id) = 1) base
        LEFT JOIN (SELECT * FROM prepared QUALIFY {_IS_LATEST_PER_UEN}) last ON last.uen = base.uen)"""
FILLED_FIELD_COUNT = """(
    (company_name IS NOT NULL)::INT + (website IS NOT NULL)::INT + (industry IS NOT NULL)::INT
    + (number_of_employees IS NOT NULL)::INT + (revenue IS NOT NULL)::INT + (founding_year IS NOT NULL)::INT
    + (contact_email IS NOT NULL)::INT + (contact_phone IS NOT NULL)::INT + if(company_size <> 'Unknown', 1, 0)
    + if(len(keywords) > 0, 1, 0) + if(len(products_offered) > 0, 1, 0) + if(len(services_offered) > 0, 1, 0))"""

_SOCIAL_MEDIA_BATCH = f"""
    links AS (SELECT * FROM prepared WHERE coalesce(linkedin, facebook, instagram) IS NOT NULL QUALIFY {_IS_LATEST_PER_UEN})"""
_FINANCIALS_BATCH = f"""
    figures AS (SELECT * FROM prepared WHERE revenue > 0 OR stock_exchange_code <> '' OR is_it_delisted
        QUALIFY {_IS_LATEST_PER_UEN})"""
_HEADQUARTERS = f"""
    headquarters AS (
        SELECT DISTINCT uen, 'headquarters' AS location_type, 'Singapore' AS city, 'Singapore' AS country,
            true AS is_primary, {RUN_TIME} AS created_at
        FROM prepared ANTI JOIN (SELECT uen FROM company_locations WHERE location_type = 'headquarters') USING (uen))"""
_FIELD_SOURCE_UNIONS = "".join(
    f" UNION SELECT uen, '{field}', coalesce(source_of_data, 'Unknown') FROM prepared WHERE {field} <> ''"
    for field in (
        "company_name",
        "website",
        "industry",
        "contact_email",
        "contact_phone",
    )
)
_LINEAGE = f"""
    supplied(uen, field_name, text) AS (
        SELECT uen, 'keywords', 'Local Language Model' FROM prepared WHERE len(keywords) > 0 {_FIELD_SOURCE_UNIONS}),
    lineage AS (
        SELECT DISTINCT uen, field_name, min(source_id) AS source_id, 0.80::DECIMAL(3, 2) AS confidence_score,
            {RUN_TIME} AS extracted_at
        FROM supplied JOIN data_sources ON contains(lower(text), lower(source_name)) GROUP BY uen, field_name, text)"""
PREPARED = f"{CLEANED}, {build_preparation_ctes('cleaned')}"

COMPANY_ROWS = query(PREPARED, "SELECT * FROM prepared")
UPSERTED_COMPANIES = query(PREPARED, UPSERT_CTE, "SELECT * FROM upserted")
UPSERTED_SOCIAL_MEDIA = query(
    PREPARED,
    _SOCIAL_MEDIA_BATCH,
    f"""SELECT uen, social_id AS stored_id, linkedin, facebook, instagram, twitter, youtube, tiktok,
        created_at, updated_at
    FROM company_social_media ANTI JOIN links USING (uen)
    UNION ALL SELECT uen, social_id, links.linkedin, links.facebook, links.instagram, twitter, youtube, tiktok,
        if(social_id IS NULL, {RUN_TIME}, stored.created_at), {RUN_TIME}
    FROM links LEFT JOIN company_social_media stored USING (uen)""",
)
UPSERTED_FINANCIALS = query(
    PREPARED,
    _FINANCIALS_BATCH,
    f"""SELECT uen, financial_id AS stored_id, annual_revenue, revenue_currency, revenue_year,
        funding_raised, valuation,
        is_profitable, created_at, updated_at
    FROM company_financials ANTI JOIN figures USING (uen)
    UNION ALL SELECT uen, financial_id, revenue, if(financial_id IS NULL, 'SGD', revenue_currency), 2025,
        funding_raised,
        valuation, is_profitable, if(financial_id IS NULL, {RUN_TIME}, stored.created_at), {RUN_TIME}
    FROM figures LEFT JOIN company_financials stored USING (uen)""",
)
NEW_HEADQUARTERS = query(PREPARED, _HEADQUARTERS, "SELECT * FROM headquarters")
FIELD_SOURCES = query(PREPARED, _LINEAGE, "SELECT * FROM lineage")
NEW_SCORES = f"""
    SELECT uen, data_quality_score AS old_score, {FILLED_FIELD_COUNT} AS filled_fields,
        (filled_fields * 0.05)::DECIMAL(3, 2) AS data_quality_score FROM companies"""
LOAD_COUNTS = query(
    PREPARED,
    _SOCIAL_MEDIA_BATCH,
    _FINANCIALS_BATCH,
    _HEADQUARTERS,
    _LINEAGE,
    """counts(table_name, rows_before, rows_inserted, rows_updated) AS (
        SELECT 'company_field_sources', 0, (SELECT count(*) FROM lineage), 0
        UNION ALL SELECT 'company_locations', count(*), (SELECT count(*) FROM headquarters), 0 FROM company_locations"""
    + "".join(
        f"""
        UNION ALL SELECT '{table}', count(*), (SELECT count(DISTINCT uen) FROM {batch} ANTI JOIN {table} USING (uen)),
            count(*) FILTER (uen IN (SELECT uen FROM {batch})) FROM {table}"""
        for table, batch in {
            "companies": "prepared",
            "company_social_media": "links",
            "company_financials": "figures",
        }.items()
    )
    + ")",
    "SELECT *, rows_before + rows_inserted AS rows_after FROM counts",
)
DELETE_COUNTS = query(
    "deleted AS (SELECT uen FROM companies WHERE data_quality_score < 0.5)",
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
            count(*) FILTER (uen IN (SELECT uen FROM deleted)) AS rows_deleted,
            count(*) FILTER (uen IS NULL OR uen NOT IN (SELECT uen FROM deleted)) AS rows_after FROM {table}"""
        for table in (
            "companies",
            "company_social_media",
            "company_financials",
            "company_locations",
            "llm_responses",
        )
    ),
)
REIMPORTED_COMPANIES = "SELECT unnest(['csv', 'json']) AS file_format, * FROM companies"
