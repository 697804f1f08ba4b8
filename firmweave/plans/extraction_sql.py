"""DuckDB SQL reference queries for the extraction jobs."""

from firmweave.plans.shared_sql import json_or_null, query

LISTINGS = f"""
    listings AS MATERIALIZED (
        SELECT DISTINCT payload_id, feed, source_name, fetched_at, {json_or_null("payload")} AS j
        FROM source_payloads WHERE j IS NOT NULL)"""

EXTRACTED = rf"""{LISTINGS},
    extracted AS (
        SELECT payload_id, feed, source_name AS source_of_data,
            CASE WHEN feed = 'registry' THEN j ->> 'uen' END AS uen,
            j ->> 'company_name' AS company_name,
            CASE WHEN feed IN ('category', 'directory') THEN j ->> 'website' END AS website,
            CASE WHEN feed <> 'category' THEN j ->> 'industry'
                WHEN (j ->> 'category') = '' THEN '' ELSE array_to_string(
                list_transform(regexp_extract_all(j ->> 'category', '\p{{L}}+|\P{{L}}+'),
                               lambda run: upper(run[1]) || lower(run[2:])), '') END AS industry,
            CASE WHEN feed IN ('directory', 'exchange') THEN j ->> 'company_size' END AS company_size,
            CASE WHEN feed = 'exchange' THEN j ->> 'number_of_employees' END AS number_of_employees,
            CASE WHEN feed = 'exchange' THEN j ->> 'revenue' END AS revenue,
            CASE WHEN feed = 'registry' THEN nullif(regexp_extract(j ->> 'registration_date', '^[0-9]{{4}}'), '')
            END AS founding_year,
            CASE WHEN feed = 'category' THEN j ->> 'contact_email' END AS contact_email,
            CASE WHEN feed = 'category' THEN j ->> 'contact_phone' END AS contact_phone,
            'Singapore' AS hq_country,
            CASE WHEN feed = 'exchange' AND json_type(j, 'is_it_delisted') = 'BOOLEAN'
                 THEN (j ->> 'is_it_delisted') = 'true' END AS is_it_delisted,
            CASE WHEN feed = 'exchange' THEN j ->> 'stock_exchange_code' END AS stock_exchange_code
        FROM listings WHERE feed IN ('registry', 'category', 'directory', 'exchange'))"""

ALL_FEED_RECORDS = query(EXTRACTED, "SELECT * FROM extracted")
SELECTED_FEED_RECORDS = query(
    EXTRACTED,
    """SELECT row_number() OVER (ORDER BY feed = 'registry', payload_id) AS position, payload_id, feed, source_of_data,
        uen, company_name, industry, founding_year, stock_exchange_code, revenue
    FROM extracted WHERE feed IN ('exchange', 'registry') QUALIFY position <= 400""",
)
