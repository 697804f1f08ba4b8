"""DuckDB SQL queries that reproduce the results of the direct loads."""

from firmweave.plans.extraction_sql import LISTINGS
from firmweave.plans.loading_sql import PREPARED
from firmweave.plans.shared_sql import INDUSTRY_LIST, query, trim

# Validate, deduplicate and upsert `offered` (numeric fields as strings) to get the new company table's core columns.
_LOADED = f"""
    winners AS (
        SELECT uen, company_name, company_name AS company_name_normalized, industry, website,
            try_cast(employees AS INT) AS number_of_employees, try_cast(amount AS DECIMAL(15, 2)) AS revenue
        FROM offered
        WHERE NOT coalesce(
            length(uen) > 20 OR length(company_name) > 255 OR length(website) > 500
            OR NOT list_contains({INDUSTRY_LIST}, industry) OR try_cast(employees AS DOUBLE) NOT BETWEEN 0
                AND 2147483647
            OR try_cast(amount AS DOUBLE) NOT BETWEEN 0 AND 9999999999999, false)
        QUALIFY row_number() OVER (PARTITION BY uen ORDER BY id DESC) = 1),
    loaded AS (
        SELECT * FROM winners
        UNION ALL SELECT uen, company_name, company_name_normalized, industry, website, number_of_employees, revenue
        FROM companies ANTI JOIN winners USING (uen))"""

MINIMALLY_CLEANED_COMPANIES = query(
    f"""offered AS (
        SELECT record_id AS id, uen, {trim("company_name")} AS company_name, industry,
            if(website = '' OR website LIKE 'http%', website, 'https://' || website) AS website,
            nullif(regexp_extract({trim("number_of_employees")}, '^[+-]?[0-9]+$'), '') AS employees,
            nullif(regexp_extract({trim("revenue")}, '^[+-]?[0-9]+$'), '') AS amount
        FROM company_records r WHERE uen <> '' AND r.company_name <> '')""",
    _LOADED,
    "SELECT * FROM loaded",
)
MEANS_AFTER_REGISTRY_LOAD = query(
    LISTINGS,
    """offered AS (
        SELECT payload_id AS id, j ->> 'uen' AS uen, j ->> 'company_name' AS company_name, j ->> 'industry' AS industry,
            j ->> 'website' AS website, j ->> 'employee_count' AS employees, j ->> 'annual_revenue' AS amount
        FROM listings
        WHERE feed = 'registry' AND uen IS NOT NULL AND company_name IS NOT NULL
            AND regexp_full_match(coalesce(employees, '0'), '[0-9]+')
                AND regexp_full_match(coalesce(amount, '0'), '[0-9]+'))""",
    _LOADED,
    """SELECT industry, count(*) AS company_count, avg(number_of_employees) AS avg_employees,
        avg(revenue) AS avg_revenue
    FROM loaded WHERE number_of_employees IS NOT NULL AND revenue IS NOT NULL GROUP BY industry""",
)
MONTHLY_RUNS = query(
    PREPARED,
    """dated AS (
        SELECT date_trunc('month', fetched_at)::DATE AS run_month, prepared.uen,
            run_month = min(run_month) OVER (PARTITION BY prepared.uen)
                AND prepared.uen NOT IN (SELECT uen FROM companies) AS is_new
        FROM raw LEFT JOIN prepared USING (record_id))""",
    """SELECT run_month, 'incremental' AS run_type, 'completed' AS status, count(*) AS records_processed,
        count(DISTINCT uen) FILTER (is_new) AS records_inserted,
            count(DISTINCT uen) FILTER (NOT is_new) AS records_updated,
        count(*) - count(uen) AS records_failed
    FROM dated GROUP BY run_month""",
)
