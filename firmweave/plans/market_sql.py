"""DuckDB SQL equivalents of the data source analysis jobs."""

from firmweave.plans.cleaning_sql import CLEANED, VALIDATION_CTE
from firmweave.plans.shared_sql import RUN_TIME, query
from firmweave.plans.sites_sql import ACCESS_STATUS

_SOURCE_ATTRIBUTION = """
    attributed AS (
        SELECT record_id, min(source_id) AS source_id
        FROM raw JOIN data_sources ON contains(lower(source_of_data), lower(source_name)) GROUP BY record_id)"""

MARKET_TOTALS = query(
    f"""totals AS (
        SELECT count(*) AS total_sources, coalesce(sum(estimated_coverage), 0)::BIGINT AS total_estimated_coverage,
            floor(total_estimated_coverage * 0.3)::BIGINT AS unique_companies_estimate,
            count(*) FILTER (reliability_score >= 0.8) AS high_reliability_sources,
            count(*) FILTER (api_key_required) AS api_sources_available,
                count(*) FILTER (pricing = 'Free') AS free_sources,
            count(*) FILTER (legal_status = 'compliant') AS compliant_sources,
            count(*) FILTER (legal_status = 'requires_review') AS sources_requiring_review,
            count(*) FILTER (coalesce(access_method, '') NOT IN ('scraping', 'hybrid')
                OR robots_txt_status = 'compliant')
                AS robots_txt_compliant
        FROM data_sources LEFT JOIN ({ACCESS_STATUS}) USING (url))""",
    """SELECT metric, 'all' AS detail, total FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME metric VALUE total)
    UNION ALL SELECT 'source_type', source_type, count(*) FROM data_sources GROUP BY source_type
    UNION ALL SELECT 'access_method', access_method, count(*) FROM data_sources GROUP BY access_method""",
)
WEEKLY_AVAILABILITY = """
    SELECT source_id, date_trunc('week', visited_at)::DATE AS week_start, count(*) AS visits,
        avg(if(status_code = 200, 1, 0)) AS availability,
            avg(response_ms) FILTER (status_code = 200) AS avg_response_ms,
        availability >= 0.98 AS meets_target
    FROM data_sources JOIN site_visits USING (url) GROUP BY source_id, week_start"""
PLANNED_COVERAGE = """
    SELECT field_name, len(names)::INT AS sources, names[1] AS primary_source,
        (SELECT coalesce(sum(estimated_coverage), 0) FROM data_sources WHERE list_contains(names, source_name))::BIGINT
            AS estimated_coverage
    FROM (VALUES
        ('uen', ['Tarnwick Entity Registry']),
        ('company_name', ['Tarnwick Entity Registry', 'Ochre Pages', 'Jobrellis Profiles']),
        ('website', ['Ochre Pages', 'Own Web Sites']),
        ('industry', ['Tarnwick Entity Registry', 'Jobrellis Profiles']),
        ('employee_count', ['Jobrellis Profiles']),
        ('contact_info', ['Ochre Pages', 'Own Web Sites']),
        ('financial_data', ['Quillon Exchange Board', 'Fundrelle']),
        ('social_media', ['Jobrellis Profiles', 'Natterwick Shops']),
        ('products_services', ['Own Web Sites', 'Assorted Directories'])
    ) plan(field_name, names)"""
EXACT_OVERLAP = query(
    CLEANED,
    _SOURCE_ATTRIBUTION,
    """sets AS (SELECT source_id, list(DISTINCT uen) AS uens FROM attributed JOIN all_cleaned USING (record_id)
                WHERE uen IS NOT NULL GROUP BY source_id)""",
    """SELECT a.source_id AS source_a, b.source_id AS source_b, len(a.uens) AS companies_a, len(b.uens) AS companies_b,
        len(list_distinct(a.uens || b.uens)) AS companies_either,
        companies_a + companies_b - companies_either AS companies_shared
    FROM sets a JOIN sets b ON a.source_id < b.source_id""",
)
SCORECARD = query(
    CLEANED,
    VALIDATION_CTE,
    _SOURCE_ATTRIBUTION,
    f"""SELECT source_id, count(record_id) AS records,
        count(*) FILTER (is_valid) / nullif(records, 0) AS validation_pass_rate,
        avg(quality_score) AS completeness, coalesce(round(validation_pass_rate, 6) >= 0.9, false) AS validation_ok,
        coalesce(round(completeness, 6) >= 0.8, false) AS completeness_ok, max(fetched_at) AS last_fetched_at,
        CASE WHEN refresh_days IS NOT NULL THEN records = 0 OR last_fetched_at < {RUN_TIME} - to_days(refresh_days)
        END AS stale
    FROM data_sources LEFT JOIN attributed USING (source_id) LEFT JOIN raw USING (record_id)
    LEFT JOIN verdicts USING (record_id) GROUP BY source_id, refresh_days""",
)
