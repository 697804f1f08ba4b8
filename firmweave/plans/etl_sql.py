"""DuckDB SQL reference queries for the end-to-end ETL pipeline."""

from firmweave.plans.cleaning_sql import CLEANED, CLEANING
from firmweave.plans.enrichment_sql import build_enrichment_ctes
from firmweave.plans.extraction_sql import EXTRACTED
from firmweave.plans.loading_sql import (
    FILLED_FIELD_COUNT,
    UPSERT_CTE,
    build_preparation_ctes,
)
from firmweave.plans.matching_sql import ENTITY_RESOLUTION_CTES
from firmweave.plans.shared_sql import query

_STAGES = (
    EXTRACTED,
    """raw AS MATERIALIZED (
        SELECT * REPLACE (row_number() OVER (
            ORDER BY list_position(['registry', 'category', 'directory', 'exchange'], feed) NULLS LAST,
                payload_id, record_id) AS record_id)
        FROM (SELECT * FROM company_records UNION ALL BY NAME SELECT * FROM extracted))""",
    CLEANING,
    ENTITY_RESOLUTION_CTES,
    build_enrichment_ctes("golden"),
    build_preparation_ctes("(SELECT entity_id AS record_id, * FROM enriched)"),
)

ENRICHED_ENTITIES = query(
    CLEANED,
    ENTITY_RESOLUTION_CTES,
    build_enrichment_ctes("golden"),
    "SELECT * FROM enriched",
)
FINAL_COMPANIES = query(
    *_STAGES,
    UPSERT_CTE,
    f"SELECT * REPLACE (({FILLED_FIELD_COUNT} * 0.05)::DECIMAL(3, 2) AS data_quality_score) FROM upserted",
)
RUN_COUNTS = query(
    *_STAGES,
    """SELECT 'full' AS run_type, 'completed' AS status, (SELECT count(*) FROM raw) AS companies_extracted,
        (SELECT count(*) FROM cleaned) AS companies_processed, (SELECT count(*) FROM enriched) AS companies_enriched,
        count(*) AS companies_loaded, (SELECT count(*) FROM enriched) - count(*) AS records_failed,
        count(DISTINCT uen) FILTER (uen NOT IN (SELECT uen FROM companies)) AS records_inserted,
        count(DISTINCT uen) FILTER (uen IN (SELECT uen FROM companies)) AS records_updated,
        100 * count(*) / (SELECT greatest(count(*), 1) FROM enriched) AS success_rate
    FROM prepared""",
)
