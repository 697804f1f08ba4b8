"""DuckDB SQL reference queries for the incremental jobs, fully recomputed after each delivery."""

from firmweave.plans.cleaning_sql import CLEANED
from firmweave.plans.loading_sql import PREPARED
from firmweave.plans.matching_sql import ENTITY_RESOLUTION_CTES
from firmweave.plans.shared_sql import query

_DELIVERIES = """
    deliveries AS MATERIALIZED (
        SELECT record_id,
            1 + (latest >= TIMESTAMP '2025-05-01')::INT + (latest >= TIMESTAMP '2025-06-01')::INT AS delivery
        FROM (SELECT record_id, max(fetched_at) OVER (ORDER BY record_id) AS latest FROM company_records))"""

# Match links point to earlier records, so a run over the first deliveries yields a subset of the full run's links.
_ENTITY_CHANGES = f"""{CLEANED}, {ENTITY_RESOLUTION_CTES}, {_DELIVERIES},
    delivered AS MATERIALIZED (
        SELECT after::INT AS after, record_id, delivery
        FROM cleaned JOIN deliveries USING (record_id), range(1, 4) steps(after) WHERE delivery <= after),
    reached_so_far(after, record_id, origin) AS (
        SELECT after, record_id, record_id FROM delivered
        UNION SELECT r.after, b, origin FROM reached_so_far r JOIN both_ways ON a = r.record_id
            JOIN delivered d ON d.after = r.after AND d.record_id = b WHERE origin < b),
    entities_so_far AS (
        SELECT *, count(*) OVER entity AS entity_size, min(delivery) OVER entity AS first_delivery,
            lag(entity_id) OVER (PARTITION BY record_id ORDER BY after) AS previous_entity_id
        FROM (SELECT after, record_id, min(origin) AS entity_id FROM reached_so_far GROUP BY ALL)
        JOIN delivered USING (after, record_id) WINDOW entity AS (PARTITION BY after, entity_id)),
    entity_changes AS (
        SELECT after AS delivery, record_id, entity_id, entity_size, previous_entity_id,
            CASE WHEN previous_entity_id IS NOT NULL THEN 'merged' WHEN first_delivery < after THEN 'known'
                 ELSE 'new' END AS change_type
        FROM entities_so_far WHERE entity_id IS DISTINCT FROM previous_entity_id)"""

ENTITY_CHANGES = query(_ENTITY_CHANGES, "SELECT * FROM entity_changes")
ENTITY_REDIRECTS = query(
    _ENTITY_CHANGES,
    """SELECT previous_entity_id AS retired_entity_id, delivery, c.entity_id AS successor_entity_id,
        count(*) AS moved_records, members.entity_id AS current_entity_id
    FROM entity_changes c JOIN members USING (record_id) WHERE change_type = 'merged' GROUP BY ALL""",
)

# Loading deliveries incrementally produces the same tables as loading all their rows in one batch.
_COMPANY_SNAPSHOTS = """
    steps AS (SELECT range::INT AS step FROM range(5)),
    loaded AS (SELECT * FROM prepared JOIN deliveries USING (record_id) JOIN steps ON delivery <= step),
    versions AS (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM companies, steps),
    stepped_companies AS (
        SELECT step, uen, first(founding_year ORDER BY record_id NULLS FIRST) AS founding_year,
            last(versions ORDER BY record_id NULLS FIRST) AS latest
        FROM versions GROUP BY step, uen)"""
SUMMARY_PER_STEP = query(
    PREPARED,
    _DELIVERIES,
    _COMPANY_SNAPSHOTS,
    """
    links AS (
        SELECT step, uen, last(linkedin ORDER BY record_id) AS linkedin
        FROM loaded WHERE coalesce(linkedin, facebook, instagram) IS NOT NULL GROUP BY ALL),
    stepped_links AS (
        SELECT step, uen, if(links.uen IS NULL, given.linkedin, links.linkedin) AS linkedin
        FROM (SELECT * FROM company_social_media, steps) given FULL JOIN links USING (step, uen))""",
    """SELECT step, latest.industry, latest.company_size, founding_year, count(*) AS company_count,
        avg(latest.number_of_employees) AS avg_employees, avg(latest.revenue) AS avg_revenue,
        count(latest.website) AS companies_with_website, count(linkedin) AS companies_with_linkedin,
        avg(latest.data_quality_score) AS avg_quality_score
    FROM stepped_companies LEFT JOIN stepped_links USING (step, uen)
    WHERE step < 4 OR coalesce(latest.data_quality_score >= 0.5, true) GROUP BY ALL""",
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN was.{column} IS DISTINCT FROM latest.{column} THEN '{column}' END"
    for column in """company_name website industry number_of_employees company_size revenue contact_email contact_phone
        keywords products_offered services_offered data_quality_score last_updated""".split()
)
CHANGES_PER_STEP = query(
    PREPARED,
    _DELIVERIES,
    _COMPANY_SNAPSHOTS,
    "compared AS (SELECT *, lag(latest) OVER (PARTITION BY uen ORDER BY step) AS was FROM stepped_companies)",
    f"""changes AS (
        SELECT step, uen,
            CASE WHEN was IS NULL THEN 'inserted' WHEN step = 4 AND latest.data_quality_score < 0.5 THEN 'deleted'
                 ELSE 'updated' END AS change,
            list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL AND was IS NOT NULL) AS changed_columns
        FROM compared WHERE step > 0)""",
    "SELECT * FROM changes WHERE change <> 'updated' OR len(changed_columns) > 0",
)
