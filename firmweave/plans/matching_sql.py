"""Brute-force DuckDB reference queries for the matching and similar-name jobs."""

from firmweave.plans.cleaning_sql import (
    CLEANED,
    REJECTED_VALUES_CTE,
    RECORD_SCORE,
    clean_name,
    normalized_name,
)
from firmweave.plans.shared_sql import query, score, trigrams


def _candidate_name_pairs(left: str, right: str, condition: str = "true") -> str:
    """Build a query that prefilters name pairs by edit distance.

    DuckDB's edit distance is byte-wise, so non-ASCII characters are masked. Masking can only lower the distance.
    """
    return f"""
        SELECT l.name AS a, r.name AS b
        FROM (SELECT name, regexp_replace(name, '[^ -~]', '?', 'g') AS masked FROM {left}) l
        JOIN (SELECT name, regexp_replace(name, '[^ -~]', '?', 'g') AS masked FROM {right}) r
          ON {condition} AND levenshtein(l.masked, r.masked) <= 0.16 * (length(l.name) + length(r.name))"""


def _connected_components(edges: str) -> str:
    return f"""
    edges AS MATERIALIZED ({edges}),
    both_ways AS MATERIALIZED (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
    reached(record_id, origin) AS (
        SELECT record_id, record_id FROM cleaned
        UNION SELECT b, origin FROM reached JOIN both_ways ON a = record_id WHERE origin < b),
    members AS MATERIALIZED (SELECT record_id, min(origin) AS entity_id FROM reached GROUP BY record_id)"""


def _first_non_empty(columns: str, empty_value: str) -> str:
    return ", ".join(
        f"first({column} ORDER BY {column} IS NULL, {column} = {empty_value}, record_id) AS {column}"
        for column in columns.split()
    )


def _deduplicate_list(list_expr: str) -> str:
    return f"list_filter({list_expr}, lambda element, i: list_position({list_expr}, element) = i)"


_NAMES = """
    named AS (SELECT record_id, company_name_normalized AS name FROM cleaned WHERE length(name) >= 3),
    names AS MATERIALIZED (SELECT name, min(record_id) AS first_id, count(*) AS records FROM named GROUP BY name)"""
_CANDIDATES = f"candidates AS MATERIALIZED ({_candidate_name_pairs('names', 'names', 'l.name < r.name')})"
_NAME_PAIRS = f"""{_NAMES}, {_CANDIDATES},
    name_pairs AS MATERIALIZED (SELECT a, b, {score("a", "b")} AS score FROM candidates)"""
_NAME_MATCHES = f"""{_NAME_PAIRS},
    alike AS (SELECT a, b, score FROM name_pairs UNION ALL SELECT b, a, score FROM name_pairs
              UNION ALL SELECT name, name, 100 FROM names),
    name_matches AS (
        SELECT record_id, first_id AS matched_record_id, score / 100 AS match_score
        FROM named JOIN alike ON a = named.name JOIN names ON names.name = b
        WHERE first_id < record_id AND score >= 85
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY score DESC, first_id) = 1)"""
_EXACT_LINKS = """
    firsts AS (
        SELECT record_id, uen,
            CASE WHEN uen IS NOT NULL THEN min(record_id) OVER (PARTITION BY uen) END AS by_uen,
            CASE WHEN website IS NOT NULL THEN min(record_id) OVER (PARTITION BY website) END AS by_website
        FROM cleaned)"""
_MATCHES = f"""{_NAME_MATCHES}, {_EXACT_LINKS},
    matches AS MATERIALIZED (
        SELECT record_id AS duplicate_record_id, uen AS duplicate_uen,
            CASE WHEN by_uen < record_id THEN 'uen_exact' WHEN by_website < record_id THEN 'website_exact'
                 WHEN matched_record_id IS NOT NULL THEN 'name_fuzzy' END AS match_type,
            CASE match_type WHEN 'uen_exact' THEN by_uen WHEN 'website_exact' THEN by_website ELSE matched_record_id
            END AS primary_record_id,
            if(match_type = 'name_fuzzy', name_matches.match_score, 1) AS match_score
        FROM firsts LEFT JOIN name_matches USING (record_id) WHERE match_type IS NOT NULL)"""
_EXACT_EDGES = "SELECT record_id AS a, unnest([by_uen, by_website]) AS b FROM firsts"

# CTEs that resolve `cleaned` into entity membership (`members`) and merged records (`golden`).
ENTITY_RESOLUTION_CTES = f"""{_MATCHES},
    {_connected_components(f"{_EXACT_EDGES} UNION SELECT duplicate_record_id, primary_record_id FROM matches")},
    gathered AS (
        SELECT entity_id, count(*) AS record_count,
            list(source_of_data ORDER BY record_id) FILTER (source_of_data <> '') AS source_of_data,
            {_first_non_empty("uen company_name company_name_normalized website industry company_size", "''")},
            {_first_non_empty("number_of_employees revenue founding_year", "0")},
            {_first_non_empty("contact_email contact_phone linkedin facebook instagram", "''")},
            flatten(list(keywords ORDER BY record_id)) AS keywords,
            flatten(list(products_offered ORDER BY record_id)) AS products_offered,
            flatten(list(services_offered ORDER BY record_id)) AS services_offered,
            {_first_non_empty("hq_country", "''")}, {_first_non_empty("no_of_locations", "0")},
            {_first_non_empty("is_it_delisted", "false")},
            {_first_non_empty("stock_exchange_code description website_content about_content", "''")},
            {_first_non_empty("team_content products_content contact_content", "''")}
        FROM cleaned JOIN members USING (record_id) GROUP BY entity_id),
    golden AS MATERIALIZED (
        SELECT * REPLACE (
            array_to_string({_deduplicate_list("source_of_data")}, ', ') AS source_of_data, {_deduplicate_list("keywords")} AS keywords,
            {_deduplicate_list("products_offered")} AS products_offered, {_deduplicate_list("services_offered")} AS services_offered
        ), {RECORD_SCORE} AS data_quality_score FROM gathered)"""

_STORED_NAMES = f"""
    stored_names AS MATERIALIZED (
        SELECT uen, {normalized_name("tidy")} AS name
        FROM (SELECT uen, {clean_name("company_name")} AS tidy FROM companies))"""

SIMILAR_NAME_PAIRS = query(
    CLEANED,
    _NAME_PAIRS,
    "SELECT a AS name_a, b AS name_b, score::INT AS score FROM name_pairs WHERE score >= 85",
)
BEST_NAME_MATCHES = query(CLEANED, _NAME_MATCHES, "SELECT * FROM name_matches")
MATCH_LOG = query(
    CLEANED,
    _MATCHES,
    """SELECT duplicate_record_id, primary_record_id, match_type, match_score, uen AS primary_uen, duplicate_uen
    FROM matches JOIN cleaned ON record_id = primary_record_id""",
)
ENTITIES = query(
    CLEANED,
    ENTITY_RESOLUTION_CTES,
    """SELECT record_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size,
        record_id = entity_id AS is_primary FROM members""",
)
GOLDEN_RECORDS = query(CLEANED, ENTITY_RESOLUTION_CTES, "SELECT * FROM golden")
EXACT_DEDUPLICATED_RECORDS = query(
    CLEANED,
    _EXACT_LINKS,
    _connected_components(_EXACT_EDGES),
    """SELECT record_id, uen, company_name, website, count(*) OVER entity - 1 AS duplicates_removed,
        count(DISTINCT uen) OVER entity AS distinct_uens
    FROM cleaned JOIN members USING (record_id) WINDOW entity AS (PARTITION BY entity_id)
    QUALIFY record_id = entity_id""",
)
COMPANY_LINKS = query(
    CLEANED,
    _NAMES,
    _STORED_NAMES,
    f"candidates AS MATERIALIZED ({_candidate_name_pairs('names', 'stored_names', 'length(r.name) >= 3')})",
    f"scored AS MATERIALIZED (SELECT a, b, {score('a', 'b')} AS score FROM candidates)",
    """found AS (
        SELECT record_id, 1 AS rule, 'uen_exact' AS match_type, uen AS matched_uen, 100 AS score
        FROM cleaned JOIN companies USING (uen)
        UNION ALL SELECT record_id, 2, 'website_exact', companies.uen, 100 FROM cleaned JOIN companies USING (website)
        UNION ALL SELECT record_id, 3, 'name_fuzzy', uen, score
        FROM named JOIN scored ON a = named.name JOIN stored_names ON stored_names.name = b WHERE score >= 85
        UNION ALL SELECT record_id, 4, 'new', NULL, NULL FROM cleaned)""",
    """SELECT record_id, match_type, matched_uen, score / 100 AS match_score FROM found
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY rule, score DESC, matched_uen) = 1""",
)
EDIT_DISTANCE_PAIRS = query(
    CLEANED,
    _NAMES,
    _CANDIDATES,
    """distances(a, b, j, cells) AS (
        SELECT a, b, 0, range(length(a) + 1) FROM candidates
        UNION ALL
        SELECT a, b, j + 1, list_transform(own, lambda cell,
            i: list_min(list_transform(own[1:i], lambda c, k: c + i - k)))
        FROM (SELECT *, list_transform(cells, lambda cell, i:
                  least(cell + 1, CASE WHEN i > 1 THEN cells[i - 1] + (a[i - 1] <> b[j + 1])::INT END)) AS own
              FROM distances WHERE j < length(b)))""",
    """SELECT a AS name_a, b AS name_b, cells[-1]::INT AS distance,
        1 - distance / greatest(length(a), length(b)) AS similarity, x.records AS records_a, y.records AS records_b
    FROM distances JOIN names x ON x.name = a JOIN names y ON y.name = b
    WHERE j = length(b) AND 100 * distance <= 15 * greatest(length(a), length(b))""",
)
TRIGRAM_PAIRS = query(
    _STORED_NAMES,
    f"sets AS (SELECT uen, {trigrams('name')} AS grams FROM stored_names)",
    "grams AS (SELECT uen, len(grams) AS size, unnest(grams) AS gram FROM sets)",
    """SELECT a.uen AS uen_a, b.uen AS uen_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM grams a JOIN grams b ON a.gram = b.gram AND a.uen < b.uen
    GROUP BY a.uen, b.uen, a.size, b.size HAVING similarity >= 0.7""",
)
PROCESSING_TOTALS = query(
    CLEANED,
    _MATCHES,
    REJECTED_VALUES_CTE,
    """SELECT 'total_processed' AS metric, 'all' AS detail, count(*) AS total FROM cleaned
    UNION ALL SELECT 'duplicates_found', coalesce(match_type, 'all'), count(*) FROM matches GROUP BY ROLLUP (match_type)
    UNION ALL SELECT 'quality_issues', coalesce(severity, 'all'), count(*) FROM lost_values
        GROUP BY ROLLUP (severity)""",
)

_LATEST_REVIEWS = """
    verdicts AS (
        SELECT * FROM match_reviews WHERE is_duplicate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY list_sort([left_record_id, right_record_id])
                                   ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1)"""
_AGREEMENT_METRICS = """
    count(*) AS reviewed_pairs, count(*) FILTER (is_duplicate AND l.entity_id = r.entity_id) AS duplicates_found,
    count(*) FILTER (is_duplicate) - duplicates_found AS duplicates_missed,
    count(*) FILTER (l.entity_id = r.entity_id) - duplicates_found AS wrongly_merged,
    avg(is_duplicate::INT) FILTER (l.entity_id = r.entity_id) AS merge_precision,
    avg((l.entity_id = r.entity_id)::INT) FILTER (is_duplicate) AS detection_rate,
        detection_rate >= 0.99 AS meets_target
    FROM verdicts JOIN members l ON l.record_id = left_record_id JOIN members r ON r.record_id = right_record_id"""
REVIEW_AGREEMENT = f"""
    ({query(CLEANED, _EXACT_LINKS, _connected_components(_EXACT_EDGES), _LATEST_REVIEWS, f"SELECT 'exact_keys' AS method, {_AGREEMENT_METRICS}")})
    UNION ALL ({query(CLEANED, ENTITY_RESOLUTION_CTES, _LATEST_REVIEWS, f"SELECT 'keys_and_names', {_AGREEMENT_METRICS}")})"""
