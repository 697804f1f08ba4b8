"""DuckDB SQL reference queries for the enrichment jobs."""

from firmweave.plans.cleaning_sql import CLEANED
from firmweave.plans.shared_sql import (
    INDUSTRY_LIST,
    SIZE_LIST,
    WHITESPACE_CHARS,
    split_and_trim,
    query,
    trim,
)


def _first_matching_label(labels: str) -> str:
    return f"list_filter({labels}, lambda label: contains(lower(content), lower(label)))[1]"


def _parse_labelled_line(label: str) -> str:
    line = trim(
        rf"regexp_extract(content, '(?i){label}:[{WHITESPACE_CHARS}]*([^\n]*)', 1)"
    )
    return f"CASE WHEN {line} NOT ILIKE '%not found%' THEN nullif({line}, '') END"


_REPLIES = rf"""
    usable AS (SELECT DISTINCT *, {trim("output_text")} AS content FROM llm_responses
               WHERE error_message IS NULL AND content <> ''),
    replies AS MATERIALIZED (
        SELECT response_id, uen, prompt_type, processed_at,
            CASE WHEN prompt_type = 'industry_classification' THEN
                coalesce({_first_matching_label(INDUSTRY_LIST)}, if(length(content) < 50, content, 'Other')) END AS industry,
            CASE WHEN prompt_type = 'company_size_estimation' THEN
                coalesce({_first_matching_label(SIZE_LIST)}, 'Unknown') END AS company_size,
            CASE WHEN prompt_type = 'data_quality_assessment' THEN
                least(coalesce(try_cast(regexp_extract(content, '[0-9]+(\.[0-9]+)?') AS DOUBLE), 0.5), 1)
            END AS quality_score,
            if(prompt_type = 'keyword_extraction',
               {split_and_trim("regexp_replace(content, '(?i)^keywords?:', '')", ",", 3, 10)}, []) AS keywords,
            if(prompt_type = 'products_services_extraction',
               {split_and_trim("regexp_extract(content, '(?is)products:(.*?)(services:|$)', 1)", ";", 1, 5)}, [])
               AS products_offered,
            if(prompt_type = 'products_services_extraction',
               {split_and_trim("regexp_extract(content, '(?is)services:(.*)', 1)", ";", 1, 5)}, []) AS services_offered,
            {_parse_labelled_line("email")} AS email, {_parse_labelled_line("phone")} AS phone,
            {_parse_labelled_line("address")} AS address
        FROM usable)"""


def build_enrichment_ctes(source_table: str) -> str:
    """Build the CTEs that derive ``enriched`` from ``source_table``."""
    prompt_types_by_alias = {
        "trade": "industry_classification",
        "size": "company_size_estimation",
        "terms": "keyword_extraction",
        "offer": "products_services_extraction",
        "contact": "contact_info_extraction",
        "rating": "data_quality_assessment",
    }
    joins = "\n".join(
        f"LEFT JOIN newest {alias} ON {alias}.uen = r.uen AND r.website_content <> '' AND {alias}.prompt_type = '{prompt_type}'"
        for alias, prompt_type in prompt_types_by_alias.items()
    )
    should_fill_offerings = "len(r.products_offered) + len(r.services_offered) = 0 AND offer.uen IS NOT NULL"
    return f"""{_REPLIES},
    newest AS (SELECT * FROM replies
               QUALIFY row_number() OVER (PARTITION BY uen, prompt_type ORDER BY processed_at DESC,
                   response_id DESC) = 1),
    enriched AS MATERIALIZED (
        SELECT r.* REPLACE (
            coalesce(r.industry, trade.industry) AS industry,
            coalesce(nullif(r.company_size, 'Unknown'), size.company_size, r.company_size) AS company_size,
            if(len(r.keywords) = 0, coalesce(terms.keywords, []), r.keywords) AS keywords,
            if({should_fill_offerings}, offer.products_offered, r.products_offered) AS products_offered,
            if({should_fill_offerings}, offer.services_offered, r.services_offered) AS services_offered,
            coalesce(r.contact_email, contact.email) AS contact_email,
            coalesce(r.contact_phone, contact.phone) AS contact_phone,
            coalesce(rating.quality_score, r.data_quality_score) AS data_quality_score)
        FROM {source_table} r {joins})"""


_CALLS = f"""
    calls AS (
        SELECT DISTINCT *, coalesce({trim("output_text")}, '') AS content,
            if(error_message IS NULL, len(regexp_extract_all(concat(input_text, ' ', content), '[^{WHITESPACE_CHARS}]+')), 0)::INT
                AS tokens_used,
            if(processing_time_ms > 0, 1000 * tokens_used::BIGINT / processing_time_ms, 0) AS tokens_per_second,
            if(error_message IS NOT NULL OR content = '', 0, 0.7
               + if(CASE prompt_type WHEN 'industry_classification' THEN {_first_matching_label(INDUSTRY_LIST)} IS NOT NULL
                        WHEN 'company_size_estimation' THEN {_first_matching_label(SIZE_LIST)} IS NOT NULL
                        WHEN 'keyword_extraction' THEN len(string_split(content, ',')) BETWEEN 3 AND 12 END, 0.2, 0)
               - if(length(content) < 5, 0.3, if(length(content) > 1000, 0.1, 0))
               - if(regexp_matches(lower(content), 'error|cannot|unable|not found|unclear'), 0.2, 0)
            )::DECIMAL(3, 2) AS confidence_score
        FROM llm_responses)"""

LABEL_REPLIES = query(
    _REPLIES,
    """SELECT response_id, uen, prompt_type, industry, company_size, quality_score FROM replies
    WHERE prompt_type IN ('industry_classification', 'company_size_estimation', 'data_quality_assessment')""",
)
LIST_REPLIES = query(
    _REPLIES,
    """SELECT response_id, uen, prompt_type, keywords, products_offered, services_offered FROM replies
    WHERE prompt_type IN ('keyword_extraction', 'products_services_extraction')""",
)
CONTACT_REPLIES = query(
    _REPLIES,
    "SELECT response_id, uen, email, phone, address FROM replies WHERE prompt_type = 'contact_info_extraction'",
)
ENRICHED_RECORDS = query(
    CLEANED,
    build_enrichment_ctes("cleaned"),
    """SELECT record_id, uen, industry, company_size, keywords, products_offered, services_offered, contact_email,
        contact_phone, data_quality_score FROM enriched""",
)
PROMPT_EXCERPTS = query(
    CLEANED,
    """questions AS (
        SELECT record_id, unnest([
            (industry IS NULL, 'industry_classification', website_content[:2000], description[:500], ''),
            (len(keywords) = 0, 'keyword_extraction', website_content[:2000], about_content[:1000], ''),
            (coalesce(company_size, 'Unknown') = 'Unknown', 'company_size_estimation',
             website_content[:1500], about_content[:1000], team_content[:1000]),
            (len(products_offered || services_offered) = 0, 'products_services_extraction',
             website_content[:2000], products_content[:1500], ''),
            (contact_email IS NULL OR contact_phone IS NULL, 'contact_info_extraction',
             website_content[:1500], contact_content[:1000], ''),
            (true, 'data_quality_assessment', '', description[:500], '')
        ]::STRUCT(needed BOOLEAN, kind TEXT, site TEXT, extra TEXT, team TEXT)[]) AS q
        FROM cleaned WHERE website_content <> '')""",
    """SELECT record_id, q.kind AS prompt_type, q.site AS site_text, coalesce(q.extra, '') AS extra_text,
        coalesce(q.team, '') AS team_text FROM questions WHERE q.needed""",
)
FALLBACK_INDUSTRIES = query(
    CLEANED,
    """SELECT record_id,
        CASE WHEN regexp_matches(text, 'software|digital|tech') THEN 'Technology'
             WHEN regexp_matches(text, 'bank|finance|investment|trading') THEN 'FinTech' ELSE 'Other' END AS industry
    FROM (SELECT record_id, lower(concat(company_name, ' ', website_content)) AS text FROM cleaned
    WHERE industry IS NULL)""",
)
CALL_LOG = query(
    _CALLS,
    """SELECT response_id, uen, model_name, prompt_type, confidence_score, tokens_used, processing_time_ms,
        tokens_per_second, processed_at FROM calls""",
)
_USAGE_AGGREGATES = """
    count(*) AS calls, count(DISTINCT uen) AS companies, avg(processing_time_ms) AS avg_time_ms,
    sum(tokens_used)::BIGINT AS total_tokens, avg(confidence_score) AS avg_confidence,
    count(error_message) / count(*) AS error_rate
    FROM calls GROUP BY ALL"""
CONFIDENCE_LEVELS = query(
    _CALLS,
    """SELECT model_name, prompt_type, confidence_score, count(*) AS calls,
        count(*) / sum(count(*)) OVER (PARTITION BY model_name, prompt_type) AS share
    FROM calls GROUP BY model_name, prompt_type, confidence_score""",
)
MODEL_USAGE = query(_CALLS, f"SELECT model_name, prompt_type, {_USAGE_AGGREGATES}")
HOURLY_USAGE = query(
    _CALLS,
    f"SELECT model_name, date_trunc('hour', processed_at) AS hour_start, {_USAGE_AGGREGATES}",
)
