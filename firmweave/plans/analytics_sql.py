"""DuckDB SQL equivalents of the report and search jobs."""

from firmweave.plans.shared_sql import query, trigrams, words

COMPANY_SUMMARY = """
    SELECT industry, company_size, founding_year, count(*) AS company_count, avg(number_of_employees) AS avg_employees,
        avg(revenue) AS avg_revenue, count(website) AS companies_with_website,
            count(linkedin) AS companies_with_linkedin,
        avg(data_quality_score) AS avg_quality_score
    FROM companies LEFT JOIN company_social_media USING (uen) GROUP BY ALL"""
LARGEST_INDUSTRIES = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, industry)::INT AS position, industry, count(*) AS company_count
    FROM companies WHERE industry IS NOT NULL GROUP BY industry QUALIFY position <= 10"""
INDUSTRY_MEANS = """
    SELECT industry, row_number() OVER (ORDER BY avg(revenue) DESC, industry NULLS LAST)::INT AS position,
        count(*) AS company_count, avg(number_of_employees) AS avg_employees, avg(revenue) AS avg_revenue
    FROM companies WHERE number_of_employees IS NOT NULL AND revenue IS NOT NULL GROUP BY industry"""
HIGHEST_REVENUES = """
    SELECT row_number() OVER (ORDER BY revenue DESC, uen)::INT AS position, uen, company_name, industry, revenue,
        number_of_employees
    FROM companies WHERE revenue IS NOT NULL QUALIFY position <= 5"""
TECHNOLOGY_BY_HEAD_COUNT = """
    SELECT row_number() OVER (ORDER BY number_of_employees DESC NULLS FIRST, uen) AS position, uen, company_name,
        number_of_employees, website
    FROM companies WHERE industry = 'Technology'"""
SCREENED_COMPANIES = """
    SELECT * FROM (
        SELECT unnest([
            CASE WHEN industry = 'FinTech' AND company_size = 'Small (11-50)' THEN 'small_fintech' END,
            CASE WHEN industry = 'Logistics' AND number_of_employees BETWEEN 50 AND 500 THEN 'mid_logistics' END,
            CASE WHEN company_size = 'Micro (1-10)' AND revenue >= 1000000 THEN 'rich_micro' END,
            CASE WHEN industry = 'Healthcare' AND founding_year BETWEEN 2020 AND 2025 THEN 'young_health' END
        ]) AS screen, uen, company_name, industry, company_size, number_of_employees, revenue, founding_year
        FROM companies
    ) WHERE screen IS NOT NULL"""
DIRECTORY = """
    SELECT row_number() OVER (ORDER BY company_name, uen) AS position, uen, company_name, industry, website
    FROM companies"""
OFFERING_MATCHES = " UNION ALL ".join(
    f"""
    SELECT '{search_name}' AS search_name, uen, company_name,
        list_filter({terms}, lambda term: list_contains({column}, term)) AS matched_terms
    FROM companies WHERE len(matched_terms) >= {min_matches}"""
    for search_name, column, terms, min_matches in [
        ("has_keyword", "keywords", ["cold chain"], 1),
        ("all_keywords", "keywords", ["payroll", "tax filing"], 2),
        (
            "any_product",
            "products_offered",
            ["cloud hosting plans", "mobile apps bundles"],
            1,
        ),
        (
            "any_service",
            "services_offered",
            ["bookkeeping support", "network security audits"],
            1,
        ),
    ]
)
WORD_MATCHES = f"""
    SELECT * FROM (SELECT unnest(['noodle house', 'Labs DATA', 'café pte']) AS search_text, uen, company_name
    FROM companies)
    WHERE list_has_all({words("company_name")}, {words("search_text")})"""
TRIGRAM_MATCHES = query(
    """searched AS (
        SELECT unnest(['Zumbrello Kavy noodle', 'precison pte ltd', 'secretarial private limited']) AS search_text,
            uen, company_name FROM companies)""",
    f"sets AS (SELECT *, {trigrams('search_text')} AS a, {trigrams('company_name')} AS b FROM searched)",
    """SELECT search_text, uen, company_name, len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity,
        row_number() OVER (PARTITION BY search_text ORDER BY similarity DESC, uen) AS position
    FROM sets WHERE similarity >= 0.3""",
)
SHARED_DOMAINS = r"""
    SELECT regexp_replace(regexp_extract(website, 'https?://([^/]*)', 1), '^www\.', '') AS domain,
        count(*) AS company_count, count(DISTINCT industry) AS industry_count, min(uen) AS first_uen
    FROM companies WHERE domain <> '' GROUP BY domain HAVING count(*) > 1"""
