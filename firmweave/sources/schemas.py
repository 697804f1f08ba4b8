"""Table schemas, plus the allowed values and limits for the company master table.

Each table is a Parquet file or directory named ``<table>.parquet``, with its ID as the first column. IDs are unique
except in ``source_payloads``, ``llm_responses``, ``crawl_requests`` and ``log_lines``, where rows may be redelivered.
"""

# Incoming data.
SOURCE_PAYLOADS = "payload_id bigint, feed string, source_name string, fetched_at timestamp_ntz, payload string"
COMPANY_RECORDS = """
    record_id bigint, fetched_at timestamp_ntz, source_of_data string, uen string, company_name string,
    website string, industry string, company_size string, number_of_employees string, revenue string,
    founding_year string, contact_email string, contact_phone string, linkedin string, facebook string,
    instagram string, keywords string, products_offered string, services_offered string, hq_country string,
    no_of_locations int, is_it_delisted boolean, stock_exchange_code string, description string,
    website_content string, about_content string, team_content string, products_content string,
    contact_content string"""
DATA_SOURCES = """
    source_id bigint, source_name string, url string, host string, source_type string, access_method string,
    estimated_coverage bigint, data_types array<string>, reliability_score decimal(3,2), legal_status string,
    api_key_required boolean, pricing string, is_active boolean, refresh_days int, requests_per_second double,
    requests_per_minute int, requests_per_hour int"""
SITE_VISITS = """
    visit_id bigint, url string, visited_at timestamp_ntz, status_code int, response_ms int, html string,
    robots_status_code int, robots_txt string"""
LLM_RESPONSES = """
    response_id bigint, uen string, model_name string, prompt_type string, input_text string, output_text string,
    error_message string, processing_time_ms int, processed_at timestamp_ntz"""
CRAWL_REQUESTS = """
    request_id bigint, requested_at timestamp_ntz, host string, url_path string, status_code int,
    error_type string, wait_ms int, response_ms int"""
LOG_LINES = "line_id bigint, run_id string, raw_line string"
MATCH_REVIEWS = """
    review_id bigint, left_record_id bigint, right_record_id bigint, is_duplicate boolean, reviewed_at timestamp_ntz"""

# Stored tables. Each load writes a new version.
COMPANIES = """
    uen string, company_name string, company_name_normalized string, website string, hq_country string,
    no_of_locations int, industry string, number_of_employees int, company_size string, is_it_delisted boolean,
    stock_exchange_code string, revenue decimal(15,2), founding_year int, contact_email string,
    contact_phone string, keywords array<string>, products_offered array<string>, services_offered array<string>,
    data_quality_score decimal(3,2), last_updated timestamp_ntz, created_at timestamp_ntz"""
SOCIAL_MEDIA = """
    social_id bigint, uen string, linkedin string, facebook string, instagram string, twitter string,
    youtube string, tiktok string, created_at timestamp_ntz, updated_at timestamp_ntz"""
FINANCIALS = """
    financial_id bigint, uen string, annual_revenue decimal(15,2), revenue_currency string, revenue_year int,
    funding_raised decimal(15,2), funding_currency string, last_funding_round string, last_funding_date date,
    valuation decimal(15,2), is_profitable boolean, created_at timestamp_ntz, updated_at timestamp_ntz"""
LOCATIONS = """
    location_id bigint, uen string, location_type string, address_line_1 string, address_line_2 string,
    postal_code string, city string, state_name string, country string, latitude decimal(10,8),
    longitude decimal(11,8), is_primary boolean, created_at timestamp_ntz"""
# Field-level lineage, created by the first load. The first three columns form its composite key.
FIELD_SOURCES = """
    uen string, field_name string, source_id bigint, confidence_score decimal(3,2), extracted_at timestamp_ntz"""
ANALYTICS = """
    industry string, company_size string, founding_year int, company_count bigint, avg_employees double,
    avg_revenue double, companies_with_website bigint, companies_with_linkedin bigint, avg_quality_score double"""

INCOMING_TABLES = {
    "source_payloads": SOURCE_PAYLOADS,
    "company_records": COMPANY_RECORDS,
    "data_sources": DATA_SOURCES,
    "site_visits": SITE_VISITS,
    "llm_responses": LLM_RESPONSES,
    "crawl_requests": CRAWL_REQUESTS,
    "log_lines": LOG_LINES,
    "match_reviews": MATCH_REVIEWS,
}
CHILD_TABLES = {
    "company_social_media": SOCIAL_MEDIA,
    "company_financials": FINANCIALS,
    "company_locations": LOCATIONS,
}
STORED_TABLES = {"companies": COMPANIES} | CHILD_TABLES
TABLES = INCOMING_TABLES | STORED_TABLES
# Lineage and log tables, each mapped to the foreign key column that references the company.
LOG_KEYS = {
    "company_field_sources": "uen",
    "entity_matches": "primary_uen",
    "data_quality_log": "uen",
    "llm_processing_log": "uen",
}

# Standard industries. Their order breaks ties when a text matches more than one.
INDUSTRIES = (
    "Technology",
    "FinTech",
    "Healthcare",
    "E-commerce",
    "Manufacturing",
    "Professional Services",
    "Real Estate",
    "F&B",
    "Education",
    "Logistics",
    "Construction",
    "Retail",
    "Energy",
    "Media",
    "Automotive",
    "Agriculture",
    "Tourism",
    "Government",
    "Non-Profit",
    "Other",
)
OTHER_INDUSTRY = "Other"

# Size bands in ascending order, mapped to their headcount ranges.
SIZE_BANDS = {
    "Micro (1-10)": (1, 10),
    "Small (11-50)": (11, 50),
    "Medium (51-200)": (51, 200),
    "Large (201-1000)": (201, 1000),
    "Enterprise (1000+)": (1000, 5000),
}
UNKNOWN_SIZE = "Unknown"
UNKNOWN_SIZE_RANGE = (1, 100)
SIZES = (*SIZE_BANDS, UNKNOWN_SIZE)

# Maximum string length, in code points, per column of the company table.
LENGTH_LIMITS = {
    "uen": 20,
    "company_name": 255,
    "company_name_normalized": 255,
    "website": 500,
    "hq_country": 50,
    "stock_exchange_code": 20,
    "contact_email": 255,
    "contact_phone": 50,
}
MONEY_TYPE = "decimal(15,2)"
SCORE_TYPE = "decimal(3,2)"
EARLIEST_FOUNDING_YEAR = 1800

DEFAULT_CITY = "Singapore"
DEFAULT_COUNTRY = "Singapore"
DEFAULT_CURRENCY = "SGD"

LIST_FIELDS = ("keywords", "products_offered", "services_offered")
SOCIAL_FIELDS = ("linkedin", "facebook", "instagram")
# Free-text columns from a company's website. They make up most of a record's size and are not in any stored table.
SITE_TEXT_COLUMNS = (
    "description",
    "website_content",
    "about_content",
    "team_content",
    "products_content",
    "contact_content",
)
