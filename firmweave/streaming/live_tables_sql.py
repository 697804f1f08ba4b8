"""DuckDB SQL for the final results of the streaming jobs."""

from firmweave.plans.cleaning_sql import clean_name
from firmweave.plans.crawl_sql import MINUTES, RATES
from firmweave.plans.extraction_sql import LISTINGS
from firmweave.plans.shared_sql import query

HOST_HEALTH_SQL = query(
    MINUTES,
    "SELECT host, minute_start, requests, successes, success_rate, action FROM minutes",
)
CURRENT_RATES_SQL = query(
    RATES,
    """SELECT host, max_by(rate_after, step) AS current_rate, max(minute_start) AS last_minute,
        sum(requests)::BIGINT AS requests, sum(throttled)::BIGINT AS throttled
    FROM minutes JOIN rates USING (host, step) GROUP BY host""",
)
FIRST_SEEN_COMPANIES_SQL = query(
    LISTINGS,
    f"""SELECT regexp_extract(upper(j ->> 'uen'), '(19|20)[0-9]{{8}}[A-Z]') AS uen, payload_id, fetched_at,
        {clean_name("j ->> 'company_name'")} AS company_name
    FROM listings WHERE feed = 'registry' AND uen <> '' AND company_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uen ORDER BY payload_id) = 1""",
)
