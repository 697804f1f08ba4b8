"""DuckDB SQL equivalents of the crawl audits."""

from firmweave.plans.shared_sql import query

_REQUESTS = (
    "requests AS (SELECT DISTINCT * REPLACE (lower(host) AS host) FROM crawl_requests)"
)

MINUTES = f"""{_REQUESTS},
    minutes AS MATERIALIZED (
        SELECT host, date_trunc('minute', requested_at) AS minute_start, count(*) AS requests,
            count(*) - count(error_type) AS successes, successes / count(*) AS success_rate,
            CASE WHEN 100 * successes > 95 * count(*) THEN 'raise' WHEN 100 * successes < 80 * count(*) THEN 'lower'
                 ELSE 'keep' END AS action,
            count(*) FILTER (error_type IN ('429', 'too_many_requests', 'rate_limit')) AS throttled,
            row_number() OVER (PARTITION BY host ORDER BY minute_start) AS step
        FROM requests GROUP BY host, minute_start)"""
RATES = f"""{MINUTES},
    rates(host, step, rate_before, rate_after) AS (
        SELECT DISTINCT host, 0::BIGINT, 2::DOUBLE, 2::DOUBLE FROM minutes
        UNION ALL
        SELECT minutes.host, minutes.step, rate_after, least(10, greatest(0.1,
            greatest(0.1, rate_after * pow(0.5, throttled)) * CASE action WHEN 'raise' THEN 1.2
                WHEN 'lower' THEN 0.8 ELSE 1 END))
        FROM rates JOIN minutes ON minutes.host = rates.host AND minutes.step = rates.step + 1)"""

LIMIT_VIOLATIONS = query(
    _REQUESTS,
    """limits AS (SELECT * REPLACE (lower(host) AS host) FROM data_sources
                  QUALIFY row_number() OVER (PARTITION BY lower(host) ORDER BY source_id) = 1)""",
    """SELECT request_id, host, requested_at,
        epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY host ORDER BY requested_at, request_id)
            AS gap_us,
        count(*) OVER (history RANGE 59999999 PRECEDING) AS requests_in_minute,
        count(*) OVER (history RANGE 3599999999 PRECEDING) AS requests_in_hour,
        coalesce(gap_us * coalesce(requests_per_second, 2) < 1000000, false) AS too_soon,
        requests_in_minute > coalesce(requests_per_minute, 100) AS over_minute,
        requests_in_hour > coalesce(requests_per_hour, 5000) AS over_hour
    FROM requests LEFT JOIN limits USING (host) WINDOW history AS (PARTITION BY host ORDER BY epoch_us(requested_at))
    QUALIFY too_soon OR over_minute OR over_hour""",
)
HOST_STATISTICS = query(
    _REQUESTS,
    """aged AS (SELECT *, max(epoch_us(requested_at)) OVER (PARTITION BY host) - epoch_us(requested_at) AS age
                FROM requests)""",
    """SELECT host, count(*) AS total_requests, sum(coalesce(wait_ms, 0)) / 1000 AS total_wait_seconds,
        total_wait_seconds / total_requests AS average_wait_seconds, max(requested_at) AS last_request_at,
        count(*) FILTER (age < 60000000) AS requests_in_last_minute,
        count(*) FILTER (age < 3600000000) AS requests_in_last_hour
    FROM aged GROUP BY host""",
)
RATE_HISTORY = query(
    RATES,
    "SELECT host, minute_start, throttled, action, rate_before, rate_after FROM minutes JOIN rates USING (host, step)",
)
