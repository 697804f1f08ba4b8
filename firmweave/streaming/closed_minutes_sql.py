"""DuckDB SQL for the published and corrected per-minute crawl metrics, request budgets and lateness profile."""

from firmweave.plans.shared_sql import query


def _rate_action_sql(successes: str, requests: str) -> str:
    return f"""CASE WHEN {requests} = 0 THEN NULL WHEN 100 * {successes} > 95 * {requests} THEN 'raise'
        WHEN 100 * {successes} < 80 * {requests} THEN 'lower' ELSE 'keep' END"""


_ARRIVALS_CTE = """
    arrivals AS (
        SELECT lower(host) AS host, date_trunc('minute', requested_at) AS minute_start, error_type IS NULL AS succeeded,
            max(requested_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
            coalesce(clock >= minute_start + INTERVAL 11 MINUTE, false) AS late
        FROM (SELECT DISTINCT * FROM crawl_requests))"""

CORRECTED_MINUTES_SQL = query(
    _ARRIVALS_CTE,
    f"""SELECT host, minute_start, count(*) FILTER (NOT late) AS published_requests,
        count(*) FILTER (succeeded AND NOT late) AS published_successes,
        {_rate_action_sql("published_successes", "published_requests")} AS published_action,
        count(*) FILTER (late) AS late_requests, count(*) FILTER (succeeded AND late) AS late_successes,
        {_rate_action_sql("count(*) FILTER (succeeded)", "count(*)")} AS corrected_action
    FROM arrivals GROUP BY host, minute_start""",
)
LATENESS_PROFILE_SQL = query(
    _ARRIVALS_CTE,
    """waits AS (
        SELECT greatest(date_diff('minute', minute_start, clock), 0) AS lateness_minutes, count(*) AS requests
        FROM arrivals GROUP BY ALL)""",
    "SELECT *, (sum(requests) OVER (ORDER BY lateness_minutes DESC) - requests)::BIGINT AS still_late FROM waits",
)
REQUEST_BUDGETS_SQL = query(
    _ARRIVALS_CTE,
    """limits AS (SELECT * REPLACE (lower(host) AS host) FROM data_sources
                  QUALIFY row_number() OVER (PARTITION BY lower(host) ORDER BY source_id) = 1)""",
    """minutes AS (
        SELECT host, minute_start, count(*) FILTER (NOT late) AS timely, count(*) FILTER (late) AS too_late
        FROM arrivals GROUP BY ALL)""",
    """SELECT host, minute_start, timely AS requests_in_minute, sum(timely) OVER last_hour::BIGINT AS requests_in_hour,
        coalesce(requests_per_minute, 100) - timely AS left_of_minute,
        coalesce(requests_per_hour, 5000) - requests_in_hour AS left_of_hour,
        sum(too_late) OVER last_hour::BIGINT AS late_in_hour
    FROM minutes LEFT JOIN limits USING (host)
    WINDOW last_hour AS (PARTITION BY host ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING)
    QUALIFY timely > 0""",
)
