"""DuckDB SQL reference implementations of the site jobs that need no HTML parsing."""

from firmweave.plans.shared_sql import RUN_TIME, query

ACCESS_STATUS = """
    SELECT url, count(*) OVER site AS visits, avg(if(status_code = 200, 1, 0)) OVER site AS availability,
        if(status_code = 200, 'accessible', 'inaccessible') AS accessibility,
        CASE WHEN robots_status_code IS NULL THEN 'unknown' WHEN robots_status_code <> 200 THEN 'no_robots_txt'
             WHEN robots_txt ILIKE '%user-agent: *%' AND robots_txt ILIKE '%disallow: /%' THEN 'restricted'
             WHEN robots_txt ILIKE '%crawl-delay%' THEN 'rate_limited' ELSE 'compliant' END AS robots_txt_status
    FROM site_visits WINDOW site AS (PARTITION BY url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY visited_at DESC, visit_id DESC) = 1"""
PAGE_CHANGES = query(
    """good AS (
        SELECT url, visited_at, html <> lag(html) OVER (PARTITION BY url ORDER BY visited_at, visit_id) AS changed
        FROM site_visits WHERE status_code = 200 AND html IS NOT NULL)""",
    f"""SELECT url, count(visited_at) AS good_visits, count(*) FILTER (changed) AS change_count,
        max(visited_at) FILTER (changed) AS last_changed_at, max(visited_at) AS last_good_at,
        last_good_at IS NULL OR last_good_at <= {RUN_TIME} - INTERVAL 30 DAY AS recrawl_due
    FROM (SELECT DISTINCT url FROM site_visits) LEFT JOIN good USING (url) GROUP BY url""",
)
