"""The robots.txt audit matches a line-by-line reference parser. All files and requests are synthetic."""

import random
import re
from datetime import datetime

from firmweave.plans.crawl import robots_rule_violations
from tests.support import write_tables

AGENT_LINES = [
    "User-agent: *",
    "USER-AGENT:*  # all",
    "User-agent: greedybot",
    "Crawl-delay: 3",
    "",
    "# Disallow: /",
]
RULE_PATHS = [
    "",
    "/",
    "/a",
    "/a/b",
    "/a$",
    "/*.pdf$",
    "/*b*c",
    "/a.b",
    "/a?x=(",
    "/é",
    "/$a",
    "/a\\",
    "*",
    "/**b$",
]
PATHS = [
    "/",
    "/a",
    "/ab",
    "/a/b",
    "/a/b/c",
    "/x.pdf",
    "/x.pdf.pdf",
    "/xpdf",
    "/a.b",
    "/a?x=(1",
    "/é",
    "/$a",
    "/a\\",
]


def find_disallow_rule(robots_txt: str, path: str) -> str | None:
    """Return the Disallow rule that blocks the path for `User-agent: *`, or None if the path is allowed."""
    agents, in_rules, matching_rules = [], False, []
    for line in robots_txt.splitlines():
        field, _, value = (part.strip() for part in line.split("#")[0].partition(":"))
        if field.lower() == "user-agent":
            agents = [value] if in_rules else [*agents, value]
            in_rules = False
        elif field.lower() in ("allow", "disallow"):
            in_rules = True
            pattern = ".*".join(
                map(re.escape, value.removesuffix("$").split("*"))
            ) + r"\Z" * value.endswith("$")
            if "*" in agents and value and re.match(pattern, path):
                matching_rules.append((len(value), field.lower() == "allow", value))
    _, is_allowed, rule = max(matching_rules, default=(0, True, None))
    return None if is_allowed else rule


def test_violations_match_reference_on_random_robots_files(spark, tmp_path):
    rng = random.Random(9)

    def random_line() -> str:
        if rng.random() < 0.4:
            return rng.choice(AGENT_LINES)
        return rng.choice(["Allow: ", "Disallow: ", " disallow:"]) + rng.choice(
            RULE_PATHS
        )

    files = {
        f"h{n}.example": rng.choice(["\n", "\r\n"]).join(
            random_line() for _ in range(12)
        )
        for n in range(150)
    }
    requests = list(enumerate((host, path) for host in files for path in PATHS))
    tables = write_tables(
        tmp_path,
        site_visits=[
            {
                "visit_id": n,
                "url": f"https://{host}:80/x",
                "robots_status_code": 200,
                "robots_txt": text,
            }
            for n, (host, text) in enumerate(files.items())
        ],
        crawl_requests=[
            {"request_id": n, "host": host.upper(), "url_path": path}
            for n, (host, path) in requests * 2
        ],
    )
    expected = [
        (n, rule)
        for n, (host, path) in requests
        if (rule := find_disallow_rule(files[host], path))
    ]
    assert len(expected) > 200
    assert (
        sorted(
            robots_rule_violations(spark, tables)
            .select("request_id", "disallowed_by")
            .collect()
        )
        == expected
    )


def test_uses_latest_response_and_always_allows_robots_txt(spark, tmp_path):
    responses = [
        ("lifted", 1, 200),
        ("lifted", 2, 404),
        ("closed", 1, 200),
        ("closed", 2, None),
    ]
    requests = [
        ("lifted", "/"),
        ("closed", "/"),
        ("closed", "/robots.txt"),
        ("closed", None),
        ("unvisited", "/"),
    ]
    tables = write_tables(
        tmp_path,
        site_visits=[
            {
                "visit_id": n,
                "url": f"https://{host}",
                "visited_at": datetime(2025, 6, day),
            }
            | {"robots_status_code": status, "robots_txt": "User-agent: *\nDisallow: /"}
            for n, (host, day, status) in enumerate(responses)
        ],
        crawl_requests=[
            {"request_id": n, "host": host, "url_path": path}
            for n, (host, path) in enumerate(requests)
        ],
    )
    assert [
        (row.host, row.url_path)
        for row in robots_rule_violations(spark, tables).collect()
    ] == [("closed", "/")]
