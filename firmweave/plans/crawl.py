"""Crawl jobs: fetch company sites within per-host rate limits, audit request logs, and compute adaptive rates."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, timedelta
from itertools import islice
from threading import BoundedSemaphore
from typing import Protocol
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_part,
    element_at,
    explode,
    greatest,
    inline,
    last,
    least,
    length,
    lit,
    lower,
    make_dt_interval,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    row_number,
    sort_array,
    struct,
    timestamp_add,
    when,
    window,
    xxhash64,
)

from firmweave.operators.skew import (
    skew_join,
    with_new_ids,
    with_running_totals,
    with_slices,
)
from firmweave.plans.cleaning import clean_website, is_valid_name
from firmweave.plans.sites import FACTS, with_page_facts
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.versions import (
    get_next_step,
    publish_tables,
    get_table_path,
    get_table_paths,
)

# Fallback rate limits for hosts with none configured.
DEFAULT_LIMITS = {
    "requests_per_second": 2.0,
    "requests_per_minute": 100,
    "requests_per_hour": 5000,
}
# Error types that indicate the host is throttling the crawler.
THROTTLE_ERRORS = ("429", "too_many_requests", "rate_limit")

# Adaptive rate settings: rates in requests per second, success rate thresholds, and multipliers.
START_RATE, MIN_RATE, MAX_RATE = 2.0, 0.1, 10.0
RAISE_ABOVE, RAISE_FACTOR = 0.95, 1.2
LOWER_BELOW, LOWER_FACTOR = 0.8, 0.8
THROTTLE_FACTOR = 0.5

URL_HOST = r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/:?#]*)"
URL_ORIGIN = r"\Ahttps?://[^/]+"
# Matches a User-agent, Allow, Disallow or Crawl-delay line in robots.txt, capturing the field and value.
ROBOTS_LINE = (
    r"(?im)^[ \t\x{FEFF}]*(user-agent|allow|disallow|crawl-delay)[ \t]*:[ \t]*([^\s#]*)"
)

# Minimum delay between requests to a host in crawl_permitted_sites, regardless of robots.txt.
MIN_DELAY_SECONDS = 1.0

RESPONSES_PER_BATCH = 500
MAX_EPOCH_SECONDS = pd.Timestamp.max.value // 10**9
# For deferred requests, only url and due_at are set.
RESPONSE_SCHEMA = """
    url string, visited_at timestamp_ntz, status_code int, response_ms int, body string, error string,
    due_at timestamp_ntz"""
EMPTY_RESPONSE = dict(
    url=None,
    visited_at=pd.NaT,
    status_code=None,
    response_ms=None,
    body=None,
    error=None,
    due_at=pd.NaT,
)
VISITS_SCHEMA = f"{schemas.SITE_VISITS}, error string, robots_error string"
SKIPPED_SITES_SCHEMA = (
    "url string, skipped_at timestamp_ntz, reason string, detail string"
)
DEFERRED_SITES_SCHEMA = "url string, host string, due_at timestamp_ntz, robots_status_code int, robots_txt string"
CRAWL_TABLES = {
    "site_visits": VISITS_SCHEMA,
    "skipped_sites": SKIPPED_SITES_SCHEMA,
    "deferred_sites": DEFERRED_SITES_SCHEMA,
}


# Request log audits


def rate_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that exceeded their host's per-second, per-minute or per-hour rate limit.

    A sliding window per host would send a hot host to a single task and repeatedly count the same requests. Instead,
    the counts are running totals over events: +1 at request time, then -1 a minute later for the minute count and an
    hour later for the hour count. Totals are computed in one-minute slices, with skewed minutes split into equal
    ranges, so even requests that share a timestamp need not fit in one task.
    """
    ensure_checkpoint_dir(spark)
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )

    deduped = (
        requests.select("request_id", lower("host").alias("host"), "requested_at")
        .distinct()
        .checkpoint()
    )
    # Each request emits count deltas at 0, 1 and 60 minutes, plus a probe row that reads the running totals.
    # Only the probe has a request_id, so it sorts after all deltas with the same timestamp.
    deltas = arrays_zip(
        lit([0, 1, 60, 0]).alias("delay"),
        lit([1, -1, 0, None]).alias("minute_change"),
        lit([1, 0, -1, None]).alias("hour_change"),
    )
    is_probe = col("minute_change").isNull()
    events = deduped.select("*", inline(deltas)).select(
        "host",
        timestamp_add("MINUTE", "delay", "requested_at").alias("requested_at"),
        when(is_probe, col("request_id")).alias("request_id"),
        col("minute_change").alias("requests_in_minute"),
        col("hour_change").alias("requests_in_hour"),
        when(is_probe, col("requested_at")).alias("previous_at"),
    )

    order_by = ["requested_at", "request_id"]
    sliced = with_slices(
        events, ["host"], order_by, usual=window("requested_at", "1 minute")["start"]
    )
    agg_funcs = {
        "requests_in_minute": F.sum,
        "requests_in_hour": F.sum,
        "previous_at": F.max,
    }
    totals = {name: (agg_func, col(name)) for name, agg_func in agg_funcs.items()}
    running_counts = with_running_totals(
        sliced, ["host"], order_by, col("slice"), totals, own_row=False
    )

    gap_seconds = (col("requested_at") - col("previous_at")).cast("decimal(18,6)")
    counts_with_limits = (
        skew_join(
            running_counts.where(col("request_id").isNotNull()),
            get_host_rate_limits(sources),
            "host",
            "left",
        )
        .fillna(DEFAULT_LIMITS)
        .withColumn("gap_us", (gap_seconds * 1_000_000).cast("bigint"))
    )

    return counts_with_limits.select(
        "request_id",
        "host",
        "requested_at",
        "gap_us",
        "requests_in_minute",
        "requests_in_hour",
        coalesce(
            col("gap_us") * col("requests_per_second") < 1_000_000, lit(False)
        ).alias("too_soon"),
        (col("requests_in_minute") > col("requests_per_minute")).alias("over_minute"),
        (col("requests_in_hour") > col("requests_per_hour")).alias("over_hour"),
    ).where(col("too_soon") | col("over_minute") | col("over_hour"))


def get_host_rate_limits(sources: DataFrame) -> DataFrame:
    """Return the rate limits from each lowercased host's first catalogue entry. Unset limits are null."""
    first_entry = [min_by(name, "source_id").alias(name) for name in DEFAULT_LIMITS]
    return sources.groupBy(lower("host").alias("host")).agg(*first_entry)


def host_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's total requests, wait time, and request counts for the minute and hour up to its last one."""
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )
    requests = requests.select(
        "request_id", lower("host").alias("host"), "requested_at", "wait_ms"
    )

    last_request_times = requests.groupBy("host").agg(
        F.max("requested_at").alias("last_request_at")
    )
    in_last_minute = col("requested_at") > timestamp_add(
        "MINUTE", lit(-1), "last_request_at"
    )
    in_last_hour = col("requested_at") > timestamp_add(
        "HOUR", lit(-1), "last_request_at"
    )
    total_wait_seconds = coalesce(F.sum("wait_ms"), lit(0)) / 1000
    return (
        skew_join(requests.distinct(), last_request_times, "host")
        .groupBy("host")
        .agg(
            count("*").alias("total_requests"),
            total_wait_seconds.alias("total_wait_seconds"),
            (total_wait_seconds / count("*")).alias("average_wait_seconds"),
            F.max("last_request_at").alias("last_request_at"),
            count_if(in_last_minute).alias("requests_in_last_minute"),
            count_if(in_last_hour).alias("requests_in_last_hour"),
        )
    )


def robots_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests disallowed for all crawlers by their host's latest robots.txt, with the violated rule.

    Matching follows RFC 9309: the ``User-agent: *`` groups apply, the longest matching rule takes precedence, and
    Allow wins ties. Requests for robots.txt itself are always allowed.
    """
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )
    visits = spark.read.schema(schemas.SITE_VISITS).parquet(
        f"{data_dir}/site_visits.parquet"
    )

    robots_txt = when(col("robots_status_code") == 200, col("robots_txt"))
    robots = (
        visits.where(col("robots_status_code").isNotNull())
        .groupBy(lower(regexp_extract("url", URL_HOST, 1)).alias("host"))
        .agg(max_by(robots_txt, struct("visited_at", "visit_id")).alias("robots_txt"))
        .where(col("host") != "")
    )
    return (
        skew_join(
            requests.withColumn("host", lower("host")),
            parse_robots_rules(robots),
            "host",
        )
        .select(
            "request_id",
            "host",
            "requested_at",
            "url_path",
            matching_disallow_rule(col("url_path")).alias("disallowed_by"),
        )
        .where(col("disallowed_by").isNotNull())
        .distinct()
    )


def parse_robots_rules(robots: DataFrame) -> DataFrame:
    """Parse the ``User-agent: *`` groups in ``robots_txt`` into ``rules`` and the maximum ``crawl_delay`` per host."""
    lines = (
        robots.select(
            "host", posexplode(regexp_extract_all("robots_txt", lit(ROBOTS_LINE), 0))
        )
        .toDF("host", "place", "line")
        .withColumn("field", lower(regexp_extract("line", ROBOTS_LINE, 1)))
        .withColumn("value", regexp_extract("line", ROBOTS_LINE, 2))
    )

    # In a rule, * is a wildcard and a trailing $ anchors the end. Atomic groups keep matching linear.
    value = col("value")
    escaped = regexp_replace(value, r"([\p{Punct}&&[^*]])", r"\\$1")
    anchored = regexp_replace(escaped, r"\\\$\z", r"\\z")
    pattern = concat(
        lit(r"(?s)\A"), regexp_replace(anchored, r"\*([^*]*)", "(?>.*?$1)")
    )
    rule = struct(
        length(value).alias("length"),
        (col("field") == "allow").alias("allows"),
        value.alias("path"),
        when(value.rlike("[*$]"), pattern).alias("pattern"),
    )
    delay_seconds = regexp_substr(value, lit(r"\A[0-9]*\.?[0-9]+\z")).cast("double")

    # A User-agent line after a rule starts a new group. The windows and collect_list each cover only one file.
    is_user_agent = col("field") == "user-agent"
    is_delay = col("field") == "crawl-delay"
    file_window = Window.partitionBy("host").orderBy("place")
    prior_lines = file_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_user_agent = (
        last(when(~is_delay, is_user_agent), ignorenulls=True)
        .over(prior_lines)
        .eqNullSafe(True)
    )
    return (
        lines.withColumn("opens_group", is_user_agent & ~follows_user_agent)
        .withColumn("group", count_if("opens_group").over(file_window))
        .withColumn(
            "for_all",
            bool_or(is_user_agent & (value == "*")).over(
                Window.partitionBy("host", "group")
            ),
        )
        .where(col("for_all") & ~is_user_agent & (value != ""))
        .groupBy("host")
        .agg(
            collect_list(when(~is_delay, rule)).alias("rules"),
            F.max(when(is_delay, delay_seconds)).alias("crawl_delay"),
        )
    )


def matching_disallow_rule(path: Column) -> Column:
    """Return the Disallow rule in the row's ``rules`` that blocks the path, or null if the path is allowed."""

    def matches_path(rule: Column) -> Column:
        return coalesce(
            regexp_like(path, rule["pattern"]), path.startswith(rule["path"])
        )

    longest_match = array_max(F.filter("rules", matches_path))
    return when(
        (path != "/robots.txt") & ~longest_match["allows"], longest_match["path"]
    )


# Adaptive rate limiting


def adaptive_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's adaptive request rate by minute, increasing it on success and decreasing it on errors.

    Each rate depends on the previous one. To avoid processing a host's full history in one task, days are aggregated
    independently, the aggregates determine each day's starting rate, and the days are then scanned in parallel.
    """
    requests = spark.read.schema(schemas.CRAWL_REQUESTS).parquet(
        f"{data_dir}/crawl_requests.parquet"
    )

    def scan_rates(
        steps_col: str, start: Column, update_rate: Callable[[Column, Column], Column]
    ) -> Column:
        """Return an array of the starting rate followed by the rate after each step."""
        return aggregate(
            steps_col,
            array(start).cast("array<double>"),
            lambda acc, step: concat(
                acc, array(update_rate(element_at(acc, -1), step))
            ),
        )

    host_days = aggregate_host_days(host_minutes(requests))
    rates, pos = col("rates"), col("place")
    start_rates = (
        host_days.groupBy("host")
        .agg(sort_array(collect_list("effect")).alias("effects"))
        .withColumn("rates", scan_rates("effects", lit(START_RATE), rate_after_day))
        .select("host", "rates", posexplode("effects.day").alias("place", "day"))
        .select("host", "day", rates[pos].alias("start_rate"))
    )
    return (
        host_days.join(start_rates, ["host", "day"])
        .withColumn(
            "rates", scan_rates("minutes", col("start_rate"), rate_after_minute)
        )
        .select("host", "rates", posexplode("minutes").alias("place", "minute"))
        .select(
            "host",
            "minute.minute_start",
            "minute.throttled",
            "minute.action",
            rates[pos].alias("rate_before"),
            rates[pos + 1].alias("rate_after"),
        )
    )


def host_minutes(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, aggregate their outcomes by host and minute, and derive the rate action."""
    outcomes = requests.select(
        "request_id",
        lower("host").alias("host"),
        truncate_to_minute(col("requested_at")).alias("minute_start"),
        col("error_type").isNull().alias("succeeded"),
        col("error_type").isin(*THROTTLE_ERRORS).alias("was_throttled"),
    )
    # Rows sharing an ID are exact duplicates. distinct() is faster in batch; streaming state should hold only the ID.
    deduped = (
        outcomes.dropDuplicates(["request_id"])
        if outcomes.isStreaming
        else outcomes.distinct()
    )
    return (
        deduped.groupBy("host", "minute_start")
        .agg(
            count("*").alias("requests"),
            count_if("succeeded").alias("successes"),
            count_if("was_throttled").alias("throttled"),
        )
        .withColumn("success_rate", col("successes") / col("requests"))
        .withColumn("action", rate_action(col("success_rate")))
    )


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute, independent of the session time zone."""
    return timestamp - make_dt_interval(secs=date_part(lit("SECOND"), timestamp))


def rate_action(success_rate: Column) -> Column:
    """Map a success rate to ``raise``, ``lower`` or ``keep``. Null input returns null."""
    action = when(success_rate > RAISE_ABOVE, "raise").when(
        success_rate < LOWER_BELOW, "lower"
    )
    return action.when(success_rate.isNotNull(), "keep")


def action_factor(action: Column) -> Column:
    """Return the rate multiplier for an action."""
    return (
        when(action == "raise", RAISE_FACTOR)
        .when(action == "lower", LOWER_FACTOR)
        .otherwise(1.0)
    )


def aggregate_host_days(minutes: DataFrame) -> DataFrame:
    """Aggregate by host and day into sorted ``minutes`` and their combined ``effect`` on any starting rate.

    Any sequence of scale-and-clamp steps equals a single scaling, clamped between the results for the minimum and
    maximum rates. Each day can therefore be reduced independently, which caps the arrays at 1440 minutes.
    """
    factor = action_factor(col("action"))
    backoff = F.pow(lit(THROTTLE_FACTOR), "throttled")
    minute = struct(
        "minute_start",
        "throttled",
        "action",
        backoff.alias("brake"),
        factor.alias("factor"),
    )
    effect = struct(
        "day",
        aggregate(
            "minutes",
            lit(1.0),
            lambda scale, step: scale * step["brake"] * step["factor"],
        ).alias("scale"),
        aggregate("minutes", lit(MIN_RATE), rate_after_minute).alias("lowest"),
        aggregate("minutes", lit(MAX_RATE), rate_after_minute).alias("highest"),
    )
    return (
        minutes.groupBy("host", col("minute_start").cast("date").alias("day"))
        .agg(
            sort_array(collect_list(minute)).alias("minutes"),
            F.max("minute_start").alias("last_minute"),
            F.sum("requests").alias("requests"),
            F.sum("throttled").alias("throttled"),
        )
        .withColumn("effect", effect)
    )


def rate_after_minute(rate: Column, minute: Column) -> Column:
    """Halve the rate for each throttled request, then apply the minute's action factor, clamping after each step."""
    throttled_rate = greatest(rate * minute["brake"], lit(MIN_RATE))
    return least(
        greatest(throttled_rate * minute["factor"], lit(MIN_RATE)), lit(MAX_RATE)
    )


def rate_after_day(rate: Column, effect: Column) -> Column:
    """Apply a day's aggregated ``effect`` to its starting rate."""
    return least(greatest(rate * effect["scale"], effect["lowest"]), effect["highest"])


# Fetching


class WebClient(Protocol):
    """HTTP client interface. Implementations are pickled into each task and must be thread-safe."""

    def get(self, url: str) -> tuple[int, str]:
        """Return the response status code and body, or raise if no response is received."""


class ResponseTooLargeError(Exception):
    """Raised when a response body exceeds the size limit. Carries the response's ``status_code``."""

    def __init__(self, status_code: int, max_bytes: int):
        super().__init__(f"the answer is longer than {max_bytes} bytes")
        self.status_code = status_code


@dataclass(frozen=True)
class HttpClient:
    """Basic HTTP client. URLs come from untrusted records, so isolate it from private networks to prevent SSRF.

    Attributes:
        user_agent: Value of the User-Agent header.
        timeout_seconds: Socket timeout for connecting and reading.
        max_bytes: Maximum body size, to guard against unbounded responses. Unlimited by default. An oversized
            response is recorded with its status code and an error instead of a body.
    """

    user_agent: str = "firmweave"
    timeout_seconds: float = 30
    max_bytes: int | None = None

    def get(self, url: str) -> tuple[int, str]:
        """Return the response status code and body, including for HTTP error responses."""
        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read(self.max_bytes)
            if response.read(1):
                raise ResponseTooLargeError(response.status, self.max_bytes)
        return response.status, body.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


class Clock:
    """Wall clock used for rate limiting."""

    def now(self) -> float:
        """Return the current time in epoch seconds."""
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        """Sleep until at least the given timestamp."""
        time.sleep(max(0.0, timestamp - self.now()))


class SimulatedClock(Clock):
    """Clock that advances from ``start`` without sleeping, so visit timestamps still reflect rate limiting."""

    def __init__(
        self, start: float = DEFAULTS.run_time.replace(tzinfo=UTC).timestamp()
    ):
        self._now = start

    def now(self) -> float:
        """Return the simulated time in epoch seconds."""
        return self._now

    def wait_until(self, timestamp: float) -> None:
        """Advance the clock to the given timestamp."""
        self._now = max(self._now, timestamp)


@dataclass(frozen=True)
class Crawler:
    """Sends concurrent, rate-limited requests from Spark tasks.

    Attributes:
        client: Client used to send each request.
        clock: Clock used for rate limiting.
        connections: Maximum number of concurrent requests per task.
        requests_per_lane: Request count above which a host is split across several tasks, called *lanes*. Lanes use
            round-robin time slots so that their combined rate stays within the host's limits.
        max_lanes: Maximum number of lanes per host.
    """

    client: WebClient = HttpClient()
    clock: Clock = Clock()
    connections: int = 16
    requests_per_lane: int = 1000
    max_lanes: int = 32

    def get(self, request: tuple) -> tuple[int, str | None]:
        """Return the response status code and body for a request row."""
        return self.client.get(request.url)

    def answer_partition(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        """Send a partition's requests and yield the responses in small batches to limit memory use."""
        with ThreadPoolExecutor(self.connections) as pool:
            futures = self._send(
                pool, (request for batch in batches for request in batch.itertuples())
            )
            while future_batch := list(islice(futures, RESPONSES_PER_BATCH)):
                yield pd.DataFrame([future.result() for future in future_batch])

    def _send(self, pool: ThreadPoolExecutor, requests: Iterator) -> Iterator[Future]:
        """Submit requests in order, each as soon as its host's rate limit allows and a connection is available."""
        last_sent: dict[tuple[str, int], float] = {}
        semaphore = BoundedSemaphore(self.connections)
        for request in requests:
            semaphore.acquire()
            lane = request.host, request.lane
            due = max(
                self.clock.now(),
                request.not_before,
                last_sent.get(lane, request.last_sent) + request.interval,
            )
            if request.lanes > 1:
                # Time slots are assigned round-robin across a host's lanes.
                cycle = math.ceil(
                    (due / request.interval - request.lane) / request.lanes
                )
                due = (cycle * request.lanes + request.lane) * request.interval
            if due - self.clock.now() > request.max_wait:
                future = pool.submit(
                    dict,
                    EMPTY_RESPONSE,
                    url=request.url,
                    due_at=_to_clamped_timestamp(due),
                )
            else:
                self.clock.wait_until(due)
                last_sent[lane] = self.clock.now()
                future = pool.submit(self._answer, request, last_sent[lane])
            future.add_done_callback(lambda _: semaphore.release())
            yield future

    def _answer(self, request: tuple, sent_at: float) -> dict:
        start_time = time.perf_counter()
        try:
            (status_code, body), error = self.get(request), None
        except Exception as exc:
            status_code = (
                exc.status_code if isinstance(exc, ResponseTooLargeError) else None
            )
            body, error = None, f"{type(exc).__name__}: {exc}"
        return EMPTY_RESPONSE | {
            "url": request.url,
            "visited_at": _to_clamped_timestamp(sent_at),
            "status_code": status_code,
            "response_ms": round((time.perf_counter() - start_time) * 1000),
            "body": body,
            "error": error,
        }


@dataclass(frozen=True)
class ReplayCrawler(Crawler):
    """Replays responses recorded by previous visits, without sleeping or accessing the network."""

    clock: Clock = field(default_factory=SimulatedClock)

    def get(self, request: tuple) -> tuple[int, str | None]:
        """Return the recorded response stored on the request row."""
        if pd.isna(request.recorded_status):
            raise LookupError("no answer was recorded")
        return int(request.recorded_status), request.recorded_text


def fetch_company_sites(
    spark: SparkSession,
    data_dir: str,
    crawler: Crawler,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    recrawl_days: int = 30,
) -> DataFrame:
    """Fetch each distinct company website and its robots.txt, write ``site_visits`` and return the new visits.

    This job only records robots.txt; :func:`crawl_permitted_sites` enforces it. Failed requests are recorded with
    their error and do not fail the job. If ``tables_dir`` contains previous visits, they are included in the new
    table, and sites fetched successfully within the last ``recrawl_days`` are skipped.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )
    existing = spark.createDataFrame([], VISITS_SCHEMA).limit(0)
    if tables_dir:
        existing = spark.read.schema(VISITS_SCHEMA).parquet(
            get_table_path(spark, tables_dir, "site_visits")
        )

    cutoff = lit((settings.run_time - timedelta(days=recrawl_days)).isoformat()).cast(
        "timestamp_ntz"
    )
    fresh_urls = (
        existing.where((col("status_code") == 200) & (col("visited_at") > cutoff))
        .select("url")
        .distinct()
    )
    pages = skew_join(
        get_company_urls(raw), fresh_urls, "url", "left_anti"
    ).checkpoint()

    # Materialise responses so executor loss doesn't resend completed requests and Spark has accurate size statistics.
    requests = pages.select(
        "host", explode(array("robots_url", "url")).alias("url")
    ).distinct()
    fetch_with_rate_limits(requests, sources, crawler).write.parquet(
        f"{output_dir}/answers.parquet"
    )
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(
        f"{output_dir}/answers.parquet"
    )

    robots = responses.select("url", "status_code", "body", "error")
    robots = robots.toDF(
        "robots_url", "robots_status_code", "robots_txt", "robots_error"
    )
    last_id = existing.agg(F.max("visit_id")).first()[0] or 0
    error = when(col("visited_at").isNull(), "the host allows no requests").otherwise(
        col("error")
    )
    visits = (
        skew_join(
            with_new_ids(pages, "visit_id", ["url"], after=last_id),
            robots,
            "robots_url",
            "left",
        )
        .join(responses, "url", "left")
        .withColumns({"html": col("body"), "error": error})
    )
    existing.union(visits.select(*existing.columns)).write.parquet(
        f"{output_dir}/site_visits.parquet"
    )
    return spark.read.parquet(f"{output_dir}/site_visits.parquet").where(
        col("visit_id") > last_id
    )


def crawl_permitted_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    crawler: Crawler | None = None,
    max_wait_seconds: float = 3600,
) -> DataFrame:
    """Crawl the company websites allowed by robots.txt and return each site's outcome and page facts.

    All robots.txt files are fetched first. A page is then requested only if its host responded and no rule disallows
    it, and only after the crawl delay. Without a ``crawler``, this is a dry run that replays the responses recorded in
    ``site_visits``. Publishes ``site_visits`` and ``skipped_sites``, including rows from previous runs in
    ``tables_dir``, which defaults to ``output_dir``.

    Crawl delays of any length are respected, but a live crawl does not block a task on a wait longer than
    ``max_wait_seconds``. The page is instead marked ``deferred`` and published to ``deferred_sites`` with its due time.
    Later runs resume those pages using the cached robots.txt and mark the host's other pages as ``waiting``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or output_dir
    run_dir = f"{output_dir}/versions/{uuid4().hex}"
    crawler = crawler or ReplayCrawler(
        clock=SimulatedClock(settings.run_time.replace(tzinfo=UTC).timestamp())
    )
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    sources = spark.read.schema(schemas.DATA_SOURCES).parquet(
        f"{data_dir}/data_sources.parquet"
    )
    step = get_next_step(spark, output_dir)
    paths = get_table_paths(spark, tables_dir)
    existing = {}
    for table, schema in CRAWL_TABLES.items():
        empty_df = spark.createDataFrame([], schema).limit(0)
        existing[table] = (
            spark.read.schema(schema).parquet(paths[table])
            if table in paths
            else empty_df
        )

    def fetch(
        requests: DataFrame,
        name: str,
        key: str,
        status_col: str,
        body_col: str,
        has_data: Column,
    ) -> DataFrame:
        """Send the requests and materialise the responses. In replay mode, use the latest recording for each key."""
        if isinstance(crawler, ReplayCrawler):
            recording = struct(
                col(status_col).alias("recorded_status"),
                col(body_col).alias("recorded_text"),
            )
            recordings = (
                spark.read.schema(schemas.SITE_VISITS)
                .parquet(f"{data_dir}/site_visits.parquet")
                .where(has_data)
                .withColumn("host", lower(regexp_extract("url", URL_HOST, 1)))
                .groupBy(key)
                .agg(
                    max_by(recording, struct("visited_at", "visit_id")).alias(
                        "recording"
                    )
                )
            )
            requests = requests.join(recordings.select(key, "recording.*"), key, "left")
        fetch_with_rate_limits(requests, sources, crawler).write.parquet(
            f"{run_dir}/{name}.parquet"
        )
        return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{run_dir}/{name}.parquet")

    def to_unix_time(col_name: str) -> Column:
        return (
            (col(col_name) - lit("1970-01-01").cast("timestamp_ntz"))
            .cast("decimal(18,6)")
            .cast("double")
        )

    # Fetch each host's robots.txt, unless a previous run cached it along with deferred pages.
    pages = (
        get_company_urls(raw)
        .join(existing["deferred_sites"].drop("host"), "url", "left")
        .checkpoint()
    )
    resumed = pages.where(col("due_at").isNotNull()).groupBy("host")
    resumed = resumed.agg(
        F.max(
            struct(
                to_unix_time("due_at").alias("not_before"),
                "robots_status_code",
                "robots_txt",
            )
        )
    )
    resumed = resumed.toDF("host", "kept").select("host", "kept.*")
    hosts = (
        pages.groupBy("host")
        .agg(F.max("robots_url").alias("url"))
        .join(resumed, "host", "left_anti")
    )
    has_robots_response = col("robots_status_code").isNotNull()
    robots = fetch(
        hosts,
        "robots_answers",
        "host",
        "robots_status_code",
        "robots_txt",
        has_robots_response,
    ).select(
        lower(regexp_extract("url", URL_HOST, 1)).alias("host"),
        col("status_code").alias("robots_status_code"),
        col("body").alias("robots_txt"),
        col("error").alias("robots_error"),
        to_unix_time("visited_at").alias("last_sent"),
    )
    robots = robots.unionByName(resumed, allowMissingColumns=True)
    host_policies = robots.join(
        parse_robots_rules(robots.where(col("robots_status_code") == 200)),
        "host",
        "left",
    )

    # Evaluate each page against its host's rules and fetch the allowed ones.
    path = coalesce(nullif(regexp_replace("url", URL_ORIGIN, ""), lit("")), lit("/"))
    skip_reason = (
        when(~has_robots_response, "robots_unknown")
        .when(col("disallow_rule").isNotNull(), "disallowed")
        .when(col("not_before").isNotNull() & col("due_at").isNull(), "waiting")
    )
    evaluated = (
        skew_join(pages.select("url", "host", "due_at"), host_policies, "host", "left")
        .withColumn("disallow_rule", matching_disallow_rule(path))
        .withColumns(
            {
                "reason": skip_reason,
                "delay_seconds": greatest("crawl_delay", lit(MIN_DELAY_SECONDS)),
            }
        )
        .drop("rules", "due_at")
        .checkpoint()
    )
    max_wait = lit(
        math.inf if isinstance(crawler, ReplayCrawler) else float(max_wait_seconds)
    ).alias("max_wait")
    allowed = evaluated.where(col("reason").isNull())
    allowed = allowed.select(
        "url", "host", "delay_seconds", "last_sent", "not_before", max_wait
    )
    responses = fetch(allowed, "page_answers", "url", "status_code", "html", lit(True))
    crawled = evaluated.join(responses.withColumnRenamed("body", "html"), "url", "left")
    crawled = crawled.withColumn(
        "reason", when(col("due_at").isNotNull(), "deferred").otherwise(col("reason"))
    )

    # Append this run's rows to those from previous runs.
    last_id = existing["site_visits"].agg(F.max("visit_id")).first()[0] or 0
    run_time = lit(settings.run_time.isoformat()).cast("timestamp_ntz")
    new_rows = {
        "site_visits": with_new_ids(
            crawled.where(col("reason").isNull()), "visit_id", ["url"], after=last_id
        ),
        "skipped_sites": evaluated.where(col("reason").isNotNull()).withColumns(
            {
                "skipped_at": run_time,
                "detail": coalesce("disallow_rule", "robots_error"),
            }
        ),
    }
    output_paths = {table: f"{run_dir}/{table}.parquet" for table in existing}
    deferred = crawled.where(col("reason") == "deferred").select(
        *existing["deferred_sites"].columns
    )
    deferred.write.parquet(output_paths["deferred_sites"])
    for table, df in new_rows.items():
        existing[table].union(df.select(*existing[table].columns)).write.parquet(
            output_paths[table]
        )
    publish_tables(
        spark,
        output_dir,
        "crawl_permitted_sites",
        output_paths,
        started_from=tables_dir,
        step=step,
    )

    outcome = coalesce(
        "reason", when(col("html").isNotNull(), "fetched").otherwise("failed")
    ).alias("outcome")
    crawled = crawled.withColumn("html", when(col("status_code") == 200, col("html")))
    return with_page_facts(crawled, settings.social_hosts).select(
        col("url").alias("website"),
        "host",
        outcome,
        "disallow_rule",
        "status_code",
        "delay_seconds",
        *FACTS,
    )


def get_company_urls(raw: DataFrame) -> DataFrame:
    """Return each distinct website ``url`` from records with a valid name, with its ``host`` and ``robots_url``."""
    return (
        raw.where(is_valid_name(col("company_name")))
        .select(clean_website(col("website")).alias("url"))
        .distinct()
        .where(col("url").isNotNull())
        .withColumn("host", lower(regexp_extract("url", URL_HOST, 1)))
        .withColumn(
            "robots_url",
            concat(regexp_extract("url", URL_ORIGIN, 0), lit("/robots.txt")),
        )
    )


def fetch_with_rate_limits(
    requests: DataFrame, sources: DataFrame, crawler: Crawler
) -> DataFrame:
    """Send distinct requests (``url``, ``host``) from the executors, enforcing per-host rate limits.

    Optional columns, all in seconds: ``delay_seconds`` (minimum delay between requests to the host), ``last_sent``
    (time of the host's previous request), ``not_before`` (earliest time for its next one) and ``max_wait`` (longest
    wait before the request is deferred). Hosts with a zero limit are not contacted and produce no output rows.
    """
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    defaults = {
        "delay_seconds": 0.0,
        "last_sent": -math.inf,
        "not_before": -math.inf,
        "max_wait": math.inf,
    }
    missing_cols = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in requests.columns
    }
    requests = requests.withColumns(missing_cols).fillna(defaults)

    # Compute the minimum request interval that satisfies all three of a host's rate limits.
    per_second, per_minute, per_hour = (col(name) for name in DEFAULT_LIMITS)
    hosts = (
        requests.groupBy("host")
        .agg(
            least(
                ceil(count("*") / crawler.requests_per_lane), lit(crawler.max_lanes)
            ).alias("lanes")
        )
        .join(get_host_rate_limits(sources), "host", "left")
        .fillna(DEFAULT_LIMITS)
        .where(least(per_second, per_minute, per_hour) > 0)
        .select(
            "host",
            "lanes",
            greatest(1 / per_second, 60 / per_minute, 3600 / per_hour).alias(
                "interval"
            ),
        )
    )

    cycle_exceeds_max_wait = col("interval") * (col("lanes") + 1) > col("max_wait")
    # Interleave each partition's requests by due time to avoid head-of-line blocking between hosts.
    rank = row_number().over(
        Window.partitionBy("host", "lane").orderBy(
            ~col("url").endswith("/robots.txt"), "url"
        )
    )
    return (
        skew_join(requests, hosts, "host")
        .withColumn("interval", greatest("interval", "delay_seconds"))
        .withColumn("lanes", when(cycle_exceeds_max_wait, 1).otherwise(col("lanes")))
        .withColumn("lane", pmod(xxhash64("url"), "lanes"))
        .repartition(num_partitions, "host", "lane")
        .withColumn("due", (rank - 1) * col("interval") * col("lanes"))
        .sortWithinPartitions("due", "url")
        .mapInPandas(crawler.answer_partition, RESPONSE_SCHEMA)
    )


def _to_clamped_timestamp(seconds: float) -> pd.Timestamp:
    """Convert epoch seconds to a timestamp, clamped to the pandas maximum since crawl delays are unbounded."""
    return pd.Timestamp(round(min(seconds, MAX_EPOCH_SECONDS) * 1e6), unit="us")
