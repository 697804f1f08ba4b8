"""DuckDB SQL equivalents of the log jobs."""

from firmweave.plans.shared_sql import json_or_null, query


def _extract_json_integer(key: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(j, '{key}') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '{key}' AS {sql_type}) END"


_ENTRIES = rf"""
    objects AS MATERIALIZED (SELECT DISTINCT line_id, run_id, {json_or_null("raw_line")} AS j FROM log_lines),
    entries AS MATERIALIZED (
        SELECT *, try_cast(j ->> 'timestamp' AS TIMESTAMP) AS logged_at, j ->> 'message' AS message FROM objects
        WHERE regexp_full_match(j ->> 'timestamp', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            AND year(logged_at) >= 1)"""
_OBSERVATIONS = f"""{_ENTRIES},
    observations AS (
        SELECT line_id, logged_at, j ->> 'metric_type' AS metric_type, j ->> 'metric_name' AS metric_name,
            try_cast(j ->> 'value' AS DOUBLE) AS value,
            coalesce(array_to_string(list_transform(
                list_sort(json_keys(j, 'tags')), lambda tag: tag || '=' || ((j -> 'tags') ->> tag)), ','),
                    '') AS tag_set
        FROM entries
        WHERE json_type(j, 'metric_name') = 'VARCHAR' AND json_type(j, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"""

DAILY_ERROR_SUMMARY = query(
    _ENTRIES,
    """SELECT logged_at::DATE AS log_date, j ->> 'level' AS level, j ->> 'logger' AS logger,
        regexp_replace(regexp_replace(message, '"[^"]*"', '"*"', 'g'), '[0-9]+', 'N', 'g') AS message_pattern,
        string_split(rtrim(j ->> 'exception', chr(10)), chr(10))[-1] AS error, count(*) AS occurrences,
        count(DISTINCT run_id) AS runs, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM entries WHERE (j ->> 'level') IN ('WARNING', 'ERROR', 'CRITICAL') GROUP BY ALL""",
)
LOG_ENTRIES = query(
    _ENTRIES,
    f"""SELECT line_id, run_id, logged_at, j ->> 'level' AS level, j ->> 'logger' AS logger, message,
        j ->> 'module' AS module, j ->> 'function' AS function_name, {_extract_json_integer("line", "INT")} AS line_number
            FROM entries""",
)
STAGE_OUTCOMES = query(
    _ENTRIES,
    """events AS (
        SELECT line_id, run_id, logged_at, split_part(message, ' ', 1) AS verb, message[length(verb) + 2:] AS stage,
            nullif(lead(verb) OVER history, 'Starting') AS ending, lead(logged_at) OVER history AS next_at
        FROM entries WHERE regexp_matches(message, '^(Starting|Completed|Failed) ')
        WINDOW history AS (PARTITION BY run_id, stage ORDER BY logged_at, line_id))""",
    """SELECT line_id AS start_line_id, run_id, stage, logged_at AS started_at,
        CASE WHEN ending IS NOT NULL THEN next_at END AS ended_at, coalesce(lower(ending), 'unfinished') AS status,
        (epoch_us(ended_at) - epoch_us(logged_at)) / 1e6 AS duration_seconds
    FROM events WHERE verb = 'Starting'""",
)
CLEANING_THROUGHPUT = query(
    _ENTRIES,
    """steps AS (
        SELECT run_id, regexp_extract(message, '[0-9]+')::BIGINT AS done, done - lag(done) OVER history AS records,
            epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER history AS micros
        FROM entries WHERE regexp_full_match(message, 'Cleaned [0-9]{1,15}/[0-9]{1,15} companies')
        WINDOW history AS (PARTITION BY run_id ORDER BY logged_at, line_id))""",
    """SELECT run_id, count(*) AS intervals, sum(records)::BIGINT AS records_cleaned,
        sum(micros) / 1e6 AS elapsed_seconds,
        records_cleaned / elapsed_seconds AS records_per_second, min(records / (micros / 1e6)) AS slowest_rate
    FROM steps WHERE records > 0 AND micros > 0 GROUP BY run_id""",
)
EXTRACTION_SUCCESS = query(
    _ENTRIES,
    f"""attempts AS (
        SELECT j ->> 'source' AS source, logged_at::DATE AS log_date, {_extract_json_integer("records_extracted", "BIGINT")} AS good,
            coalesce({_extract_json_integer("errors", "BIGINT")}, 0) AS bad
        FROM entries WHERE json_type(j, 'source') = 'VARCHAR' AND good IS NOT NULL)""",
    """SELECT source, log_date, count(*) AS extractions, sum(good)::BIGINT AS records_extracted,
        sum(bad)::BIGINT AS errors,
        if(sum(good + bad) > 0, 100 * sum(good) / sum(good + bad), 0) AS success_rate, success_rate < 95 AS below_target
    FROM attempts GROUP BY source, log_date""",
)
COUNTERS_AND_GAUGES = query(
    _OBSERVATIONS,
    """SELECT metric_type, metric_name, tag_set, count(*) AS observations,
        if(metric_type = 'counter', sum(value), last(value ORDER BY logged_at, line_id)) AS metric_value,
        max(logged_at) AS last_logged_at
    FROM observations WHERE metric_type IN ('counter', 'gauge') GROUP BY metric_type, metric_name, tag_set""",
)
HISTOGRAM_BUCKETS = query(
    _OBSERVATIONS,
    """ranged AS (
        SELECT *, min(value) OVER series AS lowest, (max(value) OVER series - lowest) / 10 AS width
        FROM observations WHERE metric_type = 'histogram' WINDOW series AS (PARTITION BY metric_name, tag_set))""",
    """SELECT metric_name, tag_set, if(width = 0, 1, least(floor((value - lowest) / width) + 1, 10))::BIGINT AS bucket,
        lowest + (bucket - 1) * width AS lower_bound, lowest + bucket * width AS upper_bound, count(*) AS observations
    FROM ranged GROUP BY metric_name, tag_set, bucket, lowest, width""",
)
HISTOGRAM_VALUES = query(
    _OBSERVATIONS,
    """SELECT metric_name, tag_set, list(value ORDER BY value) AS sorted_values
    FROM observations WHERE metric_type = 'histogram' GROUP BY metric_name, tag_set""",
)
