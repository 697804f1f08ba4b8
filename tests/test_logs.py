"""Tests for log ingestion and approximate percentiles."""

import json
import math
import random
from statistics import fmean

import pytest

from firmweave.plans import logs, logs_sql
from tests.odd_rows import make_edge_case_rows
from tests.support import rows_of, run_duckdb_query, write_tables


def test_every_distinct_line_is_parsed_or_quarantined(spark, odd_tables, tmp_path):
    parsed_df = logs.ingest_json_logs(spark, odd_tables, tmp_path)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_log_lines.parquet")
    lines_df = spark.read.parquet(f"{odd_tables}/log_lines.parquet").distinct()
    assert parsed_df.count() + quarantined_df.count() == lines_df.count()
    assert quarantined_df.exceptAll(lines_df).isEmpty()


def test_log_file_ingestion_preserves_line_order(spark, empty_tables, tmp_path):
    for run in ("b", "a"):
        lines = [
            json.dumps({"timestamp": "2025-01-01T00:00:00", "message": f"{run}{n}"})
            for n in range(3)
        ]
        (tmp_path / f"{run}.log").write_text("\n".join([*lines, "not JSON"]))
    entries = (
        logs.ingest_json_logs(spark, empty_tables, log_folder=str(tmp_path))
        .orderBy("line_id")
        .collect()
    )
    expected = [(run, f"{run}{n}") for run in "ab" for n in range(3)]
    assert [(entry.run_id, entry.message) for entry in entries] == expected


def test_errors_differing_only_in_numbers_and_names_are_grouped(spark, tmp_path):
    # Synthetic error log entry.
    error = {
        "timestamp": "2025-01-01T00:00:00",
        "level": "ERROR",
        "exception": "Trace\n  in loop\nStoreBusy\n",
    }
    lines = [
        {
            "line_id": line_id,
            "run_id": run_id,
            "raw_line": json.dumps(error | {"message": message}),
        }
        for line_id, run_id, message in [
            (1, "a", 'Lost 3 of "A"'),
            (2, "b", 'Lost 41 of "B"'),
        ]
        * 2
    ]
    (row,) = logs.error_log_summary(
        spark, write_tables(tmp_path, log_lines=lines)
    ).collect()
    assert (row.message_pattern, row.error, row.occurrences, row.runs) == (
        'Lost N of "*"',
        "StoreBusy",
        2,
        2,
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(6)
    metric = {
        "timestamp": "2025-01-01T00:00:00",
        "metric_type": "histogram",
        "metric_name": "wait",
    }
    metric_lines = [
        {
            "line_id": 10_000 + n,
            "run_id": "r",
            "raw_line": json.dumps(metric | {"value": rng.expovariate(1)}),
        }
        for n in range(30_000)
    ]
    tables = write_tables(
        tmp_path, log_lines=metric_lines + make_edge_case_rows()["log_lines"]
    )
    histograms = rows_of(run_duckdb_query(tables, logs_sql.HISTOGRAM_VALUES))
    expected = {
        (row["metric_name"], row["tag_set"]): row["sorted_values"] for row in histograms
    }
    for row in logs.metric_percentiles(spark, tables).collect():
        values = expected.pop((row.metric_name, row.tag_set))
        assert (row.observations, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean_value == pytest.approx(fmean(values))
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            low = math.floor((quantile - 0.005) * len(values))
            high = math.ceil((quantile + 0.005) * len(values))
            assert estimate in values[max(low, 1) - 1 : high]
    assert not expected
