"""Tests that the crawl streams keep state bounded and drop no requests. All requests are synthetic."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmweave.sources.folders import CommitLog
from firmweave.streaming import (
    closed_minutes,
    health_table,
    host_rates,
    queries,
    request_budgets,
)
from firmweave.streaming.closed_minutes_sql import (
    CORRECTED_MINUTES_SQL,
    REQUEST_BUDGETS_SQL,
)
from firmweave.streaming.live_tables_sql import CURRENT_RATES_SQL, HOST_HEALTH_SQL
from tests.support import make_arrow_table, assert_same_rows, run_duckdb_query

NOON = datetime(2025, 6, 1, 12)
END_OF_STREAM = {}


def make_request(
    request_id: int, host: str = "a", error: str | None = None, **time_offset: float
) -> dict:
    return {
        "request_id": request_id,
        "host": host,
        "error_type": error,
        "requested_at": NOON + timedelta(**time_offset),
    }


def write_request_files(base_dir: Path, *files: list[dict]) -> None:
    """Append Parquet files to the crawl_requests table with increasing modification times."""
    table_dir = base_dir / "crawl_requests.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(files, len(list(table_dir.iterdir()))):
        pq.write_table(
            make_arrow_table("crawl_requests", rows),
            table_dir / f"{file_index}.parquet",
        )
        os.utime(table_dir / f"{file_index}.parquet", (10**9 + file_index,) * 2)


@pytest.fixture
def session(spark):
    """Return a session with few state partitions to keep the many micro-batches fast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def batches(monkeypatch):
    """Return a function that lists a stateful query's batch progress reports so far, by checkpoint name."""
    started_queries = defaultdict(list)
    original_start = queries.start

    def start_and_track(writer, checkpoint, every):
        started_queries[Path(checkpoint).name].append(
            query := original_start(writer, checkpoint, every)
        )
        return query

    monkeypatch.setattr(queries, "start", start_and_track)
    return lambda name: [
        progress for query in started_queries[name] for progress in query.recentProgress
    ]


def test_rate_batch_reads_and_updates_only_new_rows(session, tmp_path, batches):
    for hour in range(3):
        write_request_files(
            tmp_path / "in",
            [
                make_request(60 * hour + n, hours=hour, minutes=n // 2)
                for n in range(60)
            ],
        )
        rates_df = host_rates.stream_adaptive_rate(session, tmp_path / "in", tmp_path)
    assert rates_df.collect() == [
        ("a", 10.0, NOON + timedelta(hours=2, minutes=29), 180, 0)
    ]

    progress = batches("host_minutes")
    batch_metrics = [
        (batch.numInputRows, [state.numRowsUpdated for state in batch.stateOperators])
        for batch in progress
    ]
    assert batch_metrics == [(60, [30, 60])] * 3
    assert [
        batch.numInputRows for batch in batches("host_rates") if batch.numInputRows
    ] == [30] * 3


def test_timeout_finalizes_idle_host_day_and_late_requests_still_count(
    session, tmp_path
):
    def run_and_check_rates() -> tuple[dict, dict]:
        rates_df = host_rates.stream_adaptive_rate(
            session, tmp_path / "in", tmp_path, files_per_batch=1, open_days=1
        )
        assert_same_rows(rates_df, run_duckdb_query(tmp_path / "in", CURRENT_RATES_SQL))
        state_df = session.read.format("statestore").load(
            f"{tmp_path}/checkpoints/host_rates"
        )
        state_sizes_df = state_df.selectExpr(
            "key.host", "size(value.groupState.open_minutes)"
        )
        return dict(rates_df["host", "current_rate"].collect()), dict(
            state_sizes_df.collect()
        )

    first_day = [
        make_request(1),
        make_request(2, "A", minutes=1),
        make_request(3, minutes=2),
    ]
    write_request_files(
        tmp_path / "in",
        [
            *first_day,
            make_request(4, days=1),
            make_request(5, "b", days=2),
            make_request(6, "old", days=-30_000),
        ],
    )
    rates, open_minutes = run_and_check_rates()
    assert rates["a"] == pytest.approx(2 * 1.2**4) and open_minutes == {
        "a": 1,
        "b": 1,
        "old": 0,
    }

    late_requests = [
        make_request(7, error="429", minutes=1, seconds=5),
        make_request(8, "old", days=-30_000, minutes=9),
    ]
    write_request_files(tmp_path / "in", [first_day[0], *late_requests])
    rates, open_minutes = run_and_check_rates()
    assert rates["a"] == pytest.approx(
        2 * 1.2 * 0.5 * 0.8 * 1.2 * 1.2
    ) and open_minutes == {"a": 1, "b": 1, "old": 0}

    with pytest.raises(ValueError, match="open_days=1"):
        host_rates.stream_adaptive_rate(session, tmp_path / "in", tmp_path, open_days=2)


def test_compacted_days_replace_batch_partitions_and_accept_late_requests(
    session, tmp_path
):
    input_dir = tmp_path / "in"

    def check_health_and_list_partitions() -> set[str]:
        health_df = health_table.host_health(session, tmp_path)
        assert_same_rows(health_df, run_duckdb_query(input_dir, HOST_HEALTH_SQL))
        return {
            "/".join(file.split("/")[-3:-1]).replace("2025-06-0", "")
            for file in health_df.inputFiles()
        }

    health_table.compact_health_table(session, tmp_path)
    write_request_files(
        input_dir,
        [make_request(1), make_request(2, days=1)],
        [make_request(3, error="429")],
        [make_request(4, days=1)],
    )
    host_rates.stream_host_health(session, input_dir, tmp_path, files_per_batch=1)
    for _ in range(2):
        health_table.compact_health_table(session, tmp_path, min_batches=2)
    assert check_health_and_list_partitions() == {
        "step=2/day=1",
        "day=2/batch=0",
        "day=2/batch=2",
    }

    write_request_files(
        input_dir, [make_request(1), make_request(5, "A"), make_request(6, "b")]
    )
    host_rates.stream_host_health(session, input_dir, tmp_path)
    assert check_health_and_list_partitions() == {
        "step=2/day=1",
        "day=1/batch=3",
        "day=2/batch=0",
        "day=2/batch=2",
    }

    compacted_df = host_rates.refresh_and_compact_host_health(
        session, input_dir, tmp_path
    )
    assert check_health_and_list_partitions() == {"step=4/day=1", "step=4/day=2"}
    assert (
        "Exchange" not in compacted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_minute_windows_close_per_request_and_are_published_once(
    session, tmp_path, batches
):
    def run_minutes_stream() -> list[tuple]:
        rows = closed_minutes.stream_live_crawl_minutes(
            session, tmp_path / "in", tmp_path, files_per_batch=1
        ).collect()
        return sorted((row.host, row.minute_start.minute, *row[2:]) for row in rows)

    # Request 2 is one microsecond too early to close the first minute window.
    first_file = [make_request(1), make_request(2, "B", minutes=11, microseconds=-1)]
    on_time_request = make_request(3, "A", "timeout")
    write_request_files(tmp_path / "in", first_file, [first_file[1], on_time_request])
    assert run_minutes_stream() == []

    late_requests = [make_request(5, seconds=59), make_request(6, "c", "429")]
    write_request_files(
        tmp_path / "in",
        [
            on_time_request,
            make_request(4, "b", minutes=11),
            *late_requests,
            late_requests[1],
        ],
    )
    expected_closed = [
        ("a", 0, 2, 1, "lower", 1, 1, "lower"),
        ("c", 0, 0, 0, None, 1, 0, "lower"),
    ]
    assert run_minutes_stream() == expected_closed
    published_files = {
        path: path.read_bytes()
        for path in (tmp_path / "closed_minutes.parquet").glob("part-*")
    }

    write_request_files(tmp_path / "in", [*first_file, late_requests[1], END_OF_STREAM])
    assert run_minutes_stream() == sorted(
        [
            *expected_closed,
            *[("b", minute, 1, 1, "raise", 0, 0, "raise") for minute in (10, 11)],
        ]
    )
    assert all(
        path.read_bytes() == content for path, content in published_files.items()
    )
    corrections_df = closed_minutes.late_requests(session, tmp_path)
    assert sorted(corrections_df["request_id", "minutes_late"].collect()) == [
        (5, 1),
        (6, 1),
    ]
    assert not any(
        state.numRowsDroppedByWatermark
        for batch in batches("closed_minutes")
        for state in batch.stateOperators
    )


def test_minute_window_state_size_stays_constant(session, tmp_path, batches):
    state_sizes = []
    for hour in range(3):
        write_request_files(
            tmp_path / "in",
            [
                make_request(600 * hour + n, hours=hour, seconds=6 * n)
                for n in range(600)
            ],
        )
        result_df = closed_minutes.stream_live_crawl_minutes(
            session, tmp_path / "in", tmp_path, lateness_minutes=2
        )
        assert result_df.count() == 60 * hour + 57
        state_sizes.append(
            [
                state.numRowsTotal
                for state in batches("closed_minutes")[-1].stateOperators
            ]
        )
    assert state_sizes == [[3, 50]] * 3

    with pytest.raises(ValueError, match="lateness_minutes=2"):
        closed_minutes.stream_live_crawl_minutes(session, tmp_path / "in", tmp_path)


def test_result_is_unchanged_by_extra_batches_and_failure_between_commits(
    session, odd_tables, tmp_path, monkeypatch
):
    original_commit = CommitLog.commit
    batch_size = (
        pq.read_metadata(f"{odd_tables}/crawl_requests.parquet").num_rows // 3 + 1
    )

    def fail_after_corrections(commit_log, step):
        if commit_log.folder.endswith("timely_requests") and step == 1:
            raise OSError("stopped")
        return original_commit(commit_log, step)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(CommitLog, "commit", fail_after_corrections)
        closed_minutes.stream_close_crawl_minutes(
            session, odd_tables, tmp_path, requests_per_delivery=batch_size
        )
    expected = run_duckdb_query(odd_tables, CORRECTED_MINUTES_SQL)
    assert (
        0
        < session.read.parquet(f"{tmp_path}/closed_minutes.parquet").count()
        < expected.num_rows / 2
    )

    for _ in range(2):
        assert_same_rows(
            closed_minutes.stream_close_crawl_minutes(session, odd_tables, tmp_path),
            expected,
        )
    assert (
        closed_minutes.late_requests(session, tmp_path).count()
        == sum(expected["late_requests"].to_pylist())
        > 0
    )


def test_empty_crawl_produces_no_minute_windows(session, empty_tables):
    result_df = closed_minutes.stream_close_crawl_minutes(session, empty_tables)
    assert (
        result_df.isEmpty()
        and result_df.columns
        == run_duckdb_query(empty_tables, CORRECTED_MINUTES_SQL).column_names
    )


def test_budgets_are_emitted_on_window_close_and_idle_hosts_are_evicted(
    session, tmp_path, batches
):
    input_dir = tmp_path / "in"
    minutes_dir = tmp_path / "minutes"

    def run_budgets_stream() -> list[tuple]:
        closed_minutes.stream_live_crawl_minutes(
            session, input_dir, minutes_dir, lateness_minutes=0
        )
        rows = request_budgets.stream_live_request_budgets(
            session, input_dir, tmp_path / "out", minutes_dir
        ).collect()
        return sorted(
            (row.host, (row.minute_start - NOON).seconds // 60, *row[2:])
            for row in rows
        )

    write_request_files(
        input_dir,
        [
            make_request(1),
            make_request(1),
            make_request(2, "A"),
            make_request(3, "b"),
            make_request(4, minutes=59, seconds=59),
        ],
    )
    rate_limits = [
        {"source_id": 1, "host": "A", "requests_per_minute": 1, "requests_per_hour": 2}
    ]
    pq.write_table(
        make_arrow_table("data_sources", rate_limits),
        input_dir / "data_sources.parquet",
    )
    initial_budgets = [("a", 0, 2, 2, -1, 0, 0), ("b", 0, 1, 1, 99, 4999, 0)]
    assert run_budgets_stream() == initial_budgets

    # Request 6 is late, but still counts toward its own minute and the following 59.
    write_request_files(
        input_dir,
        [
            make_request(5, minutes=60),
            make_request(6, minutes=1),
            make_request(7, minutes=61),
            END_OF_STREAM,
        ],
    )
    new_budgets = [
        ("a", 59, 1, 3, 0, -1, 1),
        ("a", 60, 1, 2, 0, 0, 1),
        ("a", 61, 1, 3, 0, -1, 0),
    ]
    assert run_budgets_stream() == sorted(initial_budgets + new_budgets)
    progress = batches("request_budgets")
    assert [batch.numInputRows for batch in progress if batch.numInputRows] == [2, 3]
    assert progress[-1].stateOperators[0].numRowsTotal == 59
    assert not any(
        batch.stateOperators[0].numRowsDroppedByWatermark for batch in progress
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_recorded_crawl_budgets_match_reference_sql(session, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        request_budgets.stream_request_budgets(session, input_dir),
        run_duckdb_query(input_dir, REQUEST_BUDGETS_SQL),
    )


def test_old_backlog_days_are_finalized_in_one_state_update(session, tmp_path, batches):
    write_request_files(
        tmp_path / "in",
        [*[make_request(n, f"host{n}") for n in range(20)], make_request(20, days=9)],
    )
    rates_df = host_rates.stream_adaptive_rate(session, tmp_path / "in", tmp_path)
    assert_same_rows(rates_df, run_duckdb_query(tmp_path / "in", CURRENT_RATES_SQL))
    assert (
        sum(batch.stateOperators[0].numRowsUpdated for batch in batches("host_rates"))
        == 21
    )
