"""The streams give the same tables however their input is ordered, cut and interrupted."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from firmweave.plans import loading_sql
from firmweave.streaming import host_rates, live_tables, live_tables_sql
from tests.support import assert_same_rows, make_df, run_duckdb_query

# Each job with its input, the last table that one of its batches writes, and the SQL of its result.
STREAMS = {
    host_rates.stream_host_health: (
        "crawl_requests",
        "host_health",
        live_tables_sql.HOST_HEALTH_SQL,
    ),
    host_rates.stream_adaptive_rate: (
        "crawl_requests",
        "host_rates",
        live_tables_sql.CURRENT_RATES_SQL,
    ),
    live_tables.stream_first_seen_companies: (
        "source_payloads",
        "first_seen_companies",
        live_tables_sql.FIRST_SEEN_COMPANIES_SQL,
    ),
    live_tables.stream_company_upsert: (
        "company_records",
        "committed_batches",
        loading_sql.UPSERTED_COMPANIES,
    ),
}


def fail_after_write(patch: pytest.MonkeyPatch, table: str) -> None:
    write = DataFrameWriter.parquet

    def write_and_stop(writer: DataFrameWriter, path: str) -> None:
        write(writer, path)
        files = Path(path).rglob("part-*") if f"/{table}.parquet" in path else []
        if any(
            batch_id >= 0
            for file in files
            for batch_id in pq.read_table(file)["batch_id"].to_pylist()
        ):
            raise OSError("stopped")

    patch.setattr(DataFrameWriter, "parquet", write_and_stop)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_input_with_a_stop_and_a_late_delivery(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    table, last_written, sql = STREAMS[job]
    parts = 10 if table == "crawl_requests" else 3
    monkeypatch.setattr(live_tables, "BATCHES_PER_GENERATION", 4)
    rows = pq.read_table(f"{odd_tables}/{table}.parquet")
    order = random.Random(4).sample(range(rows.num_rows), rows.num_rows)
    inbox = tmp_path / f"input/{table}.parquet"
    inbox.mkdir(parents=True)
    (inbox.parent / "companies.parquet").write_bytes(
        Path(odd_tables, "companies.parquet").read_bytes()
    )

    def deliver(part: int) -> None:
        pq.write_table(rows.take(order[part::parts]), inbox / f"{part}.parquet")

    deliver(0)
    deliver(1)
    # The worst moment for a stop: the batch is in the table, but the stream has not noted that yet.
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        fail_after_write(patch, last_written)
        job(spark, str(inbox.parent), tmp_path, files_per_batch=1)
    for part in range(2, parts):
        deliver(part)
    assert_same_rows(
        job(spark, str(inbox.parent), tmp_path, files_per_batch=1),
        run_duckdb_query(odd_tables, sql),
    )

    if job is live_tables.stream_company_upsert:
        quarantined = spark.read.parquet(
            f"{tmp_path}/quarantined_records.parquet"
        ).count()
        assert (
            quarantined
            == rows.num_rows
            - run_duckdb_query(odd_tables, loading_sql.COMPANY_ROWS).num_rows
        )
    if job is live_tables.stream_first_seen_companies:
        problems = (
            spark.read.parquet(f"{tmp_path}/quarantined_payloads.parquet")
            .select("problem")
            .distinct()
        )
        assert problems.collect() == [("malformed payload",)]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_the_table_can_be_read_before_any_file_has_arrived(
    spark, empty_tables, tmp_path, job
):
    table, _, sql = STREAMS[job]
    (tmp_path / f"{table}.parquet").mkdir()
    (tmp_path / "companies.parquet").write_bytes(
        Path(empty_tables, "companies.parquet").read_bytes()
    )
    result = job(spark, tmp_path)
    assert (
        result.isEmpty()
        and result.columns == run_duckdb_query(empty_tables, sql).column_names
    )


def test_a_batch_of_companies_is_not_seen_before_it_is_committed(
    spark, small_tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        fail_after_write(patch, "company_changes")
        live_tables.stream_company_upsert(spark, small_tables, tmp_path)
    stored = spark.read.parquet(f"{small_tables}/companies.parquet")
    assert_same_rows(
        live_tables.read_live_companies(spark, small_tables, tmp_path), stored
    )

    resumed = live_tables.stream_company_upsert(spark, small_tables, tmp_path)
    assert_same_rows(
        resumed, run_duckdb_query(small_tables, loading_sql.UPSERTED_COMPANIES)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/committed_batches.parquet")
        .groupBy()
        .max()
        .first()[0]
        > 0
    )


def test_a_folder_with_one_file_is_upserted_in_several_batches(
    spark, small_tables, tmp_path
):
    spark.read.parquet(f"{small_tables}/company_records.parquet").write.parquet(
        f"{tmp_path}/company_records.parquet"
    )
    live_tables.stream_company_upsert(
        spark, tmp_path, tmp_path / "output", tables_dir=small_tables
    )
    changes = spark.read.parquet(f"{tmp_path}/output/company_changes.parquet")
    assert changes.select("batch_id").distinct().count() == 2


def test_a_running_stream_opens_nothing_that_earlier_batches_wrote(spark, tmp_path):
    inbox = tmp_path / "crawl_requests.parquet"
    inbox.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            host_rates.stream_host_health,
            spark,
            tmp_path,
            tmp_path,
            every="100 milliseconds",
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for number, days in enumerate([[1, 9], [9], [1, 8]]):
                rows = [
                    {
                        "request_id": 10 * number + day,
                        "host": "a",
                        "requested_at": datetime(2025, 6, day),
                    }
                    for day in days
                ]
                make_df(spark, "crawl_requests", rows).coalesce(1).write.mode(
                    "append"
                ).parquet(str(inbox))
                query.processAllAvailable()
                if number == 1:
                    # Deliberately corrupted: the last batch would fail if it opened a day, even one that it touches.
                    for batch in tmp_path.glob("host_health.parquet/day=*/batch=*"):
                        (batch / "part-x.parquet").write_text("not Parquet")
            assert [
                batch.numInputRows
                for batch in query.recentProgress
                if batch.numInputRows
            ] == [2, 1, 2]
            for corrupted in tmp_path.rglob("part-x.parquet"):
                corrupted.unlink()
        finally:
            query.stop()
    assert {row.minute_start.day: row.requests for row in job.result().collect()} == {
        1: 2,
        8: 1,
        9: 2,
    }
