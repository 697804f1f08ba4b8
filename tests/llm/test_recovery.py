"""Test that corpus jobs return the same rows under repeated shuffle file loss, as caused by executor failures."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from firmweave.llm import (
    best_fit_packing,
    decontamination,
    importance_resampling,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    prefix_trie,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_store,
    warc,
)
from tests.support import assert_same_rows


def trie_of_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie.with_end_digests(prefix_trie.build_prefix_trie(turns_df))


JOBS = [
    suffix_dedup.suffix_array_dedup,
    warc.warc_round_trip,
    line_dedup.line_chunk_dedup,
    substring_dedup.word_window_dedup,
    packing.length_bucket_packing,
    token_store.token_store_round_trip,
    near_dedup.dart_minhash_dedup,
    decontamination.benchmark_decontamination,
    quality_rules.risk_controlled_quality,
    language_id.byte_cnn_language_id,
    trie_of_conversations,
    importance_resampling.target_importance_resampling,
    best_fit_packing.linear_grouping_packing,
    corpus_pipeline.run,
]


def simulate_shuffle_file_loss(spark: SparkSession) -> None:
    """Report the only host as lost to the DAG scheduler, invalidating all shuffle files written so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    jvm_context.dagScheduler().workerRemoved("worker", host, "lost for the test")


@contextmanager
def a_loss_in_each_spark_job(spark: SparkSession) -> Iterator[None]:
    stop_event = Event()
    tracker = spark.sparkContext.statusTracker()

    def inject_shuffle_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.02):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids |= new_job_ids
                simulate_shuffle_file_loss(spark)
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result()


def test_simulated_shuffle_file_loss_triggers_recomputation(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    shuffled_df = (
        spark.range(10).mapInArrow(count_rows, "id bigint").repartition(2, "id")
    )
    assert (
        len(shuffled_df.collect())
        == len(shuffled_df.collect())
        == row_counter.value
        == 10
    )
    simulate_shuffle_file_loss(spark)
    assert (len(shuffled_df.collect()), row_counter.value) == (10, 20)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_output_is_unchanged_after_shuffle_file_loss(spark, small_tables, job):
    expected = job(spark, small_tables).toArrow()
    with a_loss_in_each_spark_job(spark):
        assert_same_rows(job(spark, small_tables), expected)
