"""Tests that the company store's change feed and its consumers match a full recompute. All companies are fictional."""

import pyarrow.parquet as pq
import pytest

from firmweave.plans import incremental_sql, store_followers
from firmweave.plans.incremental_store import (
    compact_store,
    create_store,
    load_delivery,
    open_store,
)
from firmweave.plans.name_search import ENGLISH_SEARCHES
from firmweave.plans.store_followers import (
    read_change_feed,
    sync_name_index,
    search_synced_index,
)
from firmweave.sources.folders import CommitLog
from tests.support import assert_same_rows, rows_of, run_duckdb_query, write_tables
from tests.test_incremental import A, B, C, make_records_df, fail_on_write
from tests.test_name_search import reference_search


def test_change_feed_and_search_match_reference_after_loads_and_deletes(
    spark, odd_tables, tmp_path
):
    feed_df = store_followers.store_change_feed(spark, odd_tables, tmp_path / "store")
    expected = run_duckdb_query(odd_tables, incremental_sql.CHANGES_PER_STEP)
    assert_same_rows(feed_df, expected)
    assert set(expected["change"].to_pylist()) == {"inserted", "updated", "deleted"}

    queries = [*ENGLISH_SEARCHES, "pte", "ltd"]
    matches = sorted(
        store_followers.live_name_search(
            spark, odd_tables, tmp_path / "store", queries
        ).collect()
    )
    companies = rows_of(open_store(spark, tmp_path / "store").table("companies"))
    assert matches == reference_search(
        write_tables(tmp_path / "now", companies=companies), queries
    )
    assert matches != reference_search(odd_tables, queries)


def test_reverted_name_matches_once_and_unchanged_names_are_not_reindexed(
    spark, tmp_path, monkeypatch
):
    index = CommitLog(spark, tmp_path / "index")

    def run_search() -> list[tuple]:
        matches_df = search_synced_index(
            spark.createDataFrame([("trade",), ("ship",)], "search_text string"), index
        )
        assert "In(term" in matches_df._jdf.queryExecution().executedPlan().toString()
        return sorted(matches_df["search_text", "uen"].collect())

    def read_indexed_uens(step: int) -> set[str]:
        return set(
            pq.read_table(f"{index.path(step)}/name_postings.parquet")[
                "uen"
            ].to_pylist()
        )

    companies = [
        {"uen": A, "company_name": "Kiln Trading"},
        {"uen": B, "company_name": "Quay Trades"},
    ]
    input_dir = write_tables(tmp_path / "input", companies=companies)
    version = create_store(spark, input_dir, tmp_path / "store")
    sync_name_index(version, index)

    may_df = make_records_df(
        spark,
        (1, "Kiln Shipping", {"uen": A}),
        (2, "Quay Trades", {"uen": B}),
        (3, "Ships", {"uen": C}),
    )
    version = load_delivery(version, may_df, "May")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_on_write(patch, "retired_names")
        sync_name_index(version, index)
    assert index.last() == 1
    for _ in range(2):
        sync_name_index(version, index)
    assert run_search() == [
        ("ship", A),
        ("ship", C),
        ("trade", B),
    ] and read_indexed_uens(index.last()) == {A, C}

    version = compact_store(
        load_delivery(
            version, make_records_df(spark, (4, "Kiln Trading", {"uen": A})), "June"
        )
    )
    assert read_change_feed(version, after_step=1).collect() == [
        (2, A, "updated", ["company_name"])
    ]
    sync_name_index(version, index)
    assert run_search() == [
        ("ship", C),
        ("trade", A),
        ("trade", B),
    ] and read_indexed_uens(3) == {A}

    sync_name_index(compact_store(version), index, steps_per_rebuild=3)
    assert run_search() == [
        ("ship", C),
        ("trade", A),
        ("trade", B),
    ] and read_indexed_uens(4) == {A, B, C}
    with pytest.raises(ValueError, match="another store"):
        sync_name_index(create_store(spark, input_dir, tmp_path / "other"), index)
