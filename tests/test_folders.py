"""Tests that commits are atomic and that only one writer can commit each step."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier, local

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmweave.sources.folders import ConcurrentCommitError, CommitLog


def write_number(steps: CommitLog, step: int, number: int, fail: bool = False) -> None:
    with steps.commit(step) as pending_commit:
        pending_commit.note["number"] = number
        Path(pending_commit.path).mkdir(parents=True)
        pq.write_table(
            pa.table({"number": [number]}),
            f"{pending_commit.path}/part-{number}.parquet",
        )
        if fail:
            raise OSError("stopped")


def test_failed_commit_is_not_visible_and_committed_step_is_immutable(spark, tmp_path):
    commit_log = CommitLog(spark, f"{tmp_path}/steps")
    with pytest.raises(OSError, match="stopped"):
        write_number(commit_log, 9, 1, fail=True)
    assert (
        commit_log.last(),
        commit_log.note(9),
        commit_log.read([], "number bigint").collect(),
    ) == (None, None, [])

    write_number(commit_log, 9, 2)
    write_number(commit_log, 10, 3)
    with pytest.raises(ConcurrentCommitError):
        write_number(commit_log, 9, 4)
    assert (commit_log.last(), commit_log.note(9)["number"]) == (10, 2)
    assert sorted(spark.read.parquet(commit_log.folder).collect()) == [(2, 9), (3, 10)]


def test_only_one_concurrent_writer_commits(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, f"{tmp_path}/steps")
    barrier = Barrier(4)
    thread_state = local()
    original_note = CommitLog.note

    def read_metadata_with_barrier(self, step):
        metadata, thread_state.looks = (
            original_note(self, step),
            getattr(thread_state, "looks", 0) + 1,
        )
        if thread_state.looks == 2:
            barrier.wait(60)
        return metadata

    monkeypatch.setattr(CommitLog, "note", read_metadata_with_barrier)
    with ThreadPoolExecutor(4) as pool:
        errors = [
            future.exception()
            for future in [
                pool.submit(write_number, commit_log, 0, number) for number in range(4)
            ]
        ]
    assert sum(isinstance(error, ConcurrentCommitError) for error in errors) == 3
    assert commit_log.read([0], "number bigint").collect() == [(errors.index(None),)]
