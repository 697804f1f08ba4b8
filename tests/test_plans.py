"""Tests for the column pruning, predicate pushdown and checkpoint configuration that large inputs need."""

import re
from types import SimpleNamespace

import pytest

from firmweave.plans import analytics, cleaning, loading
from firmweave.plans.similar_names import trigram_similar_companies
from firmweave.settings import ensure_checkpoint_dir


def load_cleaned_records(spark, data_dir):
    return cleaning.clean_records(
        spark.read.parquet(f"{data_dir}/company_records.parquet")
    )


@pytest.fixture
def plan_of(spark, small_tables, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's checkpoints, followed by that of its result."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)

    def explain(job) -> str:
        job(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_job_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<record_id:bigint,contact_email:string,contact_phone:string>"
        in plan_of(cleaning.clean_contacts)
    )


def test_load_excludes_website_content(spark, small_tables, tmp_path):
    loading.prepare_company_rows(spark, small_tables, tmp_path)
    assert (
        "website_content"
        not in spark.read.parquet(
            f"{tmp_path}/prepared_rows.parquet"
        ).schema.simpleString()
    )


def test_screening_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(industry,FinTech\)",
        plan_of(analytics.screen_companies),
    )


def test_intermediate_tables_and_checkpoints_use_checkpoint_dir(spark, small_tables):
    paths = [
        *cleaning.clean_company_records(spark, small_tables).inputFiles(),
        spark.sparkContext.getCheckpointDir(),
    ]
    assert len(paths) > 1 and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_checkpoint_dir_configured_after_startup_is_applied(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert ensure_checkpoint_dir(session) in session.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)
