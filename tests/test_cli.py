"""Tests for the command-line interface."""

import pytest

from firmweave.__main__ import discover_jobs, parse_arguments, run_job
from firmweave.plans.enrichment import CompletionEndpoint


@pytest.fixture
def command(spark, small_tables, tmp_path):
    def run_command(*argv: str, data_dir: str = small_tables):
        return run_job(
            spark,
            parse_arguments(
                [*argv, "--data-dir", data_dir, "--output-dir", str(tmp_path)]
            ),
        )

    return run_command


def test_extract_accepts_sources_and_max_companies(command):
    records = command(
        "extract", "--sources", "Directory", "registry", "--max-companies", "3"
    ).collect()
    assert [record.feed for record in records] == ["directory"] * 3


def test_sql_reads_output_of_previous_commands(command, tmp_path):
    retail_count = sum(
        company.industry == "Retail"
        for company in command("run", "simple_company_load").collect()
    )
    sql = "SELECT count(*) FROM companies WHERE industry = :wanted"
    assert (
        command(
            "sql", sql, "--param", "wanted", "Retail", data_dir=str(tmp_path)
        ).first()[0]
        == retail_count
    )


def test_exports_result_as_csv_and_json(spark, command, tmp_path):
    command("run", "top_industries", "--export", "csv", "json")
    assert (
        spark.read.csv(f"{tmp_path}/exports/top_industries.csv", header=True).count()
        == 10
    )
    assert spark.read.json(f"{tmp_path}/exports/top_industries.json").count() == 10


def test_rejects_invalid_settings(command):
    with pytest.raises(ValueError, match="min_name_score"):
        command("full", "--min-name-score", "0")


def test_rejects_directory_option_unsupported_by_job(command):
    with pytest.raises(ValueError, match="takes no --tables-dir"):
        command("run", "top_industries", "--tables-dir", "elsewhere")


def test_builds_completion_endpoint_from_model_options():
    argv = "ask --data-dir in --output-dir out --model-url http://model.example --model-name small".split()
    assert parse_arguments(argv).model == CompletionEndpoint(
        "http://model.example", "small"
    )


def test_search_returns_matches_and_delivery_load_is_idempotent(
    spark, small_tables, tmp_path
):
    def run_command(*argv: str, output_subdir: str):
        return run_job(
            spark,
            parse_arguments(
                [
                    *argv,
                    "--data-dir",
                    small_tables,
                    "--output-dir",
                    f"{tmp_path}/{output_subdir}",
                ]
            ),
        )

    matches = run_command(
        "search", "noodles", "of the", output_subdir="index"
    ).collect()
    assert {(row.search_text, *row.matched_words) for row in matches} == {
        ("noodles", "noodle")
    }
    first_rows, second_rows = (
        set(run_command("run", "load_store_delivery", output_subdir="store").collect())
        for _ in range(2)
    )
    assert first_rows == second_rows and sorted(
        step_dir.name for step_dir in (tmp_path / "store").iterdir()
    ) == ["step=0", "step=1"]


def test_every_job_has_docstring():
    assert len(discover_jobs()) > 90 and all(
        job.__doc__ for job in discover_jobs().values()
    )
