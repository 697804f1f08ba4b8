"""Run a job on a folder of tables and show the first rows of its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from firmweave.plans import (
    analytics,
    cleaning,
    crawl,
    direct_loads,
    directories,
    enrichment,
    etl,
    extraction,
    incremental_entities,
    incremental_store,
    layout,
    learning,
    loading,
    logs,
    market,
    matching,
    name_search,
    nearby,
    profiles,
    quality,
    similar_names,
    sites,
    store,
    store_followers,
)
from firmweave.settings import DEFAULTS, Settings
from firmweave.streaming import closed_minutes, host_rates, live_tables, request_budgets

JOB_MODULES = (
    etl,
    extraction,
    directories,
    cleaning,
    matching,
    incremental_entities,
    similar_names,
    enrichment,
    learning,
    loading,
    direct_loads,
    store,
    incremental_store,
    store_followers,
    layout,
    quality,
    analytics,
    name_search,
    nearby,
    profiles,
    sites,
    market,
    crawl,
    logs,
    live_tables,
    host_rates,
    closed_minutes,
    request_budgets,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in a new Spark session. The master and cluster configuration come from ``spark-submit``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmweave").setLevel(logging.INFO)
    builder = (
        SparkSession.builder.appName("firmweave")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    with builder.getOrCreate() as spark:
        run_job(spark, args).show(truncate=40)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job with the options its signature accepts, and export the result if requested."""
    job = args.job or discover_jobs()[args.name]
    settings = Settings(
        args.run_time, args.min_name_score, approximate_names=args.approximate_names
    )
    options = vars(args) | {"settings": settings}
    job_params = inspect.signature(job).parameters
    if args.tables_dir and "tables_dir" not in job_params:
        raise ValueError(
            f"{job.__name__} reads all its tables from --data-dir and takes no --tables-dir"
        )
    result = job(
        spark, **{name: options[name] for name in job_params if name in options}
    )

    if "json" in args.export:
        result.write.options(**loading.JSON_OPTIONS).json(
            f"{args.output_dir}/exports/{job.__name__}.json"
        )
    if "csv" in args.export:
        nested_columns = [
            name
            for name, data_type in result.dtypes
            if data_type.startswith(("array", "map", "struct"))
        ]
        serialized = result.withColumns(
            {name: to_json(name) for name in nested_columns}
        )
        serialized.write.options(**loading.CSV_OPTIONS).csv(
            f"{args.output_dir}/exports/{job.__name__}.csv"
        )
    return result


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            if [param.name for param in parameters if param.default is param.empty] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options. Option names match the jobs' parameter names."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output-dir", required=True, help="new folder for what this run writes"
    )
    common_parser.add_argument(
        "--tables-dir",
        help="folder of the stored tables, usually the last load's output folder",
    )
    common_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=DEFAULTS.run_time,
        help="the run's ISO time",
    )
    common_parser.add_argument(
        "--min-name-score",
        type=int,
        default=DEFAULTS.min_name_score,
        help="least name similarity",
    )
    common_parser.add_argument(
        "--approximate-names",
        action="store_true",
        help="match records by the cheap name search",
    )
    common_parser.add_argument(
        "--export",
        nargs="+",
        choices=("csv", "json"),
        default=(),
        help="also write the result out",
    )
    parser = argparse.ArgumentParser(prog="firmweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        return subparser

    full = add_command(
        "full",
        etl.full_company_etl,
        "extract, clean, merge, enrich, load and refresh the analytics",
    )
    full.add_argument(
        "--skip-market-study",
        action="store_true",
        help="leave out the study of the sources",
    )
    full.add_argument(
        "--history-dir",
        help="folder of the run table; the run starts from the last one completed",
    )
    process = add_command(
        "process",
        etl.process_and_enrich,
        "only clean, merge and enrich the raw records",
    )
    for subparser in (full, process):
        subparser.add_argument(
            "--skip-llm", action="store_true", help="don't fill gaps from model replies"
        )

    extract = add_command(
        "extract",
        extraction.extract_selected_sources,
        "only extract records from the feeds",
    )
    extract.add_argument(
        "--sources",
        nargs="+",
        default=extraction.FEEDS,
        help="the feeds to take, in this order",
    )
    extract.add_argument(
        "--max-companies", type=int, help="stop after this many records"
    )

    add_command(
        "market-study", market.source_market_study, "only assess the data sources"
    )
    add_command(
        "health-check",
        quality.table_health,
        "check that every table can be read, and count its rows",
    )

    sql = add_command(
        "sql", analytics.query_tables, "run SQL over the tables in the data folder"
    )
    sql.add_argument("sql", help="a query, with :name for each parameter")
    sql.add_argument(
        "--param",
        dest="parameters",
        nargs=2,
        action="append",
        metavar=("NAME", "VALUE"),
    )

    maintain = add_command(
        "maintain",
        store.maintain_company_store,
        "run jobs in turn on the store in the output folder",
    )
    maintain.add_argument(
        "--jobs", nargs="+", required=True, help="the jobs' names, in order"
    )

    search = add_command(
        "search",
        name_search.english_name_search,
        "search the names, indexed in the output folder",
    )
    search.add_argument("texts", nargs="+", help="the searches, in English")

    crawl_parser = add_command(
        "crawl",
        crawl.crawl_permitted_sites,
        "crawl the websites that their robots files permit",
    )
    fetch = add_command(
        "fetch",
        crawl.fetch_company_sites,
        "fetch the websites and only record their robots files",
    )
    for subparser in (crawl_parser, fetch):
        subparser.add_argument(
            "--user-agent",
            default="firmweave",
            help="how the crawler introduces itself",
        )
        subparser.add_argument(
            "--max-bytes", type=int, help="the longest answer to read; by default any"
        )

    ask = add_command(
        "ask",
        enrichment.llm_batch_inference,
        "put the records' open questions to a language model",
    )
    enrich = add_command(
        "enrich",
        enrichment.enrich_entities_with_model,
        "merge the records and let a model fill the gaps",
    )
    for subparser in (ask, enrich):
        subparser.add_argument(
            "--model-url", required=True, help="the server's /v1/completions address"
        )
        subparser.add_argument("--model-name", required=True, help="the model to ask")

    run = add_command("run", None, "run any other job by its name")
    run.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    run.add_argument(
        "--log-folder",
        help="for ingest_json_logs, a folder of log files to read instead of the table",
    )
    run.add_argument(
        "--every",
        help="for the streams, keep running at this interval, such as '1 minute'",
    )

    args = parser.parse_args(argv)
    if "user_agent" in args:
        args.crawler = crawl.Crawler(
            crawl.HttpClient(args.user_agent, max_bytes=args.max_bytes)
        )
    if "model_url" in args:
        args.model = enrichment.CompletionEndpoint(args.model_url, args.model_name)
    return args


if __name__ == "__main__":
    main()
