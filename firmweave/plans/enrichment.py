"""LLM enrichment of company records: prompt rendering, batch inference, reply parsing, field filling and usage."""

import json
import time
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    window,
)

from firmweave.functions.text import NON_SPACE, SPACE, WHITE_SPACE, split_list_items
from firmweave.operators.skew import skew_join, with_new_ids
from firmweave.plans.cleaning import clean_name, clean_records, is_valid_name
from firmweave.plans.matching import merge_golden_records
from firmweave.settings import DEFAULTS, Settings, default_output_dir
from firmweave.sources import schemas
from firmweave.sources.schemas import (
    INDUSTRIES,
    LIST_FIELDS,
    OTHER_INDUSTRY,
    SCORE_TYPE,
    SIZES,
    UNKNOWN_SIZE,
)
from firmweave.sources.versions import (
    get_next_step,
    publish_tables,
    get_table_path,
    get_table_paths,
)

# Values of the prompt_type column.
INDUSTRY_PROMPT = "industry_classification"
KEYWORD_PROMPT = "keyword_extraction"
SIZE_PROMPT = "company_size_estimation"
OFFERING_PROMPT = "products_services_extraction"
CONTACT_PROMPT = "contact_info_extraction"
QUALITY_PROMPT = "data_quality_assessment"

# Instruction appended to each prompt, by prompt type.
PROMPT_INSTRUCTIONS = {
    INDUSTRY_PROMPT: f"Which trade earns this company most of its money? Answer with one of: {', '.join(INDUSTRIES)}.",
    KEYWORD_PROMPT: "Which five to ten keywords set this company apart? Answer on one line, separated by commas.",
    SIZE_PROMPT: f"How many people seem to work here? Answer with one of: {', '.join(SIZES)}.",
    OFFERING_PROMPT: (
        "What does this company sell? Answer in two lines of this form:\n"
        "PRODUCTS: first; second\nSERVICES: first; second"
    ),
    CONTACT_PROMPT: (
        "How can a customer reach this company? Answer in three lines that begin with EMAIL:, PHONE: and ADDRESS:, "
        "writing Not found where the texts don't say."
    ),
    QUALITY_PROMPT: (
        "How complete and believable is this entry? Answer with one number from 0.0 (useless) to 1.0 (sound)."
    ),
}

# Phrases that indicate the model could not answer.
UNCERTAINTY_PHRASES = ("error", "cannot", "unable", "not found", "unclear")
MAX_FREE_TEXT_INDUSTRY_LENGTH = 49
DEFAULT_QUALITY_SCORE = 0.5

# Keywords matched against the company name and website content; the first matching industry takes precedence.
INDUSTRY_KEYWORDS = {
    "Technology": ("software", "digital", "tech"),
    "FinTech": ("bank", "finance", "investment", "trading"),
}

# The LLM responses schema plus the source record ID. An entity is identified by the ID of its earliest record.
CALL_LOG_SCHEMA = f"{schemas.LLM_RESPONSES}, record_id bigint"


# Prompt rendering


def render_enrichment_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one prompt per applicable prompt type for each record with website content."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    build_missing_field_prompts(clean_records(raw, settings)).write.parquet(
        f"{output_dir}/enrichment_prompts.parquet"
    )
    return spark.read.parquet(f"{output_dir}/enrichment_prompts.parquet").drop("uen")


def build_missing_field_prompts(cleaned: DataFrame) -> DataFrame:
    """Build missing-field and quality prompts, with their excerpts, for each record with website content.

    Source texts are truncated to a fixed number of characters to fit the model's context window.
    """

    def get_excerpt(column: str, length: int) -> Column:
        return coalesce(substring(column, 1, length), lit(""))

    def build_prompt(
        prompt_type: str, fields: dict[str, Column] | None = None, **excerpts: Column
    ) -> Column:
        context = {"company_name": col("company_name"), **(fields or {}), **excerpts}
        lines = [
            concat(
                lit(f"[{name.replace('_', ' ')}] "),
                coalesce(value.cast("string"), lit("not given")),
            )
            for name, value in context.items()
        ]
        return struct(
            lit(prompt_type).alias("prompt_type"),
            *[
                excerpts.get(name, lit("")).alias(name)
                for name in ("site_text", "extra_text", "team_text")
            ],
            concat_ws("\n", *lines, lit(f"\n{PROMPT_INSTRUCTIONS[prompt_type]}")).alias(
                "prompt"
            ),
        )

    site = get_excerpt("website_content", 2000)
    short_site = get_excerpt("website_content", 1500)
    description = get_excerpt("description", 500)
    about = get_excerpt("about_content", 1000)
    formatted_revenue = col("revenue").try_cast("decimal(38,2)").cast("string")
    quality_fields = {
        "website": col("website"),
        "industry": col("industry"),
        "number_of_employees": col("number_of_employees"),
        "revenue": coalesce(formatted_revenue, col("revenue").cast("string")),
        "contact_email": col("contact_email"),
        "contact_phone": col("contact_phone"),
    }
    prompts = array(
        when(
            col("industry").isNull(),
            build_prompt(INDUSTRY_PROMPT, site_text=site, extra_text=description),
        ),
        when(
            F.size("keywords") == 0,
            build_prompt(KEYWORD_PROMPT, site_text=site, extra_text=about),
        ),
        when(
            col("company_size").isNull() | (col("company_size") == UNKNOWN_SIZE),
            build_prompt(
                SIZE_PROMPT,
                site_text=short_site,
                extra_text=about,
                team_text=get_excerpt("team_content", 1000),
            ),
        ),
        when(
            (F.size("products_offered") == 0) & (F.size("services_offered") == 0),
            build_prompt(
                OFFERING_PROMPT,
                site_text=site,
                extra_text=get_excerpt("products_content", 1500),
            ),
        ),
        when(
            col("contact_email").isNull() | col("contact_phone").isNull(),
            build_prompt(
                CONTACT_PROMPT,
                site_text=short_site,
                extra_text=get_excerpt("contact_content", 1000),
            ),
        ),
        build_prompt(QUALITY_PROMPT, quality_fields, extra_text=description),
    )
    return (
        cleaned.filter(col("website_content") != "")
        .select("record_id", "uen", inline(prompts))
        .filter(col("prompt_type").isNotNull())
    )


# Inference


class LanguageModel(Protocol):
    """Model interface. Instances are pickled into each task, so they should connect or load lazily."""

    name: str

    def generate(self, prompts: Sequence[str]) -> Sequence[str]:
        """Return one reply per prompt, in input order."""


@dataclass(frozen=True)
class CompletionEndpoint:
    """Client for the ``/v1/completions`` HTTP API supported by most model servers."""

    url: str
    name: str
    temperature: float = 0.1
    max_tokens: int = 1000
    timeout_seconds: float = 60

    def generate(self, prompts: Sequence[str]) -> list[str]:
        """Send all prompts in a single request and return one reply per prompt."""
        body = {
            "model": self.name,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        body["prompt"] = prompts[0] if len(prompts) == 1 else list(prompts)
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            choices = json.load(response)["choices"]
        return [
            choice["text"]
            for choice in sorted(choices, key=lambda choice: choice["index"])
        ]


def llm_batch_inference(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batch_size: int = 16,
) -> DataFrame:
    """Run each record's prompts through the model on the executors and write the replies to ``llm_responses``.

    Failed calls are logged with their error and do not fail the job. If ``tables_dir`` contains previous responses,
    they are all carried over to the new table, and prompts already answered by the same model are not resent.
    """
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    previous_calls = spark.createDataFrame([], CALL_LOG_SCHEMA).limit(0)
    if tables_dir:
        previous_calls = spark.read.schema(CALL_LOG_SCHEMA).parquet(
            get_table_path(spark, tables_dir, "llm_responses")
        )

    prompts = build_missing_field_prompts(clean_records(raw, settings))
    _, calls = run_inference(
        prompts, previous_calls, model, output_dir, settings, batch_size
    )
    calls.write.parquet(f"{output_dir}/llm_responses.parquet")
    return spark.read.parquet(f"{output_dir}/llm_responses.parquet")


def enrich_entities_with_model(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batch_size: int = 16,
) -> DataFrame:
    """Merge records into golden company records and fill their missing fields using the model.

    Replies are joined on entity ID, so a company does not need a UEN. Quality assessment runs last so that it sees
    the newly filled fields. Publishes ``enriched_companies``, ready for loading, and the ``entity_calls`` log. A rerun
    on the same directory, or with that directory as ``tables_dir``, retains the log and sends only prompts that have
    no cached reply.

    Returns each company's enrichable fields, with the prompt types in ``asked`` and the model output in ``replies``.
    """
    output_dir = output_dir or default_output_dir(spark)
    tables_dir = tables_dir or output_dir
    run_dir = f"{output_dir}/versions/{uuid4().hex}"
    step = get_next_step(spark, output_dir)
    calls = spark.createDataFrame([], CALL_LOG_SCHEMA).limit(0)
    if previous_log_path := get_table_paths(spark, tables_dir).get("entity_calls"):
        calls = spark.read.parquet(previous_log_path).withColumnRenamed(
            "entity_id", "record_id"
        )
    companies = merge_golden_records(
        spark, data_dir, run_dir, settings
    ).withColumnRenamed("entity_id", "record_id")

    is_quality_prompt = col("prompt_type") == QUALITY_PROMPT
    prompts = build_missing_field_prompts(companies).filter(~is_quality_prompt)
    field_replies, calls = run_inference(
        prompts, calls, model, f"{run_dir}/facts", settings, batch_size
    )
    prompts = build_missing_field_prompts(
        fill_missing_fields(companies, field_replies, key="record_id")
    ).filter(is_quality_prompt)
    quality_replies, calls = run_inference(
        prompts, calls, model, f"{run_dir}/ratings", settings, batch_size
    )
    replies = field_replies.union(quality_replies).checkpoint()

    output_paths = {
        table: f"{run_dir}/{table}.parquet"
        for table in ("entity_calls", "enriched_companies")
    }
    enriched = fill_missing_fields(companies, replies, key="record_id")
    enriched.withColumnRenamed("record_id", "entity_id").write.parquet(
        output_paths["enriched_companies"]
    )
    calls.withColumnRenamed("record_id", "entity_id").write.parquet(
        output_paths["entity_calls"]
    )
    publish_tables(
        spark,
        output_dir,
        "enrich_entities_with_model",
        output_paths,
        started_from=tables_dir,
        step=step,
    )

    reply_struct = struct(
        array_position(lit(list(PROMPT_INSTRUCTIONS)), col("prompt_type")),
        "prompt_type",
        "output_text",
    )
    replies_by_entity = replies.groupBy(col("record_id").alias("entity_id")).agg(
        sort_array(collect_list(reply_struct)).alias("exchanges")
    )
    return (
        spark.read.parquet(output_paths["enriched_companies"])
        .join(replies_by_entity, "entity_id", "left")
        .select(
            "entity_id",
            "record_count",
            "uen",
            coalesce("exchanges.prompt_type", array()).alias("asked"),
            coalesce("exchanges.output_text", array()).alias("replies"),
            "industry",
            "company_size",
            *LIST_FIELDS,
            "contact_email",
            "contact_phone",
            "data_quality_score",
        )
    )


def run_inference(
    input_prompts: DataFrame,
    previous_calls: DataFrame,
    model: LanguageModel,
    folder: str,
    settings: Settings,
    batch_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Run batch inference and return the call log rows for these prompts and the full updated log.

    Prompts are deduplicated across records and skipped if the same model already answered them in ``previous_calls``.
    On a cache hit, the record gets a copy of the cached reply with its original timestamp and processing time.
    """
    spark = input_prompts.sparkSession
    prompts = input_prompts.select(
        "record_id",
        "uen",
        "prompt_type",
        "prompt",
        sha2("prompt", 256).alias("prompt_key"),
    )
    prompts.write.parquet(f"{folder}/enrichment_prompts.parquet")
    prompts = spark.read.schema(prompts.schema).parquet(
        f"{folder}/enrichment_prompts.parquet"
    )

    successful_calls = previous_calls.filter(
        (col("model_name") == model.name)
        & col("error_message").isNull()
        & col("output_text").isNotNull()
    ).withColumn("prompt_key", sha2("input_text", 256))
    latest = max_by(
        struct("output_text", "processing_time_ms", "processed_at"), "response_id"
    )
    cached_replies = (
        successful_calls.groupBy("prompt_key")
        .agg(latest.alias("reply"))
        .select("prompt_key", "reply.*")
    )
    pending = prompts.join(successful_calls, ["record_id", "prompt_key"], "left_anti")
    uncached = (
        skew_join(pending, cached_replies, "prompt_key", "left_anti")
        .select("prompt_key", "prompt")
        .distinct()
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "output_text": "string",
                "error_message": "string",
                "processing_time_ms": "int32",
            }
        )
        for batch in batches:
            texts, results = batch["prompt"].to_pylist(), []
            for start in range(0, len(texts), batch_size):
                results += _infer_batch(model, texts[start : start + batch_size])
            yield pa.RecordBatch.from_pylist(results, schema=schema).add_column(
                0, "prompt_key", batch["prompt_key"]
            )

    # Model calls are slow relative to their data size, so set the partition count rather than leaving it to Spark.
    # Once the replies are materialized, losing an executor does not repeat completed calls.
    replies = uncached.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "prompt_key"
    ).mapInArrow(
        infer_partition,
        "prompt_key string, output_text string, error_message string, processing_time_ms int",
    )
    replies.write.parquet(f"{folder}/new_replies.parquet")
    replies = (
        spark.read.schema(replies.schema)
        .parquet(f"{folder}/new_replies.parquet")
        .withColumn(
            "processed_at", lit(settings.run_time.isoformat()).cast("timestamp_ntz")
        )
        .unionByName(cached_replies, allowMissingColumns=True)
    )

    last_id = previous_calls.agg(F.max("response_id")).first()[0] or 0
    new_calls = (
        with_new_ids(
            skew_join(pending, replies, "prompt_key"),
            "response_id",
            ["record_id", "prompt_type"],
            last_id,
        )
        .withColumns({"model_name": lit(model.name), "input_text": col("prompt")})
        .select(*previous_calls.columns)
    )
    new_calls.write.parquet(f"{folder}/new_calls.parquet")
    new_calls = spark.read.schema(CALL_LOG_SCHEMA).parquet(
        f"{folder}/new_calls.parquet"
    )
    reused_calls = successful_calls.join(
        prompts, ["record_id", "prompt_key"], "left_semi"
    ).select(*previous_calls.columns)
    return new_calls.union(reused_calls), previous_calls.union(new_calls)


def _infer_batch(model: LanguageModel, prompts: list[str]) -> list[dict]:
    """Return one result per prompt. A failed batch is retried one prompt at a time to isolate failures."""
    start_time = time.perf_counter()
    try:
        texts = list(model.generate(prompts))
        if len(texts) != len(prompts) or not all(
            isinstance(text, str) for text in texts
        ):
            raise ValueError("the model did not return one text per prompt")
        results = [
            {"output_text": text.encode(errors="replace").decode()} for text in texts
        ]
    except Exception as error:
        if len(prompts) > 1:
            return [_infer_batch(model, [prompt])[0] for prompt in prompts]
        results = [{"error_message": f"{type(error).__name__}: {error}"}]
    ms_per_prompt = round((time.perf_counter() - start_time) * 1000 / len(prompts))
    return [result | {"processing_time_ms": ms_per_prompt} for result in results]


# Reply parsing


def parse_label_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the industry, size band or quality score from each usable reply."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    prompt_type = col("prompt_type")
    content = col("content")
    return (
        filter_usable_replies(responses)
        .filter(prompt_type.isin(INDUSTRY_PROMPT, SIZE_PROMPT, QUALITY_PROMPT))
        .select(
            "response_id",
            "uen",
            "prompt_type",
            when(prompt_type == INDUSTRY_PROMPT, parse_industry(content)).alias(
                "industry"
            ),
            when(prompt_type == SIZE_PROMPT, parse_size(content)).alias("company_size"),
            when(prompt_type == QUALITY_PROMPT, parse_quality(content)).alias(
                "quality_score"
            ),
        )
        .distinct()
    )


def parse_list_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the keywords, or the products and services, from each usable reply."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    keyword_reply = when(col("prompt_type") == KEYWORD_PROMPT, col("content"))
    offering_reply = when(col("prompt_type") == OFFERING_PROMPT, col("content"))
    return (
        filter_usable_replies(responses)
        .filter(col("prompt_type").isin(KEYWORD_PROMPT, OFFERING_PROMPT))
        .select(
            "response_id",
            "uen",
            "prompt_type",
            parse_keywords(keyword_reply).alias("keywords"),
            parse_products(offering_reply).alias("products_offered"),
            parse_services(offering_reply).alias("services_offered"),
        )
        .distinct()
    )


def parse_contact_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the email, phone and address from each usable reply."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    return (
        filter_usable_replies(responses)
        .filter(col("prompt_type") == CONTACT_PROMPT)
        .select(
            "response_id",
            "uen",
            parse_labelled_line(col("content"), "EMAIL").alias("email"),
            parse_labelled_line(col("content"), "PHONE").alias("phone"),
            parse_labelled_line(col("content"), "ADDRESS").alias("address"),
        )
        .distinct()
    )


def filter_usable_replies(responses: DataFrame, key: str = "uen") -> DataFrame:
    """Return non-blank replies from successful calls, with the trimmed text as ``content``."""
    return responses.filter(
        col("error_message").isNull() & col("output_text").rlike(NON_SPACE)
    ).select(
        "response_id",
        key,
        "prompt_type",
        "processed_at",
        btrim("output_text", lit(WHITE_SPACE)).alias("content"),
    )


def first_matching_label(content: Column, labels: Sequence[str]) -> Column:
    """Return the first of ``labels`` found in the reply (case-insensitive), or null if none match."""
    lowered = lower(content)
    return coalesce(*[when(lowered.contains(label.lower()), label) for label in labels])


def parse_industry(content: Column) -> Column:
    """Return the first matching standard industry, falling back to the reply itself if short, otherwise Other."""
    free_text = when(F.length(content) <= MAX_FREE_TEXT_INDUSTRY_LENGTH, content)
    return coalesce(
        first_matching_label(content, INDUSTRIES), free_text, lit(OTHER_INDUSTRY)
    )


def parse_size(content: Column) -> Column:
    """Return the first matching size band, defaulting to Unknown."""
    return coalesce(first_matching_label(content, SIZES), lit(UNKNOWN_SIZE))


def parse_quality(content: Column) -> Column:
    """Return the first number in the reply, capped at 1, or the default score if there is none."""
    number = regexp_substr(content, lit(r"[0-9]+(?:\.[0-9]+)?")).cast("double")
    return least(coalesce(number, lit(DEFAULT_QUALITY_SCORE)), lit(1.0))


def parse_keywords(content: Column) -> Column:
    """Parse up to ten comma-separated keywords, stripping an optional leading label."""
    return split_list_items(
        regexp_replace(content, r"(?i)\Akeywords?:", ""),
        ",",
        min_length=3,
        max_items=10,
    )


def parse_products(content: Column) -> Column:
    """Parse up to five items from the PRODUCTS section."""
    section = regexp_extract(content, r"(?is)PRODUCTS:(.*?)(?:SERVICES:|\z)", 1)
    return split_list_items(section, ";", min_length=1, max_items=5)


def parse_services(content: Column) -> Column:
    """Parse up to five items from the SERVICES section."""
    section = regexp_extract(content, "(?is)SERVICES:(.*)", 1)
    return split_list_items(section, ";", min_length=1, max_items=5)


def parse_labelled_line(content: Column, label: str) -> Column:
    """Return the line of text after ``label:``, or null if it is missing or contains "not found"."""
    value = btrim(
        regexp_extract(content, rf"(?i){label}:{SPACE}*+([^\n]*)", 1), lit(WHITE_SPACE)
    )
    return when((value != "") & ~lower(value).contains("not found"), value)


# Filling missing fields


def enrich_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned records' enrichable fields, with missing values filled from the latest model replies."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    return fill_missing_fields(clean_records(raw, settings), responses).select(
        "record_id",
        "uen",
        "industry",
        "company_size",
        *LIST_FIELDS,
        "contact_email",
        "contact_phone",
        "data_quality_score",
    )


def fill_missing_fields(
    records: DataFrame, responses: DataFrame, key: str = "uen"
) -> DataFrame:
    """Fill missing fields of records with website content from the latest usable reply per key and prompt type.

    Existing values are preserved, except that the model's rating overwrites the quality score. The first column of
    ``records`` should be the record ID, which is used to spread rows with a null join key across partitions.
    """
    prompt_type = col("prompt_type")
    recency = struct("processed_at", "response_id")
    latest_replies = (
        filter_usable_replies(responses.filter(col(key).isNotNull()), key)
        .groupBy(key)
        .agg(
            *[
                max_by("content", when(prompt_type == name, recency)).alias(name)
                for name in PROMPT_INSTRUCTIONS
            ]
        )
    )
    industry, keywords, size, offerings, contact, quality = (
        col(name) for name in PROMPT_INSTRUCTIONS
    )
    parsed_replies = latest_replies.select(
        col(key).alias("asked_about"),
        when(industry.isNotNull(), parse_industry(industry)).alias("new_industry"),
        when(size.isNotNull(), parse_size(size)).alias("new_size"),
        when(keywords.isNotNull(), parse_keywords(keywords)).alias("new_keywords"),
        when(offerings.isNotNull(), parse_products(offerings)).alias("new_products"),
        when(offerings.isNotNull(), parse_services(offerings)).alias("new_services"),
        parse_labelled_line(contact, "EMAIL").alias("new_email"),
        parse_labelled_line(contact, "PHONE").alias("new_phone"),
        when(quality.isNotNull(), parse_quality(quality)).alias("new_score"),
    )

    keyed_records = records.withColumn(
        "asked_about", when(col("website_content") != "", col(key))
    )
    joined = skew_join(
        keyed_records,
        parsed_replies,
        "asked_about",
        "left",
        spread_by=records.columns[0],
    )

    missing_size = col("company_size").isNull() | (col("company_size") == UNKNOWN_SIZE)
    missing_offerings = (F.size("products_offered") == 0) & (
        F.size("services_offered") == 0
    )
    return joined.withColumns(
        {
            "industry": coalesce("industry", "new_industry"),
            "company_size": coalesce(
                when(missing_size, col("new_size")), "company_size"
            ),
            "keywords": coalesce(
                when(F.size("keywords") == 0, col("new_keywords")), "keywords"
            ),
            "products_offered": coalesce(
                when(missing_offerings, col("new_products")), "products_offered"
            ),
            "services_offered": coalesce(
                when(missing_offerings, col("new_services")), "services_offered"
            ),
            "contact_email": coalesce("contact_email", "new_email"),
            "contact_phone": coalesce("contact_phone", "new_phone"),
            "data_quality_score": coalesce("new_score", "data_quality_score"),
        }
    ).select(*records.columns)


def fallback_industry_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing industries by keyword for records with a valid name, as a fallback when no model is available."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    missing_industry = col("industry").isNull() | ~col("industry").rlike(NON_SPACE)
    matches = [
        when(col("text").rlike("|".join(terms)), industry)
        for industry, terms in INDUSTRY_KEYWORDS.items()
    ]
    return (
        raw.filter(missing_industry & is_valid_name(col("company_name")))
        .withColumn(
            "text",
            lower(concat_ws(" ", clean_name(col("company_name")), "website_content")),
        )
        .select("record_id", coalesce(*matches, lit(OTHER_INDUSTRY)).alias("industry"))
    )


# Usage metrics


def llm_processing_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each call's text, confidence, token estimate and throughput, and return the log without text columns."""
    output_dir = output_dir or default_output_dir(spark)
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )

    duration_ms = col("processing_time_ms")
    throughput = when(
        duration_ms > 0, col("tokens_used") * 1000.0 / duration_ms
    ).otherwise(0.0)
    calls = with_confidence_and_tokens(responses.distinct()).withColumn(
        "tokens_per_second", throughput
    )

    calls.write.parquet(f"{output_dir}/llm_processing_log.parquet")
    return spark.read.parquet(f"{output_dir}/llm_processing_log.parquet").select(
        "response_id",
        "uen",
        "model_name",
        "prompt_type",
        "confidence_score",
        "tokens_used",
        "processing_time_ms",
        "tokens_per_second",
        "processed_at",
    )


def llm_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call count, latency, tokens, confidence and error rate by model and prompt type."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    return _aggregate_model_usage(responses, "prompt_type")


def llm_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report companies processed, latency and error rate per model in one-hour tumbling windows."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    by_hour = responses.withColumn(
        "hour_start", window("processed_at", "1 hour")["start"]
    )
    return _aggregate_model_usage(by_hour, "hour_start")


def llm_confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of calls at each confidence score by model and prompt type."""
    responses = spark.read.schema(schemas.LLM_RESPONSES).parquet(
        f"{data_dir}/llm_responses.parquet"
    )
    # Confidence scores are multiples of 0.1, so each window partition has at most ten rows.
    model_prompt_window = Window.partitionBy("model_name", "prompt_type")
    return (
        with_confidence_and_tokens(responses)
        .select("response_id", "model_name", "prompt_type", "confidence_score")
        .distinct()
        .groupBy("model_name", "prompt_type", "confidence_score")
        .agg(count("*").alias("calls"))
        .withColumn("share", col("calls") / F.sum("calls").over(model_prompt_window))
    )


def _aggregate_model_usage(responses: DataFrame, detail: str) -> DataFrame:
    """Aggregate calls, companies, latency, tokens, confidence and error rate by model and the ``detail`` column."""
    # Drop the text columns before deduplicating to keep them out of the shuffle.
    calls = (
        with_confidence_and_tokens(responses)
        .withColumn("failed", col("error_message").isNotNull())
        .drop("input_text", "output_text", "error_message")
        .distinct()
    )
    return calls.groupBy("model_name", detail).agg(
        count("*").alias("calls"),
        count_distinct("uen").alias("companies"),
        avg("processing_time_ms").alias("avg_time_ms"),
        F.sum("tokens_used").alias("total_tokens"),
        (F.sum("confidence_score").cast("double") / count("*")).alias("avg_confidence"),
        (count_if("failed") / count("*")).alias("error_rate"),
    )


def with_confidence_and_tokens(responses: DataFrame) -> DataFrame:
    """Add ``confidence_score`` and ``tokens_used`` (approximated by word count). Both are 0 for failed calls."""
    succeeded = col("error_message").isNull()
    content = col("content")
    confidence = when(
        succeeded & (content != ""), reply_confidence(content, col("prompt_type"))
    ).otherwise(0)
    word_count = regexp_count(
        concat_ws(" ", "input_text", content), lit(f"{NON_SPACE}+")
    )
    return (
        responses.withColumn("content", btrim("output_text", lit(WHITE_SPACE)))
        .withColumn("confidence_score", confidence.cast(SCORE_TYPE))
        .withColumn("tokens_used", when(succeeded, word_count).otherwise(0))
        .drop("content")
    )


def reply_confidence(content: Column, prompt_type: Column) -> Column:
    """Compute a heuristic confidence score for a non-empty reply from its format, length and uncertainty phrases."""
    has_expected_format = (
        when(
            prompt_type == INDUSTRY_PROMPT,
            first_matching_label(content, INDUSTRIES).isNotNull(),
        )
        .when(
            prompt_type == SIZE_PROMPT, first_matching_label(content, SIZES).isNotNull()
        )
        .when(
            prompt_type == KEYWORD_PROMPT,
            regexp_count(content, lit(",")).between(2, 11),
        )
    )
    score_tenths = (
        when(has_expected_format, 9).otherwise(7)
        - when(F.length(content) < 5, 3).when(F.length(content) > 1000, 1).otherwise(0)
        - when(
            first_matching_label(content, UNCERTAINTY_PHRASES).isNotNull(), 2
        ).otherwise(0)
    )
    return (score_tenths / 10).cast(SCORE_TYPE)
