"""Entity resolution: match and merge company records by registration number (UEN), website and fuzzy name.

A record is *earlier* than another if its ``record_id`` is lower. Records that share a match key are each linked to the
earliest record with that key, so the number of links grows linearly rather than quadratically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from firmweave.operators.components import connected_components
from firmweave.operators.skew import skew_join
from firmweave.plans.cleaning import (
    clean_name,
    clean_records,
    normalize_name,
    record_completeness_score,
    with_rejected_values,
)
from firmweave.plans.similar_names import (
    MIN_NAME_LENGTH,
    find_closest_earlier_names,
    find_closest_names,
)
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.schemas import LIST_FIELDS
from firmweave.sources.versions import get_table_path

MATCH_COLUMNS = ("record_id", "uen", "website", "company_name_normalized")
# At or above this length, the similarity score of two different names can round to 100.
LONG_NAME_THRESHOLD = 100
# Target recall: the fraction of true duplicates that entity resolution should detect.
DETECTION_TARGET = 0.99


# Record linkage


def fuzzy_name_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's best fuzzy name match among earlier records, omitting unmatched records."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    names = raw.select(
        "record_id", normalize_name(clean_name(col("company_name"))).alias("name")
    ).checkpoint()
    return name_matches(names.withColumn("wanted", lit(True)), settings)


def entity_match_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a log of how each duplicate matches an earlier record: by UEN, website or name, in that priority order."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    links = find_exact_links(clean_records(raw, settings))
    build_match_log(links, find_duplicate_matches(links, settings)).write.parquet(
        f"{output_dir}/entity_matches.parquet"
    )
    return spark.read.parquet(f"{output_dir}/entity_matches.parquet")


def find_exact_links(cleaned: DataFrame) -> DataFrame:
    """Return each cleaned record's ``uen``, normalized ``name`` and the earliest records sharing its exact match keys.

    ``first_by_uen`` and ``first_by_website`` are null when no other record shares the key. ``anchor`` is the
    minimum of those two IDs and the record's own ID.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    linked = records = cleaned.select(*MATCH_COLUMNS).checkpoint()
    for key in ("uen", "website"):
        duplicate_keys = (
            records.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.min("record_id").alias(f"first_by_{key}"), count("*").alias("records")
            )
            .filter(col("records") > 1)
            .drop("records")
        )
        linked = skew_join(linked, duplicate_keys, key, "left", spread_by="record_id")
    return linked.select(
        "record_id",
        "uen",
        col("company_name_normalized").alias("name"),
        "first_by_uen",
        "first_by_website",
        least("record_id", "first_by_uen", "first_by_website").alias("anchor"),
    ).checkpoint()


def name_matches(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Match each ``wanted`` record to the earlier record with the most similar ``name`` that meets the minimum score.

    Ties go to the earliest record. Each distinct name is looked up once and ranked by its lowest ``record_id``.
    Later records with the same name match that first record, unless an even earlier name is long and similar enough
    to also score 100.
    """
    records = records.filter(length("name") >= MIN_NAME_LENGTH)
    distinct_names = records.groupBy("name").agg(
        F.min("record_id").alias("rank"),
        (min_by("wanted", "record_id") | (length("name") >= LONG_NAME_THRESHOLD)).alias(
            "wanted"
        ),
    )
    best_matches = find_closest_earlier_names(
        distinct_names,
        settings.min_name_score,
        settings.name_digits_must_match,
        settings.approximate_names,
    )
    name_lookup = distinct_names.drop("wanted").join(best_matches, "name", "left")

    use_exact_name = (col("record_id") > col("rank")) & ~col("score").eqNullSafe(100)
    return (
        skew_join(records.filter(col("wanted")), name_lookup, "name")
        .filter(use_exact_name | col("score").isNotNull())
        .select(
            "record_id",
            when(use_exact_name, col("rank"))
            .otherwise(col("partner_rank"))
            .alias("matched_record_id"),
            when(use_exact_name, 1.0)
            .otherwise(col("score") / 100)
            .alias("match_score"),
        )
    )


def find_duplicate_matches(
    links: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-priority match for each record that duplicates an earlier one.

    Fuzzy name matching has the lowest priority, so it runs only for records with no exact match to an earlier record.
    """
    has_exact_match = col("anchor") < col("record_id")
    has_uen_match = col("first_by_uen") < col("record_id")
    exact_matches = links.filter(has_exact_match).select(
        "record_id",
        when(has_uen_match, col("first_by_uen"))
        .otherwise(col("first_by_website"))
        .alias("matched_record_id"),
        lit(1.0).alias("match_score"),
        when(has_uen_match, "uen_exact").otherwise("website_exact").alias("match_type"),
    )
    fuzzy_matches = name_matches(
        links.withColumn("wanted", ~has_exact_match), settings
    ).checkpoint()
    return exact_matches.unionByName(
        fuzzy_matches.withColumn("match_type", lit("name_fuzzy"))
    )


def build_match_log(
    links: DataFrame, matches: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich duplicate matches with the UENs of both records, passing through the columns in ``keep``."""
    primary_records = links.select(
        col("record_id").alias("matched_record_id"), col("uen").alias("primary_uen")
    )
    return (
        skew_join(matches, primary_records, "matched_record_id")
        .join(links.select("record_id", "uen"), "record_id")
        .select(
            col("record_id").alias("duplicate_record_id"),
            col("matched_record_id").alias("primary_record_id"),
            "match_type",
            "match_score",
            "primary_uen",
            col("uen").alias("duplicate_uen"),
            *keep,
        )
    )


# Entity resolution


def resolve_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each record to an entity using the transitive closure of UEN, website and name matches."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    links = find_exact_links(clean_records(raw, settings))
    assignments = assign_entity_ids(
        links, find_duplicate_matches(links, settings)
    ).checkpoint()

    entity_sizes = assignments.groupBy("entity_id").agg(count("*").alias("entity_size"))
    return skew_join(assignments, entity_sizes, "entity_id").select(
        "record_id",
        "entity_id",
        "entity_size",
        (col("record_id") == col("entity_id")).alias("is_primary"),
    )


def dedup_on_exact_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate on UEN and website only, keeping the earliest record of each cluster without merging fields."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    records = clean_records(raw, settings)

    cluster_stats = (
        assign_entity_ids(find_exact_links(records))
        .groupBy(col("entity_id").alias("record_id"))
        .agg(
            (count("*") - 1).alias("duplicates_removed"),
            count_distinct("uen").alias("distinct_uens"),
        )
    )
    return records.select("record_id", "uen", "company_name", "website").join(
        cluster_stats, "record_id"
    )


def assign_entity_ids(links: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Return each record's ``uen`` and ``entity_id``, the lowest record ID reachable through exact and name matches.

    Most records simply inherit their anchor's entity. Connected components runs only on edges between anchors, which
    come from name matches and from records whose UEN and website link to different earlier records.
    """
    edges = links.select(
        col("first_by_uen").alias("a"), col("first_by_website").alias("b")
    )
    if matches is not None:
        fuzzy_matches = matches.filter(col("match_type") == "name_fuzzy")
        anchors = links.select(col("record_id").alias("matched_record_id"), "anchor")
        matches_with_anchor = skew_join(fuzzy_matches, anchors, "matched_record_id")
        edges = edges.union(matches_with_anchor.select("record_id", "anchor"))

    components = connected_components(edges).withColumnRenamed("node", "anchor")
    return skew_join(links, components, "anchor", "left").select(
        "record_id", "uen", coalesce("component", "anchor").alias("entity_id")
    )


# Golden records


def merge_golden_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one golden record per company: its earliest record, with missing values filled from its duplicates."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    # Materialize the cleaned records as Parquet because matching and merging read different columns.
    clean_records(raw, settings).write.parquet(f"{output_dir}/cleaned_records.parquet")
    cleaned = spark.read.parquet(f"{output_dir}/cleaned_records.parquet")
    links = find_exact_links(cleaned)
    assignments = assign_entity_ids(
        links, find_duplicate_matches(links, settings)
    ).checkpoint()

    golden_records(cleaned, assignments).write.parquet(
        f"{output_dir}/golden_records.parquet"
    )
    return spark.read.parquet(f"{output_dir}/golden_records.parquet")


def golden_records(cleaned: DataFrame, assignments: DataFrame) -> DataFrame:
    """Merge each entity's cleaned records into one golden record and recompute its data quality score."""
    fields = cleaned.drop("record_id", "fetched_at", "data_quality_score").columns
    list_fields = ("source_of_data", *LIST_FIELDS)
    records = cleaned.join(
        assignments.select("record_id", "entity_id"), "record_id"
    ).withColumn(
        "source_of_data", when(col("source_of_data") != "", array("source_of_data"))
    )
    return (
        merge_entity_records(
            records, [name for name in fields if name not in list_fields], list_fields
        )
        .withColumn(
            "source_of_data", nullif(array_join("source_of_data", ", "), lit(""))
        )
        .select(
            "entity_id",
            "record_count",
            *fields,
            record_completeness_score().alias("data_quality_score"),
        )
    )


def merge_entity_records(
    records: DataFrame, scalar_fields: Sequence[str], list_fields: Sequence[str]
) -> DataFrame:
    """Merge records per ``entity_id`` in ``record_id`` order, taking the first non-empty scalars and unioning lists.

    Scalars use partial aggregation and list elements are deduplicated before they are collected, so even a very
    large entity's records are never all shuffled to a single task.
    """
    # Take the earliest value that is not null, empty, zero or false. Fall back to the empty value if any record has it.
    scalar_aggs = []
    for name, data_type in records.select(*scalar_fields).dtypes:
        value = col(name)
        empty = {"string": "", "boolean": False, "timestamp_ntz": None}.get(
            data_type, 0
        )
        earliest = min_by(
            value, when(value.isNotNull() & ~value.eqNullSafe(empty), col("record_id"))
        )
        scalar_aggs.append(
            coalesce(
                earliest, when(count(value) > 0, lit(empty).cast(data_type))
            ).alias(name)
        )
    merged_scalars = records.groupBy("entity_id").agg(
        count("*").alias("record_count"), *scalar_aggs
    )

    # Collect the distinct elements of each list, ordered by first occurrence.
    entry = struct("first_seen", "element")
    list_aggs = [
        sort_array(collect_list(when(col("list") == field_index, entry)))[
            "element"
        ].alias(name)
        for field_index, name in enumerate(list_fields)
    ]
    merged_lists = (
        records.select(
            "entity_id",
            "record_id",
            posexplode(array(*list_fields)).alias("list", "elements"),
        )
        .select(
            "entity_id",
            "record_id",
            "list",
            posexplode("elements").alias("place", "element"),
        )
        .groupBy("entity_id", "list", "element")
        .agg(F.min(struct("record_id", "place")).alias("first_seen"))
        .groupBy("entity_id")
        .agg(*list_aggs)
    )
    return merged_scalars.join(merged_lists, "entity_id", "left").withColumns(
        {name: coalesce(name, array()) for name in list_fields}
    )


# Manual review overrides


def apply_manual_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply manual review decisions and return each record's corrected entity and that entity's open conflict count.

    A confirmed pair is linked. A rejected pair removes every name match between its records' exact-key clusters;
    UEN, website and confirmed links are never removed. Writes the corrected ``entity_matches``, the rejected pairs
    that still share an entity as ``open_conflicts``, and the ``golden_records`` of the corrected entities.
    """
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    reviews = spark.read.schema(schemas.MATCH_REVIEWS).parquet(
        f"{data_dir}/match_reviews.parquet"
    )

    clean_records(raw, settings).write.parquet(f"{output_dir}/cleaned_records.parquet")
    cleaned = spark.read.parquet(f"{output_dir}/cleaned_records.parquet")
    links = find_exact_links(cleaned)
    matches = find_duplicate_matches(links, settings)

    # Reviews never split an exact-key cluster, so use these clusters as the graph nodes.
    exact_clusters = (
        assign_entity_ids(links)
        .select("record_id", col("entity_id").alias("group"))
        .checkpoint()
    )
    fuzzy_matches = matches.filter(col("match_type") == "name_fuzzy")
    pairs = (
        reviewed_pairs(reviews)
        .withColumnsRenamed({"a": "matched_record_id", "b": "record_id"})
        .withColumns({"match_score": lit(1.0), "match_type": lit("manual")})
        .unionByName(fuzzy_matches, allowMissingColumns=True)
    )
    pairs = skew_join(pairs, exact_clusters, "record_id")
    pairs = (
        skew_join(
            pairs,
            exact_clusters.toDF("matched_record_id", "matched_group"),
            "matched_record_id",
        )
        .withColumn(
            "edge",
            struct(least("group", "matched_group"), greatest("group", "matched_group")),
        )
        .checkpoint()
    )
    fuzzy_pairs = pairs.filter(col("match_type") == "name_fuzzy")
    rejected_pairs = pairs.filter(~col("is_duplicate"))
    accepted_pairs = skew_join(
        fuzzy_pairs, rejected_pairs.select("edge").distinct(), "edge", "left_anti"
    ).unionByName(pairs.filter(col("is_duplicate")))

    assignments = exact_clusters
    for id_col, edges in (
        ("entity_id", accepted_pairs),
        ("automatic_entity_id", fuzzy_pairs),
    ):
        components = connected_components(edges.select("edge.*").toDF("a", "b")).toDF(
            "group", id_col
        )
        assignments = skew_join(assignments, components, "group", "left").withColumn(
            id_col, coalesce(id_col, "group")
        )
    assignments = assignments.checkpoint()

    conflicts = skew_join(
        rejected_pairs, assignments.select("record_id", "entity_id"), "record_id"
    )
    matched_entities = assignments.select("record_id", "entity_id").toDF(
        "matched_record_id", "matched_entity_id"
    )
    conflicts = (
        skew_join(conflicts, matched_entities, "matched_record_id")
        .filter(col("entity_id") == col("matched_entity_id"))
        .select("review_id", "record_id", "matched_record_id", "entity_id")
    )
    corrected_matches = matches.filter(col("match_type") != "name_fuzzy").unionByName(
        accepted_pairs.select(*matches.columns, "review_id"), allowMissingColumns=True
    )
    conflicts.write.parquet(f"{output_dir}/open_conflicts.parquet")
    build_match_log(links, corrected_matches, keep=["review_id"]).write.parquet(
        f"{output_dir}/entity_matches.parquet"
    )
    golden_records(cleaned, assignments).write.parquet(
        f"{output_dir}/golden_records.parquet"
    )

    conflicts = spark.read.schema(conflicts.schema).parquet(
        f"{output_dir}/open_conflicts.parquet"
    )
    entity_stats = (
        assignments.groupBy("entity_id")
        .agg(count("*").alias("entity_size"))
        .join(
            conflicts.groupBy("entity_id").agg(count("*").alias("open_conflicts")),
            "entity_id",
            "left",
        )
        .fillna(0, ["open_conflicts"])
    )
    return skew_join(assignments, entity_stats, "entity_id").select(
        "record_id", "entity_id", "entity_size", "automatic_entity_id", "open_conflicts"
    )


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null decision and its review ID for each record pair (``a``, ``b``), lower ID first."""
    latest_review = max_by(
        struct("is_duplicate", "review_id"), struct("reviewed_at", "review_id")
    )
    return (
        reviews.filter(col("is_duplicate").isNotNull())
        .groupBy(
            least("left_record_id", "right_record_id").alias("a"),
            greatest("left_record_id", "right_record_id").alias("b"),
        )
        .agg(latest_review.alias("latest"))
        .select("a", "b", "latest.*")
    )


# Matching against existing companies


def link_records_to_companies(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match each record to an existing company by UEN, website or name, or mark it new. Ties go to the lowest UEN."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, tables_dir or data_dir, "companies")
    )

    records = clean_records(raw, settings).select(*MATCH_COLUMNS)
    uen_lookup = companies.select("uen", col("uen").alias("by_uen"))
    website_lookup = (
        companies.filter(col("website").isNotNull())
        .groupBy("website")
        .agg(F.min("uen").alias("by_website"))
    )
    linked = skew_join(records, uen_lookup, "uen", "left")
    linked = skew_join(linked, website_lookup, "website", "left")

    # Run fuzzy name matching only for records without an exact match.
    exact_match_uen = coalesce("by_uen", "by_website")
    unmatched_name = when(exact_match_uen.isNull(), col("company_name_normalized"))
    linked = linked.select(
        "record_id", "by_uen", "by_website", unmatched_name.alias("name")
    ).checkpoint()
    normalized_name = normalize_name(clean_name(col("company_name")))
    name_lookup = companies.groupBy(normalized_name.alias("name")).agg(
        F.min("uen").alias("rank")
    )
    best_matches = find_closest_names(
        linked.select("name").distinct(),
        name_lookup,
        settings.min_name_score,
        settings.name_digits_must_match,
    )

    match_type = (
        when(col("by_uen").isNotNull(), "uen_exact")
        .when(col("by_website").isNotNull(), "website_exact")
        .when(col("score").isNotNull(), "name_fuzzy")
        .otherwise("new")
    )
    return skew_join(linked, best_matches, "name", "left").select(
        "record_id",
        match_type.alias("match_type"),
        coalesce(exact_match_uen, "partner_rank").alias("matched_uen"),
        when(exact_match_uen.isNotNull(), 1.0)
        .otherwise(col("score") / 100)
        .alias("match_score"),
    )


# Matching metrics


def duplicate_detection_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall against each pair's latest review decision, with and without name matching."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    reviews = spark.read.schema(schemas.MATCH_REVIEWS).parquet(
        f"{data_dir}/match_reviews.parquet"
    )

    links = find_exact_links(clean_records(raw, settings))
    exact_entities = assign_entity_ids(links).select(
        "record_id", col("entity_id").alias("exact_keys")
    )
    fuzzy_entities = assign_entity_ids(links, find_duplicate_matches(links, settings))
    entities = (
        exact_entities.join(
            fuzzy_entities.select(
                "record_id", col("entity_id").alias("keys_and_names")
            ),
            "record_id",
        )
        .select("record_id", struct("exact_keys", "keys_and_names").alias("entity"))
        .checkpoint()
    )

    pairs = skew_join(reviewed_pairs(reviews), entities.toDF("a", "entity_a"), "a")
    pairs = skew_join(pairs, entities.toDF("b", "entity_b"), "b")

    is_duplicate = col("is_duplicate")
    method_metrics = []
    for method in ("exact_keys", "keys_and_names"):
        is_merged = col("entity_a")[method] == col("entity_b")[method]
        method_metrics.append(
            struct(
                lit(method).alias("method"),
                count("*").alias("reviewed_pairs"),
                count_if(is_duplicate & is_merged).alias("duplicates_found"),
                count_if(is_duplicate & ~is_merged).alias("duplicates_missed"),
                count_if(~is_duplicate & is_merged).alias("wrongly_merged"),
            )
        )
    true_positives = col("duplicates_found")
    return (
        pairs.agg(array(*method_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn(
            "merge_precision",
            try_divide(true_positives, true_positives + col("wrongly_merged")),
        )
        .withColumn(
            "detection_rate",
            try_divide(true_positives, true_positives + col("duplicates_missed")),
        )
        .withColumn("meets_target", col("detection_rate") >= DETECTION_TARGET)
    )


def processing_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the processing stage's retained records, duplicates by match type and quality issues by severity."""
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    records = (
        with_rejected_values(raw, settings)
        .select(*MATCH_COLUMNS, "losses")
        .checkpoint()
    )
    links = find_exact_links(records.filter(col("company_name_normalized").isNotNull()))
    return compute_processing_totals(records, find_duplicate_matches(links, settings))


def compute_processing_totals(
    records_with_issues: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the ``total`` per ``metric`` and ``detail``. Every metric has an "all" row, even if its total is zero."""
    all_label = lit("all")
    valid_records = records_with_issues.filter(
        col("company_name_normalized").isNotNull()
    )
    issues = records_with_issues.select(inline("losses"))
    details_by_metric = {
        "total_processed": valid_records.select(array(all_label).alias("details")),
        "duplicates_found": matches.select(
            array(all_label, "match_type").alias("details")
        ),
        "quality_issues": issues.select(array(all_label, "severity").alias("details")),
    }
    metric_rows = matches.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(details_by_metric))).alias("metric"),
        all_label.alias("detail"),
        lit(0).alias("count"),
    )
    for metric, details in details_by_metric.items():
        metric_rows = metric_rows.union(
            details.select(lit(metric), explode("details"), lit(1))
        )
    return metric_rows.groupBy("metric", "detail").agg(F.sum("count").alias("total"))
