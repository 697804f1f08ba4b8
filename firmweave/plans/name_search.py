"""English full-text search over company names, with stemming ("trade" matches "Trading") and stop word removal.

A text's *terms* are the stems of its words, excluding stop words. A company matches if the query has at least one term
and its name contains all of them. Matching ignores case, punctuation, word order and repetition, but not accents.

The inverted index has two tables. ``name_terms`` holds the number of companies per term. ``name_postings`` has one row
per term and company, sorted by term, with the full name and all its terms denormalized onto each row. A query therefore
reads only the postings of its rarest term and checks the remaining terms on those rows: "Acme Ltd" never scans the
millions of postings for "ltd". A batch of queries of any size runs as a single join.
"""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from firmweave.functions.english import STOP_WORDS, with_stems
from firmweave.functions.text import WORD
from firmweave.operators.skew import skew_join
from firmweave.plans.cleaning import clean_name, normalize_name
from firmweave.settings import default_output_dir, ensure_checkpoint_dir
from firmweave.sources import schemas
from firmweave.sources.folders import fingerprint, read_metadata, write_metadata
from firmweave.sources.versions import publish_tables, get_table_path, get_table_paths

ENGLISH_SEARCHES = (
    "trade",
    "consultants",
    "ships",
    "the noodle houses",
    "grills and bars",
    "Property LIMITED",
    "cafés",
    "holding companies",
    "of the",
)
# Maximum number of terms to push down as a filter on the postings, which lets Parquet skip unrelated row groups.
MAX_FILTER_TERMS = 1000

NAME_TERMS_SCHEMA = "term string, companies bigint"
NAME_POSTINGS_SCHEMA = "term string, uen string, company_name string, words array<string>, terms array<string>"


def english_name_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    texts: Sequence[str] = ENGLISH_SEARCHES,
) -> DataFrame:
    """Return the companies matching each search text, with ``matched_words`` in the order they appear in the name.

    The index is stored in ``output_dir`` and is only rebuilt if it is missing or the companies table has changed.
    """
    index_dir = ensure_name_index(
        spark, data_dir, output_dir or default_output_dir(spark)
    )
    queries = spark.createDataFrame(
        pa.table({"search_text": pa.array(list(texts), pa.string())})
    )
    return search_names(queries, index_dir)


def record_name_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a company for each incoming record by searching for its name without the legal suffix.

    Returns one row per distinct name (``search_text``) with the number of ``candidates`` and the ``best_uen``: the
    candidate whose name has the fewest words, with ties going to the lowest UEN, or null if there are no candidates.
    Matches are aggregated map-side to avoid shuffling them.
    """
    index_dir = ensure_name_index(
        spark, data_dir, output_dir or default_output_dir(spark)
    )
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    ensure_checkpoint_dir(spark)
    names = raw.select(
        normalize_name(clean_name(col("company_name"))).alias("search_text")
    )
    queries = names.distinct().checkpoint().dropna()

    matches_by_query = search_names(queries, index_dir).groupBy("search_text")
    rank_key = struct(size(_tokenize(col("company_name"))), "uen")
    matches_by_query = matches_by_query.agg(
        count("*").alias("candidates"), min_by("uen", rank_key).alias("best_uen")
    )
    return queries.join(matches_by_query, "search_text", "left").fillna(
        0, ["candidates"]
    )


def ensure_name_index(spark: SparkSession, tables_dir: str, index_dir: str) -> str:
    """Build and publish the company name index if it is missing or stale, and return ``index_dir``."""
    source_path = get_table_path(spark, tables_dir, "companies")
    metadata = {"companies": fingerprint(spark, source_path)}
    if (
        read_metadata(spark, get_table_path(spark, index_dir, "name_postings"))
        == metadata
    ):
        return index_dir

    version_dir = f"{index_dir}/versions/{uuid4().hex}"
    names = (
        spark.read.schema(schemas.COMPANIES)
        .parquet(source_path)
        .select("uen", "company_name")
    )
    paths = write_postings(names, version_dir)
    write_metadata(spark, paths["name_postings"], metadata)
    publish_tables(
        spark, index_dir, "ensure_name_index", paths, started_from=tables_dir
    )
    return index_dir


def write_postings(names: DataFrame, folder: str) -> dict[str, str]:
    """Write both index tables from distinct rows with ``uen`` and ``company_name``, and return their paths."""
    paths = {
        table: f"{folder}/{table}.parquet" for table in ("name_postings", "name_terms")
    }
    postings = with_terms(names, "company_name").select(
        explode(array_distinct("terms")).alias("term"), "*"
    )
    # Include uen in the range partitioning key so that a frequent term can be split across files.
    postings.repartitionByRange("term", "uen").sortWithinPartitions(
        "term", "uen"
    ).write.parquet(paths["name_postings"])

    postings = names.sparkSession.read.schema(NAME_POSTINGS_SCHEMA).parquet(
        paths["name_postings"]
    )
    postings.groupBy("term").agg(count("*").alias("companies")).write.parquet(
        paths["name_terms"]
    )
    return paths


def search_names(queries: DataFrame, index_dir: str) -> DataFrame:
    """Return one row per distinct ``search_text`` and matching company, using only the index. Nulls match nothing."""
    spark = queries.sparkSession
    paths = get_table_paths(spark, index_dir)
    frequencies = spark.read.schema(NAME_TERMS_SCHEMA).parquet(paths["name_terms"])
    postings = spark.read.schema(NAME_POSTINGS_SCHEMA).parquet(paths["name_postings"])
    return search_postings(queries, postings, frequencies)


def search_postings(
    queries: DataFrame, postings: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return one row per distinct ``search_text`` and matching company from the given index tables.

    The frequencies only determine which postings are read, so they can be approximate.
    """
    # A term missing from the index sorts as the rarest and matches no postings.
    query_terms = with_terms(queries.select("search_text").distinct(), "search_text")
    query_terms = query_terms.select(
        "search_text", col("terms").alias("wanted"), explode("terms").alias("term")
    )
    probes = (
        skew_join(query_terms, frequencies, "term", "left")
        .groupBy("search_text", "wanted")
        .agg(F.min(struct("companies", "term"))["term"].alias("term"))
        .checkpoint()
    )
    filter_terms = [
        row.term for row in probes.select("term").distinct().take(MAX_FILTER_TERMS + 1)
    ]
    if len(filter_terms) <= MAX_FILTER_TERMS:
        postings = postings.filter(col("term").isin(filter_terms))

    matched_words = F.filter(
        "words", lambda _, index: array_contains("wanted", get("terms", index))
    )
    return (
        skew_join(postings, probes, "term")
        .filter(size(array_except("wanted", "terms")) == 0)
        .select(
            "search_text", "uen", "company_name", matched_words.alias("matched_words")
        )
    )


def with_terms(df: DataFrame, column: str) -> DataFrame:
    """Add the distinct ``words`` of a text column, in order, and their stemmed ``terms``.

    Input rows must be distinct, and rows with no terms are dropped. Each word in the vocabulary is stemmed only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tokens = df.select("*", posexplode(_tokenize(col(column))).alias("place", "word"))
    stems = with_stems(tokens.select("word").distinct()).checkpoint()
    return (
        skew_join(tokens, stems, "word")
        .groupBy(*df.columns)
        .agg(sort_array(collect_list(struct("place", "word", "stem"))).alias("found"))
        .select(
            *df.columns,
            col("found.word").alias("words"),
            col("found.stem").alias("terms"),
        )
    )


def _tokenize(text: Column) -> Column:
    return array_except(regexp_extract_all(lower(text), lit(WORD), 0), lit(STOP_WORDS))
