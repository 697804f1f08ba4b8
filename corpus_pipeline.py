"""Turn raw documents into packed training batches: filter, deduplicate, decontaminate and pack.

Each stage processes the full output of the previous stage, and is written as Parquet before the next one reads it. A
lost executor therefore costs part of one stage at most, and every stage's output can be inspected afterwards.

Line deduplication removes exactly the content that near duplicates share, as well as benchmark fragments that several
documents quote. The next two stages therefore check both a row's remaining text and its original text.

In every stage, empty input gives empty output, texts are never truncated, and extra columns pass through regardless
of their names. Duplicate rows are treated identically until near deduplication keeps one of them.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///runs/1
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    split,
    struct,
    transform,
)

from firmweave.llm.decontamination import find_benchmark_items
from firmweave.llm.line_dedup import remove_repeated_chunks
from firmweave.llm.near_dedup import drop_near_duplicates, text_digest
from firmweave.llm.packing import count_tokens, pack_into_batches
from firmweave.llm.quality_rules import MIN_WORDS, apply_quality_rules
from firmweave.llm.staging import checkpoint_and_free_shuffles
from firmweave.settings import default_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the base rules and those calibrated on ``labels``. Null and empty texts are dropped."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = apply_quality_rules(docs, labels).filter(~col("kept"))
    same_id = col("docs.doc_id").eqNullSafe(col("rejected.doc_id"))
    same_text = crc32(coalesce("docs.text", lit(""))) == col("rejected.text_crc")
    return docs.alias("docs").join(
        rejected.alias("rejected"), same_id & same_text, "left_anti"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars``. Null and empty texts are unchanged.

    A row is dropped if the removal leaves it below the quality rules' minimum word count.
    """
    deduplicated = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    return deduplicated.filter((col("n_removed_lines") == 0) | has_min_words).select(
        *[
            updated_columns.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs,
        threshold=0.8,
        shingle_words=5,
        former_texts=get_original_texts(spark, docs, sf_dir),
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose current or original text contains an exact or near match of a ``benchmark`` item.

    Null and empty texts are kept.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    originals = get_original_texts(spark, docs, sf_dir)
    checksum_lookup = originals.select(
        "doc_id", crc32("text").alias("text_crc"), "row_crc"
    )
    leaks = (
        find_benchmark_items(
            docs.select("doc_id", "text").union(originals.select("doc_id", "text")),
            benchmark,
        )
        .join(checksum_lookup, ["doc_id", "text_crc"], "left")
        .select(
            "doc_id",
            explode(array_compact(array("text_crc", "row_crc"))).alias("text_crc"),
        )
        .distinct()
    )
    same_id = col("docs.doc_id").eqNullSafe(col("leaks.doc_id"))
    same_text = crc32("docs.text") == col("leaks.text_crc")
    return docs.alias("docs").join(
        leaks.alias("leaks"), same_id & same_text, "left_anti"
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch and slot to every sequence of every row. A null or empty text becomes a single end token."""
    return pack_into_batches(count_tokens(docs))


def get_original_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``row_crc``, ``row_digest`` and the original ``text`` for each row that had lines removed.

    The original is the longer text in ``documents`` that has the same id and contains all the row's lines. Rows with
    a null id have no match.
    """
    source = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    current = docs.select(
        "doc_id", crc32("text"), text_digest(), octet_length("text"), line_hashes
    )
    current = current.toDF(
        "doc_id", "row_crc", "row_digest", "row_bytes", "row_lines"
    ).distinct()
    has_all_lines = array_size(array_except("row_lines", line_hashes)) == 0
    originals = source.join(current, "doc_id").filter(
        (octet_length("text") > col("row_bytes")) & has_all_lines
    )
    return checkpoint_and_free_shuffles(
        originals.select("doc_id", "row_crc", "row_digest", "text")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each as ``<name>.parquet``, and return the batch assignments."""
    output_dir = output_dir or default_output_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training batches."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the output of every stage")
    arguments = parser.parse_args()
    with SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as session:
        run(session, arguments.data_dir, arguments.output_dir)
