"""Deduplicate multi-line blocks across the corpus, such as shared menus, footers and quoted passages.

1. Split each text with content-defined chunking: compute a rolling hash over its line hashes and end a *chunk* at each
   local minimum. A boundary depends only on nearby lines, so a block is split the same way wherever it appears, and
   inserting a line shifts only the adjacent boundaries.
2. Count the chunks by hash. For repeated hashes, fetch the chunk text, compare it byte by byte, and remove all but the
   first occurrence.
3. Blocks rarely align with chunk boundaries, so deduplicate the remaining lines the same way using two-line sliding
   windows. This removes block edges, as well as blocks too short to contain a whole chunk.

A single repeated line, such as "Thanks.", is never removed on its own. Blank lines do not count towards chunk or window
lengths: those inside a block are removed with it, and those around it are kept. Only built-in expressions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    crc32,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firmweave.llm.staging import checkpoint_and_free_shuffles
from firmweave.operators.skew import skew_join

# The rolling hash is a polynomial in the hashes of this many lines, modulo a Mersenne prime.
ROLLING_LINES = 2
ROLLING_BASE = 1_000_003
ROLLING_MODULUS = 2**31 - 1

TEXT_KEY = ["doc_id", "text_crc"]


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate multi-line chunks removed, along with removal counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_chunks(documents.select("doc_id", "text"))


def remove_repeated_chunks(documents: DataFrame, window_lines: int = 2) -> DataFrame:
    """Remove blocks of lines that already occur under a smaller ``doc_id`` or start earlier in the same text.

    Returns every input row with its deduplicated ``text``, plus ``n_lines``, ``n_removed_lines``, ``n_removed_chunks``
    and ``n_edge_lines`` (removed lines outside any duplicate chunk). Existing columns with these names are overwritten;
    all other columns pass through. Overlapping or adjacent chunks count as one.

    A null text stays null and has zero lines. Each text is chunked within a single row, however long it is. Rows with
    a null ``doc_id`` are excluded from matching and keep their text. Duplicate rows all get the same result, and
    different texts with the same id are ordered by checksum. Empty input returns no rows.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        window_lines: Number of non-blank lines per window, which is also the minimum block length to remove.
    """
    if window_lines < 1:
        raise ValueError(f"window_lines must be positive, not {window_lines}")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", crc32("text").alias("text_crc"), split("text", "\n").alias("lines")
    )

    chunks = checkpoint_and_free_shuffles(chunk_lines(texts, window_lines))
    duplicate_chunks = checkpoint_and_free_shuffles(
        find_duplicate_spans(chunks.drop("windows").dropna(), texts)
    )

    # A window inside a removed chunk cannot be a first occurrence, so it is safe to skip.
    is_retained = col("is_repeated").isNull()
    candidate_windows = chunks.join(
        duplicate_chunks.withColumn("is_repeated", lit(True)),
        [*TEXT_KEY, "start", "end"],
        "left",
    ).select(
        *TEXT_KEY,
        inline(
            F.filter(
                "windows", lambda window: is_retained | (window["end"] > col("end"))
            )
        ),
    )
    duplicate_spans = (
        duplicate_chunks.withColumn("chunk_lines", col("end") - col("start"))
        .union(
            find_duplicate_spans(candidate_windows, texts).withColumn(
                "chunk_lines", lit(0)
            )
        )
        .groupBy(*TEXT_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            F.sum("chunk_lines"),
        )
        .toDF(*TEXT_KEY, "spans", "chunk_lines")
    )

    # Merge overlapping and adjacent spans. No span is strictly nested in another, so a merged interval extends from a
    # span preceded by a gap to the next span followed by one.
    last_idx = array_size("spans") - 1
    start_spans = F.filter(
        "spans", lambda span, i: (i == 0) | (get("spans", i - 1)["end"] < span["start"])
    )
    end_spans = F.filter(
        "spans",
        lambda span, i: (i == last_idx) | (span["end"] < get("spans", i + 1)["start"]),
    )
    merged = zip_with(
        start_spans, end_spans, lambda first, last: first.withField("end", last["end"])
    )
    removals = checkpoint_and_free_shuffles(
        duplicate_spans.select(*TEXT_KEY, merged.alias("removed"), "chunk_lines")
    )

    # Wrap the input row in a struct to avoid name collisions with the intermediate columns.
    with_removals = (
        documents.select(
            "doc_id", crc32("text").alias("text_crc"), struct("*").alias("document")
        )
        .join(removals, TEXT_KEY, "left")
        .withColumns(
            {
                "lines": split("document.text", "\n"),
                "removed": coalesce("removed", array()),
            }
        )
    )
    retained_slices = zip_with(
        array_prepend("removed.end", 0),
        array_append("removed.start", array_size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    n_removed_lines = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    result = (
        col("document")
        .withField("text", array_join(flatten(retained_slices), "\n"))
        .withField("n_lines", coalesce(array_size("lines"), lit(0)).cast("bigint"))
        .withField("n_removed_lines", n_removed_lines.cast("bigint"))
        .withField("n_removed_chunks", array_size("removed").cast("bigint"))
        .withField("n_edge_lines", n_removed_lines - coalesce("chunk_lines", lit(0)))
    )
    return with_removals.select(result.alias("result")).select("result.*")


def chunk_lines(texts: DataFrame, window_lines: int = 2) -> DataFrame:
    """Split ``lines`` into one row per chunk, with the text key, ``start``, exclusive ``end`` and content ``hash``.

    The hash is null for chunks shorter than a window. ``windows`` lists the sliding windows that start in the chunk,
    each with its own ``start``, ``end`` and ``hash``.
    """
    n_lines = array_size("numbers")

    def hash_line(line_number: Column) -> Column:
        return pmod(xxhash64(get("lines", line_number)), lit(ROLLING_MODULUS))

    def rolling_hash(_: Column, idx: Column) -> Column:
        value = lit(0)
        for lag in reversed(range(ROLLING_LINES)):
            value = (
                value * ROLLING_BASE + coalesce(get("line_hashes", idx - lag), lit(0))
            ) % ROLLING_MODULUS
        return value

    def detect_boundary(value: Column, idx: Column) -> Column:
        is_local_min = (value < get("rolling", idx - 1)) & (
            value <= get("rolling", idx + 1)
        )
        return when(is_local_min | (idx == n_lines - 1), idx + 1)

    def build_span(first: Column, stop: Column) -> Column:
        """Build the span covering the non-blank lines from index ``first`` to ``stop`` (exclusive)."""
        start = get("numbers", first)
        end = get("numbers", stop - 1) + 1
        content_hash = when(
            stop - first >= window_lines, xxhash64(_span_text(start, end))
        )
        return struct(
            start.alias("start"), end.alias("end"), content_hash.alias("hash")
        )

    def build_chunk(stop: Column, idx: Column) -> Column:
        first = coalesce(get("cuts", idx - 1), lit(0))
        last_start = least(stop - 1, n_lines - window_lines)
        windows = transform(
            sequence(first, last_start),
            lambda start: build_span(start, start + window_lines),
        )
        return build_span(first, stop).withField(
            "windows", when(first <= last_start, windows)
        )

    non_blank_indices = array_compact(
        transform("lines", lambda line, i: when(line.rlike(r"\S"), i))
    )
    return (
        texts.withColumn("numbers", non_blank_indices)
        .withColumn("line_hashes", transform("numbers", hash_line))
        .withColumn("rolling", transform("line_hashes", rolling_hash))
        .withColumn("cuts", array_compact(transform("rolling", detect_boundary)))
        .select(*TEXT_KEY, inline(transform("cuts", build_chunk)))
    )


def find_duplicate_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text key, ``start`` and ``end`` of each distinct span that exactly duplicates an earlier one.

    The counting stage uses only hashes and positions. Text is fetched only for spans with a repeated hash.
    """
    duplicate_hashes = (
        spans.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidate_spans = (
        skew_join(spans, duplicate_hashes, "hash")
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    with_content = transform(
        "spans",
        lambda span: span.withField("content", _span_text(span["start"], span["end"])),
    )
    candidates = checkpoint_and_free_shuffles(
        texts.join(candidate_spans, TEXT_KEY).select(*TEXT_KEY, inline(with_content))
    )

    # Group and join on the content itself so that hash collisions cannot cause false positives.
    position = struct(*TEXT_KEY, "start")
    first_occurrences = candidates.groupBy("content").agg(
        F.min(position).alias("first_place")
    )
    duplicates = skew_join(candidates, first_occurrences, "content").filter(
        position > col("first_place")
    )
    return duplicates.select(*TEXT_KEY, "start", "end").distinct()


def _span_text(start: Column, end: Column) -> Column:
    return array_join(F.slice("lines", start + 1, end - start), "\n")
