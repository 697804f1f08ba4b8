"""Similarity joins on company names, with full recall and without an all-pairs comparison.

The *score* of two names is 200 times the length of their longest common subsequence (LCS), divided by the sum of their
lengths and rounded half to even.

Align two names on their LCS. Each column of the alignment holds either a shared character or a *skip*, a character
that only one name has. A high score allows only a few skips, so split the alignment into more chunks than that. Some
chunk ``i`` then contains no skips and has exactly ``i`` skips before it. Given how many of those ``i`` each name
contributes, the chunk's position in both names is known.

Each distinct name therefore emits one *signature* (blocking key) per split of the skips: the two counts and the
substring at that position. Names that meet the score threshold always share a signature, so shuffling by signature
co-locates every such pair.

A late chunk often falls in a word like "trading", which unrelated names share. A large search therefore samples its
signatures and splits the hot ones by a *prefix* (``head`` in column names and some identifiers): the first few shared
characters, in every variant that a name's own skips allow. Hotter signatures get longer prefixes, which avoids
quadratic growth. Prefixes are generated after the shuffle, so a name is shuffled once per signature however many
prefixes it has. Heavily skewed signatures are also split into tiles, and each task scores the candidate pairs it
receives. Neither optimization changes the result.

A *long* name, one that allows twenty skips of its own, would have up to thousands of signatures, and nearly any two
such names share some by chance. Long names are instead compared with each other once, under a single shared signature.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    instr,
    least,
    levenshtein,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    rint,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substr,
    substring,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from firmweave.functions.text import WORD, pad_words, trigrams
from firmweave.operators.skew import MAX_BROADCAST_KEYS, skew_join
from firmweave.plans.cleaning import clean_name, normalize_name
from firmweave.settings import DEFAULTS, Settings, ensure_checkpoint_dir
from firmweave.sources import schemas
from firmweave.sources.versions import get_table_path

MIN_NAME_LENGTH = 3
# Maximum rows per side that a task compares under one key.
MAX_ROWS_PER_TILE = 16_384
SAMPLED_ROWS_PER_TILE = 32
# Row weights for sizing tiles. Long names are expensive to compare, while prefixes prune most pairs in a tile.
LONG_WEIGHT, HEADED_WEIGHT = 4.0, 1 / 16
# A name is long if it may have this many skips of its own.
LONG_NAME_SKIPS = 20
# Target task sizes: names for signature generation, and rows (after prefix expansion) for sorting and searching.
NAMES_PER_TASK = 5000
ROWS_PER_TASK = 1_500_000
# A task searches its sorted rows in buckets of about this size.
BUCKET_BYTES = 8 << 20
MAX_TASK_WAVES = 16
ROWS_PER_NAME = 40
# Below this many names, no signature is hot enough to benefit from prefixes.
MIN_NAMES_FOR_HEADS = 50_000
MAX_PREFIX_LENGTH = 7
HEAD_SAMPLE_SHARE = 0.01
# Prefix cost model: a shuffled row costs as much as PAIRS_PER_ROW comparisons, and two unrelated names match at a
# given position with probability 1 / EFFECTIVE_ALPHABET_SIZE.
PAIRS_PER_ROW = 150
EFFECTIVE_ALPHABET_SIZE = 14

# Code points are binned by their low five bits, so the letters a to z never collide.
LETTER_CLASSES = 32
LETTER_COUNT_BITS = 4
# A row's candidates are scanned in ranges that grow by this factor; each range must beat the best score so far.
FIRST_STRETCH, STRETCH_GROWTH = 16, 4
# These bound a task's working memory and keep it in the CPU cache.
CELLS_PER_BATCH = 1 << 15
PAIRS_PER_BATCH = 1 << 16
PAIRS_PER_DP_TABLE = 2048

NAME_INDEX_SCHEMA = "name string, rank bigint, signature bigint, skips int, own int"
# Bump whenever signature generation changes, since stored signatures will no longer match new ones.
NAME_INDEX_VERSION = 2


class SignatureScheme(NamedTuple):
    """Chunk ``width`` and maximum ``skips`` for approximate signatures, which may miss pairs."""

    width: int
    skips: int


class SearchConfig(NamedTuple):
    """Match criteria for a search, and whether its signatures guarantee full recall."""

    min_score: int
    lower_ranks_only: bool
    best_only: bool
    complete: bool = True


# Most similar names differ by a typo or two near the start, or only in their suffixes.
APPROXIMATE_SCHEME = SignatureScheme(width=4, skips=3)


# Pairs of similar names among the records


def similar_name_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all pairs of distinct names that meet the minimum score, for threshold tuning or match review."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    names = raw.select(
        normalize_name(clean_name(col("company_name"))).alias("name")
    ).distinct()
    return find_similar_names(names, settings.min_name_score)


def approx_name_pairs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scheme: SignatureScheme = APPROXIMATE_SCHEME,
) -> DataFrame:
    """Return nearly all similar name pairs with exact scores, for inputs too large for the complete search."""
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    names = raw.select(
        normalize_name(clean_name(col("company_name"))).alias("name")
    ).distinct()
    return find_similar_names_approx(names, settings.min_name_score, scheme)


def edit_distance_name_pairs(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Return name pairs within a small edit distance (likely misspellings), with their record counts.

    An edit adds at most one skip per name, so these pairs also meet that score and need a subset of its signatures.
    """
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    names = raw.groupBy(
        normalize_name(clean_name(col("company_name"))).alias("name")
    ).count()
    names, name_count = _filter_and_repartition_names(names)

    own, other = col("own"), col("other")
    within_skip_limit = 100 * greatest(own, other) <= (100 - min_percent) * (
        F.length("name") + greatest(own, other) - own
    )
    max_length = greatest(F.length("name_a"), F.length("name_b"))
    pairs = (
        _score_candidate_pairs(
            _generate_signatures(names, min_percent).filter(within_skip_limit),
            name_count,
            min_percent,
        )
        .select("name_a", "name_b", levenshtein("name_a", "name_b").alias("distance"))
        .filter(100 * col("distance") <= (100 - min_percent) * max_length)
        .withColumn("similarity", 1 - col("distance") / max_length)
        .checkpoint()
    )

    # There may be far more pairs than Spark estimates. As the left side of outer joins they are never broadcast.
    with_counts = skew_join(pairs, names.toDF("name_a", "records_a"), "name_a", "left")
    with_counts = skew_join(
        with_counts, names.toDF("name_b", "records_b"), "name_b", "left"
    )
    return with_counts.select(
        "name_a", "name_b", "distance", "similarity", "records_a", "records_b"
    )


def find_similar_names(
    names: DataFrame, min_score: int, tile_rows: int = MAX_ROWS_PER_TILE
) -> DataFrame:
    """Return each pair of distinct names that meets ``min_score``, as ``name_a`` < ``name_b`` with its ``score``."""
    names, name_count = _filter_and_repartition_names(names)
    return _score_candidate_pairs(
        _generate_signatures(names, min_score), name_count, min_score, tile_rows
    )


def find_similar_names_approx(
    names: DataFrame, min_score: int, scheme: SignatureScheme = APPROXIMATE_SCHEME
) -> DataFrame:
    """Return the pairs from :func:`find_similar_names` that share a chunk near the start, with exact scores.

    Names vary most at the start and tend to end in common words, so a few wide leading chunks yield very few false
    candidates at a fixed number of rows per name. Names that are similar only because of a long suffix are missed.
    Whether a pair is found depends only on its two names, never on the rest of the input.
    """
    names, name_count = _filter_and_repartition_names(names)
    return _score_candidate_pairs(
        _generate_signatures(names, min_score, scheme=scheme),
        name_count,
        min_score,
        complete=False,
    )


def _score_candidate_pairs(
    signatures: DataFrame,
    name_count: int,
    min_score: int,
    tile_rows: int = MAX_ROWS_PER_TILE,
    complete: bool = True,
) -> DataFrame:
    """Return self-join pairs that meet ``min_score``. Any rank works for comparing each in one direction only."""
    ranked = _assign_self_join_sides(signatures).withColumn("rank", xxhash64("name"))
    config = SearchConfig(
        min_score, lower_ranks_only=True, best_only=False, complete=complete
    )
    return (
        _match_by_signature(_hash_signatures(ranked), name_count, config, tile_rows)
        .select(
            least("name", "partner").alias("name_a"),
            greatest("name", "partner").alias("name_b"),
            "score",
        )
        .distinct()
    )


# Best match per name, for entity resolution


def find_closest_earlier_names(
    names: DataFrame,
    min_score: int,
    digits_must_match: bool = False,
    approximate: bool = False,
    tile_rows: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Return the ``score`` and ``partner_rank`` of the best match, if any, for each distinct ``wanted`` name.

    Candidates are all names with a lower ``rank``, and ties go to the lowest rank. Tasks emit only a name's best
    match, so a large group of similar names never expands into all its pairs. With ``digits_must_match``, only names
    containing the same numbers are compared, and with ``approximate`` only those that share a chunk near the start.
    """
    names, name_count = _filter_and_repartition_names(names)
    signatures = _generate_signatures(
        names, min_score, digits_must_match, APPROXIMATE_SCHEME if approximate else None
    )
    signatures = _assign_self_join_sides(signatures).withColumn(
        "seeks", col("seeks") & col("wanted")
    )
    config = SearchConfig(
        min_score, lower_ranks_only=True, best_only=True, complete=not approximate
    )
    return _match_by_signature(
        _hash_signatures(signatures), name_count, config, tile_rows
    )


def find_closest_names(
    names: DataFrame,
    known_names: DataFrame,
    min_score: int,
    digits_must_match: bool = False,
    tile_rows: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Like :func:`find_closest_earlier_names`, but match against all ``known_names``, including exact matches."""
    left = names.withColumn("is_left", lit(True))
    right = known_names.withColumn("is_left", lit(False))
    combined, name_count = _filter_and_repartition_names(
        right.unionByName(left, allowMissingColumns=True)
    )
    signatures = _generate_signatures(
        combined, min_score, digits_must_match
    ).withColumn("seeks", col("is_left"))
    return _match_by_signature(
        _hash_signatures(signatures),
        name_count,
        SearchConfig(min_score, lower_ranks_only=False, best_only=True),
        tile_rows,
    )


# Searching a stored signature index


def index_names(names: DataFrame, settings: Settings) -> DataFrame:
    """Index each distinct ``name`` and its ``rank`` under every signature that a similar name would probe."""
    signatures = _index_signatures(_cluster_by_length_and_suffix(names), settings)
    side_columns = {"is_left": col("own") > col("other"), "seeks": lit(False)}
    return _hash_signatures(signatures.withColumns(side_columns)).drop(*side_columns)


def build_probe_signatures(names: DataFrame, settings: Settings) -> DataFrame:
    """Return every ``signature`` that the names use to look up candidates in an index."""
    return _hash_signatures(
        _assign_self_join_sides(_index_signatures(names, settings))
    ).select("signature")


def find_closest_indexed_names(
    names: DataFrame, index: DataFrame, settings: Settings
) -> DataFrame:
    """Like :func:`find_closest_earlier_names`, with extra candidates from an index built with the same settings.

    The index need not contain the input names, and indexed names are never compared with each other. Unless there are
    too many probe signatures to broadcast, only the index rows that match one of them are shuffled.
    """
    names, name_count = _filter_and_repartition_names(names)
    probes = _hash_signatures(
        _assign_self_join_sides(_index_signatures(names, settings))
    )
    probe_signatures = probes.select("signature").distinct().checkpoint()
    if probe_signatures.count() <= MAX_BROADCAST_KEYS:
        index = index.join(broadcast(probe_signatures), "signature", "left_semi")
    candidates = index.withColumns(
        {"is_left": 2 * col("own") > col("skips"), "seeks": lit(False)}
    )
    name_count += candidates.agg(approx_count_distinct("rank")).first()[0]
    complete = not settings.approximate_names
    config = SearchConfig(
        settings.min_name_score,
        lower_ranks_only=True,
        best_only=True,
        complete=complete,
    )
    return _match_by_signature(
        probes.unionByName(candidates), name_count, config, MAX_ROWS_PER_TILE
    )


def _index_signatures(names: DataFrame, settings: Settings) -> DataFrame:
    scheme = APPROXIMATE_SCHEME if settings.approximate_names else None
    return _generate_signatures(
        names, settings.min_name_score, settings.name_digits_must_match, scheme
    )


# Signature generation and shuffle


def _filter_and_repartition_names(names: DataFrame) -> tuple[DataFrame, int]:
    """Drop names too short to compare, repartition the rest for the search, and return them with their count."""
    ensure_checkpoint_dir(names.sparkSession)
    # Filtering after the checkpoint keeps Spark from normalizing each name a second time for the filter.
    names = names.checkpoint().filter(F.length("name") >= MIN_NAME_LENGTH)
    name_count = names.count()
    return (
        _cluster_by_length_and_suffix(
            names.repartition(
                _choose_partition_count(names.sparkSession, name_count), "name"
            )
        ),
        name_count,
    )


def _cluster_by_length_and_suffix(names: DataFrame) -> DataFrame:
    """Sort partitions by name length and suffix, so rows that share late signatures compress better."""
    return names.sortWithinPartitions(F.length("name"), reverse("name"))


def _choose_partition_count(spark: SparkSession, name_count: int) -> int:
    """Choose a multiple of the core count that keeps tasks small. It is capped, so huge searches get larger tasks."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores * (1 + name_count // (cores * NAMES_PER_TASK))
    return min(
        num_partitions,
        max(
            MAX_TASK_WAVES * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def _skip_costs(min_score: int) -> tuple[int, int, int]:
    """Return the cost of a skip in this name, the cost of one in the other name, and the budget per character.

    This is ``200 * (length - own) / (2 * length - own + other) >= min_score - 1/2``, rearranged to use integers.
    """
    other_cost = 2 * min_score - 1
    return 400 - other_cost, other_cost, 400 - 2 * other_cost


def _chunk_width(min_score: int) -> int:
    """Return the largest chunk width that still yields more chunks than skips."""
    own_cost, _, budget = _skip_costs(min_score)
    return own_cost // budget


def _long_name_threshold(min_score: int) -> int:
    """Return the minimum length at which a name counts as long."""
    own_cost, _, budget = _skip_costs(min_score)
    return math.ceil(LONG_NAME_SKIPS * own_cost / budget)


def _generate_signatures(
    names: DataFrame,
    min_score: int,
    digits_must_match: bool = False,
    scheme: SignatureScheme | None = None,
) -> DataFrame:
    """Explode each name into one row per combination of ``own`` and ``other`` skips, with the corresponding ``chunk``.

    In a complete search, a long name gets a row with no skips and an empty chunk. It gets the regular rows only if it
    could match a name that isn't long.
    """
    own_cost, other_cost, budget = _skip_costs(min_score)
    own, other = col("own"), col("other")
    max_own = (budget * F.length("name") / own_cost).cast("int")
    max_other = ((budget * F.length("name") - own_cost * own) / other_cost).cast("int")
    min_own, width = lit(0), _chunk_width(min_score)
    if scheme:
        max_own = least(max_own, lit(scheme.skips))
        max_other = least(max_other, scheme.skips - own)
        width = scheme.width
    else:
        # Until chunks are extracted, own = -1 is a sentinel for the signature that all long names share.
        min_own = when(
            F.length("name") >= _long_name_threshold(min_score), -1
        ).otherwise(0)
        max_own = when(
            F.length("name") - max_own >= _long_name_threshold(min_score), -1
        ).otherwise(max_own)
        max_other = when(own < 0, 0).otherwise(max_other)

    chunk = when(own < 0, "").otherwise(
        substring("name", width * (own + other) - other + 1, width)
    )
    signatures = (
        names.withColumn(
            "digits",
            (
                regexp_extract_all("name", lit("[0-9]+"), 0)
                if digits_must_match
                else lit(None)
            ),
        )
        .withColumn("own", explode(sequence(min_own, max_own)))
        .withColumn("other", explode(sequence(lit(0), max_other)))
        .withColumns({"chunk": chunk, "own": greatest(own, lit(0))})
    )
    return signatures.filter(col("chunk") != "") if scheme else signatures


def _assign_self_join_sides(signatures: DataFrame) -> DataFrame:
    """Assign sides for a self-join: the name with more skips goes on the left, and either side may probe.

    When the skip counts are equal, each name appears on both sides and probes only from the left.
    """
    own, other = col("own"), col("other")
    sides = when(own == other, lit([True, False])).otherwise(array(own > other))
    return signatures.withColumn("is_left", explode(sides)).withColumn(
        "seeks", col("is_left") | (own != other)
    )


def _hash_signatures(signatures: DataFrame) -> DataFrame:
    """Hash each row's skip counts, chunk and digits into a ``signature`` join key that is the same on both sides."""
    own = col("own")
    other = col("other")
    is_left = col("is_left")
    return signatures.select(
        xxhash64(
            own + other, when(is_left, own).otherwise(other), "chunk", "digits"
        ).alias("signature"),
        (own + other).alias("skips"),
        "own",
        "is_left",
        "seeks",
        "name",
        "rank",
    )


def _match_by_signature(
    signatures: DataFrame, name_count: int, config: SearchConfig, tile_rows: int
) -> DataFrame:
    """Match each probe row (``seeks`` is true) against the opposite side's rows with the same signature."""
    is_long = (col("skips") == 0) & (
        F.length("name") >= _long_name_threshold(config.min_score)
    )
    weight_input = signatures
    weight = when(is_long & lit(config.complete), LONG_WEIGHT).otherwise(1.0)
    max_prefix_length = extra_rows = 0
    if config.complete and name_count >= MIN_NAMES_FOR_HEADS:
        # Hot keys are broadcast, so keep only the largest. The others get no prefixes and are tiled like any other key.
        hot_keys = _choose_prefix_lengths(signatures, _chunk_width(config.min_score))
        hot_keys = (
            hot_keys.orderBy(desc("further_rows"), "signature")
            .limit(MAX_BROADCAST_KEYS)
            .checkpoint()
        )
        max_prefix_length, extra_rows = (
            hot_keys.agg(F.max("head_length"), F.sum("further_rows")).fillna(0).first()
        )
        hot_keys = hot_keys.drop("further_rows")
        weight_input = signatures.join(broadcast(hot_keys), "signature", "left")
        weight = when(col("head_length").isNotNull(), HEADED_WEIGHT).otherwise(weight)

    partition_key = col("signature")
    if (
        name_count > tile_rows
        and (grids := _find_skewed_keys(weight_input, "signature", tile_rows, weight))
        is not None
    ):
        signatures = _replicate_to_tiles(
            signatures, grids, "signature", col("is_left"), "name"
        )
        partition_key = xxhash64("signature", "tile")

    cores = signatures.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * (
        1 + (name_count * ROWS_PER_NAME + extra_rows) // (cores * ROWS_PER_TASK)
    )
    partitioned = signatures.repartition(num_partitions, partition_key)
    partitioned = (
        _add_signature_prefixes(partitioned, hot_keys, max_prefix_length)
        if max_prefix_length
        else partitioned
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(batches):
            yield from _search_bucket(bucket, config)

    rank_type = dict(signatures.dtypes)["rank"]
    matches = (
        partitioned.select(
            partition_key.alias("signature"),
            "skips",
            "is_left",
            "seeks",
            "name",
            "rank",
        )
        .sortWithinPartitions("signature")
        .mapInArrow(
            search_buckets,
            f"name string, partner string, partner_rank {rank_type}, score int",
        )
    )
    if not config.best_only:
        return matches
    return matches.groupBy("name").agg(
        F.max("score").alias("score"),
        min_by("partner_rank", struct(-col("score"), "partner_rank")).alias(
            "partner_rank"
        ),
    )


def _choose_prefix_lengths(signatures: DataFrame, width: int) -> DataFrame:
    """Estimate from a sample the cheapest ``head_length`` and its ``further_rows`` for each signature worth splitting.

    A shared prefix cannot extend past the signature's chunk, since skip counts are known only up to there. With no
    skips, the chunk is already a prefix.
    """
    is_left = col("is_left")
    own = col("own")
    skips = col("skips")
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    signature_stats = (
        signatures.filter(skips > 0)
        .sample(HEAD_SAMPLE_SHARE, seed=1)
        .withColumn("left_skips", when(is_left, own).otherwise(skips - own))
        .groupBy("signature", "skips", "left_skips", substring("name", 1, 4))
        .agg(
            *[count_if(on_side) / HEAD_SAMPLE_SHARE for on_side in (is_left, ~is_left)]
        )
        .toDF("signature", "skips", "left_skips", "opening", "left_rows", "right_rows")
        .groupBy("signature", "skips", "left_skips")
        .agg(F.sum(left_rows), F.sum(right_rows), F.sum(left_rows * right_rows))
        .toDF(
            "signature", "skips", "left_skips", "left_rows", "right_rows", "alike_pairs"
        )
    )
    options = []
    left_fanout = lit(1.0)
    right_fanout = lit(1.0)
    for length in range(MAX_PREFIX_LENGTH + 1):
        extra_rows = ceil(
            left_rows * (left_fanout - 1) + right_rows * (right_fanout - 1)
        ).alias("further_rows")
        cost = _head_cost(length, left_fanout, right_fanout).alias("cost")
        option = struct(cost, lit(length).alias("head_length"), extra_rows)
        options.append(when(width * (skips + 1) - skips >= length, option))
        left_fanout *= (col("left_skips") + length + 1) / (length + 1)
        right_fanout *= (skips - col("left_skips") + length + 1) / (length + 1)
    cheapest = signature_stats.select(
        "signature", inline(array(array_min(array(*options))))
    )
    return cheapest.filter(col("head_length") > 0).drop("cost")


def _head_cost(length: int, left_fanout: Column, right_fanout: Column) -> Column:
    """Estimate a signature's cost in pairs, given prefixes per row. Names with the same start share all prefixes."""
    left_rows = col("left_rows") * left_fanout
    right_rows = col("right_rows") * right_fanout
    same_prefix_pairs = (
        col("alike_pairs") * least(left_fanout, right_fanout) if length else 0
    )
    return (
        PAIRS_PER_ROW * (left_rows + right_rows)
        + left_rows * right_rows / EFFECTIVE_ALPHABET_SIZE**length
        + same_prefix_pairs
    )


def _add_signature_prefixes(
    signatures: DataFrame, hot_keys: DataFrame, longest: int
) -> DataFrame:
    """Explode each hot-key row by prefix and hash the prefix into its signature. Short names are right-padded.

    This does not trigger a shuffle.
    """
    remaining = col("to_take")
    position = col("place")
    letter = substring("opening", "place", 1)
    expanded = signatures.join(
        broadcast(hot_keys.withColumnRenamed("head_length", "to_take")),
        "signature",
        "left",
    )
    expanded = expanded.withColumn("opening", rpad("name", col("own") + remaining, " "))
    for _ in range(longest):
        positions = when(
            remaining > 0, sequence(lit(1), F.length("opening") - remaining + 1)
        )
        expanded = (
            expanded.withColumn("place", explode_outer(positions))
            # Use only the first occurrence of each letter to avoid duplicate prefixes.
            .filter(
                position.isNull() | (instr("opening", letter) == position)
            ).withColumns(
                {
                    "signature": xxhash64("signature", letter),
                    "opening": substr("opening", position + 1),
                    "to_take": remaining - 1,
                }
            )
        )
    return expanded.select(*signatures.columns)


def _find_skewed_keys(
    df: DataFrame, key: str, tile_rows: int, weight: Column | float = 1.0
) -> DataFrame | None:
    """Return grid dimensions for keys whose weighted row count exceeds ``tile_rows`` on a side, or None if none do."""
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_TILE / tile_rows)
    grid_rows, grid_columns = (
        greatest(
            ceil(F.sum(when(on_side, weight)) / (sample_fraction * tile_rows)), lit(1)
        ).cast("int")
        for on_side in (col("is_left"), ~col("is_left"))
    )
    ensure_checkpoint_dir(df.sparkSession)
    grids = (
        df.sample(sample_fraction, seed=0)
        .groupBy(key)
        .agg(grid_rows.alias("grid_lines"), grid_columns.alias("grid_columns"))
        .filter((col("grid_lines") > 1) | (col("grid_columns") > 1))
        .checkpoint()
    )
    return None if grids.isEmpty() else grids


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, key: str, is_left: Column, row_id: str
) -> DataFrame:
    """Replicate each left record to every ``tile`` in one row of its key's grid, and each right record to one column.

    Each left-right pair then lands in exactly one tile. Grids are few, since each covers at least a full tile.
    """
    grid_rows = coalesce("grid_lines", lit(1))
    grid_columns = coalesce("grid_columns", lit(1))
    row_index = when(is_left, pmod(xxhash64(row_id), grid_rows)).otherwise(col("copy"))
    column_index = when(is_left, col("copy")).otherwise(
        pmod(xxhash64(row_id), grid_columns)
    )
    return (
        df.join(broadcast(grids), key, "left")
        .withColumn(
            "copy",
            explode(
                sequence(lit(0), when(is_left, grid_columns).otherwise(grid_rows) - 1)
            ),
        )
        .select(*df.columns, (row_index * grid_columns + column_index).alias("tile"))
    )


# Scoring inside a task


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup signature-sorted batches into buckets, splitting at the first signature boundary past ``BUCKET_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffered_bytes >= BUCKET_BYTES:
            split_index = np.searchsorted(
                batch["signature"].to_numpy(),
                buffer[-1]["signature"][-1].as_py(),
                "right",
            )
            if split_index < len(batch):
                yield pa.concat_batches([*buffer, batch[:split_index]])
                buffer = []
                buffered_bytes = 0
                batch = batch[split_index:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _search_bucket(
    bucket: pa.RecordBatch, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each probe row's matches that meet the minimum score, or only the best, breaking ties by lowest rank.

    Most rows that share a signature are dissimilar. Two letter-count bounds prune them in a few nanoseconds per pair,
    a fraction of the cost of a join condition, so the LCS is computed for only a few pairs.
    """
    bucket, range_starts, counts = _candidate_ranges(bucket, config.lower_ranks_only)
    names = _LetterCounts(bucket["name"])
    num_rows = bucket.num_rows

    def build_match_batch(
        rows: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        match_columns = {
            "partner": bucket["name"].take(candidates),
            "partner_rank": bucket["rank"].take(candidates),
        }
        return pa.record_batch(
            {
                "name": bucket["name"].take(rows),
                **match_columns,
                "score": scores.astype(np.int32),
            }
        )

    # Pack each row's best match into one integer that orders by score, then by earliest position.
    packed_best = np.zeros(num_rows, np.int64)
    min_scores = np.full(num_rows, config.min_score, np.int32)
    # Matches with fewer skips than a row's signature allows are found by another row, so its score is capped here.
    max_scores = np.rint(
        200 * names.lengths / (2 * names.lengths + bucket["skips"].to_numpy())
    )
    start, stop = 0, FIRST_STRETCH
    while (
        probes := np.flatnonzero((counts > start) & (min_scores <= max_scores))
    ).size:
        candidate_batches = names.close_pairs(
            probes,
            range_starts[probes] + start,
            np.minimum(counts[probes], stop) - start,
            min_scores,
        )
        for rows, candidates in candidate_batches:
            rows, candidates, scores = names.reaching(
                rows, candidates, min_scores, allow_equal=not config.lower_ranks_only
            )
            if config.best_only:
                np.maximum.at(
                    packed_best, rows, scores * num_rows + num_rows - 1 - candidates
                )
            else:
                yield build_match_batch(rows, candidates, scores)
        min_scores = np.maximum(min_scores, packed_best // num_rows + 1).astype(
            np.int32
        )
        start, stop = stop, stop * STRETCH_GROWTH
    matched = np.flatnonzero(packed_best)
    yield build_match_batch(
        matched,
        num_rows - 1 - packed_best[matched] % num_rows,
        packed_best[matched] // num_rows,
    )


def _candidate_ranges(
    bucket: pa.RecordBatch, lower_ranks_only: bool
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the bucket sorted by signature, side and rank, with the start and size of each row's candidate range."""
    signature = np.unique(bucket["signature"].to_numpy(), return_inverse=True)[1]
    group = 2 * signature + np.asarray(bucket["is_left"])
    rank = pc.rank(bucket["rank"], tiebreaker="dense").to_numpy().astype(np.int64)
    num_ranks = rank.max() + 1
    order = np.argsort(group * num_ranks + rank)
    bucket = bucket.take(order)
    group = group[order]
    rank = rank[order]
    sort_keys = group * num_ranks + rank
    other_side_base = (group ^ 1) * num_ranks
    starts = np.searchsorted(sort_keys, other_side_base)
    ends = np.searchsorted(
        sort_keys,
        other_side_base + (rank if lower_ranks_only else num_ranks - 1),
        "right",
    )
    return bucket, starts, (ends - starts) * np.asarray(bucket["seeks"])


class _LetterCounts:
    """A bucket's names with their lengths and letter counts, used to prune candidate pairs.

    Two names with score ``s`` differ in at most ``(201 - 2s) / 200`` of their characters.
    """

    def __init__(self, names: pa.Array):
        encoded = names.dictionary_encode()
        self._texts = _PackedTexts(encoded.dictionary)
        self._text_of = encoded.indices.to_numpy()
        num_bins = len(encoded.dictionary) * LETTER_CLASSES
        bins = np.repeat(np.arange(0, num_bins, LETTER_CLASSES), self._texts.lengths)
        bins += self._texts.code_points & (LETTER_CLASSES - 1)
        # Capping a count only loosens the bounds. The bitmaps encode the counts in unary, in two 64-bit words.
        letter_counts = (
            np.bincount(bins, minlength=num_bins)
            .clip(max=127)
            .astype(np.int8)
            .reshape(-1, LETTER_CLASSES)
        )
        bitmaps = np.packbits(
            np.hstack(
                [letter_counts > threshold for threshold in range(LETTER_COUNT_BITS)]
            ),
            axis=1,
        ).view(np.uint64)
        self._letters, self.lengths = (
            letter_counts[self._text_of],
            self._texts.lengths[self._text_of],
        )
        self._sketch = [
            np.pad(values, (0, len(names)))
            for values in (*bitmaps[self._text_of].T, self.lengths)
        ]

    def close_pairs(
        self,
        probes: np.ndarray,
        range_starts: np.ndarray,
        counts: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the probe-candidate pairs whose bitmaps allow the minimum score, about ``PAIRS_PER_BATCH`` at a time.

        Probes with similar candidate counts are processed together, each against a window of the sorted rows.
        """
        buffer, buffered_pairs = [], 0
        widths = np.maximum(
            counts, 1.25 ** np.ceil(np.log(counts) / np.log(1.25))
        ).astype(int)
        for width in np.unique(widths):
            windows = [sliding_window_view(values, width) for values in self._sketch]
            group = np.flatnonzero(widths == width)
            for batch in np.array_split(
                group, 1 + len(group) * width // CELLS_PER_BATCH
            ):
                rows, starts = probes[batch], range_starts[batch]
                low, high, diff_budget = (window[starts] for window in windows)
                probe_low, probe_high, probe_length = (
                    values[rows, None] for values in self._sketch
                )
                diff_budget += probe_length
                diff_budget *= 201 - 2 * min_scores[rows, None]
                hamming_distance = np.bitwise_count(low ^ probe_low) + np.bitwise_count(
                    high ^ probe_high
                )
                row_index, offset = np.divmod(
                    np.flatnonzero(hamming_distance * np.int32(200) <= diff_budget),
                    width,
                )
                buffer.append(
                    np.stack([rows[row_index], starts[row_index] + offset])[
                        :, offset < counts[batch[row_index]]
                    ]
                )
                buffered_pairs += len(row_index)
                if buffered_pairs >= PAIRS_PER_BATCH:
                    yield np.hstack(buffer)
                    buffer, buffered_pairs = [], 0
        if buffer:
            yield np.hstack(buffer)

    def reaching(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        min_scores: np.ndarray,
        allow_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that meet their minimum score, with their scores."""
        total_length = self.lengths[rows] + self.lengths[candidates]
        l1_distance = np.abs(
            self._letters.take(rows, axis=0) - self._letters.take(candidates, axis=0)
        ).sum(axis=1)
        can_match = 200 * l1_distance <= (201 - 2 * min_scores[rows]) * total_length
        if not allow_equal:
            can_match &= self._text_of[rows] != self._text_of[candidates]
        rows = rows[can_match]
        candidates = candidates[can_match]
        lcs_lengths = self._texts.common_lengths(
            self._text_of[rows], self._text_of[candidates]
        )
        scores = np.rint(200 * lcs_lengths / total_length[can_match]).astype(np.int64)
        is_match = scores >= min_scores[rows]
        return rows[is_match], candidates[is_match], scores[is_match]


class _PackedTexts:
    """Strings packed into one array of compact character codes, for vectorized pairwise comparison."""

    def __init__(self, texts: pa.Array):
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
        )
        self.code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<i4")
        self.lengths = pc.utf8_length(texts).to_numpy()
        self._starts = np.cumsum(self.lengths) - self.lengths
        # Number the characters that occur from 2, reserving 0 and 1 as padding for the two sides.
        code_lookup = np.cumsum(np.bincount(self.code_points, minlength=1) > 0) + 1
        codes = code_lookup.astype(np.min_scalar_type(code_lookup[-1]))[
            self.code_points
        ]
        self._codes = np.pad(codes, (0, self.lengths.max(initial=0) + 1))

    def common_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCS length of the strings at each pair of indexes."""
        # A common prefix is part of the LCS. For branches of a retail chain, stripping it leaves little to compare.
        lcs_lengths = self._shared_openings(a, b)
        remaining_a = self.lengths[a] - lcs_lengths
        remaining_b = self.lengths[b] - lcs_lengths
        size_class = np.maximum(remaining_a, remaining_b) // 8
        for size in np.unique(size_class):
            group = np.flatnonzero(size_class == size)
            for pairs in np.array_split(
                group, math.ceil(len(group) / PAIRS_PER_DP_TABLE)
            ):
                left = self._endings(a[pairs], remaining_a[pairs], padding=0)
                lcs_lengths[pairs] += _fill_dp_table(
                    left, self._endings(b[pairs], remaining_b[pairs], padding=1)
                )
        return lcs_lengths

    def _shared_openings(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each pair of strings."""
        min_lengths = np.minimum(self.lengths[a], self.lengths[b])
        windows = sliding_window_view(self._codes, min_lengths.max(initial=0) + 1)
        mismatches = windows[self._starts[a]] != windows[self._starts[b]]
        mismatches[:, -1] = True
        return np.minimum(mismatches.argmax(axis=1), min_lengths).astype(np.int32)

    def _endings(
        self, indexes: np.ndarray, lengths: np.ndarray, padding: int
    ) -> np.ndarray:
        """Return suffixes of the given ``lengths`` as a padded matrix, one string per column."""
        starts = self._starts[indexes] + self.lengths[indexes] - lengths
        columns = sliding_window_view(self._codes, max(lengths.max(), 1))[
            starts
        ].T.copy()
        np.putmask(
            columns,
            np.arange(len(columns), dtype=lengths.dtype)[:, None] >= lengths,
            padding,
        )
        return columns


def _fill_dp_table(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the LCS length for each column of ``a`` and ``b``. DP cells on the same anti-diagonal are independent."""
    second_previous, previous, current = np.zeros(
        (3, len(a) + 1, a.shape[1]), np.min_scalar_type(len(a))
    )
    reversed_b = b[::-1].copy()
    for diagonal in range(len(a) + len(b) - 1):
        second_previous, previous, current = previous, current, second_previous
        low = max(0, diagonal - len(b) + 1)
        high = min(len(a), diagonal + 1)
        shift = len(b) - 1 - diagonal
        cells = current[low + 1 : high + 1]
        np.add(
            second_previous[low:high],
            (a[low:high] == reversed_b[low + shift : high + shift]).view(np.uint8),
            out=cells,
        )
        np.maximum(cells, previous[low:high], out=cells)
        np.maximum(cells, previous[low + 1 : high + 1], out=cells)
    return current[-1]


def name_score(left: Column, right: Column) -> Column:
    """Score the similarity of two string columns from 0 to 100; null if either is null or both are empty."""

    @arrow_udf(IntegerType())
    def lcs_length(a: pa.Array, b: pa.Array) -> pa.Array:
        texts = _PackedTexts(pc.fill_null(pa.concat_arrays([a, b]), ""))
        return pa.array(
            texts.common_lengths(np.arange(len(a)), np.arange(len(a)) + len(a))
        )

    return rint(
        try_divide(200 * lcs_length(left, right), F.length(left) + F.length(right))
    ).cast("int")


# Trigram similarity between stored companies


def trigram_similar_companies(
    spark: SparkSession,
    data_dir: str,
    min_percent: int = 70,
    tile_rows: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Return likely duplicate pairs of stored companies, by the Jaccard similarity of their name trigrams.

    Sort each name's trigrams by ascending frequency. Two sets that must share ``n`` trigrams have their two rarest
    shared ones among the first ``size - n + 2`` of either set (the prefix filter of Chaudhuri, Ganti and Kaushik,
    2006, extended to two tokens). Joining on such pairs of rare trigrams finds all similar names, while trigrams from
    words like "trading" seldom become join keys. Candidates are then verified on their full sets.
    """
    ensure_checkpoint_dir(spark)
    companies = spark.read.schema(schemas.COMPANIES).parquet(
        get_table_path(spark, data_dir, "companies")
    )

    # Names with the same words have the same trigrams, so deduplicate them before searching.
    words = regexp_extract_all(
        normalize_name(clean_name(col("company_name"))), lit(WORD), 0
    )
    company_names = companies.select(
        "uen", array_join(sort_array(array_distinct(words)), " ").alias("name")
    )
    company_names = company_names.checkpoint().filter(col("name") != "")
    names = company_names.groupBy("name").count().checkpoint()
    name_count, max_rows_per_name = names.agg(
        count("*"), coalesce(F.max("count"), lit(0))
    ).first()
    name_trigrams = _sort_trigrams_by_frequency(
        names.repartition(_choose_partition_count(spark, name_count), "name")
    ).checkpoint()

    # The overlap must cover at least min_percent of the larger set, and a higher fraction of the smaller one.
    larger = _trigram_signatures(
        name_trigrams, "a", ceil(F.size("trigrams") * min_percent / 100)
    )
    smaller = _trigram_signatures(
        name_trigrams,
        "b",
        ceil(F.size("trigrams") * 2 * min_percent / (100 + min_percent)),
    )
    a = col("a")
    b = col("b")
    a_size = col("a_size")
    b_size = col("b_size")
    min_symmetric_diff = bit_count(col("a_bits").bitwiseXOR(col("b_bits")))
    fuzzy_matches = (
        tiled_join(larger, smaller, "signature", ("a", "b"), name_count, tile_rows)
        .filter(
            min_symmetric_diff * (100 + min_percent)
            <= (a_size + b_size) * (100 - min_percent)
        )
        .filter(b_size * 100 >= a_size * min_percent)
        .filter((a_size > b_size) | ((a_size == b_size) & (a < b)))
        .select("a", "b", "a_size", "b_size")
        .distinct()
        # The explode keeps Spark from pushing this expensive predicate down into the join, ahead of the distinct.
        .withColumn(
            "shared", explode(array(F.size(array_intersect(trigrams(a), trigrams(b)))))
        )
        .select(
            "a",
            "b",
            (col("shared") / (a_size + b_size - col("shared"))).alias("similarity"),
        )
        .filter(col("similarity") >= min_percent / 100)
    )
    exact_matches = names.filter(col("count") > 1).select("name", "name", lit(1.0))

    pairs = tiled_join(
        fuzzy_matches.union(exact_matches),
        company_names.toDF("uen_a", "a"),
        "a",
        ("b", "uen_a"),
        max_rows_per_name,
        tile_rows,
    )
    pairs = tiled_join(
        pairs,
        company_names.toDF("uen_b", "b"),
        "b",
        ("uen_a", "uen_b"),
        max_rows_per_name,
        tile_rows,
    )
    return pairs.filter((a != b) | (col("uen_a") < col("uen_b"))).select(
        least("uen_a", "uen_b").alias("uen_a"),
        greatest("uen_a", "uen_b").alias("uen_b"),
        "similarity",
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name with its ``trigrams`` as integer IDs, rarest first, and a 64-bit sketch of them in ``bits``."""
    # Equivalent to exploding trigrams(name), but stays in whole-stage codegen.
    occurrences = (
        names.withColumn("padded", pad_words(col("name")))
        .withColumn("place", explode(sequence(lit(1), F.length("padded") - 2)))
        .withColumn("trigram", substring("padded", "place", 3))
        .filter(
            ~col("trigram").endswith("  ")
            & (instr("padded", col("trigram")) == col("place"))
        )
        .select("name", "trigram")
    )
    # A trigram's ID has its count in the high 32 bits and its hash in the low 32. A collision only adds candidates.
    trigram_id = shiftleft(least(count("*"), lit(1 << 30)), 32) + F.hash("trigram")
    trigram_ids = occurrences.groupBy("trigram").agg(trigram_id.alias("number"))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("number", lit(64)).cast("int")
    )
    return (
        skew_join(occurrences, trigram_ids, "trigram", "left")
        .groupBy("name")
        .agg(
            sort_array(collect_list("number")).alias("trigrams"),
            bit_or(bit).alias("bits"),
        )
    )


def _trigram_signatures(
    name_trigrams: DataFrame, side: str, min_overlap: Column
) -> DataFrame:
    """Emit one row per pair of a name's rarest trigrams, plus one per trigram when an overlap of one may suffice."""
    first_position = col("first_place")
    second_position = col("second_place")
    return (
        name_trigrams.select(
            col("name").alias(side),
            F.size("trigrams").alias(f"{side}_size"),
            col("bits").alias(f"{side}_bits"),
            (min_overlap < 2).alias("one_will_do"),
            F.slice(
                "trigrams", 1, (F.size("trigrams") - min_overlap + 2).cast("int")
            ).alias("rarest"),
        )
        .select("*", posexplode("rarest").alias("first_place", "first"))
        .select("*", posexplode("rarest").alias("second_place", "second"))
        .filter(
            (first_position < second_position)
            | (col("one_will_do") & (first_position == second_position))
        )
        .select(
            xxhash64("first", "second").alias("signature"),
            side,
            f"{side}_size",
            f"{side}_bits",
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_ids: tuple[str, str],
    largest_key: int,
    tile_rows: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles.

    ``largest_key`` is an upper bound on the rows per key. A low bound skips the skew detection pass.
    """
    sides = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    grids = (
        _find_skewed_keys(sides, key, tile_rows) if largest_key > tile_rows else None
    )
    join_keys = [key]
    if grids is not None:
        left = _replicate_to_tiles(left, grids, key, lit(True), row_ids[0])
        right = _replicate_to_tiles(right, grids, key, lit(False), row_ids[1])
        join_keys.append("tile")
        # Tiles are small but compute-heavy. Repartition explicitly so AQE doesn't coalesce many into one task.
        spark = left.sparkSession
        num_partitions = max(
            2 * spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    # Force a sort-merge join: size estimates ignore the growth from explode and could wrongly trigger a broadcast.
    return left.hint("merge").join(right, join_keys).drop("tile")
