"""Find near-duplicate documents with DartMinHash (Christiani, 2020).

Each text is represented by its five-word shingles, weighted by frequency. Two texts share an *edge* if their weighted
Jaccard similarity meets the threshold, and a *cluster* is a connected component of the resulting graph.

1. Compute a signature for each distinct text. Two signatures match at any position with probability equal to the
   texts' similarity. Texts that match on a whole band share a locality-sensitive hashing (LSH) *bucket*.
2. Compare each text with the most central member of each of its buckets. This connects a cluster of any size with
   about one comparison per member.
3. In buckets that still span multiple clusters, compare the members outside the largest cluster with all the others.
   No candidate pair is missed, and bucket sizes are not capped.

Boilerplate shared by many different texts creates large buckets of false positives. Before step 3, Spark counts the
shingles in these buckets and prunes texts that provably have too much unique content to meet the threshold.

Comparisons are exact and run in bounded-size tiles, which emit only edges that merge two clusters. With the default
32 bands of 5 hashes, the false negative rate at a similarity of exactly 0.8 is three pairs in a million.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from firmweave.llm.arrays import (
    GOLDEN_RATIO,
    bounded_batches,
    expand_counts,
    mix_hash,
    rabin_karp,
    split_words,
)
from firmweave.llm.staging import checkpoint_and_free_shuffles
from firmweave.operators.components import connected_components
from firmweave.operators.skew import skew_join

# Sketch texts in batches of about 1 MB. Even the shortest text needs as many darts as one of a few kilobytes.
SKETCH_BATCH_BYTES = 1 << 20
SKETCH_ROW_BYTES = 4_096
# Target size of one side of a comparison tile, in bytes and in texts.
TILE_BYTES = 1 << 20
TILE_TEXTS = 128
# Above this many texts outside a bucket's largest cluster, counting shingles is cheaper than pairwise comparison.
CROWD_TEXTS = 512
# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
POISSON_CDF_THRESHOLDS = np.array(
    [sum(2**32 / math.e / math.factorial(i) for i in range(n)) for n in range(1, 13)],
    np.uint64,
)


def dart_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, the cluster size, and whether to keep the document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_near_duplicates(documents).drop("digest")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    former_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep a single copy of the row with the smallest ``doc_id`` in each cluster, preserving all its columns.

    Edits can mask duplicates, so ``former_texts`` may supply the pre-edit ``text`` of a row, keyed by ``doc_id`` and
    ``row_digest``. Such a row is kept only if neither version has an earlier duplicate.
    """
    if former_texts is None:
        retained = cluster_near_duplicates(documents, threshold, shingle_words).filter(
            col("kept")
        )
    else:
        versions = documents.select("doc_id", "text").union(
            former_texts.select("doc_id", "text")
        )
        digest_mapping = former_texts.select(
            "doc_id", text_digest().alias("digest"), "row_digest"
        ).distinct()
        retained = (
            cluster_near_duplicates(versions, threshold, shingle_words)
            .join(digest_mapping, ["doc_id", "digest"], "left")
            .withColumn("digest", explode(array_compact(array("digest", "row_digest"))))
            .groupBy("doc_id", "digest")
            .agg(
                (
                    bool_or("kept")
                    & bool_and(col("class_id").eqNullSafe(col("doc_id")))
                ).alias("kept")
            )
            .filter(col("kept"))
        )
    digest = text_digest().alias("digest")
    return (
        documents.select(
            struct(col("doc_id").cast("bigint"), digest).alias("key"),
            struct("*").alias("document"),
        )
        .join(
            retained.select(struct("doc_id", "digest").alias("key")), "key", "left_semi"
        )
        .withColumn("copy", row_number().over(Window.partitionBy("key").orderBy("key")))
        .filter(col("copy") == 1)
        .select("document.*")
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Group documents into clusters of near-duplicates.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` in rows,
    ``kept`` (true for the document with that id), and the ``digest`` of the row's text.

    Texts are split on ASCII whitespace and lowercased. A text shorter than a shingle counts as one shingle, so all
    blank and null texts form one cluster. A row with a null ``doc_id`` is kept only if no row in its cluster has an
    id. Duplicate rows all get the same result; ties between different texts with the same id go to the lowest digest.
    Other columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        threshold: Minimum weighted Jaccard similarity for an edge.
        shingle_words: Number of words per shingle.
        n_bands: Number of LSH bands, and therefore buckets per text.
        band_size: Number of hashes per band. A pair with similarity s is missed with probability
            ``(1 - s ** band_size) ** n_bands``, so a lower threshold needs smaller or more bands.
    """
    if not 0 < threshold <= 1 or min(shingle_words, n_bands, band_size) < 1:
        raise ValueError(
            "The threshold must lie above 0 and up to 1, and the sizes must be positive."
        )

    @arrow_udf("array<bigint>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        keys = []
        for batch in bounded_batches(
            [pa.record_batch({"text": texts})], SKETCH_BATCH_BYTES, SKETCH_ROW_BYTES
        ):
            signatures = dart_signatures(
                *weighted_shingles(batch["text"], shingle_words), n_bands * band_size
            )
            keys.append(signatures.reshape(-1, band_size).sum(axis=1).view(np.int64))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_bands, np.concatenate(keys)
        )

    # Collapse exact duplicates into one node. Checkpoint to keep node ids stable; their values don't affect results.
    rows = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    nodes = checkpoint_and_free_shuffles(
        rows.select(
            "doc_id",
            "digest",
            octet_length("text").alias("n_bytes"),
            hash_bands("text").alias("buckets"),
        )
        .groupBy("digest", "n_bytes", "buckets")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    # Most texts share no bucket and need no comparison. Materialize text only for the remaining candidates.
    members = nodes.select("node", "n_bytes", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = checkpoint_and_free_shuffles(skew_join(members, shared_buckets, "bucket"))
    centralities = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    candidates = nodes.select("digest", "node").join(centralities, "node", "left_semi")
    texts = checkpoint_and_free_shuffles(
        skew_join(rows, candidates, "digest").select("node", "text").distinct()
    )

    # First pass: compare members with their bucket's leader (its most central member). A cluster's original text
    # appears in most of the cluster's large buckets, so it is usually the leader.
    leaders = (
        members.join(centralities, "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node", "n_bytes")).alias("leader"))
    )
    followers = (
        skew_join(members, leaders, "bucket")
        .filter(col("node") != col("leader.node"))
        .checkpoint()
    )
    leader_groups = (
        followers.select("leader.node", "node", "n_bytes")
        .union(followers.select("leader.node", "leader.node", "leader.n_bytes"))
        .toDF("bucket", "node", "n_bytes")
        .distinct()
        .withColumns(
            {"component": col("node"), "is_probe": col("node") == col("bucket")}
        )
    )
    edges = _build_verified_edges(leader_groups, texts, threshold, shingle_words)
    components = connected_components(edges)

    # Second pass: compare followers outside a bucket's largest cluster with all followers in that bucket. Similar texts
    # often collide in several bands, so deduplicate buckets with identical followers first.
    followers = (
        followers.filter(col("size") > 2)
        .join(components, "node", "left")
        .select(
            "bucket",
            "node",
            "n_bytes",
            coalesce("component", "node").alias("component"),
        )
        .checkpoint()
    )
    unresolved = (
        followers.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(struct("size", "component"))["component"].alias("largest"),
            (F.sum("size") - F.max("size") > CROWD_TEXTS).alias("is_crowded"),
            bit_xor("roll").alias("roll"),
        )
        .filter(col("components") > 1)
        .groupBy("roll", "largest", "is_crowded")
        .agg(F.min("bucket").alias("bucket"))
        .checkpoint()
    )
    pending = skew_join(followers, unresolved, "bucket").withColumn(
        "is_probe", col("component") != col("largest")
    )
    if not unresolved.filter(col("is_crowded")).isEmpty():
        pruned = _prune_candidates(
            pending.filter(col("is_crowded")), texts, threshold, shingle_words
        )
        pending = pending.filter(~col("is_crowded")).unionByName(pruned)
    extra_edges = _build_verified_edges(pending, texts, threshold, shingle_words)
    if not extra_edges.isEmpty():
        components = connected_components(edges.union(extra_edges))

    labelled = (
        nodes.join(components, "node", "left")
        .select(
            "digest",
            "first_doc_id",
            "copies",
            coalesce("component", "node").alias("component"),
        )
        .checkpoint()
    )
    clusters = labelled.groupBy("component").agg(
        F.min(struct(col("first_doc_id").isNull(), "first_doc_id", "digest")).alias(
            "keeper"
        ),
        F.sum("copies").alias("class_size"),
    )
    cluster_by_digest = skew_join(
        labelled.select("digest", "component"), clusters, "component"
    )
    is_retained = col("doc_id").eqNullSafe(col("keeper.first_doc_id")) & (
        col("digest") == col("keeper.digest")
    )
    return skew_join(
        rows.select("doc_id", "digest"), cluster_by_digest, "digest"
    ).select(
        "doc_id",
        col("keeper.first_doc_id").alias("class_id"),
        "class_size",
        is_retained.alias("kept"),
        "digest",
    )


# Signatures


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each text's distinct shingles, as parallel arrays ordered by row."""
    vocabulary, word_ids, counts = split_words(texts)
    words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.lower().encode()) for word in words], np.uint64
    )

    # Pad short texts to the length of one shingle.
    lengths = np.maximum(counts, width)
    row_idx, position = expand_counts(lengths)
    symbols = np.zeros(len(row_idx), np.uint64)
    symbols[position < counts[row_idx]] = word_hashes[word_ids]
    starts = np.flatnonzero(position + width <= lengths[row_idx])
    shingles = rabin_karp(symbols, width)[starts]
    row_idx = row_idx[starts]

    for begin, end in pairwise([0, *np.cumsum(lengths - width + 1)]):
        shingles[begin:end].sort()
    first_idx = np.flatnonzero(
        np.append(True, (shingles[1:] != shingles[:-1]) | (row_idx[1:] != row_idx[:-1]))
    )
    return (
        row_idx[first_idx],
        shingles[first_idx],
        np.diff(first_idx, append=len(row_idx)),
    )


def dart_signatures(
    row_idx: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute each row's signature: the lowest-ranked dart that hits its weighted set in each of ``size`` slots.

    The initial rank limit is chosen so that a set is expected to fill every slot. The few sets with an empty slot are
    retried with double the limit, so the signatures match those from an unbounded rank.
    """
    totals = np.bincount(row_idx, weights)
    max_ranks = size * (math.log(size) + 2) / totals
    min_ranks = np.full(len(totals) * size, np.inf)
    signatures = np.zeros(len(totals) * size, np.uint64)
    while len(row_idx):
        for element_idx, darts, ranks in _throw_darts(
            elements, weights, max_ranks[row_idx]
        ):
            slots = row_idx[element_idx] * size + (
                ((darts * GOLDEN_RATIO) >> 32) * size >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            best = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[best]] = darts[best]
        pending = np.isinf(min_ranks).reshape(-1, size).any(axis=1)[row_idx]
        row_idx = row_idx[pending]
        elements = elements[pending]
        weights = weights[pending]
        max_ranks = 2 * max_ranks
    return signatures.reshape(-1, size)


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element indices, darts, ranks) per region for the darts below each element's weight and rank limit.

    Darts are pseudorandom points in an element's weight-rank plane, seeded only by its hash. The plane is divided into
    regions whose side lengths double, and each region into unit-area cells with a Poisson-distributed dart count. The
    cells are shaped so that a few of them cover any rectangle anchored at the origin, whatever its aspect ratio.
    """
    for weight_level in count():
        active = np.flatnonzero(weights > 2**weight_level - 1)
        if not len(active):
            return
        for rank_level in count():
            active = active[max_ranks[active] > 2**rank_level - 1]
            if not len(active):
                break
            # Extent of each element's rectangle from the start of this region, measured in cells.
            cell_height = 2.0 ** (rank_level - weight_level)
            x_extent = (weights[active] - (2**weight_level - 1)) * cell_height
            y_extent = (max_ranks[active] - (2**rank_level - 1)) / cell_height
            n_columns = np.minimum(np.ceil(x_extent), 2**rank_level).astype(np.int64)
            n_rows = np.minimum(np.ceil(y_extent), 2**weight_level).astype(np.int64)

            active_idx, cell = expand_counts(n_columns * n_rows)
            column, row = np.divmod(cell, n_rows[active_idx])
            cell_key = (
                column << 38 | row << 12 | (weight_level << 6 | rank_level)
            ).view(np.uint64)
            seeds = mix_hash(elements[active][active_idx] + cell_key * GOLDEN_RATIO)
            cell, dart_idx = expand_counts(
                POISSON_CDF_THRESHOLDS.searchsorted(seeds >> 32, "right")
            )
            darts = mix_hash(seeds[cell] + dart_idx.view(np.uint64))
            active_idx = active_idx[cell]

            x = column[cell] + (darts >> 32) * 2.0**-32
            y = row[cell] + (darts & 0xFFFFFFFF) * 2.0**-32
            hits = np.flatnonzero(
                (x < x_extent[active_idx]) & (y < y_extent[active_idx])
            )
            yield active[active_idx[hits]], darts[hits], 2**rank_level - 1 + y[
                hits
            ] * cell_height


# Candidate verification


def _prune_candidates(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Keep only members that could match a member of a different ``component`` in the same bucket.

    A shingle is *private* if it occurs in only one component. It adds to the union of a cross-component pair but never
    to the intersection, so similarity is at most ``(total - private) / (total + other text's private)`` by weight.
    """
    shingles = texts.join(
        members.select("node", "component").distinct(), "node"
    ).mapInArrow(
        partial(_shingle_rows, width=shingle_words),
        "shingle bigint, weight bigint, node bigint, component bigint",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_common"))
        .filter(col("is_common"))
    )
    private_weight = when(col("is_common"), 0).otherwise(col("weight"))
    weights = checkpoint_and_free_shuffles(
        skew_join(shingles, shared_shingles, "shingle", "left")
        .groupBy("node")
        .agg(F.sum("weight").alias("total"), F.sum(private_weight).alias("private"))
    )

    with_weights = members.join(weights, "node")
    bucket_minima = with_weights.groupBy("bucket").agg(
        F.min("private").alias("least_private")
    )
    max_similarity = (col("total") - col("private")) / (
        col("total") + col("least_private")
    )
    return (
        skew_join(with_weights, bucket_minima, "bucket")
        .filter(max_similarity >= threshold)
        .select(*members.columns)
    )


def _shingle_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, SKETCH_BATCH_BYTES):
        row_idx, shingles, weights = weighted_shingles(batch["text"], width)
        id_columns = {name: batch[name].take(row_idx) for name in ("node", "component")}
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "weight": weights, **id_columns}
        )


def _build_verified_edges(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect each probe, directly or transitively, to all similar members of its bucket.

    ``members`` has ``bucket``, ``node``, ``n_bytes``, ``is_probe`` and the current ``component``. A bucket's probes and
    members are each hash-partitioned into blocks based on total size. Each (probe block, member block) pair is a tile.
    """
    members = members.select(
        "bucket", "node", "n_bytes", "is_probe", "component"
    ).checkpoint()
    weight = greatest(least(col("n_bytes") / TILE_BYTES, lit(1.0)), lit(1 / TILE_TEXTS))
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("is_probe"), weight))).alias("probe_blocks"),
        ceil(F.sum(weight)).alias("blocks"),
    )
    probe_block = pmod(xxhash64("node"), "probe_blocks")
    member_block = pmod(xxhash64("node"), "blocks")
    member_tiles = sequence(
        member_block, col("probe_blocks") * col("blocks") - 1, "blocks"
    )
    probe_tiles = sequence(
        probe_block * col("blocks"), (probe_block + 1) * col("blocks") - 1
    )
    tiles = when(col("is_probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tiled_members = (
        skew_join(members, block_counts, "bucket")
        .withColumn("tile", explode(tiles))
        .withColumn(
            "is_probe",
            col("is_probe") & (floor(col("tile") / col("blocks")) == probe_block),
        )
        .select("bucket", "tile", "node", "component", "is_probe")
    )

    def build_edges(tile: pa.Table) -> pa.Table:
        return _build_tile_edges(tile, threshold, shingle_words)

    return checkpoint_and_free_shuffles(
        skew_join(tiled_members, texts, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(build_edges, "a bigint, b bigint")
    )


def _build_tile_edges(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    row_idx, shingles, weights = weighted_shingles(
        tile["text"].combine_chunks(), shingle_words
    )
    totals = np.bincount(row_idx, weights)

    # Only shingles found in multiple texts can add to an intersection, so prune texts with too little shared weight.
    # This filters out dissimilar texts that only have a passage in common.
    _, shingles, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freq[shingles] > 1
    is_candidate = np.bincount(row_idx, weights * is_shared) / totals >= threshold
    mask = is_shared & is_candidate[row_idx]
    row_idx = row_idx[mask]
    shingles = shingles[mask]
    weights = weights[mask]

    src = []
    dst = []
    probe_weights = np.zeros(len(doc_freq), np.int64)
    candidates = np.flatnonzero(is_candidate)
    offsets = row_idx.searchsorted(np.arange(len(nodes) + 1))
    for probe in np.flatnonzero(is_candidate & tile["is_probe"].to_numpy()):
        if (components[candidates] == components[probe]).all():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[shingles[probe_slice]] = weights[probe_slice]
        intersections = np.add.reduceat(
            np.minimum(probe_weights[shingles], weights), offsets[candidates]
        )
        probe_weights[shingles[probe_slice]] = 0

        matches = candidates[
            intersections / (totals[candidates] + totals[probe] - intersections)
            >= threshold
        ]
        matches = matches[components[matches] != components[probe]]
        merged_components, first_idx = np.unique(components[matches], return_index=True)
        components[np.isin(components, merged_components)] = components[probe]
        src += [nodes[probe]] * len(merged_components)
        dst += nodes[matches[first_idx]].tolist()
    return pa.table({"a": pa.array(src, pa.int64()), "b": pa.array(dst, pa.int64())})
