"""Merge conversations into a prefix trie and measure how much text is saved by deduplicating shared prefixes.

Each distinct prefix of turns is a node. Its id is a cumulative 128-bit hash of those turns, so a single aggregation
builds the whole trie without shuffling any text. Subtree totals are rolled up in *bands*, depth ranges of fixed height:

1. Each node is exploded to its ancestors in the same band, which gives every node its subtree total within that band.
2. The nodes at the top of each band, the band roots, form a tree whose depth is smaller by a factor of the band height.
   Applying the same rollup recursively to that tree gives their full totals.
3. Each band root propagates its full total to its ancestors in the band above.

A node therefore explodes to at most ``band_height`` rows. With a height of 32, a million turns take four rounds.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from firmweave.llm.staging import checkpoint_and_free_shuffles
from firmweave.operators.skew import skew_join, with_running_totals, with_slices

# Bucket sizes for sorting a conversation's turn numbers and for collecting conversation ids into lists.
TURNS_PER_SLICE = 1 << 16
IDS_PER_BLOCK = 1 << 10
DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie of conversations.

    Attributes:
        nodes: One row per node, with its ``node_id`` and ``depth``; ``conv_id`` and ``n_convs``, the minimum id and
            count of the conversations passing through it; ``parent_conv_id``, the parent's ``conv_id`` (null for the
            root); ``n_children``; the ``turn_hash`` and ``n_tokens`` of its last turn; and two subtree totals that
            include the node itself: ``n_leaves`` and ``saved_tokens``, the tokens saved by storing shared turns once.
        ends: One row per conversation, with its ``conv_id`` and the ``node_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = octet_length,
    band_height: int = 32,
) -> PrefixTrie:
    """Build the conversation trie, with a root at depth 0 that has no text. Empty input produces no nodes.

    A null role or text is treated as empty, and texts are hashed in full regardless of length. Null turn numbers sort
    first, ties are broken by turn hash, and a duplicate row counts as an additional turn. Rows with a null
    ``conv_id`` are dropped, and extra columns are ignored.

    Args:
        turns: Rows with ``conv_id``, a sequence number ``turn``, ``role`` and ``text``.
        conversations: Rows with the ``conv_id`` of conversations to include even if they have no turns.
        count_tokens: Returns the token count of a text. Defaults to its length in UTF-8 bytes.
        band_height: Depth levels per band. Larger values mean more rows and fewer rounds, with the same result.
    """
    if band_height < 2:
        raise ValueError(f"band_height must be at least 2, not {band_height}")
    paths = checkpoint_and_free_shuffles(
        build_conversation_paths(turns, conversations, count_tokens)
    )

    # Partial aggregation reduces each node to one row per task, however many conversations share it.
    nodes = checkpoint_and_free_shuffles(
        paths.groupBy("node_id", "parent_id", "depth", "turn_hash", "n_tokens").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
    )
    child_counts = nodes.groupBy(col("parent_id").alias("node_id")).agg(
        count("*").alias("n_children")
    )
    nodes = nodes.join(child_counts, "node_id", "left").fillna(0, ["n_children"])

    metrics = {
        "n_leaves": (col("n_children") == 0).cast("bigint"),
        "saved_tokens": (col("n_convs") - 1) * col("n_tokens"),
    }
    max_depth = paths.agg(F.max("depth")).first()[0] or 0
    totals = aggregate_subtrees(
        nodes.withColumns(metrics), paths, list(metrics), band_height, max_depth
    )

    parents = nodes.select(
        col("node_id").alias("parent_id"), col("conv_id").alias("parent_conv_id")
    )
    enriched = skew_join(
        nodes.join(totals.drop("conv_id", "depth"), "node_id"),
        parents,
        "parent_id",
        "left",
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *metrics,
        "node_id",
        "turn_hash",
        "n_tokens",
    )
    end_depths = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = paths.select("conv_id", "depth", "node_id").join(
        end_depths, ["conv_id", "depth"], "left_semi"
    )
    return PrefixTrie(enriched, ends)


def build_conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return one row for each node on each conversation's path, including the root."""
    hashed_turns = checkpoint_and_free_shuffles(
        turns.filter(col("conv_id").isNotNull()).select(
            col("conv_id").cast("bigint"),
            "turn",
            _turn_hash(0).alias("turn_hash"),
            _turn_hash(1).alias("second_hash"),
            count_tokens(coalesce("text", lit(""))).cast("bigint").alias("n_tokens"),
        )
    )
    sort_cols = ["turn", "turn_hash", "second_hash"]
    turn_slice = floor(col("turn") / TURNS_PER_SLICE)
    # Turn numbers can be skewed: arbitrarily many turns may have the same number or a null one.
    hashed_turns = with_slices(hashed_turns, ["conv_id"], sort_cols, usual=turn_slice)
    hashed_turns = with_running_totals(
        hashed_turns, ["conv_id"], sort_cols, col("slice"), {"depth": (F.sum, lit(1))}
    )
    hashed_turns = checkpoint_and_free_shuffles(hashed_turns.drop("turn", "slice"))

    # The prefix hash is the cumulative XOR of its turn hashes, each rehashed with its depth.
    hash_halves = {
        "high": xxhash64("turn_hash", "depth"),
        "low": xxhash64("second_hash", "depth"),
    }
    running_xors = {name: (bit_xor, half) for name, half in hash_halves.items()}
    depth_slice = floor(col("depth") / TURNS_PER_SLICE)
    prefixes = with_running_totals(
        hashed_turns, ["conv_id"], ["depth"], depth_slice, running_xors
    ).select(
        "conv_id",
        "depth",
        _hashes_to_id(*map(col, hash_halves)).alias("node_id"),
        _hashes_to_id(
            *[col(name).bitwiseXOR(half) for name, half in hash_halves.items()]
        ).alias("parent_id"),
        "turn_hash",
        "n_tokens",
    )

    conv_ids = hashed_turns.select("conv_id")
    zero = lit(0).cast("bigint")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("bigint")).dropna()
        )
    roots = conv_ids.distinct().withColumns(
        {"depth": zero, "node_id": _hashes_to_id(zero, zero), "n_tokens": zero}
    )
    return prefixes.unionByName(roots, allowMissingColumns=True)


def aggregate_subtrees(
    nodes: DataFrame,
    paths: DataFrame,
    value_cols: Sequence[str],
    band_height: int,
    max_depth: int,
) -> DataFrame:
    """Return each node's ``node_id``, ``depth`` and ``conv_id``, with each value column summed over its subtree.

    Args:
        nodes: Rows with ``node_id``, ``depth``, ``conv_id`` and the value columns.
        paths: The ``node_id`` at each ``depth`` of each ``conv_id``. A node's ancestors are found by its ``conv_id``.
        value_cols: Names of the columns to sum.
        band_height: Depth levels per band.
        max_depth: The depth of the deepest node.
    """
    band = floor(col("depth") / band_height)
    band_offset = (col("depth") % band_height).cast("int")
    band_paths = paths.groupBy("conv_id", band.alias("band")).agg(
        sort_array(collect_list(struct("depth", "node_id"))).alias("line")
    )

    def explode_to_ancestors(
        df: DataFrame, target_band: Column, ancestors: Column
    ) -> DataFrame:
        joined = df.withColumn("band", target_band).join(
            band_paths, ["conv_id", "band"]
        )
        return joined.select(inline(ancestors), "conv_id", *value_cols)

    def sum_by_node(contributions: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in value_cols]
        return contributions.groupBy("node_id", "depth").agg(
            F.min("conv_id").alias("conv_id"), *sums
        )

    band_totals = sum_by_node(
        explode_to_ancestors(nodes, band, F.slice("line", 1, band_offset + 1))
    )
    if max_depth < band_height:
        return band_totals

    band_totals = checkpoint_and_free_shuffles(band_totals)
    roots, root_paths = (
        df.filter(band_offset == 0).withColumn("depth", band)
        for df in (band_totals, paths)
    )
    root_totals = aggregate_subtrees(
        roots, root_paths, value_cols, band_height, max_depth // band_height
    )
    return sum_by_node(
        band_totals.unionByName(
            explode_to_ancestors(root_totals, col("depth") - 1, col("line"))
        )
    )


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each node's ``role`` and ``text`` (null for the root), so conversations can be rebuilt from the trie."""
    texts = turns.select(
        col("conv_id").cast("bigint"),
        _turn_hash(0).alias("turn_hash"),
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    return nodes.join(texts.distinct(), ["conv_id", "turn_hash"], "left").select(
        *nodes.columns, "role", "text"
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the sorted, comma-joined ids of the conversations ending there.

    The ids are concatenated in blocks across the cluster. SHA-256 can't be merged from partial results, so each node's
    blocks are then streamed through the hasher in order, without holding the full id list in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    digests = (
        trie.ends.groupBy(
            "node_id", floor(col("conv_id") / IDS_PER_BLOCK).alias("block")
        )
        .agg(joined_ids.alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "block")
        .mapInArrow(_digest_blocks, "node_id binary, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node_id", "left").select(
        *trie.nodes.columns,
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(blocks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(blocks)[1])
        for _, ids in blocks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node_id": node, "ends_sha256": compute_digest(blocks)}
        for node, blocks in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _turn_hash(seed: int) -> Column:
    return xxhash64(lit(seed), coalesce("role", lit("")), coalesce("text", lit("")))


def _hashes_to_id(*hashes: Column) -> Column:
    return unhex(concat(*[lpad(F.hex(hash_col), 16, "0") for hash_col in hashes]))
