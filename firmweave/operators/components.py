"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from firmweave.operators.skew import skew_join
from firmweave.settings import ensure_checkpoint_dir

# Once at most this many edges (16 MB) remain, finish in a single task instead of running more distributed iterations.
MAX_TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the minimum node ID of its ``component``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node among
    itself and its neighbours. Each iteration is expected to remove at least a quarter of the nodes on any topology, so
    long chains and large stars both take a logarithmic number of iterations. Every iteration is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    mappings = []
    while True:
        edges = (
            edges.filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
            .checkpoint()
        )
        if edges.count() <= MAX_TASK_EDGES:
            break

        # Nodes with the same leader form a group, identified by its minimum node ID.
        a_hash = xxhash64("a", lit(len(mappings)))
        b_hash = xxhash64("b", lit(len(mappings)))
        min_hash_node = when(a_hash < b_hash, col("a")).otherwise(col("b"))
        leaders = (
            edges.withColumn("node", explode(array("a", "b")))
            .groupBy("node")
            .agg(min_by(min_hash_node, least(a_hash, b_hash)).alias("leader"))
            .checkpoint()
        )
        group_ids = leaders.groupBy("leader").agg(F.min("node").alias("group"))
        groups = (
            skew_join(leaders, group_ids, "leader").select("node", "group").checkpoint()
        )
        mappings.append(groups)

        contracted = skew_join(edges, groups.toDF("a", "a_group"), "a")
        contracted = skew_join(contracted, groups.toDF("b", "b_group"), "b")
        edges = contracted.select(col("a_group").alias("a"), col("b_group").alias("b"))

    components = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, component bigint"
    )
    for groups in reversed(mappings):
        labelled = skew_join(
            groups, components.toDF("group", "component"), "group", "left"
        )
        components = labelled.select(
            "node", coalesce("component", "group").alias("component")
        ).checkpoint()
    return components


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using union-find with path compression, keeping the minimum node ID as the root."""
    chunks = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not chunks:
        return
    nodes, endpoints = np.unique(np.concatenate(chunks, axis=1), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
