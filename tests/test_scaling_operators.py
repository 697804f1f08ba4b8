"""Tests that skew-resistant operators return the same results as their naive equivalents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    floor,
    last,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from firmweave.operators import components, skew
from firmweave.plans.similar_names import tiled_join
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    remainder = col("id") % 3
    return spark.range(60_000).withColumn(
        "key", when(remainder == 0, 7).when(remainder == 1, col("id"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(1, 60_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        skew.skew_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_filter_by_keys_broadcasts_only_within_key_limit(
    spark, skewed, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    keys_df = spark.createDataFrame([(7,), (7,), (10,), (11,), (None,)], "key bigint")
    actual_df = skew.filter_by_keys(skewed, keys_df, "key")
    assert_same_rows(actual_df, skewed.where(col("key").isin(7, 10)))
    assert (
        "strategy=broadcast" in actual_df._jdf.queryExecution().analyzed().toString()
    ) == bool(max_broadcast_keys)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliced_running_totals_match_single_window(skewed, keys):
    totals = {
        "count": (F.sum, lit(1)),
        "highest": (F.max, when(col("id") % 5 > 0, F.hash("id"))),
    }
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.withColumns(
        {name: agg_fn(value).over(window) for name, (agg_fn, value) in totals.items()}
    )
    assert_same_rows(
        skew.with_running_totals(skewed, keys, ["id"], floor(col("id") / 999), totals),
        expected_df,
    )


def test_skew_join_splits_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    id_col = col("id")
    df = session.range(60_000, numPartitions=16).withColumn(
        "key", when(id_col % 3 == 0, 7).otherwise(id_col)
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))

    def get_max_partition_rows(joined_df):
        partitions_pdf = joined_df.select(
            spark_partition_id().alias("task"), "id", "first"
        ).toPandas()
        return partitions_pdf["task"].value_counts().max()

    assert get_max_partition_rows(df.join(min_ids_df, "key")) >= 20_000
    assert get_max_partition_rows(skew.skew_join(df, min_ids_df, "key")) < 4_000


def test_tiled_join_emits_each_pair_once(spark):
    left = (
        spark.range(90)
        .toDF("l")
        .withColumn("key", when(col("l") < 60, 0).otherwise(col("l")))
    )
    right = (
        spark.range(80)
        .toDF("r")
        .withColumn("key", when(col("r") < 25, 0).otherwise(col("r")))
    )
    assert_same_rows(
        tiled_join(left, right, "key", ("l", "r"), largest_key=60, tile_rows=10),
        left.join(right, "key"),
    )


@pytest.mark.parametrize("max_task_edges", [10**6, 10])
def test_connected_components_on_chains_stars_and_random_edges(
    spark, monkeypatch, max_task_edges
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", max_task_edges)
    rng = random.Random(3)
    nodes = rng.sample(range(-(10**12), 10**12), 500)
    edges = list(zip(nodes[:149], nodes[1:150])) + [
        (node, nodes[150]) for node in nodes[151:300]
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(110)]
    expected = {node: node for edge in edges for node in edge}
    while any(expected[a] != expected[b] for a, b in edges):
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])

    degenerate_edges = [edges[0], (1, 1), (2, None)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges + degenerate_edges)), names=["a", "b"])
    )
    assert sorted(components.connected_components(edges_df).collect()) == sorted(
        expected.items()
    )


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = col("id")
    df = session.range(5000).withColumn(
        "size", when(id_col % 3 == 0, 1).when(id_col % 7 > 0, id_col % 11)
    )
    order_by = [desc_nulls_first("size"), "id"]
    numbered_rows = (
        skew.with_position(df, order_by)
        .orderBy("position")
        .select("position", "id")
        .collect()
    )
    assert numbered_rows == list(
        enumerate((row.id for row in df.orderBy(*order_by).collect()), 1)
    )


def test_new_ids_are_unique_and_deterministic(spark):
    keys_df = spark.range(50_000).select(col("id").cast("string").alias("key"))
    with_ids_df = skew.with_new_ids(keys_df, "id", ["key"], after=99)
    assert with_ids_df.agg(count_distinct("id"), F.min("id") > 99).first() == (
        50_000,
        True,
    )
    assert_same_rows(
        skew.with_new_ids(keys_df.repartition(3), "id", ["key"], after=99), with_ids_df
    )


def test_default_slices_are_kept_within_row_limit(skewed):
    sliced_df = skew.with_slices(skewed, ["key"], ["id"], usual=floor(col("id") / 1000))
    assert sliced_df.where(col("slice") != floor(col("id") / 1000)).isEmpty()
    assert (
        skew.with_slices(skewed.limit(0), ["key"], ["id"], usual=col("id")).collect()
        == []
    )


def test_oversized_slice_is_split_in_sort_order_despite_ties(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 5000)
    df = skewed.withColumn("time", when(col("id") % 2 == 0, col("id")))
    sliced_df = skew.with_slices(df, ["key"], ["time"], usual=floor(col("time") / 1000))
    slice_sizes = [row["count"] for row in sliced_df.groupBy("slice").count().collect()]
    assert sum(slice_sizes) == 60_000 and max(slice_sizes) <= 5000
    slice_ids = sliced_df.orderBy("key", "time", "slice").toArrow()["slice"].to_pylist()
    assert slice_ids == sorted(slice_ids)


def test_running_totals_can_exclude_current_row(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {"total": (F.sum, col("id"))}
    slice_expr = floor(col("id") / 1000)
    actual_df = skew.with_running_totals(
        skewed, ["key"], ["id"], slice_expr, totals, own_row=False
    )
    assert_same_rows(
        actual_df, skewed.withColumn("total", F.sum("id").over(preceding_window))
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_are_found_across_range_partitions_with_skewed_timestamps(
    spark, monkeypatch, ahead
):
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 1000)
    session, id_col = spark.newSession(), col("id")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_time = timestamp_seconds(when(id_col % 10 == 0, id_col).otherwise(5000))
    df = session.range(10_000).withColumns(
        {"key": id_col % 11 == 0, "time": event_time}
    )
    value = when(id_col % 2500 < 30, id_col)

    order_by = [(desc if ahead else asc)(name) for name in ("time", "id")]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = skew.with_neighbour(
        df, ["key"], ["time", "id"], value, "1 minute", ahead
    )
    assert_same_rows(
        actual_df,
        df.withColumn(
            "neighbour", last(value, ignorenulls=True).over(preceding_window)
        ),
    )
    partition_ids = actual_df.withColumn("task", spark_partition_id()).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts().max() < 5000
