"""Skew-tolerant joins, row numbering and window functions for hot keys and global orderings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    window,
    xxhash64,
)

from firmweave.settings import ensure_checkpoint_dir

ID_BUCKETS = 16_384
# Maximum number of key hashes to broadcast for a lookup (about 50 MB as a hash table).
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of rows per key to sort in a single task.
MAX_SLICE_ROWS = 1_000_000


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one row per key, splitting hot join keys (including null) across tasks.

    Adaptive query execution (AQE) splits a skewed join partition based on its runtime size, but only if both sides are
    shuffled for that join alone. It does not apply if the table is aggregated on the key or a later step reuses the
    partitioning, both of which are common here. A second join key that exists only for this join prevents both cases.
    Nothing is sampled or recomputed, and a small table is still broadcast.

    Null keys never match, so they need not be co-located. If an outer join retains many of them, pass a column such as
    the row ID as ``spread_by`` to salt them and avoid a skewed partition altogether.
    """
    key_hash = (
        when(col(key).isNull(), F.hash(spread_by)).otherwise(F.hash(key))
        if spread_by
        else F.hash(key)
    )
    df = df.withColumn("_key_hash", key_hash)
    table = table.withColumn("_key_hash", F.hash(key))
    return df.join(table, ["_key_hash", key], how).drop("_key_hash")


def filter_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to ``keys``. If the key count is small, broadcast their hashes to avoid shuffling it.

    Intended as a pre-filter for a join: hash collisions can cause up to one false positive in 2**44 rows.
    ``keys`` is read twice, so it should be a table or a checkpoint.
    """
    keys = keys.select(key).dropna().distinct()
    if keys.count() > MAX_BROADCAST_KEYS:
        return skew_join(table, keys, key, "left_semi").select(*table.columns)
    hashes = broadcast(keys.select(xxhash64(key).alias("_key_hash")))
    return table.join(hashes, xxhash64(key) == col("_key_hash"), "left_semi")


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend ``position``, a consecutive 1-based global row number. ``order_by`` must not produce ties.

    An unpartitioned ``row_number`` runs in a single task. Instead, this range-partitions the rows and numbers each
    partition independently. Only per-partition statistics are collected, to compute each partition's offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Spark samples the range boundaries, so checkpoint to pin the partitions before counting their rows.
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .checkpoint()
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = cumulative_count + 1 - min_row_id
        cumulative_count += row_count
    position = col("_place") + lit(offsets)[col("_range")]
    return partitioned.select(position.alias("position"), *df.columns)


def with_new_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign unique surrogate IDs greater than ``after``. Rows must be unique on ``keys``.

    Each key is hashed to a bucket, and bucket ``n`` assigns the offsets equal to ``n`` modulo ``ID_BUCKETS``. Unlike
    ``monotonically_increasing_id``, this is deterministic across task retries and reruns on the same input.
    """
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn(id_column, index_in_bucket * ID_BUCKETS + bucket + (after + 1))


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    slice_length: str,
    ahead: bool = False,
) -> DataFrame:
    """Add ``neighbour``: the previous non-null value for the same key, or the next one if ``ahead`` is set.

    This is ``lag`` or ``lead``, ignoring nulls, for keys too large for one task. Each key's rows are split into time
    slices, or into equal-sized ranges if :func:`with_slices` detects skew, and sorted only within their slice. Values
    are carried across slice boundaries through an aggregate with one row per slice.

    Args:
        df: Input with no nulls in the key or sort columns. It is read three times.
        keys: Columns to partition by.
        order_by: A timestamp column, followed by tiebreaker columns.
        value: Expression to take from the neighbouring row.
        slice_length: Duration of a slice, such as ``"1 hour"``.
        ahead: Use following rows (``lead``) instead of preceding rows (``lag``).
    """
    direction, boundary_agg = (desc, min_by) if ahead else (asc, max_by)
    slice_keys = ["slice", *keys]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_slice_window = preceding_frame.partitionBy(*keys).orderBy(direction("slice"))
    slice_window = preceding_frame.partitionBy(*slice_keys).orderBy(
        *[direction(name) for name in order_by]
    )

    sliced = with_slices(
        df, keys, order_by, usual=window(order_by[0], slice_length)["start"]
    )
    carryover = (
        sliced.groupBy(*slice_keys)
        .agg(
            boundary_agg(value, when(value.isNotNull(), struct(*order_by))).alias(
                "_edge"
            )
        )
        .select(
            *slice_keys,
            last("_edge", ignorenulls=True).over(cross_slice_window).alias("_carried"),
        )
    )
    neighbour = coalesce(last(value, ignorenulls=True).over(slice_window), "_carried")
    # The window reuses the sort-merge join's output partitioning.
    return sliced.join(carryover.hint("merge"), slice_keys).select(
        *df.columns, neighbour.alias("neighbour")
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], usual: Column
) -> DataFrame:
    """Add a non-decreasing ``slice`` column that splits each key's ordered rows into task-sized chunks.

    Fixed slices such as days are cheap, but a bulk import or a stuck clock can put a third of a table into one slice.
    If any slice exceeds ``MAX_SLICE_ROWS``, this falls back to equal-sized range partitions. Rows that tie on all sort
    columns may then end up in different slices.

    Args:
        df: Input DataFrame. Checking the slice sizes costs one extra scan.
        keys: Columns to partition by.
        order_by: Columns to sort by within each key, nulls first.
        usual: Default slice expression, tried first. It must be non-decreasing in the sort order.
    """
    sliced = df.withColumn("slice", usual)
    max_count, total_count = (
        sliced.groupBy(*keys, "slice")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if not total_count or max_count <= MAX_SLICE_ROWS:
        return sliced

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Range boundaries are sampled, so target half the limit. The checkpoints pin the tiebreaker and the boundaries.
    num_partitions = max(
        2 * total_count // MAX_SLICE_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    return (
        df.withColumn("_tie", monotonically_increasing_id())
        .checkpoint()
        .repartitionByRange(num_partitions, *keys, *order_by, "_tie")
        .withColumn("slice", spark_partition_id())
        .drop("_tie")
        .checkpoint()
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column,
    aggregations: Mapping[str, tuple[Callable[[str], Column], Column]],
    own_row: bool = True,
) -> DataFrame:
    """Add cumulative aggregates per key, for keys too large for one task.

    Rows are sorted only within their slice. Each slice is seeded with an extra row that aggregates all earlier slices.

    Args:
        df: Input DataFrame. It is read twice.
        keys: Columns to partition by; empty for a global aggregate.
        order_by: Columns to sort by within each key, nulls first.
        slice_id: Splits each key's rows into task-sized slices. It must be non-decreasing in the sort order.
        aggregations: Maps each output column to an aggregate function and its input expression. The function must be
            able to merge its own partial results, like ``sum`` or ``max``.
        own_row: Whether the window frame includes the current row.
    """
    values = {name: value for name, (_, value) in aggregations.items()}
    sliced = df.withColumns({"_slice": slice_id, "_is_row": lit(True), **values})
    cross_slice_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()])
        .withColumns(
            {
                name: agg_fn(name).over(cross_slice_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
        .dropna("all", subset=list(aggregations))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, 0 if own_row else -1
    )
    return (
        sliced.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
        .filter(col("_is_row"))
        .drop("_slice", "_is_row")
    )
