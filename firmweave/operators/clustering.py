"""Cluster rows along a multi-column Hilbert curve so that each file covers a narrow range of every clustering column.

A lexicographic sort only helps filters on the leading column. The curve traverses a grid over all the columns, always
moving to an adjacent cell, so any contiguous segment has a small bounding box. Parquet stores min/max statistics for
each row group, which lets Spark skip the row groups that cannot match a filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, shiftleft, shiftright, when, xxhash64

# The grid has about 2**30 cells, and at most 2**10 per dimension.
GRID_BITS, MAX_COLUMN_BITS = 30, 10
SAMPLE_ROWS = 20_000


def cluster_by(
    df: DataFrame, columns: Sequence[str], key: str, num_partitions: int
) -> DataFrame:
    """Range-partition and sort rows by Hilbert index into ``num_partitions`` partitions of roughly equal size.

    Columns are bucketed by quantile, so any orderable type and any skew is supported. Nulls go in the lowest bucket.
    Quantiles are estimated from a bounded sample, which affects only the layout, not the data. The unique ``key`` is a
    tiebreaker that lets rows with identical clustering values span multiple partitions.
    """
    if not 1 <= len(columns) <= GRID_BITS:
        raise ValueError(f"A table can be clustered by 1 to {GRID_BITS} columns.")
    sample = df.orderBy(xxhash64(key)).select(*columns).limit(SAMPLE_ROWS).toArrow()
    # Skip all-null columns: they become constants, which the optimizer inlines into every step of the index expression.
    columns = [name for name in columns if sample[name].null_count < sample.num_rows]
    if not columns:
        return df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)

    num_bits = min(MAX_COLUMN_BITS, GRID_BITS // len(columns))
    quantiles = {}
    for name in columns:
        values = sample[name].drop_null().sort().to_pylist()
        boundaries = [
            values[len(values) * i >> num_bits] for i in range(1, 1 << num_bits)
        ]
        quantiles[name] = lit(boundaries).cast(
            f"array<{df.schema[name].dataType.simpleString()}>"
        )

    # Binary search for each value's grid coordinate, which is the number of quantiles below it.
    axes = {f"_axis_{i}": name for i, name in enumerate(columns)}
    grid_df = df.withColumns(dict.fromkeys(axes, lit(0)))
    for step in (1 << bit for bit in reversed(range(num_bits))):
        is_above = {
            axis: get(quantiles[name], col(axis) + step - 1) < col(name)
            for axis, name in axes.items()
        }
        grid_df = grid_df.withColumns(
            {axis: col(axis) + when(is_above[axis], step).otherwise(0) for axis in axes}
        )

    grid_df = with_hilbert_index(grid_df, list(axes), num_bits, "_index")
    return (
        grid_df.repartitionByRange(num_partitions, "_index", key)
        .sortWithinPartitions("_index", key)
        .drop("_index")
    )


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], num_bits: int, output_column: str
) -> DataFrame:
    """Replace the ``axes`` columns, integers of ``num_bits`` bits each, with their Hilbert index (Skilling, 2004)."""
    # Undo the curve's reflections and axis swaps, starting from the most significant bit.
    first_axis = col(axes[0])
    for bit in reversed(range(1, num_bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = _get_bit(col(axis), bit) == 1
            swap_mask = when(is_bit_set, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                when(is_bit_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: col(axis).bitwiseXOR(swap_mask), axes[0]: new_first_axis}
            )

    # Interleave the bits to get the Gray code of the index, then decode it.
    gray_code = lit(0).cast("bigint")
    for bit in reversed(range(num_bits)):
        for axis in axes:
            gray_code = shiftleft(gray_code, 1).bitwiseOR(_get_bit(col(axis), bit))
    df = df.withColumn(output_column, gray_code).drop(*axes)
    for power in range((num_bits * len(axes) - 1).bit_length()):
        df = df.withColumn(
            output_column,
            col(output_column).bitwiseXOR(shiftright(output_column, 1 << power)),
        )
    return df


def _get_bit(value: Column, bit: int) -> Column:
    return shiftright(value, bit).bitwiseAND(1)
