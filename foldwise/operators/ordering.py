"""Scalable row indexing, ranking and rolling means.

A window over a whole table, or over a heavily skewed key, runs in a single task. These operators
instead range-partition the rows into similarly sized partitions, process each one independently, and
combine the results using one summary row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe, create_inline_table

SLICE_COLUMN = "_slice"
ROLLING_BLOCK_ROWS = 8192
TOP_K_ROWS = 100_000


def with_range_slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by``, splitting even large groups, and add the partition ID as ``SLICE_COLUMN``.

    Partition boundaries are non-deterministic, so read the result once or checkpoint it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a contiguous, 0-based row index using a single shuffle."""
    sorted_df = with_range_slice(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint_dataframe(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_stats = (
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, preceding_rows = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, preceding_rows - first_id))
        preceding_rows += row_count
    offsets_df = create_inline_table(
        df.sparkSession, offsets, f"{SLICE_COLUMN} int, _shift bigint"
    )
    return indexed_df.join(F.broadcast(offsets_df), SLICE_COLUMN).select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``place``, and an optional ``group_size`` column. Keys must be non-null."""
    indexed_df = with_row_index(df, [*group_by, *order_by], "place")
    groups_df = checkpoint_dataframe(
        indexed_df.groupBy(*group_by).agg(
            F.min("place").alias("_first"), F.count("*").alias("_size")
        )
    )
    size_cols = [F.col("_size").alias(group_size)] if group_size else []
    return join_lookup(indexed_df, groups_df, group_by).select(
        *df.columns, F.expr("place - _first + 1 AS place"), *size_cols
    )


def with_rank(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Add a 1-based rank by descending score. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    indexed_df = with_row_index(
        df.withColumn("_score", score), [F.desc("_score"), *df.columns], output_col
    )
    ranks_df = indexed_df.groupBy("_score").agg(
        (F.min(output_col) + 1).alias(output_col)
    )
    return join_lookup(indexed_df.drop(output_col), ranks_df, ["_score"]).drop("_score")


def rows_between(
    df: DataFrame, order_by: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows with ``position`` in ``[start, stop)``. A small ``stop`` uses top-k to avoid a full sort."""
    candidates_df = df.orderBy(*order_by).limit(stop) if stop <= TOP_K_ROWS else df
    return with_row_index(candidates_df, order_by).filter(
        F.col("position").between(start, stop - 1)
    )


def rows_at(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at the given positions, with ``request_no`` as the index into ``positions``."""
    positions_df = create_inline_table(
        df.sparkSession, enumerate(positions), "request_no int, position bigint"
    )
    range_df = rows_between(df, order_by, min(positions), max(positions) + 1)
    return range_df.join(F.broadcast(positions_df), "position")


def with_rolling_means(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    window_size: int,
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Add trailing means over ``window_size`` rows per group; null unless the frame has that many non-null values.

    The window is partitioned into blocks of consecutive rows. The last rows of each block are
    replicated into the next block to complete its frames, and the replicas are then dropped.
    """
    block_rows = max(block_rows, window_size)
    block_id = F.expr(f"_position div {block_rows}")
    is_overlap = F.col("_position") % block_rows > block_rows - window_size
    target_blocks = F.when(is_overlap, F.array(block_id, block_id + 1)).otherwise(
        F.array(block_id)
    )
    window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy("_position")
        .rowsBetween(1 - window_size, 0)
    )
    means = {
        name: F.when(
            F.count(value).over(window) == window_size, F.avg(value).over(window)
        )
        for name, value in values.items()
    }
    return (
        with_row_index(df, [*group_by, *order_by], "_position")
        .withColumn("_block", F.explode(target_blocks))
        .withColumns(means)
        .filter(F.col("_block") == block_id)
        .drop("_position", "_block")
    )
