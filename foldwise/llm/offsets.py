"""Distributed prefix sums over groups of any size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SLICES = 1024
SLICE_ROWS = 250_000


def uniform_slice_id(fraction: Column, num_rows: int) -> Column:
    """Map a uniform value from 0 to 1 to an order-preserving slice ID. The slice count scales with ``num_rows``."""
    return F.floor(fraction * max(MIN_SLICES, num_rows // SLICE_ROWS))


def with_offset(
    df: DataFrame,
    group_by: Sequence[str],
    slice_id: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows of the group, and the group's ``total``.

    ``slice_id`` must be non-decreasing in the sort order, and the ``group_by`` columns must not be null. Running
    sums are computed per slice and shifted by the totals of earlier slices, so no task processes a whole group.
    """
    sliced = df.withColumns({"_slice": slice_id, "_amount": amount})
    group_window = Window.partitionBy(*group_by or [F.lit(0)])
    slice_offsets = (
        sliced.groupBy(*group_by, "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .withColumn(
            "_start", F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")
        )
        .withColumn("total", F.sum("_sum").over(group_window))
    )
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(slice_offsets, [*group_by, "_slice"])
        .withColumn(
            "offset",
            F.col("_start") + F.sum("_amount").over(running_window) - F.col("_amount"),
        )
        .drop("_slice", "_amount", "_sum", "_start")
    )
