"""Level statistics for categorical columns. Levels are matched exactly, and nulls are excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import decode
from foldwise.operators.columns import melt, column_name_at, union_with_source
from foldwise.storage import checkpoint_dataframe

# A level is rare at or below RARE_PERCENT of a table's rows, and dominant above DOMINANT_PERCENT.
RARE_PERCENT = 1
DOMINANT_PERCENT = 99


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level, rows)`` counts for all the columns in a single scan."""
    counts_df = (
        melt(df, columns)
        .filter(F.isnotnull("value"))
        .groupBy("column_no", "value")
        .count()
    )
    return counts_df.select(column_name_at(columns), "value", "count").toDF(
        "column_name", "level", "rows"
    )


def level_frequencies(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return level counts per table, with their percentage of its total rows and rare/dominant flags."""
    total_rows = decode(
        "split", {split: df.count() for split, df in tables.items()}
    ).cast("bigint")
    scaled_count = F.col("rows") * 100
    counts_df = union_with_source(
        {split: count_levels(df, columns) for split, df in tables.items()}
    )
    return counts_df.withColumns(
        {
            "percent": scaled_count / total_rows,
            "rare": scaled_count <= total_rows * RARE_PERCENT,
            "dominant": scaled_count > total_rows * DOMINANT_PERCENT,
        }
    )


def find_unmatched_levels(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the levels present in only one of the two tables, with the column's cardinality in each.

    There may be as many levels as rows, so only the two cardinalities per column are broadcast.
    """

    def sum_split_rows(split: str) -> Column:
        return F.sum(F.when(F.col("split") == split, F.col("rows"))).alias(split)

    counts_df = union_with_source(
        {
            "train": count_levels(train_df, columns),
            "test": count_levels(test_df, columns),
        }
    )
    levels_df = checkpoint_dataframe(
        counts_df.groupBy("column_name", "level").agg(
            sum_split_rows("train"), sum_split_rows("test")
        )
    )
    cardinality_df = levels_df.groupBy("column_name").agg(
        F.count("train").alias("train_levels"), F.count("test").alias("test_levels")
    )
    return (
        levels_df.filter(F.isnull("train") | F.isnull("test"))
        .select(
            "column_name",
            "level",
            F.when(F.isnull("test"), "train").otherwise("test").alias("only_in"),
            F.coalesce("train", "test").alias("rows"),
        )
        .join(F.broadcast(cardinality_df), "column_name")
    )
