"""Helpers for selecting, renaming and unpivoting columns."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foldwise.functions.numeric import finite_sql, is_finite, quoted
from foldwise.functions.vectors import nested_literal

COLUMN_BATCH_SIZE = 30


def _columns_of_type(
    df: DataFrame, data_type: type, exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def union_with_source(
    tables: Mapping[object, DataFrame], source_col: str = "split"
) -> DataFrame:
    """Union the tables by name, prepending a column that identifies each row's source table."""
    labelled_dfs = (
        df.select(F.lit(label).alias(source_col), "*") for label, df in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def melt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_no, value)`` rows so that a single aggregation covers them all.

    Wide inputs are read in column batches. A columnar file is still read only once, and each batch stays narrow
    enough for the vectorised reader and whole-stage code generation.
    """

    def melt_batch(start: int) -> DataFrame:
        quoted_names = ", ".join(
            map(quoted, columns[start : start + COLUMN_BATCH_SIZE])
        )
        exploded = df.selectExpr(f"posexplode(array({quoted_names})) AS (place, value)")
        return exploded.selectExpr(f"{start} + place AS column_no", "value")

    return reduce(
        DataFrame.union, map(melt_batch, range(0, len(columns), COLUMN_BATCH_SIZE))
    )


def finite_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing non-finite values with null."""
    return F.expr(f"array({', '.join(map(finite_sql, columns))})")


def melt_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`melt` to numeric columns, dropping null and non-finite values."""
    return (
        melt(df, columns)
        .withColumn("value", F.expr("double(value)"))
        .filter(is_finite("value"))
    )


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> list[list]:
    """Aggregate the finite ``value`` rows of each numeric column. A column with none gets None for each aggregate."""
    rows = melt_finite(df, columns).groupBy("column_no").agg(*agg_exprs).collect()
    results_by_idx = {idx: values for idx, *values in rows}
    return [
        results_by_idx.get(idx, [None] * len(agg_exprs)) for idx in range(len(columns))
    ]


def column_name_at(columns: Sequence[str], index_col: str = "column_no") -> Column:
    """Map a column index produced by :func:`melt` back to the column name."""
    return nested_literal(list(columns), "array<string>")[F.col(index_col)]
