"""Data profiling: column overviews, summary statistics and correlations.

All broadcast or collected data has one row per column or per pair of columns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import is_finite, has_variation
from foldwise.operators.columns import finite_array, melt_finite, melt, column_name_at
from foldwise.operators.quantiles import exact_quantiles
from foldwise.storage import create_inline_table


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact counts of rows, missing and distinct values."""
    count_dfs = []
    for data_type in sorted({dtype for _, dtype in df.dtypes}):
        names = [name for name, dtype in df.dtypes if dtype == data_type]
        is_present = (
            is_finite("value")
            if data_type in ("double", "float")
            else F.isnotnull("value")
        )
        count_dfs.append(
            melt(df, names)
            .filter(is_present)
            .groupBy("column_no", "value")
            .count()
            .groupBy(column_name_at(names).alias("column_name"))
            .agg(F.sum("count").alias("present"), F.count("*").alias("distinct_values"))
        )
    row_count = df.count()
    metadata_df = create_inline_table(
        df.sparkSession,
        [
            (name, position, dtype, row_count)
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ],
        "column_name string, position int, data_type string, rows bigint",
    )
    return metadata_df.join(
        F.broadcast(reduce(DataFrame.union, count_dfs)), "column_name", "left"
    ).select(
        *metadata_df.columns,
        (row_count - F.coalesce("present", F.lit(0))).alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, range, exact quartiles and bias-corrected skewness."""
    quartiles = exact_quantiles(df, columns)
    quartiles_df = create_inline_table(
        df.sparkSession,
        [
            (column_no, name, *quartiles.get(name, [None] * 3))
            for column_no, name in enumerate(columns)
        ],
        "column_no int, column_name string, q1 double, median double, q3 double",
    )
    n = F.count("*")
    corrected_skewness = F.try_divide(
        F.skewness("value") * F.sqrt(n * (n - 1.0)), n - 2
    )
    moments_df = (
        melt_finite(df, columns)
        .groupBy("column_no")
        .agg(
            n.alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.when(has_variation("value"), corrected_skewness).alias("skewness"),
        )
    )
    stat_cols = ("mean", "std", "minimum", "q1", "median", "q3", "maximum", "skewness")
    return quartiles_df.join(F.broadcast(moments_df), "column_no", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), *stat_cols
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using the rows where both are finite."""
    lower_triangle_df = (
        df.select(finite_array(columns).alias("values"))
        .select("values", F.posexplode("values").alias("later", "x"))
        .select("later", "x", F.posexplode(F.slice("values", 1, F.col("later") + 1)))
        .toDF("later", "x", "earlier", "y")
        .dropna()
    )
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    r = F.when(
        (F.col("later") == F.col("earlier")) | (F.abs(r) > 1), F.signum(r)
    ).otherwise(r)
    correlations_df = lower_triangle_df.groupBy("later", "earlier").agg(
        F.count("*").alias("n"),
        F.when(has_variation("x") & has_variation("y"), r).alias("r"),
    )
    pairs_df = create_inline_table(
        df.sparkSession,
        [
            (a, b, max(i, j), min(i, j))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ],
        "column_a string, column_b string, later int, earlier int",
    )
    return pairs_df.join(
        F.broadcast(correlations_df), ["later", "earlier"], "left"
    ).select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "r")


def drop_correlated_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Drop each column whose absolute correlation with an earlier one exceeds ``threshold``.

    Returns the pruned DataFrame and a report of each column's drop status and most correlated earlier column.
    """
    r = {
        (a, b): value for a, b, _, value in correlations(df, columns).dropna().collect()
    }
    report_rows = []
    for index, name in enumerate(columns):
        abs_correlations = {
            other: abs(r[name, other])
            for other in columns[:index]
            if (name, other) in r
        }
        most_correlated = max(abs_correlations, key=abs_correlations.get, default=None)
        report_rows.append(
            (
                name,
                most_correlated,
                r.get((name, most_correlated)),
                abs_correlations.get(most_correlated, 0) > threshold,
            )
        )
    pruned_df = df.drop(*(name for name, *_, dropped in report_rows if dropped))
    schema = "column_name string, partner string, r double, dropped boolean"
    return pruned_df, create_inline_table(df.sparkSession, report_rows, schema)
