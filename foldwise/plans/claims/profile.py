"""Data profiling queries for the raw claim tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import density, levels, profile
from foldwise.operators.columns import union_with_source
from foldwise.operators.ordering import rows_between
from foldwise.operators.outliers import box_plot_stats
from foldwise.operators.quantiles import approximate_quantiles
from foldwise.plans.claims.features import SELECTED_NUMERIC_COLUMNS, read_claims
from foldwise.sources.outputs import write_parquet
from foldwise.sources.schemas import (
    CLAIM_CATEGORICAL_COLUMNS,
    CLAIM_NUMERIC_COLUMNS,
    CLAIMS_TRAIN,
)
from foldwise.sources.tables import read_table
from foldwise.storage import scratch_folder

NUM_BINS = 10
CORRELATION_THRESHOLD = 0.8
QUANTILE_RELATIVE_ERROR = 0.001


def _read_train_claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLAIMS_TRAIN)


def claim_preview(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 5
) -> DataFrame:
    """Return a slice of the training claims ordered by claim id, by default the first five."""
    return rows_between(_read_train_claims(spark, folder), ["claim_id"], start, stop)


def claim_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, role, missing count and distinct count of every column in both tables."""
    role = (
        F.when(F.col("column_name") == "claim_id", "id")
        .when(F.col("column_name") == "loss", "label")
        .when(F.col("data_type") == "string", "categorical")
        .otherwise("numeric")
    )
    tables = read_claims(spark, folder)
    return union_with_source(
        {split: profile.column_overview(df) for split, df in tables.items()}
    ).select(
        "split",
        "column_name",
        "position",
        "data_type",
        role.alias("role"),
        F.col("rows").alias("claims"),
        "missing",
        "distinct_values",
    )


def claim_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moments, exact quartiles and skewness of the numeric features and ``loss``."""
    return profile.describe(
        _read_train_claims(spark, folder), [*CLAIM_NUMERIC_COLUMNS, "loss"]
    )


def claim_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the numeric features and ``loss`` in one scan, within 0.1% rank error."""
    columns = [*CLAIM_NUMERIC_COLUMNS, "loss"]
    return approximate_quantiles(
        _read_train_claims(spark, folder),
        columns,
        (25, 50, 75),
        QUANTILE_RELATIVE_ERROR,
    )


def claim_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features, one row per cell."""
    return profile.correlations(
        _read_train_claims(spark, folder), CLAIM_NUMERIC_COLUMNS
    )


def claim_correlated_pruning(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report which numeric features are dropped as highly correlated, and write ``pruned_claims``."""
    pruned_df, report_df = profile.drop_correlated_columns(
        _read_train_claims(spark, folder), CLAIM_NUMERIC_COLUMNS, CORRELATION_THRESHOLD
    )
    write_parquet(
        pruned_df, f"{output or scratch_folder(spark, 'claims')}/pruned_claims"
    )
    return report_df


def claim_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric model feature."""
    counts_df = density.histograms(
        _read_train_claims(spark, folder), SELECTED_NUMERIC_COLUMNS, NUM_BINS
    )
    return counts_df.withColumnRenamed("rows", "claims")


def claim_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a scatter matrix of the numeric model features, as a 10x10 histogram per pair."""
    counts_df = density.pair_density(
        _read_train_claims(spark, folder), SELECTED_NUMERIC_COLUMNS, NUM_BINS
    )
    return counts_df.withColumnRenamed("rows", "claims")


def claim_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for the numeric model features."""
    return box_plot_stats(_read_train_claims(spark, folder), SELECTED_NUMERIC_COLUMNS)


def claim_level_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute level frequencies for each categorical column in both tables, flagging rare and dominant levels."""
    counts_df = levels.level_frequencies(
        read_claims(spark, folder), CLAIM_CATEGORICAL_COLUMNS
    )
    return counts_df.withColumnRenamed("rows", "claims")


def claim_level_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find levels present in only one table, which are either unseen in training or unused in scoring."""
    unmatched_df = levels.find_unmatched_levels(
        *read_claims(spark, folder).values(), CLAIM_CATEGORICAL_COLUMNS
    )
    return unmatched_df.withColumnRenamed("rows", "claims")
