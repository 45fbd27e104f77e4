"""Buyer spend queries: distributions, outliers and principal components."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.metrics import r2
from foldwise.learning.forest import SINGLE_TREE, forest_predictions
from foldwise.learning.study import Study
from foldwise.operators.density import kernel_density, pair_density
from foldwise.operators.ordering import rows_at, with_row_index
from foldwise.operators.profile import describe
from foldwise.operators.splits import shuffled_split
from foldwise.plans.segments.space import (
    DIMENSIONS,
    SpendSpace,
    channel_name,
    has_positive_spend,
)
from foldwise.sources.schemas import SPEND_CATEGORIES
from foldwise.storage import checkpoint_dataframe, create_inline_table

# Row positions of the sample buyers tracked across reports.
TRACKED_POSITIONS = (90, 60, 437)


def spend_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log spend of inlier buyers, with a new row index and the channel name."""
    inliers_df = SpendSpace.read(spark, folder).kept.drop("region_code")
    return with_row_index(inliers_df, ["buyer_id"]).select(
        "buyer_id", "position", channel_name(), *SPEND_CATEGORIES
    )


def spend_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return log amounts outside their category's Tukey fences, flagging buyers with multiple outliers."""
    space = SpendSpace.read(spark, folder)
    return (
        space.fences.breaches(space.logs, "buyer_id")
        .withColumnsRenamed({"column_name": "category", "value": "log_amount"})
        .withColumn("repeated", F.col("flags") > 1)
    )


def spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the raw amounts, whose skew motivates the log transform used elsewhere."""
    stats_df = describe(SpendSpace.read(spark, folder).buyers, SPEND_CATEGORIES)
    return stats_df.withColumnRenamed("column_name", "category")


def typical_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return log spend statistics and the geometric mean spend per category, excluding outliers."""
    return (
        describe(SpendSpace.read(spark, folder).kept, SPEND_CATEGORIES)
        .withColumnsRenamed({"column_name": "category", "n": "buyers"})
        .withColumn("typical_amount", F.exp("mean"))
        .drop("skewness")
    )


def spend_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scatter matrix of log spend as a 10x10 histogram per pair of categories."""
    counts_df = pair_density(
        SpendSpace.read(spark, folder).logs, SPEND_CATEGORIES, bins=10
    )
    return counts_df.toDF("category_a", "category_b", "bin_a", "bin_b", "buyers")


def spend_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return a kernel density estimate of log spend per category, evaluated at 1,000 points."""
    density_df = kernel_density(
        SpendSpace.read(spark, folder).logs, SPEND_CATEGORIES, points=1000
    )
    return density_df.withColumnRenamed("column_name", "category").drop("n")


def spend_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadings and explained variance ratio of each principal component of log spend."""
    components = SpendSpace.read(spark, folder).components
    component_stats = (
        zip(components.shares, components.loadings) if components.exist else ()
    )
    rows = [
        (f"Dimension {index}", ratio, *loadings)
        for index, (ratio, loadings) in enumerate(component_stats, 1)
    ]
    loadings_schema = ", ".join(f"{name} double" for name in SPEND_CATEGORIES)
    return create_inline_table(
        spark, rows, f"dimension string, explained_variance double, {loadings_schema}"
    )


def spend_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usable buyer's first two PCA scores and the spend amounts reconstructed from them."""
    space = SpendSpace.read(spark, folder)
    projected_df = space.plane.place(
        space.buyers.filter(has_positive_spend() & space.components.exist)
    )
    return projected_df.select("buyer_id", "kept", *DIMENSIONS).withColumns(
        space.amounts()
    )


def tracked_buyers(
    spark: SparkSession, folder: str, positions: Sequence[int] = TRACKED_POSITIONS
) -> DataFrame:
    """Return the buyers at the given row positions with their PCA scores, numbered in request order."""
    space = SpendSpace.read(spark, folder)
    tracked_df = space.plane.place(rows_at(space.buyers, ["buyer_id"], positions))
    return tracked_df.select(
        F.col("request_no").alias("sample_no"),
        "position",
        "buyer_id",
        *SPEND_CATEGORIES,
        *DIMENSIONS,
    )


def spend_feature_relevance(
    spark: SparkSession, folder: str, category: str = "detergents_paper"
) -> DataFrame:
    """Predict one category from the other five. A high test R-squared means it is largely redundant."""
    feature_columns = [name for name in SPEND_CATEGORIES if name != category]
    complete_df = SpendSpace.read(spark, folder).buyers.dropna(subset=SPEND_CATEGORIES)
    split_df = shuffled_split(
        complete_df, "buyer_id", Fraction(1, 4), seed=12
    ).rows.select(
        F.col("buyer_id").alias("row_id"),
        "split",
        F.array(*feature_columns).cast("array<double>").alias("features"),
        F.col(category).alias("actual"),
        F.col(category).alias("target"),
    )
    study = Study.of(
        checkpoint_dataframe(split_df),
        len(feature_columns),
        ("split = 'train'", "split = 'test'"),
    )
    predictions_df = forest_predictions(study, replace(SINGLE_TREE, bins=128))
    holdout_df = checkpoint_dataframe(
        predictions_df.selectExpr(
            "row_id AS buyer_id", "actual", "prediction AS predicted"
        )
    )
    [r2_score] = holdout_df.agg(r2(F.col("actual"), F.col("predicted"))).first()
    return holdout_df.withColumn("r2", F.lit(r2_score).cast("double"))
