"""Nearest-neighbour search over calls and neighbour-based rebalancing of the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import to_array
from foldwise.learning.neighbours import nearest_neighbours
from foldwise.learning.resampling import boundary_links, rebalanced, synthetic_rows
from foldwise.learning.study import Study
from foldwise.plans.campaign.features import HOLDOUT_FILTERS, TRAIN_FILTER, CallFeatures
from foldwise.sources.outputs import write_parquet
from foldwise.storage import scratch_folder

NUM_NEIGHBOURS = 5
APPROXIMATE_RECALL = 0.95


def _build_training_study(spark: SparkSession, folder: str) -> Study:
    return CallFeatures.read(spark, folder).study((TRAIN_FILTER, "false"))


def _find_neighbours(spark: SparkSession, folder: str, recall: float) -> DataFrame:
    knn_df = nearest_neighbours(
        CallFeatures.read(spark, folder).study(HOLDOUT_FILTERS),
        NUM_NEIGHBOURS,
        recall=recall,
    )
    return knn_df.select(
        "call_id", F.posexplode("neighbours").alias("index", "neighbour")
    ).select(
        "call_id",
        (F.col("index") + 1).alias("place"),
        F.col("neighbour.row_id").alias("neighbour_id"),
        "neighbour.sq_distance",
    )


def campaign_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest training calls to each test call using exact search."""
    return _find_neighbours(spark, folder, recall=1.0)


def campaign_neighbours_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate nearest neighbours with about 95% recall, using far fewer comparisons."""
    return _find_neighbours(spark, folder, APPROXIMATE_RECALL)


def campaign_boundary_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find Tomek links in the training set: mutual nearest neighbours with different labels."""
    return boundary_links(_build_training_study(spark, folder)).drop("fit")


def campaign_oversampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the synthetic minority samples (SMOTE) that balance the training set, with their lineage."""
    label = F.col("target").cast("int").alias("label")
    study = _build_training_study(spark, folder)
    features = to_array("features", study.width).alias("features")
    return synthetic_rows(study).select(
        "synthetic_no", label, "source_id", "neighbour_id", "gap", features
    )


def campaign_rebalancing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the original and synthetic training rows, flagging those removed as Tomek links.

    The retained rows are written to ``rebalanced_calls`` with their labels and features.
    """
    study = rebalanced(_build_training_study(spark, folder))
    output = output or scratch_folder(spark, "campaign")
    retained_df = study.training.selectExpr(
        "row_id AS row_no", "int(target) AS label", "features"
    )
    write_parquet(retained_df, f"{output}/rebalanced_calls")
    return study.rows.select(
        F.col("row_id").alias("row_no"),
        "call_id",
        F.col("target").cast("int").alias("label"),
        "source_id",
        "neighbour_id",
        "gap",
        (F.size("trains") == 0).alias("removed"),
    )
