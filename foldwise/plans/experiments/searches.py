"""Queries over the cross-validation log of past hyperparameter searches. Fold 0 is the held-out test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_sum, is_finite
from foldwise.operators import scores
from foldwise.operators.outliers import grouped_box_plot_stats
from foldwise.sources.outputs import write_csv
from foldwise.sources.schemas import FOLD_SCORES
from foldwise.sources.tables import read_table
from foldwise.storage import checkpoint_dataframe, scratch_folder

SEARCH_KEY = ("search_id", "model")
CANDIDATE_KEY = (*SEARCH_KEY, "candidate")
EARLY_STOPPING_PATIENCE = 100
FOLD_COLUMN_NAMES = {fold: f"fold_{fold}" for fold in range(1, 11)} | {0: "test_score"}


def _read_validation_fits(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    fits_df = read_table(spark, folder, FOLD_SCORES).filter("fold >= 1")
    return fits_df.select(*CANDIDATE_KEY, "fold", *columns).distinct()


def fold_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's fold score mean, standard deviation and range, failure count and total fit time."""
    return (
        _read_validation_fits(spark, folder, "score", "fit_seconds")
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *scores.score_figures("score"),
            finite_sum("fit_seconds").alias("total_seconds"),
        )
    )


def fold_score_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each candidate's fold scores to compare their variability."""
    fits_df = _read_validation_fits(spark, folder, "score").filter(is_finite("score"))
    return grouped_box_plot_stats(
        fits_df, CANDIDATE_KEY, "score", 10.0**-scores.SCORE_DECIMALS
    ).withColumnRenamed("n", "folds")


def fold_score_sheet(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pivot fold and test scores to one row per candidate, write them to ``score_sheet`` and return them."""
    fold_scores_df = read_table(spark, folder, FOLD_SCORES)
    pivoted_df = checkpoint_dataframe(
        scores.score_sheet(fold_scores_df, CANDIDATE_KEY, "score", FOLD_COLUMN_NAMES)
    )
    write_csv(pivoted_df, f"{output or scratch_folder(spark, 'export')}/score_sheet")
    return pivoted_df


def best_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best hyperparameters for each search and model, ignoring held-out test scores."""
    fits_df = _read_validation_fits(spark, folder, "params", "score").filter(
        is_finite("score")
    )
    return scores.winning_candidates(fits_df, SEARCH_KEY)


def early_stopping_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Determine the number of boosting rounds for each candidate from its mean error curve across folds."""
    curves_df = (
        _read_validation_fits(spark, folder, "error_curve")
        .filter(F.isnotnull("error_curve"))
        .withColumn("error_curve", scores.finite_start(F.col("error_curve")))
    )
    return scores.early_stopping(
        curves_df, CANDIDATE_KEY, "error_curve", EARLY_STOPPING_PATIENCE
    )
