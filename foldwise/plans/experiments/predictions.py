"""Queries over the model prediction log. Rows are deduplicated on read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import metrics
from foldwise.functions.numeric import cost_from_log, is_finite
from foldwise.operators.scores import roc_auc
from foldwise.sources.schemas import PREDICTION_LOG
from foldwise.sources.tables import read_table


def _read_predictions(
    spark: SparkSession, folder: str, task: str, condition: Column
) -> DataFrame:
    predictions_df = read_table(spark, folder, PREDICTION_LOG)
    valid_df = predictions_df.filter(
        (F.col("task") == task) & is_finite("predicted") & condition
    )
    return valid_df.drop("task").distinct()


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return _read_predictions(spark, folder, "response", F.col("actual").isin(0.0, 1.0))


def _read_labelled_cost_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _read_predictions(spark, folder, "cost", is_finite("actual"))


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and hard-label AUC per evaluation at a 0.5 threshold."""
    confusion = metrics.ConfusionMatrix(F.col("actual") == 1, F.col("predicted") > 0.5)
    per_evaluation = _responses(spark, folder).groupBy("eval_id")
    return per_evaluation.agg(
        confusion.tp.alias("tp"),
        confusion.fp.alias("fp"),
        confusion.fn.alias("fn"),
        confusion.tn.alias("tn"),
        confusion.accuracy().alias("accuracy"),
        confusion.f1().alias("f1"),
        confusion.label_auc().alias("label_auc"),
    )


def classifier_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each evaluation."""
    return roc_auc(
        _responses(spark, folder), ["eval_id"], F.col("actual") == 1, "predicted"
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean absolute error in cost units and R-squared on the log scale per evaluation and fold."""
    metric_inputs = F.col("actual"), F.col("predicted")
    metric_exprs = metrics.cost_mae(*metric_inputs).alias("mae"), metrics.r2(
        *metric_inputs
    ).alias("r2")
    per_fold = _read_labelled_cost_predictions(spark, folder).groupBy("eval_id", "fold")
    return per_fold.agg(F.count("*").alias("cases"), *metric_exprs)


def fair_loss_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Fair loss gradient and Hessian at each cost prediction for use in gradient boosting."""
    residual = F.col("predicted") - F.col("actual")
    return _read_labelled_cost_predictions(spark, folder).select(
        "eval_id",
        "fold",
        "case_id",
        residual.alias("residual"),
        *metrics.fair_derivatives(residual)
    )


def fold_averaged_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Average each unlabelled case's cost predictions across folds after inverting the log transform."""
    return (
        _read_predictions(spark, folder, "cost", F.isnull("actual") | F.isnan("actual"))
        .groupBy("eval_id", "case_id")
        .agg(
            F.count("*").alias("folds"),
            F.avg(cost_from_log("predicted")).alias("predicted_loss"),
        )
    )
