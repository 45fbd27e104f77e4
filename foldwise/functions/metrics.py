"""Evaluation metrics and loss functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import has_variation

# The Fair loss is nearly quadratic for residuals below this and nearly linear above it.
FAIR_CONSTANT = 0.7


def cost_mae(actual: Column, predicted: Column) -> Column:
    """Aggregate shifted log costs into a mean absolute error in original cost units. The shift cancels out."""
    return F.avg(F.abs(F.exp(predicted) - F.exp(actual)))


def r2(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for R-squared, which is null if the actual values are constant."""
    error = predicted - actual
    return F.when(
        has_variation(actual), 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    )


class ConfusionMatrix:
    """Aggregate expressions for a binary confusion matrix. Spark computes each count only once."""

    def __init__(self, actual_positive: Column, predicted_positive: Column):
        self.tp = F.count_if(actual_positive & predicted_positive)
        self.fp = F.count_if(~actual_positive & predicted_positive)
        self.fn = F.count_if(actual_positive & ~predicted_positive)
        self.tn = F.count_if(~actual_positive & ~predicted_positive)

    def accuracy(self) -> Column:
        return F.try_divide(self.tp + self.tn, self.tp + self.fp + self.fn + self.tn)

    def f1(self) -> Column:
        """Return the F1 score of the positive class, or 0 if it is undefined."""
        return F.coalesce(
            F.try_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn), F.lit(0.0)
        )

    def label_auc(self) -> Column:
        """Return the AUC of hard labels (the mean of sensitivity and specificity), or null if a class is absent."""
        return (
            F.try_divide(self.tp, self.tp + self.fn)
            + F.try_divide(self.tn, self.tn + self.fp)
        ) / 2


def confusion_at_threshold(threshold: float) -> ConfusionMatrix:
    """Build the confusion matrix for a 0/1 ``target``, treating a ``prediction`` above the threshold as positive."""
    return ConfusionMatrix(F.col("target") == 1, F.col("prediction") > threshold)


def fair_derivatives(residual: Column, constant: float = FAIR_CONSTANT) -> list[Column]:
    """Return the ``gradient`` and ``hessian`` columns of the Fair loss for a residual."""
    damping = constant / (F.abs(residual) + constant)
    return [
        (residual * damping).alias("gradient"),
        (damping * damping).alias("hessian"),
    ]
