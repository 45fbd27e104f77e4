"""Preprocess buyer spend: log transform, outlier removal and PCA projection.

A buyer is *usable* if all six amounts are positive, and an *inlier* (``kept``) if, in addition, no log
amount is an outlier. PCA is fitted on inliers only, but any usable buyer can be projected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import decode
from foldwise.learning.components import Components
from foldwise.operators.outliers import Fences
from foldwise.sources.schemas import BUYER_SPEND, SPEND_CATEGORIES
from foldwise.sources.tables import read_table
from foldwise.storage import checkpoint_dataframe

DIMENSIONS = ("dim1", "dim2")
# Maps channel codes to display names.
CHANNELS = {1: "Hotel/Restaurant/Cafe", 2: "Retailer"}
UNKNOWN_CHANNEL = "unknown"


def has_positive_spend() -> Column:
    return F.expr(" AND ".join(f"{name} > 0" for name in SPEND_CATEGORIES))


def channel_name() -> Column:
    return decode("channel", CHANNELS, UNKNOWN_CHANNEL).alias("channel_name")


@dataclass(frozen=True)
class SpendProjection:
    """Fitted outlier fences and principal components for projecting raw buyer records."""

    fences: Fences
    components: Components

    def place(
        self, buyers_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
    ) -> DataFrame:
        """Add the ``kept`` inlier flag and the leading PCA scores as ``dimensions`` (null if undefined)."""
        log_amounts = [F.log(name) for name in SPEND_CATEGORIES]
        scores = self.components.project(log_amounts)
        score_columns = {
            name: F.when(F.lit(self.components.exist), score)
            for name, score in zip(dimensions, scores)
        }
        return buyers_df.withColumns(
            {"kept": self.fences.encloses(log_amounts).eqNullSafe(True)} | score_columns
        )


@dataclass(frozen=True)
class SpendSpace:
    """Spend preprocessing pipeline whose stages are fitted lazily on first access."""

    buyers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SpendSpace":
        return cls(read_table(spark, folder, BUYER_SPEND))

    @cached_property
    def logs(self) -> DataFrame:
        """Usable buyers, with each amount replaced by its natural log."""
        return self.buyers.filter(has_positive_spend()).withColumns(
            {name: F.log(name) for name in SPEND_CATEGORIES}
        )

    @cached_property
    def fences(self) -> Fences:
        return Fences.fit(self.logs, SPEND_CATEGORIES)

    @cached_property
    def kept(self) -> DataFrame:
        return self.logs.filter(self.fences.encloses())

    @cached_property
    def components(self) -> Components:
        return Components.fit(self.kept, SPEND_CATEGORIES)

    @property
    def plane(self) -> SpendProjection:
        return SpendProjection(self.fences, self.components)

    @cached_property
    def points(self) -> DataFrame:
        """The channel and first two PCA scores of each inlier buyer."""
        projected_df = self.plane.place(
            self.buyers.filter(has_positive_spend())
        ).filter(F.col("kept") & self.components.exist)
        return checkpoint_dataframe(
            projected_df.select("buyer_id", "channel", *DIMENSIONS)
        )

    def amounts(self) -> dict[str, Column]:
        """Return expressions that reconstruct the six spend amounts from the first two PCA scores."""
        return {
            name: F.exp(value)
            for name, value in self.components.reconstruct(DIMENSIONS).items()
        }
