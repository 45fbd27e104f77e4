"""Density curves that show why spend and contact counts are log-transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.columns import union_with_source
from foldwise.operators.density import kernel_density
from foldwise.plans.campaign.features import read_numeric_training_features
from foldwise.sources.schemas import BUYER_SPEND, SPEND_CATEGORIES
from foldwise.sources.tables import read_table

# Densities below this threshold lose floating-point precision and are reported as 0.
MIN_DENSITY = 1e-300


def raw_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 1,000-point kernel density estimate for each raw spend column and numeric campaign training feature."""
    tables = {
        "spend": read_table(spark, folder, BUYER_SPEND).select(*SPEND_CATEGORIES),
        "campaign": read_numeric_training_features(spark, folder).drop("log_campaign"),
    }
    curves_df = union_with_source(
        {
            name: kernel_density(df, df.columns, points=1000)
            for name, df in tables.items()
        },
        "source",
    )
    return curves_df.withColumn(
        "density",
        F.when(F.col("density") >= MIN_DENSITY, F.col("density")).otherwise(0.0),
    )
