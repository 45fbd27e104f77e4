"""Split the calls and prepare their features, folds and class weights."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import decode, parse_yes_no
from foldwise.learning.study import Study, cross_validation_fits
from foldwise.operators.columns import numeric_columns, text_columns
from foldwise.operators.density import pair_density
from foldwise.operators.encoding import (
    FeatureEncoder,
    IndicatorTable,
    NumericFeature,
    fit_one_hot,
    fit_standard_scaling,
)
from foldwise.operators.profile import correlations, describe
from foldwise.operators.splits import (
    TrainTestSplit,
    balanced_weight,
    round_robin_fold,
    shuffled_split,
)
from foldwise.running import run_concurrently
from foldwise.sources.outputs import write_features
from foldwise.sources.schemas import CAMPAIGN_CALLS
from foldwise.sources.tables import read_table
from foldwise.storage import checkpoint_dataframe, scratch_folder

TEST_FRACTION = Fraction(3, 10)
SPLIT_SEED = 1
# Duration is only known after a call (target leakage); the other two are redundant with poutcome.
EXCLUDED_COLUMNS = ("duration", "pdays", "previous")
NON_FEATURE_COLUMNS = ("call_id", "label")
TRAIN_FILTER = "split = 'train'"
HOLDOUT_FILTERS = TRAIN_FILTER, "split = 'test'"


def _read_calls(spark: SparkSession, folder: str, outcome_filter: Column) -> DataFrame:
    calls_df = read_table(spark, folder, CAMPAIGN_CALLS).filter(
        outcome_filter & ~F.col("credit_default").eqNullSafe("yes")
    )
    return calls_df.withColumn("label", parse_yes_no("y")).drop("y", *EXCLUDED_COLUMNS)


def read_eligible_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read calls with a known outcome (``label``), excluding customers known to be in default."""
    return _read_calls(spark, folder, F.col("y").isin("yes", "no"))


def read_unlabelled_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read calls with no outcome yet, excluding customers known to be in default."""
    return _read_calls(spark, folder, F.isnull("y"))


def with_log_contacts(calls_df: DataFrame) -> DataFrame:
    """Log-transform the contact count (``campaign``) for modelling."""
    return calls_df.withColumn("campaign", F.log("campaign"))


def split_calls(calls_df: DataFrame) -> TrainTestSplit:
    return shuffled_split(
        calls_df, "call_id", TEST_FRACTION, SPLIT_SEED, stratify="label"
    )


def build_fold_filters(num_folds: int) -> list[tuple[str, str]]:
    """Build the train/validation filters for stratified cross-validation with five or ten folds."""
    return cross_validation_fits(num_folds, f"fold_of_{num_folds}")


def _fold_columns() -> list[Column]:
    position = F.when(F.expr(TRAIN_FILTER), F.col("class_position"))
    return [
        round_robin_fold(position, num_folds).alias(f"fold_of_{num_folds}")
        for num_folds in (5, 10)
    ]


@dataclass(frozen=True)
class CallFeatures:
    """Call features by split. Scaling is fitted per split; category levels come from the training set."""

    split: TrainTestSplit
    numbers: dict[str, list[NumericFeature]]
    texts: list[str]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "CallFeatures":
        calls_df = with_log_contacts(read_eligible_calls(spark, folder))
        numeric_cols = numeric_columns(calls_df, NON_FEATURE_COLUMNS)
        split = split_calls(calls_df)
        split = replace(split, rows=checkpoint_dataframe(split.rows))
        scalers = run_concurrently(
            spark,
            lambda df: fit_standard_scaling(df, numeric_cols),
            split.parts.values(),
        )
        return cls(split, dict(zip(split.parts, scalers)), text_columns(calls_df))

    @cached_property
    def encoders(self) -> dict[str, FeatureEncoder]:
        categories = fit_one_hot(self.split.train, self.texts)
        return {
            name: FeatureEncoder(scalers, categories, by_name=True)
            for name, scalers in self.numbers.items()
        }

    @property
    def feature_names(self) -> list[str]:
        """Numeric feature names, then one-hot indicators sorted by name. Identical for both splits."""
        return self.encoders["train"].feature_names

    def per_split(self, get_columns: Callable[[str], list]) -> DataFrame:
        splits = self.split.parts.items()
        return DataFrame.union(
            *(
                df.select("call_id", "split", "label", *get_columns(name))
                for name, df in splits
            )
        )

    @cached_property
    def vectors(self) -> DataFrame:
        df = checkpoint_dataframe(
            self.per_split(
                lambda name: [*_fold_columns(), self.encoders[name].features()]
            )
        )
        return df.selectExpr("*", "call_id AS row_id", "label AS target")

    def study(self, *fits: tuple[str, str]) -> Study:
        """Build a study of only the calls that the given fits train on or score."""
        study = Study.of(self.vectors, len(self.feature_names), *fits)
        return study.with_rows(study.rows.filter("size(trains) + size(scores) > 0"))


def campaign_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the eligible calls 70/30 into train and test sets, stratified by label."""
    return split_calls(read_eligible_calls(spark, folder)).rows.select(
        "call_id", "label", "split", "position"
    )


def campaign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training calls to stratified folds for 5-fold and 10-fold cross-validation."""
    return split_calls(read_eligible_calls(spark, folder)).train.select(
        "call_id", "label", *_fold_columns()
    )


def campaign_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class percentage and balanced class weight for each training call."""
    split = split_calls(read_eligible_calls(spark, folder))
    class_percents = {
        label: 100 * count / split.train_size
        for label, count in split.train_counts.items()
    }
    return split.train.select(
        "call_id",
        "label",
        decode("label", class_percents, 0.0).alias("class_percent"),
        balanced_weight("label", split.train_counts).alias("weight"),
    )


def campaign_feature_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each call's standardised and one-hot features, and write the vectors and feature names."""
    features = CallFeatures.read(spark, folder)
    output = output or scratch_folder(spark, "campaign")
    scalers = features.numbers
    text_cols = features.texts
    encoder = IndicatorTable.fit(
        features.split.train,
        [scaler.column for scaler in scalers["train"]],
        sorted(text_cols),
    )
    scaled_df = features.per_split(
        lambda name: [*(scaler.value() for scaler in scalers[name]), *text_cols]
    )
    return write_features(
        encoder.encode(scaled_df, "call_id", text_cols), encoder.feature_names(), output
    ).drop("features")


def read_numeric_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw numeric features of the training calls, plus the log contact count."""
    calls_df = read_eligible_calls(spark, folder).withColumn(
        "log_campaign", F.log("campaign")
    )
    return checkpoint_dataframe(
        split_calls(calls_df).train.select(
            numeric_columns(calls_df, NON_FEATURE_COLUMNS)
        )
    )


def campaign_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric training features, including the skewness of the raw and log contact counts."""
    numeric_df = read_numeric_training_features(spark, folder)
    return describe(numeric_df, numeric_df.columns)


def campaign_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the numeric model features on the training set."""
    numeric_df = read_numeric_training_features(spark, folder).drop("campaign")
    return correlations(numeric_df, numeric_df.columns)


def campaign_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a scatter matrix of the raw numeric training features, as a 10x10 histogram per pair."""
    numeric_df = read_numeric_training_features(spark, folder).drop("log_campaign")
    return pair_density(numeric_df, numeric_df.columns, bins=10).withColumnRenamed(
        "rows", "calls"
    )
