"""Clean and encode the train and test claim tables into a shared feature space."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import log_cost
from foldwise.learning.study import Study, cross_validation_fits
from foldwise.operators.columns import union_with_source
from foldwise.operators.encoding import (
    FeatureEncoder,
    fit_shared_categories,
    fit_mean_imputation,
)
from foldwise.operators.splits import fold_by_order, with_consecutive_folds
from foldwise.sources.outputs import write_features
from foldwise.sources.schemas import (
    CLAIM_CATEGORICAL_COLUMNS,
    CLAIM_NUMERIC_COLUMNS,
    CLAIMS_TEST,
    CLAIMS_TRAIN,
)
from foldwise.sources.tables import read_table
from foldwise.storage import (
    checkpoint_dataframe,
    scratch_folder,
    create_inline_table,
    repartition_small_scan,
)

NUM_FOLDS = 10
# Excluded from all models because each is highly correlated with another numeric column.
REDUNDANT_NUMERIC_COLUMNS = ("cont9", "cont10", "cont11", "cont13")
SELECTED_NUMERIC_COLUMNS = tuple(
    name for name in CLAIM_NUMERIC_COLUMNS if name not in REDUNDANT_NUMERIC_COLUMNS
)
LABELLED_FILTER = "target IS NOT NULL"
TEST_FILTER = "split = 'test'"


def read_claims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "train": read_table(spark, folder, CLAIMS_TRAIN),
        "test": read_table(spark, folder, CLAIMS_TEST),
    }


@dataclass(frozen=True)
class ClaimFeatures:
    """The claim tables and their encoders, keyed by split.

    The ``target`` is the shifted log of the cost. Claims with a non-null target are *labelled*.
    """

    tables: dict[str, DataFrame]
    encoders: dict[str, FeatureEncoder]

    @classmethod
    def fit(cls, tables: dict[str, DataFrame]) -> "ClaimFeatures":
        imputers = fit_mean_imputation(tables["train"], SELECTED_NUMERIC_COLUMNS)
        categories = fit_shared_categories(tables, CLAIM_CATEGORICAL_COLUMNS)
        return cls(
            tables,
            {
                split: FeatureEncoder(
                    imputers, categories[split], indicators_first=True
                )
                for split in tables
            },
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ClaimFeatures":
        return cls.fit(read_claims(spark, folder))

    @property
    def feature_names(self) -> list[str]:
        """One-hot indicator names, then numeric feature names. Identical for every split."""
        return self.encoders["train"].feature_names

    def matrix(self) -> DataFrame:
        """Return each claim's human-readable features, ``target`` and ``features`` vector."""

        def encode_split(split: str, encoder: FeatureEncoder) -> DataFrame:
            target = (
                log_cost("loss") if split == "train" else F.lit(None).cast("double")
            )
            claims_df = repartition_small_scan(self.tables[split], "claim_id")
            return claims_df.select(
                "claim_id",
                *encoder.readable(),
                target.alias("target"),
                encoder.unrolled_features()
            )

        encoded_df = union_with_source(
            {split: encode_split(split, self.encoders[split]) for split in self.tables}
        )
        return encoded_df.select(
            "split",
            "claim_id",
            "indicators",
            "width",
            *SELECTED_NUMERIC_COLUMNS,
            "target",
            "features"
        )

    @cached_property
    def vectors(self) -> DataFrame:
        return checkpoint_dataframe(
            self.matrix().selectExpr(
                "split", "claim_id AS row_id", "target", "features"
            )
        )

    @cached_property
    def train_only(self) -> "ClaimFeatures":
        """The features restricted to the training split, for jobs that do not score test claims."""
        return ClaimFeatures({"train": self.tables["train"]}, self.encoders)

    def study(
        self, *fits: tuple[str, str], folds: int = 0, order: Column | None = None
    ) -> Study:
        """Build a study for the given fits.

        If ``folds`` is set, labelled rows get a contiguous ``fold`` by ``order`` (default: claim id).
        """
        df = self.vectors
        if folds:
            fold = fold_by_order(
                df.filter(LABELLED_FILTER),
                F.col("row_id") if order is None else order,
                folds,
            )
            df = df.withColumn("fold", F.when(F.expr(LABELLED_FILTER), fold))
        return Study.of(df, len(self.feature_names), *fits)

    def cross_validated(
        self, folds: int = NUM_FOLDS, order: Column | None = None
    ) -> Study:
        return self.train_only.study(
            *cross_validation_fits(folds), folds=folds, order=order
        )


def claim_feature_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each claim's indicators, numeric features and target, and write the vectors and feature names.

    Near-constant columns are dropped, rare levels are merged, and levels found in only one table are ignored.
    """
    features = ClaimFeatures.read(spark, folder)
    output = output or scratch_folder(spark, "claims")
    names_df = create_inline_table(
        spark, enumerate(features.feature_names), "index int, name string"
    )
    return write_features(features.matrix(), names_df, output).drop("features")


def claim_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled claims to ten contiguous folds in claim id order."""
    labelled_df = read_table(spark, folder, CLAIMS_TRAIN).filter(
        log_cost("loss").isNotNull()
    )
    return with_consecutive_folds(labelled_df.select("claim_id"), "claim_id", NUM_FOLDS)
