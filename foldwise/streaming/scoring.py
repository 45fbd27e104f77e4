"""Streaming inference with a saved feature encoder and model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.numeric import cost_from_log
from foldwise.learning.linear import LinearModel
from foldwise.operators.encoding import FeatureEncoder
from foldwise.sources import saved


@dataclass(frozen=True)
class CostScorer:
    """Predicts the cost of raw claims. Scoring is a single stateless projection inside the JVM."""

    encoder: FeatureEncoder
    model: LinearModel

    def score(self, claims: DataFrame) -> DataFrame:
        encoded = claims.select("claim_id", self.encoder.features())
        scored = encoded.select(
            "claim_id", self.model.predict("features").alias("prediction")
        )
        return scored.withColumn("predicted_loss", cost_from_log("prediction"))


@dataclass(frozen=True)
class PassScorer:
    """Predicts a student's pass probability by logistic regression with inverse regularization strength ``c``."""

    encoder: FeatureEncoder
    model: LinearModel
    c: float

    def score(self, students: DataFrame) -> DataFrame:
        encoded = students.select(
            "student_id",
            F.isnull("passed").alias("newly_enrolled"),
            self.encoder.features(),
        )
        probability = 1 / (1 + F.exp(-self.model.predict("features")))
        scored = encoded.withColumns(
            {"c": F.lit(self.c), "pass_probability": probability}
        ).drop("features")
        return scored.withColumn("needs_help", F.col("pass_probability") <= 0.5)


def score_stream(
    stream: DataFrame, scorer_folder: str, folder: str
) -> DataStreamWriter:
    """Append a saved scorer's output to ``predictions``. The file sink's log guarantees exactly-once writes."""
    scorer = saved.load(stream.sparkSession, scorer_folder)
    writer = scorer.score(stream).writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/predictions", checkpointLocation=f"{folder}/progress"
    )
