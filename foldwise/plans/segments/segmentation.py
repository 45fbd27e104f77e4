"""Fit buyer segments, profile them, and validate them against the sales channel."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import decode
from foldwise.learning.mixture import GaussianMixtureModel, fit_mixtures
from foldwise.learning.search import Ranking
from foldwise.learning.silhouette import approximate_silhouettes, with_silhouettes
from foldwise.operators.ordering import rows_at
from foldwise.plans.segments.space import (
    CHANNELS,
    DIMENSIONS,
    UNKNOWN_CHANNEL,
    SpendProjection,
    SpendSpace,
    channel_name,
    has_positive_spend,
)
from foldwise.plans.segments.spend import TRACKED_POSITIONS
from foldwise.sources import saved
from foldwise.sources.outputs import write_csv, write_parquet
from foldwise.sources.schemas import SPEND_CATEGORIES
from foldwise.storage import checkpoint_dataframe, scratch_folder, create_inline_table

NUM_SEGMENTS = 2
CANDIDATE_SEGMENT_COUNTS = range(2, 8)
COMPONENT_SCHEMA = "segment int, weight double, mean1 double, mean2 double, variance1 double, variance2 double, buyers bigint"


@dataclass(frozen=True)
class SegmentationModel:
    """Serializable PCA projection and Gaussian mixture for assigning segments to raw buyer records."""

    plane: SpendProjection
    mixture: GaussianMixtureModel | None

    def segment(self) -> Column:
        return (
            self.mixture.segment() if self.mixture else F.lit(None).cast("int")
        ).alias("segment")

    def assign(self, buyers_df: DataFrame) -> DataFrame:
        """Add the PCA scores, the predicted ``segment`` and its ``probability``."""
        probability = (
            self.mixture.probability() if self.mixture else F.lit(None).cast("double")
        )
        return self.plane.place(buyers_df).withColumns(
            {"segment": self.segment(), "probability": probability}
        )


@dataclass(frozen=True)
class Segmentation:
    """A Gaussian mixture fitted to the inlier buyers. ``mixture`` is None if there is no data to fit."""

    space: SpendSpace
    mixture: GaussianMixtureModel | None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Segmentation":
        space = SpendSpace.read(spark, folder)
        return cls(
            space,
            next(iter(fit_mixtures(space.points, DIMENSIONS, [NUM_SEGMENTS])), None),
        )

    @property
    def segmenter(self) -> SegmentationModel:
        return SegmentationModel(self.space.plane, self.mixture)

    def assignments(self) -> DataFrame:
        """Return each buyer's status, plus PCA scores, segment and segment probability for usable buyers."""
        status = (
            F.when(F.col("kept"), "kept")
            .when(has_positive_spend(), "outlier")
            .otherwise("unusable")
        )
        assigned_df = self.segmenter.assign(self.space.buyers)
        return assigned_df.select(
            "buyer_id", status.alias("status"), *DIMENSIONS, "segment", "probability"
        )

    def profiles(self) -> DataFrame:
        """Return each segment's centroid as rounded spend amounts, plus the overall mean for comparison."""
        buyers_df = self.space.buyers
        centroids = self.mixture.means if self.mixture else ()
        centroid_rows = [
            (f"Segment {index}", *centroid) for index, centroid in enumerate(centroids)
        ]
        centroids_df = create_inline_table(
            buyers_df.sparkSession,
            centroid_rows,
            "profile string, dim1 double, dim2 double",
        )
        amounts = (
            F.rint(amount).alias(name) for name, amount in self.space.amounts().items()
        )
        return centroids_df.select("profile", *amounts).union(
            buyers_df.agg(F.lit("mean"), *map(F.avg, SPEND_CATEGORIES))
        )


def _build_component_rows(
    mixture: GaussianMixtureModel, counts: dict[int, int]
) -> list[tuple]:
    parameters = enumerate(zip(mixture.weights, mixture.means, mixture.variances))
    return [
        (i, weight, *means, *variances, counts.get(i, 0))
        for i, (weight, means, variances) in parameters
    ]


def buyer_segmentation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the segmentation job: write ``assignments``, ``profiles`` and ``model``, and return the assignments."""
    output = output or scratch_folder(spark, "segments")
    segmentation = Segmentation.read(spark, folder)
    write_csv(segmentation.profiles(), f"{output}/profiles")
    saved.save(spark, segmentation.segmenter, f"{output}/model")
    return write_parquet(segmentation.assignments(), f"{output}/assignments")


def spend_component_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's six principal component scores and segment, plus the sample number of tracked buyers."""
    segmentation = Segmentation.read(spark, folder)
    buyers_df = segmentation.space.buyers
    dimensions = [f"dim{index + 1}" for index in range(len(SPEND_CATEGORIES))]
    tracked_df = rows_at(buyers_df.select("buyer_id"), ["buyer_id"], TRACKED_POSITIONS)
    scores_df = segmentation.space.plane.place(buyers_df, dimensions).join(
        F.broadcast(tracked_df), "buyer_id", "left"
    )
    return scores_df.select(
        "buyer_id",
        F.col("request_no").alias("sample_no"),
        *dimensions,
        segmentation.segmenter.segment(),
    )


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's centroid on the original spend scale, alongside the overall mean."""
    return Segmentation.read(spark, folder).profiles()


def segment_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight, means, variances and buyer count of both mixture components."""
    segmentation = Segmentation.read(spark, folder)
    counts = dict(
        segmentation.space.points.groupBy(segmentation.segmenter.segment())
        .count()
        .collect()
    )
    return create_inline_table(
        spark,
        (
            _build_component_rows(segmentation.mixture, counts)
            if segmentation.mixture
            else []
        ),
        COMPONENT_SCHEMA,
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, centroid, standard deviations and mean probability of the inliers in each segment."""
    stddev_exprs = (F.stddev_pop(name).alias(f"std_{name}") for name in DIMENSIONS)
    mean_exprs = (
        F.avg(name).alias(f"mean_{name}") for name in (*DIMENSIONS, "probability")
    )
    inliers_df = (
        Segmentation.read(spark, folder).assignments().filter("status = 'kept'")
    )
    return inliers_df.groupBy("segment").agg(
        F.count("*").alias("buyers"), *mean_exprs, *stddev_exprs
    )


def segment_channel_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count inliers by segment and channel. Channel is not a model feature, so it provides external validation."""
    segmentation = Segmentation.read(spark, folder)
    channels = (*CHANNELS.values(), UNKNOWN_CHANNEL)
    counts = dict.fromkeys(product(range(NUM_SEGMENTS), channels), 0)
    counts_df = segmentation.space.points.groupBy(
        segmentation.segmenter.segment(), channel_name()
    ).count()
    for segment, channel, buyer_count in counts_df.collect():
        counts[segment, channel] = buyer_count
    rows = []
    for (segment, channel), buyer_count in counts.items():
        channel_total = sum(counts[other, channel] for other in range(NUM_SEGMENTS))
        segment_total = sum(counts[segment, other] for other in channels)
        rows.append(
            (
                segment,
                channel,
                buyer_count,
                channel_total,
                buyer_count / segment_total if segment_total else None,
            )
        )
    schema = "segment int, channel_name string, buyers bigint, channel_buyers bigint, segment_share double"
    return create_inline_table(spark, rows, schema)


def _mean_silhouette() -> Column:
    return F.sum(F.col("silhouette") * F.col("points")) / F.sum("points")


def segment_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit mixtures with two to seven components and flag the one with the best mean silhouette score."""
    points_df = SpendSpace.read(spark, folder).points
    schema = f"k int, {COMPONENT_SCHEMA}, silhouette double, is_best boolean"
    if not (mixtures := fit_mixtures(points_df, DIMENSIONS, CANDIDATE_SEGMENT_COUNTS)):
        return create_inline_table(spark, [], schema)
    segments = F.posexplode(F.array(*(mixture.segment() for mixture in mixtures)))
    clusters_df = approximate_silhouettes(
        points_df.select(*DIMENSIONS, segments.alias("clustering", "cluster")),
        DIMENSIONS,
    )
    cluster_sizes = F.map_from_entries(F.collect_list(F.struct("cluster", "points")))
    results = sorted(
        clusters_df.groupBy("clustering")
        .agg(_mean_silhouette(), cluster_sizes)
        .collect()
    )
    ranking = Ranking(mixtures, {index: score for index, score, _ in results})
    rows = [
        (len(mixture.weights), *component, score, is_best)
        for (_, mixture, score, is_best), (*_, buyer_counts) in zip(
            ranking.rows(), results
        )
        for component in _build_component_rows(mixture, buyer_counts)
    ]
    return create_inline_table(spark, rows, schema)


def _read_known_channel_points(spark: SparkSession, folder: str) -> DataFrame:
    return SpendSpace.read(spark, folder).points.filter(
        F.col("channel").isin(*CHANNELS)
    )


def channel_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each inlier's silhouette score and the overall mean, using channel as the cluster label."""
    scored_df = checkpoint_dataframe(
        with_silhouettes(
            _read_known_channel_points(spark, folder), *DIMENSIONS, "channel"
        ).drop(*DIMENSIONS)
    )
    [mean_score] = scored_df.agg(F.avg("silhouette")).first()
    return scored_df.withColumn("mean_silhouette", F.lit(mean_score).cast("double"))


def channel_silhouette_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean silhouette score per channel and overall from a grid summary."""
    points_df = _read_known_channel_points(spark, folder).withColumns(
        {"clustering": F.lit(0), "cluster": F.col("channel")}
    )
    scopes = F.explode(F.array(decode("cluster", CHANNELS), F.lit("all")))
    return (
        approximate_silhouettes(points_df, DIMENSIONS)
        .withColumn("scope", scopes)
        .groupBy("scope")
        .agg(
            F.sum("points").alias("buyers"), _mean_silhouette().alias("mean_silhouette")
        )
    )
