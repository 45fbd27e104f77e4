"""Assign incoming buyers to segments using a saved segmentation model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwise.plans.deliveries.loads import REPLAY_BATCHES, read_feed_lines
from foldwise.plans.segments.segmentation import Segmentation
from foldwise.plans.segments.space import DIMENSIONS, has_positive_spend
from foldwise.sources import saved
from foldwise.sources.deliveries import LINE_KEY, append_new_lines, parse_lines
from foldwise.sources.schemas import CSV_LINES, SPEND_CATEGORIES, SPEND_FEED
from foldwise.storage import checkpoint_dataframe, scratch_folder
from foldwise.streaming.landing import run_available_now, replay_in_batches


def assign_stream_segments(
    lines_df: DataFrame, model_folder: str, output_folder: str
) -> DataStreamWriter:
    """Build a stream writer that idempotently appends each spend file line to ``assignments``.

    Malformed lines are also appended to ``quarantine``.
    """
    segmenter = saved.load(lines_df.sparkSession, model_folder)
    status = (
        F.when(~F.col("accepted"), "rejected")
        .when(~has_positive_spend().eqNullSafe(True), "unusable")
        .when(
            ~segmenter.plane.fences.encloses(
                [F.log(name) for name in SPEND_CATEGORIES]
            ),
            "outlier",
        )
        .otherwise("regular")
        .alias("status")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = checkpoint_dataframe(parse_lines(batch_df, SPEND_FEED))
        assignments_df = segmenter.assign(parsed_df).select(
            *LINE_KEY, status, *DIMENSIONS, "segment", "probability"
        )
        append_new_lines(
            parsed_df.filter("NOT accepted").select(*LINE_KEY, "raw_line"),
            f"{output_folder}/quarantine",
        )
        append_new_lines(assignments_df, f"{output_folder}/assignments")

    return lines_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_folder}/progress"
    )


def stream_buyer_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Save the segmentation model fitted on existing buyers and use it to score the spend files as a stream.

    Each line is labelled rejected, unusable, outlier or regular. Outlier and regular rows get projected
    coordinates and a segment.
    """
    store_folder = scratch_folder(spark, "buyer-intake")
    saved.save(
        spark, Segmentation.read(spark, folder).segmenter, f"{store_folder}/model"
    )
    lines_df = read_feed_lines(spark, folder, SPEND_FEED)
    for stream_df in replay_in_batches(
        lines_df, CSV_LINES, F.col("file_id"), f"{store_folder}/landing", REPLAY_BATCHES
    ):
        run_available_now(
            assign_stream_segments(stream_df, f"{store_folder}/model", store_folder)
        )
    return spark.read.parquet(f"{store_folder}/assignments")
