"""Exactly-once streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.sources.deliveries import load_lines, number_lines
from foldwise.sources.schemas import TableSpec
from foldwise.sources.tables import file_order_columns
from foldwise.streaming.landing import FILES_PER_BATCH


def load_line_stream(
    lines: DataFrame, feed: TableSpec, folder: str
) -> DataStreamWriter:
    """Load a stream of numbered lines into the ``records`` and ``quarantine`` tables under ``folder``."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, _: load_lines(batch, feed, folder)
    )
    return writer.option("checkpointLocation", f"{folder}/progress")


def load_new_files(
    spark: SparkSession, landing_folder: str, feed: TableSpec, folder: str
) -> DataStreamWriter:
    """Load new CSV files from a landing folder into the ``records`` and ``quarantine`` tables under ``folder``."""

    def load_batch(batch: DataFrame, _: int) -> None:
        load_lines(
            number_lines(batch.withColumns(file_order_columns("origin")), feed.name),
            feed,
            folder,
        )

    lines = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH).text(
        landing_folder, lineSep="\n"
    )
    writer = lines.selectExpr("value", "_metadata AS origin").writeStream.foreachBatch(
        load_batch
    )
    return writer.option("checkpointLocation", f"{folder}/progress")
