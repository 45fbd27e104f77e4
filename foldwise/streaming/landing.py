"""Read a landing folder as a stream, or replay a stored table into one.

The jobs in this package return a configured ``DataStreamWriter``. Start it with any trigger to keep
it running, or pass it to :func:`run_available_now` from a scheduler.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.numeric import equal_width_bin
from foldwise.sources.schemas import TableSpec

FILES_PER_BATCH = 10_000


def read_landing_stream(
    spark: SparkSession, folder: str, table: TableSpec
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(folder)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_in_batches(
    rows: DataFrame, table: TableSpec, arrival: Column, folder: str, count: int
) -> Iterator[DataFrame]:
    """Append ``rows`` to a landing folder in ``count`` equal-width ``arrival`` bins, yielding the stream after each.

    This backfills a streaming job with historical data in its original arrival order.
    """
    arrival = arrival.cast("double")
    min_arrival, max_arrival = (
        F.lit(bound) for bound in rows.agg(F.min(arrival), F.max(arrival)).first()
    )
    for batch_index in range(count):
        batch = rows.filter(
            equal_width_bin(arrival, min_arrival, max_arrival, count) == batch_index
        )
        batch.write.mode("append").parquet(folder)
        yield read_landing_stream(rows.sparkSession, folder, table)
