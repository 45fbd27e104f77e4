"""Queries that load and parse the raw lines of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.plans.segments.space import has_positive_spend
from foldwise.sources.deliveries import (
    LINE_KEY,
    load_lines,
    read_loaded_lines,
    read_lines,
)
from foldwise.sources.inference import CsvFiles
from foldwise.sources.outputs import write_parquet
from foldwise.sources.schemas import (
    CAMPAIGN_FEED,
    CSV_LINES,
    SPEND_FEED,
    TRIAL_FEED,
    TableSpec,
)
from foldwise.sources.tables import read_table
from foldwise.storage import glob_paths, scratch_folder, repartition_small_scan
from foldwise.streaming.files import load_line_stream
from foldwise.streaming.landing import run_available_now, replay_in_batches

REPLAY_BATCHES = 2


def read_feed_lines(spark: SparkSession, folder: str, feed: TableSpec) -> DataFrame:
    """Read raw lines from the subfolder named after the feed, falling back to its rows in ``csv_lines``."""
    if glob_paths(spark, f"{folder}/{feed.name}"):
        return read_lines(spark, f"{folder}/{feed.name}", feed.name)
    return read_table(spark, folder, CSV_LINES).filter(F.col("feed") == feed.name)


def _load_feed(
    spark: SparkSession, folder: str, feed: TableSpec, output: str | None
) -> DataFrame:
    output = output or scratch_folder(spark, f"{feed.name}-files")
    load_lines(
        repartition_small_scan(read_feed_lines(spark, folder, feed), *LINE_KEY),
        feed,
        output,
    )
    return read_loaded_lines(spark, feed, output)


def campaign_file_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the semicolon-delimited campaign call files into a typed table and quarantine malformed lines."""
    return _load_feed(spark, folder, CAMPAIGN_FEED, output)


def spend_file_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the spend files, quarantine malformed lines and flag the rows usable for segmentation."""
    is_usable = has_positive_spend().eqNullSafe(True).alias("usable")
    loaded_df = _load_feed(spark, folder, SPEND_FEED, output)
    return loaded_df.select(*LINE_KEY, "accepted", is_usable, *SPEND_FEED.columns)


def trial_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trial files into a typed table, restarting the query between batches."""
    lines_df = read_feed_lines(spark, folder, TRIAL_FEED)
    landing_folder = scratch_folder(spark, "lines")
    output = scratch_folder(spark, "trial-files")
    for stream_df in replay_in_batches(
        lines_df, CSV_LINES, F.col("file_id"), landing_folder, REPLAY_BATCHES
    ):
        run_available_now(load_line_stream(stream_df, TRIAL_FEED, output))
    return read_loaded_lines(spark, TRIAL_FEED, output)


def _read_all_files(spark: SparkSession, folder: str) -> CsvFiles:
    lines_df = repartition_small_scan(read_table(spark, folder, CSV_LINES), *LINE_KEY)
    return CsvFiles(lines_df, {CAMPAIGN_FEED.name: CAMPAIGN_FEED.separator})


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column names, types and shape of each delivered file from a full scan."""
    return _read_all_files(spark, folder).schemas()


def csv_typed_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each delivered file with its inferred schema, one row per field, and quarantine malformed lines.

    Writes ``cells`` and ``quarantine``. To read a single file as a table, use
    :func:`~foldwise.sources.inference.read_csv_with_inferred_schema`.
    """
    output = output or scratch_folder(spark, "typed-files")
    csv_files = _read_all_files(spark, folder)
    write_parquet(csv_files.quarantine(), f"{output}/quarantine")
    return write_parquet(csv_files.typed_cells(), f"{output}/cells")
