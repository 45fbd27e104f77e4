"""Ingest CSV files line by line so that a malformed line does not fail the whole file.

A *line table* has the columns ``file_id``, ``line_no``, ``feed`` and ``raw_line``; line 1 is the
header of its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import is_valid_record, split_fields, strip_carriage_return
from foldwise.operators.columns import union_with_source
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_index
from foldwise.sources.schemas import TableSpec
from foldwise.sources.tables import file_order_columns
from foldwise.storage import checkpoint_dataframe, glob_paths

LINE_KEY = ("file_id", "line_no")


def number_lines(text_df: DataFrame, feed: str) -> DataFrame:
    """Build a line table from a text scan with file order columns. ``file_id`` is a hash of the file path."""
    lines_df = text_df.select(F.xxhash64("_file").alias("file_id"), "_place", "value")
    indexed_df = with_row_index(lines_df, ["file_id", "_place"])
    file_offsets_df = indexed_df.groupBy("file_id").agg(
        F.min("position").alias("start")
    )
    return join_lookup(indexed_df, file_offsets_df, ["file_id"]).select(
        "file_id",
        (F.col("position") - F.col("start") + 1).alias("line_no"),
        F.lit(feed).alias("feed"),
        F.col("value").alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a file, or all files in a folder, into a line table. Large files are split across tasks."""
    return number_lines(
        spark.read.text(path, lineSep="\n").withColumns(file_order_columns()), feed
    )


def is_non_empty_line() -> Column:
    return ~F.col("raw_line").isin("", "\r")


def parse_lines(lines_df: DataFrame, feed: TableSpec) -> DataFrame:
    """Parse the feed's data lines into an ``accepted`` flag and typed fields, which are null for rejected lines."""
    records_df = lines_df.filter(
        (F.col("feed") == feed.name) & (F.col("line_no") != 1) & is_non_empty_line()
    )
    typed_columns, checks = {}, ["_spelled_right"]
    for index, (name, data_type) in enumerate(feed.columns.items()):
        field = f"get(_fields, {index})"
        typed_columns[name] = F.expr(
            f"nullif({field}, '')"
            if data_type == "string"
            else f"try_cast({field} AS {data_type})"
        )
        if data_type in ("bigint", "double"):
            checks.append(
                f"(abs(double({name})) < double('Infinity') OR {field} = '') IS TRUE"
            )
    line = F.col("_line")
    return (
        records_df.withColumn("_line", strip_carriage_return("raw_line"))
        .withColumn(
            "_spelled_right",
            is_valid_record(line, feed.columns.values(), feed.separator),
        )
        .withColumn("_fields", split_fields(line, feed.separator))
        .withColumns(typed_columns)
        .withColumn("accepted", F.expr(" AND ".join(checks)))
        .selectExpr(
            *LINE_KEY,
            "accepted",
            *(f"if(accepted, {name}, NULL) AS {name}" for name in typed_columns),
            "raw_line",
        )
    )


def append_new_lines(df: DataFrame, path: str) -> None:
    """Append only the lines that are not already in the target table.

    A manifest next to the table records every file whose ingestion has started. The table itself is scanned
    only when one of those files is loaded again.
    """
    spark = df.sparkSession
    manifest_path = f"{path}_files"
    files_df = checkpoint_dataframe(df.select("file_id").distinct())
    if glob_paths(spark, path):
        seen_files_df = checkpoint_dataframe(
            files_df.join(
                spark.read.schema(files_df.schema).parquet(manifest_path),
                "file_id",
                "left_semi",
            )
        )
        min_id, max_id = seen_files_df.agg(F.min("file_id"), F.max("file_id")).first()
        if min_id is not None:
            existing_df = (
                spark.read.schema(df.schema)
                .parquet(path)
                .filter(F.col("file_id").between(min_id, max_id))
            )
            existing_keys_df = join_lookup(
                existing_df.select(*LINE_KEY), seen_files_df, ["file_id"], "left_semi"
            )
            df = df.join(existing_keys_df, list(LINE_KEY), "left_anti")
    files_df.write.mode("append").parquet(manifest_path)
    df.write.mode("append").parquet(path)


def load_lines(lines_df: DataFrame, feed: TableSpec, folder: str) -> None:
    """Append accepted lines to ``records`` and rejected lines, unmodified, to ``quarantine``.

    The load is idempotent: existing lines are skipped, so it can be rerun or resumed at any point.
    """
    parsed_df = checkpoint_dataframe(parse_lines(lines_df, feed))
    append_new_lines(
        parsed_df.filter("accepted").select(*LINE_KEY, *feed.columns),
        f"{folder}/records",
    )
    append_new_lines(
        parsed_df.filter("NOT accepted").select(*LINE_KEY, "raw_line"),
        f"{folder}/quarantine",
    )


def read_loaded_lines(spark: SparkSession, feed: TableSpec, folder: str) -> DataFrame:
    """Read all accepted and quarantined lines written by :func:`load_lines`, one row per line."""
    table_names = {True: "records", False: "quarantine"}
    tables = {
        accepted: spark.read.parquet(f"{folder}/{name}")
        for accepted, name in table_names.items()
    }
    return union_with_source(tables, "accepted").select(
        *LINE_KEY, "accepted", *feed.columns
    )
