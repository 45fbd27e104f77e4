"""Per-document token counts from flat token files that have no index.

Each file contains fixed-width token IDs, with a separator ID after each document. Files are split into blocks
that tasks read and scan independently. A prefix scan over per-block summaries then gives each block the number
of preceding documents and the offset at which the last one ended, so documents can span any number of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.running import get_compute_partition_count
from foldwise.storage import checkpoint_dataframe, ship_library

BLOCK_TOKENS = 2**21
BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` URI and byte ``length`` of each file in a directory or glob, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file"), "length")
    )


def _read_block(uri: str, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as stream:
        return np.frombuffer(
            stream.read_at(count * dtype.itemsize, offset * dtype.itemsize),
            dtype,
            count,
        )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: ``file``, zero-based ``document_no``, ``first_token``, ``n_tokens``, ``closed``.

    ``files`` is the output of :func:`list_token_files`; rows with nulls and duplicate rows are dropped. Separators
    are not counted, so two consecutive separators produce an empty document. Tokens after a file's last separator
    form a document with ``closed`` set to false. An empty file has no documents. Raises ``ValueError`` if a file
    ends mid-token, which means it is corrupt or uses a different ``dtype``.
    """
    spark = files.sparkSession
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"the separator {separator} is not a value of {token_dtype}")
    files = checkpoint_dataframe(
        files.select("file", "length").dropna().filter("length > 0").distinct()
    )
    if misaligned := files.filter(F.col("length") % token_dtype.itemsize != 0).first():
        raise ValueError(
            f"{misaligned.file} does not hold whole tokens of {token_dtype.itemsize} bytes"
        )
    blocks = files.selectExpr(
        "file", f"length div {token_dtype.itemsize} AS size"
    ).withColumn("first", F.explode(F.expr(f"sequence(0L, size - 1, {block_tokens}L)")))

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                count = min(block_tokens, block["size"] - block["first"])
                tokens = _read_block(block["file"], block["first"], count, token_dtype)
                end_offsets = block["first"] + np.flatnonzero(tokens == separator)
                if block["first"] + count == block["size"] and tokens[-1] != separator:
                    end_offsets = np.append(end_offsets, block["size"])
                yield batch.slice(row_idx, 1).append_column(
                    "ends", pa.array([end_offsets], pa.list_(pa.int64()))
                )

    ship_library(spark)
    num_partitions = max(
        get_compute_partition_count(spark), blocks.count() // BLOCKS_PER_TASK
    )
    scanned_blocks = blocks.repartition(num_partitions, "file", "first").mapInArrow(
        find_separators, "file string, size bigint, first bigint, ends array<bigint>"
    )
    scanned_blocks = checkpoint_dataframe(scanned_blocks.filter(F.size("ends") > 0))

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned_blocks.select(
        "file",
        "first",
        F.size("ends").alias("found"),
        F.array_max("ends").alias("last"),
    )
    block_offsets = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(F.concat(F.array("end_before"), "ends"), 1, F.size("ends"))
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    return (
        scanned_blocks.join(block_offsets, ["file", "first"])
        .select(
            "file",
            "size",
            "documents_before",
            F.posexplode(bounds).alias("place", "bounds"),
        )
        .select(
            "file",
            (F.col("documents_before") + F.col("place")).alias("document_no"),
            (F.col("bounds.previous") + 1).alias("first_token"),
            (F.col("bounds.end") - F.col("bounds.previous") - 1).alias("n_tokens"),
            (F.col("bounds.end") < F.col("size")).alias("closed"),
        )
    )
