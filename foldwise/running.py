"""Utilities for timing code and running independent Spark jobs concurrently."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8


@dataclass
class Elapsed:
    seconds: float = 0.0


@contextmanager
def timed(label: str) -> Iterator[Elapsed]:
    """Log the block's elapsed time and store it on the yielded object when the block completes."""
    elapsed, start = Elapsed(), time.perf_counter()
    yield elapsed
    elapsed.seconds = time.perf_counter() - start
    log.info("%s took %.2f s", label, elapsed.seconds)


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item in a thread pool so that their Spark jobs are submitted concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage on small data, which Spark would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, preserving parallelism for a compute-heavy stage."""
    return df.repartition(get_compute_partition_count(df.sparkSession), *keys).groupBy(
        *keys
    )
