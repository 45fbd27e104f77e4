"""Storage for intermediate data: the shared checkpoint directory, or inline relations for tiny tables."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETUP_LOCK = threading.RLock()
_SHIPPED_APPLICATIONS: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="foldwise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory, where it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism / 2
        else df.repartition(parallelism, *keys)
    )


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they need not install it. Call before creating Python tasks."""
    with _SETUP_LOCK:
        if spark.sparkContext.applicationId in _SHIPPED_APPLICATIONS:
            return
        location = f"{get_checkpoint_dir(spark)}/{__package__}.zip"
        package_dir = Path(__file__).parent
        archive = io.BytesIO()
        # A package imported from an archive was already distributed through --py-files.
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
                for source in package_dir.rglob("*.py"):
                    zip_file.write(source, source.relative_to(package_dir.parent))
            fs, path = _get_filesystem_and_path(spark, location)
            with closing(fs.create(path)) as stream:
                stream.write(archive.getvalue())
            spark.sparkContext.addPyFile(location)
        _SHIPPED_APPLICATIONS.add(spark.sparkContext.applicationId)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create an inline relation for small, model-sized data. It has a known size and needs no task to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
