"""Versioned outputs: a rerun supersedes the previous result and a failed run leaves it intact.

Every write creates a new *version* in a numbered ``edition-*`` sub-folder. A version is committed once
Spark writes its ``_SUCCESS`` marker, and the highest committed version is the current output. Nothing is
deleted or modified in place, so readers never see partial results; cleanup of old versions is left to
the storage retention policy.
"""

import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.sources.tables import CSV_READ_OPTIONS, InputError
from foldwise.storage import checkpoint_dataframe, glob_paths, create_inline_table

# Number of hash buckets for tables that are read by key; each bucket is a partition folder.
NUM_BUCKETS = 16
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return the number and path of each committed version, oldest first. A retry may repeat a number."""
    markers = glob_paths(spark, f"{folder}/edition-*/_SUCCESS")
    paths = (marker.removesuffix("/_SUCCESS") for marker in markers)
    return sorted((int(path.split("-")[-2]), path) for path in paths)


def get_next_version(spark: SparkSession, folder: str) -> int:
    return max((version + 1 for version, _ in list_versions(spark, folder)), default=0)


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    if not (versions := list_versions(spark, folder)):
        raise InputError(f"no complete output in {folder}")
    return versions[-1][1]


def _new_version_path(
    spark: SparkSession, folder: str, version: int | None = None
) -> str:
    version = get_next_version(spark, folder) if version is None else version
    return f"{folder}/edition-{version:06d}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write the next version and return a DataFrame backed by the written files."""
    path = _new_version_path(df.sparkSession, folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version written by :func:`write_parquet`."""
    return spark.read.parquet(get_current_path(spark, folder))


def write_csv(df: DataFrame, folder: str, per: Sequence[str] = ()) -> None:
    """Write CSV files with a header, partitioned by the ``per`` columns."""
    df.write.partitionBy(*per).csv(
        _new_version_path(df.sparkSession, folder), **CSV_WRITE_OPTIONS
    )


def write_text(df: DataFrame, folder: str, per: Sequence[str] = ()) -> None:
    """Write the single non-partition column as plain text, partitioned by the ``per`` columns."""
    df.write.partitionBy(*per).text(_new_version_path(df.sparkSession, folder))


def write_features(
    features_df: DataFrame, feature_names_df: DataFrame, output: str
) -> DataFrame:
    """Write rows with their sparse vectors to ``features`` and the index-to-name mapping to ``feature_names``."""
    write_parquet(feature_names_df, f"{output}/feature_names")
    return write_parquet(features_df, f"{output}/features")


def read_csv_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the latest version written by :func:`write_csv`."""
    return spark.read.csv(
        get_current_path(spark, folder), schema, multiLine=True, **CSV_READ_OPTIONS
    )


@dataclass(frozen=True)
class BucketedLog:
    """An append-only log of Parquet versions, each partitioned into hash buckets of the ``key`` column."""

    folder: str
    key: str

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(NUM_BUCKETS))

    def buckets_of(self, df: DataFrame) -> set[int]:
        return {bucket for [bucket] in df.select(self._bucket()).distinct().collect()}

    def append(self, df: DataFrame, version: int) -> None:
        spark = df.sparkSession
        # An empty version has no data files, so persist the schema in a separate empty table.
        if not list_versions(spark, f"{self.folder}/columns"):
            write_parquet(
                create_inline_table(spark, [], df.schema.toDDL()),
                f"{self.folder}/columns",
            )
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(
            _new_version_path(spark, self.folder, version), partitionBy="bucket"
        )

    def read(
        self,
        spark: SparkSession,
        versions: Container[int],
        buckets: Container[int] = range(NUM_BUCKETS),
    ) -> DataFrame:
        """Read the given versions, including retried writes. Only files in ``buckets`` are scanned."""
        version_paths = (
            path
            for version, path in list_versions(spark, self.folder)
            if version in versions
        )
        bucket_paths = (
            path
            for version_path in version_paths
            for path in glob_paths(spark, f"{version_path}/bucket=*")
        )
        paths = [
            path for path in bucket_paths if int(path.rpartition("=")[2]) in buckets
        ]
        return (
            spark.read.parquet(*paths)
            if paths
            else read_output(spark, f"{self.folder}/columns")
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table: versions store changed rows and reads return the latest row per key.

    An upsert therefore writes only the incoming rows. A full snapshot is written every ``snapshot_every``
    versions, and reads start from the most recent one. Rows are bucketed by the first column in ``keys``.
    """

    folder: str
    keys: Sequence[str]
    snapshot_every: int = 16

    @property
    def _log(self) -> BucketedLog:
        return BucketedLog(self.folder, self.keys[0])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows, which must be unique by key. Retrying the same version is idempotent."""
        if version and version % self.snapshot_every == 0:
            df, existing_df = checkpoint_dataframe(df), self.read(
                df.sparkSession, version - 1
            )
            df = df.unionByName(existing_df.join(df, list(self.keys), "left_anti"))
        self._log.append(df.withColumn("_edition", F.lit(version)), version)

    def read(
        self,
        spark: SparkSession,
        version: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the distinct keys in ``only``."""
        versions = [
            number
            for number, _ in list_versions(spark, self.folder)
            if version is None or number <= version
        ]
        if not versions:
            raise InputError(f"nothing has been stored in {self.folder} yet")
        snapshot_version = max(
            (number for number in versions if number % self.snapshot_every == 0),
            default=0,
        )
        buckets = range(NUM_BUCKETS) if only is None else self._log.buckets_of(only)
        changes_df = self._log.read(
            spark, range(snapshot_version, versions[-1] + 1), buckets
        )
        columns = changes_df.drop("_edition").columns
        if only is not None:
            changes_df = changes_df.join(only, list(self.keys), "left_semi")
        value_struct = F.struct(*(name for name in columns if name not in self.keys))
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(value_struct, "_edition").alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*").select(*columns)
