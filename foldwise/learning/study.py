"""Represent multiple model fits (folds, hold-outs or training sizes) in a single DataFrame."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldwise.functions.vectors import nested_literal, from_array
from foldwise.learning.blocks import Blocks, Packed, to_list_array, matrix, chunk_rows
from foldwise.storage import ship_library

COLUMNS = ("row_id", "features", "target", "trains", "scores")
# Training rows are partitioned into shards of bounded size. Small tables get a few extra shards for parallelism.
MAX_SHARD_BYTES = 128 << 20
SMALL_SHARD_ROWS, MOST_SMALL_SHARDS = 3_000, 8
# Round predictions because the last bit of a matrix product depends on the row's position in its batch.
PREDICTION_DECIMALS = 10


class Model(Protocol):
    def outputs(self, fit: int, features: np.ndarray) -> np.ndarray:
        """Return one fit's predictions, with one row per input row and one column per candidate."""


@runtime_checkable
class ColumnModel(Protocol):
    def expression(self, fit: Column, features: Column) -> Column:
        """Return an array column with one prediction per candidate, for models that need no Python UDF."""


def membership_mask(fit_lists: pa.Array, fits: int) -> np.ndarray:
    """Convert a column of fit index lists to a boolean mask of shape (fits, rows)."""
    mask = np.zeros((fits, len(fit_lists)), bool)
    mask[
        fit_lists.flatten().to_numpy(), fit_lists.value_parent_indices().to_numpy()
    ] = True
    return mask


class Block(NamedTuple):
    """A batch of study rows as NumPy arrays. ``trains`` and ``scores`` are masks of shape (fits, rows)."""

    ids: np.ndarray
    features: np.ndarray
    target: np.ndarray
    trains: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, fits: int, width: int) -> "Block":
        return cls(
            batch["row_id"].to_numpy(),
            matrix(batch["features"], width),
            batch["target"].fill_null(0).to_numpy(),
            membership_mask(batch["trains"], fits),
            membership_mask(batch["scores"], fits),
        )

    def size(self) -> int:
        return len(self.ids)

    def packed(self) -> "Block":
        return self._replace(features=Packed.of(self.features))

    def unpacked(self) -> "Block":
        return self._replace(features=self.features.dense())


def joined(rows: int, blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate consecutive blocks until each has at least ``rows`` rows. The last may be smaller."""
    blocks = iter(blocks)
    for first_block in blocks:
        buffer = [first_block]
        while sum(map(Block.size, buffer)) < rows and (block := next(blocks, None)):
            buffer.append(block)
        ids, features, *other_fields = zip(*buffer)
        yield Block(np.hstack(ids), np.vstack(features), *map(np.hstack, other_fields))


@dataclass(frozen=True)
class Study:
    """A dataset of ``row_id``, ``features`` and ``target``, with rows assigned to zero-indexed fits.

    The ``trains`` array lists the fits that train on a row, and ``scores`` lists the fits that score it.
    Each row is stored once, so a single pass covers all fits. ``row_id`` is unique among training rows.
    Any additional columns are passed through to the predictions.
    """

    rows: DataFrame
    fits: int
    width: int

    @classmethod
    def of(cls, rows: DataFrame, width: int, *fits: tuple[str, str]) -> "Study":
        """Create a study with one fit per pair of SQL conditions selecting its training and scoring rows.

        ``features`` must be sparse vectors or numeric arrays of length ``width``.
        """
        if isinstance(rows.schema["features"].dataType, ArrayType):
            rows = rows.withColumn("features", from_array("features"))

        def build_fit_indices(conditions: Sequence[str]) -> Column:
            elements_sql = ", ".join(
                f"if({condition}, {n}, NULL)" for n, condition in enumerate(conditions)
            )
            return F.expr(f"array_compact(array({elements_sql}))")

        trains, scores = map(build_fit_indices, zip(*fits))
        columns = {
            "target": F.col("target").cast("double"),
            "trains": trains,
            "scores": scores,
        }
        return cls(rows.withColumns(columns), len(fits), width)

    def with_rows(self, rows: DataFrame) -> "Study":
        return replace(self, rows=rows)

    def in_use(self) -> "Study":
        """Remove fits with no training rows from ``scores``, then drop rows that no fit uses."""
        scores = F.array_intersect(nested_literal(self.fitted, "array<int>"), "scores")
        return self.with_rows(
            self.rows.withColumn("scores", scores).filter(
                "size(trains) + size(scores) > 0"
            )
        )

    def bundled(self) -> "Study":
        """Apply :meth:`in_use` and nest the passthrough columns in a ``carried`` struct to avoid name collisions."""
        return self.with_rows(
            self.in_use().rows.select(
                *COLUMNS, F.struct(*self.carried).alias("carried")
            )
        )

    def only(self, fits: Sequence[int]) -> "Study":
        """Return a study restricted to ``fits``, reindexed in the given order."""
        selected_fits = nested_literal(list(fits), "array<int>")

        def reindex_fits(column_name: str) -> Column:
            matching_fits = F.array_intersect(selected_fits, column_name)
            return F.transform(
                matching_fits,
                lambda fit: F.array_position(selected_fits, fit).cast("int") - 1,
            )

        columns = {name: reindex_fits(name) for name in ("trains", "scores")}
        return Study(self.rows.withColumns(columns), len(fits), self.width)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(F.size("trains") > 0)

    @property
    def carried(self) -> list[str]:
        """Names of the columns passed through to the predictions."""
        return [
            name
            for name in self.rows.columns
            if name not in ("features", "trains", "scores")
        ]

    @cached_property
    def _totals(self) -> np.ndarray:
        totals = np.zeros((self.fits + 1, 2))
        stats_df = self.training.groupBy("trains").agg(F.count("*"), F.sum("target"))
        for fits, *stats in sorted(stats_df.collect()):
            totals[[*fits, -1]] += stats
        return totals

    @property
    def training_size(self) -> int:
        return int(self._totals[-1, 0])

    @property
    def sizes(self) -> np.ndarray:
        """Number of training rows per fit."""
        return self._totals[:-1, 0].astype(np.int64)

    @property
    def fitted(self) -> list[int]:
        """Indices of the fits that have training rows. Other fits produce no predictions."""
        return np.flatnonzero(self.sizes).tolist()

    @property
    def target_means(self) -> np.ndarray:
        return np.round(self._totals[:-1, 1] / np.maximum(self.sizes, 1), 6)

    @property
    def class_counts(self) -> np.ndarray:
        """Number of training rows with target 0 and with target 1, per fit."""
        positives = self._totals[:-1, 1].astype(np.int64)
        return np.column_stack([self.sizes - positives, positives])

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return per-fit class weights: inversely proportional to class frequency if ``balanced``, otherwise 1."""
        counts = self.class_counts
        if not balanced:
            return np.ones(counts.shape)
        return self.sizes[:, None] / np.maximum(
            counts * (counts > 0).sum(1, keepdims=True), 1
        )

    def sharded(
        self, rows: DataFrame, many_passes: bool = False, width: int | None = None
    ) -> DataFrame:
        """Repartition study rows by ``row_id`` and sort each partition by a hash of ``row_id``.

        The layout depends only on the data, not on input order or core count. With ``many_passes``, use
        as few shards as memory allows, since per-pass latency then outweighs compute time.
        """
        num_shards = max(
            1,
            math.ceil(self.training_size * (width or self.width) * 8 / MAX_SHARD_BYTES),
        )
        if not many_passes:
            num_shards = max(
                2,
                num_shards,
                min(MOST_SMALL_SHARDS, int(self.sizes.max()) // SMALL_SHARD_ROWS),
            )
        return rows.repartition(num_shards, "row_id").sortWithinPartitions(
            F.xxhash64("row_id")
        )

    def blocks(
        self,
        rows: DataFrame | None = None,
        single_pass: bool = False,
        many_passes: bool = False,
    ) -> Blocks:
        """Convert study rows (the training rows by default) to :class:`Block` batches."""
        rows = (self.training if rows is None else rows).select(*COLUMNS)
        to_block = partial(Block.of, fits=self.fits, width=self.width)
        rows = rows if single_pass else self.sharded(rows, many_passes)
        # Rebuilding the dense matrix on each pass is far cheaper than storing and transferring it.
        blocks = Blocks(
            rows, lambda batch: to_block(batch).packed(), not single_pass, self.width
        )
        blocks.update(Block.unpacked, keep=False)
        return blocks

    def cases(self) -> DataFrame:
        """Explode each row into one row per ``fit`` that scores it."""
        return self.in_use().rows.select(
            *self.carried, F.explode("scores").alias("fit"), "features"
        )

    def predict(self, model: Model | ColumnModel) -> DataFrame:
        """Return the passthrough columns with ``fit``, a zero-based ``candidate`` index and ``prediction``."""
        return self.in_use().apply(model)

    def apply(self, model: Model | ColumnModel) -> DataFrame:
        """Score rows with a pretrained model. Unlike :meth:`predict`, this requires no training rows in the study."""
        if isinstance(model, ColumnModel):
            per_fit_df = self.rows.withColumn("fit", F.explode("scores"))
            outputs = model.expression(F.col("fit"), F.col("features"))
        else:
            scoring_df = self.rows.filter("size(scores) > 0")
            exploded_df = scoring_df.select(
                "*", F.posexplode(self._outputs(model)).alias("_place", "_outputs")
            )
            per_fit_df = exploded_df.withColumn("fit", F.get("scores", F.col("_place")))
            outputs = F.col("_outputs")
        return per_fit_df.select(
            *self.carried, "fit", F.posexplode(outputs).alias("candidate", "prediction")
        )

    def _outputs(self, model: Model) -> Column:
        """Build a column holding one array of candidate predictions for each fit that scores the row."""
        ship_library(self.rows.sparkSession)
        width, fits = self.width, self.fits

        def predict_chunk(features: pa.Array, scores: pa.Array) -> pa.Array:
            feature_matrix = matrix(features, width)
            mask = membership_mask(scores, fits)
            fit_outputs = [
                model.outputs(fit, feature_matrix[mask[fit]])
                for fit in np.flatnonzero(mask.any(1))
            ]
            row_outputs = np.vstack(fit_outputs)[
                np.argsort(mask.nonzero()[1], kind="stable")
            ]
            values = row_outputs.round(PREDICTION_DECIMALS).ravel()
            return to_list_array(
                mask.sum(0),
                to_list_array(np.full(len(row_outputs), row_outputs.shape[1]), values),
            )

        @F.arrow_udf("array<array<double>>")
        def predict_udf(features: pa.Array, scores: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        predict_chunk,
                        chunk_rows(features, width),
                        chunk_rows(scores, width),
                    )
                )
            )

        return predict_udf("features", "scores")


def cross_validation_fits(
    num_folds: int, fold_col: str = "fold"
) -> list[tuple[str, str]]:
    """Build k-fold conditions for :meth:`Study.of`: fit ``n`` scores fold ``n + 1`` and trains on the rest."""
    return [
        (f"{fold_col} != {fold}", f"{fold_col} = {fold}")
        for fold in range(1, num_folds + 1)
    ]
