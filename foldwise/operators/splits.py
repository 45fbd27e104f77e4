"""Exact-size train/test splits, folds and class weights, deterministic across runs and clusters."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.draws import shuffle_key
from foldwise.functions.text import decode
from foldwise.operators.ordering import with_row_index
from foldwise.storage import create_inline_table


@dataclass(frozen=True)
class TrainTestSplit:
    """Shuffled rows with their split assignment, and the training row count per class.

    ``rows`` has three added columns: ``split`` ('train' or 'test'), a contiguous ``position`` within
    the split, and a ``class_position`` within the split and class.
    """

    rows: DataFrame
    train_counts: dict[int, int]

    @property
    def parts(self) -> dict[str, DataFrame]:
        return {
            name: self.rows.filter(F.col("split") == name) for name in ("train", "test")
        }

    @property
    def train(self) -> DataFrame:
        return self.parts["train"]

    @property
    def train_size(self) -> int:
        return sum(self.train_counts.values())


def _test_quotas(counts: Mapping[int, int], test_fraction: Fraction) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method. Ties go to the higher label."""
    total_rows = sum(counts.values())
    test_size = math.ceil(test_fraction * total_rows)
    exact_quotas = {
        label: Fraction(test_size * count, total_rows)
        for label, count in counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (exact_quotas[label] % 1, label), reverse=True
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def shuffled_split(
    df: DataFrame,
    key: str,
    test_fraction: Fraction,
    seed: int,
    stratify: str | None = None,
) -> TrainTestSplit:
    """Hold out exactly ``ceil(test_fraction * n)`` rows, optionally stratified by a low-cardinality column.

    Rows are bucketed evenly by the prefix of their shuffle key. One aggregation counts the classes
    per bucket, and a window partitioned by bucket then gives each row the number of preceding rows
    in each class, which determines its split and both positions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_length = min(4, 1 + math.ceil(math.log(num_partitions, 16)))
    label_col = F.col(stratify) if stratify else F.lit(0)
    sort_key = shuffle_key(key, seed)
    bucketed_df = df.withColumns(
        {"_class": label_col, "_bucket": F.substring(sort_key, 1, prefix_length)}
    )

    bucket_counts = defaultdict(Counter)
    for bucket, label, count in (
        bucketed_df.groupBy("_bucket", "_class").count().collect()
    ):
        bucket_counts[bucket][label] = count
    classes = sorted(
        {label for class_counts in bucket_counts.values() for label in class_counts}
    )
    offsets, counts = [], Counter()
    for bucket in sorted(bucket_counts):
        offsets.append((bucket, [counts[label] for label in classes]))
        counts += bucket_counts[bucket]
    quotas = _test_quotas(counts, test_fraction)

    preceding_window = (
        Window.partitionBy("_bucket")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_counts = {
        label: F.col("_offsets")[index]
        + F.count_if(F.col("_class") == label).over(preceding_window)
        for index, label in enumerate(classes)
    }
    zero = F.lit(0).cast("bigint")
    preceding_test_count = sum(
        (F.least(preceding_counts[label], F.lit(quotas[label])) for label in classes),
        zero,
    )
    offsets_df = create_inline_table(
        df.sparkSession, offsets, "_bucket string, _offsets array<bigint>"
    )
    ranked_df = bucketed_df.join(F.broadcast(offsets_df), "_bucket").withColumns(
        {
            "_rank": decode("_class", preceding_counts, zero),
            "_all_before": sum(preceding_counts.values(), zero),
            "_tests_before": preceding_test_count,
        }
    )
    rank = F.col("_rank")
    quota = decode("_class", quotas, 0)
    tests_before = F.col("_tests_before")
    split_df = ranked_df.select(
        *df.columns,
        F.when(rank < quota, "test").otherwise("train").alias("split"),
        F.when(rank < quota, tests_before)
        .otherwise(F.col("_all_before") - tests_before)
        .alias("position"),
        F.when(rank < quota, rank).otherwise(rank - quota).alias("class_position"),
    )
    return TrainTestSplit(split_df, dict(counts - Counter(quotas)))


def consecutive_fold(position: str, num_rows: int, num_folds: int) -> Column:
    """Map ``num_rows`` positions to contiguous folds 1 to ``num_folds``. Earlier folds take the remainder."""
    base_size, remainder = divmod(num_rows, num_folds)
    large_fold_expr = f"{position} div {base_size + 1}"
    small_fold_expr = f"({position} - {remainder}) div {max(base_size, 1)}"
    return F.expr(f"int(greatest({large_fold_expr}, {small_fold_expr})) + 1")


def round_robin_fold(position: Column, num_folds: int) -> Column:
    """Assign folds 1 to ``num_folds`` round-robin. Pass ``class_position`` for stratified folds."""
    return (position % num_folds + 1).cast("int")


def with_consecutive_folds(
    df: DataFrame, sort_key: Column | str, num_folds: int
) -> DataFrame:
    """Add each row's ``position`` in sort order and its ``fold``."""
    return with_row_index(df, [sort_key]).withColumn(
        "fold", consecutive_fold("position", df.count(), num_folds)
    )


def fold_by_order(df: DataFrame, sort_key: Column, num_folds: int) -> Column:
    """Return contiguous folds as an expression, shuffling only the sort key, which must be unique."""
    folds_df = with_consecutive_folds(
        df.select(sort_key.alias("key")), "key", num_folds
    )
    fold_starts = (
        folds_df.filter("fold > 1").groupBy("fold").agg(F.min("key")).collect()
    )
    return sum(((sort_key >= start).cast("int") for _, start in fold_starts), F.lit(1))


def balanced_weight(label: Column | str, counts: Mapping[int, int]) -> Column:
    """Return sample weights that average 1 and give every class the same total weight."""
    total_rows = sum(counts.values())
    return decode(
        label,
        {value: total_rows / (len(counts) * n) for value, n in counts.items()},
        0.0,
    )
