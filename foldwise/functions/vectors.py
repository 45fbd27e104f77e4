"""Column expressions for sparse feature vectors.

A feature vector is a struct of ascending ``indices`` and their ``values``. All other features are 0, so
its size does not depend on the cardinality of the encoded columns.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import as_column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in one call instead of one per element. Catalyst constant-folds it before execution."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def vector(values: Iterable[float]) -> Column:
    return nested_literal([float(value) for value in values], "array<double>")


def vector_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def deterministic_mean(value: Column | str) -> Column:
    """Compute the mean of a small group, with a bitwise-identical result for any row order."""
    return vector_sum(F.sort_array(F.collect_list(value))) / F.count(value)


def sparse_vector(indices: Column, values: Column) -> Column:
    return F.struct(indices.alias("indices"), values.alias("values"))


def from_array(values: Column | str) -> Column:
    """Convert a dense array to a feature vector, storing every element."""
    return sparse_vector(
        F.transform(values, lambda _, index: index),
        as_column(values).cast("array<double>"),
    )


def _value_at(features: Column, index: Column) -> Column:
    pos = F.array_position(features["indices"], index).cast("int") - 1
    return F.coalesce(F.get(features["values"], pos), F.lit(0.0))


def to_array(features: Column | str, width: int) -> Column:
    """Convert a sparse feature vector to a dense array of length ``width``."""
    indices = as_column(features)["indices"]
    values = as_column(features)["values"]

    def zeros_before(index: Column, pos: Column) -> Column:
        return F.array_repeat(
            F.lit(0.0), index - F.coalesce(F.get(indices, pos - 1), F.lit(-1)) - 1
        )

    segments = F.transform(
        indices,
        lambda index, pos: F.concat(zeros_before(index, pos), F.array(values[pos])),
    )
    return F.concat(F.flatten(segments), zeros_before(F.lit(width), F.size(indices)))


def dot(features: Column | str, weights: Column) -> Column:
    """Return the dot product of a sparse feature vector and a dense weight array."""
    features = as_column(features)
    return vector_sum(
        F.zip_with(
            features["indices"], features["values"], lambda index, x: x * weights[index]
        )
    )


def interpolate(start: Column | str, end: Column | str, fraction: Column) -> Column:
    """Linearly interpolate between two feature vectors, moving ``fraction`` of the way from ``start`` to ``end``."""
    endpoints = as_column(start), as_column(end)
    indices = F.sort_array(
        F.array_union(*(features["indices"] for features in endpoints))
    )

    def align_values(features: Column) -> Column:
        return F.transform(indices, lambda index: _value_at(features, index))

    return sparse_vector(
        indices,
        F.zip_with(*map(align_values, endpoints), lambda a, b: a + fraction * (b - a)),
    )
