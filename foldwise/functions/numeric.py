"""Numeric expressions that treat null, NaN and infinite values as missing."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to a cost before taking its log, which keeps very small costs from dominating a fit.
COST_SHIFT = 200.0


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check finiteness with a range predicate that supports Parquet pushdown. Spark orders NaN above every number."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def quoted(name: str) -> str:
    """Quote a column name for SQL. With many columns, one parsed expression is far cheaper than Column API calls."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """Return the SQL equivalent of :func:`finite_or_null` for a numeric column, cast to double."""
    return f"if(abs(double({quoted(name)})) < double('Infinity'), double({quoted(name)}), NULL)"


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def has_variation(value: Column | str) -> Column:
    """Check whether the values in a group differ. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def fraction_or_default(value: Column | str, default: float) -> Column:
    """Return the value if it is in [0, 1], otherwise the default."""
    value = as_column(value)
    return F.when(value.between(0.0, 1.0), value).otherwise(default)


def log_cost(cost: Column | str, shift: float = COST_SHIFT) -> Column:
    """Return ln(cost + shift), or null if the result is not finite."""
    return finite_or_null(F.log(as_column(cost) + shift))


def cost_from_log(value: Column | str, shift: float = COST_SHIFT) -> Column:
    """Invert :func:`log_cost`."""
    return F.exp(value) - shift


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 0-based bin index. The last bin includes its upper bound, and a zero-width range maps to bin 0."""
    bin_index = F.floor(F.try_divide(value - low, high - low) * num_bins)
    return F.least(F.coalesce(bin_index, F.lit(0)), F.lit(num_bins - 1)).cast("int")


def weighted_sum(
    values: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    terms = (
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
