"""Test helpers for comparing results and converting small tables to and from Spark."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise.learning.study import Study
from foldwise.storage import checkpoint_dataframe


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in the folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_pandas(df: DataFrame, *sort_keys: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_keys), ignore_index=True) if sort_keys else pdf


def make_study(
    spark: SparkSession,
    features: np.ndarray,
    target: np.ndarray,
    *fits: tuple[str, str],
) -> Study:
    """Build a ``Study`` spread over a few partitions, with the row number as ``row_id``."""
    table = pa.table(
        {
            "row_id": np.arange(len(target)),
            "features": list(features * 1.0),
            "target": target,
        }
    )
    return Study.of(
        checkpoint_dataframe(spark.createDataFrame(table).repartition(3)),
        features.shape[1],
        *fits,
    )


def dense(features: pd.DataFrame, numeric_cols: list[str]) -> np.ndarray:
    """Convert a readable feature table to a dense matrix: numeric columns, then indicators sorted by name."""
    names = sorted({name for row in features["indicators"] for name in row})
    indicators = np.array(
        [np.isin(names, row) for row in features["indicators"].map(list)]
    )
    return np.hstack([features[numeric_cols].to_numpy(), indicators])


def to_dense_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Convert sparse feature vectors to the rows of a dense matrix."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        assert (np.diff(vector["indices"]) > 0).all()
        row[vector["indices"]] = vector["values"]
    return matrix


def balanced_accuracy(predictions: pd.DataFrame) -> float:
    return (
        (predictions["predicted"] == predictions["label"])
        .groupby(predictions["label"])
        .mean()
        .mean()
    )
