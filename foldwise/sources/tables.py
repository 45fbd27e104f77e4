"""Read an input table from a folder, as Parquet or as CSV with a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import has_open_quote
from foldwise.operators.ordering import with_row_index
from foldwise.sources.schemas import TableSpec
from foldwise.storage import glob_paths

# Quotes are escaped by doubling. Setting nullValue to a sentinel that never occurs makes the reader keep a
# quoted empty field as the empty string, while an unquoted one is still null.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\x00",
    "enforceSchema": False,
}
# Strings that other tools write for a missing numeric value, in lowercase.
NULL_MARKERS = ("", "na", "n/a", "nan", "null", "none")


class InputError(ValueError):
    """An input table, or one of its columns, is missing, ambiguous or of the wrong type."""


def read_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read the declared columns from ``<name>.parquet``, falling back to ``<name>.csv``; either may be a folder.

    Columns are cast to their declared types, e.g. ``20473.0`` to an integer. A value that cannot be cast
    raises ``InputError`` instead of silently becoming null.
    """
    path = f"{folder}/{table.name}"
    if glob_paths(spark, f"{path}.parquet"):
        df = spark.read.parquet(f"{path}.parquet")
    elif glob_paths(spark, f"{path}.csv"):
        df = read_csv(spark, f"{path}.csv", table)
    else:
        raise InputError(
            f"found neither {table.name}.parquet nor {table.name}.csv in {folder}"
        )
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(table.columns.items()):
        return df
    if missing := [name for name in table.columns if name not in actual_types]:
        raise InputError(f"table {table.name} lacks the columns {', '.join(missing)}")
    casts = {
        name: data_type
        for name, data_type in table.columns.items()
        if actual_types[name] != data_type
    }
    _validate_casts(df, casts, table.name)
    return df.select(
        *(
            _try_cast_column(name, casts[name]) if name in casts else name
            for name in table.columns
        )
    )


def _try_cast_column(name: str, data_type: str) -> Column:
    if data_type != "bigint":
        return F.expr(f"try_cast({name} AS {data_type}) AS {name}")
    decimal_expr = f"try_cast({name} AS decimal(38, 18))"
    return F.expr(
        f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS bigint), NULL) AS {name}"
    )


def _validate_casts(df: DataFrame, types: dict[str, str], table: str) -> None:
    def invalid_value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(
            _try_cast_column(name, types[name]).isNull()
            & ~F.lower(F.trim(text)).isin(*NULL_MARKERS),
            text,
        )

    agg_exprs = [
        F.struct(F.count(invalid_value(name)), F.min(invalid_value(name)))
        for name in types
    ]
    for name, (count, example) in zip(
        types, df.agg(*agg_exprs).first() if types else ()
    ):
        if count:
            raise InputError(
                f"{table}.{name} has {count} values that are not {types[name]}, such as {example[:80]!r}"
            )


def file_order_columns(metadata_col: str = "_metadata") -> dict[str, Column]:
    """Return the sort keys ``_file`` and ``_place``, which order a scan's rows by file and position in the file."""
    position = F.struct(
        f"{metadata_col}.file_block_start", F.monotonically_increasing_id()
    )
    return {"_file": F.col(f"{metadata_col}.file_path"), "_place": position}


def _file_id() -> Column:
    """Parse the ID from a numeric file name (17 for ``17.csv``), falling back to a hash of the path."""
    parsed_id = F.regexp_extract("_metadata.file_name", r"^(\d+)\.csv", 1).try_cast(
        "bigint"
    )
    return F.coalesce(parsed_id, F.xxhash64("_metadata.file_path"))


def read_csv(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read CSV files as string columns, normalizing headers (lowercase, dots to underscores) and applying aliases.

    Large files are split across tasks, unless a quoted field contains a line break: then each file is read whole.
    """
    is_multiline = (
        not spark.read.text(path).filter(has_open_quote(F.col("value"))).isEmpty()
    )
    df = spark.read.csv(
        path, sep=table.separator, multiLine=is_multiline, **CSV_READ_OPTIONS
    )
    normalized_headers = (header.lower().replace(".", "_") for header in df.columns)
    names = [table.aliases.get(name, name) for name in normalized_headers]
    if len(set(names)) < len(names):
        raise InputError(f"two headers in {path} stand for the same column")
    if table.file_key and table.file_key not in names:
        return df.select("*", _file_id()).toDF(*names, table.file_key)
    if table.key is None or table.key in names:
        return df.toDF(*names)
    sort_keys = file_order_columns()
    with_sort_keys = df.withColumns(sort_keys).toDF(*names, *sort_keys)
    return with_row_index(with_sort_keys, list(sort_keys), table.key).drop(*sort_keys)
