"""Load CSV files that have no declared schema, inferring each file's schema from all of its records."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.text import (
    closes_quoted_field,
    has_open_quote,
    opens_quoted_field,
    parse_field,
    split_fields,
    strip_carriage_return,
)
from foldwise.operators.joins import join_lookup
from foldwise.sources.deliveries import LINE_KEY, is_non_empty_line, read_lines
from foldwise.sources.tables import InputError
from foldwise.storage import checkpoint_dataframe

# Candidate types in order of precedence; columns that match none of them fall back to string.
INFERRED_TYPES = ("bigint", "double", "boolean")
# Column names can be long, so use a lower broadcast row limit than for other lookup tables.
MAX_BROADCAST_COLUMNS = 50_000


@dataclass(frozen=True)
class CsvFiles:
    """CSV files in a line table. Each file's separator is looked up by its header's feed and defaults to a comma.

    Valid *records* are the non-empty, correctly quoted data lines whose field count matches the header.
    A file without a correctly quoted header has no records and no columns.
    """

    lines: DataFrame
    separators: dict[str, str]

    def _fields(self) -> Column:
        line = strip_carriage_return("raw_line")
        fields = split_fields(line, ",")
        for feed, separator in self.separators.items():
            fields = F.when(
                F.col("feed") == feed, split_fields(line, separator)
            ).otherwise(fields)
        return fields

    @cached_property
    def _headers(self) -> DataFrame:
        headers_df = self.lines.filter((F.col("line_no") == 1) & is_non_empty_line())
        known_feed = F.when(F.col("feed").isin(*self.separators), F.col("feed")).alias(
            "feed"
        )
        return checkpoint_dataframe(
            headers_df.select("file_id", known_feed, self._fields().alias("names"))
        )

    @cached_property
    def data_lines(self) -> DataFrame:
        """Non-empty lines after the headers, with their parsed ``fields`` (null for malformed lines)."""
        layouts_df = self._headers.filter("names IS NOT NULL").select(
            "file_id", "feed", F.size("names").alias("width")
        )
        lines_df = self.lines.filter(
            (F.col("line_no") != 1) & is_non_empty_line()
        ).drop("feed")
        parsed_df = join_lookup(lines_df, layouts_df, ["file_id"]).withColumn(
            "fields", self._fields()
        )
        valid_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
        return parsed_df.select(*LINE_KEY, "raw_line", valid_fields.alias("fields"))

    def _cells(self) -> DataFrame:
        cells_df = self.data_lines.select(
            *LINE_KEY, F.posexplode("fields").alias("place", "value")
        )
        return cells_df.selectExpr(
            *LINE_KEY, "place + 1 AS position", "nullif(value, '') AS value"
        )

    def schemas(self) -> DataFrame:
        """Return the name, inferred type and null count of each column in each file, based on all valid records."""
        value = F.col("value")
        non_null_count = F.col("filled")
        stats_df = (
            self._cells()
            .groupBy("file_id", "position")
            .agg(
                F.count("*").alias("records"),
                F.count(value).alias("filled"),
                *(
                    F.count(parse_field(value, data_type)).alias(data_type)
                    for data_type in INFERRED_TYPES
                ),
            )
        )
        matching_types = (
            F.when(
                (non_null_count > 0) & (F.col(data_type) == non_null_count), data_type
            )
            for data_type in INFERRED_TYPES
        )
        return (
            self._headers.select(
                "file_id", F.posexplode("names").alias("place", "name")
            )
            .withColumn("position", F.col("place") + 1)
            .join(stats_df, ["file_id", "position"], "left")
            .fillna({"records": 0, "filled": 0})
            .select(
                "file_id",
                "position",
                F.translate("name", ".", "_").alias("column_name"),
                F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
                "records",
                (F.col("records") - non_null_count).alias("missing"),
            )
        )

    def typed_cells(self) -> DataFrame:
        """Return one row per record and field, with the value in the ``TYPE_value`` column for its inferred type."""
        columns_df = checkpoint_dataframe(self.schemas().drop("records", "missing"))
        value_columns = (
            F.when(F.col("inferred_type") == data_type, F.col("value"))
            .cast(data_type)
            .alias(f"{data_type}_value")
            for data_type in (*INFERRED_TYPES, "string")
        )
        typed_df = join_lookup(
            self._cells(),
            columns_df,
            ["file_id", "position"],
            "inner",
            MAX_BROADCAST_COLUMNS,
        )
        return typed_df.select(
            *LINE_KEY, "position", "column_name", "inferred_type", *value_columns
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed data lines, unmodified."""
        return self.data_lines.filter("fields IS NULL").drop("fields")


def _merge_multiline_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge the lines of each record with line breaks inside quotes, keeping its first line number.

    Only lines with an unbalanced quote can start or end such a record, so only their line numbers are sorted. A
    line that opens a field which the next such line does not close is malformed and is left unchanged.
    """
    line = strip_carriage_return("raw_line")
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    quote_flags = {
        "opens": opens_quoted_field(line, separator),
        "closes": closes_quoted_field(line, separator),
    }
    last_unpaired = F.max(F.when(~F.col("pairs"), F.col("number")).otherwise(0)).over(
        file_window
    )
    spans_df = (
        lines_df.filter(has_open_quote(F.col("raw_line")))
        .withColumns(quote_flags)
        .withColumns(
            {
                "last": F.lead("line_no").over(file_window),
                "number": F.row_number().over(file_window),
            }
        )
        .withColumn(
            "pairs", F.col("opens") & F.lead("closes", default=False).over(file_window)
        )
        # In a run of lines that could each pair with the next, odd positions start a record and even ones end it.
        .withColumn("in_run", F.col("number") - last_unpaired)
        .filter("in_run % 2 = 1")
        .select(
            "file_id",
            F.col("line_no").alias("first"),
            F.explode(F.sequence("line_no", "last")).alias("line_no"),
        )
    )
    spans_df = checkpoint_dataframe(spans_df)
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "raw_line")))["raw_line"], "\n"
    )
    merged_df = (
        join_lookup(lines_df, spans_df, LINE_KEY, "inner")
        .groupBy("file_id", "first", "feed")
        .agg(merged_text.alias("raw_line"))
    )
    return join_lookup(lines_df, spans_df, LINE_KEY, "left_anti").unionByName(
        merged_df.withColumnRenamed("first", "line_no")
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, separator: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read a single CSV file with a header and return its typed records and quarantined lines."""
    lines_df = checkpoint_dataframe(
        _merge_multiline_records(read_lines(spark, path, "file"), separator)
    )
    files = CsvFiles(lines_df, {"file": separator})
    if lines_df.filter("line_no = 1").count() != 1 or not (
        columns := sorted(files.schemas().collect())
    ):
        raise InputError(f"{path} is not one CSV file with a usable header")
    typed_columns = (
        F.nullif(F.get("fields", column.position - 1), F.lit(""))
        .cast(column.inferred_type)
        .alias(column.column_name)
        for column in columns
    )
    return files.data_lines.filter("fields IS NOT NULL").select(
        *typed_columns
    ), files.quarantine().drop("file_id")
