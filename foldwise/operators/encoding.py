"""Encode numeric and categorical columns as feature vectors.

Vectors are sparse, so categorical columns may have any cardinality. A :class:`FeatureEncoder` accompanies a
model and, like the model, holds every feature. It is applied as a single projection with no join or Python UDF,
so it works the same in batch and streaming. An :class:`IndicatorTable` produces the same vectors with a join,
for outputs that do not need the levels collected to the driver.
"""

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_sql, quoted, has_variation
from foldwise.functions.vectors import nested_literal, sparse_vector
from foldwise.operators.columns import aggregate_columns, column_name_at
from foldwise.operators.joins import join_lookup
from foldwise.operators.levels import count_levels, level_frequencies
from foldwise.operators.ordering import with_row_index
from foldwise.storage import checkpoint_dataframe, create_inline_table

RARE_LEVEL = "rare"
# Spark map lookups are linear scans, so a column's levels are hashed into maps of about this size.
LEVELS_PER_MAP = 32
LOOKUP_SCHEMA = "struct<maps: array<map<string, int>>, other: int>"
# Levels can be long strings, so their broadcast threshold is lower than for other lookup tables.
BROADCAST_LEVELS = 50_000


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature: ``(value - centre) / scale``, or ``fill`` where that is undefined."""

    column: str
    fill: float = 0.0
    centre: float = 0.0
    scale: float = 1.0

    @property
    def names(self) -> list[str]:
        return [self.column]

    def value(self) -> Column:
        scaled = (
            f"try_divide({finite_sql(self.column)} - {self.centre}D, {self.scale}D)"
        )
        return F.expr(f"coalesce({scaled}, {self.fill}D)").alias(self.column)


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column one-hot encoded as the indicators in ``names``, with at most one active per row.

    ``levels`` maps each known level to its indicator, and ``otherwise`` is the indicator for unseen levels.
    None means no indicator is active, as is also the case for null inputs.
    """

    column: str
    names: list[str]
    levels: dict[str, str | None]
    otherwise: str | None = None

    def lookup(self, offset: int) -> dict:
        """Build a ``LOOKUP_SCHEMA`` value with feature indices starting at ``offset``; -1 means no indicator."""
        indices = {None: -1} | {
            name: index for index, name in enumerate(self.names, offset)
        }
        maps = [{} for _ in range(len(self.levels) // LEVELS_PER_MAP + 1)]
        for level, name in self.levels.items():
            maps[zlib.crc32(level.encode()) % len(maps)][level] = indices[name]
        return {"maps": maps, "other": indices[self.otherwise]}

    def comparisons(self, offset: int) -> str:
        """Return the lookup as a SQL CASE expression. Levels use hexadecimal literals to avoid escaping."""
        lookup = self.lookup(offset)
        column = f"string({quoted(self.column)})"
        entries = sorted(entry for bucket in lookup["maps"] for entry in bucket.items())
        cases = "".join(
            f"WHEN {column} = string(X'{level.encode().hex()}') THEN {index} "
            for level, index in entries
        )
        return f"CASE {cases}WHEN {column} IS NULL THEN -1 ELSE {lookup['other']} END"


def _assemble_vector(
    numeric_values: Sequence[Column], numeric_offset: int, indicator_indices: Column
) -> Column:
    """Build a sparse vector of numeric values at ``numeric_offset`` and sorted indicators before or after them."""
    numeric_indices = nested_literal(
        list(range(numeric_offset, numeric_offset + len(numeric_values))), "array<int>"
    )
    ones = F.array_repeat(F.lit(1.0), F.size(indicator_indices))
    parts = [
        (numeric_indices, F.array(*numeric_values).cast("array<double>")),
        (indicator_indices, ones),
    ]
    return sparse_vector(
        *(
            F.concat(*arrays)
            for arrays in zip(*(reversed(parts) if numeric_offset else parts))
        )
    )


def _features_column(
    numeric_values: Sequence[Column], numeric_offset: int, indicators: Column
) -> Column:
    # Bind the indicators to a lambda argument so that Spark evaluates them only once.
    wrapped = F.array(F.sort_array(indicators))
    return F.transform(
        wrapped,
        lambda indices: _assemble_vector(numeric_values, numeric_offset, indices),
    )[0].alias("features")


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted feature encoder. Numeric features precede indicators unless ``indicators_first`` is set.

    Indicators follow the order of ``categories``, or are ordered by column name if ``by_name`` is set.
    """

    numbers: list[NumericFeature]
    categories: list[CategoricalFeature]
    indicators_first: bool = False
    by_name: bool = False

    def _parts(self) -> list[NumericFeature | CategoricalFeature]:
        categories = (
            sorted(self.categories, key=lambda feature: feature.column)
            if self.by_name
            else self.categories
        )
        return (
            [*categories, *self.numbers]
            if self.indicators_first
            else [*self.numbers, *categories]
        )

    @property
    def feature_names(self) -> list[str]:
        return [name for feature in self._parts() for name in feature.names]

    def _firsts(self) -> dict[str, int]:
        """Return the index of each column's first feature."""
        features = self._parts()
        return dict(
            zip(
                (feature.column for feature in features),
                accumulate((len(feature.names) for feature in features), initial=0),
            )
        )

    @property
    def _first_number(self) -> int:
        return (
            len(self.feature_names) - len(self.numbers) if self.indicators_first else 0
        )

    def _indicators(self) -> Column:
        """Return a row's active indicator indices. One ``zip_with`` covers all columns to keep the plan small."""

        def lookup_index(level: Column, lookup: Column) -> Column:
            matched_index = lookup.maps[
                (F.crc32(level) % F.size(lookup.maps)).cast("int")
            ][level]
            return F.when(level.isNull(), -1).otherwise(
                F.coalesce(matched_index, lookup.other)
            )

        offsets = self._firsts()
        lookups = nested_literal(
            [feature.lookup(offsets[feature.column]) for feature in self.categories],
            f"array<{LOOKUP_SCHEMA}>",
        )
        levels = F.expr(
            f"array({', '.join(quoted(feature.column) for feature in self.categories)})"
        )
        return F.array_remove(
            F.zip_with(levels.cast("array<string>"), lookups, lookup_index), -1
        )

    def features(self) -> Column:
        """Return the feature vector column, whose indices are positions in ``feature_names``."""
        return _features_column(
            [feature.value() for feature in self.numbers],
            self._first_number,
            self._indicators(),
        )

    def unrolled_features(self) -> Column:
        """Return :meth:`features` using CASE expressions that support codegen. Suits large, low-cardinality tables."""
        offsets = self._firsts()
        indices_sql = ", ".join(
            feature.comparisons(offsets[feature.column]) for feature in self.categories
        )
        indicators = F.expr(
            f"sort_array(array_remove(cast(array({indices_sql}) AS array<int>), -1))"
        )
        return _assemble_vector(
            [feature.value() for feature in self.numbers],
            self._first_number,
            indicators,
        ).alias("features")

    def readable(self) -> list[Column]:
        """Return human-readable columns: numeric values, active ``indicators`` and the vector ``width``."""
        names = nested_literal(self.feature_names, "array<string>")
        return [
            *(feature.value() for feature in self.numbers),
            F.transform(self._indicators(), lambda index: names[index]).alias(
                "indicators"
            ),
            F.lit(len(self.feature_names)).alias("width"),
        ]


def fit_mean_imputation(
    rows: DataFrame, columns: Sequence[str]
) -> list[NumericFeature]:
    """Fit unscaled numeric features that impute missing values with the column mean, or 0 if there is none."""
    means = aggregate_columns(rows, columns, F.avg("value"))
    return [
        NumericFeature(name, fill=mean or 0.0) for name, [mean] in zip(columns, means)
    ]


def fit_standard_scaling(
    rows: DataFrame, columns: Sequence[str]
) -> list[NumericFeature]:
    """Fit scaling to mean 0 and population standard deviation 1; missing and constant values map to 0."""
    stats = aggregate_columns(
        rows,
        columns,
        F.avg("value"),
        F.when(has_variation("value"), F.stddev_pop("value")),
    )
    return [
        NumericFeature(name, centre=mean or 0.0, scale=stddev or 0.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]


def fit_one_hot(
    rows: DataFrame, columns: Sequence[str], yes_no_flags: bool = False
) -> list[CategoricalFeature]:
    """Fit a one-hot encoding with a ``column_level`` indicator for every level, in code point order.

    With ``yes_no_flags``, a column containing only yes and no becomes a single indicator named after
    the column.
    """
    levels_by_column = defaultdict(list)
    categories = []
    for column, level, _ in count_levels(rows, columns).collect():
        levels_by_column[column].append(level)
    for column in columns:
        levels = sorted(levels_by_column[column])
        is_flag = yes_no_flags and set(levels) <= {"yes", "no"}
        names = (
            {"yes": column}
            if is_flag
            else {level: f"{column}_{level}" for level in levels}
        )
        categories.append(CategoricalFeature(column, list(names.values()), names))
    return categories


@dataclass(frozen=True)
class IndicatorTable:
    """A join-based encoder for ``numbers`` plus :func:`fit_one_hot` indicators stored in a lookup table.

    ``levels`` holds the ``column_name``, ``level``, ``name`` and feature ``index`` of each indicator.
    """

    numbers: Sequence[str]
    levels: DataFrame
    width: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        yes_no_flags: bool = False,
    ) -> "IndicatorTable":
        """Index the indicators after the numeric features, by position in ``categorical_cols`` and then by level."""
        counts_df = checkpoint_dataframe(count_levels(rows, categorical_cols))
        column = F.col("column_name")
        non_flags_df = (
            counts_df.filter(~F.col("level").isin("yes", "no"))
            .select(column)
            .distinct()
        )
        flag_cols = (
            sorted(set(categorical_cols) - {name for [name] in non_flags_df.collect()})
            if yes_no_flags
            else []
        )
        names_df = counts_df.select(
            column, "level", F.concat_ws("_", column, "level").alias("name")
        )
        flags_df = create_inline_table(
            rows.sparkSession,
            [(flag, "yes", flag) for flag in flag_cols],
            names_df.schema.toDDL(),
        )
        names_df = names_df.filter(~column.isin(flag_cols)).union(flags_df)
        indexed_df = with_row_index(
            names_df,
            [F.array_position(F.lit(list(categorical_cols)), column), "level"],
            "index",
        )
        levels_df = indexed_df.withColumn(
            "index", (F.col("index") + len(numeric_cols)).cast("int")
        )
        return cls(numeric_cols, levels_df, len(numeric_cols) + levels_df.count())

    def feature_names(self) -> DataFrame:
        """Return the ``index`` and ``name`` of every feature."""
        numeric_df = create_inline_table(
            self.levels.sparkSession, enumerate(self.numbers), "index int, name string"
        )
        return numeric_df.union(self.levels.select("index", "name"))

    def encode(
        self, rows: DataFrame, key: str, categorical_cols: Sequence[str]
    ) -> DataFrame:
        """Replace ``categorical_cols`` with ``indicators`` (in the same order), ``width`` and ``features``."""
        melted_df = rows.select(
            key, F.posexplode(F.array(*categorical_cols)).alias("column_no", "level")
        )
        melted_df = melted_df.withColumn(
            "column_name", column_name_at(categorical_cols)
        )
        indicators_df = (
            join_lookup(
                melted_df,
                self.levels,
                ["column_name", "level"],
                "left",
                BROADCAST_LEVELS,
            )
            .groupBy(key)
            .agg(
                F.collect_list(
                    F.when(F.isnotnull("index"), F.struct("column_no", "name", "index"))
                ).alias("_set")
            )
        )
        return (
            rows.drop(*categorical_cols)
            .join(indicators_df, key)
            .select(
                *rows.drop(*categorical_cols).columns,
                F.sort_array("_set")["name"].alias("indicators"),
                F.lit(self.width).alias("width"),
                _features_column(
                    [F.col(name) for name in self.numbers], 0, F.col("_set.index")
                ),
            )
        )


def fit_shared_categories(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    trust_equal_counts: bool = False,
) -> dict[str, list[CategoricalFeature]]:
    """Fit categorical features for each table that share the same bounded set of indicators.

    Columns with a dominant level in the first table are dropped. Each table's rare levels are merged
    into ``RARE_LEVEL``. A level that is then missing from any table gets no indicator, unless
    ``trust_equal_counts`` is set and the column has the same cardinality in all tables. Each column has
    fewer than 100 non-rare levels, which bounds the data collected to the driver.
    """
    merged_level = F.when(F.col("rare"), RARE_LEVEL).otherwise(F.col("level"))
    levels_df = level_frequencies(tables, columns).select(
        "split", "column_name", merged_level, "dominant"
    )
    levels = defaultdict(set)
    near_constant_cols = set()
    for split, column, level, is_dominant in levels_df.distinct().collect():
        levels[split, column].add(level)
        if is_dominant and split == next(iter(tables)):
            near_constant_cols.add(column)

    def build_feature(split: str, column: str) -> CategoricalFeature:
        level_sets = [levels[other_split, column] for other_split in tables]
        use_union = trust_equal_counts and len(set(map(len, level_sets))) == 1
        shared_levels = (
            set.union(*level_sets) if use_union else set.intersection(*level_sets)
        )
        names = {level: f"{column}_{level}" for level in sorted(shared_levels)}
        known_levels = {
            level: names.get(level) for level in sorted(levels[split, column])
        }
        return CategoricalFeature(
            column, list(names.values()), known_levels, names.get(RARE_LEVEL)
        )

    selected_cols = [column for column in columns if column not in near_constant_cols]
    return {
        split: [build_feature(split, column) for column in selected_cols]
        for split in tables
    }
