"""Build feature vectors from dataset columns, fitting all statistics on the training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from panelrisk.functions.naming import column
from panelrisk.names import CLAIM_TARGET, OTHER_LABELS, TYPE_TARGET
from panelrisk.operators.distributions import SKETCH_ACCURACY, exact_quantiles
from panelrisk.operators.selection import collect_at_most
from panelrisk.session import run_concurrently
from panelrisk.sources.schemas import LogicalType, coerce_column

# Excluded from features: identifier and label columns, and the prefixes of same-week outcome columns.
NON_FEATURE_COLUMNS = (
    "resident_id",
    "week_start",
    "week_end",
    "split",
    CLAIM_TARGET,
    TYPE_TARGET,
    "label_week",
    "first_target_claim",
    OTHER_LABELS,
)
OUTCOME_PREFIXES = (
    "claim_",
    "incident_type_",
    "injury_count_",
    "admission_count_",
    "transfer_count_",
    "had_",
    "is_claim_",
)

# Sentinel for missing categorical values, and the strings that represent them in exports.
MISSING_MARKER = "__MISSING__"
MISSING_TEXTS = ["", "nan", "None"]

MAX_LEVELS = 100_000


def feature_columns(dataset: DataFrame) -> tuple[list[str], list[str]]:
    """Return the names of the numeric and categorical feature columns, in schema order."""
    feature_fields = [
        f
        for f in dataset.schema
        if f.name not in NON_FEATURE_COLUMNS and not f.name.startswith(OUTCOME_PREFIXES)
    ]
    numeric_cols = [
        f.name
        for f in feature_fields
        if isinstance(f.dataType, (NumericType, BooleanType))
    ]
    return numeric_cols, [f.name for f in feature_fields if f.name not in numeric_cols]


def medians(train: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column's finite values. Columns with no finite values are omitted."""
    quantiles = exact_quantiles(train, numbers(train, names), [Fraction(1, 2)])
    return {name: median for name, (median,) in quantiles.items()}


def approximate_medians(train: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each column's approximate median and exact counts of finite and null/non-finite values in one pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(values).alias("value_count"),
            (F.count("*") - F.count(values)).alias("missing_count"),
            F.percentile_approx(values, 0.5, SKETCH_ACCURACY).alias("median_estimate"),
        )
        for name, values in numbers(train, names).items()
    ]
    return train.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )


def impute_numeric_columns(
    df: DataFrame, names: Sequence[str], fill_values: Mapping[str, float]
) -> list[Column]:
    """Return the named columns with null and non-finite values imputed, or set to null if there is no fill value."""
    return [
        F.coalesce(values, F.lit(fill_values.get(name))).alias(name)
        for name, values in numbers(df, names).items()
    ]


def most_frequent_level(train: DataFrame, values: Column) -> str | None:
    """Return the most frequent non-null value, breaking ties by smallest value."""
    mode_row = _level_counts(train, [values]).orderBy(F.desc("count"), "level").first()
    return None if mode_row is None else mode_row.level


def normalize_missing(values: Column) -> Column:
    """Replace nulls and missing-value strings in a categorical column with :data:`MISSING_MARKER`."""
    return F.when(
        values.isNull() | values.isin(MISSING_TEXTS), MISSING_MARKER
    ).otherwise(values)


@dataclass(frozen=True)
class FeatureLayout:
    """Layout of the feature vector: numeric features first, then a one-hot indicator per training level.

    It holds only plain values, so it is serialized with the model as JSON. Missing categorical values are imputed
    with the mode from ``commonest``, or encoded as a separate level if ``mark_missing`` is set. ``dropped`` lists the
    numeric columns that had no finite training value.
    """

    medians: dict[str, float]
    levels: dict[str, list[str]]
    commonest: dict[str, str]
    dropped: list[str]
    mark_missing: bool = False

    @classmethod
    def fit(cls, train: DataFrame, mark_missing: bool = False) -> FeatureLayout:
        return cls.fit_and_count(train, [], mark_missing)[0]

    @classmethod
    def fit_and_count(
        cls, train: DataFrame, labels: Sequence[Column], mark_missing: bool = False
    ) -> tuple[FeatureLayout, list[dict[str, int]]]:
        """Return the fitted layout and class counts for each of ``labels``, counted in the same pass as the levels."""
        numeric_cols, categorical_cols = feature_columns(train)
        category_exprs = [
            (
                normalize_missing(category(train, name))
                if mark_missing
                else category(train, name)
            )
            for name in categorical_cols
        ]
        jobs = partial(medians, train, numeric_cols), partial(
            _count_levels, train, [*category_exprs, *labels]
        )
        fill_values, value_counts = run_concurrently(train.sparkSession, jobs)
        counts_by_column = {
            name: counts
            for name, counts in zip(categorical_cols, value_counts)
            if counts
        }
        layout = cls(
            medians=fill_values,
            levels={name: list(counts) for name, counts in counts_by_column.items()},
            commonest={
                name: max(counts, key=counts.get)
                for name, counts in counts_by_column.items()
            },
            dropped=[name for name in numeric_cols if name not in fill_values],
            mark_missing=mark_missing,
        )
        return layout, value_counts[len(categorical_cols) :]

    @property
    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [
            *self.medians,
            *[
                f"{name}={level}"
                for name, levels in self.levels.items()
                for level in levels
            ],
        ]

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Absent columns are treated as missing, and unseen levels encode as all zeros."""
        df = df.drop("features")
        imputed_cols = impute_numeric_columns(df, list(self.medians), self.medians)
        numeric_exprs = {
            f"_number_{position}": values
            for position, values in enumerate(imputed_cols)
        }
        encoded_df = df.withColumns(numeric_exprs)
        input_cols = list(numeric_exprs)
        for position, (name, levels) in enumerate(self.levels.items()):
            text_col, index_col, one_hot_col = (
                f"_{step}_{position}" for step in ("text", "index", "indicators")
            )
            values = category(df, name)
            imputed = (
                normalize_missing(values)
                if self.mark_missing
                else F.coalesce(values, F.lit(self.commonest[name]))
            )
            # MLlib rejects the empty string as a level, so every level gets a prefix.
            indexer = StringIndexerModel.from_labels(
                [f"={level}" for level in levels], text_col, index_col, "keep"
            )
            encoded_df = indexer.transform(
                encoded_df.withColumn(text_col, F.concat(F.lit("="), imputed))
            )
            # Unseen levels map to the last index, which the encoder drops. This fit does not scan the data.
            encoded_df = (
                OneHotEncoder(inputCol=index_col, outputCol=one_hot_col)
                .fit(encoded_df)
                .transform(encoded_df)
            )
            input_cols.append(one_hot_col)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.select(*map(column, df.columns), "features")


def numbers(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Coerce the named columns to finite numbers. Absent columns become null."""
    dtypes = {field.name: field.dataType for field in df.schema}
    null_col = F.lit(None).cast("double")
    return {
        name: (
            coerce_column(column(name), dtypes[name], LogicalType.NUMBER)
            if name in dtypes
            else null_col
        )
        for name in names
    }


def category(df: DataFrame, name: str) -> Column:
    """Cast the named column to string. An absent column becomes null."""
    return (column(name) if name in df.columns else F.lit(None)).cast("string")


def _level_counts(df: DataFrame, series: Sequence[Column]) -> DataFrame:
    levels_df = df.select(
        F.posexplode(F.array(*series).cast("array<string>")).alias("series", "level")
    )
    return (
        levels_df.filter(F.col("level").isNotNull()).groupBy("series", "level").count()
    )


def _count_levels(df: DataFrame, series: Sequence[Column]) -> list[dict[str, int]]:
    """Collect the row count per level for each column in ``series``, with levels in code point order."""
    counts: list[dict[str, int]] = [{} for _ in series]
    for position, level, row_count in sorted(
        collect_at_most(_level_counts(df, series), MAX_LEVELS, "levels and classes")
    ):
        counts[position][level] = row_count
    return counts
