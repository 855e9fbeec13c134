"""Standard schemas for the clinical tables, and their source column mappings.

Source systems use different column names, omit some columns and may send every value as a string. Each standard
column maps to the first of its candidate source columns present in the table. The mapping is resolved once per
table, not coalesced per row: a null is never filled from the next candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from panelrisk.functions.numbers import finite_or_null
from panelrisk.functions.parsing import parse_number, parse_time
from panelrisk.names import CLAIM_TARGET, RESIDENT_WEEK_KEYS, TYPE_TARGET
from panelrisk.sources.tables import read_parquet, read_table, union_tables, table_path

# Input tables for the model and cost jobs. These are not conformed to a standard schema.
HISTORY_TABLE = "weekly_history"
CLAIM_PREDICTIONS_TABLE = "claim_predictions"
TYPE_PREDICTIONS_TABLE = "type_predictions"
STRATEGY_PREDICTIONS_TABLE = "strategy_predictions"


class LogicalType(Enum):
    """The logical type of a column. Keys retain their source type, so integer IDs are supported."""

    KEY = auto()
    TEXT = auto()
    NUMBER = auto()
    TIME = auto()


class MissingColumnPolicy(Enum):
    """How to handle a field when none of its candidate source columns is present."""

    FAIL = auto()
    NULL = auto()
    NUMBER_ROWS = auto()


_SQL_TYPES = {
    LogicalType.KEY: "string",
    LogicalType.TEXT: "string",
    LogicalType.NUMBER: "double",
    LogicalType.TIME: "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column in a standard schema. If ``sources`` is empty, the source column defaults to ``name``."""

    name: str
    kind: LogicalType
    if_absent: MissingColumnPolicy = MissingColumnPolicy.FAIL
    sources: tuple[str, ...] = ()

    @property
    def candidates(self) -> tuple[str, ...]:
        return self.sources or (self.name,)


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its standard columns."""

    name: str
    fields: tuple[Field, ...]

    def conform(
        self,
        df: DataFrame,
        only_present: bool = False,
        time_formats: Sequence[str] = (),
    ) -> DataFrame:
        """Rename and cast the columns of a batch or streaming DataFrame. Unparseable values become null.

        With ``only_present``, missing columns are skipped, which is useful for profiling data of unknown quality.
        ``time_formats`` are datetime patterns for strings that are not in year-first format.
        """
        source_types = {field.name: field.dataType for field in df.schema}
        columns = []
        for field in self.fields:
            source = next(
                (name for name in field.candidates if name in source_types), None
            )
            if source is not None:
                columns.append(
                    coerce_column(
                        F.col(source), source_types[source], field.kind, time_formats
                    ).alias(field.name)
                )
            elif not only_present:
                columns.append(
                    self._stand_in(field).cast(_SQL_TYPES[field.kind]).alias(field.name)
                )
        return df.select(*columns)

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        time_formats: Sequence[str] = (),
        only_present: bool = False,
    ) -> DataFrame:
        """Read this table from ``data_dir`` and conform it to the standard schema."""
        return self.conform(
            read_table(spark, data_dir, self.name), only_present, time_formats
        )

    def _stand_in(self, field: Field) -> Column:
        if field.if_absent is MissingColumnPolicy.FAIL:
            raise ValueError(
                f"Table {self.name} needs one of the columns {list(field.candidates)}"
            )
        return (
            F.monotonically_increasing_id()
            if field.if_absent is MissingColumnPolicy.NUMBER_ROWS
            else F.lit(None)
        )


def coerce_column(
    col: Column,
    source_type: DataType,
    logical_type: LogicalType,
    time_formats: Sequence[str] = (),
) -> Column:
    """Convert a column from ``source_type`` to the standard Spark type for ``logical_type``."""
    is_string = isinstance(source_type, StringType)
    if logical_type is LogicalType.NUMBER:
        return parse_number(col) if is_string else finite_or_null(col.cast("double"))
    if logical_type is LogicalType.TIME and is_string:
        return parse_time(col, time_formats)
    return (
        col if logical_type is LogicalType.KEY else col.cast(_SQL_TYPES[logical_type])
    )


RESIDENTS = TableSchema(
    "residents",
    (
        Field("resident_id", LogicalType.KEY),
        Field("facility_id", LogicalType.KEY),
        Field("date_of_birth", LogicalType.TIME, MissingColumnPolicy.NULL),
        Field("admission_date", LogicalType.TIME),
        Field("discharge_date", LogicalType.TIME, MissingColumnPolicy.NULL),
        Field("deceased_date", LogicalType.TIME, MissingColumnPolicy.NULL),
    ),
)

VITALS = TableSchema(
    "vitals",
    (
        Field("vital_id", LogicalType.KEY, MissingColumnPolicy.NULL),
        Field("resident_id", LogicalType.KEY),
        Field("facility_id", LogicalType.KEY, MissingColumnPolicy.NULL),
        Field("vital_type", LogicalType.TEXT),
        Field("measured_at", LogicalType.TIME, sources=("measured_at", "created_at")),
        Field("value", LogicalType.NUMBER),
        Field("dystolic_value", LogicalType.NUMBER, MissingColumnPolicy.NULL),
        Field("created_at", LogicalType.TIME, MissingColumnPolicy.NULL),
    ),
)

INCIDENTS = TableSchema(
    "incidents",
    (
        Field("incident_id", LogicalType.KEY),
        Field("resident_id", LogicalType.KEY),
        Field("facility_id", LogicalType.KEY, MissingColumnPolicy.NULL),
        Field("incident_type", LogicalType.TEXT, MissingColumnPolicy.NULL),
        Field("incident_location", LogicalType.TEXT, MissingColumnPolicy.NULL),
        Field(
            "occurred_at",
            LogicalType.TIME,
            sources=("occurred_at", "reported_at", "created_at"),
        ),
        Field("created_at", LogicalType.TIME, MissingColumnPolicy.NULL),
    ),
)

INJURIES = TableSchema(
    "injuries",
    (
        Field("injury_id", LogicalType.KEY, MissingColumnPolicy.NUMBER_ROWS),
        Field("incident_id", LogicalType.KEY, MissingColumnPolicy.NULL),
    ),
)

ASSESSMENTS = TableSchema(
    "adl_responses",
    (
        Field("resident_id", LogicalType.KEY),
        Field("assessment_date", LogicalType.TIME),
        Field("activity", LogicalType.TEXT),
        Field("category", LogicalType.TEXT),
        Field("response", LogicalType.NUMBER),
        Field("adl_change", LogicalType.NUMBER),
        Field("response_status", LogicalType.TEXT),
    ),
)


def _episode_schema(
    name: str, ids: tuple[str, ...], starts: tuple[str, ...], ends: tuple[str, ...]
) -> TableSchema:
    return TableSchema(
        name,
        (
            Field("episode_id", LogicalType.TEXT, MissingColumnPolicy.NUMBER_ROWS, ids),
            Field("resident_id", LogicalType.KEY, MissingColumnPolicy.NULL),
            Field("facility_id", LogicalType.KEY, MissingColumnPolicy.NULL),
            Field("start_at", LogicalType.TIME, MissingColumnPolicy.NULL, starts),
            Field("end_at", LogicalType.TIME, MissingColumnPolicy.NULL, ends),
        ),
    )


ADMISSIONS = _episode_schema(
    "hospital_admissions",
    ids=("admission_id", "hospital_admission_id"),
    starts=("effective_date", "admitted_at", "start_at", "created_at"),
    ends=("ineffective_date", "discharged_at", "end_at"),
)

TRANSFERS = _episode_schema(
    "hospital_transfers",
    ids=("transfer_id", "hospital_transfer_id"),
    starts=("effective_date", "transferred_at", "start_at", "created_at"),
    ends=("ineffective_date", "end_at"),
)


def build_hospital_episodes(
    admissions_df: DataFrame, transfers_df: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform and union raw admissions and transfers into one table of intervals, tagged by ``kind``.

    Rows without a resident ID or start time cannot be linked and are dropped. A null ``end_at`` marks an open episode.
    """
    episodes_by_kind = {
        "admission": ADMISSIONS.conform(admissions_df, time_formats=time_formats),
        "transfer": TRANSFERS.conform(transfers_df, time_formats=time_formats),
    }
    return union_tables(episodes_by_kind, "kind").filter(
        F.col("resident_id").isNotNull() & F.col("start_at").isNotNull()
    )


def read_hospital_episodes(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Read admissions and transfers from ``data_dir`` and combine them with :func:`build_hospital_episodes`."""
    return build_hospital_episodes(
        read_table(spark, data_dir, ADMISSIONS.name),
        read_table(spark, data_dir, TRANSFERS.name),
        time_formats,
    )


def read_weekly_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a training dataset, requiring both target columns. Rows with a null resident ID or week are dropped."""
    df = read_parquet(
        spark, path, required=[*RESIDENT_WEEK_KEYS, CLAIM_TARGET, TYPE_TARGET]
    )
    return with_week_as_date(df).filter(
        F.col("resident_id").isNotNull() & F.col("week_start").isNotNull()
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled weekly history table from ``data_dir``."""
    return read_weekly_dataset(spark, table_path(data_dir, HISTORY_TABLE))


def with_week_as_date(df: DataFrame) -> DataFrame:
    """Cast ``week_start`` to a date if another tool wrote it as a timestamp or string."""
    if dict(df.dtypes).get("week_start", "date") == "date":
        return df
    week_start = coerce_column(
        F.col("week_start"), df.schema["week_start"].dataType, LogicalType.TIME
    )
    return df.withColumn("week_start", week_start.cast("date"))
