"""Helpers for building small test DataFrames. The year defaults to 2024, in which 01-01 is a Monday."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrisk.sources import schemas


def at(text):
    """Parse a string such as ``01-09 10:00`` or ``2023-06-01`` into a datetime."""
    return (
        None
        if text is None
        else datetime.fromisoformat(text if text[4] == "-" else f"2024-{text}")
    )


def on(text):
    return at(text).date()


def table(spark, ddl, *rows):
    """Create a DataFrame from a DDL schema and rows, parsing timestamp and date strings with :func:`at`."""
    schema = StructType.fromDDL(ddl)
    parsers = [
        {"timestamp_ntz": at, "date": on}.get(field.dataType.simpleString())
        for field in schema
    ]
    columns = [
        [
            parse(row[index]) if parse and isinstance(row[index], str) else row[index]
            for row in rows
        ]
        for index, parse in enumerate(parsers)
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def residents(spark, *rows):
    """Create a residents DataFrame from rows of resident ID, facility ID, and admission, discharge, death and birth dates."""
    timestamp_ddl = ", ".join(
        f"{name} timestamp_ntz"
        for name in (
            "admission_date",
            "discharge_date",
            "deceased_date",
            "date_of_birth",
        )
    )
    return schemas.RESIDENTS.conform(
        table(spark, f"resident_id string, facility_id string, {timestamp_ddl}", *rows)
    )


def incidents(spark, *rows):
    """Create an incidents DataFrame from rows of ID, resident ID, facility ID, time, type and optional creation time."""
    ddl = (
        "incident_id string, resident_id string, facility_id string, occurred_at timestamp_ntz, "
        "incident_type string, created_at timestamp_ntz"
    )
    return schemas.INCIDENTS.conform(
        table(spark, ddl, *[(*row, None)[:6] for row in rows])
    )


def vitals(spark, *rows):
    """Create a vitals DataFrame from rows of resident ID, time, type, value and diastolic pressure."""
    ddl = "resident_id string, measured_at timestamp_ntz, vital_type string, value double, dystolic_value double"
    return schemas.VITALS.conform(table(spark, ddl, *rows))


def admissions(spark, *rows):
    """Create hospital episodes with no transfers from rows of admission ID, resident ID, facility ID, start and end."""
    ddl = "resident_id string, facility_id string, effective_date timestamp_ntz, ineffective_date timestamp_ntz"
    return schemas.build_hospital_episodes(
        table(spark, f"admission_id string, {ddl}", *rows), table(spark, ddl)
    )
