"""Data quality checks for the clinical tables, to run before building a dataset."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions import calendar
from panelrisk.functions.naming import column
from panelrisk.functions.numbers import sum_if
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import audit, stays
from panelrisk.operators.audit import COPIES_COLUMN
from panelrisk.operators.selection import drop_incomplete, build_bitmap_filter
from panelrisk.session import run_concurrently
from panelrisk.sources import storage
from panelrisk.sources.schemas import (
    ADMISSIONS,
    ASSESSMENTS,
    INCIDENTS,
    INJURIES,
    RESIDENTS,
    TRANSFERS,
    VITALS,
)
from panelrisk.sources.tables import read_table, union_tables, table_path, write_table


class Expectations(NamedTuple):
    """Data quality expectations for one table.

    ``time`` is its timestamp column, ``ends`` are columns that must not precede it, ``parent`` is the table its
    foreign key references, and ``within_stay`` requires each row to fall in a week of the resident's stay.
    """

    time: str | None
    ends: tuple[str, ...] = ()
    parent: str | None = RESIDENTS.name
    within_stay: bool = False


EXPECTATIONS = {
    RESIDENTS.name: Expectations(
        "admission_date", ("discharge_date", "deceased_date"), parent=None
    ),
    VITALS.name: Expectations("measured_at", within_stay=True),
    INCIDENTS.name: Expectations("occurred_at", within_stay=True),
    INJURIES.name: Expectations(None, parent=INCIDENTS.name),
    ADMISSIONS.name: Expectations("effective_date", ("ineffective_date",)),
    TRANSFERS.name: Expectations("effective_date", ("ineffective_date",)),
    ASSESSMENTS.name: Expectations("assessment_date", within_stay=True),
}
RULES = (
    "missing_id",
    "repeated_row",
    "conflicting_id",
    "orphan",
    "overlapping_stay",
    "missing_time",
    "inverted",
    "outside_stay",
)


def audit_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write and return a ``report`` of total and failed row counts per table and rule. Violations do not raise.

    A table's first column is its primary key. Failing rows are deduplicated and written under the table's name in
    ``failing``, with ``copies`` and ``broken_rules``. The ``repeated_row`` count excludes each row's first occurrence.
    """
    end_columns = EXPECTATIONS[RESIDENTS.name].ends
    resolved = stays.resolve_stays(RESIDENTS.read(spark, data_dir), keep=end_columns)
    audit_tasks = [
        partial(_audit_table, spark, data_dir, output_dir, name, resolved)
        for name in EXPECTATIONS
    ]
    reports = dict(zip(EXPECTATIONS, run_concurrently(spark, audit_tasks)))
    return write_table(
        union_tables(reports, "table_name"), table_path(output_dir, "report")
    )


def _audit_table(
    spark: SparkSession, data_dir: str, output_dir: str, name: str, resolved: DataFrame
) -> DataFrame:
    table = read_table(spark, data_dir, name)
    expectations = EXPECTATIONS[name]
    primary_key = table.columns[0]
    row_checks = {"missing_id": column(primary_key).isNull()}
    if expectations.time:
        row_checks["missing_time"] = F.col(expectations.time).isNull()
    if expectations.ends:
        row_checks["inverted"] = F.array_min(F.array(*expectations.ends)) < F.col(
            expectations.time
        )

    df = (
        table.withColumn("week_start", calendar.week_start(expectations.time))
        if expectations.within_stay
        else table
    )
    if expectations.parent:
        parent_df = read_table(spark, data_dir, expectations.parent)
        violations = _find_referential_violations(
            df, parent_df, resolved if expectations.within_stay else None
        )
    else:
        overlapping = audit.find_overlapping_stays(resolved, expectations.ends).select(
            primary_key, expectations.time, *expectations.ends
        )
        violations = {"overlapping_stay": storage.checkpoint(overlapping)}

    # Prefilter by key so only candidate rows are shuffled in full. Duplicate rows have a shared or null id.
    duplicate_ids = storage.checkpoint(
        audit.find_conflicting_ids(table, primary_key).select(primary_key)
    )
    candidate_filters = [
        build_bitmap_filter(keys, keys.columns)
        for keys in (duplicate_ids, *violations.values())
    ]
    df = storage.checkpoint(
        audit.deduplicate_with_counts(
            df.filter(reduce(or_, [*row_checks.values(), *candidate_filters]))
        )
    )

    if expectations.parent:
        violations["conflicting_id"] = audit.find_conflicting_ids(
            df, primary_key
        ).select(primary_key)
    for rule, keys in violations.items():
        df = audit.flag_key_matches(df, keys, keys.columns, f"_{rule}")
    checks = (
        row_checks
        | {"repeated_row": F.col(COPIES_COLUMN) > 1}
        | {rule: F.col(f"_{rule}") for rule in violations}
    )
    rules = {rule: checks[rule] for rule in RULES if rule in checks}

    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    flagged_df = df.select(
        *map(column, table.columns), COPIES_COLUMN, violated_rules.alias("broken_rules")
    )
    path = table_path(storage.join(output_dir, "failing"), name)
    return _summarize_violations(
        write_table(flagged_df.filter(F.size("broken_rules") > 0), path),
        list(rules),
        table.count(),
    )


def _find_referential_violations(
    df: DataFrame, parent_df: DataFrame, resolved: DataFrame | None
) -> dict[str, DataFrame]:
    """Return the keys of ``orphan`` rows and, if ``resolved`` stays are given, of ``outside_stay`` rows."""
    parent_id = parent_df.columns[0]
    child_keys = df.select(
        [parent_id] if resolved is None else RESIDENT_WEEK_KEYS
    ).distinct()
    child_keys = audit.flag_key_matches(
        child_keys, drop_incomplete(parent_df, parent_id), [parent_id], "_has_parent"
    )
    is_orphan = ~F.col("_has_parent")
    if resolved is None:
        return {
            "orphan": storage.checkpoint(child_keys.filter(is_orphan).select(parent_id))
        }
    child_keys = audit.flag_key_matches(
        child_keys, stays.build_week_spine(resolved), RESIDENT_WEEK_KEYS, "_in_stay"
    )
    invalid_keys = storage.checkpoint(
        child_keys.filter(
            is_orphan | (F.col("week_start").isNotNull() & ~F.col("_in_stay"))
        )
    )
    return {
        "orphan": invalid_keys.filter(is_orphan).select(parent_id),
        "outside_stay": invalid_keys.filter(~is_orphan).select(RESIDENT_WEEK_KEYS),
    }


def _summarize_violations(
    failing_df: DataFrame, rules: list[str], row_count: int
) -> DataFrame:
    counts = [
        sum_if(
            F.array_contains("broken_rules", rule),
            F.col(COPIES_COLUMN) - int(rule == "repeated_row"),
        ).alias(rule)
        for rule in rules
    ]
    counts_by_rule = (
        failing_df.agg(*counts).unpivot([], rules, "rule", "failed_rows").fillna(0)
    )
    return counts_by_rule.select(
        "rule", F.lit(row_count).cast("bigint").alias("row_count"), "failed_rows"
    )
