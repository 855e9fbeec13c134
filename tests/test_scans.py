"""Tests for Parquet predicate pushdown, column pruning and avoiding redundant scans of large tables."""

import re

import pytest

from panelrisk.jobs.features import build_dataset
from panelrisk.jobs.scoring import score_week
from panelrisk.jobs.training import train_model
from panelrisk.ml.classifiers import Family
from panelrisk.ml.splits import TimeSplit
from panelrisk.operators import panel, stays
from panelrisk.operators.vitals import STANDARD_VITAL_TYPES
from panelrisk.plans import costs, evaluation, measurements, profiles
from panelrisk.plans.panel_sql import BUILD_WEEKLY_DATASET_SQL
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS, read_weekly_dataset
from panelrisk.sources.tables import read_table, table_path
from tests.activity import watching
from tests.comparison import assert_matches_sql
from tests.rows import on


def find_table_scans(plan, table):
    """Parse a formatted plan and return the details of each scan of ``table`` (``ReadSchema``, ``PushedFilters``, etc.)."""
    # An executed AQE plan lists a node in both the initial and final plans, so strip the node IDs to deduplicate.
    nodes = {re.sub(r"^\(\d+\)", "", block.strip()) for block in plan.split("\n\n")}
    scans = [dict(re.findall(r"^(\w+): (.*)$", node, re.MULTILINE)) for node in nodes]
    return [
        scan
        for scan in scans
        if scan.get("Location", "").endswith(f"/{table}.parquet]")
    ]


@pytest.fixture
def scans_of(capsys):
    def get_scans(df, table):
        df.explain("formatted")
        return find_table_scans(capsys.readouterr().out, table)

    return get_scans


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan["ReadSchema"]))


def test_dataset_scans_vitals_once_and_pushes_down_period_filter(
    spark, tiny_dir, scans_of
):
    residents, vitals, incidents = (
        schema.read(spark, tiny_dir) for schema in (RESIDENTS, VITALS, INCIDENTS)
    )
    dataset = panel.weekly_dataset(
        stays.resolve_stays(residents),
        vitals,
        incidents,
        vital_types=STANDARD_VITAL_TYPES,
    )
    [scan] = scans_of(dataset, "vitals")
    assert get_scanned_columns(scan) == {
        "resident_id",
        "measured_at",
        "vital_type",
        "value",
        "dystolic_value",
    }
    assert "GreaterThanOrEqual(measured_at,2023-10-02" in scan["PushedFilters"]
    assert "LessThan(measured_at,2025-01-06" in scan["PushedFilters"]


@pytest.mark.parametrize(
    ("query", "table", "columns", "pushed"),
    [
        (profiles.monthly_volume, "vitals", 1, "IsNotNull(measured_at)"),
        (evaluation.tune_threshold, "claim_predictions", 4, "EqualNullSafe(split,val)"),
        (
            costs.intervention_cost_grid,
            "strategy_predictions",
            6,
            "IsNotNull(strategy)",
        ),
        (costs.rank_strategies, "strategy_predictions", 6, "EqualNullSafe(split,val)"),
        (
            measurements.assessment_drilldown,
            "adl_responses",
            6,
            "EqualNullSafe(resident_id,",
        ),
    ],
)
def test_query_scans_once_with_column_pruning_and_pushdown(
    spark, tiny_dir, scans_of, query, table, columns, pushed
):
    [scan] = scans_of(query(spark, tiny_dir), table)
    assert len(get_scanned_columns(scan)) == columns
    assert pushed in scan["PushedFilters"]


def test_histograms_scan_once_for_ranges_and_once_for_counts(spark, tiny_dir, scans_of):
    assert (
        len(scans_of(profiles.vital_value_histograms(spark, tiny_dir), "vitals")) == 2
    )


def test_training_prunes_held_out_week_partitions(spark, tiny_dir, tmp_path, scans_of):
    written_df = build_dataset(
        spark,
        tiny_dir,
        tmp_path / "dataset.parquet",
        vital_types=STANDARD_VITAL_TYPES,
        by_week=True,
    )
    assert_matches_sql(written_df, BUILD_WEEKLY_DATASET_SQL, tiny_dir)
    dataset = read_weekly_dataset(spark, tmp_path / "dataset.parquet")
    [scan] = scans_of(TimeSplit.fit(dataset).train(dataset), "dataset")
    assert "< 2024-08-12" in scan["PartitionFilters"]


@pytest.mark.parametrize(
    ("job", "scans"), [(profiles.profile_vitals, 2), (measurements.weekly_vitals, 1)]
)
def test_jobs_avoid_redundant_vitals_scans(spark, tiny_dir, job, scans):
    with watching(spark) as activity:
        job(spark, tiny_dir)
    assert len(find_table_scans("\n\n".join(activity.plans), "vitals")) == scans


def test_score_week_pushes_down_week_filter(spark, tiny_dir, model_dir, tmp_path):
    with watching(spark) as activity:
        score_week(spark, model_dir, tiny_dir, on("06-05"), tmp_path)
    scans = find_table_scans("\n\n".join(activity.plans), "vitals")
    assert scans and all(
        "GreaterThanOrEqual(measured_at,2024-06-03" in scan["PushedFilters"]
        for scan in scans
    )


def test_training_scans_input_seven_times(spark, tiny_dir, tmp_path):
    """Expect one scan for weeks, two for medians, one for levels and classes, one per model stage and one to score."""
    with watching(spark) as activity:
        train_model(
            spark,
            table_path(tiny_dir, "weekly_history"),
            tmp_path,
            family=Family.prior(),
        )
    assert (
        activity.rows_read // read_table(spark, tiny_dir, "weekly_history").count() == 7
    )
