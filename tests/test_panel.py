import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from panelrisk.functions.calendar import Period
from panelrisk.jobs.features import build_dataset
from panelrisk.names import CLAIM_TARGET, TYPE_TARGET
from panelrisk.operators import panel, stays
from panelrisk.operators.panel import MODELLING_PERIOD
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS
from panelrisk.sources.tables import table_path, write_table
from tests import rows
from tests.comparison import assert_rows_equal
from tests.rows import at, on


@pytest.fixture
def enrolments(spark):
    return rows.residents(
        spark,
        ("r1", "A", "01-03", "01-24", None, "1944-01-01"),
        ("r2", "B", "01-14", None, None, None),
        ("r3", "A", "01-08", "01-30", "01-15", "1950-06-15"),
        ("r4", "A", None, "06-01", None, None),
        ("r5", "A", "01-20", "01-10", None, None),
    )


def test_open_stays_end_at_latest_date_among_admitted_rows(enrolments):
    actual = stays.resolve_stays(enrolments).select(
        "resident_id", "end_date", "is_open"
    )
    assert_rows_equal(
        actual,
        [
            ("r1", at("01-24"), False),
            ("r2", at("01-30"), True),
            ("r3", at("01-15"), False),
        ],
    )


def test_open_stays_end_at_explicit_cutoff(enrolments):
    open_stays = stays.resolve_stays(enrolments, cutoff=date(2024, 3, 1)).filter(
        "is_open"
    )
    assert_rows_equal(
        open_stays.select("resident_id", "end_date"), [("r2", at("03-01"))]
    )


def test_week_spine_includes_partial_weeks_and_is_clipped_to_period(enrolments):
    spine = stays.build_week_spine(
        stays.resolve_stays(enrolments), Period(on("01-09"), on("01-28"))
    )
    expected = [
        ("r1", "01-15"),
        ("r1", "01-22"),
        ("r2", "01-15"),
        ("r2", "01-22"),
        ("r3", "01-15"),
    ]
    assert_rows_equal(
        spine.select("resident_id", "week_start"),
        [(resident, on(week)) for resident, week in expected],
    )


def test_dataset_labels_each_week_with_next_week_outcome(spark, enrolments):
    incidents = rows.incidents(
        spark,
        ("i1", "r1", "A", "01-09 10:00", "Fall"),
        ("i2", "r1", "A", "01-10 10:00", " Wound "),
        ("i3", "r1", "A", "01-14 23:59", "Wound"),
        ("i4", "r2", None, "01-22 00:00", ""),
        ("i5", "r3", "A", None, "Fall"),
        ("i6", "r3", "A", "01-23 08:00", "Fall"),
    )
    vitals = rows.vitals(
        spark,
        ("r1", "01-07 23:59", "pulse", 60, None),
        ("r1", "01-08", "pulse", 90, None),
    )
    dataset = panel.weekly_dataset(stays.resolve_stays(enrolments), vitals, incidents)
    assert_rows_equal(
        dataset.drop("facility_id", "week_end", "pulse_std", "dystolic_value_mean"),
        [
            ("r1", on("01-01"), 29220 / 365.25, 60, 1, "Wound"),
            ("r1", on("01-08"), 29227 / 365.25, 90, 0, "NoClaim"),
            ("r1", on("01-15"), 29234 / 365.25, None, 0, "NoClaim"),
            ("r2", on("01-08"), None, None, 0, "NoClaim"),
            ("r2", on("01-15"), None, None, 1, "Unknown"),
            ("r2", on("01-22"), None, None, 0, "NoClaim"),
            ("r3", on("01-08"), 26870 / 365.25, None, 0, "NoClaim"),
        ],
    )


def test_strict_and_non_strict_labelling_handle_gaps_and_overlaps(spark):
    enrolments = rows.residents(
        spark,
        ("r", "A", "01-01", "01-09", None, None),
        ("r", "B", "01-02", "01-03", None, None),
        ("r", "A", "02-05", "02-06", None, None),
    )

    def get_labels(strict):
        labelled_df = panel.label_weeks(
            stays.resolve_stays(enrolments), MODELLING_PERIOD, strict
        )
        return labelled_df.select("facility_id", "week_start", "label_week")

    expected = [
        ("A", "01-01", "01-01"),
        ("B", "01-01", "01-08"),
        ("A", "01-08", "02-05"),
    ]
    assert_rows_equal(
        get_labels(strict=False),
        [(facility, on(week), on(label)) for facility, week, label in expected],
    )
    assert_rows_equal(
        get_labels(strict=True),
        [(facility, on("01-01"), on("01-08")) for facility in "AB"],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_label_weeks_match_sort_based_reference(spark, partitions):
    rng = random.Random(partitions)

    def make_enrolment():
        start = at("01-01") + timedelta(weeks=rng.choice([0, 1, 2, 9]))
        end = start + timedelta(weeks=rng.randrange(3))
        birth_date = rng.choice(["1930-01-01", "1940-01-01", None])
        return (
            rng.choice("aaabc"),
            rng.choice(["A", "B", None]),
            start,
            end,
            None,
            birth_date,
        )

    stays_df = stays.resolve_stays(
        rows.residents(spark, *[make_enrolment() for _ in range(40)] * 2).repartition(
            partitions
        )
    )
    spine = sorted(
        stays.build_week_spine(stays_df).collect(),
        key=lambda row: (
            row.resident_id,
            row.week_start,
            row.facility_id or "Z",
            row.resident_age or 999,
        ),
    )
    latest_weeks = {row.resident_id: row.week_start for row in spine}
    expected = [
        (*row, next_row.week_start)
        for row, next_row in pairwise(spine)
        if row.week_start < latest_weeks[row.resident_id]
    ]
    assert Counter(
        map(tuple, panel.label_weeks(stays_df, MODELLING_PERIOD).collect())
    ) == Counter(expected)


def test_features_do_not_leak_future_readings_or_any_incidents(spark, awkward_dir):
    residents, vitals, incidents = (
        schema.read(spark, awkward_dir) for schema in (RESIDENTS, VITALS, INCIDENTS)
    )
    stays_df = stays.resolve_stays(residents)
    cutoff_week = on("03-04")

    def build_features_through_cutoff(vitals_df, incidents_df):
        dataset = panel.weekly_dataset(
            stays_df, vitals_df, incidents_df, vital_types=["bp", "pulse"]
        )
        return dataset.filter(dataset.week_start <= cutoff_week).drop(
            CLAIM_TARGET, TYPE_TARGET
        )

    vitals_as_of_cutoff = vitals.filter(
        Period(date.min, cutoff_week).covers("measured_at")
    )
    expected = build_features_through_cutoff(
        vitals_as_of_cutoff, incidents.limit(0)
    ).collect()
    assert any(
        row.week_start == cutoff_week and row.pulse_mean is not None for row in expected
    )
    assert_rows_equal(build_features_through_cutoff(vitals, incidents), expected)


def test_build_dataset_accepts_minimal_schemas_and_infers_vital_types(spark, tmp_path):
    minimal_tables = {
        "residents": (
            "resident_id int, facility_id string, admission_date date",
            (1, "A", "01-01"),
            (2, "A", "01-08"),
        ),
        "vitals": (
            "resident_id int, vital_type string, value string, created_at string",
            (1, "BP - Sys.", "120", "2024-01-02"),
        ),
        "incidents": (
            "incident_id int, resident_id int, created_at timestamp_ntz",
            (9, 1, "01-10"),
        ),
    }
    with pytest.raises(FileNotFoundError):
        build_dataset(spark, tmp_path, tmp_path / "dataset")
    for name, schema_and_rows in minimal_tables.items():
        write_table(rows.table(spark, *schema_and_rows), table_path(tmp_path, name))
    dataset = build_dataset(spark, tmp_path, tmp_path / "dataset")
    assert dataset.columns[5:8] == [
        "BP - Sys._mean",
        "BP - Sys._std",
        "dystolic_value_mean",
    ]
    assert_rows_equal(
        dataset,
        [(1, "A", on("01-01"), on("01-07"), None, 120, None, None, 1, "Unknown")],
    )
