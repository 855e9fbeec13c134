import pytest

from panelrisk.jobs import profiles
from panelrisk.plans import profiles_sql, screening_sql
from panelrisk.sources.tables import read_table, table_path, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import at, on, table


def filter_sql_by_tag(sql, tag_col, tag_value):
    return f"SELECT * EXCLUDE ({tag_col}) FROM ({sql}) WHERE {tag_col} = '{tag_value}'"


def test_vitals_report_writes_all_sections(spark, tiny_dir, tmp_path):
    profiles.profile_vitals(spark, tiny_dir, tmp_path)
    sections = {
        "summary": profiles_sql.PROFILE_VITALS_SQL,
        "monthly_volume": filter_sql_by_tag(
            profiles_sql.MONTHLY_VOLUME_SQL, "table_name", "vitals"
        ),
        "top_types": filter_sql_by_tag(
            profiles_sql.TOP_CATEGORIES_SQL, "column_name", "vital_type"
        ),
        "value_histograms": profiles_sql.VITAL_VALUE_HISTOGRAMS_SQL,
        "monitoring_intensity": profiles_sql.MONITORING_INTENSITY_SQL,
    }
    assert {path.stem for path in tmp_path.iterdir()} == set(sections)
    for name, sql in sections.items():
        assert_matches_sql(read_table(spark, tmp_path, name), sql, tiny_dir)


def test_dataset_report_includes_all_sections(spark, tiny_dir, tmp_path):
    report = profiles.profile_dataset(
        spark, table_path(tiny_dir, "weekly_history"), tmp_path
    )
    for name, sql in {
        "missingness": screening_sql.FEATURE_MISSINGNESS_SQL,
        "weekly_claim_rate": screening_sql.WEEKLY_TARGET_RATE_SQL,
        "top_claim_types": screening_sql.TOP_CLAIM_TYPES_SQL,
        "target_correlations": screening_sql.TARGET_CORRELATIONS_SQL,
    }.items():
        assert_matches_sql(report[name], sql, tiny_dir)


def test_rejects_dataset_without_target_columns(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="target_claim_next_week"):
        profiles.profile_dataset(
            spark, table_path(tiny_dir, "claim_predictions"), tmp_path
        )


def test_missing_columns_yield_null_statistics_and_skip_sections(spark, tmp_path):
    enrolments = table(
        spark,
        "resident_id string, admission_date timestamp_ntz",
        ("r", "01-03"),
        ("r", None),
    )
    write_table(enrolments, table_path(tmp_path, "residents"))
    report = profiles.profile_residents(spark, tmp_path, tmp_path / "report")
    assert list(report) == ["summary", "monthly_volume"]
    assert_rows_equal(
        report["summary"],
        [(2, 1, None, at("01-03"), at("01-03"), None, None, None, None)],
    )


def test_incident_timestamp_falls_back_to_reported_at(spark, tmp_path):
    incidents = table(
        spark,
        "reported_at timestamp_ntz, created_at timestamp_ntz",
        ("02-06 07:00", "03-01"),
    )
    write_table(incidents, table_path(tmp_path, "incidents"))
    report = profiles.profile_incidents(spark, tmp_path, tmp_path / "report")
    assert_rows_equal(report["monthly_volume"], [(on("02-01"), 1)])
    assert_rows_equal(
        report["weekday_and_hour"].filter("row_count > 0").select("label"),
        [("Tuesday",), ("7",)],
    )
