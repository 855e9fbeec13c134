import math

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from panelrisk.functions.naming import column
from panelrisk.jobs.features import write_weekly_assessments, write_weekly_vitals
from panelrisk.operators import assessments, pivoting, vitals
from panelrisk.plans import measurements
from panelrisk.sources import schemas
from panelrisk.sources.tables import read_table, write_table
from tests import rows
from tests.activity import watching
from tests.comparison import assert_rows_equal
from tests.rows import on

VITALS = "vitals.parquet"
ITEMS = "adl_responses.parquet"
ITEM_SCHEMA = (
    "resident_id string, assessment_date timestamp_ntz, activity string, category string, "
    "response string, adl_change double, response_status string"
)
RARE_TYPE_MEASUREMENTS = [(f"stray {number}", float(number)) for number in range(1_100)]


@pytest.fixture
def readings(spark):
    return rows.vitals(
        spark,
        ("r", "01-03 08:00", "Pulse", 60, None),
        ("r", "01-03 08:00", "Pulse", 80, None),
        ("r", "01-04 08:00", "Pulse", 90, None),
        ("r", "01-04 08:00", "BP - Sys.", 120, 80),
        ("r", "01-05 08:00", "BP - Sys.", math.nan, 60),
        ("r", "01-05 08:00", "never a value", None, None),
    )


def test_weekly_vitals_average_per_timestamp_first(readings):
    wide_df = vitals.weekly_wide(readings)
    assert wide_df.columns[2:] == [
        "BP - Sys._mean",
        "BP - Sys._std",
        "Pulse_mean",
        "Pulse_std",
        "dystolic_value_mean",
    ]
    assert_rows_equal(wide_df, [("r", on("01-01"), 120, None, 80, math.sqrt(200), 80)])


def rows_shuffled(spark, roll_up):
    """Return the number of rows shuffled when aggregating 600 readings unique by resident, timestamp and type."""
    keys = [
        (str(resident_id), f"01-0{day}")
        for resident_id in range(40)
        for day in range(1, 6)
    ]
    readings = rows.vitals(
        spark, *[(*key, vital_type, 1.0, 2.0) for key in keys for vital_type in "abc"]
    )
    with watching(spark) as activity:
        roll_up(readings).collect()
    return activity.rows_shuffled


@pytest.mark.parametrize("roll_up", [vitals.weekly_by_type, vitals.weekly_long])
def test_weekly_rollups_shuffle_each_reading_once(spark, roll_up):
    assert rows_shuffled(spark, roll_up) == 600


def test_wide_format_adds_no_extra_shuffle(spark):
    assert (
        rows_shuffled(
            spark, lambda readings: vitals.weekly_wide(readings, ["a", "b", "c"])
        )
        == 600
    )


@pytest.mark.parametrize(
    "roll_up", [vitals.weekly_by_type, vitals.weekly_long, vitals.weekly_wide]
)
def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, roll_up
):
    def write_readings(num_files):
        readings = spark.range(num_files * 200, numPartitions=num_files).selectExpr(
            "id AS resident_id",
            "timestamp_ntz '2024-01-03' AS measured_at",
            "'a' AS vital_type",
            "id / 7 AS value",
        )
        return schemas.VITALS.conform(
            write_table(readings, tmp_path / f"{num_files} files, 100%+")
        )

    def max_partition_size(readings):
        return max(
            row["count"]
            for row in roll_up(readings)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    small_df = write_readings(4)
    large_df = write_readings(24)
    expected = roll_up(large_df).collect()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(vitals, "FILE_BYTES_PER_TASK", 2_000, raising=False)
    assert max_partition_size(large_df) < 1.5 * max_partition_size(small_df)
    assert_rows_equal(roll_up(large_df), expected)


def test_rare_vital_types_appear_in_long_and_wide_formats(spark, tmp_path):
    write_table(
        rows.vitals(
            spark,
            *[
                ("r", "01-03", label, value, None)
                for label, value in RARE_TYPE_MEASUREMENTS
            ],
        ),
        tmp_path / VITALS,
    )
    outputs = write_weekly_vitals(spark, tmp_path, tmp_path)
    assert_rows_equal(
        outputs["long"].select("vital_type", "value_mean"), RARE_TYPE_MEASUREMENTS
    )
    wide_row = outputs["wide"].first()
    assert [
        (label, wide_row[f"{label}_mean"]) for label, _ in RARE_TYPE_MEASUREMENTS
    ] == RARE_TYPE_MEASUREMENTS


def test_rare_activities_appear_in_long_and_wide_formats(spark, tmp_path):
    items = [
        ("r", "01-03", label, "self", None, value, None)
        for label, value in RARE_TYPE_MEASUREMENTS
    ]
    write_table(rows.table(spark, ITEM_SCHEMA, *items), tmp_path / ITEMS)
    outputs = write_weekly_assessments(spark, tmp_path, tmp_path)
    assert_rows_equal(
        outputs["long"].select("activity", "adl_change_mean"), RARE_TYPE_MEASUREMENTS
    )
    wide_row = outputs["wide"].first()
    assert [
        (label, wide_row[f"adl_change_mean__{label}__self"])
        for label, _ in RARE_TYPE_MEASUREMENTS
    ] == RARE_TYPE_MEASUREMENTS


def test_types_over_pivot_limit_overflow_to_map_column(readings, monkeypatch):
    monkeypatch.setattr(pivoting, "LABELS_WITH_COLUMNS", 1)
    wide_row = vitals.weekly_wide(readings).first()
    assert (wide_row.Pulse_mean, wide_row.other_labels) == (
        80,
        {"BP - Sys.": (120, None)},
    )


def test_pivoted_long_format_matches_wide_format_for_standard_types(spark, awkward_dir):
    readings = schemas.VITALS.read(spark, awkward_dir)
    types = vitals.STANDARD_VITAL_TYPES
    wide_df = vitals.weekly_wide(readings, types)
    pivoted_df = vitals.pivot_weekly(vitals.weekly_long(readings), types)
    assert pivoted_df.dtypes == wide_df.dtypes
    assert_rows_equal(pivoted_df, wide_df.collect())


def test_written_wide_vitals_have_distinct_columns_per_type(
    spark, awkward_dir, tmp_path
):
    outputs = write_weekly_vitals(spark, awkward_dir, tmp_path)
    wide_df = read_table(spark, tmp_path, "wide")
    num_types = outputs["long"].select("vital_type").distinct().count()
    assert len({name.lower() for name in wide_df.columns}) == 2 + 2 * num_types + 1
    assert_rows_equal(
        wide_df, measurements.weekly_vitals_wide(spark, awkward_dir).collect()
    )

    [capitalised_col] = [
        name
        for name in wide_df.columns
        if name.startswith("Pulse") and name.endswith("_mean")
    ]
    for name, label in (
        ("pulse_mean", "pulse"),
        (capitalised_col, "Pulse"),
        ("a`b_mean", "a`b"),
    ):
        expected = (
            outputs["long"]
            .filter(column("vital_type") == label)
            .select("resident_id", "week_start", "value_mean")
        )
        actual = wide_df.select("resident_id", "week_start", column(name)).filter(
            column(name).isNotNull()
        )
        assert_rows_equal(actual, expected.collect())


def test_weekly_assessments_weight_days_equally(spark):
    items = rows.table(
        spark,
        ITEM_SCHEMA,
        ("r", "01-03 08:00", "eating", "self", "2", None, " Complete "),
        ("r", "01-03 18:00", "eating", "self", "4", None, None),
        ("r", "01-04 08:00", "eating", "self", "1", None, "complete"),
    )
    daily_df = assessments.compute_daily_metrics(schemas.ASSESSMENTS.conform(items))
    assert_rows_equal(
        daily_df.select(*assessments.METRICS),
        [(3.0, None, 0.5, 1), (1.0, None, 1.0, 0)],
    )

    wide_df = assessments.pivot_metrics(
        assessments.compute_weekly_metrics(daily_df), ["resident_id"]
    )
    assert wide_df.first().asDict() == {
        "resident_id": "r",
        "response_mean__eating__self": 2,
        "status_complete_rate__eating__self": 0.75,
        "status_non_complete_flag__eating__self": 0.5,
    }


def test_unpivoted_wide_assessments_match_long_format(spark, awkward_dir):
    wide_df = measurements.weekly_assessments_wide(spark, awkward_dir)
    expected = [
        (
            row.resident_id,
            row.week_start,
            f"{metric}__{row.activity}__{row.category}",
            row[metric],
        )
        for row in measurements.weekly_assessments(spark, awkward_dir).collect()
        for metric in assessments.METRICS
        if row[metric] is not None
    ]
    unpivoted_df = (
        wide_df.drop("week_end")
        .unpivot(["resident_id", "week_start"], None, "name", "value")
        .dropna()
    )
    assert_rows_equal(
        unpivoted_df.withColumn("name", F.regexp_replace("name", "_[0-9a-f]{8}$", "")),
        expected,
    )


def test_drilldown_filters_by_resident_and_date(spark, awkward_dir):
    items = read_table(spark, awkward_dir, "adl_responses")
    actual = assessments.get_drilldown_items(items, "r0", on("03-03"), rows=3).collect()
    assert [
        (row.row_position, row.resident_id, row.assessment_date.date())
        for row in actual
    ] == [(position, "r0", on("03-03")) for position in (1, 2, 3)]
    assert assessments.get_drilldown_items(items, "nobody").isEmpty()
