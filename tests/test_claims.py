import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from panelrisk.functions.calendar import timestamp_ntz_literal
from panelrisk.operators import claims, linking
from panelrisk.plans.claims import link_hospital_episodes
from panelrisk.plans.claims_sql import LINK_HOSPITAL_EPISODES_SQL
from tests import rows
from tests.activity import watching
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import at, on


@pytest.fixture
def reports(spark):
    incidents = rows.incidents(
        spark,
        ("i1", "r1", "A", "01-09 10:00", "Fall"),
        ("i2", "r1", "A", "01-10 10:00", " Wound "),
        ("i3", "r1", "A", "01-14 23:59", "Wound"),
        ("i4", "r2", None, "01-22 00:00", ""),
        ("i5", "r3", "A", None, "Fall"),
        ("i6", "r3", "A", "01-23 08:00", "nan"),
    )
    return claims.clean_reports(incidents)


@pytest.fixture
def episodes(spark):
    return rows.admissions(
        spark,
        ("exactly a week after i1", "r1", "A", "01-16 10:00:00", "01-18"),
        ("ends exactly at i1", "r1", None, "01-05", "01-09 10:00:00"),
        ("wrong facility", "r1", "B", "01-09", None),
        ("never closed", "r2", "B", "2023-06-01", None),
        ("a second too late for i2", "r1", "A", "01-17 10:00:01", "01-19"),
    )


def test_link_bounds_are_inclusive_and_exact(reports, episodes):
    assert_rows_equal(
        linking.link_episodes(reports, episodes).drop("kind"),
        [
            ("i1", 2, at("01-05")),
            ("i2", 1, at("01-16 10:00")),
            ("i3", 2, at("01-16 10:00")),
            ("i4", 1, at("2023-06-01")),
        ],
    )


def test_weekly_outcomes_sum_link_counts_across_reports(spark, reports, episodes):
    injury_rows = [("j1", "i1"), ("j1", "i1"), ("j2", "i1"), ("j3", "i3"), ("j4", None)]
    injuries = rows.table(spark, "injury_id string, incident_id string", *injury_rows)
    assert_rows_equal(
        claims.aggregate_weekly_outcomes(
            claims.enrich_reports(reports, injuries, episodes)
        ).drop("week_end"),
        [
            ("r1", on("01-08"), 3, "Fall|Wound", "Wound", 3, 5, 0, 1, 1, 0, 1),
            ("r2", on("01-22"), 1, "Unknown", "Unknown", 0, 1, 0, 0, 1, 0, 1),
            ("r3", on("01-22"), 1, "Unknown", "nan", 0, 0, 0, 0, 0, 0, 1),
        ],
    )


def test_empty_injury_and_hospital_tables_give_zero_counts(spark, reports):
    records = claims.enrich_reports(
        reports,
        rows.table(spark, "injury_id string, incident_id string"),
        rows.admissions(spark),
    )
    outcomes = records.select(
        "injury_count", "admission_count", "had_transfer", "first_admission_at"
    )
    assert_rows_equal(outcomes, [(0, 0, 0, None)] * 5)


def test_sweep_line_matches_sql_on_edge_cases(spark, awkward_dir):
    assert_matches_sql(
        link_hospital_episodes(spark, awkward_dir),
        LINK_HOSPITAL_EPISODES_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("days_ahead", [0, 7])
def test_blockwise_sweep_line_matches_brute_force(
    spark, monkeypatch, small_blocks, days_ahead
):
    monkeypatch.setattr(linking, "INCIDENTS_PER_LANE", 3)
    rng = random.Random(days_ahead)
    lookahead = timedelta(days=days_ahead)

    def random_timestamp():
        return at("01-01") + timedelta(
            days=rng.randrange(40), microseconds=rng.choice([0, 0, 1])
        )

    def make_versions(record_id):
        """Generate one to three rows for an ID, usually with the same resident and facility."""
        base_key = rng.choice("aab"), rng.choice(["A", "B", None])
        key_choices = [
            *[base_key] * 6,
            ("b", "A"),
            (base_key[0], None),
            (base_key[0], "B"),
        ]
        return [
            (record_id, *rng.choice(key_choices), random_timestamp())
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]

    incidents = [row for i in range(120) for row in make_versions(f"i{i}")]
    admissions = [
        (
            *row,
            rng.choice(
                [None, *[row[3] + timedelta(days=days) for days in (-2, 0, 1, 3, 12)]]
            ),
        )
        for i in range(50)
        for row in make_versions(None if i % 10 == 0 else f"e{i}")
    ]
    links_by_incident = defaultdict(list)
    for incident, resident, facility, time in incidents:
        for episode, episode_resident, episode_facility, start, end in admissions:
            facility_matches = (
                facility is None
                or episode_facility is None
                or facility == episode_facility
            )
            in_window = (
                start <= time <= (end or time) or time <= start <= time + lookahead
            )
            if resident == episode_resident and facility_matches and in_window:
                links_by_incident[incident].append((episode, start))
    expected = [
        (
            incident,
            len({episode for episode, _ in links} - {None}),
            min(start for _, start in links),
        )
        for incident, links in links_by_incident.items()
    ]

    reports = claims.clean_reports(
        rows.incidents(spark, *[(*row, "Fall") for row in incidents])
    )
    links = linking.link_episodes(
        reports, rows.admissions(spark, *admissions), lookahead=lookahead
    )
    assert_rows_equal(links.drop("kind"), expected)


def make_hourly_records(spark, size):
    """Generate one report and one open-ended admission per hour for a single resident."""
    hourly = spark.range(size).select(
        F.col("id").cast("string").alias("name"),
        F.lit("house chart").alias("resident_id"),
        F.lit("A").alias("facility_id"),
        (
            timestamp_ntz_literal(at("01-01"))
            + F.make_dt_interval(hours=F.col("id").cast("int"))
        ).alias("time"),
    )
    open_admissions = hourly.withColumnsRenamed(
        {"name": "episode_id", "time": "start_at"}
    ).withColumns(
        {"kind": F.lit("admission"), "end_at": F.lit(None).cast("timestamp_ntz")}
    )
    return (
        hourly.withColumnsRenamed({"name": "incident_id", "time": "incident_at"}),
        open_admissions,
    )


def with_resent_records(records, **changes):
    amended = records.withColumns(
        {name: F.expr(expression) for name, expression in changes.items()}
    )
    return records.union(amended) if changes else records


@pytest.mark.parametrize(
    ("report_change", "episode_change", "hours_ahead"),
    [
        ({}, {}, 168),
        ({"facility_id": "NULL"}, {"facility_id": "NULL"}, 168),
        ({"incident_at": "incident_at + INTERVAL 30 DAYS"}, {}, 168 + 720),
        ({"facility_id": "NULL"}, {"start_at": "start_at + INTERVAL 30 DAYS"}, 168),
    ],
    ids=["clean", "no facility", "reported later", "two starts"],
)
def test_skewed_key_links_are_counted_without_materializing_pairs(
    spark, report_change, episode_change, hours_ahead
):
    size = 80_000
    reports, episodes = make_hourly_records(spark, size)
    with watching(spark) as activity:
        links = linking.link_episodes(
            with_resent_records(reports, **report_change),
            with_resent_records(episodes, **episode_change),
        )
        total = sum(min(hour + hours_ahead + 1, size) for hour in range(size))
        assert_rows_equal(
            links.agg(F.sum("episode_count"), F.max("first_episode_at")),
            [(total, at("01-01"))],
        )
    assert activity.rows_shuffled < 60 * size


def test_range_join_spreads_skewed_key_across_partitions(spark):
    reports, episodes = make_hourly_records(spark, 4_000)
    pairs = linking.range_join_pairs(
        (
            linking.build_incident_points(reports),
            linking.build_episode_intervals(episodes),
        )
    )
    partition_sizes = [
        row_count
        for _, row_count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sum(min(hour + 169, 4_000) for hour in range(4_000))
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)
