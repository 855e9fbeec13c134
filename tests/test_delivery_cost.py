"""Check that incremental jobs read about as many rows for a small batch regardless of the size of their history."""

import pytest
from pyspark.sql import functions as F

from panelrisk.functions.calendar import timestamp_ntz_literal
from panelrisk.jobs.refresh import IncrementalDataset
from panelrisk.jobs.register import IncidentRegister
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS
from panelrisk.sources.tables import write_table
from panelrisk.streaming.links import HospitalLinks
from panelrisk.streaming.rollups import WeeklyClaims, WeeklyVitals
from tests.activity import watching
from tests.rows import at

NUM_WEEKS = 10


def make_weekly_events(spark, num_residents):
    """Generate one row per resident-week, usable as a measurement, incident, hospital admission or enrolment."""
    event_time = timestamp_ntz_literal(at("01-02")) + F.make_dt_interval(
        (F.col("id") % NUM_WEEKS * 7).cast("int")
    )
    return spark.range(num_residents * NUM_WEEKS).select(
        *[
            F.col("id").cast("string").alias(name)
            for name in ("incident_id", "admission_id")
        ],
        F.floor(F.col("id") / NUM_WEEKS).cast("string").alias("resident_id"),
        *[
            F.lit(value).alias(name)
            for name, value in (
                ("facility_id", "A"),
                ("vital_type", "pulse"),
                ("value", 60.0),
            )
        ],
        *[
            event_time.alias(name)
            for name in (
                "measured_at",
                "occurred_at",
                "effective_date",
                "ineffective_date",
            )
        ],
        timestamp_ntz_literal(at("01-01")).alias("admission_date"),
        timestamp_ntz_literal(at("03-20")).alias("discharge_date"),
    )


def make_stream_starter(job_class, inputs=1):
    def start(spark, folder, history):
        job = job_class(spark, folder)
        job.store(job.transform(*[history] * inputs), 0)
        return lambda batch: job.store(job.transform(*[batch] * inputs), 1)

    return start


def refreshed(spark, folder, history):
    dataset = IncrementalDataset(spark, folder)
    dataset.build(
        RESIDENTS.conform(history).distinct(),
        VITALS.conform(history),
        INCIDENTS.conform(history),
    )
    return lambda batch: dataset.merge(
        1, VITALS.conform(batch), INCIDENTS.conform(batch)
    )


def registered(spark, folder, history):
    register = IncidentRegister(spark, folder)
    register.apply(INCIDENTS.conform(history))
    return lambda batch: register.apply(INCIDENTS.conform(batch))


@pytest.mark.parametrize(
    "start",
    [
        make_stream_starter(WeeklyVitals),
        make_stream_starter(WeeklyClaims),
        make_stream_starter(HospitalLinks, inputs=2),
        refreshed,
        registered,
    ],
    ids=["vitals", "claims", "links", "refresh", "register"],
)
def test_rows_read_do_not_scale_with_history_size(spark, tmp_path, start):
    shifted_times = {
        name: F.col(name) + F.expr("INTERVAL 1 HOUR")
        for name in ("measured_at", "occurred_at")
    }
    batch = (
        make_weekly_events(spark, 2)
        .filter("incident_id IN ('3', '17')")
        .withColumns(shifted_times)
    )
    rows_read = []
    for num_residents in (2_000, 20_000):
        process_batch = start(
            spark,
            tmp_path / str(num_residents),
            make_weekly_events(spark, num_residents),
        )
        with watching(spark) as activity:
            process_batch(batch)
        rows_read.append(activity.rows_read)
    assert 0 < rows_read[1] < 2 * rows_read[0]


def test_stream_reads_batch_once_from_source_and_twice_from_store(spark, tmp_path):
    """The stored batch is read once to find the affected resident-weeks and once to aggregate them."""
    process_batch = make_stream_starter(WeeklyVitals)(
        spark, tmp_path / "job", make_weekly_events(spark, 1)
    )
    batch = write_table(
        make_weekly_events(spark, 10).crossJoin(spark.range(100)), tmp_path / "batch"
    )
    with watching(spark) as activity:
        process_batch(batch)
    assert activity.rows_read // batch.count() == 3


def test_merge_reads_vitals_once_from_source_and_twice_from_store(spark, tmp_path):
    process_batch = refreshed(spark, tmp_path / "job", make_weekly_events(spark, 1))
    readings = make_weekly_events(spark, 10).crossJoin(spark.range(100))
    batch = write_table(readings, tmp_path / "delivery").withColumn(
        "incident_id", F.lit(None).cast("string")
    )
    with watching(spark) as activity:
        process_batch(batch)
    assert activity.rows_read // batch.count() == 3
